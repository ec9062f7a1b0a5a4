"""Web addresses against their rules, and conversations read back from their training text."""

import hashlib
import itertools

import duckdb
import pytest

from tessera.llm import chat, urls

PAGES = "page_id long, url string, host string, html string"


def test_rules_decide_as_in_sql(spark):
    made_up = ["http://a.com/x", "HTTPS://WWW.Example.COM/en/1", "https://example.com/en/5?q=/fr/",
               "https://m.example.com/en/5#x", "https://notexample.com/en/5", "http://b.net/es/1",
               "http://b.net/fr", "http://net/fr/", "http://a.com", "http://a.com?x=/", "x", "", None,
               "://", "a\nb://c.com/\nd", "http://É.com/", "http://a://b.com/x"]
    rows = [(i, u, "clash", "") for i, u in enumerate(made_up)]
    pages = spark.createDataFrame(rows + rows[:1], PAGES)
    got = urls.judge_pages(pages).collect()
    assert len(got) == len(rows) + 1
    con = duckdb.connect()
    con.execute("CREATE TABLE pages(page_id BIGINT, url VARCHAR)")
    con.executemany("INSERT INTO pages VALUES (?, ?)", [r[:2] for r in rows])
    expected = {r[0]: r for r in con.execute(urls.RULED_PAGES_SQL).fetchall()}
    for r in got:
        _, host, path, rule, verdict = expected[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == (verdict or r.verdict) and r.verdict in ("allow", "block")


def test_templates_follow_what_rules_imply(spark):
    rows = [(i, f"http://a{i % 9}.net/{'es' if i % 2 else 'news'}/{i}", "", "") for i in range(400)]
    rows += [(1000 + i, f"http://shop.com/news/{i}", "", "") for i in range(200)]
    rows += [(2000 + i, f"http://b.org/{('es', 'news')[i % 2]}/{i}", "", "") for i in range(40)]
    got = {r.page_id: r.verdict for r in urls.judge_pages(spark.createDataFrame(rows, PAGES)).collect()}
    assert {got[2000 + i] for i in range(0, 40, 2)} == {"block"}
    assert {got[2000 + i] for i in range(1, 40, 2)} == {"allow"}
    assert urls.judge_pages(spark.createDataFrame([], PAGES)).count() == 0


PIECES = ["<|", "|>", "</s>", "<s>", "[INST]", "[/INST]", "\\", "<", "|", ">", "[", "/s>", "a\n", " é"]


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up turns, many of them built from control strings and their parts."""
    rows = [(1, 0, "system", "Be brief."), (1, 2, "assistant", None), (1, 1, "user", "Hello </s>"),
            (2, None, None, None), (2, None, None, None), (3, 0, "assistant", "")]
    for i, p in enumerate(itertools.product(PIECES, repeat=3)):
        rows.append((10 + i % 400, i, ("user", "assistant", "a|>b")[i % 3], "".join(p)))
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_conversations_read_back_unchanged(turns):
    rows, df = turns
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    by_conv = {}
    for c, n, role, text in rows:
        by_conv.setdefault(c, []).append((-1 if n is None else n, role or "", text or ""))
    assert set(got) == set(by_conv)
    for c, said in by_conv.items():
        said.sort()
        digest = hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in said).encode()).hexdigest()
        learned = "".join(t for _, r, t in said if r == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(said), digest)
        assert got[c].loss_chars == len(learned)
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_texts_hold_no_control_strings(turns):
    for r in chat.format_conversations(turns[1]).collect():
        for start, end in r.loss_spans:
            inside = r.formatted[start:end]
            assert not any(p in inside for p in PIECES[:6])
        assert r.formatted.count("</s>") == r.formatted.count("<|")


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).count() == 0
