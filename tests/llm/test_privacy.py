"""Personal data against Python's regular expressions, checksums, context and masking."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from tessera.llm import privacy

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def made_up_texts():
    """Made-up numbers and addresses; none belongs to a person."""
    rng = random.Random(17)
    bits = ["4417 7442 8035 1547", "4539578763621486", "1.2.3.4", "10.0.0.256", "001.02.3.255.9",
            "+1 (487) 555-7209", "+44 20 7946 0958", "a.b@c.de", "x@y", "@", "+", "-", " ", "é", "😀", ".",
            "7", "12", "\u0001", "me@mail.example.com_x@b.org"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 25))) for _ in range(500)]
    return texts + [None, "", "9" * 5000, "a" * 5000 + "@b.c", "1.2.3.4 x " * 900, "+1" + "." * 3000]


def test_spans_equal_the_plain_patterns(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    for r in df.select("i", privacy.base_spans(F.col("text")).alias("s")).collect():
        assert [(s.kind, s.start, s.end) for s in r.s] == expected_spans(texts[r.i]), texts[r.i]


def test_checksums_and_context_decide_on_weaker_patterns(spark):
    rows = ["account GB82 WEST 1234 5698 7654 32 .", "account GB82 WEST 1234 5698 7654 33 .",
            "call me: 555-123-4567 today", "item 555-123-4567 today", "visa 378282246310005", "no. 378282246310005"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    text = F.col("text")
    got = df.select("i", privacy.with_more_spans(text, privacy.base_spans(text)).alias("s")).collect()
    assert {r.i: [s.kind for s in r.s] for r in got} == {
        0: ["iban"], 1: [], 2: ["local_phone"], 3: [], 4: ["short_card"], 5: []}


def test_account_numbers_end_before_the_words_that_follow(spark):
    rows = ["DE89 3704 0044 0532 0130 00 BIC COBADEFF", "to GB82 WEST 1234 5698 7654 32 GBP 50"]  # published examples
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, text string")
    assert {r.i: r.text for r in privacy.mask_personal_data(df).collect()} == {
        0: "[IBAN] BIC COBADEFF", 1: "to [IBAN] GBP 50"}


def test_masking_leaves_the_rest_unchanged(spark):
    texts = made_up_texts() + ["Write to a.b@c.de or +44 20 7946 0958.", "nothing here 12"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "i int, text string, kind string")
    masked = privacy.mask_personal_data(df)
    got = {r.i: r.text for r in masked.collect()}
    assert masked.columns == df.columns
    assert got[len(texts) - 2] == "Write to [EMAIL] or [PHONE]."
    for i, t in enumerate(texts):
        assert (got[i] == t) or expected_spans(t)
    left = masked.select(F.size(F.filter(privacy.base_spans(F.col("text")), lambda s: s["kind"] == "email")).alias("n"))
    assert left.agg(F.sum("n")).first()[0] == 0


def test_report_over_stored_documents(spark, tmp_path):
    rows = [(1, "a@b.c or 1.2.3.4"), (2, None), (3, "plain")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in privacy.personal_data(spark, str(tmp_path)).collect()}
    assert got[1].spans == "email:0:5,ip:9:16"
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (1, 1, 0, 0)
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()
