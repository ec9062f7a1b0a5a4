"""Repeated passages against a comparison of every window with every earlier document."""

import random
import re

from tessera.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_cover_has_every_difference():
    cover, period = repeats.COVER, repeats.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def brute_force(rows):
    out, seen = {}, set()
    for doc, text in sorted(rows):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        out[doc] = (len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
        seen |= set(windows)
    return out


def test_repeats_equal_brute_force(spark):
    rng = random.Random(3)
    word = lambda: rng.choice("river stone Glass light, über die straße".split()) + str(rng.randint(0, 40))
    passages = [[word() for _ in range(n)] for n in (49, 50, 51, 80, 200)]
    rows = []
    for doc in range(120):
        words = [word() for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            p = list(rng.choice(passages))
            if rng.random() < 0.3:
                p[rng.randrange(len(p))] = "changed"
            words += p + [word() for _ in range(rng.randint(0, 3))]
        rows.append((rng.randint(0, 10**6) * 200 + doc, rng.choice([" ", "\n", "\t  "]).join(words)))
    rows += [(5, None), (6, ""), (7, "same " * 300), (8, "same " * 60), (9, "same " * 49),
             (10, "Same " * 60), (10**12, rows[0][1]), (-4, rows[1][1]), (11, "a\x00b c " * 70)]
    df = spark.createDataFrame([(d, t, "clash", 1) for d, t in rows],
                               "doc_id long, text string, h string, found int").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in repeats.remove_repeats(df).collect()}
    assert got == brute_force(rows)
    assert sum(r[1] for r in got.values()) > 5000


def test_repeats_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.remove_repeats(none).count() == 0


def test_repeated_rows_stay_as_they_are(spark):
    text = " ".join(map(str, range(60)))
    df = spark.createDataFrame([(1, text), (2, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(df).collect())
    assert got == [(1, 0), (2, 60), (2, 60)]
