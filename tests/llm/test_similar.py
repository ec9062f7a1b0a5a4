"""Groups of similar documents against a comparison of all pairs."""

import random
import re

import pytest

from tessera.llm import similar
from tessera.operators.components import connected_components


def runs(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets, group = {d: runs(t) for d, t in rows}, {d: d for d, _ in rows}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((top(a), top(b)))
                    group[y] = x
    return {d: (len(sets[d]), top(d)) for d in sets}


def made_up_documents():
    rng = random.Random(23)
    word = lambda: rng.choice(["River", "stone", "glass", "light", "über", "walk"]) + str(rng.randint(0, 60))
    line = [word() for _ in range(12)]
    rows = []
    for source in range(25):
        words = [word() for _ in range(rng.choice([1, 3, 5, 9, 40, 120]))] + (line if source % 3 else [])
        for _ in range(rng.choice([1, 2, 3, 25])):  # chains of small changes
            if rng.random() < 0.8:
                words = list(words)
                words[rng.randrange(len(words))] = word()
            rows.append((rng.randint(0, 10**9), rng.choice([" ", "\n", "\t"]).join(words)))
    return rows + [(5, None), (6, ""), (7, " \n"), (8, "one"), (9, "ONE"), (10, "one one"), (11, "b " * 900),
                   (-3, "B " * 50), (12, rows[0][1])]


@pytest.mark.parametrize("region", [similar.REGION, 3])
def test_groups_equal_brute_force(spark, region):
    rows = made_up_documents()
    df = spark.createDataFrame([(d, t, 0, "x") for d, t in rows],
                               "doc_id long, text string, key int, region string").repartition(6)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in similar.similar_groups(df, region=region).collect()}
    assert got == brute_force(rows)
    if region == similar.REGION:
        kept = similar.keep_one_of_each_group(df)
        assert kept.columns == df.columns
        assert {r.doc_id for r in kept.collect()} == {c for _, c in got.values()}


def test_no_documents(spark):
    assert similar.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(501, 540)] + [(7, 7), (3, 2), (900, 900)]
    random.Random(1).shuffle(edges)
    got = {r.node: r.component for r in
           connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 540)}
