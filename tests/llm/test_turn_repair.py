"""Repairs of conversations against a search through all edits."""

import hashlib
import itertools
import re

import pytest

from tessera.llm import turn_repair


def search(codes, spare=3):
    """The least (cost, audit) among all edits with at most ``spare`` inserts."""
    best = (10**9, "")

    def step(i, roles, cost, audit, inserts):
        nonlocal best
        if i == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if cost >= best[0] or not re.fullmatch("s?(ua)*u?", roles):
            return
        if i < len(codes):
            step(i + 1, roles, cost + 2, audit + "D", inserts)
            if codes[i] != "-":
                more = 5 if codes[i].isupper() else 0
                step(i + 1, roles + codes[i].lower(), cost + more, audit + "K", inserts)
                for role in "ua":
                    step(i + 1, roles + role, cost + more + 1, audit + "R", inserts)
        if inserts < spare:
            for role in "ua":
                step(i, roles + role, cost + 5, audit + "I", inserts + 1)

    step(0, "", 0, "", 0)
    return best


@pytest.mark.parametrize("stretch", [1, 2, 64])
def test_every_short_conversation_is_repaired_at_least_cost(monkeypatch, stretch):
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    for n in range(5):
        for codes in itertools.product("uasoUASO-"[::1 if n < 4 else 2], repeat=n):
            assert turn_repair.cheapest_repair("".join(codes)) == search("".join(codes))


def test_stretches_do_not_change_long_repairs(monkeypatch):
    codes = "".join("uasoUASO-uauaua"[i * i * 7 % 15] for i in range(300))
    found = []
    for stretch in (5, 64, 1000):
        monkeypatch.setattr(turn_repair, "STRETCH", stretch)
        found.append(turn_repair.cheapest_repair(codes))
    assert found[0] == found[1] == found[2]


# Made-up turns with every kind of fault.
TURNS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 2, "user", "No dot"),
         (1, 5, "assistant", "Yes. \n"), (1, None, "assistant", " \t"), (2, 3, None, None), (3, None, "user", "a."),
         (4, 0, "user", "One."), (4, 0, "assistant", "Two."), (4, 9, "user", "x" * 300_000), (None, 1, "user", "a."),
         (5, 0, "assistant", "Me first!")]


def test_faults_and_repaired_turns(spark):
    df = spark.createDataFrame([(*t, "clash") for t in TURNS],
                               "conv_id long, turn long, role string, text string, place string").repartition(4)
    got = {r.conv_id: r for r in turn_repair.repair_conversations(df).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    counts = {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in got.items()}
    assert counts == {1: (2, 1, 1, 1, 3, 6, "DKKDDK"), 2: (0, 1, 0, 0, 0, 2, "D"), 3: (0, 0, 0, 0, 0, 2, "D"),
                      4: (8, 0, 0, 1, 1, 4, "RRD"), 5: (0, 0, 0, 0, 0, 2, "D")}
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "Yes. \n")]
    assert got[2].repaired == []
    digests = {r.conv_id: r.repaired_sha256 for r in turn_repair.repair_digests(df).collect()}
    for i, r in got.items():
        lines = "\n".join(f"{t.role}:{t.text}" for t in r.repaired)
        assert digests[i] == hashlib.sha256(lines.encode()).hexdigest()
    assert turn_repair.repair_digests(df.limit(0)).count() == 0
