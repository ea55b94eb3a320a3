"""Repair of conversations against a plain search for each one. All turns are made up for these tests."""

import random

import pytest

from tablesmith.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string"
NEXT = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
KEPT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}


def plain_repair(rows):
    """Report and repaired turns of one conversation, by the cheapest and then least edits up to each turn."""
    faults, seen = [], set()
    for _, role, text in rows:
        shown = text.strip(dialogue.WHITE)
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))

    def put(ways, state, way):
        if state not in ways or way[:2] < ways[state][:2]:
            ways[state] = way

    def inserted(ways):
        for _ in range(3):
            for state, (cost, audit, out) in list(ways.items()):
                role, to = NEXT[state]
                put(ways, to, (cost + 3, audit + "I", [*out, (role, "")]))
        return ways

    ways = inserted({0: (0, "", [])})
    for (_, role, text), fault in zip(rows, faults):
        after = {}
        for state, (cost, audit, out) in ways.items():
            put(after, state, (cost + 4, audit + "D", out))
            if fault in ("", "truncated"):
                extra = 3 * (fault == "truncated")
                new, to = NEXT[state]
                put(after, to, (cost + 3 + extra, audit + "R", [*out, (new, text)]))
                if to := KEPT.get((role[:1], state)):
                    put(after, to, (cost + extra, audit + "K", [*out, (role, text)]))
        ways = inserted(after)
    cost, audit, out = min((ways[s] for s in (0, 3) if s in ways), key=lambda w: w[:2])
    signs, numbers = [r[:1] for _, r, _ in rows], {t for t, _, _ in rows if t is not None}
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(signs, signs[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


@pytest.mark.parametrize("bits", [2, 10])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, bits):
    monkeypatch.setattr(dialogue, "BLOCK_BITS", bits)
    rng = random.Random(bits)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", " "]
    talks = {c: [(t if t else None, rng.choice(roles), rng.choice(["", " \n", "Yes.", f"Is {t} so?", f"cut {t}", "Tree! "])) for t in range(rng.randint(1, 12))] for c in range(150)}
    talks[None] = [(1, "user", "No key."), (2, "user", "x" * 200_000 + ".")]
    talks[900] = [(t, ("user", "assistant")[rng.random() < 0.5], f"Turn {rng.randint(0, 900)}" + rng.choice([".", ""])) for t in range(1500)]
    rows = [(c, *r, "own", 0) for c, own in talks.items() for r in own]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, f"{TURNS}, conv string, pos int").repartition(5)
    repaired, report = dialogue.repair(turns)
    got = {r.conv: tuple(r)[1:] for r in report.collect()}
    out = {c: [] for c in talks}
    for r in repaired.filter("edit <> 'D'").orderBy("pos", "step").collect():
        out[r.conv].append((r.role, r.text))
    for conv, own in talks.items():
        assert (got[conv], out[conv]) == plain_repair(own), conv


def test_null_turns_and_an_empty_table(spark):
    repaired, report = dialogue.repair(spark.createDataFrame([], TURNS))
    assert repaired.count() == report.count() == 0
    repaired, report = dialogue.repair(spark.createDataFrame([(1, None, None, None), (1, None, None, None)], TURNS))
    assert [tuple(r) for r in report.collect()] == [(1, 0, 2, 0, 0, 1, 8, "DD")]
    assert {r.text for r in repaired.collect()} == {None}
