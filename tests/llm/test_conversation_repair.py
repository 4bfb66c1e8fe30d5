"""Conversation repair against a search over all edits."""

import itertools
import random
import re

from stowage.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def by_search(turns):
    """The least (cost, audit) over all ways to keep, rerole or delete each turn and to insert up to two before any."""
    best = None
    choices = [[(4, "D", "")] if fault in ("blank", "duplicate") else
               [(4, "D", ""), *((3 + 3 * (fault == "truncated"), "R", r) for r in "ua"), (3 * (fault == "truncated"), "K", role or "?")]
               for role, fault in turns]
    inserts = ["", "u", "a", "ua", "au"]
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(turns) + 1):
            roles = added[0] + "".join(e[2] + a for e, a in zip(edits, added[1:]))
            if re.fullmatch("(s?(ua)+)?", roles):
                cost = sum(e[0] for e in edits) + 3 * sum(map(len, added))
                audit = "I" * len(added[0]) + "".join(e[1] + "I" * len(a) for e, a in zip(edits, added[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(5)
    for _ in range(60):
        turns = [(rng.choice("suax") if rng.random() < 0.95 else "", rng.choice(["", "", "", "blank", "duplicate", "truncated"]))
                 for _ in range(rng.randrange(1, 4))]
        assert cr.cheapest_edits(turns) == by_search(turns), turns


def test_edits_of_long_conversations_add_up():
    rng = random.Random(6)
    turns = [(rng.choice("suua"), rng.choice(["", "", "truncated", "duplicate"])) for _ in range(3000)]
    cost, audit = cr.cheapest_edits(turns)
    left = cr.after_edits([({"s": "system", "u": "user", "a": "assistant"}[r], f"{i}.") for i, (r, _) in enumerate(turns)], audit)
    assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in left))
    kept = [e for e in audit if e != "I"]
    assert len(kept) == len(turns) and all(e == "D" for e, (_, fault) in zip(kept, turns) if fault == "duplicate")
    cut_off = sum(e in "KR" for e, (_, fault) in zip(kept, turns) if fault == "truncated")
    assert cost == 4 * audit.count("D") + 3 * (audit.count("R") + audit.count("I") + cut_off)


def test_odd_conversations(spark):
    # Made-up turns for the test.
    rows = [
        (1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Hello!", "x"),
        (2, 0, "user", "Hi.", None), (2, 0, "user", "Hi.", None), (2, 5, "assistant", "Cut off", None),
        (3, None, None, None, None), (3, None, "system", " \t", None),
        (4, 2, "assistant", "Alone.", None), (None, 0, "user", "Nobody's.", None),
        (5, 1, "user", "long. " * 200_000, None), (5, 3, "assistant", "Yes.", None),
    ]
    got = {r["conv_id"]: r for r in cr.repaired(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert tuple(got[1])[:8] == (1, 0, 0, 0, 0, 0, 0, "KK")
    assert tuple(got[2])[:8] == (2, 4, 0, 1, 1, 1, 7, "KDK")
    assert tuple(got[3])[:8] == (3, 0, 2, 0, 0, 1, 8, "DD") and got[3]["turns"] == []
    assert got[4]["audit"] == "IK" and [tuple(t) for t in got[4]["turns"]] == [("user", ""), ("assistant", "Alone.")]
    assert got[5]["gaps"] == 1 and got[5]["turns"][0]["text"] == "long. " * 200_000
    assert cr.repaired(spark.createDataFrame([], SCHEMA)).collect() == []
