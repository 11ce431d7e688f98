"""Conversation repair against a search over all edits, on turns made up for the test."""

import hashlib
import random

from tidemark.llm.conversation_repair import repair_plans, repaired_digests, repaired_turns
from tidemark.llm.repair_tables import Costs, RepairTables

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest_edits(symbols, costs=Costs()):
    """Least (cost, edits) by keeping the best edits for each place and role that stands last."""
    def with_inserts(best):
        best = dict(best)
        for _ in range(4):
            for last, (cost, edits) in list(best.items()):
                for role in "ua":
                    if role in NEXT[last]:
                        new = cost + costs.insert, edits + "I"
                        best[role] = min(best.get(role, new), new)
        return best

    best = {"": (0, "")}
    for symbol in symbols:
        after = {}
        for last, (cost, edits) in with_inserts(best).items():
            ways = [(last, costs.delete, "D")]
            if symbol != 8:
                extra = costs.truncated if symbol > 3 else 0
                ways += [(r, extra, "K") for r in NEXT[last] if r == "uasx"[symbol % 4]]
                ways += [(r, extra + costs.rerole, "R") for r in NEXT[last] if r != "s"]
            for role, price, edit in ways:
                new = cost + price, edits + edit
                after[role] = min(after.get(role, new), new)
        best = after
    ends = with_inserts(best)
    return min(ends[last] for last in ("", "a") if last in ends)


def test_tables_find_the_cheapest_edits():
    rng = random.Random(3)
    for costs in (Costs(), Costs(rerole=3, delete=4, insert=1, truncated=1)):
        tables = RepairTables(costs)
        for _ in range(1500):
            symbols = bytes(rng.choices(range(9), weights=[6, 6, 2, 1, 1, 1, 1, 1, 2], k=rng.randrange(14)))
            assert tables.repair(symbols) == cheapest_edits(symbols, costs)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "Why?"), (2, 2, "user", "Why?"), (2, 3, "assistant", "Because"), (2, 5, "assistant", "So."),
    (3, 0, "assistant", " \n"), (3, 1, "tool", None), (3, None, None, "Odd."),
    (None, 0, "user", "No id."), (None, 1, "assistant", "None! \t"),
    (4, 0, "user", "Left alone."),
]


def test_plans_and_repaired_turns(spark):
    # Extra columns named like those in between must not get in the way.
    turns = spark.createDataFrame([(*r, "x", 1) for r in ROWS],
                                  "conv_id long, turn long, role string, text string, audit string, copy int")
    plans = {r.id: tuple(r)[1:] for r in repair_plans(turns).collect()}
    assert plans == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 4, "KDDK"),
        3: (0, 2, 0, 0, 2, 6, "DDD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    repaired = [tuple(r)[1:] for r in repaired_turns(turns).where("id = 2").orderBy("position").collect()]
    assert repaired == [(0, "user", "Why?", "K"), (1, "assistant", "So.", "K")]
    digests = {r.id: r.repaired_sha256 for r in repaired_digests(turns).collect()}
    assert digests[2] == hashlib.sha256(b"user:Why?\nassistant:So.").hexdigest()
    assert digests[3] == hashlib.sha256(b"").hexdigest()


def test_one_long_conversation_in_any_order_of_rows(spark):
    rng = random.Random(5)
    rows = [(9, i, rng.choice(["user", "assistant"]), f"turn {i}.") for i in range(8_000)]
    shuffled = rng.sample(rows, len(rows))
    schema = "conv_id long, turn long, role string, text string"
    plan = repair_plans(spark.createDataFrame(shuffled, schema)).first()
    assert (plan.cost, plan.audit) == cheapest_edits(["ua".index(r[2][0]) for r in rows])
    assert repair_plans(spark.createDataFrame([], schema)).count() == 0


def test_an_insert_completes_an_expensive_turn(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Only a question?")],
                                  "conv_id long, turn long, role string, text string")
    rows = repaired_turns(turns, Costs(delete=9)).orderBy("position").collect()
    assert [(r.role, r.text, r.edit) for r in rows] == [("user", "Only a question?", "K"), ("assistant", "", "I")]
