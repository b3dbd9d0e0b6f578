import random
import re

from martforge.llm.turns import NEXT_ROLE, Turn, cheapest_repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, cost string, audit int"


def cheapest_by_table(turns):
    """Cost and audit of the best repair, from a table of the best prefix for each turn and last role."""
    best = {"": (0, "")}
    for turn in [*turns, None]:
        for _ in range(4):  # insertions
            for state, (cost, audit) in list(best.items()):
                new = NEXT_ROLE[state][0]
                best[new] = min(best.get(new, (999, "")), (cost + 3, audit + "I"))
        if turn is None:
            return min(best[state] for state in ("", "a") if state in best)
        following = {}
        for state, (cost, audit) in best.items():
            for edit, extra, new in turn.edits(state):
                following[new] = min(following.get(new, (999, "")), (cost + extra, audit + edit))
        best = following


def test_repairs_are_the_cheapest_and_leave_roles_in_order():
    chance = random.Random(2)
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": ""}
    for _ in range(1500):
        pool = chance.choice(["su", "uuua", "sua", "a", "u", "s", "uat-"])
        faults = chance.choice([[""], ["", "", "", "blank", "truncated", "duplicate"]])
        turns = [Turn(roles[chance.choice(pool)], "t", chance.choice(faults)) for _ in range(chance.choice([0, 1, 3, 8, 40]))]
        cost, audit, repaired = cheapest_repair(turns)
        assert (cost, audit) == cheapest_by_table(turns)
        assert re.fullmatch("(s?(ua)+)?", "".join(turn["role"][0] for turn in repaired))


def test_faults_are_counted_and_repaired(spark):
    # These conversations are made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 1, "user", "Hi!"), (2, 1, "user", "Hi!"), (2, 5, "assistant", "Hel"), (2, 6, "assistant", " \n"),
        (3, None, None, None), (3, None, "user", "Why?"), (4, 2, "assistant", "Done. "), (None, 1, "user", "Lost."),
    ]
    got = repair_conversations(spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)).collect()
    assert {r.conv_id: tuple(r[1:8]) for r in got} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 1, 0, 0, 1, 7, "DKI"),
        4: (0, 0, 0, 0, 0, 3, "IK"),
    }
    texts = {r.conv_id: [(turn.role, turn.text) for turn in r.repaired] for r in got}
    assert texts[2] == [("user", "Hi!"), ("assistant", "Hel")]
    assert texts[3] == [("user", "Why?"), ("assistant", "")]


def test_long_conversations_and_none(spark):
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}." + "x." * (i % 7), "x", 1) for i in range(3000) if i != 1500]
    row = repair_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.gaps, row.illegal, row.cost, row.audit.count("K")) == (1, 1, 3, 2999)
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
