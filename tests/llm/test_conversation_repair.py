"""Cheapest repairs against a plain dynamic program, and repaired turns of small made-up conversations."""

import random

from creditlens.llm.conversation_repair import cheapest_edits, repair_conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def _plain(turns):
    """Least (cost, letters) from every last role to the end, turn by turn from the back."""
    ahead = {"": (0, ""), "a": (0, "")}
    for turn in [None, *reversed(turns)]:
        found = {} if turn else dict(ahead)
        if turn:
            role, fault = turn
            for last, due in DUE.items():
                options = [(3, "D", last)]
                if fault not in "bd":
                    extra = int(fault == "t")
                    options.append((2 + extra, "R", due))
                    if role == due or (role == "s" and last == ""):
                        options.append((extra, "K", role))
                ways = [(cost + ahead[to][0], letter + ahead[to][1]) for cost, letter, to in options if to in ahead]
                if ways:
                    found[last] = min(ways)
        for _ in range(4):
            for last, due in DUE.items():
                if due in found:
                    found[last] = min(found.get(last, (999, "")), (found[due][0] + 2, "I" + found[due][1]))
        ahead = found
    return ahead[""]


def test_cheapest_edits_equal_a_plain_dynamic_program():
    rng = random.Random(7)
    for _ in range(3000):
        turns = [rng.choice("sua?") + rng.choice("---tbd") for _ in range(rng.randint(0, 9))]
        assert cheapest_edits(turns) == _plain(turns), turns


def test_repaired_turns(spark):
    # Made-up turns: a lost reply, a repeated turn, a cut one, blanks and nulls, and a row landed twice.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 3, "user", "And?"), (1, 4, "assistant", "So"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 1, "assistant", "Yes. \n"), (3, None, None, None), (4, 5, "tool", "Ok!"),
        (None, 1, "user", "Hm."), (None, 2, "user", "Ha."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, row string")
    repaired = repair_conversations(spark, turns)
    found = {r.conv_id: tuple(r)[1:] for r in repaired.conversations.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert found == {
        1: (1, 0, 0, 1, 1, 3, "KKIKK"), 2: (0, 0, 1, 0, 1, 3, "KDK"), 3: (0, 1, 0, 0, 0, 3, "D"), 4: (0, 0, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 1, 2, "KR"),
    }
    texts = sorted(repaired.turns.where("conv_id = 1").collect(), key=lambda r: r.place)
    assert [(r.edit, r.turn, r.role, r.text) for r in texts] == [
        ("K", 0, "system", "Be kind."), ("K", 1, "user", "Hi?"), ("I", None, "assistant", ""), ("K", 3, "user", "And?"), ("K", 4, "assistant", "So"),
    ]
    assert [r.role for r in sorted(repaired.turns.where("conv_id IS NULL").collect(), key=lambda r: r.place)] == ["user", "assistant"]
    assert repair_conversations(spark, turns.limit(0)).conversations.count() == 0
