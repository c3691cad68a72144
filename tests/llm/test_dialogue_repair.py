import random
import re

import pytest

from tessera.llm.dialogue_repair import cheapest_edits, repair_dialogues


def run(turns, audit):
    """Initials of the roles after some edits; fails for edits that are not allowed."""
    i, out, cost = 0, "", 0
    for edit in audit:
        turn = "" if edit == "I" else turns[i]
        i += edit != "I"
        cost += {"D": 3, "I": 2, "K": 0, "R": 2}[edit] + (edit in "KR" and turn.isupper())
        assert edit in "DI" or turn != "x"
        if edit != "D":
            out += turn.lower() if edit == "K" else "a" if out.endswith("u") else "u"
    assert i == len(turns) and re.fullmatch("(s?(ua)+)?", out), (turns, audit, out)
    return cost


def every_audit(turns):
    """All ways to edit a few turns with at most two insertions in a row."""
    def grow(i, inserted):
        if i == len(turns):
            yield ""
        if inserted < 2:
            yield from ("I" + rest for rest in grow(i, inserted + 1))
        if i < len(turns):
            for edit in "D" if turns[i] == "x" else "DKR":
                yield from (edit + rest for rest in grow(i + 1, 0))
    return grow(0, 0)


def test_first_of_the_cheapest_edits():
    rng = random.Random(1)
    for turns in ["", "s", "u", "a", "x", "o", "S", "ua", "sua", "au"] + ["".join(rng.choices("suaaxoSUAO", k=rng.randint(2, 4))) for _ in range(12)]:
        costs = []
        for audit in every_audit(turns):
            try:
                costs.append((run(turns, audit), audit))
            except AssertionError:
                pass
        assert cheapest_edits(turns) == min(costs), turns


def test_long_dialogues_are_searched_in_stretches(monkeypatch):
    rng = random.Random(2)
    for n in (17, 40, 70):
        turns = "".join(rng.choices("uaauasxoUA", k=n))
        found = cheapest_edits(turns)
        assert run(turns, found[1]) == found[0]
        with monkeypatch.context() as m:
            m.setattr("tessera.llm.dialogue_repair.TURNS_IN_STRETCH", 5)
            assert cheapest_edits.__wrapped__(turns) == found
    cost, audit = cheapest_edits("ua" * 30_000 + "u")
    assert (cost, len(audit)) == (2, 60_002)


def test_faults_and_repaired_turns(spark):
    # Made-up dialogue turns for the test.
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind.", 7), (1, 1, "user", "Hello", 7), (1, 3, "assistant", "Hi. \n", 7), (1, 3, "assistant", "Hi. \n", 7),
         (1, 7, "user", " \t", 7), (2, None, "assistant", None, 7), (2, None, "tool", "Done!", 7), (None, 5, "user", "Yes?", 7),
         (None, 6, None, "No!", 7), (3, 1, "assistant", "Why?", 7), (3, 0, "assistant", "Oh.", 7)],
        "conv_id long, turn long, role string, text string, place int")
    found = repair_dialogues(turns)
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for r in found.dialogues.collect()}
    assert got == {1: (4, 1, 1, 1, 1, 7, "KKKDD"), 2: (0, 1, 0, 0, 1, 6, "DD"), None: (0, 0, 0, 0, 1, 2, "KR"), 3: (0, 0, 0, 0, 1, 2, "RK")}
    edited = {(r.conv_id, r.place): (r.edit, r.turn, r.role, r.text, r.fault) for r in found.turns.collect()}
    assert edited[1, 1] == ("K", 1, "user", "Hello", "truncated") and edited[1, 3] == ("D", 3, "assistant", "Hi. \n", "duplicate")
    assert edited[None, 1] == ("R", 6, "assistant", "No!", None) and edited[3, 0] == ("R", 0, "user", "Oh.", None)
    assert len(edited) == 11


@pytest.mark.parametrize("text", ["", "One. Two"])
def test_inserted_turns_and_no_rows(spark, text):
    # Made-up dialogue turns for the test.
    turns = spark.createDataFrame([(1, 0, "user", "Who?"), (1, 1, "user", "Why?"), (1, 2, "assistant", text or "So.")],
                                  "conv_id long, turn long, role string, text string")
    found = repair_dialogues(turns)
    got = sorted((r.place, r.edit, r.role, r.text, r.turn) for r in found.turns.collect())
    assert got == [(0, "K", "user", "Who?", 0), (1, "I", "assistant", "", None), (2, "K", "user", "Why?", 1), (3, "K", "assistant", text or "So.", 2)]
    none = repair_dialogues(turns.limit(0))
    assert none.turns.count() == none.dialogues.count() == 0
