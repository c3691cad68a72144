"""Broken dialogues, turned into user-assistant exchanges by the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tessera.sources.scratch import Scratch

TURNS_IN_STRETCH = 16
DELETE, INSERT, KEEP, REROLE = "DIKR"  # in the order of their search
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
CUT_OFF = 1
BLANK = r"^[\x20\x09-\x0D]*\z"
FINISHED = r"[.!?][\x20\x09-\x0D]*\z"

START = ""
NEXT = {START: "u", "s": "u", "u": "a", "a": "u"}
MUST_GO = "x"


class Repair(NamedTuple):
    """``turns`` has the edited turns, ``dialogues`` a row for each dialogue."""
    turns: DataFrame
    dialogues: DataFrame


def search(turns: str, after: dict[str, tuple[int, str, str]] | None) -> dict[str, tuple[int, str, str]]:
    """The cheapest edits of a stretch of turns, for each role that can come before it.

    ``after`` is what this function found for the next stretch; without one the
    dialogue ends here.  Returns the cost to the end of the dialogue, the edits of
    this stretch and the role of its last turn.  The search goes deep first, in the
    order of ``DIKR``, and raises its bound on the cost until a path is found, which
    is then the first of the cheapest.
    """
    ends = {role: found[0] for role, found in after.items()} if after else {START: 0, "a": 0}
    least = [min(ends.values())]
    for turn in reversed(turns):
        least.append(least[-1] + (COSTS[DELETE] if turn == MUST_GO else CUT_OFF if turn.isupper() else 0))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def options(at: int, role: str) -> Iterator[tuple[str, int, str, int]]:
        here = at < len(turns)
        if here:
            yield DELETE, at + 1, role, COSTS[DELETE]
        if here or not after:
            yield INSERT, at, NEXT[role], COSTS[INSERT]
        if here and turns[at] != MUST_GO:
            own, extra = turns[at].lower(), CUT_OFF if turns[at].isupper() else 0
            if own == NEXT[role] or (own, role) == ("s", START):
                yield KEEP, at + 1, own, COSTS[KEEP] + extra
            yield REROLE, at + 1, NEXT[role], COSTS[REROLE] + extra

    def edits(at: int, role: str, budget: int) -> tuple[str, str] | None:
        if least[at] > budget or failed.get((at, role), -1) >= budget:
            return None
        if at == len(turns) and ends.get(role, budget + 1) <= budget:
            return "", role
        for edit, then, new_role, cost in options(at, role):
            rest = edits(then, new_role, budget - cost)
            if rest:
                return edit + rest[0], rest[1]
        failed[at, role] = budget
        return None

    found = {}
    for role in NEXT:
        bound = least[0]
        while not (path := edits(0, role, bound)):
            bound += 1
        found[role] = (bound, *path)
    return found


@lru_cache(100_000)
def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits of a whole dialogue; of the cheapest, those that come first in the alphabet.

    Each turn is given as a letter: the initial of its role (``o`` for roles other
    than system, user and assistant), a capital if its text is cut off, or ``x`` if
    it must go.  Long dialogues are searched in stretches from their end, whose
    costs bound the search of those before.
    """
    stretches, after = [], None
    for i in range((max(len(turns), 1) - 1) // TURNS_IN_STRETCH, -1, -1):
        after = search(turns[i * TURNS_IN_STRETCH:(i + 1) * TURNS_IN_STRETCH], after)
        stretches.append(after)
    role, audit = START, []
    for stretch in reversed(stretches):
        _, part, role = stretch[role]
        audit.append(part)
    return stretches[-1][START][0], "".join(audit)


@pandas_udf(T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                          T.StructField("at", T.ArrayType(T.IntegerType())), T.StructField("roles", T.StringType())]))
def find_edits(dialogues: pd.Series) -> pd.DataFrame:
    """The edits of each dialogue, the turn that each takes and the initial of the role that comes of it."""
    out = []
    for turns in dialogues:
        cost, audit = cheapest_edits(turns)
        at, role, taken, roles = 0, START, [], []
        for edit in audit:
            taken.append(None if edit == INSERT else at)
            if edit != DELETE:
                role = turns[at].lower() if edit == KEEP else NEXT[role]
            roles.append("-" if edit in (DELETE, KEEP) else role)
            at += edit != INSERT
        out.append((cost, audit, taken, "".join(roles)))
    return pd.DataFrame(out, columns=["cost", "audit", "at", "roles"])


def repair_dialogues(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                     text_col: str = "text") -> Repair:
    """Edit dialogues until an optional system turn and pairs of user and assistant are left, or nothing.

    Each turn's first fault counts: ``blank``, ``duplicate`` (role and text came
    before) or ``truncated`` (the text does not end in ``.``, ``!`` or ``?``).  A
    turn may be kept (K, free), given to the user or the assistant (R, 2) or deleted
    (D, 3), which blank ones and duplicates must be; a truncated turn that stays
    costs 1; an empty turn may be inserted anywhere (I, 2).

    ``turns`` of the result: ``id_col``, ``place`` from 0, ``edit``, ``turn_col``,
    ``role_col``, ``text_col`` and ``fault``; deleted turns are there, with their
    old role.  ``dialogues``: ``id_col``, ``gaps`` (numbers missing between the
    first and the last turn), counts of the three faults, ``illegal`` (neighbours
    whose roles cannot follow each other), ``cost`` and ``audit``, all edits in order.

    Turns come by number (NULL first), then role and text.  A NULL role is a blank
    one, a NULL text is blank.  Turns without a dialogue id form one dialogue.  Other
    columns are ignored; no rows give no rows.  Only a letter for each turn meets
    the rest of its dialogue in the search; texts stay apart.
    """
    tables = Scratch(turns.sparkSession, "dialogue_repair")
    role, text = F.coalesce(role_col, F.lit(" ")), F.coalesce(text_col, F.lit(""))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))

    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn"))
    order = Window.partitionBy("id").orderBy("turn", "role", "text", "seen")
    fault = (F.when(F.col("text").rlike(BLANK), "blank").when(F.col("seen") > 1, "duplicate")
             .when(~F.col("text").rlike(FINISHED), "truncated"))
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(order)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    rows = tables.table(
        rows.withColumn("seen", seen).withColumn("fault", fault)
        .select("id", (F.row_number().over(order) - 1).alias("at"), "turn", "role", "text", "fault",
                F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(known))
                .otherwise(known).alias("letter"),
                (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("illegal"),
                (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order))).alias("new_turn")), "rows")

    letters = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "letter"))), lambda x: x["letter"]), "")
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    dialogues = (rows.groupBy("id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"), letters.alias("letters")).withColumn("edits", find_edits("letters")))
    dialogues = tables.table(dialogues.select("*", "edits.*").drop("edits", "letters"), "dialogues")

    steps = F.arrays_zip(F.split("audit", "").alias("edit"), "at", F.split("roles", "").alias("role"))
    steps = dialogues.select("id", F.posexplode(steps).alias("place", "step")).where("step.edit <> ''").alias("s")
    new_role = F.when(F.col("step.role") == "u", "user").when(F.col("step.role") == "a", "assistant").otherwise(F.col("r.role"))
    edited = steps.join(rows.alias("r"), F.col("s.id").eqNullSafe(F.col("r.id")) & (F.col("step.at") == F.col("r.at")), "left").select(
        F.col("s.id").alias(id_col), "place", "step.edit", F.col("r.turn").alias(turn_col), new_role.alias(role_col),
        F.coalesce("r.text", F.lit("")).alias(text_col), "fault")
    return Repair(edited, dialogues.drop("at", "roles").withColumnRenamed("id", id_col))
