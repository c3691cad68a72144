"""Training texts from dialogues of several speakers, one for each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.scratch import Scratch

START, END = "<|im_start|>", "<|im_end|>"
TURNS_IN_PART = 1_024


def rotate_perspectives(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", context: tuple[str, ...] = ("system",),
                        turns_in_part: int = TURNS_IN_PART) -> DataFrame:
    """Render each dialogue once for every participant, who then speaks as the assistant.

    The other speakers are users with their names; speakers in ``context`` set
    the scene for all and are no participants.  Returns ``id_col``, ``part``,
    ``participant``, ``text``, ``mask`` and ``n_turns``.  ``mask`` lists the
    ranges of characters (``start``, ``end``) that a model is to learn: the
    assistant's turns with their end mark, without their headers.

    Turns are ordered by number, then speaker and text; repeated turns stay.  A
    NULL text is empty, a missing speaker is called ``unknown``, and marks of the
    format that occur in a text are taken apart.  Dialogues of more than
    ``turns_in_part`` turns come in parts of about that many; turns of one number
    stay together.  Every part has a row for each participant of the whole
    dialogue and begins with what the context said in earlier parts.  A row
    without a dialogue id is a dialogue of its own, with a NULL id.  A dialogue in
    which only the context speaks gives no row.
    """
    def harmless(text: Column) -> Column:
        return F.replace(text, F.lit("<|"), F.lit("< |"))

    name = F.regexp_replace(F.coalesce(F.col(speaker_col), F.lit("unknown")), r"[\s<|>]+", "_")
    said = F.struct(F.col(turn_col).alias("turn"), name.alias("speaker"),
                    harmless(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    rows = turns.select(F.col(id_col).alias("id"), said.alias("said"))
    known, sets_scene = rows.where("id IS NOT NULL"), F.col("said.speaker").isin(*context)

    # Only long dialogues need more than their own group; the tables about them are small and get broadcast.
    tables = Scratch(turns.sparkSession, "chat_format")
    people = F.collect_set(F.when(~sets_scene, F.col("said.speaker"))).alias("people")
    long = tables.table(known.groupBy("id").agg(F.count("*").alias("n"), people)
                        .where(F.col("n") > turns_in_part).select("id", "people"), "long")
    before = F.sum("n").over(Window.partitionBy("long_id").orderBy("turn")) - F.col("n")
    parts = tables.table(known.join(long, "id", "left_semi").groupBy(F.col("id").alias("long_id"), F.col("said.turn").alias("turn"))
                         .agg(F.count("*").alias("n"))
                         .select("long_id", "turn", F.floor(before / turns_in_part).alias("part")), "parts")
    same_turn = (F.col("id") == F.col("long_id")) & F.col("said.turn").eqNullSafe(F.col("turn"))
    placed = known.join(parts, same_turn, "left").select("id", F.coalesce("part", F.lit(0)).alias("part"), "said")
    later = parts.select("long_id", F.col("part").alias("later")).distinct()
    scene = (known.where(sets_scene).join(parts, same_turn).drop("long_id")
             .join(later, (F.col("id") == F.col("long_id")) & (F.col("later") > F.col("part"))).select("id", "later", "said"))
    dialogues = (placed.union(scene).groupBy("id", "part").agg(F.array_sort(F.collect_list("said")).alias("turns"))
                 .join(long, "id", "left")
                 .unionByName(rows.where("id IS NULL").select("id", F.lit(0).cast("long").alias("part"), F.array("said").alias("turns")),
                              allowMissingColumns=True))

    speakers = F.coalesce("people", F.array_except(F.array_distinct(F.transform("turns", lambda t: t["speaker"])),
                                                   F.array(*map(F.lit, context)).cast("array<string>")))
    views = dialogues.select("id", "part", "turns", F.explode(speakers).alias("participant"))

    def render(turn: Column) -> Column:
        mine = turn["speaker"] == F.col("participant")
        header = (F.when(mine, F.lit("assistant")).when(turn["speaker"].isin(*context), F.lit("system"))
                  .otherwise(F.concat(F.lit("user name="), turn["speaker"])))
        return F.struct(mine.alias("mine"), F.concat(F.lit(START), header, F.lit("\n")).alias("header"),
                        F.concat(turn["text"], F.lit(END + "\n")).alias("body"))

    def add(seen: Column, turn: Column) -> Column:
        begin = seen["at"] + F.length(turn["header"])
        end = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["mine"], F.concat(seen["mask"], span))
                        .otherwise(seen["mask"]).alias("mask"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    views = views.withColumn("turns", F.transform("turns", render))
    return views.select(
        F.col("id").alias(id_col), "part", "participant",
        F.array_join(F.transform("turns", lambda t: F.concat(t["header"], t["body"])), "").alias("text"),
        F.aggregate("turns", nothing, add, lambda seen: seen["mask"]).alias("mask"),
        F.size("turns").alias("n_turns"))
