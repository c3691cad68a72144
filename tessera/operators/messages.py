"""Message-queue operators: delivery dedup, routing-key patterns, fan-out,
log-line parsing and JSON-schema style checks.  All are stateless row
operations (apart from dedup), so they run unchanged on streams."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import json as J


def one_per_message(df: DataFrame, key: str = "msg_id",
                    redelivered: str = "redelivered") -> DataFrame:
    """One row per message id: the original delivery when present, else a redelivery."""
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(redelivered)).alias("_m"))
            .select(key, "_m.*"))


def topic_regex(pattern: str) -> str:
    """Java regex for a dotted binding pattern, matched against ``'.' + key``.

    Every word is matched with its leading dot: ``*`` is exactly one word,
    ``#`` zero or more words, any other word itself.
    """
    parts = []
    for word in pattern.split("."):
        if word == "#":
            parts.append(r"(?:\.[^.]*)*")
        elif word == "*":
            parts.append(r"\.[^.]*")
        else:
            parts.append(r"\." + re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", word))
    return "^" + "".join(parts) + r"\z"


def topic_matches(routing_key: Column, patterns: list[str]) -> Column:
    dotted = F.concat(F.lit("."), routing_key)
    cond = F.lit(False)
    for p in patterns:
        cond = cond | dotted.rlike(topic_regex(p))
    return F.coalesce(cond, F.lit(False))


def route_by_topic(df: DataFrame, bindings: dict[str, list[str]], key: str = "routing_key",
                   queue: str = "queue") -> DataFrame:
    """One row per (queue, message) where any of the queue's patterns matches;
    a message is delivered once per queue; unmatched messages are dropped."""
    queues = F.array_compact(F.array(*[
        F.when(topic_matches(F.col(key), pats), F.lit(q)) for q, pats in bindings.items()]))
    return df.select(F.explode(queues).alias(queue), *df.columns)


def fan_out(df: DataFrame, subscribers: list[str], name: str = "subscriber") -> DataFrame:
    """Every subscriber receives every message."""
    return df.select(F.explode(F.array(*[F.lit(s) for s in subscribers])).alias(name),
                     *df.columns)


# A log body "[LEVEL] text": bracketed level, one space, then any text.
LOG_LINE = r"(?s)^\[([^\]]+)\] (.*)\z"


def parse_log_line(df: DataFrame, body: str = "body") -> DataFrame:
    """Split ``[LEVEL] text`` bodies into ``level`` and ``message``; others get NULLs."""
    ok = F.coalesce(F.col(body).rlike(LOG_LINE), F.lit(False))
    return df.withColumns({
        "level": F.when(ok, F.regexp_extract(body, LOG_LINE, 1)),
        "message": F.when(ok, F.regexp_extract(body, LOG_LINE, 2)),
    })


def validate_object(df: DataFrame, body: str, required: list[str],
                    string_fields: list[str], patterns: dict[str, str] | None = None,
                    enums: dict[str, list[str]] | None = None,
                    max_lengths: dict[str, int] | None = None,
                    additional: bool = False, key: str = "msg_id") -> DataFrame:
    """``(key, path, rule)`` for every violation of a flat JSON object schema.

    ``not_json`` at ``$`` when the body is not a JSON object (nothing else is
    checked then); ``required``, ``type``, ``pattern``, ``enum``,
    ``maxLength`` at ``$.<field>``; ``additionalProperties`` at ``$.<key>``
    when extra keys are not allowed.  String rules apply only to strings.
    """
    v = J.parse(F.col(body))
    obj = J.is_object(v)
    checks: list[Column] = []
    props = sorted(set(required) | set(string_fields))
    for f in required:
        checks.append(F.when(J.type_of(v, f"$.{f}").isNull(),
                             F.struct(F.lit(f"$.{f}").alias("path"), F.lit("required").alias("rule"))))
    for f in string_fields:
        t = J.type_of(v, f"$.{f}")
        checks.append(F.when(t.isNotNull() & (t != "STRING"),
                             F.struct(F.lit(f"$.{f}").alias("path"), F.lit("type").alias("rule"))))
    for f, rx in (patterns or {}).items():
        s = J.string_at(v, f"$.{f}")
        checks.append(F.when(~s.rlike(rx),
                             F.struct(F.lit(f"$.{f}").alias("path"), F.lit("pattern").alias("rule"))))
    for f, allowed in (enums or {}).items():
        s = J.string_at(v, f"$.{f}")
        checks.append(F.when(~s.isin(allowed),
                             F.struct(F.lit(f"$.{f}").alias("path"), F.lit("enum").alias("rule"))))
    for f, n in (max_lengths or {}).items():
        s = J.string_at(v, f"$.{f}")
        checks.append(F.when(F.length(s) > n,
                             F.struct(F.lit(f"$.{f}").alias("path"), F.lit("maxLength").alias("rule"))))
    found = F.array_compact(F.array(*checks))
    if not additional:
        extra = F.array_except(F.coalesce(F.json_object_keys(F.col(body)),
                                          F.array().cast("array<string>")),
                               F.array(*[F.lit(p) for p in props]))
        found = F.concat(found, F.transform(extra, lambda k: F.struct(
            F.concat(F.lit("$."), k).alias("path"), F.lit("additionalProperties").alias("rule"))))
    not_json = F.array(F.struct(F.lit("$").alias("path"), F.lit("not_json").alias("rule")))
    return (df.select(F.col(key), F.explode(F.when(obj, found).otherwise(not_json)).alias("v"))
            .select(key, "v.path", "v.rule").distinct())
