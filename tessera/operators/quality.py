"""Profiling and validation: row counts, NULL profiles, required fields, constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.nulls import null_count_expr


def null_count_by_row(df: DataFrame, nan_is_null: bool = False,
                      name: str = "null_count") -> DataFrame:
    """Append the number of NULL fields in each row (NaN only with ``nan_is_null``)."""
    return df.withColumn(name, null_count_expr(df.columns, nan_is_null))


def null_count_histogram(df: DataFrame, nan_is_null: bool = False) -> DataFrame:
    """``(null_count, rows)``: how many rows have 0, 1, 2, ... NULL fields.

    One scan with a map-side partial count; at most ``len(columns) + 1`` groups
    ever reach the final aggregate, so the shuffle is tiny whatever the size
    of the table.
    """
    return (df.select(null_count_expr(df.columns, nan_is_null).alias("null_count"))
            .groupBy("null_count")
            .agg(F.count(F.lit(1)).alias("rows")))


def null_count_by_column(df: DataFrame) -> DataFrame:
    """``(column_name, null_count)`` for every column with at least one NULL.

    All columns are profiled in one aggregate (one scan), then unpivoted.
    Sorted by count descending, then name.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    counts = df.agg(*[
        F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns
    ])
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    return (stacked.where(F.col("null_count") > 0)
            .orderBy(F.col("null_count").desc(), F.col("column_name")))


def missing_fields(columns: list[str]) -> Column:
    """Array of the names of ``columns`` that are NULL in the row (empty when none)."""
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNull(), F.lit(c)) for c in columns
    ]))


def over_length_fields(limits: dict[str, int]) -> Column:
    """Array of the names of columns whose text is longer than its limit."""
    return F.array_compact(F.array(*[
        F.when(F.length(F.col(c)) > n, F.lit(c)) for c, n in limits.items()
    ]))


def check_required(df: DataFrame, required: list[str],
                   limits: dict[str, int] | None = None,
                   reason: str = "reason") -> DataFrame:
    """Add ``reason``: ``missing_field`` if a required column is NULL, else
    ``too_long`` if a value exceeds its length limit, else NULL (accepted)."""
    limits = limits or {}
    missing = F.exists(F.array(*[F.col(c).isNull() for c in required]), lambda x: x) \
        if required else F.lit(False)
    too_long = reduce(lambda a, b: a | b,
                      [F.coalesce(F.length(F.col(c)) > n, F.lit(False))
                       for c, n in limits.items()],
                      F.lit(False))
    return df.withColumn(
        reason,
        F.when(missing, F.lit("missing_field")).when(too_long, F.lit("too_long")))


def check_constraints(df: DataFrame, key: str,
                      unique: list[str] | None = None,
                      not_null: list[str] | None = None,
                      enums: dict[str, list[str]] | None = None,
                      max_lengths: dict[str, int] | None = None) -> DataFrame:
    """``(key, rule)`` for every declared rule a row breaks.

    Rules: ``duplicate_<col>`` (value occurs in more than one row),
    ``<col>_enum`` (value outside the allowed list), ``too_long`` and
    ``not_null``.  Duplicates are found with a grouped count joined back on
    the column, so no group is ever collected in one place.
    """
    parts: list[DataFrame] = []
    for col in unique or []:
        dup_values = (df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).select(col))
        parts.append(df.join(dup_values, on=col, how="left_semi")
                     .select(F.col(key), F.lit(f"duplicate_{col}").alias("rule")))
    checks: list[tuple[str, Column]] = []
    for col, allowed in (enums or {}).items():
        checks.append((f"{col}_enum", ~F.coalesce(F.col(col).isin(allowed), F.lit(False))))
    if max_lengths:
        checks.append(("too_long", reduce(lambda a, b: a | b, [
            F.coalesce(F.length(F.col(c)) > n, F.lit(False)) for c, n in max_lengths.items()])))
    if not_null:
        checks.append(("not_null", reduce(lambda a, b: a | b,
                                          [F.col(c).isNull() for c in not_null])))
    if checks:
        rules = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
        parts.append(df.select(F.col(key), F.explode(rules).alias("rule")))
    return reduce(DataFrame.unionByName, parts)


# One lower-case UUID: 8-4-4-4-12 hexadecimal digits with hyphens.
UUID_LINE = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def find_invalid_ids(lines: DataFrame, pattern: str = UUID_LINE, line: str = "line") -> DataFrame:
    """Lines (with their file and number) that are not exactly one id; a NULL line is invalid."""
    return lines.where(~F.coalesce(F.col(line).rlike(pattern), F.lit(False)))


# The first field of a comma-separated line, in double quotes or not, and the comma behind it.
FIRST_FIELD = r'(?s)^("(?:[^"]|"")*"|[^,]*)(,|\z)'


def check_id_files(lines: DataFrame, pattern: str = UUID_LINE, file_col: str = "file_name",
                   line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Per file, what its first row holds: ``match`` for a single id, ``no match``
    for another single value, ``multiple columns`` for anything but one field.

    Quotes around a field don't belong to its value and may enclose commas; an
    empty line has no field.
    """
    first = lines.groupBy(file_col).agg(F.min_by(F.col(line), F.col(line_no)).alias("first_row"))
    row = F.coalesce(F.col("first_row"), F.lit(""))
    field = F.regexp_extract(row, FIRST_FIELD, 1)
    single = (F.length(field) == F.length(row)) & (row != "")
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.replace(F.regexp_replace(field, '^"|"$', ""), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return first.select(file_col, "first_row", F.when(~single, "multiple columns")
                        .when(value.rlike(pattern), "match").otherwise("no match").alias("result"))
