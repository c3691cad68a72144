"""Loading and merging snapshots: blank handling, recoding, first-wins inserts,
last-wins upserts, dimension get-or-create, audits, updates and deletes.

Every operator takes the current snapshot and returns the next one; nothing is
updated in place, so the input stays readable while the output is written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_null as blank_expr
from tessera.operators.ordering import number_rows


def blank_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Trim Unicode white space from ``columns``; an empty result becomes NULL."""
    return df.withColumns({c: blank_expr(c) for c in columns})


def recode_values(df: DataFrame, mappings: dict[str, dict[str, str]]) -> DataFrame:
    """Replace listed values per column (exact match); other values pass through."""
    out = {}
    for col, mapping in mappings.items():
        expr = None
        for src, dst in mapping.items():
            expr = (F.when(F.col(col) == src, F.lit(dst)) if expr is None
                    else expr.when(F.col(col) == src, F.lit(dst)))
        out[col] = expr.otherwise(F.col(col)) if expr is not None else F.col(col)
    return df.withColumns(out)


def composite_key(columns: list[str], constants: list[str] | None = None,
                  sep: str = "|") -> Column:
    """Pipe-joined text key of ``columns`` plus constant parts, without NULLs
    (for display; joins use the columns themselves)."""
    parts = [F.col(c) for c in columns] + [F.lit(x) for x in constants or []]
    return F.concat_ws(sep, *parts)


def first_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the smallest ``order`` per key (partial aggregation, skew safe)."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.min_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*key, "_r.*"))


def last_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key (later writes win)."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_r"))
            .select(*key, "_r.*"))


def last_write_wins(log: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Current value per primary key when every repeated write replaces the last."""
    return last_per_key(log, key, order)


def max_value(df: DataFrame, column: str, default: int = 0) -> int:
    """Largest value of an integer column (one scalar to the driver)."""
    value = df.agg(F.max(column)).first()[0]
    return default if value is None else int(value)


def assign_ids(df: DataFrame, order: list[Column], start: int, id_col: str = "id") -> DataFrame:
    """Dense ids ``start, start+1, ...`` under ``order``, computed partition-parallel."""
    return number_rows(df, order, name=id_col, start=start)


def insert_new(target: DataFrame, incoming: DataFrame, key: list[str], order: list[str],
               id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Add incoming rows whose key is absent from the target; the first
    occurrence in ``order`` wins and existing rows stay untouched.

    Returns ``(snapshot, inserted)`` where ``inserted`` has the new ids and the
    ``order`` columns, so callers can audit which lines went in.
    """
    firsts = first_per_key(incoming, key, order)
    fresh = firsts.join(target.select(*key).distinct(), on=key, how="left_anti")
    start = max_value(target, id_col) + 1
    inserted = assign_ids(fresh, [F.col(c) for c in order], start, id_col)
    snapshot = target.unionByName(inserted.select(*target.columns))
    return snapshot, inserted


def extend_dimension(dim: DataFrame, names: DataFrame, id_col: str = "id",
                     name_col: str = "name", new_flag: str = "is_new") -> DataFrame:
    """Get-or-create: names absent from the dimension get ids after its maximum,
    in ascending binary order of the name; existing rows keep their ids."""
    fresh = (names.select(F.col(name_col)).where(F.col(name_col).isNotNull()).distinct()
             .join(dim.select(name_col), on=name_col, how="left_anti"))
    start = max_value(dim, id_col) + 1
    added = assign_ids(fresh, [F.col(name_col)], start, id_col)
    return (dim.select(id_col, name_col).withColumn(new_flag, F.lit(False))
            .unionByName(added.select(id_col, name_col).withColumn(new_flag, F.lit(True))))


def update_by_key(target: DataFrame, changes: DataFrame, key: list[str], columns: list[str],
                  flag: str = "updated") -> DataFrame:
    """Set ``columns`` from ``changes`` on rows with a matching key; never inserts.

    A matched-flag join (not ``coalesce``) so a change can set a value to NULL.
    ``changes`` must hold at most one row per key.
    """
    ch = changes.select(*key, *[F.col(c).alias(f"_new_{c}") for c in columns]) \
        .withColumn("_matched", F.lit(True))
    joined = target.join(ch, on=key, how="left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    out = joined.withColumns({c: F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c))
                              for c in columns})
    return out.withColumn(flag, matched).select(*target.columns, flag)


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is NULL stay."""
    return target.where(~F.coalesce(condition, F.lit(False)))


def delete_cascade(parent: DataFrame, children: list[tuple[DataFrame, list[str]]],
                   condition: Column, parent_key: list[str]) -> list[DataFrame]:
    """Delete parents matching ``condition`` and every child row that loses its parent.

    ``children`` pairs each child table with its foreign-key columns, which
    reference ``parent_key`` positionally.  A child stays if a remaining parent
    has the same key.
    """
    out = [delete_where(parent, condition)]
    doomed = (parent.where(F.coalesce(condition, F.lit(False))).select(*parent_key)
              .join(out[0].select(*parent_key), parent_key, "left_anti"))
    for child, fk in children:
        keys = doomed.select(*[F.col(p).alias(c) for p, c in zip(parent_key, fk)])
        out.append(child.join(keys, on=fk, how="left_anti"))
    return out


def load_audit(outcomes: DataFrame, file_col: str, outcome_col: str,
               outcomes_list: list[str], read_name: str = "rows_read") -> DataFrame:
    """Per file and overall (file NULL): lines read and lines per outcome."""
    aggs = [F.count(F.lit(1)).alias(read_name)] + [
        F.count_if(F.col(outcome_col) == o).alias(o) for o in outcomes_list]
    return outcomes.rollup(file_col).agg(*aggs)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def upsert(target: DataFrame, incoming: DataFrame, key: list[str], order: list[str],
           id_col: str = "id", action: str = "action") -> DataFrame:
    """Insert new keys and replace existing ones; the last incoming row per key
    (by ``order``) wins.  Every target row with a replaced key keeps its id and
    takes the incoming values (``update``); new keys get ids after the target's
    maximum in ``order`` of their winning row (``insert``); other target rows
    stay (``unchanged``)."""
    value_cols = [c for c in target.columns if c != id_col and c not in key]
    winners = last_per_key(incoming.select(*key, *order, *value_cols), key, order)
    keys = target.select(*key).distinct()
    replaced = (target.select(id_col, *key).join(winners.drop(*order), key, "inner")
                .withColumn(action, F.lit("update")))
    unchanged = (target.join(winners.select(*key), key, "left_anti")
                 .withColumn(action, F.lit("unchanged")))
    fresh = winners.join(keys, key, "left_anti")
    inserted = (assign_ids(fresh, [F.col(c) for c in order], max_value(target, id_col) + 1, id_col)
                .withColumn(action, F.lit("insert")))
    columns = [*target.columns, action]
    return union_all([d.select(*columns) for d in (unchanged, replaced, inserted)])
