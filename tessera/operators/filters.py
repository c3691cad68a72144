"""Projections, filters and predicates."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_equals(df: DataFrame, **criteria) -> DataFrame:
    """AND of ``column == value`` for every supplied criterion.

    Only ``None`` means "not supplied": 0, False and '' still filter.  A NULL
    column never matches.  Literal equalities push down to the Parquet scan.
    """
    conds = [F.col(c) == F.lit(v) for c, v in criteria.items() if v is not None]
    if not conds:
        return df
    return df.where(reduce(lambda a, b: a & b, conds))


def filter_compare(df: DataFrame, condition: Column | str) -> DataFrame:
    """Keep rows where ``condition`` is true; unknown (NULL) drops the row."""
    return df.where(condition)


def filter_like(df: DataFrame, column: str, pattern: str, negate: bool = False,
                case_sensitive: bool = False) -> DataFrame:
    """LIKE / NOT LIKE, case-insensitive by default; NULL values are in neither side."""
    c = F.col(column)
    cond = c.like(pattern) if case_sensitive else c.ilike(pattern)
    return df.where(~cond if negate else cond)


def flag_like(df: DataFrame, column: str, pattern: str, name: str,
              case_sensitive: bool = False) -> DataFrame:
    """Add a boolean: whether ``column`` matches the LIKE ``pattern``."""
    c = F.col(column)
    return df.withColumn(name, c.like(pattern) if case_sensitive else c.ilike(pattern))


def coordinate_rule(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Latitude in [-90, 90], longitude in [-180, 180], not both 0 (NULL when unknown)."""
    la, lo = F.col(lat), F.col(lon)
    return (la.between(-90.0, 90.0) & lo.between(-180.0, 180.0)
            & ((la != 0.0) | (lo != 0.0)))


def valid_coordinates(lat: str = "latitude", lon: str = "longitude") -> Column:
    """The coordinate rule as a boolean value; NULL coordinates are invalid."""
    return F.coalesce(coordinate_rule(lat, lon), F.lit(False))


def filter_valid_coordinates(df: DataFrame, lat: str = "latitude",
                             lon: str = "longitude") -> DataFrame:
    """Keep valid positions.  The bare rule is used, so its range comparisons
    reach the Parquet scan (a NULL result drops the row just the same)."""
    return df.where(coordinate_rule(lat, lon))


def filter_by_age(df: DataFrame, date_col: str, as_of: dt.date | dt.datetime, min_days: int,
                  status_col: str | None = None, status: str | None = None,
                  age_col: str = "age_days") -> DataFrame:
    """Rows (optionally in one status) at least ``min_days`` whole days old at ``as_of``.

    For dates the age is the calendar difference; for timestamps it is the
    number of whole elapsed 24-hour periods.
    """
    c = F.col(date_col)
    if isinstance(as_of, dt.datetime):
        age = F.floor((F.lit(as_of).cast("long") - c.cast("long")) / 86400)
    else:
        age = F.datediff(F.lit(as_of), c)
    out = df.withColumn(age_col, age)
    if status_col is not None and status is not None:
        out = out.where(F.col(status_col) == status)
    return out.where(F.col(age_col) >= min_days)
