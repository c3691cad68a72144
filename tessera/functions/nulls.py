"""NULL-counting expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_count_expr(columns: list[str], nan_is_null: bool = False) -> Column:
    """Number of NULL fields among ``columns`` in a row, as ``int``.

    With ``nan_is_null`` a floating NaN counts too (the pandas notion of
    missing); by default only SQL NULL counts.
    """
    flags = []
    for name in columns:
        c = F.col(f"`{name}`")
        flag = c.isNull()
        if nan_is_null:
            flag = flag | F.coalesce(F.isnan(c), F.lit(False))
        flags.append(flag.cast("int"))
    if not flags:
        return F.lit(0)
    return reduce(lambda a, b: a + b, flags).cast("int")
