"""Text expressions: Unicode-aware trimming, blank handling, tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space (Java regex binary property); Spark's trim() removes only ' '.
UNICODE_SPACE = r"\p{IsWhite_Space}"
_EDGE_SPACE = rf"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"

# Word tokens: runs of two or more Unicode letters, digits or underscores.
WORD_TOKEN = r"[\p{L}\p{N}_]{2,}"


def utrim(c: Column | str) -> Column:
    """Strip leading and trailing Unicode white space (tabs, NBSP, ... included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when nothing but white space remains."""
    t = utrim(c)
    return F.when(F.length(t) > 0, t)


def word_tokens(c: Column | str) -> Column:
    """Array of lower-cased word tokens of a text (empty for NULL)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.regexp_extract_all(F.lower(col), F.lit(WORD_TOKEN), 0),
                      F.array().cast("array<string>"))


def utc_datetime_text(c: Column | str) -> Column:
    """An instant as UTC ``yyyy-MM-dd HH:mm:ss`` text, whatever the session zone.

    Built from the epoch: the UTC day and the seconds into it, so no zone
    rules (and no daylight-saving gap) are involved.
    """
    col = F.col(c) if isinstance(c, str) else c
    micros = F.unix_micros(col)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    secs = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(1_000_000)).cast("int")

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")
    date = F.date_add(F.lit("1970-01-01").cast("date"), day).cast("string")
    clock = F.concat_ws(":", two(F.floor(secs / 3600)), two(F.floor(F.pmod(secs, F.lit(3600)) / 60)),
                        two(F.pmod(secs, F.lit(60))))
    return F.concat(date, F.lit(" "), clock)
