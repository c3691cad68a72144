"""JSON expressions on text columns via Spark's VARIANT type.

``try_variant_get`` would coerce ``"1"`` to 1, so exact JSON types are read
from ``schema_of_variant`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def parse(body: Column | str) -> Column:
    """Parsed VARIANT, NULL for NULL, malformed or truncated JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def type_of(v: Column, path: str = "$") -> Column:
    """JSON type name at ``path`` (``OBJECT<...>``, ``STRING``, ``BIGINT``, ``VOID`` for
    JSON null); NULL when the path is missing."""
    node = v if path == "$" else F.try_variant_get(v, path, "variant")
    return F.schema_of_variant(node)


def is_object(v: Column) -> Column:
    return F.coalesce(type_of(v).startswith("OBJECT"), F.lit(False))


def is_string(v: Column, path: str) -> Column:
    return F.coalesce(type_of(v, path) == "STRING", F.lit(False))


def is_integer(v: Column, path: str) -> Column:
    """True for a JSON integer that fits in 64 bits (no fraction, no exponent)."""
    return F.coalesce(type_of(v, path).isin(INTEGER_TYPES), F.lit(False))


def string_at(v: Column, path: str) -> Column:
    """The JSON string at ``path``; NULL when missing or not a string."""
    return F.when(is_string(v, path), F.try_variant_get(v, path, "string"))


def integer_at(v: Column, path: str) -> Column:
    return F.when(is_integer(v, path), F.try_variant_get(v, path, "bigint"))


def text_at(v: Column, path: str) -> Column:
    """Scalar at ``path`` as text (numbers in their JSON digits); NULL for missing,
    JSON null, objects and arrays."""
    t = type_of(v, path)
    scalar = ~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID"))
    return F.when(F.coalesce(scalar, F.lit(False)), F.try_variant_get(v, path, "string"))


def json_paths(body: Column | str, paths: dict[str, str], default: str | None = None) -> dict:
    """``{name: value at path or default}`` for a JSON text column; a body that is
    not a JSON object gives the default everywhere."""
    v = parse(body)
    obj = is_object(v)
    return {name: F.coalesce(F.when(obj, text_at(v, path)), F.lit(default))
            for name, path in paths.items()}


def quote_numbers(body: str) -> Column:
    """JSON text with its numbers made strings, so that parsing keeps them as written (``1.50``, ``1e3``)."""
    strings_and_numbers = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'
    marked = F.regexp_replace(body, strings_and_numbers, "$1\x01$2\x01")  # JSON holds no such character itself
    return F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))
