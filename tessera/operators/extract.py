"""String, path, date and nested-document extraction operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import utrim

# Characters allowed in a file name; everything else becomes '_'.
UNSAFE_NAME_CHARS = r"[^a-zA-Z0-9_-]"


def s3_uri(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def path_parts(key: Column) -> Column:
    """Key split on '/', empty parts kept (so a trailing '/' adds an empty part)."""
    return F.split(key, "/", -1)


def file_manifest(listing: DataFrame) -> DataFrame:
    """Objects whose key has exactly three parts, grouped by (bucket, middle part).

    ``files`` is the sorted list of (uri, size).  Each group's list is built by
    a partial-plus-final ``collect_list``; only the group's own row holds it.
    """
    parts = path_parts(F.col("key"))
    files = (listing.where(F.size(parts) == 3)
             .select("bucket", F.element_at(parts, 2).alias("table_name"),
                     s3_uri(F.col("bucket"), F.col("key")).alias("uri"), "size"))
    return (files.groupBy("bucket", "table_name")
            .agg(F.count(F.lit(1)).alias("file_count"), F.sum("size").alias("total_bytes"),
                 F.sort_array(F.collect_list(F.struct("uri", "size"))).alias("files")))


def select_objects(listing: DataFrame, prefix: str, exclude: str | None) -> DataFrame:
    """Non-empty objects under a prefix, minus keys containing ``exclude``.

    ``startswith`` pushes down to the Parquet scan as a string-prefix filter.
    """
    cond = (F.col("size") > 0) & F.col("key").startswith(prefix)
    if exclude:
        cond = cond & ~F.col("key").contains(exclude)
    return listing.where(cond).select(
        "bucket", F.col("key").alias("path"), s3_uri(F.col("bucket"), F.col("key")).alias("uri"),
        "size")


def corpus_inventory(listing: DataFrame, prefix: str) -> DataFrame:
    parts = path_parts(F.col("key"))
    files = (listing.where(F.col("key").startswith(prefix) & (F.size(parts) >= 3)
                           & ~F.col("key").endswith("/"))
             .select("bucket", F.element_at(parts, 2).alias("corpus"),
                     F.element_at(parts, -1).alias("file_id")))
    return (files.groupBy("bucket", "corpus")
            .agg(F.count(F.lit(1)).alias("file_count"),
                 F.sort_array(F.collect_list("file_id")).alias("file_ids")))


def safe_file_name(path: Column) -> Column:
    """Last path segment with each disallowed code point replaced by '_'."""
    return F.regexp_replace(F.substring_index(path, "/", -1), UNSAFE_NAME_CHARS, "_")


def time_buckets(df: DataFrame, ts: str, hour: str = "report_hour",
                 date: str = "report_date") -> DataFrame:
    """Add ``yyyy-MM-dd HH:00:00`` and ``yyyy-MM-dd`` text buckets of a timestamp."""
    return df.withColumns({hour: F.date_format(ts, "yyyy-MM-dd HH:00:00"),
                           date: F.date_format(ts, "yyyy-MM-dd")})


def index_actions(df: DataFrame, action: str, id_col: str, fields: dict[str, str],
                  list_field: tuple[str, str] | None = None) -> DataFrame:
    """Search-index batch records: ``type`` (``add`` or ``delete``), ``id`` and,
    for adds, the named fields; ``list_field`` = (name, array column) is joined
    by single spaces, NULL elements skipped."""
    cols = [F.lit(action).alias("type"), F.col(id_col).alias("id")]
    if action == "add":
        for name, col in fields.items():
            cols.append(F.col(col).alias(name))
        if list_field is not None:
            name, col = list_field
            cols.insert(3, F.array_join(F.col(col), " ").alias(name))
    return df.select(*cols)


# Hosts whose links name a file by its id.
FILE_HOSTS = ["docs.google.com", "drive.google.com"]
DRIVE_CANONICAL = "https://drive.google.com/file/d/%s/view"
BUCKET_SCHEME = "gs://"


def normalize_source_uris(df: DataFrame, column: str) -> DataFrame:
    """Add ``file_id``, ``normalized`` and ``status``: document and drive links
    become the canonical drive form (``converted``, or ``valid`` when already
    canonical), bucket paths pass through (``valid``), anything else is
    ``invalid`` with a NULL ``normalized``.

    On a host of files, the id is the part of the path behind ``d``, or else the
    parameter ``id``.  White space around a link doesn't belong to it.
    """
    c = utrim(F.col(column))
    parts = F.split(F.try_parse_url(c, F.lit("PATH")), "/")
    behind = F.get(parts, F.array_position(parts, "d").cast("int"))
    named = F.when(F.array_contains(parts, "d"), behind).otherwise(F.try_parse_url(c, F.lit("QUERY"), F.lit("id")))
    file_id = F.when(F.try_parse_url(c, F.lit("HOST")).isin(FILE_HOSTS), F.nullif(named, F.lit("")))
    canonical = F.format_string(DRIVE_CANONICAL, file_id)
    is_bucket = F.coalesce(c.startswith(BUCKET_SCHEME), F.lit(False))
    normalized = F.when(file_id.isNotNull(), canonical).when(is_bucket, c)
    status = (F.when(file_id.isNotNull() & (canonical != c), "converted")
              .when(normalized.isNotNull(), "valid").otherwise("invalid"))
    return df.withColumns({"file_id": file_id, "normalized": normalized, "status": status})


def find_documents(df: DataFrame, json_col: str, selector: dict, fields: list[str],
                   key: str | None = None) -> DataFrame:
    """Schemaless selector over JSON text: rows whose document is an object with
    every ``selector`` field equal to the given value, exactly typed (a string
    matches only a JSON string, a number only a JSON number, a boolean only a
    JSON boolean); a missing field or malformed JSON does not match.  Returns
    ``key`` (when given) and each of ``fields`` as text, NULL when missing."""
    from tessera.functions import json as J
    v = J.parse(F.col(json_col))
    cond = J.is_object(v)
    for name, want in selector.items():
        path = f"$.{name}"
        if isinstance(want, bool):
            hit = (J.type_of(v, path) == "BOOLEAN") & (F.try_variant_get(v, path, "boolean") == want)
        elif isinstance(want, (int, float)):
            t = J.type_of(v, path)
            hit = ((t.isin(J.INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"))
                   & (F.try_variant_get(v, path, "double") == float(want)))
        else:
            hit = J.string_at(v, path) == want
        cond = cond & F.coalesce(hit, F.lit(False))
    out = [F.col(key)] if key else []
    return df.where(cond).select(*out, *[J.text_at(v, f"$.{f}").alias(f) for f in fields])
