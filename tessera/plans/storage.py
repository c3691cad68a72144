"""Jobs over a storage bucket listing: landing-file manifests, purge lists,
document-corpus inventories and safe file names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import extract
from tessera.sources.tables import read_table

LANDING_PREFIX = "landing/"
TMP_MARKER = "_tmp_"
CORPUS_PREFIX = "corpora/"


def objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows, one per (bucket, key)."""
    return read_table(spark, tables_dir, "object_listing").dropDuplicates(["bucket", "key"])


def file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (bucket, table): the files of keys with exactly three path parts."""
    return extract.file_manifest(objects(spark, tables_dir))


def purge_candidates(spark: SparkSession, tables_dir: str, prefix: str = LANDING_PREFIX,
                     exclude: str = TMP_MARKER) -> DataFrame:
    """Non-empty objects under ``prefix`` whose key lacks ``exclude``; nothing is deleted."""
    return extract.select_objects(objects(spark, tables_dir), prefix, exclude)


def corpus_inventory(spark: SparkSession, tables_dir: str,
                     prefix: str = CORPUS_PREFIX) -> DataFrame:
    """Per (bucket, corpus): file count and sorted file ids (last path segments)."""
    return extract.corpus_inventory(objects(spark, tables_dir), prefix)


def object_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Safe file name of every object (folder markers excluded)."""
    df = objects(spark, tables_dir).where(~F.col("key").endswith("/"))
    return df.select("bucket", "key", extract.safe_file_name(F.col("key")).alias("name"))


# DuckDB SQL stating what each job returns, used by the tests.
_OBJECTS = "o AS (SELECT DISTINCT ON (bucket, key) * FROM object_listing)"

FILE_MANIFEST_SQL = f"""
WITH {_OBJECTS},
f AS (SELECT bucket, string_split(key, '/')[2] AS table_name,
             's3://' || bucket || '/' || key AS uri, size
      FROM o WHERE len(string_split(key, '/')) = 3)
SELECT bucket, table_name, COUNT(*) AS file_count, SUM(size) AS total_bytes,
       list({{'uri': uri, 'size': size}} ORDER BY uri) AS files
FROM f GROUP BY bucket, table_name
"""

PURGE_CANDIDATES_SQL = f"""
WITH {_OBJECTS}
SELECT bucket, key AS path, 's3://' || bucket || '/' || key AS uri, size
FROM o WHERE size > 0 AND starts_with(key, 'landing/') AND NOT contains(key, '_tmp_')
"""

CORPUS_INVENTORY_SQL = f"""
WITH {_OBJECTS},
f AS (SELECT bucket, string_split(key, '/')[2] AS corpus, string_split(key, '/')[-1] AS file_id
      FROM o WHERE starts_with(key, 'corpora/') AND len(string_split(key, '/')) >= 3
        AND NOT ends_with(key, '/'))
SELECT bucket, corpus, COUNT(*) AS file_count, list(file_id ORDER BY file_id) AS file_ids
FROM f GROUP BY bucket, corpus
"""

OBJECT_FILE_NAMES_SQL = f"""
WITH {_OBJECTS}
SELECT bucket, key, regexp_replace(string_split(key, '/')[-1], '[^a-zA-Z0-9_-]', '_', 'g') AS name
FROM o WHERE NOT ends_with(key, '/')
"""
