"""Medical vocabulary and concept loads: checked, first-wins inserts into the
vocabulary table, last-wins upserts into the concept table, audits, dimension
get-or-create and lookups.

The jobs take already parsed feed lines ``(file_name, line_no, fields...)``;
:func:`tessera.sources.files.read_feed` produces them from a folder of
tab-separated latin-1 files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import blank_to_null
from tessera.operators import load, quality
from tessera.operators.ordering import with_previous
from tessera.session import new_run_dir
from tessera.sources import sinks
from tessera.sources.files import read_feed
from tessera.sources.tables import read_table

VOCAB_FIELDS = ["ref", "name", "url", "version", "description", "status"]
# Maximum lengths of the vocabulary table's columns.
VOCAB_LIMITS = {"ref": 20, "name": 255, "url": 255, "version": 100, "description": 500,
                "status": 1}
VOCAB_STATUSES = ["A", "I"]
LINE_KEY = ["file_name", "line_no"]

CONCEPT_KEY = ["pxordx", "code_type", "code", "concept_id", "vocabulary_id", "domain_id"]
CONCEPT_ATTRS = [
    "old_pxordx", "concept_class_id", "track", "standard_concept", "code_with_periods",
    "code_scheme", "long_description", "short_description", "code_status", "code_change",
    "code_change_year", "code_planned_type", "code_billing_status", "code_cms_claim_status",
    "sex_code", "anatomy_or_condition", "pl_condition_class_code1",
    "pl_condition_class_description1", "pl_condition_class_code2",
    "pl_condition_class_description2", "pl_condition_class_code3",
    "pl_condition_class_description3", "poa_code_status", "poa_code_change",
    "poa_code_change_year", "valid_start_date", "valid_end_date", "invalid_reason",
]
# Flag recoding applied to incoming concepts.
CONCEPT_RECODES = {
    "standard_concept": {"Standard": "S", "Non-standard": "N"},
    "invalid_reason": {"Valid": "V", "Invalid": "I"},
}


# ---------------------------------------------------------------- vocabulary

def checked_vocab_lines(feed: DataFrame) -> DataFrame:
    """Distinct feed lines, trimmed, with ``reason`` (NULL when accepted)."""
    lines = feed.dropDuplicates(LINE_KEY).select(*LINE_KEY, *VOCAB_FIELDS)
    lines = load.blank_to_null(lines, VOCAB_FIELDS)
    return quality.check_required(lines, VOCAB_FIELDS, VOCAB_LIMITS)


def load_vocabulary_lines(feed: DataFrame, table: DataFrame) -> dict[str, DataFrame]:
    """Insert accepted feed lines whose ref is new; first occurrence wins.

    Returns ``snapshot`` (the next table), ``rejects`` and ``audit``.
    """
    checked = checked_vocab_lines(feed)
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    snapshot, inserted = load.insert_new(table, accepted, key=["ref"], order=LINE_KEY)
    rejects = checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")
    outcome = (checked.join(inserted.select(*LINE_KEY).withColumn("_ins", F.lit(True)),
                            on=LINE_KEY, how="left")
               .withColumn("outcome",
                           F.when(F.col("reason").isNotNull(), "rejected")
                           .when(F.col("_ins"), "inserted").otherwise("skipped")))
    audit = load.load_audit(outcome, "file_name", "outcome",
                            ["inserted", "skipped", "rejected"])
    return {"snapshot": snapshot, "rejects": rejects, "audit": audit}


def vocabulary_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next vocabulary table after inserting the refs of the feed that it lacks.

    The table, the rejected lines and the audit are written below ``out_dir``.
    """
    paths = run_vocabulary_load(read_table(spark, tables_dir, "vocab_feed"), read_table(spark, tables_dir, "vocabularies"),
                                out_dir or new_run_dir(spark, "vocabulary_load"))
    return spark.read.parquet(paths["snapshot"])


def load_vocabulary_files(spark: SparkSession, feed_dir: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like :func:`vocabulary_load`, from a folder of tab-separated latin-1 files."""
    paths = run_vocabulary_load(read_feed(spark, feed_dir, VOCAB_FIELDS), read_table(spark, tables_dir, "vocabularies"),
                                out_dir or new_run_dir(spark, "vocabulary_load"))
    return spark.read.parquet(paths["snapshot"])


def vocabulary_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines set aside, with reason missing_field or too_long."""
    checked = checked_vocab_lines(read_table(spark, tables_dir, "vocab_feed"))
    return checked.where(F.col("reason").isNotNull()).select(*LINE_KEY, "reason")


def vocabulary_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, inserted, skipped and rejected per feed file and overall."""
    feed = read_table(spark, tables_dir, "vocab_feed")
    table = read_table(spark, tables_dir, "vocabularies")
    return load_vocabulary_lines(feed, table)["audit"]


def run_vocabulary_load(feed: DataFrame, table: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the next snapshot, the rejects and the audit under ``out_dir``.

    ``out_dir`` must be a new folder, never the one ``table`` is read from.
    """
    result = load_vocabulary_lines(feed, table)
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in result}
    for k, df in result.items():
        sinks.write_snapshot(df, paths[k])
    return paths


def vocabulary_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update existing vocabularies from accepted feed lines (last line per ref wins)."""
    checked = checked_vocab_lines(read_table(spark, tables_dir, "vocab_feed"))
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    changes = load.last_per_key(accepted, ["ref"], LINE_KEY)
    table = read_table(spark, tables_dir, "vocabularies")
    return load.update_by_key(table, changes, ["ref"],
                              ["name", "url", "version", "description", "status"])


def vocabulary_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, rule) for vocabulary rows with a repeated ref, bad status, over-long or NULL value."""
    table = read_table(spark, tables_dir, "vocabularies")
    return quality.check_constraints(
        table, "id", unique=["ref"], enums={"status": VOCAB_STATUSES},
        max_lengths=VOCAB_LIMITS, not_null=table.columns)


# ------------------------------------------------------------------ concepts

def checked_concept_lines(feed: DataFrame) -> DataFrame:
    """Distinct lines, trimmed and recoded, with ``valid`` (all six key fields present)."""
    lines = feed.dropDuplicates(LINE_KEY).select(*LINE_KEY, *CONCEPT_KEY, *CONCEPT_ATTRS)
    lines = load.blank_to_null(lines, CONCEPT_KEY + CONCEPT_ATTRS)
    lines = load.recode_values(lines, CONCEPT_RECODES)
    valid = F.lit(True)
    for c in CONCEPT_KEY:
        valid = valid & F.col(c).isNotNull()
    return lines.withColumn("valid", valid)


def load_concept_lines(feed: DataFrame, table: DataFrame) -> dict[str, DataFrame]:
    """Upsert valid lines by the six-field key; the last line per key wins.

    Returns ``snapshot`` (with ``action`` insert/update/unchanged), ``errors``
    (file, line and known key parts of every key error) and ``audit``.
    """
    checked = checked_concept_lines(feed)
    valid = checked.where("valid").drop("valid")
    winners = load.last_per_key(valid, CONCEPT_KEY, LINE_KEY)
    target_keys = table.select(*CONCEPT_KEY).distinct()

    replaced = (table.select("id", *CONCEPT_KEY)
                .join(winners.drop(*LINE_KEY), on=CONCEPT_KEY, how="inner")
                .withColumn("action", F.lit("update")))
    unchanged = (table.join(winners.select(*CONCEPT_KEY), on=CONCEPT_KEY, how="left_anti")
                 .withColumn("action", F.lit("unchanged")))
    fresh = winners.join(target_keys, on=CONCEPT_KEY, how="left_anti")
    start = load.max_value(table, "id") + 1
    inserted = (load.assign_ids(fresh, [F.col(c) for c in LINE_KEY], start)
                .withColumn("action", F.lit("insert")))
    columns = ["id", *CONCEPT_KEY, *CONCEPT_ATTRS, "action"]
    snapshot = load.union_all([d.select(*columns) for d in (unchanged, replaced, inserted)])

    firsts = (valid.groupBy(*CONCEPT_KEY)
              .agg(F.min(F.struct(*LINE_KEY)).alias("_first"))
              .join(target_keys.withColumn("_known", F.lit(True)), on=CONCEPT_KEY, how="left"))
    outcome = (checked.join(firsts, on=CONCEPT_KEY, how="left")
               .withColumn("outcome", F.when(~F.col("valid"), "errors")
                           .when((F.col("_first") == F.struct(*LINE_KEY))
                                 & F.col("_known").isNull(), "inserted")
                           .otherwise("updated")))
    audit = load.load_audit(outcome, "file_name", "outcome", ["inserted", "updated", "errors"])
    errors = (checked.where(~F.col("valid"))
              .select(*LINE_KEY, F.lit("missing_key_field").alias("reason"), load.composite_key(CONCEPT_KEY).alias("key")))
    return {"snapshot": snapshot, "errors": errors, "audit": audit}


def concept_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Next concept table after upserting the feed, with each row's action.

    The table, the key errors and the audit are written below ``out_dir``.
    """
    paths = run_concept_load(read_table(spark, tables_dir, "concept_feed"), read_table(spark, tables_dir, "concepts"),
                             out_dir or new_run_dir(spark, "concept_load"))
    return spark.read.parquet(paths["snapshot"])


def load_concept_files(spark: SparkSession, feed_dir: str, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Like :func:`concept_load`, from a folder of tab-separated latin-1 files."""
    feed = read_feed(spark, feed_dir, [*CONCEPT_KEY, *CONCEPT_ATTRS])
    paths = run_concept_load(feed, read_table(spark, tables_dir, "concepts"), out_dir or new_run_dir(spark, "concept_load"))
    return spark.read.parquet(paths["snapshot"])


def concept_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, inserted, updated and in error per concept file and overall."""
    feed = read_table(spark, tables_dir, "concept_feed")
    table = read_table(spark, tables_dir, "concepts")
    return load_concept_lines(feed, table)["audit"]


def concept_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute value that a line of the feed replaces in the concept table, with the old and the new value."""
    lines = checked_concept_lines(read_table(spark, tables_dir, "concept_feed")).where("valid").drop("valid")
    loaded = (read_table(spark, tables_dir, "concepts").join(lines.select(*CONCEPT_KEY), CONCEPT_KEY, "left_semi")
              .groupBy(*CONCEPT_KEY).agg(F.min_by(F.struct(*CONCEPT_ATTRS), "id").alias("row")).select(*CONCEPT_KEY, "row.*"))
    versions = with_previous(lines.unionByName(loaded, allowMissingColumns=True), CONCEPT_KEY, F.col("file_name"), LINE_KEY, CONCEPT_ATTRS)
    values = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"previous.{c}").alias("old_value"), F.col(c).alias("new_value"))
                       for c in CONCEPT_ATTRS])
    changed = F.filter(values, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    return versions.where("file_name IS NOT NULL").select(*LINE_KEY, *CONCEPT_KEY, F.inline(changed))


def run_concept_load(feed: DataFrame, table: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the next concept snapshot, the key-error file and the audit under ``out_dir``."""
    result = load_concept_lines(feed, table)
    paths = {k: f"{out_dir.rstrip('/')}/{k}" for k in result}
    for k, df in result.items():
        sinks.write_snapshot(df, paths[k])
    return paths


def vocabulary_retire(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete inactive vocabularies with the concepts that lose theirs; list what was deleted.

    The remaining rows of both tables are written below ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "vocabulary_retire")
    before = {name: read_table(spark, tables_dir, name) for name in ("vocabularies", "concepts")}
    kept = load.delete_cascade(before["vocabularies"], [(before["concepts"], ["vocabulary_id"])], F.col("status") == "I", ["ref"])
    deleted = []
    for (name, table), rest in zip(before.items(), kept):
        rest = sinks.stored(rest, f"{out_dir}/{name}")
        deleted.append(table.join(rest, "id", "left_anti").select(F.lit(name).alias("source_table"), "id"))
    return load.union_all(deleted)


VOCABULARY_RETIRE_SQL = """
SELECT 'vocabularies' AS source_table, id FROM vocabularies WHERE status = 'I'
UNION ALL
SELECT 'concepts', id FROM concepts WHERE vocabulary_id IN (SELECT ref FROM vocabularies WHERE status = 'I')
  AND vocabulary_id NOT IN (SELECT ref FROM vocabularies WHERE status <> 'I')
"""


def _valid_concept_values(spark: SparkSession, tables_dir: str, column: str) -> DataFrame:
    checked = checked_concept_lines(read_table(spark, tables_dir, "concept_feed"))
    return checked.where("valid").select(F.col(column).alias("name"))


def domain_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domain dimension from the concept feed: ids 1, 2, ... by binary name order."""
    names = _valid_concept_values(spark, tables_dir, "domain_id")
    empty = spark.createDataFrame([], "id bigint, name string")
    return load.extend_dimension(empty, names).select("id", "name")


def vocabulary_ids_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary dimension extended with the names concepts use but the table lacks."""
    names = _valid_concept_values(spark, tables_dir, "vocabulary_id")
    dim = read_table(spark, tables_dir, "vocabularies").select("id", F.col("ref").alias("name"))
    return load.extend_dimension(dim, names).select("id", F.col("name").alias("ref"), "is_new")


def concept_vocabulary_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every concept line with the name of its vocabulary (smallest id per ref), else NULL."""
    lines = (read_table(spark, tables_dir, "concept_feed").dropDuplicates(LINE_KEY)
             .select(*LINE_KEY, "concept_id",
                     blank_to_null("vocabulary_id").alias("vocabulary_ref")))
    names = (read_table(spark, tables_dir, "vocabularies").groupBy("ref")
             .agg(F.min_by("name", "id").alias("vocabulary_name"))
             .withColumnRenamed("ref", "vocabulary_ref"))
    return lines.join(names, on="vocabulary_ref", how="left").select(
        *LINE_KEY, "concept_id", "vocabulary_ref", "vocabulary_name")


# DuckDB SQL stating what each job returns.  White space = \p{Z} plus the ASCII controls and NEL.
def _sql_blank(c: str) -> str:
    ws = r"[\s\p{Z}\x{0B}\x{85}]"
    return f"NULLIF(regexp_replace({c}, '^{ws}+|{ws}+$', '', 'g'), '')"


_VOCAB_CHECKED = f"""
lines AS (
  SELECT file_name, line_no, {', '.join(f'{_sql_blank(c)} AS {c}' for c in VOCAB_FIELDS)}
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM vocab_feed)),
checked AS (
  SELECT *, CASE WHEN {' OR '.join(f'{c} IS NULL' for c in VOCAB_FIELDS)} THEN 'missing_field'
                 WHEN {' OR '.join(f'length({c}) > {n}' for c, n in VOCAB_LIMITS.items())}
                 THEN 'too_long' END AS reason
  FROM lines),
accepted AS (SELECT * FROM checked WHERE reason IS NULL)
"""

_VOCAB_LINES = f"""
{_VOCAB_CHECKED},
firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ref ORDER BY file_name, line_no) rn
                 FROM accepted) WHERE rn = 1),
inserted AS (
  SELECT (SELECT MAX(id) FROM vocabularies)
         + ROW_NUMBER() OVER (ORDER BY file_name, line_no) AS id, *
  FROM firsts WHERE ref NOT IN (SELECT ref FROM vocabularies))
"""

VOCABULARY_LOAD_SQL = f"""
WITH {_VOCAB_LINES}
SELECT id, ref, name, url, version, description, status FROM vocabularies
UNION ALL
SELECT id, ref, name, url, version, description, status FROM inserted
"""

VOCABULARY_LOAD_REJECTS_SQL = f"""
WITH {_VOCAB_LINES}
SELECT file_name, line_no, reason FROM checked WHERE reason IS NOT NULL
"""

VOCABULARY_LOAD_AUDIT_SQL = f"""
WITH {_VOCAB_LINES},
outcome AS (
  SELECT c.file_name, CASE WHEN c.reason IS NOT NULL THEN 'rejected'
                           WHEN i.id IS NOT NULL THEN 'inserted' ELSE 'skipped' END AS o
  FROM checked c LEFT JOIN inserted i USING (file_name, line_no))
SELECT file_name, COUNT(*) AS rows_read, COUNT(*) FILTER (o = 'inserted') AS inserted,
       COUNT(*) FILTER (o = 'skipped') AS skipped, COUNT(*) FILTER (o = 'rejected') AS rejected
FROM outcome GROUP BY ROLLUP (file_name)
"""

VOCABULARY_REFRESH_SQL = f"""
WITH {_VOCAB_LINES},
changes AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY ref
                                              ORDER BY file_name DESC, line_no DESC) rn
                 FROM accepted) WHERE rn = 1)
SELECT v.id, v.ref,
       CASE WHEN c.ref IS NULL THEN v.name ELSE c.name END AS name,
       CASE WHEN c.ref IS NULL THEN v.url ELSE c.url END AS url,
       CASE WHEN c.ref IS NULL THEN v.version ELSE c.version END AS version,
       CASE WHEN c.ref IS NULL THEN v.description ELSE c.description END AS description,
       CASE WHEN c.ref IS NULL THEN v.status ELSE c.status END AS status,
       c.ref IS NOT NULL AS updated
FROM vocabularies v LEFT JOIN changes c ON v.ref = c.ref
"""

VOCABULARY_CONSTRAINTS_SQL = f"""
SELECT id, 'duplicate_ref' AS rule FROM vocabularies
WHERE ref IN (SELECT ref FROM vocabularies GROUP BY ref HAVING COUNT(*) > 1)
UNION ALL
SELECT id, 'status_enum' FROM vocabularies WHERE status IS NULL OR status NOT IN ('A', 'I')
UNION ALL
SELECT id, 'too_long' FROM vocabularies
WHERE {' OR '.join(f'length({c}) > {n}' for c, n in VOCAB_LIMITS.items())}
UNION ALL
SELECT id, 'not_null' FROM vocabularies
WHERE {' OR '.join(f'{c} IS NULL' for c in ['id'] + VOCAB_FIELDS)}
"""

_CONCEPT_LINES = f"""
lines AS (
  SELECT file_name, line_no,
         {', '.join(f'{_sql_blank(c)} AS {c}' for c in CONCEPT_KEY)},
         {', '.join(f'{_sql_blank(c)} AS {c}' for c in CONCEPT_ATTRS
                    if c not in CONCEPT_RECODES)},
         CASE {_sql_blank('standard_concept')} WHEN 'Standard' THEN 'S'
              WHEN 'Non-standard' THEN 'N' ELSE {_sql_blank('standard_concept')}
         END AS standard_concept,
         CASE {_sql_blank('invalid_reason')} WHEN 'Valid' THEN 'V'
              WHEN 'Invalid' THEN 'I' ELSE {_sql_blank('invalid_reason')} END AS invalid_reason
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM concept_feed)),
checked AS (
  SELECT *, NOT ({' OR '.join(f'{c} IS NULL' for c in CONCEPT_KEY)}) AS valid FROM lines),
valid_lines AS (SELECT * FROM checked WHERE valid),
winners AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {', '.join(CONCEPT_KEY)}
                                              ORDER BY file_name DESC, line_no DESC) rn
                 FROM valid_lines) WHERE rn = 1)
"""

_CONCEPT_COLS = ", ".join(CONCEPT_KEY + CONCEPT_ATTRS)
_KEY_MATCH = " AND ".join(f"t.{c} = w.{c}" for c in CONCEPT_KEY)

CONCEPT_LOAD_SQL = f"""
WITH {_CONCEPT_LINES}
SELECT t.id, {_CONCEPT_COLS.replace(', ', ', t.').join(['t.', ''])}, 'unchanged' AS action
FROM concepts t WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE {_KEY_MATCH})
UNION ALL
SELECT t.id, {_CONCEPT_COLS.replace(', ', ', w.').join(['w.', ''])}, 'update'
FROM concepts t JOIN winners w ON {_KEY_MATCH}
UNION ALL
SELECT (SELECT MAX(id) FROM concepts) + ROW_NUMBER() OVER (ORDER BY file_name, line_no),
       {_CONCEPT_COLS}, 'insert'
FROM winners w WHERE NOT EXISTS (SELECT 1 FROM concepts t WHERE {_KEY_MATCH})
"""

CONCEPT_LOAD_AUDIT_SQL = f"""
WITH {_CONCEPT_LINES},
firsts AS (
  SELECT {', '.join(CONCEPT_KEY)}, MIN(file_name || chr(1) || lpad(CAST(line_no AS VARCHAR), 20, '0')) AS f
  FROM valid_lines GROUP BY ALL),
outcome AS (
  SELECT c.file_name,
         CASE WHEN NOT c.valid THEN 'errors'
              WHEN c.file_name || chr(1) || lpad(CAST(c.line_no AS VARCHAR), 20, '0') = w.f
                   AND NOT EXISTS (SELECT 1 FROM concepts t WHERE {_KEY_MATCH})
              THEN 'inserted' ELSE 'updated' END AS o
  FROM checked c LEFT JOIN firsts w ON {' AND '.join(f'c.{k} = w.{k}' for k in CONCEPT_KEY)})
SELECT file_name, COUNT(*) AS rows_read, COUNT(*) FILTER (o = 'inserted') AS inserted,
       COUNT(*) FILTER (o = 'updated') AS updated, COUNT(*) FILTER (o = 'errors') AS errors
FROM outcome GROUP BY ROLLUP (file_name)
"""

DOMAIN_IDS_SQL = f"""
WITH {_CONCEPT_LINES}
SELECT ROW_NUMBER() OVER (ORDER BY name) AS id, name
FROM (SELECT DISTINCT domain_id AS name FROM valid_lines)
"""

VOCABULARY_IDS_EXTEND_SQL = f"""
WITH {_CONCEPT_LINES}
SELECT id, ref, false AS is_new FROM vocabularies
UNION ALL
SELECT (SELECT MAX(id) FROM vocabularies) + ROW_NUMBER() OVER (ORDER BY name), name, true
FROM (SELECT DISTINCT vocabulary_id AS name FROM valid_lines
      WHERE vocabulary_id NOT IN (SELECT ref FROM vocabularies))
"""

CONCEPT_VOCABULARY_LOOKUP_SQL = f"""
WITH lines AS (
  SELECT file_name, line_no, concept_id, {_sql_blank('vocabulary_id')} AS vocabulary_ref
  FROM (SELECT DISTINCT ON (file_name, line_no) * FROM concept_feed)),
names AS (SELECT ref, arg_min(name, id) AS vocabulary_name FROM vocabularies GROUP BY ref)
SELECT l.file_name, l.line_no, l.concept_id, l.vocabulary_ref, n.vocabulary_name
FROM lines l LEFT JOIN names n ON l.vocabulary_ref = n.ref
"""


# ------------------------------------------------------------ queued loads

TASK_SCHEMA = "uuid string, file_id string, published_at timestamp, msg_id bigint"


def vocabulary_tasks(queue: DataFrame) -> DataFrame:
    """Well-formed vocabulary load tasks: ``(uuid, file_id, published_at, msg_id)``."""
    from tessera.functions import json as J
    v = J.parse("body")
    return (queue.where(F.col("routing_key") == "etl.vocabulary")
            .select(J.string_at(v, "$.uuid").alias("uuid"),
                    J.string_at(v, "$.file_id").alias("file_id"),
                    J.string_at(v, "$.document_type").alias("document_type"),
                    "published_at", "msg_id", J.is_object(v).alias("_obj"))
            .where(F.col("_obj") & F.col("uuid").isNotNull() & F.col("file_id").isNotNull()
                   & (F.col("document_type") == "vocabulary"))
            .select("uuid", "file_id", "published_at", "msg_id"))


def load_tasks(tasks: DataFrame, feed: DataFrame, table: DataFrame) -> dict[str, DataFrame]:
    """Run vocabulary load tasks in (published_at, msg_id) order, each all-or-nothing.

    A task fails when its file has no line or any rejected line; its outcome
    does not depend on the table, so all tasks resolve in one pass.  Lines of
    succeeded tasks are inserted first-occurrence-wins in task order, then
    line order, against the table as earlier tasks left it.
    Returns ``status`` (uuid, file_id, status, rows_inserted) and ``snapshot``.
    """
    checked = checked_vocab_lines(feed)
    per_file = checked.groupBy(F.col("file_name").alias("file_id")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("_bad"))
    decided = (tasks.join(per_file, "file_id", "left")
              .withColumn("status", F.when(F.coalesce(F.col("_lines"), F.lit(0)) == 0, "Failed")
                          .when(F.col("_bad") > 0, "Failed").otherwise("Succeeded")))
    ok = decided.where(F.col("status") == "Succeeded").select(
        "uuid", "file_id", F.col("published_at").alias("_t"), F.col("msg_id").alias("_m"))
    lines = (ok.join(checked.where(F.col("reason").isNull()).drop("reason")
                     .withColumnRenamed("file_name", "file_id"), "file_id"))
    order = ["_t", "_m", "line_no"]
    snapshot, inserted = load.insert_new(
        table, lines.select("uuid", *order, *VOCAB_FIELDS), key=["ref"], order=order)
    counts = inserted.groupBy("uuid").agg(F.count(F.lit(1)).alias("rows_inserted"))
    status = (decided.join(counts, "uuid", "left")
              .select("uuid", "file_id", "status",
                      F.coalesce(F.col("rows_inserted"), F.lit(0)).cast("long")
                      .alias("rows_inserted")))
    return {"status": status, "snapshot": snapshot}


def task_file_loads_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch definition of the queued vocabulary loads: one status row per task."""
    from tessera.operators.messages import one_per_message
    queue = read_table(spark, tables_dir, "queue_messages")
    queue = one_per_message(queue.where(F.col("routing_key") == "etl.vocabulary"))
    tasks = vocabulary_tasks(queue)
    tasks = load.first_per_key(tasks, ["uuid"], ["published_at", "msg_id"])
    return load_tasks(tasks, read_table(spark, tables_dir, "vocab_feed"),
                      read_table(spark, tables_dir, "vocabularies"))["status"]


TASK_FILE_LOADS_SQL = f"""
WITH {_VOCAB_CHECKED},
m AS (SELECT * FROM queue_messages
      QUALIFY ROW_NUMBER() OVER (PARTITION BY msg_id ORDER BY redelivered) = 1),
t AS (SELECT json_extract_string(body, '$.uuid') AS uuid, json_extract_string(body, '$.file_id') AS file_id,
             published_at, msg_id
      FROM m WHERE routing_key = 'etl.vocabulary' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.uuid') = 'VARCHAR' AND json_type(body, '$.file_id') = 'VARCHAR'
        AND json_type(body, '$.document_type') = 'VARCHAR'
        AND json_extract_string(body, '$.document_type') = 'vocabulary'
      QUALIFY ROW_NUMBER() OVER (PARTITION BY uuid ORDER BY published_at, msg_id) = 1),
per_file AS (SELECT file_name, COUNT(*) AS n, COUNT(reason) AS bad FROM checked GROUP BY file_name),
decided AS (SELECT t.*, CASE WHEN COALESCE(p.n, 0) = 0 OR p.bad > 0 THEN 'Failed' ELSE 'Succeeded' END AS status
           FROM t LEFT JOIN per_file p ON p.file_name = t.file_id),
cand AS (SELECT j.uuid, j.published_at, j.msg_id, a.line_no, a.ref FROM decided j
         JOIN accepted a ON a.file_name = j.file_id WHERE j.status = 'Succeeded'),
firsts AS (SELECT * FROM cand QUALIFY ROW_NUMBER() OVER (PARTITION BY ref ORDER BY published_at, msg_id, line_no) = 1),
ins AS (SELECT uuid, COUNT(*) AS n FROM firsts WHERE ref NOT IN (SELECT ref FROM vocabularies) GROUP BY uuid)
SELECT j.uuid, j.file_id, j.status, COALESCE(ins.n, 0) AS rows_inserted
FROM decided j LEFT JOIN ins USING (uuid)
"""

CONCEPT_CHANGE_LOG_SQL = f"""
WITH {_CONCEPT_LINES},
versions AS (
  SELECT file_name, line_no, {_CONCEPT_COLS} FROM valid_lines
  UNION ALL
  SELECT NULL, NULL, {_CONCEPT_COLS} FROM (SELECT DISTINCT ON ({', '.join(CONCEPT_KEY)}) * FROM concepts ORDER BY id))
SELECT * FROM (
""" + " UNION ALL ".join(f"""
  SELECT file_name, line_no, {', '.join(CONCEPT_KEY)}, '{c}' AS attribute, LAG({c}) OVER w AS old_value, {c} AS new_value
  FROM versions WINDOW w AS (PARTITION BY {', '.join(CONCEPT_KEY)} ORDER BY file_name NULLS FIRST, line_no)
""" for c in CONCEPT_ATTRS) + ") WHERE file_name IS NOT NULL AND old_value IS DISTINCT FROM new_value"
