"""Jobs that route, tag and set aside individual change records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv, temporal
from tidemark.operators import capture, envelope
from tidemark.operators.joins import bounded_broadcast
from tidemark.plans.common import parsed_log, table_changes, valid_rows
from tidemark.sources import tables
from tidemark.sources.tables import once_per

CHANGE_COLUMN = r"(?i)CHANGE\s+COLUMN"


def redelivery_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed log with repeated deliveries removed: each seq once."""
    return once_per(tables.change_log(spark, source_dir), "seq")


def envelope_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source database, table and operation of every non-schema JSON object record."""
    p = parsed_log(spark, source_dir).where(F.col("is_obj") & ~F.col("has_history"))
    out = p.select("seq", "db", "table_name", jsonv.get("rec", "$.op", "string").alias("op"))
    return once_per(out, "seq")


def dml_event_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row-change records (JSON objects without historyRecord, with a text op)."""
    p = parsed_log(spark, source_dir).where(F.col("is_obj") & ~F.col("has_history") & F.col("op_is_text"))
    return once_per(p.select("seq", "op"), "seq")


def ddl_event_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema records, leaving out parsable ones whose DDL is a CHANGE COLUMN."""
    s = envelope.schema_records(parsed_log(spark, source_dir))
    ddl = jsonv.get(jsonv.parse("history_text"), "$.ddl", "string")
    s = s.where(~F.coalesce(ddl.rlike(CHANGE_COLUMN), F.lit(False)))
    return once_per(s.select("seq", F.col("history_text").alias("history_record")), "seq")


def row_image_select(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image each row record carries: before for d, after for c/r/u."""
    p = parsed_log(spark, source_dir).where(F.col("is_obj") & ~F.col("has_history") & F.col("op_is_text"))
    img = F.when(F.col("image_is_obj"), envelope.image_json())
    return once_per(p.select("seq", "op", img.alias("image_json")), "seq")


def merge_type_tag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load records: MERGE for updates, APPEND for inserts and reads, DELETE for deletes."""
    rows = valid_rows(spark, source_dir, "op", "db", "table_name", "image")
    return rows.select("seq", envelope.merge_type("op").alias("merge_type"), "db", "table_name",
                       envelope.image_json().alias("data"))


def retract_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """(is_upsert, row_json) pairs for every valid row record."""
    return envelope.retract_pairs(valid_rows(spark, source_dir, "op", "image"))


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records that are neither valid row changes nor schema records, with a reason."""
    rej = envelope.rejected(parsed_log(spark, source_dir)).select("seq", "reason", "value")
    return once_per(rej, "seq")


def write_quarantine(spark: SparkSession, source_dir: str, target: str) -> None:
    """Write the quarantined records to their own table (overwrites ``target``)."""
    quarantine(spark, source_dir).write.mode("overwrite").parquet(target)


def sync_config_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The capture list as stored, rows with a null member_id left out."""
    return tables.sync_config(spark, source_dir).where(F.col("member_id").isNotNull())


def capture_database_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comma-joined databases to capture."""
    return capture.joined_list(tables.sync_config(spark, source_dir)).withColumnRenamed("list", "database_list")


def capture_table_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comma-joined table patterns, ``<member_id>.*`` each."""
    return capture.joined_list(tables.sync_config(spark, source_dir), ".*").withColumnRenamed("list", "table_list")


def _record_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    """``seq, db, kind`` for change_log records with a readable database."""
    p = parsed_log(spark, source_dir)
    row = p.where(F.col("is_obj") & ~F.col("has_history") & F.col("op_is_text") & F.col("db").isNotNull())
    rows = row.select("seq", "db", F.lit("row").alias("kind"))
    sch = envelope.schema_records(p).select(
        "seq", jsonv.get(jsonv.parse("history_text"), "$.databaseName", "string").alias("db"),
        F.lit("schema").alias("kind")).where(F.col("db").isNotNull())
    return rows.unionByName(sch)


def capture_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records of captured databases (whole names only)."""
    recs = _record_databases(spark, source_dir)
    return once_per(capture.keep_captured(recs, tables.sync_config(spark, source_dir)), "seq")


def _log_databases(spark: SparkSession, source_dir: str) -> DataFrame:
    rows = envelope.row_changes(parsed_log(spark, source_dir)).select("db")
    sch = table_changes(spark, source_dir).where("parsed").select(F.col("database_name").alias("db"))
    return rows.unionByName(sch).where(F.col("db").isNotNull()).distinct()


def sync_config_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capture-list entries that would capture nothing or capture twice."""
    return capture.validation_issues(tables.sync_config(spark, source_dir), _log_databases(spark, source_dir))


def capture_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per database: captured or not, and its row and schema change counts."""
    rows = valid_rows(spark, source_dir, "db").groupBy("db").agg(F.count(F.lit(1)).alias("row_changes"))
    sch = (table_changes(spark, source_dir).where("parsed")
           .select("seq", F.col("database_name").alias("db")).where(F.col("db").isNotNull())
           .dropDuplicates(["seq"]).groupBy("db").agg(F.count(F.lit(1)).alias("schema_changes")))
    config = tables.sync_config(spark, source_dir)
    members = (config.where(F.col("member_id").isNotNull() & (F.col("member_id") != ""))
               .select(F.col("member_id").alias("db")).distinct())
    cap = capture.captured_databases(config).select(F.col("db").alias("_cap"))
    dbs = members.join(rows, "db", "full").join(sch, "db", "full")
    return (dbs.join(bounded_broadcast(cap), F.col("db") == F.col("_cap"), "left")
            .select("db", F.col("_cap").isNotNull().alias("captured"),
                    F.coalesce("row_changes", F.lit(0)).cast("long").alias("row_changes"),
                    F.coalesce("schema_changes", F.lit(0)).cast("long").alias("schema_changes")))


def change_counts_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row changes per UTC day, database, table and operation."""
    rows = valid_rows(spark, source_dir, "ts", "db", "table_name", "op")
    return (rows.groupBy(temporal.utc_date("ts").alias("day"), "db", "table_name", "op")
            .agg(F.count(F.lit(1)).alias("n_changes")))


# Server-local DATETIME columns per table, stored as wall-clock epoch ms.
SERVER_DATETIME_COLUMNS = {"account": "updated_at", "orders": "created_at", "audit_note": "noted_at"}
NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|DOUBLE|FLOAT)"


def server_zone_to_utc(spark: SparkSession, source_dir: str, zone: str = "Asia/Shanghai") -> DataFrame:
    """Server-local DATETIME values read in the server's zone as true instants."""
    rows = valid_rows(spark, source_dir, "table_name", "image", dedup=False).where(
        F.col("table_name").isin(*SERVER_DATETIME_COLUMNS))
    col_name = F.lit(None).cast("string")
    for t, c in SERVER_DATETIME_COLUMNS.items():
        col_name = F.when(F.col("table_name") == t, F.lit(c)).otherwise(col_name)
    rows = rows.withColumn("column_name", col_name)
    value = F.lit(None).cast("variant")
    for t, c in SERVER_DATETIME_COLUMNS.items():
        value = F.when(F.col("table_name") == t, jsonv.get("image", f"$.{c}")).otherwise(value)
    rows = rows.withColumn("_v", value).where(F.coalesce(jsonv.json_kind("_v").rlike(NUMERIC_KINDS), F.lit(False)))
    wall = temporal.millis_wall_clock(jsonv.get("_v", "$", "bigint"))
    return once_per(rows.select("seq", "column_name", wall.alias("wall_clock"),
                                temporal.wall_clock_in_zone(wall, zone).alias("instant")), "seq")


# DuckDB statements of what some of these jobs return, over the landed
# tables registered as views under their own names.  They serve as
# independent cross-checks in the test suite.

# Parsed JSON-object records of the log, each seq once.
_OBJECTS_SQL = """
WITH l AS (SELECT DISTINCT seq, ts, value FROM change_log),
j AS (SELECT seq, ts, value,
             CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS v
      FROM l)
"""

REDELIVERY_DEDUP_SQL = "SELECT DISTINCT seq, ts, value FROM change_log"

SYNC_CONFIG_SCAN_SQL = "SELECT member_id, sync_table FROM sync_config WHERE member_id IS NOT NULL"

CAPTURE_DATABASE_LIST_SQL = """
SELECT string_agg(m, ',' ORDER BY m) AS database_list
FROM (SELECT DISTINCT member_id AS m FROM sync_config WHERE member_id IS NOT NULL AND member_id <> '')
"""

CAPTURE_TABLE_PATTERNS_SQL = """
SELECT string_agg(m || '.*', ',' ORDER BY m || '.*') AS table_list
FROM (SELECT DISTINCT member_id AS m FROM sync_config WHERE member_id IS NOT NULL AND member_id <> '')
"""

ENVELOPE_PARSE_SQL = _OBJECTS_SQL + """
SELECT seq, v->>'$.source.db' AS db, v->>'$.source.table' AS table_name, v->>'$.op' AS op
FROM j WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') IS NULL
"""

DML_EVENT_FILTER_SQL = _OBJECTS_SQL + """
SELECT seq, v->>'$.op' AS op
FROM j WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') IS NULL AND json_type(v, '$.op') = 'VARCHAR'
"""

CAPTURE_FILTER_SQL = _OBJECTS_SQL + """,
recs AS (
  SELECT seq, v->>'$.source.db' AS db, 'row' AS kind FROM j
  WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') IS NULL AND json_type(v, '$.op') = 'VARCHAR'
  UNION ALL
  SELECT seq, CASE WHEN json_valid(v->>'$.historyRecord')
                   THEN json_extract_string(v->>'$.historyRecord', '$.databaseName') END AS db, 'schema' AS kind
  FROM j WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') = 'VARCHAR')
SELECT seq, db, kind FROM recs
WHERE db IN (SELECT member_id FROM sync_config WHERE member_id IS NOT NULL)
"""

CHANGE_LOG_QUARANTINE_SQL = _OBJECTS_SQL + """,
r AS (
  SELECT seq, value, CASE
    WHEN v IS NULL THEN 'not_json'
    WHEN json_type(v, '$.historyRecord') IS NOT NULL AND json_type(v, '$.historyRecord') <> 'VARCHAR'
      THEN 'bad_history'
    WHEN json_type(v, '$.historyRecord') = 'VARCHAR' THEN NULL
    WHEN json_type(v, '$.op') IS DISTINCT FROM 'VARCHAR' OR v->>'$.op' NOT IN ('c', 'r', 'u', 'd') THEN 'unknown_op'
    WHEN coalesce(v->>'$.source.db', '') = '' OR coalesce(v->>'$.source.table', '') = '' THEN 'no_source'
    WHEN (CASE WHEN v->>'$.op' = 'd' THEN json_type(v, '$.before') ELSE json_type(v, '$.after') END)
         IS DISTINCT FROM 'OBJECT' THEN 'no_image'
  END AS reason
  FROM j)
SELECT seq, reason, value FROM r WHERE reason IS NOT NULL
"""

# Valid row records: seq, ts, op, db, table_name.
VALID_ROWS_SQL = _OBJECTS_SQL + """,
valid AS (
  SELECT seq, ts, v->>'$.op' AS op, v->>'$.source.db' AS db, v->>'$.source.table' AS table_name
  FROM j
  WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') IS NULL AND json_type(v, '$.op') = 'VARCHAR'
    AND v->>'$.op' IN ('c', 'r', 'u', 'd')
    AND coalesce(v->>'$.source.db', '') <> '' AND coalesce(v->>'$.source.table', '') <> ''
    AND (CASE WHEN v->>'$.op' = 'd' THEN json_type(v, '$.before') ELSE json_type(v, '$.after') END) = 'OBJECT')
"""

CHANGE_COUNTS_DAILY_SQL = VALID_ROWS_SQL + """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, db, table_name, op, count(*) AS n_changes
FROM valid GROUP BY ALL
"""

# Schema records with their parsed history (NULL when the text does not parse).
_SCHEMA_SQL = _OBJECTS_SQL + """,
s AS (SELECT seq, ts, value, v->>'$.historyRecord' AS hr FROM j
      WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') = 'VARCHAR'),
h AS (SELECT seq, ts, value, hr, CASE WHEN json_valid(hr) THEN hr::JSON END AS hj FROM s)
"""

DDL_EVENT_FILTER_SQL = _SCHEMA_SQL + """
SELECT seq, hr AS history_record FROM h
WHERE hj IS NULL OR NOT coalesce(regexp_matches(hj->>'$.ddl', '(?i)CHANGE\\s+COLUMN'), false)
"""

SYNC_CONFIG_VALIDATION_SQL = VALID_ROWS_SQL + """,
sch AS (
  SELECT CASE WHEN json_valid(v->>'$.historyRecord') THEN json_extract_string(v->>'$.historyRecord', '$.databaseName') END AS db
  FROM j WHERE v IS NOT NULL AND json_type(v, '$.historyRecord') = 'VARCHAR'
  UNION ALL
  SELECT CASE WHEN json_valid(json_extract_string(value, '$.historyRecord'))
              THEN json_extract_string(json_extract_string(value, '$.historyRecord'), '$.databaseName') END
  FROM schema_baseline WHERE json_valid(value)),
dbs AS (SELECT DISTINCT db FROM valid UNION SELECT DISTINCT db FROM sch WHERE db IS NOT NULL),
m AS (SELECT member_id, count(*) AS n_rows FROM sync_config GROUP BY member_id),
issues AS (
  SELECT member_id, 'null' AS issue, n_rows FROM m WHERE member_id IS NULL
  UNION ALL SELECT member_id, 'empty', n_rows FROM m WHERE member_id = ''
  UNION ALL SELECT member_id, 'padded', n_rows FROM m
            WHERE member_id <> regexp_replace(member_id, '^\\s+|\\s+$', '', 'g')
  UNION ALL SELECT member_id, 'repeated', n_rows FROM m WHERE n_rows > 1
  UNION ALL SELECT member_id, 'no_events', n_rows FROM m
            WHERE member_id <> '' AND member_id NOT IN (SELECT db FROM dbs))
SELECT member_id, issue, n_rows FROM issues
"""
