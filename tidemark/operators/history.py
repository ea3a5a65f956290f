"""Schema history: unpack schema records into table changes.

A schema record's ``historyRecord`` is JSON text holding ``databaseName``,
``ddl`` and ``tableChanges[]``; each table change has ``type`` (CREATE,
ALTER, DROP), ``id`` (``"db"."table"``) and, unless dropped, a ``table``
description with ``primaryKeyColumnNames`` and ``columns``.

These tables are metadata-sized: their row count follows the rate of DDL,
not the volume of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import envelope
from tidemark.sources.tables import once_per

COLUMN_STRUCT = "array<struct<name:string,typeName:string,length:int,scale:int>>"


def schema_log(baseline: DataFrame, log: DataFrame) -> DataFrame:
    """Schema records of the baseline and the log, each seq once.

    ``seq, ts, value, history_text``.  A cheap substring test prunes rows
    before parsing; routing itself still uses the parsed fields.
    """
    both = baseline.unionByName(log).where(F.col("value").contains("historyRecord"))
    parsed = envelope.parse_records(both)
    return once_per(envelope.schema_records(parsed).select("seq", "ts", "value", "history_text"), "seq")


def table_changes(schema_recs: DataFrame) -> DataFrame:
    """One row per table change of each parsable schema record.

    Columns: ``seq, ts, value, parsed`` (historyRecord parses),
    ``database_name``, ``ddl`` (CRLF replaced by one space),
    ``change_index`` (0-based; NULL for records without entries),
    ``change_type``, ``id``, ``db``, ``table_name``, ``primary_key``,
    ``columns``, ``described`` (the change has a table object).  Unparsable records, also those with text
    after the JSON value, keep one row with ``parsed`` false.
    """
    whole = schema_recs.select("seq", "ts", "value", "history_text", jsonv.sealed("history_text").alias("_whole"))
    df = (whole
          .withColumn("h", jsonv.unsealed("_whole", "history_text"))
          .withColumn("parsed", F.col("h").isNotNull())
          .withColumn("database_name", jsonv.get("h", "$.databaseName", "string"))
          .withColumn("ddl", F.regexp_replace(jsonv.get("h", "$.ddl", "string"), "\r\n", " "))
          .select("seq", "ts", "value", "history_text", "parsed", "database_name", "ddl",
                  F.posexplode_outer(jsonv.get("h", "$.tableChanges", "array<variant>")).alias("change_index", "e")))
    quoted = jsonv.get("e", "$.id", "string")
    ident = F.regexp_replace(quoted, '"', "")
    return df.select(
        "seq", "ts", "value", "history_text", "parsed", "database_name", "ddl",
        F.col("change_index").cast("int").alias("change_index"),
        jsonv.get("e", "$.type", "string").alias("change_type"),
        jsonv.get("e", "$.id", "string").alias("id"),
        # Names may hold dots themselves, so quoted parts are read as they stand.
        F.coalesce(F.nullif(F.regexp_extract(quoted, r'^"([^"]*)"\."[^"]*"$', 1), F.lit("")), F.substring_index(ident, ".", 1)).alias("db"),
        F.coalesce(F.nullif(F.regexp_extract(quoted, r'^"[^"]*"\."([^"]*)"$', 1), F.lit("")), F.substring_index(ident, ".", -1)).alias("table_name"),
        jsonv.get("e", "$.table.primaryKeyColumnNames", "array<string>").alias("primary_key"),
        jsonv.get("e", "$.table.columns", COLUMN_STRUCT).alias("columns"),
        jsonv.is_object(jsonv.get("e", "$.table")).alias("described"))


def describing_changes(changes: DataFrame) -> DataFrame:
    """Table changes that carry a table description (CREATE, ALTER, RENAME)."""
    return changes.where(F.col("parsed") & F.col("change_index").isNotNull()
                         & F.col("primary_key").isNotNull())


def key_versions(changes: DataFrame) -> DataFrame:
    """Primary key of each table over log intervals.

    One row per describing change: ``db, table_name, from_seq, to_seq,
    primary_key`` where the key holds for ``from_seq <= seq < to_seq``
    (``to_seq`` NULL for the latest).  Windowing runs over this small
    table only, never over row changes.
    """
    d = describing_changes(changes).select(
        "db", "table_name", F.col("seq").alias("from_seq"), "change_index", "primary_key")
    w = Window.partitionBy("db", "table_name").orderBy("from_seq", "change_index")
    return (d.withColumn("to_seq", F.lead("from_seq").over(w))
            .where(F.col("to_seq").isNull() | (F.col("to_seq") != F.col("from_seq")))
            .select("db", "table_name", "from_seq", "to_seq", "primary_key"))
