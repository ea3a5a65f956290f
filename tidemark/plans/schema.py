"""Schema-change jobs: parse, translate, dead-letter, apply and check drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import temporal
from tidemark.functions.types import column_target_type
from tidemark.operators import capture, ddl, envelope, lineage, schema_apply
from tidemark.operators.joins import bounded_broadcast
from tidemark.plans.common import parsed_log, table_changes, valid_rows
from tidemark.sources import tables


def _entries(spark, source_dir):
    return table_changes(spark, source_dir).where(F.col("parsed") & F.col("change_index").isNotNull())


def schema_event_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per table change of each parsable schema record."""
    ch = table_changes(spark, source_dir).where("parsed")
    cols = F.transform("columns", lambda c: F.struct(c["name"].alias("name"), c["typeName"].alias("type_name"),
                                                      c["length"].alias("length"), c["scale"].alias("scale")))
    return ch.select("seq", "change_index", "change_type", "db", "table_name", "primary_key",
                     cols.alias("columns"), "ddl")


def column_type_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target type and column definition for every described column."""
    e = _entries(spark, source_dir).where(F.col("columns").isNotNull())
    e = e.select("seq", "change_index", F.posexplode("columns").alias("p", "c"))
    tt = column_target_type(F.col("c"))
    return e.select("seq", "change_index", (F.col("p") + 1).cast("int").alias("position"),
                    F.col("c.name").alias("column_name"), tt.alias("target_type"),
                    F.concat(F.col("c.name"), F.lit(" "), tt).alias("definition"))


def primary_key_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names with the key columns first, for every keyed table description."""
    e = _entries(spark, source_dir).where(F.size("primary_key") > 0)
    return e.select("seq", "change_index",
                    ddl.key_first_names(F.col("primary_key"), F.coalesce("columns", F.array().cast(
                        "array<struct<name:string,typeName:string,length:int,scale:int>>"))).alias("column_names"))


def _translated(spark, source_dir):
    return ddl.translate(table_changes(spark, source_dir))


def _statements(spark, source_dir, action):
    t = _translated(spark, source_dir).where(F.col("action") == action)
    return t.select("seq", "change_index", "statement")


def create_table_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unique-key, hash-distributed CREATE TABLE for each created keyed table."""
    return _statements(spark, source_dir, "create")


def rename_table_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """RENAME TABLE a TO b as ALTER TABLE a RENAME b."""
    return _statements(spark, source_dir, "rename")


def drop_column_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """DROP COLUMN statements passed through."""
    return _statements(spark, source_dir, "drop_column")


def add_column_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """ADD COLUMN as ALTER TABLE db.t ADD COLUMN c type, type from the table description."""
    return _statements(spark, source_dir, "add_column")


def modify_column_ddl(spark: SparkSession, source_dir: str) -> DataFrame:
    """MODIFY COLUMN as ALTER TABLE db.t MODIFY COLUMN c type."""
    return _statements(spark, source_dir, "modify_column")


def ddl_dead_letter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema changes that get no statement, each with a reason."""
    t = _translated(spark, source_dir).where(F.col("reason").isNotNull())
    return t.select("seq", "change_index", "reason", F.col("value").alias("record"))


def schema_sync(spark: SparkSession, source_dir: str, config: DataFrame | None = None,
                with_index: bool = False) -> DataFrame:
    """Captured databases' schema changes as target statements or dead letters, in log order.

    A record that names no database at all is kept, so that it shows up as a dead letter.
    """
    every = _translated(spark, source_dir).withColumn("rec_db", ddl.record_database())
    config = config if config is not None else tables.sync_config(spark, source_dir)
    t = capture.keep_captured(every, config, "rec_db").unionByName(every.where("rec_db is null"))
    extra = ["change_index"] if with_index else []
    return t.select("seq", *extra, F.col("rec_db").alias("db"),
                    F.when(F.col("change_index").isNotNull(), F.col("table_name")).alias("table_name"),
                    "statement", "reason")


def dead_letter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected records and dead-lettered schema changes per reason and UTC day."""
    rej = envelope.rejected(parsed_log(spark, source_dir)).select("seq", "ts", "reason").dropDuplicates(["seq"])
    dl = _translated(spark, source_dir).where(F.col("reason").isNotNull()).select("seq", "ts", "reason")
    both = (rej.select(F.lit("record").alias("kind"), "reason", temporal.utc_date("ts").alias("day"))
            .unionByName(dl.select(F.lit("schema").alias("kind"), "reason", temporal.utc_date("ts").alias("day"))))
    return both.groupBy("kind", "reason", "day").agg(F.count(F.lit(1)).alias("n"))


def table_rename_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every created table's final name after following renames, or its drop."""
    return lineage.rename_lineage(table_changes(spark, source_dir))


def _catalog_events(spark, source_dir, config=None):
    t = _translated(spark, source_dir)
    config = config if config is not None else tables.sync_config(spark, source_dir)
    t = capture.keep_captured(t.withColumn("rec_db", F.col("database_name")), config, "rec_db")
    return schema_apply.apply_statements(t.withColumn("db", F.col("rec_db")))


def schema_apply_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target columns of every table after applying captured statements in order."""
    return schema_apply.final_schema(_catalog_events(spark, source_dir))


def schema_apply_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statements that could not be applied to the target, with a message."""
    e = _catalog_events(spark, source_dir)
    return e.where(F.col("kind") == "failed").select("db", "seq", "change_index", "table_name", "message")


def schema_drift_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row changes whose fields disagree with the target schema in force at their position."""
    versions = bounded_broadcast(schema_apply.schema_versions(_catalog_events(spark, source_dir)).select(
        F.col("db").alias("_v_db"), F.col("table_name").alias("_v_table"), "from_seq", "to_seq", "columns"))
    rows = valid_rows(spark, source_dir, "db", "table_name", "image")
    rows = capture.keep_captured(rows, tables.sync_config(spark, source_dir))
    cond = ((F.col("db") == F.col("_v_db")) & (F.col("table_name") == F.col("_v_table"))
            & (F.col("seq") > F.col("from_seq")) & (F.col("to_seq").isNull() | (F.col("seq") <= F.col("to_seq"))))
    j = rows.join(versions, cond).where(F.col("columns").isNotNull())
    fields = F.map_keys(F.try_variant_get("image", "$", "map<string,variant>"))
    cols = F.transform("columns", lambda c: c["column_name"])
    j = j.select("seq", "db", "table_name",
                 F.array_sort(F.array_except(fields, cols)).alias("extra_fields"),
                 F.array_sort(F.array_except(cols, fields)).alias("missing_columns"))
    return j.where((F.size("extra_fields") > 0) | (F.size("missing_columns") > 0))
