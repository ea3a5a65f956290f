"""Shared building blocks for jobs over the landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import envelope, history
from tidemark.operators.joins import bounded_broadcast
from tidemark.session import materialize
from tidemark.sources import tables
from tidemark.sources.tables import once_per


def log_between(spark: SparkSession, source_dir: str, after_seq=None, upto_seq=None) -> DataFrame:
    """The landed log restricted to ``after_seq < seq <= upto_seq`` at the scan."""
    log = tables.change_log(spark, source_dir)
    if after_seq is not None:
        log = log.where(F.col("seq") > F.lit(after_seq))
    if upto_seq is not None:
        log = log.where(F.col("seq") <= F.lit(upto_seq))
    return log


def parsed_log(spark: SparkSession, source_dir: str, after_seq=None, upto_seq=None) -> DataFrame:
    """Parsed records; position filters apply to the raw log, before parsing."""
    return envelope.parse_records(log_between(spark, source_dir, after_seq, upto_seq))


def valid_rows(spark: SparkSession, source_dir: str, *cols: str, upto_seq=None, dedup: bool = True,
               after_seq=None) -> DataFrame:
    """Valid row records projected to ``cols``, each seq once.

    The projection happens before the dedup shuffle so only the needed
    columns move.  ``dedup=False`` keeps redelivered copies, for callers
    whose reduction is idempotent (latest change per key).
    """
    rows = envelope.row_changes(parsed_log(spark, source_dir, after_seq, upto_seq))
    rows = rows.select(*list(dict.fromkeys(["seq", *cols])))
    return once_per(rows, "seq") if dedup else rows


def table_changes(spark: SparkSession, source_dir: str, upto_seq=None) -> DataFrame:
    """Table changes of the schema baseline and the log.

    The result is metadata-sized (one row per DDL table change) and is
    used by several joins of one job, so it is written once instead of
    being re-derived from the log for each use.  Jobs compute it once and
    pass it along; the next job reads the log as it then is.
    """
    recs = history.schema_log(tables.schema_baseline(spark, source_dir), log_between(spark, source_dir, None, upto_seq))
    return materialize(history.table_changes(recs))


def log_stats(spark: SparkSession, source_dir: str) -> tuple[int, int, int]:
    """``(min seq, max seq, rows)`` of the landed log, read from its seq column only."""
    lo, hi, n = tables.change_log(spark, source_dir).agg(
        F.min("seq"), F.max("seq"), F.count(F.lit(1))).first()
    return lo or 0, hi or 0, n


def with_keys(rows: DataFrame, versions: DataFrame, row_bound: int | None = None) -> DataFrame:
    """Attach each change's table key as of its position, and ``key_json``.

    Rows need ``db, table_name, seq, image_map``.  The key versions are
    broadcast after a size check; the range condition picks the version in
    force at the change.  Keyless tables get an empty key and NULL key_json.
    ``row_bound`` bounds the versions' rows (the schema history's size).
    """
    v = bounded_broadcast(versions.select(
        F.col("db").alias("_v_db"), F.col("table_name").alias("_v_table"),
        "from_seq", "to_seq", "primary_key"), row_bound=row_bound)
    cond = ((F.col("db") == F.col("_v_db")) & (F.col("table_name") == F.col("_v_table"))
            & (F.col("seq") >= F.col("from_seq"))
            & (F.col("to_seq").isNull() | (F.col("seq") < F.col("to_seq"))))
    joined = rows.join(v, cond, "left").drop("_v_db", "_v_table", "from_seq", "to_seq")
    return joined.withColumn("key_json", jsonv.key_json("image_map", F.coalesce("primary_key", F.array().cast("array<string>"))))


def keyed_rows(spark: SparkSession, source_dir: str, *cols: str, upto_seq=None, after_seq=None,
               changes: DataFrame | None = None) -> DataFrame:
    """Valid row records with ``key_json`` (NULL for keyless tables), redelivered copies included.

    Callers whose result copies would change filter and project first, then call ``once_per``: the
    shuffle then carries neither rows nor images that the job does not need.

    Keys come from the whole schema history up to ``upto_seq``, so rows
    after ``after_seq`` still see the key declared before it.  Pass the
    job's ``changes`` (``table_changes``) when the job uses them again.
    """
    need = list(dict.fromkeys(["db", "table_name", "image", *cols]))
    rows = valid_rows(spark, source_dir, *need, upto_seq=upto_seq, dedup=False, after_seq=after_seq)
    rows = rows.withColumn("image_map", jsonv.as_object("image"))
    if changes is None:
        changes = table_changes(spark, source_dir, upto_seq=upto_seq)
    versions = history.key_versions(changes)
    return with_keys(rows, versions, row_bound=history_rows(changes)).drop("image_map")


def history_rows(changes: DataFrame) -> int:
    """Rows of a (written) schema history; every table derived from it is at most this large."""
    return changes.count()
