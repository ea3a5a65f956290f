"""Monitoring jobs: arrival lateness and event-time change counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sequence
from tidemark.session import materialize
from tidemark.plans.common import log_stats, valid_rows

LATE_AFTER_S = 600


def lateness(spark: SparkSession, source_dir: str, bucket_rows: int = sequence.HOT_ROWS) -> DataFrame:
    """Each valid row change's lateness: the log's largest ts so far minus its own ts, in seconds."""
    rows = materialize(valid_rows(spark, source_dir, "ts", "db", "table_name").withColumn("_us", F.unix_micros("ts")))
    r = sequence.running_max(rows, "_us", out="_max_us", bucket_rows=bucket_rows,
                             bounds=log_stats(spark, source_dir))
    return r.withColumn("lateness_s", F.greatest(F.lit(0.0), (F.col("_max_us") - F.col("_us")) / F.lit(1e6))) \
            .drop("_us", "_max_us")


def late_event_report(spark: SparkSession, source_dir: str, threshold_s: int = LATE_AFTER_S) -> DataFrame:
    """Row changes more than ``threshold_s`` behind the log's event time."""
    return (lateness(spark, source_dir).where(F.col("lateness_s") > threshold_s)
            .select("seq", "db", "table_name", "ts", "lateness_s"))


def lateness_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate lateness quantiles per source database (exact count and maximum)."""
    q = F.percentile_approx("lateness_s", [0.5, 0.95, 0.99], 100_000)
    return (lateness(spark, source_dir).groupBy("db")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("lateness_s").alias("max_s"))
            .select("db", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99"), "max_s"))


def hourly_counts(rows: DataFrame) -> DataFrame:
    """Row changes per event-time hour and database (batch or streaming input)."""
    w = F.window("ts", "1 hour")
    return (rows.groupBy(w.alias("w"), "db").agg(F.count(F.lit(1)).alias("n_changes"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "db", "n_changes"))


def hourly_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final per-database hourly change counts over the whole log.

    The same ``hourly_counts`` operator runs on the live stream
    (``streaming.live.start_hourly_counts``) with a two-hour watermark.
    """
    return hourly_counts(valid_rows(spark, source_dir, "ts", "db"))
