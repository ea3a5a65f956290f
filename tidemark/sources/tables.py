"""Parquet readers for the landed CDC tables.

Each table lives at ``<source_dir>/<name>.parquet``.  Readers select only
the columns a job needs so Parquet column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, source_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


#: Inputs with fewer splits than this are small (a split is 128 MB at most).
THIN_PARTS = 16


def spread(df: DataFrame) -> DataFrame:
    """Give a small input a few partitions before CPU-heavy parsing.

    A file of few row groups would otherwise parse on a couple of cores.
    An input with ``THIN_PARTS`` splits or more is never shuffled, however
    many cores there are.
    """
    try:
        cores = min(df.sparkSession.sparkContext.defaultParallelism, THIN_PARTS)
        parts = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan their own splits.
        return df
    return df.repartition(cores) if parts < cores else df


def change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed change records: ``seq bigint, ts timestamp, value string``."""
    return spread(read_table(spark, source_dir, "change_log", ["seq", "ts", "value"]))


def schema_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema history recorded before the change log starts (same shape)."""
    return read_table(spark, source_dir, "schema_baseline", ["seq", "ts", "value"])


def sync_config(spark: SparkSession, source_dir: str) -> DataFrame:
    """The capture list: ``member_id string, sync_table string``."""
    return read_table(spark, source_dir, "sync_config", ["member_id", "sync_table"])


def typed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded change records with typed ``before``/``after`` structs."""
    return spread(read_table(spark, source_dir, "typed_changes"))


def topic_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kafka-shaped rows: key, value, topic, partition, offset, timestamp."""
    return spread(read_table(spark, source_dir, "topic_messages"))


def once_per(df: DataFrame, *keys: str) -> DataFrame:
    """Drop redelivered copies: rows equal in ``keys`` are identical copies.

    Call it after projecting to the columns a job needs, so the shuffle
    carries only those columns.
    """
    return df.dropDuplicates(list(keys))


def landed_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records with the micro-batch that received them: ``batch_id, seq, ts, value``."""
    return spread(read_table(spark, source_dir, "landed_batches", ["batch_id", "seq", "ts", "value"]))
