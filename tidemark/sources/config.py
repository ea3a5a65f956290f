"""Reading the capture list from the source database's configuration table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sync_config_jdbc(spark: SparkSession, url: str, table: str, user: str | None = None,
                          password: str | None = None, driver: str | None = None) -> DataFrame:
    """``member_id, sync_table`` from a JDBC table, projected at the source."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            reader = reader.option(key, value)
    return reader.load().select("member_id", "sync_table")


def read_snapshot_jdbc(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                       partitions: int, fetch_size: int = 10_000, **options) -> DataFrame:
    """Read a source table whole in ``partitions`` key ranges, in parallel.

    Each range becomes one task, so a large table is snapshotted by many
    executors; ``fetch_size`` bounds the rows held per round trip.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", key).option("lowerBound", lower).option("upperBound", upper)
              .option("numPartitions", partitions).option("fetchsize", fetch_size))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()
