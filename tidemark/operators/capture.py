"""The capture list: which databases a job replicates.

``sync_config.member_id`` names a database verbatim: case and spaces
count, and matching is by whole name, so ``mbr_1`` never captures
``mbr_10``.  ``sync_table`` is read but does not restrict capture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast


def captured_databases(config: DataFrame) -> DataFrame:
    """Distinct captured database names (``db``)."""
    return config.where(F.col("member_id").isNotNull()).select(F.col("member_id").alias("db")).distinct()


def with_added(config: DataFrame, added: list[str]) -> DataFrame:
    """The capture list with databases ``added`` joined to it."""
    spark = config.sparkSession
    extra = spark.createDataFrame([(a, "*") for a in added], "member_id string, sync_table string")
    return config.unionByName(extra)


def keep_captured(df: DataFrame, config: DataFrame, db_col: str = "db") -> DataFrame:
    """Rows of ``df`` whose database is captured (exact, whole-name match).

    The capture list is configuration-sized, so it is broadcast after a
    size check and the semi-join runs without shuffling ``df``.
    """
    dbs = bounded_broadcast(captured_databases(config).withColumnRenamed("db", "_cap_db"))
    return df.join(dbs, F.col(db_col) == F.col("_cap_db"), "left_semi")


def joined_list(config: DataFrame, suffix: str = "") -> DataFrame:
    """Distinct non-empty member_ids (+ ``suffix``), code-point sorted, comma-joined."""
    names = config.where(F.col("member_id").isNotNull() & (F.col("member_id") != ""))
    return names.agg(F.array_join(F.array_sort(F.collect_set(F.concat(F.col("member_id"), F.lit(suffix)))), ",")
                     .alias("list"))


def validation_issues(config: DataFrame, log_dbs: DataFrame) -> DataFrame:
    """Entries that would capture nothing or capture twice.

    ``log_dbs`` holds the distinct databases seen in the log (``db``).
    Issues: null, empty, padded, repeated, no_events.
    """
    counts = config.groupBy("member_id").agg(F.count(F.lit(1)).alias("n_rows"))
    seen = bounded_broadcast(log_dbs.select(F.col("db").alias("_seen")).distinct())
    counts = counts.join(seen, F.col("member_id") == F.col("_seen"), "left")
    m = F.col("member_id")
    trimmed = F.regexp_replace(m, r"^\s+|\s+$", "")
    issues = F.array_compact(F.array(
        F.when(m.isNull(), F.lit("null")),
        F.when(m == "", F.lit("empty")),
        F.when(m != trimmed, F.lit("padded")),
        F.when(F.col("n_rows") > 1, F.lit("repeated")),
        F.when((m != "") & F.col("_seen").isNull(), F.lit("no_events")),
    ))
    return counts.select("member_id", F.explode(issues).alias("issue"), "n_rows")
