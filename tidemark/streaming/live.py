"""Live streaming jobs: the tail feed and event-time hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import envelope
from tidemark.plans.monitoring import hourly_counts
from tidemark.plans.typed import console_lines, print_lines, tail_feed
from tidemark.streaming import fs

LATENESS = "2 hours"


def valid_row_stream(log_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Valid row changes of a change-log stream, redeliveries dropped.

    Copies of a record share its seq and ts, so dropping repeats within
    the watermark keeps the dedup state bounded by event-time progress.
    """
    rows = envelope.row_changes(envelope.parse_records(log_stream)).select("seq", "ts", "op", "db", "table_name")
    return rows.withWatermark("ts", lateness).dropDuplicatesWithinWatermark(["seq"])


def start_tail(spark: SparkSession, typed_stream: DataFrame, checkpoint: str, start_seq: int | None = None,
               latest_seq: int | None = None, available_now: bool = False):
    """Print the tail feed's lines to standard error, starting from the newest position.

    The start position is fixed once, on first start, and kept next to
    the checkpoint so a restart continues where it stopped instead of
    jumping to a newer start.
    """
    marker = checkpoint.rstrip("/") + "_start_seq"
    saved = fs.read_text(spark, marker)
    if saved is not None:
        start_seq = int(saved)
    else:
        if start_seq is None:
            start_seq = latest_seq if latest_seq is not None else -1
        fs.write_text(spark, marker, str(start_seq))
    # A change delivered again is printed once: positions already seen are kept as state.
    feed = tail_feed(typed_stream.where(F.col("seq") > F.lit(start_seq)).dropDuplicates(["seq"]))

    def emit(batch: DataFrame, batch_id: int) -> None:
        print_lines(console_lines(batch))
    w = feed.writeStream.foreachBatch(emit).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_hourly_counts(rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Stream per-database hourly counts of row changes in event time.

    ``rows`` come from ``valid_row_stream``, whose two-hour watermark bounds
    the state and accepts the lagging servers' late rows; append mode emits
    each window once, when the watermark has passed its end.
    """
    counts = hourly_counts(rows)
    w = counts.writeStream.outputMode("append").format("parquet").option("path", sink) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _window_summary_stream(rows: DataFrame, seconds: int = 1) -> DataFrame:
    from tidemark.operators import envelope as env
    w = F.window("ts", f"{seconds} second")
    return (rows.withColumn("merge_type", env.merge_type("op"))
            .groupBy(w.alias("w"), "merge_type", "db", "table_name")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .select(F.col("w.start").alias("window_start"), "merge_type", "db", "table_name",
                    "n_records", "first_seq", "last_seq"))


def start_window_summary(rows: DataFrame, target: str, checkpoint: str, available_now: bool = True):
    """Stream one-second window summaries per merge type, database and table.

    Update mode emits a window's counts whenever new rows arrive, late rows
    included (the two-hour watermark of ``valid_row_stream`` bounds the
    state).  Each micro-batch's updates are written under its batch id, so
    a replayed batch rewrites the same folder; ``read_window_summary``
    keeps the newest update of every window.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite") \
             .parquet(f"{target.rstrip('/')}/batch_id={batch_id}")
    w = (_window_summary_stream(rows).writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 second")
    return w.start()


def read_window_summary(spark: SparkSession, target: str) -> DataFrame:
    """The current summary: each window group's newest update."""
    from tidemark.operators import replica
    updates = spark.read.parquet(target)
    last = replica.latest_per_key(updates, ["window_start", "merge_type", "db", "table_name"], order="batch_id",
                                  carry=["n_records", "first_seq", "last_seq"])
    return last.drop("batch_id")


def tail_from_landing(spark: SparkSession, landing: str, checkpoint: str, available_now: bool = False):
    """Tail a landing folder of typed change files from its newest position.

    On first start the newest landed seq becomes the start position (kept
    beside the checkpoint); only changes after it are printed.
    """
    schema = spark.read.parquet(landing).schema
    latest = spark.read.parquet(landing).agg(F.max("seq")).first()[0]
    stream = spark.readStream.schema(schema).parquet(landing)
    return start_tail(spark, stream, checkpoint, latest_seq=latest, available_now=available_now)
