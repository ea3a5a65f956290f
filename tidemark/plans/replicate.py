"""The replication job's entry points, batch and streaming.

``replicate`` answers "what do the captured tables hold now?" in one batch
pass over the log.  ``run_replication`` runs the same logic as a
Structured Streaming job over a landing folder, writing replica deltas,
quarantine, schema history, load requests and notices to a target folder
with per-batch idempotent writes, so it can be stopped and restarted from
its checkpoint at any point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.replica import replicate_rows
from tidemark.sources import tables
from tidemark.streaming.consumers import ConsumerGroup, consume
from tidemark.streaming.replication import Replication, read_log_stream, run_name


def replicate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live rows of every captured keyed table after the whole log, renames followed."""
    return replicate_rows(spark, source_dir)


def run_replication(spark: SparkSession, landing: str, config_dir: str, target: str, checkpoint: str,
                    transport=None, notices=None, available_now: bool = True,
                    max_files_per_trigger: int | None = None, connect=None) -> Replication:
    """Run streaming replication of the log files in ``landing`` into ``target``.

    ``config_dir`` holds ``sync_config`` and ``schema_baseline``.  With
    ``available_now`` the queries drain the files present and stop;
    otherwise they keep running on a one-second trigger.  The target is loaded if a ``transport`` is
    given, and its schema changed through ``connect``.  Returns the job,
    whose ``replica()``, ``statements()`` and ``quarantine()`` read the
    results back.
    """
    job = Replication(spark, tables.sync_config(spark, config_dir), tables.schema_baseline(spark, config_dir),
                      target, transport=transport, notices=notices, connect=connect)
    return _run(job, job.start(read_log_stream(spark, landing, max_files_per_trigger), checkpoint, available_now), checkpoint, available_now)


def run_topic_replication(job: Replication, messages: DataFrame, group: ConsumerGroup, checkpoint: str, seq: Column,
                          available_now: bool = True) -> Replication:
    """Run ``job`` on change topics (a stream of Kafka rows) instead of a landed log, as consumer group ``group``.

    ``seq`` reads a message's log position.  All records of a database must come through one partition, in
    log order; partitions may be read at any speed, since schema changes and rows of different
    databases do not meet.  Offsets are committed when a batch's changes are written.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        job.process_batch(batch.select(seq.cast("long").alias("seq"), F.col("timestamp").alias("ts"), F.col("value").cast("string").alias("value")), batch_id)

    job.run = run_name(checkpoint)
    return _run(job, consume(messages, group, process, checkpoint, available_now), checkpoint, available_now)


def _run(job: Replication, changes, checkpoint: str, available_now: bool) -> Replication:
    if available_now:
        changes.awaitTermination()
    if job.transport is not None:
        loads = job.start_loads(checkpoint.rstrip("/") + "-loads", available_now)
        if available_now:
            loads.awaitTermination()
    return job
