"""Live streaming runners: hourly event-time counts and the tail feed."""

import os

from pyspark.sql import functions as F

from tidemark.plans import monitoring
from tidemark.sources import tables
from tidemark.streaming import live
from tidemark.streaming.replication import read_log_stream


def test_hourly_stream_emits_final_windows_equal_to_batch(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    log = tables.change_log(spark, src)
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    mid = (lo + hi) // 2
    for cond in (F.col("seq") <= mid, F.col("seq") > mid):
        log.where(cond).coalesce(1).write.mode("append").parquet(landing)
    q = live.start_hourly_counts(live.valid_row_stream(read_log_stream(spark, landing, 1)), sink, ckpt)
    q.awaitTermination()
    emitted = {(r.window_start, r.db): r.n_changes for r in spark.read.parquet(sink).collect()}
    batch = {(r.window_start, r.db): r.n_changes for r in monitoring.hourly_change_counts(spark, src).collect()}
    assert emitted, "no window closed"
    assert all(batch[k] == v for k, v in emitted.items())


def test_tail_stream_runs_from_saved_start(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, ckpt = str(tmp_path / "typed"), str(tmp_path / "ckpt")
    spark.read.parquet(f"{src}/typed_changes.parquet").write.parquet(landing)
    stream = spark.readStream.schema(spark.read.parquet(landing).schema).parquet(landing)
    q = live.start_tail(spark, stream, ckpt, start_seq=0, available_now=True)
    q.awaitTermination()
    assert os.path.exists(ckpt + "_start_seq")
    q = live.start_tail(spark, stream, ckpt, available_now=True)
    q.awaitTermination()


def test_window_summary_stream_equals_batch(spark, data_dir, tmp_path):
    from tidemark.plans import loads
    src = f"{data_dir}/sf0.001"
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    log = tables.change_log(spark, src)
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    for a, b in ((lo - 1, (lo + hi) // 2), ((lo + hi) // 2, hi)):
        log.where((F.col("seq") > a) & (F.col("seq") <= b)).coalesce(1).write.mode("append").parquet(landing)
    q = live.start_window_summary(live.valid_row_stream(read_log_stream(spark, landing, 1)), target, ckpt)
    q.awaitTermination()
    streamed = {tuple(r) for r in live.read_window_summary(spark, target).collect()}
    batch = {tuple(r) for r in loads.keyed_tumbling_window(spark, src).collect()}
    assert streamed == batch


def test_topic_source_stream_equals_batch(spark, data_dir, tmp_path):
    from tidemark.plans import topics as topic_jobs
    from tidemark.sources import topics
    src = f"{data_dir}/sf0.001"
    landing, sink, ckpt = (str(tmp_path / n) for n in ("landing", "sink", "ckpt"))
    raw = spark.read.parquet(f"{src}/topic_messages.parquet")
    raw.write.parquet(landing)
    raw.limit(50).write.mode("append").parquet(landing)  # a second delivery of some messages
    stream = spark.readStream.schema(raw.schema).parquet(landing)
    q = (topics.text_messages(stream).writeStream.format("parquet").option("path", sink)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = sorted(map(tuple, spark.read.parquet(sink).collect()), key=repr)
    batch = sorted(map(tuple, topic_jobs.topic_source(spark, src).collect()), key=repr)
    assert streamed == batch


def test_tail_from_landing_starts_at_newest(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    landing, ckpt = str(tmp_path / "typed"), str(tmp_path / "ckpt")
    typed_rows = spark.read.parquet(f"{src}/typed_changes.parquet")
    typed_rows.write.parquet(landing)
    q = live.tail_from_landing(spark, landing, ckpt, available_now=True)
    q.awaitTermination()
    newest = typed_rows.agg(F.max("seq")).first()[0]
    with open(ckpt + "_start_seq", encoding="utf-8") as f:
        assert int(f.read()) == newest
