"""Config-driven replication as Structured Streaming jobs.

Two streaming queries work side by side.  The first reads the landed change log and, for every micro-batch:

1. parses each record once and sets rejected records aside with a reason;
2. appends the batch's schema records to the schema history;
3. keys the row changes of captured databases by the table key in force at each change and writes the last
   change per key as the batch's replica delta.  Rows whose table no schema record describes yet wait, and
   join the batch that brings its description.

The second reads the deltas and loads the target.  Its state holds the last position sent for each row, so a late
copy of an old change sends nothing.  Before a batch is sent, the schema statements that the target has not
seen are run and recorded; after it, a ``{db, table}`` notice is published for each loaded table and window.

Every write goes to a folder named by the batch and is left alone once it is complete, so replaying a batch has no
further effect, and Spark's checkpoints record which batches are done.  The replica is read as the latest
change per key over all deltas, with renames from the schema history moving rows to their table's current name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import batching, capture, envelope, history, lineage, replica, schema_apply
from tidemark.operators import ddl as ddl_ops
from tidemark.operators.joins import bounded_broadcast
from tidemark.plans.common import with_keys
from tidemark.session import materialize
from tidemark.sources.tables import once_per
from tidemark.streaming import fs
from tidemark.streaming.sinks import STATEMENT_REPORT, apply_statements_to_target, send_loads

LOG_SCHEMA = "seq bigint, ts timestamp, value string"
DELTA_SCHEMA = "db string, table_name string, key_json string, seq bigint, ts timestamp, op string, row_json string"
WAITING_SCHEMA = "seq bigint, ts timestamp, op string, db string, table_name string, row_json string"


def _newer_than_sent(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The newest change of one row, if it is newer than the last one sent."""
    newest = pd.concat(list(frames)).nlargest(1, "seq")
    seq = int(newest.seq.iloc[0])
    if not state.exists or seq > state.get[0]:
        state.update((seq,))
        yield newest


class Replication:
    """Replicate captured databases from a change-log stream into the folder ``target``.

    ``config`` is the capture list (``member_id, sync_table``) and ``baseline`` the schema history recorded before
    the log starts.  ``transport`` sends bulk loads, ``notices`` publishes what was loaded, and
    ``connect`` opens the target for schema statements (see ``apply_statements_to_target``); all are optional.
    """

    def __init__(self, spark: SparkSession, config: DataFrame, baseline: DataFrame, target: str,
                 transport=None, notices=None, pipeline: str = "tidemark", connect: Callable | None = None):
        self.spark = spark
        self.config = config
        self.baseline = baseline
        self.root = target.rstrip("/")
        self.transport = transport
        self.notices = notices
        self.pipeline = pipeline
        self.connect = connect
        #: Names the batches of one checkpoint: another one counts its batches from 0 again.
        self.run = ""
        self._history: DataFrame | None = None

    # -- storage ---------------------------------------------------------
    def _write(self, df: DataFrame, name: str, batch: int | str) -> None:
        """Write a batch's part of table ``name``, unless an earlier attempt completed it."""
        path = f"{self.root}/{name}/batch={self.run}{batch}"
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            df.write.mode("overwrite").parquet(path)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/{name}"
        if not any(not c.startswith(("_", ".")) for c in fs.children(self.spark, path)):
            return self.spark.createDataFrame([], schema + ", batch string")
        return self.spark.read.schema(schema + ", batch string").parquet(path)

    # -- reads -----------------------------------------------------------
    def schema_records(self) -> DataFrame:
        logged = self._read("schema_log", "seq bigint, ts timestamp, value string, history_text string").drop("batch")
        base = history.schema_log(self.baseline, self.spark.createDataFrame([], LOG_SCHEMA))
        return once_per(base.unionByName(logged), "seq")

    def table_changes(self) -> DataFrame:
        """The schema history so far; put together anew only after a batch that held schema records."""
        if self._history is None:
            self._history = materialize(history.table_changes(self.schema_records()))
        return self._history

    def quarantine(self) -> DataFrame:
        return once_per(self._read("quarantine", "seq bigint, ts timestamp, reason string, value string").drop("batch"), "seq")

    def statements(self) -> DataFrame:
        """Target statements and dead letters of captured databases."""
        t = ddl_ops.translate(self.table_changes()).withColumn("rec_db", ddl_ops.record_database())
        return capture.keep_captured(t, self.config, "rec_db")

    def catalog_events(self) -> DataFrame:
        return schema_apply.apply_statements(self.statements().withColumn("db", F.col("rec_db")))

    def replica(self) -> DataFrame:
        """Live rows: ``db, table_name, key_json, row_json, seq``."""
        stretches = lineage.name_stretches(self.table_changes())
        named = replica.with_final_names(self._read("replica_delta", DELTA_SCHEMA), stretches)
        last = replica.latest_per_key(named, [*replica.REPLICA_KEY, "stretch"], carry=["op", "row_json"])
        return replica.follow_renames(last, stretches)

    def write_replicas(self, path: str) -> None:
        """Publish the current replica as one table per source table.

        Rows land under ``db=<db>/table_name=<table>/``; each folder is one
        replica table.  Writing replaces the whole published copy, so a
        repeated publish leaves it unchanged.
        """
        self.replica().write.mode("overwrite").partitionBy("db", "table_name").parquet(path)

    # -- changes to deltas -----------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Kept for several uses: of a row change its image alone, of any other record its text.
        is_row = F.col("kind") == "row"
        parsed = envelope.parse_records(batch).select(
            "seq", "ts", "kind", "reason", "history_text", "op", "db", "table_name",
            F.when(is_row, F.col("image")).alias("image"), F.when(~is_row, F.col("value")).alias("value")).persist()
        try:
            self._write(envelope.rejected(parsed), "quarantine", batch_id)
            described = envelope.schema_records(parsed).select("seq", "ts", "value", "history_text")
            rows = envelope.row_changes(parsed).select("seq", "ts", "op", "db", "table_name", "image")
            rows = capture.keep_captured(rows, self.config).withColumn("is_new", F.lit(True))
            if not described.isEmpty():
                self._write(described, "schema_log", batch_id)
                self._history = None
                rows = rows.unionByName(self._waiting_for(described, batch_id).withColumn("is_new", F.lit(False)))
            self._write_deltas(rows, batch_id)
        finally:
            parsed.unpersist()

    def _waiting_for(self, described: DataFrame, batch_id: int) -> DataFrame:
        """Rows of earlier batches that waited for the tables ``described`` now."""
        tables = history.describing_changes(history.table_changes(described)).select("db", "table_name").distinct()
        rows = self._read("waiting", WAITING_SCHEMA).where(F.col("batch") != f"{self.run}{batch_id}").drop("batch")
        return (rows.join(bounded_broadcast(tables), ["db", "table_name"], "left_semi")
                .withColumn("image", jsonv.parse("row_json")).drop("row_json"))

    def _write_deltas(self, rows: DataFrame, batch: int | str) -> None:
        changes = self.table_changes()
        keyed = with_keys(rows.withColumn("image_map", jsonv.as_object("image")), history.key_versions(changes)).drop("image_map").persist()
        try:
            row_json = jsonv.to_text("image").alias("row_json")
            waiting = keyed.where("primary_key is null and is_new").select("seq", "ts", "op", "db", "table_name", row_json)
            if not waiting.isEmpty():
                self._write(waiting, "waiting", batch)
            # A rename within the batch parts the changes of two tables of one name.
            named = keyed.where("key_json is not null").withColumn("source_name", F.col("table_name"))
            named = replica.with_final_names(named, lineage.name_stretches(changes))
            last = replica.latest_per_key(named, ["db", "source_name", "stretch", "key_json"], carry=["ts", "op", "image"])
            self._write(last.select("db", F.col("source_name").alias("table_name"), "key_json", "seq", "ts", "op", row_json),
                        "replica_delta", batch)
        finally:
            keyed.unpersist()

    def add_databases(self, added: list[str], log: DataFrame, name: str) -> list[str]:
        """Start capturing ``added`` databases while the known ones carry on.

        Databases not captured before are snapshotted from ``log`` (the landed change log so far) as a delta of
        their own, called ``name``.  Later batches capture them through the widened list; changes seen
        twice are harmless because the replica keeps the largest seq per key.
        Returns the newly captured databases.
        """
        known = {r.db for r in capture.captured_databases(self.config).collect()}
        new = sorted({a for a in added if a not in known})
        self.config = capture.with_added(self.config, list(added))
        if new:
            rows = envelope.row_changes(envelope.parse_records(log)).where(F.col("db").isin(*new))
            self._write_deltas(rows.select("seq", "ts", "op", "db", "table_name", "image", F.lit(True).alias("is_new")), f"added-{name}")
        return new

    # -- deltas to the target --------------------------------------------
    def apply_statements(self) -> None:
        """Run the schema statements that the target has not seen, in log order, and record each outcome.

        The record is written when all have run.  After a crash before that, statements can be tried again; the
        target then refuses what it already has, which is recorded as a failure.
        """
        known = self._read("statements_run", STATEMENT_REPORT).select("db", "seq", "change_index")
        todo = self.statements().where("statement is not null").withColumn("db", F.col("rec_db"))
        todo = todo.select("db", "seq", "change_index", "statement").join(known, ["db", "seq", "change_index"], "left_anti")
        todo = materialize(todo)
        if not todo.isEmpty():
            last = todo.agg(F.max("seq")).first()[0]
            apply_statements_to_target(todo, self.connect).write.mode("append").parquet(f"{self.root}/statements_run/batch=upto-{last}")

    def statements_run(self) -> DataFrame:
        """What became of each schema statement: ``db, seq, change_index, statement, ok, message``."""
        return self._read("statements_run", STATEMENT_REPORT).drop("batch")

    def load_batch(self, rows: DataFrame, batch: str) -> None:
        """Load changed rows (``DELTA_SCHEMA``).  Labels name the batch: a retry repeats them."""
        rows = rows.withColumn("image", jsonv.parse("row_json")).persist()
        try:
            self._history = None  # the other query may have added to it
            if self.connect is not None:
                self.apply_statements()
            requests = batching.load_requests(rows, f"{self.pipeline}-{batch}").persist()
            send_loads(requests, self.transport)
            if self.notices is not None:
                msgs = batching.sync_notices(requests).select(F.lit(None).cast("string").alias("key"), "value")
                self.notices.publish(msgs, "sync_table", write_id=f"{self.pipeline}-{batch}")
            requests.unpersist()
        finally:
            rows.unpersist()

    def start_loads(self, checkpoint: str, available_now: bool = True, processing_time: str = "1 second"):
        """Start the query that loads the target with what the deltas bring."""
        fs.make_folder(self.spark, f"{self.root}/replica_delta")
        deltas = self.spark.readStream.schema(DELTA_SCHEMA + ", batch string").parquet(f"{self.root}/replica_delta").drop("batch")
        newer = deltas.groupBy(*replica.REPLICA_KEY).applyInPandasWithState(
            _newer_than_sent, DELTA_SCHEMA, "seq bigint", "update", "NoTimeout")
        run = run_name(checkpoint)
        w = newer.writeStream.outputMode("update").foreachBatch(lambda rows, i: self.load_batch(rows, f"{run}{i}"))
        return _triggered(w.option("checkpointLocation", checkpoint), available_now, processing_time)

    def start(self, log_stream: DataFrame, checkpoint: str, available_now: bool = True,
              processing_time: str = "1 second"):
        """Start the query that turns the log into deltas (``available_now`` drains what is there and stops)."""
        self.run = run_name(checkpoint)
        w = log_stream.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return _triggered(w, available_now, processing_time)


def run_name(checkpoint: str) -> str:
    return f"{crc32(checkpoint.encode()):08x}-"


def _triggered(writer, available_now: bool, processing_time: str):
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()


def read_log_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed change-log files (``seq, ts, value`` Parquet) from ``landing``."""
    r = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(landing)
