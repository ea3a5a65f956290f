"""Streaming replication: stop and restart from the checkpoint equals the batch replica."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tests.conftest import LOG_SCHEMA, column, land, row_record, schema_record, table_change
from tidemark.plans import replicate
from tidemark.plans.replicate import run_replication
from tidemark.streaming.replication import Replication
from tidemark.streaming.sinks import DirectoryTopic, FileLoadTransport


def _log():
    def create(name, pk):
        return [table_change("CREATE", "shop_0", name, pk, [])]
    log = [(1, schema_record("shop_0", "CREATE TABLE a (...)", create("a", ["id"]))),
           (2, schema_record("shop_9", "CREATE TABLE a (...)", [table_change("CREATE", "shop_9", "a", ["id"], [])]))]
    seq = 10
    for i in range(30):
        k = i % 7
        op = "c" if i < 7 else ("d" if i % 5 == 0 else "u")
        img = {"id": k, "v": i}
        log.append((seq, row_record(op, "shop_0", "a", before=img if op == "d" else None,
                                    after=None if op == "d" else img)))
        seq += 10
        if i == 14:
            log.append((seq, schema_record("shop_0", "RENAME TABLE a TO a_old",
                                           [table_change("ALTER", "shop_0", "a_old", ["id"], [])])))
            log.append((seq + 5, schema_record("shop_0", "CREATE TABLE a (...)", create("a", ["id"]))))
            seq += 10
    log.append((seq, row_record("c", "shop_9", "a", after={"id": 1})))
    log.append((seq + 10, "{broken"))
    return log


def test_stop_and_resume_equals_batch(spark, tmp_path):
    src = land(spark, str(tmp_path / "src"), _log())
    landing, target, ckpt = (str(tmp_path / n) for n in ("landing", "target", "ckpt"))
    log = spark.read.parquet(f"{src}/change_log.parquet")
    stop = 160
    log.where(F.col("seq") <= stop).repartitionByRange(2, "seq").write.mode("append").parquet(landing)
    transport = FileLoadTransport(str(tmp_path / "loads"))
    notices = DirectoryTopic(spark, str(tmp_path / "topics"))
    run_replication(spark, landing, src, target, ckpt, transport=transport, notices=notices, max_files_per_trigger=1)
    log.where(F.col("seq") > stop).repartitionByRange(2, "seq").write.mode("append").parquet(landing)
    job = run_replication(spark, landing, src, target, ckpt, transport=transport, notices=notices,
                          max_files_per_trigger=1)
    streamed = {(r.table_name, r.key_json): (json.loads(r.row_json), r.seq) for r in job.replica().collect()}
    batch = {(r.table_name, r.key_json): (json.loads(r.row_json), r.seq)
             for r in replicate.replicate(spark, src).collect()}
    assert streamed == batch
    assert {t for t, _ in streamed} == {"a_old", "a"}
    job.write_replicas(str(tmp_path / "published"))
    assert sorted(p.name for p in (tmp_path / "published" / "db=shop_0").iterdir()) == ["table_name=a", "table_name=a_old"]
    assert [r.reason for r in job.quarantine().collect()] == ["not_json"]
    assert notices.read("sync_table").count() > 0


def test_replayed_batch_has_no_further_effect(spark, tmp_path):
    src = land(spark, str(tmp_path / "src"), _log())
    from tidemark.sources import tables
    from tidemark.streaming.replication import Replication
    job = Replication(spark, tables.sync_config(spark, src), tables.schema_baseline(spark, src), str(tmp_path / "t"),
                      transport=FileLoadTransport(str(tmp_path / "loads")),
                      notices=DirectoryTopic(spark, str(tmp_path / "topics")))
    batch = spark.read.parquet(f"{src}/change_log.parquet")
    job.process_batch(batch, 0)
    job.start_loads(str(tmp_path / "loading")).awaitTermination()
    first = {(r.table_name, r.key_json): (json.loads(r.row_json), r.seq) for r in job.replica().collect()}
    labels = sorted(p.name for p in (tmp_path / "loads").iterdir())
    n_notices = job.notices.read("sync_table").count()
    job.process_batch(batch, 0)
    job.start_loads(str(tmp_path / "loading")).awaitTermination()
    again = {(r.table_name, r.key_json): (json.loads(r.row_json), r.seq) for r in job.replica().collect()}
    assert again == first
    assert sorted(p.name for p in (tmp_path / "loads").iterdir()) == labels
    assert job.notices.read("sync_table").count() == n_notices > 0
    expected = {(r.table_name, r.key_json): (json.loads(r.row_json), r.seq)
                for r in replicate.replicate(spark, src).collect()}
    assert first == expected


def test_new_database_is_backfilled_while_known_ones_carry_on(spark, tmp_path):
    early = [(15, row_record("c", "shop_9", "a", after={"id": 7, "v": 1}))]
    src = land(spark, str(tmp_path / "src"), _log() + early)
    from tidemark.sources import tables
    from tidemark.streaming.replication import Replication
    job = Replication(spark, tables.sync_config(spark, src), tables.schema_baseline(spark, src), str(tmp_path / "t"))
    log = spark.read.parquet(f"{src}/change_log.parquet")
    job.process_batch(log.where(F.col("seq") <= 200), 0)
    before = {(r.db, r.table_name, r.key_json) for r in job.replica().collect()}
    assert {db for db, _, _ in before} == {"shop_0"}
    assert job.add_databases(["shop_9", "shop_0"], log.where(F.col("seq") <= 200), "add-shop-9") == ["shop_9"]
    job.process_batch(log.where(F.col("seq") > 200), 1)
    got = {(r.db, r.table_name, r.key_json): (json.loads(r.row_json), r.seq) for r in job.replica().collect()}
    folder = land(spark, str(tmp_path / "both"), _log() + early, config=(("shop_0", "*"), ("shop_9", "*")))
    expected = {(r.db, r.table_name, r.key_json): (json.loads(r.row_json), r.seq)
                for r in replicate.replicate(spark, folder).collect()}
    assert got == expected and ("shop_9", "a", "[7]") in got


class Recorded:
    """A target that notes down each statement; CREATE of table ``bad`` fails."""

    def __init__(self, path):
        self.path = path

    def execute(self, sql):
        with open(self.path, "a") as f:
            f.write(sql.split(" (")[0] + "\n")
        if "bad" in sql:
            raise ValueError("refused")


def test_target_gets_each_change_and_statement_once(spark, tmp_path):
    """A late copy sends nothing, and a row that waited for its table is sent when the table is described."""
    def create(name):
        return schema_record("shop_0", f"CREATE TABLE {name} (...)", [table_change("CREATE", "shop_0", name, ["id"], [])])

    def write(key, v, table="a"):
        return row_record("u", "shop_0", table, after={"id": key, "v": v})
    waves = [[(1, create("a")), (2, create("bad")), (10, write(1, "old")), (20, write(1, "new")), (30, write(7, "early", "b"))],
             [(10, write(1, "old"))],
             [(25, create("b")), (40, write(2, "last"))]]
    src = land(spark, str(tmp_path / "src"), waves[0])
    log, sent = str(tmp_path / "statements"), str(tmp_path / "loads")
    bodies, ckpt = [], str(tmp_path / "ckpt")
    for i, wave in enumerate(waves):
        land(spark, str(tmp_path / f"wave{i}"), wave)
        spark.read.parquet(str(tmp_path / f"wave{i}" / "change_log.parquet")).write.mode("append").parquet(str(tmp_path / "landing"))
        job = run_replication(spark, str(tmp_path / "landing"), src, str(tmp_path / "t"), ckpt,
                              transport=FileLoadTransport(sent), connect=lambda: Recorded(log))
        found = {p.name: json.loads(p.read_text()) for p in (tmp_path / "loads").iterdir()}
        bodies.append(sorted(row["v"] for f in found.values() for row in json.loads(f["body"])))
    assert bodies == [["new"], ["new"], ["early", "last", "new"]]
    ran = open(log).read().splitlines()
    assert [s.rsplit(" ", 1)[1] for s in ran] == ["shop_0.a", "shop_0.bad", "shop_0.b"]
    assert {r.seq: r.ok for r in job.statements_run().collect()} == {1: True, 2: False, 25: True}
    assert {r.key_json for r in job.replica().collect()} == {"[1]", "[2]", "[7]"}


def test_a_batch_keeps_no_record_twice(spark, scratch, monkeypatch):
    # Made-up records: a described table with one change, and a text that is no record.
    t0 = dt.datetime(2026, 3, 2)
    base = schema_record("shop_0", "CREATE TABLE t", [table_change("CREATE", "shop_0", "t", ["id"], [column("id", "INT")])])
    rows = [(2, t0, row_record("c", "shop_0", "t", after={"id": 1, "note": "x"})), (3, t0, "no record")]
    batch = spark.createDataFrame(rows, LOG_SCHEMA)
    kept, persist = [], type(batch).persist
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: (kept.append(df), persist(df, *level))[1])
    job = Replication(spark, spark.createDataFrame([("shop_0", "*")], "member_id string, sync_table string"),
                      spark.createDataFrame([(1, t0, base)], LOG_SCHEMA), f"{scratch}/target")
    job.process_batch(batch, 0)
    assert kept and not any({"rec", "before", "after", "image_map"} & set(df.columns) for df in kept)
    assert [r.value for r in kept[0].orderBy("seq").collect()] == [None, "no record"]
    assert [(r.key_json, r.seq) for r in job.replica().collect()] == [("[1]", 2)]
    assert [(r.seq, r.value) for r in job.quarantine().collect()] == [(3, "no record")]
