"""Load batching, payload splitting, lateness and capture-list checks against brute force."""

import datetime as dt
import json
from urllib.request import Request

from tests.conftest import LOG_SCHEMA, row_record, schema_record, table_change
from tidemark.plans import loads, monitoring, records, schema
from tidemark.streaming.sinks import LoadRedirect, loaded

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def _land(spark, folder, rows, config=(("shop_0", "*"),)):
    spark.createDataFrame(rows, LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/change_log.parquet")
    spark.createDataFrame([], LOG_SCHEMA).write.mode("overwrite").parquet(f"{folder}/schema_baseline.parquet")
    spark.createDataFrame(list(config), "member_id string, sync_table string").write.mode("overwrite").parquet(
        f"{folder}/sync_config.parquet")
    return folder


def _at(ms):
    return T0 + dt.timedelta(milliseconds=ms)


def _log():
    create = [table_change("CREATE", "shop_0", "t", ["id"], [])]
    return [
        (1, _at(0), schema_record("shop_0", "CREATE TABLE t (...)", create)),
        (2, _at(100), row_record("c", "shop_0", "t", after={"id": 1, "s": "a=-=-=b"})),
        (3, _at(200), row_record("u", "shop_0", "t", before={"id": 1}, after={"id": 1, "s": "c"})),
        (4, _at(300), row_record("u", "shop_0", "t", before={"id": 1}, after={"id": 1, "s": "d"})),
        (5, _at(400), row_record("c", "shop_0", "t", after={"id": 2})),
        (6, _at(900), row_record("d", "shop_0", "t", before={"id": 2})),
        (7, _at(1100), "{bad"),
        (8, _at(1200), row_record("c", "shop_1", "t", after={"id": 3})),
        (9, _at(-3_600_000), row_record("u", "shop_0", "t", before={"id": 1}, after={"id": 1, "s": "late"})),
        (3, _at(200), row_record("u", "shop_0", "t", before={"id": 1}, after={"id": 1, "s": "c"})),
    ]


def test_window_batches_keep_every_row_once_in_order(spark, tmp_path):
    folder = _land(spark, str(tmp_path), _log())
    got = {(r.merge_type, r.db, r.window_start): r for r in loads.batch_concat(spark, folder).collect()}
    merge = got[("MERGE", "shop_0", T0)]
    assert [json.loads(p)["s"] for p in merge.pieces] == ["c", "d"]
    append = got[("APPEND", "shop_0", T0)]
    assert [json.loads(p)["id"] for p in append.pieces] == [1, 2]
    assert "a=-=-=b" in append.payload and append.payload.count("=-=-=") == 2
    # The late record falls into the window of its own time.
    assert ("MERGE", "shop_0", T0 - dt.timedelta(hours=1)) in got
    bodies = {(r.merge_type, r.window_start): json.loads(r.body) for r in loads.batch_json_array(spark, folder).collect()}
    assert [b["s"] for b in bodies[("MERGE", T0)]] == ["c", "d"]
    summary = {(r.merge_type, r.db, r.window_start): (r.n_records, r.first_seq, r.last_seq)
               for r in loads.keyed_tumbling_window(spark, folder).collect()}
    assert summary[("MERGE", "shop_0", T0)] == (2, 3, 4)


def test_split_validate_numbers_pieces_through_the_window(spark, tmp_path):
    folder = _land(spark, str(tmp_path), _log())
    pieces = {(r.window_start, r.piece_no): (r.piece, r.valid) for r in loads.batch_split_validate(spark, folder).collect()}
    first = [pieces[(T0, i)] for i in range(1, 8)]
    # seq 1, seq 2 cut in two at the delimiter inside its value, then seq 3..6.
    assert [v for _, v in first] == [True, False, False, True, True, True, True]
    assert pieces[(T0 + dt.timedelta(seconds=1), 1)] == ("{bad", False)


def test_load_requests_last_change_per_key_and_stable_labels(spark, tmp_path):
    folder = _land(spark, str(tmp_path), _log())
    reqs = loads.load_requests(spark, folder).collect()
    by = {(r.window_start, r.merge_type): r for r in reqs}
    append = by[(T0, "APPEND")]
    assert [row["s"] for row in json.loads(append.body)] == ["d"]
    assert by[(T0, "DELETE")].row_count == 1 and json.loads(by[(T0, "DELETE")].body) == [{"id": 2}]
    assert append.path == "/api/shop_0/t/_stream_load"
    again = {(r.window_start, r.merge_type): r.label for r in loads.load_requests(spark, folder).collect()}
    assert again == {k: r.label for k, r in by.items()}
    assert len(set(again.values())) == len(again)
    notices = {(r.window_start, r.value) for r in loads.table_sync_notify(spark, folder).collect()}
    assert (T0, '{"db":"shop_0","table":"t"}') in notices and all("shop_1" not in v for _, v in notices)


def test_lateness_against_brute_force(spark, tmp_path):
    folder = _land(spark, str(tmp_path), _log())
    got = {r.seq: r.lateness_s for r in monitoring.late_event_report(spark, folder, threshold_s=0).collect()}
    valid = [(s, t) for s, t, v in sorted(set(_log())) if s in (2, 3, 4, 5, 6, 8, 9)]
    best, want = None, {}
    for s, t in valid:
        best = t if best is None else max(best, t)
        late = (best - t).total_seconds()
        if late > 0:
            want[s] = late
    assert got == want
    q = {r.db: (r.n, r.max_s) for r in monitoring.lateness_quantiles(spark, folder).collect()}
    assert q["shop_0"] == (6, max(want.values()))


def test_capture_list_checks(spark, tmp_path):
    config = [("shop_0", "*"), ("shop_0", "t"), (" shop_1", None), ("", None), (None, "*"), ("SHOP_9", "*")]
    folder = _land(spark, str(tmp_path), _log(), config=config)
    issues = {(r.member_id, r.issue): r.n_rows for r in records.sync_config_validation(spark, folder).collect()}
    assert issues == {("shop_0", "repeated"): 2, (" shop_1", "padded"): 1, (" shop_1", "no_events"): 1,
                      ("", "empty"): 1, (None, "null"): 1, ("SHOP_9", "no_events"): 1}
    lists = records.capture_database_list(spark, folder).first().database_list
    assert lists == " shop_1,SHOP_9,shop_0"
    captured = {r.seq for r in records.capture_filter(spark, folder).collect()}
    assert captured == {1, 2, 3, 4, 5, 6, 9}


def test_schema_drift_rows(spark, tmp_path):
    cols = [{"name": "id", "typeName": "BIGINT", "length": 20}, {"name": "note", "typeName": "VARCHAR", "length": 5}]
    renamed = [cols[0], {"name": "memo", "typeName": "TEXT"}]
    rows = [
        (1, T0, schema_record("shop_0", "CREATE TABLE t (...)", [table_change("CREATE", "shop_0", "t", ["id"], cols)])),
        (2, T0, row_record("c", "shop_0", "t", after={"id": 1, "note": "x"})),
        (3, T0, schema_record("shop_0", "ALTER TABLE t CHANGE COLUMN note memo TEXT",
                              [table_change("ALTER", "shop_0", "t", ["id"], renamed)])),
        (4, T0, row_record("u", "shop_0", "t", before={"id": 1, "note": "x"}, after={"id": 1, "memo": "y"})),
    ]
    folder = _land(spark, str(tmp_path), rows)
    drift = [(r.seq, r.extra_fields, r.missing_columns) for r in schema.schema_drift_rows(spark, folder).collect()]
    assert drift == [(4, ["memo"], ["note"])]


def test_load_sizes_and_freshness(spark, tmp_path):
    from tidemark.plans import replica
    folder = _land(spark, str(tmp_path), _log())
    sizes = {(r.day, r.db, r.table_name): r for r in loads.load_request_sizes(spark, folder).collect()}
    reqs = loads.load_requests(spark, folder).collect()
    total = sum(len(r.body.encode()) for r in reqs)
    assert sum(r.body_bytes for r in sizes.values()) == total
    assert sum(r.n_requests for r in sizes.values()) == len(reqs)
    fresh = {(r.db, r.table_name): r for r in replica.replica_freshness(spark, folder).collect()}
    assert set(fresh) == {("shop_0", "t")}
    # The newest replicated change is seq 6 at 0.9 s; the last applied one (seq 9) is an hour older.
    assert fresh[("shop_0", "t")].last_seq == 9 and fresh[("shop_0", "t")].lag_s == 3600.9


def test_split_numbering_with_hot_seconds_equals_plain(spark, data_dir):
    sf = f"{data_dir}/sf0.01"
    plain = {(r.window_start, r.piece_no): r.piece for r in loads.batch_split_validate(spark, sf).collect()}
    bucketed = {(r.window_start, r.piece_no): r.piece for r in loads.batch_split_validate(spark, sf, hot_rows=2).collect()}
    assert bucketed == plain


def test_a_redirected_load_is_sent_whole():
    load = Request("http://front.invalid/api/db/t/_stream_load", data=b"[1]", method="PUT", headers={"Label": "l1"})
    again = LoadRedirect().redirect_request(load, None, 307, "", {}, "http://user:word@back.invalid:8040/api/db/t/_stream_load?x=1")
    assert (again.get_method(), again.data, again.get_header("Label")) == ("PUT", b"[1]", "l1")
    assert again.full_url == "http://back.invalid:8040/api/db/t/_stream_load?x=1"


def test_a_known_label_counts_once_its_load_finished():
    assert loaded({"Status": "Success"})
    assert loaded({"Status": "Label Already Exists", "ExistingJobStatus": "FINISHED"})
    assert not loaded({"Status": "Label Already Exists", "ExistingJobStatus": "RUNNING"})
    assert not loaded({})
