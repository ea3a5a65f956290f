"""Replica semantics: equal to a dictionary replay, invariant to order, repeats and renames."""

import json
import math
import random

from tests.conftest import land, row_record, schema_record, table_change
from tidemark.plans import replica, replicate


def _random_log(seed, n=160, keys=8):
    rng = random.Random(seed)
    log = [(1, schema_record("shop_0", "CREATE TABLE t (...)", [table_change("CREATE", "shop_0", "t", ["id"], [])]))]
    live = {}
    for i in range(n):
        seq = 10 + i * 10
        k = 0 if rng.random() < 0.4 else rng.randrange(1, keys)  # key 0 is hot
        if k in live and rng.random() < 0.25:
            log.append((seq, row_record("d", "shop_0", "t", before=live.pop(k))))
        else:
            img = {"id": k, "v": rng.randrange(1000), "note": rng.choice(["a", None, "x=-=-=y", "ü"])}
            op = "u" if k in live else rng.choice(["c", "r"])
            log.append((seq, row_record(op, "shop_0", "t", before=live.get(k), after=img)))
            live[k] = img
    return log, live


def _replica(spark, folder):
    return {r.key_json: json.loads(r.row_json) for r in replica.replica_apply(spark, folder).collect()}


def test_replica_equals_replay_under_shuffle_and_repeats(spark, tmp_path):
    for seed in (1, 2):
        log, live = _random_log(seed)
        expected = {json.dumps([k]).replace(" ", ""): v for k, v in live.items()}
        a = land(spark, str(tmp_path / f"a{seed}"), log)
        assert _replica(spark, a) == expected
        rng = random.Random(seed)
        noisy = log + rng.sample(log, 40)
        rng.shuffle(noisy)
        b = land(spark, str(tmp_path / f"b{seed}"), noisy)
        assert _replica(spark, b) == expected


def test_old_change_replayed_after_delete_stays_deleted(spark, tmp_path):
    log = [(1, schema_record("shop_0", "CREATE TABLE t (...)", [table_change("CREATE", "shop_0", "t", ["id"], [])])),
           (2, row_record("c", "shop_0", "t", after={"id": 1, "v": 1})),
           (3, row_record("u", "shop_0", "t", before={"id": 1, "v": 1}, after={"id": 1, "v": 2})),
           (4, row_record("d", "shop_0", "t", before={"id": 1, "v": 2}))]
    replayed = log + [log[2]]
    assert _replica(spark, land(spark, str(tmp_path), replayed)) == {}


def test_renames_move_rows_and_names_can_be_reused(spark, tmp_path):
    def create(name):
        return [table_change("CREATE", "shop_0", name, ["id"], [])]
    log = [
        (1, schema_record("shop_0", "CREATE TABLE a (...)", create("a"))),
        (2, row_record("c", "shop_0", "a", after={"id": 1})),
        (3, row_record("c", "shop_0", "a", after={"id": 2})),
        (4, schema_record("shop_0", "RENAME TABLE `a` TO `b`", [table_change("ALTER", "shop_0", "b", ["id"], [])])),
        (5, row_record("u", "shop_0", "b", before={"id": 2}, after={"id": 2, "v": 1})),
        (6, schema_record("shop_0", "CREATE TABLE a (...)", create("a"))),
        (7, row_record("c", "shop_0", "a", after={"id": 9})),
        (8, schema_record("shop_0", "RENAME TABLE b TO c", [table_change("ALTER", "shop_0", "c", ["id"], [])])),
        (9, schema_record("shop_0", "DROP TABLE c", [table_change("DROP", "shop_0", "c")])),
        (10, row_record("c", "shop_1", "a", after={"id": 5})),
    ]
    folder = land(spark, str(tmp_path), log)
    got = {(r.table_name, r.key_json) for r in replicate.replicate(spark, folder).collect()}
    assert got == {("c", "[1]"), ("c", "[2]"), ("a", "[9]")}
    counts = {r.table_name: r.live_rows for r in replica.replica_row_counts(spark, folder).collect()}
    assert counts == {"c": 2, "a": 1}


def test_composite_keys_and_keyless_tables(spark, tmp_path):
    log = [
        (1, schema_record("shop_0", "CREATE TABLE oi (...)",
                          [table_change("CREATE", "shop_0", "oi", ["order_id", "line_no"], [])])),
        (2, schema_record("shop_0", "CREATE TABLE note (...)", [table_change("CREATE", "shop_0", "note", [], [])])),
        (3, row_record("c", "shop_0", "oi", after={"line_no": 2, "sku": "x", "order_id": 5000003})),
        (4, row_record("c", "shop_0", "note", after={"body": "b"})),
        (5, row_record("c", "shop_0", "unknown", after={"id": 1})),
    ]
    folder = land(spark, str(tmp_path), log)
    keys = {r.seq: r.key_json for r in replica.changelog_initial(spark, folder).collect()}
    assert keys == {3: "[5000003,2]", 4: None, 5: None}
    assert [r.key_json for r in replica.replica_apply(spark, folder).collect()] == ["[5000003,2]"]


def test_long_rename_chains(spark, tmp_path):
    def rename(seq, a, b):
        return (seq, schema_record("shop_0", f"RENAME TABLE `{a}` TO `{b}`",
                                   [table_change("ALTER", "shop_0", b, ["id"], [])]))

    def create(seq, name):
        return (seq, schema_record("shop_0", f"CREATE TABLE {name} (...)",
                                   [table_change("CREATE", "shop_0", name, ["id"], [])]))
    log = [create(1, "t"), (2, row_record("c", "shop_0", "t", after={"id": 1})),
           rename(3, "t", "t1"), rename(4, "t1", "t2"), rename(5, "t2", "t3"), rename(6, "t3", "t4"),
           rename(7, "t4", "t5"), create(8, "t"), (9, row_record("c", "shop_0", "t", after={"id": 2})),
           rename(10, "t", "u"), create(11, "t"), (12, schema_record("shop_0", "DROP TABLE t",
                                                                     [table_change("DROP", "shop_0", "t")]))]
    folder = land(spark, str(tmp_path), log)
    got = {(r.table_name, r.key_json) for r in replicate.replicate(spark, folder).collect()}
    assert got == {("t5", "[1]"), ("u", "[2]")}
    from tidemark.plans import schema
    lineage = {r.created_seq: (r.renames, r.final_name, r.dropped)
               for r in schema.table_rename_lineage(spark, folder).collect()}
    assert lineage == {1: (5, "t5", False), 8: (1, "u", False), 11: (0, "t", True)}


def test_log_position_is_found_by_narrowing_slices(spark, tmp_path):
    rng = random.Random(3)
    seqs = [rng.choice([-5, 7, 10**6]) + rng.randrange(300) for _ in range(500)]
    folder = land(spark, str(tmp_path / "log"), [(s, "{}") for s in seqs])
    for fraction in (0.0, 0.25, 0.5, 1.0):
        expected = sorted(seqs)[max(1, math.ceil(fraction * len(seqs))) - 1]
        assert replica.log_position(spark, folder, fraction, slices=50) == expected
    assert replica.log_position(spark, land(spark, str(tmp_path / "empty"), []), 0.5) is None


def test_log_position_is_exact_in_a_long_log(spark, tmp_path):
    log = spark.range(1, 6_000_001, numPartitions=6).selectExpr("id * 200 as seq", "timestamp'2026-03-02' as ts", "'{}' as value")
    log.write.parquet(f"{tmp_path}/change_log.parquet")
    assert [replica.log_position(spark, str(tmp_path), f) for f in (0.25, 0.5, 0.75)] == [300_000_000, 600_000_000, 900_000_000]
