"""Log compaction, type checks, account totals and order stays, against plain loops over the replayed records."""

import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal, localcontext

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import LOG_SCHEMA, column, land, row_record, schema_record, table_change
from tests.replay import captured, classify, records, replay
from tidemark.plans import landing, replicate, schema, upkeep


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def live_rows(spark, folder):
    return {tuple(r) for r in replicate.replicate(spark, folder).collect()}


def test_compacted_log_gives_the_same_replica(spark, folder, tmp_path):
    small = str(tmp_path / "small")
    upkeep.write_compacted(spark, folder, small)
    log, kept = (spark.read.parquet(f"{f}/change_log.parquet") for f in (folder, small))
    assert live_rows(spark, small) == live_rows(spark, folder)
    assert kept.count() == kept.select("seq").distinct().count() < log.select("seq").distinct().count()
    assert {tuple(r) for r in upkeep.compact_change_log(spark, small).collect()} == {tuple(r) for r in kept.collect()}
    # Redelivered copies of any records change neither.
    again = str(tmp_path / "again")
    kept.unionByName(log.where(F.col("seq") % 3 == 0)).write.parquet(f"{again}/change_log.parquet")
    for name in ("sync_config", "schema_baseline"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{again}/{name}.parquet")
    assert live_rows(spark, again) == live_rows(spark, folder)


def test_compaction_keeps_deletes_across_a_rename(spark, tmp_path):
    cols = [column("id", "BIGINT", 20)]
    log = [(1, schema_record("shop_0", "CREATE TABLE a (...)", [table_change("CREATE", "shop_0", "a", ["id"], cols)])),
           (2, row_record("c", "shop_0", "a", after={"id": 1})), (3, row_record("c", "shop_0", "a", after={"id": 2})),
           (4, row_record("d", "shop_0", "a", before={"id": 1})), (5, row_record("d", "shop_0", "a", before={"id": 2})),
           (6, schema_record("shop_0", "RENAME TABLE a TO b", [table_change("ALTER", "shop_0", "b", ["id"], cols)])),
           (7, row_record("c", "shop_0", "b", after={"id": 2})), (8, row_record("c", "other", "b", after={"id": 2})), (9, "no record")]
    assert {r.seq for r in upkeep.compact_change_log(spark, land(spark, str(tmp_path), log)).collect()} == {1, 4, 6, 7}


@pytest.mark.parametrize(("text", "target", "fit"), [
    ("127", "TINYINT(4)", True), ("128", "TINYINT(4)", False), ("-128", "TINYINT", True), ("5.0", "INT(11)", True), ("5.5", "INT(11)", False),
    ('"5"', "INT(11)", False), ("true", "BIGINT(20)", False), ("9223372036854775807", "BIGINT(20)", True), ("9223372036854775808", "BIGINT(20)", False),
    ("1e3", "SMALLINT", True), ("1e5", "SMALLINT", False), ("0", "DECIMAL(2,2)", True), ("0.10", "DECIMAL(1,1)", True), ("1.5", "DECIMAL(2,2)", False),
    ("12.345", "DECIMAL(5,2)", False), ("999.99", "DECIMAL(5,2)", True), ("1000", "DECIMAL(5,2)", False), ("1e-30", "DECIMAL(5,2)", False),
    ('"abc"', "VARCHAR(3)", True), ('"äbc"', "VARCHAR(3)", False), ("12345", "VARCHAR(3)", True), ('"long text"', "STRING", True)])
def test_values_fit_types(spark, text, target, fit):
    df = spark.createDataFrame([(text, target)], "text string, target string").select(F.try_parse_json("text").alias("value"), "target")
    assert df.select(upkeep.fits(F.to_json("value"), F.col("value"), F.col("target"))).first()[0] is fit


def test_misfits_are_counted_over_live_rows(spark, folder):
    types = {(r.db, r.table_name, r.column_name): r.target_type for r in schema.schema_apply_report(spark, folder).collect()}
    _, live = replay(folder)
    want = defaultdict(lambda: [0, 0, math.inf])

    def bad(value, target):
        name, _, size = target.rstrip(")").partition("(")
        if name == "VARCHAR":
            return isinstance(value, str) and len(value.encode()) > int(size)
        if name not in (*upkeep.WHOLE_BITS, "DECIMAL"):
            return False
        if isinstance(value, bool) or not isinstance(value, (int, Decimal)):
            return True
        if name == "DECIMAL":
            p, s = map(int, size.split(","))
            return abs(value) >= 10 ** (p - s) or Decimal(value) * 10 ** s % 1 != 0
        bits = upkeep.WHOLE_BITS[name] - 1
        return value % 1 != 0 or not -2 ** bits <= value < 2 ** bits

    for (db, table, _), (row, seq) in live.items():
        for name, value in row.items():
            if value is not None and (db, table, name) in types:
                found = want[db, table, name, types[db, table, name]]
                found[0] += 1
                with localcontext(prec=100):
                    if bad(value, types[db, table, name]):
                        found[1:] = found[1] + 1, min(found[2], seq)
    got = {tuple(r)[:4]: list(r)[4:] for r in upkeep.target_type_misfits(spark, folder).collect()}
    assert got == {k: v for k, v in want.items() if v[1]}


def refreshed(landed, members):
    """Totals after each batch from a full count of all live orders."""
    first, batches = {}, defaultdict(list)
    for batch, seq, value in sorted(landed):
        known = classify(value)
        if known and known[0] == "row" and known[1]["source"]["table"] == "orders" and known[1]["source"]["db"] in members and seq not in first:
            first[seq] = batch
            batches[batch].append((seq, known[1]))
    orders, before, out = {}, {}, set()
    for batch in sorted(batches):
        for seq, r in batches[batch]:
            image = r["before"] if r["op"] == "d" else r["after"]
            key = r["source"]["db"], image.get("order_id")
            orders[key] = max(orders.get(key, (-1,)), (seq, r["op"], image), key=lambda x: x[0])
        now = defaultdict(lambda: [0, Decimal(0), None])
        for (db, _), (_, op, image) in orders.items():
            if op != "d":
                total = now[db, image.get("account_id")]
                at = image.get("created_at")
                at = None if at is None else datetime(1970, 1, 1) + timedelta(milliseconds=at)
                total[:] = total[0] + 1, total[1] + (image.get("amount") or 0), max(filter(None, (total[2], at)), default=None)
        for account in now.keys() | before.keys():
            if now[account] != before.get(account, [0, 0, None]):
                out.add((batch, *account, *now[account]))
        before = dict(now)
    return out


def test_account_totals_follow_each_batch(spark, folder):
    landed = duckdb.sql(f"SELECT DISTINCT batch_id, seq, value FROM read_parquet('{folder}/landed_batches.parquet')").fetchall()
    got = [tuple(r) for r in landing.account_totals_refresh(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == refreshed(landed, captured(folder))


def test_latest_order_time_falls_back(spark, tmp_path):
    def order(op, i, account, at, amount=1.5):
        image = {"order_id": i, "account_id": account, "amount": amount, "created_at": at}
        return row_record(op, "shop_0", "orders", **{"before" if op == "d" else "after": image})
    landed = [(3, 1, order("c", 1, 7, 1000)), (3, 2, order("c", 2, 7, 5000)), (4, 2, order("c", 2, 7, 5000)), (6, 4, order("u", 2, None, 5000)),
              (7, 3, order("u", 2, 7, 9000)), (9, 5, order("d", 1, 7, 1000)), (12, 6, order("c", 3, 7, None, None))]
    folder = land(spark, str(tmp_path), [])
    rows = [(b, s, datetime(2026, 3, 2), v) for b, s, v in landed]
    spark.createDataFrame(rows, "batch_id bigint, " + LOG_SCHEMA).write.parquet(f"{folder}/landed_batches.parquet")
    got = {tuple(r) for r in landing.account_totals_refresh(spark, folder).collect()}
    assert got == refreshed(landed, {"shop_0"}) and len(got) == 5
