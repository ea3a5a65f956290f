"""Routing of change records on parsed fields, quarantine reasons and exact decimals."""

import json

from tests.conftest import land, row_record, schema_record, table_change
from tidemark.plans import records, replica

EXACT = "12345678901234567890.123456789"


def test_routing_and_reasons(spark, tmp_path):
    # Records made up for the test, including deliberately broken ones.
    log = [
        (1, row_record("c", "shop_0", "account", after={"id": 1, "remark": "historyRecord CHANGE COLUMN =-=-="})),
        (2, "42"), (3, "[1]"), (4, ""), (5, "null"), (6, "{bad"),
        (7, row_record("x", "shop_0", "account", after={"id": 2})),
        (8, json.dumps({"op": "c", "after": {"id": 3}})),
        (9, row_record("u", "shop_0", "account", before={"id": 1}, after=None)),
        (10, json.dumps({"historyRecord": {"ddl": "x"}})),
        (11, schema_record("shop_0", "ALTER TABLE account CHANGE COLUMN a b INT",
                           [table_change("ALTER", "shop_0", "account", ["id"], [])])),
        (12, schema_record("shop_0", "ALTER TABLE account ADD COLUMN a INT",
                           [table_change("ALTER", "shop_0", "account", ["id"], [])])),
        (13, row_record("d", "shop_0", "account", before={"id": 1})),
        (13, row_record("d", "shop_0", "account", before={"id": 1})),
        (14, row_record("c", "", "account", after={"id": 4})),
    ]
    folder = land(spark, str(tmp_path), log)
    reasons = {r.seq: r.reason for r in records.quarantine(spark, folder).collect()}
    assert reasons == {2: "not_json", 3: "not_json", 4: "not_json", 5: "not_json", 6: "not_json",
                       7: "unknown_op", 8: "no_source", 9: "no_image", 10: "bad_history", 14: "no_source"}
    dml = {r.seq: r.op for r in records.dml_event_filter(spark, folder).collect()}
    assert dml == {1: "c", 7: "x", 8: "c", 9: "u", 13: "d", 14: "c"}
    assert {r.seq for r in records.ddl_event_filter(spark, folder).collect()} == {12}
    tags = {r.seq: r.merge_type for r in records.merge_type_tag(spark, folder).collect()}
    assert tags == {1: "APPEND", 13: "DELETE"}
    pairs = {r.seq: (r.is_upsert, json.loads(r.row_json)) for r in records.retract_stream(spark, folder).collect()}
    assert pairs[13] == (False, {"id": 1}) and pairs[1][0] is True


def test_fixture_log_replica_and_exact_decimal(spark, tmp_path):
    acct = [table_change("CREATE", "shop_0", "account", ["id"], [])]
    log = [
        (1, schema_record("shop_0", "CREATE TABLE account (...)", acct)),
        (2, row_record("r", "shop_0", "account", after={"id": 1, "balance": 10.50})),
        (3, row_record("c", "shop_0", "account", after={"id": 2, "balance": None})),
        (4, row_record("u", "shop_0", "account", before={"id": 1, "balance": 10.50}, after={"id": 1, "balance": 7.25})),
        (5, row_record("d", "shop_0", "account", before={"id": 2, "balance": None})),
        (6, '{"op":"c","source":{"db":"shop_0","table":"account"},"before":null,"after":{"id":3,"v":' + EXACT + "}}"),
    ]
    folder = land(spark, str(tmp_path), log)
    tags = [r.merge_type for r in records.merge_type_tag(spark, folder).orderBy("seq").collect()]
    assert tags == ["APPEND", "APPEND", "MERGE", "DELETE", "APPEND"]
    rows = {r.key_json: r.row_json for r in replica.replica_apply(spark, folder).collect()}
    assert set(rows) == {"[1]", "[3]"}
    assert json.loads(rows["[1]"]) == {"id": 1, "balance": 7.25}
    assert EXACT in rows["[3]"]


def test_text_after_an_object_is_not_json(spark, tmp_path):
    good = row_record("c", "shop_0", "account", after={"id": 1})
    # Deliberately broken texts, made up for the test: something follows a whole object.
    log = [(1, good), (2, f"  {good}\n"), (3, good + " x"), (4, good + good), (5, good + "}"), (6, good + ", 1"), (7, good + "] x")]
    folder = land(spark, str(tmp_path), log)
    assert {r.seq: r.reason for r in records.quarantine(spark, folder).collect()} == dict.fromkeys(range(3, 8), "not_json")
    assert {r.seq for r in records.merge_type_tag(spark, folder).collect()} == {1, 2}
