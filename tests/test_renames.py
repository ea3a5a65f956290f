"""Renames of several tables at once, and records that create several tables."""

import json

import pytest

from tests.conftest import land, row_record, schema_record, table_change
from tests.replay import replay
from tidemark.plans import replica, schema


@pytest.fixture(scope="module")
def swapped(spark, tmp_path_factory):
    """An online schema change: a copy under another name takes the table's place in one statement."""
    def change(kind, name):
        return table_change(kind, "shop_0", name, ["id"], [])
    log = [
        (1, schema_record("shop_0", "CREATE TABLE a (...)", [change("CREATE", "a"), change("CREATE", "a_new")])),
        (2, row_record("c", "shop_0", "a", after={"id": 1, "v": "old"})),
        (3, row_record("c", "shop_0", "a_new", after={"id": 1, "v": "new"})),
        (3, row_record("c", "shop_0", "a_new", after={"id": 1, "v": "new"})),
        (4, schema_record("shop_0", "RENAME TABLE a TO a_old, a_new TO a", [change("ALTER", "a_old"), change("ALTER", "a")])),
        (5, row_record("c", "shop_0", "a", after={"id": 2, "v": "later"})),
    ]
    return land(spark, str(tmp_path_factory.mktemp("swap")), log)


def test_both_tables_of_a_swap_move(spark, swapped):
    rows = {(r.table_name, r.key_json): json.loads(r.row_json)["v"] for r in replica.replicate_rows(spark, swapped).collect()}
    assert rows == {("a_old", "[1]"): "old", ("a", "[1]"): "new", ("a", "[2]"): "later"}


def test_a_statement_for_each_pair(spark, swapped):
    got = sorted(r.statement for r in schema.rename_table_ddl(spark, swapped).collect())
    assert got == ["ALTER TABLE a RENAME a_old", "ALTER TABLE a_new RENAME a"]


def test_one_lineage_row_for_each_table_created_together(spark, swapped):
    assert schema.table_rename_lineage(spark, swapped).count() == 2


def test_copies_count_once(spark, swapped):
    assert [r.n_changes for r in replica.hot_keys_topk(spark, swapped).collect()] == [1, 1, 1]
    assert replica.changelog_initial(spark, swapped).count() == 3
    assert replica.snapshot_scan(spark, swapped).count() == 0


def _renames(*pairs):
    return schema_record("shop_0", "RENAME TABLE " + ", ".join(f"{a} TO {b}" for a, b in pairs),
                         [table_change("ALTER", "shop_0", b, ["id"], []) for _, b in pairs])


def _write(op, table, key, v=None):
    image = {"id": key, "v": v}
    return row_record(op, "shop_0", table, before=image if op == "d" else None, after=None if op == "d" else image)


CREATE_A_B = schema_record("shop_0", "CREATE TABLE a (...)", [table_change("CREATE", "shop_0", n, ["id"], []) for n in "ab"])

#: Made-up logs, and the live rows they leave by (table, key).
SWAP_THROUGH_A_THIRD_NAME = [
    (1, CREATE_A_B), (2, _write("c", "a", 1, "from a")), (3, _write("c", "b", 1, "from b")), (4, _write("c", "b", 2, "from b")),
    (5, _renames(("a", "tmp"), ("b", "a"), ("tmp", "b"))), (6, _write("u", "a", 2, "after"))], {
    ("b", "[1]"): "from a", ("a", "[1]"): "from b", ("a", "[2]"): "after"}
#: The name b has a delete of key 1 and a live key 2 from the table before; a's own delete of key 2 stays behind.
REUSED_NAME = [
    (1, CREATE_A_B), (2, _write("c", "a", 1, "moves")), (3, _write("c", "b", 1, "gone")), (4, _write("c", "b", 2, "stays")),
    (5, _write("d", "b", 1)), (6, _write("c", "a", 2, "short")), (7, _write("d", "a", 2)), (8, _renames(("a", "b"))),
    (9, _write("c", "a", 1, "new table"))], {
    ("b", "[1]"): "moves", ("b", "[2]"): "stays", ("a", "[1]"): "new table"}
CHAIN_WITH_A_DELETE = [
    (1, CREATE_A_B), (2, _write("c", "a", 1, "x")), (3, _write("c", "a", 2, "y")), (4, _renames(("a", "c"))), (5, _renames(("c", "e"))),
    (6, _renames(("b", "c"))), (7, _renames(("e", "a")))], {("a", "[1]"): "x", ("a", "[2]"): "y"}


@pytest.mark.parametrize("log, live", [SWAP_THROUGH_A_THIRD_NAME, REUSED_NAME, CHAIN_WITH_A_DELETE], ids=["swap", "reused", "chain"])
def test_rows_follow_their_table(spark, tmp_path, log, live):
    folder = land(spark, str(tmp_path), log)
    got = {(r.table_name, r.key_json): (json.loads(r.row_json)["v"], r.seq) for r in replica.replicate_rows(spark, folder).collect()}
    assert {k: v for k, (v, _) in got.items()} == live
    _, plain = replay(folder)
    assert got == {(t, f"[{k[0]}]"): (row["v"], seq) for (_, t, k), (row, seq) in plain.items()}
    changed = {(r.table_name, r.key_json): r for r in replica.net_changes_between(spark, folder, 0, log[-1][0]).collect()}
    assert {k: json.loads(r.row_json)["v"] for k, r in changed.items() if r.change == "inserted"} == live


def test_lineage_follows_a_swap(spark, tmp_path):
    folder = land(spark, str(tmp_path), SWAP_THROUGH_A_THIRD_NAME[0])
    got = {(r.table_name, r.final_name, r.renames) for r in schema.table_rename_lineage(spark, folder).collect()}
    assert got == {("a", "b", 2), ("b", "a", 1)}
