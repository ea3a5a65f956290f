"""Schema-change translation: statements, type mapping, key ordering and dead letters."""

import json

import pytest

from tests.conftest import column, land, schema_record, table_change
from tidemark.plans import schema

ACCOUNT_COLUMNS = [column("balance", "DECIMAL", 12, 2), column("id", "BIGINT", 20), column("id_card", "VARCHAR", 18)]
AFTER_ADD = ACCOUNT_COLUMNS + [column("note", "VARCHAR", 10)]
AFTER_MODIFY = [column("balance", "DECIMAL", 18, 4), column("id", "BIGINT", 20), column("id_card", "VARCHAR", 18),
                column("note", "VARCHAR", 10)]


@pytest.fixture(scope="module")
def ddl_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("ddl"))
    def alter(cols):
        return [table_change("ALTER", "shop_0", "account", ["id"], cols)]
    log = [
        (10, schema_record("shop_0", "CREATE TABLE account (...)",
                           [table_change("CREATE", "shop_0", "account", ["id"], ACCOUNT_COLUMNS)])),
        (11, schema_record("shop_0", "RENAME TABLE account TO member",
                           [table_change("ALTER", "shop_0", "member", ["id"], ACCOUNT_COLUMNS)])),
        (12, schema_record("shop_0", "ALTER TABLE account DROP COLUMN id_card", alter(ACCOUNT_COLUMNS[:2]))),
        (13, schema_record("shop_0", "ALTER TABLE account\r\nADD COLUMN note VARCHAR(10)", alter(AFTER_ADD))),
        (14, schema_record("shop_0", "alter table account modify column balance DECIMAL(18,4)", alter(AFTER_MODIFY))),
        (15, schema_record("shop_0", "ALTER TABLE account CHANGE COLUMN note memo TEXT", alter(AFTER_MODIFY))),
        (16, schema_record("shop_0", "ALTER TABLE account ADD INDEX i (balance)", alter(AFTER_MODIFY))),
        (17, schema_record("shop_0", "CREATE TABLE audit (...)",
                           [table_change("CREATE", "shop_0", "audit", [], [column("body", "LONGTEXT")])])),
        (18, schema_record("shop_0", "FLUSH TABLES", [])),
        (19, schema_record("shop_0", "DROP TABLE audit", [table_change("DROP", "shop_0", "audit")])),
        (20, json.dumps({"historyRecord": '{"databaseName": "shop_0", "ddl": "CREATE TA'})),
        (21, schema_record("shop_0", "ALTER TABLE account ADD COLUMN ghost INT", alter(AFTER_MODIFY))),
        (22, schema_record("shop_0", "CREATE TABLE t2 (...)",
                           [table_change("CREATE", "shop_0", "t2", ["id", "tenant"],
                                         [column("tenant", "INT", 11), column("v", "TEXT"), column("id", "BIGINT", 20),
                                          column("id_card", "VARCHAR", 18)])])),
    ]
    return land(spark, folder, log)


def _by_seq(df, col="statement"):
    return {r.seq: getattr(r, col) for r in df.collect()}


def test_create_statement(spark, ddl_dir):
    got = _by_seq(schema.create_table_ddl(spark, ddl_dir))
    assert got[10] == ('CREATE TABLE IF NOT EXISTS shop_0.account (id BIGINT(20),balance DECIMAL(12,2),'
                       'id_card VARCHAR(54)) UNIQUE KEY(id) DISTRIBUTED BY HASH(id) BUCKETS 10 PROPERTIES '
                       '("replication_allocation" = "tag.location.default: 1")')
    assert 17 not in got
    assert got[22].startswith("CREATE TABLE IF NOT EXISTS shop_0.t2 (id BIGINT(20),tenant INT(11),v STRING,"
                              "id_card VARCHAR(54)) UNIQUE KEY(id,tenant)")


def test_alter_statements(spark, ddl_dir):
    assert _by_seq(schema.rename_table_ddl(spark, ddl_dir)) == {11: "ALTER TABLE account RENAME member"}
    assert _by_seq(schema.drop_column_ddl(spark, ddl_dir)) == {12: "ALTER TABLE account DROP COLUMN id_card"}
    assert _by_seq(schema.add_column_ddl(spark, ddl_dir)) == {13: "ALTER TABLE shop_0.account ADD COLUMN note VARCHAR(30)"}
    assert _by_seq(schema.modify_column_ddl(spark, ddl_dir)) == {
        14: "ALTER TABLE shop_0.account MODIFY COLUMN balance DECIMAL(18,4)"}


def test_dead_letters(spark, ddl_dir):
    got = {(r.seq, r.change_index): r.reason for r in schema.ddl_dead_letter(spark, ddl_dir).collect()}
    assert got == {(15, 0): "change_column", (16, 0): "unsupported_alter", (17, 0): "no_primary_key",
                   (18, None): "no_table_change", (19, 0): "drop_table", (20, None): "malformed",
                   (21, 0): "unsupported_alter"}


def test_schema_sync_has_statement_or_reason(spark, ddl_dir):
    rows = schema.schema_sync(spark, ddl_dir).collect()
    assert len(rows) == 13
    assert all((r.statement is None) != (r.reason is None) for r in rows)
    malformed = [r for r in rows if r.seq == 20][0]
    assert malformed.db == "shop_0" and malformed.table_name is None and malformed.reason == "malformed"


def test_primary_key_first_whole_names(spark, ddl_dir):
    got = _by_seq(schema.primary_key_first(spark, ddl_dir), "column_names")
    assert got[10] == ["id", "balance", "id_card"]
    assert got[22] == ["id", "tenant", "v", "id_card"]


def test_type_map_covers_every_type(spark, tmp_path):
    types = [("INT", 11, None, "INT(11)"), ("INT UNSIGNED", 10, None, "INT(10)"), ("TINYINT", 4, None, "TINYINT(4)"),
             ("VARCHAR", 18, None, "VARCHAR(54)"), ("BIGINT", 20, None, "BIGINT(20)"), ("TINYTEXT", None, None, "TINYTEXT"),
             ("TEXT", None, None, "STRING"), ("MEDIUMTEXT", None, None, "STRING"), ("LONGTEXT", None, None, "STRING"),
             ("DECIMAL", 30, 9, "DECIMAL(30,9)"), ("DECIMAL", None, None, "DECIMAL(1,2)"), ("ENUM", 1, None, "TINYINT"),
             ("MEDIUMINT", 9, None, "INT"), ("SMALLINT", 6, None, "SMALLINT"), ("DATETIME", None, None, "STRING"),
             ("JSON", None, None, "STRING"), ("VARCHAR", None, None, "VARCHAR(3)"), ("int", 11, None, "STRING")]
    cols = [column(f"c{i}", t, ln, sc) for i, (t, ln, sc, _) in enumerate(types)]
    folder = land(spark, str(tmp_path), [(1, schema_record("d", "CREATE TABLE t (...)",
                                                            [table_change("CREATE", "d", "t", ["c0"], cols)]))])
    got = {r.position: (r.target_type, r.definition) for r in schema.column_type_map(spark, folder).collect()}
    for i, (_, _, _, expected) in enumerate(types):
        assert got[i + 1] == (expected, f"c{i} {expected}")


def test_schema_apply_and_lineage(spark, ddl_dir):
    cols = {(r.table_name, r.column_name): (r.position, r.target_type)
            for r in schema.schema_apply_report(spark, ddl_dir).collect()}
    # The rename at seq 11 moved the table; later statements name the old table and fail.
    assert {t for t, _ in cols} == {"member", "t2"}
    assert cols[("member", "id")] == (1, "BIGINT(20)")
    lineage = {r.table_name: (r.renames, r.final_name, r.dropped)
               for r in schema.table_rename_lineage(spark, ddl_dir).collect()}
    assert lineage["account"] == (1, "member", False)
    assert lineage["audit"] == (0, "audit", True)


class _RecordingTarget:
    """A stand-in target that keeps executed statements in a file and refuses DROP COLUMN."""

    def __init__(self, path):
        self.path = path

    def execute(self, sql):
        if "DROP COLUMN" in sql:
            raise RuntimeError("refused")
        with open(self.path, "a", encoding="utf-8") as f:
            f.write(sql + "\n")


def test_statements_run_in_order_and_failures_are_reported(spark, ddl_dir, tmp_path):
    from tidemark.streaming.sinks import apply_statements_to_target
    log = str(tmp_path / "executed.sql")
    report = apply_statements_to_target(schema.schema_sync(spark, ddl_dir, with_index=True),
                                        lambda: _RecordingTarget(log)).collect()
    assert [r.seq for r in report] == sorted(r.seq for r in report)
    assert {r.seq: r.ok for r in report} == {10: True, 11: True, 12: False, 13: True, 14: True, 22: True}
    with open(log, encoding="utf-8") as f:
        executed = f.read().splitlines()
    assert executed[0].startswith("CREATE TABLE IF NOT EXISTS shop_0.account") and len(executed) == 5
