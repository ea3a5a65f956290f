"""Schema-change translation: source DDL to target statements.

Works on the structured table changes (``operators.history``), using the
table description for names and types and a few anchored patterns on the
DDL text for the ALTER kind and the column it names.  Branch order for
ALTER is: rename, drop column, add column, modify column.  Every table
change gets either a statement or a dead-letter reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.types import column_target_type
from tidemark.operators.lineage import RENAME_PAIR

RENAME = r"(?i)^\s*RENAME\s+TABLE\s+([^\s,;]+)\s+TO\s+([^\s,;]+)"
DROP_COLUMN = r"(?i)DROP\s+COLUMN"
ADD_COLUMN = r"(?i)ADD\s+COLUMN\s+(`[^`]+`|[^\s,;]+)"
MODIFY_COLUMN = r"(?i)MODIFY\s+COLUMN\s+(`[^`]+`|[^\s,;]+)"
HAS_ADD_COLUMN = r"(?i)ADD\s+COLUMN"
HAS_MODIFY_COLUMN = r"(?i)MODIFY\s+COLUMN"
CHANGE_COLUMN = r"(?i)CHANGE\s+COLUMN"
DB_NAME_IN_TEXT = r'"databaseName"\s*:\s*"([^"]*)"'

BUCKETS = 10
REPLICATION = '"replication_allocation" = "tag.location.default: 1"'

DEAD_LETTER_REASONS = ("malformed", "no_table_change", "drop_table", "no_primary_key",
                       "change_column", "unsupported_alter")


def _unquote(c: Column) -> Column:
    return F.regexp_replace(c, "`", "")


def _rename_of(ddl: Column, table: Column) -> Column:
    """The pair of a RENAME TABLE statement that a change describes: by its new name, else its old one, else the first."""
    old, new = (F.transform(F.regexp_extract_all(ddl, F.lit(RENAME_PAIR), F.lit(g)), _unquote) for g in (1, 2))
    pairs = F.arrays_zip(old.alias("old"), new.alias("new"))

    def named(part: str) -> Column:
        return F.get(F.filter(pairs, lambda p: F.substring_index(p[part], ".", -1) == table), F.lit(0))
    return F.coalesce(named("new"), named("old"), F.get(pairs, F.lit(0)))


def definitions(columns: Column) -> Column:
    """``array<struct<name, target_type>>`` for a column description array."""
    return F.transform(columns, lambda c: F.struct(c["name"].alias("name"), column_target_type(c).alias("target_type")))


def key_first_names(primary_key: Column, columns: Column) -> Column:
    """Key columns in key order, then every other column in its given order."""
    return F.concat(primary_key, F.filter(F.transform(columns, lambda c: c["name"]),
                                          lambda n: ~F.array_contains(primary_key, n)))


def _lookup(columns: Column, name: Column) -> Column:
    """The column description whose name equals ``name`` exactly, or NULL."""
    return F.try_element_at(F.filter(columns, lambda c: c["name"] == name), F.lit(1))


def key_first_definitions(primary_key: Column, columns: Column) -> Column:
    defs = F.transform(key_first_names(primary_key, columns), lambda n: _lookup(columns, n))
    return F.transform(F.filter(defs, lambda d: d.isNotNull()),
                       lambda c: F.struct(c["name"].alias("name"), column_target_type(c).alias("target_type")))


def _defs_text(defs: Column) -> Column:
    return F.array_join(F.transform(defs, lambda d: F.concat(d["name"], F.lit(" "), d["target_type"])), ",")


def translate(changes: DataFrame) -> DataFrame:
    """Add ``action``, ``statement``, ``reason`` and structured fields to table changes.

    ``action`` is one of create, rename, drop_column, add_column,
    modify_column (NULL with a ``reason`` for dead letters).  Structured
    fields for applying statements: ``target_table`` (the statement's table
    name, or the old name for a rename), ``new_name``, ``column_name``,
    ``target_type`` and ``defs``.
    """
    ddl = F.col("ddl")
    is_alter = F.col("change_type") == "ALTER"
    has_pk = F.coalesce(F.size("primary_key"), F.lit(0)) > 0
    rename = is_alter & F.coalesce(ddl.rlike(RENAME), F.lit(False))
    drop_col = is_alter & ~rename & F.coalesce(ddl.rlike(DROP_COLUMN), F.lit(False))
    add_branch = is_alter & ~rename & ~drop_col & F.coalesce(ddl.rlike(HAS_ADD_COLUMN), F.lit(False))
    mod_branch = (is_alter & ~rename & ~drop_col & ~add_branch
                  & F.coalesce(ddl.rlike(HAS_MODIFY_COLUMN), F.lit(False)))
    add_name = _unquote(F.regexp_extract(ddl, ADD_COLUMN, 1))
    mod_name = _unquote(F.regexp_extract(ddl, MODIFY_COLUMN, 1))
    named = F.when(add_branch, add_name).when(mod_branch, mod_name)
    found = _lookup(F.col("columns"), named)
    create = (F.col("change_type") == "CREATE") & has_pk
    qualified = F.concat(F.col("db"), F.lit("."), F.col("table_name"))

    df = (changes
          .withColumn("_found", found)
          .withColumn("action", F.when(~F.col("parsed") | F.col("change_index").isNull(), F.lit(None))
                      .when(create, F.lit("create"))
                      .when(rename, F.lit("rename"))
                      .when(drop_col, F.lit("drop_column"))
                      .when(add_branch & F.col("_found").isNotNull(), F.lit("add_column"))
                      .when(mod_branch & F.col("_found").isNotNull(), F.lit("modify_column")))
          .withColumn("defs", F.when(F.col("action") == "create", key_first_definitions(F.col("primary_key"), F.col("columns"))))
          .withColumn("column_name", F.when(F.col("action").isin("add_column", "modify_column"), F.col("_found")["name"])
                      .when(F.col("action") == "drop_column",
                            _unquote(F.regexp_extract(ddl, r"(?i)DROP\s+COLUMN\s+(`[^`]+`|[^\s,;]+)", 1))))
          .withColumn("target_type", F.when(F.col("action").isin("add_column", "modify_column"),
                                            column_target_type(F.col("_found"))))
          .withColumn("_pair", F.when(F.col("action") == "rename", _rename_of(ddl, F.col("table_name"))))
          .withColumn("rename_from", F.col("_pair.old")).withColumn("rename_to", F.col("_pair.new")).drop("_pair")
          .withColumn("target_table", F.when(F.col("action") == "rename", F.substring_index("rename_from", ".", -1))
                      .otherwise(F.col("table_name")))
          .withColumn("new_name", F.when(F.col("action") == "rename", F.substring_index("rename_to", ".", -1))))
    keys = F.array_join(F.col("primary_key"), ",")
    statement = (
        F.when(F.col("action") == "create",
               F.concat(F.lit("CREATE TABLE IF NOT EXISTS "), qualified, F.lit(" ("), _defs_text(F.col("defs")),
                        F.lit(") UNIQUE KEY("), keys, F.lit(") DISTRIBUTED BY HASH("), keys,
                        F.lit(f") BUCKETS {BUCKETS} PROPERTIES ({REPLICATION})")))
        .when(F.col("action") == "rename",
              F.concat(F.lit("ALTER TABLE "), F.col("rename_from"), F.lit(" RENAME "), F.col("rename_to")))
        .when(F.col("action") == "drop_column", ddl)
        .when(F.col("action") == "add_column",
              F.concat(F.lit("ALTER TABLE "), qualified, F.lit(" ADD COLUMN "), F.col("column_name"), F.lit(" "),
                       F.col("target_type")))
        .when(F.col("action") == "modify_column",
              F.concat(F.lit("ALTER TABLE "), qualified, F.lit(" MODIFY COLUMN "), F.col("column_name"), F.lit(" "),
                       F.col("target_type"))))
    reason = (F.when(~F.col("parsed"), F.lit("malformed"))
              .when(F.col("change_index").isNull(), F.lit("no_table_change"))
              .when(F.col("action").isNotNull(), F.lit(None))
              .when(F.col("change_type") == "DROP", F.lit("drop_table"))
              .when(~has_pk, F.lit("no_primary_key"))
              .when(F.coalesce(ddl.rlike(CHANGE_COLUMN), F.lit(False)), F.lit("change_column"))
              .otherwise(F.lit("unsupported_alter")))
    return df.withColumn("statement", statement).withColumn("reason", reason).drop("_found")


def record_database() -> Column:
    """The record's database: databaseName, or read from unparsable text."""
    return F.coalesce(F.col("database_name"),
                      F.nullif(F.regexp_extract(F.col("history_text"), DB_NAME_IN_TEXT, 1), F.lit("")))
