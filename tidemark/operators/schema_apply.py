"""What translated schema statements leave behind in the target, applied in log order.

Whether a statement works depends only on what exists at its position: the last earlier event of its table's name, and of
its column, tells.  So statements are judged with windows over names and columns, not one by one.  Renames alone depend
on each other; they are judged again until nothing changes, each time from the verdicts on earlier ones, which mostly
takes two passes.  A table keeps its columns through renames, so these belong to its life, which begins
with its ``CREATE TABLE``.

``CREATE TABLE IF NOT EXISTS`` on an existing table changes nothing and is no failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.lineage import resolve_chains
from tidemark.session import materialize


def _last_before(value: Column, *keys: str) -> Column:
    """The last non-null ``value`` at an earlier position with the same ``keys``."""
    return F.last(value, ignorenulls=True).over(Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))


def _name_events(statements: DataFrame) -> DataFrame:
    """``db, name, at, action, exists, works``: names that tables get (``exists``) and give up, and whether they do."""
    name = F.col("name").alias("name")
    gets, gives = F.lit(True).alias("exists"), F.lit(False).alias("exists")
    names = F.when(F.col("action") == "create", F.array(F.struct(name, gets))).when(
        F.col("name") != F.col("new_name"), F.array(F.struct(name, gives), F.struct(F.col("new_name").alias("name"), gets)))
    events = statements.where("action in ('create', 'rename')").select("db", "at", "action", F.inline(names)).withColumn("works", F.lit(True))
    while True:
        existed = F.coalesce(_last_before(F.when(F.col("works"), F.col("exists")), "db", "name"), F.lit(False))
        # A statement works if it changes whether each of its names exists.
        judged = events.withColumn("changes", existed != F.col("exists"))
        judged = materialize(judged.withColumn("now", F.min("changes").over(Window.partitionBy("db", "at"))))
        events = judged.withColumn("works", F.col("now")).drop("changes", "now")
        # Creating a table that exists leaves it there, so only verdicts on renames matter to others.
        if judged.where("action = 'rename' and works != now").isEmpty():
            return events


def _with_lives(statements: DataFrame, events: DataFrame) -> DataFrame:
    """All name events that work and all column statements, with ``life``, the table they are about (null: none)."""
    node = F.struct("db", "at")
    stretch = F.when(F.col("exists"), F.struct(node.alias("node"))).when(~F.col("exists"), F.struct(F.lit(None).cast("struct<db:string,at:struct<seq:bigint,change_index:int>>").alias("node")))
    others = statements.where("action not in ('create', 'rename')")
    line = events.where("works").drop("works").unionByName(others.drop("new_name", "defs"), allowMissingColumns=True)
    line = line.withColumn("before", _last_before(stretch, "db", "name")["node"])
    line = materialize(line.withColumn("node", F.when(F.col("exists"), node).otherwise(F.col("before"))))
    # A table that gets a name by a rename lives on from the stretch under its old name.
    follows = F.max(F.when(~F.col("exists"), F.col("before"))).alias("next_id")
    starts = line.where("exists is not null").groupBy(node.alias("node_id")).agg(follows)
    lives = resolve_chains(starts.withColumn("step", F.lit(1))).select(F.col("node_id").alias("node"), F.col("last_id").alias("life"))
    return line.join(lives, "node", "left").drop("before", "node")


def _column_events(line: DataFrame, statements: DataFrame) -> DataFrame:
    """``life, at, action, place, column_name, target_type, existed``: what happens to each column."""
    made = line.where("action = 'create'").select("life", "db", "at", "action").join(
        statements.where("action = 'create'").select("db", "at", "defs"), ["db", "at"])
    made = made.select("life", "db", "at", "action", F.posexplode("defs").alias("place", "d"))
    made = made.select("life", "db", "at", "action", "place", F.col("d.name").alias("column_name"), "d.target_type")
    later = line.where("action not in ('create', 'rename') and life is not null").withColumn("place", F.lit(0))
    events = made.unionByName(later.select("name", *made.columns), allowMissingColumns=True)
    stands = F.when(F.col("action").isin("create", "add_column"), True).when(F.col("action") == "drop_column", False)
    return events.withColumn("existed", F.coalesce(_last_before(stands, "life", "column_name"), F.lit(False)))


def apply_statements(statements: DataFrame) -> DataFrame:
    """Catalog events from statements (``translate`` output with an action).

    Returns ``db, seq, change_index, kind, table_name, columns, message``:
    ``kind`` is ``version`` (the table's column list after the statement;
    NULL columns when the name stops existing) or ``failed``.
    """
    s = materialize(statements.where(F.col("action").isNotNull()).select(
        "db", F.struct("seq", "change_index").alias("at"), "action", F.col("target_table").alias("name"), "new_name", "column_name", "target_type", "defs"))
    events = _name_events(s)
    line = materialize(_with_lives(s, events))
    columns = materialize(_column_events(line, s))
    works = (F.col("action") == "create") | (F.col("existed") == (F.col("action") != "add_column"))

    # Each column has a type from one statement that works to the next, and the place where it was added.
    of_column = Window.partitionBy("life", "column_name").orderBy("at")
    added = F.when(F.col("action").isin("create", "add_column"), F.struct("at", "place"))
    spells = columns.where(works).select("life", "action", F.col("at").alias("since"), F.lead("at").over(of_column).alias("until"), F.struct(
        F.last(added, ignorenulls=True).over(of_column).alias("added"), "column_name", "target_type").alias("column")).where("action != 'drop_column'")

    changed = columns.where(works & F.col("name").isNotNull()).select("db", "at", "name", "life")
    changed = changed.unionByName(line.where("exists").select("db", "at", "name", "life"))
    held = changed.join(spells.drop("action"), "life").where("since <= at and (until is null or until > at)")
    held = held.groupBy("db", "at", "name").agg(F.array_sort(F.collect_list("column")).alias("columns"))
    lists = F.transform(F.coalesce("columns", F.array()), lambda c: F.struct(c["column_name"].alias("column_name"), c["target_type"].alias("target_type")))
    versions = changed.join(held, ["db", "at", "name"], "left").select("db", "at", F.lit("version").alias("kind"), "name", lists.alias("columns"))
    gone = line.where("not exists").select("db", "at", F.lit("version").alias("kind"), "name")

    def failed(df: DataFrame, message: Column) -> DataFrame:
        return df.select("db", "at", F.lit("failed").alias("kind"), "name", message.alias("message"))

    renamed = events.where("works and action = 'rename'").select("db", "at")
    failures = [
        failed(s.where("action = 'rename'").join(renamed, ["db", "at"], "left_anti"), F.lit("rename: source missing or target exists")),
        failed(line.where("exists is null and life is null"), F.concat("action", F.lit(": table missing"))),
        failed(columns.where(~works), F.concat("action", F.when(F.col("existed"), ": column exists").otherwise(": column missing")))]
    for part in (gone, *failures):
        versions = versions.unionByName(part, allowMissingColumns=True)
    return versions.select("db", "at.seq", "at.change_index", "kind", F.col("name").alias("table_name"), "columns", "message")


def final_schema(events: DataFrame) -> DataFrame:
    """The column list of each table after the last statement."""
    v = events.where(F.col("kind") == "version")
    last = v.groupBy("db", "table_name").agg(F.max_by("columns", F.struct("seq", "change_index")).alias("columns"))
    return (last.where(F.col("columns").isNotNull())
            .select("db", "table_name", F.posexplode("columns").alias("pos", "c"))
            .select("db", "table_name", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("c.column_name").alias("column_name"), F.col("c.target_type").alias("target_type")))


def schema_versions(events: DataFrame) -> DataFrame:
    """``db, table_name, from_seq, to_seq, columns``: the target schema in force
    for ``from_seq < seq <= to_seq`` (to_seq NULL for the latest)."""
    v = events.where(F.col("kind") == "version")
    w = Window.partitionBy("db", "table_name").orderBy("seq", "change_index")
    return v.select("db", "table_name", F.col("seq").alias("from_seq"),
                    F.lead("seq").over(w).alias("to_seq"), "columns")
