"""Replicas: the live row per primary key after applying changes in log order.

The change with the largest seq per key decides: a delete leaves no row,
anything else stores its after image.  Taking the maximum is order-free and
idempotent, so the result does not depend on row order, redelivery or how
the log is cut into batches, and a replayed older change never resurrects
a deleted key.  The aggregation combines map-side before the shuffle, so
a hot key costs one row per task, not one task.

A rename moves a table's live rows to another name, where an earlier table may
have left rows and deletes of its own.  So the last change is first found for each
stretch of time that a table spent under one name; then the renames are
followed in order, and each row counts from the moment it reached a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import jsonv
from tidemark.operators import lineage
from tidemark.operators.joins import bounded_broadcast

REPLICA_KEY = ["db", "table_name", "key_json"]


def latest_per_key(changes: DataFrame, keys: list[str], order: str = "seq", carry: list[str] = ()) -> DataFrame:
    """The change with the largest ``order`` per key: ``keys, order, *carry``."""
    cols = list(dict.fromkeys([order, *carry]))
    agg = changes.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_last"))
    return agg.select(*keys, *[F.col("_last." + c).alias(c) for c in cols])


def with_final_names(changes: DataFrame, stretches: DataFrame | None, row_bound: int | None = None) -> DataFrame:
    """Replace each change's table name by the name its rows carry after later renames.

    Adds ``stretch``, the time under one name in which the change was made (empty for the table's last name).
    """
    if stretches is None:
        return changes.withColumn("stretch", F.lit(""))
    s = bounded_broadcast(stretches.select(F.col("db").alias("_s_db"), F.col("name").alias("_s_name"), "lo_seq", "hi_seq",
                                           F.col("stretch").alias("_s_id"), "final_name"), row_bound=row_bound)
    cond = ((F.col("db") == F.col("_s_db")) & (F.col("table_name") == F.col("_s_name"))
            & (F.col("lo_seq").isNull() | (F.col("seq") > F.col("lo_seq"))) & (F.col("seq") < F.col("hi_seq")))
    j = changes.join(s, cond, "left").withColumn("table_name", F.coalesce("final_name", "table_name"))
    return j.withColumn("stretch", F.coalesce("_s_id", F.lit(""))).drop("_s_db", "_s_name", "lo_seq", "hi_seq", "_s_id", "final_name")


def follow_renames(last: DataFrame, stretches: DataFrame | None, row_bound: int | None = None, deleted: bool = False) -> DataFrame:
    """The live row of each key from the last change of each of its stretches.

    With ``deleted``, instead the last change of each key that is gone: deletes then move like rows.

    ``last`` has ``db, table_name`` (the final name)``, key_json, stretch, seq, op, row_json``; a key has as many
    rows there as its table had names, so they are held in one array.
    """
    wanted = (F.col("op") == "d") == F.lit(deleted)
    if stretches is None:
        return last.where(wanted).select(*REPLICA_KEY, "row_json", "seq")
    moves = stretches.groupBy("db", F.col("final_name").alias("table_name")).agg(
        F.array_sort(F.collect_list(F.struct("seq", "pair", "stretch", "next_stretch"))).alias("moves"))
    since = F.struct("seq", F.lit(-1).alias("pair")).alias("since")
    held = last.groupBy(*REPLICA_KEY).agg(F.collect_list(F.struct(since, "stretch", "seq", "op", "row_json")).alias("held"))

    def move(held: Column, rename: Column) -> Column:
        row = F.array_max(F.filter(held, lambda r: r["stretch"] == rename["stretch"]))
        stay = F.filter(held, lambda r: r["stretch"] != rename["stretch"])
        moved = F.struct(F.struct(rename["seq"].alias("seq"), rename["pair"].alias("pair")).alias("since"),
                         rename["next_stretch"].alias("stretch"), *[row[c].alias(c) for c in ("seq", "op", "row_json")])
        moves = row.isNotNull() if deleted else row["op"] != "d"
        return F.when(moves, F.concat(stay, F.array(moved))).otherwise(stay)

    joined = held.join(bounded_broadcast(moves, row_bound=row_bound), ["db", "table_name"], "left")
    final = F.when(F.col("moves").isNull(), F.col("held")).otherwise(F.aggregate("moves", F.col("held"), move))
    return joined.select(*REPLICA_KEY, F.array_max(final).alias("row")).select(*REPLICA_KEY, "row.*").where(wanted).select(*REPLICA_KEY, "row_json", "seq")


def apply_changes(keyed: DataFrame, changes_meta: DataFrame | None = None, meta_rows: int | None = None) -> DataFrame:
    """Live rows of keyed changes: ``db, table_name, key_json, row_json, seq``.

    ``keyed`` needs ``db, table_name, key_json, seq, op, image``.  When the
    table history ``changes_meta`` is given, renames move rows to the
    table's later names.
    """
    stretches = None if changes_meta is None else lineage.name_stretches(changes_meta)
    named = with_final_names(keyed.where(F.col("key_json").isNotNull()), stretches, meta_rows)
    last = latest_per_key(named, [*REPLICA_KEY, "stretch"], carry=["op", "image"])
    return follow_renames(last.withColumn("row_json", jsonv.to_text("image")), stretches, meta_rows)
