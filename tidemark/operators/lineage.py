"""Table lineage: follow renames (and drops) through the schema history.

Renames form chains (``a -> a_old -> a_archive``).  Chains are resolved
with pointer jumping over the rename/drop events, a handful of joins over
a metadata-sized table, so no chain is walked row by row on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RENAME_DDL = r"(?i)^\s*RENAME\s+TABLE\s+([^\s,;]+)\s+TO\s+([^\s,;]+)"
#: One statement may rename several tables: ``RENAME TABLE a TO a_old, a_new TO a``.
RENAME_PAIR = r"(?i)([^\s,;]+)\s+TO\s+([^\s,;]+)"


def _bare(name):
    """Table name without backticks or a database prefix."""
    return F.substring_index(F.regexp_replace(name, "`", ""), ".", -1)


def renames(changes: DataFrame) -> DataFrame:
    """``db, seq, pair, from_name, to_name`` for each table a RENAME TABLE record renames."""
    r = changes.where(F.col("parsed") & (F.col("change_type") == "ALTER") & F.col("ddl").rlike(RENAME_DDL))
    pairs = F.arrays_zip(*[F.regexp_extract_all("ddl", F.lit(RENAME_PAIR), F.lit(g)).alias(n) for g, n in ((1, "old"), (2, "new"))])
    statements = r.select(F.col("database_name").alias("db"), "seq", "ddl").dropDuplicates(["seq"])
    return (statements.select("db", "seq", F.posexplode(pairs).alias("pair", "p"))
            .select("db", "seq", "pair", _bare(F.col("p.old")).alias("from_name"), _bare(F.col("p.new")).alias("to_name")))


def drops(changes: DataFrame) -> DataFrame:
    return (changes.where(F.col("parsed") & (F.col("change_type") == "DROP"))
            .select("db", "seq", "change_index", F.col("table_name").alias("name")).dropDuplicates(["db", "seq", "name"]))


def creations(changes: DataFrame) -> DataFrame:
    return (changes.where(F.col("parsed") & (F.col("change_type") == "CREATE"))
            .select("db", "table_name", F.col("seq").alias("created_seq"), "change_index")
            .dropDuplicates(["db", "table_name", "created_seq"]))


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Pointer jumping over ``node_id, next_id, step``.

    Returns ``node_id, last_id, total``: the chain's terminal node and the
    sum of ``step`` over the hops that lead there.  Each round halves the
    remaining chain length.  Each round is cached and the previous ones
    released, so lineage depth stays at one join per round.
    """
    state = nodes.select(
        "node_id", F.col("next_id").alias("ptr"),
        F.when(F.col("next_id").isNotNull(), F.col("step")).otherwise(F.lit(0)).alias("acc"),
        F.coalesce("next_id", "node_id").alias("last")).cache()
    rounds = [state]
    # Counting fills the cache of every partition; a peek would leave most to be computed again each round.
    while state.where(F.col("ptr").isNotNull()).count():
        b = state.select(F.col("node_id").alias("b_id"), F.col("ptr").alias("b_ptr"),
                         F.col("acc").alias("b_acc"), F.col("last").alias("b_last"))
        j = state.join(b, F.col("ptr") == F.col("b_id"), "left")
        moving = F.col("ptr").isNotNull()
        state = j.select(
            "node_id",
            F.when(moving, F.col("b_ptr")).alias("ptr"),
            F.when(moving, F.col("acc") + F.col("b_acc")).otherwise(F.col("acc")).alias("acc"),
            F.when(moving, F.col("b_last")).otherwise(F.col("last")).alias("last")).cache()
        rounds.append(state)
    # Release the intermediate rounds; the (metadata-sized) result stays cached.
    for r in rounds[:-1]:
        r.unpersist()
    return state.select("node_id", F.col("last").alias("last_id"), F.col("acc").alias("total"))


def _first_after(points: DataFrame, events: DataFrame) -> DataFrame:
    """For each point ``(node_id, db, name, seq, place)``, the first event on that
    name after it: ``node_id, next_id``.

    ``place`` orders what one statement does: in ``RENAME TABLE a TO t, b TO a, t TO b``
    the table that becomes ``t`` goes on to ``b``.
    """
    e = events.select(F.col("db").alias("e_db"), F.col("name").alias("e_name"),
                      F.struct("seq", "place").alias("e_at"), F.col("node_id").alias("e_id"))
    j = points.join(e, (F.col("db") == F.col("e_db")) & (F.col("name") == F.col("e_name"))
                    & (F.col("e_at") > F.struct("seq", "place")), "left")
    return j.groupBy("node_id").agg(F.min_by("e_id", "e_at").alias("next_id"))


def _node_id(seq: str, index: str, kind: str):
    """Names one table's event: a record may hold several of a kind."""
    return F.concat_ws(":", F.lit(kind), F.col(seq), F.col(index))


def rename_lineage(changes: DataFrame) -> DataFrame:
    """Every created table's final name, rename count and whether it was dropped."""
    cr = creations(changes).withColumn("node_id", _node_id("created_seq", "change_index", "create"))
    rn = renames(changes).withColumn("node_id", _node_id("seq", "pair", "rename"))
    dr = drops(changes).withColumn("node_id", _node_id("seq", "change_index", "drop"))
    # Events that move a chain off a name: a rename from it, or a drop of it.
    place, pair = F.col("change_index").alias("place"), F.col("pair").alias("place")
    events = (rn.select("db", F.col("from_name").alias("name"), "seq", pair, "node_id")
              .unionByName(dr.select("db", "name", "seq", place, "node_id")))
    points = (cr.select("node_id", "db", F.col("table_name").alias("name"), F.col("created_seq").alias("seq"), place)
              .unionByName(rn.select("node_id", "db", F.col("to_name").alias("name"), "seq", pair)))
    nxt = _first_after(points, events)
    kinds = (cr.select("node_id", F.col("table_name").alias("name"), F.lit("create").alias("kind"))
             .unionByName(rn.select("node_id", F.col("to_name").alias("name"), F.lit("rename").alias("kind")))
             .unionByName(dr.select("node_id", "name", F.lit("drop").alias("kind"))))
    step_kind = kinds.select(F.col("node_id").alias("k_id"), F.col("kind").alias("next_kind"))
    nodes = (kinds.select("node_id").join(nxt, "node_id", "left")
             .join(step_kind, F.col("next_id") == F.col("k_id"), "left")
             .select("node_id", "next_id", F.when(F.col("next_kind") == "rename", 1).otherwise(0).alias("step")))
    chains = resolve_chains(nodes)
    term = kinds.select(F.col("node_id").alias("t_id"), F.col("name").alias("final_name"),
                        (F.col("kind") == "drop").alias("dropped"))
    return (cr.join(chains, "node_id").join(term, F.col("last_id") == F.col("t_id"))
            .select("db", "table_name", "created_seq", F.col("total").cast("int").alias("renames"),
                    "final_name", "dropped"))


def name_stretches(changes: DataFrame) -> DataFrame | None:
    """The times that tables spent under names they were later renamed from; None without renames.

    ``db, name, lo_seq, hi_seq, stretch, seq, pair, next_stretch, final_name``: a row change on ``name`` with
    ``lo_seq < seq < hi_seq`` belongs to ``stretch``, whose rows the rename at ``(seq, pair)`` moves to
    ``next_stretch`` (empty: the last one) and later ones to ``final_name``.  Changes that no stretch
    holds were made under the table's last name.  Drops do not move rows.
    """
    rn = renames(changes).withColumn("node_id", _node_id("seq", "pair", "rename"))
    if rn.limit(1).count() == 0:
        return None
    pair = F.col("pair").alias("place")
    events = rn.select("db", F.col("from_name").alias("name"), "seq", pair, "node_id")
    points = rn.select("node_id", "db", F.col("to_name").alias("name"), "seq", pair)
    following = _first_after(points, events)
    chains = resolve_chains(rn.select("node_id").join(following, "node_id", "left")
                            .select("node_id", "next_id", F.lit(1).alias("step")))
    last = rn.select(F.col("node_id").alias("last_id"), F.col("to_name").alias("final_name"))
    w = Window.partitionBy("db", "from_name").orderBy("seq", "pair")
    return (rn.join(following, "node_id", "left").join(chains, "node_id").join(last, "last_id")
            .select("db", F.col("from_name").alias("name"), F.lag("seq").over(w).alias("lo_seq"), F.col("seq").alias("hi_seq"),
                    F.col("node_id").alias("stretch"), "seq", "pair", F.coalesce("next_id", F.lit("")).alias("next_stretch"), "final_name"))
