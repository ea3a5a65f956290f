"""A Merkle manifest of a corpus: one digest for the whole, and a short proof for every document.

Documents are the leaves of one tree per group (such as a source), ordered by id; the groups' roots are the
leaves of a last tree.  A document's place among millions comes from a bitmap index, not from a sort: ids
set bits in 64-bit words, a directory adds up the words' population counts, and an id's rank is the
count before its word plus the bits below its own.  Each level then gathers the nodes of a run in an array
keyed by their slots, so no task ever holds more than one run of a group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.session import materialize

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Bits of an id below each level of the directory: a word holds 64 ids, a shelf and a room 32,768 of the level below.
_WORD, _SHELF, _ROOM = 6, 21, 36


def digest(*fields: Column) -> Column:
    """SHA-256 (lowercase hex) of the fields, each with its length in bytes before it, or ``-`` for null."""
    def one(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(one, fields)), 256)


def _group(source: Column) -> Column:
    """A key that is never null and keeps the order: null first, then by bytes."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _join(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def ranks(ids: DataFrame) -> DataFrame:
    """``grp, id`` (repeats allowed) with ``at``, the id's rank (from 0) in its group, and ``n``, the group's size."""
    def shifted(value: int, by: Column) -> Column:
        return F.call_function("shiftleft", F.lit(value).cast("long"), by.cast("int"))

    word, own = F.shiftright("id", _WORD).alias("word"), F.col("id").bitwiseAND(63)
    # Partial words of all tasks merge by OR, so a repeated id counts once.
    words = materialize(ids.groupBy("grp", word).agg(F.bit_or(shifted(1, own)).alias("bits")))
    counts = words.select("grp", "word", F.shiftright("word", _SHELF - _WORD).alias("shelf"), F.bit_count("bits").alias("n"))
    shelves = counts.groupBy("grp", "shelf").agg(F.sum("n").alias("n")).withColumn("room", F.shiftright("shelf", _ROOM - _SHELF))
    rooms = shelves.groupBy("grp", "room").agg(F.sum("n").alias("n")).withColumn("house", F.shiftright("room", _SHELF - _WORD))
    houses = rooms.groupBy("grp", "house").agg(F.sum("n").alias("n"))

    def before(level: DataFrame, place: str, *parts: str) -> DataFrame:
        earlier = Window.partitionBy("grp", *parts).orderBy(place).rowsBetween(Window.unboundedPreceding, -1)
        return level.select("grp", place, *parts, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(f"before_{place}"))

    directory = (before(counts, "word", "shelf").join(before(shelves, "shelf", "room"), ["grp", "shelf"])
                 .join(before(rooms, "room", "house"), ["grp", "room"]).join(before(houses, "house"), ["grp", "house"])
                 .join(houses.groupBy("grp").agg(F.sum("n").alias("n")), "grp")
                 .select("grp", "word", (F.col("before_word") + F.col("before_shelf") + F.col("before_room") + F.col("before_house")).alias("before"), "n"))
    located = ids.withColumn("word", word).join(words.join(directory, ["grp", "word"]), ["grp", "word"])
    below = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(shifted(-1, own))))
    return located.select(*ids.columns, (F.col("before") + below).alias("at"), "n")


def _runs(nodes: DataFrame) -> DataFrame:
    """The next level of ``grp, at, node, n``: every run of ``FANOUT`` nodes with its ``members`` and their digest."""
    slots = F.array_sort(F.collect_list(F.struct((F.col("at") % FANOUT).alias("slot"), "node")))
    runs = nodes.where("n > 1").groupBy("grp", F.floor(F.col("at") / FANOUT).alias("at"), F.ceil(F.col("n") / FANOUT).alias("n")).agg(slots["node"].alias("members"))
    return runs.withColumn("node", F.sha2(_join(F.col("members")), 256))


def _around(members: Column, slot: Column) -> Column:
    """The siblings of one slot, joined: those before it and those after it."""
    return F.struct(_join(F.slice(members, F.lit(1), slot)).alias("before"),
                    _join(F.slice(members, slot + 2, F.lit(FANOUT))).alias("after"))


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All levels above ``nodes``, each written: a level is a sixteenth of the one below."""
    levels = []
    for _ in range(height):
        nodes = materialize(_runs(nodes))
        levels.append(nodes)
    return levels


def _descend(levels: list[DataFrame], bottom: DataFrame | None = None) -> DataFrame:
    """``grp, at, top, path`` of the nodes of the lowest level (or of ``bottom``, the nodes below it).

    ``path`` lists the siblings to add at each step up to ``top``, the group's last node.
    """
    empty = F.expr("cast(array() as array<struct<before:string,after:string>>)").alias("path")

    def finished(nodes: DataFrame) -> DataFrame:
        return nodes.where("n = 1").select("grp", "at", F.col("node").alias("top"), empty)

    below = [*([bottom] if bottom is not None else []), *levels]
    found = finished(below[-1])
    for runs, nodes in zip(reversed(below[1:]), reversed(below[:-1]), strict=True):
        opened = runs.select("grp", "at", "members").join(found, ["grp", "at"]).select(
            "grp", "at", "top", "path", "members", F.posexplode("members").alias("slot", "node"))
        step = opened.select("grp", (F.col("at") * FANOUT + F.col("slot")).alias("at"), "top",
                             F.concat(F.array(_around(F.col("members"), F.col("slot"))), "path").alias("path"))
        found = step.unionByName(finished(nodes))
    return found


def _height(most: int) -> int:
    height = 0
    while most > 1:
        most, height = -(-most // FANOUT), height + 1
    return height


@dataclass
class Manifest:
    """``leaves``: ``id, grp, at, n, leaf`` of every document; ``paths``: ``grp, run, subroot, root, path`` of every run of leaves."""

    leaves: DataFrame
    paths: DataFrame


def leaf_digests(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source") -> DataFrame:
    """``id, grp, leaf`` of every row; the first of ``fields`` is the id."""
    return docs.select(F.col(fields[0]).cast("long").alias("id"), _group(F.col(source)).alias("grp"),
                       digest(*[F.col(f) for f in fields]).alias("leaf"))


def build(docs: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source") -> Manifest:
    """The manifest of ``docs``: leaves are digests of ``fields``, grouped by ``source`` and ordered by id.

    Null fields and null or empty sources have digests and groups of their own.  Rows without an id have no
    place in the tree and are left out.  Of rows that repeat an id within a source the least digest is the leaf.
    An empty table has an empty manifest.  Columns that are not named play no part.
    """
    found = materialize(leaf_digests(docs, fields, source).where("id is not null").groupBy("grp", "id").agg(F.min("leaf").alias("leaf")))
    leaves = materialize(ranks(found))
    most = leaves.agg(F.max("n")).first()[0] or 0
    nodes = leaves.select("grp", "at", F.col("leaf").alias("node"), "n")
    alone = nodes.where("n = 1").select("grp", "at", F.lit(1).cast("long").alias("n"), F.array("node").alias("members"), "node")
    runs = _climb(nodes, _height(most)) or [alone.limit(0)]
    runs[0] = runs[0].unionByName(alone)
    paths = materialize(_descend(runs))

    groups = numbered(paths.where("at = 0").select(F.col("grp").alias("name"), F.col("top").alias("node")), F.col("name"), name="at")
    groups = materialize(groups.withColumn("grp", F.lit("")))
    n = groups.count()
    groups = groups.withColumn("n", F.lit(n).cast("long"))
    above = _descend(_climb(groups.select("grp", "at", "node", "n"), _height(n)), groups.select("grp", "at", "node", "n"))
    above = materialize(groups.select("name", "at").join(above, "at").select(
        F.col("name").alias("grp"), F.col("top").alias("root"), F.col("path").alias("above")))
    whole = paths.join(above, "grp").select("grp", F.col("at").alias("run"), F.col("top").alias("subroot"), "root",
                                            F.concat("path", "above").alias("path"))
    return Manifest(leaves, whole)


def verify(manifest: Manifest, received: DataFrame, fields: tuple[str, ...] = FIELDS, source: str = "source") -> DataFrame:
    """Check the ``received`` copy of every document of the manifest against its root.

    Returns ``id, leaf, subroot, root`` and ``proof_sha256`` (a digest of the siblings) of the documents that the
    manifest lists, with ``folded_root``, the root that the received copy leads to, and ``verified``, whether that is
    the manifest's.  A document that was not received has no ``folded_root`` and is not verified; of repeated rows
    the greatest digest is checked, so that one changed copy is noticed.
    """
    now = leaf_digests(received, fields, source).where("id is not null").groupBy("id").agg(F.max("leaf").alias("now"))
    slots = F.array_sort(F.collect_list(F.struct((F.col("at") % FANOUT).cast("int").alias("slot"), "id", "leaf", "now")))
    runs = (manifest.leaves.join(now, "id", "left")
            .groupBy("grp", F.floor(F.col("at") / FANOUT).alias("run"), "n").agg(slots.alias("slots"))
            .join(manifest.paths, ["grp", "run"]))
    one = runs.select("subroot", "root", "path", "n", F.col("slots.leaf").alias("members"), F.explode("slots").alias("s"))
    lone = F.col("n") == 1  # a lone leaf is its group's root as it is
    proof = F.when(lone, F.col("path")).otherwise(F.concat(F.array(_around(F.col("members"), F.col("s.slot"))), "path"))
    one = one.select("s.*", "subroot", "root", proof.alias("proof"))
    folded = F.aggregate("proof", F.col("now"), lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
    siblings = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return (one.select("id", "leaf", "subroot", "root", F.sha2(_join(siblings), 256).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
