"""Removal of multi-line passages that occur earlier in the corpus.

A passage is two or more lines with text in a row.  Texts are cut into chunks of lines where a rolling hash over
the lines' hashes says so, hence at the same places wherever a passage stands.  Neighbouring chunks share a line, so
each pair of neighbouring lines lies in one chunk.  A chunk that occurs earlier goes whole, after a comparison of its
bytes.  Of passages that begin or end within a chunk the rest is found by looking up the pairs of lines
of all chunks that are left; what a removed chunk holds stands in its first copy, so nothing is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize

#: A chunk ends at one line in so many.
LINES_A_CHUNK = 4
#: Marks of repeated chunks (8 bytes each) are sent to every executor up to this number, and joined by a shuffle beyond it.
SENT_MARKS = 1_000_000


def _body(start: Column, end: Column) -> Column:
    return F.array_join(F.slice("lines", start + 1, end - start + 1), "\n")


def chunks(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``id, start, end, mark, body, pairs``: the chunks of each text, from line ``start`` to line ``end`` (from 0).

    ``pairs`` has the same for every line with text and the next one, blank lines between them included, with
    two hashes (128 bits) in place of the body.
    """
    # Separate projections: what lambdas refer to is computed once a document.
    lines = docs.where(F.col(id).isNotNull() & F.col(text).isNotNull()).select(F.col(id).alias("id"), F.split(text, "\n").alias("lines"))
    filled = lines.select("id", "lines", F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.get("lines", i).rlike(r"\S")).alias("at")).where("size(at) > 1")
    hashed = filled.select("*", F.transform("at", lambda i: F.xxhash64(F.get("lines", i))).alias("hashes"))

    def bound(own: Column, k: Column) -> Column:
        rolled = F.shiftleft(F.get("hashes", k - 1), 1).bitwiseXOR(own)
        return F.when((k == 0) | (k == F.size("at") - 1) | (F.pmod(rolled, F.lit(LINES_A_CHUNK)) == 0), k)

    def pair(k: Column) -> Column:
        start, end = F.get("at", k), F.get("at", k + 1)
        own, after = F.get("hashes", k), F.get("hashes", k + 1)
        # Most lines follow each other at once; else the blank lines between count too.
        between = F.when(end - start > 1, _body(start + 1, end - 1))
        return F.struct(start.alias("start"), end.alias("end"), F.xxhash64(own, after, between).alias("one"),
                        F.xxhash64(F.get("lines", end), F.lit(0), F.get("lines", start), between).alias("two"))

    def chunk(first: Column, n: Column) -> Column:
        last = F.get("bounds", n + 1)
        start, end = F.get("at", first), F.get("at", last)
        return F.struct(start.alias("start"), end.alias("end"), _body(start, end).alias("body"),
                        F.transform(F.sequence(first, last - 1), pair).alias("pairs"))

    bounded = hashed.select("*", F.array_compact(F.transform("hashes", bound)).alias("bounds"))
    cut = bounded.select("id", F.explode(F.transform(F.slice("bounds", F.lit(1), F.size("bounds") - 1), chunk)).alias("c"))
    return cut.select("id", "c.start", "c.end", F.xxhash64("c.body").alias("mark"), "c.body", "c.pairs")


def _first_places(df: DataFrame, *keys: str) -> DataFrame:
    """``keys, first`` (id and start) of what occurs more than once.

    Written, it has a known size: Spark broadcasts a small one, and else can split a key with many copies.
    """
    found = df.groupBy(*keys).agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("copies"))
    return materialize(found.where("copies > 1").select(*keys, "first"))


def _later_copies(found: DataFrame) -> DataFrame:
    """``id, start, end, mark`` of the chunks whose very bytes stand earlier."""
    repeated = _first_places(found, "mark")
    sent = F.broadcast(repeated) if repeated.count() <= SENT_MARKS else repeated
    is_first = F.struct("id", "start") == F.col("first")
    copies = materialize(found.select("id", "start", "end", "mark", "body").join(sent, "mark"), "zstd")
    originals = copies.where(is_first).select("mark", F.col("body").alias("original")).dropDuplicates(["mark"])
    later = copies.where(~is_first).join(originals, "mark").where(F.col("body") == F.col("original"))
    return materialize(later.select("id", "start", "end", "mark"))


def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text every line of the multi-line passages that an earlier place holds too.

    Earlier is a smaller id, or the same id and an earlier line; passages are judged on the input, and the
    first place of every line stays.  Adds ``n_lines``, ``n_removed`` (lines) and replaces ``text``; other
    columns stay, whatever their names.  Null texts stay null with 0 lines; rows without an id stay as they are; rows
    that repeat an id count as one document; an empty table gives no rows.
    """
    found = materialize(chunks(docs, id, text), "zstd")  # each use reads only the columns that it needs
    whole = _later_copies(found)
    pairs = materialize(found.select("id", "start", "mark", "pairs").join(whole, ["id", "start", "mark"], "left_anti")
                        .select("id", F.explode("pairs").alias("p")).select("id", "p.*"))
    again = pairs.join(_first_places(pairs, "one", "two"), ["one", "two"]).where(F.struct("id", "start") != F.col("first"))
    gone = (whole.select("id", "start", "end").unionByName(again.select("id", "start", "end"))
            .groupBy("id").agg(F.flatten(F.collect_list(F.sequence("start", "end"))).alias("gone")))

    # The row travels as one column, so that no name of its own can clash.
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    held = docs.select(F.struct(*kept).alias("row"), F.col(id).alias("id")).join(gone, "id", "left").withColumn("lines", F.split(F.col("row")[text], "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    out = held.withColumn("left", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i))))
    without = F.when(F.col("gone").isNull(), F.col("row")[text]).otherwise(F.array_join("left", "\n"))
    return out.select(*[(without if c == text else F.col("row")[c]).alias(c) for c in kept],
                      F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"),
                      F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines") - F.size("left")).alias("n_removed"))
