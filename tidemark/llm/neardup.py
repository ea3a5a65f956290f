"""Near-duplicate documents: groups of texts whose sets of word shingles overlap enough.

A text's signature holds one 16-bit value for each of 60 hash functions, the least hash over its set; two
signatures differ in about as large a share of places as the sets do.  Signatures are cut into 12 chunks of
five places.  If two differ in 23 places at most, some chunk differs in one at most (pigeonhole), so each
chunk is indexed five times, leaving out one place each time, and such a pair always meets.  At a similarity
of 0.75 pairs that differ in more places still meet but for six in a million.

Texts that meet form loose clusters.  Within a cluster links are confirmed on the full sets: a text found
linked joins its group and is compared only with texts not in the group yet, so a group of n copies takes
some n comparisons, not n squared.  Large clusters are cut into blocks, and each pair of blocks is a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.wordhash import mix, text_words, windows
from tidemark.session import materialize

CHUNKS, CHUNK_PLACES = 12, 5
PLACES = CHUNKS * CHUNK_PLACES
#: Shingles in a block of a cluster, about.
BLOCK_SHINGLES = 500_000
_MULTIPLIERS = mix(np.arange(1, PLACES + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, PLACES + 1001, dtype=np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, A-Z in lower case; of all its words if it has fewer."""
    for _, words, offsets in text_words(column, lower=True):
        runs = windows(words, size)
        for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            if end - begin >= size:
                yield np.unique(runs[begin:end - size + 1])
            else:
                yield windows(words[begin:end], end - begin) if end > begin else runs[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    least = np.full(PLACES, np.iinfo(np.uint64).max)
    for begin in range(0, len(shingles), 2048):
        part = (shingles[begin:begin + 2048, None] ^ _OFFSETS) * _MULTIPLIERS
        least = np.minimum(least, part.min(0))
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def describe(docs: DataFrame, id: str, text: str, size: int) -> DataFrame:
    """``id, n_shingles, digest`` (of the whole set)``, signature``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures = [], [], []
            for s in shingle_sets(batch.column(1), size):
                counts.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(signatures, pa.binary())], names=["id", "n_shingles", "digest", "signature"])
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(run, f"id {kind}, n_shingles long, digest binary, signature binary")


def index_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature a key for each chunk and each place left out of it."""
    chunks = signatures.astype(np.uint64).reshape(len(signatures), CHUNKS, CHUNK_PLACES)
    keys = np.empty((len(signatures), CHUNKS, CHUNK_PLACES), np.uint64)
    for gone in range(CHUNK_PLACES):
        key = np.zeros(chunks.shape[:2], np.uint64)
        for place in range(CHUNK_PLACES):
            if place != gone:
                key = (key << np.uint64(16)) | chunks[:, :, place]
        salt = mix(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_PLACES) + np.uint64(gone + 1))
        keys[:, :, gone] = mix(key ^ salt)
    return keys.reshape(len(signatures), -1)


def meetings(described: DataFrame) -> DataFrame:
    """``a, b``: each text with the least id that shares one of its keys."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 4096):
                part = batch.slice(begin, 4096)
                values = np.frombuffer(b"".join(part.column(1).to_pylist()), np.uint16).reshape(-1, PLACES)
                at = np.repeat(np.arange(part.num_rows), PLACES)
                yield pa.RecordBatch.from_arrays([pa.array(index_keys(values).ravel().view(np.int64)), part.column(0).take(pa.array(at))],
                                                 names=["key", "id"])
    kind = described.schema["id"].dataType.simpleString()
    keys = described.select("id", "signature").mapInArrow(run, f"key long, id {kind}")
    least = keys.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("texts")).where("texts > 1")
    return keys.join(least, "key").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the least id reachable from each linked id, itself included.

    Each round hangs every id's neighbours on its least one, first the greater neighbours, then the rest
    (large star, small star), until each id hangs on its component's least.  Rounds follow the logarithm of
    the longest chain, and each is written to the shared checkpoint folder.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        # Done when no id hangs on one that itself hangs on another, and none on two.
        parents = edges.groupBy("a").agg(F.count("*").alias("n"))
        loose = parents.where("n > 1").select("a").unionByName(edges.select(F.col("b").alias("a")).join(parents, "a", "left_semi").select("a"))
        if loose.isEmpty():
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        under = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(under, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = materialize(small.select("e.*").where("a != b").distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())


def confirmed(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """``(least id of the group, id)`` of each text that is linked, through others or not."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    marks = np.zeros(flat.max() + 1, bool)
    parts = np.split(flat, np.cumsum(sizes)[:-1])
    left = np.arange(len(ids))  # not in any group yet
    found = []
    while len(left):
        group, queue = [left[0]], [left[0]]
        left = left[1:]
        rest = np.concatenate([parts[i] for i in left]) if len(left) else flat[:0]
        while queue and len(left):
            at = queue.pop()
            marks[parts[at]] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            common = np.add.reduceat(marks[rest], starts, dtype=np.int64)
            marks[parts[at]] = False
            linked = 100 * common >= percent * (sizes[left] + sizes[at] - common)
            if linked.any():
                new = left[linked].tolist()
                group += new
                queue += new
                rest = rest[np.repeat(~linked, sizes[left])]
                left = left[~linked]
        first = min(ids[i] for i in group)
        found += [(first, ids[i]) for i in group if ids[i] != first]
    return found


def group_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """``<id>, n_shingles, component_id, kept`` for every document.

    Two documents are linked if their shingle sets have ``percent`` percent of their union in common;
    ``component_id`` is the least id that links lead to, itself included, and ``kept`` marks that document.
    A text without words has no shingles and no links.  Rows that repeat an id are copies of one document;
    a row without an id stands alone, is kept and has no component.
    """
    described = materialize(describe(docs, id, text, size))
    # Texts with equal sets are one from here on, whatever their number.
    classes = described.where("n_shingles > 0 and id is not null").groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("signature").alias("signature"), F.any_value("n_shingles").alias("n"))
    classes = materialize(classes)
    clusters = components(meetings(classes)).join(classes.select("id", "n"), "id")
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = clusters.join(blocks, "component").select(
        F.col("id").alias("_id"), F.col("component").alias("cluster"), "blocks", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"))
    texts = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(members, F.col("id") == F.col("_id")).dropDuplicates(["id"])
    kind = docs.schema[id].dataType.simpleString()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([s.tobytes() for s in shingle_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), found, *batch.columns[2:]], names=["id", "shingles", "cluster", "blocks", "block"])

    held = texts.select("id", "text", "cluster", "blocks", "block").mapInArrow(
        sets, f"id {kind}, shingles binary, cluster {kind}, blocks int, block int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = held.select("id", "shingles", "cluster", "block", other.alias("other")).select(
        "id", "shingles", "cluster", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        found = confirmed(rows.id.to_numpy(), [np.frombuffer(s, np.uint64) for s in rows.shingles], percent)
        return pd.DataFrame(found, columns=["b", "a"])

    links = pairs.groupBy("cluster", "i", "j").applyInPandas(confirm, f"b {kind}, a {kind}")
    groups = components(links)
    labelled = (classes.select("digest", "id").join(groups, "id", "left")
                .select("digest", F.coalesce("component", "id").alias("component_id")))
    out = described.select("id", "n_shingles", "digest").join(labelled, "digest", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
