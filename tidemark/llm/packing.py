"""Packing of tokenised documents into training sequences of fixed capacity.

The plan depends only on how many pieces have each length, a table of at most ``capacity`` rows, so it
is made on that histogram whatever the corpus size.  Long pieces are sorted into groups of about equal
counts and rounded up to their group's longest; a linear programme over the configurations of rounded
lengths that fit one sequence says how often to use each; real lengths then take the rounded places;
and what is left, short pieces foremost, goes longest first to the fullest sequence that has room.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.llm.bpe import read_vocabulary, shared_encoder
from tidemark.session import materialize

GROUPS = 16
#: A long piece takes more than this share of a sequence, so at most four fit together.
LONG_SHARE = 5
BUCKET_ROWS = 500_000


def configurations(sizes: list[int], capacity: int) -> np.ndarray:
    """Every way to fill one sequence with the given sizes: how many of each it holds."""
    found = []
    for n in range(1, capacity // min(sizes) + 1):
        for chosen in combinations_with_replacement(range(len(sizes)), n):
            if sum(sizes[i] for i in chosen) <= capacity:
                found.append(np.bincount(chosen, minlength=len(sizes)))
    return np.array(found, float)


def fewest_sequences(patterns: np.ndarray, demand: np.ndarray) -> dict[int, float]:
    """Solve: fewest uses of patterns that hold ``demand``; the revised simplex method.

    Starts from one pattern per size, so each step's answer holds the demand exactly.
    """
    basis = []
    for i in range(len(demand)):
        alone = np.flatnonzero((np.delete(patterns, i, 1) == 0).all(1))
        basis.append(int(alone[np.argmax(patterns[alone, i])]))
    for _ in range(50 * len(demand)):
        inverse = np.linalg.inv(patterns[basis].T)
        uses = inverse @ demand
        gain = patterns @ inverse.sum(0)
        enter = int(np.argmax(gain))
        if gain[enter] <= 1 + 1e-9:
            break
        direction = inverse @ patterns[enter]
        ratios = np.where(direction > 1e-9, np.maximum(uses, 0) / np.where(direction > 1e-9, direction, 1), np.inf)
        basis[int(np.argmin(ratios))] = enter
    uses = np.linalg.inv(patterns[basis].T) @ demand
    return {p: max(0.0, float(u)) for p, u in zip(basis, uses, strict=True)}


class _Stock:
    """Pieces of one group, by length, handed out longest first."""

    def __init__(self, counts: list[tuple[int, int]]) -> None:
        self._left = [list(x) for x in sorted(counts)]

    def take(self, most: int) -> tuple[int, int]:
        """A length and how many pieces of it, ``most`` at the utmost; (0, 0) when none is left."""
        while self._left and not self._left[-1][1]:
            self._left.pop()
        if not self._left:
            return 0, 0
        length, count = self._left[-1]
        self._left[-1][1] -= (n := min(count, most))
        return length, n

    def rest(self) -> list[tuple[int, int]]:
        return [(length, n) for length, n in self._left if n]


def plan(histogram: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Runs of equal sequences, ``(how many, lengths in each)``, that use up the histogram exactly."""
    long = [(length, n) for length, n in sorted(histogram.items()) if length * LONG_SHARE > capacity and n]
    rest = {length: n for length, n in histogram.items() if length * LONG_SHARE <= capacity and n}
    runs: list[tuple[int, tuple[int, ...]]] = []
    if long:
        per_group = -(-sum(n for _, n in long) // GROUPS)
        groups: list[list[tuple[int, int]]] = [[]]
        for length, n in long:
            if groups[-1] and sum(x for _, x in groups[-1]) >= per_group:
                groups.append([])
            groups[-1].append((length, n))
        patterns = configurations([g[-1][0] for g in groups], capacity)
        demand = np.array([sum(n for _, n in g) for g in groups], float)
        stocks = [_Stock(g) for g in groups]
        for pattern, uses in fewest_sequences(patterns, demand).items():
            todo = int(uses + 1e-6)
            slots = [g for g, n in enumerate(patterns[pattern].astype(int)) for _ in range(n)]
            # Runs end wherever one place's length changes.
            open_runs = [(todo, ())] if todo else []
            for g in slots:
                filled = []
                for count, lengths in open_runs:
                    while count:
                        length, n = stocks[g].take(count)
                        if not n:
                            filled.append((count, lengths))
                            break
                        filled.append((n, (*lengths, length)))
                        count -= n
                open_runs = filled
            runs += [(n, lengths) for n, lengths in open_runs if lengths]
        for stock in stocks:
            rest.update(stock.rest())
    return best_fit(runs, rest, capacity)


def best_fit(runs: list[tuple[int, tuple[int, ...]]], pieces: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Add ``pieces``, longest first, each to the sequence with the least room that holds it."""
    room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(count: int, lengths: tuple[int, ...]) -> None:
        if count:
            left = capacity - sum(lengths)
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((count, lengths))

    for run in runs:
        put(*run)
    for length, n in sorted(pieces.items(), reverse=True):
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count, lengths = n, ()  # no room anywhere: as many new sequences as it may take
                left = capacity
            else:
                left = rooms[at]
                count, lengths = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            # The sequence just added to has the least room, so it takes more until it is full.
            each = left // length
            full, part = divmod(n, each)
            full = min(full, count)
            put(full, (*lengths, *[length] * each))
            n -= full * each
            count -= full
            if count and n:
                put(1, (*lengths, *[length] * part))
                n -= part
                count -= 1
            if lengths:
                put(count, lengths)
    return [run for left in rooms for run in room[left]]


def places(runs: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Where the pieces of each length go: those numbered ``first`` onwards take sequence ``sequence`` onwards."""
    rows = []
    used: dict[int, int] = {}
    sequence = 0
    for count, lengths in runs:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + count
            offset += length
        sequence += count
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype=np.int64).sort_values(["length", "first"])


def cut(docs: DataFrame, id: str, text: str, capacity: int, end_id: int, vocabulary: str) -> DataFrame:
    """Each document's ids, ended by ``end_id``, in pieces of at most ``capacity``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = np.array([end_id], np.int32).tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            encoded = shared_encoder(shared.value).encode([None if t is None or t != t else t for t in batch.text])
            for doc, ids in zip(batch.id, encoded, strict=True):
                data = ids.tobytes() + end
                for piece, start in enumerate(range(0, len(ids) + 1, capacity)):
                    part = data[4 * start:4 * (start + capacity)]
                    rows.append((doc, piece, start, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        run, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, id: str = "doc_id", text: str = "text", capacity: int = 4096, end_id: int = 1,
         vocabulary: str | None = None) -> DataFrame:
    """Place every document in training sequences of at most ``capacity`` tokens, as few as it can.

    A document is its token ids and ``end_id``; only longer ones are cut, into full pieces and a last
    one.  Returns ``<id>, piece, start, length, ids_crc32, sequence_id, offset``, a row per piece.  A null
    or empty text is a piece of ``end_id`` alone; repeated rows are packed each; an empty table gives an
    empty result.
    """
    pieces = materialize(cut(docs, id, text, capacity, end_id, vocabulary or read_vocabulary()))
    total = pieces.count()
    # Pieces of a length are numbered in buckets, so that a common length is many tasks' work.
    buckets = -(-total // BUCKET_ROWS) or 1
    bucketed = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(buckets)).cast("int"))
    counts = bucketed.groupBy("length", "bucket").count()
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    table = places(plan(histogram, capacity))
    keys = pieces.sparkSession.sparkContext.broadcast(
        (table.length.to_numpy() * (total + 1) + table["first"].to_numpy(), table[["first", "sequence", "offset"]].to_numpy()))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        starts, rows = keys.value
        row = rows[np.searchsorted(starts, length.to_numpy() * (total + 1) + number.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 1] + number.to_numpy() - row[:, 0], "offset": row[:, 2]})

    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    numbered = (bucketed.withColumn("row", F.row_number().over(within)).join(firsts, ["length", "bucket"])
                .withColumn("at", place("length", F.col("first") + F.col("row") - 1)))
    return numbered.select(F.col("id").alias(id), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
