"""Removal of passages that occur earlier in the corpus.

A window of consecutive words is repeated if the same words start earlier.  A count-min sketch of the
corpus rules out nearly all windows that occur once.  It counts windows through an anchor, the least
hash of the shorter word runs inside, which equal windows share and neighbouring ones mostly share too;
so an anchor's count is never below its windows' counts, and no repeat is lost.  Tasks sketch their own
texts, the sketches are merged by segment, and a second pass compares exactly the windows that are left:
each task first settles those that repeat among its own texts, and sends the others to be compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.columns import any_names
from tidemark.llm.wordhash import mix, text_words, windows
from tidemark.session import materialize

#: The sketch has two rows; each has a counter for so many bytes of text, 2**SEGMENT_BITS at least.
BYTES_PER_COUNTER = 8
SEGMENT_BITS = 20
#: Larger corpora than this serves get a fuller sketch: more windows are grouped exactly, none is lost.
MOST_BITS = 30
#: A task compares about so many windows at a time among themselves.
WINDOWS_AT_ONCE = 1 << 20
#: Added to hashes for the sketch's two rows, and to words for a window's second hash.
_FIRST, _SECOND, _OTHER = np.uint64(0x8EBC6AF09C88C6E3), np.uint64(0xA24BAED4963EE407), np.uint64(0x589965CC75374CC3)


def _slide(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``size`` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (size - width)], values[size - width:]) if width < size else values


def anchors(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts of windows, anchor of each, hashes of the distinct anchor places)`` of a piece of texts."""
    short = max(1, size // 2)
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    runs = windows(words, short)
    span = size - short + 1
    least = _slide(runs, span, np.minimum)
    inside = np.zeros(len(least), bool)
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        inside[begin:max(begin, end - size + 1)] = True
    # A run is an anchor if it is the least of some window that lies within one text.
    edge = np.zeros(span - 1, np.uint64)
    held = _slide(np.concatenate([edge, np.where(inside, least, 0), edge]), span, np.maximum)
    return np.flatnonzero(inside), least[inside], runs[held == runs]


def cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The counter of each hash in either row of the sketch.

    Anchors are least hashes, so small ones; mixed again they spread evenly over both rows.
    """
    return mix(hashes ^ _FIRST) >> np.uint64(64 - bits), mix(hashes ^ _SECOND) >> np.uint64(64 - bits)


def sketch(docs: DataFrame, text: str, size: int, bits: int) -> np.ndarray:
    """One bit for each counter, set if it counted two or more; both rows end to end."""
    half = 1 << SEGMENT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = [anchors(words, offsets, size)[2] for _, words, offsets in text_words(batch.column(0))]
            rows = cells(np.concatenate([*seen, np.zeros(0, np.uint64)]), bits)
            at = np.sort(np.concatenate([rows[0], rows[1] + np.uint64(1 << bits)]))
            # A counter that this batch met more than twice is sent as twice: two already says repeated.
            at = at[np.concatenate([np.ones(min(2, len(at)), bool), at[2:] != at[:-2]])]
            segment = (at >> np.uint64(SEGMENT_BITS)).astype(np.int64)
            starts = np.flatnonzero(np.diff(segment, prepend=-1))
            parts = np.split((at % np.uint64(half)).astype(np.uint32), starts[1:]) if len(at) else []
            yield pa.RecordBatch.from_arrays([pa.array(segment[starts], pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
                                             names=["segment", "places"])

    def merge(key: tuple[int], parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(half, bool), np.zeros(half, bool)
        for part in parts:
            for places in part.places:
                at = np.frombuffer(places, np.uint32)
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        yield pd.DataFrame({"segment": [key[0]], "bits": [np.packbits(twice).tobytes()]})

    merged = (docs.select(text).mapInArrow(count, "segment int, places binary").groupBy("segment")
              .applyInPandas(merge, "segment int, bits binary"))
    out = np.zeros((2 << bits) // 8, np.uint8)
    # Written first, since reading a result bit by bit would also compute it bit by bit.  It has the size of the
    # sketch, whatever that of the corpus.
    for row in materialize(merged).toLocalIterator():
        begin = row.segment * half // 8
        out[begin:begin + half // 8] = np.frombuffer(row.bits, np.uint8)
    return out


def repeats_among(one: np.ndarray, two: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of these windows also start earlier among them; ``place`` orders them by where they start."""
    by = np.lexsort((place, one))
    begins = np.diff(one[by], prepend=~one[by[:1]]) != 0
    first = by[np.maximum.accumulate(np.where(begins, np.arange(len(by)), 0))]
    again = np.zeros(len(one), bool)
    again[by] = (two[first] == two[by]) & (place[first] != place[by])
    return again


def likely_repeats(docs: DataFrame, id: str, text: str, size: int, bits: int) -> DataFrame:
    """``one, two, id, start, known`` of the windows that the sketch can't rule out; both hashes tell windows apart.

    Windows that a task saw earlier itself come as one row for each text, with their starts in ``known`` and no
    ``start``.  So a passage in every text is a few rows a task.  Of 10**13 windows, 96 bits confuse any two
    with a chance of less than one in a thousand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sketch(docs, text, size, bits))
    names = ["one", "two", "id", "start", "known"]

    def compared(ids: pa.Array, order: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        one, two, doc, start = map(np.concatenate, zip(*found, strict=True))
        again = repeats_among(one, two, order[doc] << 32 | start)
        new = ~again
        yield pa.RecordBatch.from_arrays([
            pa.array(one[new].view(np.int64)), pa.array(two[new]), ids.take(pa.array(doc[new])), pa.array(start[new]),
            pa.nulls(int(new.sum()), pa.list_(pa.int32()))], names=names)
        one, two, doc, start = one[again], two[again], doc[again], start[again]
        cuts = np.flatnonzero(np.diff(doc, prepend=-1))
        # These rows are compared with none; a hash of their own spreads them over the tasks.
        yield pa.RecordBatch.from_arrays([
            pa.array(mix(one[cuts] ^ mix(doc[cuts].astype(np.uint64))).view(np.int64)), pa.array(two[cuts]), ids.take(pa.array(doc[cuts])),
            pa.nulls(len(cuts), pa.int32()), pa.ListArray.from_arrays(pa.array(np.append(cuts, len(doc)).astype(np.int32)), pa.array(start))], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = shared.value
        for batch in batches:
            ids = batch.column(0)
            order = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
            found, held = [], 0
            for row, words, offsets in text_words(batch.column(1)):
                starts, anchor, _ = anchors(words, offsets, size)
                left = np.ones(len(starts), bool)
                for at, line in zip(cells(anchor, bits), (0, 1 << bits), strict=True):
                    at = at.astype(np.int64) + line
                    left &= (repeated[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                starts = starts[left]
                if not len(starts):
                    continue
                doc = np.searchsorted(offsets, starts, "right") - 1
                one, two = (windows(w, size)[starts] for w in (words, mix(words ^ _OTHER)))
                found.append((one, (two >> np.uint64(32)).astype(np.uint32).view(np.int32), (doc + row).astype(np.int32), (starts - offsets[doc]).astype(np.int32)))
                held += len(starts)
                if held >= WINDOWS_AT_ONCE:
                    yield from compared(ids, order, found)
                    found, held = [], 0
            if found:
                yield from compared(ids, order, found)
    kind = docs.schema[id].dataType.simpleString()
    return docs.where(F.col(id).isNotNull()).select(id, text).mapInArrow(run, f"one long, two int, id {kind}, start int, known array<int>")


def cut_words(text: str | None, starts: np.ndarray | None, size: int) -> tuple[str, int, int]:
    """The words that no window at ``starts`` covers, joined by spaces; how many there were, and are gone."""
    words = (text or "").translate(_TO_SPACE).split(" ")
    words = [w for w in words if w]
    if starts is None or not len(starts):
        return " ".join(words), len(words), 0
    steps = np.zeros(len(words) + size + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    covered = np.cumsum(steps)[:len(words)] > 0
    return " ".join([w for w, gone in zip(words, covered.tolist(), strict=True) if not gone]), len(words), int(covered.sum())


_TO_SPACE = dict.fromkeys(range(9, 14), " ")


@any_names
def remove_repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", size: int = 20, bits: int | None = None) -> DataFrame:
    """Remove each word covered by a window of ``size`` words that also starts earlier.

    Earlier is a smaller id, or the same id and an earlier start; windows are judged on the input.  Adds
    ``n_words`` and ``n_removed`` and replaces ``text`` by the words left, joined by single spaces (empty for a
    null text).  Other columns stay.  Rows without an id lose nothing; rows that repeat an id are taken as
    copies of one document.  ``bits`` sizes the sketch, by default by the corpus.
    """
    if bits is None:
        length = docs.agg(F.sum(F.octet_length(text))).first()[0] or 1
        bits = min(MOST_BITS, max(SEGMENT_BITS, (length // BYTES_PER_COUNTER).bit_length()))
    found = likely_repeats(docs, id, text, size, bits)
    # Copies of a document share their places, so they rank alike.
    place = F.rank().over(Window.partitionBy("one", "two").orderBy("id", "start"))
    again = found.withColumn("place", place).where("place > 1 or known is not null")
    starts = again.groupBy("id").agg(F.concat(F.collect_list("start"), F.flatten(F.collect_list("known"))).alias("_starts")).withColumnRenamed("id", "_id")
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cut_words(t, s, size) for t, s in zip(texts, starts, strict=True)], columns=["text", "n_words", "n_removed"])

    done = docs.select(*kept).join(starts, F.col(id) == F.col("_id"), "left").withColumn("_cut", cut(text, "_starts"))

    def column(c: str) -> Column:
        return F.col("_cut.text").alias(c) if c == text else F.col(c)
    return done.select(*map(column, kept), "_cut.n_words", "_cut.n_removed")
