"""Importance resampling: draw the documents that look most like a target text collection.

Texts are described by hashed runs of one to three words.  A bucket of features gains weight when it is
more frequent in the target than in the corpus; a document's weight is the sum over its features, and
adding Gumbel noise to it before taking the best draws documents without replacement in proportion to
their importance.

Texts repeat themselves line by line, so lines are the unit of counting: each distinct line of the corpus is
taken apart once and its counts are multiplied by how often it occurs.  What is left are the runs that
reach over a line's end, which every text adds for itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.numbering import numbered
from tidemark.session import materialize

BUCKETS = 10_000
#: Texts are split into words in groups of so many characters.
GROUP_CHARS = 4_000_000
#: Maps every byte that is no ASCII letter, digit or part of a longer character to a space, and A-Z to a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str) -> list[bytes]:
    """Lower-cased (A-Z only) runs of letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode().translate(_FOLD).split()


def within(words: list[bytes]) -> Iterator[int]:
    """Hashes of all runs of one to three words, joined by a space."""
    # A checksum continues from that of the run without its last word.
    after = [b" " + w for w in words]
    one = list(map(crc32, words))
    two = list(map(crc32, after[1:], one))
    return chain(one, two, map(crc32, after[2:], two))


def across(lines: list[list[bytes]]) -> Iterator[int]:
    """Hashes of the runs of two or three words that begin in one line and end in a later one."""
    ahead: list[bytes] = []  # the first two words after the line
    for words in reversed(lines):
        if not words:
            continue
        last = crc32(words[-1])
        for n in range(1, len(ahead) + 1):
            yield crc32(b" " + b" ".join(ahead[:n]), last)
        if ahead and len(words) > 1:
            yield crc32(b" " + words[-1] + b" " + ahead[0], crc32(words[-2]))
        ahead = (words[:2] + ahead)[:2]


def _buckets(hashes: Iterator[int]) -> np.ndarray:
    return np.fromiter(hashes, np.int64) % BUCKETS


def _groups(texts: list[str], times: list[int]) -> Iterator[tuple[list[str], list[int]]]:
    """Texts and their counts in groups of some ``GROUP_CHARS`` characters, so that features fit in memory."""
    begin = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size > GROUP_CHARS or end == len(texts):
            yield texts[begin:end], times[begin:end]
            begin, size = end, 0


def _counting(features: Callable[[str], Iterator[int]]) -> Callable:
    """Sums the bucket counts of a task's texts (column 0), each taken as often as column 1 says."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts, times in _groups(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = [_buckets(features(t)) for t in texts]
                each = np.repeat(times, list(map(len, found)))
                total += np.bincount(np.concatenate(found), each, BUCKETS).astype(np.int64)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    return run


def _features_of_line(line: str) -> Iterator[int]:
    return within(words_of(line))


def _features_across(text: str) -> Iterator[int]:
    return across([words_of(line) for line in text.split("\n")])


def feature_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket; null texts have none."""
    texts = docs.where(F.col(text).isNotNull()).select(F.col(text).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").count()
    several = texts.where(F.contains("text", F.lit("\n"))).select("text", F.lit(1).alias("times"))
    found = (lines.mapInArrow(_counting(_features_of_line), "bucket long, n long")
             .unionByName(several.mapInArrow(_counting(_features_across), "bucket long, n long")))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row per bucket at most
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    whole, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * whole / ((s + 1.0) * wanted)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def _weigh(texts: list[str | None], gain: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Words, features and weight of each text; lines that the texts share are weighed once."""
    known: dict[str, tuple[int, int, int]] = {}
    size = 0
    for text in texts:
        n_words = n_features = weight = 0
        parts = []
        for line in (text or "").split("\n"):
            words = words_of(line)
            parts.append(words)
            if (found := known.get(line)) is None:
                buckets = _buckets(within(words))
                found = known[line] = len(words), len(buckets), int(gain[buckets].sum())
                size += len(line)
            n_words, n_features, weight = n_words + found[0], n_features + found[1], weight + found[2]
        if len(parts) > 1:
            buckets = _buckets(across(parts))
            n_features, weight = n_features + len(buckets), weight + int(gain[buckets].sum())
        if size > GROUP_CHARS:
            known.clear()
            size = 0
        yield n_words, n_features, weight


def weigh(docs: DataFrame, gain: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, n_words, n_features, weight`` of every text; null texts have no words and weight 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(list(_weigh(batch.column(1).to_pylist(), shared.value)), np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], names=["id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, "id long, n_words long, n_features long, weight long"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, most like ``target``.

    Returns every document's ``id, n_features, weight, score, rank``: ``rank`` counts the drawn ones from 1 and is
    null for the rest.  Equal scores go to the smaller id.  The noise depends on ``seed`` and the id alone, so a draw
    can be repeated.  Null and empty texts weigh 0 and are not drawn; an empty corpus gives no rows, and with an empty
    target every feature counts as equally unlikely there.  Rows that repeat an id count as documents of their
    own, with the same noise.  Other columns play no part.
    """
    gain = gains(feature_counts(docs, text), feature_counts(target, text))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    weighed = materialize(weigh(docs, gain, id, text))  # read twice: to find ranges of scores, and to fill them
    scored = weighed.withColumn("score", F.col("weight") + F.coalesce(noise, F.lit(0)))
    fits = (F.col("n_words") >= least_words).alias("fits")
    ranked = numbered(scored.select("id", "n_features", "weight", "score", fits),
                      F.desc("fits"), F.desc("score"), F.asc("id"))
    drawn = F.floor(F.lit(percent) * ranked.where("fits").count() / 100)
    return ranked.select(F.col("id").alias(id), "n_features", "weight", "score",
                         F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank"))
