"""Importance resampling against a plain count of all runs of words."""

import hashlib
import math
import re
import zlib

from tidemark.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
#: Invented texts: repeated lines, one-word and blank lines, runs over several lines, other scripts, nulls.
TEXTS = [None, "", "\n \n", "one\ntwo\nthree\n\nfour", "One two THREE\none two three", "É é漢字 x1\x7fy~z\n😀 b", "a",
         *("the same line\n" * (i % 4) + " ".join(f"w{i * k % 23}" for k in range(15 + i)) + "\nlast line" for i in range(60)), "word " * 30_000]


def features(text):
    words = WORD.findall((text or "").translate(FOLD))
    return words, [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def buckets(texts):
    counts = [0] * importance.BUCKETS
    for text in texts:
        for feature in features(text)[1]:
            counts[zlib.crc32(feature.encode()) % importance.BUCKETS] += 1
    return counts


def test_resampling_equals_plain_counts(spark):
    target = ["the same w1 w2 w3", None, "last line\nw4 w8"]
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, score string, rank int")
    got = {r.doc_id: tuple(r)[1:] for r in importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20).collect()}
    corpus, wanted = buckets(TEXTS), buckets(target)
    gain = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10000) / ((s + 1) * (sum(wanted) + 10000)))) for s, t in zip(corpus, wanted)]
    rows, able = {}, []
    for i, text in enumerate(TEXTS):
        words, found = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % importance.BUCKETS] for f in found)
        draw = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32))), None]
        able += [(-rows[i][2], i)] * (len(words) >= 20)
    for rank, (_, i) in enumerate(sorted(able)[:20 * len(able) // 100], 1):
        rows[i][3] = rank
    assert got == {i: tuple(r) for i, r in rows.items()} and sum(r[3] is not None for r in rows.values()) > 5


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(none, none).count() == 0
    twice = spark.createDataFrame([(1, "a b " * 20)] * 3 + [(None, "a")], "doc_id long, text string")
    got = importance.resample(twice, none, percent=100).collect()
    assert len(got) == 4 and sorted(r.rank for r in got if r.rank) == [1, 2, 3] and len({r.score for r in got if r.doc_id}) == 1
