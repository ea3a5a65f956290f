"""Skew-safe neighbours and running maxima equal their plain-window definitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators import sequence


def _data(spark, seed=7, n=400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(12)}"
        rows.append((key, i * 3 + rng.randrange(3), rng.randrange(100), rng.choice(["c", "u", "d"])))
    return spark.createDataFrame(rows, "k string, seq long, v long, op string")


def test_neighbour_matches_window(spark):
    df = _data(spark)
    w = Window.partitionBy("k").orderBy("seq")
    for direction, fn in (("previous", F.lag), ("next", F.lead)):
        got = sequence.neighbour(df, ["k"], ["v", "op"], direction=direction, hot_rows=20, input_rows=400)
        prefix = "prev_" if direction == "previous" else "next_"
        want = df.select("k", "seq", *[fn(c).over(w).alias(prefix + c) for c in ("seq", "v", "op")])
        g = {(r.k, r.seq): (r[prefix + "seq"], r[prefix + "v"], r[prefix + "op"]) for r in got.collect()}
        e = {(r.k, r.seq): (r[prefix + "seq"], r[prefix + "v"], r[prefix + "op"]) for r in want.collect()}
        assert g == e


def test_neighbour_without_hot_keys(spark):
    df = _data(spark, seed=3, n=50)
    got = sequence.neighbour(df, ["k"], ["v"], hot_rows=10_000)
    assert got.count() == 50


def test_running_max_matches_brute_force(spark):
    rng = random.Random(5)
    rows = [(s, rng.randrange(1000)) for s in rng.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "seq long, v long")
    got = {r.seq: r.running_max for r in sequence.running_max(df, "v", bucket_rows=17).collect()}
    best, want = None, {}
    for s, v in sorted(rows):
        best = v if best is None else max(best, v)
        want[s] = best
    assert got == want


def test_position_within_matches_row_number(spark):
    df = _data(spark, seed=11, n=300).withColumn("i", F.col("v") % 3)
    w = Window.partitionBy("k").orderBy("seq", "i")
    want = {(r.k, r.seq, r.i): r.p for r in df.select("k", "seq", "i", F.row_number().over(w).alias("p")).collect()}
    got = sequence.position_within(df, ["k"], "seq", tie="i", out="p", hot_rows=15, input_rows=300)
    assert {(r.k, r.seq, r.i): r.p for r in got.collect()} == want
