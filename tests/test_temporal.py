"""ISO rendering of epoch values: labelled offsets, trimmed fractions, dates before 1970."""

from pyspark.sql import functions as F

from tidemark.functions import temporal

VECTORS = [
    ("ms", 1700000000000, "+08:00", "2023-11-14T22:13:20+08:00"),
    ("ms", 1700000000120, "+08:00", "2023-11-14T22:13:20.12+08:00"),
    ("ms", 0, "Z", "1970-01-01T00:00:00Z"),
    ("ms", 0, "+08:00", "1970-01-01T00:00:00+08:00"),
    ("ms", -1, "-05:00", "1969-12-31T23:59:59.999-05:00"),
    ("ms", -1, "+08:00", "1969-12-31T23:59:59.999+08:00"),
    ("us", 1700000000123456, "+08:00", "2023-11-14T22:13:20.123456+08:00"),
    ("us", -1, "+08:00", "1969-12-31T23:59:59.999999+08:00"),
    ("ns", 1700000000123456789, "+08:00", "2023-11-14T22:13:20.123456789+08:00"),
    ("ns", -1, "+08:00", "1969-12-31T23:59:59.999999999+08:00"),
    ("ns", 1772410356752793610, "+08:00", "2026-03-02T00:12:36.75279361+08:00"),
]


def test_epoch_vectors(spark):
    df = spark.createDataFrame([(u, v, lab, exp) for u, v, lab, exp in VECTORS],
                               "unit string, v long, label string, expected string")
    for unit, value, label, expected in VECTORS:
        got = df.where((F.col("unit") == unit) & (F.col("v") == value) & (F.col("label") == label)) \
                .select(temporal.epoch_to_iso("v", unit, label).alias("iso")).first().iso
        assert got == expected, (unit, value, label, got)


def test_days_and_nulls(spark):
    df = spark.createDataFrame([(19675,), (-1,), (0,), (None,)], "d int")
    got = [r.iso for r in df.select(temporal.days_to_iso("d").alias("iso")).collect()]
    assert got == ["2023-11-14", "1969-12-31", "1970-01-01", None]
    n = spark.createDataFrame([(None,)], "v long").select(temporal.millis_to_iso("v").alias("x")).first().x
    assert n is None


def test_rendering_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame([(1700000000120,)], "v long")
        assert df.select(temporal.millis_to_iso("v").alias("x")).first().x == "2023-11-14T22:13:20.12+08:00"
        day = df.select(temporal.utc_date(F.timestamp_millis(F.col("v"))).alias("d")).first().d
        assert str(day) == "2023-11-14"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_server_wall_clock_to_instant(spark):
    df = spark.createDataFrame([(1772438400102,), (0,), (-1,)], "ms long")
    wall = temporal.millis_wall_clock("ms")
    out = df.select(F.unix_micros(temporal.wall_clock_in_zone(wall, "Asia/Shanghai")).alias("m")).collect()
    # Shanghai is UTC+8 at these instants: the instant is eight hours before the wall clock.
    assert [r.m for r in out] == [1772438400102000 - 8 * 3600 * 10**6, -8 * 3600 * 10**6, -1000 - 8 * 3600 * 10**6]
