"""Per-key neighbours in log order, safe under heavy key skew.

A plain ``lag``/``lead`` window partitioned by key sends every change of a
key to one task; a single hot row can hold a large share of the log.  Here
keys with more than ``hot_rows`` changes are split into contiguous seq
buckets that are windowed independently; the first (or last) change of
each bucket then takes its neighbour from the adjacent non-empty bucket
through a small boundary table.  Cold keys use one bucket and no fix-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast

HOT_ROWS = 1_000_000


def _small(df: DataFrame, row_bound: int | None) -> DataFrame:
    """Broadcast ``df`` when ``row_bound`` proves it small, else check its size."""
    if row_bound is not None and row_bound <= BROADCAST_ROW_LIMIT:
        return F.broadcast(df)
    return bounded_broadcast(df)


def neighbour(df: DataFrame, keys: list[str], cols: list[str], order: str = "seq",
              direction: str = "previous", hot_rows: int = HOT_ROWS, prefix: str | None = None,
              input_rows: int | None = None) -> DataFrame:
    """Add ``<prefix><col>`` holding each column of the previous (or next)
    row of the same key in ``order``; NULL when there is none.

    ``order`` must be unique within a key.  ``input_rows``, an upper bound
    on the rows of ``df`` (such as the log's row count), proves the hot-key
    and boundary tables small: there are at most ``input_rows / hot_rows``
    hot keys and twice as many bucket boundaries.
    """
    bound = None if input_rows is None else 2 * (input_rows // max(1, hot_rows) + 1)
    prefix = prefix if prefix is not None else ("prev_" if direction == "previous" else "next_")
    carried = list(dict.fromkeys([order, *cols]))
    hot = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
           .where(F.col("_n") > hot_rows)
           .withColumn("_width", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / hot_rows)))
           .select(*keys, "_lo", "_width"))
    hot = _small(hot, bound)
    b = (df.join(hot, keys, "left")
         .withColumn("_hot", F.col("_lo").isNotNull())
         .withColumn("_bucket", F.when(F.col("_hot"), F.floor((F.col(order) - F.col("_lo")) / F.col("_width")))
                     .otherwise(F.lit(0)).cast("long"))
         .drop("_lo", "_width"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    fn = F.lag if direction == "previous" else F.lead
    for c in carried:
        b = b.withColumn(prefix + c, fn(c).over(w))
    # Boundary rows of hot buckets: the last (or first) change of each bucket.
    edge = F.max_by if direction == "previous" else F.min_by
    bounds = (b.where("_hot").groupBy(*keys, "_bucket")
              .agg(edge(F.struct(*[F.col(c).alias(c) for c in carried]), order).alias("_edge")))
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    shift = F.lag if direction == "previous" else F.lead
    bounds = bounds.select(*keys, "_bucket", shift("_edge").over(wb).alias("_carry"))
    bounds = _small(bounds, bound)
    b = b.join(bounds, [*keys, "_bucket"], "left")
    b = b.withColumn("_edge_row", F.col("_hot") & F.col(prefix + order).isNull())
    for c in carried:
        b = b.withColumn(prefix + c, F.when(F.col("_edge_row"), F.col("_carry." + c)).otherwise(F.col(prefix + c)))
    return b.drop("_hot", "_bucket", "_carry", "_edge_row")


def running_max(df: DataFrame, value: str, order: str = "seq", out: str = "running_max",
                bucket_rows: int = HOT_ROWS, bounds: tuple[int, int, int] | None = None) -> DataFrame:
    """Largest ``value`` over rows with ``order`` at most each row's own.

    The log is cut into contiguous ``order`` ranges of about ``bucket_rows``
    rows; each range is windowed on its own and offset by the maximum of
    all earlier ranges, taken from a small per-range summary.  ``bounds``
    (min, max, row count of ``order``, or a superset range) skips the pass
    that measures them.
    """
    lo, hi, n = bounds or df.agg(F.min(order), F.max(order), F.count(F.lit(1))).first()
    if n == 0:
        return df.withColumn(out, F.col(value))
    width = max(1, -(-(hi - lo + 1) // max(1, -(-n // bucket_rows))))
    b = df.withColumn("_bucket", F.floor((F.col(order) - F.lit(lo)) / F.lit(width)).cast("long"))
    per = b.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    wp = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    per = per.select("_bucket", F.max("_bmax").over(wp).alias("_before"))
    w = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_within", F.max(value).over(w)).join(_small(per, n // max(1, bucket_rows) + 1), "_bucket", "left")
    return (b.withColumn(out, F.greatest(F.col("_within"), F.col("_before")))
            .drop("_bucket", "_within", "_before"))


def position_within(df: DataFrame, keys: list[str], order: str = "seq", tie: str | None = None,
                    out: str = "position", hot_rows: int = HOT_ROWS, input_rows: int | None = None) -> DataFrame:
    """1-based position of each row within its key, ordered by ``order`` (then ``tie``).

    Keys holding more than ``hot_rows`` rows are cut into contiguous
    ``order`` ranges; each range is numbered on its own and offset by the
    row count of the earlier ranges of its key, taken from a small
    per-range summary of the hot keys only.  Rows sharing an ``order``
    value stay in one range.
    """
    bound = None if input_rows is None else 2 * (input_rows // max(1, hot_rows) + 1)
    hot = (df.groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_lo"), F.max(order).alias("_hi"))
           .where(F.col("_n") > hot_rows)
           .withColumn("_width", F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / hot_rows)))
           .select(*keys, "_lo", "_width"))
    b = (df.join(_small(hot, bound), keys, "left")
         .withColumn("_hot", F.col("_lo").isNotNull())
         .withColumn("_bucket", F.when(F.col("_hot"), F.floor((F.col(order) - F.col("_lo")) / F.col("_width")))
                     .otherwise(F.lit(0)).cast("long"))
         .drop("_lo", "_width"))
    sort = [order] + ([tie] if tie else [])
    b = b.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*sort)))
    sizes = b.where("_hot").groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    b = b.join(_small(offsets, bound), [*keys, "_bucket"], "left")
    return (b.withColumn(out, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("int"))
            .drop("_hot", "_bucket", "_local", "_offset"))


def latest_before(df: DataFrame, keys: list[str], value: str, order: str = "seq", out: str = "latest",
                  hot_rows: int = HOT_ROWS) -> DataFrame:
    """Add the last non-null ``value`` of the same key before each row in ``order``.

    ``value`` is a struct that begins with the row's ``order``, a whole number that no two rows of a key share.
    Keys with more than ``hot_rows`` rows are cut into ranges of so many numbers, which hold no more rows
    than that; each range takes what came before it from a table with one row per range.  ``df`` is read
    several times: pass a written table.
    """
    hot = df.groupBy(*keys).count().where(F.col("count") > hot_rows).select(*keys, F.lit(True).alias("_hot"))
    same = [F.col(k).eqNullSafe(F.col(f"_hot_{k}")) for k in keys]
    hot = bounded_broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], "_hot"))
    b = df.join(hot, same, "left").drop(*[f"_hot_{k}" for k in keys]).withColumn(
        "_range", F.when(F.col("_hot"), F.floor(F.col(order) / hot_rows)).otherwise(-1))
    earlier = Window.partitionBy(*keys, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    b = b.withColumn("_within", F.max(value).over(earlier))
    ranges = b.where("_hot").groupBy(*keys, "_range").agg(F.max(value).alias("_last"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = bounded_broadcast(ranges.select(*keys, "_range", F.max("_last").over(before).alias("_carried")))
    return b.join(carried, [*keys, "_range"], "left").withColumn(out, F.coalesce("_within", "_carried")).drop(
        "_hot", "_range", "_within", "_carried")
