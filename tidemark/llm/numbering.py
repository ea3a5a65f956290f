"""Numbering the rows of a whole table in order, without one task seeing them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize


def numbered(df: DataFrame, *order: Column, name: str = "place") -> DataFrame:
    """``df`` with a column ``name``: each row's place (from 0) in ``order``, which must tell all rows apart.

    Rows are dealt out by ranges of ``order`` and numbered within their range; the rows of earlier ranges are
    added from a table with one row per range.  The numbered ranges are written, so that a range computed
    again after the loss of an executor cannot disagree with its neighbours.
    """
    ranges = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order)
                         .select(*df.columns, F.monotonically_increasing_id().alias(name)))
    own = F.shiftright(name, 33)  # the upper bits name the range, the lower ones the row within it
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranges.groupBy(own.alias("range")).agg(F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    place = F.col(name).bitwiseAND((1 << 33) - 1) + F.col("before")
    # One row per partition, some thousands at most.
    return ranges.join(F.broadcast(before), own == F.col("range")).select(
        *[c for c in df.columns], place.alias(name))
