"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count we are willing to ship to every executor.  Tables that
# feed these joins (capture lists, schema versions, rename maps, hot-key
# lists) are metadata-sized; past this bound the join falls back to a
# shuffle join with adaptive skew handling.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT, row_bound: int | None = None) -> DataFrame:
    """``broadcast(small)`` when it holds at most ``limit`` rows, else ``small``.

    ``row_bound``, a proven upper bound on the rows of ``small`` (such as
    the row count of the table it is derived from), skips the count;
    otherwise one job counts ``small``.
    """
    if row_bound is not None and row_bound <= limit:
        return F.broadcast(small)
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small
