"""Tables whose own column names could clash with the helper columns of an operator."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def any_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator(table, ...)`` take tables with columns that begin with an underscore, as its helper columns do.

    They go by longer names than any other column while it works; arguments that name one are changed with them.
    """
    @wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        longer = "x" * max(map(len, table.columns))
        aside = {c: longer + c for c in table.columns if c.startswith("_")}

        def renamed(value: object) -> object:
            return aside.get(value, value) if isinstance(value, str) else value
        out = operator(table.withColumnsRenamed(aside), *map(renamed, args), **{k: renamed(v) for k, v in kwargs.items()})
        return out.withColumnsRenamed({new: old for old, new in aside.items()})
    return run
