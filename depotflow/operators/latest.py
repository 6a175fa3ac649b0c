"""Deduplicate to one row per key by version or sort order.

These operators use aggregations. Partial aggregation reduces each task's input to one row per key
before the shuffle, so hot keys do not cause skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Order = Sequence[str | Column]


def latest_by_key(df: DataFrame, keys: Sequence[str], version: Order) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Null versions sort lowest.

    Ties are broken by the remaining columns, so the result is deterministic.
    """
    return _select_row_by_key(df, keys, version, F.max)


def first_by_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row by ``order`` for each key. See ``nulls_last`` for null ordering."""
    return _select_row_by_key(df, keys, order, F.min)


def nulls_last(*names: str) -> list[str | Column]:
    """Build an ascending sort order over the named columns, with nulls last."""
    return [expr for name in names for expr in (F.col(name).isNull(), name)]


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate pre-counted values to their non-null mode, breaking ties by the smallest value."""
    sort_key = F.struct(-F.col(count_col), F.col(value_col).alias("value"))
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))["value"]


def _select_row_by_key(
    df: DataFrame, keys: Sequence[str], order: Order, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    sort_cols = [
        c if isinstance(c, str) else c.alias(f"_order_{i}") for i, c in enumerate(order)
    ]
    used_cols = {*keys, *(expr for expr in order if isinstance(expr, str))}
    other_cols = [name for name in df.columns if name not in used_cols]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(F.struct(*sort_cols, *other_cols)).alias("_row")
    )
    return deduplicated.select(
        [
            F.col(name) if name in keys else F.col("_row")[name].alias(name)
            for name in df.columns
        ]
    )
