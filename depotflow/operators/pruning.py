"""Range filters for data skipping when looking up a small batch in a large sorted table."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_RANGES = 64
_CELL_BITS = range(0, 64, 3)


def covering_ranges(df: DataFrame, column: Column) -> list[tuple[int, int]]:
    """Return up to a few dozen inclusive ranges covering an integer column's non-null values.

    Values are bucketed at the smallest width that keeps the bucket count within the limit, so a
    small batch yields its exact values and an outlier does not widen the other ranges.
    """
    values = df.select(column.cast("long").alias("value")).dropna()
    buckets = [F.shiftright("value", bits) for bits in _CELL_BITS]
    counts = values.select(
        [F.approx_count_distinct(bucket, 0.1) for bucket in buckets]
    ).first()
    bucket = next(
        bucket for bucket, count in zip(buckets, counts) if count <= _MAX_RANGES
    )
    bounds = values.groupBy(bucket).agg(F.min("value"), F.max("value"))
    return sorted((low, high) for _, low, high in bounds.collect())


def in_any_range(column: Column, ranges: list[tuple]) -> Column:
    """Build a predicate matching any of the inclusive ranges that can be pushed down to the scan."""
    return reduce(
        or_, [column.between(low, high) for low, high in ranges], F.lit(False)
    )
