"""Data quality profiling: non-null, distinct and sentinel counts for many columns in one scan."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.functions.sentinels import SentinelRule, is_missing
from depotflow.functions.sketches import distinct_sketch


@dataclass(frozen=True)
class ProfiledColumn:
    """A column to profile, with its sentinel rule and output metric names."""

    name: str
    sentinel: SentinelRule
    sentinel_metric: str
    filled_metric: str | None = None
    distinct_metric: str | None = None

    @property
    def metrics(self) -> list[str]:
        """The configured metric names, in output column order."""
        names = (self.filled_metric, self.distinct_metric, self.sentinel_metric)
        return [name for name in names if name]

    @property
    def is_null(self) -> Column:
        return F.col(self.name).isNull()

    @property
    def is_sentinel(self) -> Column:
        """Whether the value is a sentinel; null if the value is null."""
        return self.sentinel(F.col(self.name))

    @property
    def is_missing(self) -> Column:
        return is_missing(F.col(self.name), self.sentinel)


def profile(
    df: DataFrame,
    period_col: str,
    columns: Sequence[ProfiledColumn],
    exact: bool = False,
) -> DataFrame:
    """Compute one row of metrics per ``period_col`` value, with metrics in ``columns`` order.

    Nulls are excluded from all metrics; sentinels are included in non-null and distinct counts.
    Distinct counts are approximate (about 1% error), shuffling only one sketch per column, period
    and task. If ``exact`` is true, each period's distinct values are shuffled instead.
    """
    if exact:
        return _exact_profile(df, period_col, columns)
    metrics = _build_metric_columns(
        columns,
        filled=lambda column: F.count(column.name),
        distinct=lambda column: F.hll_sketch_estimate(
            distinct_sketch(F.col(column.name))
        ),
        sentinels=lambda column: F.count_if(column.is_sentinel),
    )
    return df.groupBy(period_col).agg(*metrics)


def _exact_profile(
    df: DataFrame, period_col: str, columns: Sequence[ProfiledColumn]
) -> DataFrame:
    """Compute value counts for each column, then derive all metrics from them.

    Multiple ``count_distinct`` calls in one aggregation would shuffle every other metric's buffer
    with each distinct value. Columns without a distinct metric are reduced to a sentinel flag.
    """
    flags = {c.name: c.is_sentinel for c in columns if not c.distinct_metric}
    grouping_sets = [[period_col, c.name] for c in columns if c.distinct_metric] + [
        [period_col, *flags]
    ]
    value_counts = (
        df.withColumns(flags)
        .groupingSets(grouping_sets, period_col, *[column.name for column in columns])
        .agg(F.count("*").alias("_n"))
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("_n")).otherwise(0))

    metrics = _build_metric_columns(
        columns,
        filled=lambda column: count_where(~column.is_null),
        distinct=lambda column: F.count(column.name),
        sentinels=lambda c: count_where(
            F.col(c.name) if c.name in flags else c.is_sentinel
        ),
    )
    return value_counts.groupBy(period_col).agg(*metrics)


def _build_metric_columns(
    columns: Sequence[ProfiledColumn],
    filled: Callable[[ProfiledColumn], Column],
    distinct: Callable[[ProfiledColumn], Column],
    sentinels: Callable[[ProfiledColumn], Column],
) -> list[Column]:
    return [
        agg_fn(column).alias(name)
        for column in columns
        for name, agg_fn in [
            (column.filled_metric, filled),
            (column.distinct_metric, distinct),
            (column.sentinel_metric, sentinels),
        ]
        if name
    ]
