"""Exact percentiles for groups that are too large to fit in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.sequences import SkewAwareWindow, running_sum, total
from depotflow.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute ``n_rows``, the non-null count ``n_values`` and the named percentiles for each key.

    Percentile p is the value at rank ``ceil(p * n_values / 100)`` in ascending order (nearest
    rank), or null if there are no values. Spark's built-in exact percentile collects each group
    into one buffer; this computes value counts and takes a skew-aware running sum instead.
    """
    counts = df.groupBy(key, value_col).agg(
        F.count("*").alias("n_rows"), F.count(value_col).alias("n_values")
    )
    ranked = (
        SkewAwareWindow.of(materialize(counts, "value-counts"), [key], [value_col])
        .measure(reached=running_sum("n_values"), overall=total("n_values"))
        .rows
    )
    running_count = F.col("reached")
    total_count = F.col("overall")
    percentile_cols = [
        F.min(
            F.when(100 * running_count >= percent * total_count, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(key).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_values").alias("n_values"),
        *percentile_cols
    )
