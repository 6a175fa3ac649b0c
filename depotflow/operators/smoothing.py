"""Count-based predictions in which sparse contexts back off to coarser ones.

``context_cols`` lists columns from most to least informative. The estimate for each prefix combines
its own counts with ``strength`` pseudo-counts distributed according to the next shorter prefix
(hierarchical Dirichlet smoothing). An unseen context therefore gets its parent's estimate.
Training is a single aggregation, and the result does not depend on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.skew import salted_join
from depotflow.sources.scratch import materialize


def with_smoothed_rate(
    df: DataFrame,
    train_df: DataFrame,
    context_cols: Sequence[str],
    outcome_col: str,
    strength: float,
) -> DataFrame:
    """Add the smoothed ``probability`` that ``outcome_col`` is true, estimated from ``train_df``."""
    counts = materialize(
        train_df.groupBy(*context_cols).agg(
            F.count("*").alias("n"), F.count_if(outcome_col).alias("hits")
        ),
        "outcome-counts",
    )
    n, positives = counts.select(
        F.zeroifnull(F.sum("n")), F.zeroifnull(F.sum("hits"))
    ).first()
    scored = df.withColumn("probability", F.lit((positives + 0.5) / (n + 1)))
    for depth in range(1, len(context_cols) + 1):
        keys = context_cols[:depth]
        level_counts = counts.groupBy(*keys).agg(
            F.sum("n").alias("_n"), F.sum("hits").alias("_hits")
        )
        smoothed = (F.col("_hits") + strength * F.col("probability")) / (
            F.col("_n") + strength
        )
        scored = _null_safe_left_join(scored, level_counts, keys).select(
            *df.columns, F.coalesce(smoothed, "probability").alias("probability")
        )
    return scored


def with_most_likely_label(
    df: DataFrame,
    train_df: DataFrame,
    context_cols: Sequence[str],
    label_col: str,
    strength: float,
) -> DataFrame:
    """Add the most likely ``label_col`` and its ``probability``, estimated from ``train_df``.

    Both are null if ``train_df`` is empty. No cross join with all labels is needed: the most likely
    label was either observed in the row's context or is the most likely one in the parent context.
    """
    counts = materialize(
        train_df.groupBy(*context_cols, label_col).count(), "label-counts"
    )
    n_examples = counts.select(F.sum("count")).first()[0] or 1
    priors = counts.groupBy(label_col).agg(
        (F.sum("count") / n_examples).alias("probability")
    )
    most_likely = F.max(F.struct("probability", label_col))
    scored = df.withColumn("_best", priors.select(most_likely).scalar())
    for depth in range(1, len(context_cols) + 1):
        keys = context_cols[:depth]
        level_counts = counts.groupBy(*keys, label_col).agg(
            F.sum("count").alias("count")
        )
        weight = F.sum("count").over(Window.partitionBy(*keys)) + strength
        with_priors = _null_safe_left_join(
            level_counts.withColumn("_weight", weight), priors, [*keys[:-1], label_col]
        )
        posteriors = with_priors.withColumn(
            "probability",
            (F.col("count") + strength * F.col("probability")) / F.col("_weight"),
        )
        priors = posteriors.select(*keys, label_col, "probability")
        best_observed = posteriors.groupBy(*keys, "_weight").agg(
            most_likely.alias("_seen")
        )
        backoff = F.col("_best").withField(
            "probability", strength * F.col("_best.probability") / F.col("_weight")
        )
        prediction = F.when(F.col("_seen").isNotNull(), F.greatest("_seen", backoff))
        scored = _null_safe_left_join(scored, best_observed, keys).select(
            *df.columns, F.coalesce(prediction, "_best").alias("_best")
        )
    return scored.select(*df.columns, f"_best.{label_col}", "_best.probability")


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on null-safe keys, with salting because low-cardinality contexts may be hot."""
    join_key = F.to_json(F.struct(*keys))
    keyed_right = right.withColumn("_context", join_key).drop(*keys)
    keyed_left = left.withColumn("_context", join_key)
    return salted_join(keyed_left, keyed_right, "_context", "left").drop("_context")
