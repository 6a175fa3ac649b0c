"""Loss risk scoring for states and items, and loss reason prediction for write-offs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.sentinels import is_missing, is_zero, known
from depotflow.functions.times import (
    SECONDS_PER_DAY,
    TimestampLike,
    as_datetime,
    timestamp_literal,
    seconds_between,
)
from depotflow.operators.markov import absorption_probabilities
from depotflow.operators.sequences import lead
from depotflow.operators.smoothing import with_most_likely_label, with_smoothed_rate
from depotflow.plans.items.current_state import SCAN_ORDER
from depotflow.plans.items.history import read_valid_item_scans, item_scan_window
from depotflow.plans.losses.facts import with_lost_flag
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize

RECENT_SCAN_WINDOW = timedelta(days=7)
PREDICTION_HORIZON = timedelta(days=14)
RISK_FEATURES = ["state_id", "idle_band", "scans_band"]

_RISK_SMOOTHING = 30.0
_REASON_SMOOTHING = 20.0


def loss_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss rate among the items that passed through each state.

    ``lift`` is the ratio of that rate to the loss rate across all items.
    """
    item_states = read_valid_item_scans(spark, data_dir).select("shk_id", "state_id")
    losses = read_table(spark, data_dir, "lost_items")
    items = with_lost_flag(item_states.select("shk_id").distinct(), losses)
    overall_rate = items.select(F.avg(F.col("is_lost").cast("int"))).scalar()
    return (
        with_lost_flag(item_states.distinct(), losses)
        .groupBy("state_id")
        .agg(F.count("*").alias("n_items"), F.count_if("is_lost").alias("n_lost"))
        .withColumn("loss_rate", F.col("n_lost") / F.col("n_items"))
        .withColumn("lift", F.try_divide("loss_rate", overall_rate))
    )


def state_loss_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventual loss from each state with an absorbing Markov chain.

    Each distinct transition is counted once per item, so a service label cannot dominate the
    weights. An item's last state transitions to an absorbing state, either lost or safe.
    """
    item_transitions = (
        item_scan_window(read_valid_item_scans(spark, data_dir))
        .measure(next_state_id=lead("state_id"))
        .rows.where(~F.col("state_id").eqNullSafe(F.col("next_state_id")))
        .select("shk_id", "state_id", "next_state_id")
        .distinct()
    )
    transition_counts = (
        with_lost_flag(item_transitions, read_table(spark, data_dir, "lost_items"))
        .groupBy(
            F.col("state_id").alias("state"),
            F.col("next_state_id").alias("next_state"),
            (F.col("is_lost") & F.col("next_state_id").isNull()).alias("to_goal"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return absorption_probabilities(transition_counts).toDF(
        "state_id", "n_moves", "p_direct", "p_lost"
    )


def risk_snapshots(scans: DataFrame, losses: DataFrame, as_of: datetime) -> DataFrame:
    """Build weekly feature snapshots up to ``as_of`` of recently scanned items not yet lost.

    Features use only the scans that arrived before the snapshot time ``at``. The ``was_lost`` label
    is true if the item was declared lost within the following prediction horizon. Scans are first
    aggregated to one row per item and week, so the full history takes a single pass.
    """
    snapshot_at = F.col("at")
    week_seconds = int(RECENT_SCAN_WINDOW.total_seconds())
    weeks_back = F.floor(
        (seconds_between(F.col("inserted_at"), timestamp_literal(as_of)) - 1)
        / week_seconds
    )
    # Cap the event time at the arrival time to guard against clock skew.
    scan = F.struct(F.least("dt", "inserted_at"), *SCAN_ORDER, "state_id")
    cumulative_window = Window.partitionBy("shk_id").orderBy("at")
    item_weeks = (
        scans.where(known("shk_id") & (F.col("inserted_at") < timestamp_literal(as_of)))
        .groupBy(
            "shk_id",
            (timestamp_literal(as_of) - weeks_back * F.lit(RECENT_SCAN_WINDOW)).alias(
                "at"
            ),
        )
        .agg(
            F.max(scan).alias("scan"),
            F.max("inserted_at").alias("last_arrival"),
            F.count("*").alias("n_scans"),
        )
        .withColumn("state_id", F.max("scan").over(cumulative_window)["state_id"])
        .withColumn(
            "scans_band", F.floor(F.log2(F.sum("n_scans").over(cumulative_window)))
        )
    )
    first_losses = losses.groupBy("shk_id").agg(F.min("dt_lost").alias("first_lost"))
    first_lost = F.col("first_lost")
    idle_days = seconds_between(F.col("last_arrival"), snapshot_at) / SECONDS_PER_DAY
    return (
        item_weeks.join(first_losses, "shk_id", "left")
        .where(first_lost.isNull() | (first_lost >= snapshot_at))
        .withColumn("idle_band", F.floor(F.log2(1 + idle_days)))
        .withColumn(
            "was_lost",
            F.coalesce(
                first_lost < snapshot_at + F.lit(PREDICTION_HORIZON), F.lit(False)
            ),
        )
        .select("shk_id", "at", *RISK_FEATURES, "was_lost")
    )


def score_loss_risk(
    scans: DataFrame, losses: DataFrame, as_of: TimestampLike
) -> DataFrame:
    """Score each recently scanned item's ``risk`` of loss within the horizon after ``as_of``.

    The score is the smoothed loss rate of similar items in all earlier weekly snapshots whose
    horizons end by ``as_of``, so no future data leaks into it.
    """
    snapshots = materialize(
        risk_snapshots(scans, losses, as_datetime(as_of)), "snapshots"
    )
    scored = with_smoothed_rate(
        snapshots.where(F.col("at") == timestamp_literal(as_of)),
        snapshots.where(
            F.col("at") + F.lit(PREDICTION_HORIZON) <= timestamp_literal(as_of)
        ),
        RISK_FEATURES,
        "was_lost",
        _RISK_SMOOTHING,
    )
    return scored.select("shk_id", F.col("probability").alias("risk"), "was_lost")


def item_loss_risk(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-07-01"
) -> DataFrame:
    """Return each recently scanned item's two-week loss risk and the actual outcome."""
    scans = read_table(spark, data_dir, "item_state_log")
    return score_loss_risk(scans, read_table(spark, data_dir, "lost_items"), as_of)


def loss_reason_suggestion(
    spark: SparkSession, data_dir: str, trained_until: TimestampLike = "2024-07-01"
) -> DataFrame:
    """Count write-offs with no reason per state and block, and suggest the most likely reason.

    Training uses the write-offs with a known reason before ``trained_until``. The prediction falls
    back to the state level unless the block has enough write-offs in that state to override it.
    """
    writeoffs = read_table(spark, data_dir, "writeoff_records")
    feature_cols = ["state_id", "wh_id"]
    training_data = writeoffs.where(
        known("lostreason_id") & (F.col("dt_last") < timestamp_literal(trained_until))
    )
    unexplained_counts = writeoffs.groupBy(*feature_cols).agg(
        F.count_if(is_missing(F.col("lostreason_id"), is_zero)).alias("n_unexplained")
    )
    return with_most_likely_label(
        unexplained_counts,
        training_data,
        feature_cols,
        "lostreason_id",
        _REASON_SMOOTHING,
    ).withColumnsRenamed(
        {"lostreason_id": "suggested_reason", "probability": "confidence"}
    )
