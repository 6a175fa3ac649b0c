"""Item journey analytics: state transitions, dwell times, common routes and anomaly detection."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.times import day_of, seconds_between
from depotflow.operators.quantiles import exact_percentiles
from depotflow.operators.sequences import previous, running_sum, with_global_row_number
from depotflow.operators.skew import salted_join
from depotflow.plans.items.current_state import SCAN_ORDER
from depotflow.plans.items.history import (
    read_valid_item_scans,
    item_scan_window,
    state_runs,
)
from depotflow.plans.items.states import DELIVERED, RECEIVED
from depotflow.plans.losses.facts import with_lost_flag
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize

ROUTE_SEPARATOR = ">"

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Floor on the log-duration standard deviation, so near-constant transitions do not dominate.
_MIN_LOG_SPREAD = 0.5
_TRANSITION_FIELDS = ("from_state", "to_state", "moved_at", "seconds")


def state_moves(scans: DataFrame) -> DataFrame:
    """Return one row per state transition, with the ``seconds`` spent in ``from_state``."""
    closed_runs = state_runs(scans).where(F.col("valid_to").isNotNull())
    return closed_runs.select(
        "shk_id",
        F.col("state_id").alias("from_state"),
        F.col("next_state_id").alias("to_state"),
        F.col("valid_to").alias("moved_at"),
        seconds_between(F.col("valid_from"), F.col("valid_to")).alias("seconds"),
    )


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts, transition probability and mean dwell time for each pair of states."""
    transition_stats = (
        state_moves(read_valid_item_scans(spark, data_dir))
        .groupBy("from_state", "to_state")
        .agg(
            F.count("*").alias("n_transitions"),
            F.count_distinct("shk_id").alias("n_items"),
            F.avg("seconds").alias("mean_seconds"),
        )
    )
    share = F.col("n_transitions") / F.sum("n_transitions").over(
        Window.partitionBy("from_state")
    )
    return transition_stats.select(
        "from_state",
        "to_state",
        "n_transitions",
        "n_items",
        share.alias("share"),
        "mean_seconds",
    )


def dwell_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 dwell time for each state."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "seconds", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        state_moves(read_valid_item_scans(spark, data_dir))
        .groupBy(F.col("from_state").alias("state_id"))
        .agg(
            F.count("*").alias("n_dwells"),
            *[
                estimates[index].alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ],
        )
    )


def common_item_routes(
    spark: SparkSession, data_dir: str, min_items: int = 5
) -> DataFrame:
    """Return full state sequences shared by at least ``min_items`` items, with loss counts.

    A service label's route has millions of steps and must not be built in one task. Routes are
    first grouped by a checksum of their steps and positions, and route strings are built only for
    checksums that meet the threshold. Equal strings always have equal checksums, so none is missed.
    """
    # A state that contains the separator counts as multiple steps.
    state_parts = F.split("state_id", ROUTE_SEPARATOR)
    runs = materialize(
        item_scan_window(read_valid_item_scans(spark, data_dir))
        .measure(state_before=previous("state_id"))
        .where(~F.col("state_id").eqNullSafe(F.col("state_before")))
        .measure(steps_so_far=running_sum(F.size(state_parts)))
        .rows.drop("state_before"),
        "runs",
    )
    step_hash = F.hash(
        "step", F.col("steps_so_far") - F.size(state_parts) + F.col("index")
    )
    checksums = (
        runs.select("*", F.posexplode(state_parts).alias("index", "step"))
        .groupBy("shk_id")
        .agg(F.xxhash64(F.count("*"), F.sum(step_hash)).alias("checksum"))
    )
    checksums = materialize(checksums, "route-checksums")
    frequent_checksums = (
        checksums.groupBy("checksum").count().where(F.col("count") >= min_items)
    )
    candidates = salted_join(
        checksums, frequent_checksums, "checksum", "left_semi"
    ).select("shk_id")
    steps = F.sort_array(F.collect_list(F.struct(*SCAN_ORDER, "state_id")))["state_id"]
    routes = (
        salted_join(runs, candidates, "shk_id", "left_semi")
        .groupBy("shk_id")
        .agg(F.array_join(steps, ROUTE_SEPARATOR).alias("route"))
    )
    return (
        with_lost_flag(routes, read_table(spark, data_dir, "lost_items"))
        .groupBy("route")
        .agg(F.count("*").alias("n_items"), F.count_if("is_lost").alias("n_lost"))
        .where(F.col("n_items") >= min_items)
    )


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return received and delivered counts and exact lead time percentiles per receipt date."""
    scans = read_valid_item_scans(spark, data_dir)
    receipts = (
        scans.where(F.col("state_id") == RECEIVED)
        .groupBy("shk_id")
        .agg(F.min("dt").alias("received_at"))
    )
    deliveries = scans.where(F.col("state_id") == DELIVERED).select("shk_id", "dt")
    lead_times = (
        salted_join(deliveries, receipts, "shk_id")
        .where(F.col("dt") >= F.col("received_at"))
        .groupBy("shk_id")
        .agg(F.min(seconds_between(F.col("received_at"), F.col("dt"))).alias("seconds"))
    )
    items = receipts.join(lead_times, "shk_id", "left").select(
        day_of(F.col("received_at")).alias("received_date"), "seconds"
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90}
    return exact_percentiles(
        items, "received_date", "seconds", percentiles
    ).withColumnsRenamed({"n_rows": "n_received", "n_values": "n_delivered"})


def journey_transitions(scans: DataFrame) -> DataFrame:
    """Return the transitions of ``state_moves`` plus a start and an end transition per item.

    The start transition has a null ``from_state``. The end transition has a null ``to_state`` and
    measures how long the item has been in its last state, up to the log's latest ingestion time.
    """
    log_end = scans.select(F.max("inserted_at")).scalar()
    run_start = F.col("valid_from")
    run_end = F.coalesce("valid_to", F.greatest("log_end", "valid_from"))

    def build_transition(*fields: Column) -> Column:
        return F.struct(*map(Column.alias, fields, _TRANSITION_FIELDS))

    initial = build_transition(F.lit(None), F.col("state_id"), run_start, F.lit(0))
    outgoing = build_transition(
        F.col("state_id"),
        F.col("next_state_id"),
        run_end,
        seconds_between(run_start, run_end),
    )
    transitions = F.when(F.col("run_no") == 1, F.array(initial, outgoing)).otherwise(
        F.array(outgoing)
    )
    return (
        state_runs(scans)
        .withColumn("log_end", log_end)
        .select("shk_id", F.inline(transitions))
    )


def score_journeys(transitions: DataFrame) -> DataFrame:
    """Compute each item's anomaly score from its ``journey_transitions``, relative to all items.

    The baseline model is a Markov chain with a log-normal duration per transition. A transition's
    ``order`` score is its surprisal minus the mean surprisal of transitions from the same state, so
    unusual first and last states both contribute. Its ``timing`` score grows with the logarithm of
    its duration's squared z-score, so a single faulty clock cannot dominate. Both are about 0 for a
    typical transition. An open dwell is compared with the completed dwells in its state: it
    contributes only if it is longer, weighted by the probability of leaving that state. Each item's
    sums are divided by the square root of its transition count, so journey length alone is not
    anomalous. The most anomalous transition is included for investigators.
    """
    transition_key = F.to_json(F.struct("from_state", "to_state"))
    transitions = materialize(
        transitions.withColumn("move", F.xxhash64(transition_key)), "moves"
    )
    log_seconds = F.log1p("seconds")
    is_open = F.col("to_state").isNull()
    state_window = Window.partitionBy("from_state")

    def get_baseline(col_name: str) -> Column:
        completed_total = F.sum(F.when(~is_open, F.col(col_name))).over(state_window)
        return F.when(is_open, completed_total).otherwise(F.col(col_name))

    surprisal = -F.log("share")
    log_mean = get_baseline("sum") / get_baseline("n")
    variance = F.greatest(
        get_baseline("squares") / get_baseline("n") - log_mean**2,
        F.lit(_MIN_LOG_SPREAD**2),
    )
    model = (
        transitions.groupBy("move", "from_state", "to_state")
        .agg(
            F.count("*").alias("n"),
            F.sum(log_seconds).alias("sum"),
            F.sum(log_seconds**2).alias("squares"),
        )
        .withColumn("share", F.col("n") / F.sum("n").over(state_window))
        .select(
            "move",
            "share",
            (surprisal - F.sum(F.col("share") * surprisal).over(state_window)).alias(
                "order"
            ),
            log_mean.alias("log_mean"),
            F.sqrt(variance).alias("log_spread"),
        )
    )
    z_score = (log_seconds - F.col("log_mean")) / F.col("log_spread")
    overdue_score = (1 - F.col("share")) * F.log1p(F.greatest(z_score, F.lit(0.0)) ** 2)
    timing_score = F.when(is_open, overdue_score).otherwise(F.log((1 + z_score**2) / 2))
    scored = salted_join(transitions, model, "move").withColumn("timing", timing_score)
    item_scores = scored.groupBy("shk_id").agg(
        F.count("*").alias("n_moves"),
        (F.sum("order") / F.sqrt(F.count("*"))).alias("order_score"),
        (F.sum("timing") / F.sqrt(F.count("*"))).alias("timing_score"),
        F.max(F.struct(F.col("order") + F.col("timing"), *_TRANSITION_FIELDS)).alias(
            "worst"
        ),
    )
    return item_scores.select(
        "shk_id",
        (F.col("order_score") + F.col("timing_score")).alias("score"),
        "order_score",
        "timing_score",
        "n_moves",
        *[F.col("worst")[name].alias(f"oddest_{name}") for name in _TRANSITION_FIELDS],
    )


def unusual_item_journeys(
    spark: SparkSession, data_dir: str, top: int | None = None
) -> DataFrame:
    """Rank items by how anomalous their state order and timing are, for loss investigators.

    If ``top`` is set, return only that many of the most anomalous items.
    """
    scores = score_journeys(journey_transitions(read_valid_item_scans(spark, data_dir)))
    scores = materialize(scores.withColumn("usualness", -F.col("score")), "scores")
    ranked = with_global_row_number(scores, ["usualness", "shk_id"], "item_rank")
    ranked = ranked.select("item_rank", *scores.drop("usualness").columns)
    return ranked if top is None else ranked.where(F.col("item_rank") <= top)
