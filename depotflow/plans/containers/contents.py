"""Current item-to-container assignments and per-container item status summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.operators.latest import most_frequent
from depotflow.operators.sequences import SkewAwareWindow, previous
from depotflow.operators.skew import find_hot_keys, salted_join
from depotflow.plans.containers.publishing import tare_messages
from depotflow.plans.items.current_state import latest_scans
from depotflow.plans.losses.facts import lost_barcodes
from depotflow.schemas import MESSAGE_ORDER
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize


def read_valid_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read item-container pairs where neither id is null or a sentinel, keeping duplicates."""
    return read_table(spark, data_dir, "item_tares").where(known("shk_id", "tare_id"))


def item_current_tare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's current container according to the topic.

    Includes the time the item entered it, the previous container and the number of moves.
    """
    messages = tare_messages(read_table(spark, data_dir, "tare_topic"))
    placements = materialize(
        messages.where(known("shk_id", "tare_id")).drop("payload"), "placements"
    )
    tare_changes = (
        SkewAwareWindow.of(placements, ["shk_id"], MESSAGE_ORDER)
        .measure(previous_tare_id=previous("tare_id"))
        .rows.where(~F.col("tare_id").eqNullSafe(F.col("previous_tare_id")))
    )
    latest = F.max(F.struct(*MESSAGE_ORDER, "tare_id", "previous_tare_id"))
    return tare_changes.groupBy("shk_id").agg(
        latest["tare_id"].alias("tare_id"),
        latest["sent_at"].alias("since"),
        latest["previous_tare_id"].alias("previous_tare_id"),
        (F.count("*") - 1).alias("n_moves"),
    )


def tare_contents_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, unscanned and lost items per container, and summarize their current states."""
    pairs = read_valid_pairs(spark, data_dir)
    states = latest_scans(read_table(spark, data_dir, "item_state_log")).drop(
        "seq", "dt"
    )
    lost_items = lost_barcodes(read_table(spark, data_dir, "lost_items"))
    items = states.join(lost_items.withColumn("is_lost", F.lit(True)), "shk_id", "full")
    is_unscanned = F.col("state_id").isNull()
    return (
        salted_join(
            pairs.distinct(), items, "shk_id", "left", find_hot_keys(pairs, "shk_id")
        )
        .groupBy("tare_id", "state_id")
        .agg(F.count("*").alias("n"), F.count("is_lost").alias("n_lost"))
        .groupBy("tare_id")
        .agg(
            F.sum("n").alias("n_items"),
            F.sum(F.when(is_unscanned, F.col("n")).otherwise(0)).alias("n_unscanned"),
            F.sum("n_lost").alias("n_lost"),
            F.count("state_id").alias("n_states"),
            most_frequent("state_id", "n").alias("main_state"),
        )
    )
