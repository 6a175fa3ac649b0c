"""Item status derived from the scan log, losses, write-offs and containers."""

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import (
    SECONDS_PER_DAY,
    TimestampLike,
    as_datetime,
    timestamp_literal,
    seconds_between,
)
from depotflow.plans.items.current_state import SCAN_ORDER, latest_scans
from depotflow.plans.items.states import DELIVERED
from depotflow.sources.inputs import read_table
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse


def store_item_status(
    scans: DataFrame,
    losses: DataFrame,
    writeoffs: DataFrame,
    tares: DataFrame,
    mart: Table,
) -> Table:
    """Overwrite the mart with one wide row per valid barcode found in any of the four inputs.

    The inputs are unioned and aggregated once, which takes one shuffle instead of three joins.
    """
    facts = [
        scans.select("shk_id", F.struct(*SCAN_ORDER, "state_id").alias("scan")),
        losses.select("shk_id", "dt_lost"),
        writeoffs.select("shk_id", "dt_writeoff"),
        tares.select("shk_id", "tare_id").distinct(),
    ]
    all_facts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facts
    )
    items = (
        all_facts.where(known("shk_id"))
        .groupBy("shk_id")
        .agg(
            F.max("scan")["dt"].alias("last_dt"),
            F.max("scan")["state_id"].alias("state_id"),
            F.max("dt_lost").alias("last_lost"),
            F.max("dt_writeoff").alias("last_writeoff"),
            F.count_if(known("tare_id")).alias("n_tares"),
        )
    )
    no_scan_since_loss = F.col("last_dt").isNull() | (
        F.col("last_dt") <= F.col("last_lost")
    )
    still_lost = F.col("last_lost").isNotNull() & no_scan_since_loss
    return mart.replace(items.withColumn("still_lost", still_lost))


def item_status_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each item's current state, last loss, last write-off and container count."""
    read_input = partial(read_table, spark, data_dir)
    mart = Warehouse.scratch(spark).table("report", "item_status")
    inputs = map(
        read_input, ["item_state_log", "lost_items", "writeoff_records", "item_tares"]
    )
    return store_item_status(*inputs, mart).read()


def stalled_items(
    spark: SparkSession,
    data_dir: str,
    as_of: TimestampLike = "2024-07-15",
    max_idle_days: int = 7,
) -> DataFrame:
    """Find undelivered items idle for over ``max_idle_days`` and not lost since their last scan."""
    scans = read_table(spark, data_dir, "item_state_log")
    idle_cutoff = timestamp_literal(as_datetime(as_of) - timedelta(days=max_idle_days))
    idle_items = latest_scans(
        scans.where(known("shk_id") & (F.col("dt") < timestamp_literal(as_of)))
    ).where((F.col("dt") < idle_cutoff) & (F.col("state_id") != DELIVERED))
    last_losses = (
        read_table(spark, data_dir, "lost_items")
        .groupBy(F.col("shk_id").alias("lost_shk_id"))
        .agg(F.max("dt_lost").alias("last_lost"))
    )
    lost_since_scan = [
        F.col("shk_id") == F.col("lost_shk_id"),
        F.col("last_lost") >= F.col("dt"),
    ]
    idle_days = F.floor(
        seconds_between(F.col("dt"), timestamp_literal(as_of)) / SECONDS_PER_DAY
    )
    return idle_items.join(last_losses, lost_since_scan, "left_anti").select(
        "shk_id", F.col("dt").alias("last_dt"), "state_id", idle_days.alias("idle_days")
    )
