"""Scan volume: distinct item rollups per period and hourly forecasts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.sketches import distinct_sketch
from depotflow.functions.times import (
    SECONDS_PER_HOUR,
    TimestampLike,
    as_datetime,
    day_of,
    timestamp_literal,
    month_start,
    add_hours,
    seconds_between,
    week_start,
    within,
)
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Weight of each training week relative to the following week.
_WEEKLY_DECAY = 0.8


def store_daily_summaries(scans: DataFrame, summaries: Table) -> Table:
    """Overwrite the table with a row count and an HLL sketch of barcodes per day and state."""
    return summaries.replace(
        scans.groupBy(day_of(F.col("dt")).alias("day"), "state_id").agg(
            F.count("*").alias("n_rows"),
            distinct_sketch(F.col("shk_id")).alias("items"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up scan and approximate distinct item counts per state by day, week, month and overall."""
    day = F.col("day")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": month_start(day),
        "all": F.lit(None),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.cast("date").alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "state_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )


def distinct_items_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct items per state and period from stored daily summaries of the log."""
    summaries = Warehouse.scratch(spark).table("report", "daily_item_summaries")
    store_daily_summaries(read_table(spark, data_dir, "item_state_log"), summaries)
    return roll_up_summaries(summaries.read())


def hourly_volume(scans: DataFrame, start: TimestampLike, hours: int) -> DataFrame:
    """Count scans per ``hour_no``, numbered from 0 at ``start``, filling empty hours with zero."""
    hour_no = F.floor(
        seconds_between(timestamp_literal(start), F.col("dt")) / SECONDS_PER_HOUR
    )
    hourly_counts = (
        scans.where(
            within(F.col("dt"), start, as_datetime(start) + timedelta(hours=hours))
        )
        .groupBy(hour_no.alias("hour_no"))
        .count()
    )
    all_hours = scans.sparkSession.range(0, hours, numPartitions=1).toDF("hour_no")
    return all_hours.join(hourly_counts, "hour_no", "left").select(
        "hour_no", F.zeroifnull("count").alias("n_scans")
    )


def forecast_week(history: DataFrame) -> DataFrame:
    """Forecast each ``hour_no`` of the next week from whole weeks of hourly volume.

    Daily volume depends on the weekday, but its hourly distribution barely does. Estimating the
    two separately averages over seven times more data than one mean per hour of the week would.
    Recent weeks are weighted more heavily, and days with no scans are excluded as outages.
    """
    hour_no = F.col("hour_no")
    time_features = {
        "hour_of_day": hour_no % HOURS_PER_DAY,
        "day_of_week": F.floor(hour_no / HOURS_PER_DAY) % 7,
    }
    day_volume = F.sum("n_scans").over(
        Window.partitionBy(F.floor(hour_no / HOURS_PER_DAY))
    )
    weight = F.pow(_WEEKLY_DECAY, -F.floor(hour_no / HOURS_PER_WEEK))
    training_data = materialize(
        history.withColumns(
            {**time_features, "weight": weight, "day_volume": day_volume}
        ),
        "hourly-volume",
    ).where(F.col("day_volume") > 0)

    def weighted_sum(col_name: str):
        return F.sum(F.col("weight") * F.col(col_name))

    daily_levels = training_data.groupBy("day_of_week").agg(
        (weighted_sum("day_volume") / F.sum("weight")).alias("level")
    )
    hourly_shares = training_data.groupBy("hour_of_day").agg(
        (weighted_sum("n_scans") / weighted_sum("day_volume")).alias("share")
    )
    return (
        history.sparkSession.range(0, HOURS_PER_WEEK, numPartitions=1)
        .toDF("hour_no")
        .withColumns(time_features)
        .join(daily_levels, "day_of_week", "left")
        .join(hourly_shares, "hour_of_day", "left")
        .select(
            "hour_no", F.zeroifnull(F.col("level") * F.col("share")).alias("forecast")
        )
    )


def scan_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-07-08",
    training_weeks: int = 7,
) -> DataFrame:
    """Return the forecast and actual hourly scan volume for the week beginning at ``start``.

    The forecast uses only the scans that arrived before ``start``.
    """
    scans = read_table(spark, data_dir, "item_state_log")
    history = hourly_volume(
        scans.where(F.col("inserted_at") < timestamp_literal(start)),
        as_datetime(start) - timedelta(weeks=training_weeks),
        training_weeks * HOURS_PER_WEEK,
    )
    return (
        forecast_week(history)
        .join(hourly_volume(scans, start, HOURS_PER_WEEK), "hour_no")
        .select(
            add_hours(timestamp_literal(start), F.col("hour_no")).alias("hour_start"),
            "forecast",
            F.col("n_scans").alias("n_actual"),
        )
    )
