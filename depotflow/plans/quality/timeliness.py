"""Data freshness and write-off booking delay metrics."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.times import (
    EPOCH,
    TimestampLike,
    as_datetime,
    day_of,
    timestamp_literal,
    seconds_between,
    within,
)
from depotflow.sources.inputs import read_table

# Arrival timestamp column of each incrementally loaded input table.
ARRIVAL_COLUMNS = {
    "item_state_log": "inserted_at",
    "buffer_inserts": "sent_at",
    "place_topic": "sent_at",
    "tare_topic": "sent_at",
    "lost_items": "dt_lost",
    "writeoff_records": "dt_writeoff",
}


def input_freshness(
    spark: SparkSession, data_dir: str, as_of: TimestampLike = "2024-07-15"
) -> DataFrame:
    """Report each feed's latest arrival and last-day volume versus the prior week, at ``as_of``.

    High ``lag_seconds`` indicates a stalled feed; low ``volume_ratio`` indicates a drop in volume.
    """
    day_ago, eight_days_ago = (
        as_datetime(as_of) - timedelta(days=days) for days in (1, 8)
    )

    def summarize_feed(table: str, arrival_col: Column) -> DataFrame:
        return (
            read_table(spark, data_dir, table)
            .where(arrival_col < timestamp_literal(as_of))
            .select(
                F.lit(table).alias("table_name"),
                F.max(arrival_col).alias("newest"),
                seconds_between(F.max(arrival_col), timestamp_literal(as_of)).alias(
                    "lag_seconds"
                ),
                F.count_if(arrival_col >= timestamp_literal(day_ago)).alias(
                    "n_last_day"
                ),
                F.count_if(within(arrival_col, eight_days_ago, day_ago)).alias(
                    "n_week_before"
                ),
            )
        )

    summaries = [
        summarize_feed(table, F.col(column))
        for table, column in ARRIVAL_COLUMNS.items()
    ]
    volume_ratio = F.try_divide(7 * F.col("n_last_day"), "n_week_before")
    return reduce(DataFrame.union, summaries).withColumn("volume_ratio", volume_ratio)


def writeoff_booking_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of write-offs booked within N days of the last operation.

    Use it to choose the lookback period needed to keep the daily quality report reliable.
    """
    delays = (
        read_table(spark, data_dir, "writeoff_records")
        .where(
            (F.col("dt_last") > timestamp_literal(EPOCH))
            & F.col("dt_writeoff").isNotNull()
        )
        .groupBy(
            F.datediff(day_of(F.col("dt_writeoff")), day_of(F.col("dt_last"))).alias(
                "days"
            )
        )
        .agg(F.count("*").alias("n_records"))
    )
    # The unpartitioned window stays small: one row per distinct delay, regardless of record count.
    cumulative_window = Window.orderBy("days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_share = F.sum("n_records").over(cumulative_window) / F.sum(
        "n_records"
    ).over(total_window)
    return delays.withColumn("share_booked", cumulative_share)
