"""Data quality checks on the scan log: timestamp ties, duplicates, late arrivals and hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    seconds_between,
    week_start,
)
from depotflow.operators.sequences import SkewAwareWindow, preceding_max
from depotflow.operators.skew import find_hot_keys, salted_join
from depotflow.schemas import SCAN
from depotflow.sources.inputs import read_table


def state_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting states for the same item and second, where insertion order breaks the tie.

    ``is_current`` flags the conflicts that determine the item's current state.
    """
    scans = read_table(spark, data_dir, "item_state_log")
    conflicts = (
        scans.groupBy(*SCAN.names)
        .agg(
            F.count("*").alias("n"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        .groupBy("shk_id", "dt")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_states"),
            F.min_by("state_id", "first").alias("first_state"),
            F.max_by("state_id", "last").alias("winning_state"),
        )
        .where(F.col("n_states") > 1)
    )
    latest_scan_times = scans.groupBy("shk_id").agg(F.max("dt").alias("newest_dt"))
    return (
        salted_join(
            conflicts, latest_scan_times, "shk_id", hot=find_hot_keys(scans, "shk_id")
        )
        .withColumn("is_current", F.col("dt") == F.col("newest_dt"))
        .drop("newest_dt")
    )


def log_arrival_profile(
    spark: SparkSession, data_dir: str, late_after_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count duplicate, out-of-order, late and future-dated scans per arrival date."""
    scans = read_table(spark, data_dir, "item_state_log")
    arrival_date = day_of(F.col("inserted_at")).alias("arrival_date")
    delay = seconds_between(F.col("dt"), F.col("inserted_at"))
    arrival_counts = (
        SkewAwareWindow.of(scans, ["shk_id"], ["seq"])
        .measure(newest_before=preceding_max("dt"))
        .rows.groupBy(arrival_date)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("newest_before") > F.col("dt")).alias("n_out_of_order"),
            F.count_if(delay > late_after_seconds).alias("n_late"),
            F.count_if(F.col("dt") > F.col("inserted_at")).alias("n_future"),
        )
    )
    deduplicated_counts = (
        scans.groupBy(*SCAN.names)
        .agg(F.min_by("inserted_at", "seq").alias("inserted_at"))
        .groupBy(arrival_date)
        .agg(F.count("*").alias("n_original"))
    )
    n_duplicates = F.col("n_rows") - F.zeroifnull("n_original")
    return arrival_counts.join(deduplicated_counts, "arrival_date", "left").select(
        "arrival_date",
        "n_rows",
        n_duplicates.alias("n_repeated"),
        "n_out_of_order",
        "n_late",
        "n_future",
    )


def heavy_barcodes(
    spark: SparkSession, data_dir: str, min_per_mille: int = 2
) -> DataFrame:
    """Find barcodes with at least ``min_per_mille`` per 1,000 of a week's scans, by exact count."""
    scans = read_table(spark, data_dir, "item_state_log").select(
        week_start(F.col("inserted_at")).alias("week_start"), "shk_id"
    )
    weekly_totals = scans.groupBy("week_start").agg(F.count("*").alias("week_rows"))
    barcode_counts = scans.groupBy("week_start", "shk_id").agg(
        F.count("*").alias("n_scans")
    )
    # Safe to broadcast: one row per calendar week, regardless of scan volume.
    return barcode_counts.join(F.broadcast(weekly_totals), "week_start").where(
        1000 * F.col("n_scans") >= min_per_mille * F.col("week_rows")
    )
