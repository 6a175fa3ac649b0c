"""Write-off data quality report: 33 completeness, cardinality and sentinel metrics per period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.times import (
    TimestampLike,
    day_of,
    hour_start,
    timestamp_literal,
    is_on_days,
    within,
)
from depotflow.operators.profile import profile
from depotflow.plans.quality.rules import REPORT_COLUMNS
from depotflow.schemas import DATE, LONG, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.scratch import scratch_path
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse


def daily_profile(records: DataFrame, exact: bool = False) -> DataFrame:
    """Compute metrics per last-operation date (``dt_date``), skipping records without one."""
    dated_records = records.where(F.col("dt_last").isNotNull()).withColumn(
        "dt_date", _last_operation_date()
    )
    return profile(dated_records, "dt_date", REPORT_COLUMNS, exact)


def store_quality_report(
    records: DataFrame,
    target_path: str,
    start: TimestampLike,
    end: TimestampLike,
    exact: bool = False,
) -> Table:
    """Overwrite the table at ``target_path`` with the daily metrics from ``start`` until ``end``."""
    report = Table(records.sparkSession, target_path, order_by=["dt_date"])
    return report.replace(
        daily_profile(records.where(within(F.col("dt_last"), start, end)), exact)
    )


def refreshable_report(warehouse: Warehouse) -> KeyedTable:
    """Create the exact daily report table, keyed by date so that single days can be upserted."""
    metrics = [name for column in REPORT_COLUMNS for name in column.metrics]
    schema = columns(dt_date=DATE, **dict.fromkeys(metrics, LONG))
    return warehouse.keyed_table(
        "report", "exact_daily_quality", schema, ["dt_date"]
    ).create()


def refresh_days(
    report: KeyedTable, records: DataFrame, late_records: DataFrame
) -> DataFrame:
    """Recompute the days affected by ``late_records`` from ``records``, which must include them.

    Distinct counts are not additive, so each affected day is recomputed in full; other days are
    neither reprocessed nor rewritten. Returns the report with each day's ``action``.
    """
    # Safe to collect: the number of distinct dates is small regardless of the record count.
    affected_days = [
        day
        for day, in late_records.select(_last_operation_date())
        .dropna()
        .distinct()
        .collect()
    ]
    existing_days = [day for day, in report.read().select("dt_date").collect()]
    if affected_days:
        report.upsert(
            daily_profile(
                records.where(is_on_days(F.col("dt_last"), affected_days)), exact=True
            )
        )
    day = F.col("dt_date")
    action = F.when(~day.isin(affected_days), "kept").when(
        day.isin(existing_days), "replaced"
    )
    refreshed = report.read()
    return refreshed.select(
        day, action.otherwise("added").alias("action"), *refreshed.columns[1:]
    )


def _last_operation_date() -> Column:
    return day_of(F.col("dt_last"))


def daily_quality_report(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-06-01",
    end: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Write and return the daily dashboard report, with approximate distinct counts."""
    target_path = scratch_path(spark, "daily-quality")
    records = read_table(spark, data_dir, "writeoff_records")
    return store_quality_report(records, target_path, start, end).read()


def exact_daily_quality(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-06-01",
    end: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Compute daily metrics with exact distinct counts, to validate the dashboard's estimates."""
    records = read_table(spark, data_dir, "writeoff_records")
    return daily_profile(
        records.where(within(F.col("dt_last"), start, end)), exact=True
    )


def hourly_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly metrics; records with a null timestamp are grouped in one extra row."""
    records = read_table(spark, data_dir, "writeoff_records")
    hourly = records.withColumn("dt_hour", hour_start(F.col("dt_last")))
    return profile(hourly, "dt_hour", REPORT_COLUMNS, exact=True)


def quality_report_late_refresh(
    spark: SparkSession, data_dir: str, built_at: TimestampLike = "2024-07-08"
) -> DataFrame:
    """Build the daily report as of ``built_at``, then refresh it with late-arriving write-offs."""
    records = read_table(spark, data_dir, "writeoff_records")
    is_late = F.col("dt_writeoff") >= timestamp_literal(built_at)
    initial_records = records.where(F.col("dt_writeoff").isNull() | ~is_late)
    report = refreshable_report(Warehouse.scratch(spark))
    report.upsert(daily_profile(initial_records, exact=True))
    return refresh_days(report, records, records.where(is_late))
