"""Data quality alerts, drift detection and streaming metrics for write-off records."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.times import day_of
from depotflow.plans.quality.rules import PROFILED_COLUMNS
from depotflow.schemas import LONG, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import SMALL_STATE_CONFIG, StreamJob
from depotflow.streaming.replay import replay

BASELINE_DAYS = 7

# Maps each streaming metric to the column whose missing values it counts.
MONITORED_COLUMNS = {
    "n_no_item": "shk_id",
    "n_no_employee": "employee_id",
    "n_no_place": "place_cod",
    "n_no_tare": "tare_id",
    "n_no_state": "state_id",
    "n_no_reason": "lostreason_id",
}
WINDOW_METRICS = columns(
    window_start=TIME, n_rows=LONG, **dict.fromkeys(MONITORED_COLUMNS, LONG)
)


def quality_alerts(
    spark: SparkSession,
    data_dir: str,
    increase_threshold: Fraction = Fraction(1, 5),
    min_rows: int = 5,
    min_baseline_rows: int = 20,
) -> DataFrame:
    """Return days when a column's missing rate is over ``increase_threshold`` above the prior week's."""
    missing_counts = [
        F.count_if(column.is_missing).alias(name)
        for name, column in PROFILED_COLUMNS.items()
    ]
    baseline_window = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_date("dt_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_counts = (
        _read_dated_records(spark, data_dir)
        .groupBy("dt_date")
        .agg(F.count("*").alias("n_rows"), *missing_counts)
        .unpivot(
            ["dt_date", "n_rows"], list(PROFILED_COLUMNS), "column_name", "n_missing"
        )
        .select(
            "dt_date",
            "column_name",
            "n_rows",
            "n_missing",
            F.sum("n_rows").over(baseline_window).alias("base_rows"),
            F.sum("n_missing").over(baseline_window).alias("base_missing"),
        )
    )
    # Compare rates by cross-multiplying decimals: doubles would cause rounding errors at the
    # threshold, and longs would overflow.
    n_rows, n_missing, baseline_rows, baseline_missing = (
        F.col(name).cast("decimal(18,0)")
        for name in ("n_rows", "n_missing", "base_rows", "base_missing")
    )
    scaled_increase = (
        n_missing * baseline_rows - baseline_missing * n_rows
    ) * increase_threshold.denominator
    exceeds_threshold = (
        scaled_increase > n_rows * baseline_rows * increase_threshold.numerator
    )
    return daily_counts.where(
        (n_rows >= min_rows) & (baseline_rows >= min_baseline_rows) & exceeds_threshold
    )


def state_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between daily and prior-week state distributions."""
    day_offset = F.col("days_later")
    day_window = Window.partitionBy("dt_date")
    state_shares = (
        _read_dated_records(spark, data_dir)
        .groupBy("dt_date", "state_id")
        .count()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .groupBy(F.date_add("dt_date", day_offset).alias("dt_date"), "state_id")
        .agg(
            F.sum(F.when(day_offset == 0, F.col("count")).otherwise(0)).alias("n"),
            F.sum(F.when(day_offset > 0, F.col("count")).otherwise(0)).alias("base"),
        )
        .withColumn("share", F.try_divide("n", F.sum("n").over(day_window)))
        .withColumn("base_share", F.try_divide("base", F.sum("base").over(day_window)))
    )
    total_variation = F.sum(F.abs(F.col("share") - F.col("base_share"))) / 2
    return (
        state_shares.groupBy("dt_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("base").alias("base_rows"),
            F.when(total_variation > 1, 1.0)
            .otherwise(total_variation)
            .alias("distance"),
            F.count_if(F.col("base") == 0).alias("n_new_states"),
        )
        .where(F.col("n_rows") > 0)
    )


class QualityMonitor(StreamJob):
    """Counts missing values in sliding windows and upserts the windows updated by each batch.

    Write-offs are booked days after their event time, so there is no watermark. The state is one
    small row per window.
    """

    name = "quality_windows"
    settings = SMALL_STATE_CONFIG

    def __init__(
        self,
        warehouse: Warehouse,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
    ):
        super().__init__(warehouse)
        keys = ["window_start"]
        self.metrics = warehouse.keyed_table(
            "report", self.name, WINDOW_METRICS, keys
        ).create()
        self.length = window_duration
        self.every = slide_duration

    def prepare(self, records: DataFrame) -> DataFrame:
        missing_counts = [
            F.count_if(PROFILED_COLUMNS[c].is_missing).alias(n)
            for n, c in MONITORED_COLUMNS.items()
        ]
        return (
            records.groupBy(F.window("dt_last", self.length, self.every))
            .agg(F.count("*").alias("n_rows"), *missing_counts)
            .withColumn("window_start", F.col("window.start"))
        )

    def apply(self, batch: DataFrame, key: str) -> None:
        self.metrics.upsert(batch, key)

    def read(self) -> DataFrame:
        return self.metrics.read()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all write-offs and return missing-value counts per sliding 24-hour window."""
    return replay(
        QualityMonitor(Warehouse.scratch(spark)), data_dir, "writeoff_records"
    )


def _read_dated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "writeoff_records").where(
        F.col("dt_last").isNotNull()
    )
    return records.withColumn("dt_date", day_of(F.col("dt_last")))
