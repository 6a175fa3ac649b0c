"""Missing-value analysis of write-off records, by block and by column combination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.operators.clustering import assign_clusters
from depotflow.operators.conform import all_failed_rules
from depotflow.plans.quality.rules import PROFILED_COLUMNS
from depotflow.sources.inputs import read_table


def quality_rates_by_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, sentinel count and missing rate per block and profiled column."""
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            F.count_if(column.is_null).alias("n_null"),
            F.count_if(column.is_sentinel).alias("n_sentinel"),
        )
        for name, column in PROFILED_COLUMNS.items()
    ]
    return (
        read_table(spark, data_dir, "writeoff_records")
        .groupBy("wh_id")
        .agg(F.array(*counts).alias("counts"))
        .select("wh_id", F.inline("counts"))
        .withColumn(
            "missing_rate", (F.col("n_null") + F.col("n_sentinel")) / F.col("n_rows")
        )
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and time range for each combination of missing columns.

    Rows are grouped by a bitmask, which is decoded to column names only once per pattern.
    """
    bits = {name: 1 << index for index, name in enumerate(PROFILED_COLUMNS)}
    mask = sum(
        PROFILED_COLUMNS[name].is_missing.cast("int") * bit
        for name, bit in bits.items()
    )
    missing_columns = all_failed_rules(
        {name: F.col("mask").bitwiseAND(bit) != 0 for name, bit in bits.items()}
    )
    return (
        read_table(spark, data_dir, "writeoff_records")
        .groupBy(mask.alias("mask"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("dt_last").alias("first_dt"),
            F.max("dt_last").alias("last_dt"),
        )
        .select(
            missing_columns.alias("missing_columns"),
            F.bit_count("mask").alias("n_columns"),
            "*",
        )
        .drop("mask")
    )


def block_quality_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, min_rows: int = 30
) -> DataFrame:
    """Cluster blocks by their missing-value rates to find groups that may need the same fix.

    A cluster's ID is its lowest block ID. ``distance`` measures how far a block deviates from it.
    """
    missing_rates = [
        F.avg(column.is_missing.cast("int")) for column in PROFILED_COLUMNS.values()
    ]
    block_features = (
        read_table(spark, data_dir, "writeoff_records")
        .where(known("wh_id"))
        .groupBy("wh_id")
        .agg(F.count("*").alias("n_rows"), F.array(*missing_rates).alias("shares"))
        .where(F.col("n_rows") >= min_rows)
    )
    clustered = assign_clusters(block_features, "shares", n_clusters)
    cluster_ids = clustered.groupBy("cluster").agg(F.min("wh_id").alias("cluster_id"))
    return clustered.join(cluster_ids, "cluster").select(
        "wh_id", "n_rows", "cluster_id", "distance"
    )
