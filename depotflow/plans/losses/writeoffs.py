"""Reconciliation of declared losses with write-offs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.sources.inputs import read_table


def loss_writeoff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost items that were never written off, and written-off items never declared lost.

    Items are matched by barcode only. Both tables are unioned and aggregated once, which avoids
    skew from hot barcodes.
    """

    def read_records(
        table_name: str, time_col: str, unmatched_status: str
    ) -> DataFrame:
        df = read_table(spark, data_dir, table_name).where(known("shk_id"))
        return df.select("shk_id", F.lit(unmatched_status), time_col).toDF(
            "shk_id", "side", "dt"
        )

    return (
        read_records("lost_items", "dt_lost", "not_written_off")
        .union(read_records("writeoff_records", "dt_writeoff", "no_declared_loss"))
        .groupBy("shk_id")
        .agg(
            F.when(F.min("side") == F.max("side"), F.min("side")).alias("status"),
            F.count("*").alias("n_records"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
        )
        .where(F.col("status").isNotNull())
    )
