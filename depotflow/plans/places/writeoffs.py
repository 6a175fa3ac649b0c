"""Write-off aggregates by office and storage place."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import month_start
from depotflow.operators.lookup import as_of_join
from depotflow.plans.places.directory import block_owners
from depotflow.plans.places.offices import with_open_date
from depotflow.schemas import MESSAGE_ORDER
from depotflow.sources.inputs import read_table


def writeoffs_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly write-offs by the office that owned the block at write-off time.

    Write-offs that predate their block's first message are reported under a null office.
    """
    owners = block_owners(read_table(spark, data_dir, "place_topic"))
    writeoffs = (
        read_table(spark, data_dir, "writeoff_records")
        .where(F.col("dt_writeoff").isNotNull())
        .groupBy(F.col("wh_id_writeoff").alias("wh_id"), "dt_writeoff", "shk_id")
        .count()
    )
    monthly_counts = (
        as_of_join(writeoffs, owners, "wh_id", "dt_writeoff", MESSAGE_ORDER)
        .groupBy(month_start(F.col("dt_writeoff")).alias("month_start"), "office_id")
        .agg(
            F.sum("count").alias("n_records"),
            F.count_distinct(F.when(known("shk_id"), F.col("shk_id"))).alias("n_items"),
        )
    )
    return with_open_date(
        monthly_counts, read_table(spark, data_dir, "branch_offices")
    ).select("month_start", "office_id", "open_date", "n_records", "n_items")


def top_writeoff_places(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return each block's ``top`` places by written-off items, with their share of its total.

    Totals are aggregated separately from the ranking. This lets each task keep only its local top
    N rows before the shuffle, whereas a windowed sum would send an entire block to one task.
    """
    place_counts = (
        read_table(spark, data_dir, "writeoff_records")
        .where(known("wh_id", "place_cod", "shk_id"))
        .groupBy("wh_id", "place_cod")
        .agg(F.count_distinct("shk_id").alias("n_items"))
    )
    rank = F.row_number().over(
        Window.partitionBy("wh_id").orderBy(F.desc("n_items"), "place_cod")
    )
    top_places = place_counts.withColumn("place_rank", rank).where(
        F.col("place_rank") <= top
    )
    block_totals = place_counts.groupBy("wh_id").agg(
        F.sum("n_items").alias("block_items")
    )
    return (
        top_places.join(block_totals, "wh_id")
        .withColumn("share", F.col("n_items") / F.col("block_items"))
        .select("wh_id", "place_rank", "place_cod", "n_items", "share")
    )
