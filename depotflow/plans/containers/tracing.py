"""Trace links between items through shared containers and stickers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import TimestampLike, within
from depotflow.operators.components import find_linked_groups
from depotflow.operators.distances import hop_distances
from depotflow.plans.containers.contents import read_valid_pairs
from depotflow.plans.losses.facts import lost_barcodes
from depotflow.sources.inputs import read_table


def item_tare_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's connected component in the item-container graph, to narrow a search."""
    groups = find_linked_groups(read_valid_pairs(spark, data_dir), "shk_id", "tare_id")
    return groups.withColumnsRenamed({"n_members": "n_items", "n_links": "n_tares"})


def loss_contact_distance(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-06-17",
    end: TimestampLike = "2024-06-24",
) -> DataFrame:
    """Return each item's distance, in container hops, to the nearest item lost in the period."""
    losses = read_table(spark, data_dir, "lost_items").where(
        within(F.col("dt_lost"), start, end)
    )
    distances = hop_distances(
        read_valid_pairs(spark, data_dir), lost_barcodes(losses), "shk_id", "tare_id"
    )
    return distances.withColumnRenamed("source", "source_shk_id")


def relabelled_item_writeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return goods written off under multiple barcodes or stickers, keyed by minimum barcode."""
    records = read_table(spark, data_dir, "writeoff_records").where(
        known("shk_id", "wbsticker_id")
    )
    relabelled = find_linked_groups(records, "shk_id", "wbsticker_id").where(
        (F.col("n_members") > 1) | (F.col("n_links") > 1)
    )
    barcode_stats = records.groupBy("shk_id").agg(
        F.count("*").alias("n"),
        F.min("dt_writeoff").alias("first"),
        F.max("dt_writeoff").alias("last"),
    )
    return (
        barcode_stats.join(relabelled, "shk_id")
        .groupBy(
            F.col("group_id").alias("good_id"),
            F.col("n_members").alias("n_barcodes"),
            F.col("n_links").alias("n_stickers"),
        )
        .agg(
            F.sum("n").alias("n_records"),
            F.min("first").alias("first_writeoff"),
            F.max("last").alias("last_writeoff"),
        )
    )
