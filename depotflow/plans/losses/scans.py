"""Checks and lookups that match losses to the scans logged before and after them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.operators.bloom import BloomFilter
from depotflow.operators.latest import nulls_last
from depotflow.operators.lookup import as_of_join, left_any_join
from depotflow.operators.skew import salted_join
from depotflow.plans.items.current_state import SCAN_ORDER
from depotflow.plans.losses.facts import lost_barcodes
from depotflow.schemas import NUMBERED_SCAN
from depotflow.sources.inputs import read_table
from depotflow.sources.warehouse import Warehouse


def loss_last_state_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each loss's recorded last state with the scan log's state as of the loss time."""
    losses = read_table(spark, data_dir, "lost_items").where(
        known("shk_id") & F.col("dt_lost").isNotNull()
    )
    recorded_states = losses.select("shk_id", "dt_lost", "state_id_last").distinct()
    log = read_table(spark, data_dir, "item_state_log").select(NUMBERED_SCAN.names)
    scans = salted_join(log, lost_barcodes(losses), "shk_id", "left_semi")
    status = (
        F.when(F.col("dt").isNull(), "no_scan")
        .when(F.col("state_id") == F.col("state_id_last"), "agrees")
        .otherwise("differs")
    )
    return as_of_join(recorded_states, scans, "shk_id", "dt_lost", SCAN_ORDER).select(
        *recorded_states.columns,
        F.col("dt").alias("log_dt"),
        F.col("state_id").alias("log_state_id"),
        status.alias("status"),
    )


def scan_loss_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scan to the first loss of its barcode, filling unmatched rows with type defaults."""
    scans = read_table(spark, data_dir, "item_state_log").select("seq", "shk_id")
    losses = read_table(spark, data_dir, "lost_items")
    loss_cols = ["dt_lost", "lostreason_id", "state_id_last"]
    joined = left_any_join(
        scans, losses, "shk_id", nulls_last(*loss_cols), matched="matched"
    )
    return joined.select(*scans.columns, "matched", *loss_cols)


def find_loss_candidates(scans: DataFrame, bloom_filter: BloomFilter) -> DataFrame:
    """Return the scan count and last scan time of each valid barcode that may be lost."""

    def aggregate_by_item(df: DataFrame) -> DataFrame:
        return df.groupBy("shk_id").agg(
            F.count("*").alias("n_scans"), F.max("dt").alias("last_dt")
        )

    scans = scans.where(known("shk_id"))
    # A broadcast Bloom filter drops most scans before the shuffle. A larger filter needs its own
    # shuffle, which is cheaper and free of skew once the scans are aggregated by item.
    if bloom_filter.fits_in_memory:
        return aggregate_by_item(bloom_filter.screen(scans, "shk_id"))
    return bloom_filter.screen(aggregate_by_item(scans), "shk_id")


def lost_item_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all scanned lost items with a stored Bloom filter (false positive rate about 1/300)."""
    filter_table = Warehouse.scratch(spark).table("report", "lost_barcode_filter")
    losses = read_table(spark, data_dir, "lost_items").where(known("shk_id"))
    bloom_filter = BloomFilter.build(losses, "shk_id", filter_table)
    return find_loss_candidates(
        read_table(spark, data_dir, "item_state_log"), bloom_filter
    )
