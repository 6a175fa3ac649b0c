"""Detect lost items that are scanned again by matching the loss stream with the scan stream.

Either side may arrive first and arbitrarily late, so both are staged in tables. A stream-stream
join would hold the whole scan log in its state store and pair every loss with every scan of its item.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import EPOCH, epoch_seconds, timestamp_literal
from depotflow.operators.bloom import BloomFilter
from depotflow.operators.lookup import as_of_join
from depotflow.operators.pruning import covering_ranges, in_any_range
from depotflow.operators.skew import fits_broadcast, salted_join
from depotflow.schemas import LONG, NUMBERED_SCAN, TEXT, TIME, columns
from depotflow.sources.scratch import materialize, scratch_path
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import replay

DATED_LOSS = columns(shk_id=LONG, dt_lost=TIME)
SIGHTING = columns(DATED_LOSS, found_dt=TIME, found_state_id=TEXT, found_seq=LONG)


class LostItemSightings(StreamJob):
    """Tracks the item's first scan after each loss, if it falls inside the ``within`` interval.

    Takes two sources: losses and scans, in that order.
    """

    name = "lost_items_seen_again"

    def __init__(self, warehouse: Warehouse, within: timedelta = timedelta(days=14)):
        super().__init__(warehouse)
        reverse_scan_order = [-epoch_seconds(F.col("found_dt")), -F.col("found_seq")]
        self.sightings = warehouse.keyed_table(
            "report", self.name, SIGHTING, DATED_LOSS.names, version=reverse_scan_order
        ).create()
        self.losses = warehouse.table(
            "stage", "sighting_losses", DATED_LOSS, ["dt_lost"]
        ).create()
        self.scans = warehouse.table(
            "stage", "sighting_scans", NUMBERED_SCAN, ["dt"]
        ).create()
        self.within = within

    def prepare(self, losses: DataFrame, scans: DataFrame) -> DataFrame:
        dated_losses = losses.select(DATED_LOSS.names).dropna()
        events = dated_losses.unionByName(
            scans.select(NUMBERED_SCAN.names), allowMissingColumns=True
        )
        return events.where(known("shk_id"))

    def apply(self, batch: DataFrame, key: str) -> None:
        """Match the new scans with stored losses, and the new losses with stored scans.

        Both tables are sorted by time, and reads are pruned to the ranges that can match the batch.
        Rematching a stored loss with a stored scan is idempotent because the earliest scan is kept.
        """
        is_loss = F.col("dt_lost").isNotNull()
        new_losses = batch.where(is_loss).select(DATED_LOSS.names)
        new_scans = batch.where(~is_loss).select(NUMBERED_SCAN.names)
        losses = new_losses
        scans = new_scans
        zero_offset = timedelta(0)
        if self.losses.loads():
            in_lookback = _within_time_bounds(
                "dt_lost", new_scans, "dt", self.within, zero_offset
            )
            losses = losses.unionByName(
                _filter_by_items(self.losses.read().where(in_lookback), new_scans)
            )
        if self.scans.loads():
            in_lookahead = _within_time_bounds(
                "dt", new_losses, "dt_lost", zero_offset, self.within
            )
            scans = scans.unionByName(self.scans.read().where(in_lookahead))
        losses = materialize(losses.distinct(), "losses")
        candidates = _filter_scans_after_loss(scans, losses)
        self.sightings.upsert(first_scans_after(losses, candidates, self.within), key)
        self.losses.append(new_losses, key)
        self.scans.append(new_scans, key)

    def read(self) -> DataFrame:
        return self.sightings.read().drop("found_seq")


def _filter_by_items(df: DataFrame, items: DataFrame) -> DataFrame:
    return salted_join(df, items.select("shk_id").distinct(), "shk_id", "left_semi")


def _filter_scans_after_loss(scans: DataFrame, losses: DataFrame) -> DataFrame:
    """Keep the scans that occurred after their item's earliest loss."""
    first_losses = losses.groupBy("shk_id").agg(F.min("dt_lost").alias("first_lost"))
    if not fits_broadcast(first_losses):
        scans = _prefilter_scans(scans, losses)
    return (
        salted_join(scans, first_losses, "shk_id")
        .where("dt > first_lost")
        .drop("first_lost")
    )


def _prefilter_scans(scans: DataFrame, losses: DataFrame) -> DataFrame:
    """Materialize the scans that pass a Bloom filter of lost items, in one pass with no shuffle.

    A salted join counts, samples and shuffles its left side, yet few scans belong to lost items.
    False positives may remain. If the filter is too large to broadcast, all scans are returned.
    """
    spark = scans.sparkSession
    bloom_filter = BloomFilter.build(
        losses, "shk_id", Table(spark, scratch_path(spark, "lost-items"))
    )
    return (
        materialize(bloom_filter.screen(scans, "shk_id"), "scans")
        if bloom_filter.fits_in_memory
        else scans
    )


def _within_time_bounds(
    time_col: str,
    reference_df: DataFrame,
    reference_col: str,
    lookback: timedelta,
    lookahead: timedelta,
) -> Column:
    """Build a predicate that prunes ``time_col`` to padded ranges covering the reference times."""
    ranges = []
    for low, high in covering_ranges(reference_df, epoch_seconds(F.col(reference_col))):
        start = timedelta(seconds=low) - lookback
        # Padded ranges usually overlap; merge them so stored rows are tested against fewer ranges.
        if ranges and start <= ranges[-1][1]:
            start = ranges.pop()[0]
        ranges.append((start, timedelta(seconds=high) + lookahead))
    return in_any_range(
        F.col(time_col),
        [
            [timestamp_literal(EPOCH) + F.lit(bound) for bound in bounds]
            for bounds in ranges
        ],
    )


def first_scans_after(
    losses: DataFrame, scans: DataFrame, within: timedelta
) -> DataFrame:
    """Join each loss to its item's first subsequent scan, at most ``within`` after the loss.

    Negating the timestamps makes the as-of join search forward from one second after the loss.
    """
    probes = losses.withColumn("probe", -epoch_seconds(F.col("dt_lost")) - 1)
    reverse_order = {
        "time_left": -epoch_seconds(F.col("dt")),
        "seq_left": -F.col("seq"),
    }
    return (
        as_of_join(
            probes,
            scans.withColumns(reverse_order),
            "shk_id",
            "probe",
            list(reverse_order),
        )
        .where(F.col("dt") <= F.col("dt_lost") + F.lit(within))
        .withColumnsRenamed(
            {name: f"found_{name}" for name in ("dt", "state_id", "seq")}
        )
        .select(SIGHTING.names)
    )


def stream_lost_items_seen_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both tables and return the losses whose item was scanned again within two weeks."""
    job = LostItemSightings(Warehouse.scratch(spark))
    return replay(job, data_dir, "lost_items", "item_state_log")
