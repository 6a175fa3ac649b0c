"""Live views of the scan stream: a state change feed, item counts per state and hourly counts.

Scans can arrive arbitrarily late, so state store entries could never be evicted. Per-item state is
kept in a keyed table instead, and each batch deduplicates only the rows for its own items. That
table is written last to make retries idempotent: a retried batch is skipped if its load key is
already there, and otherwise recomputes the same output from the unchanged table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import hour_start
from depotflow.operators.sequences import SkewAwareWindow, preceding_max
from depotflow.plans.items.current_state import (
    ITEM_STATE,
    SCAN_ORDER,
    latest_scan_table,
)
from depotflow.schemas import LOGGED_SCAN, LONG, TEXT, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import split_into_ranges, create_empty_landing, replay

STATE_CHANGE = columns(seq=LONG, shk_id=LONG, dt=TIME, old_state_id=TEXT, state_id=TEXT)
STATE_ITEM_COUNT = columns(state_id=TEXT, n_items=LONG)
HOURLY_COUNT = columns(window_start=TIME, state_id=TEXT, n_on_time=LONG, n_late=LONG)


class ChangeFeed(StreamJob):
    """Emits a row whenever an item's current state changes.

    Scans are applied batch by batch, in ``seq`` order within each batch. As long as they arrive in
    that order, the feed is independent of batch boundaries.
    """

    name = "state_changes"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.changes = warehouse.table("history", self.name, STATE_CHANGE).create()
        self.items = latest_scan_table(warehouse, f"{self.name}_items").create()

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.select(ITEM_STATE.names)

    def apply(self, scans: DataFrame, load_key: str) -> None:
        if self.items.has_load(load_key):
            return
        current = materialize(self.items.read_matching(scans), "current-states")
        self.changes.append(_state_changes(current, scans), load_key)
        self.items.upsert(scans, load_key)

    def read(self) -> DataFrame:
        return self.changes.read()


def _state_changes(current: DataFrame, scans: DataFrame) -> DataFrame:
    """Return the incoming scans that become an item's latest scan and change its state."""
    incoming = scans.withColumn("is_new", F.lit(True))
    timeline = current.withColumn("is_new", F.lit(False)).unionByName(incoming)
    scan = F.struct(*SCAN_ORDER, "state_id")
    previous_latest = F.col("replaced")
    is_state_change = (scan > previous_latest) & (
        F.col("state_id") != previous_latest["state_id"]
    )
    return (
        SkewAwareWindow.of(timeline, ["shk_id"], ["is_new", "seq"], like=incoming)
        .measure(replaced=preceding_max(scan))
        .rows.where(F.col("is_new") & (previous_latest.isNull() | is_state_change))
        .withColumn("old_state_id", previous_latest["state_id"])
    )


class StateItemCounts(StreamJob):
    """Maintains item counts per current state, updating them incrementally as states change."""

    name = "state_stock"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counts = warehouse.keyed_table(
            "report", self.name, STATE_ITEM_COUNT, ["state_id"]
        ).create()
        self.items = latest_scan_table(warehouse, f"{self.name}_items").create()

    def prepare(self, scans: DataFrame) -> DataFrame:
        return scans.where(known("shk_id")).select(ITEM_STATE.names)

    def apply(self, scans: DataFrame, load_key: str) -> None:
        if self.items.has_load(load_key):
            return
        scan = F.struct(*SCAN_ORDER, "state_id")
        stored_states = self.items.read_matching(scans).withColumn(
            "before", F.col("state_id")
        )
        delta_structs = F.array(
            F.struct(F.col("before").alias("state_id"), F.lit(-1).alias("n_items")),
            F.struct(F.col("after").alias("state_id"), F.lit(1).alias("n_items")),
        )
        deltas = (
            stored_states.unionByName(scans, allowMissingColumns=True)
            .groupBy("shk_id")
            .agg(
                F.max("before").alias("before"), F.max(scan)["state_id"].alias("after")
            )
            .select(F.inline(delta_structs))
        )
        self.counts.add(deltas.where(F.col("state_id").isNotNull()), load_key)
        self.items.upsert(scans, load_key)

    def read(self) -> DataFrame:
        return self.counts.read().where(F.col("n_items") > 0)


class HourlyCounts(StreamJob):
    """Counts scans per hour and state, and writes late-arriving scans to a side table.

    A scan is late if it was ingested at or after the start of its hour plus ``late_after``. Unlike
    a watermark, this depends only on the scan itself and not on batch boundaries.
    """

    name = "hourly_state_counts"

    def __init__(
        self, warehouse: Warehouse, late_after: timedelta = timedelta(hours=2)
    ):
        super().__init__(warehouse)
        keys = ["window_start", "state_id"]
        self.counts = warehouse.keyed_table(
            "report", self.name, HOURLY_COUNT, keys
        ).create()
        self.late_scans = warehouse.table("stage", "late_scans", LOGGED_SCAN).create()
        self.late_after = late_after

    def apply(self, scans: DataFrame, load_key: str) -> None:
        window_start = hour_start(F.col("dt"))
        is_late = F.col("inserted_at") >= window_start + F.lit(self.late_after)
        self.late_scans.append(scans.where(is_late), load_key)
        increments = scans.select(
            window_start.alias("window_start"),
            "state_id",
            (~is_late).cast("long").alias("n_on_time"),
            is_late.cast("long").alias("n_late"),
        )
        self.counts.add(increments, load_key)

    def read(self) -> DataFrame:
        return self.counts.read()


def stream_state_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log in insertion order and return every change to an item's current state."""
    feed = ChangeFeed(Warehouse.scratch(spark))
    landing = create_empty_landing(spark, "item_state_log")
    for batch in split_into_ranges(
        read_table(spark, data_dir, "item_state_log"), "seq"
    ):
        landing.add(batch)
        feed.catch_up(landing)
    return feed.read()


def stream_state_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the number of items in each current state."""
    return replay(StateItemCounts(Warehouse.scratch(spark)), data_dir, "item_state_log")


def stream_hourly_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return on-time and late scan counts per hour and state."""
    return replay(HourlyCounts(Warehouse.scratch(spark)), data_dir, "item_state_log")
