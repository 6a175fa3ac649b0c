"""Maintain each item's latest state through streaming upserts, rebuilds, merges and compaction.

An item's latest scan is the one with the greatest event time ``dt``. Ties are broken by insertion
order: the greatest ``seq`` takes precedence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.operators.latest import latest_by_key
from depotflow.schemas import LOGGED_SCAN, LONG, SCAN, TEXT, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import replay

SCAN_ORDER = ["dt", "seq"]
ITEM_STATE = columns(shk_id=LONG, seq=LONG, dt=TIME, state_id=TEXT)


def scan_log_table(warehouse: Warehouse) -> Table:
    """Return the raw scan log table, which includes duplicates."""
    return warehouse.table(
        "stage", "item_state_log", LOGGED_SCAN, order_by=["shk_id", "seq"]
    )


def latest_scan_table(warehouse: Warehouse, name: str = "item_states") -> KeyedTable:
    """Return a current-layer table of each item's latest scan, regardless of arrival order."""
    return warehouse.keyed_table(
        "current", name, ITEM_STATE, ["shk_id"], version=SCAN_ORDER
    )


def item_state_versions_table(
    warehouse: Warehouse, schema: StructType | None = None
) -> Table:
    """Return the current table as physically stored, including superseded versions."""
    return warehouse.table("current", "item_states", schema, order_by=["shk_id"])


def latest_scans(scans: DataFrame) -> DataFrame:
    """Return the latest scan for each item."""
    return latest_by_key(scans.select(ITEM_STATE.names), ["shk_id"], SCAN_ORDER)


class ItemTracking(StreamJob):
    """Appends incoming scans to the log and upserts them into the current table."""

    name = "item_states"
    cache_batches = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.create_layers())
        self.log = scan_log_table(warehouse).create()
        self.current = latest_scan_table(warehouse).create()

    def apply(self, batch: DataFrame, load_key: str) -> None:
        self.log.append(batch, load_key)
        self.current.upsert(
            self.log.read_load(load_key).select(ITEM_STATE.names), load_key
        )

    def read(self) -> DataFrame:
        return self.current.read().select(SCAN.names)


def rebuild_item_states(scans: DataFrame, warehouse: Warehouse) -> Table:
    """Drop the log and the current table, reload both from ``scans`` and validate row counts.

    The rebuilt current table includes ``n_versions``, the number of log rows per item.
    """
    log = scan_log_table(warehouse.create_layers()).recreate()
    current = item_state_versions_table(
        warehouse, columns(ITEM_STATE, n_versions=LONG)
    ).recreate()
    log.append(scans)
    current.append(
        log.read()
        .groupBy("shk_id")
        .agg(
            F.max(F.struct(*SCAN_ORDER, "state_id")).alias("scan"),
            F.count("*").alias("n"),
        )
        .select("shk_id", "scan.*", F.col("n").alias("n_versions"))
    )
    validate_rebuild(scans, log.read(), current.read())
    return current


def validate_rebuild(scans: DataFrame, log: DataFrame, current: DataFrame) -> None:
    """Raise unless scan, log and version counts match and ``current`` has one row per item."""
    n_scans = scans.count()
    n_logged, n_items = log.select(F.count("*"), F.count_distinct("shk_id")).first()
    n_current, n_current_items, n_versions = current.select(
        F.count("*"), F.count_distinct("shk_id"), F.zeroifnull(F.sum("n_versions"))
    ).first()
    if not n_scans == n_logged == n_versions:
        raise RuntimeError(
            f"Of {n_scans} scans, {n_logged} are logged and {n_versions} counted"
        )
    if not n_items == n_current == n_current_items:
        raise RuntimeError(
            f"The log has {n_items} items, the current table {n_current_items} in {n_current} rows"
        )


def compact_item_states(states: Table) -> Table:
    """Rewrite an item state table, dropping superseded versions."""
    return states.rewrite(latest_scans(states.read()))


def merge_item_states(states: Table, scans: DataFrame) -> Table:
    """Upsert scans into an item state table, preferring the incoming scan when ``dt`` is tied.

    The result has one row per item, with the merge outcome in ``action``.
    """
    existing = states.read().select(*ITEM_STATE.names, F.lit(False).alias("is_new"))
    incoming = scans.select(*ITEM_STATE.names, F.lit(True).alias("is_new"))
    merged = (
        existing.union(incoming)
        .groupBy("shk_id")
        .agg(
            F.max(F.struct("dt", "is_new", "seq", "state_id")).alias("winner"),
            F.bool_and("is_new").alias("only_offered"),
            F.bool_or("is_new").alias("offered"),
        )
    )
    action = (
        F.when(F.col("only_offered"), "inserted")
        .when(~F.col("offered"), "untouched")
        .when(F.col("winner.is_new"), "updated")
        .otherwise("kept")
    )
    latest_cols = [f"winner.{name}" for name in ("seq", "dt", "state_id")]
    return states.replace(merged.select("shk_id", *latest_cols, action.alias("action")))


def latest_item_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's latest state directly from the scan log, without writing any tables."""
    return latest_scans(read_table(spark, data_dir, "item_state_log")).select(
        SCAN.names
    )


def stored_current_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uncompacted stored item states, deduplicated on read to one row per item."""
    states = KeyedTable(_copy_stored_states(spark, data_dir), ["shk_id"], SCAN_ORDER)
    return states.read().select(ITEM_STATE.names)


def item_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all scans through the log to the current table and return each item's latest state."""
    return replay(ItemTracking(Warehouse.scratch(spark)), data_dir, "item_state_log")


def current_state_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current table from the full scan log in one batch and return its rows."""
    scans = read_table(spark, data_dir, "item_state_log")
    return rebuild_item_states(scans, Warehouse.scratch(spark)).read()


def current_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the stored item states and return the remaining physical rows."""
    return compact_item_states(_copy_stored_states(spark, data_dir)).read()


def current_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scan log into a copy of the stored states; return each item's state and action."""
    scans = read_table(spark, data_dir, "item_state_log")
    return (
        merge_item_states(_copy_stored_states(spark, data_dir), scans)
        .read()
        .drop("seq")
    )


def _copy_stored_states(spark: SparkSession, data_dir: str) -> Table:
    states = item_state_versions_table(Warehouse.scratch(spark))
    states.append(read_table(spark, data_dir, "stored_item_states"))
    return states
