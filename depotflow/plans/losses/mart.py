"""The loss mart: counts by reason and last state, stored locally and synced to another database.

Every refresh appends a full snapshot of the counts as a new load, so loads are never summed. A
group's current count comes from the latest load that contains the group.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.times import TimestampLike, run_timestamp
from depotflow.operators.changes import join_snapshots
from depotflow.operators.latest import latest_by_key
from depotflow.plans.losses.exchange import RECORDS_PER_CHUNK, export_records
from depotflow.plans.losses.facts import LOSS_GROUP_KEYS, count_losses
from depotflow.schemas import LONG, LOSS_MART, TEXT, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.receivers import FolderReceiver, Receiver
from depotflow.sources.scratch import scratch_path
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import SMALL_STATE_CONFIG, StreamJob
from depotflow.streaming.replay import replay

SYNCED_COUNT = columns(
    dt_last_load=TIME, qty=LONG, lostreason_id=LONG, state_id_last=TEXT
)
RUNNING_COUNT = columns(
    lostreason_id=LONG, state_id_last=TEXT, qty=LONG, last_lost=TIME
)


def mart_table(warehouse: Warehouse) -> Table:
    return warehouse.table("report", "loss_mart", LOSS_MART).create()


def latest_counts(loads: DataFrame) -> DataFrame:
    """Return each group's row from its latest load, taking the max count if a retry duplicated it."""
    return latest_by_key(loads, LOSS_GROUP_KEYS, ["load_id", "qty"])


def refresh_mart(losses: DataFrame, mart: Table) -> None:
    """Recompute all loss counts and append them as a new load."""
    load_id = mart.read().select(F.zeroifnull(F.max("load_id")) + 1).first()[0]
    mart.insert(count_losses(losses).select(F.lit(load_id), "*"))


def sync_mart(
    mart: Table,
    receiver: Receiver,
    run_at: TimestampLike | None = None,
    max_records: int = RECORDS_PER_CHUNK,
) -> None:
    """Export the mart's latest counts, with the run timestamp on every row.

    With a ``StagedReceiver`` or a ``FolderReceiver``, a failure leaves the previous export
    intact.
    """
    counts = latest_counts(mart.read()).withColumn(
        "dt_last_load", run_timestamp(run_at)
    )
    export_records(counts.select(SYNCED_COUNT.names), receiver, max_records)


def refresh_and_sync(
    losses: DataFrame,
    mart: Table,
    receiver: Receiver,
    run_at: TimestampLike | None = None,
) -> None:
    """Run one scheduled refresh and sync. Either step raises on failure; retries are always safe."""
    refresh_mart(losses, mart)
    sync_mart(mart, receiver, run_at)


class RunningLossCounts(StreamJob):
    """Upserts the running totals of the groups affected by each micro-batch of new losses."""

    name = "running_loss_counts"
    settings = SMALL_STATE_CONFIG

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.counts = warehouse.keyed_table(
            "report", self.name, RUNNING_COUNT, LOSS_GROUP_KEYS
        ).create()

    def prepare(self, losses: DataFrame) -> DataFrame:
        return losses.groupBy(*LOSS_GROUP_KEYS).agg(
            F.count("shk_id").alias("qty"), F.max("dt_lost").alias("last_lost")
        )

    def apply(self, batch: DataFrame, key: str) -> None:
        self.counts.upsert(batch, key)

    def read(self) -> DataFrame:
        return self.counts.read()


def loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost items by reason and last state directly from the source table."""
    return count_losses(read_table(spark, data_dir, "lost_items"))


def refreshed_loss_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the stored mart and return all of its loads."""
    mart = _copy_mart(spark, data_dir)
    refresh_mart(read_table(spark, data_dir, "lost_items"), mart)
    return mart.read()


def loss_mart_refresh_and_sync(
    spark: SparkSession, data_dir: str, run_at: TimestampLike | None = None
) -> DataFrame:
    """Refresh and sync a copy of the stored mart, and return the exported rows, one per group."""
    mart = _copy_mart(spark, data_dir)
    receiver = FolderReceiver(spark, scratch_path(spark, "receiver"))
    refresh_and_sync(read_table(spark, data_dir, "lost_items"), mart, receiver, run_at)
    return receiver.records(SYNCED_COUNT).drop("chunk_id")


def stream_loss_mart_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all losses as a stream and return the incrementally updated counts."""
    return replay(RunningLossCounts(Warehouse.scratch(spark)), data_dir, "lost_items")


def loss_mart_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count losses and exact distinct items by reason and state, by each alone, and overall."""
    losses = read_table(spark, data_dir, "lost_items")
    measures = [
        F.count("shk_id").alias("qty"),
        F.count_distinct("shk_id").alias("n_items"),
    ]
    reason_col, state_col = LOSS_GROUP_KEYS
    grain = (
        F.when(F.grouping(state_col) == 1, "reason")
        .when(F.grouping(reason_col) == 1, "state")
        .otherwise("reason_state")
    )
    subtotals = losses.groupingSets(
        [LOSS_GROUP_KEYS, [reason_col], [state_col]], *LOSS_GROUP_KEYS
    ).agg(grain.alias("grain"), *measures)
    # Compute the grand total separately, since a grouping set would yield no row for empty input.
    total = losses.select(F.lit("total").alias("grain"), *measures)
    return subtotals.unionByName(total, allowMissingColumns=True).select(
        "grain", *LOSS_GROUP_KEYS, "qty", "n_items"
    )


def loss_mart_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that each load added, removed or changed, for use in incremental syncs."""
    loads = read_table(spark, data_dir, "loss_mart_loads")
    counts = loads.groupBy("load_id", *LOSS_GROUP_KEYS).agg(F.max("qty").alias("qty"))
    # The unpartitioned window is safe: it has one row per scheduled run, regardless of load size.
    next_id = F.lead("load_id").over(Window.orderBy("load_id"))
    next_load_ids = (
        loads.select("load_id").distinct().withColumn("next_id", next_id).dropna()
    )
    previous_counts = counts.join(next_load_ids, "load_id").select(
        F.col("next_id").alias("load_id"), *LOSS_GROUP_KEYS, "qty"
    )
    old_qty = F.col("old.qty")
    new_qty = F.col("new.qty")
    change = (
        F.when(old_qty.isNull(), "added")
        .when(new_qty.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        join_snapshots(previous_counts, counts, ["load_id", *LOSS_GROUP_KEYS])
        .where(~old_qty.eqNullSafe(new_qty))
        .withColumns({"change": change, "old_qty": old_qty, "new_qty": new_qty})
        .drop("old", "new")
    )


def loss_mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each group's latest count in the mart with a count recomputed from the facts."""
    mart_counts = latest_counts(read_table(spark, data_dir, "loss_mart_loads"))
    fact_counts = count_losses(read_table(spark, data_dir, "lost_items"))
    mart_qty = F.col("old.qty")
    fact_qty = F.col("new.qty")
    status = (
        F.when(mart_qty.isNull(), "missing")
        .when(fact_qty.isNull(), "vanished")
        .when(mart_qty == fact_qty, "equal")
        .otherwise("different")
    )
    return join_snapshots(mart_counts, fact_counts, LOSS_GROUP_KEYS).select(
        *LOSS_GROUP_KEYS,
        "old.load_id",
        mart_qty.alias("mart_qty"),
        fact_qty.alias("fact_qty"),
        status.alias("status"),
    )


def _copy_mart(spark: SparkSession, data_dir: str) -> Table:
    mart = mart_table(Warehouse.scratch(spark))
    mart.append(read_table(spark, data_dir, "loss_mart_loads"))
    return mart
