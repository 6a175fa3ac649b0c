"""Scan log retention: archive old scans and keep each item's latest archived scan as a baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.times import TimestampLike, timestamp_literal
from depotflow.operators.lookup import exclude_existing_ids
from depotflow.plans.items.current_state import SCAN_ORDER, scan_log_table
from depotflow.schemas import LOGGED_SCAN
from depotflow.sources.inputs import read_table
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.scratch import materialize, scratch_scope
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse


def retention_tables(warehouse: Warehouse) -> tuple[Table, Table, KeyedTable]:
    """Return the scan log, its archive, and the baseline of each item's latest archived scan."""
    archive = warehouse.table(
        "history", "archived_scans", LOGGED_SCAN, order_by=["seq"]
    )
    baseline = warehouse.keyed_table(
        "history", "scan_baseline", LOGGED_SCAN, ["shk_id"], version=SCAN_ORDER
    )
    return scan_log_table(warehouse).create(), archive.create(), baseline.create()


def archive_scans(
    log: Table, archive: Table, baseline: KeyedTable, cutoff: TimestampLike
) -> None:
    """Move the scans that arrived before ``cutoff`` from the log to the archive.

    The baseline and the log together always contain every item's latest scan. An interrupted run
    can be safely retried: the baseline upsert is idempotent, already archived scans are skipped,
    and the log is pruned last. The log supports a single writer, so stop its stream during the run.
    """
    is_expired = F.coalesce(
        F.col("inserted_at") < timestamp_literal(cutoff), F.lit(False)
    )
    if log.read().where(is_expired).isEmpty():
        return
    with scratch_scope():
        unarchived = materialize(
            exclude_existing_ids(log.read().where(is_expired), archive.read(), "seq"),
            "expired",
        )
        baseline.upsert(unarchived)
        archive.append(unarchived)
    log.rewrite(log.read().where(~is_expired))


def log_retention_archive(
    spark: SparkSession,
    data_dir: str,
    first_cutoff: TimestampLike = "2024-06-17",
    second_cutoff: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Run retention at two cutoffs and return the rows of the log, archive and baseline."""
    log, archive, baseline = retention_tables(Warehouse.scratch(spark))
    log.append(read_table(spark, data_dir, "item_state_log"))
    for cutoff in (first_cutoff, second_cutoff):
        archive_scans(log, archive, baseline, cutoff)

    def read_tagged(table: Table | KeyedTable, store_name: str) -> DataFrame:
        return table.read().select(F.lit(store_name).alias("store"), *LOGGED_SCAN.names)

    archived = read_tagged(archive, "archive").union(read_tagged(baseline, "baseline"))
    return read_tagged(log, "log").union(archived)
