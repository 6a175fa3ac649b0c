"""The history layer: item states and their validity periods (SCD Type 2).

A *run* is a maximal sequence of an item's consecutive scans with exactly the same state.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.functions.times import (
    TimestampLike,
    as_datetime,
    day_of,
    timestamp_literal,
)
from depotflow.operators.changes import join_snapshots
from depotflow.operators.lookup import filter_by_keys
from depotflow.operators.sequences import (
    SkewAwareWindow,
    lead,
    previous,
    row_number,
    total,
)
from depotflow.operators.skew import find_hot_keys
from depotflow.plans.items.current_state import SCAN_ORDER
from depotflow.schemas import BOOLEAN, LONG, NUMBERED_SCAN, TEXT, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse

PERIOD = columns(
    shk_id=LONG, start_seq=LONG, state_id=TEXT, valid_from=TIME, valid_to=TIME
)


def item_scan_window(scans: DataFrame) -> SkewAwareWindow:
    """Build a skew-aware window partitioned by item and ordered by event time and ``seq``."""
    return SkewAwareWindow.of(scans.select(NUMBERED_SCAN.names), ["shk_id"], SCAN_ORDER)


def state_runs(scans: DataFrame) -> DataFrame:
    """Return one row per run with its run number, validity period, scan count and next state.

    ``start_seq`` is the ``seq`` of its first scan. An item's last run is open: its ``valid_to`` and
    ``next_state_id`` are null.
    """
    run_starts = (
        item_scan_window(scans)
        .measure(
            state_before=previous("state_id"),
            scan_no=row_number(),
            n_all=total(F.lit(1)),
        )
        .where(~F.col("state_id").eqNullSafe(F.col("state_before")))
        .measure(
            run_no=row_number(),
            valid_to=lead("dt"),
            next_state_id=lead("state_id"),
            next_scan_no=lead("scan_no"),
        )
        .rows
    )
    return run_starts.select(
        "shk_id",
        "run_no",
        F.col("seq").alias("start_seq"),
        "state_id",
        F.col("dt").alias("valid_from"),
        "valid_to",
        (F.coalesce("next_scan_no", F.col("n_all") + 1) - F.col("scan_no")).alias(
            "n_scans"
        ),
        "next_state_id",
    )


def read_valid_item_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scan log, excluding sentinel barcodes."""
    return read_table(spark, data_dir, "item_state_log").where(known("shk_id"))


def store_history(scans: DataFrame, history: Table) -> Table:
    """Overwrite the history table with the numbered runs of ``scans``."""
    return history.replace(state_runs(scans).drop("start_seq", "next_state_id"))


def period_table(warehouse: Warehouse) -> KeyedTable:
    """Return the upsertable history table. It omits run numbers, which a late scan would shift."""
    schema = columns(PERIOD, deleted=BOOLEAN)
    keys = ["shk_id", "start_seq"]
    return warehouse.keyed_table(
        "history", "item_state_periods", schema, keys, deleted="deleted"
    )


def repair_history(
    periods: KeyedTable, log: DataFrame, new_scans: DataFrame
) -> DataFrame:
    """Incrementally update the stored periods after ``new_scans`` were appended to ``log``.

    Only items with new scans are recomputed, and only changed periods are written. Return those
    periods with the change type in ``change``; deleted periods retain their old values.
    """
    affected_items = materialize(new_scans.select("shk_id").distinct(), "touched-items")
    hot_keys = find_hot_keys(log, "shk_id")
    scans = filter_by_keys(
        log.select(NUMBERED_SCAN.names), affected_items, ["shk_id"], hot_keys
    )
    recomputed = state_runs(materialize(scans, "touched-scans")).select(PERIOD.names)
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    changes = materialize(
        join_snapshots(
            periods.read_matching(affected_items, ["shk_id"], hot_keys),
            recomputed,
            periods.keys,
        )
        .where(~old.eqNullSafe(new))
        .withColumn("period", F.coalesce(new, old))
        .select("start_seq", change_type.alias("change"), "shk_id", "period.*"),
        "history-changes",
    )
    periods.upsert(changes.withColumn("deleted", F.col("change") == "deleted"))
    return changes


def item_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each item's states and validity periods, built from the full scan log."""
    history = Warehouse.scratch(spark).table("history", "item_state_history")
    return store_history(read_table(spark, data_dir, "item_state_log"), history).read()


def state_history_late_repair(
    spark: SparkSession, data_dir: str, built_at: TimestampLike = "2024-07-09"
) -> DataFrame:
    """Apply later-arriving scans to a history built at ``built_at`` and return changed periods."""
    log = read_table(spark, data_dir, "item_state_log")
    arrived_before_build = F.col("inserted_at") < timestamp_literal(built_at)
    periods = period_table(Warehouse.scratch(spark))
    periods.upsert(
        state_runs(log.where(arrived_before_build)).withColumn("deleted", F.lit(False))
    )
    return repair_history(periods, log, log.where(~arrived_before_build))


def item_state_as_of(
    spark: SparkSession, data_dir: str, at: TimestampLike = "2024-06-13 16:00:00"
) -> DataFrame:
    """Return each item's state as of ``at``, both with and without scans ingested after that time.

    ``revised`` flags items whose state would have been wrong in a report run at that time.
    """
    scan = F.struct(*SCAN_ORDER, "state_id")
    was_ingested = F.col("inserted_at") <= timestamp_literal(at)
    return (
        read_table(spark, data_dir, "item_state_log")
        .where(F.col("dt") <= timestamp_literal(at))
        .groupBy("shk_id")
        .agg(
            F.max(scan).alias("real"), F.max(F.when(was_ingested, scan)).alias("known")
        )
        .select(
            "shk_id",
            "real.dt",
            "real.state_id",
            F.col("known.dt").alias("known_dt"),
            F.col("known.state_id").alias("known_state_id"),
            (~F.col("known.state_id").eqNullSafe(F.col("real.state_id"))).alias(
                "revised"
            ),
        )
    )


def daily_state_stock(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike = "2024-06-01",
    end: TimestampLike = "2024-07-01",
) -> DataFrame:
    """Return end-of-day item counts per state for each day in ``[start, end)``.

    To avoid exploding items to one row per day, each day an item is scanned emits -1 for its
    previous state and +1 for its closing state. Only the aggregated deltas are carried forward.
    """
    first_day = F.lit(as_datetime(start).date())
    last_day = F.lit(as_datetime(end).date() - timedelta(days=1))
    stored_states, logged_scans = (
        read_table(spark, data_dir, table).select(
            *NUMBERED_SCAN.names, F.lit(priority).alias("rank")
        )
        for priority, table in enumerate(["stored_item_states", "item_state_log"])
    )
    closing_states = (
        stored_states.union(logged_scans)
        .where(
            known("shk_id")
            & (day_of(F.col("dt")) <= last_day)
            & (first_day <= last_day)
        )
        .groupBy("shk_id", F.greatest(day_of(F.col("dt")), first_day).alias("day"))
        .agg(
            F.max(F.struct("dt", "rank", "seq", "state_id"))["state_id"].alias(
                "entered"
            )
        )
    )
    # Window partitions are bounded: at most one row per item per day, regardless of scan count.
    previous_state = F.lag("entered").over(Window.partitionBy("shk_id").orderBy("day"))
    deltas = F.array(
        F.struct(F.col("entered").alias("state_id"), F.lit(1).alias("step")),
        F.struct(F.col("left").alias("state_id"), F.lit(-1).alias("step")),
    )
    return (
        closing_states.withColumn("left", previous_state)
        .select("day", F.inline(deltas))
        .where(F.col("state_id").isNotNull())
        .groupBy("day", "state_id")
        .agg(F.sum("step").alias("step"))
        .withColumn("dt_date", F.explode(F.sequence("day", last_day)))
        .groupBy("dt_date", "state_id")
        .agg(F.sum("step").alias("n_items"))
        .where(F.col("n_items") > 0)
    )
