"""Tests for the output tables and idempotency of batch jobs."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import plans
from depotflow.plans.definitions import load_sql_definition
from depotflow.plans.items.current_state import (
    ItemTracking,
    validate_rebuild,
    compact_item_states,
    item_state_versions_table,
    merge_item_states,
    rebuild_item_states,
    scan_log_table,
)
from depotflow.plans.items.history import period_table, repair_history
from depotflow.plans.items.retention import archive_scans, retention_tables
from depotflow.plans.losses.mart import SYNCED_COUNT, mart_table, refresh_and_sync
from depotflow.plans.places.enrichment import (
    PlaceEnrichment,
    backfill_open_dates,
    enrich_as_of_sent_time,
)
from depotflow.plans.places.offices import merge_offices, office_tables
from depotflow.plans.quality.names import OPERATION_NAMES, fill_names
from depotflow.plans.quality.report import (
    daily_profile,
    refresh_days,
    refreshable_report,
    store_quality_report,
)
from depotflow.plans.quality.validation import validation_tables, gate_writeoffs
from depotflow.schemas import SCAN, WRITEOFF
from depotflow.sources.inputs import read_table
from depotflow.sources.receivers import FolderReceiver
from tests.support import at, to_multiset, make_df, write_tables


def test_rebuild_overwrites_existing_tables(odd, warehouse):
    scans = odd.table("item_state_log")
    rebuild_item_states(scans.withColumn("shk_id", F.col("seq")), warehouse)
    current = rebuild_item_states(scans, warehouse)

    assert to_multiset(current.read()) == to_multiset(
        odd.defined("current_state_rebuild")
    )
    assert to_multiset(scan_log_table(warehouse).read()) == to_multiset(scans)
    assert to_multiset(ItemTracking(warehouse).read()) == to_multiset(
        odd.defined("item_current_state")
    )


def test_rebuild_validation_fails_on_count_mismatch(spark):
    log = make_df(spark, "shk_id long", [(1,), (1,), (2,)])

    def make_current_df(*rows):
        return make_df(spark, "shk_id long, n_versions long", rows)

    validate_rebuild(log, log, make_current_df((1, 2), (2, 1)))
    with pytest.raises(RuntimeError, match="2 are logged"):
        validate_rebuild(log, log.distinct(), make_current_df((1, 1), (2, 1)))
    with pytest.raises(RuntimeError, match="in 3 rows"):
        validate_rebuild(log, log, make_current_df((1, 1), (1, 1), (2, 1)))


def test_item_state_compaction_and_merge_are_idempotent(odd, warehouse):
    states = item_state_versions_table(warehouse)
    states.append(odd.table("stored_item_states"))
    for _ in range(2):
        compacted = compact_item_states(states).read()
        assert to_multiset(compacted) == to_multiset(
            odd.defined("current_table_compaction")
        )
    for _ in range(2):
        merged = (
            merge_item_states(states, odd.table("item_state_log"))
            .read()
            .select(SCAN.names)
        )
        assert to_multiset(merged) == to_multiset(
            odd.defined("current_state_merge").select(SCAN.names)
        )


def test_history_repair_matches_full_rebuild_and_is_idempotent(spark, odd, warehouse):
    log = read_table(spark, odd.path, "item_state_log")
    is_late = F.col("seq") > 700
    periods = period_table(warehouse).create()
    repair_history(periods, log.where(~is_late), log.where(~is_late))

    changes = repair_history(periods, log, log.where(is_late))

    assert set(to_multiset(changes.select("change"))) == {
        ("inserted",),
        ("updated",),
        ("deleted",),
    }
    expected = odd.defined("item_state_history").drop_columns(["run_no", "n_scans"])
    assert to_multiset(periods.read().drop("start_seq")) == to_multiset(expected)
    assert repair_history(periods, log, log.where(is_late)).isEmpty()


def test_office_merge_is_idempotent(odd, warehouse):
    dimension, rejects = office_tables(warehouse)
    dimension.append(odd.table("branch_offices"))
    compared_columns = ["office_id", "open_date"]
    expected = to_multiset(
        odd.defined("office_dimension_upsert").select(compared_columns)
    )
    expected_rejects = odd.sql(
        f"SELECT line_no, line_text, status FROM ({load_sql_definition('office_csv_load')})"
        " JOIN office_csv_lines USING (line_no) WHERE status <> 'loaded'"
    )
    for _ in range(2):
        merged = merge_offices(odd.table("office_csv_lines"), dimension, rejects).read()
        assert to_multiset(merged.select(compared_columns)) == expected
        assert to_multiset(rejects.read()) == to_multiset(expected_rejects)


def test_backfill_corrects_stored_rows_and_is_idempotent(spark, odd, warehouse):
    offices = read_table(spark, odd.path, "branch_offices")
    enriched = PlaceEnrichment(warehouse).target
    enriched.append(
        enrich_as_of_sent_time(read_table(spark, odd.path, "place_topic"), offices)
    )

    assert not backfill_open_dates(enriched, offices).isEmpty()

    expected = odd.defined("places_with_open_dates").drop_columns("matched")
    assert to_multiset(enriched.read().drop("matched")) == to_multiset(expected)
    version_path = enriched.location()
    assert (
        backfill_open_dates(enriched, offices).isEmpty()
        and enriched.location() == version_path
    )


class UnavailableReceiver:
    def deliver(self, chunks: DataFrame) -> None:
        raise ConnectionError("The receiver is down")


def test_mart_rerun_after_failed_delivery_changes_only_load_timestamp(
    spark, odd, warehouse, tmp_path
):
    mart = mart_table(warehouse)
    receiver = FolderReceiver(spark, str(tmp_path / "receiver"))
    mart.append(odd.table("loss_mart_loads"))
    losses = odd.table("lost_items")
    refresh_and_sync(losses, mart, receiver, "2024-08-04 10:01:00")
    initial_rows = to_multiset(
        receiver.records(SYNCED_COUNT).drop("chunk_id", "dt_last_load")
    )

    with pytest.raises(ConnectionError):
        refresh_and_sync(losses, mart, UnavailableReceiver())
    refresh_and_sync(losses, mart, receiver, "2024-08-04 11:01:00.9")

    received = to_multiset(receiver.records(SYNCED_COUNT).drop("chunk_id"))
    assert received == to_multiset(
        (at("2024-08-04 11:01"), *row) for row in initial_rows.elements()
    )


def test_quality_report_overwrites_previous_report_and_sorts_by_date(
    supplied, tmp_path
):
    records = supplied.table("writeoff_records")
    store_quality_report(records, str(tmp_path), "2024-05-01", "2024-08-01")
    report = store_quality_report(records, str(tmp_path), "2024-06-02", "2024-06-05")
    assert [row.dt_date.day for row in report.read().collect()] == [2, 3, 4]


def test_late_data_refresh_writes_only_affected_days(supplied, warehouse):
    records = supplied.table("writeoff_records")
    is_late = (F.col("dt_last").cast("date") == "2024-06-05") & (
        F.col("employee_id") % 2 == 0
    )
    report = refreshable_report(warehouse)
    report.upsert(daily_profile(records.where(~is_late.eqNullSafe(True)), exact=True))
    n_days = report.read().count()

    for n_refreshes in (1, 2):
        refreshed = refresh_days(report, records, records.where(is_late))
        assert to_multiset(refreshed.drop("action")) == to_multiset(
            daily_profile(records, exact=True)
        )
        assert report.changes.read().count() == n_days + n_refreshes


def test_quality_gate_splits_records_without_modifying_them(odd, warehouse):
    records = odd.table("writeoff_records")
    clean, quarantine = validation_tables(warehouse)
    for _ in range(2):
        gate_writeoffs(records, clean, quarantine)
        assert to_multiset(clean.read()) + to_multiset(
            quarantine.read().drop("outcome")
        ) == to_multiset(records)


def test_fill_names_preserves_other_columns_and_is_idempotent(spark, odd):
    records = read_table(spark, odd.path, "writeoff_records")
    name_columns = [pair.name_column for pair in OPERATION_NAMES]
    filled = fill_names(records).drop("n_filled")

    assert filled.columns == WRITEOFF.names
    assert to_multiset(filled.drop(*name_columns)) == to_multiset(
        records.drop(*name_columns)
    )
    assert set(to_multiset(fill_names(filled).select("n_filled"))) == {(0,)}


def stop(*_):
    raise InterruptedError


def test_interrupted_retention_job_completes_on_rerun(odd, warehouse, monkeypatch):
    log, archive, baseline = retention_tables(warehouse)
    log.append(odd.table("item_state_log"))
    for table, write_method in [(archive, "append"), (log, "rewrite")]:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(table, write_method, stop)
            archive_scans(log, archive, baseline, "2024-07-01")
    for _ in range(2):
        archive_scans(log, archive, baseline, "2024-07-01")

    tables = {"log": log, "archive": archive, "baseline": baseline}
    rows = [
        (name, *row)
        for name, table in tables.items()
        for row in to_multiset(table.read()).elements()
    ]
    assert to_multiset(rows) == to_multiset(odd.defined("log_retention_archive"))


def test_reconciliation_reports_only_unmatched_items(spark, tmp_path):
    first_day = at("2024-06-01")
    next_day = at("2024-06-02")
    losses = [
        (item, 1, "STO", dt)
        for item, dt in [
            (1, first_day),
            (1, next_day),
            (1, None),
            (2, first_day),
            (0, first_day),
        ]
    ]
    writeoffs = [(item, *[None] * 16) for item in (2, 2, 3, None)]
    data_dir = write_tables(tmp_path, lost_items=losses, writeoff_records=writeoffs)
    assert to_multiset(
        plans.loss_writeoff_reconciliation(spark, data_dir)
    ) == to_multiset(
        [
            (1, "not_written_off", 3, first_day, next_day),
            (3, "no_declared_loss", 1, None, None),
        ]
    )
