"""Streaming jobs produce the same result regardless of batch boundaries, failures and restarts."""

import time
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow import plans
from depotflow.operators.bloom import BloomFilter
from depotflow.plans.items.current_state import (
    ItemTracking,
    latest_scan_table,
    scan_log_table,
)
from depotflow.plans.items.ingest import (
    InsertIngest,
    InsertTracking,
    ScanDeduplication,
    flush_scans,
    attach_scan_forwarding_view,
    scan_buffer,
)
from depotflow.plans.items.live import ChangeFeed, HourlyCounts, StateItemCounts
from depotflow.plans.items.sessions import ScanSessions
from depotflow.plans.losses.mart import RunningLossCounts
from depotflow.plans.losses.sightings import LostItemSightings
from depotflow.plans.places.directory import PlaceDirectory
from depotflow.plans.places.enrichment import PlaceEnrichment
from depotflow.plans.places.offices import office_tables
from depotflow.plans.quality.monitoring import QualityMonitor
from depotflow.plans.topics.ledger import BatchAuditLog
from depotflow.plans.topics.routing import MessageRouter
from depotflow.plans.topics.transcript import TopicTranscript
from depotflow.schemas import LOGGED_SCAN, NUMBERED_SCAN
from depotflow.sources.inputs import table_path
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.landing import Landing, Source
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import TriggerConfig, StreamJob, drain_and_stop
from depotflow.streaming.replay import create_empty_landing, replay_table
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_same_table,
    at,
    to_multiset,
    make_df,
    track_stage_metrics,
    write_tables,
)

JOBS = [
    (ItemTracking, ["item_state_log"], "item_current_state"),
    (InsertIngest, ["buffer_inserts"], "buffered_log_ingest"),
    (InsertTracking, ["buffer_inserts"], "literal_inserts_to_current"),
    (ScanDeduplication, ["item_state_log"], "stream_log_dedup"),
    (ChangeFeed, ["item_state_log"], "stream_state_change_feed"),
    (StateItemCounts, ["item_state_log"], "stream_state_stock"),
    (HourlyCounts, ["item_state_log"], "stream_hourly_state_counts"),
    (ScanSessions, ["item_state_log"], "stream_scan_sessions"),
    (PlaceEnrichment, ["place_topic"], "places_with_open_dates"),
    (PlaceDirectory, ["place_topic"], "stream_place_directory"),
    (MessageRouter, ["place_topic", "tare_topic"], "stream_topic_routing"),
    (RunningLossCounts, ["lost_items"], "stream_loss_mart_sync"),
    (
        LostItemSightings,
        ["lost_items", "item_state_log"],
        "stream_lost_items_seen_again",
    ),
    (QualityMonitor, ["writeoff_records"], "stream_quality_monitor"),
]


class PowerCut(Exception):
    pass


class FailingTable(Table):
    """A table that raises after each new keyed append, before Spark can commit the micro-batch."""

    def append(self, df: DataFrame, key: str | None = None) -> None:
        is_new = key is not None and not self.has_load(key)
        super().append(df, key)
        if is_new:
            raise PowerCut(self.path)


class FailingWarehouse(Warehouse):
    def table(self, layer, name, schema=None, order_by=()) -> Table:
        return FailingTable(
            self.spark, super().table(layer, name).path, schema, order_by
        )

    def keyed_table(self, *args, **kwargs) -> KeyedTable:
        return super().keyed_table(*args, **kwargs, compact_after=2)


def run_through_failures(
    job_factory, warehouse: Warehouse, *sources: Source
) -> StreamJob:
    """Restart the job after each injected failure until it catches up; it must fail at least once."""
    failing_warehouse = FailingWarehouse(warehouse.spark, warehouse.root)
    for restarts in range(10):
        try:
            job = job_factory(failing_warehouse).catch_up(*sources)
        except StreamingQueryException as exc:
            assert "PowerCut" in str(exc)
        else:
            assert restarts > 0
            return job
    pytest.fail("The job never caught up")


def add_to_landing(landing: Landing, rows: Sequence[tuple]) -> Landing:
    landing.add(make_df(landing.spark, landing.schema, rows).coalesce(1))
    return landing


def scan(seq: int, minutes: float, state: str = "STO", item: int = 1) -> tuple:
    return (
        seq,
        item,
        at("2024-06-01") + timedelta(minutes=minutes),
        state,
        at("2024-06-02"),
    )


@pytest.mark.parametrize(("job_type", "tables", "definition"), JOBS)
def test_job_recovers_from_failure_after_any_write(
    odd, warehouse, job_type, tables, definition
):
    rows = generate_edge_case_rows(seed=1)
    office_tables(warehouse)[0].append(odd.table("branch_offices"))
    sources = [create_empty_landing(warehouse.spark, table) for table in tables]
    for source in sources:
        add_to_landing(source, rows[source.name][: len(rows[source.name]) // 2])
    job_type(warehouse).catch_up(*sources)
    for source in sources:
        add_to_landing(source, rows[source.name][len(rows[source.name]) // 2 :])

    job = run_through_failures(job_type, warehouse, *sources)

    assert_same_table(job.read().toArrow(), odd.defined(definition))


def test_rejected_insert_is_quarantined_in_full_exactly_once(spark, warehouse):
    valid_row = ("1", "2024-07-15 08:00:00", "RCV")
    invalid_row = ("1", "soon", "RCV")
    inserts = [
        (1, at("2024-07-15"), [valid_row, invalid_row]),
        (2, at("2024-07-15"), [valid_row, valid_row]),
    ]
    landing = create_empty_landing(spark, "buffer_inserts", rows_per_file=1)

    job = InsertIngest(warehouse).catch_up(
        add_to_landing(landing, inserts + inserts), max_rows=3
    )

    assert to_multiset(job.read().select("insert_id", "tuple_no")) == to_multiset(
        [(2, 1), (2, 2)]
    )
    rejected_df = job.rejects.read().select("insert_id", F.size("tuples"), "reason")
    assert to_multiset(rejected_df) == to_multiset([(1, 2, "bad_dt")])


def test_max_rows_limits_batch_size_and_restart_does_not_duplicate_audit_entries(
    spark, warehouse
):
    def make_messages(offsets):
        return [
            (0, offset, at("2024-06-01"), b"ab" if offset else None)
            for offset in offsets
        ]

    topic = create_empty_landing(spark, "place_topic", rows_per_file=2)
    BatchAuditLog(warehouse).catch_up(
        add_to_landing(topic, make_messages(range(12))), max_rows=4
    )
    audit_log = run_through_failures(
        BatchAuditLog, warehouse, add_to_landing(topic, make_messages([20]))
    )

    assert to_multiset(audit_log.entries.read().select("n_messages")) == {
        (4,): 3,
        (1,): 1,
    }
    assert to_multiset(audit_log.read()) == to_multiset([(0, 13, 1, 24, 0, 20, 4)])


def test_large_file_is_split_into_same_offset_ranges_after_restart(spark, warehouse):
    topic = add_to_landing(
        create_empty_landing(spark, "place_topic"),
        [(0, n, at("2024-06-01"), b"") for n in range(1000)],
    )
    with pytest.raises(StreamingQueryException, match="PowerCut"):
        BatchAuditLog(FailingWarehouse(spark, warehouse.root)).catch_up(
            topic, max_rows=100
        )

    entries_df = BatchAuditLog(warehouse).catch_up(topic, max_rows=300).entries.read()

    ranges_df = entries_df.select("first_offset", "last_offset", "n_messages")
    assert to_multiset(ranges_df) == to_multiset(
        (start, start + 99, 100) for start in range(0, 1000, 100)
    )


def test_query_respects_trigger_interval_and_max_rows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, place_topic=[(0, n, at("2024-06-01"), b"") for n in range(6)]
    )
    start_time = time.monotonic()
    totals_df = plans.stream_batch_ledger(
        spark, data_dir, interval="600 milliseconds", max_rows=1
    )
    assert totals_df.first().n_batches == 6 and time.monotonic() - start_time > 1.8


def test_small_inserts_are_batched_into_one_write_by_default_and_update_current_table(
    spark, warehouse
):
    def make_insert(insert_id: int) -> tuple:
        tuples = [
            (str(insert_id % 20), "2024-07-15 08:00:00", f"{insert_id}.{tuple_no}")
            for tuple_no in (1, 2)
        ]
        return insert_id, at("2024-07-15"), tuples

    landing = create_empty_landing(spark, "buffer_inserts", 1)
    flush_size = InsertIngest.default_pace.max_rows
    job = InsertTracking(warehouse).catch_up(
        add_to_landing(landing, [*map(make_insert, range(50))]), max_rows=flush_size
    )
    assert (landing.count_files(), job.log.appended_loads()) == (50, 1)
    assert (job.log.read().count(), job.read().count()) == (100, 20)

    job = InsertTracking(warehouse).catch_up(
        add_to_landing(landing, [make_insert(60), make_insert(0)])
    )

    assert to_multiset(
        job.read().where("shk_id = 0").select("state_id", "n_versions")
    ) == to_multiset([("60.2", 8)])
    job.check(landing.read())
    with pytest.raises(RuntimeError, match="102 are logged"):
        job.check(add_to_landing(landing, [make_insert(61)]).read())


def test_insert_during_flush_stays_pending(spark, warehouse):
    buffer = scan_buffer(warehouse)
    buffer.waiting.append(make_df(spark, LOGGED_SCAN, [scan(1, 0)]))
    buffer.flush(
        offer=lambda _: buffer.waiting.append(make_df(spark, LOGGED_SCAN, [scan(2, 0)]))
    )
    assert to_multiset(buffer.read().select("seq", "pending")) == to_multiset(
        [(1, False), (2, True)]
    )


def test_custom_sink_receives_each_batch_once_across_restarts(odd, warehouse):
    sink_calls = []
    offices_path = table_path(odd.path, "branch_offices")

    def make_enrichment_job(job_warehouse: Warehouse) -> PlaceEnrichment:
        return PlaceEnrichment(
            job_warehouse,
            lambda: job_warehouse.spark.read.parquet(offices_path),
            lambda batch_df, key: sink_calls.append(to_multiset(batch_df)),
        )

    run_through_failures(
        make_enrichment_job,
        warehouse,
        replay_table(warehouse.spark, odd.path, "place_topic", 2),
    )

    assert len(sink_calls) == 2 and sink_calls[0] + sink_calls[1] == to_multiset(
        odd.defined("places_with_open_dates")
    )


def test_consumer_waits_for_new_messages_at_end_of_topic(spark, warehouse):
    topic = create_empty_landing(spark, "tare_topic")
    transcript = TopicTranscript(warehouse)
    query = transcript.start(topic, pace=TriggerConfig("100 milliseconds"))
    for first_offset, payloads in [(0, [b" a", None]), (7, [b"\xff", b""])]:
        add_to_landing(
            topic,
            [
                (0, n, at("2024-06-01"), payload)
                for n, payload in enumerate(payloads, first_offset)
            ],
        )
        query.processAllAvailable()
    drain_and_stop(query)
    expected_lines = [
        "Received message:  a",
        "Received an empty message",
        None,
        "Received message: ",
    ]
    assert to_multiset(transcript.read().drop("partition_no")) == to_multiset(
        zip([0, 1, 7, 8], expected_lines, [1, 1, 2, 2])
    )


def test_stream_skips_empty_batches_and_drains_before_stopping(spark, warehouse):
    landing = create_empty_landing(spark, "item_state_log")
    job = ItemTracking(warehouse)
    query = job.start(
        add_to_landing(landing, []), pace=TriggerConfig(interval="200 milliseconds")
    )
    query.processAllAvailable()
    assert job.log.appended_loads() == 0

    add_to_landing(landing, [scan(1, 5, "NEW")])
    query.processAllAvailable()
    add_to_landing(landing, [scan(2, 4, "OLD")])
    drain_and_stop(query)

    assert not query.isActive
    assert job.log.read().count() == 2
    assert to_multiset(job.read().select("state_id")) == to_multiset([("NEW",)])


def test_new_checkpoint_version_reprocesses_source(spark, warehouse):
    landing = add_to_landing(
        create_empty_landing(spark, "item_state_log"), [scan(1, 0)]
    )
    job = ItemTracking(warehouse)
    for version in (1, 1, 2):
        drain_and_stop(job.start(landing, pace=TriggerConfig(), version=version))

    assert job.log.read().count() == 2
    assert Path(warehouse.root, "checkpoints/item_states/item_state_log/v2").is_dir()


def test_state_counts_sum_to_item_count_after_each_batch(spark, warehouse):
    landing = create_empty_landing(spark, "item_state_log")
    state_counts = StateItemCounts(warehouse)
    for batch, expected in [
        ([scan(1, 0, "RCV"), scan(2, 0, "RCV", item=2)], [("RCV", 2)]),
        ([scan(3, 9, "STO"), scan(4, -9, "DMG", item=2)], [("RCV", 1), ("STO", 1)]),
        ([scan(5, 0, "STO", item=2)], [("STO", 2)]),
    ]:
        assert to_multiset(
            state_counts.catch_up(add_to_landing(landing, batch)).read()
        ) == to_multiset(expected)


def test_change_feed_ends_in_current_state_with_out_of_order_batches(spark, warehouse):
    landing = create_empty_landing(spark, "item_state_log")
    feed = ChangeFeed(warehouse)
    feed.catch_up(add_to_landing(landing, [scan(5, 0, "RCV")]))
    feed.catch_up(
        add_to_landing(landing, [scan(1, 0, "LOSES THE TIE"), scan(2, 9, "STO")])
    )
    changes_df = feed.read().select("old_state_id", "state_id")
    assert to_multiset(changes_df) == to_multiset([(None, "RCV"), ("RCV", "STO")])


def test_late_scan_merges_two_sessions(spark, warehouse):
    landing = create_empty_landing(spark, "item_state_log")
    sessions = ScanSessions(warehouse)
    sessions.catch_up(
        add_to_landing(landing, [scan(1, 0), scan(2, 60, "PCK"), scan(3, 90.5)])
    )
    assert sessions.read().count() == 3

    sessions.catch_up(add_to_landing(landing, [scan(4, 30)]))

    assert to_multiset(
        sessions.read().select("n_scans", "last_state_id")
    ) == to_multiset([(3, "PCK"), (1, "STO")])


@pytest.mark.parametrize("loss_arrives", [0, 1, 2])
def test_sighting_is_found_regardless_of_arrival_order(spark, warehouse, loss_arrives):
    losses = create_empty_landing(spark, "lost_items")
    scans = create_empty_landing(spark, "item_state_log")
    arrivals = [
        (scans, [scan(1, 0), scan(2, 14 * 1440, "LAST")]),
        (scans, [scan(3, 1, "FIRST")]),
    ]
    arrivals.insert(loss_arrives, (losses, [(1, 1, "STO", at("2024-06-01"))]))
    job = LostItemSightings(warehouse)
    for landing, rows in arrivals:
        add_to_landing(landing, rows)
        job.catch_up(losses, scans)
    assert to_multiset(job.read().select("found_state_id")) == to_multiset([("FIRST",)])


def test_late_loss_reads_stored_scans_once(strained, tmp_path):
    losses = create_empty_landing(strained, "lost_items")
    scans = create_empty_landing(strained, "item_state_log")
    stored_scans = [scan(seq, 1 + seq % 600, item=1 + seq) for seq in range(20_000)]
    job = LostItemSightings(Warehouse(strained, str(tmp_path)))
    job.catch_up(losses, add_to_landing(scans, stored_scans))
    add_to_landing(losses, [(7, 1, "STO", at("2024-06-01"))])

    with track_stage_metrics(strained) as metrics:
        job.catch_up(losses, scans)

    assert to_multiset(job.read()) == to_multiset(
        [(7, at("2024-06-01"), at("2024-06-01 00:07"), "STO")]
    )
    assert metrics["rows_read"] < 1.1 * len(stored_scans)


@pytest.mark.parametrize("filter_fits", [True, False])
def test_sightings_handle_duplicate_undated_and_successive_losses(
    strained, tmp_path, monkeypatch, filter_fits
):
    monkeypatch.setattr(BloomFilter, "fits_in_memory", filter_fits)
    losses = create_empty_landing(strained, "lost_items")
    scans = create_empty_landing(strained, "item_state_log")
    first_loss_at = at("2024-06-01")
    second_loss_at = at("2024-06-01 01:00")
    job = LostItemSightings(Warehouse(strained, str(tmp_path)))
    add_to_landing(
        losses,
        [(item, 1, "STO", first_loss_at) for item in (1, 1, 2, 0, None)]
        + [(3, 1, "STO", None)],
    )
    add_to_landing(
        scans,
        [scan(1, 0), scan(2, 60, "BETWEEN"), scan(3, 5, item=0), scan(4, 5, item=3)],
    )
    job.catch_up(losses, scans)
    add_to_landing(losses, [(1, None, None, second_loss_at)])
    add_to_landing(
        scans,
        [scan(6, 90), scan(5, 90, "WINS THE TIE"), scan(7, 14 * 1440 + 1, item=2)],
    )

    assert to_multiset(job.catch_up(losses, scans).read()) == to_multiset(
        [
            (1, first_loss_at, second_loss_at, "BETWEEN"),
            (1, second_loss_at, at("2024-06-01 01:30"), "WINS THE TIE"),
        ]
    )


def test_view_forwards_each_new_insert_once_across_table_rewrite(spark, warehouse):
    log = scan_log_table(warehouse)

    def insert_scan(state: str) -> None:
        log.append(make_df(spark, LOGGED_SCAN, [scan(1, 0, state)]))

    insert_scan("before")
    attach_scan_forwarding_view(warehouse)
    insert_scan("first")
    drain_and_stop(attach_scan_forwarding_view(warehouse).start())
    insert_scan("while stopped")
    log.rewrite(log.read())
    insert_scan("after the rewrite")
    view = attach_scan_forwarding_view(warehouse)
    drain_and_stop(view.start())

    forwarded_df = view.target.read().select("state_id")
    assert to_multiset(forwarded_df) == to_multiset(
        zip(["first", "while stopped", "after the rewrite"])
    )


def test_retrying_interrupted_flush_changes_only_pending_flag(spark, warehouse):
    buffer = scan_buffer(warehouse)
    buffer.log.append(make_df(spark, LOGGED_SCAN, [scan(1, 0), scan(3, 0)]))
    buffer.waiting.append(
        make_df(spark, LOGGED_SCAN, [scan(2, 0), scan(3, 0), scan(4, 0)])
    )
    assert to_multiset(buffer.read().select("seq", "pending")) == to_multiset(
        (n, n % 2 == 0) for n in (1, 2, 3, 4)
    )

    buffer.flush()

    assert to_multiset(buffer.read().select("seq", "pending")) == to_multiset(
        (n, False) for n in (1, 2, 3, 4)
    )
    assert buffer.waiting.read().isEmpty()


def test_flush_propagates_literal_rows_to_log_and_current_table(warehouse):
    literal_rows = [
        (1, 10_000_000_001, "2024-06-26 10:00:02", "FIRST AT THAT SECOND"),
        (2, 10_000_000_001, "2024-06-26 10:00:02", "LAST AT THAT SECOND"),
        (3, 10_000_000_001, "2024-06-26 10:00:01", "OLDER"),
        (4, 10_000_000_002, "2024-06-26 10:00:00", "REPEATED"),
        (5, 10_000_000_002, "2024-06-26 10:00:00", "REPEATED"),
    ]
    scan_buffer(warehouse).waiting.insert_values(literal_rows, NUMBERED_SCAN.names)

    for _ in range(2):
        flush_scans(warehouse)

    assert scan_log_table(warehouse).read().count() == 5
    current_df = latest_scan_table(warehouse).read().select("seq", "state_id")
    assert to_multiset(current_df) == to_multiset(
        [(2, "LAST AT THAT SECOND"), (5, "REPEATED")]
    )


def test_multi_file_table_is_streamed_in_place(spark, warehouse, tmp_path):
    scans_df = make_df(spark, LOGGED_SCAN, [scan(seq, seq) for seq in range(60)])
    scans_df.repartition(6).write.parquet(table_path(tmp_path, "item_state_log"))

    source = replay_table(spark, str(tmp_path), "item_state_log")
    job = ItemTracking(warehouse).catch_up(source)

    assert source.path == table_path(tmp_path, "item_state_log")
    assert job.log.appended_loads() == 3 and to_multiset(job.log.read()) == to_multiset(
        scans_df
    )
