"""Check queries with no exact SQL definition against brute-force implementations and error bounds."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.brute_force import breadth_first_search, connected_components
from tests.support import assert_same_table, to_multiset


def within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_item_groups_match_brute_force_components(dataset):
    edges = dataset.sql("SELECT * FROM item_tares WHERE shk_id >= 1 AND tare_id >= 1")
    expected = [
        (item, min(items), len(items), len(tares))
        for items, tares in connected_components(edges)
        for item in items
    ]
    assert to_multiset(dataset.result("item_tare_groups")) == to_multiset(expected)


def test_relabelled_items_match_brute_force_components(dataset):
    records = dataset.sql(
        "SELECT shk_id, wbsticker_id, dt_writeoff FROM writeoff_records"
        " WHERE shk_id >= 1 AND wbsticker_id >= 1"
    )
    expected = []
    for barcodes, stickers in connected_components([record[:2] for record in records]):
        if len(barcodes) + len(stickers) > 2:
            writeoff_times = [
                timestamp for barcode, _, timestamp in records if barcode in barcodes
            ]
            time_range = [
                agg(filter(None, writeoff_times), default=None) for agg in (min, max)
            ]
            expected.append(
                (
                    min(barcodes),
                    len(barcodes),
                    len(stickers),
                    len(writeoff_times),
                    *time_range,
                )
            )
    assert to_multiset(dataset.result("relabelled_item_writeoffs")) == to_multiset(
        expected
    )


def test_contact_distances_match_breadth_first_search(dataset):
    edges = dataset.sql("SELECT * FROM item_tares WHERE shk_id >= 1 AND tare_id >= 1")
    sources = dataset.sql(
        "SELECT shk_id FROM lost_items"
        " WHERE shk_id >= 1 AND dt_lost >= '2024-06-17' AND dt_lost < '2024-06-24'"
    )
    expected = breadth_first_search(edges, {source for source, in sources})
    assert to_multiset(dataset.result("loss_contact_distance")) == to_multiset(expected)


def test_loss_probabilities_match_fixed_point_iteration(dataset):
    lost_items = {item for item, in dataset.sql("SELECT shk_id FROM lost_items")}
    transitions = dataset.defined("state_moves").select(
        ["shk_id", "from_state", "to_state"]
    )
    transition_counts = defaultdict(Counter)
    for item, state, next_state in to_multiset(transitions):
        transition_counts[state][
            item in lost_items if next_state is None else next_state
        ] += 1
    p_lost = defaultdict(float, {True: 1.0})
    for _ in range(2000):
        for state, outgoing in transition_counts.items():
            p_lost[state] = (
                sum(n * p_lost[target] for target, n in outgoing.items())
                / outgoing.total()
            )

    rows = dataset.records("state_loss_probability")
    assert sorted(row["state_id"] for row in rows) == sorted(transition_counts)
    for row in rows:
        outgoing = transition_counts[row["state_id"]]
        assert row["n_moves"] == outgoing.total()
        assert row["p_direct"] == pytest.approx(outgoing[True] / outgoing.total())
        assert row["p_lost"] == pytest.approx(p_lost[row["state_id"]], abs=1e-9)


def test_daily_report_is_exact_except_for_approximate_distinct_counts(dataset):
    exact = {
        row["dt_date"]: row
        for row in dataset.defined("exact_daily_quality").to_pylist()
    }
    rows = dataset.records("daily_quality_report")
    assert sorted(row["dt_date"] for row in rows) == sorted(exact)
    for row in rows:
        assert len(row) == 34
        for name, expected in exact[row["dt_date"]].items():
            assert (
                within_tolerance(row[name], expected)
                if name.startswith("uniq")
                else row[name] == expected
            )


def test_sketch_rollup_estimates_are_within_tolerance(dataset):
    exact = to_multiset(dataset.defined("exact_distinct_items"))
    estimates = {
        row[:4]: row[4] for row in to_multiset(dataset.result("distinct_items_rollup"))
    }
    assert len(dataset.result("distinct_items_rollup")) == len(exact)
    assert all(within_tolerance(estimates[row[:4]], row[4]) for row in exact)


def test_dwell_quantile_rank_error_is_within_half_percent(dataset):
    dwell_times = defaultdict(list)
    for transition in dataset.defined("state_moves").drop_null().to_pylist():
        dwell_times[transition["from_state"]].append(transition["seconds"])
    rows = dataset.records("dwell_time_quantiles")
    assert sorted(row["state_id"] for row in rows) == sorted(dwell_times)
    for row in rows:
        sorted_times = sorted(dwell_times[row["state_id"]])
        assert row["n_dwells"] == (n := len(sorted_times))
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) * n / 100), 1)
            max_rank = min(math.ceil((percentile + 0.5) * n / 100), n)
            assert (
                sorted_times[min_rank - 1]
                <= row[f"p{percentile}_seconds"]
                <= sorted_times[max_rank - 1]
            )


def test_lost_item_screen_has_no_false_negatives_and_few_false_positives(dataset):
    scanned = set(to_multiset(dataset.defined("scanned_items")))
    lost_items = {item for item, in dataset.sql("SELECT shk_id FROM lost_items")}
    lost_rows = {row for row in scanned if row[0] in lost_items}
    flagged = to_multiset(dataset.result("lost_item_screen"))
    assert lost_rows <= set(flagged) <= scanned
    assert flagged.total() - len(lost_rows) <= 0.02 * len(scanned - lost_rows) + 5


def test_clustered_log_preserves_rows_in_files_with_disjoint_barcode_ranges(dataset):
    clustered_log = dataset.result("log_clustered_by_item")
    source_rows = dataset.sql("SELECT seq, shk_id, dt, state_id FROM item_state_log")
    assert to_multiset(clustered_log.drop_columns("file_name")) == to_multiset(
        source_rows
    )

    barcodes_by_file = defaultdict(list)
    for row in clustered_log.to_pylist():
        barcodes_by_file[row["file_name"]].append(row["shk_id"])
    assert len(barcodes_by_file) > 1 or not source_rows
    assert all(barcodes == sorted(barcodes) for barcodes in barcodes_by_file.values())
    ranges = sorted(
        (barcodes[0], barcodes[-1]) for barcodes in barcodes_by_file.values()
    )
    assert all(lower[1] <= upper[0] for lower, upper in pairwise(ranges))


def test_synced_mart_recomputes_counts_and_retains_groups_missing_from_source(dataset):
    received = dataset.result("loss_mart_refresh_and_sync")
    assert_same_table(
        received.drop_columns("dt_last_load"), dataset.defined("synced_loss_counts")
    )
    load_times = set(received["dt_last_load"].to_pylist())
    assert len(load_times) <= 1 and all(
        load_time.microsecond == 0 for load_time in load_times
    )


def test_ledger_accounts_for_every_message(dataset):
    ledger = dataset.result("stream_batch_ledger")
    assert_same_table(
        ledger.drop_columns("n_batches"), dataset.defined("ledger_totals")
    )
    assert max(ledger["n_batches"].to_pylist(), default=2) > 1


def test_transcript_contains_every_message_batched_in_offset_order(dataset):
    transcript = dataset.result("stream_topic_as_text")
    assert_same_table(
        transcript.drop_columns("batch_no"), dataset.defined("transcript_lines")
    )
    positions = sorted(
        to_multiset(transcript.select(["partition_no", "offset_no", "batch_no"]))
    )
    assert all(
        prev[2] <= curr[2] for prev, curr in pairwise(positions) if prev[0] == curr[0]
    )
