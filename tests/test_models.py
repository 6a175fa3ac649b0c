"""Model tests: output shape on any dataset, holdout quality and absence of future data leakage."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from depotflow import plans
from depotflow.plans.definitions import load_sql_definition
from depotflow.schemas import WRITEOFF
from tests.odd_tables import generate_edge_case_rows
from tests.support import Dataset, assert_same_table, at, to_multiset, write_tables


def test_risk_scores_cover_recent_items_not_yet_lost(dataset):
    scores = dataset.result("item_loss_risk")
    assert_same_table(scores.drop_columns("risk"), dataset.defined("items_at_risk"))
    assert all(0 <= risk <= 1 for risk in scores["risk"].to_pylist())


def test_risk_scores_meet_holdout_auc_and_calibration_thresholds(supplied):
    scores = supplied.result("item_loss_risk")
    risk, was_lost = (np.array(scores[name]) for name in ("risk", "was_lost"))
    concordance = np.sign(risk[was_lost, None] - risk[~was_lost])
    assert (concordance.mean() + 1) / 2 >= 0.75
    assert risk.mean() == pytest.approx(was_lost.mean(), abs=0.03)


def test_suggestions_cover_every_state_and_block(dataset):
    expected = dataset.defined("unexplained_writeoffs")
    training_reasons = dataset.sql(
        "SELECT DISTINCT lostreason_id FROM writeoff_records"
        " WHERE lostreason_id >= 1 AND dt_last < '2024-07-01'"
    )
    suggestions = dataset.result("loss_reason_suggestion")
    assert to_multiset(
        suggestions.select(["state_id", "wh_id", "n_unexplained"])
    ) == to_multiset(expected)
    assert set(to_multiset(suggestions.select(["suggested_reason"]))) <= set(
        training_reasons
    )
    assert all(
        0 < confidence <= 1 for confidence in suggestions["confidence"].to_pylist()
    )


def test_suggested_reasons_beat_majority_class_baseline_on_holdout(supplied):
    suggestions = {
        (row["state_id"], row["wh_id"]): row
        for row in supplied.records("loss_reason_suggestion")
    }
    labeled_sql = "FROM writeoff_records WHERE lostreason_id >= 1 AND dt_last"
    [(majority_reason,)] = supplied.sql(
        f"SELECT mode(lostreason_id) {labeled_sql} < '2024-07-01'"
    )
    holdout = supplied.sql(
        f"SELECT state_id, wh_id, lostreason_id {labeled_sql} >= '2024-07-01'"
    )
    accuracy = np.mean(
        [suggestions[row[:2]]["suggested_reason"] == row[2] for row in holdout]
    )
    confidence = np.mean([suggestions[row[:2]]["confidence"] for row in holdout])
    assert accuracy >= np.mean([row[2] == majority_reason for row in holdout]) + 0.4
    assert confidence == pytest.approx(accuracy, abs=0.1)


def test_suggestions_are_null_without_training_data(odd):
    suggestions = plans.loss_reason_suggestion(
        odd.spark, odd.path, trained_until="1900-01-01"
    )
    assert set(to_multiset(suggestions.select("suggested_reason", "confidence"))) == {
        (None, None)
    }


def test_forecast_covers_every_hour_of_week(dataset):
    actual = dict(to_multiset(dataset.defined("hourly_scan_counts")).keys())
    hours = [at("2024-07-08") + timedelta(hours=offset) for offset in range(168)]
    forecast = dataset.result("scan_volume_forecast")
    assert to_multiset(forecast.drop_columns("forecast")) == to_multiset(
        (h, actual.get(h, 0)) for h in hours
    )
    assert all(0 <= volume < math.inf for volume in forecast["forecast"].to_pylist())


def test_forecast_beats_mean_baseline(supplied):
    [(baseline,)] = supplied.sql(
        "SELECT count(*) / 1176 FROM item_state_log"
        " WHERE dt >= '2024-05-20' AND dt < '2024-07-08' AND inserted_at < '2024-07-08'"
    )
    result = supplied.result("scan_volume_forecast")
    forecast, actual = (np.array(result[name]) for name in ("forecast", "n_actual"))
    assert abs(forecast - actual).sum() <= 0.6 * abs(baseline - actual).sum()


def test_models_ignore_data_after_training_cutoff(odd, tmp_path):
    tables = generate_edge_case_rows(seed=1)
    cutoff = at("2024-07-01")
    reason_index = WRITEOFF.names.index("lostreason_id")
    loss_data_dir = write_tables(
        tmp_path / "july",
        item_state_log=[scan for scan in tables["item_state_log"] if scan[-1] < cutoff],
        lost_items=[
            loss for loss in tables["lost_items"] if loss[-1] and loss[-1] < cutoff
        ],
        writeoff_records=[
            (
                row
                if row[1] and row[1] < cutoff
                else (*row[:reason_index], 99, *row[reason_index + 1 :])
            )
            for row in tables["writeoff_records"]
        ],
    )
    forecast_data_dir = write_tables(
        tmp_path / "week",
        item_state_log=[
            scan for scan in tables["item_state_log"] if scan[-1] < at("2024-07-08")
        ],
    )
    for name, data_dir, prediction_columns in [
        ("item_loss_risk", loss_data_dir, ["shk_id", "risk"]),
        (
            "loss_reason_suggestion",
            loss_data_dir,
            ["wh_id", "suggested_reason", "confidence"],
        ),
        ("scan_volume_forecast", forecast_data_dir, ["hour_start", "forecast"]),
    ]:
        actual = getattr(plans, name)(odd.spark, data_dir)
        assert to_multiset(actual.select(prediction_columns)) == to_multiset(
            odd.result(name).select(prediction_columns)
        )


def block_profiles(dataset: Dataset) -> dict[int, np.ndarray]:
    missing_rates = dataset.sql(
        "SELECT wh_id, list(missing_rate ORDER BY column_name)"
        f" FROM ({load_sql_definition('quality_rates_by_block')})"
        " WHERE wh_id >= 1 AND n_rows >= 30 GROUP BY wh_id"
    )
    return {block: np.array(rates) for block, rates in missing_rates}


def test_every_block_is_assigned_to_nearest_centroid(dataset):
    profiles = block_profiles(dataset)
    rows = dataset.records("block_quality_clusters")
    clusters = defaultdict(list)
    for row in rows:
        clusters[row["cluster_id"]].append(row["wh_id"])
    centroids = {
        cluster_id: np.mean([profiles[b] for b in blocks], 0)
        for cluster_id, blocks in clusters.items()
    }

    assert sorted(row["wh_id"] for row in rows) == sorted(profiles)
    assert len(clusters) == min(4, len({tuple(rates) for rates in profiles.values()}))
    assert all(cluster_id == min(blocks) for cluster_id, blocks in clusters.items())
    for row in rows:
        distances = {
            cluster_id: math.dist(profiles[row["wh_id"]], centroid)
            for cluster_id, centroid in centroids.items()
        }
        assert row["distance"] == pytest.approx(distances[row["cluster_id"]], abs=1e-9)
        assert row["distance"] == pytest.approx(min(distances.values()), abs=1e-9)


def test_clusters_explain_at_least_half_of_block_variance(supplied):
    profiles = np.array(list(block_profiles(supplied).values()))
    distances = np.array(supplied.result("block_quality_clusters")["distance"])
    assert (distances**2).sum() <= ((profiles - profiles.mean(0)) ** 2).sum() / 2


def test_unusual_journeys_are_ranked_by_score(dataset):
    items = set(dataset.defined("state_moves")["shk_id"].to_pylist())
    rows = sorted(
        dataset.records("unusual_item_journeys"), key=lambda row: row["item_rank"]
    )
    assert [row["item_rank"] for row in rows] == list(range(1, len(items) + 1))
    assert {row["shk_id"] for row in rows} == items
    assert all(higher["score"] >= lower["score"] for higher, lower in pairwise(rows))


def test_out_of_order_states_and_long_dwell_outrank_normal_journeys(spark, tmp_path):
    rng = Random(0)
    normal_states = ["RCV", "STO", "PCK", "DLV"]
    journeys = {
        item: (normal_states, [rng.uniform(1, 3) for _ in normal_states])
        for item in range(1, 300)
    }
    journeys[901] = (["RCV", "PCK", "STO", "DLV"], [2, 2, 2, 2])
    journeys[902] = (normal_states, [2, 2, 900, 2])
    scans = []
    for item, (states, gap_hours) in journeys.items():
        for state, hours in zip(states, np.cumsum(gap_hours)):
            scan_time = at("2024-06-01") + timedelta(seconds=int(hours * 3600))
            scans.append((len(scans), item, scan_time, state, scan_time))

    top_anomalies = plans.unusual_item_journeys(
        spark, write_tables(tmp_path, item_state_log=scans), top=2
    )

    rows_by_item = {row.shk_id: row for row in top_anomalies.collect()}
    assert set(rows_by_item) == {901, 902}
    assert rows_by_item[901].order_score > rows_by_item[901].timing_score
    assert (rows_by_item[902].oddest_from_state, rows_by_item[902].oddest_to_state) == (
        "STO",
        "PCK",
    )


def test_incomplete_and_single_scan_journeys_rank_in_top_one_percent(spark, tmp_path):
    rng = Random(1)
    normal_states = ["RCV", "STO", "PCK", "DLV"]
    incomplete = {
        2001: normal_states[:2],
        2002: normal_states[1:],
        2003: normal_states[3:],
        2004: normal_states[:1],
    }
    scans = []
    for item, states in (
        dict.fromkeys(range(1, 1000), normal_states) | incomplete
    ).items():
        scan_time = at("2024-06-01") + timedelta(hours=item % 1000)
        for state in states:
            scan_time += timedelta(seconds=rng.randrange(3600, 10_800))
            scans.append((len(scans), item, scan_time, state, scan_time))

    top_anomalies = plans.unusual_item_journeys(
        spark, write_tables(tmp_path, item_state_log=scans), top=10
    )

    transitions = {
        row.shk_id: (row.oddest_from_state, row.oddest_to_state)
        for row in top_anomalies.collect()
    }
    expected = [("STO", None), (None, "STO"), (None, "DLV"), ("RCV", None)]
    assert [transitions.get(item) for item in incomplete] == expected
