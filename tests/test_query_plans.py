"""Test physical plan properties that matter at scale but do not show in small query results."""

import re
from collections.abc import Callable
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from depotflow import plans
from depotflow.functions.times import is_on_days, within
from depotflow.plans.items.history import read_valid_item_scans, state_runs
from depotflow.plans.losses import sightings
from depotflow.plans.quality.report import daily_profile
from depotflow.sources.inputs import read_table
from tests.support import at, make_df, physical_plan, get_test_data_dir


@pytest.fixture(scope="module")
def plan_of(spark) -> Callable[[Callable], str]:
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    session.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda query: physical_plan(query(session, get_test_data_dir("sf0.001")))


def test_quality_profile_uses_one_filtered_scan_and_one_shuffle(plan_of):
    def build_june_profile(spark, data_dir):
        records = read_table(spark, data_dir, "writeoff_records")
        return daily_profile(
            records.where(within(F.col("dt_last"), "2024-06-01", "2024-07-01"))
        )

    plan = plan_of(build_june_profile)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert (
        "GreaterThanOrEqual(dt_last,2024-06-01T00:00), LessThan(dt_last,2024-07-01"
        in plan
    )
    assert "dt_writeoff" not in plan


def test_date_list_is_pushed_down_as_range_filters(plan_of):
    def read_selected_days(spark, data_dir):
        days = [date(1970, 1, 1), date(2024, 6, 5)]
        records = read_table(spark, data_dir, "writeoff_records")
        return records.where(is_on_days(F.col("dt_last"), days))

    pushed_filters = plan_of(read_selected_days).partition("PushedFilters")[2]
    assert (
        "LessThan(dt_last,1970-01-02" in pushed_filters
        and "OrEqual(dt_last,2024-06-05" in pushed_filters
    )


def test_overlapping_loss_windows_are_pushed_down_as_one_range(plan_of):
    def read_scans_in_loss_windows(spark, data_dir):
        days = ["1970-01-01", "2024-06-01", "2024-06-01", "2024-06-03", "2024-06-10"]
        losses = make_df(spark, "dt_lost timestamp_ntz", zip([None, *map(at, days)]))
        in_window = sightings._within_time_bounds(
            "dt", losses, "dt_lost", timedelta(0), timedelta(days=14)
        )
        return read_table(spark, data_dir, "item_state_log").where(in_window)

    pushed_filters = plan_of(read_scans_in_loss_windows).partition("PushedFilters")[2]
    expected_bounds = ["1970-01-01", "1970-01-15", "2024-06-01", "2024-06-24"]
    assert re.findall(r"\(dt,([\d-]+)T00:00", pushed_filters) == expected_bounds


def test_top_places_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search("WindowGroupLimit.*Partial", plan_of(plans.top_writeoff_places))


def test_latest_states_use_partial_aggregation_before_single_shuffle(plan_of):
    _, before_shuffle = plan_of(plans.latest_item_states).split("Exchange")
    assert "partial_max" in before_shuffle and "inserted_at" not in before_shuffle


def test_state_runs_use_one_shuffle(plan_of):
    plan = plan_of(
        lambda spark, data_dir: state_runs(read_valid_item_scans(spark, data_dir))
    )
    assert plan.count("Exchange") == 1


def test_state_runs_scan_log_once_alongside_materialized_hot_key_rows(strained):
    plan = physical_plan(
        state_runs(read_valid_item_scans(strained, get_test_data_dir("sf0.001")))
    )
    file_scans = re.findall("FileScan.*", plan)
    assert len(file_scans) > 1 and sum("_slice" not in scan for scan in file_scans) == 1


@pytest.mark.parametrize(
    "name", ["staged_place_rows", "office_lookup_audit", "topic_field_census"]
)
def test_filters_do_not_reparse_payloads(plan_of, name):
    assert plan_of(getattr(plans, name)).count("parseJson") == 1


def test_offset_gaps_do_not_read_payloads(plan_of):
    assert "payload" not in plan_of(plans.topic_offset_gaps)


@pytest.mark.parametrize(
    "name",
    [
        "barcode_integrity",
        "daily_state_stock",
        "loss_rate_by_state",
        "places_with_open_dates",
        "scan_loss_lookup",
        "stalled_items",
        "state_mix_drift",
        "tare_contents_status",
        "writeoffs_by_office",
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast_or_python_udfs(plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|Python", plan_of(getattr(plans, name))
    )
