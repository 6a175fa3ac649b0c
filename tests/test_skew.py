"""Skew-aware operators match their standard equivalents and distribute hot keys across tasks."""

from collections import Counter
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.lookup import as_of_join
from depotflow.operators.quantiles import exact_percentiles
from depotflow.operators.sequences import (
    SkewAwareWindow,
    lead,
    preceding_max,
    previous,
    row_number,
    running_sum,
    total,
)
from depotflow.operators.skew import MIN_HOT_ROWS_SETTING, find_hot_keys, salted_join
from depotflow.sources.scratch import materialize
from tests.support import to_multiset, make_df, physical_plan

FEW_EXAMPLES = settings(max_examples=6, deadline=None, derandomize=True, database=None)

keys = st.sampled_from([None, 1, 1, 1, 2, 3])
values = st.none() | st.integers(-3, 3)
times = st.integers(0, 6)


@pytest.fixture(scope="module")
def lopsided(strained) -> DataFrame:
    """Return 60,000 skewed rows, a third of which share a hot key and differ only in ``seq``."""
    seq = F.col("id")
    return strained.range(0, 60_000, numPartitions=8).select(
        F.when(seq % 3 == 0, -7).otherwise(seq).alias("key"),
        F.lit(0).alias("dt"),
        seq.alias("seq"),
    )


def largest_task_share(df: DataFrame) -> float:
    """Return the largest fraction of hot-key rows in one partition, with AQE coalescing disabled."""
    conf = df.sparkSession.conf
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_counts = to_multiset(df.select("key", F.spark_partition_id()))
    finally:
        conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [size for (key, _), size in partition_counts.items() if key == -7]
    return max(sizes) / sum(sizes)


@FEW_EXAMPLES
@given(st.lists(st.tuples(keys, times, values), min_size=25, max_size=60))
def test_skew_aware_window_matches_native_window(strained, rows):
    numbered_rows = [(*row, seq) for seq, row in enumerate(rows)]
    df = make_df(strained, "key int, dt int, value int, seq int", numbered_rows)
    window = Window.partitionBy("key").orderBy("dt", "seq")

    result = SkewAwareWindow.of(df, ["key"], ["dt", "seq"]).measure(
        before=previous("value"),
        after=lead("value"),
        greatest=preceding_max("value"),
        so_far=running_sum("value"),
        number=row_number(),
        overall=total("value"),
    )

    assert to_multiset(result.rows) == to_multiset(
        df.select(
            "*",
            F.lag("value").over(window),
            F.lead("value").over(window),
            F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.zeroifnull(F.sum("value").over(window)),
            F.row_number().over(window),
            F.sum("value").over(Window.partitionBy("key")),
        )
    )


def test_window_functions_span_slices_emptied_by_filter(lopsided):
    sparse_window = SkewAwareWindow.of(lopsided, ["key"], ["dt", "seq"]).where(
        F.col("seq").isin(0, 59_997)
    )
    result = sparse_window.measure(
        before=previous("seq"), after=lead("seq"), number=row_number()
    )
    assert to_multiset(result.rows.drop("key", "dt")) == to_multiset(
        [(0, None, 59_997, 1), (59_997, 0, None, 2)]
    )


def test_window_distributes_hot_key_with_tied_timestamps(lopsided):
    result_df = (
        SkewAwareWindow.of(lopsided, ["key"], ["dt", "seq"])
        .measure(before=previous("seq"))
        .rows
    )
    assert largest_task_share(result_df.where("before IS NOT NULL")) < 0.6


def test_window_planning_scales_to_thousands_of_slices(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5000)
    session.conf.set(MIN_HOT_ROWS_SETTING, 3)
    df = materialize(session.range(60_000).withColumn("key", F.lit(1)))
    window = SkewAwareWindow.of(df, ["key"], ["id"])
    session.conf.set("spark.sql.shuffle.partitions", 8)

    numbered_df = window.measure(number=row_number()).rows

    assert to_multiset(numbered_df.select(F.col("number") - F.col("id"))) == {
        (1,): 60_000
    }


def test_as_of_join_distributes_rows_with_same_key_and_timestamp(lopsided):
    left_df = lopsided.select("key", F.col("dt").alias("at"))
    joined_df = as_of_join(left_df, lopsided, "key", "at", ["dt", "seq"])
    assert largest_task_share(joined_df.dropna()) < 0.6


def test_find_hot_keys_returns_only_frequent_keys(lopsided):
    assert set(find_hot_keys(lopsided, "key")) == {-7}
    assert find_hot_keys(lopsided, "seq") == {}


def test_salted_join_distributes_identical_rows(lopsided):
    duplicates_df = lopsided.drop("seq")
    joined_df = salted_join(duplicates_df, duplicates_df.groupBy("key").count(), "key")
    assert largest_task_share(joined_df) < 0.6


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(strained, how):
    left_df = make_df(
        strained, "key int, n int", zip(12 * [None, 1, 2, 3] + [4, 5], range(50))
    )
    right_df = make_df(
        strained, "key int, name string", [(1, "a"), (1, "b"), (4, "c"), (None, "d")]
    )
    assert to_multiset(salted_join(left_df, right_df, "key", how)) == to_multiset(
        left_df.join(right_df, "key", how)
    )


def test_salted_join_broadcasts_small_side_without_sampling_large_side(spark):
    unreadable_df = spark.range(10**6).where(F.raise_error("read too early").isNull())
    plan = physical_plan(salted_join(unreadable_df, spark.range(10), "id", "left"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_salted_join_rejects_full_outer_join(lopsided):
    with pytest.raises(ValueError, match="full"):
        salted_join(lopsided, lopsided, "key", "full")


@FEW_EXAMPLES
@given(
    st.lists(st.tuples(keys, st.none() | times), min_size=15, max_size=30),
    st.lists(st.tuples(keys, times, values), min_size=15, max_size=30),
)
def test_as_of_join_matches_latest_version_at_or_before_timestamp(
    strained, left_rows, versions
):
    right_rows = [
        (key, dt, seq, value) for seq, (key, dt, value) in enumerate(versions)
    ]

    def get_version_as_of(key, timestamp):
        candidates = [
            row[1:] for row in right_rows if row[0] == key and row[1] <= timestamp
        ]
        return max(candidates, default=no_match)

    no_match = (None, None, None)
    joined_df = as_of_join(
        make_df(strained, "key int, at int", left_rows),
        make_df(strained, "key int, dt int, seq int, value int", right_rows),
        "key",
        "at",
        ["dt", "seq"],
    )
    assert to_multiset(joined_df) == to_multiset(
        (*row, *(no_match if None in row else get_version_as_of(*row)))
        for row in left_rows
    )


@FEW_EXAMPLES
@given(
    st.lists(st.tuples(keys, st.none() | st.integers(0, 40)), min_size=30, max_size=80)
)
def test_exact_percentiles_use_nearest_rank(strained, rows):
    expected = []
    for key, n_rows in Counter(key for key, _ in rows).items():
        sorted_values = sorted(
            value for k, value in rows if k == key and value is not None
        )
        percentiles = [
            (
                sorted_values[ceil(p * len(sorted_values) / 100) - 1]
                if sorted_values
                else None
            )
            for p in (50, 90)
        ]
        expected.append((key, n_rows, len(sorted_values), *percentiles))
    df = make_df(strained, "key int, value int", rows)
    assert to_multiset(
        exact_percentiles(df, "key", "value", {"p50": 50, "p90": 90})
    ) == to_multiset(expected)
