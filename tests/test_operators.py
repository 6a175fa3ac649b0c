"""Unit tests for operators, using small inputs with easily verified results."""

import json
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from depotflow.operators.bloom import BloomFilter
from depotflow.operators.clustering import assign_clusters
from depotflow.operators.components import find_linked_groups
from depotflow.operators.conform import conform_to_schema
from depotflow.operators.distances import hop_distances
from depotflow.operators.latest import latest_by_key
from depotflow.operators.lookup import left_any_join
from depotflow.operators.markov import absorption_probabilities
from depotflow.operators.messages import encode_messages, to_json_chunks, parse_messages
from depotflow.operators.smoothing import with_most_likely_label
from depotflow.schemas import BOOLEAN, INT, LONG, SHORT, TEXT, columns
from depotflow.sources.tables import Table
from tests.brute_force import breadth_first_search, connected_components
from tests.support import to_multiset, make_df, physical_plan


def test_latest_by_key_keeps_whole_row_and_breaks_ties_by_sequence(spark):
    rows = [
        (1, 5, 1, "a"),
        (1, 5, 2, None),
        (1, 4, 3, "c"),
        (None, None, 4, ""),
        (None, 0, 0, "e"),
    ]
    for n_partitions in (1, 5):
        df = make_df(spark, "key int, dt int, seq int, state string", rows).repartition(
            n_partitions
        )
        latest = latest_by_key(df, ["key"], ["dt", "seq"])
        assert to_multiset(latest) == to_multiset([(1, 5, 2, None), (None, 0, 0, "e")])
        assert to_multiset(
            latest_by_key(latest, ["key"], ["dt", "seq"])
        ) == to_multiset(latest)


def test_left_any_join_preserves_row_count_and_matched_nulls(spark):
    left = make_df(spark, "key int", [(1,), (1,), (2,), (3,), (None,)])
    right = make_df(
        spark,
        "key int, n int, name string, day date",
        [
            (1, 2, "b", None),
            (1, 1, "a", date.max),
            (2, 3, None, None),
            (None, 4, "x", None),
        ],
    )
    matched_rows = [(1, 1, "a", date.max), (1, 1, "a", date.max), (2, 3, None, None)]

    assert to_multiset(
        left_any_join(left, right, "key", ["n"], matched="matched")
    ) == to_multiset(
        [(*row, True) for row in matched_rows]
        + [(k, 0, "", date(1970, 1, 1), False) for k in (3, None)]
    )
    assert to_multiset(
        left_any_join(left, right, "key", ["n"], fill_defaults=False)
    ) == to_multiset(matched_rows + [(key, None, None, None) for key in (3, None)])


def test_conform_to_schema_casts_fills_defaults_and_raises_on_out_of_range_value(spark):
    schema = columns(wh_id=INT, isdeleted=SHORT, entry=TEXT)
    rules = {
        "defaults": {"entry": "kafka", "isdeleted": False},
        "ranges": {"wh_id": (0, 65535)},
    }
    df = make_df(spark, "isdeleted boolean, wh_id long", [(True, 65535), (None, None)])

    assert to_multiset(conform_to_schema(df, schema, **rules)) == to_multiset(
        [(65535, 1, "kafka"), (None, 0, "kafka")]
    )
    with pytest.raises(SparkRuntimeException, match="wh_id is outside 0..65535: 65536"):
        conform_to_schema(
            df.withColumn("wh_id", F.col("wh_id") + 1), schema, **rules
        ).collect()


def test_message_encoding_round_trips(spark):
    schema = columns(id=LONG, flag=BOOLEAN, text=TEXT)
    df = make_df(
        spark,
        schema,
        [(2**63 - 1, True, 'Я "😀"\\\n'), (-(2**63), None, ""), (None,) * 3],
    )
    assert to_multiset(
        parse_messages(encode_messages(df), schema).select(schema.names)
    ) == to_multiset(df)


def test_json_chunks_respect_size_limit_with_identical_rows(spark):
    chunks = to_json_chunks(
        spark.range(0, 250, numPartitions=3).select(F.lit(1).alias("n")), 7
    )
    records_by_chunk = {
        chunk_id: json.loads(records) for chunk_id, records in chunks.collect()
    }
    assert sum(records_by_chunk.values(), []) == 250 * [{"n": 1}]
    assert {len(records) for records in records_by_chunk.values()} <= set(range(1, 8))


def test_connected_components_handle_long_chain_and_hub(strained):
    chain = [(item + step, item) for item in range(1, 3000) for step in (0, 1)]
    hub = [(item, -1) for item in range(5000, 8000)]
    edges = make_df(
        strained, "item long, tare long", [*chain, *hub, (-(2**63), 9000), (-1, 9000)]
    )
    groups = find_linked_groups(edges, "item", "tare").drop("item")
    assert to_multiset(groups) == {
        (1, 3000, 2999): 3000,
        (5000, 3000, 1): 3000,
        (-(2**63), 2, 1): 2,
    }


def test_connected_components_are_correct_when_edges_exceed_task_memory_limit(
    strained, monkeypatch
):
    monkeypatch.setattr("depotflow.operators.components._MAX_EDGES_IN_MEMORY", 10_000)
    rng = Random(0)
    edges = [(rng.randrange(60_000), rng.randrange(60_000)) for _ in range(70_000)]
    groups = find_linked_groups(
        make_df(strained, "item long, tare long", edges), "item", "tare"
    )
    expected = {
        (min(items), len(items), len(tares)): len(items)
        for items, tares in connected_components(edges)
    }
    assert to_multiset(groups.drop("item")) == expected


def test_hop_distances_break_ties_by_smallest_source(strained):
    ring = [(item, tare) for item in range(12) for tare in (item, (item + 1) % 12)]
    sources = {3, 9, 99}
    distances = hop_distances(
        make_df(strained, "item long, tare long", [*ring, (50, 50)]),
        make_df(strained, "item long", zip(sources)),
        "item",
        "tare",
    )
    assert to_multiset(distances) == to_multiset(breadth_first_search(ring, sources))


def test_hop_distances_fully_traverse_long_chain_and_random_graph(spark):
    rng = Random(0)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(400)]
    edges += [(item + step, item) for item in range(1000, 1030) for step in (0, 1)]
    sources = {*range(0, 400, 8), 1000}
    distances = hop_distances(
        make_df(spark, "item long, tare long", edges),
        make_df(spark, "item long", zip(sources)),
        "item",
        "tare",
    )
    assert to_multiset(distances) == to_multiset(breadth_first_search(edges, sources))


TRANSITION_SCHEMA = "state string, next_state string, weight long, to_goal boolean"


def test_absorption_probabilities_handle_cycle_and_long_chain(spark):
    cycle = [
        ("a", "b", 1, False),
        ("a", None, 99, True),
        ("b", "a", 1, False),
        ("b", None, 99, False),
    ]
    chain = [(str(n), str(n - 1) if n else None, 1, n == 0) for n in range(600)]
    p_from_a = 0.99 / (1 - 0.01 * 0.01)
    assert to_multiset(
        absorption_probabilities(make_df(spark, TRANSITION_SCHEMA, cycle + chain))
    ) == to_multiset(
        [("a", 100, 0.99, p_from_a), ("b", 100, 0.0, 0.01 * p_from_a)]
        + [(str(n), 1, float(n == 0), 1.0) for n in range(600)]
    )


def test_absorption_probabilities_raise_on_non_absorbing_chain(spark):
    with pytest.raises(RuntimeError, match="have not ended"):
        absorption_probabilities(
            make_df(spark, TRANSITION_SCHEMA, [("a", "a", 1, False)]), max_passes=2
        )


def test_stored_bloom_filter_gives_same_result_with_broadcast_or_shuffle_join(
    strained, tmp_path
):
    blocks = Table(strained, str(tmp_path))
    broadcast_filter = BloomFilter.build(strained.range(0, 100_000, 10), "id", blocks)
    shuffle_filter = BloomFilter(blocks, max_broadcast_blocks=0)
    candidates = strained.range(100_000)

    flagged = {key for key, in to_multiset(broadcast_filter.screen(candidates, "id"))}
    assert set(range(0, 100_000, 10)) <= flagged
    assert len(flagged) < 10_000 + 0.01 * 90_000
    assert to_multiset(shuffle_filter.screen(candidates, "id")) == to_multiset(
        zip(flagged)
    )
    assert "Broadcast" in physical_plan(broadcast_filter.screen(candidates, "id"))
    assert "Broadcast" not in physical_plan(shuffle_filter.screen(candidates, "id"))


def test_context_overrides_parent_label_only_with_enough_examples(spark):
    counts = {("s", 1, "common"): 60, ("s", 2, "rare"): 1, ("s", None, "rare"): 19}
    examples = make_df(
        spark, "state string, block int, why string", Counter(counts).elements()
    )
    unlabeled = make_df(
        spark, "state string, block int", [("s", 2), ("s", None), ("new", 1)]
    )
    assert to_multiset(
        with_most_likely_label(unlabeled, examples, ["state", "block"], "why", 4)
    ) == to_multiset(
        [
            ("s", 2, "common", 3 / 5),
            ("s", None, "rare", 20 / 23),
            ("new", 1, "common", 0.75),
        ]
    )


@pytest.mark.parametrize("n_points", [1, 2, 3, 4, 5])
def test_cluster_count_is_capped_by_distinct_points(spark, n_points):
    points = [
        ([0.0, 0.0],),
        ([0.0, 1e-4],),
        ([1.0, 0.0],),
        ([1.0, 1e-4],),
        ([9.0, 9.0],),
    ]
    df = make_df(spark, "point array<double>", 30 * points[:1] + points[:n_points])
    assert len(to_multiset(assign_clusters(df, "point", 4).select("cluster"))) == min(
        n_points, 4
    )
