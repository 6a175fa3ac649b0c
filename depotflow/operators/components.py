"""Connected components over ``(member, link)`` pairs, where members sharing a link are adjacent.

A link's members are never expanded pairwise, so cost stays linear even for a link with millions of
members. Each step is materialized to shared storage, which keeps query plans short and limits
recomputation after an executor failure to that step.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.operators.skew import (
    find_hot_keys,
    null_safe_isin,
    salted_join,
    estimate_task_count,
)
from depotflow.sources.scratch import materialize

_MAX_EDGES_IN_MEMORY = 2_000_000


def find_linked_groups(pairs: DataFrame, member_col: str, link_col: str) -> DataFrame:
    """Group members that are transitively connected by shared links.

    Returns ``member_col``, ``group_id`` (the group's smallest member), ``n_members`` and
    ``n_links`` for each member.
    """
    pairs = pairs.select(F.col(member_col).alias("node"), link_col)
    representatives = materialize(
        pairs.groupBy(link_col).agg(F.min("node").alias("other")), "anchors"
    )
    edges = salted_join(pairs, representatives, link_col).select("node", "other")
    labels = materialize(connected_components(edges), "components")
    link_counts = representatives.groupBy(F.col("other").alias("node")).count()
    groups = (
        labels.join(link_counts, "node", "left")
        .groupBy("label")
        .agg(
            F.min("node").alias("group_id"),
            F.count("*").alias("n_members"),
            F.sum("count").alias("n_links"),
        )
    )
    return salted_join(labels, groups, "label").select(
        F.col("node").alias(member_col), "group_id", "n_members", "n_links"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for each endpoint of the ``node, other`` edges, labelled by component.

    In each iteration, a task receives the edges incident to its nodes and computes their local
    components. A node in several local components links them, and these links become the next
    iteration's edges. Each local component is labelled by its first node in a random order that
    changes every iteration, so the graph is expected to shrink by a constant factor each time, even
    for one long path (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_mappings = []
    for seed in count():
        edges = materialize(edges.distinct(), "edges")
        n_edges = edges.count()
        if n_edges == 0:
            break
        local_components = _partition_edges_by_node(edges, n_edges, seed).mapInArrow(
            _make_component_finder(seed), "node long, piece long"
        )
        # A node appears once per task that processed it, regardless of its degree.
        node_window = Window.partitionBy("node").orderBy("piece")
        window_cols = {
            "label": F.min("piece").over(node_window),
            "turn": F.row_number().over(node_window),
        }
        local_components = materialize(
            local_components.withColumns(window_cols), "pieces"
        )
        label_mappings.append(
            local_components.where(F.col("turn") == 1).select("node", "label")
        )
        overlaps = local_components.where(F.col("piece") != F.col("label"))
        edges = overlaps.select("piece", "label").toDF("node", "other")

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = salted_join(
            mapping, labels.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _partition_edges_by_node(edges: DataFrame, n_edges: int, seed: int) -> DataFrame:
    """Emit each edge in both directions and partition by source node, salting high-degree nodes."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    n_partitions = estimate_task_count(edges.sparkSession, 2 * n_edges)
    hot_nodes = (
        set(find_hot_keys(symmetric_edges, "node")) if n_partitions > 1 else set()
    )
    salt = F.when(null_safe_isin(F.col("node"), hot_nodes), F.col("other"))
    partitioned = symmetric_edges.repartition(
        n_partitions, F.xxhash64(F.lit(seed), "node", salt)
    )
    return partitioned.sortWithinPartitions("node")


def _make_component_finder(
    seed: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function that computes a partition's local components.

    The function is self-contained, so executors do not need this package installed.
    """
    multiplier = np.random.default_rng(seed).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    max_edges = _MAX_EDGES_IN_MEMORY

    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        # Multiplication by an odd number and xorshift are both bijective, so ranks never collide.
        ranks = endpoints.astype(np.uint64) * multiplier
        ranks = (ranks ^ (ranks >> np.uint64(32))) * multiplier
        _, first_idx, inverse = np.unique(ranks, return_index=True, return_inverse=True)
        nodes, (src, dst) = endpoints[first_idx], inverse.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (is_unmerged := src != dst).any():
            src, dst = src[is_unmerged], dst[is_unmerged]
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            src, dst = parent[src], parent[dst]
        return pa.record_batch([nodes, nodes[parent]], names=["node", "piece"])

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield union_find(buffer)
                buffer = []
        if buffer:
            yield union_find(buffer)

    return find_local_components
