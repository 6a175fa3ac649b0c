"""Breadth-first search over a bipartite graph of ``(member, link)`` edges.

Members that share a link are one hop apart. Each hop joins members to links and then links to
members, which avoids a pairwise self-join of each link's members. Each level is written to shared
scratch storage to truncate lineage, so losing an executor recomputes at most that level.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.skew import HotKeys, find_hot_keys, salted_join
from depotflow.sources.scratch import materialize, scratch_path

_HOPS_BETWEEN_TRIMS = 4


def hop_distances(
    edges: DataFrame, sources: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Run a multi-source BFS to find every member reachable from ``sources``.

    Returns ``member_col``, the minimum ``hops`` and the smallest ``source`` at that distance.

    Each hop scans the remaining edges. Edges of already expanded members are pruned every few
    hops, which also removes the links that have been traversed.
    """
    edges = materialize(
        edges.select(member_col, link_col).toDF("node", "link").distinct(), "pairs"
    )
    hot_keys = {name: find_hot_keys(edges, name) for name in edges.columns}
    levels_dir = scratch_path(edges.sparkSession, "hops")
    reader = edges.sparkSession.read.schema("node long, hops int, source long")
    discovered = (
        sources.select(member_col, member_col).toDF("node", "source").distinct()
    )
    prev_frontier = None
    for hops in count():
        discovered.withColumn("hops", F.lit(hops)).write.parquet(
            f"{levels_dir}/level-{hops}"
        )
        frontier = reader.parquet(f"{levels_dir}/level-{hops}")
        if frontier.isEmpty():
            break
        if hops and hops % _HOPS_BETWEEN_TRIMS == 0:
            paths = [
                f"{levels_dir}/level-{n}"
                for n in range(hops - _HOPS_BETWEEN_TRIMS, hops)
            ]
            remaining = salted_join(
                edges, reader.parquet(*paths), "node", "left_anti", hot_keys["node"]
            )
            edges = materialize(remaining, "pairs")
        # Materialize for accurate size statistics: broadcasting a small frontier avoids an edge shuffle.
        links = materialize(
            _expand_frontier(edges, frontier, "node", "link", hot_keys["node"]), "links"
        )
        # The graph is undirected, so any visited neighbour must be in the last two levels.
        visited = frontier if prev_frontier is None else frontier.union(prev_frontier)
        discovered = _expand_frontier(
            edges, links, "link", "node", hot_keys["link"]
        ).join(visited, "node", "left_anti")
        prev_frontier = frontier
    return reader.parquet(f"{levels_dir}/*").withColumnRenamed("node", member_col)


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame, src_col: str, dst_col: str, hot_keys: HotKeys
) -> DataFrame:
    joined = salted_join(edges, frontier, src_col, hot=hot_keys)
    return joined.groupBy(dst_col).agg(F.min("source").alias("source"))
