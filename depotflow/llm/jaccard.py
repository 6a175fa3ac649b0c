"""Group near-duplicate texts using an exact Jaccard similarity self-join on word shingles.

Similar pairs (links) are found by ``signature_trees``. A single tree for the whole corpus would
have saturated bitmaps and be too large for one task, so Spark builds one tree per block:

1. Deduplicate the texts and filter out those with too many unique shingles to have a link.
2. Pick one representative for equivalent sets, which differ only in shingles no other text has.
3. Partition the remaining sets into size-limited blocks of likely matches.
4. Compare two blocks only if they pass the size and prefix filters: their size ranges must be
   compatible, and they must share a prefix shingle (one of a set's rarest), as all linked sets do.

No step introduces false negatives. A very large group of near duplicates is split across many
blocks, and each task returns link counts and local connected components rather than pairs.

Links within a cluster (the ``crowd`` column) are resolved up front, so its blocks are not compared
with each other. When counting links, a cluster is a clique: texts so close to a common core that
every pair must link. When only the groups are needed, it is a connected component found by
comparing each block with just the next one.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    HASH_MULTIPLIER,
    Utf8Buffer,
    mix_hash,
    factorize_values,
    counts_to_offsets,
    counts_to_group_ids,
    text_slices,
)
from depotflow.llm.corpus import (
    annotate,
    deduplicate_texts,
    row_key,
    materialize,
    materialize_temporarily,
    text_key,
)
from depotflow.llm.signature_trees import build_signature_tree, find_similar_pairs
from depotflow.operators.components import connected_components
from depotflow.operators.skew import salted_join

# Prefilter sampling rate, as a multiple of the fraction of unique shingles a linked text may have.
_PREFILTER_MARGIN = 1.5
_BLOCK_SHINGLES = 1 << 18
_POSTINGS_PER_SLICE = 100_000
# With fewer blocks, comparing all pairs costs no more than clustering them first.
_MIN_CLUSTER_PARTS = 6


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_texts: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, n_links, row_key`` for each ``doc_id, text`` row.

    Each text is represented by its distinct shingles of ``width`` words, with A-Z lowercased; a
    shorter text is a single shingle. Two rows link if their Jaccard similarity is at least
    ``percent`` percent. ``n_links`` counts the other rows that a row links to, and ``component_id``
    is the minimum id in its connected component. With ``count_links=False`` the groups are the same
    but ``n_links`` is omitted, which saves most of the work on very large, loosely linked groups.

    Null or blank texts have no shingles and no links. Duplicate rows link to each other like any
    identical texts. Rows with a null id can link but never supply the ``component_id``. Other
    columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be from 1 to 100 percent")

    def count_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [np.bincount(_hash_shingles(texts, width)[0], minlength=len(texts))]

    with materialize_temporarily(
        annotate(deduplicate_texts(docs), count_shingles, "size long"), "texts"
    ) as texts:
        text_metadata = materialize(texts.drop("text"), "text-keys")
        with materialize_temporarily(
            _prefilter_candidates(texts, width, percent), "suspects"
        ) as candidates:
            sets = _build_shared_shingle_sets(candidates, width, percent)
    equivalent_sets = materialize(_find_equivalent_sets(sets, percent), "twins")
    links = _run_similarity_join(
        _select_representatives(sets, equivalent_sets),
        percent,
        block_texts,
        count_links,
    )
    links = links.union(
        materialize(_expand_equivalent_links(equivalent_sets, links), "twin-links")
    )
    groups = materialize(_assign_components(text_metadata, links), "groups")
    doc_keys = materialize(
        docs.select("doc_id", text_key().alias("text_key")), "row-keys"
    )
    has_words = F.col("size") > 0
    result = salted_join(doc_keys, groups, "text_key").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("n_links")).otherwise(0).alias("n_links"),
        row_key(F.col("text_key")).alias("row_key"),
    )
    return result if count_links else result.drop("n_links")


def _hash_shingles(chunk: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct shingles."""
    words = Utf8Buffer(pc.ascii_lower(chunk)).words()
    hashes = words.hashes()
    remaining = words.remaining()
    is_start = remaining >= width
    is_start[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    shingles = hashes.copy()
    for offset in range(1, width):
        shingles *= HASH_MULTIPLIER
        shingles[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
    rows = words.rows[is_start]
    shingles = mix_hash(shingles[is_start])
    is_first = factorize_values(shingles + mix_hash(np.arange(len(chunk)))[rows])[1]
    return rows[is_first], shingles[is_first]


def _build_postings(texts: DataFrame, width: int, fraction: float = 1.0) -> DataFrame:
    """Return ``shingle, text_no`` for shingles in the lowest ``fraction`` of the hash range."""
    max_hash = np.uint64(min(ceil(fraction * 2**64), 2**64 - 1))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                rows, shingles = _hash_shingles(batch["text"][chunk], width)
                in_sample = shingles <= max_hash
                text_ids = batch["text_no"][chunk].to_numpy()
                columns = [
                    shingles[in_sample].view(np.int64),
                    text_ids[rows[in_sample]],
                ]
                yield pa.record_batch(columns, names=["shingle", "text_no"])

    return texts.select("text_no", "text").mapInArrow(
        emit_postings, "shingle long, text_no long"
    )


def _max_missing_shingles(percent: int) -> Column:
    """Return how many of a set's ``size`` shingles can be missing from a set it links to."""
    return F.expr(f"size * {100 - percent} div 100")


def _prefilter_candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Filter out texts with too many unique shingles to reach the similarity threshold.

    For most texts, sampling part of the hash range finds enough shingles that occur in no other
    text to rule out any link.
    """
    counts = (
        _build_postings(texts, width, _PREFILTER_MARGIN * (100 - percent) / 100)
        .groupBy("shingle")
        .agg(F.count("*").alias("n_texts"), F.min("text_no").alias("text_no"))
    )
    unique_counts = (
        counts.where("n_texts = 1").groupBy("text_no").agg(F.count("*").alias("n_own"))
    )
    is_candidate = F.coalesce("n_own", F.lit(0)) <= _max_missing_shingles(percent)
    return (
        texts.join(unique_counts, "text_no", "left").where(is_candidate).drop("n_own")
    )


def _build_shared_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Collect the ``shingles`` each candidate text shares with any other text, rarest first.

    The first ``n_prefix`` shingles form its prefix. ``leader`` is the blocking key: the lowest
    ``text_no`` containing any shingle from the rarer half, which near duplicates tend to share.
    Texts with the same size and ``shingles`` have the same ``twin_key``.
    """
    postings = _build_postings(texts, width)
    counts = postings.groupBy("shingle").agg(
        F.count("*").alias("n_texts"), F.min("text_no").alias("leader")
    )
    with materialize_temporarily(
        counts.where("n_texts > 1"), "shingle-counts"
    ) as shared_shingles:
        n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        frequent_shingles = shared_shingles.where(
            F.col("n_texts") > _POSTINGS_PER_SLICE
        ).orderBy(F.desc("n_texts"))
        salt_counts = {
            row.shingle: min(ceil(row.n_texts / _POSTINGS_PER_SLICE), n_partitions)
            for row in frequent_shingles.take(4 * n_partitions)
        }
        ranked = F.sort_array(F.collect_list(F.struct("n_texts", "shingle", "leader")))
        # A text's postings are spread over all partitions, so map-side aggregation would not help.
        postings_by_text = salted_join(
            postings, shared_shingles, "shingle", hot=salt_counts
        ).repartition("text_no")
        n_prefix = (
            _max_missing_shingles(percent) + 1 - (F.col("size") - F.size("ranked"))
        ).cast("int")
        half_size = F.ceil(F.size("ranked") / 2).cast("int")
        sets = (
            postings_by_text.groupBy("text_no")
            .agg(ranked.alias("ranked"))
            .join(texts.select("text_no", "size", "n_rows"), "text_no")
            .where(n_prefix > 0)
            .select(
                "text_no",
                "size",
                "n_rows",
                F.size("ranked").cast("long").alias("n_shared"),
                n_prefix.alias("n_prefix"),
                F.array_min(F.slice("ranked.leader", 1, half_size)).alias("leader"),
                F.col("ranked.shingle").alias("shingles"),
            )
        )
        equivalence_key = F.concat_ws(":", "leader", "size", F.xxhash64("shingles"))
        return materialize(sets.withColumn("twin_key", equivalence_key), "sets")


def _find_equivalent_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``text_no, first_twin, twin_rows, n_inner`` for texts with equivalent shingle sets.

    Equivalent texts, such as pages generated from one template, are equally similar to any other
    text. ``first_twin`` is the representative of the equivalence class and ``twin_rows`` its total
    row count. Either all members link to each other or none do; ``n_inner`` counts those links.
    """
    members_link = F.expr(f"100 * n_shared >= {percent} * (2 * size - n_shared)")
    equivalence_classes = sets.groupBy("twin_key").agg(
        F.min("text_no").alias("first_twin"),
        F.sum("n_rows").alias("twin_rows"),
        F.count("*").alias("n_twins"),
    )
    n_internal_links = F.when(
        members_link, F.col("twin_rows") - F.col("n_rows")
    ).otherwise(0)
    members = salted_join(
        sets.drop("shingles"), equivalence_classes.where("n_twins > 1"), "twin_key"
    )
    return members.select(
        "text_no", "first_twin", "twin_rows", n_internal_links.alias("n_inner")
    )


def _select_representatives(sets: DataFrame, equivalent_sets: DataFrame) -> DataFrame:
    """Keep one set per equivalence class, with ``n_rows`` summed over the class."""
    representatives = sets.join(equivalent_sets, "text_no", "left").where(
        "first_twin IS NULL OR first_twin = text_no"
    )
    weighted_sets = representatives.withColumn(
        "n_rows", F.coalesce("twin_rows", "n_rows")
    )
    return weighted_sets.select(sets.drop("twin_key", "n_shared").columns)


def _expand_equivalent_links(equivalent_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return the link counts missing from ``links`` because only representatives were compared.

    These cover links within each equivalence class and links inherited from its representative.
    """
    totals = links.groupBy("text_no").agg(F.sum("n_links")).toDF("first_twin", "total")
    n_external_links = F.when(F.col("text_no") != F.col("first_twin"), F.col("total"))
    n_links = F.col("n_inner") + F.coalesce(n_external_links, F.lit(0))
    linked_members = salted_join(equivalent_sets, totals, "first_twin", "left").where(
        n_links > 0
    )
    return linked_members.select(
        "text_no", F.col("first_twin").alias("piece"), n_links.alias("n_links")
    )


def _run_similarity_join(
    sets: DataFrame, percent: int, block_texts: int, count_links: bool
) -> DataFrame:
    """Return ``text_no, piece, n_links``. Summed counts are only accurate with ``count_links``."""
    partition_plan = _plan_partitions(sets, block_texts)
    large_groups = materialize(
        partition_plan.where(F.col("n_parts") >= _MIN_CLUSTER_PARTS), "large-leaders"
    )
    if large_groups.isEmpty():
        with materialize_temporarily(
            _assign_blocks(sets, partition_plan), "blocks"
        ) as blocks:
            return _links(
                blocks, _find_block_pairs(_build_prefix_index(blocks), percent), percent
            )

    with materialize_temporarily(
        _assign_blocks(sets, large_groups), "blocks"
    ) as blocks:
        clusters = (
            _find_cliques(blocks, percent)
            if count_links
            else _find_chained_clusters(blocks, percent, block_texts)
        )
        clusters = materialize(clusters, "crowds")
    # ``text_no`` is never negative, so a negative key gives each cluster its own blocks.
    blocking_key = F.coalesce(-1 - F.col("crowd"), "leader")
    sets = sets.join(clusters, "text_no", "left").withColumn("leader", blocking_key)
    with (
        materialize_temporarily(
            _assign_blocks(sets, _plan_partitions(sets, block_texts)), "blocks"
        ) as blocks,
        materialize_temporarily(
            _build_prefix_index(blocks, "crowd"), "roots"
        ) as prefix_index,
    ):
        tiles = _find_block_pairs(prefix_index.where("crowd IS NULL"), percent).union(
            _find_cluster_block_pairs(prefix_index, percent)
        )
        return _links(blocks, tiles, percent).union(clusters)


def _find_cliques(blocks: DataFrame, percent: int) -> DataFrame:
    """Return ``text_no, crowd, n_links`` for texts guaranteed to form a clique, per blocking key.

    The core is the set of shingles found in most of the key's texts, so it is at most twice their
    average size. Two sets containing a and b of its n shingles share at least a + b - n.
    """
    postings = blocks.select(
        "leader", "n_texts", F.explode("shingles").alias("shingle")
    )
    majority_shingles = (
        postings.groupBy(postings.columns).count().where("2 * count > n_texts")
    )
    cores = materialize(
        majority_shingles.groupBy("leader").agg(
            F.collect_list("shingle").alias("core")
        ),
        "cores",
    )
    core_overlap = F.size(F.array_intersect("shingles", "core")).cast("long")
    is_near_core = (100 + percent) * (
        2 * core_overlap - F.size("core")
    ) >= 2 * percent * F.col("size")
    near_core_sets = salted_join(blocks, cores, "leader").where(is_near_core)
    members = materialize(
        near_core_sets.select("text_no", "leader", "n_rows"), "cliques"
    )
    totals = members.groupBy("leader").agg(
        F.min("text_no").alias("crowd"), F.sum("n_rows").alias("total")
    )
    linked_members = salted_join(members, totals, "leader").where("total > n_rows")
    return linked_members.selectExpr("text_no", "crowd", "total - n_rows AS n_links")


def _find_chained_clusters(
    blocks: DataFrame, percent: int, block_texts: int
) -> DataFrame:
    """Link adjacent blocks and return ``text_no, crowd, n_links`` for clusters exceeding a block."""
    adjacent_pair = F.array("block", _block(F.col("part") + 1)).alias("tile")
    links = _links(blocks, blocks.select(adjacent_pair).distinct(), percent)
    labels = connected_components(
        links.select("text_no", "piece").toDF("node", "other")
    )
    labeled_texts = labels.toDF("text_no", "leader").join(
        blocks.select("text_no", "size"), "text_no"
    )
    labeled_texts = materialize(labeled_texts, "chains")
    members = salted_join(
        labeled_texts,
        _plan_partitions(labeled_texts, block_texts).where("n_parts > 1"),
        "leader",
    )
    return members.selectExpr("text_no", "leader AS crowd", "1L AS n_links")


def _plan_partitions(sets: DataFrame, block_texts: int) -> DataFrame:
    """Compute ``n_texts`` per ``leader`` and the ``n_parts`` its text and shingle counts need."""
    n_parts = F.ceil(
        F.greatest(F.count("*") / block_texts, F.sum("size") / _BLOCK_SHINGLES)
    )
    return sets.groupBy("leader").agg(
        F.count("*").alias("n_texts"), n_parts.alias("n_parts")
    )


def _assign_blocks(sets: DataFrame, partition_plan: DataFrame) -> DataFrame:
    """Hash-partition the texts of each ``leader`` in the plan, adding ``part`` and ``block``."""
    part = F.pmod(F.xxhash64("text_no"), F.col("n_parts"))
    return salted_join(sets, partition_plan, "leader").withColumns(
        {"part": part, "block": _block(part)}
    )


def _block(part: Column) -> Column:
    return F.xxhash64("leader", part)


def _build_prefix_index(blocks: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate ``n_texts`` and the range of set sizes per ``block`` and prefix ``shingle``."""
    shingle = F.explode(F.slice("shingles", 1, "n_prefix")).alias("shingle")
    prefixes = blocks.select("block", "size", *extra_cols, shingle)
    return prefixes.groupBy("shingle", "block", *extra_cols).agg(
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        F.count("*").alias("n_texts"),
    )


def _find_block_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Return block pairs (``tile``), including self-pairs, that pass the prefix and size filters."""
    pairs = prefix_index.alias("one").join(prefix_index.alias("other"), "shingle")
    is_canonical_pair = (
        "one.block < other.block OR one.block = other.block AND one.n_texts > 1"
    )
    return _apply_size_filter(pairs.where(is_canonical_pair), percent)


def _find_cluster_block_pairs(prefix_index: DataFrame, percent: int) -> DataFrame:
    """Pair each cluster's blocks with blocks outside it, without generating intra-cluster pairs."""
    cluster_prefixes = prefix_index.where("crowd IS NOT NULL").withColumnRenamed(
        "crowd", "faced"
    )
    matching_prefixes = prefix_index.join(
        cluster_prefixes.select("shingle", "faced").distinct(), "shingle"
    )
    external_prefixes = matching_prefixes.where("crowd IS NULL OR crowd < faced")
    return _apply_size_filter(
        external_prefixes.alias("one").join(
            cluster_prefixes.alias("other"), ["shingle", "faced"]
        ),
        percent,
    )


def _apply_size_filter(pairs: DataFrame, percent: int) -> DataFrame:
    size_filter = f"100 * least(one.most, other.most) >= {percent} * greatest(one.least, other.least)"
    block_pair = F.array_distinct(F.array("one.block", "other.block")).alias("tile")
    return pairs.where(size_filter).select(block_pair).distinct()


def _links(blocks: DataFrame, tiles: DataFrame, percent: int) -> DataFrame:
    """Compare each block pair in ``tiles`` and return ``text_no, piece, n_links``."""
    members = blocks.select("block", "text_no", "size", "n_rows", "shingles")
    links = (
        members.join(tiles.withColumn("block", F.explode("tile")), "block")
        .groupBy("tile")
        .applyInArrow(
            lambda block_pair: _link_block_pair(block_pair, percent),
            "text_no long, piece long, n_links long",
        )
    )
    return materialize(links, "links")


def _assign_components(text_metadata: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``text_key, size, component_id, n_links`` for every distinct text."""
    edges = links.select("text_no", "piece").toDF("node", "other")
    labels = connected_components(edges).toDF("text_no", "label")
    totals = links.groupBy("text_no").agg(F.sum("n_links").alias("n_links"))
    linked_texts = labels.join(totals, "text_no").join(
        text_metadata.select("text_no", "doc_id"), "text_no"
    )
    linked_texts = materialize(linked_texts, "linked-texts")
    component_ids = linked_texts.groupBy("label").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = salted_join(linked_texts.drop("doc_id"), component_ids, "label")
    return text_metadata.join(assignments, "text_no", "left").select(
        "text_key",
        "size",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"),
    )


def _link_block_pair(block_pair: pa.Table, percent: int) -> pa.Table:
    """Return the link count and local component id (``piece``) per linked text in a block pair."""
    shingle_lists = block_pair["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy()
    lengths = shingle_lists.value_lengths().to_numpy()
    text_ids, sizes, weights = (
        block_pair[name].to_numpy() for name in ("text_no", "size", "n_rows")
    )
    blocks = block_pair["block"].to_numpy()
    rows = counts_to_group_ids(lengths)
    is_left = blocks == blocks.min()
    is_right = blocks == blocks.max()

    tokens = factorize_values(shingles)[0]
    left_count = np.bincount(tokens, is_left[rows])
    right_count = np.bincount(tokens, is_right[rows])
    is_shared = (left_count > 0) & (right_count > 0) & (np.bincount(tokens) > 1)
    rows = rows[is_shared[tokens]]
    bits = (np.cumsum(is_shared) - 1)[tokens[is_shared[tokens]]]
    bitmaps = np.zeros((len(block_pair), is_shared.sum() // 64 + 1), np.int64)
    np.add.at(bitmaps.ravel(), rows * bitmaps.shape[1] + bits // 64, 1 << bits % 64)

    # Sort by MinHash, since sets with the same minimum hash are likely to be similar.
    order = np.lexsort(
        [sizes, np.minimum.reduceat(shingles, counts_to_offsets(lengths)[:-1])]
    )
    left_rows = order[is_left[order]]
    right_rows = order[is_right[order]]
    bitmaps = bitmaps.view(np.uint64)
    left_tree = build_signature_tree(bitmaps[left_rows], sizes[left_rows])
    right_tree = (
        left_tree
        if is_left.all()
        else build_signature_tree(bitmaps[right_rows], sizes[right_rows])
    )
    n_links = np.zeros(len(block_pair), np.int64)
    components = np.arange(len(block_pair))
    for nodes, others in find_similar_pairs(left_tree, right_tree, percent):
        nodes = left_rows[nodes]
        others = right_rows[others]
        np.add.at(n_links, nodes, weights[others])
        np.add.at(n_links, others, weights[nodes])
        components = _merge_components(components, nodes, others)
    result = pa.table(
        {"text_no": text_ids, "piece": text_ids[components], "n_links": n_links}
    )
    return result.filter(n_links > 0)


def _merge_components(
    components: np.ndarray, nodes: np.ndarray, others: np.ndarray
) -> np.ndarray:
    while ((nodes := components[nodes]) != (others := components[others])).any():
        np.minimum.at(components, np.maximum(nodes, others), np.minimum(nodes, others))
        while (components != components[components]).any():
            components = components[components]
    return components
