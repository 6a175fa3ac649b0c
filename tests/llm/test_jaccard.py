"""Tests for the Jaccard similarity join and its signature trees."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depotflow.llm import jaccard
from depotflow.llm.jaccard import jaccard_groups
from depotflow.llm.queries import near_duplicate_groups
from depotflow.llm.signature_trees import build_signature_tree, find_similar_pairs
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    split_words,
    read_test_data_rows,
)
from tests.support import to_multiset, get_test_data_dir


def reference_groups(
    rows: list[tuple], width: int = 5, percent: int = 80
) -> list[tuple]:
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    adjacency = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        adjacency.append(
            {
                j
                for j, n in overlaps.items()
                if 100 * n >= percent * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )
    groups = []
    for i, (doc_id, _) in enumerate(rows):
        visited = frontier = {i}
        while frontier := set().union(*(adjacency[j] for j in frontier)) - visited:
            visited = visited | frontier
        member_ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        groups.append(
            (
                doc_id,
                len(shingle_sets[i]),
                min(member_ids, default=None),
                len(adjacency[i]),
            )
        )
    return groups


bitmaps = st.lists(st.integers(1, 2**7 - 1), min_size=1, max_size=40)


@given(bitmaps, bitmaps, st.integers(1, 100))
def test_dual_tree_traversal_matches_brute_force(left_bitmaps, right_bitmaps, percent):
    def build_tree(signatures):
        return build_signature_tree(
            np.array(signatures, np.uint64)[:, None],
            np.array([s.bit_count() for s in signatures]),
        )

    def get_actual_pairs(left, right):
        return sorted(
            pair
            for batch in find_similar_pairs(left, right, percent)
            for pair in zip(*batch)
        )

    def get_expected_pairs(left, right):
        pairs = [(i, a, j, b) for i, a in enumerate(left) for j, b in enumerate(right)]
        return [
            (i, j)
            for i, a, j, b in pairs
            if 100 * (a & b).bit_count() >= percent * (a | b).bit_count()
        ]

    left_tree = build_tree(left_bitmaps)
    assert get_actual_pairs(left_tree, build_tree(right_bitmaps)) == get_expected_pairs(
        left_bitmaps, right_bitmaps
    )
    assert get_actual_pairs(left_tree, left_tree) == [
        (i, j) for i, j in get_expected_pairs(left_bitmaps, left_bitmaps) if i < j
    ]


def test_query_matches_all_pairs_reference(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_test_data_rows()]
    assert to_multiset(
        near_duplicate_groups(spark, get_test_data_dir("sf0.01"))
    ) == to_multiset(reference_groups(rows))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 50)])
def test_finds_all_links_for_large_groups_chains_ties_and_edge_cases(
    strained, width, percent
):
    words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(generate_text(4, 150), seed, seed % 6) for seed in range(150)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(words[320 : 320 + n]) for n in (54, 44, 35)]
    texts += [
        f"{generate_text(5, 40)} {generate_text(seed, seed % 12)}" for seed in range(30)
    ]
    texts += [apply_random_edits(generate_text(1, 30_000), 0, 300)]
    rows = [*edge_case_documents(), *enumerate(texts, 100)]
    groups_df = jaccard_groups(
        documents(strained, rows), width, percent, block_texts=16
    )
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(
        reference_groups(rows, width, percent)
    )


def generate_templated_texts(
    template: str, n_unique_words: int, n_texts: int
) -> list[str]:
    prefix = f"{template[:9]}-{n_unique_words}".replace(" ", "-")
    return [
        " ".join(
            [
                template,
                *(
                    f"{prefix}-{text_idx}-{word_idx}"
                    for word_idx in range(n_unique_words)
                ),
            ]
        )
        for text_idx in range(n_texts)
    ]


def test_templated_texts_preserve_internal_and_external_links(strained):
    linked_template, hub_template, unlinked_template = (
        generate_text(seed, 84) for seed in (21, 22, 23)
    )
    texts = (
        generate_templated_texts(linked_template, 1, 40)
        + generate_templated_texts(linked_template, 10, 5)
        + generate_templated_texts(linked_template, 11, 5)
    )
    texts += [hub_template, *generate_templated_texts(hub_template, 15, 6)]
    texts += generate_templated_texts(unlinked_template, 15, 6)
    rows = list(enumerate(texts + texts[::7]))
    groups_df = jaccard_groups(documents(strained, rows), block_texts=2)
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(reference_groups(rows))


@pytest.mark.parametrize("count_links", [True, False])
def test_dense_clusters_preserve_internal_and_external_links(strained, count_links):
    text_a = generate_text(4, 150)
    text_b = generate_text(8, 150)
    texts = [apply_random_edits(text_a, seed, seed % 6) for seed in range(150)]
    # Two large clusters connected only by a chain of blended texts, plus a disconnected third.
    texts += [apply_random_edits(text_b, seed, 1 + seed % 2) for seed in range(80)]
    texts += [
        " ".join(text_a.split()[n:] + text_b.split()[:n]) for n in range(0, 151, 10)
    ]
    texts += [apply_random_edits(generate_text(9, 150), seed, 1) for seed in range(80)]
    rows = [*edge_case_documents(), *enumerate(texts + texts[::9], 100)]
    groups_df = jaccard_groups(
        documents(strained, rows), block_texts=8, count_links=count_links
    )
    expected = [row if count_links else row[:-1] for row in reference_groups(rows)]
    assert to_multiset(groups_df.drop("row_key")) == to_multiset(expected)


@pytest.mark.parametrize("count_links", [True, False])
def test_tile_count_of_large_group_is_linear_in_block_count(
    spark, monkeypatch, count_links
):
    tile_counts, original_links = [], jaccard._links

    def links_spy(blocks, tiles, percent):
        tile_counts.append(tiles.count())
        return original_links(blocks, tiles, percent)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    rows = [
        (seed, apply_random_edits(generate_text(4, 300), seed, 2))
        for seed in range(640)
    ]
    groups_df = jaccard_groups(
        documents(spark, rows), block_texts=16, count_links=count_links
    )
    assert {row[2:-1] for row in groups_df.collect()} == {
        (0, len(rows) - 1) if count_links else (0,)
    }
    assert sum(tile_counts) <= 2 * len(rows) / 16


@pytest.mark.parametrize("count_links", [True, False])
def test_empty_table_has_no_groups(spark, count_links):
    assert jaccard_groups(documents(spark, []), count_links=count_links).count() == 0
