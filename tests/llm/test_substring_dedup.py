"""Tests for removing substrings duplicated from earlier documents."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from depotflow.llm.bundles import map_and_shuffle
from depotflow.llm.prefix_doubling import find_repeated_spans
from depotflow.llm.queries import deduplicated_substrings
from depotflow.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_test_data_rows,
)
from tests.support import to_multiset, make_df, get_test_data_dir, track_stage_metrics


def reference_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return ``(doc_id, n_bytes, removed, kept)`` rows by indexing all ``width``-byte substrings."""
    texts = [(text or "").encode() for _, text in rows]
    first_doc_ids = {}
    results = []
    for doc_id, text in sorted(
        pair for pair in zip((row[0] for row in rows), texts) if pair[0] is not None
    ):
        for pos in range(len(text) - width + 1):
            first_doc_ids.setdefault(text[pos : pos + width], doc_id)
    for (doc_id, _), text in zip(rows, texts):
        dup_mask = bytearray(len(text))
        for pos in range(len(text) - width + 1):
            if doc_id is not None and first_doc_ids[text[pos : pos + width]] < doc_id:
                dup_mask[pos : pos + width] = b"\x01" * width
        spans = tuple(match.span() for match in re.finditer(b"\x01+", dup_mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(b for b, is_dup in zip(text, dup_mask) if not is_dup),
            )
        )
    return results


def test_query_matches_brute_force_reference(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_test_data_rows()]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in reference_substring_dedup(rows, 50)
    ]
    assert to_multiset(
        deduplicated_substrings(spark, get_test_data_dir("sf0.01"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("width", [16, 50, 65])
def test_handles_boundaries_overlaps_frequent_substrings_and_edge_case_rows(
    strained, width
):
    passage = "".join(random.Random(0).choices("abcdefghij", k=300))
    texts = [passage, *(f"<{passage[n : n + width + n - 1]}>" for n in range(3))]
    texts += [f"-{passage[: width - 1]}", f"{passage[width - 1 : 2 * width - 2]}-"]
    texts += [f"é{passage[100:200]}é", f"©{passage[100:200]}è"]
    texts += [
        f"{generate_text(seed, 5)} {passage} {generate_text(seed + 50, 5)}"
        for seed in range(40)
    ]
    texts += [
        apply_random_edits(generate_text(1, 30_000), 0, 40),
        "z" * 150_000,
        "y" + "z" * 150_000,
    ]
    rows = [
        *edge_case_documents(),
        *enumerate(texts, 100),
        (-9, passage[250:] + passage[:40]),
    ]
    results = remove_repeated_substrings(documents(strained, rows), width).collect()
    results = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in results
    ]
    assert to_multiset(results) == to_multiset(reference_substring_dedup(rows, width))


def test_matches_substrings_frequent_within_or_across_documents(spark):
    passage = generate_text(6, 30)
    texts = [
        "".join(f"{n} {passage}" for n in range(100)),
        *(f"{n}{passage}{n}" for n in range(900)),
    ]
    rows = [
        *enumerate(texts),
        (-1, "".join(f"{n} {generate_text(7, 30)}" for n in range(100))),
        (1000, generate_text(7, 30)),
    ]
    result_df = remove_repeated_substrings(documents(spark, rows)).select(
        "doc_id", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, kept_bytes)
        for doc_id, *_, kept_bytes in reference_substring_dedup(rows, 50)
    )


def test_prefix_doubling_matches_reference_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.randrange(40), "".join(rng.choices("ab", [7, 1], k=rng.randint(1, 120))))
        for _ in range(60)
    ]
    regions = [(i, doc_id, 0, text.encode()) for i, (doc_id, text) in enumerate(rows)]
    regions = make_df(
        spark, "text_no long, doc_id long, start long, bytes binary", regions
    )
    actual = find_repeated_spans(regions.repartition(2), 37, block_bytes=200).collect()
    expected = [
        (i, *span)
        for i, row in enumerate(reference_substring_dedup(rows, 37))
        for span in row[2]
    ]
    actual, expected = (
        {(i, pos) for i, start, end in spans for pos in range(start, end)}
        for spans in (actual, expected)
    )
    assert actual == expected != set()


def test_ranks_block_local_duplicates_without_shuffling_them(spark):
    texts = [
        random.Random(seed).randbytes(4000) for seed in range(20) for _ in range(2)
    ]
    regions = [
        (i, i, 0, text) for i, text in enumerate([*texts, texts[0][100:160], b"", b"x"])
    ]
    regions = make_df(
        spark, "text_no long, doc_id long, start long, bytes binary", regions
    )
    with track_stage_metrics(spark) as metrics:
        actual = to_multiset(
            find_repeated_spans(regions.coalesce(1), 50, block_bytes=8000)
        )
    assert actual == to_multiset(
        [*((i, 0, 4000) for i in range(1, 40, 2)), (40, 0, 60)]
    )
    assert metrics["shuffle_bytes"] < 5 * sum(map(len, texts))


def test_finds_duplicate_whose_halves_occur_earlier_in_block(spark):
    text = random.Random(0).randbytes(50)
    filler = random.Random(1).randbytes(100)
    texts = [text[25:] + filler + text[:25], text, text]
    regions = [(i, i, 0, content) for i, content in enumerate(texts)]
    regions = make_df(
        spark, "text_no long, doc_id long, start long, bytes binary", regions
    )
    assert to_multiset(
        find_repeated_spans(regions.coalesce(1), 50, block_bytes=200)
    ) == to_multiset([(2, 0, 50)])


def test_int_keys_halve_shuffle_size_and_partition_by_full_key(spark):
    def generate_hashes(_):
        keys = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, 20_000)
        yield pa.record_batch({"key": keys})

    tasks_df = spark.range(2, numPartitions=2)
    with track_stage_metrics(spark) as long_key_metrics:
        expected = map_and_shuffle(tasks_df, generate_hashes, ["key"]).toArrow()
    with track_stage_metrics(spark) as int_key_metrics:
        actual = map_and_shuffle(
            tasks_df, generate_hashes, ["key"], int_keys=True
        ).toArrow()
    assert to_multiset(actual) == to_multiset(expected.cast(actual.schema, safe=False))
    assert int_key_metrics["shuffle_bytes"] < 0.55 * long_key_metrics["shuffle_bytes"]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).count() == 0
