"""Tests for packing documents into token sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from depotflow.llm.packing import (
    OpenBins,
    assemble_sequences,
    chunk_documents,
    pack_pieces,
)
from depotflow.llm.queries import VOCABULARY, packed_pieces
from depotflow.llm.tokens import vocabulary_path
from tests.llm.corpus import documents, edge_case_documents, read_test_data_rows
from tests.support import to_multiset, make_df, get_test_data_dir


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_idx, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_idx, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def count_gapless_sequences(rows: list, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_packing_matches_list_based_best_fit(lengths, max_open_bins):
    bins, free_spaces, used_by_bin = OpenBins(20, max_open_bins), [], defaultdict(int)
    for length in lengths:
        best_fit = min((space for space in free_spaces if space >= length), default=20)
        if best_fit < 20:
            free_spaces.remove(best_fit)
        if best_fit > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                best_fit - length,
            ]
        bin_id, offset = bins.place(length)
        assert offset == 20 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


def test_query_packs_all_tokens_with_low_padding_overhead(spark):
    rows = packed_pieces(spark, get_test_data_dir("sf0.01")).collect()
    expected = reference_pieces(
        [(row["doc_id"], row["text"]) for row in read_test_data_rows()], 1024
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        count_gapless_sequences(rows, 1024)
        <= 1.01 * sum(row.length for row in rows) / 1024
    )


def test_packing_preserves_edge_case_rows_across_partitions(strained):
    rows = [
        *edge_case_documents(),
        *((50 + n, " a" * n) for n in (62, 63, 64, 127)),
        *[(7, "same")] * 50,
    ]
    pieces_df = chunk_documents(
        documents(strained, rows), vocabulary_path(VOCABULARY), 2, 64
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS lane"),
        len(rows),
        64,
        open_bins=3,
    )
    results = packed_df.collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        (*piece, 2) for piece in reference_pieces(rows, 64)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_gapless_sequences(results, 64) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in results
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        pack_pieces(
            chunk_documents(documents(spark, []), vocabulary_path(VOCABULARY), 2), 0
        ).count()
        == 0
    )
    with pytest.raises(Exception, match="does not fit"):
        pack_pieces(make_df(spark, "length long", [(1025,)]), 1).collect()
