"""Tests for tokenization and per-document token counts in flat token files."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from depotflow.llm.queries import VOCABULARY
from depotflow.llm.token_files import TokenFormat, count_tokens, write_token_files
from depotflow.llm.tokens import tokenize, vocabulary_path
from tests.llm.corpus import documents, edge_case_documents
from tests.support import to_multiset


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    characters = [
        chr(code_point) for code_point in [*range(0x3100), *range(0x1F300, 0x1F400)]
    ]
    texts = [
        "".join(f"a{char}'s {char}{char} 1" for char in characters),
        "a<|endoftext|>b",
        " " * 600_000,
    ]
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    docs_df = documents(spark, [*edge_case_documents(), *enumerate(texts)])
    for row in tokenize(docs_df, vocabulary_path(name)).collect():
        expected = tokenizer.encode(row.text or "", add_special_tokens=False).ids
        assert np.array_equal(np.frombuffer(row.ids, "<u4"), expected)


def test_rejects_dtype_too_small_for_token_ids(spark):
    with pytest.raises(ValueError, match="do not fit"):
        tokenize(documents(spark, []), vocabulary_path(VOCABULARY), "u1")


def test_documents_round_trip_through_token_files(spark, tmp_path):
    rows = [*edge_case_documents(), (99, "a<|endoftext|>b")]
    token_format = TokenFormat(50256)
    output_dir = tmp_path / "with space"
    write_token_files(
        documents(spark, rows),
        str(output_dir),
        vocabulary_path(VOCABULARY),
        token_format,
    )
    tokenizer = Tokenizer.from_file(vocabulary_path(VOCABULARY))
    decoded = []
    for row in count_tokens(
        spark, str(output_dir), token_format, block_tokens=1000
    ).collect():
        ids = np.fromfile(
            output_dir / row.file.rpartition("/")[2],
            "<u2",
            row.n_tokens,
            offset=2 * row.start,
        )
        decoded.append((tokenizer.decode(ids.tolist()), row.closed))
    assert to_multiset(decoded) == to_multiset((text or "", True) for _, text in rows)


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_token_counts_are_independent_of_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    # The separator's byte pattern also occurs across the boundary of two other token IDs.
    files = {
        "a": random.Random(0).choices([2, 0x0200, 0x0100, 5, 6, 7], k=150),
        "b": [9] * 30,
        "c": [2, 2],
        "d": [],
    }
    expected = []
    for name, ids in files.items():
        (tmp_path / name).write_bytes(
            np.array(ids, id_type).tobytes() + b"\x02" * (name == "b")
        )
        ends = [i for i, token in enumerate(ids) if token == 2] + [len(ids)] * (
            ids[-1:] not in ([2], [])
        )
        for doc_no, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            expected.append(
                (name, doc_no, prev_end + 1, end - prev_end - 1, end < len(ids))
            )
    results = count_tokens(
        spark, str(tmp_path), TokenFormat(2, id_type), block_tokens
    ).collect()
    assert to_multiset((row.file[-1], *row[1:]) for row in results) == to_multiset(
        expected
    )


def test_empty_input_writes_no_documents(spark, tmp_path):
    output_dir = str(tmp_path / "tokens")
    token_format = TokenFormat(50256)
    write_token_files(
        documents(spark, []), output_dir, vocabulary_path(VOCABULARY), token_format
    )
    assert count_tokens(spark, output_dir, token_format).count() == 0
