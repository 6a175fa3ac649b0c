"""Tests for language identification."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from depotflow.llm import language
from depotflow.llm.language import fit_languages, identify_languages
from depotflow.llm.queries import document_languages
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_test_data_rows,
)
from tests.support import to_multiset, get_test_data_dir


@given(st.text("abé ", min_size=1, max_size=60), st.text("abcé ", max_size=60))
def test_suffix_automaton_agrees_with_greedy_longest_match(reference, text):
    reference, remaining, expected = reference.encode(), text.encode(), 0
    while remaining:
        match_length = max(
            n for n in range(len(remaining) + 1) if remaining[:n] in reference
        )
        remaining, expected = remaining[max(match_length, 1) :], expected + 1
    transitions = language._pack_transitions(
        language._build_suffix_automaton(reference)
    )
    assert language._count_phrases(
        np.frombuffer(text.encode(), np.uint8)[:, None], transitions
    ) == [expected]


def test_predicts_language_of_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_test_data_rows()}
    rows = document_languages(spark, get_test_data_dir("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_predicts_known_language_or_und_for_edge_case_texts(spark):
    train_rows = [
        (1, generate_text(9, 300), "aa"),
        (2, "жук " * 50, "bb"),
        (3, "qq", None),
        (4, "42", "cc"),
    ]
    model = fit_languages(documents(spark, train_rows, "lang string"))
    rows = [*edge_case_documents(), (99, "ЖУК")]
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in ("aa", "bb") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)
    assert {row.lang_pred for row in predictions if row.doc_id in (11, 12, 13)} == {
        "aa"
    }
    assert [row.lang_pred for row in predictions if row.doc_id == 99] == ["bb"]


def test_scores_end_of_long_text_and_breaks_ties_alphabetically(spark):
    train_rows = [
        (1, generate_text(9, 300), "aa"),
        (2, "жук " * 50, "cc"),
        (3, "жук " * 50, "bb"),
    ]
    model = fit_languages(documents(spark, train_rows, "lang string"))
    docs_df = documents(spark, [(1, generate_text(8, 2000) + " жук" * 9000)])
    assert to_multiset(
        identify_languages(docs_df, model).select("lang_pred", "score")
    ) == to_multiset([("bb", 0.5)])


def test_predicts_und_without_training_data(spark):
    empty_df = documents(spark, [], "lang string")
    model = fit_languages(empty_df)
    assert identify_languages(empty_df, model).count() == 0
    assert (
        identify_languages(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )


def test_rejects_model_too_large_to_broadcast(spark):
    train_df = documents(
        spark, [(n, "word", f"l{n}") for n in range(40)], "lang string"
    )
    with pytest.raises(ValueError, match="broadcast"):
        fit_languages(train_df, reference_bytes=1 << 20)
