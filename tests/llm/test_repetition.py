"""Tests for the rules that filter repetitive text."""

from collections import Counter

import pytest

from depotflow.llm.queries import repetition_verdicts
from depotflow.llm.repetition import apply_repetition_rules
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    split_words,
    read_test_data_rows,
)
from tests.support import get_test_data_dir


def reference_metrics(text: str | None) -> dict:
    words = split_words(text)
    lines = (text or "").split("\n")
    word_chars = sum(map(len, words))
    dup_lines = [
        line for i, line in enumerate(lines) if split_words(line) and line in lines[:i]
    ]

    def get_ngrams(n: int) -> list[tuple]:
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def count_dup_ngram_chars(n: int) -> float:
        first_seen = {}
        dup_starts = [
            i
            for i, ngram in enumerate(get_ngrams(n))
            if first_seen.setdefault(ngram, i) < i
        ]
        return sum(
            len(words[i]) for i in {start + k for start in dup_starts for k in range(n)}
        )

    counts = Counter(get_ngrams(3))
    repeat_positions = {
        i + k
        for i, ngram in enumerate(get_ngrams(3))
        if counts[ngram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(dup_lines),
        "n_repeat_words": len(repeat_positions),
        "base_failed": len(words) < 50 or 2 * len(repeat_positions) > len(words),
        "line_coverage": sum(map(len, split_words(" ".join(dup_lines))))
        / max(word_chars, 1),
        **{
            f"coverage_{n}": count_dup_ngram_chars(n) / max(word_chars, 1)
            for n in (2, 5, 10)
        },
    }


def assert_metrics_match(row, text):
    expected = reference_metrics(text)
    assert {name: row[name] for name in expected} == pytest.approx(expected)
    assert not (row.base_failed and row.kept)


def test_query_matches_reference_metrics_and_keeps_high_quality_documents(spark):
    rows = {
        row.doc_id: row
        for row in repetition_verdicts(spark, get_test_data_dir("sf0.01")).collect()
    }
    for document in read_test_data_rows():
        assert_metrics_match(rows[document["doc_id"]], document["text"])
    labeled_rows = [
        (rows[label["doc_id"]], label["quality"])
        for label in read_test_data_rows("labels")
    ]
    assert all(
        row.kept == bool(quality)
        for row, quality in labeled_rows
        if not row.base_failed
    )


def test_edge_case_metrics_match_reference(spark):
    rows = apply_repetition_rules(documents(spark, edge_case_documents())).collect()
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert_metrics_match(row, row.text)
    assert apply_repetition_rules(documents(spark, [])).count() == 0


def test_reports_failed_rules_and_accepts_values_at_threshold(spark):
    distinct_words = " ".join(f"w{n}" for n in range(50))
    texts = [
        distinct_words,
        distinct_words + "#" * 5,
        distinct_words + "#" * 6,
        generate_text(1, 60) + f"\n{'y' * 900}" * 2,
    ]
    rows = (
        apply_repetition_rules(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.failed_rules for row in rows] == [
        [],
        [],
        ["symbols"],
        ["line_coverage"],
    ]
    assert [row.kept for row in rows] == [True, True, False, False]
