"""Tests for the Kneser-Ney model and the perplexity-based quality filter."""

import re
from collections import Counter, defaultdict
from math import log2

import pytest

from depotflow.llm.kneser_ney import fit_kneser_ney, score_perplexity
from depotflow.llm.perplexity import classify_quality
from depotflow.llm.queries import perplexity_verdicts
from tests.llm.corpus import (
    documents,
    edge_case_documents,
    generate_text,
    read_test_data_rows,
)
from tests.support import to_multiset, make_df, get_test_data_dir


def reference_ngrams(text: str | None, order: int) -> list[bytes]:
    raw = (text or "").encode()
    symbols = bytearray(re.sub(rb"[0-9]", b"0", raw))
    words = list(re.finditer(rb"\S+", raw))
    for prev_word, word in zip(words, words[1:]):
        if prev_word[0] == word[0]:
            symbols[word.start() - 1] = 0xFE
    padded = b"\xff" * (order - 1) + symbols
    return [padded[i : i + order] for i in range(len(symbols))]


def reference_model(texts: list[str], order: int):
    counts = {
        order: Counter(
            ngram for text in texts for ngram in reference_ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(ngram[1:] for ngram in counts[n + 1])
    totals = Counter()
    backoff_mass = defaultdict(float)
    discounts = {}
    for n, ngrams in counts.items():
        count_freqs = Counter(ngrams.values())
        discounts[n] = [0, 0.5, 1, 1.5]
        if all(count_freqs[k] for k in (1, 2, 3, 4)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            estimated = [
                k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k] for k in (1, 2, 3)
            ]
            discounts[n] = [0, *estimated] if min(estimated) > 0 else discounts[n]
        for ngram, count in ngrams.items():
            totals[ngram[:-1]] += count
            backoff_mass[ngram[:-1]] += discounts[n][min(count, 3)]

    def probability(ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        if not totals[ngram[:-1]]:
            return probability(ngram[1:])
        count = counts[len(ngram)][ngram]
        discounted = count - discounts[len(ngram)][min(count, 3)]
        return (
            discounted + backoff_mass[ngram[:-1]] * probability(ngram[1:])
        ) / totals[ngram[:-1]]

    return probability


@pytest.mark.parametrize("order", [5, 7])
def test_perplexity_matches_recursive_reference(strained, order):
    train_texts = [generate_text(seed, 150) for seed in range(20, 30)] + [
        "so so 1984",
        "",
        None,
    ]
    probability = reference_model(train_texts, order)
    assert sum(
        probability(b"e ka" + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    model = fit_kneser_ney(documents(strained, enumerate(train_texts)), order)
    texts = [text for _, text in edge_case_documents()]
    rows = score_perplexity(documents(strained, enumerate(texts)), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ngrams = Counter(reference_ngrams(texts[row.doc_id], order))
        bits = -sum(count * log2(probability(ngram)) for ngram, count in ngrams.items())
        assert (row.n_bytes, row.block) == (ngrams.total(), "other")
        assert row.perplexity == (
            pytest.approx(2 ** (bits / row.n_bytes), 1e-5) if ngrams else None
        )


def test_query_classifies_held_out_documents_by_quality(spark):
    rows = {
        row.doc_id: row
        for row in perplexity_verdicts(spark, get_test_data_dir("sf0.01")).collect()
    }
    assert len(rows) == len(read_test_data_rows())
    held_out = [
        label
        for label in read_test_data_rows("labels")
        if not rows[label["doc_id"]].trusted
    ]
    for quality in (0, 1):
        predictions = [
            rows[label["doc_id"]].kept
            for label in held_out
            if label["quality"] == quality
        ]
        assert predictions.count(bool(quality)) >= 0.93 * len(predictions) > 20


def test_thresholds_are_per_language_and_not_inflated_by_duplicate_spam(strained):
    rows = [(n, generate_text(n, 200), "aa") for n in range(100, 130)]
    rows += [(200 + n, "BUY!! NOW!! " * 80, "aa") for n in range(60)]
    rows += [(300 + n, generate_text(n, 200).upper(), None) for n in range(5)]
    edge_cases = [(doc_id, text, "aa") for doc_id, text in edge_case_documents()]
    trusted_ids_df = make_df(
        strained, "doc_id long", [(n,) for n in [*range(100, 110), 100, 999, None]]
    )
    results = classify_quality(
        documents(strained, rows + edge_cases, "lang string"), trusted_ids_df
    ).collect()
    assert to_multiset((row.doc_id,) for row in results) == to_multiset(
        row[:1] for row in rows + edge_cases
    )
    assert {row.doc_id for row in results if row.trusted} == set(range(100, 110))
    kept_ids = {row.doc_id for row in results if row.kept}
    assert kept_ids >= {*range(100, 130), *range(300, 305), 11, 12, 13}
    assert not kept_ids & {*range(200, 260), -2, -1, 7}


def test_results_are_unchanged_when_trusted_ids_exceed_broadcast_limit(
    strained, monkeypatch
):
    rows = [(n if n % 3 else None, generate_text(n, 100), "aa") for n in range(60)]
    docs_df = documents(strained, rows, "lang string")
    trusted_ids_df = make_df(strained, "doc_id long", [(n,) for n in range(20)])
    expected = to_multiset(classify_quality(docs_df, trusted_ids_df))
    monkeypatch.setattr("depotflow.llm.perplexity._MAX_BROADCAST_IDS", 0)
    assert to_multiset(classify_quality(docs_df, trusted_ids_df)) == expected


def test_keeps_all_documents_with_text_when_trusted_set_is_empty(spark):
    empty_ids_df = make_df(spark, "doc_id long", [])
    docs_df = documents(
        spark, [(1, "abc", "aa"), (2, "### ###", "aa"), (3, None, "bb")], "lang string"
    )
    result_df = classify_quality(docs_df, empty_ids_df).select(
        "doc_id", "perplexity", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        [(1, 256.0, True), (2, 256.0, True), (3, None, False)]
    )
    assert (
        classify_quality(documents(spark, [], "lang string"), empty_ids_df).count() == 0
    )
