"""Tests for detecting benchmark contamination in documents."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from depotflow.llm import decontamination, latent_space
from depotflow.llm.decontamination import (
    LeakSearchConfig,
    common_subsequence_length,
    find_leaks,
)
from depotflow.llm.latent_space import (
    PASSAGE_WORDS,
    pack_term_rows,
    extract_words,
    randomised_svd,
)
from depotflow.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_documents,
    generate_text,
    read_test_data_rows,
)
from tests.support import to_multiset, make_df, get_test_data_dir

words = st.lists(st.integers(0, 4), max_size=80)


@given(words, words)
def test_bit_parallel_lcs_matches_dynamic_programming(left, right):
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for i, right_word in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_word == right_word
                else max(prev_row[i + 1], row[i])
            )
    assert common_subsequence_length(left, right) == row[-1]


def test_randomised_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    terms = (rng.zipf(1.3, (600, PASSAGE_WORDS)) % 1500).astype(np.int32)
    idf = 1 + rng.random(1500)
    matrix = np.array([np.bincount(row, minlength=1500) for row in terms]) * idf
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    passages_df = spark.createDataFrame(
        pa.table({"terms": pack_term_rows(terms), "weight": np.ones(600)})
    )
    basis = randomised_svd(passages_df.repartition(3), idf, 20)
    assert np.allclose(basis.T @ basis, np.eye(20))
    assert ((matrix @ basis) ** 2).sum() >= 0.99 * (
        np.linalg.svd(matrix)[1][:20] ** 2
    ).sum()


def test_query_flags_exactly_the_contaminated_documents(spark):
    items = read_test_data_rows("benchmark")
    rows_by_id = {
        r.doc_id: r
        for r in benchmark_contamination(spark, get_test_data_dir("sf0.01")).collect()
    }
    for document in read_test_data_rows():
        item_ids = [
            item["item_id"] for item in items if item["text"] in document["text"]
        ]
        assert rows_by_id[document["doc_id"]][1:] == (
            bool(item_ids),
            item_ids,
            float(bool(item_ids)),
        )


def test_detects_all_copies_and_nearly_all_paraphrases(spark):
    items = read_test_data_rows("benchmark", "sf0.1")
    rng = random.Random(0)
    clean_texts = [
        row["text"]
        for row in read_test_data_rows()
        if not any(i["text"] in row["text"] for i in items)
    ]
    rows = list(enumerate(clean_texts, 10_000))
    for item in items:
        item_text = " ".join(item["text"].split())
        for variant, text in enumerate(
            [
                item_text.replace(",", " ;"),
                apply_random_edits(item_text, 0, item_text.count(" ") // 4),
            ]
        ):
            doc_words = rng.choice(clean_texts).split(" ")
            doc_words.insert(rng.randint(0, len(doc_words)), text)
            rows.append((1000 * variant + item["item_id"], " ".join(doc_words)))
    benchmark_df = spark.createDataFrame(pa.Table.from_pylist(items))
    detected = {
        (row.doc_id, row.item_id)
        for row in find_leaks(documents(spark, rows), benchmark_df).collect()
    }
    copies, paraphrases = (
        {(1000 * variant + i["item_id"], i["item_id"]) for i in items}
        for variant in (0, 1)
    )
    assert copies <= detected <= copies | paraphrases
    assert len(detected & paraphrases) >= 0.97 * len(paraphrases)


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = [f"q{n}" for n in range(30)]
    paraphrase = " ".join(question[:14] + [f"other{n}" for n in range(16)])
    benchmark_df = make_df(
        spark,
        "item_id long, text string, answer string",
        [(7, " ".join(question), "Blue whale")],
    )
    docs_df = documents(
        spark,
        [
            (1, f"{paraphrase} “blue WHALE”"),
            (2, f"{paraphrase} whale, blue"),
            (3, "blue whale"),
        ],
    )
    assert to_multiset(
        find_leaks(docs_df, benchmark_df).select("doc_id", "item_id", "answered")
    ) == to_multiset([(1, 7, True)])


def test_handles_edge_case_rows_short_items_and_multiple_blocks(strained):
    long_text = generate_text(70, 40)
    short_text = "who wrote hamlet"
    items = [
        (1, long_text),
        (1, long_text),
        (2, short_text),
        (3, None),
        (4, "?!"),
        (None, "one two"),
        (5, long_text),
    ]
    contaminated_rows = [
        (50, f"{generate_text(71, 20_000)} {long_text}"),
        (None, f"{generate_text(72, 13)} Who wrote Hamlet? {generate_text(73, 9)}"),
    ]
    docs_df = documents(
        strained, [*edge_case_documents(), *contaminated_rows, contaminated_rows[1]]
    )
    leaks_df = find_leaks(
        docs_df,
        make_df(strained, "item_id long, text string", items),
        LeakSearchConfig(block_bytes=400),
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        [(50, 1), (50, 5), (None, 2), (None, 2)]
    )


def test_empty_tables_have_no_leaks(spark):
    benchmark_df = make_df(spark, "item_id long, text string", [(1, "a b c")])
    assert find_leaks(documents(spark, []), benchmark_df).count() == 0
    assert (
        find_leaks(documents(spark, [(1, "a b c")]), benchmark_df.limit(0)).count() == 0
    )


def test_detects_long_verbatim_excerpts_regardless_of_item_length(spark):
    short_item = generate_text(80, 59).split()
    long_item = generate_text(81, 300).split()
    benchmark_df = make_df(
        spark,
        "item_id long, text string",
        [(1, " ".join(short_item)), (2, " ".join(long_item))],
    )
    cases = [
        (short_item[:35], 1),
        (long_item[70:220], 2),
        (long_item[50:65], None),
        (long_item[66:50:-1], None),
    ]
    cases += [(long_item[start : start + 16], 2) for start in range(0, 285, 19)]
    rows = [
        (n, " ".join([*["before"] * n, *excerpt, *["after"] * 20]))
        for n, (excerpt, _) in enumerate(cases)
    ]
    half_excerpt_rows = [
        (100, " ".join(long_item[:8] * 2)),
        (101, " ".join(long_item[8:16] * 2)),
    ] * 4
    leaks_df = find_leaks(
        documents(spark, rows + half_excerpt_rows), benchmark_df
    ).select("doc_id", "item_id")
    assert to_multiset(leaks_df) == to_multiset(
        (n, item_id) for n, (_, item_id) in enumerate(cases) if item_id
    )


def test_splits_benchmark_to_limit_items_per_latent_space(spark, monkeypatch):
    block_sizes = []
    original_index = decontamination._index

    def index_spy(docs_df, items, config):
        block_sizes.append(len(items))
        return original_index(docs_df, items, config)

    monkeypatch.setattr(decontamination, "_index", index_spy)
    rows = [(n, generate_text(200 + n, 40)) for n in range(40)]
    docs_df = documents(
        spark, [(n, apply_random_edits(text, n, 4)) for n, text in rows]
    )
    leaks_df = find_leaks(
        docs_df,
        make_df(spark, "item_id long, text string", rows),
        LeakSearchConfig(rank=20),
    )
    assert to_multiset(leaks_df.select("doc_id", "item_id")) == to_multiset(
        (n, n) for n, _ in rows
    )
    assert sum(block_sizes) == 40 and max(block_sizes) <= 30


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark):
    # Synthetic texts totalling 100,000 passages. Each text has its own distribution over the
    # item's words and one out-of-vocabulary word.
    vocab, rng = [f"w{n}" for n in range(20)], np.random.default_rng(0)
    vocab = np.append(
        np.array(vocab)[extract_words(pa.array(vocab)).hashes().argsort()], "other"
    )
    texts = [
        rng.choice(21, 2005, p=rng.dirichlet(np.full(21, 0.3))) for _ in range(400)
    ]
    corpus = texts + texts[:1] * 30
    passages = (
        text[i : i + PASSAGE_WORDS] for text in corpus for i in range(0, 2000, 8)
    )
    counts = np.array([np.bincount(terms, minlength=21)[:20] for terms in passages])
    idf = np.log((len(counts) + 2) / ((counts > 0).sum(axis=0) + 1))

    def compute_gram_matrix(counts):
        rows = counts[counts.any(axis=1)] * idf
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        return rows.T @ rows

    item_counts = np.array([np.arange(20) < 16, np.arange(20) >= 8])
    gram_matrix = compute_gram_matrix(item_counts) + compute_gram_matrix(
        counts[:100_000]
    ) * len(item_counts) / len(counts)
    expected = np.linalg.eigh(gram_matrix)[1][:, -4:] * idf[:, None]

    docs_df = documents(
        spark, enumerate([*(" ".join(vocab[text]) for text in corpus), None, "?!"])
    )
    items = pa.table({"item_id": [1], "text": [" ".join(vocab[:20])], "answer": [""]})
    vectors = decontamination._index(docs_df, items, LeakSearchConfig(rank=4))[
        "vectors"
    ][:-1]
    assert np.abs(vectors @ vectors.T - expected @ expected.T).max() < 1e-4


def test_latent_space_is_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    rng = np.random.default_rng(0)
    terms = rng.zipf(1.3, (60, 20 * PASSAGE_WORDS)) % 257
    idf = 1 + rng.random(256)
    texts_df = spark.createDataFrame(
        pa.table({"terms": pack_term_rows(terms), "weight": rng.random(60)})
    )
    expected = randomised_svd(texts_df.coalesce(1), idf, 5)
    monkeypatch.setattr(latent_space, "_PASSAGES_PER_STEP", 7)
    monkeypatch.setattr(latent_space, "_PASSAGES_PER_SUM", 100)
    actual = randomised_svd(texts_df.repartition(3), idf, 5)
    assert np.abs(expected @ expected.T - actual @ actual.T).max() < 1e-4
