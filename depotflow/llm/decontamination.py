"""Detect verbatim or paraphrased benchmark items in a corpus.

Items and documents are split into overlapping passages and projected into a ``latent_space``. When
a document passage has high cosine similarity to an item passage (a query), the surrounding words
are verified exactly: how much of the item they contain in order (the longest common subsequence,
or LCS), and whether they contain its answer. Every passage is compared with every item's passages,
but a paraphrase is missed if all its similarities are below the threshold. That risk grows with the
number of items in one latent space, so the number is capped in proportion to its rank.

Verbatim word n-grams from each item are also matched exactly, regardless of cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.corpus import (
    annotate,
    row_key,
    materialize,
    materialize_temporarily,
    sanitized_text,
)
from depotflow.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    Passages,
    pack_term_rows,
    encode_distinct_texts,
    embed,
    compute_idf,
    split_passages,
    extract_words,
    randomised_svd,
    term_vectors,
)

# An item without an answer is treated as a completion task, with its last words as the answer.
_CLOSING_WORDS = 4
_PASSAGES_PER_STEP = 512
_PASSAGES_PER_MATMUL = 64
# Minimum number of words two passages must share, in order, before the full item is verified.
_MIN_PASSAGE_WORDS = 6
_TERM_CLASSES = 1024
_LEAKS_SCHEMA = "leaks array<struct<item_id: long, cosine: double, overlap: double, answered: boolean>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and size limits for benchmark leak detection.

    A latent space with ``rank`` dimensions is fitted on all item and corpus passages.

    Passages with a similarity of at least ``min_cosine`` are candidates. An item has leaked if the
    fraction of its words found in order reaches ``min_overlap``, or ``min_answered_overlap`` when
    its answer is also found. Both cases require at least ``min_words`` matching words, or all words
    of a shorter item. An exact match of ``min_run_words`` consecutive words also counts as a leak,
    regardless of item length.

    Items are searched in blocks limited to roughly ``block_bytes`` and ``passages_per_dimension``
    times ``rank`` passages. Each block has its own latent space and rescans the corpus.
    """

    rank: int = 160
    min_cosine: float = 0.55
    min_overlap: float = 0.6
    min_answered_overlap: float = 0.4
    min_words: int = 8
    block_bytes: int = 1 << 19
    min_run_words: int = PASSAGE_WORDS
    passages_per_dimension: int = 6


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return ``doc_id, row_key, item_id, cosine, overlap, answered`` per document and leaked item.

    ``docs`` has ``doc_id, text``, and ``benchmark`` has ``item_id, text`` and optionally
    ``answer``. Matching ignores case and punctuation. If an item occurs several times in a
    document, the match with the highest overlap is reported. Null or empty texts on either side
    never match, nor do items with a null id. Duplicate document rows are each reported, while
    benchmark items are deduplicated. Other columns are ignored.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    answer = F.coalesce(F.make_valid_utf8(answer.cast("string")), F.lit("")).alias(
        "answer"
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text"), answer
    )
    items = materialize(items.dropna().distinct(), "benchmark")
    n_blocks = _count_blocks(items, search)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    docs = docs.select("doc_id", "text")
    blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union, [_search_block(docs, block, search) for block in blocks]
    )


def _count_blocks(items: DataFrame, search: LeakSearchConfig) -> int:
    def count_passages(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.bincount(
                split_passages(texts, np.empty(0, np.uint64)).rows, minlength=len(texts)
            )
        ]

    blocks_by_bytes = (
        F.sum(F.octet_length("text") + F.octet_length("answer")) / search.block_bytes
    )
    blocks_by_passages = F.sum("n_passages") / (
        search.rank * search.passages_per_dimension
    )
    items_with_counts = annotate(items, count_passages, "n_passages long")
    return ceil(
        items_with_counts.agg(
            F.greatest(blocks_by_bytes, blocks_by_passages, F.lit(1))
        ).first()[0]
    )


def _search_block(
    docs: DataFrame, items: pa.Table, search: LeakSearchConfig
) -> DataFrame:
    sorted_items = items.sort_by([(name, "ascending") for name in items.column_names])
    index = _index(docs, sorted_items, search)
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)
    docs_to_search = docs if index else docs.limit(0)
    annotated_docs = annotate(
        docs_to_search,
        lambda texts: [_find_chunk_leaks(texts, broadcast_index.value, search)],
        _LEAKS_SCHEMA,
    )
    leaks = annotated_docs.select("doc_id", "text", F.inline("leaks"))
    return leaks.select("doc_id", row_key().alias("row_key"), *leaks.columns[2:])


def _index(docs: DataFrame, items: pa.Table, search: LeakSearchConfig) -> dict | None:
    """Build the search index for a block of items, or return ``None`` if they have no words."""
    texts, answers = (items[name].combine_chunks() for name in ("text", "answer"))
    vocabulary = np.unique(extract_words(pa.concat_arrays([texts, answers])).hashes())
    queries = split_passages(texts, vocabulary)
    if not len(matrix := queries.matrix()):
        return None
    with materialize_temporarily(
        encode_distinct_texts(docs, vocabulary), "terms"
    ) as corpus:
        idf, n_passages = compute_idf(corpus, len(vocabulary))
        # Downweight the corpus to match the items, or its common words would dominate the SVD.
        weight = F.lit(sqrt(min(1, len(matrix) / max(n_passages, 1)))).alias("weight")
        item_terms = pa.table(
            {"terms": pack_term_rows(matrix), "weight": np.ones(len(matrix))}
        )
        weighted_terms = corpus.select("terms", weight).union(
            docs.sparkSession.createDataFrame(item_terms)
        )
        vectors = term_vectors(randomised_svd(weighted_terms, idf, search.rank), idf)

    words = _word_lists(queries)
    term_buckets = np.append(np.arange(len(vocabulary)) % _TERM_CLASSES, _TERM_CLASSES)
    position_masks = np.zeros((len(matrix), _TERM_CLASSES + 1), np.uint16)
    for pos, terms in enumerate(matrix.T):
        position_masks[np.arange(len(matrix)), term_buckets[terms]] |= 1 << pos
    position_masks[:, _TERM_CLASSES] = 0
    # Lower the threshold for items shorter than a passage, which cannot reach as high a similarity.
    fill_ratio = np.minimum(queries.n_words[queries.rows] / PASSAGE_WORDS, 1)
    answer_words = _word_lists(split_passages(answers, vocabulary))
    return {
        "vocabulary": vocabulary,
        "vectors": vectors,
        "queries": _l2_normalize(embed(matrix, vectors)),
        "query_terms": np.ascontiguousarray(matrix.T, np.intp),
        "min_cosines": (search.min_cosine * fill_ratio).astype(np.float32),
        "classes": term_buckets,
        "places": position_masks,
        "min_common": np.minimum(queries.n_words[queries.rows], _MIN_PASSAGE_WORDS),
        "query_items": queries.rows,
        "query_starts": _passage_word_offsets(queries),
        "item_ids": items["item_id"].to_pylist(),
        "words": words,
        "runs": _index_item_ngrams(words, vocabulary, search.min_run_words),
        "answers": [
            answer or item[-_CLOSING_WORDS:]
            for item, answer in zip(words, answer_words)
        ],
    }


def _find_chunk_leaks(
    texts: pa.Array, index: dict, search: LeakSearchConfig
) -> list[list[tuple]]:
    passages = split_passages(texts, index["vocabulary"])
    starts = _passage_word_offsets(passages)
    best_matches = [{} for _ in range(len(texts))]
    cosine_candidates = (
        (*candidate, False) for candidate in _find_candidates(passages, index)
    )
    ngram_candidates = (
        (*candidate, True) for candidate in _find_ngram_matches(passages, index)
    )
    for passage, query, cosine, is_verbatim in chain(
        cosine_candidates, ngram_candidates
    ):
        row = passages.rows[passage]
        item = index["query_items"][query]
        words = index["words"][item]
        item_id = index["item_ids"][item]
        # Estimate where the item starts, and pad both sides to allow for words a paraphrase adds.
        item_start = starts[passage] - index["query_starts"][query]
        padding = len(words) // 2 + PASSAGE_WORDS
        doc_terms = passages.terms[passages.offsets[row] : passages.offsets[row + 1]]
        window = doc_terms[
            max(item_start - padding, 0) : item_start + len(words) + padding
        ].tolist()
        n_common = common_subsequence_length(words, window)
        overlap = n_common / len(words)
        has_enough_words = n_common >= min(search.min_words, len(words))
        if is_verbatim or (overlap >= search.min_answered_overlap and has_enough_words):
            has_answer = _contains_phrase(window, index["answers"][item])
            if is_verbatim or has_answer or overlap >= search.min_overlap:
                best_matches[row][item_id] = max(
                    best_matches[row].get(item_id, ()), (overlap, has_answer, cosine)
                )
    return [
        [
            (key, cosine, overlap, has_answer)
            for key, (overlap, has_answer, cosine) in sorted(doc_matches.items())
        ]
        for doc_matches in best_matches
    ]


def _hash_prefix_sums(terms: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return prefix sums of word hashes. Subtracting two gives an order-independent span hash."""
    return np.append(
        np.uint64(0), vocabulary.take(terms, mode="clip").cumsum(dtype=np.uint64)
    )


def _index_item_ngrams(
    items: list[list[int]], vocabulary: np.ndarray, n_words: int
) -> dict[int, tuple]:
    """Map each n-gram length to arrays of hash keys, item indices and offsets, sorted by key.

    An item shorter than ``n_words`` is indexed as a single n-gram.
    """
    ngrams = {}
    for item, words in enumerate(items):
        if length := min(n_words, len(words)):
            prefix_sums = _hash_prefix_sums(np.array(words), vocabulary)
            keys = (prefix_sums[length:] - prefix_sums[:-length]).tolist()
            ngrams.setdefault(length, []).extend(
                (key, item, pos) for pos, key in enumerate(keys)
            )
    return {
        n: tuple(np.array(sorted(entries), np.uint64).T.copy())
        for n, entries in ngrams.items()
    }


def _find_ngram_matches(passages: Passages, index: dict) -> Iterator[tuple]:
    """Yield ``(passage, query, cosine)`` for each pair in which an exact n-gram match starts."""
    terms = passages.terms
    vocabulary = index["vocabulary"]
    pairs = set()
    prefix_sums = _hash_prefix_sums(terms, vocabulary)
    n_unknown = np.append(0, np.cumsum(terms == len(vocabulary)))
    for length, (keys, items, item_starts) in index["runs"].items():
        starts = np.flatnonzero(n_unknown[length:] == n_unknown[:-length])
        ngram_keys = prefix_sums[starts + length] - prefix_sums[starts]
        lows, highs = (
            np.searchsorted(keys, ngram_keys, side) for side in ("left", "right")
        )
        for start, low, high in np.column_stack([starts, lows, highs])[
            lows < highs
        ].tolist():
            row = np.searchsorted(passages.offsets, start, "right") - 1
            ngram = terms[
                start : min(start + length, passages.offsets[row + 1])
            ].tolist()
            passage = _find_passage_index(
                passages.rows, row, start - passages.offsets[row]
            )
            for item, pos in zip(
                items[low:high].tolist(), item_starts[low:high].tolist()
            ):
                if ngram == index["words"][item][pos : pos + length]:
                    pairs.add(
                        (passage, _find_passage_index(index["query_items"], item, pos))
                    )
    for passage, query in pairs:
        offset = STRIDE_WORDS * passages.strides[passage]
        embedding = _l2_normalize(
            embed(terms[None, offset : offset + PASSAGE_WORDS], index["vectors"])
        )
        yield passage, query, min(float(embedding[0] @ index["queries"][query]), 1.0)


def _find_passage_index(rows: np.ndarray, row: int, word_offset: int) -> int:
    """Return the index of the text's last passage that starts at or before ``word_offset``."""
    start, end = np.searchsorted(rows, np.array([row, row + 1], rows.dtype))
    return int(min(start + word_offset // STRIDE_WORDS, end - 1))


def _find_candidates(passages: Passages, index: dict) -> Iterator[tuple]:
    """Yield ``(passage, query, cosine)`` for each pair that passes the cosine and LCS filters."""
    stride_terms = passages.terms.reshape(-1, STRIDE_WORDS)
    matrix = passages.matrix()
    term_buckets = index["classes"][matrix]
    position_masks = index["places"]
    for start in range(0, len(passages.strides), _PASSAGES_PER_STEP):
        strides = passages.strides[start : start + _PASSAGES_PER_STEP]
        stride_sums = embed(
            stride_terms[strides[0] : strides[-1] + 2], index["vectors"]
        )
        embeddings = _l2_normalize(
            (stride_sums[:-1] + stride_sums[1:])[strides - strides[0]]
        )
        cosine_matches = _find_cosine_matches(
            embeddings, matrix[start : start + _PASSAGES_PER_STEP], index
        )
        rows, queries, cosines = map(np.concatenate, zip(*cosine_matches))
        # Vectorized ``common_subsequence_length`` over all pairs. Terms in the same bucket compare
        # equal, which can only overestimate the LCS.
        unmatched = np.full(len(rows), 0xFFFF, np.uint16)
        for masks in position_masks.take(
            term_buckets[start + rows].T + queries * position_masks.shape[1]
        ):
            matches = unmatched & masks
            unmatched = unmatched + matches | unmatched - matches
        is_candidate = np.bitwise_count(~unmatched) >= index["min_common"][queries]
        columns = start + rows, queries, np.minimum(cosines, 1)
        yield from zip(*(column[is_candidate].tolist() for column in columns))


def _find_cosine_matches(
    embeddings: np.ndarray, terms: np.ndarray, index: dict
) -> Iterator[tuple]:
    """Yield ``(rows, queries, cosines)`` per passage batch for pairs meeting the cosine threshold.

    Queries with too few matching words in the whole batch are skipped, since they cannot have
    enough in any single passage.
    """
    for start in range(0, len(embeddings), _PASSAGES_PER_MATMUL):
        batch = slice(start, start + _PASSAGES_PER_MATMUL)
        present = np.zeros(len(index["vectors"]), np.uint8)
        present[terms[batch]] = 1
        present[len(index["vocabulary"])] = 0
        n_present = present.take(index["query_terms"]).sum(axis=0, dtype=np.uint8)
        queries = np.flatnonzero(n_present >= index["min_common"])
        cosines = embeddings[batch] @ index["queries"].take(queries, axis=0).T
        match_indices = np.flatnonzero(cosines >= index["min_cosines"][queries])
        rows, columns = np.divmod(match_indices, len(queries))
        yield start + rows, queries[columns], cosines.take(match_indices)


def common_subsequence_length(words: list[int], others: list[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm (Crochemore et al., 2001)."""
    position_masks: dict[int, int] = {}
    for pos, word in enumerate(words):
        position_masks[word] = position_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(words)) - 1
    for word in filter(position_masks.__contains__, others):
        matches = unmatched & position_masks[word]
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(words) - unmatched.bit_count()


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(words[pos : pos + len(phrase)] == phrase for pos in range(len(words)))


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors / np.maximum(norms, 1e-12)[:, None]


def _passage_word_offsets(passages: Passages) -> np.ndarray:
    """Return the word offset of each passage within its text."""
    return STRIDE_WORDS * passages.strides - passages.offsets[passages.rows]


def _word_lists(passages: Passages) -> list[list[int]]:
    spans = zip(passages.offsets, passages.n_words)
    return [
        passages.terms[start : start + n_words].tolist() for start, n_words in spans
    ]
