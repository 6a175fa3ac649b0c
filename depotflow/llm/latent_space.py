"""Latent semantic analysis of short passages using TF-IDF and a distributed randomised SVD.

The vocabulary is limited to query words, since no other word contributes to similarity with a
query. Every array collected or broadcast here is therefore bounded by the vocabulary size.

All passages are used, without sampling. The SVD of a matrix A needs only the Gram matrix A' A, one
sum per term pair. These sums are aggregated in one pass, and the SVD iterations read them instead
of rescanning the corpus.
"""

from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    Spans,
    Utf8Buffer,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
    text_slices,
)
from depotflow.llm.corpus import materialize_temporarily, sanitized_text

# A passage spans two strides, so that each word appears in two passages.
STRIDE_WORDS = 8
PASSAGE_WORDS = 2 * STRIDE_WORDS

_OVERSAMPLING = 16
_POWER_ITERATIONS = 2
_TERMS_PER_STRIPE = 1024
_TERMS_PER_STEP = 128
_PASSAGES_PER_STEP = 4096
# Each task flushes its partial sums after this many passages to bound memory usage.
_PASSAGES_PER_SUM = 1 << 19
_TERM_PAIRS_SCHEMA = "term long, others binary, sums binary"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Non-ASCII punctuation such as curly quotes, dashes and no-break spaces.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class Passages(NamedTuple):
    """A batch of texts encoded as term IDs in ``terms``, each padded to a whole number of strides.

    Text i starts at ``terms[offsets[i]]`` and has ``n_words[i]`` words. Passage p belongs to text
    ``rows[p]`` and starts at stride ``strides[p]``. Padding and out-of-vocabulary words use the
    term ID ``len(vocabulary)``.
    """

    terms: np.ndarray
    offsets: np.ndarray
    n_words: np.ndarray
    rows: np.ndarray
    strides: np.ndarray

    def matrix(self) -> np.ndarray:
        """Return a matrix of term IDs with one row per passage."""
        by_stride = self.terms.reshape(-1, STRIDE_WORDS)
        return np.hstack([by_stride[self.strides], by_stride[self.strides + 1]])


def extract_words(texts: pa.Array) -> Spans:
    """Tokenise texts into lowercase runs of letters and digits."""
    lowercased = Utf8Buffer(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_PUNCTUATION, " ")
    )
    return lowercased.runs(_IS_WORD_BYTE.take(lowercased.data))


def split_passages(texts: pa.Array, vocabulary: np.ndarray) -> Passages:
    """Split full texts into overlapping passages; ``vocabulary`` holds the hash of each term."""
    words = extract_words(texts)
    term_ids = pc.index_in(pa.array(words.hashes()), pa.array(vocabulary)).fill_null(
        len(vocabulary)
    )
    n_words = np.diff(words.offsets)
    n_strides = np.maximum(-(-n_words // STRIDE_WORDS), 2)
    stride_offsets = counts_to_offsets(n_strides)
    terms = np.full(STRIDE_WORDS * stride_offsets[-1], len(vocabulary), np.int32)
    terms[ranges(STRIDE_WORDS * stride_offsets[:-1], n_words)] = term_ids.to_numpy()
    n_passages = (n_strides - 1) * (n_words > 0)
    return Passages(
        terms,
        STRIDE_WORDS * stride_offsets,
        n_words,
        counts_to_group_ids(n_passages),
        ranges(stride_offsets[:-1], n_passages),
    )


def encode_distinct_texts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Return padded ``terms`` and the row count ``n_rows`` per distinct ``text`` that has words."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                passages = split_passages(batch["text"][rows], vocabulary)
                terms = _pack_terms(passages.terms, passages.offsets)
                encoded = pa.record_batch({"key": batch["key"][rows], "terms": terms})
                yield encoded.filter(passages.n_words > 0)

    texts = docs.select(sanitized_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    terms = texts.mapInArrow(encode_batches, "key long, terms binary")
    return terms.groupBy("key", "terms").agg(F.count("*").alias("n_rows")).drop("key")


def compute_idf(texts: DataFrame, n_terms: int) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages, and the total passage count.

    ``texts`` is the output of ``encode_distinct_texts``; each text is weighted by its ``n_rows``.
    """

    def count_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms + 1)
        for matrix, n_rows in _iter_passage_matrices(batches, "n_rows"):
            for terms, n_prior in zip(*_count_prior_occurrences(matrix)):
                counts[:-1] += np.bincount(terms, n_rows * (n_prior == 0), len(counts))[
                    :-1
                ]
            counts[-1] += n_rows.sum()
        yield pa.record_batch([np.arange(n_terms + 1), counts], names=["term", "count"])

    partial_counts = texts.mapInArrow(count_passages, "term long, count double")
    totals = partial_counts.groupBy("term").agg(F.sum("count")).toArrow()
    counts = np.zeros(n_terms + 1)
    counts[totals.column(0).to_numpy()] = totals.column(1).to_numpy()
    return np.log((counts[-1] + 2) / (counts[:-1] + 1)), int(counts[-1])


def randomised_svd(texts: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Return the leading right singular vectors of the passage TF-IDF matrix, as columns.

    The ``terms`` column holds a padded text or a single passage, and each passage's row is scaled
    to L2 norm ``weight``. A random basis is repeatedly multiplied by the matrix and its transpose,
    one Spark pass per power iteration, to approximate the leading subspace (Halko, Martinsson and
    Tropp, 2011).
    """
    sketch_size = min(rank + _OVERSAMPLING, len(idf))
    sketch = np.random.default_rng(0).standard_normal((len(idf), sketch_size))
    with materialize_temporarily(
        _compute_cooccurrences(texts, idf), "term-pairs"
    ) as cooccurrences:
        for _ in range(_POWER_ITERATIONS + 1):
            basis = np.linalg.qr(sketch)[0]
            sketch = _multiply_gram_matrix(cooccurrences, idf, basis)
    return basis @ np.linalg.eigh(basis.T @ sketch)[1][:, ::-1][:, :rank]


def term_vectors(basis: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return each term's IDF-weighted latent vector, plus a zero row for out-of-vocabulary words."""
    return np.vstack([basis * idf[:, None], np.zeros(basis.shape[1])]).astype(
        np.float32
    )


def embed(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Embed each row of term IDs by summing its term vectors."""
    embeddings = vectors.take(matrix[:, 0], axis=0)
    for terms in matrix.T[1:]:
        embeddings += vectors.take(terms, axis=0)
    return embeddings


def pack_term_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of term IDs into a binary ``terms`` value."""
    return _pack_terms(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _pack_terms(terms: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack term lists as binary (four bytes per term), which Spark transfers faster than arrays."""
    buffers = map(pa.py_buffer, [4 * offsets.astype(np.int64), terms.astype(np.int32)])
    packed = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    )
    return packed.cast(pa.binary())


def _iter_passage_matrices(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[tuple]:
    """Yield chunks of passage rows from ``terms``, with the ``column`` value of each source text."""
    for batch in batches:
        packed = Utf8Buffer(batch["terms"])
        by_stride = packed.data.view(np.int32).reshape(-1, STRIDE_WORDS)
        stride_offsets = packed.offsets // (by_stride.itemsize * STRIDE_WORDS)
        n_passages = np.diff(stride_offsets) - 1
        strides = ranges(stride_offsets[:-1], n_passages)[:, None] + np.arange(2)
        values = batch[column].to_numpy().astype(float).repeat(n_passages)
        for start in range(0, len(strides), _PASSAGES_PER_STEP):
            chunk = slice(start, start + _PASSAGES_PER_STEP)
            yield by_stride.take(strides[chunk], axis=0).reshape(
                -1, PASSAGE_WORDS
            ), values[chunk]


def _count_prior_occurrences(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return term IDs and their prior counts within the passage, indexed by [position, passage]."""
    terms = np.ascontiguousarray(matrix.T)
    n_prior = np.zeros(terms.shape, np.uint8)
    for lag in range(1, PASSAGE_WORDS):
        n_prior[lag:] += (terms[lag:] == terms[:-lag]).view(np.uint8)
    return terms, n_prior


def _compute_cooccurrences(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """Return a sparse row per ``term`` of the upper triangle U, where A' A = IDF (U + U') IDF."""
    n_terms = len(idf)
    idf_squared = np.append(idf, 0) ** 2

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        buffer = np.empty(
            (_PASSAGES_PER_SUM, PASSAGE_WORDS), np.min_scalar_type(n_terms)
        )
        scales, n_buffered = np.empty(len(buffer)), 0
        for matrix, weights in _iter_passage_matrices(batches, "weight"):
            if n_buffered + len(matrix) > len(buffer):
                yield from _sum_cooccurrences(buffer[:n_buffered], scales, n_terms)
                n_buffered = 0
            # The first n odd numbers sum to n**2, which gives the squared term frequency.
            squared_norms = sum(
                (2 * n + 1) * idf_squared.take(terms)
                for terms, n in zip(*_count_prior_occurrences(matrix))
            )
            rows = slice(n_buffered, n_buffered + len(matrix))
            buffer[rows], scales[rows] = matrix, weights**2 / np.maximum(
                squared_norms, 1e-12
            )
            n_buffered = rows.stop
        yield from _sum_cooccurrences(buffer[:n_buffered], scales, n_terms)

    def merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for term, partial_rows in groupby(
            _decode_sparse_rows(batches), lambda row: row[0]
        ):
            totals = np.zeros(n_terms)
            for _, indices, values in partial_rows:
                totals[indices] += values
            yield term, totals

    partial_sums = texts.select("terms", "weight").mapInArrow(
        lambda b: _encode_upper_triangle(compute_partial_sums(b)), _TERM_PAIRS_SCHEMA
    )
    by_term = partial_sums.repartition("term").sortWithinPartitions("term")
    return by_term.mapInArrow(
        lambda b: _encode_upper_triangle(merge_partial_sums(b)), _TERM_PAIRS_SCHEMA
    )


def _sum_cooccurrences(
    matrix: np.ndarray, scales: np.ndarray, n_terms: int
) -> Iterator[tuple]:
    """Yield each term in the passages with its scaled co-occurrence counts, diagonal halved."""
    terms = matrix.ravel()
    rows = np.argsort(terms, kind="stable")
    offsets = np.searchsorted(
        terms, np.arange(n_terms + 1, dtype=terms.dtype), sorter=rows
    )
    rows //= PASSAGE_WORDS
    for term in np.flatnonzero(np.diff(offsets)).tolist():
        postings = rows[offsets[term] : offsets[term + 1]]
        sums = np.zeros(n_terms + 1)
        for start in range(0, len(postings), _PASSAGES_PER_STEP):
            chunk = postings[start : start + _PASSAGES_PER_STEP]
            cooccurring_terms = matrix.take(chunk, axis=0).ravel().astype(np.intp)
            np.add.at(sums, cooccurring_terms, scales.take(chunk).repeat(PASSAGE_WORDS))
        sums[term] /= 2
        yield term, sums[:-1]


def _encode_upper_triangle(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Encode the nonzero upper triangle of (term, dense row) pairs as ``_TERM_PAIRS_SCHEMA``."""

    def to_sparse_row(term: int, sums: np.ndarray) -> dict:
        indices = term + np.flatnonzero(sums[term:] > 0).astype(np.int32)
        values = sums[indices].astype(np.float32)
        return {"term": term, "others": indices.tobytes(), "sums": values.tobytes()}

    while chunk := [to_sparse_row(*row) for row in islice(rows, _TERMS_PER_STEP)]:
        yield pa.RecordBatch.from_pylist(chunk)


def _decode_sparse_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for term, indices, values in zip(*batch.to_pydict().values()):
            yield term, np.frombuffer(indices, np.int32), np.frombuffer(
                values, np.float32
            )


def _multiply_gram_matrix(
    cooccurrences: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A' A ``basis`` from ``_compute_cooccurrences``, merging task sums by term stripe."""
    broadcast_vectors = cooccurrences.sparkSession.sparkContext.broadcast(
        term_vectors(basis, idf)
    )
    shape = (len(idf) + 1, basis.shape[1])

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        rows = _decode_sparse_rows(batches)
        while chunk := list(islice(rows, _TERMS_PER_STEP)):
            terms = [row[0] for row in chunk]
            upper = np.zeros((len(chunk), shape[0]), np.float32)
            for dense_row, (_, indices, values) in zip(upper, chunk):
                dense_row[indices] = values
            sums[terms] += upper @ broadcast_vectors.value
            sums += upper.T @ broadcast_vectors.value[terms]
        for start in range(0, shape[0], _TERMS_PER_STRIPE):
            if (
                stripe := sums[start : start + _TERMS_PER_STRIPE].astype(np.float32)
            ).any():
                yield pa.record_batch({"first": [start], "stripe": [stripe.tobytes()]})

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for start, stripe in zip(batch["first"].to_pylist(), batch["stripe"]):
                totals[start] = totals.get(start, 0) + np.frombuffer(
                    stripe.as_buffer(), np.float32
                )
        for start, total in totals.items():
            yield pa.record_batch({"first": [start], "stripe": [total.tobytes()]})

    schema = "first long, stripe binary"
    product = np.zeros(shape)
    partial_sums = cooccurrences.mapInArrow(multiply_partition, schema)
    for start, stripe in (
        partial_sums.repartition("first").mapInArrow(merge_stripes, schema).collect()
    ):
        stripe = np.frombuffer(stripe, np.float32).reshape(-1, shape[1])
        product[start : start + len(stripe)] = stripe
    broadcast_vectors.destroy()
    return idf[:, None] * product[:-1]
