"""Byte-level interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

Bytes work for any script and need no vocabulary. Each n-gram is encoded losslessly as one integer
key: a leading 1 followed by its bytes. Dropping the last byte of a key gives its context key.

The model is a DataFrame that is never collected or broadcast. For scoring, documents are
partitioned into blocks. Each block joins its distinct n-grams to the model, which Spark partitions
by n-gram, and fetches only the entries it needs, so a frequent n-gram is looked up once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.llm.arrays import (
    CHUNK_BYTES,
    Utf8Buffer,
    uint64_windows,
    counts_to_offsets,
    ranges,
    slices,
    text_slices,
)
from depotflow.llm.corpus import (
    annotate,
    materialize,
    materialize_temporarily,
    sanitized_text,
)

# Sentinel bytes that never occur in UTF-8.
TEXT_START = 0xFF
REPEATED_WORD = 0xFE

_MAX_ORDER = 7
# Standard defaults for the three discounts, used when counts are too sparse to estimate them.
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model whose ``entries`` DataFrame has the columns ``gram, share, backoff``.

    P(byte | context) = share(context + byte) + backoff(context) * P(byte | shorter context), with
    a base case of 1/256. Missing entries default to share 0 and backoff 1.
    """

    order: int
    entries: DataFrame


def fit_kneser_ney(training_docs: DataFrame, order: int = 5) -> NgramModel:
    """Train on the full ``text`` of every row. Empty input gives a uniform byte distribution."""
    if not 2 <= order <= _MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {_MAX_ORDER}")
    texts = training_docs.select(sanitized_text().alias("text"))
    partial_counts = texts.mapInArrow(
        lambda batches: _count_ngrams(batches, order), "gram long, count long"
    )
    ngram_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    with (
        materialize_temporarily(ngram_counts, "ngrams") as ngram_counts,
        materialize_temporarily(
            _with_continuation_counts(ngram_counts, order), "counts"
        ) as counts,
    ):
        # A context has at most 256 continuations, so this window has no hot keys.
        context_window = Window.partitionBy(F.shiftright("gram", 8))
        discount = _discount(counts, order)
        total = F.sum("count").over(context_window)
        weighted = counts.select(
            "gram",
            ((F.col("count") - discount) / total).alias("share"),
            (F.sum(discount).over(context_window) / total).alias("backoff"),
        )
        entries = (
            weighted.selectExpr(
                "stack(2, gram, share, null, shiftright(gram, 8), null, backoff) AS (gram, s, b)"
            )
            .groupBy("gram")
            .agg(
                F.coalesce(F.max("s"), F.lit(0)).cast("float").alias("share"),
                F.coalesce(F.max("b"), F.lit(1)).cast("float").alias("backoff"),
            )
        )
        return NgramModel(order, materialize(entries, "ngram-model"))


def score_perplexity(
    docs: DataFrame, model: NgramModel, block_bytes: int = 32 << 20
) -> DataFrame:
    """Return every row with ``text`` replaced by ``n_bytes`` and per-byte ``perplexity``.

    Perplexity is null for null or empty text. Each task holds one block of about ``block_bytes``
    of text in compressed form, plus the model entries for that block.
    """
    docs = docs.drop("n_bytes", "perplexity")
    passthrough_cols = docs.drop("text").columns
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(
        ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    order = model.order

    rows = docs.select(
        F.struct(F.lit(0), *[F.col(f"`{name}`") for name in passthrough_cols]), "text"
    )
    rows = annotate(
        rows.toDF("row", "text"), _compress_symbols, "n_bytes long, symbols binary"
    )
    # Salt with the partition ID so that duplicate rows are also spread across blocks.
    block_id = F.pmod(
        F.xxhash64("row", "symbols") % n_blocks + F.spark_partition_id(),
        F.lit(n_blocks),
    )
    blocks = rows.select("row", "n_bytes", "symbols", block_id.alias("block")).groupBy(
        "block"
    )
    lookup_keys = blocks.applyInArrow(
        lambda block: _collect_lookup_keys(block, order), "asker long, gram long"
    )
    block_entries = lookup_keys.join(model.entries, "gram").groupBy("asker")
    schema = (
        StructType([rows.schema["row"]])
        .add("n_bytes", "long")
        .add("perplexity", "double")
    )
    scored = blocks.cogroup(block_entries).applyInArrow(
        lambda block, entries: _score_block(block, entries, order), schema
    )
    return scored.select(
        *[F.col("row")[name].alias(name) for name in passthrough_cols],
        *schema.names[1:],
    )


def _with_continuation_counts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return ``n, gram, count`` for all orders; lower orders count distinct preceding bytes."""

    def suffix_key(n: Column) -> Column:
        leading_bit = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * n)
        return (
            F.col("gram")
            .bitwiseAND(leading_bit - 1)
            .bitwiseOR(leading_bit)
            .alias("gram")
        )

    n = F.col("n")
    exploded = ngram_counts.select(
        "gram", F.explode(F.sequence(F.lit(2), F.lit(order))).alias("n")
    )
    distinct_suffixes = exploded.select(n, suffix_key(n)).distinct()
    continuation_counts = distinct_suffixes.groupBy(
        (n - 1).alias("n"), suffix_key(n - 1)
    ).count()
    return continuation_counts.unionByName(ngram_counts.withColumn("n", F.lit(order)))


def _discount(counts: DataFrame, order: int) -> Column:
    """Return the discount for a count of 1, 2 or 3+, estimated per order from counts of counts."""
    histogram = (
        counts.where(F.col("count") <= 4)
        .groupBy("n", F.col("count").alias("times"))
        .count()
    )
    counts_of_counts = {(n, freq): n_grams for n, freq, n_grams in histogram.collect()}
    discounts = []
    for n in range(1, order + 1):
        discounts += _estimate_discounts(
            [counts_of_counts.get((n, freq), 0) for freq in (1, 2, 3, 4)]
        )
    return F.get(
        F.lit(discounts), (3 * F.col("n") + F.least("count", F.lit(3)) - 4).cast("int")
    )


def _estimate_discounts(counts_of_counts: list[int]) -> list[float]:
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def _encode_symbols(chunk: pa.Array) -> list[np.ndarray]:
    """Encode each text as the normalised byte sequence used by the model.

    All digits map to "0". The space before a word that repeats the previous one is replaced with
    ``REPEATED_WORD``, since a few bytes of context are too short to detect the repetition.
    """
    texts = Utf8Buffer(chunk)
    words = texts.words()
    hashes = words.hashes()
    is_repeat = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    symbols = texts.data.copy()
    symbols[(symbols > ord("0")) & (symbols <= ord("9"))] = ord("0")
    symbols[words.starts[1:][is_repeat] - 1] = REPEATED_WORD
    return np.split(symbols, texts.offsets[1:-1])


def _ngram_keys(texts: list, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each symbol of the texts."""
    lengths = np.array([len(text) for text in texts])
    padded = np.frombuffer(
        bytes([TEXT_START] * (order - 1)).join([b"", *texts]), np.uint8
    )
    starts = ranges(counts_to_offsets(lengths + order - 1)[:-1], lengths)
    grams = (uint64_windows(padded)[starts] >> np.uint64(64 - 8 * order)).view(np.int64)
    return grams | 1 << 8 * order


def _suffix_keys(grams: np.ndarray, order: int) -> Iterator[np.ndarray]:
    return (grams & (1 << 8 * n) - 1 | 1 << 8 * n for n in range(1, order + 1))


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            codes, grams = pd.factorize(
                _ngram_keys(_encode_symbols(batch["text"][rows]), order)
            )
            yield pa.record_batch({"gram": grams, "count": np.bincount(codes)})


def _compress_symbols(chunk: pa.Array) -> tuple[list[int], list[bytes]]:
    texts = _encode_symbols(chunk)
    compressor = zstandard.ZstdCompressor(level=1)
    return [len(text) for text in texts], [compressor.compress(text) for text in texts]


def _iter_block_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[slice, np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    for rows in slices(block["n_bytes"].to_numpy(), CHUNK_BYTES):
        texts = [
            decompressor.decompress(text) for text in block["symbols"][rows].to_pylist()
        ]
        yield rows, _ngram_keys(texts, order)


def _collect_lookup_keys(block: pa.Table, order: int) -> pa.Table:
    """Return a block's distinct n-gram and context keys for all orders."""
    seen = []
    for _, grams in _iter_block_ngrams(block, order):
        seen.append(pd.unique(grams))
        if sum(map(len, seen)) > 2 * len(seen[0]):
            seen = [pd.unique(np.concatenate(seen))]
    keys = [pd.unique(grams) for grams in _suffix_keys(np.concatenate(seen), order)]
    keys = np.sort(pd.unique(np.concatenate(keys + [grams >> 8 for grams in keys])))
    return pa.table({"asker": pa.repeat(block["block"][0], len(keys)), "gram": keys})


def _score_block(block: pa.Table, entries: pa.Table, order: int) -> pa.Table:
    gram_index = pd.Index(entries["gram"].to_numpy())
    # Missing keys get index -1, which selects the appended default.
    shares = np.append(entries["share"].to_numpy(), 0.0).astype(float)
    backoffs = np.append(entries["backoff"].to_numpy(), 1.0).astype(float)
    lengths = block["n_bytes"].to_numpy()
    bits = np.zeros(len(block))
    for rows, grams in _iter_block_ngrams(block, order):
        codes, distinct_grams = pd.factorize(grams)
        probs = 1 / 256
        for suffix in _suffix_keys(distinct_grams, order):
            probs *= backoffs[gram_index.get_indexer(suffix >> 8)]
            probs += shares[gram_index.get_indexer(suffix)]
        neg_log_probs = -np.log2(probs).take(codes)
        non_empty = lengths[rows] > 0
        bits[rows][non_empty] = np.add.reduceat(
            neg_log_probs, counts_to_offsets(lengths[rows])[:-1][non_empty]
        )
    perplexity = pa.array(np.exp2(bits / np.maximum(lengths, 1)), mask=lengths == 0)
    return block.select(["row", "n_bytes"]).append_column("perplexity", perplexity)
