"""Rank the suffixes of byte strings using distributed prefix doubling with discarding.

A suffix's initial rank is a 64-bit fingerprint of its first 8 to 16 bytes. In each pass Spark sorts
the pairs (rank at i, rank at i + offset), and equal pairs take their minimum position as the rank
of the longer prefix. Suffixes with a unique pair are discarded. The offset doubles until the prefix
length reaches the threshold (Manber and Myers, 1993; Dementiev et al., "Better external memory
suffix array construction", 2008).

Ranks are stored in blocks in position order, so pairing them takes an array shift instead of a
join. Each block deduplicates its pairs before the shuffle, so frequent strings do not become hot
keys, and receives results only for pairs that also occur in other blocks.

When similar regions are adjacent, most substrings occur in a single block and are ranked locally.
To identify them, blocks first compare anchors (minimizers): the minimum hash over a substring's
long n-grams.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depotflow.llm.arrays import (
    Utf8Buffer,
    uint64_windows,
    window_min_hashes,
    mix_hash,
    factorize_values,
    counts_to_offsets,
    ranges,
    run_start_mask,
    slices,
)
from depotflow.llm.bundles import map_and_shuffle
from depotflow.llm.corpus import materialize

_MAX_SEED_BYTES = 16
# An anchor almost as long as its substring rarely repeats unless the substring does, but is still
# shared by adjacent substrings.
_ANCHOR_FRACTION = 7 / 8
# Each pass sorts its pairs in this many sequential parts to reduce peak disk usage.
_SORT_PARTS = 2
_PAIR_MULTIPLIER = 0x2545F4914F6CDD1D
# A position packs the partition id, the block index in that partition and the byte offset.
_BLOCK_BITS = 18
_BYTE_BITS = 24
_BLOCKS_SCHEMA = (
    "block long, text_no array<long>, doc_id array<long>, start array<long>, size array<long>, "
    "ranks binary"
)
_MARKED_BLOCKS_SCHEMA = f"{_BLOCKS_SCHEMA}, shared_at array<long>, n_shared array<long>"
_SPANS_SCHEMA = "text_no long, start long, end long"


class DoublingPass(NamedTuple):
    """A pass that pairs ``length``-byte ranks ``offsets[0]`` apart; later passes use the rest."""

    length: int
    offsets: list[int]


def find_repeated_spans(
    regions: DataFrame, min_bytes: int, block_bytes: int = 1 << 19
) -> DataFrame:
    """Find spans covered by ``min_bytes``-long substrings that also occur under a lower ``doc_id``.

    ``regions`` has ``text_no, doc_id, start, bytes``, each row a text slice of at most a few
    megabytes. Fewer pairs are shuffled if similar regions are adjacent. Returns ``text_no, start,
    end``, where spans may overlap.
    """
    lengths = [-(-min_bytes // 2), min_bytes]
    while lengths[0] > _MAX_SEED_BYTES:
        lengths.insert(0, -(-lengths[0] // 2))
    *steps, last_step = (
        DoublingPass(n, np.diff(lengths[i:]).tolist())
        for i, n in enumerate(lengths[:-1])
    )
    blocks = regions.mapInArrow(
        lambda batches: _blocks(batches, block_bytes), _BLOCKS_SCHEMA
    )
    blocks = _mark_shared(materialize(blocks, "blocks"), min_bytes)
    for step in steps:
        blocks = _sort_pairs(
            materialize(blocks, "ranks"),
            step,
            "position",
            _update_ranks,
            _MARKED_BLOCKS_SCHEMA,
        )
    return _sort_pairs(
        materialize(blocks, "ranks"),
        last_step,
        "doc_id",
        _find_duplicate_spans,
        _SPANS_SCHEMA,
    )


def _mark_shared(blocks: DataFrame, min_bytes: int) -> DataFrame:
    """Mark runs of substrings whose anchor also occurs in another block.

    Adds ``shared_at`` (run start offsets) and ``n_shared`` (run lengths).
    """

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"]):
                anchors = _anchor_runs(batch.slice(row, 1), min_bytes)[
                    "anchor"
                ].unique()
                yield pa.record_batch(
                    {"anchor": anchors, "asker": pa.repeat(block_id, len(anchors))}
                )

    def add_shared_runs(block: pa.Table, matches: pa.Table) -> pa.Table:
        runs = _anchor_runs(block, min_bytes)
        runs = runs.filter(pc.is_in(runs["anchor"], matches["anchor"]))
        # Merge adjacent runs by dropping their common boundary.
        boundaries = np.setxor1d(runs["start"], runs["end"], assume_unique=True)
        starts = boundaries[::2]
        counts = np.diff(boundaries)[::2]
        return block.append_column("shared_at", [[starts]]).append_column(
            "n_shared", [[counts]]
        )

    shared_anchors = (
        map_and_shuffle(blocks, emit_anchors, ["anchor"], "asker")
        .withColumn(
            "n_blocks", F.count("*").over(Window.partitionBy("anchor", "shard"))
        )
        .where("n_blocks > 1")
        .select("asker", "anchor")
    )
    by_block = blocks.groupBy("block").cogroup(shared_anchors.groupBy("asker"))
    return by_block.applyInArrow(add_shared_runs, _MARKED_BLOCKS_SCHEMA)


def _anchor_runs(block: pa.Table | pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Return ``anchor, start, end`` for each run of consecutive substrings with the same anchor."""
    content = np.frombuffer(block["ranks"][0].as_buffer(), np.uint8)
    anchors = window_min_hashes(content, min_bytes, int(min_bytes * _ANCHOR_FRACTION))
    is_valid = _valid_start_mask(_list_column_to_numpy(block, "size"), min_bytes)[
        : len(anchors)
    ]
    boundaries = np.append(
        np.flatnonzero(run_start_mask(anchors, is_valid)), len(anchors)
    )
    starts, ends = boundaries[:-1], boundaries[1:]
    runs = pa.record_batch({"anchor": anchors[starts], "start": starts, "end": ends})
    return runs.filter(is_valid[starts])


def _sort_pairs(
    blocks: DataFrame, step: DoublingPass, label: str, finalize: Callable, schema: str
) -> DataFrame:
    """Compute the minimum ``label`` per rank pair, then apply ``finalize`` to each block."""
    shuffle_cols = list(dict.fromkeys(["left", "right", "position", label]))

    def emit_pairs(
        part: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                pairs = _RankPairs(batch.slice(row, 1), step, shared_only=True)
                distinct = pa.record_batch(
                    {name: getattr(pairs, name) for name in shuffle_cols}
                )
                yield distinct.filter(pairs.left % _SORT_PARTS == part)

    def find_shared_pairs(part: int) -> DataFrame:
        window = Window.partitionBy("left", "right", "shard")
        # Only subsequent passes need every repeated pair; the final pass needs just lower labels.
        condition = "n_blocks > 1" if step.offsets[1:] else f"least < {label}"
        return (
            map_and_shuffle(
                blocks, partial(emit_pairs, part), shuffle_cols[:2], *shuffle_cols[2:]
            )
            .withColumns(
                {
                    "least": F.min(label).over(window),
                    "n_blocks": F.count("*").over(window),
                }
            )
            .where(condition)
            .select(
                F.shiftright("position", _BYTE_BITS).alias("asker"), "position", "least"
            )
        )

    def merge_matches(block: pa.Table, matches: pa.Table) -> pa.Table:
        pairs = _RankPairs(block, step)
        least = getattr(pairs, label).copy()
        repeats = np.bincount(pairs.numbers) > 1
        local_offsets = matches["position"].to_numpy() - (
            block["block"][0].as_py() << _BYTE_BITS
        )
        pair_indices = pairs.numbers[np.searchsorted(pairs.at, local_offsets)]
        least[pair_indices], repeats[pair_indices] = matches["least"].to_numpy(), True
        return finalize(block, pairs, least, repeats)

    parts = [
        materialize(find_shared_pairs(part), "shared-pairs")
        for part in range(_SORT_PARTS)
    ]
    shared_pairs = reduce(DataFrame.union, parts)
    return (
        blocks.groupBy("block")
        .cogroup(shared_pairs.groupBy("asker"))
        .applyInArrow(merge_matches, schema)
    )


class _RankPairs:
    """A block's distinct rank pairs: ``left``, ``right``, first ``position``, minimum ``doc_id``.

    ``at`` holds the byte offsets of the active suffixes, and ``numbers`` their pair indices.
    ``shared_only`` restricts them to those needed for substrings that may occur in another block.
    """

    def __init__(
        self,
        block: pa.Table | pa.RecordBatch,
        step: DoublingPass,
        shared_only: bool = False,
    ):
        offset, *later_offsets = step.offsets
        self._block = block
        self.length = step.length + offset
        self.sizes = _list_column_to_numpy(block, "size")
        final_length = self.length + sum(later_offsets)
        is_active = (
            _shared_start_mask(block)
            if shared_only
            else _valid_start_mask(self.sizes, final_length)
        )
        for shift in later_offsets:
            is_active[shift:] |= is_active[:-shift].copy()
        if step.length <= _MAX_SEED_BYTES:
            ranks = _initial_ranks(block["ranks"][0].as_buffer(), step.length)
        else:
            ranks = _decompress_ranks(block["ranks"][0].as_buffer())
            is_active[:-offset] &= (ranks[:-offset] >= 0) & (ranks[offset:] >= 0)
        self.at = np.flatnonzero(is_active)

        left = ranks[self.at]
        right = ranks[offset:][self.at]
        for salt in count():
            self.numbers, is_first = factorize_values(
                left * (_PAIR_MULTIPLIER + 2 * salt) + right
            )
            self.left = left[is_first]
            self.right = right[is_first]
            if np.array_equal(self.left[self.numbers], left):
                break
        self.position = (block["block"][0].as_py() << _BYTE_BITS) + self.at[is_first]

    @property
    def doc_id(self) -> np.ndarray:
        min_doc_ids = np.full(len(self.left), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, self.numbers, self.own_ids())
        return min_doc_ids

    def own_ids(self) -> np.ndarray:
        return _list_column_to_numpy(self._block, "doc_id").repeat(self.sizes)[self.at]


def _shared_start_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a mask of the start offsets of substrings that may occur in another block."""
    mask = np.zeros(_list_column_to_numpy(block, "size").sum(), bool)
    mask[
        ranges(
            _list_column_to_numpy(block, "shared_at"),
            _list_column_to_numpy(block, "n_shared"),
        )
    ] = True
    return mask


def _valid_start_mask(sizes: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the start offsets where a ``length``-byte substring fits in its region."""
    n_substrings = np.maximum(sizes - length + 1, 0)
    run_lengths = np.column_stack([n_substrings, sizes - n_substrings]).ravel()
    return np.tile([True, False], len(n_substrings)).repeat(run_lengths)


def _initial_ranks(content: pa.Buffer, length: int) -> np.ndarray:
    words = uint64_windows(np.frombuffer(content, np.uint8))
    tail_words = words[length - 8 :]
    return (mix_hash(words[: len(tail_words)]) + tail_words).view(np.int64)


def _update_ranks(
    block: pa.Table, pairs: _RankPairs, least: np.ndarray, repeats: np.ndarray
) -> pa.Table:
    ranks = np.full(pairs.sizes.sum(), -1)
    ranks[pairs.at] = np.where(repeats, least, -1)[pairs.numbers]
    return block.drop_columns("ranks").append_column(
        "ranks", [[_compress_ranks(ranks)]]
    )


def _find_duplicate_spans(
    block: pa.Table, pairs: _RankPairs, least: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return a span for each run of suffixes whose prefix also occurs in an earlier document."""
    starts = pairs.at[least[pairs.numbers] < pairs.own_ids()]
    firsts = starts[np.diff(starts, prepend=-2) > 1]
    lasts = starts[np.diff(starts, append=1 << 62) > 1]
    offsets = counts_to_offsets(pairs.sizes)
    regions = np.searchsorted(offsets, firsts, "right") - 1
    shift = _list_column_to_numpy(block, "start")[regions] - offsets[regions]
    columns = [
        _list_column_to_numpy(block, "text_no")[regions],
        firsts + shift,
        lasts + shift + pairs.length,
    ]
    return pa.table(columns, names=["text_no", "start", "end"])


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive regions into one row per block; ``ranks`` initially holds the raw bytes."""
    block_ids = count(TaskContext.get().partitionId() << _BLOCK_BITS)
    for batch in batches:
        sizes = np.diff(Utf8Buffer(batch["bytes"]).offsets)
        for rows in slices(sizes, block_bytes):
            data = Utf8Buffer(batch["bytes"][rows]).data
            if len(data) >> _BYTE_BITS:
                raise ValueError(f"A block of {len(data)} bytes is too large")
            list_columns = {
                name: [batch[name][rows].to_numpy()]
                for name in ("text_no", "doc_id", "start")
            }
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    **list_columns,
                    "size": [sizes[rows]],
                    "ranks": [data.tobytes()],
                }
            )


def _list_column_to_numpy(block: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return block[name][0].values.to_numpy()


def _compress_ranks(ranks: np.ndarray) -> bytes:
    """Delta-encode and compress ranks; those in a repeated span increase by one and pack well."""
    return zstandard.compress(np.diff(ranks, prepend=0).tobytes(), 1)


def _decompress_ranks(compressed: pa.Buffer) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(compressed), np.int64))
