"""NumPy helpers for text processing within a task: byte buffers, word spans and hashing."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Polynomial hashes modulo 2**64 collide on long Thue-Morse strings, so long spans use xxHash.
_LONG_SPAN_BYTES = 256


class Utf8Buffer:
    """Flat buffer of non-null strings or binaries; row i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array):
        _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by ``mask``, split at row boundaries."""
        boundaries = np.ones(len(mask) + 1, bool)
        boundaries[1:-1] = mask[1:] != mask[:-1]
        boundaries[self.offsets] = True
        starts = np.flatnonzero(boundaries[:-1] & mask)
        return Spans(self, starts, np.flatnonzero(boundaries[1:] & mask) + 1)

    def words(self) -> "Spans":
        """Return word spans, splitting on ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


class Spans:
    """Ordered byte ranges; the spans of row i are at indices ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, buffer: Utf8Buffer, starts: np.ndarray, ends: np.ndarray):
        self.starts, self.ends = starts, ends
        self.offsets = np.searchsorted(starts, buffer.offsets)
        self.rows = counts_to_group_ids(np.diff(self.offsets))
        self._data = buffer.data

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes, independent of its position."""
        size = len(self._data)
        lengths = self.ends - self.starts
        powers = np.cumprod(np.full(size + 1, HASH_MULTIPLIER))
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(self._data * powers[:-1], out=prefix_sums[1:])
        inv_powers = powers[size - self.starts] * np.uint64(
            pow(int(HASH_MULTIPLIER), -size, 2**64)
        )
        hashes = (
            prefix_sums[self.ends] - prefix_sums[self.starts]
        ) * inv_powers + lengths.astype(np.uint64)
        for i in np.flatnonzero(lengths >= _LONG_SPAN_BYTES):
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[self.starts[i] : self.ends[i]]
            )
        return mix_hash(hashes)

    def remaining(self) -> np.ndarray:
        """For each span, count the spans remaining in its row, including itself."""
        return self.offsets[1:][self.rows] - np.arange(len(self.rows))


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so distinct inputs never collide."""
    values = values.astype(np.uint64)
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a big-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def window_min_hashes(data: np.ndarray, width: int, ngram_size: int) -> np.ndarray:
    """Return the minimum byte n-gram hash (minimizer) in each sliding window of ``width`` bytes.

    Identical windows have the same minimizer, and adjacent windows usually do. ``ngram_size`` must
    be at least 8.
    """
    block_hashes = uint64_windows(data) * HASH_MULTIPLIER
    block_hashes ^= block_hashes >> np.uint64(32)
    hashes = block_hashes[ngram_size - 8 :] * HASH_MULTIPLIER
    for shift in range(0, ngram_size - 8, 8):
        hashes = (hashes + block_hashes[shift : shift + len(hashes)]) * HASH_MULTIPLIER
    n_covered = 1
    while shift := min(n_covered, width - ngram_size + 1 - n_covered):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        n_covered = n_covered + shift
    return hashes.view(np.int64)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert contiguous group sizes to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand contiguous group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def factorize_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return dictionary codes, assigned in order of appearance, and a first-occurrence mask."""
    codes = pc.dictionary_encode(pa.array(values)).indices.to_numpy()
    return codes, run_start_mask(np.maximum.accumulate(codes))


def coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of positions covered by windows of ``width``. ``starts`` must be distinct."""
    deltas = np.zeros(size + width, np.int8)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:size], dtype=np.int32) > 0


def slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each smaller than ``limit`` excluding its last item."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def text_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Group whole texts into chunks to limit task memory use regardless of batch size."""
    return slices(pc.binary_length(texts).to_numpy(), limit)
