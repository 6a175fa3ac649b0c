"""Pack documents into training sequences using bounded-space online best-fit bin packing.

The packer makes one pass over the chunks with a bounded number of open sequences. Each chunk goes
to the open sequence with the least free space that fits it. If a new sequence would exceed the
limit, the fullest is closed (Csirik and Johnson, "Bounded space on-line bin packing", 2001). Spark
distributes the chunks evenly across shards (the ``lane`` column), which are packed independently.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.tokens import tokenize

_ID_BYTES = 4
_LANE_SHIFT = 36
_WAVES_PER_LANE = 4


class OpenBins:
    """Best-fit packer with at most ``limit`` open bins.

    Bit f of the ``_rooms`` bitset is set when an open bin has exactly f units of free space.
    """

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self._capacity = capacity
        self._places = limit
        self._next_id = first_id
        self._rooms = 0
        self._bins_by_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if candidate_mask := self._rooms >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            bin_id, free_space = self._next_id, self._capacity
            self._next_id += 1
        if free_space > length:
            if self._places == 0:
                self._take_fullest(self._rooms)
            self._places -= 1
            self._rooms |= 1 << free_space - length
            self._bins_by_room[free_space - length].append(bin_id)
        return bin_id, self._capacity - free_space

    def _take_fullest(self, candidate_mask: int) -> tuple[int, int]:
        free_space = (candidate_mask & -candidate_mask).bit_length() - 1
        bins = self._bins_by_room[free_space]
        if len(bins) == 1:
            self._rooms ^= 1 << free_space
        self._places += 1
        return bins.pop(), free_space


def chunk_documents(
    docs: DataFrame, vocabulary: str, eos_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize ``doc_id, text`` rows into ``doc_id, piece, start, length, ids`` chunks.

    ``eos_id`` is appended to each document's tokens, so a null or empty text yields only that id.
    Only documents longer than ``capacity`` are split, and every chunk after the first is full.
    ``ids`` is encoded as little-endian uint32. Each row is a separate document regardless of its
    id. Other columns are ignored.
    """
    eos_bytes = F.lit(eos_id.to_bytes(_ID_BYTES, "little"))
    tokenized = tokenize(docs.select("doc_id", "text"), vocabulary)
    tokenized = tokenized.select("doc_id", F.concat("ids", eos_bytes).alias("ids"))
    n_tokens = F.expr(f"length(ids) div {_ID_BYTES}")
    ends = F.sequence((n_tokens - 1) % capacity + 1, n_tokens, F.lit(capacity))
    start = F.greatest(F.col("end") - capacity, F.lit(0))
    length = F.col("end") - start
    ids = F.substring(
        "ids", (_ID_BYTES * start + 1).cast("int"), (_ID_BYTES * length).cast("int")
    )
    return tokenized.select("*", F.posexplode(ends).alias("piece", "end")).select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(
    chunks: DataFrame, n_documents: int, capacity: int = 1024, open_bins: int = 2048
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within that sequence.

    ``n_documents`` is only used to size the shards. Each shard is processed in buckets (the
    ``wave`` column) of about ``open_bins`` documents, longest chunk first, so that short chunks
    fill the gaps left by long ones. Ties are broken by row hash, so task retries are deterministic.

    Duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are
    replaced. Raises if a ``length`` is null or outside the range 1 to ``capacity``.
    """
    chunks = chunks.drop("sequence_id", "offset")
    n_buckets = max(1, ceil(n_documents / open_bins))
    n_shards = ceil(n_buckets / _WAVES_PER_LANE)
    hashed = chunks.select(F.struct("*").alias("row"), F.xxhash64("*").alias("draw"))
    # Salt with the partition id so that identical rows are also spread across buckets.
    bucket = F.pmod(
        F.col("draw") % n_buckets + F.spark_partition_id(), F.lit(n_buckets)
    )
    sorted_chunks = (
        hashed.withColumn("wave", bucket)
        .withColumn("lane", F.col("wave") % n_shards)
        .repartition("lane")
        .sortWithinPartitions("lane", "wave", F.desc("row.length"), "draw")
        .select("row", "lane", "row.length")
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = bins = None
        for batch in batches:
            assignments = []
            for shard, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if length is None or not 1 <= length <= capacity:
                    raise ValueError(
                        f"A piece of length {length} does not fit {capacity} tokens"
                    )
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins, shard << _LANE_SHIFT)
                assignments.append(bins.place(length))
            columns = [batch["row"], *np.array(assignments, np.int64).reshape(-1, 2).T]
            yield pa.record_batch(columns, names=["row", "sequence_id", "offset"])

    schema = (
        sorted_chunks.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return sorted_chunks.mapInArrow(pack_partition, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            F.reduce(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
