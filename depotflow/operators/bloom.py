"""A split-block Bloom filter stored as a table of 512-bit blocks, so it can scale to any size.

Each key hashes to one block and sets one bit in each of the block's eight words. Building the
filter takes one aggregation, and probing it takes one equi-join on the block number.
"""

from functools import cached_property, reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depotflow.sources.tables import Table

# About 13 bits per key gives a false positive rate of 1 in 300.
_KEYS_PER_BLOCK = 40
_WORDS_PER_BLOCK = 8
_MAX_BROADCAST_BLOCKS = 500_000


class BloomFilter:
    """A table-backed set membership filter with no false negatives and few false positives."""

    def __init__(self, table: Table, max_broadcast_blocks: int = _MAX_BROADCAST_BLOCKS):
        self._blocks = table.read()
        self._max_broadcast_blocks = max_broadcast_blocks

    @classmethod
    def build(cls, df: DataFrame, key: str, table: Table) -> Self:
        """Build a filter from the ``key`` column and overwrite ``table`` with its blocks."""
        n_blocks = (
            df.select(F.approx_count_distinct(key)).first()[0] // _KEYS_PER_BLOCK + 1
        )
        one = F.lit(1).cast("long")
        words = [
            F.bit_or(F.call_function("shiftleft", one, bit))
            for bit in _bit_positions(key)
        ]
        table.replace(
            df.groupBy(_block_no(key, n_blocks).alias("block_no"))
            .agg(F.array(*words).alias("words"))
            .withColumn("n_blocks", F.lit(n_blocks).cast("long"))
        )
        return cls(table)

    @cached_property
    def n_blocks(self) -> int:
        first_row = self._blocks.select("n_blocks").first()
        return first_row.n_blocks if first_row else 1

    @property
    def fits_in_memory(self) -> bool:
        """Whether ``screen`` broadcasts the filter instead of shuffling the input rows."""
        return self.n_blocks <= self._max_broadcast_blocks

    def screen(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key`` may be in the filter.

        ``key`` must have the same data type as the column used to build the filter.
        """
        blocks = self._blocks.select("block_no", "words").toDF("_block_no", "_words")
        bit_checks = [
            F.bit_get(F.col("_words")[i], bit) == 1
            for i, bit in enumerate(_bit_positions(key))
        ]
        join_condition = reduce(
            and_, bit_checks, _block_no(key, self.n_blocks) == F.col("_block_no")
        )
        lookup = F.broadcast(blocks) if self.fits_in_memory else blocks
        return df.join(lookup, join_condition, "left_semi")


def _block_no(key: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _bit_positions(key: str) -> list[Column]:
    key_hash = F.xxhash64(F.lit("bits"), key)
    return [
        F.shiftrightunsigned(key_hash, 6 * word_idx).bitwiseAND(63).cast("int")
        for word_idx in range(_WORDS_PER_BLOCK)
    ]
