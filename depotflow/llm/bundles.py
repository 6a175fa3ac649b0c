"""Batched shuffle for large numbers of small rows, where Spark's per-row overhead dominates."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.arrays import mix_hash, counts_to_offsets

Batches = Iterator[pa.RecordBatch]

_MAX_BUFFERED_ROWS = 1 << 19


def map_and_shuffle(
    df: DataFrame,
    map_func: Callable[[Batches], Batches],
    keys: Sequence[str],
    *value_cols: str,
    int_keys: bool = False,
) -> DataFrame:
    """Map to long columns with ``mapInArrow`` and repartition by ``keys``, packing rows in arrays.

    Adds a ``shard`` column containing each row's partition id. A window whose partition keys
    include that column needs no additional shuffle.

    ``int_keys`` truncates hashed keys to 32 bits after the shard is computed from all 64. Distinct
    keys can then collide, but only within a shard, so the probability depends on the shard size.
    """
    n_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first_col, *other_cols = columns = [*keys, *value_cols]
    int32_cols = keys if int_keys else []
    arrow_schema = pa.schema(
        {name: pa.int32() if name in int32_cols else pa.int64() for name in columns}
    )

    def pack_by_shard(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(buffer)
        shards = mix_hash(sum(batch[key].to_numpy() for key in keys)) % np.uint64(
            n_shards
        )
        shards = shards.astype(np.min_scalar_type(n_shards))
        order = np.argsort(shards, kind="stable")
        counts = np.bincount(shards)
        nonempty_shards = np.flatnonzero(counts).astype(np.int32)
        offsets = counts_to_offsets(counts[nonempty_shards])
        batch = batch.select(columns).cast(arrow_schema, safe=False)
        arrays = [
            pa.ListArray.from_arrays(offsets, batch[name].take(order))
            for name in columns
        ]
        return pa.record_batch([nonempty_shards, *arrays], names=["shard", *columns])

    def map_and_pack(batches: Batches) -> Batches:
        buffer, n_buffered = [], 0
        for batch in map_func(batches):
            for start in range(0, len(batch), _MAX_BUFFERED_ROWS):
                buffer.append(batch.slice(start, _MAX_BUFFERED_ROWS))
                if (n_buffered := n_buffered + len(buffer[-1])) >= _MAX_BUFFERED_ROWS:
                    yield pack_by_shard(buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield pack_by_shard(buffer)

    array_fields = [
        f"{name} array<{'int' if name in int32_cols else 'long'}>" for name in columns
    ]
    schema = ", ".join(["shard int", *array_fields])
    shuffled_df = df.mapInArrow(map_and_pack, schema).repartitionById(n_shards, "shard")
    exploded_df = shuffled_df.select(
        "shard", *other_cols, F.posexplode(first_col).alias("at", first_col)
    )
    return exploded_df.select(
        first_col, *[F.get(name, "at").alias(name) for name in other_cols], "shard"
    )
