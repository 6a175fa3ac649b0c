"""Deterministic splitting of oversized micro-batches, so that retries produce the same chunks."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.sequences import with_global_row_number
from depotflow.sources.scratch import materialize


def split_batch(df: DataFrame, n_rows: int, max_rows: int) -> Iterator[DataFrame]:
    """Yield chunks of at most ``max_rows`` rows, in order of the first two columns.

    For Kafka messages these are the partition and offset, so each chunk is an offset range.
    """
    hashed_df = df.withColumn("_tie", F.xxhash64(*df.columns))
    numbered_df = materialize(
        with_global_row_number(hashed_df, [*df.columns[:2], "_tie"], "_row_no"), "batch"
    )
    for start in range(0, n_rows, max_rows):
        chunk_df = numbered_df.where(
            F.col("_row_no").between(start + 1, start + max_rows)
        )
        yield chunk_df.select(df.columns)
