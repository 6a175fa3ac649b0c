"""Streaming deduplication that handles arbitrarily late duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALTS = 64


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` shuffles every copy of a row to one task, so a stuck scanner would cause
    severe skew. A salted first pass therefore reduces the duplicates to one per salt. There is no
    watermark: the state holds every distinct row and should be kept on disk in RocksDB.
    """
    salted_df = stream_df.withColumn("_salt", F.spark_partition_id() % _SALTS)
    return salted_df.dropDuplicates().drop("_salt").dropDuplicates()
