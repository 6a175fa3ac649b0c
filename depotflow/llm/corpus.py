"""Shared Spark helpers for the corpus operators: keys, derived text columns and checkpoints."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotflow.llm.arrays import CHUNK_BYTES, text_slices
from depotflow.operators.skew import salted_join
from depotflow.sources.files import Folder, TemporaryFolder
from depotflow.sources.scratch import scratch_path, shared_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
# Keep row groups small: rows can be megabytes long, and readers load a whole row group into memory.
_CHECKPOINT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of the ``text`` column, treating null as an empty string."""
    return F.substring(F.sha2(F.coalesce("text", F.lit("")), 256), 1, 32)


def row_key(text_key_col: Column | None = None) -> Column:
    """Build a document key from its id and text hash, since ids may be null or duplicated."""
    return F.concat_ws(
        ":", "doc_id", text_key() if text_key_col is None else text_key_col
    )


def temp_column_name(docs: DataFrame, suffix: str) -> str:
    """Return a temporary column name longer than any in ``docs``, so it cannot collide."""
    return "_" * max(map(len, docs.columns)) + suffix


def drop_rejected_rows(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``row_key``, preserving all document columns."""
    join_key = temp_column_name(docs, "key")
    rejected_keys = materialize(
        rejected.select(F.col("row_key").alias(join_key)).distinct(), "rejected"
    )
    return salted_join(
        docs.withColumn(join_key, row_key()), rejected_keys, join_key, "left_anti"
    ).drop(join_key)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``text`` with ``text_no``, ``text_key``, ``n_rows`` and min ``doc_id``.

    Duplicates are aggregated before the shuffle, so they cannot cause skew. Materialize the result
    before using ``text_no``, which is regenerated on every evaluation.
    """
    texts = docs.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.min("doc_id").cast("long").alias("doc_id"), F.count("*").alias("n_rows")
    )
    return texts.withColumns(
        {"text_no": F.monotonically_increasing_id(), "text_key": text_key()}
    )


def annotate(
    docs: DataFrame,
    measure_fn: Callable[[pa.Array], Sequence],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``measure_fn`` to chunks of whole texts.

    Does not shuffle. Existing columns with the same names are replaced.
    """
    _limit_arrow_batch_size(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def measure_batch(texts: pa.Array) -> pa.Array:
        chunks = [texts[row_slice] for row_slice in text_slices(texts, chunk_bytes)]
        batches = [
            pa.record_batch(list(measure_fn(chunk)), schema=arrow_schema)
            for chunk in chunks
        ]
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    result_struct = F.arrow_udf(measure_batch, schema)(sanitized_text())
    # A generator blocks predicate pushdown, so downstream filters do not re-evaluate the UDF.
    return docs.drop(*schema.names).select("*", F.inline(F.array(result_struct)))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, where it survives executor loss.

    Shuffle files are cleaned up immediately, so a job only needs enough disk space for its largest
    step rather than for all steps combined.
    """
    return _write_checkpoint(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialize_temporarily(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the checkpoint when the context exits."""
    spark = rows.sparkSession
    folder = TemporaryFolder(Folder(spark, shared_folder(spark)), f"depotflow-{label}")
    try:
        yield _write_checkpoint(rows, folder.path)
    finally:
        folder.discard()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless a size is configured, as each has several copies in memory."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _write_checkpoint(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    _limit_arrow_batch_size(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        rows.write.options(**_CHECKPOINT_WRITE_OPTIONS).parquet(f"{folder}/rows")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")
