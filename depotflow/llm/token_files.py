"""Flat token files: fixed-width token ids, a separator id after each document, and no index."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depotflow.llm.corpus import materialize
from depotflow.llm.tokens import tokenize


@dataclass(frozen=True)
class TokenFormat:
    """The document separator id and the NumPy dtype of all token ids."""

    separator: int
    id_type: str = "<u2"


def write_token_files(
    docs: DataFrame, output_dir: str, vocab_path: str, token_format: TokenFormat
) -> None:
    """Tokenize ``text`` and write the ids to a new directory, one file per partition, in order.

    The separator should be a special token, since input text is never encoded to one here. Null or
    empty text produces only a separator.
    """
    tokenized = tokenize(
        docs.select("text"), vocab_path, token_format.id_type, special_as_text=True
    )
    separator = np.array(token_format.separator, token_format.id_type).tobytes()
    # The text writer copies bytes unchanged and commits a file only when its task succeeds.
    writer = tokenized.select(F.col("ids").cast("string")).write.option(
        "encoding", "ISO-8859-1"
    )
    writer.text(output_dir, compression="none", lineSep=separator.decode("latin-1"))


def count_tokens(
    spark: SparkSession,
    path: str,
    token_format: TokenFormat,
    block_tokens: int = 1 << 23,
) -> DataFrame:
    """Return ``file, doc_no, start, n_tokens, closed`` for each document in the files at ``path``.

    ``doc_no`` and the token offset ``start`` are zero-based within each file, and ``n_tokens``
    excludes the separator. Tasks scan blocks of ``block_tokens`` independently, so neither a file
    nor a document has to fit in memory. A prefix scan over one summary row per block then gives
    each block the number of preceding documents and the end offset of the last one.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``closed`` set to false, and a truncated final id is ignored. Empty files and
    directories produce no rows. Blocks are read with PyArrow from a mounted path, HDFS, S3 or GCS.
    """
    bytes_per_id = np.dtype(token_format.id_type).itemsize
    file_listing = spark.read.format("binaryFile").load(path)
    files = file_listing.select(
        F.col("_metadata.file_path").alias("file"),
        F.expr(f"length div {bytes_per_id}").alias("size"),
    )
    block_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(block_tokens))
    blocks = materialize(
        files.where("size > 0").withColumn("first", F.explode(block_starts)),
        "token-blocks",
    )
    n_partitions = max(
        1, min(blocks.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    scanned = blocks.repartition(n_partitions, "file", "first").mapInArrow(
        lambda batches: _find_document_ends(batches, token_format, block_tokens),
        "file string, size long, first long, ends array<long>",
    )
    scanned = materialize(scanned, "separators")

    summaries = scanned.select(
        "file",
        "first",
        F.size("ends").alias("n_ends"),
        F.array_max("ends").alias("last_end"),
    )
    preceding_window = (
        Window.partitionBy("file")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_stats = summaries.select(
        "file",
        "first",
        F.coalesce(F.sum("n_ends").over(preceding_window), F.lit(0)).alias(
            "docs_before"
        ),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    previous_ends = F.slice(
        F.array_prepend("ends", F.col("end_before")), 1, F.size("ends")
    )
    bounds = F.arrays_zip(previous_ends.alias("previous"), F.col("ends").alias("end"))
    documents = scanned.join(prefix_stats, ["file", "first"]).select(
        "file", "size", "docs_before", F.posexplode(bounds).alias("number", "bounds")
    )
    start = F.col("bounds.previous") + 1
    end = F.col("bounds.end")
    return documents.select(
        "file",
        (F.col("docs_before") + F.col("number")).alias("doc_no"),
        start.alias("start"),
        (end - start).alias("n_tokens"),
        (end < F.col("size")).alias("closed"),
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch], token_format: TokenFormat, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block with an ``ends`` column of file-relative document end offsets, in tokens."""
    bytes_per_id = np.dtype(token_format.id_type).itemsize
    for batch in batches:
        for row_idx, block in enumerate(batch.to_pylist()):
            block_start = block["first"]
            file_tokens = block["size"]
            fs, path = FileSystem.from_uri(block["file"])
            with fs.open_input_file(path) as file:
                content = file.read_at(
                    bytes_per_id * min(block_tokens, file_tokens - block_start),
                    bytes_per_id * block_start,
                )
            ids = np.frombuffer(content, token_format.id_type)
            ends = block_start + np.flatnonzero(ids == token_format.separator)
            if (
                block_start + len(ids) == file_tokens
                and ids[-1] != token_format.separator
            ):
                ends = np.append(ends, file_tokens)
            ends_array = pa.ListArray.from_arrays([0, len(ends)], ends)
            yield batch.slice(row_idx, 1).append_column("ends", ends_array)
