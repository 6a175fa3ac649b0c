"""Replay stored tables through a streaming job, for backfills and trial runs."""

from collections.abc import Iterator
from dataclasses import replace
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.schemas import INPUT_TABLES
from depotflow.sources.inputs import table_path
from depotflow.sources.landing import DEFAULT_ROWS_PER_FILE, Landing
from depotflow.sources.scratch import scratch_path, scratch_scope
from depotflow.streaming.job import TriggerConfig, StreamJob, drain_and_stop

DEFAULT_BATCHES = 3
_MIN_ROWS_PER_FILE = 5_000
_MAX_BATCH_ROWS_PER_CORE = 10_000_000


def replay(
    job: StreamJob,
    data_dir: str,
    *table_names: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream entire input tables through a job and return its output."""
    with scratch_scope():
        sources = [
            replay_table(job.warehouse.spark, data_dir, name) for name in table_names
        ]
        drain_and_stop(job.start(*sources, pace=pace))
    return job.read()


def create_empty_landing(
    spark: SparkSession, table_name: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
) -> Landing:
    """Create a temporary landing folder for an input table. Rows added together form one batch."""
    path = f"{scratch_path(spark, 'landing')}/{table_name}"
    return Landing(
        spark, path, INPUT_TABLES[table_name], rows_per_file, bytes_per_core=None
    ).create()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    n_batches: int = DEFAULT_BATCHES,
) -> Landing:
    """Return a source that streams an entire input table in about ``n_batches`` batches.

    Very large tables use more batches so that each fits in cluster memory. A table with enough
    files is streamed in place; otherwise it is first copied into smaller files.
    """
    source = Landing(spark, table_path(data_dir, table_name), INPUT_TABLES[table_name])
    n_rows = max(source.read().count(), 1)
    n_files = source.count_files()
    n_cores = spark.sparkContext.defaultParallelism
    n_batches = max(n_batches, ceil(n_rows / n_cores / _MAX_BATCH_ROWS_PER_CORE))
    if n_files >= n_batches:
        return replace(source, files_per_batch=n_files // n_batches)
    files_per_batch = min(ceil(n_rows / n_batches / _MIN_ROWS_PER_FILE), n_cores)
    landing = create_empty_landing(
        spark, table_name, ceil(n_rows / n_batches / files_per_batch)
    )
    landing.add(source.read())
    return replace(landing, files_per_batch=ceil(landing.count_files() / n_batches))


def split_into_ranges(
    df: DataFrame, order_col: str, n_ranges: int = DEFAULT_BATCHES
) -> Iterator[DataFrame]:
    """Split ``df`` into consecutive, similarly sized ranges of the non-null ``order_col``.

    Very large tables use more than ``n_ranges`` ranges so that each fits in cluster memory.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(n_ranges, ceil(df.count() / n_cores / _MAX_BATCH_ROWS_PER_CORE))
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = (
        df.select(F.percentile_approx(order_col, quantiles, 30 * n_ranges)).first()[0]
        if quantiles
        else None
    )
    for lower, upper in pairwise([None, *sorted(set(boundaries or [])), None]):
        range_df = df if lower is None else df.where(F.col(order_col) > lower)
        yield range_df if upper is None else range_df.where(F.col(order_col) <= upper)
