"""Streaming jobs with exactly-once semantics across restarts.

Spark replays a micro-batch if the job stopped before committing it. Every batch therefore has an
idempotency key that is stable across retries, and tables accept each key only once.
"""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Self
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotflow.sources.files import Folder
from depotflow.sources.landing import Source
from depotflow.sources.scratch import cached, scratch_scope
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.parts import split_batch

logger = logging.getLogger(__name__)

_STOP_CHECK_SECONDS = 0.2

# For streams with little state: use few shuffle partitions, since each gets its own state store.
SMALL_STATE_CONFIG = {"spark.sql.shuffle.partitions": "4"}
# For streams whose state grows with the data and must be kept off the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """A stream's trigger interval and maximum number of rows per batch.

    With an ``interval`` such as ``"5 seconds"`` the stream runs until it is stopped. Without one it
    processes all available data in micro-batches and then terminates.
    """

    interval: str | None = None
    max_rows: int | None = None


class StreamJob(ABC):
    """Base class for jobs that incrementally update warehouse tables from one or more sources.

    The checkpoint path is derived from the job's ``name``, the source names and a ``version``.
    Changing any of them reprocesses the sources from the beginning and writes their rows again, so
    start with empty tables in that case. ``settings`` holds Spark config for this stream only, and
    ``cache_batches`` is passed to ``start_foreach_batch`` as ``cache``.
    """

    name: ClassVar[str]
    default_pace: ClassVar[TriggerConfig] = TriggerConfig(interval="1 minute")
    settings: ClassVar[Mapping[str, str]] = {}
    cache_batches: ClassVar[bool] = True

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def prepare(self, *stream_dfs: DataFrame) -> DataFrame:
        """Combine the source streams into one stream whose batches are passed to ``apply``."""
        return reduce(DataFrame.unionByName, stream_dfs)

    @abstractmethod
    def apply(self, batch_df: DataFrame, idempotency_key: str, /) -> None:
        """Write a micro-batch. A repeated call with the same key must be a no-op."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(
        self, *sources: Source, pace: TriggerConfig | None = None, version: int = 1
    ) -> StreamingQuery:
        """Start or resume the job without blocking."""
        pace = pace or self.default_pace
        source_names = "+".join(source.name for source in sources)
        checkpoint = self.warehouse.checkpoint(self.name, source_names, f"v{version}")
        stream_df = self.prepare(*[source.stream(pace.max_rows) for source in sources])
        stream_df = (
            _with_isolated_session(stream_df, self.settings)
            if self.settings
            else stream_df
        )
        return start_foreach_batch(
            stream_df,
            self.apply,
            checkpoint,
            pace.interval,
            self.cache_batches,
            pace.max_rows,
        )

    def catch_up(self, *sources: Source, max_rows: int | None = None) -> Self:
        """Process all available data, blocking until it has been written."""
        drain_and_stop(self.start(*sources, pace=TriggerConfig(max_rows=max_rows)))
        return self


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None = None,
    cache: bool = False,
    max_rows: int | None = None,
) -> StreamingQuery:
    """Call ``handler(df, idempotency_key)`` for each non-empty batch, resuming from ``checkpoint``.

    The key includes the checkpoint's query ID, because batch IDs restart at 0 with a new
    checkpoint. With ``cache``, each batch is fully materialized once, up front. This is required
    for handlers that reuse the batch, and for stateful streams, which must process every row even
    if the handler skips a batch that was already written.

    A batch that exceeds ``max_rows``, for example because of a large file, is processed in chunks,
    one ``interval`` apart and each with its own key. Marker files in the checkpoint directory
    record completed chunks, so only the most recently started chunk can be replayed.
    """
    query_manager, cache = stream_df.sparkSession.streams, cache or bool(max_rows)

    def process_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope(), cached(df) if cache else nullcontext():
            n_rows = df.count() if cache else int(not df.isEmpty())
            marker_dir = Folder(df.sparkSession, checkpoint) / f"parts/{batch_id}"
            # A partially processed batch keeps its original chunk size, even if max_rows changed.
            saved_sizes = [
                int(name.removeprefix("cap-")) for name in marker_dir.names("cap-*")
            ]
            if saved_sizes or (max_rows and n_rows > max_rows):
                process_chunks(
                    df, query_id, batch_id, marker_dir, *saved_sizes or [max_rows]
                )
            elif n_rows:
                handler(df, f"{query_id}.{batch_id}")
            logger.info("Finished batch %d of %s", batch_id, checkpoint)

    def process_chunks(
        df: DataFrame, query_id: str, batch_id: int, marker_dir: Folder, chunk_size: int
    ) -> None:
        (marker_dir / f"cap-{chunk_size}").create()
        n_completed = marker_dir.count("done-*")
        next_run_at = 0.0
        for chunk_id, chunk_df in enumerate(split_batch(df, df.count(), chunk_size)):
            if chunk_id < n_completed:
                continue
            while (
                (query := query_manager.get(query_id))
                and query.isActive
                and time.monotonic() < next_run_at
            ):
                time.sleep(_STOP_CHECK_SECONDS)
            if not (query and query.isActive):
                raise InterruptedError(
                    f"Stopped before part {chunk_id} of batch {batch_id}"
                )
            next_run_at = time.monotonic() + interval_seconds
            with scratch_scope():
                handler(chunk_df, f"{query_id}.{batch_id}.{chunk_id}")
            (marker_dir / f"done-{chunk_id}").create()

    jvm_trigger = getattr(
        stream_df.sparkSession._jvm, "org.apache.spark.sql.streaming.Trigger"
    )
    interval_seconds = (
        jvm_trigger.ProcessingTime(interval).intervalMs() / 1000 if interval else 0
    )
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available data, then stop the query. Raises if the query failed."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _with_isolated_session(
    stream_df: DataFrame, conf_overrides: Mapping[str, str]
) -> DataFrame:
    """Rebind the stream to a copy of its session, so the overrides affect no other query."""
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid4().hex}"
    isolated_spark = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - isolated_spark.conf.getAll.items()
    for key, value in [*inherited_conf, *conf_overrides.items()]:
        isolated_spark.conf.set(key, value)
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
