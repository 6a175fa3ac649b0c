"""CLI command handlers. Each builds sources and tables from its options and runs one job."""

import inspect
from argparse import Namespace
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from depotflow import plans
from depotflow.cli.options import (
    BROKER_OPTIONS,
    DATABASE_OPTIONS,
    DIMENSION_OPTIONS,
    RECEIVER_OPTIONS,
    TARGET_OPTIONS,
    WAREHOUSE_OPTIONS,
    Option,
    key_value_option,
    build_database,
    load_dimension,
    optional,
    build_receiver,
    register_if_requested,
    required,
    build_sink,
    build_topic,
    build_warehouse,
)
from depotflow.functions.times import EPOCH, timestamp_literal
from depotflow.plans.containers.publishing import publish_item_tares, publish_query
from depotflow.plans.items.current_state import (
    ItemTracking,
    compact_item_states,
    item_state_versions_table,
    merge_item_states,
    rebuild_item_states,
)
from depotflow.plans.items.history import period_table, repair_history
from depotflow.plans.items.ingest import (
    InsertIngest,
    InsertTracking,
    ScanDeduplication,
    flush_scans,
    attach_scan_forwarding_view,
)
from depotflow.plans.items.live import ChangeFeed, HourlyCounts, StateItemCounts
from depotflow.plans.items.retention import archive_scans, retention_tables
from depotflow.plans.items.sessions import ScanSessions
from depotflow.plans.losses.exchange import RECORDS_PER_CHUNK
from depotflow.plans.losses.mart import (
    RunningLossCounts,
    mart_table,
    refresh_and_sync,
    sync_mart,
)
from depotflow.plans.losses.sightings import LostItemSightings
from depotflow.plans.places.directory import PlaceDirectory
from depotflow.plans.places.enrichment import PlaceEnrichment, backfill_open_dates
from depotflow.plans.places.messages import bulk_load_places, unloaded_message_table
from depotflow.plans.places.offices import load_offices, merge_offices, office_tables
from depotflow.plans.places.redrive import redrive_places
from depotflow.plans.quality.monitoring import QualityMonitor
from depotflow.plans.quality.report import (
    refresh_days,
    refreshable_report,
    store_quality_report,
)
from depotflow.plans.quality.validation import validation_tables, gate_writeoffs
from depotflow.plans.topics.inspection import replay_as_text
from depotflow.plans.topics.ledger import BatchAuditLog
from depotflow.plans.topics.routing import MessageRouter
from depotflow.plans.topics.transcript import TopicTranscript
from depotflow.schemas import (
    BUFFER_INSERT,
    ITEM_TARE,
    LOGGED_SCAN,
    LOSS,
    MESSAGE,
    NUMBERED_SCAN,
    WRITEOFF,
)
from depotflow.sources.inputs import read_rows
from depotflow.sources.landing import Landing, Source
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.text import read_lines
from depotflow.streaming.job import TriggerConfig, StreamJob


class Command(NamedTuple):
    run: Callable[[SparkSession, Namespace], None]
    options: Sequence[Option]


COMMANDS: dict[str, Command] = {}

# Source schemas for each streaming job. The last schema also applies to any additional sources.
_SOURCE_SCHEMAS = {
    ItemTracking: [LOGGED_SCAN],
    InsertIngest: [BUFFER_INSERT],
    InsertTracking: [BUFFER_INSERT],
    ScanDeduplication: [LOGGED_SCAN],
    ChangeFeed: [LOGGED_SCAN],
    StateItemCounts: [LOGGED_SCAN],
    HourlyCounts: [LOGGED_SCAN],
    ScanSessions: [LOGGED_SCAN],
    PlaceEnrichment: [MESSAGE],
    PlaceDirectory: [MESSAGE],
    BatchAuditLog: [MESSAGE],
    MessageRouter: [MESSAGE],
    TopicTranscript: [MESSAGE],
    RunningLossCounts: [LOSS],
    LostItemSightings: [LOSS, LOGGED_SCAN],
    QualityMonitor: [WRITEOFF],
}
_STREAM_JOBS = {job.name: job for job in _SOURCE_SCHEMAS}

_INPUT_OPTION = required(
    "--input", "the Parquet file or folder, or the stored table, to read"
)
_TOPIC_OPTION = required("--topic", "the topic's name, or its folder")
_RUN_AT_OPTION = optional(
    "--run-at", "the time to stamp the rows with; by default now, in UTC"
)
_QUERY_OPTIONS = [
    required("--query", "the SQL to run in the database"),
    required("--split-column", "the integer column to slice its result on"),
]
_TRIGGER_OPTIONS = [
    optional("--interval", 'the time between batches, such as "5 seconds"'),
    optional("--max-rows", "the most rows in a batch", type=int),
    optional("--once", "handle what has arrived, then end", action="store_true"),
    optional(
        "--version",
        "a new version reads the sources from their start",
        type=int,
        default=1,
    ),
]
_PARSERS = {int: int, int | None: int, Fraction: Fraction}


def _register_command(name: str, *options: Option):
    def register(handler):
        COMMANDS[name] = Command(handler, options)
        return handler

    return register


@_register_command(
    "query",
    required("name", "one of: %(choices)s", choices=plans.__all__, metavar="NAME"),
    required("--data-dir", "the folder of the input tables"),
    key_value_option("--set", "override a parameter of the query", "PARAMETER=VALUE"),
    *TARGET_OPTIONS,
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query over the input tables and save the result."""
    query = getattr(plans, args.name)
    parameters = inspect.signature(query).parameters
    overrides = {}
    for name, raw_value in args.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.name} has no parameter {name!r}")
        overrides[name] = _PARSERS.get(parameters[name].annotation, str)(raw_value)
    result_df = query(spark, args.data_dir, **overrides)
    register_if_requested(Table(spark, args.target).replace(result_df), args)


@_register_command(
    "stream",
    required("job", "one of: %(choices)s", choices=list(_STREAM_JOBS), metavar="JOB"),
    required(
        "--source", "a landing folder, or a topic; repeat for several", action="append"
    ),
    *_TRIGGER_OPTIONS,
    *WAREHOUSE_OPTIONS,
    *BROKER_OPTIONS,
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job."""
    job = _STREAM_JOBS[args.job](build_warehouse(spark, args))
    schemas = _SOURCE_SCHEMAS[type(job)]

    def build_source(index: int, name: str) -> Source:
        schema = schemas[min(index, len(schemas) - 1)]
        if args.brokers and schema == MESSAGE:
            return build_topic(spark, args, name)
        return Landing(spark, name, schema)

    _run_stream(
        job, [build_source(index, name) for index, name in enumerate(args.source)], args
    )


@_register_command(
    "enrich-places",
    _TOPIC_OPTION,
    required(
        "--target",
        "where the rows go: a stored table's path, catalog:NAME or jdbc:NAME",
    ),
    *DIMENSION_OPTIONS,
    *_TRIGGER_OPTIONS,
    *WAREHOUSE_OPTIONS,
    *BROKER_OPTIONS,
)
def _enrich_places(spark: SparkSession, args: Namespace) -> None:
    """Enrich place messages from a topic, using a custom dimension and target table."""
    job = PlaceEnrichment(
        build_warehouse(spark, args),
        lambda: load_dimension(spark, args),
        build_sink(spark, args),
    )
    _run_stream(job, [build_topic(spark, args, args.topic)], args)


def _run_stream(job: StreamJob, sources: Sequence[Source], args: Namespace) -> None:
    interval = None if args.once else args.interval or job.default_pace.interval
    trigger = TriggerConfig(interval, args.max_rows or job.default_pace.max_rows)
    job.start(*sources, pace=trigger, version=args.version).awaitTermination()


@_register_command("redrive-places", *DIMENSION_OPTIONS, *WAREHOUSE_OPTIONS)
def _redrive_places(spark: SparkSession, args: Namespace) -> None:
    """Repair quarantined place messages and move them to the enriched places table."""
    job = PlaceEnrichment(build_warehouse(spark, args))
    redrive_places(job.rejects, load_dimension(spark, args), job.target)


@_register_command(
    "archive-scans",
    required("--cutoff", "the first arrival to keep"),
    *WAREHOUSE_OPTIONS,
)
def _archive_scans(spark: SparkSession, args: Namespace) -> None:
    """Move old scans from the log to the archive and update the baseline."""
    archive_scans(*retention_tables(build_warehouse(spark, args)), args.cutoff)


@_register_command(
    "forward-scans",
    optional("--interval", "keep running, with this time between batches"),
    *WAREHOUSE_OPTIONS,
)
def _forward_scans(spark: SparkSession, args: Namespace) -> None:
    """Attach a view to the scan log, or forward new scans if it is already attached."""
    attach_scan_forwarding_view(build_warehouse(spark, args)).start(
        args.interval
    ).awaitTermination()


@_register_command("flush-scans", *WAREHOUSE_OPTIONS)
def _flush_scans(spark: SparkSession, args: Namespace) -> None:
    """Flush buffered scans to the scan log and the current-state table."""
    flush_scans(build_warehouse(spark, args))


@_register_command("rebuild-items", _INPUT_OPTION, *WAREHOUSE_OPTIONS)
def _rebuild_items(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the scan log and the current-state table from a complete set of scans."""
    rebuild_item_states(
        read_rows(spark, args.input, LOGGED_SCAN), build_warehouse(spark, args)
    )


@_register_command("merge-items", _INPUT_OPTION, *WAREHOUSE_OPTIONS)
def _merge_items(spark: SparkSession, args: Namespace) -> None:
    """Upsert scans into the current-state table."""
    states = item_state_versions_table(build_warehouse(spark, args))
    merge_item_states(states, read_rows(spark, args.input, NUMBERED_SCAN))


@_register_command("compact-items", *WAREHOUSE_OPTIONS)
def _compact_items(spark: SparkSession, args: Namespace) -> None:
    """Compact the current-state table by removing superseded versions."""
    compact_item_states(item_state_versions_table(build_warehouse(spark, args)))


@_register_command(
    "repair-history",
    _INPUT_OPTION,
    optional("--since", "the arrival time from which scans are new", default=EPOCH),
    *WAREHOUSE_OPTIONS,
)
def _repair_history(spark: SparkSession, args: Namespace) -> None:
    """Merge new and late-arriving scans from the scan log into the stored state periods."""
    log_df = read_rows(spark, args.input, LOGGED_SCAN)
    periods = period_table(build_warehouse(spark, args)).create()
    repair_history(
        periods,
        log_df,
        log_df.where(F.col("inserted_at") >= timestamp_literal(args.since)),
    )


@_register_command(
    "load-offices",
    required("--csv", "the CSV export"),
    optional("--merge", "merge it into the dimension instead", action="store_true"),
    *WAREHOUSE_OPTIONS,
)
def _load_offices(spark: SparkSession, args: Namespace) -> None:
    """Replace the office dimension with a CSV export."""
    load = merge_offices if args.merge else load_offices
    load(read_lines(spark, args.csv), *office_tables(build_warehouse(spark, args)))


@_register_command("backfill-open-dates", *WAREHOUSE_OPTIONS)
def _backfill_open_dates(spark: SparkSession, args: Namespace) -> None:
    """Backfill open dates for places enriched before their office was in the dimension."""
    job = PlaceEnrichment(build_warehouse(spark, args))
    backfill_open_dates(job.target, job.offices.read())


@_register_command(
    "sync-loss-mart",
    _INPUT_OPTION,
    _RUN_AT_OPTION,
    *WAREHOUSE_OPTIONS,
    *RECEIVER_OPTIONS,
)
def _sync_loss_mart(spark: SparkSession, args: Namespace) -> None:
    """Refresh the loss mart and deliver its final counts."""
    mart = mart_table(build_warehouse(spark, args))
    receiver = build_receiver(spark, args)
    refresh_and_sync(read_rows(spark, args.input, LOSS), mart, receiver, args.run_at)


@_register_command(
    "deliver-loss-mart",
    _RUN_AT_OPTION,
    optional(
        "--chunk-size",
        "the most records in a chunk",
        type=int,
        default=RECORDS_PER_CHUNK,
    ),
    *WAREHOUSE_OPTIONS,
    *RECEIVER_OPTIONS,
)
def _deliver_loss_mart(spark: SparkSession, args: Namespace) -> None:
    """Deliver the mart's final counts without refreshing it, e.g. to retry a failed delivery."""
    mart = mart_table(build_warehouse(spark, args))
    sync_mart(mart, build_receiver(spark, args), args.run_at, args.chunk_size)


@_register_command(
    "quality-report",
    _INPUT_OPTION,
    required("--start", "the first day"),
    required("--end", "the day after the last"),
    optional("--exact", "count distinct values exactly", action="store_true"),
    *TARGET_OPTIONS,
)
def _quality_report(spark: SparkSession, args: Namespace) -> None:
    """Compute and save daily data quality metrics for write-off records."""
    writeoffs_df = read_rows(spark, args.input, WRITEOFF)
    report = store_quality_report(
        writeoffs_df, args.target, args.start, args.end, args.exact
    )
    register_if_requested(report, args)


@_register_command(
    "refresh-quality",
    _INPUT_OPTION,
    optional(
        "--since", "the booking time from which write-offs are new; by default all are"
    ),
    *WAREHOUSE_OPTIONS,
)
def _refresh_quality(spark: SparkSession, args: Namespace) -> None:
    """Recompute the exact quality report for the days affected by new write-offs."""
    writeoffs_df = read_rows(spark, args.input, WRITEOFF)
    new_df = (
        writeoffs_df.where(F.col("dt_writeoff") >= timestamp_literal(args.since))
        if args.since
        else writeoffs_df
    )
    refresh_days(refreshable_report(build_warehouse(spark, args)), writeoffs_df, new_df)


@_register_command("gate-writeoffs", _INPUT_OPTION, *WAREHOUSE_OPTIONS)
def _validate_writeoffs(spark: SparkSession, args: Namespace) -> None:
    """Validate write-off records and split them into clean and quarantine tables."""
    tables = validation_tables(build_warehouse(spark, args))
    gate_writeoffs(read_rows(spark, args.input, WRITEOFF), *tables)


@_register_command(
    "publish-tares",
    _INPUT_OPTION,
    _TOPIC_OPTION,
    optional("--limit", "publish only this many rows, as a trial", type=int),
    *WAREHOUSE_OPTIONS,
    *BROKER_OPTIONS,
)
def _publish_tares(spark: SparkSession, args: Namespace) -> None:
    """Publish item-container rows as JSON messages."""
    tares_df = read_rows(spark, args.input, ITEM_TARE)
    tares_df = (
        tares_df
        if args.limit is None
        else materialize(tares_df.limit(args.limit), "trial")
    )
    publish_item_tares(
        tares_df, build_topic(spark, args, args.topic), build_warehouse(spark, args)
    )


@_register_command(
    "publish-query",
    _TOPIC_OPTION,
    *_QUERY_OPTIONS,
    *WAREHOUSE_OPTIONS,
    *BROKER_OPTIONS,
    *DATABASE_OPTIONS,
)
def _publish_query(spark: SparkSession, args: Namespace) -> None:
    """Publish the item-container rows returned by a relational database query."""
    topic = build_topic(spark, args, args.topic)
    warehouse = build_warehouse(spark, args)
    publish_query(
        build_database(spark, args), args.query, args.split_column, topic, warehouse
    )


@_register_command("replay-topic", _TOPIC_OPTION, *BROKER_OPTIONS, *TARGET_OPTIONS)
def _replay_topic(spark: SparkSession, args: Namespace) -> None:
    """Save all retained messages of a topic as text without committing offsets."""
    messages_df = replay_as_text(build_topic(spark, args, args.topic))
    register_if_requested(Table(spark, args.target).replace(messages_df), args)


@_register_command(
    "extract",
    *_QUERY_OPTIONS,
    optional("--tie-column", "a second integer column, to slice a frequent value on"),
    optional("--slices", "how many slices to read in parallel", type=int, default=8),
    *DATABASE_OPTIONS,
    *TARGET_OPTIONS,
)
def _extract(spark: SparkSession, args: Namespace) -> None:
    """Run a query in a relational database and save the result."""
    database = build_database(spark, args)
    df = database.extract(
        args.query, args.split_column, args.slices, tie_column=args.tie_column
    )
    register_if_requested(Table(spark, args.target).replace(df), args)


@_register_command(
    "bulk-load-places",
    _TOPIC_OPTION,
    required("--table", "the staging table to recreate in the database"),
    optional("--batch-size", "rows per insert", type=int, default=10_000),
    *WAREHOUSE_OPTIONS,
    *BROKER_OPTIONS,
    *DATABASE_OPTIONS,
)
def _bulk_load_places(spark: SparkSession, args: Namespace) -> None:
    """Load valid place messages from a topic into a database."""
    messages_df = build_topic(spark, args, args.topic).read()
    rejects = unloaded_message_table(build_warehouse(spark, args))
    bulk_load_places(
        messages_df, build_database(spark, args), args.table, rejects, args.batch_size
    )
