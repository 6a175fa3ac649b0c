"""Ingest scans into the log, cluster the log for reads, and forward new scans downstream."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.literals import parse_integer, parse_timestamp
from depotflow.functions.times import TimestampLike, timestamp_literal
from depotflow.operators.conform import first_failed_rule
from depotflow.operators.lookup import exclude_existing_ids
from depotflow.operators.messages import with_pushdown_barrier
from depotflow.plans.items.current_state import (
    ITEM_STATE,
    SCAN_ORDER,
    validate_rebuild,
    latest_scan_table,
    scan_log_table,
)
from depotflow.schemas import (
    BUFFER_INSERT,
    INT,
    LOGGED_SCAN,
    LONG,
    NUMBERED_SCAN,
    SCAN,
    TEXT,
    columns,
)
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.buffer import WriteBuffer
from depotflow.streaming.dedup import deduplicate_stream
from depotflow.streaming.job import (
    ROCKSDB_STATE_CONFIG,
    TriggerConfig,
    StreamJob,
    drain_and_stop,
    start_foreach_batch,
)
from depotflow.streaming.replay import replay, replay_table
from depotflow.streaming.views import InsertView

INSERTED_SCAN = columns(columns(insert_id=LONG, tuple_no=INT), SCAN)
LATEST_INSERT = columns(SCAN, insert_id=LONG, tuple_no=INT, n_versions=LONG)
REJECTED_INSERT = columns(BUFFER_INSERT, reason=TEXT)


def coerce_inserts(inserts: DataFrame) -> DataFrame:
    """Add each insert's parsed ``scans`` and a rejection ``reason``, which is null if valid."""

    def parse_scan(literals: Column) -> Column:
        return F.struct(
            parse_integer(literals["shk_id"]).alias("shk_id"),
            parse_timestamp(literals["dt"]).alias("dt"),
            literals["state_id"].alias("state_id"),
        )

    rules = {"null_tuple": F.exists("tuples", F.isnull)} | {
        f"bad_{name}": F.exists(F.col("scans")[name], F.isnull) for name in SCAN.names
    }
    coerced = inserts.withColumn(
        "scans", with_pushdown_barrier(F.transform("tuples", parse_scan))
    )
    return coerced.withColumn("reason", first_failed_rule(rules))


def accepted_scans(coerced: DataFrame) -> DataFrame:
    """Explode the valid inserts into one row per tuple."""
    valid_inserts = coerced.where(F.col("reason").isNull())
    scans = valid_inserts.select(
        "insert_id", F.posexplode("scans").alias("index", "scan")
    )
    return scans.select("insert_id", (F.col("index") + 1).alias("tuple_no"), "scan.*")


class InsertIngest(StreamJob):
    """Batches small inserts of text literals and appends them to a log in one write per flush.

    The trigger config sets the flush interval and the maximum inserts per flush. Inserts are
    deduplicated by ``insert_id``, and each is accepted or quarantined as a whole. Stop the job with
    ``drain_and_stop`` to flush any pending inserts.
    """

    name = "inserted_scans"
    default_pace = TriggerConfig(interval="10 seconds", max_rows=100_000)

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.log = warehouse.table(
            "stage", self.name, INSERTED_SCAN, ["shk_id"]
        ).create()
        self.rejects = warehouse.table(
            "quarantine", "rejected_inserts", REJECTED_INSERT
        ).create()

    def apply(self, batch: DataFrame, load_key: str) -> None:
        self._accept(batch, load_key, self.log, self.log.read())

    def read(self) -> DataFrame:
        return self.log.read()

    def _accept(
        self, batch: DataFrame, load_key: str, target: Table, existing_scans: DataFrame
    ) -> None:
        seen_ids = existing_scans.select("insert_id").union(
            self.rejects.read().select("insert_id")
        )
        new_inserts = exclude_existing_ids(
            batch.dropDuplicates(["insert_id"]), seen_ids, "insert_id"
        )
        inserts = materialize(coerce_inserts(new_inserts), "inserts")
        target.append(accepted_scans(inserts), load_key)
        self.rejects.append(inserts.where(F.col("reason").isNotNull()), load_key)


class InsertTracking(InsertIngest):
    """Ingests inserts of literals via a write buffer and a log to maintain each item's latest state.

    The latest tuple is chosen by event time, then insert id, then position within the insert. Other
    writers may append typed rows to ``buffer.waiting``; the next flush includes them.
    """

    name = "tracked_inserts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.create_layers())
        buffer_table = warehouse.table(
            "buffer", "waiting_inserts", INSERTED_SCAN
        ).create()
        self.buffer = WriteBuffer(buffer_table, self.log, row_id="insert_id")
        current = warehouse.keyed_table(
            "current", "latest_inserts", LATEST_INSERT, ["shk_id"]
        )
        self.current = current.create()

    def apply(self, batch: DataFrame, load_key: str) -> None:
        self._accept(batch, load_key, self.buffer.waiting, self.buffer.read())
        self.buffer.flush(load_key)
        logged_scans = self.log.read_load(load_key).withColumn("n_versions", F.lit(1))
        latest = F.max(F.struct("dt", "insert_id", "tuple_no", "state_id")).alias(
            "latest"
        )
        by_item = (
            self.current.read_matching(logged_scans)
            .unionByName(logged_scans)
            .groupBy("shk_id")
        )
        merged = by_item.agg(latest, F.sum("n_versions").alias("n_versions"))
        self.current.upsert(merged.select("shk_id", "latest.*", "n_versions"), load_key)

    def read(self) -> DataFrame:
        return self.current.read()

    def check(self, inserts: DataFrame) -> None:
        """Raise unless the log and current table row counts reconcile with the accepted tuples."""
        expected_scans = accepted_scans(
            coerce_inserts(inserts.dropDuplicates(["insert_id"]))
        )
        validate_rebuild(expected_scans, self.log.read(), self.read())


class ScanDeduplication(StreamJob):
    """Appends each distinct scan to a table once, no matter how late its duplicates arrive."""

    name = "distinct_scans"
    settings = ROCKSDB_STATE_CONFIG

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.scans = warehouse.table("stage", self.name, SCAN).create()

    def prepare(self, scans: DataFrame) -> DataFrame:
        return deduplicate_stream(scans.select(SCAN.names))

    def apply(self, batch: DataFrame, load_key: str) -> None:
        self.scans.append(batch, load_key)

    def read(self) -> DataFrame:
        return self.scans.read()


def scan_buffer(warehouse: Warehouse) -> WriteBuffer:
    """Return the scan log's write buffer. Reads through it include unflushed scans."""
    buffer_table = warehouse.table("buffer", "waiting_scans", LOGGED_SCAN)
    return WriteBuffer(
        buffer_table.create(), scan_log_table(warehouse).create(), row_id="seq"
    )


def flush_scans(warehouse: Warehouse) -> None:
    """Flush buffered scans to the log and the current table.

    The current table is written first. Its upsert is idempotent and safe to retry after an
    interruption, whereas a scan already removed from the buffer would never be upserted.
    """
    current = latest_scan_table(warehouse)
    scan_buffer(warehouse).flush(
        offer=lambda scans: current.upsert(scans.select(ITEM_STATE.names))
    )


def cluster_log(
    scans: DataFrame, warehouse: Warehouse, rows_per_file: int = 10_000_000
) -> Table:
    """Write scans to files range-partitioned by barcode, for fast lookups of an item's history.

    The sort key includes event time and ``seq``, so a hot barcode can span multiple files.
    """
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    clustered = warehouse.table(
        "history", "scans_by_item", order_by=["shk_id", *SCAN_ORDER]
    )
    return clustered.replace(
        scans, files=max(2, parallelism, ceil(scans.count() / rows_per_file))
    )


def attach_scan_forwarding_view(warehouse: Warehouse) -> InsertView:
    """Attach a view that forwards the barcode, time and state of new scans, without backfill."""
    view = InsertView(
        source=scan_log_table(warehouse).create(),
        transform=lambda scans: scans.select(SCAN.names),
        target=warehouse.table("stage", "forwarded_scans", SCAN).create(),
        checkpoint=warehouse.checkpoint("forwarded_scans"),
    )
    view.attach()
    return view


def buffered_log_ingest(
    spark: SparkSession,
    data_dir: str,
    interval: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Stream all buffered inserts into the log and return one row per accepted tuple.

    Flushes run every ``interval`` and take ``max_rows`` inserts, by default a third of the input.
    """
    job = InsertIngest(Warehouse.scratch(spark))
    return replay(
        job, data_dir, "buffer_inserts", pace=TriggerConfig(interval, max_rows)
    )


def literal_inserts_to_current(
    spark: SparkSession,
    data_dir: str,
    interval: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Stream all inserts and return each item's latest state and number of logged versions."""
    job = InsertTracking(Warehouse.scratch(spark))
    states = replay(
        job, data_dir, "buffer_inserts", pace=TriggerConfig(interval, max_rows)
    )
    job.check(read_table(spark, data_dir, "buffer_inserts"))
    return states


def buffer_insert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize buffered inserts by outcome: accepted, empty, or the rejection reason."""
    inserts = coerce_inserts(read_table(spark, data_dir, "buffer_inserts"))
    n_tuples = F.zeroifnull(F.array_size("tuples"))
    outcome = F.coalesce("reason", F.when(n_tuples == 0, "empty").otherwise("accepted"))
    return (
        inserts.groupBy(
            "insert_id", outcome.alias("outcome"), n_tuples.alias("n_tuples")
        )
        .count()
        .groupBy("outcome")
        .agg(
            F.count("*").alias("n_inserts"),
            F.sum(F.col("count") - 1).alias("n_resends"),
            F.sum("n_tuples").alias("n_tuples"),
            F.min("insert_id").alias("first_insert_id"),
        )
    )


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full log and return the deduplicated scans."""
    return replay(
        ScanDeduplication(Warehouse.scratch(spark)), data_dir, "item_state_log"
    )


def log_clustered_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the scan log by barcode and return each row with its file name."""
    log = cluster_log(
        read_table(spark, data_dir, "item_state_log"), Warehouse.scratch(spark)
    )
    return log.read().select(*NUMBERED_SCAN.names, "_metadata.file_name")


def view_without_backfill(
    spark: SparkSession, data_dir: str, attached_at: TimestampLike = "2024-06-15"
) -> DataFrame:
    """Return the scans a view would have forwarded if attached to the log at ``attached_at``."""
    warehouse = Warehouse.scratch(spark)
    log = scan_log_table(warehouse)
    arrived_before_attach = F.col("inserted_at") < timestamp_literal(attached_at)

    log.append(
        read_table(spark, data_dir, "item_state_log").where(arrived_before_attach)
    )
    view = attach_scan_forwarding_view(warehouse)
    new_scans = (
        replay_table(spark, data_dir, "item_state_log")
        .stream()
        .where(~arrived_before_attach)
    )
    drain_and_stop(
        start_foreach_batch(new_scans, log.append, warehouse.checkpoint("log"))
    )
    drain_and_stop(view.start())
    return view.target.read()
