"""Convert place messages to typed rows and enrich them with the office opening date."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import type_default
from depotflow.functions.times import TimestampLike, timestamp_literal
from depotflow.operators.lookup import as_of_join
from depotflow.operators.sequences import SkewAwareWindow, preceding_max
from depotflow.plans.places.messages import (
    REJECTED_MESSAGE,
    STAGED_PLACE,
    TOPIC_ORIGIN,
    judge_messages,
    split_by_verdict,
    stage_places,
    valid_messages,
)
from depotflow.plans.places.offices import office_tables, with_open_date
from depotflow.schemas import BOOLEAN, DATE, POSITION, TIME, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import TriggerConfig, StreamJob
from depotflow.streaming.replay import create_empty_landing, replay

_MESSAGE_METADATA = columns(POSITION, sent_at=TIME)
ENRICHED_PLACE = columns(
    _MESSAGE_METADATA, STAGED_PLACE, open_date=DATE, matched=BOOLEAN
)


class PlaceEnrichment(StreamJob):
    """Streams enriched place messages into ``target`` and quarantines invalid ones in ``rejects``.

    Each micro-batch is joined to the current snapshot of the office dimension. Existing rows are
    not updated when the dimension changes; run ``backfill_open_dates`` to correct them.

    ``dimension`` overrides the warehouse's office table and is called once per batch. If its result
    has no ``row_no``, each office's earliest date is used. ``sink`` overrides ``target`` and
    receives each batch's rows and key. Delivery is at least once: a key is redelivered only if the
    job stopped before recording that the sink call had completed.
    """

    name = "storage_places"
    default_pace = TriggerConfig(interval="5 seconds", max_rows=100)

    def __init__(
        self,
        warehouse: Warehouse,
        dimension: Callable[[], DataFrame] | None = None,
        sink: Callable[[DataFrame, str], None] | None = None,
    ):
        super().__init__(warehouse)
        self.offices, _ = office_tables(warehouse)
        self.target = warehouse.table("stage", self.name, ENRICHED_PLACE).create()
        self.rejects = warehouse.table(
            "quarantine", "rejected_places", REJECTED_MESSAGE
        ).create()
        self.dimension, self.sink = (
            dimension or self.offices.read,
            sink or self.target.append,
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return judge_messages(messages)

    def apply(self, batch: DataFrame, key: str) -> None:
        """Write a validated batch. Rejects are written last and double as its commit marker."""
        if not self.rejects.has_load(key):
            valid_df, invalid_df = split_by_verdict(batch)
            self.sink(enrich_places(valid_df, self.dimension()), key)
            self.rejects.append(invalid_df, key)

    def read(self) -> DataFrame:
        return self.target.read()


def enrich_places(valid_df: DataFrame, offices: DataFrame) -> DataFrame:
    """Convert valid messages to the target schema, adding the office opening date."""
    if "row_no" not in offices.columns:
        offices = offices.withColumn("row_no", F.col("open_date").isNull().cast("long"))
    return with_open_date(_to_staged_places(valid_df), offices, "matched")


def _to_staged_places(valid_df: DataFrame) -> DataFrame:
    """Build staging rows with ``entry`` set to the topic origin, overriding the producer's value."""
    return stage_places(valid_df, _MESSAGE_METADATA).withColumn(
        "entry", F.lit(TOPIC_ORIGIN)
    )


def enrich_as_of_sent_time(messages: DataFrame, offices: DataFrame) -> DataFrame:
    """Reproduce a live stream's output by joining messages to the dimension as of ``sent_at``."""
    preceding_min_row_no = -F.col("negated_row_no")
    office_versions = (
        SkewAwareWindow.of(offices, ["office_id"], ["loaded_at", "row_no"])
        .measure(negated_row_no=preceding_max(-F.col("row_no")))
        .rows.where(
            preceding_min_row_no.isNull() | (F.col("row_no") < preceding_min_row_no)
        )
        .select("office_id", "loaded_at", "open_date")
    )
    joined = as_of_join(
        _to_staged_places(valid_messages(messages)),
        office_versions,
        "office_id",
        "sent_at",
        ["loaded_at"],
    )
    matched = F.col("loaded_at").isNotNull()
    open_date = F.when(matched, F.col("open_date")).otherwise(type_default(DATE))
    return joined.withColumns({"open_date": open_date, "matched": matched}).drop(
        "loaded_at"
    )


def backfill_open_dates(target: Table, offices: DataFrame) -> DataFrame:
    """Update stale opening dates from the current dimension and return the corrections.

    The table is rewritten only if at least one row changes.
    """
    existing = target.read().withColumnsRenamed(
        {"open_date": "old_open_date", "matched": "old_matched"}
    )
    refreshed = with_open_date(existing, offices, "matched")
    date_changed = ~F.col("open_date").eqNullSafe(F.col("old_open_date"))
    corrections = materialize(
        refreshed.where(date_changed).select(
            *POSITION.names,
            "office_id",
            "wh_id",
            "old_open_date",
            F.col("open_date").alias("new_open_date"),
        ),
        "corrections",
    )
    if not corrections.isEmpty():
        matched = F.when(date_changed, F.col("matched")).otherwise(F.col("old_matched"))
        target.rewrite(refreshed.withColumn("matched", matched))
    return corrections


def places_with_open_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all valid messages with office opening dates in one batch, without writing them."""
    places = valid_messages(read_table(spark, data_dir, "place_topic"))
    return enrich_places(places, read_table(spark, data_dir, "branch_offices"))


def storage_place_enrichment(
    spark: SparkSession,
    data_dir: str,
    interval: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Replay the full place topic and return the target table, one row per valid message.

    ``interval`` is the trigger interval; ``max_rows`` is the batch size (default: a third of all).
    """
    job = PlaceEnrichment(
        Warehouse.scratch(spark),
        dimension=lambda: read_table(spark, data_dir, "branch_offices"),
    )
    enriched = replay(
        job, data_dir, "place_topic", pace=TriggerConfig(interval, max_rows)
    )
    return enriched.select("office_id", "wh_id", "open_date", "isdeleted", "entry")


def stream_changing_office_lookup(
    spark: SparkSession, data_dir: str, changed_at: TimestampLike = "2024-06-17"
) -> DataFrame:
    """Return the target table of a stream whose dimension receives new rows at ``changed_at``."""
    job = PlaceEnrichment(Warehouse.scratch(spark))
    topic = create_empty_landing(spark, "place_topic")
    offices = read_table(spark, data_dir, "branch_offices")
    messages = read_table(spark, data_dir, "place_topic")
    for before_change in (True, False):
        job.offices.append(
            offices.where(
                (F.col("loaded_at") < timestamp_literal(changed_at)) == before_change
            )
        )
        topic.add(
            messages.where(
                (F.col("sent_at") < timestamp_literal(changed_at)) == before_change
            )
        )
        job.catch_up(topic)
    return job.read().drop("sent_at", "entry")


def open_date_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill opening dates from late-arriving dimension rows and return the corrections."""
    offices = read_table(spark, data_dir, "branch_offices")
    target = PlaceEnrichment(Warehouse.scratch(spark)).target
    target.append(
        enrich_as_of_sent_time(read_table(spark, data_dir, "place_topic"), offices)
    )
    return backfill_open_dates(target, offices)
