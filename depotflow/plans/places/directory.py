"""Current storage places and block-to-office assignments, derived from the place topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known
from depotflow.operators.latest import latest_by_key
from depotflow.operators.sequences import SkewAwareWindow, lead, previous, row_number
from depotflow.plans.places.messages import place_updates, valid_messages
from depotflow.plans.places.offices import with_open_date
from depotflow.schemas import (
    BOOLEAN,
    INT,
    LONG,
    MESSAGE_ORDER,
    POSITION,
    TEXT,
    TIME,
    columns,
)
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import replay

PLACE = columns(
    place_cod=LONG, office_id=LONG, wh_id=INT, place_name=TEXT, sent_at=TIME
)
PLACE_VERSION = columns(PLACE, POSITION, isdeleted=BOOLEAN)


class PlaceDirectory(StreamJob):
    """Applies a topic's upserts and deletes to a table of active places, in any arrival order.

    Deletes are kept as tombstones so that a late, older message cannot restore a deleted place.
    """

    name = "places"
    cache_batches = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.places = warehouse.keyed_table(
            "current",
            self.name,
            PLACE_VERSION,
            keys=["place_cod"],
            version=MESSAGE_ORDER,
            deleted="isdeleted",
        ).create()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return place_updates(messages).select(PLACE_VERSION.names)

    def apply(self, batch: DataFrame, key: str) -> None:
        self.places.upsert(batch, key)

    def read(self) -> DataFrame:
        return self.places.read().select(PLACE.names)


def stream_place_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full place topic and return the active storage places."""
    return replay(PlaceDirectory(Warehouse.scratch(spark)), data_dir, "place_topic")


def office_place_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each office's opening date, active and deleted place counts, and active block count."""
    updates = place_updates(read_table(spark, data_dir, "place_topic")).drop(
        "place_name", "entry"
    )
    is_active = ~F.col("isdeleted")
    counts = (
        latest_by_key(updates, ["place_cod"], MESSAGE_ORDER)
        .groupBy("office_id")
        .agg(
            F.count_if(is_active).alias("n_live"),
            F.count_if(~is_active).alias("n_deleted"),
            F.count_distinct(F.when(is_active, F.col("wh_id"))).alias("n_blocks"),
        )
    )
    return with_open_date(counts, read_table(spark, data_dir, "branch_offices")).select(
        "office_id", "open_date", "n_live", "n_deleted", "n_blocks"
    )


def block_owners(messages: DataFrame) -> DataFrame:
    """Return a timestamped block-to-office assignment per valid message with a known block ID."""
    block_messages = valid_messages(messages).where(known("wh_id"))
    return block_messages.select("wh_id", *MESSAGE_ORDER, "office_id")


def block_office_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each block's office; current rows have a null ``valid_to``."""
    owners = materialize(
        block_owners(read_table(spark, data_dir, "place_topic")), "block-owners"
    )
    return (
        SkewAwareWindow.of(owners, ["wh_id"], MESSAGE_ORDER)
        .measure(office_before=previous("office_id"))
        .where(~F.col("office_id").eqNullSafe(F.col("office_before")))
        .measure(period_no=row_number(), valid_to=lead("sent_at"))
        .rows.withColumnRenamed("sent_at", "valid_from")
        .select("wh_id", "period_no", "office_id", "valid_from", "valid_to")
    )
