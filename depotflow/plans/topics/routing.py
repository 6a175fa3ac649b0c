"""Content-based message routing, since producers sometimes publish to the wrong topic."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from depotflow.plans.containers.publishing import has_both_ids
from depotflow.plans.places.messages import (
    STAGED_PLACE,
    VALID,
    judge_messages,
    stage_places,
)
from depotflow.plans.topics.inspection import TOPICS
from depotflow.schemas import BINARY, ITEM_TARE, POSITION, TEXT, TIME, columns
from depotflow.sources.landing import Source
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import StreamJob
from depotflow.streaming.replay import replay

_MESSAGE_METADATA = columns(columns(topic_name=TEXT), POSITION, sent_at=TIME)


@dataclass(frozen=True)
class _NamedTopic:
    """A source wrapper that adds a ``topic_name`` column to each message."""

    topic: Source

    @property
    def name(self) -> str:
        return self.topic.name

    def stream(self, max_rows: int | None = None) -> DataFrame:
        return self.topic.stream(max_rows).withColumn("topic_name", F.lit(self.name))


class MessageRouter(StreamJob):
    """Routes each message to exactly one table: places, item containers or dead letters."""

    name = "message_routing"

    def __init__(self, warehouse: Warehouse):
        def create_table(layer: str, name: str, payload_schema: StructType) -> Table:
            return warehouse.table(
                layer, name, columns(_MESSAGE_METADATA, payload_schema)
            ).create()

        super().__init__(warehouse)
        self.tables = {
            "place": create_table("stage", "routed_places", STAGED_PLACE),
            "tare": create_table("stage", "routed_item_tares", ITEM_TARE),
            "dead_letter": create_table(
                "quarantine", "dead_letters", columns(payload=BINARY)
            ),
        }

    def start(self, *sources: Source, **options) -> StreamingQuery:
        return super().start(*map(_NamedTopic, sources), **options)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        route = (
            F.when(F.col("verdict") == VALID, "place")
            .when(has_both_ids(), "tare")
            .otherwise("dead_letter")
        )
        return judge_messages(super().prepare(*streams), ITEM_TARE).withColumn(
            "route", route
        )

    def apply(self, batch: DataFrame, batch_key: str) -> None:
        for route, table in self.tables.items():
            df = batch.where(F.col("route") == route)
            table.append(
                stage_places(df, _MESSAGE_METADATA) if route == "place" else df,
                batch_key,
            )

    def read(self) -> DataFrame:
        """Return the stored message count and last offset per topic, partition and route."""
        route_dfs = [
            table.read().select(
                "topic_name", *POSITION.names, F.lit(route).alias("route")
            )
            for route, table in self.tables.items()
        ]
        return (
            reduce(DataFrame.union, route_dfs)
            .groupBy("topic_name", "partition_no", "route")
            .agg(
                F.count("*").alias("n_messages"),
                F.max("offset_no").alias("last_offset"),
            )
        )


def stream_topic_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return message counts per topic, partition and route."""
    return replay(MessageRouter(Warehouse.scratch(spark)), data_dir, *TOPICS)
