"""Inspect a topic's message text, JSON fields and offset gaps without consuming it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.functions.payloads import parse_json_object, json_type
from depotflow.operators.messages import with_pushdown_barrier, decode_messages
from depotflow.operators.sequences import SkewAwareWindow, previous
from depotflow.plans.places.messages import PLACE_FIELDS
from depotflow.schemas import POSITION
from depotflow.sources.inputs import table_path
from depotflow.sources.topics import FolderTopic, Topic

TOPICS = ["place_topic", "tare_topic"]


def archived_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open an input table of archived messages as a topic."""
    return FolderTopic(spark, table_path(data_dir, name))


def replay_as_text(topic: Topic) -> DataFrame:
    """Decode all retained messages; ``status`` distinguishes empty from undecodable payloads."""
    return decode_messages(topic.read()).select(*POSITION.names, "status", "message")


def profile_json_fields(topic: Topic, schema: StructType) -> DataFrame:
    """Report count, time range and presence in ``schema`` per top-level field and JSON type."""
    documents = topic.read().select(
        "sent_at",
        with_pushdown_barrier(parse_json_object(F.col("payload"))).alias("document"),
    )
    fields = F.explode(F.col("document").cast("map<string, variant>")).alias(
        "field_name", "value"
    )
    return (
        documents.select("sent_at", fields)
        .groupBy("field_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"),
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
        )
        .withColumn("in_schema", F.col("field_name").isin(schema.names))
    )


def offset_gaps(topics: Sequence[Topic]) -> DataFrame:
    """Return each range of missing offsets, with the timestamps of the surrounding messages."""
    topic_dfs = [
        topic.read().withColumn("topic_name", F.lit(topic.name)) for topic in topics
    ]
    partition_cols = ["topic_name", "partition_no"]
    prev_offset = F.col("offset_before")
    offset = F.col("offset_no")
    return (
        SkewAwareWindow.of(
            reduce(DataFrame.union, topic_dfs), partition_cols, ["offset_no"]
        )
        .measure(offset_before=previous("offset_no"), sent_before=previous("sent_at"))
        .rows.where(offset - prev_offset > 1)
        .select(
            *partition_cols,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("n_missing"),
            "sent_before",
            F.col("sent_at").alias("sent_after"),
        )
    )


def topic_replay_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages in the item-container topic as text."""
    return replay_as_text(archived_topic(spark, data_dir, "tare_topic"))


def topic_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in place messages to detect schema drift."""
    return profile_json_fields(
        archived_topic(spark, data_dir, "place_topic"), PLACE_FIELDS
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps in both topics, which consumers skip silently."""
    return offset_gaps([archived_topic(spark, data_dir, name) for name in TOPICS])
