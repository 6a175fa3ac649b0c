"""Tail a topic and record its messages as lines of text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.operators.messages import decode_messages
from depotflow.schemas import POSITION, TEXT, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import TriggerConfig, StreamJob
from depotflow.streaming.replay import split_into_ranges, create_empty_landing

TRANSCRIPT_LINE = columns(POSITION, line=TEXT)

# Prefix for decoded messages, and placeholder for messages without a payload.
MESSAGE_PREFIX = "Received message: "
EMPTY_MESSAGE = "Received an empty message"


class TopicTranscript(StreamJob):
    """Appends one line per incoming message and runs until stopped.

    An undecodable message produces a null line. Offsets are stored in the job's checkpoint and
    never committed to the topic, so another consumer reads from the beginning.
    """

    name = "topic_transcript"
    default_pace = TriggerConfig(interval="1 second")
    cache_batches = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.lines = warehouse.table(
            "stage", self.name, TRANSCRIPT_LINE, POSITION.names
        ).create()

    def prepare(self, messages: DataFrame) -> DataFrame:
        text = F.concat(F.lit(MESSAGE_PREFIX), "message")
        line = F.when(F.col("status") == "empty", EMPTY_MESSAGE).otherwise(text)
        return decode_messages(messages).select(*POSITION.names, line.alias("line"))

    def apply(self, batch: DataFrame, batch_key: str) -> None:
        self.lines.append(batch, batch_key)

    def read(self) -> DataFrame:
        """Return each line with the number of the batch that wrote it."""
        lines = self.lines.read_by_load("batch_no")
        return lines.withColumn("batch_no", F.col("batch_no").cast("long"))


def stream_topic_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the item-container topic one offset range at a time and return its transcript."""
    transcript = TopicTranscript(Warehouse.scratch(spark))
    topic = create_empty_landing(spark, "tare_topic")
    for chunk in split_into_ranges(
        read_table(spark, data_dir, "tare_topic"), "offset_no"
    ):
        topic.add(chunk)
        transcript.catch_up(topic)
    return transcript.read()
