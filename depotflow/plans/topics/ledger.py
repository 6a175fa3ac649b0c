"""Per-batch audit log that accounts for every consumed message."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.schemas import LONG, POSITION, TEXT, columns
from depotflow.sources.warehouse import Warehouse
from depotflow.streaming.job import TriggerConfig, StreamJob
from depotflow.streaming.replay import replay

BATCH_AUDIT_ENTRY = columns(
    batch_key=TEXT,
    partition_no=LONG,
    n_messages=LONG,
    n_null=LONG,
    n_bytes=LONG,
    first_offset=LONG,
    last_offset=LONG,
)


class BatchAuditLog(StreamJob):
    """Records message counts, payload bytes and offset ranges per batch and topic partition."""

    name = "message_ledger"
    default_pace = TriggerConfig(interval="5 seconds", max_rows=100)
    cache_batches = False

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.entries = warehouse.table("report", self.name, BATCH_AUDIT_ENTRY).create()

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.select(*POSITION.names, F.length("payload").alias("size"))

    def apply(self, batch: DataFrame, batch_key: str) -> None:
        entries = batch.groupBy("partition_no").agg(
            F.count("*").alias("n_messages"),
            F.count_if(F.col("size").isNull()).alias("n_null"),
            F.zeroifnull(F.sum("size")).alias("n_bytes"),
            F.min("offset_no").alias("first_offset"),
            F.max("offset_no").alias("last_offset"),
        )
        self.entries.append(
            entries.withColumn("batch_key", F.lit(batch_key)), batch_key
        )

    def read(self) -> DataFrame:
        """Return the audit log totals per partition."""
        return (
            self.entries.read()
            .groupBy("partition_no")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("n_messages", "n_null", "n_bytes")
                ],
                F.min("first_offset").alias("first_offset"),
                F.max("last_offset").alias("last_offset"),
                F.count("*").alias("n_batches"),
            )
        )


def stream_batch_ledger(
    spark: SparkSession,
    data_dir: str,
    interval: str | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Consume the place topic with the given trigger settings and return totals per partition.

    Without ``max_rows``, each batch covers about a third of the topic.
    """
    job = BatchAuditLog(Warehouse.scratch(spark))
    return replay(job, data_dir, "place_topic", pace=TriggerConfig(interval, max_rows))
