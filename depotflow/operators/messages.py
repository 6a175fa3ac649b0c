"""Serialization and deserialization of text and JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.functions.payloads import (
    get_json_field,
    parse_json_object,
    to_json_record,
    decode_utf8,
)


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate ``expr``.

    The optimizer pushes a filter below a projection by inlining the projected expression into every
    predicate that references it, which repeats expensive parsing. Filters on a generator's output
    are not pushed down.
    """
    return F.explode(F.array(expr))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Replace ``payload`` with the decoded ``message`` and a ``status``: text, empty or undecodable.

    Only null payloads are marked empty; a zero-length payload is valid text.
    """
    decoded = messages.withColumn("message", decode_utf8(F.col("payload")))
    status = (
        F.when(F.col("payload").isNull(), "empty")
        .when(F.col("message").isNull(), "undecodable")
        .otherwise("text")
    )
    return decoded.withColumn("status", status).drop("payload")


def parse_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Parse the JSON ``payload``, adding ``is_object`` and a column for each field in ``schema``.

    No messages are dropped. A missing or mistyped field becomes null without affecting the others.
    Fields outside the schema are ignored.
    """
    document = F.col("_document")
    fields = [
        get_json_field(document, f.name, f.dataType).alias(f.name) for f in schema
    ]
    parsed = F.struct(document.isNotNull().alias("is_object"), *fields)
    return (
        messages.withColumn("_document", parse_json_object(F.col("payload")))
        .withColumn("_fields", with_pushdown_barrier(parsed))
        .select(*messages.columns, "_fields.*")
    )


def encode_messages(df: DataFrame) -> DataFrame:
    """Serialize each row to a UTF-8 JSON object in ``payload``, preserving column order."""
    return df.select(to_json_record(df.columns).cast("binary").alias("payload"))


def to_json_chunks(df: DataFrame, max_records: int) -> DataFrame:
    """Batch rows into JSON arrays of 1 to ``max_records`` objects, returning ``chunk_id, records``.

    Rows are numbered within each partition, so chunk size is bounded even if all rows are
    identical. Partitions are sorted first, so a retried task produces the same chunks.
    """
    if max_records < 1:
        raise ValueError("A chunk must be allowed at least one record")
    records = df.select(
        to_json_record(df.columns).alias("record")
    ).sortWithinPartitions("record")
    numbered = records.select(
        "record",
        F.spark_partition_id().alias("task"),
        F.call_function(
            "div", F.monotonically_increasing_id(), F.lit(max_records)
        ).alias("chunk"),
    )
    json_array = F.concat(
        F.lit("["), F.array_join(F.collect_list("record"), ","), F.lit("]")
    )
    return (
        numbered.groupBy("task", "chunk")
        .agg(json_array.alias("records"))
        .select(F.concat_ws("-", "task", "chunk").alias("chunk_id"), "records")
    )
