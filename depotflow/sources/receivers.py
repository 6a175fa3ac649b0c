"""Export sinks for ``chunk_id, records`` rows, where ``records`` is a JSON array of objects."""

from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from typing import Any, Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from depotflow.schemas import TEXT, columns
from depotflow.sources.tables import Table

CHUNK = columns(chunk_id=TEXT, records=TEXT)


class Receiver(Protocol):
    def deliver(self, chunks: DataFrame) -> None:
        """Write and commit every chunk, raising on failure."""


@dataclass(frozen=True)
class ProcedureReceiver:
    """A sink that calls a stored procedure from the executors, passing one JSON array per call.

    ``connect`` opens a DB-API connection. ``statement`` has one placeholder, as in
    ``CALL sync.import_losses(%s)``: the JSON is a bind parameter, never interpolated into the SQL.
    Each chunk is its own transaction. A retried task resends its chunks, so the procedure
    should upsert. For atomic delivery, see ``StagedReceiver``.
    """

    connect: Callable[[], Any]
    statement: str
    connections: int = 8

    def deliver(self, chunks: DataFrame) -> None:
        records = chunks.repartition(self.connections, "chunk_id").select("records")
        _execute_for_each(records, self.connect, self.statement)


@dataclass(frozen=True)
class StagedReceiver:
    """A database sink that stages chunks and publishes each delivery atomically.

    Executors bind a new delivery id, a chunk id and its JSON array to ``stage``, which must keep
    them hidden from readers and be idempotent under task retries. Once all chunks are staged, the
    ``publish`` statements run with the delivery id in a single transaction.
    """

    connect: Callable[[], Any]
    stage: str
    publish: Sequence[str]
    connections: int = 8

    def deliver(self, chunks: DataFrame) -> None:
        delivery_id = uuid4().hex
        df = chunks.repartition(self.connections, "chunk_id")
        _execute_for_each(
            df.select(F.lit(delivery_id), *CHUNK.names), self.connect, self.stage
        )
        with closing(self.connect()) as connection, closing(
            connection.cursor()
        ) as cursor:
            for statement in self.publish:
                cursor.execute(statement, (delivery_id,))
            connection.commit()


def _execute_for_each(
    parameters: DataFrame, connect: Callable[[], Any], statement: str
) -> None:
    def write_partition(rows):
        with closing(connect()) as connection, closing(connection.cursor()) as cursor:
            for row in rows:
                cursor.execute(statement, tuple(row))
                connection.commit()

    parameters.foreachPartition(write_partition)


class FolderReceiver:
    """A file sink that stores the latest complete delivery."""

    def __init__(self, spark: SparkSession, path: str):
        self.chunks = Table(spark, path, CHUNK)

    def deliver(self, chunks: DataFrame) -> None:
        self.chunks.replace(chunks)

    def records(self, schema: StructType) -> DataFrame:
        """Parse the delivered chunks into one row per record, each with its ``chunk_id``."""
        parsed = F.from_json("records", ArrayType(schema), {"mode": "FAILFAST"})
        return self.chunks.read().select("chunk_id", F.inline(parsed))
