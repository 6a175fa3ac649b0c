"""A fake Spark Kafka connector that validates credentials and stores messages in a directory.

It uses the real connector's options and columns, and treats the bootstrap servers option as the
directory path. The credentials are dummy values for the tests.
"""

import pickle
import time
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

USER = "publisher"
PASSWORD = 'made-up "pass\\word"'
_ACCEPTED_LOGIN = (
    "org.apache.kafka.common.security.plain.PlainLoginModule required"
    r' username="publisher" password="made-up \"pass\\word\"";'
)


class _Log:
    def __init__(self, options):
        if options.get("kafka.sasl.jaas.config") != _ACCEPTED_LOGIN:
            raise PermissionError("Authentication failed")
        topic = options.get("subscribe") or options["topic"]
        self.folder = Path(options["kafka.bootstrap.servers"], topic)
        self.options = options

    def records(self) -> list[tuple]:
        files = sorted(self.folder.glob("*"))
        messages = [
            message for file in files for message in pickle.loads(file.read_bytes())
        ]
        return [
            (*payload, 0, offset, ts) for offset, (payload, ts) in enumerate(messages)
        ]


class _Writer(_Log, DataSourceWriter):
    def write(self, rows):
        payloads = [
            (row.value, [tuple(header) for header in row.headers]) for row in rows
        ]
        messages = [(payload, datetime.now(timezone.utc)) for payload in payloads]
        self.folder.mkdir(parents=True, exist_ok=True)
        (self.folder / f"{time.time_ns()}-{uuid4()}").write_bytes(
            pickle.dumps(messages)
        )
        return WriterCommitMessage()


class _Reader(_Log, DataSourceReader):
    def read(self, partition):
        from_earliest = self.options.get("startingOffsets") == "earliest"
        start_ts = 0 if from_earliest else int(self.options["startingTimestamp"]) / 1000
        return (
            record for record in self.records() if record[-1].timestamp() >= start_ts
        )


class _StreamReader(_Log, SimpleDataSourceStreamReader):
    def initialOffset(self):
        from_earliest = self.options.get("startingOffsets") == "earliest"
        return {"next": 0 if from_earliest else len(self.records())}

    def read(self, start):
        batch = self.records()[start["next"] :][
            : int(self.options["maxOffsetsPerTrigger"])
        ]
        return iter(batch), {"next": start["next"] + len(batch)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records()[start["next"] : end["next"]])


class FakeBroker(DataSource):
    @classmethod
    def name(cls):
        return "fake_broker"

    def schema(self):
        headers = "headers array<struct<key: string, value: binary>>"
        return (
            f"value binary, {headers}, partition int, offset long, timestamp timestamp"
        )

    def writer(self, schema, overwrite):
        assert schema.names == ["value", "headers"], "messages must be unkeyed"
        return _Writer(self.options)

    def reader(self, schema):
        return _Reader(self.options)

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options)
