"""A write buffer that stages rows in a table before flushing them to an append-only log."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.lookup import exclude_existing_ids
from depotflow.sources.tables import Table


@dataclass(frozen=True)
class WriteBuffer:
    """Buffers small appends in ``waiting`` and flushes them to ``log`` in bulk.

    A flush appends to the log and then retires the flushed loads. A failure between the two steps
    leaves rows in both tables, so reads and the next flush deduplicate against the log on
    ``row_id``. Rows that share an ID must arrive together.
    """

    waiting: Table
    log: Table
    row_id: str

    def pending(self) -> DataFrame:
        """Return the buffered rows that are not in the log yet."""
        return exclude_existing_ids(self.waiting.read(), self.log.read(), self.row_id)

    def read(self) -> DataFrame:
        """Return each flushed or buffered row once, with a ``pending`` flag. Does not flush."""
        flushed_df = self.log.read().withColumn("pending", F.lit(False))
        return flushed_df.unionByName(self.pending().withColumn("pending", F.lit(True)))

    def flush(
        self,
        idempotency_key: str | None = None,
        offer: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Move the buffered rows to the log as a single load of a few large files.

        Each ``idempotency_key`` is applied only once. The ``offer`` callback receives the same rows
        before they are appended. Rows inserted during a flush stay buffered until the next one.
        """
        if idempotency_key is None or not self.log.has_load(idempotency_key):
            buffered_loads = self.waiting.loads()
            pending_df = self.pending()
            if offer:
                offer(pending_df)
            self.log.append(pending_df.hint("rebalance"), idempotency_key)
            self.waiting.retire(buffered_loads)
