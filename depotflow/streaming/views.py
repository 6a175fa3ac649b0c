"""Insert-triggered views: incremental queries over rows newly appended to a table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from depotflow.sources.files import Folder
from depotflow.sources.tables import Table
from depotflow.streaming.job import start_foreach_batch

_ATTACHED_AT_PREFIX = "attached-at-"


@dataclass(frozen=True)
class InsertView:
    """Transforms each batch of new ``source`` rows and appends it to ``target`` exactly once.

    Rows already in the source when the view was attached are never read, and compacting the
    source does not cause any rows to be reprocessed.
    """

    source: Table
    transform: Callable[[DataFrame], DataFrame]
    target: Table
    checkpoint: str

    def attach(self) -> str:
        """Record and return the view's starting bookmark. Later calls keep the original one."""
        folder = Folder(self.source.spark, self.checkpoint)
        if not folder.count(f"{_ATTACHED_AT_PREFIX}*"):
            (folder / f"{_ATTACHED_AT_PREFIX}{self.source.bookmark()}").create()
        return folder.names(f"{_ATTACHED_AT_PREFIX}*")[0].removeprefix(
            _ATTACHED_AT_PREFIX
        )

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Process rows inserted since the last run, and keep running if ``interval`` is set."""
        return start_foreach_batch(
            self.source.stream_appends(self.attach(), max_files),
            lambda df, idempotency_key: self.target.append(
                self.transform(df), idempotency_key
            ),
            f"{self.checkpoint}/stream",
            interval,
        )
