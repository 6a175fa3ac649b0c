"""Merge-on-read upserts on plain Parquet: append changes and read the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.latest import Order, latest_by_key
from depotflow.operators.lookup import filter_by_keys
from depotflow.operators.pruning import covering_ranges, in_any_range
from depotflow.operators.skew import HotKeys, fits_broadcast
from depotflow.schemas import LONG
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table

_LOAD_NO = "_load_no"


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, whose upsert cost scales with the change, not the table size.

    Upserts are appended to ``changes`` and reads return the latest row per key, ordered by the
    ``version`` columns and then by write order. Without version columns, the last write wins. If
    the latest row is a tombstone (its boolean ``deleted`` column is true), the key is omitted. The
    table is compacted once ``compact_after`` loads have been appended.
    """

    changes: Table
    keys: Sequence[str]
    version: Order = ()
    deleted: str | None = None
    compact_after: int = 200

    def create(self) -> Self:
        self.changes.create()
        return self

    def read(self) -> DataFrame:
        """Return the latest row per key, excluding deleted keys."""
        return self._visible(self._winners(self.changes.read_by_load(_LOAD_NO)))

    def read_matching(
        self,
        keys_df: DataFrame,
        on: Sequence[str] | None = None,
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Return the latest rows whose ``on`` key columns match ``keys_df``; see ``filter_by_keys``.

        Loads are sorted by key. If the first ``on`` column is a long, reads of a large table skip
        the Parquet pages that cannot contain the requested keys.
        """
        on = on or self.keys
        df = self.changes.read_by_load(_LOAD_NO)
        if df.schema[on[0]].dataType == LONG and not fits_broadcast(df):
            key = F.col(on[0])
            df = df.where(
                key.isNull() | in_any_range(key, covering_ranges(keys_df, key))
            )
        return self._visible(self._winners(filter_by_keys(df, keys_df, on, hot_keys)))

    def has_load(self, load_key: str) -> bool:
        return self.changes.has_load(load_key)

    def upsert(self, df: DataFrame, load_key: str | None = None) -> None:
        """Upsert the rows as a single load. Idempotent per ``load_key``.

        Without version columns, keys in ``df`` must be unique because there is no tie-breaker.
        """
        updates = latest_by_key(df, self.keys, self.version) if self.version else df
        self.changes.append(updates, load_key)
        if self.changes.appended_loads() >= self.compact_after:
            self.compact()

    def add(self, amounts: DataFrame, load_key: str | None = None) -> None:
        """Add the non-key columns to each key's stored totals. Idempotent per ``load_key``."""
        sums = [
            F.sum(name).alias(name) for name in amounts.columns if name not in self.keys
        ]
        increments = materialize(amounts.groupBy(*self.keys).agg(*sums), "increments")
        combined = self.read_matching(increments).unionByName(increments)
        self.upsert(combined.groupBy(*self.keys).agg(*sums), load_key)

    def compact(self) -> None:
        """Rewrite the table without superseded rows. Read results are unchanged.

        A versioned table retains tombstones so that late-arriving older rows cannot undo a delete.
        """
        latest = self._winners(self.changes.read_by_load(_LOAD_NO))
        if self.deleted and not self.version:
            latest = latest.where(~F.col(self.deleted))
        self.changes.rewrite(latest)

    def _winners(self, df: DataFrame) -> DataFrame:
        return latest_by_key(df, self.keys, [*self.version, _LOAD_NO]).drop(_LOAD_NO)

    def _visible(self, latest: DataFrame) -> DataFrame:
        return (
            latest.where(~F.col(self.deleted)).drop(self.deleted)
            if self.deleted
            else latest
        )
