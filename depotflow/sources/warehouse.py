"""Warehouse layout: a root directory with one layer of tables per processing stage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotflow.sources.files import Folder
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.scratch import scratch_path
from depotflow.sources.tables import Table

LAYERS = {
    "buffer": "rows that wait to be flushed to a log",
    "stage": "append-only logs and dimensions, as loaded",
    "history": "states with the periods in which they held",
    "current": "one row per key",
    "report": "marts and metrics",
    "quarantine": "rejected input, with the reason",
}


@dataclass(frozen=True)
class Warehouse:
    """Resolves table and checkpoint paths. Tables default to ``<root>/<layer>/<table>``.

    ``locations`` overrides paths by table name, and ``checkpoints`` overrides the checkpoint root.
    """

    spark: SparkSession
    root: str
    checkpoints: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return an empty temporary warehouse for trial runs, kept until the application exits."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def create_layers(self) -> Self:
        """Create any missing layer directories."""
        for layer in LAYERS:
            (Folder(self.spark, self.root) / layer).create()
        return self

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        order_by: Sequence[str] = (),
    ) -> Table:
        """Return a handle to a warehouse table, which need not exist yet."""
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; choose from {', '.join(LAYERS)}"
            )
        path = self.locations.get(name) or f"{self.root}/{layer}/{name}"
        return Table(self.spark, path, schema, order_by)

    def keyed_table(
        self, layer: str, name: str, schema: StructType, keys: Sequence[str], **options
    ) -> KeyedTable:
        """Return a table with one row per key, passing ``options`` to ``KeyedTable``."""
        return KeyedTable(
            self.table(layer, name, schema, order_by=keys), keys, **options
        )

    def checkpoint(self, *path_parts: str) -> str:
        return "/".join([self.checkpoints or f"{self.root}/checkpoints", *path_parts])


def register_table(table: Table, database: str, name: str) -> DataFrame:
    """Register the table's current version in the catalog as ``database.name``.

    It is registered as an external table, so dropping it does not delete the data files. Register
    the table again after overwriting it.
    """
    spark = table.spark
    qualified_name = f"{database}.{name}"
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": qualified_name})
    return spark.catalog.createTable(
        qualified_name,
        table.location(),
        "parquet",
        table.schema,
        recursiveFileLookup="true",
    )
