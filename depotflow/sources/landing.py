"""Landing folders where producers write Parquet files for streaming ingestion."""

from dataclasses import dataclass
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotflow.sources.files import Folder

DEFAULT_ROWS_PER_FILE = 1_000_000


class Source(Protocol):
    """A source that a streaming job can consume from the beginning."""

    @property
    def name(self) -> str: ...

    def stream(self, max_rows: int | None = None) -> DataFrame:
        """Return a streaming DataFrame, limited to ``max_rows`` per batch where supported."""


@dataclass(frozen=True)
class Landing:
    """A fixed-schema landing folder; ``add`` writes files of up to ``rows_per_file`` rows.

    Micro-batches are limited by ``files_per_batch`` if set, and otherwise by ``bytes_per_core``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    rows_per_file: int = DEFAULT_ROWS_PER_FILE
    files_per_batch: int | None = None
    bytes_per_core: int | None = 1 << 30

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")

    def create(self) -> Self:
        """Create the folder, so that a stream can start before the first file arrives."""
        Folder(self.spark, self.path).create()
        return self

    def add(self, df: DataFrame) -> None:
        """Append rows to the landing folder."""
        writer = df.select(self.schema.names).write.mode("append")
        writer.option("maxRecordsPerFile", self.rows_per_file).parquet(self.path)

    def count_files(self) -> int:
        """Count the data files in the folder, excluding Spark's marker files."""
        return Folder(self.spark, self.path).count("[^_.]*")

    def read(self) -> DataFrame:
        """Read all rows currently in the folder."""
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self, max_rows: int | None = None) -> DataFrame:
        """Stream whole files. The job enforces ``max_rows`` itself, using actual row counts."""
        reader = self.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_core:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * self.bytes_per_core)
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = (
            f"{self.path}{{}}" if Folder(self.spark, self.path).is_file() else self.path
        )
        # By default Spark ignores files that are a week older than the newest one it has seen.
        return reader.option("maxFileAge", "36500d").parquet(path)
