"""Versioned Parquet tables with atomic writes.

A table is a partitioned Parquet folder, ``<path>/_version=000002/_load=000000007_<key>/``. Every
write goes to a hidden staging folder and is then renamed into place: an append adds a load to the
latest version, and an overwrite creates a new version. A job that fails midway therefore leaves
the table unchanged, and a DataFrame that reads an older version remains valid.

Like streaming checkpoints, this requires a single writer per table and a file system with atomic
folder renames. Data is never deleted; see ``Table.superseded_paths``.
"""

import json
import re
from collections.abc import Iterable, Sequence
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from depotflow.schemas import TEXT, columns
from depotflow.sources.files import Folder

_VERSION = "_version"
_LOAD = "_load"
_RETIRED = "_retired-"
_SCHEMA_FILE = "_schema.json"
_INITIAL_LOAD_NO = 0


def _load_prefix(load_no: int) -> str:
    return f"{load_no:09d}_"


def _validate_key(key: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9.-]+", key):
        raise ValueError(
            f"A load key may hold only letters, digits, dots and dashes: {key!r}"
        )
    return key


def _load_name(load_no: int, key: str | None) -> str:
    return f"{_LOAD}={_load_prefix(load_no)}{_validate_key(key or uuid4().hex)}"


def _load_pattern(key: str) -> str:
    return f"{_LOAD}=*_{_validate_key(key)}"


class Table:
    """A table that supports atomic appends and overwrites. Duplicate rows are allowed.

    If ``schema`` is omitted, it is taken from the DataFrame being written. Rows are stored sorted
    by ``order_by`` to enable data skipping for filters on those columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.order_by = list(order_by)
        self._declared = schema
        self._root = Folder(spark, path)

    @property
    def path(self) -> str:
        return self._root.path

    @property
    def schema(self) -> StructType:
        return self._declared or self._stored_schema()

    def exists(self) -> bool:
        return bool(self._versions())

    def create(self) -> Self:
        """Create an empty table, or validate that the existing one has the expected columns."""
        if not self.exists():
            return self.recreate()
        stored_fields = {field.simpleString() for field in self._stored_schema()}
        if missing := {field.simpleString() for field in self.schema} - stored_fields:
            raise ValueError(
                f"The table at {self.path} lacks {', '.join(sorted(missing))}"
            )
        return self

    def recreate(self) -> Self:
        """Reset the table by publishing a new, empty version."""
        self._publish_version(self._staging(), self.schema)
        return self

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._newest()).drop(_LOAD)

    def read_by_load(self, load_no_col: str) -> DataFrame:
        """Read the current snapshot, adding each row's load number as ``load_no_col``."""
        load_no = F.substring_index(_LOAD, "_", 1).cast("int")
        return self._read(self._newest()).withColumn(load_no_col, load_no).drop(_LOAD)

    def loads(self) -> list[str]:
        """Return the names of the loads in the current version."""
        return self._newest().names(f"{_LOAD}=*")

    def retire(self, loads: Iterable[str]) -> None:
        """Move the given loads out of the table, keeping any that were appended since."""
        version = self._newest()
        retired_dir = self._root / f"{_RETIRED}{uuid4().hex}"
        for name in loads:
            retired_dir.create()
            (version / name).move_to(retired_dir / name)

    def read_load(self, key: str) -> DataFrame:
        """Read only the rows that were appended under ``key``."""
        load = self._newest() / _load_pattern(key)
        return self.spark.read.schema(self.schema).parquet(load.path)

    def append(self, df: DataFrame, key: str | None = None) -> None:
        """Append the rows as a single load, matching columns by name.

        Passing a ``key`` makes the append idempotent, so a batch or run can be retried safely.
        """
        if not self.exists():
            self._publish_version(self._staging(), self._declared or df.schema)
        if key is not None and self.has_load(key):
            return
        target = self._newest() / _load_name(self.appended_loads() + 1, key)
        staging = self._staging()
        self._write(_cast_to_schema(df, self.schema), staging)
        staging.move_to(target)

    def insert(self, df: DataFrame, key: str | None = None) -> None:
        """Like ``append``, but match columns by position, as ``INSERT ... SELECT`` does."""
        self.append(df.toDF(*self.schema.names), key)

    def insert_values(
        self, values: Iterable[Sequence], names: Sequence[str] | None = None
    ) -> None:
        """Append literal tuples, cast to the table's types. Omitted columns are set to null."""
        names = list(names or self.schema.names)
        if unknown := set(names) - set(self.schema.names):
            raise ValueError(f"{self.path} has no columns {sorted(unknown)}")
        string_rows = [
            [None if value is None else str(value) for value in row] for row in values
        ]
        df = self.spark.createDataFrame(
            string_rows, columns(**dict.fromkeys(names, TEXT))
        )
        null_cols = {
            name: F.lit(None) for name in self.schema.names if name not in names
        }
        self.append(df.withColumns(null_cols))

    def replace(self, df: DataFrame, files: int | None = None) -> Self:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        With ``order_by`` the output is range-partitioned; ``files`` then sets the number of files,
        which Spark otherwise chooses based on the data size.
        """
        self._replace(df, files, key=None)
        return self

    def rewrite(self, df: DataFrame) -> Self:
        """Like ``replace``, for data equivalent to the existing loads, such as a compacted copy.

        The latest load's key is preserved for idempotency, since that is the only load a stream
        writing to this table can replay.
        """
        latest = self._newest().names(f"{_LOAD}={_load_prefix(self.appended_loads())}*")
        self._replace(df, None, key=latest[0].rpartition("_")[2] if latest else None)
        return self

    def has_load(self, key: str) -> bool:
        return self.exists() and self._newest().count(_load_pattern(key)) > 0

    def appended_loads(self) -> int:
        """Count the loads appended since the table was created or last overwritten."""
        version = self._newest()
        initial_load_pattern = f"{_LOAD}={_load_prefix(_INITIAL_LOAD_NO)}*"
        return version.count(f"{_LOAD}=*") - version.count(initial_load_pattern)

    def bookmark(self) -> str:
        """Return a bookmark that sorts after all existing loads and before all future ones."""
        version = self._newest().path.rpartition("=")[2]
        return f"{version}-{_load_prefix(self.appended_loads() + 1)}"

    def stream_appends(self, since: str, max_files: int | None = None) -> DataFrame:
        """Stream the rows appended after the bookmark ``since``, ignoring overwrites."""
        reader = self.spark.readStream.schema(
            columns(self.schema, **{_VERSION: TEXT, _LOAD: TEXT})
        )
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (
            reader.parquet(self.path)
            .where(F.concat_ws("-", _VERSION, _LOAD) >= since)
            .where(~F.col(_LOAD).startswith(_load_prefix(_INITIAL_LOAD_NO)))
            .drop(_VERSION, _LOAD)
        )

    def location(self) -> str:
        """Return the path of the current version, which any Parquet reader can read."""
        return self._newest().path

    def superseded_paths(self) -> list[str]:
        """List old versions and retired loads, for a retention policy to delete once unused."""
        names = self._versions()[:-1] + self._root.names(f"{_RETIRED}*")
        return [(self._root / name).path for name in names]

    def _read(self, version: Folder) -> DataFrame:
        return self.spark.read.schema(columns(self.schema, **{_LOAD: TEXT})).parquet(
            version.path
        )

    def _replace(self, df: DataFrame, files: int | None, key: str | None) -> None:
        if self._declared:
            df = _cast_to_schema(df, self._declared)
        if self.order_by:
            df = df.repartitionByRange(*([files] if files else []), *self.order_by)
        staging = self._staging()
        self._write(df, staging / _load_name(_INITIAL_LOAD_NO, key))
        self._publish_version(staging, df.schema)

    def _write(self, df: DataFrame, folder: Folder) -> None:
        if self.order_by:
            df = df.sortWithinPartitions(*self.order_by)
        df.write.parquet(folder.path)

    def _publish_version(self, staging: Folder, schema: StructType) -> None:
        versions = self._versions()
        next_version = int(versions[-1].partition("=")[2]) + 1 if versions else 1
        staging.write_text(_SCHEMA_FILE, schema.json())
        staging.move_to(self._root / f"{_VERSION}={next_version:06d}")

    def _staging(self) -> Folder:
        return self._root / f"_staging/{uuid4().hex}"

    def _versions(self) -> list[str]:
        return self._root.names(f"{_VERSION}=*")

    def _newest(self) -> Folder:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self._root / versions[-1]

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._newest().read_text(_SCHEMA_FILE)))


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select([F.col(field.name).cast(field.dataType) for field in schema])
