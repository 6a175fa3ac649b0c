"""Helpers for building input tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from depotflow import plans
from depotflow.plans.definitions import load_sql_definition
from depotflow.schemas import INPUT_TABLES
from depotflow.sources.inputs import read_table, table_path

at = datetime.fromisoformat


def get_test_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def write_tables(output_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, table_path(output_dir, name))
    return str(output_dir)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it requires no Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Return the rows as an unordered multiset, rounding doubles to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*[column.to_pylist() for column in rows.columns])
    return Counter(
        tuple(
            float(f"{value:.9g}") if isinstance(value, float) else value
            for value in row
        )
        for row in rows
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def track_stage_metrics(spark: SparkSession) -> Iterator[Counter]:
    """Sum ``rows_read`` and ``shuffle_bytes`` over the stages run inside the ``with`` block."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, sc.dagScheduler().nextStageId()):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), shuffle_bytes=stage.shuffleWriteBytes()
        )


class Dataset:
    """A directory of input tables that can be queried from both Spark and DuckDB."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._database = duckdb.connect()
        self._results: dict[str, Future] = {}
        self._workers = ThreadPoolExecutor(max_workers=4)
        for name in INPUT_TABLES:
            self._database.read_parquet(table_path(path, name)).create_view(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path, name)

    def sql(self, statement: str) -> list[tuple]:
        return self._database.sql(statement).fetchall()

    def defined(self, name: str) -> pa.Table:
        """Return a query's expected result by running its SQL definition in DuckDB."""
        return self._database.sql(load_sql_definition(name)).to_arrow_table()

    def begin(self, name: str) -> Future:
        """Submit a query asynchronously. Small queries leave most cores idle, so several run at once."""
        if name not in self._results:
            query = getattr(plans, name)
            self._results[name] = self._workers.submit(
                lambda: query(self.spark, self.path).toArrow()
            )
        return self._results[name]

    def result(self, name: str) -> pa.Table:
        return self.begin(name).result()

    def records(self, name: str) -> list[dict]:
        return self.result(name).to_pylist()

    def close(self) -> None:
        self._workers.shutdown(cancel_futures=True)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)
