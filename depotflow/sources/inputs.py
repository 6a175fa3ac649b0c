"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from depotflow.schemas import INPUT_TABLES
from depotflow.sources.tables import Table


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema, keeping duplicates."""
    return read_rows(spark, table_path(data_dir, name), INPUT_TABLES[name])


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in ``schema`` from plain Parquet or the current version of a ``Table``."""
    table = Table(spark, path, schema)
    return table.read() if table.exists() else spark.read.schema(schema).parquet(path)
