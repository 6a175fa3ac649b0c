"""Shared fixtures: the Spark session and the input datasets that queries are tested against."""

from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from depotflow import plans
from depotflow.operators.skew import MIN_HOT_ROWS_SETTING
from depotflow.session import create_local_session
from depotflow.sources.warehouse import Warehouse
from tests.odd_tables import generate_edge_case_rows
from tests.support import Dataset, get_test_data_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session()
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces skew handling and shuffle joins, in a time zone with DST."""
    session = spark.newSession()
    session.conf.set(MIN_HOT_ROWS_SETTING, 3)
    session.conf.set("spark.sql.shuffle.partitions", 4)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def supplied(spark: SparkSession) -> Iterator[Dataset]:
    with closing(Dataset(spark.newSession(), get_test_data_dir("sf0.01"))) as tables:
        yield tables


@pytest.fixture(scope="session")
def odd(strained: SparkSession, tmp_path_factory) -> Iterator[Dataset]:
    path = write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )
    with closing(Dataset(strained, path)) as tables:
        yield tables


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory) -> Iterator[Dataset]:
    path = write_tables(tmp_path_factory.mktemp("empty"))
    with closing(Dataset(spark.newSession(), path)) as tables:
        yield tables


@pytest.fixture(params=["supplied", "odd", "empty"])
def dataset(request) -> Dataset:
    """Parametrize over the datasets. Large test runs need every query, so start them up front."""
    tables = request.getfixturevalue(request.param)
    if len(request.session.items) > len(plans.__all__):
        for query_name in plans.__all__:
            tables.begin(query_name)
    return tables
