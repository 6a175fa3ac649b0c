"""Table writes are atomic and idempotent by load key, and keyed tables return one row per key."""

from collections.abc import Callable
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.operators.skew import MIN_HOT_ROWS_SETTING
from depotflow.schemas import BOOLEAN, LONG, SCAN, TEXT, columns
from depotflow.sources.keyed_tables import KeyedTable
from depotflow.sources.scratch import materialize, shared_folder
from depotflow.sources.tables import Table
from depotflow.sources.text import read_lines
from depotflow.sources.warehouse import register_table
from tests.support import at, to_multiset, make_df

ROW_SCHEMA = columns(key=LONG, value=TEXT)
VERSIONED_SCHEMA = columns(ROW_SCHEMA, version=LONG, gone=BOOLEAN)


@pytest.fixture
def table(warehouse) -> Table:
    return warehouse.table("stage", "rows", ROW_SCHEMA, order_by=["key"]).create()


@pytest.fixture
def rows(spark) -> Callable[..., DataFrame]:
    return lambda *values: make_df(spark, ROW_SCHEMA, values)


def test_create_on_existing_table_preserves_rows_and_validates_schema(
    warehouse, table, rows
):
    assert table.read().schema == ROW_SCHEMA and table.read().isEmpty()
    table.append(rows((1, "a")))

    assert (
        to_multiset(
            warehouse.create_layers().table("stage", "rows", ROW_SCHEMA).create().read()
        ).total()
        == 1
    )
    with pytest.raises(ValueError, match="lacks key:string"):
        warehouse.table("stage", "rows", columns(key=TEXT)).create()
    assert table.recreate().read().isEmpty()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("stage", "absent", ROW_SCHEMA).read()


def test_append_is_idempotent_only_with_load_key(table, rows):
    for load_key in ("run-1", "run-1", "1", None, None):
        table.append(rows((1, load_key)), load_key)
    assert to_multiset(table.read()) == {(1, "run-1"): 1, (1, "1"): 1, (1, None): 2}
    assert to_multiset(table.read_load("1")) == to_multiset([(1, "1")])
    with pytest.raises(ValueError, match="load key"):
        table.append(rows((1, "a")), "*")


def test_inserts_match_columns_by_position_and_coerce_literals(spark, warehouse):
    scan_table = warehouse.table("stage", "scans", SCAN)
    scan_table.insert(
        make_df(
            spark, "dt int, state_id string, shk_id string", [(1, "2024-06-26", "RCV")]
        )
    )
    scan_table.insert_values([(10_000_000_000, "2024-06-26 21:25:50", "Q'X")])
    scan_table.insert_values([("STO", 3)], ["state_id", "shk_id"])

    assert to_multiset(scan_table.read()) == to_multiset(
        [
            (1, at("2024-06-26"), "RCV"),
            (10_000_000_000, at("2024-06-26 21:25:50"), "Q'X"),
            (3, None, "STO"),
        ]
    )
    with pytest.raises(ValueError, match="no columns"):
        scan_table.insert_values([(1,)], ["barcode"])


@pytest.mark.parametrize("write", [Table.append, Table.replace, Table.rewrite])
def test_failed_write_leaves_table_unchanged(spark, table, rows, write):
    table.append(rows((1, "old")))
    failing_df = spark.range(0, 100, numPartitions=4).select(
        F.col("id").alias("key"),
        F.when(F.col("id") == 99, F.raise_error("lost"))
        .otherwise("new")
        .alias("value"),
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        write(table, failing_df)
    assert to_multiset(table.read()) == to_multiset([(1, "old")])


def test_replacing_table_from_itself_preserves_reader_snapshot(table, rows):
    table.append(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.append(rows((3, "c")))
    table.replace(table.read().where("key > 1"))

    assert to_multiset(snapshot_df) == to_multiset([(1, "a"), (2, "b")])
    assert to_multiset(table.read()) == to_multiset([(2, "b"), (3, "c")])
    assert [Path(path).name for path in table.superseded_paths()] == ["_version=000001"]


def test_registered_table_is_queryable_with_sql(spark, table, rows):
    for records in ([(1, "a")], [(2, "b")]):
        register_table(table.replace(rows(*records)), "test_layer", "rows")
        assert to_multiset(spark.sql("SELECT * FROM test_layer.rows")) == to_multiset(
            records
        )
    spark.sql("DROP DATABASE test_layer CASCADE")
    assert to_multiset(table.read()) == to_multiset([(2, "b")])


def test_upsert_keeps_highest_version_and_compaction_retains_tombstones(
    spark, warehouse
):
    keyed_table = warehouse.keyed_table(
        "current",
        "rows",
        VERSIONED_SCHEMA,
        ["key"],
        version=["version"],
        deleted="gone",
    )
    keyed_table.upsert(
        make_df(spark, VERSIONED_SCHEMA, [(1, "new", 5, False), (2, "", 5, True)])
    )
    keyed_table.upsert(
        make_df(spark, VERSIONED_SCHEMA, [(None, "x", 1, False), (None, "y", 2, False)])
    )
    keyed_table.compact()
    keyed_table.upsert(
        make_df(spark, VERSIONED_SCHEMA, [(1, "late", 4, False), (2, "late", 4, False)])
    )
    keyed_table.upsert(make_df(spark, VERSIONED_SCHEMA, [(None, "tie", 2, False)]))

    assert to_multiset(keyed_table.read()) == to_multiset(
        [(1, "new", 5), (None, "tie", 2)]
    )
    assert to_multiset(
        keyed_table.read_matching(make_df(spark, "key long", [(None,)]))
    ) == to_multiset([(None, "tie", 2)])


def test_single_load_with_duplicate_keys_is_deduplicated_on_read(spark, warehouse):
    keyed_table = warehouse.keyed_table(
        "current", "rows", VERSIONED_SCHEMA, ["key"], version=["version"]
    )
    keyed_table.changes.append(
        make_df(
            spark, VERSIONED_SCHEMA, [(1, "old", 1, False), *[(1, "new", 2, False)] * 2]
        )
    )
    assert to_multiset(keyed_table.read()) == to_multiset([(1, "new", 2, False)])
    keyed_table.compact()
    assert to_multiset(keyed_table.changes.read()) == to_multiset(
        [(1, "new", 2, False)]
    )


def test_rows_scanned_by_small_lookup_do_not_grow_with_table_size(strained, tmp_path):
    def count_scanned_rows(n_keys: int) -> int:
        changes = Table(
            strained, str(tmp_path / str(n_keys)), ROW_SCHEMA, order_by=["key"]
        )
        changes.append(
            strained.range(n_keys, numPartitions=2).selectExpr("id key", "'' value")
        )
        matched_df = KeyedTable(changes, ["key"]).read_matching(
            make_df(strained, "key long", zip(lookup_keys))
        )
        assert sorted(row.key for row in matched_df.collect()) == lookup_keys
        plan = matched_df._jdf.queryExecution().executedPlan().executedPlan()
        while not plan.nodeName().startswith("Scan parquet"):
            plan = (
                plan.plan()
                if plan.nodeName().endswith("QueryStage")
                else plan.children().head()
            )
        return plan.metrics().apply("numOutputRows").value()

    lookup_keys = [7, 8, 150_000]
    assert count_scanned_rows(2_000_000) <= 1.1 * count_scanned_rows(200_000) < 100_000


def test_replayed_batch_is_not_double_counted_after_compaction(spark, warehouse):
    schema = columns(key=LONG, n=LONG)
    totals = warehouse.keyed_table(
        "report", "totals", schema, ["key"], compact_after=2
    ).create()
    for load_key in ("batch.0", "batch.1", "batch.1"):
        totals.add(make_df(spark, schema, [(1, 1), (1, 2)]), load_key)

    assert to_multiset(totals.changes.read()) == to_multiset([(1, 6)])


def test_lines_are_numbered_in_file_order_across_splits(strained, tmp_path):
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    session = strained.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 200)
    session.conf.set(MIN_HOT_ROWS_SETTING, 20)
    assert to_multiset(
        read_lines(session, str(tmp_path / "export.csv"))
    ) == to_multiset(enumerate(lines, start=1))


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark).removeprefix("file:")
    assert all(shared_path in path for path in materialize(spark.range(3)).inputFiles())


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
