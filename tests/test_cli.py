"""End-to-end tests of CLI commands, chained as an operator would run them."""

import json
import shlex
import sqlite3
from collections.abc import Callable
from contextlib import closing
from datetime import date

import pytest
from pyspark.sql import DataFrame

from depotflow import plans
from depotflow.cli import main
from depotflow.schemas import INPUT_TABLES, SCAN
from depotflow.sources.inputs import table_path
from depotflow.sources.tables import Table
from tests.support import to_multiset


@pytest.fixture
def run(spark, odd, warehouse, tmp_path) -> Callable[[str], None]:
    """Run a CLI command, expanding ``{<input table>}``, ``{tmp}``, ``{data}`` and ``{warehouse}``."""
    placeholders = {name: table_path(odd.path, name) for name in INPUT_TABLES}
    placeholders |= {
        "tmp": tmp_path,
        "data": odd.path,
        "warehouse": f"--warehouse {warehouse.root}",
    }
    return lambda command: main(shlex.split(command.format(**placeholders)), spark)


@pytest.fixture
def stored(spark, tmp_path) -> Callable[[str], DataFrame]:
    return lambda path: Table(spark, str(tmp_path / path)).read()


def test_query_writes_result_with_parameter_overrides(run, stored, spark, odd):
    run(
        "query stalled_items --data-dir {data} --target {tmp}/out --set max_idle_days=0"
    )
    assert to_multiset(stored("out")) == to_multiset(
        plans.stalled_items(spark, odd.path, max_idle_days=0)
    )
    with pytest.raises(SystemExit, match="no parameter"):
        run("query stalled_items --data-dir {data} --target {tmp}/out --set days=0")


def test_rebuild_stream_merge_and_compact_share_tables(run, stored, odd, tmp_path):
    scans = odd.table("item_state_log")
    scans.where("seq < 300").write.parquet(str(tmp_path / "first"))
    scans.where("seq >= 300 AND seq < 600").write.parquet(str(tmp_path / "landing"))
    scans.where("seq >= 600").write.parquet(str(tmp_path / "last"))

    run("rebuild-items --input {tmp}/first {warehouse}")
    run("forward-scans {warehouse}")
    run(
        "stream item_states --source {tmp}/landing --once {warehouse} --checkpoints {tmp}/marks"
    )
    run("forward-scans {warehouse}")
    run("flush-scans {warehouse}")
    run("compact-items {warehouse}")
    run("merge-items --input {tmp}/last {warehouse}")
    run("repair-history --input {tmp}/warehouse/stage/item_state_log {warehouse}")

    current = stored("warehouse/current/item_states").select(SCAN.names)
    assert to_multiset(current) == to_multiset(odd.defined("item_current_state"))
    assert stored("warehouse/stage/forwarded_scans").count() == 100
    assert not stored("warehouse/history/item_state_periods").isEmpty()
    assert (tmp_path / "marks/item_states/landing/v1").is_dir()


def test_places_are_enriched_from_export_and_backfilled_from_newer_export(
    run, stored, odd, tmp_path
):
    header = "office_id,office_name,open_date\n"
    (tmp_path / "old.csv").write_text(header + "1,North,2020-01-01\nbroken\n")
    (tmp_path / "new.csv").write_text(header + "2,South,2021-02-02\n")
    location_option = "--location storage_places={tmp}/places"

    def get_matched_open_dates() -> set:
        return set(
            to_multiset(
                stored("places").where("matched").select("office_id", "open_date")
            )
        )

    run("load-offices --csv {tmp}/old.csv {warehouse}")
    run(
        "stream storage_places --source {place_topic} --once {warehouse} "
        + location_option
    )
    assert get_matched_open_dates() == {(1, date(2020, 1, 1))}
    rejected = stored("warehouse/quarantine/rejected_office_lines")
    assert to_multiset(rejected) == to_multiset([(3, "broken", "bad_shape")])

    run("load-offices --merge --csv {tmp}/new.csv {warehouse}")
    run("backfill-open-dates {warehouse} " + location_option)
    assert get_matched_open_dates() == {(1, date(2020, 1, 1)), (2, date(2021, 2, 2))}


def test_loss_mart_syncs_to_procedure(run, odd, tmp_path):
    (tmp_path / "connection.json").write_text(
        json.dumps({"database": str(tmp_path / "sync.db")})
    )
    with closing(sqlite3.connect(tmp_path / "sync.db")) as connection:
        connection.execute("CREATE TABLE calls (records TEXT)")
        run(
            "sync-loss-mart --input {lost_items} {warehouse} --run-at 2024-08-04T10:01 "
            "--dbapi sqlite3 --connection {tmp}/connection.json "
            "--statement 'INSERT INTO calls VALUES (?)'"
        )
        calls = [
            json.loads(payload)
            for payload, in connection.execute("SELECT * FROM calls")
        ]

    assert to_multiset(
        record.values() for call in calls for record in call
    ) == to_multiset(
        ("2024-08-04T10:01:00", *row) for row in to_multiset(odd.defined("loss_counts"))
    )


def test_quality_commands_write_output_tables(run, stored, spark, odd):
    run(
        "quality-report --input {writeoff_records} --start 2024-06-01 --end 2024-07-01 --exact "
        "--target {tmp}/report --register-as cli_quality"
    )
    run("refresh-quality --input {writeoff_records} {warehouse}")
    run("gate-writeoffs --input {writeoff_records} {warehouse}")

    june_rows = to_multiset(
        odd.defined("exact_daily_quality").select(stored("report").columns)
    )
    assert to_multiset(spark.table("cli_quality")) == june_rows
    assert june_rows < to_multiset(stored("warehouse/report/exact_daily_quality"))
    assert ("clean", stored("warehouse/stage/clean_writeoffs").count()) in to_multiset(
        odd.defined("writeoff_quality_gate")
    )


def test_enrich_places_reads_plain_file_and_writes_catalog_table(
    run, spark, odd, tmp_path
):
    spark.sql(f"CREATE DATABASE own LOCATION '{tmp_path}/own'")
    run(
        "enrich-places --topic {place_topic} --dimension {branch_offices} "
        "--target catalog:own.places --once --max-rows 100000 {warehouse}"
    )
    assert to_multiset(spark.table("own.places")) == to_multiset(
        odd.defined("places_with_open_dates")
    )
