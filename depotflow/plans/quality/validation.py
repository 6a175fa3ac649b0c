"""Data quality checks: row-level validation rules and referential integrity of barcodes."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import is_non_positive, known
from depotflow.functions.times import EPOCH, timestamp_literal
from depotflow.operators.conform import all_failed_rules
from depotflow.plans.quality.rules import PROFILED_COLUMNS
from depotflow.schemas import TEXT, WRITEOFF, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse

STATE_TABLES = ["item_state_log", "stored_item_states"]
CHECKED_TABLES = ["lost_items", "writeoff_records", "item_tares"]


def writeoff_rejection_rules() -> dict[str, Column]:
    """Return the rejection conditions for write-offs by rule name, in reporting order."""
    return {
        "no_time": F.col("dt_last").isNull()
        | (F.col("dt_last") == timestamp_literal(EPOCH)),
        "no_item": PROFILED_COLUMNS["shk_id"].is_missing,
        "no_state": PROFILED_COLUMNS["state_id"].is_missing,
        "no_block": PROFILED_COLUMNS["wh_id"].is_missing,
        "no_reason": PROFILED_COLUMNS["lostreason_id"].is_missing,
    }


def validation_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the clean and quarantine tables for write-offs."""
    rejects = warehouse.table(
        "quarantine", "rejected_writeoffs", columns(WRITEOFF, outcome=TEXT)
    )
    return warehouse.table("stage", "clean_writeoffs", WRITEOFF), rejects


def gate_writeoffs(records: DataFrame, clean: Table, quarantine: Table) -> DataFrame:
    """Split records into the clean and quarantine tables and return stored row counts by outcome.

    Overwrites both tables. Raises ``RuntimeError`` if their total row count differs from the input.
    """
    validated = records.withColumn(
        "outcome", all_failed_rules(writeoff_rejection_rules())
    )
    clean.replace(validated.where(F.col("outcome") == ""))
    quarantine.replace(validated.where(F.col("outcome") != ""))
    outcomes = (
        quarantine.read().select("outcome").union(clean.read().select(F.lit("clean")))
    )
    n_read = records.count()
    n_stored = outcomes.count()
    if n_read != n_stored:
        raise RuntimeError(f"The gate read {n_read} write-offs but stored {n_stored}")
    return outcomes.groupBy("outcome").agg(F.count("*").alias("n_rows"))


def writeoff_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean write-offs, and quarantined write-offs per combination of failed rules."""
    records = read_table(spark, data_dir, "writeoff_records")
    return gate_writeoffs(records, *validation_tables(Warehouse.scratch(spark)))


def barcode_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a null, sentinel, known or orphan barcode in each checked table.

    An orphan barcode appears in no state table. All five tables share a single aggregation by
    barcode, so the large scan log is shuffled once and only as distinct barcodes.
    """
    barcode_dfs = [
        read_table(spark, data_dir, table).select("shk_id", F.lit(table).alias("table"))
        for table in STATE_TABLES + CHECKED_TABLES
    ]
    barcodes = (
        reduce(DataFrame.union, barcode_dfs)
        .groupBy("shk_id")
        .agg(
            F.bool_or(F.col("table").isin(STATE_TABLES)).alias("has_state"),
            *[
                F.count_if(F.col("table") == table).alias(table)
                for table in CHECKED_TABLES
            ],
        )
    )
    is_orphan = known("shk_id") & ~F.col("has_state")
    metrics = {
        "n_rows": F.lit(True),
        "n_null": F.col("shk_id").isNull(),
        "n_sentinel": is_non_positive(F.col("shk_id")),
        "n_known": known("shk_id") & F.col("has_state"),
        "n_orphan": is_orphan,
    }

    def summarize(table: str) -> Column:
        n_rows = F.col(table)
        return F.struct(
            F.lit(table).alias("table_name"),
            *[
                F.zeroifnull(F.sum(F.when(cond, n_rows))).alias(n)
                for n, cond in metrics.items()
            ],
            F.count_if(is_orphan & (n_rows > 0)).alias("n_orphan_items"),
        )

    summaries = barcodes.select(
        F.array(*map(summarize, CHECKED_TABLES)).alias("summaries")
    )
    return summaries.select(F.inline("summaries"))
