"""Conflict detection and backfill for the denormalized name columns of write-off records."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.sentinels import is_empty, is_missing, known
from depotflow.operators.latest import most_frequent
from depotflow.operators.skew import fits_broadcast, find_hot_keys, salted_join
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.warehouse import Warehouse


class NamedId(NamedTuple):
    """An entity type with its ID column and corresponding name column."""

    kind: str
    id_column: str
    name_column: str


OPERATION_NAMES = [
    NamedId("employee", "employee_id", "employee_name"),
    NamedId("place", "place_cod", "place_name"),
    NamedId("block", "wh_id", "wh_name"),
]
WRITEOFF_NAMES = [
    NamedId("employee", "employee_id_writeoff", "employee_name_writeoff"),
    NamedId("block", "wh_id_writeoff", "wh_name_writeoff"),
]


def usual_names(records: DataFrame, column_pairs: Sequence[NamedId]) -> DataFrame:
    """Return the distinct name count and most frequent name per entity type and known ID."""
    entity_structs = [
        F.struct(
            F.lit(pair.kind).alias("kind"),
            F.col(pair.id_column).alias("entity_id"),
            F.col(pair.name_column).alias("name"),
        )
        for pair in column_pairs
    ]
    return (
        records.select(F.inline(F.array(*entity_structs)))
        .where(known("entity_id") & ~is_empty(F.col("name")))
        .groupBy("kind", "entity_id", "name")
        .count()
        .groupBy("kind", "entity_id")
        .agg(
            F.count("*").alias("n_names"),
            F.sum("count").alias("n_mentions"),
            most_frequent("name", "count").alias("usual_name"),
            F.max("count").alias("n_usual"),
        )
    )


def fill_names(records: DataFrame) -> DataFrame:
    """Fill the last operation's null or empty names with the ID's most frequent name, if any.

    ``n_filled`` counts the names filled in each row. Only rows with a missing name are joined; the
    others pass through without a shuffle.
    """
    name_stats = materialize(usual_names(records, OPERATION_NAMES), "usual-names")
    records = records.withColumn("n_filled", F.lit(0))
    missing_flags = {
        pair: is_missing(F.col(pair.name_column), is_empty) for pair in OPERATION_NAMES
    }
    any_missing = F.greatest(*missing_flags.values())
    filled = incomplete = records.where(any_missing)
    for (entity_type, id_column, name_column), is_name_missing in missing_flags.items():
        name_lookup = name_stats.where(F.col("kind") == entity_type).select(
            F.col("entity_id").alias(id_column), "usual_name"
        )
        should_fill = is_name_missing & F.col("usual_name").isNotNull()
        column_updates = {
            name_column: F.when(should_fill, F.col("usual_name")).otherwise(
                F.col(name_column)
            ),
            "n_filled": F.col("n_filled") + should_fill.cast("int"),
        }
        hot_keys = (
            {} if fits_broadcast(name_lookup) else find_hot_keys(incomplete, id_column)
        )
        joined = salted_join(filled, name_lookup, id_column, "left", hot_keys)
        filled = joined.withColumns(column_updates).drop("usual_name")
    return records.where(~any_missing).unionByName(filled)


def id_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees, blocks and places whose ID maps to more than one name."""
    records = read_table(spark, data_dir, "writeoff_records")
    return usual_names(records, OPERATION_NAMES + WRITEOFF_NAMES).where(
        F.col("n_names") > 1
    )


def writeoff_name_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing names, write the records, and return the IDs and names of all write-offs."""
    target = Warehouse.scratch(spark).table("stage", "repaired_writeoffs")
    target.replace(fill_names(read_table(spark, data_dir, "writeoff_records")))
    id_name_columns = [
        name for pair in OPERATION_NAMES for name in (pair.id_column, pair.name_column)
    ]
    return target.read().select("shk_id", "dt_last", *id_name_columns, "n_filled")
