"""CSV loads, upserts and lookups for the office dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.literals import parse_csv_line, parse_date, parse_integer
from depotflow.functions.times import TimestampLike, run_timestamp
from depotflow.operators.changes import join_snapshots
from depotflow.operators.conform import first_failed_rule
from depotflow.operators.latest import first_by_key, latest_by_key
from depotflow.operators.lookup import left_any_join
from depotflow.plans.places.messages import valid_messages
from depotflow.schemas import TEXT, TEXT_LINE, columns
from depotflow.sources.inputs import read_table
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse

CSV_FIELDS = ["office_id", "office_name", "open_date"]
REJECTED_LINE = columns(TEXT_LINE, status=TEXT)
LOADED = "loaded"


def with_open_date(
    df: DataFrame, offices: DataFrame, matched_col: str | None = None
) -> DataFrame:
    """Add the ``open_date`` of each row's office, defaulting to 1970-01-01 if it is unmatched.

    If an office has duplicate dimension rows, the first is used, so the join never fans out.
    """
    open_dates = offices.select("office_id", "row_no", "open_date")
    return left_any_join(
        df, open_dates, "office_id", ["row_no"], matched=matched_col
    ).drop("row_no")


def office_tables(warehouse: Warehouse) -> tuple[Table, Table]:
    """Return the office dimension table and the quarantine table for rejected CSV lines."""
    rejects = warehouse.table("quarantine", "rejected_office_lines", REJECTED_LINE)
    return warehouse.table("stage", "branch_offices"), rejects


def validate_office_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV data lines into typed fields and a ``status``: loaded, or the rejection reason."""
    text, fields = F.col("line_text"), F.col("fields")
    typed_columns = {
        "office_id": parse_integer(fields["office_id"], signed=False),
        "office_name": F.coalesce(fields["office_name"], F.lit("")),
        "open_date": parse_date(fields["open_date"]),
    }
    rejection_rules = {
        "bad_shape": fields.isNull(),
        "bad_id": F.col("office_id").isNull(),
        "bad_date": (fields["open_date"] != "") & F.col("open_date").isNull(),
    }
    return (
        lines.where(~text.isin("", ",".join(CSV_FIELDS)))
        .withColumn("fields", parse_csv_line(text, CSV_FIELDS))
        .withColumns(typed_columns)
        .withColumn("status", first_failed_rule(rejection_rules, otherwise=LOADED))
        .drop("fields")
    )


def load_offices(
    lines: DataFrame,
    dimension: Table,
    rejects: Table,
    loaded_at: TimestampLike | None = None,
) -> Table:
    """Overwrite the dimension with an export's valid lines, using line numbers as ``row_no``."""
    return dimension.replace(_quarantine_and_extract_offices(lines, rejects, loaded_at))


def merge_offices(
    lines: DataFrame,
    dimension: Table,
    rejects: Table,
    loaded_at: TimestampLike | None = None,
) -> Table:
    """Upsert an export into the dimension, deduplicating to one row per office.

    Each office's last valid line is used, but an empty date never overwrites an existing one. The
    ``old_open_date`` and ``action`` columns record the changes made by this merge.
    """
    merge_columns = ["office_id", "row_no", "open_date", "loaded_at"]
    existing = (
        dimension.read().where(F.col("office_id").isNotNull()).select(merge_columns)
    )
    incoming = _quarantine_and_extract_offices(lines, rejects, loaded_at).select(
        merge_columns
    )
    old, new = F.col("old"), F.col("new")
    open_date = F.coalesce(new["open_date"], old["open_date"])
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(open_date.eqNullSafe(old["open_date"]), "unchanged")
        .otherwise("updated")
    )
    merged = join_snapshots(
        first_by_key(existing, ["office_id"], ["row_no"]),
        latest_by_key(incoming, ["office_id"], ["row_no"]),
        ["office_id"],
    )
    return dimension.replace(
        merged.select(
            F.coalesce(old, new)["row_no"].alias("row_no"),
            "office_id",
            open_date.alias("open_date"),
            F.coalesce(old, new)["loaded_at"].alias("loaded_at"),
            old["open_date"].alias("old_open_date"),
            action.alias("action"),
        )
    )


def _quarantine_and_extract_offices(
    lines: DataFrame, rejects: Table, loaded_at: TimestampLike | None
) -> DataFrame:
    """Quarantine invalid lines and return the valid ones as dimension rows."""
    validated = validate_office_lines(lines)
    rejects.replace(validated.where(F.col("status") != LOADED))
    return validated.where(F.col("status") == LOADED).select(
        F.col("line_no").alias("row_no"),
        *CSV_FIELDS,
        run_timestamp(loaded_at).alias("loaded_at")
    )


def office_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export and return each data line's status from the dimension and the quarantine."""
    dimension, rejects = office_tables(Warehouse.scratch(spark))
    load_offices(read_table(spark, data_dir, "office_csv_lines"), dimension, rejects)
    loaded = dimension.read().select(
        F.col("row_no").alias("line_no"), F.lit(LOADED).alias("status"), *CSV_FIELDS
    )
    return loaded.unionByName(
        rejects.read().drop("line_text"), allowMissingColumns=True
    )


def office_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer export into a copy of the dimension and return the result."""
    dimension, rejects = office_tables(Warehouse.scratch(spark))
    dimension.append(read_table(spark, data_dir, "branch_offices"))
    merge_offices(read_table(spark, data_dir, "office_csv_lines"), dimension, rejects)
    return dimension.read().drop("row_no", "loaded_at")


def office_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each referenced office for dimension issues that a first-match lookup would hide."""
    message_counts = (
        valid_messages(read_table(spark, data_dir, "place_topic"))
        .groupBy("office_id")
        .agg(F.count("*").alias("n_messages"))
    )
    office_stats = (
        read_table(spark, data_dir, "branch_offices")
        .groupBy("office_id", "open_date")
        .count()
        .groupBy("office_id")
        .agg(
            F.sum("count").alias("n_office_rows"),
            F.count("*").alias("n_dates"),
            F.max("open_date").alias("some_date"),
        )
    )
    audit_rules = {
        "unknown": F.col("n_dates") == 0,
        "conflicting": F.col("n_dates") > 1,
        "undated": F.col("some_date").isNull(),
    }
    return (
        message_counts.join(office_stats, "office_id", "left")
        .fillna(0, ["n_office_rows", "n_dates"])
        .withColumn("status", first_failed_rule(audit_rules, otherwise="ok"))
        .drop("some_date")
    )
