"""Repair and redrive quarantined place messages that have recoverable formatting errors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.functions.literals import parse_integer
from depotflow.functions.payloads import parse_json_object
from depotflow.operators.conform import any_out_of_range
from depotflow.operators.messages import with_pushdown_barrier
from depotflow.plans.places.enrichment import PlaceEnrichment, enrich_places
from depotflow.plans.places.messages import PLACE_RANGES, judge_messages
from depotflow.schemas import POSITION
from depotflow.sources.inputs import read_table
from depotflow.sources.scratch import materialize
from depotflow.sources.tables import Table
from depotflow.sources.warehouse import Warehouse

_REQUIRED_FIELDS = ["office_id", "wh_id", "isdeleted"]


def repair_messages(messages: DataFrame) -> DataFrame:
    """Parse messages leniently and return the valid ones with normalized fields.

    A missing field falls back to its uppercase name. IDs may be strings of digits. ``isdeleted``
    may also be 1, 0, "true" or "false".
    """

    def get_typed_field(name: str, data_type: str) -> Column:
        candidates = [
            F.try_variant_get("document", f"$.{key}", "variant")
            for key in (name, name.upper())
        ]
        value = F.coalesce(*candidates)
        return F.when(
            F.schema_of_variant(value) == data_type, value.try_cast(data_type)
        )

    def parse_id(name: str) -> Column:
        from_string = parse_integer(get_typed_field(name, "STRING"), signed=False)
        return F.coalesce(get_typed_field(name, "BIGINT"), from_string).alias(name)

    def to_boolean(value: Column, true_value, false_value) -> Column:
        return F.when(value.isin(true_value, false_value), value == true_value)

    is_deleted = F.coalesce(
        get_typed_field("isdeleted", "BOOLEAN"),
        to_boolean(get_typed_field("isdeleted", "BIGINT"), 1, 0),
        to_boolean(get_typed_field("isdeleted", "STRING"), "true", "false"),
    )
    fields = F.struct(
        parse_id("office_id"), parse_id("wh_id"), is_deleted.alias("isdeleted")
    )
    return (
        messages.withColumn("document", parse_json_object(F.col("payload")))
        .withColumn("fields", with_pushdown_barrier(fields))
        .select(*POSITION.names, "sent_at", "fields.*")
        .dropna(subset=_REQUIRED_FIELDS)
        .where(~any_out_of_range(PLACE_RANGES))
    )


def redrive_places(quarantine: Table, offices: DataFrame, target: Table) -> DataFrame:
    """Enrich repairable messages, move them from quarantine to the target, and return them.

    The target is written first, skipping message positions it already has, so a rerun completes an
    interrupted redrive. Tables support only one writer, so stop the stream while this runs.
    """
    recovered = materialize(
        enrich_places(repair_messages(quarantine.read()), offices), "recovered"
    )
    if not recovered.isEmpty():
        target.append(recovered.join(target.read(), POSITION.names, "left_anti"))
        quarantine.rewrite(
            quarantine.read().join(recovered, POSITION.names, "left_anti")
        )
    return recovered


def dead_letter_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redrive outcome of each quarantined place message, with any recovered fields."""
    offices = read_table(spark, data_dir, "branch_offices")
    job = PlaceEnrichment(Warehouse.scratch(spark), dimension=lambda: offices)
    job.apply(
        materialize(judge_messages(read_table(spark, data_dir, "place_topic"))),
        "backfill",
    )
    recovered = redrive_places(job.rejects, offices, job.target).select(
        *POSITION.names, F.lit(True).alias("recovered"), *_REQUIRED_FIELDS, "open_date"
    )
    unrecovered = job.rejects.read().select(
        *POSITION.names, F.lit(False).alias("recovered")
    )
    return recovered.unionByName(unrecovered, allowMissingColumns=True)
