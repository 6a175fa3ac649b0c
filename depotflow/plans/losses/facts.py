"""Shared transformations of the loss facts, which have one row per loss declaration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.functions.sentinels import known

LOSS_GROUP_KEYS = ["lostreason_id", "state_id_last"]


def count_losses(losses: DataFrame) -> DataFrame:
    """Count non-null barcodes per reason and last state as ``qty``, including duplicates."""
    counts = losses.groupBy(*LOSS_GROUP_KEYS).agg(F.count("shk_id").alias("qty"))
    return counts.select("qty", *LOSS_GROUP_KEYS)


def lost_barcodes(losses: DataFrame) -> DataFrame:
    """Return the distinct valid barcodes in ``losses``."""
    return losses.where(known("shk_id")).select("shk_id").distinct()


def with_lost_flag(items: DataFrame, losses: DataFrame) -> DataFrame:
    """Add ``is_lost``, true if the item was ever declared lost. Assumes few rows per item."""
    lost_flags = lost_barcodes(losses).withColumn("is_lost", F.lit(True))
    return items.join(lost_flags, "shk_id", "left").fillna(False, ["is_lost"])
