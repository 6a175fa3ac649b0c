"""Conform DataFrames to a target schema and report the validation rules each row fails."""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Ranges = Mapping[str, tuple[int, int]]


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    ranges: Ranges | None = None,
) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to the target types.

    ``defaults`` fill null values and missing columns. A value outside its inclusive range fails the
    job instead of overflowing or being truncated; filter out such rows beforehand with
    ``any_out_of_range``.
    """
    defaults, ranges = defaults or {}, ranges or {}

    def conform_column(name: str) -> Column:
        value = F.col(name)
        if name in defaults:
            default = F.lit(defaults[name])
            value = F.coalesce(value, default) if name in df.columns else default
        if name in ranges:
            low, high = ranges[name]
            error_msg = F.concat(
                F.lit(f"{name} is outside {low}..{high}: "), value.cast("string")
            )
            value = F.when(
                ~value.between(low, high), F.raise_error(error_msg)
            ).otherwise(value)
        return value

    return df.select(
        [conform_column(f.name).cast(f.dataType).alias(f.name) for f in schema]
    )


def any_out_of_range(ranges: Ranges) -> Column:
    """Return a condition that is true if any column is outside its inclusive range."""
    return reduce(
        or_, [~F.col(name).between(*bounds) for name, bounds in ranges.items()]
    )


def first_failed_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first rule whose failure condition is true, or ``otherwise``."""
    return F.coalesce(
        *[F.when(failed, name) for name, failed in rules.items()], F.lit(otherwise)
    )


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules whose failure condition is true; empty if none."""
    return F.concat_ws(",", *[F.when(failed, name) for name, failed in rules.items()])
