"""Sentinel values that represent missing data in systems with non-nullable columns."""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from depotflow.functions.times import EPOCH

SentinelRule = Callable[[Column], Column]


def is_non_positive(value: Column) -> Column:
    """Sentinel rule for ids: match zero and negative numbers."""
    return value < 1


def is_zero(value: Column) -> Column:
    """Sentinel rule for codes where negative values are valid: match only zero."""
    return value == 0


def is_empty(value: Column) -> Column:
    """Sentinel rule for strings: match the empty string, but not whitespace-only strings."""
    return value == ""


def is_missing(value: Column, rule: SentinelRule) -> Column:
    """Check whether the value is null or a sentinel. The result is never null."""
    return value.isNull() | rule(value)


def known(*id_columns: str) -> Column:
    """Build a filter for rows where none of the id columns is null or a sentinel."""
    return reduce(and_, [F.col(name) >= 1 for name in id_columns])


def type_default(data_type: DataType) -> Column:
    """Return the default value for a data type: 0, false, an empty string or 1970-01-01."""
    if isinstance(data_type, (NumericType, BooleanType)):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, (DateType, TimestampNTZType)):
        return F.lit(EPOCH).cast(data_type)
    raise TypeError(f"{data_type.simpleString()} has no default value")
