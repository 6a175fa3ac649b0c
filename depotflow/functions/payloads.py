"""Parsing and serialization of JSON message payloads.

Payloads are parsed as variants, which preserve each value's JSON type. ``from_json`` would coerce
a number in a string field to a string, and return partial results for a truncated message.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
_JSON_WHITESPACE = " \t\r\n"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_json_object(payload: Column) -> Column:
    """Parse the payload as a variant, returning null unless it is a UTF-8 encoded JSON object."""
    starts_with_brace = F.ltrim(
        payload.cast("string"), F.lit(_JSON_WHITESPACE)
    ).startswith("{")
    return F.when(starts_with_brace, F.try_parse_json(decode_utf8(payload)))


def get_json_field(document: Column, name: str, data_type: DataType) -> Column:
    """Extract a top-level long, boolean or string field; null if missing or of another type."""
    path = f"$['{name}']"
    actual_type = F.schema_of_variant(F.try_variant_get(document, path, "variant"))
    expected_type = data_type.simpleString()
    return F.when(
        actual_type == expected_type.upper(),
        F.try_variant_get(document, path, expected_type),
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, boolean, string, array, object or number."""
    type_name = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    return (
        F.when(type_name.isin("boolean", "string", "array", "object"), type_name)
        .when(type_name == "void", "null")
        .otherwise("number")
    )


def to_json_record(fields: list[str]) -> Column:
    """Serialize columns as a JSON object with explicit nulls and second-precision timestamps."""
    return F.to_json(F.struct(*fields), _JSON_WRITE_OPTIONS)
