"""Strict parsing of strings into typed values. Input that is not in the exact format becomes null.

A plain cast is too lenient for ingestion: it trims spaces and accepts ``+7`` or ``2024-7-1``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_CSV_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",][^,]*+|)'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, signed: bool = True) -> Column:
    """Parse ASCII digits as a signed 64-bit integer, allowing a leading minus if ``signed``."""
    return _cast_if_matches(text, "-?[0-9]++" if signed else "[0-9]++", "long")


def parse_date(text: Column) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")


def parse_csv_line(line: Column, fields: list[str]) -> Column:
    """Parse a CSV line into a struct of unquoted, untrimmed string fields.

    The struct is null if the line has the wrong number of fields or an unclosed quote. ``from_csv``
    would silently repair such a line. It also drops NUL characters, and lets a line containing
    U+FFFF leak into the next row.
    """
    pattern = ",".join([_CSV_FIELD_PATTERN] * len(fields))

    def extract_field(index: int) -> Column:
        text = F.regexp_extract(line, rf"\A{pattern}\z", index)
        unquoted = F.replace(
            F.substring(text, 2, F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"'), unquoted).otherwise(text)

    values = [
        extract_field(index).alias(name) for index, name in enumerate(fields, start=1)
    ]
    return F.when(is_full_match(line, pattern), F.struct(*values))
