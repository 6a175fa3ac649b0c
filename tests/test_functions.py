"""Edge-case tests for column expressions."""

import json
from collections.abc import Iterable
from datetime import date
from functools import partial

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from depotflow.functions.literals import (
    parse_csv_line,
    parse_date,
    parse_integer,
    parse_timestamp,
)
from depotflow.functions.payloads import (
    get_json_field,
    parse_json_object,
    to_json_record,
)
from depotflow.functions.sketches import distinct_sketch
from depotflow.functions.times import (
    epoch_seconds,
    hour_start,
    month_start,
    run_timestamp,
    week_start,
)
from depotflow.schemas import BOOLEAN, LONG, LOSS, TEXT
from tests.support import at, make_df


def apply_column_function(
    spark: SparkSession, function, data_type: str, values: Iterable
) -> list:
    df = make_df(spark, f"n int, value {data_type}", enumerate(values)).orderBy("n")
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("parse", "readings"),
    [
        (
            parse_integer,
            {"7": 7, "-07": -7, str(-(2**63)): -(2**63)}
            | dict.fromkeys([None, "", "-", "+7", " 7", "7\n", "7.0", "٧", str(2**63)]),
        ),
        (partial(parse_integer, signed=False), {"7": 7, "-7": None}),
        (
            parse_date,
            {"2024-02-29": date(2024, 2, 29), "1500-01-01": date(1500, 1, 1)}
            | dict.fromkeys(
                ["2023-02-29", "2024-2-9", "2024-02-29 ", "0000-01-01", "2024"]
            ),
        ),
        (
            parse_timestamp,
            {"2024-03-10 02:30:00": at("2024-03-10 02:30")}
            | dict.fromkeys(
                ["2024-03-10", "2024-03-10T02:30:00", "2024-03-10 23:59:60"]
            ),
        ),
    ],
)
def test_literal_parsers_require_exact_format(strained, parse, readings):
    assert apply_column_function(strained, parse, "string", readings) == list(
        readings.values()
    )


def test_csv_parser_preserves_text_and_rejects_malformed_lines(spark):
    cases = {
        ' a ,"b,""c"""': {"one": " a ", "two": 'b,"c"'},
        "#a\\,": {"one": "#a\\", "two": ""},
        "\0,\uffff": {"one": "\0", "two": "\uffff"},
        '"a\\",b': {"one": "a\\", "two": "b"},
        'a,"b': None,
        "a": None,
        "a,b,": None,
    }
    parse = partial(parse_csv_line, fields=["one", "two"])
    assert apply_column_function(spark, parse, "string", cases) == list(cases.values())


@pytest.mark.parametrize(
    ("kind", "readings"),
    [
        (
            LONG,
            {"7": 7, "-0": 0}
            | dict.fromkeys(['"7"', "7.0", "7e0", "true", "[7]", str(2**63)]),
        ),
        (BOOLEAN, {"false": False} | dict.fromkeys(["1", '"true"', "null"])),
        (TEXT, {'""': "", r'"Ж\n"': "Ж\n"} | dict.fromkeys(["7", "true", '{"a":"b"}'])),
    ],
)
def test_json_field_is_null_on_type_mismatch(spark, kind, readings):
    payloads = [f'{{"field": {text}}}'.encode() for text in readings]

    def extract_field(payload):
        return get_json_field(parse_json_object(payload), "field", kind)

    assert apply_column_function(spark, extract_field, "binary", payloads) == list(
        readings.values()
    )


def test_json_record_includes_nulls_and_truncates_to_seconds(strained):
    df = make_df(
        strained, LOSS, [(2**63 - 1, None, "Q'Я\"", at("2024-03-10 02:30:00.75"))]
    )
    assert json.loads(df.select(to_json_record(LOSS.names)).first()[0]) == {
        "shk_id": 2**63 - 1,
        "lostreason_id": None,
        "state_id_last": "Q'Я\"",
        "dt_lost": "2024-03-10T02:30:00",
    }


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (hour_start, [at("2024-03-10 02:00"), at("1969-12-31 23:00")]),
        (week_start, [date(2024, 3, 4), date(1969, 12, 29)]),
        (month_start, [date(2024, 3, 1), date(1969, 12, 1)]),
        (epoch_seconds, [1_710_037_800, -1]),
    ],
)
def test_calendar_arithmetic_ignores_session_time_zone(strained, function, expected):
    timestamps = [at("2024-03-10 02:30"), at("1969-12-31 23:59:59")]
    assert (
        apply_column_function(strained, function, "timestamp_ntz", timestamps)
        == expected
    )


def test_distinct_sketch_counts_empty_string_but_not_null(spark):
    df = make_df(spark, "value string", [("",), (" ",), ("",), (None,)])
    assert (
        df.select(F.hll_sketch_estimate(distinct_sketch(F.col("value")))).first()[0]
        == 2
    )


def test_run_timestamp_with_offset_is_converted_to_utc(spark):
    timestamp = (
        spark.range(1).select(run_timestamp("2024-06-01T01:30:00.5+03:00")).first()[0]
    )
    assert timestamp == at("2024-05-31 22:30:00")
