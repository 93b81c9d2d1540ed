"""Test parsing of fields, codes and days. The malformed inputs are synthetic."""

import datetime

from pyspark.sql import functions as F

from shoptrail.functions.days import day_number, is_calendar_day
from shoptrail.functions.text import (
    csv_fields,
    exact_code,
    field_kind,
    parse_int,
    split_fields,
)
from shoptrail.operators.lines import filter_field_count, parse_csv
from shoptrail.schemas import LINES_SCHEMA, USER_INFO_SCHEMA
from tests.helpers import create_df, collect_sorted_rows


def assert_expression_outputs(spark, expression, expected):
    input_df = create_df(spark, [(text,) for text in expected], "text string")
    assert (
        dict(input_df.select("text", expression(F.col("text"))).collect()) == expected
    )


def test_split_drops_only_trailing_empty_fields(spark):
    cases = {
        "5,3,": ["5", "3"],
        "4,,1": ["4", "", "1"],
        ",1": ["", "1"],
        "": [],
        ",,": [],
        " ,": [" "],
        None: None,
    }
    assert_expression_outputs(spark, split_fields, cases)


def test_parse_int_accepts_only_optional_sign_and_ascii_digits(spark):
    valid = {"2": 2, "+2": 2, "-07": -7, "2147483647": 2**31 - 1}
    invalid = ["", "+", " 2", "2 ", "2\n", "2.0", "1e3", "２", "2147483648", None]
    assert_expression_outputs(spark, parse_int, valid | dict.fromkeys(invalid))


def test_exact_code_rejects_non_canonical_values(spark):
    assert_expression_outputs(
        spark,
        exact_code,
        {"2": 2, "0": 0, "02": -1, "+2": -1, "F": -1, "": None, None: None},
    )


def test_field_kind_classifies_values(spark):
    cases = {
        "": "blank",
        "0511": "integer",
        "9" * 20: "decimal",
        "-3.0": "decimal",
        "3.": "other",
        ".5": "other",
    }
    assert_expression_outputs(spark, field_kind, cases)


def test_is_calendar_day_validates_against_leap_year(spark):
    valid_days = {
        f"{datetime.date(2000, 1, 1) + datetime.timedelta(offset):%m%d}"
        for offset in range(366)
    }
    assert_expression_outputs(
        spark,
        is_calendar_day,
        {day: day in valid_days for day in (f"{number:04d}" for number in range(1400))},
    )


def test_day_number_parses_only_unsigned_integers(spark):
    assert_expression_outputs(
        spark,
        day_number,
        {"0511": 511, "618": 618, "+511": None, "1111 ": None, "1" * 10: None},
    )


def test_filter_field_count_supports_exact_and_minimum_counts(spark):
    lines = create_df(spark, enumerate(["1", "1,2,", "1,2,3,4"]), LINES_SCHEMA)
    assert collect_sorted_rows(filter_field_count(lines, 2).select("line_no")) == [(1,)]
    assert collect_sorted_rows(
        filter_field_count(lines, 2, at_least=True).select("line_no")
    ) == [(1,), (2,)]


def test_parse_csv_preserves_valid_fields_in_malformed_records(spark):
    lines = create_df(
        spark,
        enumerate(['"1",2,0', '2,"3,0",1', "3,3.0", "4,1,1" + ",x" * 30_000, ""]),
        LINES_SCHEMA,
    )
    expected = [
        (0, 1, 2, 0),
        (1, 2, None, 1),
        (2, 3, None, None),
        (3, 4, 1, 1),
        (4, None, None, None),
    ]
    assert collect_sorted_rows(parse_csv(lines, USER_INFO_SCHEMA)) == expected


def test_strips_quotes_only_from_fully_quoted_csv_fields(spark):
    lines = create_df(
        spark,
        enumerate(['1,"3" ,1', '1,3,"1', '1,"3"4,"0"', '"' + "x" * 60_000 + ",3,1"]),
        LINES_SCHEMA,
    )
    assert collect_sorted_rows(parse_csv(lines, USER_INFO_SCHEMA)) == [
        (0, 1, None, 1),
        (1, 1, 3, None),
        (2, 1, None, 0),
        (3, None, 3, 1),
    ]
    assert_expression_outputs(
        spark,
        csv_fields,
        {
            '"a ""b"", c",': ['a "b", c', ""],
            '"",",': ["", '"', ""],
            "": [""],
            None: None,
        },
    )
