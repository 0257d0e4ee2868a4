"""Tests for scalar expressions. The malformed strings and API keys are synthetic test data."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import coalesce, col, expr, lit

from perigee.functions import labels, links, parsing, times
from perigee.functions.documents import parse_document, response_error_reason
from perigee.schemas import TEXT, make_struct
from tests.builders import make_df


def assert_maps(spark, column_fn, input_type, expected):
    df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_whole_number(spark):
    malformed = [None, "", " ", "1.0", "1e3", "1\n", "\t1", "٧", "+", "1 2", str(2**63)]
    expected = {" +007 ": 7, "-3": -3, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        malformed
    )
    assert_maps(spark, parsing.whole_number, "string", expected)


VALID_NUMBERS = {
    "1.5": 1.5,
    " -.5 ": -0.5,
    "5.": 5.0,
    "+1E2": 100.0,
    "007": 7.0,
    "1e-999": 0.0,
}
INVALID_NUMBERS = [
    "",
    ".",
    "NaN",
    "Infinity",
    "1,5",
    "3 km",
    "1d",
    "0x1p3",
    "1e999",
    "1.0\n",
]
INVALID_NUMBERS += ["1.0 2.0", "9" * 400 + ".0", "1e", "--1"]


def test_number(spark):
    assert_maps(
        spark,
        parsing.number,
        "string",
        VALID_NUMBERS | dict.fromkeys([None, *INVALID_NUMBERS]),
    )


def test_any_malformed_number_matches_per_value_validation(spark):
    def has_malformed_number(text):
        return parsing.any_malformed_number(
            [lit("1.0"), text, lit(None).cast("string")]
        )

    expected = dict.fromkeys([None, *VALID_NUMBERS], False) | dict.fromkeys(
        INVALID_NUMBERS, True
    )
    assert_maps(spark, has_malformed_number, "string", expected)


def test_approach_time(spark):
    malformed = [
        "2023-Feb-30 07:05",
        "2023-04-06 07:05",
        "2023-Apr-06 24:00",
        "2023-Foo-06 07:05",
    ]
    malformed += [
        "2023-Apr-06",
        "2023-Apr-06 07:05:00",
        " 2023-Apr-06 07:05",
        "0000-Apr-06 07:05",
    ]
    expected = {
        "2023-APR-06 07:05": datetime(2023, 4, 6, 7, 5),
        "2024-dec-6 7:5": datetime(2024, 12, 6, 7, 5),
        "2025-Mar-09 02:30": datetime(2025, 3, 9, 2, 30),
    }
    assert_maps(
        spark, parsing.approach_time, "string", expected | dict.fromkeys(malformed)
    )


def test_observation_date_truncates_fractional_day(spark):
    expected = {"2020-10-3.80160": date(2020, 10, 3), "2020-1-15": date(2020, 1, 15)}
    malformed = ["2020", ".5", "2020-02-30", "2020-10-03 12:00"]
    assert_maps(
        spark, parsing.observation_date, "string", expected | dict.fromkeys(malformed)
    )


def test_clean_name_removes_only_parentheses(spark):
    expected = {"12 Rock (1999 (AB))": "12 Rock 1999 AB", " O'Rock ": " O'Rock "}
    expected |= {"()": "", None: None}
    assert_maps(spark, parsing.clean_name, "string", expected)


def test_format_measure(spark):
    expected = {
        12.0: "12",
        1.005: "1.01",
        0.5: "0.5",
        -0.004: "0",
        38713.914: "38713.9",
        38713.945: "38714",
        999999.5: "1000000",
        -1234565.0: "-1234570",
        1e40: "1" + "0" * 40,
        None: None,
    }
    assert_maps(
        spark, lambda _: expr(labels.format_measure("value")), "double", expected
    )


def test_format_measure_matches_decimal_arithmetic(spark):
    def format_with_decimal(value):
        rounded = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return f"{Context(prec=6, rounding=ROUND_HALF_UP).plus(rounded).normalize():f}"

    rng = Random(1)
    rounding_ties = [
        f"{rng.randrange(-10**7, 10**7)}5e{rng.randrange(-9, 4)}" for _ in range(3000)
    ]
    expected = {
        value: format_with_decimal(value) for value in map(float, rounding_ties)
    }
    assert_maps(
        spark, lambda _: expr(labels.format_measure("value")), "double", expected
    )


def test_danger_label_treats_null_as_dangerous(spark):
    assert_maps(
        spark,
        labels.danger_label,
        "boolean",
        {False: "False", True: "True", None: "True"},
    )


def test_bomb_equivalent(spark):
    expected = {75190.0: 1319.12, 1421.0: 24.93, None: None}
    assert_maps(spark, labels.bomb_equivalent, "double", expected)


def test_mask_api_keys(spark):
    expected = {
        "?api_key=made-up&day=1": "?api_key=***&day=1",
        "\"api_key=a\" 'api_key=b'": "\"api_key=***\" 'api_key=***'",
        "api_key=c\napi_key=": "api_key=***\napi_key=***",
        None: None,
    }
    assert_maps(spark, links.mask_api_keys, "string", expected)


def test_build_link_sql_requires_placeholder(spark):
    with pytest.raises(ValueError, match="placeholder"):
        links.build_link_sql("https://orbits.example.invalid/", "id")


def test_build_link_sql_preserves_special_characters(spark):
    link = expr(links.build_link_sql("it's \\ ${spark.app.name} {id}", "id"))
    assert spark.range(7, 8).select(link).first()[0] == "it's \\ ${spark.app.name} 7"


def test_time_arithmetic_ignores_session_timezone_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert_maps(
        spark,
        times.hour_start,
        "timestamp_ntz",
        {dst_gap_time: datetime(2025, 3, 9, 2)},
    )
    assert_maps(
        spark, times.epoch_millis, "timestamp_ntz", {dst_gap_time: 1741487400000}
    )


def test_parse_document_never_returns_partial_results(spark):
    def get_name_or_error(body):
        document = parse_document(body, make_struct(inner=make_struct(name=TEXT)))
        return coalesce(
            document["inner"]["name"], response_error_reason(lit(200), body, "layout")
        )

    valid_json = '{"inner": {"name": "x"}}'
    expected = {
        '{"inner": {"name": "O\'Rock"}}': "O'Rock",
        "{'inner': {'name': 'single'}}": "single",
        '\n{"other": [1], "inner": {"name": 12}} ': "12",
        "{'inner': {'name': 'O'Rock'}}": "bad_json",
        '{"inner": {"name": NaN}}': "bad_json",
        '{"inner": {"name": "x"},}': "bad_json",
        valid_json[:-1]: "bad_json",
        f"{valid_json} trailing": "bad_json",
        f"{valid_json},{valid_json}": "bad_json",
        f'{valid_json}],"x":[1': "bad_json",
        f'{valid_json},{{"seal":"guess"}}],"x":[1': "bad_json",
        f'1],"values":[{valid_json}': "bad_json",
        f"{valid_json}]}}": "bad_json",
        " ": "bad_json",
        "": "empty_body",
        f"[{valid_json}]": "layout",
        '{"inner": "text"}': "layout",
        "null": "layout",
    }
    assert_maps(spark, get_name_or_error, "string", expected)
