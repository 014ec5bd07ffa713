import random
import re
from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from itertools import product
from math import inf, nan

import pytest

from farehouse.functions import wall_clock
from farehouse.functions.casts import strict_cast
from farehouse.functions.hashing import row_hash
from farehouse.functions.literals import double_literal, text_literal
from farehouse.functions.numbers import round_to_cents, round_to_cents_half_even
from farehouse.functions.text import code_label, display_number, regexp_full_match
from farehouse.operators.scratch import create_small_df
from tests.builders import parse_timestamp
from tests.compare import assert_same_rows, rows_of


def assert_expression_results(spark, sql_type, cases, expression):
    """Assert that the expression maps each input in column `v` to its expected value in `cases`."""
    input_df = create_small_df(spark, ([value] for value in cases), {"v": sql_type})
    expected = ([output] for output in cases.values())
    assert_same_rows(
        input_df.selectExpr(expression), expected, ordered=True, tolerance=0
    )


def assert_cast_results(spark, source_sql_type, target_sql_type, cases):
    source_type = create_small_df(spark, [], {"v": source_sql_type}).schema[0].dataType
    assert_expression_results(
        spark, source_sql_type, cases, strict_cast("v", source_type, target_sql_type)
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_datetime_functions_ignore_session_time_zone(spark, zone):
    rng = random.Random(1)
    base_timestamps = [
        "0100-01-01",
        "1969-12-31 23:59",
        "2019-03-10 02:00",
        "2019-11-03 01:00",
    ]
    start_times = [
        parse_timestamp(base_timestamp)
        + timedelta(seconds=rng.choice([0, 59.5, 60, rng.uniform(-7200, 7200)]))
        for base_timestamp in [*base_timestamps, "9999-12-30"]
        for _ in range(60)
    ]
    intervals = [
        (start, start + timedelta(seconds=rng.uniform(-90, 7200)))
        for start in start_times
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    result = create_small_df(
        session, intervals, {"a": "timestamp_ntz", "b": "timestamp_ntz"}
    ).selectExpr(
        wall_clock.minutes_between("a", "b"),
        wall_clock.hour_of_day("a"),
        wall_clock.day_of_week("a"),
        wall_clock.hour_start("a"),
        wall_clock.month_start("a"),
    )

    def truncate_to_minute(timestamp):
        return timestamp.replace(second=0, microsecond=0)

    assert rows_of(result) == [
        (
            (truncate_to_minute(b) - truncate_to_minute(a)) // timedelta(minutes=1),
            a.hour,
            a.isoweekday() % 7,
            truncate_to_minute(a).replace(minute=0),
            a.date().replace(day=1),
        )
        for a, b in intervals
    ]


def test_string_to_bigint(spark):
    valid_cases = {
        " 2 ": 2,
        "0007": 7,
        "+1": 1,
        "1e0": 1,
        "2.5": 3,
        "-1.5": -2,
        ".3": 0,
        "2.": 2,
    }
    precision_cases = {
        "0.4999999999999999999999999999999999999999999": 0,
        "9007199254740993.4": 2**53 + 1,
    }
    boundary_cases = {
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    extreme_cases = {
        "1e-999999999999": 0,
        "0e99": 0,
        "0" * 60 + "5": 5,
        "1" + "0" * 50 + "e-50": 1,
    }
    invalid_inputs = [
        "",
        " ",
        "\t2",
        "2\n",
        "1,5",
        "２",
        "0x1F",
        "1d",
        "NaN",
        "1e",
        "9223372036854775807.5",
    ]
    overflow_inputs = ["1e999999999999", "7" * 45, "9223372036854775808"]
    cases = (
        valid_cases
        | precision_cases
        | boundary_cases
        | extreme_cases
        | dict.fromkeys([*invalid_inputs, *overflow_inputs, None])
    )
    assert_cast_results(spark, "string", "bigint", cases)


def test_string_to_bigint_matches_decimal_half_up_rounding(spark):
    rng = random.Random(2)
    integer_parts = (rng.randint(-(10**12), 10**12) for _ in range(500))
    inputs = [
        f"{integer_part}.{rng.choice([5, 49, 500])}e{rng.randint(-13, 6)}"
        for integer_part in integer_parts
    ]
    cases = {text: int(Decimal(text).quantize(1, ROUND_HALF_UP)) for text in inputs}
    assert_cast_results(spark, "string", "bigint", cases)


def test_numeric_casts_match_reference_regex_for_short_strings(spark):
    inputs = [
        "".join(chars)
        for length in range(5)
        for chars in product(" +-.e05d\t", repeat=length)
    ]
    numeric_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *")
    decimals = {
        text: Decimal(text) for text in inputs if numeric_pattern.fullmatch(text)
    }
    doubles = {text: float(value) for text, value in decimals.items()}
    bigints = {
        t: int(v.to_integral_value(ROUND_HALF_UP))
        for t, v in decimals.items()
        if v < 2**63
    }
    assert_cast_results(spark, "string", "double", dict.fromkeys(inputs) | doubles)
    assert_cast_results(spark, "string", "bigint", dict.fromkeys(inputs) | bigints)


def test_double_boolean_and_timestamp_casts(spark):
    assert_cast_results(
        spark, "string", "double", {" .3": 0.3, "3e-1": 0.3, "NaN": None, "1f": None}
    )
    assert_cast_results(
        spark, "double", "bigint", {2.5: 3, -2.5: -3, nan: None, inf: None, 1e19: None}
    )
    assert_cast_results(spark, "double", "double", {nan: nan, -inf: -inf})
    assert_cast_results(spark, "boolean", "double", {True: None})
    dst_gap_time = parse_timestamp("2019-03-10 02:30:00.000001")
    assert_cast_results(
        spark,
        "timestamp",
        "timestamp_ntz",
        {dst_gap_time.replace(tzinfo=timezone.utc): dst_gap_time},
    )
    invalid_timestamps = [
        "2019",
        "2019-02-29 10:00:00",
        "2019-01-06 23:59:60",
        " 2019-01-06 10:00:00",
    ]
    assert_cast_results(
        spark,
        "string",
        "timestamp_ntz",
        {dst_gap_time.isoformat(): dst_gap_time} | dict.fromkeys(invalid_timestamps),
    )


def test_half_up_and_half_even_rounding_differ_on_ties(spark):
    assert_expression_results(
        spark,
        "double",
        {0.125: 0.13, -0.125: -0.13, nan: nan, None: None},
        round_to_cents("v"),
    )
    assert_expression_results(
        spark,
        "double",
        {0.125: 0.12, 0.375: 0.38, -0.125: -0.12},
        round_to_cents_half_even("v"),
    )


def test_display_number_formatting(spark):
    currency_cases = {
        1234567.5: "$1,234,568",
        2.5: "$2",
        nan: None,
        inf: None,
        None: None,
    }
    assert_expression_results(
        spark, "double", currency_cases, display_number("v", 0, "$")
    )
    assert_expression_results(
        spark,
        "double",
        {12.345: "12.34", 12.355: "12.36", 3.0: "3.00"},
        display_number("v", 2),
    )


def test_regexp_full_match_rejects_partial_matches(spark):
    cases = {
        "a.txt": True,
        "b": True,
        "a.txt.tmp": False,
        "A.TXT": False,
        "a.txt\n": False,
    }
    assert_expression_results(
        spark, "string", cases | {"ab": False}, regexp_full_match("v", r".*\.txt|b")
    )


def test_code_label_returns_null_for_unmapped_code(spark):
    assert_expression_results(
        spark, "bigint", {1: "it's", 2: None, None: None}, code_label("v", {1: "it's"})
    )


def test_literals_round_trip_through_sql_parser(spark):
    strings = ["", "it's", "a\\b", "${spark.app.name}", "line\nbreak", "\\u0041"]
    numbers = [0.1 + 0.2, -1e-300, 1e22]
    literals_df = spark.range(1).selectExpr(
        *map(text_literal, strings), *map(double_literal, numbers)
    )
    assert list(literals_df.first()) == strings + numbers


def test_row_hash_matches_group_by_semantics(spark):
    rows = [(1.0, None), (None, 1.0), (0.0, nan), (-0.0, -nan)]
    hashes_df = create_small_df(spark, rows, {"a": "double", "b": "double"}).selectExpr(
        row_hash("ab")
    )
    first, second, third, fourth = rows_of(hashes_df)
    assert first != second and third == fourth
