"""Tests for column expressions. The malformed inputs are synthetic."""

import csv
import io
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import expr, lit, try_to_timestamp

from tests.comparison import assert_same_rows, collect_column
from tripstrata.functions.csv_fields import (
    csv_field_count,
    split_csv_fields,
    has_unclosed_quote,
)
from tripstrata.functions.geo import BoundingBox, equirectangular_miles
from tripstrata.functions.numbers import (
    as_money,
    parse_floating_point,
    parse_plain_decimal,
    parse_integer,
    rounded_ratio,
    round_to_significant_digits,
    to_cents,
)
from tripstrata.functions.sql import clamp, all_finite, literal, quoted
from tripstrata.functions.times import (
    duration_minutes,
    parse_timestamp_auto,
    parse_timestamp_fixed,
)
from tripstrata.session import session_settings, create_local_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Assert the result of an expression over ``x`` for each input, with ANSI mode on and off."""

    def assert_evaluates_to(expression, cases: dict, data_type: str = "string") -> None:
        input_df = create_local_df(spark, zip(cases), f"x {data_type}")
        assert_same_rows(input_df.select("x", expression), cases.items())

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_evaluates_to


def test_parse_integer_truncates_toward_zero(check):
    valid = {
        "12.9": 12,
        "-12.9": -12,
        ".80": 0,
        "-0.50": 0,
        "+3": 3,
        " 7.30 ": 7,
        "5.": 5,
    }
    boundary = {
        "0.99999999999999999999": 0,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "-",
        "1e2",
        "NaN",
        "$9",
        "9,8",
        "１",
        "1\n",
        "2147483648",
    ]
    check(parse_integer("x"), valid | boundary | dict.fromkeys(invalid))


def test_parse_integer_matches_non_ansi_cast_for_strings_with_digits(spark):
    rng = random.Random(0)
    strings = {
        "".join(rng.choices("01234789.+- e", k=rng.randrange(13)))
        for _ in range(20_000)
    }
    input_df = create_local_df(spark, zip(strings), "x string").filter(
        "x RLIKE '[0-9]'"
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": "false"}):
        mismatches = input_df.filter(
            ~parse_integer("x").eqNullSafe(expr("cast(x AS int)"))
        )
        assert collect_column(mismatches, "x") == []


def test_decimals_round_half_away_from_zero(check):
    cases = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        " .8": "0.80",
        "99999999.994": "99999999.99",
    }
    overflow_or_invalid = dict.fromkeys(["99999999.995", "1e2", "NaN"])
    expected = {
        text: Decimal(value) for text, value in cases.items()
    } | overflow_or_invalid
    check(parse_plain_decimal("x", "decimal(10,2)"), expected)


def test_parse_floating_point_accepts_exponents_and_nan(check):
    cases = {"9.8e+00": 9.8, " 1E2 ": 100.0, "NaN": math.nan, "1d": None, "0x1p3": None}
    check(parse_floating_point("x"), cases)


def test_money_and_cents_match_decimal_rounding(check):
    rng = random.Random(0)
    amounts = [
        1.005,
        -1.005,
        2.675,
        0.125,
        *(round(rng.uniform(-99, 99), 3) for _ in range(500)),
    ]
    money = {
        x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP) + 0
        for x in amounts
    }
    defaults_to_zero = dict.fromkeys([math.inf, None], Decimal("0.00"))
    check(as_money("x"), money | defaults_to_zero | {1e300: None}, "double")
    cents = {
        x: Decimal(int(value * 100)) for x, value in (money | {1e15: 10**15}).items()
    }
    check(to_cents("x"), cents, "double")


def test_rounded_ratio_uses_exact_quotient(check):
    check(
        rounded_ratio("x", "200", 2),
        {201: 1.01, -201: -1.01, 0: 0.0, 200: 1.0},
        "bigint",
    )
    just_below_half = 1005 * 10**15 - 1
    check(rounded_ratio("x", str(10**18), 2), {just_below_half: 1.0}, "bigint")


def test_round_to_significant_digits(check):
    cases = {-41.51872: -41.52, 0.0: 0.0, 123456.0: 123500.0, 1e-300: 0.0}
    check(round_to_significant_digits("x", 4), cases, "double")


def test_all_finite_and_clamp(check):
    check(
        expr(all_finite("x")),
        {1.0: True, math.nan: False, -math.inf: False, None: None},
        "double",
    )
    check(expr(all_finite("x")), {-(2**31): True}, "int")
    check(
        expr(clamp("x", 0.0, 1.0)),
        {-5.0: 0.0, 0.5: 0.5, math.nan: 1.0, None: None},
        "double",
    )


def test_parse_timestamp_fixed_requires_exact_format(check):
    wrong_format = [
        "2024-3-1 10:00:00",
        "2024-03-01T10:00:00",
        "2024-03-01",
        " 2024-03-01 10:00:00",
    ]
    invalid = [
        "2024-02-30 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        None,
    ]
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    check(parse_timestamp_fixed("x"), valid | dict.fromkeys(wrong_format + invalid))
    custom_format = {
        "03/01/2024 10:05": datetime(2024, 3, 1, 10, 5),
        "2024-03-01 10:05:00": None,
    }
    check(parse_timestamp_fixed("x", "MM/dd/yyyy HH:mm"), custom_format)


def test_default_timestamp_format_matches_spark_but_rejects_signed_year(spark):
    timestamp = "2024-02-29 23:50:09"
    edits = [
        (i, char, skip)
        for i in range(20)
        for char in ["", *"0346 -:T"]
        for skip in (0, 1)
    ]
    input_df = create_local_df(
        spark,
        [(timestamp[:i] + char + timestamp[i + skip :],) for i, char, skip in edits],
        "x string",
    )
    spark_parsed = try_to_timestamp("x", lit("yyyy-MM-dd HH:mm:ss"))
    mismatches = input_df.filter(~parse_timestamp_fixed("x").eqNullSafe(spark_parsed))
    assert_same_rows(
        mismatches.select("x", parse_timestamp_fixed("x")), [(f"-{timestamp}", None)]
    )


def test_parse_timestamp_auto_accepts_iso_variants(check):
    cases = {
        " 2024-3-1 9:05 ": datetime(2024, 3, 1, 9, 5),
        "2024-03-01": datetime(2024, 3, 1),
        "2024-03-01T22:00:00.25-03:00": datetime(2024, 3, 2, 1, 0, 0, 250_000),
    }
    check(
        parse_timestamp_auto("x"),
        cases | dict.fromkeys(["10:00:00", "now", "03/01/2024", ""]),
    )


def test_duration_truncates_timestamps_to_seconds(spark):
    pairs = [
        (
            datetime(2024, 3, 1, 10, 0, 0, 900_000),
            datetime(2024, 3, 1, 10, 0, 30, 100_000),
        ),
        (datetime(1969, 12, 31, 23, 59, 30, 500_000), datetime(1970, 1, 1)),
        (datetime(2024, 3, 1, 10, 5), datetime(2024, 3, 1, 10)),
        (None, datetime(2024, 3, 1)),
    ]
    df = create_local_df(spark, pairs, "a timestamp, b timestamp")
    assert collect_column(df.withColumn("m", duration_minutes("a", "b")), "m") == [
        0.5,
        0.5,
        -5,
        None,
    ]


def test_duration_uses_session_time_zone_across_dst_transition(spark):
    input_df = create_local_df(
        spark, [("2016-03-13 01:55:00", "2016-03-13 03:05:00")], "a string, b string"
    )
    for time_zone, minutes in [("UTC", 70), ("America/New_York", 10)]:
        with session_settings(spark, {"spark.sql.session.timeZone": time_zone}):
            parsed_df = input_df.withColumns(
                {name: parse_timestamp_fixed(name) for name in "ab"}
            )
            assert parsed_df.select(duration_minutes("a", "b")).first()[0] == minutes


def test_split_csv_fields_round_trips_csv_writer_output(check):
    rng, cases = random.Random(0), {}
    for _ in range(300):
        fields = ["".join(rng.choices('a ,"é', k=rng.randrange(4))) for _ in range(4)]
        line = io.StringIO()
        csv.writer(line, lineterminator="").writerow(fields)
        cases[line.getvalue()] = fields
    cases |= {
        "": [""],
        'a,"b,""c': ["a", 'b,"c'],
        '"' + 'x""' * 20_000 + '"': ['x"' * 20_000],
    }
    check(split_csv_fields("x"), cases)
    check(csv_field_count("x"), {line: len(fields) for line, fields in cases.items()})
    check(has_unclosed_quote("x"), {line: line.count('"') % 2 == 1 for line in cases})


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    for text in [
        "it's",
        "back\\slash",
        "${spark.master}",
        "`tick`",
        "two\nlines",
        "1–6",
        "a.b",
    ]:
        assert spark.range(1).selectExpr(literal(text)).first()[0] == text
    assert spark.range(1).toDF("a.`b`").selectExpr(quoted("a.`b`")).first()[0] == 0


def test_bounding_box_is_inclusive_and_distance_scales_with_latitude(spark):
    points = create_local_df(
        spark, [(0.0, 60.0, 1.0), (math.nan, 0.0, 0.0)], "x double, y double, z double"
    )
    inside = points.select(BoundingBox(0, 1, 0, 60).contains("x", "y").alias("inside"))
    assert collect_column(inside, "inside") == [True, False]
    assert points.select(equirectangular_miles("x", "y", "z", "y")).first()[
        0
    ] == pytest.approx(34.545)


def test_parse_timestamp_auto_accepts_offsets_without_seconds_and_rejects_zone_names(
    check,
):
    expected = datetime(2024, 3, 1, 10)
    with_offset = dict.fromkeys(
        ["2024-03-01T10:00Z", "2024-03-01 10:00+00:00", "2024-3-1 8:30-01:30"], expected
    )
    with_zone_name = dict.fromkeys(
        ["2024-03-01 10:00:00 Japan", "2024-03-01 10:00:00 EST", "2024-03-01 x"]
    )
    check(parse_timestamp_auto("x"), with_offset | with_zone_name)


def test_double_overflow_returns_null(check):
    check(
        parse_plain_decimal("x", "double"),
        {"9" * 400: None, "1" + "0" * 40: 1e40, "-.5": -0.5},
    )
