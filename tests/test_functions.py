"""Unit tests for column expressions, using hand-computed expected values."""

import hashlib
import itertools
import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from motorlake.functions import draws, geo, numbers, parsing, text, times
from motorlake.functions.hashing import compute_row_hash
from motorlake.sources.tables import create_literal_df
from tests.helpers import session_settings, utc


@pytest.fixture
def check(spark):
    """Assert that an expression maps each input to its expected value."""

    def assert_expression(expression, data_type, cases):
        input_df = create_literal_df(
            spark, [(value,) for value in cases], f"given {data_type}"
        )
        results = (
            input_df.select(expression(F.col("given"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(cases, results)) == cases

    return assert_expression


def test_parse_money_accepts_only_valid_amounts(check):
    valid_cases = {
        "$67,349": 67349,
        "$0": 0,
        "-$1,250": -1250,
        " $61,480.75 ": 61480.75,
        "1e3": 1000,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "n/a", "($700)", "€5", "12d", "NaN", "Infinity", "0x1p3"]
    )
    check(parsing.parse_money, "string", valid_cases | invalid_cases)


def test_is_sensor_value_accepts_infinity_but_not_nan(check):
    cases = {
        " 1.5 ": True,
        "-INF": True,
        "+Infinity": True,
        "2E3": True,
        "NaN": False,
        "1f": False,
        "1,5": False,
    }
    check(parsing.is_sensor_value, "string", cases | {"9" * 20_000 + "x": False})


def test_parse_integer_returns_null_for_overflow_or_malformed_input(check):
    cases = {
        "+7": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        " 7": None,
        "7.0": None,
        "7\n": None,
    }
    check(lambda col: parsing.parse_integer(col, "int"), "string", cases)


def test_parse_epoch_seconds_uses_utc_and_truncates_required_fraction(spark, check):
    cases = {
        "2024-01-01 00:00:01.987000": 1704067201,
        "2024-01-01 00:00:01": None,
        "2023-02-29 00:00:00.0": None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        check(
            parsing.parse_epoch_seconds,
            "string",
            cases | {"2024-01-01 23:59:60.0": None},
        )


def test_parse_short_date_resolves_century_from_as_of_date(check):
    cases = {
        "16MAR39": date(1939, 3, 16),
        "29feb00": date(2000, 2, 29),
        "01FEB24": date(2024, 2, 1),
    }
    cases |= {"02FEB24": date(1924, 2, 2), "31FEB39": None, "1/1/1980": None}
    check(lambda col: parsing.parse_short_date(col, date(2024, 2, 1)), "string", cases)
    check(
        lambda col: parsing.parse_short_date(col, None),
        "string",
        {"16MAR39": date(2039, 3, 16)},
    )


def test_strip_prefix_removes_one_occurrence(check):
    check(
        lambda col: text.strip_prefix(col, "z_"),
        "string",
        {"z_No": "No", "z_z_a": "z_a", "Z_a": "Z_a"},
    )


def test_numbered_label_pads_to_four_digits_without_truncating(check):
    check(
        lambda col: text.numbered_label("SYN", col),
        "int",
        {7: "SYN-0007", 1000: "SYN-1000", 10000: "SYN-10000"},
    )


def reference_split_line(line: str) -> list[str | None]:
    fields, in_quotes, position = [""], False, 0
    while position < len(line):
        if in_quotes and line.startswith('""', position):
            fields[-1] += '"'
            position += 1
        elif line[position] == '"':
            in_quotes = not in_quotes
        elif line[position] == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += line[position]
        position += 1
    return [field or None for field in fields]


def test_split_csv_line_matches_reference_on_all_short_lines(check):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    lines.append('"' + 'x"",' * 20_000)
    cases = {line: reference_split_line(line) for line in lines}
    check(
        lambda line: F.transform(text.split_csv_line(line), text.csv_text),
        "string",
        cases,
    )


def test_cents_rounds_half_away_from_zero(check):
    check(
        numbers.cents,
        "double",
        {0.125: 13, -0.125: -13, 19.99: 1999, math.inf: None, 1e300: None, None: None},
    )


def test_rounded_rate_rounds_half_up(check):
    rates = {800: 0.0713, 57: 1.0, 171: 0.3333, 0: None}
    check(
        lambda denominator: numbers.rounded_rate(F.lit(57), denominator), "long", rates
    )
    for denominator, rate in rates.items():
        check(
            lambda _: F.expr(numbers.rounded_rate_sql("57L", f"{denominator}L")),
            "long",
            {denominator: rate},
        )


def test_floor_div_matches_python_across_long_range(check):
    cases = {
        value: value // 1000
        for value in (0, 999, -1, -1000, -1001, 2**63 - 1, -(2**63))
    }
    check(lambda col: numbers.floor_div(col, 1000), "long", cases)


def test_dates_use_utc_regardless_of_session_time_zone(spark, check):
    cases = {
        86_399_999: date(1970, 1, 1),
        86_400_000: date(1970, 1, 2),
        -1: date(1969, 12, 31),
        None: None,
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        check(times.utc_date, "long", cases)
        check(
            times.first_midnight,
            "timestamp",
            {utc(1970, 1, 2): 1, utc(1970, 1, 2, 0, 0, 0, 1): 2},
        )


def test_great_circle_km_across_antimeridian(spark):
    origin, target = (
        F.struct(F.lit(0.0).alias("lat"), F.lit(lon).alias("lon"))
        for lon in (135.0, -135.0)
    )
    distance = spark.range(1).select(geo.great_circle_km(origin, target)).first()[0]
    assert distance == pytest.approx(math.pi / 2 * 6371)


def test_row_hash_is_sha256_of_delimited_values(spark):
    df = create_literal_df(spark, [("SUV", 11.0, 2)], "a string, b double, c int")
    assert (
        df.select(compute_row_hash(df, df.columns)).first()[0]
        == hashlib.sha256(b"SUV||11.0||2").hexdigest()
    )


def test_row_hashes_match_iff_values_are_equal(spark):
    strings = [None, "", "a", "|", "||", "a|", "|a", "\\", "\\N", "\\|"]
    df = create_literal_df(
        spark,
        list(itertools.product(strings, strings, [0.0, -0.0])),
        "a string, b string, c double",
    )
    assert (
        df.select(compute_row_hash(df, df.columns)).distinct().count()
        == len(strings) ** 2
    )


def test_random_draws_match_distributions_and_are_uncorrelated(spark):
    columns = [
        draws.uniform(1, "a", "id"),
        draws.uniform(2, "a", "id"),
        draws.uniform(1, "b", "id"),
    ]
    columns += [
        draws.uniform(1, "a", F.col("id") + 1),
        draws.standard_normal(1, "a", "id"),
    ]
    samples = np.array(
        [
            column.to_numpy()
            for column in spark.range(200_000).select(*columns).toArrow().columns
        ]
    )
    uniform, normal = samples[0], samples[-1]
    assert 0 <= uniform.min() and uniform.max() < 1
    assert np.histogram(uniform, 10, (0, 1))[0] == pytest.approx(20_000, rel=0.03)
    assert (
        normal.mean(),
        normal.std(),
        np.mean(np.abs(normal) > 1.96),
    ) == pytest.approx((0, 1, 0.05), abs=0.008)
    assert np.corrcoef(samples) == pytest.approx(np.eye(len(columns)), abs=0.01)
