"""Tests for column-level parsing and cleaning functions. The malformed inputs are synthetic."""

import csv
import io
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starhouse.config import COUNTRY_SYNONYMS
from starhouse.functions import dates, numbers, text
from tests.support import create_df

ARABIC_ONE = "\N{ARABIC-INDIC DIGIT ONE}"
few_examples = settings(max_examples=10, deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def evaluate(spark):
    def evaluate_expression(expression, inputs, schema="v string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        return (
            create_df(spark, schema, rows)
            .select(expression)
            .toArrow()
            .column(0)
            .to_pylist()
        )

    return evaluate_expression


@pytest.fixture(scope="module")
def check(evaluate):
    def assert_cases(expression, cases, schema="v string"):
        assert (
            dict(zip(cases, evaluate(expression, cases, schema), strict=True)) == cases
        )

    return assert_cases


def test_clean_text_checks_missing_markers_before_trimming(check):
    cases = {
        "NA": None,
        "": None,
        None: None,
        " NA": "NA",
        "na": "na",
        "  ": "",
        "a b": "a b",
    }
    check(text.clean_text_column("v"), cases | dict.fromkeys(text.MISSING_MARKERS))


def test_clean_text_trims_all_unicode_whitespace_and_nothing_else(check):
    padded_cases = {f"{space}x": "x" for space in text.WHITE_SPACE}
    padded_cases |= {f"x{space}": "x" for space in text.WHITE_SPACE}
    unchanged = [
        "\x1fx\x1f",
        "x\N{ZERO WIDTH SPACE}",
        "\N{LATIN SMALL LETTER A WITH GRAVE}",
        "~x~",
    ]
    assert len(text.WHITE_SPACE) == 25 and text.WHITE_SPACE.isspace()
    check(
        text.clean_text_column("v"),
        padded_cases | {value: value for value in unchanged},
    )


def test_email_requires_one_at_sign_and_dot_inside_domain(check):
    valid = ["ann@shop.test", "a@b.c.d", "a@..c"]
    invalid = [
        "ann.shop.test",
        "a@b",
        "a@.c",
        "a@b.",
        "@b.c",
        "a@b@c.d",
        "a\xa0b@c.d",
        "a@b.c\n",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys([*invalid, None], False)
    check(text.is_valid_email(F.col("v")), cases)


def test_synonym_lookup_is_case_insensitive(check):
    cases = {
        "U.S.A": "United States",
        "uk": "United Kingdom",
        "France": None,
        None: None,
    }
    check(text.canonical(F.col("v"), COUNTRY_SYNONYMS), cases)
    check(text.canonical(F.col("v"), {"FR": "France"}), {"fr": "France"})
    check(text.canonical(F.col("v"), {}), {"uk": None})


def test_file_pattern_treats_only_asterisk_as_wildcard(check):
    cases = {"orders_1.csv": True, "orders_.csv": True, "ordersX1.csv": False}
    cases |= {"orders_1.csv.tmp": False, "ORDERS_1.csv": False}
    check(text.matches_pattern(F.col("v"), "orders_*.csv"), cases)


@few_examples
@given(
    st.lists(
        st.lists(st.text('ab ,"\\', max_size=5), min_size=1, max_size=5), max_size=40
    )
)
def test_csv_fields_round_trips_csv_writer_output(evaluate, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert (
        evaluate(text.csv_fields(F.col("v")), buffer.getvalue().splitlines()) == records
    )


def test_dates_parse_with_first_matching_format(check):
    cases = {
        "2024-11-09": date(2024, 11, 9),
        "2024-6-8": date(2024, 6, 8),
        "03/04/2024": date(2024, 3, 4),
        "28/03/2024": date(2024, 3, 28),
        "7-oCT-2024": date(2024, 10, 7),
        "29/2/2024": date(2024, 2, 29),
        "0001-01-01": date.min,
    }
    check(dates.read_date(F.col("v")), cases)


def test_invalid_or_malformed_dates_parse_to_null(check):
    inputs = [
        "2025-02-29",
        "13/13/2024",
        "03/28/24",
        "0000-01-01",
        "2024-01-01 10:00",
        "someday",
    ]
    inputs += ["07-October-2024", "2024-01-01\n", f"2024-01-0{ARABIC_ONE}", "", None]
    check(dates.read_date(F.col("v")), dict.fromkeys(inputs))


@few_examples
@given(st.lists(st.dates(), max_size=40))
def test_dates_round_trip_through_unambiguous_formats(evaluate, days):
    formats = [
        "{y:04}-{d.month}-{d.day}",
        "{d.month:02}/{d.day:02}/{y:04}",
        "{d.day}-{d:%b}-{y:04}",
    ]
    inputs = [fmt.format(d=day, y=day.year) for fmt in formats for day in days]
    assert evaluate(dates.read_date(F.col("v")), inputs) == days * len(formats)


def test_epoch_ms_floors_to_seconds_and_requires_four_digit_year(check):
    cases = {
        1_700_000_000_999: datetime(2023, 11, 14, 22, 13, 20, tzinfo=UTC),
        -1: datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
        253_402_300_799_999: datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC),
    }
    cases |= dict.fromkeys([253_402_300_800_000, -62_135_596_800_001, -(2**63), None])
    check(dates.epoch_ms_to_timestamp(F.col("v")), cases, "v long")


def test_numbers_parse_to_decimals_with_scale_six(check):
    cases = {
        "+2": "2",
        "2.": "2",
        "-.5": "-0.5",
        "25E-1": "2.5",
        "0.0000005": "0.000001",
    }
    cases |= {"0e99": "0", "1e-99999999999": "0", "999999999999.5": "999999999999.5"}
    check(
        numbers.parse_number(F.col("v")),
        {key: Decimal(value) for key, value in cases.items()},
    )


def test_malformed_or_overflowing_numbers_parse_to_null(check):
    inputs = [
        "1,000",
        "1 0",
        "inf",
        "NaN",
        "0x1p3",
        "1d",
        "1e",
        ".",
        "$1",
        ARABIC_ONE,
        "",
        None,
    ]
    inputs += ["1e12", "999999999999.9999995", "1e99999999999"]
    check(numbers.parse_number(F.col("v")), dict.fromkeys(inputs))


def test_parse_money_accepts_dollar_signs(check):
    cases = {
        "$41.20": Decimal("41.2"),
        "$ 5": Decimal(5),
        "5$": Decimal(5),
        "-$3": Decimal(-3),
    }
    check(
        numbers.parse_money(F.col("v")),
        cases | dict.fromkeys(["$", "5 USD", "gratis", None]),
    )


@few_examples
@given(st.lists(st.tuples(*[st.decimals(0, 10**8, places=3)] * 2), max_size=40))
def test_line_total_rounds_half_even_without_double_rounding(evaluate, pairs):
    pairs = [(Decimal("0.125"), Decimal(1)), (Decimal("0.135"), Decimal(1)), *pairs]
    expected = [(p * q).quantize(Decimal("0.01"), ROUND_HALF_EVEN) for p, q in pairs]
    total = numbers.line_total(F.col("p"), F.col("q"))
    assert evaluate(total, pairs, "p decimal(18,6), q decimal(18,6)") == expected


def test_average_money_rounds_half_up_without_double_rounding(check):
    cases = {
        (Decimal("0.05"), 2): Decimal("0.03"),
        (Decimal("-0.05"), 2): Decimal("-0.03"),
        (Decimal("49999999.99"), 10_000_000_000): Decimal("0.00"),
    }
    check(
        numbers.average_money(F.col("t"), F.col("n")), cases, "t decimal(38,2), n long"
    )
