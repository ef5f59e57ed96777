"""Test column functions against Python's arithmetic and string handling."""

import random
import sys
import unicodedata
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nextafter

import pytest
import regex
from pyspark.sql.functions import col

from tests.support import configured, create_df
from tippool.functions import cells, numbers, text, times

DOUBLES = [
    *(second / 3600 for second in range(-900, 36_000, 9)),
    *(
        random.Random(seed).randrange(-(10**6), 10**7) / 100 * 0.19
        for seed in range(5000)
    ),
    *(0.125, 2.675, 1.005, -1.005, 0.0, -0.001, 7.1234565, 5e-7, 123_456_789.125),
]


def apply_column_function(spark, function, data_type, values):
    df = create_df(spark, {"value": data_type}, [(value,) for value in values])
    return [row[0] for row in df.select(function(col("value"))).collect()]


def round_half_up(value: Decimal) -> int:
    return int(value.to_integral_value(ROUND_HALF_UP))


def test_round_money_rounds_half_away_from_zero(spark):
    expected = [round_half_up(Decimal(value * 100)) / 100 for value in DOUBLES]
    assert (
        apply_column_function(spark, numbers.round_money, "double", DOUBLES) == expected
    )


def test_round_half_away_is_exact_near_ties(spark):
    values = [0.5, nextafter(0.5, 0), -2.5, nextafter(-2.5, 0), 2.0**52 + 1, 1e300]
    expected = [1, 0, -3, -2, 2**52 + 1, 1e300]
    assert (
        apply_column_function(spark, numbers.round_half_away, "double", values)
        == expected
    )


def test_round_half_even_uses_exact_binary_value(spark):
    values = [*DOUBLES, 2.0**53 + 2, 1e308]
    expected = [round(value, 2) for value in values]
    assert (
        apply_column_function(spark, numbers.round_half_even, "double", values)
        == expected
    )


def test_as_decimal_uses_string_representation(spark):
    values = [*DOUBLES, 1e13, 1e13 + 0.125, 1e21]
    expected = [
        Decimal(round_half_up(Decimal(repr(value)).scaleb(6))).scaleb(-6)
        for value in values
    ]
    assert (
        apply_column_function(
            spark, lambda value: numbers.as_decimal(value, 6), "double", values
        )
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sums_are_exact_and_include_large_values(spark, ansi):
    groups = [
        [0.1] * 10,
        [8.0, 1e13],
        [9e21] * 2000,
        [8.0, 1e22],
        [1e300, 1e300, None],
        [inf, 1.0],
    ]
    rows = [
        (group_id, value)
        for group_id, group in enumerate([*groups, [None]])
        for value in group
    ]
    grouped = create_df(spark, {"group": "int", "value": "double"}, rows).groupBy(
        "group"
    )
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        sums = sorted(
            grouped.agg(
                numbers.sum_hours("value"), numbers.sum_money("value")
            ).collect()
        )
    expected = [1.0, 10_000_000_000_008.0, 1.8e25, 1e22, 2e300, inf, None]
    assert [row[1] for row in sums] == [row[2] for row in sums] == expected


def test_strip_removes_exactly_unicode_whitespace(spark):
    all_characters = "".join(map(chr, range(sys.maxunicode + 1)))
    assert (
        "".join(regex.findall(r"\p{White_Space}", all_characters)) == text.WHITE_SPACE
    )
    names = [
        f"{text.WHITE_SPACE}A \tb{text.WHITE_SPACE}",
        text.WHITE_SPACE,
        "\x1fA\x00",
        None,
    ]
    assert apply_column_function(spark, text.strip, "string", names) == [
        "A \tb",
        "",
        "\x1fA\x00",
        None,
    ]


def test_fold_normalizes_to_nfc_lowercases_and_collapses_whitespace(spark):
    names = [unicodedata.normalize("NFD", "ZOË  Йорк"), "Jo\t\xa0Li", "", "ﬁ"]
    assert apply_column_function(spark, text.fold, "string", names) == [
        "zoë йорк",
        "jo li",
        "",
        "ﬁ",
    ]


def test_timestamp_diff_ignores_daylight_saving(spark):
    def minutes_since_start(end):
        start = times.timestamp(datetime(2026, 3, 8, 1))
        return times.timestamp_diff(start, end.cast("timestamp_ntz"), "MINUTE")

    end_times = ["2026-03-08 02:30:59", "2026-03-08 00:58:01"]
    assert apply_column_function(spark, minutes_since_start, "string", end_times) == [
        90,
        -1,
    ]


def test_csv_accepts_more_datetime_formats_than_sheets(spark):
    def parse(parser, formats, values):
        return apply_column_function(
            spark, lambda value: parser(value, formats), "string", values
        )

    expected_date = date(2025, 6, 1)
    date_strings = ["2025-6-1", "06/01/2025", "2025-06-31", "2025"]
    assert parse(cells.read_date, cells.CSV_DATE, date_strings) == [
        expected_date,
        expected_date,
        None,
        None,
    ]
    assert parse(cells.read_date, cells.SHEET_DATE, date_strings) == [
        expected_date,
        None,
        None,
        None,
    ]
    expected_ts = datetime(2025, 6, 1, 9, 5)
    common = ["2025-06-01 09:05:00", "2025-6-1 9:5", "6/1/2025 9:05"]
    csv_only = ["2025-06-01T09:05", "6/1/2025 9:05:00"]
    assert (
        parse(cells.read_time, cells.CSV_TIME, common + csv_only) == [expected_ts] * 5
    )
    assert (
        parse(cells.read_time, cells.SHEET_TIME, common + csv_only)
        == [expected_ts] * 3 + [None] * 2
    )


def test_parses_flags_and_numbers(spark):
    flags = ["TRUE", "y", "1", "Yes", "t", "on", "1.0", "", None]
    assert (
        apply_column_function(spark, cells.read_flag, "string", flags)
        == [True] * 4 + [False] * 5
    )
    values = ["8", "-.5", "+2e3", "1d", "7,5", "Infinity", "1e999", "9" * 100_000 + "x"]
    assert (
        apply_column_function(spark, cells.read_number, "string", values)
        == [8, -0.5, 2000] + [None] * 5
    )
