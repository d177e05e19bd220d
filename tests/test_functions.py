"""Tests for column expressions and date argument parsing."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shipstop.date_window import DateWindow, format_output_name, to_day
from shipstop.functions import dates, keys
from shipstop.functions.statuses import CANCELLED_STATUSES, has_status
from tests.datasets import at
from tests.support import make_df, rows

INVALID_DATES = [
    None,
    "",
    "2021-02-30",
    "2021-13-01",
    "21-03-01",
    "0000-01-01",
    " 2021-03-01",
    "2021-03-01\n",
    "2021-03-01 00:00:00",
    "2021-03",
    "٢٠٢١-03-01",
]


def apply_to_values(spark, function, dtype, values) -> dict:
    df = make_df(spark, f"value {dtype}", [(value,) for value in values])
    return dict(rows(df.select("value", function(col("value")))))


def test_parse_due_time_requires_quoted_valid_timestamp(spark):
    expected = {
        "'05/03/2021 09:07:00'": at("2021-03-05 09:07:00"),
        "'5/3/2021 9:7:0'": at("2021-03-05 09:07:00"),
        "'28/03/2021 01:30:00'": at("2021-03-28 01:30:00"),
        "'29/02/2020 23:59:59'": at("2020-02-29 23:59:59"),
        "'29/02/2021 00:00:00'": None,
        "'04/23/2021 00:00:00'": None,
        "'05/03/2021 24:00:00'": None,
        "'05/03/2021 09:07:60'": None,
        "'05/03/21 09:07:00'": None,
        "'005/03/2021 09:07:00'": None,
        "'05/03/2021 09:07:00'\n": None,
        "05/03/2021 09:07:00": None,
        "2021-03-05 09:07:00": None,
        "": None,
        None: None,
    }
    assert apply_to_values(spark, dates.parse_due_time, "string", expected) == expected


@given(st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=50))
def test_parse_due_time_round_trips_formatted_timestamps(spark, times):
    expected = {
        time.strftime("'%d/%m/%Y %H:%M:%S'"): time.replace(microsecond=0)
        for time in times
    }
    assert apply_to_values(spark, dates.parse_due_time, "string", expected) == expected


def test_date_columns_and_arguments_are_parsed_consistently(spark):
    valid_dates = {
        "2021-03-01": date(2021, 3, 1),
        "2021-3-1": date(2021, 3, 1),
        "0001-1-1": date.min,
    }
    assert apply_to_values(
        spark, dates.parse_date, "string", [*valid_dates, *INVALID_DATES]
    ) == {
        **valid_dates,
        **dict.fromkeys(INVALID_DATES),
    }
    assert {text: to_day(text) for text in valid_dates} == valid_dates
    for text in INVALID_DATES:
        with pytest.raises(ValueError):
            to_day(text)


def test_output_names_use_zero_padded_dates(spark):
    name = "Open + Refunded 2021-03-01 - 2021-03-01.csv"
    assert DateWindow.parse("2021-3-1", "2021-3-1").csv_name == name
    expected = {date(2021, 3, 1): name, None: None}
    assert (
        apply_to_values(
            spark, lambda day: format_output_name(day, day), "date", expected
        )
        == expected
    )


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "Asia/Kathmandu"])
def test_timestamp_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    df = make_df(
        spark,
        "early timestamp_ntz, in_gap timestamp_ntz",
        [(at("2021-03-21 01:30:00.600"), at("2021-03-28 01:30:00"))],
    )
    early = col("early")
    in_dst_gap = col("in_gap")
    (actual,) = rows(
        df.select(
            dates.hour_start(in_dst_gap),
            dates.add_days(early, 7),
            dates.seconds_between(early, in_dst_gap),
            dates.seconds_between(in_dst_gap, early),
            dates.week_start(in_dst_gap),
        )
    )
    assert actual == (
        at("2021-03-28 01:00:00"),
        at("2021-03-28 01:30:00.600"),
        604_799,
        -604_799,
        date(2021, 3, 22),
    )


def test_clean_key_normalizes_only_spreadsheet_artifacts(spark):
    expected = {
        " mp-007 ": "MP-007",
        "00123": "123",
        "00123.0": "123",
        "100.0": "100",
        "000": "0",
        "0.0": "0",
        ".0": ".0",
        "012.00": "012.00",
        "012\n": "012\n",
        "\t12": "\t12",
        "straße": "STRAßE",
        "  ": "",
        None: None,
    }
    assert apply_to_values(spark, keys.clean_key, "string", expected) == expected


def test_quantities_are_truncated_toward_zero(spark):
    expected = {Decimal("2.9"): 2, Decimal("-0.5"): 0, Decimal("-2.9"): -2, None: None}
    assert (
        apply_to_values(spark, keys.whole_quantity, "decimal(12,4)", expected)
        == expected
    )


def test_lenient_status_match_ignores_only_ascii_case_and_trailing_spaces(spark):
    expected = {
        "CLOSED": True,
        "closed  ": True,
        " closed": False,
        "cloſed": False,
        None: None,
    }
    actual = apply_to_values(
        spark,
        lambda status: has_status(status, CANCELLED_STATUSES, True),
        "string",
        expected,
    )
    assert actual == expected


@pytest.mark.parametrize("kind", ["double", "float", "decimal(12,4)"])
def test_fractional_key_types_are_rejected(spark, kind):
    with pytest.raises(TypeError, match="number"):
        keys.cast_key_to_string(
            spark.range(1).select(col("id").cast(kind).alias("number")), "number"
        )
