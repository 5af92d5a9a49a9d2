from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from tests.comparison import settings
from tillbook.functions import amounts, calendar, keys
from tillbook.functions.parsing import (
    BOOL,
    DATE,
    INT,
    OPTIONAL,
    decimal,
    is_json,
    utc_timestamp,
)


def evaluate_expression(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text STRING")
    return dict(df.selectExpr("text", expression).collect())


# The malformed values are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            INT,
            {" +7 ": 7, "-0": 0, "2147483647": 2**31 - 1},
            ["1.5", "2147483648", "5\t", "5\n", "1e3", "", "٣"],
        ),
        (
            decimal(5, 2),
            {
                "2.495": Decimal("2.50"),
                "-2.495": Decimal("-2.50"),
                ".5": Decimal("0.50"),
                "7.": Decimal("7.00"),
            },
            ["2,49", "999.995", "1e2", "€1.00", ".", "NaN"],
        ),
        (
            DATE,
            {" 2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025-3-1", "2025", "2025-03-01 10:00", "0000-01-01"],
        ),
        (
            BOOL,
            {"TRUE": True, "1": True, " fAlSe ": False, "0": False},
            ["yes", "t", "2", ""],
        ),
        (OPTIONAL, {" a b ": "a b", "\t": "\t"}, ["", "   "]),
    ],
)
def test_strings_are_parsed_strictly(spark, kind, readable, unreadable):
    expected = {**readable, **dict.fromkeys([*unreadable, None])}
    assert evaluate_expression(spark, kind.read("trim(text)"), expected) == expected


def test_timestamps_and_hours_ignore_the_session_time_zone(spark):
    timestamp = utc_timestamp("DATE '2025-03-30'", "text")
    expected_in_dst_gap = (int(datetime(2025, 3, 30, 2, 30, tzinfo=UTC).timestamp()), 2)
    expected = {
        "02:30:00": expected_in_dst_gap,
        **dict.fromkeys(["24:00:00", "10:15", "noon"], (None, None)),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert (
            evaluate_expression(
                spark,
                f"struct(unix_seconds({timestamp}), {calendar.utc_hour(timestamp)})",
                expected,
            )
            == expected
        )


def test_is_json_requires_a_single_complete_value(spark):
    malformed = ['{"a": "b', '{"a": 1} x', '{"a": 1}]', "1, 2", "{'a': 1}"]
    expected = {
        '{"a": "b"}': True,
        "[]": True,
        "3": True,
        **dict.fromkeys(malformed, False),
    }
    assert evaluate_expression(spark, is_json("text"), expected) == expected


def test_promo_calendar_boundary_dates(spark):
    expected = {
        "2024-12-30": (False, "PW2024-01"),
        "2027-01-01": (False, "PW2027-53"),
        "2024-12-23": (True, "PW2024-52"),
        "2024-12-24": (False, "PW2024-52"),
        "2024-11-18": (True, "PW2024-47"),
        "2025-03-23": (False, "PW2025-12"),
        "2025-04-13": (True, "PW2025-15"),
    }
    day = "date(text)"
    assert (
        evaluate_expression(
            spark,
            f"struct({calendar.is_promo_day(day)}, {calendar.promo_week_id(day)})",
            expected,
        )
        == expected
    )


def test_sunday_falls_back_to_saturday():
    assert [
        calendar.last_trading_day(date(2025, 8, day)).day for day in (29, 30, 31)
    ] == [29, 30, 30]


def test_ratios_round_ties_away_from_zero(spark):
    expressions = (
        amounts.rounded_ratio("2.01", "2"),
        amounts.rounded_ratio("-2.01", "2"),
        amounts.percent("1", "32"),
        amounts.rounded_ratio("1", "0"),
    )
    assert spark.range(1).selectExpr(*expressions).first() == (
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("3.13"),
        None,
    )


def test_content_hash_distinguishes_values_shifted_between_columns(spark):
    pairs = [("a", None), (None, "a"), ("a", ""), ("a||", "b"), ("a", "||b")]
    hashes = spark.createDataFrame(pairs, "x STRING, y STRING").selectExpr(
        keys.content_hash(["x", "y"])
    )
    assert len(set(hashes.collect())) == len(pairs)
