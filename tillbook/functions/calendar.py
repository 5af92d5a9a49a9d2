"""Trading calendar helpers, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Promotion periods: one week in late November, December up to the 23rd, and three weeks in spring.
NOVEMBER_PROMO_WEEK = 47
LAST_DECEMBER_PROMO_DAY = 23
SPRING_PROMO_WEEKS = (13, 14, 15)


def is_sunday(date_col: str) -> str:
    return f"weekday({date_col}) = 6"


def weekday_name(date_col: str, names: tuple[str, ...] = WEEKDAYS) -> str:
    return f"elt(weekday({date_col}) + 1, {', '.join(map(repr, names))})"


def year_month(date_col: str) -> str:
    return f"substr(string({date_col}), 1, 7)"


ORDER_MONTH = year_month("order_date")
RETURN_MONTH = year_month("return_date")


def utc_hour(timestamp_col: str) -> str:
    return f"int(pmod(unix_seconds({timestamp_col}), 86400) div 3600)"


def is_promo_day(date_col: str) -> str:
    return (
        f"(weekofyear({date_col}) = {NOVEMBER_PROMO_WEEK}"
        f" OR (month({date_col}) = 12 AND day({date_col}) <= {LAST_DECEMBER_PROMO_DAY})"
        f" OR (month({date_col}) IN (3, 4) AND weekofyear({date_col}) IN {SPRING_PROMO_WEEKS}))"
    )


def promo_week_id(date_col: str) -> str:
    """Build the ID from the calendar year and ISO week, as the POS does, so 30 December 2024 is in PW2024-01."""
    return f"format_string('PW%04d-%02d', year({date_col}), weekofyear({date_col}))"


def calendar_fields(date_col: str) -> dict[str, str]:
    """Return expressions that derive the date dimension attributes from any date column."""
    return {
        "calendar_date": date_col,
        "date_key": date_col,
        "year": f"year({date_col})",
        "quarter_number": f"quarter({date_col})",
        "quarter": f"'Q' || quarter({date_col})",
        "month_number": f"month({date_col})",
        "month_name": f"date_format({date_col}, 'MMMM')",
        "year_month": year_month(date_col),
        "week_of_year": f"weekofyear({date_col})",
        "day_of_month": f"day({date_col})",
        "day_of_week_number": f"weekday({date_col}) + 1",
        "day_of_week": weekday_name(date_col),
        "is_weekend": f"weekday({date_col}) >= 5",
        "is_sunday": is_sunday(date_col),
    }


def last_trading_day(day: date) -> date:
    """Return ``day``, or the preceding Saturday if it is a Sunday, when stores are closed."""
    return day - timedelta(days=1) if day.isoweekday() == 7 else day
