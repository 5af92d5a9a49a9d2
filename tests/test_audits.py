"""Boundary tests for each audit. The invalid rows are synthetic."""

import pytest

from tests import shop
from tests.shop import line, price, product, record_hash
from tillbook.audits import queries

OPENING_HOURS_CASES = {
    (shop.MONDAY, "07:59:59"): "BEFORE_OPENING",
    (shop.MONDAY, "08:00:00"): None,
    (shop.MONDAY, "19:59:59"): None,
    (shop.MONDAY, "20:00:00"): "AFTER_CLOSING",
    ("2025-03-04", "12:00:00"): "UNREADABLE_HOURS",
    ("2025-03-05", "12:00:00"): "CLOSED_DAY",
    (shop.SUNDAY, "12:00:00"): "CLOSED_DAY",
}
PROMO_CALENDAR_CASES = {
    "2024-11-17": (False, "PW2024-46"),
    "2024-11-18": (True, "PW2024-47"),
    "2024-11-30": (False, "PW2024-48"),
    "2024-12-01": (True, "PW2024-48"),
    "2024-12-23": (True, "PW2024-52"),
    "2024-12-24": (False, "PW2024-52"),
    "2024-12-30": (False, "PW2024-01"),
    "2025-03-23": (False, "PW2025-12"),
    "2025-03-24": (True, "PW2025-13"),
    "2025-04-13": (True, "PW2025-15"),
    "2025-04-14": (False, "PW2025-16"),
}
SHELF_PRICE_CASES = {
    ("GAPPED", "2024-06-30"): ("BEFORE_HISTORY", 0, False),
    ("GAPPED", "2025-01-31"): ("FOUND", 1, True),
    ("GAPPED", "2025-02-01"): ("COVERAGE_GAP", 0, False),
    ("DOUBLED", "2025-01-31"): ("FOUND", 2, False),
    ("UNPRICED", "2025-01-31"): ("NO_HISTORY", 0, False),
}

# (First interval end, second interval start) per product. The first interval is promotional if it ends in July.
PRICE_PERIOD_BOUNDARIES = {
    "GAPPED": ("2025-01-31", "2025-02-02"),
    "DOUBLED": ("2025-01-31", "2025-01-31"),
    "WEEK": ("2024-07-07", "2024-07-08"),
    "LONGER": ("2024-07-08", "2024-07-09"),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    lines = [
        line(day + time, order_date=day, order_time=time)
        for day, time in OPENING_HOURS_CASES
    ]
    lines += [line(day, order_date=day) for day in PROMO_CALENDAR_CASES]
    lines += [
        line(product_id + day, product_id=product_id, order_date=day)
        for product_id, day in SHELF_PRICE_CASES
    ]
    lines += [
        line("padded", store_id=" S1 "),
        *[line("other case", customer_id="c1")] * 2,
    ]
    prices = [
        price(product_id, end=end, is_promo_price=str(end < "2024-08"))
        for product_id, (end, _) in PRICE_PERIOD_BOUNDARIES.items()
    ]
    prices += [
        price("P1"),
        *(
            price(product_id, start)
            for product_id, (_, start) in PRICE_PERIOD_BOUNDARIES.items()
        ),
    ]
    products = [
        product(product_id)
        for product_id in ("P1", "UNPRICED", *PRICE_PERIOD_BOUNDARIES)
    ]
    return shop.write_tables(
        tmp_path_factory.mktemp("audited"), lines, products=products, prices=prices
    )


def test_store_hours_include_opening_time_and_exclude_closing_time(spark, folder):
    violations = dict(
        queries.audit_store_hours(spark, folder)
        .select("record_hash", "violation")
        .collect()
    )
    assert {
        sold_at: violations.get(record_hash("".join(sold_at)))
        for sold_at in OPENING_HOURS_CASES
    } == OPENING_HOURS_CASES


def test_promo_periods_start_and_end_on_expected_dates(spark, folder):
    promo_by_date = {
        str(row.order_date): row[1:3]
        for row in queries.audit_promo_calendar(spark, folder).collect()
    }
    assert {
        day: promo_by_date[day] for day in PROMO_CALENDAR_CASES
    } == PROMO_CALENDAR_CASES


def test_price_history_flags_one_day_gaps_overlaps_and_promo_overruns(spark, folder):
    audit_columns = ("gap_count", "overlap_count", "long_promo_count", "passed")
    audit_df = queries.audit_price_history(spark, folder).select(
        "product_id", *audit_columns
    )
    assert sorted(audit_df.collect()) == [
        ("DOUBLED", 0, 1, 0, False),
        ("GAPPED", 1, 0, 0, False),
        ("LONGER", 0, 0, 1, False),
        ("P1", 0, 0, 0, True),
        ("UNPRICED", 0, 0, 0, False),
        ("WEEK", 0, 0, 0, True),
    ]


def test_as_of_price_lookup_includes_interval_end_date(spark, folder):
    columns = ("record_hash", "lookup_status", "matching_intervals", "price_matches")
    actual = {
        row[0]: row[1:]
        for row in queries.audit_price_as_of(spark, folder).select(*columns).collect()
    }
    assert {
        sale: actual[record_hash("".join(sale))] for sale in SHELF_PRICE_CASES
    } == SHELF_PRICE_CASES


def test_flag_rate_tolerance_is_75_basis_points(spark, tmp_path):
    flags = ["INFO:X|WARN:Y"] * 9 + ["WARN:Y|ERR:Z"] * 7 + [None, "err"] * 192
    tables_dir = shop.write_tables(
        tmp_path, [line("any", data_quality_flag=flag) for flag in flags]
    )
    rates_df = queries.audit_flag_rates(spark, tables_dir).select(
        "row_class", "observed_pct", "passed"
    )
    assert sorted(rates_df.collect()) == [
        ("err", 1.75, False),
        ("info", 0, True),
        ("ok", 96, False),
        ("warn", 2.25, True),
    ]
