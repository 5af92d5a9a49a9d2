"""Tests for Bronze validation rules, with one row per rule. The invalid values are synthetic."""

import hashlib
import json

import pytest

from tests import shop
from tillbook import Parameters
from tillbook.bronze import feed_rules, masters
from tillbook.bronze.feeds import RETURN_EVENTS, TILL_LINES
from tillbook.operators.frames import with_columns

LINE_ERRORS = {
    "RESCUED_DATA": {"rescued_data": "a,b"},
    "MISSING_TRANSACTION_ID": {"transaction_id": " "},
    "MISSING_BASKET_ID": {"basket_id": None},
    "MISSING_BATCH_ID": {"batch_id": ""},
    "INVALID_SOURCE_SYSTEM": {"source_system": "sap_pos"},
    "INVALID_RECORD_HASH": {"record_hash": "a" * 33},
    "INVALID_ORDER_DATE|INVALID_ORDER_TIME": {
        "order_date": "2025-02-30",
        "ingestion_date": shop.MONDAY,
    },
    "INVALID_ORDER_TIME": {"order_time": "25:00:00"},
    "INVALID_INGESTION_DATE": {"ingestion_date": "soon"},
    "INVALID_SALES_CHANNEL": {"sales_channel": ""},
    "INVALID_ORDER_STATUS": {"order_status": "Open"},
    "MISSING_STORE_ID": {"store_id": None},
    "INVALID_MEMBERSHIP_FLAG": {"membership_active": "yes"},
    "INVALID_COUPON_FLAG": {"coupon_applied": None},
    "MISSING_PRODUCT_ID": {"product_id": ""},
    "INVALID_PRIVATE_LABEL_FLAG": {"is_private_label": "2"},
    "MISSING_BRAND": {"brand": None},
    "INVALID_QUANTITY": {"quantity": "1.5"},
    "INVALID_UNIT_PRICE": {"unit_price_eur": "2,50"},
    "INVALID_DISCOUNT": {"discount_pct": "1000"},
    "INVALID_CURRENCY": {"transaction_currency": "USD"},
    "INVALID_NET_REVENUE": {"net_revenue_eur": None},
    "INVALID_PAYMENT_TYPE": {"payment_type": "Barter"},
    "MISSING_TERMINAL_ID": {"pos_terminal_id": None},
    "INVALID_TERMINAL_TYPE": {"terminal_type": "KIOSK"},
    "INVALID_SELF_CHECKOUT_FLAG": {"is_self_checkout": ""},
    "INVALID_PROMO_WEEK_ID": {"promo_week_id": "PW25-1"},
    "INVALID_PROMO_PERIOD_FLAG": {"is_promo_period": None},
    "MISSING_SOURCE_DQ_FLAG": {"data_quality_flag": "MISSING"},
    "SOURCE_FLAGGED_ROW": {"data_quality_flag": "WARN:X|ERR:Y"},
    "": {
        "order_status": None,
        "payment_type": None,
        "record_hash": f" {'A' * 32} ",
        "data_quality_flag": "NO_ERR:X",
    },
}

LINE_WARNINGS = {
    "NEGATIVE_UNIT_PRICE|NEGATIVE_NET_REVENUE": {
        "unit_price_eur": "-2.50",
        "net_revenue_eur": "-9",
    },
    "ZERO_QUANTITY_COMPLETED": {"quantity": "0", "net_revenue_eur": "0"},
    "NEGATIVE_QUANTITY|REVENUE_CALCULATION_MISMATCH": {
        "quantity": "-2147483648",
        "unit_price_eur": "99999999.99",
    },
    "DISCOUNT_OUT_OF_RANGE": {"discount_pct": "100.01"},
    "REVENUE_CALCULATION_MISMATCH": {"net_revenue_eur": "9.03"},
    "VOID_VALUE_MISMATCH": {"order_status": "Voided"},
    "LATE_ARRIVAL": {"ingestion_date": "2025-03-04"},
    "WALK_IN_MARKED_MEMBER": {"customer_id": " "},
    "POINTS_FOR_NON_MEMBER": {"membership_active": "0", "loyalty_points_earned": "3"},
    "COUPON_CODE_MISSING": {"coupon_applied": "1"},
    "UNEXPECTED_COUPON_CODE": {"coupon_code": "SAVE"},
    "TERMINAL_FLAG_MISMATCH|CASHIER_ON_SELF_CHECKOUT": {"is_self_checkout": "true"},
    "TERMINAL_FLAG_MISMATCH": {"terminal_type": "SELF_CHECKOUT"},
    "MISSING_CASHIER_ID": {"cashier_id": ""},
    "SUNDAY_TRANSACTION": {"order_date": shop.SUNDAY},
    "A|B|A|B": {"data_quality_flag": "WARN:A|INFO:B"},
    "": {"net_revenue_eur": "9.02", "terminal_type": None},
}

RETURN_ERRORS = {
    "RESCUED_DATA": {"rescued_data": ""},
    "MISSING_RETURN_ID": {"return_id": None},
    "MISSING_ORIGINAL_TRANSACTION_ID": {"original_transaction_id": ""},
    "MISSING_ORIGINAL_BASKET_ID": {"original_basket_id": " "},
    "INVALID_RETURN_DATE|INVALID_RETURN_TIME|INVALID_INGESTION_DATE": {
        "return_date": None
    },
    "INVALID_RETURN_TIME": {"return_time": "noon"},
    "MISSING_STORE_ID|MISSING_PRODUCT_ID": {"store_id": None, "product_id": None},
    "INVALID_ORIGINAL_QUANTITY": {"original_quantity": "four"},
    "INVALID_RETURN_QUANTITY": {"return_quantity": "0.5"},
    "INVALID_ORIGINAL_UNIT_PRICE": {"original_unit_price_eur": None},
    "INVALID_ORIGINAL_DISCOUNT": {"original_discount_pct": "10%"},
    "INVALID_NET_UNIT_PRICE": {"net_unit_price_eur": ""},
    "INVALID_REFUND_AMOUNT": {"refund_amount_eur": "2,25"},
    "INVALID_RETURN_REASON": {"reason_code": "damaged"},
    "": {"reason_code": None},
}

RETURN_WARNINGS = {
    "NON_POSITIVE_ORIGINAL_QUANTITY|RETURN_EXCEEDS_ORIGINAL_LINE": {
        "original_quantity": "0"
    },
    "NON_POSITIVE_RETURN_QUANTITY|NEGATIVE_REFUND": {
        "return_quantity": "-1",
        "refund_amount_eur": "-2.25",
    },
    "NEGATIVE_RETURN_PRICE": {"original_unit_price_eur": "-1"},
    "RETURN_DISCOUNT_OUT_OF_RANGE": {"original_discount_pct": "-1"},
    "REFUND_CALCULATION_MISMATCH": {"refund_amount_eur": "2.28"},
    "LATE_ARRIVAL|SUNDAY_RETURN": {
        "return_date": shop.SUNDAY,
        "ingestion_date": shop.MONDAY,
    },
    "": {"net_unit_price_eur": "2.2749"},
}


def collect_rule_codes(spark, source, rows, column, parameters=Parameters()):
    raw_df = shop.create_raw_df(spark, source.layout, rows)
    if "rescued_data" not in raw_df.columns:
        raw_df = with_columns(raw_df, rescued_data="string(NULL)")
    codes_per_row = (
        row[column].split("|")
        for row in source.judge(raw_df, parameters).select(column).collect()
    )
    return [
        "|".join(code.rpartition(":")[2] for code in row_codes)
        for row_codes in codes_per_row
    ]


@pytest.mark.parametrize(
    ("feed", "column", "cases", "rules"),
    [
        (
            TILL_LINES,
            "quarantine_reasons",
            LINE_ERRORS,
            feed_rules.transaction_error_rules(Parameters()),
        ),
        (
            TILL_LINES,
            "warning_codes",
            LINE_WARNINGS,
            feed_rules.TRANSACTION_WARNING_RULES,
        ),
        (
            RETURN_EVENTS,
            "quarantine_reasons",
            RETURN_ERRORS,
            feed_rules.return_error_rules(Parameters()),
        ),
        (
            RETURN_EVENTS,
            "warning_codes",
            RETURN_WARNINGS,
            feed_rules.RETURN_WARNING_RULES,
        ),
    ],
)
def test_each_feed_rule_flags_expected_row(spark, feed, column, cases, rules):
    build_row = shop.line if feed is TILL_LINES else shop.taken_back
    assert collect_rule_codes(
        spark,
        feed,
        [build_row("x", "x", **changes) for changes in cases.values()],
        column,
    ) == list(cases)
    assert {code.rpartition(":")[2] for code in rules} <= set(
        "|".join(cases).split("|")
    )


@pytest.mark.parametrize(
    ("master", "cases"),
    [
        (
            masters.stores,
            {
                "MISSING_STORE_ID|MISSING_CITY": shop.store("", city=None),
                "INVALID_COUNTRY_CODE|INVALID_CURRENCY": shop.store(
                    "S", country_code="XQA", currency="€"
                ),
                "MISSING_TERMINAL_COUNT|MISSING_OPENING_HOURS": shop.store(
                    "S", terminal_count=" ", opening_hours=""
                ),
                "INVALID_TERMINAL_COUNT": shop.store("S", terminal_count="eight"),
                "NON_POSITIVE_TERMINAL_COUNT": shop.store("S", terminal_count="0"),
                "INVALID_OPENING_HOURS_JSON": shop.store(
                    "S", opening_hours='{"monday": '
                ),
                "": shop.store("S", country_code="xq", currency="eur"),
            },
        ),
        (
            masters.customers,
            {
                "MISSING_CUSTOMER_ID|INVALID_AGE": shop.customer(None, age=None),
                "INVALID_GENDER_CODE|INVALID_MEMBER_FLAG": shop.customer(
                    "C", gender_code="", is_member=""
                ),
                "MISSING_LOYALTY_CARD": shop.customer("C", loyalty_card_id=" "),
                "": shop.customer("C", gender_code=None, is_member=None, age="300"),
            },
        ),
        (
            masters.products,
            {
                "MISSING_CATEGORY|MISSING_UNIT": shop.product(
                    "P", category=None, unit=""
                ),
                "INVALID_PRIVATE_LABEL_ELIGIBILITY": shop.product(
                    "P", is_private_label_eligible="Y"
                ),
                "INVALID_MIN_PRICE|INVALID_MAX_PRICE": shop.product(
                    "P", price_min_eur=None, price_max_eur="x"
                ),
                "NEGATIVE_MIN_PRICE|PRICE_RANGE_REVERSED": shop.product(
                    "P", price_min_eur="-1", price_max_eur="-2"
                ),
                "INVALID_VAT_RATE": shop.product("P", vat_rate="0.2"),
                "": shop.product("P", vat_rate="7%"),
            },
        ),
        (
            masters.prices,
            {
                "INVALID_EFFECTIVE_PRICE": shop.price("P", effective_price_eur="0.004"),
                "INVALID_EFFECTIVE_FROM|INVALID_EFFECTIVE_TO": shop.price(
                    "P", None, "open"
                ),
                "INVALID_EFFECTIVE_RANGE": shop.price("P", "2025-01-02", "2025-01-01"),
                "INVALID_PROMO_PRICE_FLAG": shop.price("P", is_promo_price="Y"),
                "": shop.price("P", "2025-01-01", "2025-01-01", is_promo_price=None),
            },
        ),
    ],
)
def test_master_rules(spark, master, cases):
    assert collect_rule_codes(
        spark, master, cases.values(), "quarantine_reasons"
    ) == list(cases)


def test_strict_nulls_quarantines_null_codes(spark):
    rows = [shop.line("x", order_status=None)]
    strict_params = Parameters(strict_nulls=True)
    assert collect_rule_codes(
        spark, TILL_LINES, rows, "quarantine_reasons", strict_params
    ) == ["INVALID_ORDER_STATUS"]


def test_lineage_preserves_untrimmed_raw_record(spark):
    row = shop.line(
        "x", transaction_id=' T "1" ü\t', basket_id=None, record_hash=" AB "
    )
    validated_row = TILL_LINES.judge(
        shop.create_raw_df(spark, TILL_LINES.layout, [row]), Parameters()
    ).first()
    raw_record = {
        name: row[name]
        for name in TILL_LINES.layout.columns
        if row.get(name) is not None
    }
    assert validated_row.raw_record_json == json.dumps(
        raw_record, separators=(",", ":"), ensure_ascii=False
    )
    hash_input = "||".join(
        ['T "1" ü\t', "", "ab", row["source_file"], validated_row.raw_record_json]
    )
    assert validated_row.fingerprint == hashlib.sha256(hash_input.encode()).hexdigest()
