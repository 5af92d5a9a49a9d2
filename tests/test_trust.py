"""Test validation on data that violates every rule, using large-data settings and a non-UTC session time zone."""

import re
from decimal import Decimal

import pytest

from tests import shop
from tests.comparison import LARGE_DATA_CONF, Expected, to_multiset, settings
from tests.shop import (
    customer,
    line,
    price,
    product,
    record_hash,
    store,
    taken_back,
    void,
)
from tillbook import Parameters
from tillbook.gold.products import product_performance
from tillbook.operators import joins, sizing
from tillbook.queries import all_queries
from tillbook.silver import accounting, lines, returns, sales
from tillbook.silver.prices import price_review
from tillbook.warehouse import get_session_warehouse

BOTH_CONFLICTS = "TRANSACTION_ID_CONTEXT_CONFLICT|BASKET_ID_CONTEXT_CONFLICT"
SELF_CHECKOUT = {
    "terminal_type": "SELF_CHECKOUT",
    "is_self_checkout": "1",
    "cashier_id": None,
}
WALK_IN = {"customer_id": None, "membership_active": "0"}

REVIEW_SALES = [
    (line("paid-one", "split"), "TRANSACTION_ID_CONTEXT_CONFLICT"),
    (
        line("paid-two", "split", product_id="P2", payment_type=None),
        "TRANSACTION_ID_CONTEXT_CONFLICT",
    ),
    (line("reused-one", basket_id="B-reused"), "BASKET_ID_CONTEXT_CONFLICT"),
    (
        line("reused-two", basket_id="B-reused", product_id="P2"),
        "BASKET_ID_CONTEXT_CONFLICT",
    ),
    (line("twice-one", "twice"), "DUPLICATE_PRODUCT_LINE_WITHIN_BASKET"),
    (line("twice-two", "twice"), "DUPLICATE_PRODUCT_LINE_WITHIN_BASKET"),
    (line("half-voided", "mixed"), BOTH_CONFLICTS),
    (
        line("torn-store", store_id="TORN"),
        "STORE_NOT_IN_TRUSTED_DIMENSION|TERMINAL_STORE_MISMATCH",
    ),
    (line("legacy", source_system="LEGACY_POS_CSV"), "STORE_SOURCE_SYSTEM_MISMATCH"),
    (line("torn-customer", customer_id="TORN"), "CUSTOMER_NOT_IN_TRUSTED_DIMENSION"),
    (line("nameless-member", customer_id=None), "WALK_IN_MARKED_AS_MEMBER"),
    (line("pretender", customer_id="GUEST"), "ACTIVE_MEMBER_NOT_MEMBER_IN_MASTER"),
    (
        line("unlisted", product_id="P404"),
        "PRODUCT_NOT_IN_TRUSTED_DIMENSION|NO_EFFECTIVE_SCD2_PRICE",
    ),
    (line("other-brand", brand="acme"), "TRANSACTION_BRAND_MISMATCH"),
    (
        line("untyped-till", pos_terminal_id="TILL-0", terminal_type=None),
        "TERMINAL_NOT_IN_TRUSTED_DIMENSION",
    ),
    *(
        (
            row,
            "TERMINAL_STORE_MISMATCH|TERMINAL_TYPE_MISMATCH|SELF_CHECKOUT_FLAG_MISMATCH",
        )
        for row in (
            line("shared-till-one", pos_terminal_id="TILL-X"),
            line(
                "shared-till-two",
                pos_terminal_id="TILL-X",
                store_id="S2",
                **SELF_CHECKOUT,
            ),
        )
    ),
    (line("sunday", order_date=shop.SUNDAY), "SUNDAY_SALE"),
    (
        line("nothing", quantity="0", net_revenue_eur="0"),
        "NON_POSITIVE_COMPLETED_QUANTITY",
    ),
    (
        line("free", unit_price_eur="0", net_revenue_eur="0"),
        "NON_POSITIVE_UNIT_PRICE|UNIT_PRICE_DOES_NOT_MATCH_SCD2",
    ),
    (
        line("paid-out", discount_pct="110", net_revenue_eur="-1"),
        "DISCOUNT_OUT_OF_RANGE|NEGATIVE_NET_REVENUE",
    ),
    (line("miscounted", net_revenue_eur="9.03"), "REVENUE_CALCULATION_MISMATCH"),
    (line("in-overlap", product_id="P3"), "NO_EFFECTIVE_SCD2_PRICE"),
    (
        line("dear", unit_price_eur="2.53", net_revenue_eur="9.11"),
        "UNIT_PRICE_DOES_NOT_MATCH_SCD2",
    ),
    (
        line("absurd", quantity="2147483647", unit_price_eur="99999999.99"),
        "REVENUE_CALCULATION_MISMATCH|UNIT_PRICE_DOES_NOT_MATCH_SCD2",
    ),
]
REVIEW_VOIDS = [
    (void("voided-half", visit="mixed", product_id="P2"), BOTH_CONFLICTS),
    (void("void-sunday", order_date=shop.SUNDAY), "SUNDAY_VOID"),
    (
        line("void-full", order_status="Voided"),
        "VOID_QUANTITY_NOT_ZERO|VOID_REVENUE_NOT_ZERO|VOID_DISCOUNT_NOT_ZERO",
    ),
]
TRUSTED_LINES = [
    line("tea", "family"),
    line("more-tea", "family", product_id="P2", order_time="11:00:00"),
    line("rice", "family", product_id="BULK", brand="BULK", is_private_label="1"),
    line("stranger", **WALK_IN),
    line(
        "minor", customer_id="GUEST", membership_active="0", ingestion_date="2025-03-07"
    ),
    line(
        "scanned",
        store_id="S2",
        pos_terminal_id="TILL-2",
        order_date="2025-01-06",
        **SELF_CHECKOUT,
    ),
    line("just-within", unit_price_eur="2.52", net_revenue_eur="9.09"),
    line("last-day", product_id="P3", order_date="2025-01-31"),
    line("regretted"),
    line("resent"),
]
DUPLICATE_LINES = [
    *[
        line(
            "resent",
            data_quality_flag="INFO:DUPLICATE_TXN",
            ingestion_date="2025-03-01",
        )
    ]
    * 30,
    line("resent", quantity=" 4 ", discount_pct="10.000", ingestion_date="2025-03-04"),
    *[line("altered")] * 2,
    line("altered", cashier_id=None),
]
REVIEW_RETURNS = [
    (taken_back("unknown", "twice"), "ORIGINAL_TRUSTED_SALE_NOT_FOUND"),
    (
        taken_back("receipt", "family", original_transaction_id="T-x"),
        "ORIGINAL_TRANSACTION_ID_MISMATCH",
    ),
    (
        taken_back("elsewhere", "family", store_id="S2", customer_id=None),
        "RETURN_STORE_MISMATCH|RETURN_CUSTOMER_MISMATCH",
    ),
    (
        taken_back("early", "regretted", return_date=shop.SUNDAY),
        "RETURN_BEFORE_SALE|SUNDAY_RETURN",
    ),
    (taken_back("late", "family", return_date="2025-04-03"), "RETURN_WINDOW_EXCEEDED"),
    (taken_back("unattended", "family", cashier_id=""), "MISSING_RETURN_CASHIER"),
    (
        taken_back("empty", "family", return_quantity="0"),
        "NON_POSITIVE_RETURN_QUANTITY|REFUND_CALCULATION_MISMATCH",
    ),
    (
        taken_back("count", "family", original_quantity="5"),
        "SOURCE_ORIGINAL_QUANTITY_MISMATCH",
    ),
    (
        taken_back("price", "family", original_unit_price_eur="2.53"),
        "SOURCE_ORIGINAL_UNIT_PRICE_MISMATCH",
    ),
    (
        taken_back("discount", "family", original_discount_pct="10.06"),
        "SOURCE_ORIGINAL_DISCOUNT_MISMATCH",
    ),
    (
        taken_back(
            "net", "family", net_unit_price_eur="2.28", refund_amount_eur="2.28"
        ),
        "NET_UNIT_PRICE_MISMATCH",
    ),
    (
        taken_back("r3", "regretted", refund_amount_eur="2.26"),
        "CUMULATIVE_REFUND_EXCEEDS_AMOUNT_PAID",
    ),
    (
        taken_back("r0", "regretted", return_time="12:00:01"),
        "CUMULATIVE_RETURN_QUANTITY_EXCEEDS_SALE|CUMULATIVE_REFUND_EXCEEDS_AMOUNT_PAID",
    ),
]
TRUSTED_RETURNS = [
    taken_back("r1", "regretted", return_quantity="2", refund_amount_eur="4.52"),
    taken_back("r2", "regretted", reason_code=None),
    taken_back("in-time", "stranger", customer_id=None, return_date="2025-04-02"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    review_lines = [row for row, _ in (*REVIEW_SALES, *REVIEW_VOIDS)]
    duplicate_returns = [
        *TRUSTED_RETURNS[:1] * 9,
        taken_back("torn", "family"),
        taken_back("torn", "regretted"),
    ]
    conf_overrides = settings(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    )
    with conf_overrides, pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(sizing, "LONG_RUNNING_BYTES_PER_CORE", 0)
        yield shop.write_tables(
            tmp_path_factory.mktemp("shop"),
            lines=[
                *TRUSTED_LINES,
                *DUPLICATE_LINES,
                *review_lines,
                void("void", brand="Other"),
                line("undecided", order_status=None),
            ],
            returns=[
                *TRUSTED_RETURNS,
                *duplicate_returns,
                *(row for row, _ in REVIEW_RETURNS),
            ],
            stores=[
                store("S1"),
                store(" S1"),
                store("S2"),
                store("IDLE"),
                store("TORN"),
                store("TORN", city="Elsewhere"),
            ],
            customers=[
                customer("C1"),
                customer(
                    "GUEST",
                    is_member="0",
                    age="17",
                    gender_code=None,
                    loyalty_card_id=None,
                ),
                customer("TORN"),
                customer("TORN", age="121", loyalty_card_id="CARD-C1"),
                customer("NEVER", is_member=None),
            ],
            products=[
                *map(product, ["P1", "P1", "P2", "P3", "UNSOLD"]),
                product("BULK", default_brand="bulk", category="Dry"),
            ],
            prices=[
                *map(price, ["P1", "P1", "P2"]),
                price(
                    "BULK",
                    default_brand="Own-Basic",
                    category="Dry",
                    is_promo_price=None,
                ),
                price("P3", "2025-01-01", "2025-01-31"),
                price("P3", "2025-02-02", "2025-06-30"),
                price("P3", "2025-02-10", "2025-02-11"),
                price("P3", "2025-05-01", "2025-05-02"),
                price("UNSOLD", unit="kg"),
                price("P404"),
                *[price("P2", "2025-03-10", "2025-03-01")] * 2,
            ],
        )


@pytest.fixture(scope="module")
def warehouse(spark, folder):
    return get_session_warehouse(spark, folder)


@pytest.fixture(scope="module")
def expected(folder):
    return Expected(folder)


def collect_review_reasons(df, key):
    return dict(df.select(key, "review_reasons").collect())


def test_invalid_lines_are_routed_to_review_with_reasons(warehouse):
    for table, cases in (
        (sales.sales_review, REVIEW_SALES),
        (sales.voids_review, REVIEW_VOIDS),
    ):
        assert collect_review_reasons(table(warehouse), "record_hash") == {
            row["record_hash"]: reasons for row, reasons in cases
        }
    covered_codes = {
        code
        for _, reasons in (*REVIEW_SALES, *REVIEW_VOIDS)
        for code in reasons.split("|")
    }
    assert covered_codes == {
        *sales.sale_rules(Parameters()),
        *sales.void_rules(Parameters()),
    }


def test_trusted_lines_are_deduplicated_and_have_correct_amounts(warehouse):
    facts = sales.fact_sales(warehouse).collect()
    assert sorted(row.record_hash for row in facts) == sorted(
        row["record_hash"] for row in TRUSTED_LINES
    )
    (underage_sale,) = (row for row in facts if row.record_hash == record_hash("minor"))
    amounts = (
        underage_sale.pre_discount_sales_eur,
        underage_sale.discount_amount_eur,
        underage_sale.net_sales_ex_vat_eur,
        underage_sale.vat_amount_eur,
    )
    assert amounts == (10, 1, Decimal("8.41"), Decimal("0.59"))
    assert (
        underage_sale.warning_codes
        == "INFO:LATE_ARRIVAL|INFO:LATE_ARRIVAL|INFO:CUSTOMER_AGE_NOT_VALID"
    )
    assert (
        underage_sale.customer_type,
        underage_sale.arrival_delay_days,
        underage_sale.order_hour,
    ) == ("Registered Non-member", 4, 10)


def test_deduplication_prefers_unflagged_row_over_earlier_flagged_retries(warehouse):
    retained_row = (
        sales.fact_sales(warehouse)
        .where(f"record_hash = '{record_hash('resent')}'")
        .first()
    )
    assert (
        retained_row.data_quality_flag,
        str(retained_row.ingestion_date),
        retained_row.source_row_count,
    ) == ("OK", shop.MONDAY, 32)
    assert sorted(
        row.retry_rank for row in accounting.line_retries(warehouse).collect()
    ) == list(range(2, 33))


def test_line_with_null_status_causes_reconciliation_difference(warehouse):
    counts = accounting.transaction_reconciliation(warehouse).first()
    assert (
        counts.hash_conflict_rows,
        counts.valid_void_rows,
        counts.reconciliation_difference,
    ) == (3, 1, 1)


def test_large_dimension_joins_do_not_shuffle_wide_rows(warehouse, monkeypatch, capsys):
    high_cardinality_keys = {"product_id", "customer_id", "basket_id", "transaction_id"}
    sales.fact_sales.ensure(warehouse)
    for module in (sales, joins):
        monkeypatch.setattr(
            module,
            "fits_broadcast",
            lambda join_side: not high_cardinality_keys
            & {*getattr(join_side, "table", join_side).columns},
        )
    sales.classified_lines(warehouse).explain("formatted")
    exchanges = re.findall(r"\) Exchange\n(Input.*)", capsys.readouterr().out)
    assert (
        len(exchanges) > 5
        and sum("cashier_id" in columns for columns in exchanges) == 0
    )


def test_only_valid_returns_count_toward_cumulative_limits(warehouse):
    review_reasons = collect_review_reasons(
        returns.returns_review(warehouse), "return_id"
    )
    assert review_reasons == {
        row["return_id"]: reasons for row, reasons in REVIEW_RETURNS
    }
    covered_codes = {
        code for reasons in review_reasons.values() for code in reasons.split("|")
    }
    assert covered_codes == {
        *returns.linkage_rules(Parameters()),
        *returns.limit_rules(Parameters()),
    }
    trusted_returns = returns.fact_returns(warehouse).select(
        "return_id", "cumulative_return_quantity"
    )
    assert to_multiset(trusted_returns) == to_multiset(
        [("r1", 2), ("r2", 3), ("in-time", 1)]
    )


def test_relaxed_thresholds_accept_more_returns(warehouse):
    relaxed_parameters = Parameters(price_tolerance_eur="0.05", return_window_days=31)
    deduplicated_returns = lines.drop_conflicts(returns.collapsed_returns(warehouse))
    linked_returns = returns.link_to_sales(
        deduplicated_returns, sales.fact_sales(warehouse), relaxed_parameters
    ).where("base_review_reasons = ''")
    assert {"late", "price", "net"} <= {
        row.return_id for row in linked_returns.collect()
    }


def test_both_sides_of_a_price_overlap_are_flagged(warehouse):
    versions = (
        price_review(warehouse)
        .where("product_id = 'P3'")
        .selectExpr("string(effective_from) AS day", "*")
    )
    assert collect_review_reasons(versions, "day") == {
        "2025-02-02": "OVERLAPPING_SCD2_INTERVAL|SCD2_GAP_BEFORE_INTERVAL",
        "2025-02-10": "OVERLAPPING_SCD2_INTERVAL",
        "2025-05-01": "OVERLAPPING_SCD2_INTERVAL|SCD2_GAP_BEFORE_INTERVAL",
    }


def test_sales_and_refunds_join_does_not_fan_out(warehouse):
    metrics = {row.product_id: row for row in product_performance(warehouse).collect()}
    assert sorted(metrics) == ["BULK", "P1", "P2", "P3", "UNSOLD"]
    assert (metrics["P1"].net_sales_eur, metrics["P1"].refund_amount_eur) == (
        Decimal("63.09"),
        Decimal("9.02"),
    )
    assert (metrics["UNSOLD"].net_sales_eur, metrics["UNSOLD"].refund_rate_pct) == (
        0,
        None,
    )
