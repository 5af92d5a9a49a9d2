"""Deduplicate returns, link them to trusted sales and check that they do not exceed the original sale."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame

from tillbook.bronze import feeds
from tillbook.bronze.feed_rules import LATE_ARRIVAL
from tillbook.config import Parameters
from tillbook.functions.amounts import to_money, rounded_ratio
from tillbook.functions.calendar import RETURN_MONTH, is_sunday
from tillbook.functions.keys import surrogate_key
from tillbook.functions.rules import (
    Rules,
    exceeds_tolerance,
    failed_rule_codes,
    inherited_codes,
)
from tillbook.operators.copies import (
    deduplicate_mostly_unique,
    conflicting_rows,
    filter_exact_duplicates,
    split_duplicate_candidates,
    get_dropped_duplicates,
)
from tillbook.operators.frames import with_columns, union_all
from tillbook.operators.joins import fits_broadcast, lookup, split_by_bloom_filter
from tillbook.operators.ranking import running_totals
from tillbook.silver.indexes import RETURN_KEYS
from tillbook.silver.lines import LINEAGE_COLUMNS, drop_conflicts
from tillbook.silver.sales import fact_sales
from tillbook.sources.scratch import materialize
from tillbook.warehouse import Warehouse, dataset, declare_routed_datasets

ID_REUSED = "RETURN_ID_REUSED_WITH_DIFFERENT_PAYLOAD"
EXACT_RETRY = "EXACT_RETURN_RETRY"

# Maximum difference between the discount stated on a return and the sale's discount, in percentage points.
DISCOUNT_TOLERANCE = Decimal("0.05")

PURCHASE_KEY = ("original_basket_id", "product_id")

_PAYLOAD_COLUMNS = feeds.RETURN_EVENTS.payload
_DEDUP_ORDER = ("ingestion_date", "source_file")


def collapse_returns(accepted: DataFrame) -> DataFrame:
    """Deduplicate by return id, flagging ``has_conflict`` if the id has multiple distinct payloads."""
    returns = accepted.select(
        *feeds.RETURN_EVENTS.typed_columns, "warning_codes", *LINEAGE_COLUMNS
    )
    return deduplicate_mostly_unique(
        returns, "return_id", _PAYLOAD_COLUMNS, _DEDUP_ORDER
    )


def get_id_conflicts(accepted: DataFrame, deduplicated: DataFrame) -> DataFrame:
    conflicts = conflicting_rows(
        accepted, deduplicated, "return_id", _PAYLOAD_COLUMNS, feeds.ROW_NUMBER
    )
    return with_columns(conflicts, review_reason=f"'{ID_REUSED}'")


def get_dropped_retries(accepted: DataFrame, deduplicated: DataFrame) -> DataFrame:
    canonical_rows = filter_exact_duplicates(deduplicated).selectExpr(
        "return_id",
        "source_row_count",
        "fingerprint AS canonical_fingerprint",
        "source_file AS canonical_source_file",
    )
    retries = get_dropped_duplicates(
        accepted, canonical_rows, "return_id", _DEDUP_ORDER, feeds.ROW_NUMBER
    )
    return with_columns(retries, duplicate_reason=f"'{EXACT_RETRY}'")


collapsed_returns = RETURN_KEYS.indexed_dataset("collapsed_returns", collapse_returns)


@dataset("silver", scope="feeds")
def return_conflict_review(warehouse: Warehouse) -> DataFrame:
    return get_id_conflicts(feeds.returns(warehouse), collapsed_returns(warehouse))


@dataset("silver", scope="feeds")
def return_retries(warehouse: Warehouse) -> DataFrame:
    return get_dropped_retries(feeds.returns(warehouse), collapsed_returns(warehouse))


def linkage_rules(parameters: Parameters) -> Rules:
    """Build the rules that validate a return against its ``sale``, which is null if no trusted line matches."""
    price_tolerance = parameters.price_tolerance_eur
    return {
        "ORIGINAL_TRUSTED_SALE_NOT_FOUND": "isnull(sale)",
        "ORIGINAL_TRANSACTION_ID_MISMATCH": "original_transaction_id != sale.transaction_id",
        "RETURN_STORE_MISMATCH": "store_id != sale.store_id",
        "RETURN_CUSTOMER_MISMATCH": "isnotnull(sale) AND customer_id IS DISTINCT FROM sale.customer_id",
        "RETURN_BEFORE_SALE": "days_to_return < 0",
        "RETURN_WINDOW_EXCEEDED": f"days_to_return > {parameters.return_window_days}",
        "SUNDAY_RETURN": is_sunday("return_date"),
        "MISSING_RETURN_CASHIER": "isnull(cashier_id)",
        "NON_POSITIVE_RETURN_QUANTITY": "return_quantity <= 0",
        "SOURCE_ORIGINAL_QUANTITY_MISMATCH": "original_quantity != sale.quantity",
        "SOURCE_ORIGINAL_UNIT_PRICE_MISMATCH": exceeds_tolerance(
            "original_unit_price_eur", "sale.unit_price_eur", price_tolerance
        ),
        "SOURCE_ORIGINAL_DISCOUNT_MISMATCH": exceeds_tolerance(
            "original_discount_pct", "sale.discount_pct", DISCOUNT_TOLERANCE
        ),
        "NET_UNIT_PRICE_MISMATCH": exceeds_tolerance(
            "net_unit_price_eur", "sale_net_unit_price_eur", price_tolerance
        ),
        "REFUND_CALCULATION_MISMATCH": exceeds_tolerance(
            "refund_amount_eur",
            "net_unit_price_eur * return_quantity",
            parameters.revenue_tolerance_eur,
        ),
    }


def limit_rules(parameters: Parameters) -> Rules:
    return {
        "CUMULATIVE_RETURN_QUANTITY_EXCEEDS_SALE": "cumulative_return_quantity > sold_quantity",
        "CUMULATIVE_REFUND_EXCEEDS_AMOUNT_PAID": (
            f"cumulative_refund_amount_eur - original_net_sales_eur > {parameters.revenue_tolerance_eur}"
        ),
    }


def link_to_sales(
    returns: DataFrame, sales: DataFrame, parameters: Parameters
) -> DataFrame:
    """Join each return to its sale and add ``base_review_reasons`` from the row-level linkage rules.

    A trusted basket has one line per product, so a return matches at most one sale. Few sales are returned, so
    sales too large to broadcast are pruned with a Bloom filter before the shuffle.
    """
    purchases = sales.selectExpr(
        "basket_id AS original_basket_id",
        "product_id",
        "struct(transaction_id, store_id, customer_id, order_date, quantity, unit_price_eur, discount_pct,"
        " net_sales_eur, category, subcategory) AS sale",
    )
    if not fits_broadcast(purchases):
        purchases, _ = split_by_bloom_filter(purchases, returns.select(*PURCHASE_KEY))
    linked = with_columns(
        lookup(returns, purchases, on=PURCHASE_KEY, spread_by=["return_id"]),
        original_order_date="sale.order_date",
        days_to_return="datediff(return_date, sale.order_date)",
        sold_quantity="bigint(sale.quantity)",
        original_net_sales_eur="sale.net_sales_eur",
        sale_net_unit_price_eur=rounded_ratio("sale.net_sales_eur", "sale.quantity", 4),
        refund_amount_eur=to_money("refund_amount_eur"),
    )
    return with_columns(
        linked, base_review_reasons=failed_rule_codes(linkage_rules(parameters))
    )


def classify_returns(linked: DataFrame, parameters: Parameters) -> DataFrame:
    """Add running totals per purchase, final ``review_reasons`` and a ``destination`` to linked returns.

    Only returns that pass the linkage rules count towards the totals. Most returned purchases have a single return,
    whose values are already the totals, so only duplicate candidates are sorted.
    """
    is_valid = "base_review_reasons = ''"
    amount_exprs = {
        name: f"if({is_valid}, coalesce({amount}, 0), 0)"
        for name, amount in (
            ("units_so_far", "return_quantity"),
            ("refunds_so_far", "refund_amount_eur"),
        )
    }
    duplicate_candidates, single_returns = split_duplicate_candidates(
        materialize(linked, "linked-returns", compact=True), *PURCHASE_KEY
    )
    with_totals = running_totals(
        duplicate_candidates,
        within=PURCHASE_KEY,
        order_by=["return_timestamp", "return_id"],
        **amount_exprs,
    )
    cumulative = with_columns(
        union_all([with_totals, with_columns(single_returns, **amount_exprs)]),
        cumulative_return_quantity=f"if({is_valid}, units_so_far, NULL)",
        cumulative_refund_amount_eur=f"if({is_valid}, {to_money('refunds_so_far')}, NULL)",
    )
    validated = with_columns(
        cumulative,
        review_reasons=failed_rule_codes(
            limit_rules(parameters), before=[inherited_codes("base_review_reasons")]
        ),
    )
    return with_columns(
        validated,
        destination="if(review_reasons = '', 'fact_returns', 'returns_review')",
        store_sk=surrogate_key("sale.store_id"),
        product_sk=surrogate_key("product_id"),
        customer_sk=surrogate_key("sale.customer_id"),
        category="sale.category",
        subcategory="sale.subcategory",
        original_unit_price_eur="sale.unit_price_eur",
        original_discount_pct="sale.discount_pct",
        net_unit_price_eur="sale_net_unit_price_eur",
        arrival_delay_days="datediff(ingestion_date, return_date)",
        is_late_arrival="ingestion_date > return_date",
        warning_codes=failed_rule_codes(
            {LATE_ARRIVAL: "ingestion_date > return_date"},
            before=[inherited_codes("warning_codes")],
        ),
    )


def linked_returns(warehouse: Warehouse) -> DataFrame:
    deduplicated, sales = warehouse.together(collapsed_returns, fact_sales)
    return link_to_sales(drop_conflicts(deduplicated), sales, warehouse.parameters)


def _route(warehouse: Warehouse) -> DataFrame:
    return classify_returns(linked_returns(warehouse), warehouse.parameters)


_RETURN_COLUMNS = [
    *"""return_id original_transaction_id original_basket_id store_id product_id customer_id original_order_date
    return_date return_time return_timestamp days_to_return sold_quantity original_quantity return_quantity
    refund_amount_eur cumulative_return_quantity cumulative_refund_amount_eur original_net_sales_eur reason_code
    cashier_id warning_codes ingestion_date""".split(),
    *LINEAGE_COLUMNS,
]
_TRUSTED_COLUMNS = """store_sk product_sk customer_sk category subcategory original_unit_price_eur original_discount_pct
    net_unit_price_eur arrival_delay_days is_late_arrival""".split()

DESTINATIONS = {
    "fact_returns": [*_RETURN_COLUMNS, *_TRUSTED_COLUMNS],
    "returns_review": [*_RETURN_COLUMNS, "review_reasons"],
}

fact_returns, returns_review = declare_routed_datasets(
    "silver", _route, partition_by=RETURN_MONTH, **DESTINATIONS
)
