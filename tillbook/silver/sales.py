"""Validate completed and voided lines against the dimensions and the effective price in a single pass.

Product category and customer age group are denormalized onto the sales fact. They are already joined here,
compress well in Parquet, and let most marts avoid joining the fact table to a growing dimension.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze.feed_rules import LATE_ARRIVAL, LINE_TOTAL
from tillbook.config import Parameters
from tillbook.functions.amounts import to_money
from tillbook.functions.calendar import ORDER_MONTH, is_sunday, utc_hour
from tillbook.functions.keys import surrogate_key
from tillbook.functions.rules import (
    Rules,
    exceeds_tolerance,
    failed_rule_codes,
    inherited_codes,
    first_match,
)
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import (
    ConditionalLookup,
    SharedKeyLookup,
    fits_broadcast,
    lookup,
    sifted_lookup,
    apply_lookups,
)
from tillbook.operators.sizing import make_codegen_barrier
from tillbook.silver.customers import dim_customer
from tillbook.silver.lines import (
    CONSISTENCY_RULES,
    LINEAGE_COLUMNS,
    collapsed_lines,
    drop_conflicts,
    disputed_keys,
)
from tillbook.silver.prices import dim_price
from tillbook.silver.profiles import dim_product, dim_store, normalize_brand
from tillbook.silver.terminals import dim_terminal
from tillbook.warehouse import Warehouse, declare_routed_datasets

WALK_IN = "Walk-in"
MEMBER = "Loyalty Member"
NON_MEMBER = "Registered Non-member"


@dataclass(frozen=True)
class Dimensions:
    """The trusted master data that lines are validated against."""

    stores: DataFrame
    terminals: DataFrame
    customers: DataFrame
    products: DataFrame
    prices: DataFrame


def sale_rules(parameters: Parameters) -> Rules:
    """Build the validation rules for a sales line.

    Expects ``store``, ``customer``, ``product``, ``till`` and ``price`` struct columns, each null if unmatched.
    """
    return {
        **{rule.reason: f"in_disputed_{rule.name}" for rule in CONSISTENCY_RULES},
        "STORE_NOT_IN_TRUSTED_DIMENSION": "isnull(store)",
        "STORE_SOURCE_SYSTEM_MISMATCH": "source_system != store.source_system",
        "CUSTOMER_NOT_IN_TRUSTED_DIMENSION": "isnotnull(customer_id) AND isnull(customer)",
        "WALK_IN_MARKED_AS_MEMBER": "membership_active AND isnull(customer_id)",
        "ACTIVE_MEMBER_NOT_MEMBER_IN_MASTER": "membership_active AND NOT customer.is_member",
        "PRODUCT_NOT_IN_TRUSTED_DIMENSION": "isnull(product)",
        "TRANSACTION_BRAND_MISMATCH": f"{normalize_brand('brand')} != product.default_brand",
        "TERMINAL_NOT_IN_TRUSTED_DIMENSION": "isnull(till)",
        "TERMINAL_STORE_MISMATCH": _till_mismatch_expr("store_id"),
        "TERMINAL_TYPE_MISMATCH": _till_mismatch_expr("terminal_type"),
        "SELF_CHECKOUT_FLAG_MISMATCH": _till_mismatch_expr("is_self_checkout"),
        "SUNDAY_SALE": is_sunday("order_date"),
        "NON_POSITIVE_COMPLETED_QUANTITY": "quantity <= 0",
        "NON_POSITIVE_UNIT_PRICE": "unit_price_eur <= 0",
        "DISCOUNT_OUT_OF_RANGE": "discount_pct NOT BETWEEN 0 AND 100",
        "NEGATIVE_NET_REVENUE": "net_revenue_eur < 0",
        "REVENUE_CALCULATION_MISMATCH": exceeds_tolerance(
            "net_revenue_eur", LINE_TOTAL, parameters.revenue_tolerance_eur
        ),
        "NO_EFFECTIVE_SCD2_PRICE": "isnull(price)",
        "UNIT_PRICE_DOES_NOT_MATCH_SCD2": exceeds_tolerance(
            "unit_price_eur",
            "price.effective_price_eur",
            parameters.price_tolerance_eur,
        ),
    }


# Voids need the same consistency and referential integrity checks as sales; price, brand and membership do not apply.
_RULES_SHARED_WITH_VOIDS = (
    *(rule.reason for rule in CONSISTENCY_RULES),
    "STORE_NOT_IN_TRUSTED_DIMENSION",
    "STORE_SOURCE_SYSTEM_MISMATCH",
    "CUSTOMER_NOT_IN_TRUSTED_DIMENSION",
    "PRODUCT_NOT_IN_TRUSTED_DIMENSION",
    "TERMINAL_NOT_IN_TRUSTED_DIMENSION",
    "TERMINAL_STORE_MISMATCH",
)


def void_rules(parameters: Parameters) -> Rules:
    base_rules = sale_rules(parameters)
    return {
        **{code: base_rules[code] for code in _RULES_SHARED_WITH_VOIDS},
        "SUNDAY_VOID": is_sunday("order_date"),
        "VOID_QUANTITY_NOT_ZERO": "quantity != 0",
        "VOID_REVENUE_NOT_ZERO": "net_revenue_eur != 0",
        "VOID_DISCOUNT_NOT_ZERO": "discount_pct != 0",
    }


_TILL_COLUMNS = ("store_id", "terminal_type", "is_self_checkout")


def _till_mismatch_expr(column: str) -> str:
    return f"({column} != till.min_{column} OR {column} != till.max_{column})"


def _aggregate_tills_by_id(terminals: DataFrame) -> DataFrame:
    """Return each attribute's min and max per terminal id, since lines join on the id alone and stores may share one."""
    min_max_exprs = ", ".join(
        f"{agg}({column}) AS {agg}_{column}"
        for column in _TILL_COLUMNS
        for agg in ("min", "max")
    )
    renamed = terminals.withColumnRenamed("terminal_id", "pos_terminal_id")
    return summarize(
        renamed,
        ["pos_terminal_id"],
        till=f"struct(min(terminal_sk) AS terminal_sk, {min_max_exprs})",
    )


def _join_master_data(
    lines: DataFrame, dimensions: Dimensions, violations: Sequence[DataFrame]
) -> DataFrame:
    """Join lines to the dimensions and flag consistency rule violations.

    The tables use seven different join keys. Tables too large to broadcast are joined to the lines' key columns only,
    so the wide rows are never shuffled. The price version key is carried as binary, half the size of its hex string.
    """
    stores = dimensions.stores.selectExpr(
        "store_id", "struct(store_sk, source_system) AS store"
    )
    products = dimensions.products.selectExpr(
        "product_id", "struct(default_brand, category, subcategory) AS product"
    )
    prices = dimensions.prices.selectExpr(
        "product_id",
        "effective_from",
        "effective_to",
        "struct(unhex(price_version_sk) AS version_key, effective_price_eur, vat_rate, is_promo_price) AS price",
    )
    customers = dimensions.customers.selectExpr(
        "customer_id",
        "struct(is_member, age_group, gender_code, age_quality_status) AS customer",
    )
    dim_lookups = [
        SharedKeyLookup(products, ["product_id"]),
        SharedKeyLookup(
            prices,
            ["product_id"],
            during=("order_date", "effective_from", "effective_to"),
        ),
        SharedKeyLookup(customers, ["customer_id"]),
        SharedKeyLookup(
            _aggregate_tills_by_id(dimensions.terminals), ["pos_terminal_id"]
        ),
        SharedKeyLookup(stores, ["store_id"]),
    ]
    broadcast_lookups, large_lookups = [], []
    for dim_lookup in dim_lookups:
        if fits_broadcast(dim_lookup.table):
            broadcast_lookups.append(
                (
                    ConditionalLookup(dim_lookup.table, dim_lookup.condition),
                    dim_lookup.on,
                )
            )
        else:
            large_lookups.append(dim_lookup)
    for rule, violating_keys in zip(CONSISTENCY_RULES, violations):
        violation_flags = violating_keys.selectExpr(
            *rule.key, f"true AS in_disputed_{rule.name}"
        )
        if fits_broadcast(violation_flags):
            broadcast_lookups.append((violation_flags, rule.key))
        else:
            large_lookups.append(
                partial(
                    sifted_lookup,
                    table=violation_flags,
                    on=rule.key,
                    spread_by=["record_hash"],
                )
            )

    enriched = apply_lookups(lines, *large_lookups)
    for table, join_key in broadcast_lookups:
        enriched = lookup(
            enriched, table, on=join_key, spread_by=["record_hash"], keys_from=lines
        )
    return enriched


# All destinations share one file schema. Review tables do not expose these keys, so they are null for review rows.
_SURROGATE_KEY_EXPRS = {
    "customer_sk": surrogate_key("customer_id"),
    "product_sk": surrogate_key("product_id"),
    "price_version_sk": "lower(hex(price.version_key))",
}


def classify_lines(
    lines: DataFrame,
    dimensions: Dimensions,
    violations: Sequence[DataFrame],
    parameters: Parameters,
) -> DataFrame:
    """Add review reasons, derived amounts and a ``destination`` to deduplicated lines.

    ``violations`` holds the violating keys for each rule in ``CONSISTENCY_RULES``. A line with a null status is
    neither a sale nor a void, so it is dropped and the reconciliation reports the difference.
    """
    is_sale = "order_status = 'Completed'"
    warning_rules = {
        LATE_ARRIVAL: "ingestion_date > order_date",
        "INFO:CUSTOMER_AGE_NOT_VALID": f"{is_sale} AND customer.age_quality_status = 'INVALID'",
    }
    codegen_barrier = make_codegen_barrier(lines)
    enriched = codegen_barrier(
        _join_master_data(
            lines.where("isnotnull(order_status)"), dimensions, violations
        )
    )
    validated = with_columns(
        codegen_barrier(
            with_columns(
                enriched, reasons_as_sale=failed_rule_codes(sale_rules(parameters))
            )
        ),
        review_reasons=f"if({is_sale}, reasons_as_sale, {failed_rule_codes(void_rules(parameters))})",
        warning_codes=failed_rule_codes(
            warning_rules, before=[inherited_codes("warning_codes")]
        ),
        store_sk="store.store_sk",
        terminal_sk="till.terminal_sk",
        category="product.category",
        subcategory="product.subcategory",
        customer_age_group="customer.age_group",
        customer_gender_code="customer.gender_code",
        customer_master_is_member="customer.is_member IS TRUE",
        effective_list_price_eur="price.effective_price_eur",
        is_promo_price="price.is_promo_price",
        vat_rate="price.vat_rate",
        net_sales_ex_vat_eur=to_money(
            "try_divide(net_revenue_eur, 1 + price.vat_rate)"
        ),
    )
    return with_columns(
        validated,
        destination=first_match(
            {
                "fact_sales": f"{is_sale} AND review_reasons = ''",
                "sales_review": is_sale,
                "fact_voids": "review_reasons = ''",
            },
            "voids_review",
        ),
        **{
            name: f"if(review_reasons = '', {key_expr}, NULL)"
            for name, key_expr in _SURROGATE_KEY_EXPRS.items()
        },
        customer_type=first_match(
            {WALK_IN: "isnull(customer_id)", MEMBER: "membership_active"}, NON_MEMBER
        ),
        order_hour=utc_hour("order_timestamp"),
        arrival_delay_days="datediff(ingestion_date, order_date)",
        is_late_arrival="ingestion_date > order_date",
        net_sales_eur=to_money("net_revenue_eur"),
        pre_discount_sales_eur=to_money("unit_price_eur * quantity"),
        discount_amount_eur=to_money("unit_price_eur * quantity - net_revenue_eur"),
        vat_amount_eur=to_money("net_revenue_eur - net_sales_ex_vat_eur"),
        effective_list_amount_eur=to_money("effective_list_price_eur * quantity"),
        unit_price_variance_eur="try_cast(unit_price_eur - effective_list_price_eur AS DECIMAL(10, 2))",
    )


def classified_lines(
    warehouse: Warehouse, months: Collection[str] | None = None
) -> DataFrame:
    """Load and classify the warehouse's lines, optionally limited to the given order months."""
    inputs = warehouse.together(
        dim_store, dim_terminal, dim_customer, dim_product, dim_price, *disputed_keys
    )
    collapsed_lines.ensure(warehouse)
    lines = drop_conflicts(collapsed_lines.table(warehouse).read_as_laid_out(months))
    return classify_lines(
        lines, Dimensions(*inputs[:5]), inputs[5:], warehouse.parameters
    )


_LINE_COLUMNS = [
    *"""record_hash transaction_id basket_id order_date order_time order_timestamp store_id pos_terminal_id
    customer_id product_id quantity unit_price_eur discount_pct source_system warning_codes data_quality_flag
    batch_id ingestion_date source_row_count""".split(),
    *LINEAGE_COLUMNS,
]
_KEY_COLUMNS = "store_sk terminal_sk customer_sk product_sk".split()
_SALE_COLUMNS = """price_version_sk order_hour arrival_delay_days is_late_arrival customer_type customer_age_group
    customer_gender_code customer_master_is_member category subcategory brand effective_list_price_eur
    pre_discount_sales_eur discount_amount_eur net_sales_eur net_sales_ex_vat_eur vat_amount_eur vat_rate
    effective_list_amount_eur unit_price_variance_eur payment_type sales_channel membership_active
    loyalty_points_earned coupon_applied coupon_code is_private_label terminal_type is_self_checkout cashier_id
    promo_week_id is_promo_period is_promo_price""".split()

DESTINATIONS = {
    "fact_sales": [*_LINE_COLUMNS, *_KEY_COLUMNS, *_SALE_COLUMNS],
    "sales_review": [
        *_LINE_COLUMNS,
        "net_revenue_eur",
        "effective_list_price_eur",
        "review_reasons",
    ],
    "fact_voids": [*_LINE_COLUMNS, *_KEY_COLUMNS, "net_revenue_eur"],
    "voids_review": [*_LINE_COLUMNS, "net_revenue_eur", "review_reasons"],
}

# The input is already partitioned by month and keeps that layout, so no repartition is needed before writing.
fact_sales, sales_review, fact_voids, voids_review = declare_routed_datasets(
    "silver", classified_lines, partition_by=ORDER_MONTH, gather=False, **DESTINATIONS
)
