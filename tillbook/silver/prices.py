"""The effective-dated (SCD Type 2) price dimension.

A version is trusted if it overlaps no other version of the same product and matches the catalogue.
This guarantees at most one price per product and day, so a price join never fans out sales rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze import masters
from tillbook.functions.keys import surrogate_key
from tillbook.functions.rules import failed_rule_codes
from tillbook.operators.frames import with_columns, route_rows, summarize
from tillbook.operators.intervals import summarize_intervals
from tillbook.operators.joins import lookup, sifted_lookup
from tillbook.silver.profiles import dim_product, normalize_brand
from tillbook.sources.scratch import materialize
from tillbook.warehouse import Warehouse, declare_routed_datasets

OVERLAP = "OVERLAPPING_SCD2_INTERVAL"

# Catalogue columns denormalized onto price rows, mapped to the reason code for a mismatch.
_CATALOGUE_MISMATCH_CODES = {
    "product_name": "PRODUCT_NAME_MISMATCH",
    "category": "CATEGORY_MISMATCH",
    "subcategory": "SUBCATEGORY_MISMATCH",
    "default_brand": "BRAND_MISMATCH",
    "unit": "UNIT_MISMATCH",
    "vat_rate": "VAT_RATE_MISMATCH",
}
_INTERVAL_COLUMNS = ("product_id", "effective_from", "effective_to")
_VERSION_COLUMNS = (
    *_INTERVAL_COLUMNS,
    "effective_price_eur",
    "is_promo_price",
    *_CATALOGUE_MISMATCH_CODES,
)
_VERSION_KEY = surrogate_key(*_VERSION_COLUMNS)

_REVIEW_RULES = {
    "EXACT_DUPLICATE_SCD2_ROW": "exact_duplicate_count > 1",
    OVERLAP: "overlaps",
    "SCD2_GAP_BEFORE_INTERVAL": "has_gap_before",
    "PRODUCT_NOT_IN_CURRENT_MASTER": "isnull(catalogue)",
    **{
        reason: f"{column} != catalogue.{column}"
        for column, reason in _CATALOGUE_MISMATCH_CODES.items()
    },
}


def validate_prices(accepted: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per distinct price version, with ``is_trusted`` and ``review_reasons``.

    The surrogate key is larger than all the version's values combined, so it is computed after the shuffles. Gaps and
    overlaps are rare, and only the affected versions are shuffled to join those flags. With a large catalogue, the
    join's shuffle also co-locates duplicate rows for deduplication.
    """
    prices = with_columns(
        accepted, default_brand=normalize_brand("default_brand")
    ).select(*_VERSION_COLUMNS)
    catalogue = products.selectExpr(
        "product_id", f"struct({', '.join(_CATALOGUE_MISMATCH_CODES)}) AS catalogue"
    )
    enriched = lookup(prices, catalogue, on=["product_id"], spread_by=_VERSION_COLUMNS)
    versions = materialize(
        summarize(enriched, enriched.columns, exact_duplicate_count="count(*)"),
        "price-versions",
    )
    join_to_versions = partial(
        sifted_lookup, versions, on=_INTERVAL_COLUMNS, spread_by=_VERSION_COLUMNS
    )

    intervals = summarize_intervals(versions, *_INTERVAL_COLUMNS).selectExpr(
        *_INTERVAL_COLUMNS,
        "overlaps",
        "datediff(effective_from, previous_end) > 1 AS gap",
    )
    flagged_versions = join_to_versions(
        materialize(intervals.where("overlaps OR gap"), "faulty-spans")
    )
    # When several versions share an interval, only the first (lowest key) is flagged as following the gap.
    interval_issues = summarize(
        flagged_versions,
        [*_INTERVAL_COLUMNS, "overlaps"],
        after_gap=f"min(if(gap, {_VERSION_KEY}, NULL))",
    )

    validated = join_to_versions(
        materialize(interval_issues, "price-faults"), how="left"
    )
    validated = with_columns(validated, price_version_sk=_VERSION_KEY)
    matches_catalogue = " AND ".join(
        f"{column} = catalogue.{column}" for column in _CATALOGUE_MISMATCH_CODES
    )
    return with_columns(
        with_columns(validated, has_gap_before="after_gap <=> price_version_sk"),
        product_sk=surrogate_key("product_id"),
        is_trusted=f"overlaps IS NOT TRUE AND ({matches_catalogue}) IS TRUE",
        review_reasons=failed_rule_codes(_REVIEW_RULES),
    )


def _route(warehouse: Warehouse) -> DataFrame:
    validated = validate_prices(
        *warehouse.together(masters.prices.accepted, dim_product)
    )
    return route_rows(
        validated, dim_price="is_trusted", price_review="review_reasons != ''"
    )


dim_price, price_review = declare_routed_datasets(
    "silver",
    _route,
    scope="masters",
    dim_price="""product_id effective_from effective_to price_version_sk product_sk effective_price_eur
        is_promo_price vat_rate has_gap_before exact_duplicate_count""".split(),
    price_review="""price_version_sk product_id effective_from effective_to effective_price_eur is_promo_price
        review_reasons""".split(),
)
