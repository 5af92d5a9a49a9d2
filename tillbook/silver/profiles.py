"""The store and product dimensions.

A snapshot may contain duplicate keys. Matching rows are deduplicated; a key with conflicting rows is
excluded and sent to review, because there is no reliable way to choose between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze import masters
from tillbook.functions.keys import content_hash, surrogate_key
from tillbook.functions.rules import first_match
from tillbook.operators.copies import deduplicate, count_variants
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup, materialize_for_size_estimate
from tillbook.sources.layouts import PRODUCTS, STORES
from tillbook.warehouse import Warehouse, dataset

HOUSE_BRAND = "Own-Basic"

# Exclusive upper bound of each price band, applied to the midpoint of a product's price range.
PRICE_BANDS = {"Budget": 5, "Standard": 20}
TOP_PRICE_BAND = "Premium"

_STORE_PROFILE_HASH = content_hash(
    f"coalesce(string({column}), '')" for column in STORES.columns[1:]
)
_PRODUCT_PROFILE_HASH = content_hash(PRODUCTS.columns[1:])


def normalize_brand(brand_column: str) -> str:
    """Return a SQL expression that maps unbranded bulk goods to the house brand."""
    return f"if(lower({brand_column}) = 'bulk', '{HOUSE_BRAND}', {brand_column})"


def _get_consistent_profiles(df: DataFrame, key: str, profile_hash: str) -> DataFrame:
    return (
        deduplicate(df, key, profile_hash)
        .where("NOT has_conflict")
        .drop("has_conflict")
    )


def _get_conflicting_profiles(
    df: DataFrame, key: str, profile_hash: str, reason: str
) -> DataFrame:
    """Return one row per distinct profile for each key that has more than one."""
    profiles = count_variants(df, key, profile_hash)
    conflicting_keys = summarize(
        profiles, [key], distinct_profile_count="count(*)"
    ).where("distinct_profile_count > 1")
    conflicts = lookup(
        profiles,
        materialize_for_size_estimate(conflicting_keys),
        on=[key],
        spread_by=["content"],
        how="inner",
        keys_from=df,
    )
    return conflicts.selectExpr(
        key,
        "content AS profile_hash",
        "copies",
        "distinct_profile_count",
        f"'{reason}' AS review_reason",
    )


def _load_catalogue(warehouse: Warehouse) -> DataFrame:
    products = masters.products.accepted(warehouse).select(*PRODUCTS.columns)
    return with_columns(products, default_brand=normalize_brand("default_brand"))


@dataset("silver", scope="masters")
def dim_store(warehouse: Warehouse) -> DataFrame:
    stores = masters.stores.accepted(warehouse).select(*STORES.columns)
    return with_columns(
        _get_consistent_profiles(stores, "store_id", _STORE_PROFILE_HASH),
        store_sk=surrogate_key("store_id"),
    )


@dataset("silver", scope="masters")
def store_review(warehouse: Warehouse) -> DataFrame:
    return _get_conflicting_profiles(
        masters.stores.accepted(warehouse),
        "store_id",
        _STORE_PROFILE_HASH,
        "CONFLICTING_STORE_PROFILE",
    )


@dataset("silver", scope="masters")
def dim_product(warehouse: Warehouse) -> DataFrame:
    mid_price = "(price_min_eur + price_max_eur) * 0.5"
    return with_columns(
        _get_consistent_profiles(
            _load_catalogue(warehouse), "product_id", _PRODUCT_PROFILE_HASH
        ),
        product_sk=surrogate_key("product_id"),
        catalogue_mid_price_eur=f"CAST({mid_price} AS DECIMAL(10, 2))",
        price_band=first_match(
            {band: f"{mid_price} < {limit}" for band, limit in PRICE_BANDS.items()},
            TOP_PRICE_BAND,
        ),
    )


@dataset("silver", scope="masters")
def product_review(warehouse: Warehouse) -> DataFrame:
    return _get_conflicting_profiles(
        _load_catalogue(warehouse),
        "product_id",
        _PRODUCT_PROFILE_HASH,
        "CONFLICTING_PRODUCT_PROFILE",
    )
