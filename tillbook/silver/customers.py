"""The customer dimension and its review table. A trusted customer that is flagged for review appears in both."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.bronze import masters
from tillbook.functions.keys import positional_key, surrogate_key
from tillbook.functions.rules import failed_rule_codes, inherited_codes, first_match
from tillbook.operators.frames import with_columns, route_rows, summarize
from tillbook.operators.joins import lookup, materialize_for_size_estimate
from tillbook.warehouse import Warehouse, declare_routed_datasets

# Ages outside this range are set to null to exclude them from analysis.
YOUNGEST, OLDEST = 18, 100
AGE_GROUPS = {"18-24": 24, "25-34": 34, "35-49": 49, "50-64": 64, "65+": OLDEST}

_PROFILE_COLUMNS = (
    "age",
    "gender_code",
    "is_member",
    "loyalty_card_id",
    "warning_codes",
)

_REVIEW_RULES = {
    "CONFLICTING_CUSTOMER_PROFILE": "distinct_profile_count > 1",
    "AGE_OUT_OF_ANALYTICAL_RANGE": "isnull(age)",
    "NON_MEMBER_WITH_LOYALTY_CARD": "NOT is_member AND isnotnull(loyalty_card_id)",
    "DUPLICATE_LOYALTY_CARD": "NOT is_loyalty_card_unique",
}


def validate_customers(accepted_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per customer and add review reasons.

    If a customer has conflicting profiles, keep the one with the smallest hash.
    """
    profile_hash = positional_key(
        "age", "lower(gender_code)", "is_member", "loyalty_card_id"
    )
    customers = summarize(
        summarize(accepted_df, ["customer_id", *_PROFILE_COLUMNS], copies="count(*)"),
        ["customer_id"],
        profile=f"min(struct({profile_hash} AS profile_hash, {', '.join(_PROFILE_COLUMNS)}))",
        source_row_count="sum(copies)",
        distinct_profile_count="count(*)",
    ).selectExpr(
        "customer_id", "profile.*", "source_row_count", "distinct_profile_count"
    )

    cardholder_counts = summarize(
        accepted_df.where("isnotnull(loyalty_card_id)"),
        ["loyalty_card_id"],
        holders="count(DISTINCT customer_id)",
    )
    shared_cards = materialize_for_size_estimate(cardholder_counts.where("holders > 1"))
    customers = with_columns(
        lookup(
            customers,
            shared_cards,
            on=["loyalty_card_id"],
            spread_by=["customer_id"],
            keys_from=accepted_df,
        ),
        customer_sk=surrogate_key("customer_id"),
        source_age="age",
        age=f"if(age BETWEEN {YOUNGEST} AND {OLDEST}, age, NULL)",
        gender_code="coalesce(gender_code, 'U')",
        is_loyalty_card_unique="isnull(holders)",
        loyalty_card_customer_count="coalesce(holders, bigint(isnotnull(loyalty_card_id)))",
    )
    return with_columns(
        customers,
        age_group=first_match(
            {group: f"age <= {max_age}" for group, max_age in AGE_GROUPS.items()},
            "Unknown",
        ),
        age_quality_status="if(isnull(age), 'INVALID', 'VALID')",
        review_reasons=failed_rule_codes(
            _REVIEW_RULES, after=[inherited_codes("warning_codes")]
        ),
    )


def _route(warehouse: Warehouse) -> DataFrame:
    return route_rows(
        validate_customers(masters.customers.accepted(warehouse)),
        dim_customer="distinct_profile_count = 1",
        customer_review="review_reasons != ''",
    )


dim_customer, customer_review = declare_routed_datasets(
    "silver",
    _route,
    scope="masters",
    dim_customer="""customer_id customer_sk age age_group gender_code is_member loyalty_card_id age_quality_status
        is_loyalty_card_unique source_row_count""".split(),
    customer_review="""customer_id source_age loyalty_card_id source_row_count distinct_profile_count
        loyalty_card_customer_count review_reasons""".split(),
)
