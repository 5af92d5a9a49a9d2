"""Group customer accounts that are linked, directly or transitively, by shared loyalty cards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.components import connected_components
from tillbook.operators.frames import summarize
from tillbook.operators.joins import lookup, materialize_for_size_estimate
from tillbook.sources.scratch import materialize


def group_by_cards(customers: DataFrame) -> DataFrame:
    """Return each linked customer with its group's ID (the minimum customer ID), customer count and card count.

    Each cardholder is linked only to the card's lowest customer ID, so edges grow linearly with holders.
    """
    customer_cards = customers.where(
        "customer_id != '' AND loyalty_card_id != ''"
    ).select("customer_id", "loyalty_card_id")
    customer_cards = materialize(customer_cards.distinct(), "holdings")
    cards = summarize(
        customer_cards,
        ["loyalty_card_id"],
        first_holder="min(customer_id)",
        holders="count(*)",
    )
    edges = lookup(
        customer_cards,
        materialize_for_size_estimate(cards.where("holders > 1")),
        on=["loyalty_card_id"],
        spread_by=["customer_id"],
        how="inner",
    )
    components = connected_components(edges, "customer_id", "first_holder").toDF(
        "customer_id", "group_id"
    )

    card_counts = summarize(
        cards, ["first_holder"], cards="count(*)"
    ).withColumnRenamed("first_holder", "customer_id")
    group_sizes = summarize(
        components.join(card_counts, "customer_id", "left"),
        ["group_id"],
        group_customers="count(*)",
        group_cards="sum(cards)",
    )
    linked_customers = lookup(
        components,
        materialize_for_size_estimate(group_sizes),
        on=["group_id"],
        spread_by=["customer_id"],
    )
    return linked_customers.select(
        "customer_id", "group_id", "group_customers", "group_cards"
    )
