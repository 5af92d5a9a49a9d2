"""Shared metric definitions that keep the Gold marts consistent."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_money, rounded_ratio, percent, total
from tillbook.functions.calendar import weekday_name
from tillbook.operators.frames import with_columns, summarize, fill_nulls_with_zero
from tillbook.operators.ranking import lower_median
from tillbook.silver.sales import MEMBER, NON_MEMBER, WALK_IN

CUSTOMER_TYPES = {
    "walk_in": f"customer_type = '{WALK_IN}'",
    "member": f"customer_type = '{MEMBER}'",
    "registered_nonmember": f"customer_type = '{NON_MEMBER}'",
}

SALES_AMOUNTS = (
    "pre_discount_sales_eur",
    "discount_amount_eur",
    "net_sales_eur",
    "net_sales_ex_vat_eur",
    "vat_amount_eur",
)

BASKET_MIX = {
    "basket_count": "count(*)",
    **{
        f"{kind}_baskets": f"count_if({condition})"
        for kind, condition in CUSTOMER_TYPES.items()
    },
    "self_checkout_baskets": "count_if(is_self_checkout)",
    "promo_period_baskets": "count_if(is_promo_period)",
    "coupon_baskets": "count_if(coupon_applied)",
}

BASKET_SHARES = {
    "walk_in_basket_share_pct": percent("walk_in_baskets", "basket_count"),
    "member_basket_share_pct": percent("member_baskets", "basket_count"),
    "self_checkout_basket_share_pct": percent("self_checkout_baskets", "basket_count"),
    "promo_basket_share_pct": percent("promo_period_baskets", "basket_count"),
}

BASKET_AVERAGES = {
    "average_basket_value_eur": rounded_ratio("sum(net_sales_eur)", "count(*)"),
    "average_units_per_basket": rounded_ratio("sum(total_units)", "count(*)"),
}

DISCOUNT_RATE = percent("discount_amount_eur", "pre_discount_sales_eur")
PRIVATE_LABEL_SHARE = percent("private_label_sales_eur", "net_sales_eur")

REFUND_METRICS = {
    "retained_sales_after_refunds_eur": to_money("net_sales_eur - refund_amount_eur"),
    "refund_rate_pct": percent("refund_amount_eur", "net_sales_eur"),
    "returned_unit_rate_pct": percent("returned_units", "units_sold"),
}

REFRESH_TIME = {"refreshed_at": "current_timestamp()"}


def totals(columns: Iterable[str]) -> dict[str, str]:
    return {column: total(column) for column in columns}


def date_parts(date_col: str) -> dict[str, str]:
    """Return the calendar column expressions for the marts. Weekday numbering starts at Sunday = 1."""
    return {
        **{
            f"calendar_{part}": f"extract({part} FROM {date_col})"
            for part in ("year", "quarter", "month", "week")
        },
        "weekday_number": f"dayofweek({date_col})",
        "weekday_name": weekday_name(date_col),
    }


def select_store_attributes(stores: DataFrame, *extra_columns: str) -> DataFrame:
    attributes = (
        f"{column} AS store_{column}"
        for column in ("city", "district", "region", "size_class")
    )
    return stores.selectExpr(
        "store_id", "store_sk", *attributes, "currency", *extra_columns
    )


def aggregate_basket_metrics(
    baskets: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute basket averages, median basket value and ``extra_aggs`` per group. Suited to a few large groups."""
    medians = lower_median(
        baskets, "median_basket_value_eur", of="net_sales_eur", within=by
    )
    key_aliases = {name: f"median_of_{name}" for name in by}
    join_condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in key_aliases.items())
    )
    aggregated = summarize(baskets, by, **extra_aggs, **BASKET_AVERAGES)
    return aggregated.join(
        medians.withColumnsRenamed(key_aliases), join_condition
    ).drop(*key_aliases.values())


def aggregate_return_metrics(
    returns: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    return summarize(
        returns,
        by,
        return_event_count="count(*)",
        returned_basket_count="count(DISTINCT original_basket_id)",
        returned_units="sum(return_quantity)",
        refund_amount_eur=total("refund_amount_eur"),
        average_days_to_return=rounded_ratio("sum(days_to_return)", "count(*)"),
        **extra_aggs,
    )


def join_metrics_to_dimension(
    dimension: DataFrame, join_key: str, *summaries: DataFrame
) -> DataFrame:
    """Left join metrics onto a dimension. For rows with no activity, counts and amounts default to 0, while
    dates, percentages and ``average_days_to_return`` stay null."""
    for summary in summaries:
        dimension = dimension.join(summary, join_key, "left")
    metric_columns = [
        column
        for summary in summaries
        for column in summary.columns
        if column != join_key
    ]
    nullable_suffixes = ("_date", "_pct", "average_days_to_return")
    return with_columns(
        fill_nulls_with_zero(
            dimension,
            [name for name in metric_columns if not name.endswith(nullable_suffixes)],
        ),
        **REFRESH_TIME,
    )
