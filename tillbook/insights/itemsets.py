"""Frequent itemset mining for market basket analysis."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame

from tillbook.operators.frames import summarize
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

MIN_SUPPORT, MIN_BASKETS = Fraction(1, 200), 5

_SCHEMA = (
    "itemset STRING, item_count INT, basket_count BIGINT, support DOUBLE, lift DOUBLE"
)


def mine_frequent_itemsets(
    sales: DataFrame,
    min_support: Fraction = MIN_SUPPORT,
    min_baskets: int = MIN_BASKETS,
) -> DataFrame:
    """Return the exact frequent itemsets of two or more products. ``sales`` needs one row per basket and product.

    A frequent itemset can contain only frequent products, and there are at most (mean basket size / support) of
    them. Filtering to those before ``collect_list`` bounds the array size even for very large baskets, and
    FP-growth then mines the baskets without enumerating their subsets.
    """
    spark = sales.sparkSession
    total_baskets = sales.select("basket_id").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    product_counts = summarize(sales, ["product_id"], holders="count(*)")
    frequent_products = materialize(
        product_counts.where(f"holders >= {min_count}"), "frequent-products"
    )

    filtered_sales = lookup(
        sales,
        frequent_products.select("product_id"),
        on=["product_id"],
        spread_by=["basket_id"],
        how="left_semi",
    )
    baskets = summarize(
        filtered_sales, ["basket_id"], items="collect_list(product_id)"
    ).where("size(items) > 1")
    baskets = materialize(baskets.select("items"), "baskets")
    candidate_count = baskets.count()
    if candidate_count < min_count:
        return spark.createDataFrame([], _SCHEMA)

    # FP-growth rounds its count threshold up, so subtracting 0.5 makes it exactly min_count.
    num_partitions = spark.sparkContext.defaultParallelism
    model = FPGrowth(
        minSupport=(min_count - 0.5) / candidate_count, numPartitions=num_partitions
    ).fit(baskets)
    exploded_itemsets = model.freqItemsets.where("size(items) > 1").selectExpr(
        "sort_array(items) AS items", "freq", "explode(items) AS product_id"
    )
    itemsets = summarize(
        exploded_itemsets.join(frequent_products, "product_id"),
        ["items", "freq"],
        holders="sort_array(collect_list(holders))",
    )
    support = f"freq / {total_baskets}"
    return itemsets.selectExpr(
        "array_join(items, '|') AS itemset",
        "size(items) AS item_count",
        "freq AS basket_count",
        f"{support} AS support",
        f"aggregate(holders, {support}, (lift, held) -> lift * {total_baskets} / held) AS lift",
    )
