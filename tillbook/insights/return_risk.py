"""Return risk model for sales lines, trained on sales old enough for their return outcome to be known."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tillbook.operators.frames import with_columns, summarize, with_global_aggregates
from tillbook.sources.scratch import materialize

# Ages in days before the latest sale. More recent lines can still be returned, so their label is unknown.
TRAINING_AGE, SCORING_AGE = 120, 30

# Features available at the time of sale. All have low cardinality, so lines aggregate into few distinct examples.
_FEATURES = {
    "in_category": "category",
    "in_subcategory": "concat_ws('/', category, subcategory)",
    "is_discounted": "discount_pct > 0",
    "discount_band": "string(ceil(discount_pct / 25))",
    "price_band": "string(floor(log2(unit_price_eur)))",
    "is_own_brand": "is_private_label",
    "bought_by": "customer_type",
}


def score_return_risk(sales_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    """Return lines aged between ``SCORING_AGE`` and ``TRAINING_AGE``, with their label and ``return_probability``.

    The logistic regression is fitted on distinct examples weighted by count. This gives the same model as
    fitting on individual lines, but scans them once instead of once per iteration.
    """
    returned_df = returns_df.selectExpr(
        "original_basket_id AS basket_id", "product_id", "true AS came_back"
    ).distinct()
    dated_sales_df = with_global_aggregates(
        sales_df, sales_df, latest_day="max(order_date)"
    )
    features_df = with_columns(
        dated_sales_df.join(returned_df, ["basket_id", "product_id"], "left"),
        age="datediff(latest_day, order_date)",
        was_returned="isnotnull(came_back)",
        **_FEATURES,
    )
    scoring_df = features_df.where(f"age >= {SCORING_AGE} AND age < {TRAINING_AGE}")
    train_df = summarize(
        features_df.where(f"age >= {TRAINING_AGE}"),
        [*_FEATURES, "was_returned"],
        weight="count(*)",
    )
    train_df = materialize(
        with_columns(train_df, label="double(was_returned)"), "return-cases"
    )
    if train_df.where("was_returned").isEmpty():
        return with_columns(scoring_df, return_probability="0.0D")

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 12
    )
    model = LogisticRegression(
        weightCol="weight", regParam=0.002, maxIter=30, tol=1e-4
    ).fit(hasher.transform(train_df))
    return model.transform(hasher.transform(scoring_df)).withColumn(
        "return_probability", vector_to_array("probability")[1]
    )
