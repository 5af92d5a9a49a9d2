"""Deduplicated till lines, and the keys whose lines fail the consistency rules."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillbook.bronze import feeds
from tillbook.bronze.feed_rules import RETRY_FLAG
from tillbook.operators.copies import (
    deduplicate_mostly_unique,
    conflicting_rows,
    split_duplicate_candidates,
)
from tillbook.operators.frames import with_columns, union_all, summarize
from tillbook.operators.joins import (
    ROW_ADDRESS_COLUMNS,
    materialize_for_size_estimate,
    sifted_lookup,
)
from tillbook.silver.indexes import LINE_KEYS
from tillbook.sources.scratch import materialize
from tillbook.warehouse import Dataset, Warehouse, dataset, declare_routed_datasets

PAYLOAD_COLUMNS = feeds.TILL_LINES.payload

# Among exact duplicates, prefer the row without the retry flag, then the earliest.
DEDUP_ORDER = (
    f"contains(data_quality_flag, '{RETRY_FLAG}')",
    "ingestion_date",
    "source_file",
    "batch_id",
    "data_quality_flag",
)

# Enough to locate a line's Bronze row, which holds the remaining lineage metadata.
LINEAGE_COLUMNS = ("fingerprint", "source_file", "source_file_path", "ingested_at")
LINE_COLUMNS = (*feeds.TILL_LINES.typed_columns, "warning_codes", *LINEAGE_COLUMNS)


def _deduplicate_all_lines(accepted: DataFrame) -> DataFrame:
    return deduplicate_mostly_unique(
        accepted.selectExpr(*LINE_COLUMNS), "record_hash", PAYLOAD_COLUMNS, DEDUP_ORDER
    )


# One row per record hash, flagged ``has_conflict`` if the hash has multiple distinct payloads. Nearly all rows
# are read directly from Bronze's monthly partitions.
collapsed_lines = LINE_KEYS.indexed_dataset(
    "collapsed_lines", _deduplicate_all_lines, wide=True
)


def drop_conflicts(deduplicated: DataFrame) -> DataFrame:
    return deduplicated.where("NOT has_conflict").drop("has_conflict")


def get_hash_conflicts(accepted: DataFrame, deduplicated: DataFrame) -> DataFrame:
    conflicts = conflicting_rows(
        accepted, deduplicated, "record_hash", PAYLOAD_COLUMNS, feeds.ROW_NUMBER
    )
    return with_columns(
        conflicts, review_reason="'RECORD_HASH_REUSED_WITH_DIFFERENT_PAYLOAD'"
    )


@dataset("silver", scope="feeds")
def hash_conflict_review(warehouse: Warehouse) -> DataFrame:
    return get_hash_conflicts(feeds.transactions(warehouse), collapsed_lines(warehouse))


@dataclass(frozen=True)
class ConsistencyRule:
    """A rule requiring all lines with the same ``key`` to have identical values in the ``context`` columns."""

    name: str
    key: Sequence[str]
    context: Sequence[str]
    reason: str

    def violations(self, lines: DataFrame) -> DataFrame:
        """Return the keys with more than one distinct context, along with their context counts."""
        contexts = lines.select(*self.key, *self.context)
        if "record_hash" not in self.context:
            contexts = contexts.distinct()
        return summarize(contexts, self.key, contexts="count(*)").where("contexts > 1")

    def evidence(self, lines: DataFrame, violations: DataFrame) -> DataFrame:
        """Return one row per violating key and context, which keeps row size bounded for large conflicts."""
        violating_keys = violations.select(*self.key)
        violating_lines = sifted_lookup(
            lines,
            violating_keys,
            on=self.key,
            spread_by=["record_hash"],
            how="left_semi",
        )
        return summarize(
            violating_lines,
            [*self.key, *self.context],
            line_count="count(*)",
            review_reason=f"'{self.reason}'",
        )


_VISIT_COLUMNS = (
    "store_id",
    "order_date",
    "customer_id",
    "source_system",
    "order_status",
    "pos_terminal_id",
)
_PAYMENT_COLUMNS = (
    "payment_type",
    "membership_active",
    "coupon_applied",
    "coupon_code",
)

CONSISTENCY_RULES = (
    ConsistencyRule(
        "transactions",
        ["transaction_id"],
        ["basket_id", *_VISIT_COLUMNS, *_PAYMENT_COLUMNS],
        "TRANSACTION_ID_CONTEXT_CONFLICT",
    ),
    ConsistencyRule(
        "baskets",
        ["basket_id"],
        ["transaction_id", *_VISIT_COLUMNS],
        "BASKET_ID_CONTEXT_CONFLICT",
    ),
    ConsistencyRule(
        "basket_products",
        ["basket_id", "product_id"],
        ["record_hash"],
        "DUPLICATE_PRODUCT_LINE_WITHIN_BASKET",
    ),
)


def _reduce_within_runs(
    lines: DataFrame, context_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return each stored run's distinct contexts (no shuffle needed) and the lines of baskets that may repeat a product.

    A basket with a single context in a single run can be checked for duplicate products within that run.
    """
    run_column = ROW_ADDRESS_COLUMNS[0]
    contexts = materialize(
        lines.select(run_column, *context_columns).distinct(), "contexts", compact=True
    )
    duplicate_candidates, _ = split_duplicate_candidates(contexts, "basket_id")
    repeated_products = summarize(
        lines, [run_column, "basket_id", "product_id"], line_count="count(*)"
    ).where("line_count > 1")
    candidate_baskets = materialize(
        union_all([duplicate_candidates, repeated_products])
        .select("basket_id")
        .distinct(),
        "doubtful-baskets",
    )
    return contexts, sifted_lookup(
        lines,
        candidate_baskets,
        on=["basket_id"],
        spread_by=ROW_ADDRESS_COLUMNS,
        how="left_semi",
    )


def _route_violations(warehouse: Warehouse) -> DataFrame:
    """Find the keys that violate each consistency rule and tag them with their destination.

    The transaction context includes the basket context, so both id rules share one set of distinct contexts.
    A key that occurs only once cannot violate a rule, so only duplicate candidates are checked.
    """
    collapsed_lines.ensure(warehouse)
    lines = drop_conflicts(collapsed_lines.table(warehouse).read_as_laid_out())
    context_columns = [*CONSISTENCY_RULES[0].key, *CONSISTENCY_RULES[0].context]
    if ROW_ADDRESS_COLUMNS[0] in lines.columns:
        contexts, lines = _reduce_within_runs(lines, context_columns)
    else:
        contexts = materialize_for_size_estimate(
            lines.select(*context_columns).distinct()
        )
    return union_all(
        with_columns(
            rule.violations(split_duplicate_candidates(df, *rule.key)[0]),
            destination=f"'disputed_{rule.name}'",
        )
        for rule, df in zip(CONSISTENCY_RULES, (contexts, contexts, lines))
    )


disputed_keys = declare_routed_datasets(
    "silver",
    _route_violations,
    scope="feeds",
    **{f"disputed_{rule.name}": [*rule.key, "contexts"] for rule in CONSISTENCY_RULES},
)


def _make_review_dataset(
    rule: ConsistencyRule, violations: Dataset, name: str
) -> Dataset:
    def build_review(warehouse: Warehouse) -> DataFrame:
        return rule.evidence(
            drop_conflicts(collapsed_lines(warehouse)), violations(warehouse)
        )

    return dataset("silver", name=name, scope="feeds")(build_review)


transaction_conflict_review, basket_conflict_review, repeated_product_review = map(
    _make_review_dataset,
    CONSISTENCY_RULES,
    disputed_keys,
    (
        "transaction_conflict_review",
        "basket_conflict_review",
        "repeated_product_review",
    ),
)
