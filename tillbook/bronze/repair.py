"""Repair quarantined feed rows from their stored raw records and replay them through Bronze.

A repair only rewrites values that Bronze could not parse, either by normalizing their format or by
deriving them from the row's other columns or source file name. Values are never guessed, so rows with
possibly misaligned fields or a source error flag stay in quarantine. Repairs that conflict with an accepted
row also stay in quarantine, because Silver would otherwise retract the accepted row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillbook.bronze.feed_rules import PROMO_WEEK_PATTERN
from tillbook.bronze.feeds import RETURN_EVENTS, ROW_NUMBER, TILL_LINES, Feed
from tillbook.config import Parameters
from tillbook.functions.calendar import is_promo_day, promo_week_id
from tillbook.functions.parsing import BOOL, DATE, INT, matches
from tillbook.functions.rules import literal
from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup, materialize_for_size_estimate
from tillbook.sources.layouts import (
    AMOUNT,
    CODES,
    PERCENTAGE,
    PRICE,
    RESCUED,
    TRANSACTIONS,
    Layout,
    batch_id_expr,
    file_date_expr,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.warehouse import Warehouse

REPAIRED = "REPAIRED"
UNREPAIRABLE = "UNREPAIRABLE"
REPAIR_CONFLICT_CODE = "ERR:REPAIR_CONTRADICTS_ACCEPTED_ROW"


def _replace_full_match(expr: str, pattern: str, replacement: str) -> str:
    """Return SQL that applies ``replacement`` if ``expr`` fully matches ``pattern``, and is null otherwise."""
    return f"if({matches(expr, pattern)}, regexp_replace({expr}, r'^{pattern}$', '{replacement}'), NULL)"


def _normalize_format(layout: Layout, column: str) -> str | None:
    """Return SQL that normalizes a value from a known alternative format, and is null for other values.

    Return ``None`` if the column has no alternative formats.
    """
    trimmed_expr = f"trim({column})"
    column_type = layout.kinds[column]
    if column in CODES:
        map_entries = ", ".join(
            f"{literal(code.lower())}, {literal(code)}" for code in CODES[column]
        )
        return f"nullif(try_element_at(map({map_entries}), lower(translate({trimmed_expr}, ' -', '__'))), {trimmed_expr})"
    if column_type in (PRICE, PERCENTAGE, AMOUNT):
        decimal_expr = _replace_full_match(
            trimmed_expr,
            "(?:€|EUR)? ?([+-]?[0-9]+)[.,]([0-9]{1,2}) ?(?:€|EUR)?",
            "$1.$2",
        )
        return f"if(isnull({layout.value(column)}), {decimal_expr}, NULL)"
    return {
        DATE: _replace_full_match(
            trimmed_expr, "([0-9]{2})[.]([0-9]{2})[.]([0-9]{4})", "$3-$2-$1"
        ),
        INT: _replace_full_match(trimmed_expr, "([+-]?[0-9]+)[.,]0{1,2}", "$1"),
        BOOL: f"try_element_at(map('yes', 'true', 'y', 'true', 'no', 'false', 'n', 'false'), lower({trimmed_expr}))",
    }.get(column_type)


def _line_derivation_rules() -> dict[str, tuple[str, str]]:
    """Map each derivable transaction column to a (condition, replacement) pair of SQL expressions."""
    parsed_value = TRANSACTIONS.value
    order_date_expr = parsed_value("order_date")
    return {
        "batch_id": ("coalesce(trim(batch_id), '') = ''", batch_id_expr("source_file")),
        "ingestion_date": (
            f"isnull({parsed_value('ingestion_date')})",
            f"string({file_date_expr('source_file')})",
        ),
        "promo_week_id": (
            f"{matches('trim(promo_week_id)', PROMO_WEEK_PATTERN)} IS NOT TRUE AND isnotnull({order_date_expr})",
            promo_week_id(order_date_expr),
        ),
        "is_promo_period": (
            f"isnull({parsed_value('is_promo_period')})",
            f"string({is_promo_day(order_date_expr)})",
        ),
        "is_self_checkout": (
            f"isnull({parsed_value('is_self_checkout')})",
            "CASE trim(terminal_type) WHEN 'SELF_CHECKOUT' THEN 'true' WHEN 'CASHIER' THEN 'false' END",
        ),
    }


def apply_repairs(raw: DataFrame, layout: Layout) -> DataFrame:
    """Normalize formats in unparsed rows and, for transactions, derive missing or invalid values."""
    format_exprs = {
        column: _normalize_format(layout, column) for column in layout.columns
    }
    normalized_df = with_columns(
        raw,
        **{
            column: f"coalesce({expr}, {column})"
            for column, expr in format_exprs.items()
            if expr
        },
    )
    if layout is not TRANSACTIONS:
        return normalized_df
    derived_exprs = {
        column: f"if({condition}, coalesce({expr}, {column}), {column})"
        for column, (condition, expr) in _line_derivation_rules().items()
    }
    return with_columns(normalized_df, **derived_exprs)


def attempt_repairs(
    quarantined_df: DataFrame,
    accepted_df: DataFrame,
    feed: Feed,
    parameters: Parameters,
) -> DataFrame:
    """Repair and revalidate each distinct quarantined row, returning its outcome and repaired raw values."""
    layout = feed.layout
    deduplicated_df = summarize(
        quarantined_df,
        ["fingerprint", "source_file", "raw_record_json", RESCUED],
        copies="count(*)",
    )
    original_df = deduplicated_df.selectExpr(
        "fingerprint AS quarantined_fingerprint",
        f"from_json(raw_record_json, '{layout.text_schema()}') AS before",
        "source_file",
        RESCUED,
    ).selectExpr("*", "before.*")
    repaired_df = with_columns(
        apply_repairs(original_df, layout), after=layout.original
    )
    changed_columns_sql = ", ".join(
        f"if(before.{name} <=> after.{name}, NULL, '{name}')" for name in layout.columns
    )
    validated_df = feed.judge(repaired_df, parameters).selectExpr(
        "quarantined_fingerprint",
        "quarantine_reasons",
        "fingerprint",
        "after",
        "source_file",
        feed.key,
        f"concat_ws('|', {changed_columns_sql}) AS repaired_columns",
        f"{feed.payload} AS payload",
    )
    return _flag_conflicting_repairs(
        materialize(validated_df, "repairs"), accepted_df, feed
    ).selectExpr(
        "quarantined_fingerprint AS fingerprint",
        f"if(quarantine_reasons = '', '{REPAIRED}', '{UNREPAIRABLE}') AS outcome",
        "repaired_columns",
        "quarantine_reasons AS remaining_reasons",
        "if(quarantine_reasons = '', fingerprint, NULL) AS replayed_fingerprint",
        "if(quarantine_reasons = '', after, NULL) AS repaired_row",
        "source_file",
        "current_timestamp() AS attempted_at",
    )


def _flag_conflicting_repairs(
    validated_df: DataFrame, accepted_df: DataFrame, feed: Feed
) -> DataFrame:
    """Set a quarantine reason on valid rows whose ``payload`` differs from any accepted row with the same key."""
    keys_df = materialize_for_size_estimate(
        validated_df.where("quarantine_reasons = ''").select(feed.key).distinct()
    )
    matched_df = lookup(
        accepted_df, keys_df, on=[feed.key], spread_by=[ROW_NUMBER], how="left_semi"
    )
    payload_bounds_df = summarize(
        with_columns(matched_df, payload=feed.payload),
        [feed.key],
        lowest="min(payload)",
        highest="max(payload)",
    )
    joined_df = lookup(
        validated_df,
        materialize_for_size_estimate(payload_bounds_df),
        on=[feed.key],
        spread_by=["quarantined_fingerprint"],
    )
    conflict_condition = (
        "quarantine_reasons = '' AND (payload != lowest OR payload != highest)"
    )
    return with_columns(
        joined_df,
        quarantine_reasons=f"if({conflict_condition}, '{REPAIR_CONFLICT_CODE}', quarantine_reasons)",
    )


def _repair_log(warehouse: Warehouse, feed: Feed) -> Table:
    return warehouse.table("bronze", f"{feed.name}_repair_log")


def _repair_feed(feed: Feed, warehouse: Warehouse) -> None:
    """Repair the feed's pending quarantined rows and write them as a batch for replay.

    Outcomes are logged first and the batch is built from the log, so a failure between the two steps
    neither loses nor duplicates a repair.
    """
    repair_log = _repair_log(warehouse, feed)
    attempt = repair_log.tag("attempt", 0)
    pending_df = feed.quarantine(warehouse)
    if attempt:
        _write_repair_batch(warehouse, feed, attempt)
        attempted_df = repair_log.read().select("fingerprint")
        pending_df = lookup(
            pending_df,
            attempted_df,
            on=["fingerprint"],
            spread_by=[ROW_NUMBER],
            how="left_anti",
        )
    if not attempt or not pending_df.isEmpty():
        attempt += 1
        outcomes_df = attempt_repairs(
            pending_df, feed.accepted(warehouse), feed, warehouse.parameters
        )
        repair_log.append(
            outcomes_df, partition_by=str(attempt), tags={"attempt": attempt}
        )
        _write_repair_batch(warehouse, feed, attempt)


def _write_repair_batch(warehouse: Warehouse, feed: Feed, attempt: int) -> None:
    batch_location = warehouse.repairs(feed.layout) / f"attempt-{attempt}"
    if not batch_location.exists():
        repaired_df = (
            _repair_log(warehouse, feed)
            .read([str(attempt)])
            .where(f"outcome = '{REPAIRED}'")
        )
        quarantined_df = feed.quarantine.stored(warehouse).select(
            "fingerprint", ROW_NUMBER
        )
        replay_df = lookup(
            quarantined_df,
            repaired_df,
            on=["fingerprint"],
            spread_by=[ROW_NUMBER],
            how="inner",
        )
        staging_location = warehouse.location.new_draft()
        replay_df.selectExpr("repaired_row.*", "source_file").write.parquet(
            staging_location.uri
        )
        staging_location.move_to(batch_location)


def _replay_feed(feed: Feed, warehouse: Warehouse) -> None:
    """Load repaired rows into Bronze, and only then update their status in the quarantine table."""
    feed.accepted.ensure(warehouse)
    quarantine_table = feed.quarantine.table(warehouse)
    attempt = _repair_log(warehouse, feed).tag("attempt")
    if quarantine_table.tag("attempt") != attempt:
        updated_df = quarantine_with_status(warehouse, feed).select(
            quarantine_table.schema().names
        )
        quarantine_table.write(updated_df, tags={"attempt": attempt})


def repair_and_replay(
    warehouse: Warehouse, feeds: Sequence[Feed] = (TILL_LINES, RETURN_EVENTS)
) -> None:
    """Repair quarantined rows not yet attempted, stream successful repairs into Bronze, and update the statuses.

    Duplicates are replayed too, since Bronze does not deduplicate. Silver and Gold load the rows at the next refresh.
    """
    warehouse.together(*(partial(_repair_feed, feed) for feed in feeds))
    warehouse.reopen().together(*(partial(_replay_feed, feed) for feed in feeds))


def quarantine_with_status(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the feed's quarantined rows with their current ``repair_status`` and repair details."""
    repair_log_df = (
        _repair_log(warehouse, feed).read().drop("source_file", "repaired_row")
    )
    joined_df = lookup(
        feed.quarantine.stored(warehouse),
        repair_log_df,
        on=["fingerprint"],
        spread_by=[ROW_NUMBER],
    )
    return with_columns(
        joined_df, repair_status="coalesce(outcome, repair_status)"
    ).drop("outcome")
