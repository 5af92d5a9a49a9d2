"""Evaluate measures with arbitrary groupings and filters.

Each fact table is filtered and aggregated independently, and the results are combined only at the requested
grain, which avoids join fan-out between facts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.amounts import to_money
from tillbook.operators.frames import (
    TOTAL_LABEL,
    with_columns,
    alias_expressions,
    merge_summaries,
    union_all,
    summarize,
    summarize_with_totals,
    with_global_aggregates,
)
from tillbook.operators.joins import lookup
from tillbook.operators.ranking import add_dense_rank
from tillbook.reporting import star
from tillbook.reporting.headlines import dim_date
from tillbook.reporting.measures import (
    MEASURES,
    PREVIOUS_MONTH,
    BasketCount,
    Formula,
    OverPeriod,
    Rank,
    Sum,
    resolve_measure_dependencies,
)
from tillbook.warehouse import Warehouse


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``low`` to ``high``."""

    low: object
    high: object


@dataclass(frozen=True)
class _Selection:
    by: Sequence[str]
    where: Mapping[str, object]
    totals: Sequence[str]

    @property
    def attributes(self) -> list[str]:
        return list(dict.fromkeys([*self.by, *self.where]))

    def only(self, predicate: Callable[[str], bool]) -> _Selection:
        where = {
            name: filter_value
            for name, filter_value in self.where.items()
            if predicate(name)
        }
        return _Selection(
            list(filter(predicate, self.by)),
            where,
            list(filter(predicate, self.totals)),
        )

    def without(self, attribute: str | None) -> _Selection:
        return self.only(lambda name: name != attribute)

    def filter(self, rows: DataFrame) -> DataFrame:
        """Apply the filters, skipping attributes that are not columns of ``rows``."""
        for name, filter_value in self.where.items():
            if name not in rows.columns:
                continue
            if isinstance(filter_value, Between):
                rows = rows.where(
                    F.col(name).between(filter_value.low, filter_value.high)
                )
            else:
                values = (
                    list(filter_value)
                    if isinstance(filter_value, list | tuple | set)
                    else [filter_value]
                )
                rows = rows.where(
                    F.col(name).isin(values) | (F.isnull(name) & F.lit(None in values))
                )
        return rows


def evaluate_measures(
    warehouse: Warehouse,
    measures: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, object] | None = None,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the measures, returning one row per ``by`` group that has data for any of them.

    ``where`` maps attributes to a value, a list of values or a ``Between``. Each attribute in ``totals``
    is cast to string and gets subtotal rows labelled '(all)'. As on a dashboard, a fact ignores
    attributes that it does not have: refunds are the same for every hour of sale. Likewise, a measure that overrides an
    attribute ignores any grouping or filter on it: walk-in revenue is the same for every customer type.
    """
    selection = _Selection(list(by), dict(where or {}), list(totals))
    required_measures = resolve_measure_dependencies(measures)
    _validate_selection(selection)

    def get_measures(measure_type: type) -> dict:
        return {
            name: measure
            for name, measure in required_measures.items()
            if isinstance(measure, measure_type)
        }

    passes = _group_measures_by_pass(get_measures(Sum | BasketCount), selection)
    warehouse.ensure(*{fact.table for fact, _ in passes})
    summaries = [
        _aggregate(warehouse, fact, pass_measures, selection.without(overridden))
        for (fact, overridden), pass_measures in passes.items()
    ]
    if get_measures(OverPeriod):
        summaries.append(
            _aggregate_over_periods(warehouse, get_measures(OverPeriod), selection)
        )
    rows = with_columns(
        _combine_aggregates(summaries, selection.by),
        **{name: formula.sql for name, formula in get_measures(Formula).items()},
    )
    for name, rank in get_measures(Rank).items():
        rows = _add_rank(rows, name, rank, selection.by)
    return rows.select(*selection.by, *measures)


def _group_measures_by_pass(
    measures: Mapping[str, Sum | BasketCount], selection: _Selection
) -> dict[tuple[star.Fact, str | None], dict]:
    """Group measures into aggregation passes, keyed by their fact and the selected attribute that they override."""
    passes = defaultdict(dict)
    for name, measure in measures.items():
        passes[
            measure.fact,
            measure.overrides if measure.overrides in selection.attributes else None,
        ][name] = measure
        if measure.overrides in selection.by:
            # The measure repeats for every value of this attribute, so add a row count to find the values that have data.
            passes[measure.fact, None]["selected_rows"] = Sum(measure.fact, "1")
    return passes


def _validate_selection(selection: _Selection) -> None:
    unknown = [
        name
        for name in selection.attributes
        if not any(fact.knows(name) for fact in star.FACTS)
    ]
    if unknown:
        raise ValueError(f"Unknown attributes {unknown}")
    if not set(selection.totals) <= set(selection.by):
        raise ValueError("Totals can only be taken over attributes of the grouping.")


def _aggregate(
    warehouse: Warehouse,
    fact: star.Fact,
    measures: Mapping[str, Sum | BasketCount],
    selection: _Selection,
) -> DataFrame:
    """Aggregate a fact's measures at every grouping level, rolling totals up from the finest groups, not the raw rows.

    Amounts are summed directly into their groups, so only IDs are shuffled to count distinct baskets.
    """
    selection = selection.only(fact.knows)
    basket_measures = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, BasketCount)
    }
    additive_measures = {
        name: measure
        for name, measure in measures.items()
        if name not in basket_measures
    }
    sums = {
        name: to_money(f"sum({name})") if name.endswith("_eur") else f"sum({name})"
        for name in measures
    }
    # A basket can span categories and hours, so totals over those need the basket ID to avoid double counting.
    line_grain_totals = [
        name
        for name in selection.totals
        if basket_measures and name not in star.BASKET_GRAIN_ATTRIBUTES
    ]
    additive_totals = [
        name for name in selection.totals if name not in line_grain_totals
    ]

    partial_results = []
    if additive_measures:
        amount_sums = {name: sums[name] for name in additive_measures}
        rows = _slice_fact(warehouse, fact, additive_measures, selection, amount_sums)
        if line_grain_totals:
            rows = summarize_with_totals(
                summarize(rows, selection.by, **amount_sums),
                selection.by,
                line_grain_totals,
                **amount_sums,
            )
        partial_results.append(rows)
    if basket_measures:
        basket_flags = {name: f"max({name})" for name in basket_measures}
        rows = _slice_fact(warehouse, fact, basket_measures, selection, basket_flags)
        partial_results.append(
            summarize_with_totals(
                rows, [*selection.by, "basket_id"], line_grain_totals, **basket_flags
            )
        )
    groups = summarize(union_all(partial_results), selection.by, **sums)
    return (
        summarize_with_totals(groups, selection.by, additive_totals, **sums)
        if additive_totals
        else groups
    )


def _slice_fact(
    warehouse: Warehouse,
    fact: star.Fact,
    measures: Mapping[str, Sum | BasketCount],
    selection: _Selection,
    aggregates: Mapping[str, str],
) -> DataFrame:
    """Return the filtered fact rows with their grouping attributes and their contribution to each measure."""
    dimension_attributes = [
        name for name in selection.attributes if name not in fact.attributes
    ]
    dimensions = [
        dimension
        for dimension in fact.dimensions
        if any(name in dimension.attributes for name in dimension_attributes)
    ]
    fact_attributes = [
        name for name in selection.attributes if name in fact.attributes
    ] + [dimension.key for dimension in dimensions]
    grain = {name: fact.attributes[name] for name in fact_attributes}
    if any(isinstance(measure, BasketCount) for measure in measures.values()):
        grain["basket_id"] = "basket_id"
    measure_exprs = {
        name: f"if({measure.where}, {measure.amount if isinstance(measure, Sum) else 1}, NULL)"
        for name, measure in measures.items()
    }
    fact_rows = selection.filter(
        _push_down_date_filters(warehouse, fact, selection).select(
            *alias_expressions(**grain, **measure_exprs)
        )
    )
    if not dimensions:
        return fact_rows
    rows = summarize(fact_rows, list(grain), **aggregates)
    for dimension in dimensions:
        attribute_exprs = {
            name: dimension.attributes[name]
            for name in dimension_attributes
            if name in dimension.attributes
        }
        dimension_rows = dimension.table(warehouse).select(
            dimension.key, *alias_expressions(**attribute_exprs)
        )
        rows = lookup(
            rows,
            dimension_rows,
            on=[dimension.key],
            spread_by=list(grain),
            keys_from=fact_rows,
        )
    return selection.only(dimension_attributes.__contains__).filter(rows)


def _push_down_date_filters(
    warehouse: Warehouse, fact: star.Fact, selection: _Selection
) -> DataFrame:
    """Rewrite calendar filters as a date range to enable Parquet data skipping, which year or month filters cannot use."""
    date_selection = selection.only(star.CALENDAR_ATTRIBUTES.__contains__)
    if not date_selection.where:
        return fact.table(warehouse)
    start_date, end_date = (
        date_selection.filter(dim_date(warehouse))
        .selectExpr("min(calendar_date)", "max(calendar_date)")
        .first()
    )
    return fact.table(warehouse).where(
        F.col(fact.date_column).between(start_date, end_date)
    )


def _aggregate_over_periods(
    warehouse: Warehouse, measures: Mapping[str, OverPeriod], selection: _Selection
) -> DataFrame:
    """Compute relative-period totals using a bridge table that maps each calendar group to its contributing periods.

    The bridge is built from the date dimension alone, so a month without sales still gets its previous-month total.
    It uses month grain unless the selection requires day grain.
    """
    date_selection = selection.only(star.CALENDAR_ATTRIBUTES.__contains__)
    non_date_selection = selection.only(
        lambda name: name not in star.CALENDAR_ATTRIBUTES and star.SALES.knows(name)
    )
    time_grain = (
        "year_month"
        if star.MONTH_GRAIN_ATTRIBUTES.issuperset(date_selection.attributes)
        else "calendar_date"
    )
    days = with_columns(date_selection.filter(dim_date(warehouse)), day="calendar_date")
    bridge = union_all(
        _build_period_bridge(days, date_selection, measure.period).selectExpr(
            *date_selection.by,
            f"'{name}' AS measure",
            f"{star.SALES.attributes[time_grain]} AS period",
        )
        for name, measure in measures.items()
    ).distinct()
    base_measures = {
        measure.total: MEASURES[measure.total] for measure in measures.values()
    }
    period_totals = _aggregate(
        warehouse,
        star.SALES,
        base_measures,
        replace(non_date_selection, by=[*non_date_selection.by, time_grain]),
    )
    return summarize(
        period_totals.withColumnRenamed(time_grain, "period").join(bridge, "period"),
        [*non_date_selection.by, *date_selection.by],
        **{
            name: to_money(f"sum({measure.total}) FILTER (WHERE measure = '{name}')")
            for name, measure in measures.items()
        },
    )


def _build_period_bridge(
    days: DataFrame, date_selection: _Selection, period: str
) -> DataFrame:
    """Map each calendar group to every ``order_date`` in its period."""
    if period == PREVIOUS_MONTH:
        # The last day of a month also maps to the remaining days of the previous month, if that month is longer.
        groups = summarize_with_totals(
            days,
            [*date_selection.by, "day"],
            date_selection.totals,
            since="add_months(max(day), -1)",
        )
        period_dates = (
            "sequence(since, if(day = last_day(day), last_day(since), since))"
        )
    else:
        groups = summarize_with_totals(
            days, date_selection.by, date_selection.totals, day="max(day)"
        )
        period_dates = "sequence(trunc(day, 'YEAR'), day)"
    return groups.selectExpr(
        *date_selection.by, f"explode({period_dates}) AS order_date"
    )


def _combine_aggregates(summaries: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Merge the summaries at the full ``by`` grain, then join coarser ones, repeating their values across missing attributes."""
    full_grain = [summary for summary in summaries if set(by) <= set(summary.columns)]
    if not full_grain:
        raise ValueError(f"None of these measures can be grouped by all of {by}")
    rows = merge_summaries(*full_grain, by=by) if len(full_grain) > 1 else full_grain[0]
    for summary in summaries:
        join_keys = [name for name in by if name in summary.columns]
        measure_columns = [name for name in summary.columns if name not in join_keys]
        if len(join_keys) == len(by):
            continue
        if join_keys:
            # Struct fields compare null-safely, so groups with null keys, such as walk-in customers, still match.
            key = f"struct({', '.join(join_keys)}) AS shared_group"
            rows = rows.selectExpr("*", key).join(
                summary.selectExpr(key, *measure_columns), "shared_group", "left"
            )
            rows = rows.drop("shared_group")
        else:
            rows = with_global_aggregates(
                rows, summary, **{name: f"max({name})" for name in measure_columns}
            )
    return rows


def _add_rank(rows: DataFrame, name: str, rank: Rank, by: Sequence[str]) -> DataFrame:
    if rank.among not in by:
        raise ValueError(f"{name} needs {rank.among} in the grouping.")
    partition_columns = [
        *(attribute for attribute in by if attribute != rank.among),
        "is_total",
    ]
    rows = with_columns(rows, is_total=f"{rank.among} = '{TOTAL_LABEL}'")
    if rank.among == star.STORE.key:
        # The number of stores does not grow with sales volume, so they fit in a single window partition.
        window = (
            f"PARTITION BY {', '.join(partition_columns)} ORDER BY {rank.measure} DESC"
        )
        return with_columns(rows, **{name: f"bigint(dense_rank() OVER ({window}))"})
    return add_dense_rank(
        rows,
        name,
        highest=rank.measure,
        within=partition_columns,
        identity=[rank.among],
    )
