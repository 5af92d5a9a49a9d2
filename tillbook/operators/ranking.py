"""Distributed ranks and running totals for groups too large to sort in one task."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import materialize

_SLICE = "order_slice"
_SORT_KEY_PATTERN = re.compile(r"(\w+)( DESC)?")


def running_totals(
    rows: DataFrame,
    /,
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    **amounts: str,
) -> DataFrame:
    """Add the running total of each amount within each group, including the current row.

    A window would sort a whole group in one task. Instead, rows are range-partitioned, running totals are
    computed per partition, and each group's sum from earlier partitions is added as an offset.
    ``order_by`` lists column names, optionally followed by DESC (nulls then sort last), and must break
    any ties that affect the result. An amount of ``1L`` gives row numbers; null amounts count as 0.
    """
    amounts = {name: f"coalesce({amount}, 0)" for name, amount in amounts.items()}
    ranges = rows.repartitionByRange(*within, *map(_parse_sort_key, order_by))
    # Range boundaries are sampled, so materialize to ensure both reads below see the same partitioning.
    partitioned = materialize(
        ranges.selectExpr("*", f"spark_partition_id() AS {_SLICE}"), "ranges"
    )

    window = (
        f"PARTITION BY {', '.join([_SLICE, *within])} ORDER BY {', '.join(order_by)}"
    )
    local_totals = {
        name: f"sum({amount}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        for name, amount in amounts.items()
    }

    offsets = _compute_range_offsets(partitioned, within, amounts)
    join_condition = " AND ".join(
        f"{column} <=> before_{column}" for column in (_SLICE, *within)
    )
    # Only a partition's first group can start in an earlier one, so at most one offset row per partition is broadcast.
    joined = with_columns(partitioned, **local_totals).join(
        F.broadcast(offsets), F.expr(join_condition), "left"
    )
    totals = (f"{name} + coalesce(before_{name}, 0) AS {name}" for name in amounts)
    return joined.selectExpr(*rows.columns, *totals)


def _compute_range_offsets(
    partitioned: DataFrame, within: Sequence[str], amounts: dict[str, str]
) -> DataFrame:
    """For each group and range partition, compute the group's totals over preceding partitions, if there are any."""
    subtotals = summarize(
        partitioned,
        [_SLICE, *within],
        **{name: f"sum({sql})" for name, sql in amounts.items()},
    )
    partition_clause = f"PARTITION BY {', '.join(within)}" if within else ""
    preceding_window = f"{partition_clause} ORDER BY {_SLICE} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = subtotals.selectExpr(
        *(f"{column} AS before_{column}" for column in (_SLICE, *within)),
        *(
            f"sum({name}) OVER ({preceding_window}) AS before_{name}"
            for name in amounts
        ),
    )
    return offsets.where(f"before_{next(iter(amounts))} IS NOT NULL")


def _parse_sort_key(key: str) -> Column:
    parsed = _SORT_KEY_PATTERN.fullmatch(key)
    if parsed is None:
        raise ValueError(f"Expected a column name with an optional DESC, not {key!r}")
    return F.desc(parsed[1]) if parsed[2] else F.asc(parsed[1])


def numbered(
    rows: DataFrame, name: str, *, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a row number within each group, starting at 1."""
    return running_totals(rows, order_by=order_by, within=within, **{name: "1L"})


def add_dense_rank(
    rows: DataFrame,
    name: str,
    *,
    highest: str,
    within: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Add a dense rank within each group, ordered by the ``highest`` column descending with nulls last.

    ``identity`` distinguishes tied rows and is used to salt the join when many rows share a rank.
    """
    keyed = materialize(
        with_columns(rows, rank_key=f"struct({', '.join([*within, highest])})"),
        "unranked",
    )
    distinct_values = keyed.select("rank_key", *within, highest).distinct()
    ranks = numbered(
        distinct_values, name, order_by=[f"{highest} DESC"], within=within
    ).select("rank_key", name)
    ranked = lookup(
        keyed, materialize(ranks, "ranks"), on=["rank_key"], spread_by=identity
    )
    return ranked.select(*rows.columns, name)


def lower_median(
    rows: DataFrame, name: str, *, of: str, within: Sequence[str]
) -> DataFrame:
    """Compute the exact lower median of a column with limited cardinality, such as an amount in cents.

    Building a histogram first distributes a large group across all tasks, whereas quantile sketches would all
    be merged in a single task.
    """
    partition_clause = f"PARTITION BY {', '.join(within)}"
    histogram = with_columns(
        summarize(rows, [*within, of], frequency="count(*)"),
        so_far=f"sum(frequency) OVER ({partition_clause} ORDER BY {of} ROWS UNBOUNDED PRECEDING)",
        in_all=f"sum(frequency) OVER ({partition_clause})",
    )
    return summarize(
        histogram.where("2 * so_far >= in_all"), within, **{name: f"min({of})"}
    )
