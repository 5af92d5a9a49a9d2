"""Helpers for applying named SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOTAL_LABEL = "(all)"


def alias_expressions(**expressions: str) -> list[Column]:
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def select_columns(rows: DataFrame, column_names: str) -> DataFrame:
    """Select the columns listed in a whitespace-separated string."""
    return rows.selectExpr(*column_names.split())


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection. All expressions are evaluated against the input columns."""
    columns = {**{name: None for name in rows.columns}, **expressions}
    return rows.selectExpr(
        *(f"{sql} AS `{name}`" if sql else f"`{name}`" for name, sql in columns.items())
    )


def summarize(
    rows: DataFrame, by: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute the named aggregates for each ``by`` group, or globally if ``by`` is empty."""
    return rows.groupBy(*by).agg(*alias_expressions(**aggregates))


def summarize_with_totals(
    rows: DataFrame, by: Sequence[str], totals: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Aggregate like ``summarize``, adding subtotals labelled '(all)' for every combination of ``totals`` columns."""
    if not totals:
        return summarize(rows, by, **aggregates)
    grouping_sets = [[column for column in by if column not in totals]]
    for column in totals:
        grouping_sets += [[*grouping_set, column] for grouping_set in grouping_sets]
    total_flags = {f"all_{column}": f"grouping({column}) = 1" for column in totals}
    grouped = rows.groupingSets(grouping_sets, *by).agg(
        *alias_expressions(**aggregates, **total_flags)
    )
    labels = {
        column: f"if(all_{column}, '{TOTAL_LABEL}', string({column}))"
        for column in totals
    }
    return with_columns(grouped, **labels).drop(*total_flags)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def merge_summaries(*frames: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have one row per ``by`` group, or a single row, and share no other columns.

    Equivalent to a null-safe full outer join, but needs only one shuffle for any number of DataFrames.
    """
    unioned = union_all(frames)
    return summarize(
        unioned,
        by,
        **{name: f"max(`{name}`)" for name in unioned.columns if name not in by},
    )


def count_rows(**frames: DataFrame) -> DataFrame:
    """Return a single row with the row count of each named DataFrame, all counted in one stage."""
    tagged = union_all(
        rows.selectExpr(f"{index} AS frame")
        for index, rows in enumerate(frames.values())
    )
    return summarize(
        tagged,
        **{name: f"count_if(frame = {index})" for index, name in enumerate(frames)},
    )


def count_rows_per_dataset(frames: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Return one row per ``dataset_name``, with the row count of each of its named DataFrames."""
    flattened = {
        f"{name}_{column}": rows
        for name, columns in frames.items()
        for column, rows in columns.items()
    }
    records = (
        {
            "dataset_name": f"'{name}'",
            **{column: f"{name}_{column}" for column in columns},
        }
        for name, columns in frames.items()
    )
    return unpivot(count_rows(**flattened), records)


def fill_nulls_with_zero(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    return with_columns(
        rows, **{column: f"coalesce({column}, 0)" for column in columns}
    )


def with_global_aggregates(
    rows: DataFrame, source: DataFrame, /, **aggregates: str
) -> DataFrame:
    """Add the named global aggregates of ``source`` to every row, using one scalar subquery."""
    global_aggregates = summarize(source, **aggregates).selectExpr("struct(*)").scalar()
    return rows.withColumn("overall", global_aggregates).select(
        *rows.columns, "overall.*"
    )


def route_rows(rows: DataFrame, /, **conditions: str) -> DataFrame:
    """Emit each row once per matching condition, with the condition's name as its ``destination``."""
    destinations = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return rows.selectExpr("*", f"explode(array({destinations})) AS destination").where(
        "isnotnull(destination)"
    )


def unpivot(
    rows: DataFrame, records: Iterable[Mapping[str, str]], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each row into one row per record. Each record maps output column names to SQL expressions."""
    structs = (
        ", ".join(f"'{name}', {value}" for name, value in record.items())
        for record in records
    )
    return rows.selectExpr(
        *keep,
        f"inline(array({', '.join(f'named_struct({fields})' for fields in structs)}))",
    )


def collect_distinct_values(rows: DataFrame, expression: str) -> list:
    """Collect the sorted distinct values of a low-cardinality expression, such as a month or a day."""
    return sorted(
        value for (value,) in rows.selectExpr(expression).distinct().collect()
    )
