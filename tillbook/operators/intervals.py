"""Operations on inclusive date intervals per key, without self-joins.

Rows are first aggregated to their distinct dates, so window partition size depends on the date range
rather than the number of rows per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillbook.operators.frames import with_columns, union_all, summarize


def summarize_intervals(
    rows: DataFrame, key: str, start: str, end: str, /, **aggregates: str
) -> DataFrame:
    """Aggregate to one row per key and distinct interval, and flag overlaps.

    ``span_rows`` is the interval's row count and ``previous_end`` is the end of the key's previous interval
    in (start, end) order. ``overlaps`` is true if it shares a day with any other row of the key: an earlier
    interval that is still open, the next interval, or a row with identical dates.
    """
    window = f"PARTITION BY {key} ORDER BY {start}, {end}"
    max_previous_end = (
        f"max({end}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    next_start = f"lead({start}) OVER ({window})"
    return with_columns(
        summarize(rows, [key, start, end], span_rows="count(*)", **aggregates),
        previous_end=f"lag({end}) OVER ({window})",
        overlaps=f"coalesce(span_rows > 1 OR {max_previous_end} >= {start} OR {next_start} <= {end}, false)",
    )


def build_timeline(
    intervals: DataFrame,
    key: str,
    start: str,
    end: str,
    value: str,
    probe_dates: DataFrame | None = None,
) -> DataFrame:
    """Compute each key's interval state for every ``day`` on which it changes or that is in ``probe_dates``.

    ``opened`` counts the intervals starting that day, ``open_count`` counts those covering it, and ``open_total``
    sums their ``value``. ``latest`` is the (start, end, value) of the most recently started interval, with ties broken
    by later end, then higher value. ``probe_dates`` has the key and a ``day``; those days are flagged ``is_probe``.
    """
    events = [
        intervals.selectExpr(
            key,
            f"inline(array("
            f"named_struct('day', {start}, 'step', 1, 'started', struct({start}, {end}, {value})), "
            f"named_struct('day', date_add({end}, 1), 'step', -1, 'started', NULL)))",
            f"{value} AS amount",
            "false AS is_probe",
        )
    ]
    if probe_dates is not None:
        events.append(
            probe_dates.select(key, "day")
            .distinct()
            .selectExpr("*", "true AS is_probe")
        )
    daily_changes = summarize(
        union_all(events),
        [key, "day"],
        is_probe="bool_or(is_probe)",
        opened="count_if(step = 1)",
        step="coalesce(sum(step), 0)",
        amount="sum(step * amount)",
        started="max(started)",
    )
    running_window = f"OVER (PARTITION BY {key} ORDER BY day ROWS UNBOUNDED PRECEDING)"
    return daily_changes.selectExpr(
        key,
        "day",
        "is_probe",
        "opened",
        f"sum(step) {running_window} AS open_count",
        f"sum(amount) {running_window} AS open_total",
        f"max(started) {running_window} AS latest",
    )


def count_overlapping_pairs(
    intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Return a single row with ``overlapping_pairs``, counting each pair on the day its later interval starts."""
    timeline = build_timeline(
        intervals.selectExpr(key, start, end, "0 AS weight"), key, start, end, "weight"
    )
    new_pairs = "opened * (open_count - opened) + opened * (opened - 1) div 2"
    return summarize(timeline, overlapping_pairs=f"coalesce(sum({new_pairs}), 0)")
