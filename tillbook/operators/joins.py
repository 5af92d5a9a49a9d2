"""Skew-aware joins of large DataFrames to lookup tables of any size that have few rows per key."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.frames import with_columns, summarize
from tillbook.operators.sizing import size_in_bytes
from tillbook.sources.parquet import BucketSpec
from tillbook.sources.scratch import materialize, materialize_in_buckets

# A key is hot if its rows would fill a task. The threshold is a frequency of 1 in N rows, with N clamped to these
# bounds, so the upper bound also caps the number of hot keys.
_HOT_KEY_ONE_IN_BOUNDS = (1000, 100_000)

# Maximum size of a broadcast Bloom filter in 64-bit words, with 4 to 16 keys per word.
_MOST_FILTER_WORDS = 1 << 21

# Approximate sample size for hot key detection, which bounds the cost of merging sketches.
_BYTES_TO_INSPECT = 256 << 20

# Wide rows are stored in runs of consecutive rows, a few runs per bucket, so a bucket's new columns fit in memory.
_ROWS_PER_RUN = 1 << 16
_RUNS_PER_BUCKET = 4

_SALT = "join_salt"
ROW_ADDRESS_COLUMNS = ("stored_run", "stored_place")


@dataclass(frozen=True)
class ConditionalLookup:
    """A lookup table with an additional SQL join ``condition``, such as a date range predicate."""

    table: DataFrame
    condition: str


@dataclass(frozen=True)
class SharedKeyLookup:
    """A lookup table whose join key repeats across adjacent input rows, such as the customer on a basket's lines.

    ``during`` names (date, start, end) columns: the input row's date must be in the lookup row's inclusive range.
    """

    table: DataFrame
    on: Sequence[str]
    during: tuple[str, str, str] | None = None

    @property
    def condition(self) -> str:
        return "{} BETWEEN {} AND {}".format(*self.during) if self.during else "true"


def fits_broadcast(table: DataFrame | ConditionalLookup) -> bool:
    """Whether the measured size of a stored table is within ``spark.sql.autoBroadcastJoinThreshold``."""
    rows = table.table if isinstance(table, ConditionalLookup) else table
    return size_in_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def materialize_for_size_estimate(table: DataFrame) -> DataFrame:
    """Materialize a filtered or aggregated table to measure its size, unless it is already known to fit a broadcast."""
    return table if fits_broadcast(table) else materialize(table, "lookup")


def lookup(
    rows: DataFrame,
    *tables: DataFrame | ConditionalLookup,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to each of ``tables`` on the same key, shuffling ``rows`` at most once.

    Tables within the broadcast threshold are broadcast. Otherwise each hot key, including the null key,
    is salted in proportion to its frequency, and only the lookup rows of those keys are replicated.
    The salt is a hash of ``spread_by``, so partitioning is deterministic across task retries.
    Hot keys are detected in ``keys_from``; pass the materialized table that ``rows`` derives from to
    avoid computing ``rows`` twice.
    """
    lookups = [
        (
            table
            if isinstance(table, ConditionalLookup)
            else ConditionalLookup(table, "true")
        )
        for table in tables
    ]
    broadcast_flags = [fits_broadcast(spec.table) for spec in lookups]
    salt_count = (
        None
        if all(broadcast_flags)
        else _estimate_salt_counts(rows if keys_from is None else keys_from, on)
    )
    if salt_count:
        rows = rows.selectExpr(
            "*", f"int(pmod(xxhash64({', '.join(spread_by)}), {salt_count})) AS {_SALT}"
        )
    for spec, can_broadcast in zip(lookups, broadcast_flags):
        if can_broadcast:
            rows = _join(rows, F.broadcast(spec.table), on, spec.condition, how)
        elif salt_count:
            replicated = spec.table.selectExpr(
                "*", f"explode(sequence(0, {salt_count} - 1)) AS {_SALT}"
            )
            rows = _join(rows, replicated, [*on, _SALT], spec.condition, how)
        else:
            rows = _join(rows, spec.table, on, spec.condition, how)
    return rows.drop(_SALT) if salt_count else rows


def sifted_lookup(
    rows: DataFrame,
    table: DataFrame,
    *,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a selective ``lookup`` on materialized inputs, using a broadcast or Bloom filter to avoid shuffling non-matches."""
    if fits_broadcast(table):
        return lookup(rows, table, on=on, spread_by=spread_by, how=how)
    candidates, unmatched = split_by_bloom_filter(rows, table.select(*on))
    joined = lookup(
        candidates, table, on=on, spread_by=spread_by, how=how, keys_from=rows
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def colocate_by_key(
    rows: DataFrame, part: str, *, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Repartition materialized rows by key and a new salt column ``part``, so grouping by both needs no further shuffle.

    Hot keys are split across partitions by a hash of ``spread_by``.
    """
    salted = rows.selectExpr(
        "*",
        f"pmod(xxhash64({', '.join(spread_by)}), {_estimate_salt_counts(rows, on) or 1}) AS {part}",
    )
    return salted.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *on, part
    )


def add_row_addresses(rows: DataFrame, row_count: int) -> tuple[DataFrame, BucketSpec]:
    """Return ``rows`` with ``ROW_ADDRESS_COLUMNS``, and the bucket spec ``apply_lookups`` needs for up to ``row_count`` rows."""
    spark, (run_col, offset_col) = rows.sparkSession, ROW_ADDRESS_COLUMNS
    addressed_rows = rows.selectExpr(
        "*", f"monotonically_increasing_id() AS {offset_col}"
    ).selectExpr(
        *rows.columns,
        f"{offset_col} div {_ROWS_PER_RUN} AS {run_col}",
        f"int({offset_col} % {_ROWS_PER_RUN}) AS {offset_col}",
    )
    num_buckets = max(
        row_count // (_ROWS_PER_RUN * _RUNS_PER_BUCKET),
        2 * spark.sparkContext.defaultParallelism,
    )
    return addressed_rows, BucketSpec(
        run_col,
        min(num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
    )


def apply_lookups(
    rows: DataFrame, *lookups: Callable[[DataFrame], DataFrame] | SharedKeyLookup
) -> DataFrame:
    """Enrich wide ``rows`` with the columns from each lookup, without shuffling them or separating adjacent rows.

    A lookup function returns each input row at most once, with additional columns. The rows must be addressed and
    bucketed; unless they were stored with ``add_row_addresses``, a copy is materialized. Only the address and a lookup's
    input columns are shuffled to its tables, and only the new columns are shuffled back to the bucket. These form the
    build side of a hash join, so the wide rows are neither sorted nor spilled. A ``SharedKeyLookup`` table is probed
    only once per distinct key in each run.
    """
    base_rows = rows.drop(*ROW_ADDRESS_COLUMNS)
    if not lookups:
        return base_rows
    if rows.columns == base_rows.columns:
        addressed_rows, bucket_spec = add_row_addresses(rows, rows.count())
        rows = materialize_in_buckets(addressed_rows, "wide-rows", bucket_spec)
    enriched = rows
    for lookup_step in lookups:
        if isinstance(lookup_step, SharedKeyLookup):
            enriched = _join_by_run(enriched, rows, lookup_step)
        else:
            enriched = enriched.join(
                lookup_step(rows).drop(*base_rows.columns).hint("shuffle_hash"),
                list(ROW_ADDRESS_COLUMNS),
                "left",
            )
    return enriched.drop(*ROW_ADDRESS_COLUMNS)


def _join_by_run(
    rows: DataFrame, bucketed_rows: DataFrame, spec: SharedKeyLookup
) -> DataFrame:
    """Left join ``rows`` to the lookup rows needed by each run of ``bucketed_rows``.

    The lookup key is wrapped in a struct. Otherwise Spark would reuse its partitioning and shuffle the wide rows to match.
    """
    key = f"struct({', '.join(spec.on)})"
    lookup_rows = (
        with_columns(_get_lookup_rows_per_run(bucketed_rows, spec), shared_key=key)
        .drop(*spec.on)
        .hint("shuffle_hash")
    )
    condition = f"shared_key = {key}"
    if spec.during:
        condition += f" AND day_block = shiftright(unix_date({spec.during[0]}), 6) AND {spec.condition}"
    return _join(rows, lookup_rows, ROW_ADDRESS_COLUMNS[:1], condition, "left").drop(
        "shared_key", "day_block"
    )


def _get_lookup_rows_per_run(
    bucketed_rows: DataFrame, spec: SharedKeyLookup
) -> DataFrame:
    """Return the matching lookup rows for each run. Keys are deduplicated per run, which avoids join skew."""
    keys = [ROW_ADDRESS_COLUMNS[0], *spec.on]
    if spec.during is None:
        return bucketed_rows.select(*keys).distinct().join(spec.table, list(spec.on))
    # Encode dates as one bitmap per 64-day block, and return only the periods that contain at least one of them.
    day, start, end = (f"unix_date({name})" for name in spec.during)
    blocks = with_columns(bucketed_rows, day_block=f"shiftright({day}, 6)")
    date_bitmaps = summarize(
        blocks, [*keys, "day_block"], day_bits=f"bit_or(shiftleft(1L, {day} & 63))"
    )
    first_bit = f"greatest({start} - day_block * 64, 0)"
    last_bit = f"least({end} - day_block * 64, 63)"
    overlaps_block = (
        f"day_block BETWEEN shiftright({start}, 6) AND shiftright({end}, 6)"
    )
    contains_date = f"(day_bits & shiftleft(-1L, {first_bit}) & shiftrightunsigned(-1L, 63 - {last_bit})) != 0"
    return _join(
        date_bitmaps,
        spec.table,
        spec.on,
        f"{overlaps_block} AND {contains_date}",
        "inner",
    ).drop("day_bits")


def all_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    keys_from: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Hot keys are salted on each side, so each pair of left and right salts can be joined in a separate task.
    ``keys_from`` gives the materialized tables used to detect each side's hot keys.
    """
    task_counts = [
        _estimate_salt_counts(side, on) or "1" for side in keys_from or (left, right)
    ]
    if task_counts == ["1", "1"]:
        return left.join(right, list(on))
    salt_counts = [
        f"int(if({other_tasks} > 1, ceil(sqrt({tasks})), {tasks}))"
        for tasks, other_tasks in (task_counts, task_counts[::-1])
    ]
    salt_columns = [f"{_SALT}_left", f"{_SALT}_right"]
    left, right = (
        side.selectExpr(
            "*",
            f"int(pmod(xxhash64(*), {salt_counts[index]})) AS {salt_columns[index]}",
            f"explode(sequence(0, {salt_counts[1 - index]} - 1)) AS {salt_columns[1 - index]}",
        )
        for index, side in enumerate((left, right))
    )
    return left.join(right, [*on, *salt_columns]).drop(*salt_columns)


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches of the materialized ``keys`` and definite non-matches.

    Uses a broadcast Bloom filter, which supports far more keys than broadcasting the keys themselves. If there
    are too many keys for the filter, or broadcasts are disabled, every row is treated as a possible match.
    """
    key_count = keys.count()
    if (
        key_count > 16 * _MOST_FILTER_WORDS
        or _get_sql_conf(keys).autoBroadcastJoinThreshold() < 0
    ):
        return rows, rows.where("false")
    key_hash = f"xxhash64({', '.join(keys.columns)})"
    word_index = (
        f"pmod({key_hash} >> 18, {min(key_count // 4 + 1, _MOST_FILTER_WORDS)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int({key_hash} >> {shift} & 63))" for shift in (0, 6, 12)
    )
    bloom = keys.groupBy(F.expr(f"{word_index} AS filter_word")).agg(
        F.expr(f"bit_or({bitmask}) AS filter_bits")
    )
    may_match = F.expr(f"filter_word = {word_index} AND ({bitmask}) & ~filter_bits = 0")
    return rows.join(F.broadcast(bloom), may_match, "left_semi"), rows.join(
        F.broadcast(bloom), may_match, "left_anti"
    )


def _join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], condition: str, how: str
) -> DataFrame:
    if condition == "true":
        return rows.join(table, list(keys), how)
    key_aliases = {key: f"matched_{key}" for key in keys}
    key_condition = " AND ".join(
        f"{key} = {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        F.expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined.drop(*key_aliases.values())


def _estimate_salt_counts(rows: DataFrame, on: Sequence[str]) -> str | None:
    """Return a SQL expression for the number of salts a row's key needs, or None if there are no hot keys.

    Hot keys are detected in one shuffle-free pass with a frequent-items sketch. Estimation error only affects
    partition balance, never the join result.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    size, (min_top_k, max_top_k) = size_in_bytes(rows), _HOT_KEY_ONE_IN_BOUNDS
    top_k = min(
        max(size // _get_sql_conf(rows).filesMaxPartitionBytes(), min_top_k), max_top_k
    )
    sample = (
        rows
        if size <= _BYTES_TO_INSPECT
        else rows.select(*on).sample(_BYTES_TO_INSPECT / size, seed=0)
    )
    row_count, frequent_items = sample.selectExpr(
        "count(*)", f"approx_top_k({key_hash}, {top_k}, {10 * top_k})"
    ).first()
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys_by_salt_count = defaultdict(list)
    for item, count in frequent_items:
        if count * top_k >= row_count and 4 * num_partitions * count > row_count:
            keys_by_salt_count[-(-4 * num_partitions * count // row_count)].append(
                f"{item}L"
            )
    cases = " ".join(
        f"WHEN {key_hash} IN ({', '.join(items)}) THEN {salt_count}"
        for salt_count, items in keys_by_salt_count.items()
    )
    return f"CASE {cases} ELSE 1 END" if cases else None
