"""Test the operators against brute force on skewed random data, where one key has about a third of the rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby
from statistics import median_low

import pytest

from tests.comparison import LARGE_DATA_CONF, to_multiset, settings
from tillbook.functions.keys import content_hash
from tillbook.operators import copies, intervals, joins
from tillbook.operators.components import connected_components
from tillbook.operators.frames import merge_summaries, summarize_with_totals
from tillbook.operators.joins import ConditionalLookup, lookup
from tillbook.operators.ranking import add_dense_rank, lower_median, running_totals
from tillbook.operators.sizing import repartition_small_scan
from tillbook.sources.scratch import materialize


@pytest.fixture
def large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield spark


@pytest.fixture(params=["broadcast", "shuffled"])
def any_size(request, spark):
    with settings(spark, LARGE_DATA_CONF if request.param == "shuffled" else {}):
        yield spark


def stored(spark, rows, schema):
    return materialize(spark.createDataFrame(rows, schema), "test")


def generate_skewed_keys(count, others=40):
    rng = random.Random(7)
    return [
        rng.choice(["hot", None, f"k{rng.randrange(others)}"]) for _ in range(count)
    ]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(any_size, how):
    df = stored(
        any_size, list(zip(generate_skewed_keys(300), range(300))), "key STRING, id INT"
    )
    lookup_df = stored(
        any_size,
        [("hot", 1), ("k1", 2), ("k1", 3), (None, 4), ("unused", 5)],
        "key STRING, value INT",
    )
    assert to_multiset(
        lookup(df, lookup_df, on=["key"], spread_by=["id"], how=how)
    ) == to_multiset(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("bytes_to_inspect", [1 << 30, 10_000])
def test_lookup_salts_hot_and_null_keys_in_one_shuffle(
    large, monkeypatch, bytes_to_inspect
):
    monkeypatch.setattr(joins, "_BYTES_TO_INSPECT", bytes_to_inspect)
    df = stored(
        large,
        list(zip(generate_skewed_keys(6000, others=900), range(6000))),
        "key STRING, id INT",
    )
    names_df = stored(large, [("hot", "Hot")], "key STRING, name STRING")
    ranges_df = stored(
        large,
        [("hot", 0, 2999), ("hot", 3000, 5999)],
        "key STRING, since INT, until INT",
    )
    with settings(large, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = lookup(
            df,
            names_df,
            ConditionalLookup(ranges_df, "id BETWEEN since AND until"),
            on=["key"],
            spread_by=["id"],
        )
        assert (
            "Broadcast" not in plan(joined_df)
            and plan(joined_df).count("Exchange") == 3
        )
        actual_rows = joined_df.selectExpr(
            "*", "spark_partition_id() AS task"
        ).collect()
    assert len(actual_rows) == 6000
    assert all(
        (row.key == "hot") == (row.since is not None and row.name == "Hot")
        for row in actual_rows
    )
    assert max(Counter(row.task for row in actual_rows).values()) < 6000 / 6


@pytest.mark.parametrize(
    ("left_rows", "right_rows"), [(600, 600), (6, 3000), (3000, 6)]
)
def test_all_pairs_distributes_hot_key_without_duplicates(large, left_rows, right_rows):
    left_df = stored(
        large,
        list(zip(["hot", *generate_skewed_keys(left_rows)], range(left_rows))),
        "key STRING, one INT",
    )
    right_df = stored(
        large,
        list(zip(["hot", *generate_skewed_keys(right_rows)], range(right_rows))),
        "key STRING, other INT",
    )
    with settings(large, {"spark.sql.shuffle.partitions": "16"}):
        actual_rows = (
            joins.all_pairs(left_df, right_df, on=["key"])
            .selectExpr("*", "spark_partition_id()")
            .collect()
        )
    assert to_multiset(row[:3] for row in actual_rows) == to_multiset(
        left_df.join(right_df, "key")
    )
    assert max(Counter(row[3] for row in actual_rows).values()) < len(actual_rows) / 2


def test_bloom_filter_split_has_no_false_negatives_and_avoids_shuffle(
    spark, monkeypatch
):
    df = spark.range(50_000)
    keys_df = spark.range(0, 50_000, 20)
    candidates_df, unmatched_df = joins.split_by_bloom_filter(df, keys_df)
    assert (
        unmatched_df.where("id % 20 = 0").isEmpty()
        and candidates_df.count() + unmatched_df.count() == 50_000
    )
    assert candidates_df.count() < 3500 and "SortMergeJoin" not in plan(candidates_df)
    monkeypatch.setattr(joins, "_MOST_FILTER_WORDS", 100)
    assert [
        split_df.count() for split_df in joins.split_by_bloom_filter(df, keys_df)
    ] == [50_000, 0]


def test_rare_key_is_salted_when_large_enough_to_fill_partition(spark, monkeypatch):
    df = spark.range(40_000).selectExpr("if(id < 20, -1, id) AS key")
    monkeypatch.setattr(joins, "_BYTES_TO_INSPECT", 1 << 60)
    with settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        assert joins._estimate_salt_counts(df, ["key"]) is None
        monkeypatch.setattr(joins, "size_in_bytes", lambda _: 1 << 40)
        salt_counts_df = (
            df.selectExpr("key", joins._estimate_salt_counts(df, ["key"]))
            .where("key IN (-1, 20)")
            .distinct()
        )
    assert dict(salt_counts_df.collect()) == {-1: 10, 20: 1}


def test_running_totals_continue_across_range_partitions(large):
    rng = random.Random(1)
    rows = [
        (key, rng.choice([None, 1, 2, 50]), row_id)
        for row_id, key in enumerate(generate_skewed_keys(500))
    ]
    expected = []
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", -(row[1] or 0), row[2]))
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        group_rows = list(group_rows)
        cumulative_sums = accumulate(amount or 0 for _, amount, _ in group_rows)
        expected += [
            (*row, row_number, total)
            for row_number, (row, total) in enumerate(
                zip(group_rows, cumulative_sums), 1
            )
        ]
    df = large.createDataFrame(rows, "key STRING, amount INT, id INT")
    totals_df = running_totals(
        df, within=["key"], order_by=["amount DESC", "id"], place="1L", so_far="amount"
    )
    assert to_multiset(totals_df) == to_multiset(expected)


def test_dense_rank_ranks_ties_equally_and_nulls_last(large):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([None, 0, 0, 1, 7]), row_id)
        for row_id, key in enumerate(generate_skewed_keys(200, 3))
    ]
    df = large.createDataFrame(rows, "key STRING, amount INT, id INT")
    expected_df = df.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY key ORDER BY amount DESC NULLS LAST)"
    )
    assert to_multiset(
        add_dense_rank(df, "place", highest="amount", within=["key"], identity=["id"])
    ) == to_multiset(expected_df)


def test_lower_median_is_exact(spark):
    rng, groups = random.Random(6), defaultdict(list)
    for key in generate_skewed_keys(400):
        groups[key].append(rng.randrange(30))
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key STRING, value INT",
    )
    medians_df = lower_median(df, "median", of="value", within=["key"])
    assert dict(medians_df.collect()) == {
        key: median_low(values) for key, values in groups.items()
    }


def test_deduplication_classifies_every_row_as_retained_duplicate_or_conflicting(
    any_size,
):
    rng = random.Random(3)
    rows = [
        (
            key or f"single{row_id}",
            "same" if key == "hot" else rng.choice([None, *"aaaa"]),
            row_id % 5,
            row_id,
        )
        for row_id, key in enumerate(generate_skewed_keys(240))
    ]
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[2:]):
        groups[row[0]].append(row)
    payload_counts = {
        key: len({row[1] for row in group_rows}) for key, group_rows in groups.items()
    }
    consistent_groups = [
        group_rows for key, group_rows in groups.items() if payload_counts[key] == 1
    ]

    df = stored(any_size, rows, "key STRING, payload STRING, arrival INT, id INT")
    payload_hash = content_hash(["payload"])
    deduplicated_df = materialize(
        copies.deduplicate_mostly_unique(df, "key", payload_hash, ["arrival"]), "test"
    )
    assert to_multiset(deduplicated_df.where("NOT has_conflict")) == to_multiset(
        (*group_rows[0], len(group_rows), False) for group_rows in consistent_groups
    )

    dropped_df = copies.get_dropped_duplicates(
        df,
        copies.filter_exact_duplicates(deduplicated_df).select("key"),
        "key",
        ["arrival"],
        "id",
    )
    assert to_multiset(dropped_df) == to_multiset(
        (*row, rank)
        for group_rows in consistent_groups
        for rank, row in enumerate(group_rows[1:], 2)
    )

    conflicts_df = copies.conflicting_rows(
        df, deduplicated_df, "key", payload_hash, "id"
    ).drop("payload_hash")
    assert to_multiset(conflicts_df) == to_multiset(
        (*row, len(groups[row[0]]), payload_counts[row[0]])
        for row in rows
        if payload_counts[row[0]] > 1
    )


def day(offset):
    return date(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture(scope="module")
def prices():
    rng = random.Random(4)
    starts = [
        (key or "other", rng.randrange(60))
        for key in generate_skewed_keys(120, others=12)
    ]
    rows = [
        (key, day(start), day(start + rng.choice([0, 1, 3, 20])), rng.randrange(1, 9))
        for key, start in starts
    ]
    return [*rows, *rows[:5], ("open", day(0), date.max, 1)]


PRICE_SCHEMA = "key STRING, since DATE, until DATE, price INT"


def test_interval_overlaps_match_pairwise_comparison(spark, prices):
    overlapping_pairs = [
        (a, b)
        for a, b in combinations(prices, 2)
        if a[0] == b[0] and max(a[1], b[1]) <= min(a[2], b[2])
    ]
    df = spark.createDataFrame(prices, PRICE_SCHEMA)
    overlapping_df = (
        intervals.summarize_intervals(df, "key", "since", "until")
        .where("overlaps")
        .select("key", "since", "until")
    )
    assert set(overlapping_df.collect()) == {
        row[:3] for pair in overlapping_pairs for row in pair
    }
    assert intervals.count_overlapping_pairs(df, "key", "since", "until").first() == (
        len(overlapping_pairs),
    )


def test_timeline_matches_brute_force_as_of_lookup(spark, prices):
    probes = [
        (key, day(offset))
        for key in ("hot", "k3", "open", "unknown")
        for offset in range(-2, 85, 3)
    ]
    expected = []
    for key, probe_date in probes:
        started_intervals = [
            row[1:] for row in prices if row[0] == key and row[1] <= probe_date
        ]
        active_prices = [
            price for _, end_date, price in started_intervals if end_date >= probe_date
        ]
        expected.append(
            (
                key,
                probe_date,
                len(active_prices),
                sum(active_prices),
                max(started_intervals, default=None),
            )
        )
    probes_df = spark.createDataFrame(probes * 2, "key STRING, day DATE")
    timeline_df = intervals.build_timeline(
        spark.createDataFrame(prices, PRICE_SCHEMA),
        "key",
        "since",
        "until",
        "price",
        probes_df,
    )
    actual_df = timeline_df.where("is_probe").selectExpr(
        "key", "day", "open_count", "coalesce(open_total, 0)", "latest"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_connected_components_of_chain_star_and_cycle(spark):
    chain_nodes = random.Random(5).sample(range(40), 40)
    star_edges = [(150, leaf) for leaf in range(100, 130)]
    cycle_edges = [(201, 202), (202, 203), (203, 201), (202, 201)]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *cycle_edges, (300, 300)],
        "a INT, b INT",
    )
    components = (chain_nodes, [150, *range(100, 130)], [201, 202, 203])
    assert to_multiset(connected_components(edges_df, "a", "b")) == to_multiset(
        (node, min(component)) for component in components for node in component
    )


def test_repartition_small_scan_splits_single_partition_and_preserves_rows(spark):
    df = materialize(
        spark.range(20_000, numPartitions=1).selectExpr(
            "id", "md5(string(id)) AS text"
        ),
        "test",
    )
    repartitioned_df = repartition_small_scan(df).selectExpr(
        "id", "spark_partition_id() AS task"
    )
    assert repartitioned_df.selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT task)"
    ).first() == (20_000, 20_000, 2)


def test_totals_distinguish_null_group_from_grand_total(spark):
    df = spark.createDataFrame([("a", 1), (None, 2)], "key STRING, amount INT")
    totals_df = summarize_with_totals(df, ["key"], ["key"], amount="sum(amount)")
    assert to_multiset(totals_df) == to_multiset([("a", 1), (None, 2), ("(all)", 3)])


def test_merge_summaries_matches_null_keys(spark):
    left_df = spark.createDataFrame([(None, 1), ("a", 2)], "key STRING, sold INT")
    right_df = spark.createDataFrame([(None, 3), ("b", 4)], "key STRING, returned INT")
    assert to_multiset(merge_summaries(left_df, right_df, by=["key"])) == to_multiset(
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)]
    )
