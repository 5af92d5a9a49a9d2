"""Tests for the storage and shuffle footprint of the jobs. All IDs and hashes are synthetic."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests import shop
from tests.comparison import LARGE_DATA_CONF, to_multiset, settings
from tillbook import Sources, Warehouse
from tillbook.audits.feeds import find_lines_outside_opening_hours
from tillbook.audits.prices import join_prices_as_of
from tillbook.bronze.feeds import ROW_NUMBER, transactions
from tillbook.functions.parsing import BOOL
from tillbook.operators import copies, joins
from tillbook.operators.copies import deduplicate_mostly_unique
from tillbook.operators.sizing import size_in_bytes
from tillbook.reporting import evaluation, headlines
from tillbook.silver import sales
from tillbook.silver.lines import CONSISTENCY_RULES, _route_violations
from tillbook.silver.prices import dim_price, validate_prices
from tillbook.silver.returns import fact_returns, running_totals
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.layouts import PRICES, PRODUCTS, RETURNS, STORES, TRANSACTIONS
from tillbook.sources.locations import Location
from tillbook.sources.parquet import BucketSpec
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Table
from tillbook.streaming import line_status, return_matching
from tillbook.streaming.replay import replay_in_batches


@pytest.fixture
def shuffled(monkeypatch, capsys):
    """Return a function that lists the input columns of each shuffle in the Parquet writes since its last call."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return lambda: re.findall(r"\) Exchange\n(Input.*)", capsys.readouterr().out)


@pytest.fixture
def rows_moved(spark):
    """Disable automatic broadcasts and yield a function that runs a DataFrame and counts shuffled rows per column."""

    def find_exchanges(node):
        class_name = node.getClass().getSimpleName()
        if class_name == "ShuffleExchangeExec":
            yield node
        children = node.children()
        child_nodes = (
            [node.plan()]
            if class_name.endswith("QueryStageExec")
            else map(children.apply, range(children.size()))
        )
        for child in child_nodes:
            yield from find_exchanges(child)

    def count_shuffled_rows(df):
        df.collect()
        shuffle_counts = Counter()
        for exchange in find_exchanges(
            df._jdf.queryExecution().executedPlan().executedPlan()
        ):
            records_written = exchange.metrics().apply("shuffleRecordsWritten").value()
            shuffle_counts.update(
                dict.fromkeys(exchange.schema().fieldNames(), records_written)
            )
        return shuffle_counts

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "0"}):
        yield count_shuffled_rows


def test_apply_lookups_matches_left_joins_without_shuffling_wide_rows(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "_ROWS_PER_RUN", 50)
    unique_df = spark.range(600).selectExpr(
        "id", "nullif(id % 7, 0) AS small", "id % 90 AS big", "md5(string(id)) AS bulk"
    )
    df = unique_df.union(unique_df.where("id < 10"))
    small_df = spark.range(5).selectExpr("id AS small", "-id AS negated")
    big_df = spark.range(40, 200).selectExpr("id AS big", "string(id) AS spelled")
    with settings(spark, LARGE_DATA_CONF):
        enriched_df = joins.apply_lookups(
            df,
            lambda keys_df: keys_df.join(small_df, "small"),
            lambda keys_df: keys_df.join(big_df, "big", "left"),
        )
        expected_df = df.join(small_df, "small", "left").join(big_df, "big", "left")
        enriched_df.explain("formatted")
        assert to_multiset(enriched_df) == to_multiset(
            expected_df.select(*df.columns, "negated", "spelled")
        )
    exchanges = re.findall(r"\) Exchange\n(Input.*)", capsys.readouterr().out)
    assert exchanges and not any("bulk" in columns for columns in exchanges)


def test_deduplication_does_not_shuffle_keys(spark, shuffled):
    df = materialize(
        spark.range(100).selectExpr(
            "md5(string(id % 98)) AS digest", "id % 2 AS value", "id"
        ),
        "test",
    )
    deduplicated_df = deduplicate_mostly_unique(df, "digest", "value", ["id"])
    exchanges = shuffled()
    assert exchanges and not any("digest" in columns for columns in exchanges)
    assert to_multiset(deduplicated_df.select("id", "source_row_count")) == to_multiset(
        (row_id, 1 + (row_id < 2)) for row_id in range(98)
    )


def test_stored_hashes_compress_close_to_binary_size(spark, tmp_path):
    df = spark.range(20_000).selectExpr("id", "sha2(string(id), 256) AS digest")
    table = Table(Location(spark, tmp_path))
    table.write(df)
    for stored_df in (table.read(), materialize(df, "test", compact=True)):
        assert size_in_bytes(stored_df) < 40 * 20_000
        assert to_multiset(stored_df) == to_multiset(df)


def test_upsert_merges_only_duplicate_hashes(spark, tmp_path, monkeypatch):
    original_fold = line_status._fold
    merged_counts = []
    table = Table(Location(spark, tmp_path / "status"))
    key_index = KeyIndex(Location(spark, tmp_path / "index"))
    first_df, second_df = (
        TRANSACTIONS.typed(
            shop.create_raw_df(spark, TRANSACTIONS, map(shop.line, names))
        )
        for names in ("abcdd", "aefg")
    )
    table.declare(original_fold(line_status._to_line_status(first_df)).schema)
    monkeypatch.setattr(
        line_status,
        "_fold",
        lambda df: merged_counts.append(df.count()) or original_fold(df),
    )
    for batch_id, batch_df in enumerate((first_df, second_df)):
        line_status.upsert_delivery(table, key_index, batch_df, batch_id)
    assert merged_counts == [2, 2]
    assert to_multiset(table.read().select("line_status", "copies")) == {
        ("RETRIED", 2): 2,
        ("SINGLE", 1): 5,
    }


def test_sales_are_partitioned_by_month_without_shuffle(spark, tmp_path, shuffled):
    lines = [shop.line("march"), shop.line("may", order_date="2025-05-05")]
    warehouse = Warehouse(
        spark,
        str(tmp_path / "warehouse"),
        Sources(shop.write_tables(tmp_path / "raw", lines)),
    )
    sales.fact_sales.ensure(warehouse)
    exchanges = shuffled()
    assert exchanges and not any("net_sales_eur" in columns for columns in exchanges)
    may_df = sales.fact_sales.table(warehouse).read(["2025-05"])
    assert to_multiset(may_df.select("record_hash")) == to_multiset(
        [(shop.record_hash("may"),)]
    )


def test_return_matching_skips_sales_without_returns(spark, tmp_path, monkeypatch):
    sales_counts = []

    def spy_all_pairs(sales_df, returns_df, **kwargs):
        sales_counts.append(sales_df.count())
        return joins.all_pairs(sales_df, returns_df, **kwargs)

    monkeypatch.setattr(return_matching, "all_pairs", spy_all_pairs)
    raw_lines_df = shop.create_raw_df(
        spark, TRANSACTIONS, [shop.line(f"sale-{i % 200}") for i in range(210)]
    )
    raw_returns_df = shop.create_raw_df(
        spark, RETURNS, [shop.taken_back("back", "sale-7")] * 2
    )
    events_df = materialize(
        return_matching.build_events(
            TRANSACTIONS.typed(raw_lines_df), RETURNS.typed(raw_returns_df)
        ),
        "test",
    )
    warehouse = Warehouse(spark, str(tmp_path))
    replay_in_batches(
        events_df,
        warehouse.location / "inbox",
        1,
        lambda stream_df: return_matching.maintain_matches(warehouse, stream_df),
    )
    matches_df = (
        return_matching.return_matches_table(warehouse)
        .read()
        .select("return_id", "record_hash")
    )
    assert (
        to_multiset(matches_df) == to_multiset([("back", shop.record_hash("sale-7"))])
        and sum(sales_counts) < 10
    )


def test_price_surrogate_keys_are_derived_after_shuffles(spark, shuffled):
    conflicting_prices = [
        shop.price("P1", "2025-03-01", effective_price_eur=amount)
        for amount in ("2.40", "2.50", "2.60")
    ]
    history_df = PRICES.typed(
        shop.create_raw_df(
            spark, PRICES, [shop.price("P1", end="2025-01-31"), *conflicting_prices]
        )
    )
    products_df = PRODUCTS.typed(
        shop.create_raw_df(spark, PRODUCTS, [shop.product("P1")])
    )
    with settings(spark, LARGE_DATA_CONF):
        validated_df = materialize(validate_prices(history_df, products_df), "test")
    exchanges = shuffled()
    assert exchanges and not any("price_version_sk" in columns for columns in exchanges)
    untrusted_versions = (
        validated_df.where("NOT is_trusted").orderBy("price_version_sk").collect()
    )
    assert [version.has_gap_before for version in untrusted_versions] == [
        True,
        False,
        False,
    ]


def test_large_dimension_joins_do_not_rematerialize_lines(
    spark, tmp_path, monkeypatch, shuffled
):
    monkeypatch.setattr(
        joins,
        "materialize_in_buckets",
        lambda *_: pytest.fail("The lines were copied."),
    )
    tables = shop.write_tables(
        tmp_path / "raw",
        [*map(shop.line, "abb"), shop.line("odd", product_id="UNLISTED")],
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    sales.collapsed_lines.ensure(warehouse)
    shuffled()
    with settings(spark, LARGE_DATA_CONF):
        fact_df = sales.fact_sales(warehouse).select(
            "record_hash", "source_row_count", "price_version_sk"
        )
    assert not any("cashier_id" in columns for columns in shuffled())
    price_sk = dim_price(warehouse).where("product_id = 'P1'").first().price_version_sk
    assert to_multiset(fact_df) == to_multiset(
        [(shop.record_hash("a"), 1, price_sk), (shop.record_hash("b"), 2, price_sk)]
    )
    assert to_multiset(
        sales.sales_review(warehouse).select("product_id")
    ) == to_multiset([("UNLISTED",)])
    assert not set(joins.ROW_ADDRESS_COLUMNS) & set(
        sales.collapsed_lines(warehouse).columns
    )


@pytest.mark.parametrize("count", [0, 9])
def test_bucketed_table_reads_like_unbucketed_table(spark, tmp_path, count):
    table = Table(Location(spark, tmp_path / "Jo's 100% table"))
    df = spark.range(count).selectExpr("*", "-id AS run")
    table.write_in_buckets(df, BucketSpec("run", 3), hidden=["run"])
    assert (
        to_multiset(table.read())
        == to_multiset(spark.sql(f"SELECT * FROM {table.as_sql()}"))
        == to_multiset(spark.range(count))
    )
    assert to_multiset(table.read_as_laid_out()) == to_multiset(df)
    table.append(spark.range(count, 12))
    assert to_multiset(table.read_as_laid_out()) == to_multiset(spark.range(12))


def test_only_purchases_with_multiple_returns_are_sorted(spark, tmp_path, monkeypatch):
    sorted_row_counts = []

    def spy_running_totals(df, **kwargs):
        sorted_row_counts.append(df.count())
        return running_totals(df, **kwargs)

    monkeypatch.setattr("tillbook.silver.returns.running_totals", spy_running_totals)
    returns = [
        shop.taken_back(*names)
        for names in (("r1", "a"), ("r2", "a"), ("r3", "b"), ("r3", "b"))
    ]
    tables = shop.write_tables(tmp_path / "raw", [*map(shop.line, "ab")], returns)
    fact_df = fact_returns(
        Warehouse(
            spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
        )
    )
    assert to_multiset(
        fact_df.select("return_id", "cumulative_return_quantity")
    ) == to_multiset([("r1", 1), ("r2", 2), ("r3", 1)])
    assert sorted_row_counts == [2]


def test_get_dropped_duplicates_does_not_shuffle_unique_rows(
    spark, monkeypatch, rows_moved
):
    original_numbered = copies.numbered
    shuffle_counts = Counter()

    def spy_numbered(df, name, **kwargs):
        shuffle_counts.update(rows_moved(df))
        return original_numbered(df, name, **kwargs)

    monkeypatch.setattr(copies, "numbered", spy_numbered)
    input_df = materialize(
        spark.range(500).selectExpr("id", "id % 498 AS key", "md5(string(id)) AS bulk"),
        "test",
    )
    dropped_df = copies.get_dropped_duplicates(
        input_df, spark.range(2).toDF("key"), "key", [], "id"
    )
    assert 0 < shuffle_counts["bulk"] < 50
    assert to_multiset(dropped_df.select("id", "retry_rank")) == to_multiset(
        [(498, 2), (499, 2)]
    )


def test_violation_reporting_does_not_shuffle_consistent_lines(
    spark, tmp_path, rows_moved
):
    conflicting_lines = [
        shop.line(store, transaction_id="TORN", basket_id="TORN", store_id=store)
        for store in ("S1", "S2")
    ]
    tables = shop.write_tables(
        tmp_path / "raw",
        [*conflicting_lines, *(shop.line(f"sale-{i}") for i in range(300))],
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    violations_df = _route_violations(warehouse)
    assert 0 < rows_moved(violations_df)["basket_id"] < 50
    actual_df = violations_df.selectExpr(
        "destination", "coalesce(transaction_id, basket_id)", "contexts"
    )
    assert to_multiset(actual_df) == to_multiset(
        (f"disputed_{rule.name}", "TORN", 2) for rule in CONSISTENCY_RULES
    )
    for rule in CONSISTENCY_RULES[:2]:
        evidence_df = rule.evidence(
            sales.collapsed_lines(warehouse), materialize(violations_df, "test")
        )
        assert 0 < rows_moved(evidence_df)["store_id"] < 50
        assert to_multiset(evidence_df.select("store_id", "line_count")) == to_multiset(
            [("S1", 1), ("S2", 1)]
        )


def test_conflict_extraction_does_not_shuffle_non_conflicting_rows(
    spark, monkeypatch, rows_moved
):
    shuffle_counts = Counter()
    monkeypatch.setattr(
        copies,
        "materialize",
        lambda df, purpose: shuffle_counts.update(rows_moved(df)) or df,
    )
    input_df = materialize(
        spark.range(500).selectExpr("id", "id % 499 AS key", "md5(string(id)) AS bulk"),
        "test",
    )
    conflicts_df = copies.conflicting_rows(
        input_df, copies.deduplicate(input_df, "key", "bulk"), "key", "bulk", "id"
    )
    assert 0 < shuffle_counts["bulk"] < 50
    assert to_multiset(
        conflicts_df.select("id", "source_row_count", "distinct_payload_count")
    ) == to_multiset([(0, 2, 2), (499, 2, 2)])


def test_valid_prices_are_shuffled_only_for_product_join(spark, rows_moved):
    product_ids = [f"P{i}" for i in range(300)]
    history_df = PRICES.typed(
        shop.create_raw_df(
            spark,
            PRICES,
            [*map(shop.price, product_ids), shop.price("P1", "2025-03-01")],
        )
    )
    validated_df = validate_prices(
        history_df,
        PRODUCTS.typed(
            shop.create_raw_df(spark, PRODUCTS, [*map(shop.product, product_ids)])
        ),
    )
    assert 0 < rows_moved(validated_df)["effective_price_eur"] < 350
    assert to_multiset(validated_df.selectExpr("product_id = 'P1'", "is_trusted")) == {
        (True, False): 2,
        (False, True): 299,
    }


def test_apply_lookups_does_not_sort_wide_rows(spark, capsys):
    df = spark.range(100).selectExpr("id", "id % 9 AS key", "md5(string(id)) AS bulk")
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS negated")
    with settings(spark, LARGE_DATA_CONF):
        enriched_df = joins.apply_lookups(
            df, lambda keys_df: keys_df.join(lookup_df, "key")
        )
        enriched_df.explain("formatted")
        assert to_multiset(enriched_df) == to_multiset(
            df.selectExpr("*", "if(key < 5, -key, NULL)")
        )
    sorts = re.findall(r"\) Sort.*\n(Input.*)", capsys.readouterr().out)
    assert sorts and not any("bulk" in columns for columns in sorts)


def test_price_descriptions_are_shuffled_once(spark, rows_moved):
    listed_prices = [shop.price("P1"), shop.price("P1"), shop.price("P2", unit="crate")]
    unlisted_prices = [
        shop.price("X1", "2025-03-01"),
        *(shop.price(f"X{i}") for i in range(300)),
    ]
    history_df = PRICES.typed(
        shop.create_raw_df(spark, PRICES, [*listed_prices, *unlisted_prices])
    )
    validated_df = validate_prices(
        history_df,
        PRODUCTS.typed(
            shop.create_raw_df(spark, PRODUCTS, map(shop.product, ("P1", "P2")))
        ),
    )
    assert 0 < rows_moved(validated_df)["product_name"] < 50
    actual_df = validated_df.selectExpr(
        "left(product_id, 1)", "exact_duplicate_count", "is_trusted"
    )
    assert to_multiset(actual_df) == {
        ("P", 2, True): 1,
        ("P", 1, False): 1,
        ("X", 1, False): 301,
    }


def test_sales_review_files_store_no_surrogate_keys(spark, tmp_path):
    tables = shop.write_tables(
        tmp_path / "raw", [shop.line("sound"), shop.line("odd", brand="Other")]
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    for table, expected in ((sales.fact_sales, 1), (sales.sales_review, 0)):
        stored_df = spark.read.parquet(*table(warehouse).inputFiles())
        counts_df = stored_df.selectExpr(
            "count(*)",
            "count(customer_sk)",
            "count(product_sk)",
            "count(price_version_sk)",
        )
        assert counts_df.first() == (1, expected, expected, expected)


def test_feed_validation_caps_codegen_methods_at_jit_limit(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    original_write = DataFrameWriter.parquet
    observed_limits = []

    def record_limit_and_write(writer, path):
        observed_limits.append(writer._df.sparkSession.conf.get(conf_key))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limit_and_write)
    original_limit = spark.conf.get(conf_key)
    tables = shop.write_tables(tmp_path / "raw", [shop.line("a")])
    accepted_df = transactions(
        Warehouse(spark, str(tmp_path / "warehouse"), Sources(tables))
    )
    assert to_multiset(accepted_df.select("record_hash")) == to_multiset(
        [(shop.record_hash("a"),)]
    )
    assert (
        observed_limits == ["8000"]
        and spark.conf.get(conf_key) == original_limit != "8000"
    )


def test_as_of_price_join_shuffles_lines_once(spark, shuffled):
    def date_expr(offset):
        return f"date_add(DATE '2025-03-01', int({offset}))"

    line_exprs = (
        "'P1' AS product_id",
        f"{date_expr('id')} AS order_date",
        "2 AS unit_price_eur",
        "'OK' AS data_quality_flag",
    )
    lines_df = spark.range(9).selectExpr(f"id AS {ROW_NUMBER}", *line_exprs)
    history_df = spark.createDataFrame(
        [("P1", 1, 4, 2), ("P1", 3, 3, 5), ("P1", 6, 7, 2)]
    ).selectExpr(
        "_1 AS product_id",
        f"{date_expr('_2')} AS effective_from",
        f"{date_expr('_3')} AS effective_to",
        "_4 effective_price_eur",
    )
    with settings(spark, LARGE_DATA_CONF):
        priced_df = materialize(
            join_prices_as_of(lines_df, history_df), "test"
        ).orderBy(ROW_NUMBER)
    exchanges = shuffled()
    assert sum("order_date" in columns for columns in exchanges) == 1
    assert not any(
        re.search(r"\[(product_id#\d+, )?(order_date|day)#\d+\]", columns)
        for columns in exchanges
    )
    assert priced_df.select(
        "matching_intervals", "lookup_status", "as_of_price_eur", "price_matches"
    ).collect() == [
        (0, "BEFORE_HISTORY", None, False),
        *[(1, "FOUND", 2, True)] * 2,
        (2, "FOUND", 5, False),
        (1, "COVERAGE_GAP", None, True),
        (0, "COVERAGE_GAP", None, False),
        *[(1, "FOUND", 2, True)] * 2,
        (0, "COVERAGE_GAP", None, False),
    ]


def test_store_join_does_not_shuffle_lines_within_opening_hours(spark, rows_moved):
    times = [
        "07:59:59",
        "08:29:59",
        "08:30:00",
        "19:58:59",
        "19:59:00",
        "23:00:00",
        *["12:00:00"] * 500,
    ]
    rows = [(i, "S1", date(2025, 3, 3), time) for i, time in enumerate(times)]
    lines_df = materialize(
        spark.createDataFrame(
            rows, [ROW_NUMBER, "store_id", "order_date", "order_time"]
        ),
        "test",
    )
    stores_df = shop.create_raw_df(
        spark, STORES, [shop.store("S1", opening_hours='{"monday": "08:30-19:59"}')]
    )
    violations_df = find_lines_outside_opening_hours(lines_df, stores_df).select(
        "order_time", "violation"
    )
    assert 0 < rows_moved(violations_df)["order_time"] < 50
    assert dict(violations_df.collect()) == {
        **dict.fromkeys(["07:59:59", "08:29:59"], "BEFORE_OPENING"),
        **dict.fromkeys(["19:59:00", "23:00:00"], "AFTER_CLOSING"),
    }


def test_customer_and_price_lookup_keys_are_deduplicated_per_chunk(
    spark, tmp_path, rows_moved
):
    tables = shop.write_tables(
        tmp_path / "raw", [shop.line(f"sale-{i}") for i in range(300)]
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    classified_df = sales.classified_lines(warehouse)
    shuffle_counts = rows_moved(classified_df)
    assert (
        0 < shuffle_counts["customer"] < 20
        and 0 < shuffle_counts["price"] < 20
        and shuffle_counts["fingerprint"] == 0
    )
    assert [line.destination for line in classified_df.collect()] == [
        "fact_sales"
    ] * 300


def test_shared_key_lookups_match_left_joins(spark, monkeypatch, rows_moved):
    def date_expr(offset):
        return f"date_add(DATE '1969-10-01', int({offset}))"

    monkeypatch.setattr(joins, "_ROWS_PER_RUN", 150)
    df = spark.range(900).selectExpr(
        "nullif(id % 7, 0) AS key",
        f"{date_expr('nullif(id % 300, 5)')} AS day",
        "id AS bulk",
    )
    names_df = spark.range(5).selectExpr("nullif(id, 0) AS key", "string(id) AS name")
    periods_df = spark.range(400).selectExpr(
        "nullif(id % 6, 0) AS key",
        f"{date_expr('nullif(id, 9)')} AS since",
        f"{date_expr('id + id * id % 150 - 3')} AS upto",
        "id",
    )
    enriched_df = joins.apply_lookups(
        df,
        joins.SharedKeyLookup(names_df, ["key"]),
        joins.SharedKeyLookup(periods_df, ["key"], ("day", "since", "upto")),
    )
    assert rows_moved(enriched_df)["bulk"] == 0
    expected_df = spark.sql(
        "SELECT r.*, name, since, upto, p.id FROM {rows} r LEFT JOIN {names} n ON r.key = n.key"
        " LEFT JOIN {periods} p ON r.key = p.key AND day BETWEEN since AND upto",
        rows=df,
        names=names_df,
        periods=periods_df,
    )
    assert to_multiset(enriched_df.select(expected_df.columns)) == to_multiset(
        expected_df
    )


def test_repeated_keys_are_dictionary_encoded(spark, tmp_path):
    key_expr = "sha2(string(if(id % 2 = 0, id % 10, pmod(xxhash64(id), 40000))), 256) AS customer_sk"
    table = Table(Location(spark, tmp_path))
    table.write(spark.range(0, 400_000, numPartitions=1).selectExpr(key_expr))
    assert size_in_bytes(table.read()) < 40 * 40_000 + 2 * 400_000


def test_basket_count_does_not_shuffle_amounts_by_basket(spark, tmp_path, shuffled):
    tables = shop.write_tables(tmp_path / "raw", [*map(shop.line, "ab")])
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    report_df = evaluation.evaluate_measures(
        warehouse, ["revenue_eur", "baskets"], by=["order_hour"], totals=["order_hour"]
    )
    shuffled()
    assert to_multiset(materialize(report_df, "test")) == to_multiset(
        [("10", 18, 2), ("(all)", 18, 2)]
    )
    basket_exchanges = [columns for columns in shuffled() if "basket_id" in columns]
    assert basket_exchanges and not any(
        "sum#" in columns for columns in basket_exchanges
    )


def test_executive_kpis_do_not_shuffle_amounts_by_basket(spark, tmp_path, shuffled):
    tables = shop.write_tables(
        tmp_path / "raw", [*map(shop.line, "ab")], [shop.taken_back("back", "a")]
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    fact_returns.ensure(warehouse)
    shuffled()
    kpis_df = headlines.executive_kpis(warehouse).select(
        "basket_count", "net_sales_eur", "average_basket_value_eur"
    )
    basket_exchanges = [columns for columns in shuffled() if "basket_id" in columns]
    assert basket_exchanges and not any(
        "sum#" in columns for columns in basket_exchanges
    )
    assert kpis_df.collect() == [(2, 18, 9)]


@pytest.mark.parametrize("rows_per_run", [1, 100])
def test_detects_violations_within_and_across_chunks_without_shuffling_context_columns(
    spark, tmp_path, monkeypatch, shuffled, rows_per_run
):
    monkeypatch.setattr(joins, "_ROWS_PER_RUN", rows_per_run)
    duplicate_product_lines = [shop.line(name, "twice") for name in "ab"]
    valid_lines = [
        shop.line(product, "sound", product_id=product) for product in ("P1", "P2")
    ]
    conflicting_lines = [
        shop.line(store, "torn", store_id=store, product_id=store)
        for store in ("S1", "S2")
    ]
    tables = shop.write_tables(
        tmp_path / "raw", [*duplicate_product_lines, *valid_lines, *conflicting_lines]
    )
    warehouse = Warehouse(
        spark, str(tmp_path / "warehouse"), Sources(tables), partitioned=False
    )
    violations_df = _route_violations(warehouse)
    assert not any("payment_type" in columns for columns in shuffled())
    assert to_multiset(
        violations_df.selectExpr(
            "destination", "coalesce(transaction_id, basket_id)", "contexts"
        )
    ) == to_multiset(
        [
            ("disputed_transactions", "T-torn", 2),
            ("disputed_baskets", "B-torn", 2),
            ("disputed_basket_products", "B-twice", 2),
        ]
    )


def test_common_boolean_strings_are_parsed_without_lowercasing(spark):
    expected = {
        "True": True,
        "true": True,
        "1": True,
        "False": False,
        "false": False,
        "0": False,
    }
    df = spark.createDataFrame([(text,) for text in expected], "text STRING")
    raise_on_lower_expr = BOOL.read("text").replace(
        "lower(text)", "string(raise_error(text))"
    )
    assert dict(df.selectExpr("text", raise_on_lower_expr).collect()) == expected
