import pytest

from tests import shop
from tests.comparison import LARGE_DATA_CONF, settings
from tillbook import Layers, Parameters, Sources, Warehouse
from tillbook.sources.key_index import KeyIndex
from tillbook.sources.locations import Location
from tillbook.sources.scratch import scratch_root
from tillbook.sources.tables import Table, write_to_tables
from tillbook.warehouse import dataset, get_session_warehouse


@pytest.fixture
def table(spark, tmp_path):
    return Table(Location(spark, tmp_path / "numbers"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_reader_keeps_its_snapshot_after_overwrite(spark, table):
    table.write(spark.range(3))
    snapshot_df = table.read()
    snapshot_sql = table.as_sql()
    table.write(spark.range(5, 7))
    assert ids(table.read()) == [5, 6]
    assert (
        ids(snapshot_df) == ids(spark.sql(f"SELECT * FROM {snapshot_sql}")) == [0, 1, 2]
    )


def test_failed_write_leaves_table_unchanged(spark, table):
    table.write(spark.range(3), tags={"load": "first"})
    with pytest.raises(Exception, match="executor lost"):
        table.write(
            spark.range(3).selectExpr(
                "if(id = 2, raise_error('executor lost'), id) AS id"
            ),
            tags={"load": "x"},
        )
    assert (ids(table.read()), table.tag("load")) == ([0, 1, 2], "first")
    position = table.position()
    table.append(spark.range(3, 4))
    assert (ids(table.read()), ids(table.read_since(position))) == ([0, 1, 2, 3], [3])


def test_partition_overwrite_clears_target_partitions_without_new_rows(spark, table):
    table.write(spark.range(6), partition_by="id % 3")
    table.write(spark.range(9, 10), partition_by="id % 3", replacing=["0", "1"])
    assert (
        ids(table.read())
        == ids(spark.sql(f"SELECT * FROM {table.as_sql()}"))
        == [2, 5, 9]
    )
    assert (ids(table.read(["0"])), ids(table.read(["1"]))) == ([9], [])
    assert [folder.name for folder in table.superseded(keep=1)] == [
        "partition=0",
        "partition=1",
    ]
    assert table.superseded(keep=2) == []


@pytest.mark.parametrize("files", [3, 300])
def test_signature_changes_when_one_file_is_rewritten(spark, tmp_path, files):
    for file_index in range(files):
        (tmp_path / f"{file_index}.csv").write_text("row")
    original_signature = Location(spark, tmp_path).signature()
    assert Location(spark, tmp_path).signature() == original_signature
    (tmp_path / "1.csv").write_text("other row")
    assert Location(spark, tmp_path).signature() != original_signature


def test_write_to_tables_routes_rows_and_truncates_tables_without_new_rows(
    spark, table, tmp_path
):
    other_table = Table(Location(spark, tmp_path / "other"))
    other_table.write(spark.range(2))
    df = spark.range(4).selectExpr(
        "id", "-id AS negated", "if(id < 3, 'low', 'unwanted') AS destination"
    )
    write_to_tables(
        df, {"high": (other_table, ["id"]), "low": (table, ["id", "negated"])}
    )
    assert (ids(table.read()), table.read().columns) == ([0, 1, 2], ["id", "negated"])
    assert (
        ids(other_table.read())
        == ids(spark.sql(f"SELECT * FROM {other_table.as_sql()}"))
        == []
    )


def test_key_index_finds_months_without_shuffling_its_entries(spark, tmp_path):
    df = spark.range(1000).selectExpr(
        "string(id) AS line", "string(-(id div 10) - 1) AS basket", "id"
    )
    for predicate in ("id < 600", "id >= 400"):
        KeyIndex(Location(spark, tmp_path)).add(
            df.where(predicate), "line", "basket", month="string(id div 95)"
        )
    index = KeyIndex(Location(spark, tmp_path))
    lookup_keys = df.where("id IN (91, 999)")
    assert (
        index.months_of(lookup_keys, "line"),
        index.months_of(lookup_keys, "line", "basket"),
    ) == (["0", "10"], ["0", "1", "10"])
    with settings(spark, LARGE_DATA_CONF):
        plan = (
            index.entries_of(lookup_keys, "line")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_dataset_is_rebuilt_only_when_inputs_change(spark, tmp_path):
    builds = []

    def make_builder(name):
        return lambda warehouse: builds.append(name) or spark.range(1)

    masters_dataset = dataset("silver", name="of_masters", scope="masters")(
        make_builder("masters")
    )
    feeds_dataset = dataset("silver", name="of_feeds")(make_builder("feeds"))
    sources = Sources(shop.write_tables(tmp_path / "raw"), str(tmp_path / "landing"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), sources)

    warehouse.ensure(masters_dataset, masters_dataset, feeds_dataset, feeds_dataset)
    warehouse.reopen().ensure(masters_dataset, feeds_dataset)
    assert sorted(builds) == ["feeds", "masters"]
    shop.write_landing_file(
        tmp_path / "landing", shop.TRANSACTIONS, [shop.line("new")], "new.csv"
    )
    warehouse.reopen().ensure(masters_dataset, feeds_dataset)
    assert builds[2:] == ["feeds"]
    Warehouse(spark, warehouse.root, sources, Parameters(return_window_days=7)).ensure(
        masters_dataset
    )
    assert builds[3:] == ["masters"]
    Warehouse(spark, warehouse.root, sources, revision="new rules").ensure(
        feeds_dataset
    )
    assert builds[4:] == ["feeds"]


def test_changed_source_files_get_a_new_scratch_warehouse(spark, tmp_path):
    source_dir = shop.write_tables(tmp_path)
    original_root = get_session_warehouse(spark, source_dir).root
    assert original_root == get_session_warehouse(
        spark, source_dir
    ).root and original_root.startswith(scratch_root(spark).uri)
    shop.write_tables(tmp_path, lines=[shop.line("new")])
    assert get_session_warehouse(spark, source_dir).root != original_root


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Layers(gold="gold; DROP"),
        lambda: Layers(gold="Silver"),
        lambda: Parameters(price_tolerance_eur=-1),
        lambda: Sources(),
    ],
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        settings()
