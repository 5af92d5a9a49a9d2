from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

from tests.comparison import LARGE_DATA_CONF, settings
from tillbook.llm.sharding import assign_shards, write_shards

MIXTURE = {"web": 700, "books": 200, None: 80, "code": 22, "rare": 1}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        list(enumerate(Counter(MIXTURE).elements())), "doc_id long, source string"
    )


@pytest.fixture(scope="module")
def assigned(spark, docs):
    with settings(spark, LARGE_DATA_CONF):
        return assign_shards(docs, 7, seed=5)


def test_rows_are_ordered_by_fractional_rank(docs, assigned):
    ranks, sort_keys = Counter(), []
    for row in (
        docs.selectExpr("*", "xxhash64(5, doc_id) AS draw").orderBy("draw").collect()
    ):
        ranks[row.source] += 1
        sort_keys.append(
            (
                Fraction(2 * ranks[row.source] - 1, 2 * MIXTURE[row.source]),
                row.source or "",
                row.doc_id,
            )
        )
    assert [row.doc_id for row in assigned.orderBy("shard", "slot").collect()] == [
        row[2] for row in sorted(sort_keys)
    ]


def test_shards_are_balanced_and_stratified_with_contiguous_slots(assigned):
    rows = assigned.collect()
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (143, 144) and sorted(
            row.slot for row in shard_rows
        ) == list(range(len(shard_rows)))
        counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(counts[source] - size / 7) < 2 for source, size in MIXTURE.items()
        )


def test_assignment_depends_on_seed_but_not_input_partitioning(docs, assigned):
    assert sorted(assign_shards(docs.repartition(3), 7, seed=5).collect()) == sorted(
        assigned.collect()
    )
    assert sorted(assign_shards(docs, 7, seed=6).collect()) != sorted(
        assigned.collect()
    )


def test_writes_rows_in_slot_order(docs, assigned, tmp_path):
    write_shards(
        docs.selectExpr("*", "string(doc_id) AS text"),
        str(tmp_path / "out"),
        7,
        seed=5,
        rows_per_file=50,
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    texts = [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
    assert len(files) == 21 and texts == [
        str(row.doc_id) for row in assigned.orderBy("shard", "slot").collect()
    ]


def test_rows_with_duplicate_ids_are_each_written_once(spark, tmp_path):
    docs = spark.createDataFrame(
        [(None, None, text) for text in "abb"],
        "doc_id long, source string, place string",
    )
    write_shards(docs, str(tmp_path / "out"), 2)
    written_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted(row.place for row in written_rows) == list("abb")
    assert sorted((row.shard, row.slot) for row in written_rows) == [
        (0, 0),
        (0, 1),
        (1, 0),
    ]


def test_handles_duplicate_rows_column_collisions_and_small_or_empty_input(spark):
    schema = "doc_id long, source string, shard string, rank int, row int"
    docs = spark.createDataFrame([(None, None, "old", 8, 9)] * 3, schema)
    rows = assign_shards(docs, 24).select("shard", "slot", "rank", "row").collect()
    assert sorted(rows) == [(shard, 0, 8, 9) for shard in (0, 8, 16)]
    assert assign_shards(docs.where("false"), 24).collect() == []
