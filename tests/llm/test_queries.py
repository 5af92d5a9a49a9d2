"""Validate queries on the sample corpus against reference SQL, the tokenizers library and held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest

from tests.comparison import Expected, to_multiset
from tests.llm.corpus import encode_with_reference
from tillbook.llm import definitions, queries


@pytest.fixture(scope="module")
def in_sql(source_dir):
    database = Expected(source_dir).database
    return lambda statement: database.sql(statement).fetchall()


@pytest.fixture(scope="module")
def texts(in_sql):
    return dict(
        in_sql("SELECT doc_id, ifnull(text, '') FROM documents ORDER BY doc_id")
    )


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repetition_coverage(spark, source_dir, in_sql):
    result = queries.repetition_coverage(spark, source_dir)
    assert to_multiset(result.select(result.columns[:7])) == to_multiset(
        in_sql(definitions.REPETITION_BASE_MEASURES)
    )


def test_page_verdicts(spark, source_dir, in_sql):
    result = queries.page_verdicts(queries.read_table(spark, source_dir, "pages"))
    assert to_multiset(result.select(result.columns[:5])) == to_multiset(
        in_sql(definitions.UNLINKED_PAGE_VERDICTS)
    )


def test_near_duplicate_classes(spark, source_dir, in_sql):
    assert to_multiset(
        queries.near_duplicate_classes(spark, source_dir)
    ) == to_multiset(in_sql(definitions.NEAR_DUPLICATE_CLASSES))


def test_nearest_neighbours(spark, source_dir, in_sql):
    exact = to_multiset(in_sql(definitions.EXACT_NEAREST_NEIGHBOURS))
    approximate = to_multiset(
        queries.nearest_neighbours(spark, source_dir).drop("rank")
    )
    assert (
        approximate.total() == exact.total()
        and (approximate & exact).total() >= 0.9 * exact.total()
    )


def test_wavelet_token_shards(spark, source_dir, texts):
    ids = [
        [*tokens, 1]
        for tokens in encode_with_reference(queries.WORD_TOKENIZER, texts.values())
    ]
    expected = zip(
        texts, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert to_multiset(queries.wavelet_token_shards(spark, source_dir)) == to_multiset(
        expected
    )


def test_stratified_shards(spark, source_dir, texts):
    rows = queries.stratified_shards(spark, source_dir).collect()
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(content) + 8, zlib.crc32(content))
        for doc_id, content in contents.items()
    )
    sizes = np.bincount([row.shard for row in rows])
    assert len(sizes) == 24 and np.ptp(sizes) <= 1


def test_bpe_round_trip(spark, source_dir, texts):
    ids = encode_with_reference(queries.BYTE_TOKENIZER, texts.values())
    digests = (sha256(",".join(map(str, tokens))) for tokens in ids)
    expected = zip(texts, map(len, ids), digests, map(sha256, texts.values()))
    assert to_multiset(queries.bpe_round_trip(spark, source_dir)) == to_multiset(
        expected
    )


def test_best_fit_packing(spark, source_dir, texts):
    ids = {
        doc_id: [*tokens, 0]
        for doc_id, tokens in zip(
            texts, encode_with_reference(queries.BYTE_TOKENIZER, texts.values())
        )
    }
    rows = queries.best_fit_packing(spark, source_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == checksum(ids[row.doc_id][row.start : row.start + row.length])
        for row in rows
    )
    assert sum(row.length for row in rows) == total_tokens
    assert len({row.sequence_id for row in rows}) <= 1.02 * total_tokens / 2048 + 1


def test_document_languages(spark, source_dir, in_sql):
    ground_truth = dict(in_sql("SELECT doc_id, lang FROM documents"))
    rows = queries.document_languages(spark, source_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.97
    )


def test_toxicity_scores_do_not_depend_on_held_out_labels(spark, source_dir, tmp_path):
    queries.read_table(spark, source_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = (
        f"if({queries.TOXICITY_HOLDOUT_CONDITION}, 1 - toxic, toxic) AS toxic"
    )
    labels = queries.read_table(spark, source_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = queries.toxicity_scores(spark, source_dir).collect()
    assert to_multiset(rows) == to_multiset(
        queries.toxicity_scores(spark, str(tmp_path))
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
