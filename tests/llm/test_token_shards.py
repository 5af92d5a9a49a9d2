import random
from itertools import accumulate, chain

import numpy as np
import pytest

from tests.comparison import LARGE_DATA_CONF, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference,
    generate_text,
    unpack_token_ids,
    create_docs_with_ids,
)
from tillbook.llm.queries import WORD_TOKENIZER
from tillbook.llm.token_shards import TokenShards, write_token_shards
from tillbook.llm.tokenizing import LibraryEncoder, tokenizer_file
from tillbook.llm.wavelet import BLOCK_BITS, WaveletMatrix


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(tokenizer_file(WORD_TOKENIZER))


@pytest.mark.parametrize(
    ("length", "symbols"),
    [(1, 1), (70, 2), (5000, 256), (BLOCK_BITS, 257), (4 * BLOCK_BITS + 5, 100_000)],
)
def test_wavelet_matrix_queries_match_uncompressed_array(length, symbols):
    rng = np.random.default_rng(length)
    ids = rng.integers(0, symbols, length) * 3
    matrix = WaveletMatrix.of(ids)
    assert (matrix.all_ids() == ids).all()
    positions = np.append(rng.integers(0, length, 200), [0, length - 1])
    assert (matrix.access(positions) == ids[positions]).all()
    for token in [*ids[:3], ids[-1], 1]:
        assert (
            matrix.occurrences(token).tolist() == np.flatnonzero(ids == token).tolist()
        )
        assert (
            matrix.count(token, length // 3, length // 2)
            == (ids[length // 3 : length // 2] == token).sum()
        )
    with pytest.raises(IndexError):
        matrix.access(np.array([length]))


def test_wavelet_matrix_compresses_skewed_ids():
    ids = np.random.default_rng(0).zipf(1.3, 500_000) % 50_000
    planes = WaveletMatrix.of(ids).planes
    assert 8 * sum(
        len(block) for plane in planes for block in plane.blocks
    ) < 0.6 * len(planes) * len(ids)


def test_shards_store_all_tokens_in_order_and_support_queries(spark, tmp_path, encoder):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, rng.randrange(200)) for _ in range(100)),
    ]
    rows = [(7 * index - 50, text) for index, text in enumerate(texts)]
    expected = [[*ids, 1] for ids in encode_with_reference(WORD_TOKENIZER, texts)]
    starts = [0, *accumulate(map(len, expected))]
    all_tokens = list(chain.from_iterable(expected))
    with settings(spark, LARGE_DATA_CONF):
        write_token_shards(
            create_docs_with_ids(spark, rng.sample(rows, len(rows))),
            str(tmp_path),
            encoder,
            1,
            4000,
        )
    shards = TokenShards(spark, str(tmp_path))

    actual = [
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in sorted(shards.documents().collect())
    ]
    assert actual == [
        (doc_id, start, ids) for (doc_id, _), start, ids in zip(rows, starts, expected)
    ]
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 4

    start = starts[15] - 10
    end = starts[60]
    token = expected[20][0]
    assert [
        row.token for row in sorted(shards.tokens_between(start, end).collect())
    ] == all_tokens[start:end]
    assert dict(shards.counts([token, 49_000]).collect()) == {
        token: all_tokens.count(token),
        49_000: 0,
    }
    assert sorted(shards.occurrences(token).collect()) == [
        (start + offset, doc_id, offset)
        for doc_id, start, ids in actual
        for offset, doc_token in enumerate(ids)
        if doc_token == token
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, tmp_path, encoder
):
    docs = create_docs_with_ids(
        spark, [(3, "b b"), (3, "a"), (None, None), (3, "a")]
    ).selectExpr("*", "9 AS start", "9 AS shard")
    result = (
        write_token_shards(docs, str(tmp_path / "some"), encoder, 1)
        .documents()
        .orderBy("start")
    )
    assert result.drop("ids").collect() == [
        (None, 0, 1),
        (3, 1, 2),
        (3, 3, 2),
        (3, 5, 3),
    ]
    assert (
        write_token_shards(docs.where("false"), str(tmp_path / "none"), encoder, 1)
        .documents()
        .collect()
        == []
    )
