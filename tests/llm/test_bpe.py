import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    generate_text,
)
from tillbook.llm import tokenizing
from tillbook.llm.arrays import to_lists
from tillbook.llm.bpe import (
    SHORT_PRETOKEN_LENGTH,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from tillbook.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillbook.llm.tokenizing import LibraryEncoder, tokenizer_file

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u2009",
    "'s",
    "'",
    "the",
    "é",
    "\u0301",
    "Σ",
    "7",
    ".",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join),
    max_size=4,
)


def encode_to_ids(encoder, texts):
    return to_lists(*encoder.encode(pa.array(texts, pa.string()))).to_pylist()


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(
    scope="module",
    params=[
        (BytePairCodec, BYTE_TOKENIZER),
        (LibraryEncoder, BYTE_TOKENIZER),
        (LibraryEncoder, WORD_TOKENIZER),
    ],
    ids=["rank arrays", "library bytes", "library words"],
)
def encoder_and_library(request):
    encoder_cls, tokenizer_name = request.param
    return encoder_cls(tokenizer_file(tokenizer_name)), Tokenizer.from_file(
        str(tokenizer_file(tokenizer_name))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(encoder_and_library, texts):
    encoder, reference = encoder_and_library
    assert encode_to_ids(encoder, texts) == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_short_and_long_pretokens_match_reference(codec):
    rng = random.Random(1)
    lengths = [
        1,
        2,
        3,
        *range(SHORT_PRETOKEN_LENGTH - 2, SHORT_PRETOKEN_LENGTH + 3),
        20_000,
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab", "thein", "-=")
    ]
    assert encode_to_ids(codec, texts) == encode_with_reference(BYTE_TOKENIZER, texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 40)
    encoder = LibraryEncoder(tokenizer_file(WORD_TOKENIZER))
    rng = random.Random(2)
    texts = [generate_text(rng, size) for size in (10, 100, 10, 10, 100)]
    assert [
        encode_to_ids(encoder, [text])[0] for text in texts
    ] == encode_with_reference(WORD_TOKENIZER, texts)


def test_decoding_random_ids_matches_reference(codec):
    reference = Tokenizer.from_file(str(tokenizer_file(BYTE_TOKENIZER)))
    rng = np.random.default_rng(3)
    rows = np.concatenate(
        [rng.integers(0, limit, (300, 12)) for limit in (256, 50_400)]
    )
    decoded = codec.decode(rows.ravel(), np.arange(0, rows.size + 1, 12)).to_pylist()
    assert decoded == reference.decode_batch(rows.tolist(), skip_special_tokens=False)


def test_encode_decode_round_trip(spark, codec):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(4), 50_000, "ле"),
    ]
    encoded = encode_texts(
        documents(spark, texts).selectExpr("*", "'x' AS ids", "1 AS decoded"), codec
    )
    rows = decode_ids(encoded, codec).collect()
    assert [row.ids for row in rows] == encode_with_reference(BYTE_TOKENIZER, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert encode_texts(documents(spark, []), codec, with_decoded=True).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, codec):
    df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 99_999, 65],)], "ids array<int>"
    )
    assert [row.decoded for row in decode_ids(df, codec).collect()] == ["", "", "ab"]


def test_unsupported_tokenizer_raises_or_falls_back_to_full_text_encoding(tmp_path):
    tokenizer_config = json.loads(
        tokenizer_file(BYTE_TOKENIZER).read_text(encoding="utf-8")
    )
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefix_space.json"
    path.write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(path)
    assert encode_to_ids(LibraryEncoder(path), ["one\ntwo"]) == [
        Tokenizer.from_file(str(path)).encode("one\ntwo").ids
    ]
