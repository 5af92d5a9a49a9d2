import random
from collections import defaultdict

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_reference,
    generate_text,
    unpack_token_ids,
    create_docs_with_ids,
)
from tillbook.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    compute_pool_count,
)
from tillbook.llm.queries import BYTE_TOKENIZER
from tillbook.llm.tokenizing import LibraryEncoder, tokenizer_file


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(tokenizer_file(BYTE_TOKENIZER))


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packer_matches_linear_scan(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(1500)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = packer.place(length)
        free_space += [capacity] * (packer.bin_count - len(free_space))
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


def test_splits_only_oversized_documents_with_remainder_first(spark, encoder):
    pieces = split_into_pieces(
        documents(spark, [" a" * count for count in (0, 7, 8, 15, 18)]), encoder, 8, 0
    )
    lengths = defaultdict(list)
    for row in pieces.collect():
        assert (row.piece, row.start) == (
            len(lengths[row.doc_id]),
            sum(lengths[row.doc_id]),
        )
        lengths[row.doc_id].append(row.length)
    assert list(lengths.values()) == [[1], [8], [1, 8], [8, 8], [3, 8, 8]]


def test_sequences_are_nearly_full_and_preserve_all_documents(spark, encoder):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 5000),
        *(generate_text(rng, int(rng.expovariate(1 / 12))) for _ in range(1000)),
    ]
    docs = documents(spark, texts)
    packed = pack_pieces(
        split_into_pieces(docs, encoder, 128, 0),
        128,
        compute_pool_count(docs, docs_per_pool=300),
    )
    sequences = assemble_sequences(packed).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = unpack_token_ids(sequence.ids)
        assert len(ids) == sequence.length <= 128
        for offset, length, doc_id, piece in sequence.pieces:
            pieces_by_doc[doc_id][piece] = ids[offset : offset + length]
    reconstructed = [
        [token for _, ids in sorted(pieces_by_doc[doc_id].items()) for token in ids]
        for doc_id in range(len(texts))
    ]
    assert reconstructed == [
        [*ids, 0] for ids in encode_with_reference(BYTE_TOKENIZER, texts)
    ]
    assert len(sequences) <= sum(map(len, reconstructed)) / 128 + 3


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(
    spark, encoder
):
    docs = create_docs_with_ids(
        spark, [(None, "a"), (1, "a b"), (1, "a b")]
    ).selectExpr("*", "99 AS length")
    pieces = split_into_pieces(docs, encoder, 8, 0).selectExpr(
        "*", "'x' AS offset", "'mine' AS pool"
    )
    packed = pack_pieces(pieces, 8, 1).select("doc_id", "sequence_id", "offset", "pool")
    assert packed.collect() == [
        (1, 0, 0, "mine"),
        (1, 0, 3, "mine"),
        (None, 0, 6, "mine"),
    ]
    assert (
        pack_pieces(
            split_into_pieces(docs.where("false"), encoder, 8, 0), 8, 1
        ).collect()
        == []
    )
