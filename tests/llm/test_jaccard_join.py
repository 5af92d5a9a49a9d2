import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import LARGE_DATA_CONF, to_multiset, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    create_docs_with_ids,
)
from tillbook.llm import shingle_sets
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_component,
    find_similar_pairs,
    find_similarity_components,
)
from tillbook.llm.prefix_index import PrefixIndex


def build_shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def meets_jaccard_threshold(left, right, threshold=Fraction(3, 4)):
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(shingles_by_id):
    component_ids = {doc_id: doc_id for doc_id in shingles_by_id}
    for left, right in combinations(shingles_by_id, 2):
        if component_ids[left] != component_ids[right] and meets_jaccard_threshold(
            shingles_by_id[left], shingles_by_id[right]
        ):
            low, high = sorted((component_ids[left], component_ids[right]))
            component_ids = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (doc_id, len(shingles_by_id[doc_id]), component_ids[doc_id])
        for doc_id in shingles_by_id
    ]


@pytest.fixture(scope="module")
def rows():
    """Build rows with near duplicates of one text (about a third), exact duplicates, chained edits, a shared template and borderline pairs."""
    rng = random.Random(1)
    original = generate_text(rng, 100)
    template = generate_text(rng, 80)
    edit_chain = [generate_text(rng, 90)]
    for _ in range(30):
        edit_chain.append(edited(rng, edit_chain[-1], 1))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        *edit_chain,
        *[generate_text(rng, 30)] * 40,
    ]
    texts += [edited(rng, original, rng.randrange(7)) for _ in range(160)]
    texts += [f"{template} {generate_text(rng, rng.randint(8, 30))}" for _ in range(60)]
    texts += [
        edited(rng, text, num_edits)
        for text in [generate_text(rng, 60) for _ in range(40)]
        for num_edits in (0, 2)
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    long_text = generate_text(rng, 20_000)
    texts += [long_text, edited(rng, long_text, 300), long_text[: len(long_text) // 2]]
    return list(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))


@pytest.mark.parametrize(
    "block_tokens", [1 << 19, 1 << 13], ids=["one block", "many blocks"]
)
def test_components_match_brute_force(spark, rows, block_tokens, monkeypatch):
    monkeypatch.setattr(shingle_sets, "_HOT_FROM", 1 if block_tokens < 1 << 19 else 32)
    with settings(spark, LARGE_DATA_CONF):
        components = to_multiset(
            find_similarity_components(
                create_docs_with_ids(spark, rows),
                SimilarityConfig(block_tokens=block_tokens),
            )
        )
    assert components == to_multiset(
        brute_force_components({doc_id: build_shingles(text) for doc_id, text in rows})
    )


def test_finds_all_similar_distinct_sets_and_one_pair_per_exact_duplicate(spark, rows):
    canonical_ids, expected = {}, []
    for doc_id, text in sorted(rows):
        if (shingles := build_shingles(text)) and canonical_ids.setdefault(
            shingles, doc_id
        ) != doc_id:
            expected.append((doc_id, canonical_ids[shingles], len(shingles), 1.0))
    for left, right in combinations(canonical_ids, 2):
        if meets_jaccard_threshold(left, right, Fraction(4, 5)):
            expected.append(
                (
                    canonical_ids[right],
                    canonical_ids[left],
                    len(left & right),
                    len(left & right) / len(left | right),
                )
            )
    assert to_multiset(
        find_similar_pairs(
            create_docs_with_ids(spark, rows),
            SimilarityConfig(0.8, block_tokens=1 << 14),
        )
    ) == to_multiset(expected)


def test_prefix_extends_only_for_sets_with_many_candidates_without_false_negatives():
    rng = np.random.default_rng(2)
    common_tokens = np.arange(5000, 5150)
    token_sets = [np.arange(-100, 0)]
    token_sets += [
        np.union1d(rng.integers(0, 5000, rng.integers(20, 32)), common_tokens)
        for _ in range(400)
    ]
    sizes = np.array([len(tokens) for tokens in token_sets])
    index = PrefixIndex(
        sizes, np.concatenate(token_sets), lengths_to_offsets(sizes), Fraction(3, 4)
    )
    required_overlaps = []
    for tokens in token_sets[:60]:
        codes = index.codes(tokens)
        candidates = index.candidates(
            len(tokens), codes, np.ones(len(token_sets), bool)
        )
        expected_rows = [
            row
            for row, other in enumerate(token_sets)
            if meets_jaccard_threshold(set(tokens), set(other))
        ]
        assert (
            index.verify(len(tokens), codes, candidates.rows)[0].tolist()
            == expected_rows
        )
        assert candidates.matches.min() >= candidates.required
        required_overlaps.append(candidates.required)
    assert required_overlaps[0] == 1 < min(required_overlaps[1:])


def test_deduplicate_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (5, "same text"),
        (2, "Same  text"),
        (2, "Same  text"),
        (7, "b"),
        (7, "a"),
        (8, None),
        (9, ""),
    ]
    docs = create_docs_with_ids(spark, [*rows, *[(None, "same text")] * 2]).selectExpr(
        "'x' AS component_id", "*", "0 AS turn"
    )
    expected = [
        (2, "Same  text"),
        (7, "a"),
        (8, None),
        (9, ""),
        *[(None, "same text")] * 2,
    ]
    assert to_multiset(deduplicate_by_component(docs)) == to_multiset(
        ("x", *row, 0) for row in expected
    )


def test_rows_with_same_id_are_treated_as_one_document(spark):
    rows = [
        (1, "a b c d e f g h"),
        (2, "a b c d e f"),
        (2, "b c d e f g"),
        (2, None),
        (3, "x"),
        (3, "x"),
        (3, "y"),
    ]
    assert sorted(
        find_similarity_components(create_docs_with_ids(spark, rows)).collect()
    ) == [(1, 4, 1), (2, 3, 1), (3, 2, 3)]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_documents_without_words_form_singleton_components(spark, texts):
    assert sorted(find_similarity_components(documents(spark, texts)).collect()) == [
        (n, 0, n) for n in range(len(texts))
    ]
