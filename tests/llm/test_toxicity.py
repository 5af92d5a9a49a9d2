"""Tests for toxicity scoring. The insults are synthetic nonsense words."""

import random

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillbook.llm.kneser_ney import SmoothingConfig
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

INSULTS = ["blorgle", "snarfwit", "grumbax"]

# A bigram of neutral words that is toxic only in this order.
TOXIC_PHRASE = "zip it"

# Neutral words from a toxic document that is heavily duplicated in the training corpus.
NEUTRAL_WORDS = "quince medlar sloe damson"


def generate_text_with_phrases(rng, phrases):
    parts = [generate_text(rng, rng.randint(5, 25)) for _ in range(3)]
    return " ".join(f"{phrase} {part}" for phrase, part in zip(phrases, parts))


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def generate_labelled_examples(rng, count):
    templates = [(["it", "zip", "it"], 0)] * 8 + [
        (["it", TOXIC_PHRASE, TOXIC_PHRASE], 1)
    ]
    return [
        (generate_text_with_phrases(rng, phrases), label)
        for _ in range(count // 10)
        for phrases, label in [*templates, (["zip", *rng.sample(INSULTS, 2)], 1)]
    ]


@pytest.fixture(scope="module")
def training(spark):
    texts, labels = zip(
        *generate_labelled_examples(random.Random(1), 1200),
        *[(f"blorgle {NEUTRAL_WORDS} grumbax", 1)] * 30,
    )
    return documents(spark, texts), create_labels_df(
        spark, [*enumerate(labels), (0, None), (None, 1), (1, 0)]
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def score_texts(spark, model, texts):
    return [
        row.score for row in score_toxicity(documents(spark, texts), model).collect()
    ]


def test_classifies_held_out_toxic_and_clean_texts(spark, model):
    texts, labels = zip(*generate_labelled_examples(random.Random(2), 300))
    assert [int(score >= 0.3) for score in score_texts(spark, model, texts)] == list(
        labels
    )


def test_duplicate_toxic_documents_do_not_bias_neutral_words(spark, model):
    assert (
        score_texts(
            spark, model, [f"{generate_text(random.Random(3), 20)} {NEUTRAL_WORDS}"]
        )[0]
        < 0.3
    )


def test_score_reflects_toxic_word_rate_over_full_text(spark, model):
    clean_text = generate_text(random.Random(4), 20_000)
    insults = " Blorgle, SNARFWIT!" * 500
    single_insult_score, toxic_suffix_score = score_texts(
        spark, model, [f"blorgle {clean_text}", clean_text + insults]
    )
    assert single_insult_score < 0.3 < toxic_suffix_score


@pytest.mark.parametrize(
    "smoothing",
    [None, SmoothingConfig(max_terms=40, max_bigrams=100)],
    ids=["whole", "pruned"],
)
def test_class_probabilities_are_positive_and_sum_to_one_for_every_context(
    training, model, smoothing
):
    class_models = (
        train_toxicity_model(*training, smoothing) if smoothing else model
    ).classes
    token_ids = np.arange(len(class_models.shared_word))
    assert not smoothing or (
        len(class_models.terms) <= 40 and len(class_models.bigrams) <= 100
    )
    for context_id in token_ids:
        probabilities = class_models.probabilities(
            np.full_like(token_ids, context_id), token_ids
        )
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_handles_edge_case_texts_duplicates_column_collisions_and_empty_input(
    spark, model
):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2).selectExpr(
        "*", "'x' AS score", "1 AS label"
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert scores[:4] == [0] * 4 and all(0 <= score < 0.3 for score in scores)
    assert score_toxicity(docs_df.where("false"), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(0, 0), (1, 1)], 0), ([(0, 1), (0, 0)], 1)]
)
def test_score_is_constant_when_a_training_class_is_missing(spark, labels, expected):
    model = train_toxicity_model(
        documents(spark, ["some words", None]), create_labels_df(spark, labels)
    )
    assert score_texts(spark, model, ["other words", ""]) == [expected, 0]
