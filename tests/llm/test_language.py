import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tillbook.llm.crf import forward_backward
from tillbook.llm.language import identify_languages, label_words, train_language_model

# A word that appears in every synthetic language.
SHARED_WORD = "oho"


def labelled(spark, rows):
    return spark.createDataFrame(list(rows), "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    languages = ["ka"] * 150 + ["gr"] * 30 + ["ле"] * 30
    rows = [
        (
            f"{generate_text(rng, 20, lang)} {SHARED_WORD} {generate_text(rng, 20, lang)}",
            lang,
        )
        for lang in languages
    ]
    ignored_rows = [(None, "ka"), ("123", "digits"), (generate_text(rng, 30), None)]
    return train_language_model(labelled(spark, rows + ignored_rows), steps=40)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    offsets = np.array([0, 3, 3, 4, 9, 12])
    emissions = 4 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        weights = {
            path: np.exp(sum(emissions[index] for index in enumerate(path, start)))
            * np.exp(sum(transitions[label_pair] for label_pair in pairwise(path)))
            for path in product(range(3), repeat=end - start)
        }
        for path, weight in weights.items():
            for matrix, indices in (
                (posteriors, enumerate(path, start)),
                (transition_counts, pairwise(path)),
            ):
                for index in indices:
                    matrix[index] += weight / sum(weights.values())
    actual = forward_backward(emissions, transitions, offsets)
    assert actual[0] == pytest.approx(posteriors) and actual[1] == pytest.approx(
        transition_counts
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    rows = [
        (generate_text(rng, rng.randint(3, 30), lang).upper(), lang)
        for lang in SYLLABLES
        for _ in range(50)
    ]
    predictions = identify_languages(labelled(spark, rows), model).collect()
    assert model.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.8 < row.score <= 1 for row in predictions
    )


def test_labels_code_switched_text_and_resolves_shared_word_from_context(spark, model):
    rng = random.Random(3)
    languages = ("gr", "ka", "ле")
    text = ", ".join(
        f"{generate_text(rng, 4, lang)} {SHARED_WORD} {generate_text(rng, 4, lang)}"
        for lang in languages
    )
    words, null_text_words = (
        row.words
        for row in label_words(documents(spark, [text, None]), model).collect()
    )
    assert [word.word for word in words] == text.replace(",", "").split()
    assert [word.lang for word in words] == [
        lang for lang in languages for _ in range(9)
    ] and null_text_words == []


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 8000, 'ka')} {generate_text(rng, 12_000, 'gr')}"
    row = identify_languages(documents(spark, [text]), model).first()
    assert row.lang_pred == "gr" and row.score == pytest.approx(0.68, abs=0.02)


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, "🍵\ufe0f \u0301", *EDGE_CASE_TEXTS]
    ).selectExpr("*", "'x' AS score")
    for row in identify_languages(docs, model).collect():
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(docs.where("text IS NULL"), model).select(
        "score"
    ).collect() == [(0,), (0,)]
    assert identify_languages(docs.where("false"), model).collect() == []


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), ([("kaki", "ka")], "ka")])
def test_model_with_fewer_than_two_languages_predicts_constant_label(
    spark, rows, answer
):
    predictions = identify_languages(
        documents(spark, ["word"]), train_language_model(labelled(spark, rows))
    )
    assert predictions.select("lang_pred", "score").collect() == [(answer, 1)]
