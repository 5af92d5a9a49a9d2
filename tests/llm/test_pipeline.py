"""End-to-end pipeline tests on a synthetic corpus with rows for each filter stage to drop."""

import random

import pytest

import corpus_pipeline
from tests.llm.corpus import SYLLABLES, edited, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, score string, row int"


def create_corpus(spark, corpus_dir, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return spark.read.parquet(str(corpus_dir / "documents.parquet"))


def test_each_stage_drops_exactly_the_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (generate_text(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(60)
    ]
    clean_rows += [
        (generate_text(rng, 20_000), None),
        (f"{generate_text(rng, 40)} {generate_text(rng, 30, 'gr')}", None),
    ]
    multilingual_text = " ".join(
        generate_text(rng, num_words, lang)
        for lang, num_words in zip(SYLLABLES, (60, 42, 30))
    )
    dropped_by_stage = {
        "language_id": [
            (None, "ka"),
            ("", "ka"),
            ("1 2 3", "gr"),
            (multilingual_text, None),
        ],
        "toxicity": [
            (" blorgle ".join(generate_text(rng, 15, lang) for _ in range(4)), lang)
            for _, lang in clean_rows[:180:5]
        ],
        "near_duplicates": [
            clean_rows[0],
            (edited(rng, clean_rows[1][0], 1), "ka"),
            (clean_rows[2][0].upper(), "ka"),
        ],
    }
    tagged_rows = [(None, *row) for row in clean_rows] + [
        (stage, *row) for stage, rows in dropped_by_stage.items() for row in rows
    ]
    rows = [
        (doc_id, text, lang, None, "mine", 7)
        for doc_id, (_, text, lang) in enumerate(tagged_rows)
    ]
    labels = [
        (doc_id, int(stage == "toxicity"))
        for doc_id, (stage, _, _) in enumerate(tagged_rows)
    ]
    docs = create_corpus(spark, tmp_path, [*rows, rows[3]], labels)
    expected_rows = set(rows)

    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        expected_rows -= {row for row in rows if tagged_rows[row[0]][0] == name}
        assert set(docs.collect()) == expected_rows
    first_pieces = corpus_pipeline.run(spark, str(tmp_path)).where("piece = 0")
    assert sorted(row.doc_id for row in first_pieces.collect()) == list(
        range(len(clean_rows))
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, "a text without id or language", None, None, None, None)]]
)
def test_corpus_without_training_labels_passes_through(spark, tmp_path, rows):
    create_corpus(spark, tmp_path, rows, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(rows)
