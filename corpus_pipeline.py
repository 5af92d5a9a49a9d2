"""Turn raw documents into packed training sequences: language and toxicity filtering, deduplication, packing.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All but the last
filter rows and preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.jaccard_join import deduplicate_by_component
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.packing import pack_pieces, compute_pool_count
from tillbook.llm.queries import (
    LANGUAGE_HOLDOUT_CONDITION,
    TOXICITY_HOLDOUT_CONDITION,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    read_table,
    build_training_chunks,
)
from tillbook.llm.runtime import stored
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model

# Accepts bilingual text but rejects an even mix of three or more languages.
MIN_LANGUAGE_SHARE = 0.4


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language reaching ``MIN_LANGUAGE_SHARE``.

    The model is trained on the input's ``lang`` column. Rows with a null ``lang`` are still scored and filtered.
    """
    model = train_language_model(docs.where(f"NOT {LANGUAGE_HOLDOUT_CONDITION}"))
    return (
        identify_languages(_nest_original_row(docs), model)
        .where(F.col("score") >= MIN_LANGUAGE_SHARE)
        .select("row.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table. Documents without words are kept."""
    labels = read_table(spark, sf_dir, "labels").where(
        f"NOT {TOXICITY_HOLDOUT_CONDITION}"
    )
    model = train_toxicity_model(docs, labels)
    return (
        score_toxicity(_nest_original_row(docs), model)
        .where(F.col("score") < TOXICITY_THRESHOLD)
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID. Rows with a null ID or no words are kept."""
    return deduplicate_by_component(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, sequence and offset. Null or empty text yields one token."""
    return pack_pieces(
        build_training_chunks(docs), SEQUENCE_TOKENS, compute_pool_count(docs)
    )


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a ``row`` struct of all input columns, so model output columns cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), "text")
