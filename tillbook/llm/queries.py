"""Queries that run each operator on a full corpus table with production settings and return a compact result.

The corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.bpe import BytePairCodec, encode_texts
from tillbook.llm.graph_search import search
from tillbook.llm.jaccard_join import find_similarity_components
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.neighbour_graph import build_graph
from tillbook.llm.packing import split_into_pieces, pack_pieces, compute_pool_count
from tillbook.llm.repetition import evaluate_repetition
from tillbook.llm.sharding import assign_shards
from tillbook.llm.token_shards import write_token_shards
from tillbook.llm.tokenizing import LibraryEncoder, tokenizer_file
from tillbook.llm.toxicity import score_toxicity, train_toxicity_model
from tillbook.llm.url_filter import filter_urls, create_rule_table
from tillbook.operators.frames import select_columns
from tillbook.sources.scratch import new_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SHARD_COUNT = 24
TOXICITY_THRESHOLD = 0.3

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")

# Predicates selecting the holdout documents, whose labels are excluded from training to measure model accuracy.
LANGUAGE_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 3 <=> 1"
TOXICITY_HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repetition_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    evaluated_df = evaluate_repetition(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).drop("text")
    leading_cols = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
    metric_cols = [
        name
        for name in evaluated_df.columns
        if name not in (*leading_cols, "failed_rules")
    ]
    return evaluated_df.selectExpr(
        *leading_cols, *metric_cols, "array_join(failed_rules, '|') AS failed_rules"
    )


def page_verdicts(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Check each page against the default URL allow and block rules, using its links and crawler ``redirects``."""
    rules = create_rule_table(
        pages.sparkSession, allow=ALLOWED_URLS, block=BLOCKED_URLS
    )
    return select_columns(
        filter_urls(pages, rules, redirects),
        "page_id host path rule verdict alias_group blocked_by",
    )


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return search(build_graph(embeddings), embeddings.where("vec_id % 50 = 0"), k=5)


def wavelet_token_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token shards, then read them back and return each document's position and checksum."""
    encoder = LibraryEncoder(tokenizer_file(WORD_TOKENIZER))
    output_dir = new_scratch_folder(spark, "token-shards")
    shards = write_token_shards(
        read_table(spark, source_dir, "documents"), output_dir.uri, encoder, end_id=1
    )
    return shards.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def stratified_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shard, slot, checksum and size (including an 8-byte id), balancing shards by row count."""
    documents = read_table(spark, source_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return assign_shards(documents, SHARD_COUNT).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, source_dir, "documents")
    model = train_language_model(documents.where(f"NOT {LANGUAGE_HOLDOUT_CONDITION}"))
    predictions = identify_languages(documents, model)
    return predictions.selectExpr(
        "doc_id", f"{LANGUAGE_HOLDOUT_CONDITION} AS held_out", "lang_pred", "score"
    )


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(BYTE_TOKENIZER))
    return encode_texts(
        read_table(spark, source_dir, "documents"), codec, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Split ``docs`` into pieces for sequence packing, each with its token ids and their checksum."""
    pieces = split_into_pieces(
        docs, LibraryEncoder(tokenizer_file(BYTE_TOKENIZER)), SEQUENCE_TOKENS, end_id=0
    )
    return pieces.selectExpr("*", "crc32(ids) AS ids_crc32")


def best_fit_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents and return each piece's sequence id and offset."""
    documents = read_table(spark, source_dir, "documents")
    return pack_pieces(
        build_training_chunks(documents).drop("ids"),
        SEQUENCE_TOKENS,
        compute_pool_count(documents),
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with Jaccard similarity >= 0.75 on 5-word shingles."""
    return find_similarity_components(read_table(spark, source_dir, "documents"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    documents = read_table(spark, source_dir, "documents")
    train_labels = read_table(spark, source_dir, "labels").where(
        f"NOT {TOXICITY_HOLDOUT_CONDITION}"
    )
    return score_toxicity(
        documents, train_toxicity_model(documents, train_labels)
    ).selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )
