"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for each language comes from its affixes, character n-grams and lexicon membership.
Learned transitions between languages disambiguate a word from its neighbours. Each line is a separate chain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_bytes,
    splitmix64,
    ranges,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from tillbook.llm.crf import forward_backward
from tillbook.llm.runtime import Columns, add_text_features, sanitize_text
from tillbook.llm.words import (
    Spans,
    decode,
    distinct,
    hash_strings,
    find_letter_words,
    extend_rolling_hashes,
)

UNDETERMINED = "und"

_NGRAM_LENGTHS = (1, 2, 3)
_AFFIX_LENGTHS = (2, 3, 4)
_FEATURE_BITS = 18
_MIN_LEXICON_DOC_FREQ = 3

_SPANS_PER_STEP = 512
_SPANS_PER_CHAIN = 3
_MAX_SPAN_LENGTH = 24
_LEARNING_RATE = 0.15


@dataclass(frozen=True)
class _Features:
    """Hashed features of distinct words, one row per template. Feature 0 means absent and always has zero weight."""

    at_characters: np.ndarray
    of_words: np.ndarray
    in_lexicons: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``lexicon`` holds sorted word hashes; ``listed_in`` flags their languages, with a final row for unknown words."""

    languages: list[str]
    lexicon: np.ndarray
    listed_in: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def features(self, forms: pa.Array) -> _Features:
        padded = pc.binary_join_element_wise(" ", forms, " ", "")
        lengths = np.asarray(pc.utf8_length(padded))
        offsets = lengths_to_offsets(lengths)
        char_hashes = splitmix64(decode(from_bytes(padded)[0]))
        remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(len(char_hashes))
        ngram_hashes = {1: char_hashes}
        for width in range(2, max(*_NGRAM_LENGTHS, *_AFFIX_LENGTHS) + 1):
            ngram_hashes[width] = extend_rolling_hashes(
                ngram_hashes[width - 1], np.roll(char_hashes, 1 - width)
            )

        word_hashes = hash_strings(forms)
        lexicon_indices = find_in_sorted(self.lexicon, word_hashes)
        word_features = [_hash_feature(word_hashes, 1, lexicon_indices >= 0)]
        for width in _AFFIX_LENGTHS:
            has_affix = lengths - 2 >= width
            word_features.append(
                _hash_feature(ngram_hashes[width][offsets[:-1] + 1], 2, has_affix)
            )
            word_features.append(
                _hash_feature(
                    ngram_hashes[width][offsets[1:] - 1 - width * has_affix],
                    3,
                    has_affix,
                )
            )
        ngram_features = [
            _hash_feature(ngram_hashes[width], 0, remaining_chars >= width)
            for width in _NGRAM_LENGTHS
        ]
        return _Features(
            np.array(ngram_features),
            np.array(word_features),
            self.listed_in[lexicon_indices],
            offsets,
        )

    def emissions(self, features: _Features) -> np.ndarray:
        ngram_scores = sum(
            self.feature_weights.take(feature_ids, axis=0)
            for feature_ids in features.at_characters
        )
        word_scores = sum(
            self.feature_weights.take(feature_ids, axis=0)
            for feature_ids in features.of_words
        )
        lexicon_scores = features.in_lexicons @ self.lexicon_weights.astype(np.float64)
        return (
            row_sums(ngram_scores, features.bounds, np.float32)
            + word_scores
            + lexicon_scores
        )

    def posteriors(self, words: Spans) -> np.ndarray:
        """Return the posterior probability of each language for each word, given the word's whole line."""
        forms, form_indices = _extract_word_forms(words)
        line_starts = np.searchsorted(
            words.starts, np.flatnonzero(words.content == ord("\n"))
        )
        emissions = self.emissions(self.features(forms)).take(form_indices, axis=0)
        return forward_backward(
            emissions, self.transitions, np.union1d(words.bounds, line_starts)
        )[0]


def _hash_feature(
    hashes: np.ndarray, template_id: int, is_present: np.ndarray
) -> np.ndarray:
    return (splitmix64(hashes + template_id) >> (64 - _FEATURE_BITS)).astype(
        np.int64
    ) * is_present


def _extract_word_forms(words: Spans) -> tuple[pa.Array, np.ndarray]:
    forms, form_indices = distinct(words.binaries())
    return pc.utf8_lower(forms.cast(pa.string())), form_indices


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, the dominant language, and ``score``, the expected fraction of the text in that language.

    All words in the text contribute, weighted by length; ties are broken alphabetically by language.
    A text that is null or has no letters gets ``und`` with score 0. A model trained on no languages also labels
    all other texts ``und``, with score 1. Duplicate rows are scored independently, existing columns with the
    same names are replaced, and no shuffle is required.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def identify_batch(texts: pa.Array) -> Columns:
        words = find_letter_words(*from_bytes(texts))
        weighted_posteriors = (
            broadcast_model.value.posteriors(words)
            * (words.ends - words.starts)[:, None]
        )
        language_scores = row_sums(weighted_posteriors, words.bounds, np.float64)
        languages = np.array([*broadcast_model.value.languages, UNDETERMINED], object)
        has_words = np.diff(words.bounds) > 0
        return {
            "lang_pred": languages[
                np.where(has_words, language_scores.argmax(axis=1), -1)
            ],
            # Round because floating-point error depends on the text's position in its batch.
            "score": (
                language_scores.max(axis=1)
                / np.where(has_words, language_scores.sum(axis=1), 1)
            ).round(6),
        }

    return add_text_features(
        docs, identify_batch, "lang_pred string, score double", text_col
    )


def label_words(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace ``words``: each alphabetic ``word`` in order, with its predicted ``lang`` and ``probability``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def label_batch(texts: pa.Array) -> Columns:
        words = find_letter_words(*from_bytes(texts))
        posteriors = broadcast_model.value.posteriors(words)
        languages = pa.array(broadcast_model.value.languages).take(
            posteriors.argmax(axis=1)
        )
        fields = {
            "word": words.binaries(),
            "lang": languages,
            "probability": pa.array(posteriors.max(axis=1)),
        }
        return {
            "words": to_lists(
                pa.StructArray.from_arrays(fields.values(), list(fields)), words.bounds
            )
        }

    return add_text_features(
        docs,
        label_batch,
        "words array<struct<word: string, lang: string, probability: double>>",
        text_col,
    )


def train_language_model(
    docs: DataFrame,
    *,
    sample_size: int = 4000,
    excerpt_chars: int = 1000,
    steps: int = 120,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``, ignoring rows with a null language or no letters.

    The seeded sample is stratified by language and has at most ``sample_size`` excerpts of ``excerpt_chars``
    characters. Labels are per document, so code-switched chains are synthesized by concatenating short spans from
    different excerpts. Each of the ``steps`` is an AdaGrad update on the conditional likelihood of new chains.
    """
    sample = _sample_excerpts(docs, sample_size, excerpt_chars, seed)
    words = find_letter_words(*from_bytes(sample["excerpt"].combine_chunks()))
    nonempty_rows = np.flatnonzero(np.diff(words.bounds))
    languages, labels = np.unique(
        np.asarray(sample["lang"])[nonempty_rows], return_inverse=True
    )
    offsets = np.unique(words.bounds)
    forms, form_indices = _extract_word_forms(words)
    model = _init_model(
        languages.tolist() or [UNDETERMINED],
        hash_strings(forms)[form_indices],
        offsets,
        labels,
    )
    if len(languages) < 2:
        return model

    weights = (model.feature_weights, model.lexicon_weights, model.transitions)
    accumulators = [np.ones_like(weight) for weight in weights]
    rng = np.random.default_rng(seed)
    for _ in range(steps):
        word_indices, gold_labels, chain_offsets = _sample_training_chains(
            offsets, labels, rng
        )
        batch_form_indices, inverse_indices = np.unique(
            form_indices[word_indices], return_inverse=True
        )
        gradients = _compute_gradients(
            model,
            model.features(forms.take(batch_form_indices)),
            inverse_indices,
            gold_labels,
            chain_offsets,
        )
        for weight, accumulator, gradient in zip(weights, accumulators, gradients):
            accumulator += gradient * gradient
            weight += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _sample_excerpts(
    docs: DataFrame, sample_size: int, excerpt_chars: int, seed: int
) -> pa.Table:
    """Sample the lowest-hash excerpt per language and hash bucket, which lets tasks filter before the shuffle."""
    labelled_docs = docs.where("lang IS NOT NULL").select("lang", sanitize_text())
    num_buckets = max(
        1, sample_size // max(1, labelled_docs.select("lang").distinct().count())
    )
    start_expr = f"1 + pmod(draw div {num_buckets}, greatest(length(text) - {excerpt_chars}, 0) + 1)"
    excerpts = labelled_docs.selectExpr(
        "lang", "text", f"xxhash64({seed}, text) AS draw"
    ).selectExpr(
        "lang",
        "draw",
        f"pmod(draw, {num_buckets}) AS slot",
        f"substring(text, int({start_expr}), {excerpt_chars}) AS excerpt",
    )
    row_number_expr = "row_number() OVER (PARTITION BY lang, slot ORDER BY draw)"
    sampled = excerpts.selectExpr("*", f"{row_number_expr} AS turn").where("turn = 1")
    return (
        sampled.orderBy("slot", "lang")
        .limit(sample_size)
        .select("lang", "excerpt")
        .toArrow()
    )


def _init_model(
    languages: list[str], hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> LanguageModel:
    """Create a zero-weight model whose per-language lexicons hold words that meet the minimum document frequency."""
    num_languages = len(languages)
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)
    word_ids, excerpt_indices = np.divmod(
        np.unique(word_ids * len(offsets) + offsets_to_row_indices(offsets)),
        len(offsets),
    )
    word_language_keys, doc_freqs = np.unique(
        word_ids * num_languages + labels[excerpt_indices], return_counts=True
    )
    word_ids, language_ids = np.divmod(
        word_language_keys[doc_freqs >= _MIN_LEXICON_DOC_FREQ], num_languages
    )
    lexicon_word_ids, lexicon_indices = np.unique(word_ids, return_inverse=True)
    lexicon_membership = np.zeros(
        (len(lexicon_word_ids) + 1, num_languages), np.float32
    )
    lexicon_membership[lexicon_indices, language_ids] = 1
    weights = (
        np.zeros((num_rows, num_languages), np.float32)
        for num_rows in (1 << _FEATURE_BITS, num_languages, num_languages)
    )
    return LanguageModel(
        languages, vocabulary[lexicon_word_ids], lexicon_membership, *weights
    )


def _sample_training_chains(
    offsets: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample random spans, balanced across languages, and return their word indices, labels and chain offsets."""
    sampling_weights = 1 / np.bincount(labels)[labels]
    excerpt_indices = rng.choice(
        len(labels), _SPANS_PER_STEP, p=sampling_weights / sampling_weights.sum()
    )
    excerpt_lengths = np.diff(offsets)[excerpt_indices]
    lengths = np.minimum(
        rng.integers(1, _MAX_SPAN_LENGTH + 1, _SPANS_PER_STEP), excerpt_lengths
    )
    starts = offsets[excerpt_indices] + rng.integers(0, excerpt_lengths - lengths + 1)
    span_offsets = lengths_to_offsets(lengths)
    chain_offsets = np.union1d(span_offsets[::_SPANS_PER_CHAIN], span_offsets[-1:])
    return (
        ranges(starts, lengths),
        np.repeat(labels[excerpt_indices], lengths),
        chain_offsets,
    )


def _compute_gradients(
    model: LanguageModel,
    features: _Features,
    form_indices: np.ndarray,
    gold_labels: np.ndarray,
    chain_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return gradients (observed minus expected counts) for the hashed feature, lexicon and transition weights."""
    emissions = model.emissions(features)
    posteriors, expected_transitions = forward_backward(
        emissions[form_indices], model.transitions, chain_offsets
    )
    posteriors[np.arange(len(gold_labels)), gold_labels] -= 1
    emission_grads = np.zeros(emissions.shape, np.float32)
    np.subtract.at(emission_grads, form_indices, posteriors.astype(np.float32))

    feature_grads = np.zeros_like(model.feature_weights)
    for label, word_grads in enumerate(emission_grads.T):
        char_grads = np.repeat(word_grads, np.diff(features.bounds))
        for feature_ids, grads in (
            (features.at_characters, char_grads),
            (features.of_words, word_grads),
        ):
            np.add.at(
                feature_grads[:, label],
                feature_ids.ravel(),
                np.tile(grads, len(feature_ids)),
            )
    feature_grads[0] = 0

    non_start_indices = np.setdiff1d(np.arange(len(gold_labels)), chain_offsets)
    observed_transitions = np.zeros_like(expected_transitions)
    np.add.at(
        observed_transitions,
        (gold_labels[non_start_indices - 1], gold_labels[non_start_indices]),
        1,
    )
    return (
        feature_grads,
        features.in_lexicons.T @ emission_grads,
        observed_transitions - expected_transitions,
    )
