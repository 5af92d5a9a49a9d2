"""Two interpolated Kneser-Ney word bigram models, one per class, that back off to shared counts.

    P_c(w | v) = own_c(v w) + rest_c(v) * (own_c(w) + rest_c * S(w | v))

``own_c(v w)`` is the bigram's discounted relative frequency in class ``c``, ``own_c(w)`` is the discounted
continuation probability (the fraction of the class's distinct bigrams that end in ``w``), and each ``rest`` is
the remaining mass, used as the backoff weight. Only discriminative words and bigrams have class-specific counts.
All others, especially rare ones, are pooled in the shared Kneser-Ney model ``S`` so that sampling noise between
the classes cancels out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    is_run_start,
    from_bytes,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tillbook.llm.runtime import (
    prepare_workers,
    iter_text_slices,
    stored,
    collect_top_k,
)
from tillbook.llm.words import distinct, hash_strings, find_letter_words
from tillbook.operators.frames import with_columns, summarize

# Symbols 0 and 1 are reserved for start-of-text and unknown words; vocabulary ids follow.
_START, _UNKNOWN, _FIRST_TERM = range(3)
_SYMBOL_BITS = 18
_STEM_CHARS = 5
_MAX_TERM_LENGTH = 64

_CLASSES = (0, 1)
_COUNTS_SCHEMA = "label int, uses long, texts long, contexts long"


@dataclass(frozen=True)
class SmoothingConfig:
    """``max_terms`` and ``max_bigrams`` limit the model size; the mass of pruned entries goes to the backoff model.

    An n-gram is discriminative if its relative document frequency in one class is at least ``min_ratio`` times
    that in the other, and the G-test statistics for its document and context counts reach their thresholds. The
    defaults correspond to significance levels of 1% and 0.01% respectively.
    """

    discount: float = 0.75
    min_text_evidence: float = 6.63
    min_context_evidence: float = 15.14
    min_ratio: float = 3.0
    min_texts: int = 20
    max_terms: int = 1 << 16
    max_bigrams: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            not 0 < self.discount < 1
            or self.max_terms + _FIRST_TERM > 1 << _SYMBOL_BITS
        ):
            raise ValueError(
                f"The discount must lie between 0 and 1, and max_terms below 2 ** {_SYMBOL_BITS} - 1."
            )


@dataclass(frozen=True)
class ClassModels:
    """Fitted models. Rows 0 and 1 of ``own_bigram`` and ``rest_after`` are the classes; row 2 is the shared model.

    The last column of ``own_bigram`` is 0 and is used for any bigram missing from ``bigrams``.
    """

    terms: pa.Array
    bigrams: pd.Index
    own_bigram: np.ndarray
    rest_after: np.ndarray
    own_word: np.ndarray
    shared_word: np.ndarray

    def probabilities(
        self, prev_symbols: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the per-class probability of each symbol given the previous symbol."""
        bigram_probs = self.own_bigram.take(
            self.bigrams.get_indexer(prev_symbols << _SYMBOL_BITS | symbols), axis=1
        )
        backoff_weights = self.rest_after.take(prev_symbols, axis=1)
        shared_probs = bigram_probs[2] + backoff_weights[2] * self.shared_word[symbols]
        backoff_probs = (
            self.own_word.take(symbols, axis=1)
            + (1 - self.own_word.sum(axis=1, keepdims=True)) * shared_probs
        )
        return bigram_probs[:2] + backoff_weights[:2] * backoff_probs

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean log-probability per word for each class (0 if no words), and the word counts."""
        symbols, offsets = _encode_symbols(texts, self.terms)
        log_probs = np.log(self.probabilities(_lag_values(symbols, offsets), symbols))
        word_counts = np.diff(offsets)
        return (
            np.array([row_sums(row, offsets, np.float64) for row in log_probs])
            / word_counts.clip(min=1),
            word_counts,
        )


def fit_class_models(
    labelled_docs: DataFrame, config: SmoothingConfig = SmoothingConfig()
) -> ClassModels:
    """Fit smoothed bigram models on a materialized DataFrame with ``text`` and ``label`` (0 or 1) columns.

    The vocabulary takes discriminative words and stems first, then frequent words. An out-of-vocabulary word maps
    to its stem if that is discriminative, which covers unseen inflections, and otherwise to the unknown symbol.
    """
    spark = labelled_docs.sparkSession
    prepare_workers(spark)
    class_sizes = dict(labelled_docs.groupBy("label").count().collect())
    discriminative_expr = _is_discriminative(
        [max(class_sizes.get(label, 0), 1) for label in _CLASSES], config
    )
    priority_expr = "if(telling, 1e18, 1) * (texts_0 + texts_1)"

    term_counts = _aggregate_counts(
        labelled_docs.mapInArrow(_count_terms, f"key string, {_COUNTS_SCHEMA}"),
        discriminative_expr,
    )
    frequent_expr = (
        f"texts_0 + texts_1 >= {config.min_texts} AND NOT endswith(key, '*')"
    )
    candidate_terms = stored(
        term_counts.where(f"telling OR {frequent_expr}"), "term-counts"
    )
    vocabulary = collect_top_k(candidate_terms, priority_expr, "key", config.max_terms)
    terms = vocabulary["key"].combine_chunks()

    count_bigrams = partial(_count_bigrams, spark.sparkContext.broadcast(terms))
    bigram_counts = stored(
        _aggregate_counts(
            labelled_docs.mapInArrow(count_bigrams, f"key long, {_COUNTS_SCHEMA}"),
            discriminative_expr,
        ),
        "bigram-counts",
    )
    top_bigrams = collect_top_k(
        bigram_counts.where("telling OR texts_0 + texts_1 > 1"),
        priority_expr,
        "key",
        config.max_bigrams,
    )
    is_discriminative_term = np.append(
        np.zeros(_FIRST_TERM, bool), np.asarray(vocabulary["telling"])
    )
    return _smooth(
        terms,
        is_discriminative_term,
        top_bigrams,
        _symbol_totals(bigram_counts, len(is_discriminative_term)),
        config.discount,
    )


def _smooth(
    terms: pa.Array,
    is_discriminative_term: np.ndarray,
    top_bigrams: pa.Table,
    totals: dict[str, np.ndarray],
    discount: float,
) -> ClassModels:
    def discount_and_normalize(counts: np.ndarray, total: np.ndarray) -> np.ndarray:
        return (counts - discount).clip(min=0) / np.maximum(total, 1)

    keys = np.asarray(top_bigrams["key"])
    is_discriminative_bigram = np.asarray(top_bigrams["telling"])
    prev_symbols, symbols = np.divmod(keys, 1 << _SYMBOL_BITS)
    bigram_counts = np.array(
        [top_bigrams[f"uses_{label}"].to_numpy() for label in _CLASSES]
    )
    context_totals = np.array([totals[f"followed_{label}"] for label in _CLASSES])[
        :, prev_symbols
    ]
    pooled_probs = discount_and_normalize(
        bigram_counts.sum(axis=0)
        * ~(is_discriminative_bigram | is_discriminative_term[symbols]),
        context_totals.sum(axis=0),
    )
    bigram_probs = np.vstack(
        [
            discount_and_normalize(
                bigram_counts * is_discriminative_bigram, context_totals
            ),
            pooled_probs,
        ]
    )
    backoff_weights = 1 - np.array(
        [
            np.bincount(prev_symbols, probs, len(is_discriminative_term))
            for probs in bigram_probs
        ]
    )

    continuation_counts = np.array([totals[f"continued_{label}"] for label in _CLASSES])
    continuation_probs = discount_and_normalize(
        continuation_counts * is_discriminative_term,
        continuation_counts.sum(axis=1, keepdims=True),
    )
    shared_counts = totals["continued"] * ~is_discriminative_term + 1
    bigram_probs = np.pad(bigram_probs, ((0, 0), (0, 1)))
    return ClassModels(
        terms,
        pd.Index(keys),
        bigram_probs,
        backoff_weights,
        continuation_probs,
        shared_counts / shared_counts.sum(),
    )


def _symbol_totals(bigrams: DataFrame, symbol_count: int) -> dict[str, np.ndarray]:
    """Count each symbol's occurrences as a context (``followed``) and its distinct predecessors (``continued``)."""
    context_aggs = {f"followed_{label}": f"sum(uses_{label})" for label in _CLASSES}
    continuation_aggs = {
        f"continued_{label}": f"count_if(uses_{label} > 0)" for label in _CLASSES
    } | {"continued": "count(*)"}
    totals = {}
    for operator, aggregates in (("div", context_aggs), ("%", continuation_aggs)):
        totals_df = summarize(
            with_columns(bigrams, symbol=f"key {operator} {1 << _SYMBOL_BITS}"),
            ["symbol"],
            **aggregates,
        )
        table = totals_df.toArrow()
        totals |= {
            name: np.bincount(table["symbol"], table[name], symbol_count)
            for name in aggregates
        }
    return totals


def _aggregate_counts(partial_counts: DataFrame, discriminative_expr: str) -> DataFrame:
    aggregates = {
        f"{name}_{label}": f"{function}(if(label = {label}, {name}, 0))"
        for name, function in (
            ("uses", "sum"),
            ("texts", "sum"),
            ("contexts", "bit_or"),
        )
        for label in _CLASSES
    }
    return with_columns(
        summarize(partial_counts, ["key"], **aggregates), telling=discriminative_expr
    ).drop("contexts_0", "contexts_1")


def _is_discriminative(class_sizes: list[int], config: SmoothingConfig) -> str:
    """Build a SQL predicate that tests whether an n-gram's frequency differs significantly between the classes.

    Duplicate documents are not independent observations, so the test also uses the Kneser-Ney continuation count:
    the number of distinct preceding words, estimated from the 64-bit ``contexts`` bitmap.
    """

    def g_statistic_expr(counts: list[str]) -> str:
        expected_counts = [
            f"(({' + '.join(counts)}) * {size / sum(class_sizes)}D)"
            for size in class_sizes
        ]
        return " + ".join(
            f"if({observed} > 0, 2 * {observed} * ln({observed} / {expected}), 0)"
            for observed, expected in zip(counts, expected_counts)
        )

    doc_freqs = [f"texts_{label}" for label in _CLASSES]
    continuation_counts = [
        f"least(uses_{label}, -64 * ln(1 - bit_count(contexts_{label}) / 64))"
        for label in _CLASSES
    ]
    rates = ", ".join(
        f"{count} / {size}" for count, size in zip(doc_freqs, class_sizes)
    )
    return (
        f"{g_statistic_expr(doc_freqs)} >= {config.min_text_evidence} "
        f"AND {g_statistic_expr(continuation_counts)} >= {config.min_context_evidence} "
        f"AND greatest({rates}) >= {config.min_ratio} * least({rates})"
    )


def _extract_word_forms(
    texts: pa.Array,
) -> tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (lowercased), their stems, each token's index into them, and the text offsets."""
    words = find_letter_words(*from_bytes(texts))
    raw_forms, form_indices = distinct(words.binaries())
    forms = pc.utf8_lower(raw_forms.cast(pa.string()))
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(forms, 0, _STEM_CHARS), "*", ""
    )
    return (
        pc.if_else(pc.greater(pc.utf8_length(forms), _MAX_TERM_LENGTH), "?", forms),
        stems,
        form_indices,
        words.bounds,
    )


def _encode_symbols(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    forms, stems, form_indices, offsets = _extract_word_forms(texts)
    term_indices = pc.coalesce(
        pc.index_in(forms, terms), pc.index_in(stems, terms)
    ).fill_null(_UNKNOWN - _FIRST_TERM)
    return (np.asarray(term_indices).astype(np.int64) + _FIRST_TERM)[
        form_indices
    ], offsets


def _lag_values(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    lagged = np.roll(values, 1)
    lagged[offsets[offsets < len(values)]] = _START
    return lagged


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            forms, stems, form_indices, offsets = _extract_word_forms(
                batch["text"][rows]
            )
            contexts = _lag_values(
                (hash_strings(forms) % 64).astype(np.int64)[form_indices], offsets
            )
            for terms, term_indices in (distinct(forms), distinct(stems)):
                counts = _count_by_key_and_label(
                    term_indices[form_indices].astype(np.int64),
                    contexts,
                    offsets,
                    np.asarray(batch["label"][rows]),
                )
                yield counts.set_column(0, "key", terms.take(counts["key"]))


def _count_bigrams(
    terms: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in iter_text_slices(batch["text"]):
            symbols, offsets = _encode_symbols(batch["text"][rows], terms.value)
            prev_symbols = _lag_values(symbols, offsets)
            contexts = _lag_values(prev_symbols, offsets) % 64
            yield _count_by_key_and_label(
                prev_symbols << _SYMBOL_BITS | symbols,
                contexts,
                offsets,
                np.asarray(batch["label"][rows]),
            )


def _count_by_key_and_label(
    keys: np.ndarray, contexts: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> pa.RecordBatch:
    """Aggregate one slice by key and label: count (``uses``), document frequency (``texts``) and context bitmap."""
    text_indices = offsets_to_row_indices(offsets)
    text_bits = len(offsets).bit_length()
    packed = np.sort(
        ((keys << 1 | labels[text_indices]) << text_bits | text_indices) << 6 | contexts
    )
    group_offsets = run_offsets(packed >> (text_bits + 6))
    key, label = np.divmod(packed[group_offsets[:-1]] >> (text_bits + 6), 2)
    return pa.record_batch(
        {
            "key": key,
            "label": label.astype(np.int32),
            "uses": np.diff(group_offsets),
            "texts": row_sums(is_run_start(packed >> 6), group_offsets),
            "contexts": np.bitwise_or.reduceat(1 << (packed & 63), group_offsets[:-1]),
        }
    )
