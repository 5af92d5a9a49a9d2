"""Repetition quality filters based on the fraction of a text covered by duplicate n-grams and lines.

Default thresholds are from Rae et al., "Scaling Language Models" (2021), table A1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    from_bytes,
    splitmix64,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
)
from tillbook.llm.runtime import Columns, add_text_features
from tillbook.llm.words import (
    Spans,
    extend_rolling_hashes,
    find_byte_runs,
    split_on_whitespace,
    window_hashes,
)


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds for the repetition filter. A text fails only if it strictly violates one."""

    min_words: int = 20
    window: int = 8
    max_repeat_word_percent: int = 30
    max_dup_line_share: float = 0.30
    max_dup_line_char_share: float = 0.20
    max_dup_ngram_char_share: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )
    symbols: bytes = b"#*$%&|<>"


def evaluate_repetition(
    docs: DataFrame,
    rules: RepetitionThresholds = RepetitionThresholds(),
    text_col: str = "text",
) -> DataFrame:
    """Add repetition metrics and pass/fail columns in a single pass, without a shuffle.

    Words are split on ASCII whitespace and lines on line feeds. Character counts are code points within words.

    - ``n_words``, ``word_chars``, ``n_symbols`` and ``n_lines``: basic counts, excluding blank lines.
    - ``n_dup_lines`` and ``dup_line_chars``: line and character counts for lines that duplicate an earlier line.
    - ``dup_<n>gram_chars``: characters in n-grams that duplicate an earlier one, with overlaps counted once.
    - ``n_repeat_words``: words in any repeated window of ``rules.window`` words, including its first occurrence.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``failed_rules``: names of the metrics that violate their threshold. ``kept`` is true if there are none.

    Null or empty text has no words and fails. Texts are never truncated, duplicate rows are evaluated
    independently, and existing columns with these names are replaced. Words and lines are compared by 64-bit hash.
    """
    ratio_limits = {
        "n_dup_lines": ("n_lines", rules.max_dup_line_share),
        "dup_line_chars": ("word_chars", rules.max_dup_line_char_share),
        **{
            f"dup_{n}gram_chars": ("word_chars", limit)
            for n, limit in rules.max_dup_ngram_char_share.items()
        },
    }
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_lines",
        "n_repeat_words",
        *ratio_limits,
    ]
    metrics_df = add_text_features(
        docs,
        partial(_compute_repetition_metrics, rules),
        ", ".join(f"{name} long" for name in metric_cols),
        text_col,
    )
    base_conditions = {
        "n_words": f"n_words < {rules.min_words}",
        "n_repeat_words": f"100 * n_repeat_words > {rules.max_repeat_word_percent} * n_words",
    }
    fail_conditions = base_conditions | {
        metric: f"{metric} > {limit} * {total}"
        for metric, (total, limit) in ratio_limits.items()
    }
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(F.expr(condition), name)
                for name, condition in fail_conditions.items()
            )
        )
    )
    return metrics_df.withColumns(
        {
            "base_failed": F.expr(" OR ".join(base_conditions.values())),
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }
    )


def _compute_repetition_metrics(
    rules: RepetitionThresholds, texts: pa.Array
) -> Columns:
    content, offsets = from_bytes(texts)
    words = split_on_whitespace(content, offsets)
    word_lengths = words.code_points()
    is_symbol = content.tobytes().translate(
        bytes(code in rules.symbols for code in range(256))
    )
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": row_sums(word_lengths, words.bounds),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(np.frombuffer(is_symbol, bool)), offsets)
        ),
        **_compute_line_metrics(
            find_byte_runs(content, offsets, content != ord("\n")), words, word_lengths
        ),
    }
    for width, starts, seen_before in _find_repeated_ngrams(
        words, {rules.window, *rules.max_dup_ngram_char_share}
    ):
        duplicate_mask = _coverage_mask(starts[seen_before], width, len(word_lengths))
        metrics[f"dup_{width}gram_chars"] = row_sums(
            word_lengths * duplicate_mask, words.bounds
        )
        if width == rules.window:
            metrics["n_repeat_words"] = row_sums(
                _coverage_mask(starts, width, len(word_lengths)), words.bounds
            )
    return metrics


def _compute_line_metrics(
    lines: Spans, words: Spans, word_lengths: np.ndarray
) -> Columns:
    line_chars = row_sums(
        word_lengths,
        np.append(np.searchsorted(words.starts, lines.starts), len(word_lengths)),
    )
    _, seen_before = _flag_duplicates(
        lines.hashes() ^ splitmix64(offsets_to_row_indices(lines.bounds))
    )
    has_word = line_chars > 0
    return {
        "n_lines": row_sums(has_word, lines.bounds),
        "n_dup_lines": row_sums(seen_before & has_word, lines.bounds),
        "dup_line_chars": row_sums(seen_before * line_chars, lines.bounds),
    }


def _find_repeated_ngrams(
    words: Spans, widths: set[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each width, the start indices of n-grams repeated within a text, and a mask of non-first occurrences.

    An n-gram can only repeat if its (n-1)-gram prefix does, so only repeated n-grams are extended to the next width.
    """
    word_hashes = words.hashes()
    doc_idx = offsets_to_row_indices(words.bounds)
    words_left = words.bounds[doc_idx + 1] - np.arange(len(doc_idx))
    ngram_hashes = window_hashes(word_hashes, min(widths))
    starts = np.arange(len(ngram_hashes))
    ngram_hashes = ngram_hashes ^ splitmix64(doc_idx[starts])
    for width in range(min(widths), max(widths) + 1):
        in_bounds = words_left[starts] >= width
        starts = starts[in_bounds]
        ngram_hashes = ngram_hashes[in_bounds]
        if width > min(widths):
            ngram_hashes = extend_rolling_hashes(
                ngram_hashes, word_hashes[starts + width - 1]
            )
        is_repeated, seen_before = _flag_duplicates(ngram_hashes)
        starts = starts[is_repeated]
        ngram_hashes = ngram_hashes[is_repeated]
        if width in widths:
            yield width, starts, seen_before[is_repeated]


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: whether each key occurs more than once, and whether it occurs at an earlier index."""
    order = np.argsort(keys)
    group_offsets = run_offsets(keys[order])
    group_sizes = np.diff(group_offsets)
    is_repeated = np.empty(len(keys), bool)
    seen_before = np.ones(len(keys), bool)
    is_repeated[order] = np.repeat(group_sizes > 1, group_sizes)
    seen_before[np.minimum.reduceat(order, group_offsets[:-1])] = False
    return is_repeated, seen_before


def _coverage_mask(starts: np.ndarray, width: int, word_count: int) -> np.ndarray:
    covered = np.zeros(word_count, bool)
    for offset in range(width):
        covered[starts + offset] = True
    return covered
