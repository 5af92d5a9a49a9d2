"""Set similarity search within a block using adaptive prefix filtering.

See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (SIGMOD 2012). For every ``k`` up to ``a``, two
sorted sets with an overlap of at least ``a`` tokens must share ``k`` tokens in the prefixes that exclude their
last ``a - k``. A larger ``k`` means longer prefixes and more posting lists to scan, but fewer candidates to verify.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    ranges,
    offsets_to_row_indices,
)

MAX_REQUIRED_MATCHES = 16

# Approximate costs relative to verifying one token: reading one posting list entry, and the fixed overhead
# of a second scan to extend the prefix.
_ENTRY_COST = 3
_PREFIX_EXTENSION_COST = 4000


@dataclass(frozen=True)
class Candidates:
    """The ``rows`` of a block that have at least the ``required`` number of prefix ``matches`` with a probe set."""

    rows: np.ndarray
    matches: np.ndarray
    required: int


class PrefixIndex:
    """Inverted index over the maximum-length prefixes of the sets in a block.

    Each set is represented by its size and sorted tokens. Tokens unique to one set may be omitted.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        tokens: np.ndarray,
        offsets: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.sizes = sizes
        self._bounds = offsets
        self._lengths = np.diff(offsets)
        self._threshold = threshold
        self._of_both = threshold / (1 + threshold)
        self._vocabulary, self._codes = np.unique(tokens, return_inverse=True)
        self._marked = np.zeros(len(self._vocabulary) + 1, bool)

        prefix_lengths = (
            self._lengths - _min_overlap(threshold, sizes) + MAX_REQUIRED_MATCHES
        ).clip(0, self._lengths)
        entries = ranges(offsets[:-1], prefix_lengths)
        order = np.argsort(self._codes[entries])
        self._rows = offsets_to_row_indices(lengths_to_offsets(prefix_lengths))[order]
        self._tokens_left = offsets[self._rows + 1] - entries[order]
        # The last posting list is empty and reserved for code -1, which marks out-of-vocabulary tokens.
        self._list_lengths = np.bincount(
            self._codes[entries], minlength=len(self._marked)
        )
        self._list_starts = lengths_to_offsets(self._list_lengths)[:-1]

    def codes(self, tokens: np.ndarray) -> np.ndarray:
        """Map a probe's tokens to the vocabulary codes that the other methods expect."""
        return find_in_sorted(self._vocabulary, tokens)

    def candidates(
        self, size: int, codes: np.ndarray, eligible: np.ndarray
    ) -> Candidates:
        """Return the ``eligible`` rows that may be similar to the probe, with no false negatives."""
        min_overlap = _min_overlap(self._threshold, size)
        min_prefix_len = max(len(codes) - min_overlap + 1, 0)
        rows, min_k = self._read_lists(size, codes, 0, min_prefix_len, eligible)
        match_counts = np.bincount(rows[min_k <= 1], minlength=len(self.sizes))
        candidate_rows = np.flatnonzero(match_counts)
        extra_codes = codes[min_prefix_len : min_prefix_len + MAX_REQUIRED_MATCHES - 1]
        k = self._cheapest(
            min_prefix_len,
            extra_codes,
            match_counts[candidate_rows],
            self._lengths[candidate_rows],
        )
        if k > 1:
            extra_rows, extra_min_k = self._read_lists(
                size, codes, min_prefix_len, min_prefix_len + k - 1, eligible
            )
            matched_rows = np.append(rows[min_k <= k], extra_rows[extra_min_k <= k])
            match_counts = np.bincount(matched_rows, minlength=len(self.sizes))
            candidate_rows = candidate_rows[match_counts[candidate_rows] >= k]
        return Candidates(candidate_rows, match_counts[candidate_rows], k)

    def verify(
        self, size: int, codes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``rows`` that meet the similarity threshold and their intersection sizes with the probe."""
        lengths = self._lengths[rows]
        self._marked[codes] = True
        is_shared = self._marked[self._codes[ranges(self._bounds[rows], lengths)]]
        self._marked[codes] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(lengths)[:-1], dtype=np.int64
        )
        is_similar = overlaps >= _min_overlap(self._of_both, size + self.sizes[rows])
        return rows[is_similar], overlaps[is_similar]

    def _read_lists(
        self, size: int, codes: np.ndarray, start: int, end: int, eligible: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan postings for ``codes[start:end]`` and return each match's row and the minimum ``k`` that includes it."""
        lengths = self._list_lengths[codes[start:end]]
        entries = ranges(self._list_starts[codes[start:end]], lengths)
        eligible_idx = np.flatnonzero(eligible[self._rows[entries]])
        entries = entries[eligible_idx]
        probe_tokens_left = np.repeat(len(codes) - np.arange(start, end), lengths)[
            eligible_idx
        ]
        rows = self._rows[entries]
        min_overlap = _min_overlap(self._of_both, size + self.sizes[rows])
        return rows, min_overlap + 1 - np.minimum(
            probe_tokens_left, self._tokens_left[entries]
        )

    def _cheapest(
        self,
        min_prefix_len: int,
        extra_codes: np.ndarray,
        match_counts: np.ndarray,
        lengths: np.ndarray,
    ) -> int:
        """Choose the ``k`` that minimizes the estimated cost of extra posting list scans plus verification.

        Assumes each candidate keeps matching at the rate observed on the shortest prefix.
        """
        if lengths.sum() <= _PREFIX_EXTENSION_COST:
            return 1
        extra_len = np.arange(len(extra_codes) + 1)
        scan_cost = _PREFIX_EXTENSION_COST * (
            extra_len > 0
        ) + _ENTRY_COST * lengths_to_offsets(self._list_lengths[extra_codes])
        passes_filter = np.outer(
            min_prefix_len + extra_len, match_counts
        ) >= min_prefix_len * (extra_len[:, None] + 1)
        return int(np.argmin(scan_cost + passes_filter @ lengths)) + 1


def _min_overlap(ratio: Fraction, size: np.ndarray | int) -> np.ndarray | int:
    return -(-size * ratio.numerator // ratio.denominator)
