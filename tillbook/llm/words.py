"""Vectorized word splitting and hashing over the UTF-8 bytes of a batch of texts."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import from_bytes, splitmix64, ranges, to_bytes

_ROLLING_BASE = np.uint64(0x9FB21C651E98DF25)

# Spans up to this length use vectorized hashing, eight bytes at a time.
_SHORT_SPAN_BYTES = 32
_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges in ``content``. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    content: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.content, self.starts, self.ends)

    def binaries(self) -> pa.BinaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.content)
        )
        return to_bytes(self.content, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def code_points(self) -> np.ndarray:
        """Return the length of each span in Unicode code points."""
        continuations = np.flatnonzero(self.content & 0xC0 == 0x80)
        span_indices = np.searchsorted(self.ends, continuations, "right")
        in_span = (
            np.append(self.starts, len(self.content))[span_indices] <= continuations
        )
        return (
            self.ends
            - self.starts
            - np.bincount(span_indices[in_span], minlength=len(self.starts))
        )


def find_byte_runs(content: np.ndarray, offsets: np.ndarray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask``, splitting runs at text boundaries."""
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~mask[:-1]
    is_last[:-1] &= ~mask[1:]
    boundaries = offsets[(offsets > 0) & (offsets < len(content))]
    is_first[boundaries], is_last[boundaries - 1] = (
        mask[boundaries],
        mask[boundaries - 1],
    )
    starts = np.flatnonzero(is_first)
    return Spans(
        content, starts, np.flatnonzero(is_last) + 1, np.searchsorted(starts, offsets)
    )


def split_on_whitespace(content: np.ndarray, offsets: np.ndarray) -> Spans:
    """Split texts on ASCII whitespace (space and byte values 9 to 13)."""
    return find_byte_runs(content, offsets, (content != 32) & (content - 9 > 4))


def find_letter_words(content: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find runs of Unicode letters and combining marks that contain at least one letter."""
    is_letter = (content | 32) - ord("a") < 26
    lead_indices = np.flatnonzero(content >= 0xC0)
    widths = (
        2
        + (content[lead_indices] >= 0xE0).astype(np.int64)
        + (content[lead_indices] >= 0xF0)
    )
    non_ascii_indices = ranges(lead_indices, widths)
    code_points, inverse = np.unique(
        decode(content[non_ascii_indices]), return_inverse=True
    )
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in code_points.tolist()
        ],
        "U1",
    )
    is_letter[non_ascii_indices] = np.repeat((categories == "L")[inverse], widths)
    if "M" not in categories:
        return find_byte_runs(content, offsets, is_letter)
    is_letter_or_mark = is_letter.copy()
    is_letter_or_mark[non_ascii_indices] |= np.repeat(
        (categories == "M")[inverse], widths
    )
    runs = find_byte_runs(content, offsets, is_letter_or_mark)
    has_letter = np.logical_or.reduceat(is_letter, runs.starts)
    starts = runs.starts[has_letter]
    return Spans(
        content, starts, runs.ends[has_letter], np.searchsorted(starts, offsets)
    )


def decode(content: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into an array of code points."""
    return np.frombuffer(content.tobytes().decode().encode("utf-32-le"), "<u4")


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, np.asarray(encoded.indices)


def hash_spans(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths = ends - starts
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    hashes = splitmix64(
        splitmix64(lengths)
        ^ (uint64_view[starts] & _PREFIX_BYTE_MASKS[lengths.clip(max=8)])
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_BYTE_MASKS[remaining_bytes.clip(max=8)]
        )
        hashes[pending] = splitmix64(hashes[pending] ^ block)
        pending = pending[remaining_bytes > 8]
    long_indices = np.flatnonzero(lengths > _SHORT_SPAN_BYTES)
    buffer = padded.data
    long_spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.array(
        [xxhash.xxh3_64_intdigest(buffer[start:end]) for start, end in long_spans],
        np.uint64,
    )
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    content, offsets = from_bytes(strings)
    return hash_spans(content, offsets[:-1], offsets[1:])


def extend_rolling_hashes(
    rolling_hashes: np.ndarray, next_hashes: np.ndarray
) -> np.ndarray:
    """Extend each polynomial rolling hash with the corresponding element of ``next_hashes``."""
    return rolling_hashes * _ROLLING_BASE + next_hashes


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the rolling hash of every full sliding window of ``window_size`` values."""
    rolling_hashes = hashes
    for offset in range(1, window_size):
        rolling_hashes = extend_rolling_hashes(rolling_hashes[:-1], hashes[offset:])
    return rolling_hashes
