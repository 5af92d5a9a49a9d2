"""Tokenization with a word-level cache to avoid re-encoding repeated words."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    lengths_to_offsets,
    find_in_sorted,
    from_bytes,
    from_lists,
    ranges,
    to_bytes,
    to_lists,
)
from tillbook.llm.words import distinct, hash_strings

# Per-worker cache limits: number of slots and token ids per word. A full cache uses 80 MB.
_REMEMBERED_WORDS = 1 << 21
_MAX_CACHED_IDS = 8
_WORDS_PER_BATCH = 1 << 17
_WORDS_PER_CALL = 256

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)

SENTENCE_PUNCTUATION = ".,;:!?"

# A space followed by characters whose byte length is unchanged by lowercasing or Unicode composition.
_PLAIN_WORD_PATTERN = "^ [!-~À-ÿ]+$"
_SPACE_MARKER = "Ġ"

_PROBE_TEXT = "It's a test.\n\nOf the  1234 5 wörds, \t in (the) end!\nA  b \n"


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class WordwiseEncoder(ABC):
    """Base class for encoders whose tokens never span a word and the whitespace or sentence punctuation after it.

    Texts are split at these boundaries into words that keep their leading whitespace. Each worker holds a bounded
    cache of token ids keyed by 64-bit word hash, so only cache misses reach ``encode_words``.
    """

    @abstractmethod
    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the 32-bit token ids of each word."""

    def cuts(self, content: np.ndarray) -> np.ndarray:
        """Return split offsets: spaces or line feeds after definite non-whitespace, and punctuation after a letter."""
        spaces = (
            np.flatnonzero(
                ((content[2:] == 32) | (content[2:] == 10)) & (content[1:-1] > 32)
            )
            + 2
        )
        spaces = spaces[
            (content[spaces - 1] < 0x80)
            | ~np.isin(content[spaces - 2], _UNICODE_SPACE_BYTES)
        ]
        is_punctuation = np.logical_or.reduce(
            [content[1:] == byte for byte in SENTENCE_PUNCTUATION.encode()]
        )
        return np.append(
            spaces,
            np.flatnonzero(is_punctuation & ((content[:-1] | 32) - ord("a") < 26)) + 1,
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, appending ``end_id`` to each text if given. Nulls count as empty."""
        content, offsets = from_bytes(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[offsets] = is_boundary[self.cuts(content)] = True
        boundaries = np.flatnonzero(is_boundary)
        words, encoded = to_bytes(content, boundaries), []
        for start in range(0, len(words), _WORDS_PER_BATCH):
            unique_words, inverse = distinct(words[start : start + _WORDS_PER_BATCH])
            encoded.append(self._recall(unique_words).take(inverse))
        ids, word_offsets = from_lists(pa.chunked_array(encoded, pa.list_(pa.int32())))
        offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def __getstate__(self) -> dict:
        """Exclude the word cache when pickling."""
        return {name: value for name, value in vars(self).items() if name != "_memory"}

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        """Direct-mapped cache. Each slot holds its latest word's hash and token ids (stored as id + 1, zero-padded)."""
        return np.zeros(_REMEMBERED_WORDS, np.uint64), np.zeros(
            (_REMEMBERED_WORDS, _MAX_CACHED_IDS), np.int32
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        (cache_keys, cache_values), hashes = self._memory, hash_strings(words)
        slots = (hashes % len(cache_keys)).astype(np.int64)
        is_hit = cache_keys[slots] == hashes
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)
        entries = cache_values.take(slots[hits], axis=0)
        cached = to_lists(
            entries[entries > 0] - 1,
            lengths_to_offsets(np.count_nonzero(entries, axis=1)),
        )
        encoded = self.encode_words(
            words.take(misses).cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )

        ids, offsets = from_lists(encoded)
        cacheable = np.flatnonzero(np.diff(offsets) <= _MAX_CACHED_IDS)
        write_slots, first_idx = np.unique(slots[misses[cacheable]], return_index=True)
        lengths = np.diff(offsets)[cacheable[first_idx]]
        entries = np.zeros((len(write_slots), _MAX_CACHED_IDS), np.int32)
        entries[np.arange(_MAX_CACHED_IDS) < lengths[:, None]] = (
            ids[ranges(offsets[cacheable[first_idx]], lengths)] + 1
        )
        cache_keys[write_slots], cache_values[write_slots] = (
            hashes[misses[cacheable[first_idx]]],
            entries,
        )
        return pa.concat_arrays([cached, encoded]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )


class LibraryEncoder(WordwiseEncoder):
    """Encoder backed by the ``tokenizers`` library, without added special tokens, truncation or padding.

    The tokenizer file is read on the driver and serialized with the encoder. If word-by-word and whole-text
    encoding disagree on a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _is_wordwise(self) -> bool:
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        content, offsets = from_bytes(pa.array([probe]))
        words = (
            to_bytes(content, np.union1d(offsets, super().cuts(content)))
            .cast(pa.string())
            .to_pylist()
        )
        return (
            self._encode_apart(words)
            .flatten()
            .equals(self._encode_apart([probe]).flatten())
        )

    def cuts(self, content: np.ndarray) -> np.ndarray:
        return super().cuts(content) if self._is_wordwise else np.zeros(0, np.int64)

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode plain words as one concatenated string, which is twice as fast, and the rest individually."""
        is_plain = (
            np.asarray(
                pc.match_substring_regex(
                    pa.array(words, pa.string()), _PLAIN_WORD_PATTERN
                )
            )
            & self._is_wordwise
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        words = np.array(words, object)
        for indices, encode_fn in (
            (plain_indices, self._encode_together),
            (other_indices, self._encode_apart),
        ):
            for start in range(0, len(indices), _WORDS_PER_CALL):
                encoded.append(
                    encode_fn(words[indices[start : start + _WORDS_PER_CALL]].tolist())
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.append(plain_indices, other_indices), kind="stable")
        )

    def _encode_apart(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(np.array(encoding.word_ids, int), minlength=len(words))
        return to_lists(np.array(encoding.ids, np.int32), lengths_to_offsets(lengths))

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode concatenated words and split the ids by byte offset. Encode individually if offsets do not align."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        word_byte_offsets = lengths_to_offsets(
            np.array([len(word.encode()) - 1 for word in words])
        )
        offsets = find_in_sorted(token_byte_offsets, word_byte_offsets)
        return (
            to_lists(ids, offsets)
            if offsets.min() == 0 and offsets[-1] == len(ids)
            else self._encode_apart(words)
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, excluding spaces, indexed by id. Assumes a byte-level vocabulary."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            byte_lengths[token_id] = len(
                token.removesuffix(suffix or "").replace(_SPACE_MARKER, "")
            )
        return byte_lengths
