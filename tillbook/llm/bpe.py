"""Byte-level byte-pair encoding (BPE) and decoding, with merges applied on contiguous rank arrays.

Each pre-token is stored as an array of token ids and an array of merge ranks, one per adjacent pair. Encoding
scans for the lowest rank, merges that pair, recomputes the ranks on either side, and repeats.
"""

from __future__ import annotations

import heapq
import json
from itertools import chain, count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from tillbook.llm.arrays import (
    lengths_to_offsets,
    from_bytes,
    from_lists,
    ranges,
    to_bytes,
    to_lists,
)
from tillbook.llm.runtime import Columns, add_text_features, prepare_workers
from tillbook.llm.tokenizing import SENTENCE_PUNCTUATION, WordwiseEncoder

# The pattern byte-level tokenizers use to split text into pre-tokens. Merges apply only within a pre-token.
PRETOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Scanning is quadratic in a pre-token's byte length, so longer pre-tokens keep their ranks in a heap.
SHORT_PRETOKEN_LENGTH = 96

_NO_MERGE = np.iinfo(np.int32).max
_PRETOKEN_REGEX = regex.compile(PRETOKEN_PATTERN)
_LIBRARY_PRETOKENIZER = Split(Regex(PRETOKEN_PATTERN), "isolated")


class BytePairCodec(WordwiseEncoder):
    """Byte-level BPE codec loaded from a ``tokenizers`` JSON file. Special tokens in the text get their own ids."""

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._byte_ids = np.array([vocabulary[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            np.int64,
        )
        self._merged_ids = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )

        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        for token, token_id in vocabulary.items():
            if token_id not in id_to_bytes:
                id_to_bytes[token_id] = bytes(char_to_byte[char] for char in token)
        # The entry after the last id is an empty sentinel for unknown ids.
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode_words(self, words: list[str]) -> pa.ListArray:
        word_pretokens = [self._pieces(word) for word in words]
        pretokens = pa.array(list(chain.from_iterable(word_pretokens)), pa.string())
        raw_bytes, offsets = from_bytes(pretokens)
        ids = self._byte_ids[raw_bytes]
        starts = offsets[:-1]
        lengths = np.diff(offsets)

        special_idx = np.asarray(
            pc.index_in(
                pretokens, pa.array(list(self._special_ids), pa.string())
            ).fill_null(-1)
        )
        ids[starts[special_idx >= 0]] = np.array(
            list(self._special_ids.values()), np.int32
        )[special_idx[special_idx >= 0]]
        lengths[special_idx >= 0] = 1

        long_idx = np.flatnonzero(lengths > SHORT_PRETOKEN_LENGTH)
        self._merge_short(ids, starts, lengths)
        for i in long_idx:
            merged = self._merge_long(ids[offsets[i] : offsets[i + 1]].tolist())
            ids[starts[i] : starts[i] + len(merged)], lengths[i] = merged, len(merged)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, word_pretokens), np.int64, len(word_pretokens))
        )
        return to_lists(
            ids[ranges(starts, lengths)], lengths_to_offsets(lengths)[word_offsets]
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each row of ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        unknown_id = len(self._spellings) - 1
        lookup_ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id).astype(
            np.int32, copy=False
        )
        raw_bytes, token_offsets = from_bytes(self._spellings.take(lookup_ids))
        texts = to_bytes(raw_bytes, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _pieces(self, word: str) -> list[str]:
        if not self._special.search(word):
            return _pretokenize(word)
        pretokens = []
        for segment in self._special.split(word):
            pretokens += (
                [segment] if segment in self._special_ids else _pretokenize(segment)
            )
        return pretokens

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32).reshape(left.shape)
        )

    def _merge_short(
        self, all_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to short pre-tokens in place, keeping their start offsets and updating their lengths.

        Pre-tokens of equal length are processed together as the rows of one matrix. Each merge shortens them
        by one token, so they are then batched with the pre-tokens that started at that length.
        """
        max_len = min(int(lengths.max(initial=1)), SHORT_PRETOKEN_LENGTH)
        active = np.zeros(0, int)
        ids = np.zeros((0, max_len), np.int32)
        ranks = np.zeros((0, max_len - 1), np.int32)
        for width in range(max_len, 1, -1):
            new_idx = np.flatnonzero(lengths == width)
            new_rows = all_ids[starts[new_idx, None] + np.arange(width)]
            active = np.concatenate([active, new_idx])
            ids = np.concatenate([ids, new_rows])
            ranks = np.concatenate(
                [ranks, self._ranks(new_rows[:, :-1], new_rows[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active)), merge_pos] == _NO_MERGE
            (
                all_ids[starts[active[done], None] + np.arange(width)],
                lengths[active[done]],
            ) = (ids[done], width)
            active = active[~done]
            ids, ranks = self._delete_boundary(
                ids[~done], ranks[~done], merge_pos[~done]
            )
        all_ids[starts[active]], lengths[active] = ids[:, 0], 1

    def _delete_boundary(
        self, ids: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the token pair at ``pos`` in each row, and recompute the ranks adjacent to the merged token."""
        rows = np.arange(len(ids))
        width = ids.shape[1] - 1
        merged = self._merged_ids[ranks[rows, pos]]
        prefix_mask = np.arange(width) < pos[:, None]
        ids = np.where(prefix_mask, ids[:, :-1], ids[:, 1:])
        ranks = np.where(prefix_mask[:, :-1], ranks[:, :-1], ranks[:, 1:])
        ids[rows, pos] = merged
        for pair_pos in (pos - 1, pos):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 1))
            ranks[row, pair_pos[row]] = self._ranks(
                ids[row, pair_pos[row]], ids[row, pair_pos[row] + 1]
            )
        return ids, ranks

    def _merge_long(self, ids: list[int | None]) -> list[int]:
        """Apply merges to one long pre-token in the same order as ``_merge_short``, using a heap and a linked list."""
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [
            *self._ranks(np.array(ids[:-1]), np.array(ids[1:])).tolist(),
            _NO_MERGE,
        ]
        heap = sorted(
            (rank, left) for left, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, left = heapq.heappop(heap)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = (
                int(self._merged_ids[rank]),
                None,
                _NO_MERGE,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left) if left else (left,):
                pair = (
                    ids[pos] << 32 | ids[next_pos[pos]] if next_pos[pos] < end else -1
                )
                ranks[pos] = (
                    self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                )
                if ranks[pos] != _NO_MERGE:
                    heapq.heappush(heap, (ranks[pos], pos))
        return [token_id for token_id in ids if token_id is not None]


def encode_texts(
    df: DataFrame,
    codec: BytePairCodec,
    text_col: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of each full text and, optionally, the ``decoded`` text. Does not shuffle.

    Null or empty text produces no ids and decodes to an empty string. Duplicate rows are each encoded, and the
    new columns replace existing columns of the same name.
    """
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = codec_bc.value.encode(texts)
        return {
            "ids": to_lists(ids, offsets),
            "decoded": codec_bc.value.decode(ids, offsets) if with_decoded else None,
        }

    return add_text_features(
        df,
        encode_batch,
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
        text_col,
    )


def decode_ids(df: DataFrame, codec: BytePairCodec, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded``, the text of each id array. Null arrays and null or unknown ids produce no text."""
    prepare_workers(df.sparkSession)
    codec_bc = df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return codec_bc.value.decode(*from_lists(id_lists))

    return df.withColumn("decoded", decode_batch(ids_col))


def _pretokenize(text: str) -> list[str]:
    # Regex engines disagree on recently added Unicode characters, which Python treats as unassigned and unprintable.
    if text.strip().isprintable():
        return _PRETOKEN_REGEX.findall(text)
    return [pretoken for pretoken, _ in _LIBRARY_PRETOKENIZER.pre_tokenize_str(text)]


def _byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if visible in Latin-1, else the next code point from U+0100."""
    substitutes = map(chr, count(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pretokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pretokenizer.get("type"), pretokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pretokenizer.get("add_prefix_space")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        or any(
            regex.search(rf"\s|[A-Za-z][{SENTENCE_PUNCTUATION}]", token["content"])
            for token in added_tokens
        )
    ):
        raise ValueError(
            "Expected a byte-level BPE without normalizer, prefix space, dropout or added phrases."
        )
