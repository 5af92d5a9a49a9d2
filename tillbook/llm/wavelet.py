"""A wavelet matrix that stores an id sequence as compressed bit planes, queryable without full decompression.

See Claude, Navarro and Ordóñez, "The Wavelet Matrix" (Information Systems, 2015). Plane 0 holds the most
significant bit of every code. Each later plane holds the next bit, after a stable partition on the previous bit
(zeros first). Codes are assigned to ids by descending frequency, which makes the upper planes sparse.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import zstandard

from tillbook.llm.arrays import lengths_to_offsets, run_offsets

BLOCK_BITS = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A bit vector stored as independently compressed blocks, so a point query decompresses only one block.

    ``ones_before`` holds the number of set bits before each block, followed by the total.
    """

    length: int
    ones_before: np.ndarray
    blocks: list[bytes]

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        # The last block may be empty, so that the one-past-the-end position also maps to a block.
        blocks = [
            bits[start : start + BLOCK_BITS]
            for start in range(0, len(bits) + 1, BLOCK_BITS)
        ]
        ones = lengths_to_offsets(
            np.array([np.count_nonzero(block) for block in blocks])
        )
        return cls(
            len(bits),
            ones,
            [
                compressor.compress(np.packbits(block, bitorder="little"))
                for block in blocks
            ],
        )

    @property
    def zeros(self) -> int:
        return self.length - int(self.ones_before[-1])

    def all_bits(self) -> np.ndarray:
        packed = b"".join(map(zstandard.ZstdDecompressor().decompress, self.blocks))
        return np.unpackbits(
            np.frombuffer(packed, np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and the bit at that position."""
        ones = np.empty(len(positions), np.int64)
        bits = np.empty(len(positions), bool)
        for block, words, query_indices in self._open(positions // BLOCK_BITS):
            word, bit = np.divmod(
                (positions[query_indices] % BLOCK_BITS).astype(np.uint64), 64
            )
            word_rank = np.bitwise_count(words[word] & ((1 << bit) - 1))
            ones[query_indices] = (
                self.ones_before[block]
                + lengths_to_offsets(np.bitwise_count(words))[word]
                + word_rank
            )
            bits[query_indices] = words[word] >> bit & 1
        return ones, bits

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self.ones_before[:-1]
            if bit
            else BLOCK_BITS * np.arange(len(self.blocks)) - self.ones_before[:-1]
        )
        positions = np.empty(len(ranks), np.int64)
        for block, words, query_indices in self._open(
            np.searchsorted(block_ranks, ranks, "right") - 1
        ):
            bit_offsets = np.flatnonzero(
                np.unpackbits(words.view(np.uint8), bitorder="little") == bit
            )
            positions[query_indices] = (
                block * BLOCK_BITS
                + bit_offsets[ranks[query_indices] - block_ranks[block]]
            )
        return positions

    def _open(
        self, block_ids: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Decompress each distinct block and yield its id, its 64-bit words and its indices in ``block_ids``."""
        order = np.argsort(block_ids)
        for start, end in pairwise(run_offsets(block_ids[order])):
            block = int(block_ids[order[start]])
            packed = zstandard.decompress(self.blocks[block]).ljust(
                BLOCK_BITS // 8, b"\0"
            )
            yield block, np.frombuffer(packed, "<u8"), order[start:end]


@dataclass(frozen=True)
class WaveletMatrix:
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        blocks = np.split(ids, range(BLOCK_BITS, len(ids), BLOCK_BITS))
        vocab_size = ids.max() + 1
        counts = sum(np.bincount(block, minlength=vocab_size) for block in blocks)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = np.concatenate([id_to_code.take(block) for block in blocks]), []
        for shift in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate(
                [
                    codes[block].take(indices)
                    for block, indices in _stable_partition_indices(bits)
                ]
            )
        return cls(alphabet.astype(np.int32), planes)

    def __len__(self) -> int:
        return self.planes[0].length

    def all_ids(self) -> np.ndarray:
        """Decode the full sequence by inverting each plane's permutation, starting from the last plane."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << shift
            restored, offset = np.empty_like(codes), 0
            for block, indices in _stable_partition_indices(plane.all_bits()):
                restored[block][indices] = codes[offset : offset + len(indices)]
                offset += len(indices)
            codes = restored
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        if ((positions < 0) | (positions >= len(self))).any():
            raise IndexError(f"Positions must lie between 0 and {len(self) - 1}.")
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ones, bits = plane.rank(positions)
            codes = 2 * codes + bits
            positions = np.where(bits, plane.zeros + ones, positions - ones)
        return self.alphabet[codes]

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of ``token`` in the range ``[start, end)``."""
        return len(self._descend(token, start, len(self) if end is None else end)[1])

    def occurrences(self, token: int) -> np.ndarray:
        """Return all positions of ``token`` in ascending order."""
        path, leaf_range = self._descend(token, 0, len(self))
        positions = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(path):
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(
        self, token: int, start: int, end: int
    ) -> tuple[list[tuple[BitPlane, int]], range]:
        """Return the token's (plane, bit) path and the contiguous range of its occurrences at the leaf level."""
        codes = np.flatnonzero(self.alphabet == token)
        if not len(codes):
            return [], range(0)
        path = list(zip(self.planes, map(int, f"{codes[0]:0{len(self.planes)}b}")))
        bounds = np.array([start, end]).clip(0, len(self))
        for plane, bit in path:
            ones, _ = plane.rank(bounds)
            bounds = plane.zeros + ones if bit else bounds - ones
        return path, range(*bounds)


def _stable_partition_indices(bits: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (block slice, local indices) for all zeros, then all ones. Works blockwise for CPU cache locality."""
    for mask in (~bits, bits):
        for start in range(0, len(bits), BLOCK_BITS):
            block = slice(start, start + BLOCK_BITS)
            yield block, np.flatnonzero(mask[block])
