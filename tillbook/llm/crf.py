"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, ranges, offsets_to_row_indices


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors for each item and the expected transition counts summed over all sequences.

    ``emissions`` has one row of label scores per item, ``transitions`` holds the label-to-label scores, and
    ``offsets`` splits the items into sequences. Items are packed in time-major order, longest sequence first,
    so that step ``t`` of all active sequences takes one slice and one matrix product.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_offsets = lengths_to_offsets(batch_sizes)
    pack_idx = offsets[
        longest_first[ranges(np.zeros_like(batch_sizes), batch_sizes)]
    ] + offsets_to_row_indices(step_offsets)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        """Return the slices of the previous and current items for the sequences active at ``step``."""
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    likelihood = emissions.take(pack_idx, axis=0)
    likelihood = np.exp(
        likelihood - np.ascontiguousarray(likelihood.T).max(axis=0)[:, None]
    )
    transition_weights = np.exp(transitions - transitions.max()).astype(
        likelihood.dtype
    )
    ones = np.ones_like(transition_weights[:, :1])

    forward = likelihood / (likelihood @ ones)
    for previous, current in map(get_step_slices, range(1, len(batch_sizes))):
        unnormalized = (forward[previous] @ transition_weights) * likelihood[current]
        scale = unnormalized @ ones
        forward[current] = unnormalized / scale
        likelihood[current] /= scale

    backward = np.ones_like(forward)
    pair_sums = np.zeros(transition_weights.shape)
    for previous, current in map(get_step_slices, reversed(range(1, len(batch_sizes)))):
        weighted_backward = likelihood[current] * backward[current]
        backward[previous] = weighted_backward @ transition_weights.T
        pair_sums += forward[previous].T @ weighted_backward

    joint = forward * backward
    unpack_idx = np.empty_like(pack_idx)
    unpack_idx[pack_idx] = np.arange(len(pack_idx))
    return (joint / (joint @ ones)).take(
        unpack_idx, axis=0
    ), pair_sums * transition_weights
