"""Bit-sliced Hamming distance search over 64-bit fingerprints.

Fingerprints are transposed into bit planes in blocks of 64: word ``k`` of a block holds bit ``k``
of each fingerprint. A single XOR compares one query bit against a whole block, and the 64 distances
accumulate in bit-sliced counters. The counters are biased to overflow as soon as a distance exceeds
the radius. A block is pruned once all its counters have overflowed, which takes only a few planes
for dissimilar fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from gloomcast.llm.arrays import bounded_slices, expand_ranges

_ALL_BITS_MASK = ~np.uint64(0)
_PLANES_BETWEEN_CHECKS = 8
_BLOCKS_PER_BATCH = 1 << 14


def find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of same-bucket index pairs ``i < j`` within Hamming distance ``radius``.

    Buckets are contiguous, and ``bucket_ends[i]`` is the exclusive end of the one containing ``i``.
    """
    fingerprints = fingerprints.view(np.uint64)
    planes = _bit_planes(fingerprints)
    query_indices = np.flatnonzero(np.arange(len(bucket_ends)) + 1 < bucket_ends)
    first_blocks = (query_indices + 1) >> 6
    block_counts = ((bucket_ends[query_indices] - 1) >> 6) - first_blocks + 1
    for batch in bounded_slices(block_counts, _BLOCKS_PER_BATCH):
        range_ids, blocks = expand_ranges(first_blocks[batch], block_counts[batch])
        queries = query_indices[batch][range_ids]
        skip_low = np.maximum(queries + 1 - 64 * blocks, 0).astype(np.uint64)
        skip_high = np.maximum(64 * (blocks + 1) - bucket_ends[queries], 0).astype(
            np.uint64
        )
        lane_masks = (_ALL_BITS_MASK << skip_low) & (_ALL_BITS_MASK >> skip_high)
        members = query_indices[
            batch.start : np.searchsorted(query_indices, bucket_ends[queries[-1]])
        ]
        bit_pairs = _rank_discriminative_bits(
            fingerprints[members] ^ fingerprints[bucket_ends[members] - 1]
        )
        active, lane_masks = _match_within_radius(
            planes, bit_pairs, blocks, fingerprints[queries], lane_masks, radius
        )
        hits, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield queries[active[hits]], 64 * blocks[active[hits]] + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that ``planes[k, block]`` holds bit ``k`` of the block's 64 fingerprints."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def _rank_discriminative_bits(differences: np.ndarray) -> list[list[int]]:
    """Return the bit positions that vary within buckets, in pairs, most evenly split first."""
    counts = _unpack_bits(differences).sum(axis=0).astype(np.int64)
    bit_pairs = np.argsort(-counts * (len(differences) + 1 - counts)).reshape(-1, 2)
    return bit_pairs[counts[bit_pairs[:, 0]] > 0].tolist()


def _match_within_radius(
    planes: np.ndarray,
    bit_pairs: list[list[int]],
    blocks: np.ndarray,
    queries: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of unpruned query-block pairs and masks of their lanes within ``radius``."""
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full_like(lane_masks, _ALL_BITS_MASK * (bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    active = np.arange(len(blocks))
    for step, bit_pair in enumerate(bit_pairs, start=1):
        diff_a, diff_b = (
            planes[k, blocks] ^ (queries >> k & 1) * _ALL_BITS_MASK for k in bit_pair
        )
        # Add two planes at once with a carry-save adder, then propagate the carry to higher bits.
        partial_sum = counters[0] ^ diff_a
        counters[0], carry = (
            partial_sum ^ diff_b,
            counters[0] & diff_a | partial_sum & diff_b,
        )
        for bit in range(1, counter_bits):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if 2 * step % _PLANES_BETWEEN_CHECKS == 0:
            remaining = np.flatnonzero(lane_masks)
            active, blocks, queries, lane_masks = (
                a[remaining] for a in (active, blocks, queries, lane_masks)
            )
            counters = [counter[remaining] for counter in counters]
    return active, lane_masks
