"""Apply BPE merges using a segment tree over the byte positions of each piece.

Each leaf holds ``rank * width + position`` for the token pair starting at that position, and each
internal node holds the minimum of its children, so the root is the leftmost lowest-rank pair.
Active tokens form a doubly linked list. A merge updates only three leaves: those of the left token,
the right token and the preceding token. A piece of n bytes takes O(n log n) steps.

Each piece is padded to a power of two greater than its length, and its list wraps around through
the padding. This gives the first and last tokens sentinel neighbours that never merge.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from gloomcast.llm.arrays import expand_ranges, from_binary, lengths_to_offsets
from gloomcast.llm.vocabulary import Vocabulary

NO_TOKEN = -1
NO_MERGE = 1 << 30
# Trees are processed in vectorised groups sized to fit the CPU cache. Small groups fall back to
# pure Python, where NumPy call overhead would otherwise dominate.
LEAVES_PER_GROUP = 1 << 16
FEW_TREES = 16


class BpeMerger:
    """Encodes pieces of text as token ids by applying a vocabulary's BPE merges."""

    def __init__(self, vocabulary: Vocabulary):
        left, right, ranks = vocabulary.merges.astype(np.int64).T
        self._pairs = pd.Index(left << 32 | right)
        self._ranks = np.append(ranks, NO_MERGE)
        self._merged = vocabulary.merged
        byte_ids = {
            token[0]: id_
            for id_, token in enumerate(vocabulary.tokens)
            if len(token) == 1
        }
        self._byte_ids = np.array([byte_ids[byte] for byte in range(256)], np.int32)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the binary ``pieces`` and each piece's offset."""
        data, offsets = from_binary(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        depths = np.frexp(lengths)[1]
        for depth in np.unique(depths[lengths > 1]).tolist():
            piece_indices = np.flatnonzero(depths == depth)
            group_size = max(1, LEAVES_PER_GROUP >> depth)
            for group in np.split(
                piece_indices, range(group_size, len(piece_indices), group_size)
            ):
                rows, positions = expand_ranges(offsets[group], lengths[group])
                slots = (rows << depth) + positions - offsets[group][rows]
                tokens = np.full(len(group) << depth, NO_TOKEN)
                tokens[slots] = ids[positions]
                if len(group) > FEW_TREES:
                    self._merge_together(tokens, depth)
                else:
                    for piece in tokens.reshape(len(group), -1):
                        piece[:] = self._merge_alone(piece.tolist())
                ids[positions] = tokens[slots]
        is_token = ids != NO_TOKEN
        return ids[is_token], lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._ranks[self._pairs.get_indexer(left << 32 | right)]

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks[:-1].tolist(), strict=True))

    def _merge_alone(self, tokens: list[int]) -> list[int]:
        """Merge one padded piece. The right token of each merged pair becomes ``NO_TOKEN``."""
        width = len(tokens)
        get_rank = self._rank_of_pair.get
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def compute_leaf(pos: int) -> int:
            return (
                get_rank(tokens[pos] << 32 | tokens[next_pos[pos]], NO_MERGE) * width
                + pos
            )

        tree = [0] * width + [compute_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        while tree[1] < NO_MERGE * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), NO_TOKEN
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for pos in (right, left, prev_pos[left]):
                node, min_value = width + pos, compute_leaf(pos)
                while node and tree[node] != min_value:
                    tree[node] = min_value
                    node, min_value = node >> 1, min(min_value, tree[node ^ 1])
        return tokens

    def _merge_together(self, tokens: np.ndarray, depth: int) -> None:
        """Merge a batch of equal-width padded pieces in place, one merge per piece per step."""
        width = 1 << depth
        slots = np.arange(len(tokens)).reshape(-1, width)
        next_pos = np.roll(slots, -1, 1).ravel()
        prev_pos = np.roll(slots, 1, 1).ravel()

        def compute_leaves(pos: np.ndarray) -> np.ndarray:
            return self._rank(tokens[pos], tokens[next_pos[pos]]) << depth | pos & (
                width - 1
            )

        # levels[k][slot >> k] is the k-th ancestor of a slot's leaf; levels[-1] holds the roots.
        levels = [np.full(len(tokens), NO_MERGE << depth)]
        pair_starts = np.flatnonzero(tokens[1:] != NO_TOKEN)
        levels[0][pair_starts] = compute_leaves(pair_starts)
        for _ in range(depth):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))

        def update_trees(nodes: np.ndarray, min_values: np.ndarray | int) -> None:
            for level in levels[:-1]:
                level[nodes] = min_values
                nodes, min_values = nodes >> 1, np.minimum(min_values, level[nodes ^ 1])
            levels[-1][nodes] = min_values

        while len(rows := np.flatnonzero(levels[-1] < NO_MERGE << depth)):
            roots = levels[-1][rows]
            left = rows << depth | roots & (width - 1)
            right = next_pos[left]
            predecessor = prev_pos[left]
            successor = next_pos[right]
            tokens[left], tokens[right] = self._merged[roots >> depth], NO_TOKEN
            next_pos[left], prev_pos[successor] = successor, left
            update_trees(right, NO_MERGE << depth)
            update_trees(left, compute_leaves(left))
            update_trees(predecessor, compute_leaves(predecessor))
