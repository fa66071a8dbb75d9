"""Deficit round-robin scheduling of token queues, with random access to any window.

Each queue gets one turn per window. Its quantum is its share of the window's remaining capacity.
It adds the quantum to its deficit, sends as many whole tokens as the deficit and its backlog allow,
and carries the fraction over to the next window. The last queue gets all remaining capacity, so
every window is full, and capacity unused by an exhausted queue is redistributed proportionally.

A deficit is therefore the sum of a queue's quanta minus the tokens it has sent, and that sum
depends only on the number of preceding windows. A task can thus start at any window with exactly
the deficits that a sequential pass over all earlier windows would produce.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

# Shares are fixed-point so that rounding is identical across tasks and int64 never overflows.
SHARE_BITS = 31


class Queue(NamedTuple):
    number: int
    tokens: int
    share: int


@dataclass(frozen=True)
class RoundRobin:
    """A deficit round-robin schedule, defined by its ordered queues and window size."""

    queues: tuple[Queue, ...]
    window: int

    @classmethod
    def of(
        cls, sizes: Mapping[int, int], targets: Mapping[int, float], window: int
    ) -> RoundRobin:
        """Build a schedule weighted by ``targets``, with a weight floor of one token per window."""
        min_weight = Fraction(sum(targets.values()) or 1) / window
        weights = {
            queue_id: max(Fraction(targets[queue_id]), min_weight) for queue_id in sizes
        }
        queues = []
        remaining_weight = sum(weights.values())
        # Order queues by how soon they are exhausted, so the last one can fill every window.
        for queue_id in sorted(sizes, key=lambda q: (sizes[q] / weights[q], q)):
            share = math.ceil(weights[queue_id] / remaining_weight * 2**SHARE_BITS)
            queues.append(Queue(queue_id, sizes[queue_id], share))
            remaining_weight -= weights[queue_id]
        return cls(tuple(queues), window)

    @property
    def tokens(self) -> int:
        return sum(queue.tokens for queue in self.queues)

    def turns(
        self, queue_id: int, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the queue's token range (start, end) and its offset within each window."""
        start, preceding_start = self._sent(queue_id, windows)
        end, preceding_end = self._sent(queue_id, windows + 1)
        return start, end, preceding_end - preceding_start

    def window_of(self, queue_id: int, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each token position in the queue."""
        windows = np.zeros(len(positions), np.int64)
        for bit in reversed(range((self.tokens // self.window).bit_length())):
            candidate = windows + (1 << bit)
            windows = np.where(
                self._sent(queue_id, candidate)[0] <= positions, candidate, windows
            )
        return windows

    def _sent(
        self, queue_id: int, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count tokens sent in the first ``n_windows`` by this queue and by those preceding it."""
        remaining = total = np.minimum(n_windows * self.window, self.tokens)
        for queue in self.queues:
            sent = np.minimum(_quanta(remaining, queue.share), queue.tokens)
            if queue.number == queue_id:
                return sent, total - remaining
            remaining = remaining - sent
        raise KeyError(queue_id)


@dataclass(frozen=True)
class MemberSchedule:
    """A nested deficit round-robin that splits one queue's turns among its members by size.

    Members are bisected recursively, and the two halves take turns at each level. This gives each
    member its own target and deficit at a cost logarithmic in the member count. ``edges`` holds
    the members' cumulative token counts, starting at 0.
    """

    schedule: RoundRobin
    number: int
    edges: np.ndarray

    def turns(
        self, members: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each member's token range (start, end) and its offset within the given window."""
        queue_start, queue_end, offset = self.schedule.turns(self.number, windows)
        sent = np.stack([queue_start, queue_end])
        for is_right, left_tokens, left_share in self._halves(members):
            left_sent = np.minimum(_quanta(sent, left_share), left_tokens)
            offset = offset + np.where(is_right, left_sent[1] - left_sent[0], 0)
            sent = np.where(is_right, sent - left_sent, left_sent)
        return sent[0], sent[1], offset

    def window_of(self, members: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the window index for each (member, token position) pair."""
        for is_right, left_tokens, left_share in self._halves(members, upwards=True):
            share = np.where(is_right, 2**SHARE_BITS - left_share, left_share)
            divisor = np.maximum(share, 1)
            quotient, remainder = np.divmod(positions, divisor)
            # The left half's quanta are rounded down, so the right half's are rounded up.
            remainder = (remainder << SHARE_BITS) + np.where(
                is_right, 0, 2**SHARE_BITS - 1
            )
            parent_pos = (quotient << SHARE_BITS) + remainder // divisor
            left_exhausted = is_right & (
                (share == 0) | (parent_pos > positions + left_tokens)
            )
            positions = np.where(left_exhausted, positions + left_tokens, parent_pos)
        return self.schedule.window_of(self.number, positions)

    def _halves(
        self, members: np.ndarray, upwards: bool = False
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield per-member ``(is_right, left_tokens, left_share)`` for each bisection level."""
        unique_ids, inverse = np.unique(members, return_inverse=True)
        n_members, levels = len(self.edges) - 1, []
        low = np.zeros_like(unique_ids)
        high = np.full_like(unique_ids, n_members)
        for _ in range((n_members - 1).bit_length()):
            middle = (low + high + 1) // 2
            is_right = unique_ids >= middle
            left_tokens = self.edges[middle] - self.edges[low]
            fraction = left_tokens / (self.edges[high] - self.edges[low])
            left_share = np.minimum(
                (fraction * 2**SHARE_BITS).astype(np.int64) + 1, 2**SHARE_BITS
            )
            levels.append((is_right, left_tokens, left_share))
            low = np.where(is_right, middle, low)
            high = np.where(is_right, high, middle)
        for level in reversed(levels) if upwards else levels:
            yield tuple(values[inverse] for values in level)


def _quanta(capacity: np.ndarray, share: np.ndarray | int) -> np.ndarray:
    """Multiply ``capacity`` by a fixed-point ``share``, rounding down to whole tokens."""
    high_bits = capacity >> SHARE_BITS
    low_bits = capacity & (2**SHARE_BITS - 1)
    return high_bits * share + (low_bits * share >> SHARE_BITS)
