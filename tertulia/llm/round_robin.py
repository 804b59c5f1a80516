"""Closed-form deficit round-robin scheduling of token queues, computable from any round.

Each round allocates one window of tokens: every non-empty queue is credited a quantum proportional
to its weight. In turn, each sends the whole packets that its deficit covers and carries the
remainder to the next round. A queue's cumulative credit, tokens sent and deficit after ``r`` rounds
depend only on ``r``. A task can therefore compute the exact deficits left by earlier rounds without
waiting for the tasks that process them.

The cost is proportional to queues times rounds. Any number of similarly sized queues can be merged
more cheaply: see ``split_into_band_turns``.
"""

from collections.abc import Sequence

import numpy as np

from tertulia.llm.arrays import expand_ranges

# Prevents floating-point error from leaving a credit of exactly one packet just short of it.
_ROUNDING_SLACK = 1 + 1e-13


class DeficitRoundRobin:
    """Schedule for interleaving queues of ``sizes`` tokens into one stream."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int, packet: int
    ):
        self.window, self.packet = window, packet
        self._sizes = np.array(sizes, np.int64)
        self._weights = np.array(weights, float)
        # Credit per unit of weight, and total credit, at each point where a queue is exhausted.
        self._levels = np.unique([0, *self._sizes / self._weights])
        self._totals = np.minimum(
            self._levels[:, None] * self._weights, self._sizes
        ).sum(axis=1)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative tokens sent per queue (columns) after each of ``rounds`` (rows)."""
        level = np.interp(rounds * float(self.window), self._totals, self._levels)
        credit = np.minimum(
            level[:, None] * self._weights * _ROUNDING_SLACK, self._sizes
        )
        credit = credit.astype(np.int64)
        deficit = np.where(credit == self._sizes, 0, credit % self.packet)
        return credit - deficit

    def stream_positions(self, queue: int, offsets: np.ndarray) -> np.ndarray:
        """Map token ``offsets`` within ``queue`` to positions in the merged stream."""
        packet_ends = np.minimum(
            (offsets // self.packet + 1) * self.packet, self._sizes[queue]
        )
        total_credit = np.interp(
            packet_ends / self._weights[queue], self._levels, self._totals
        )
        # The estimate may be off by one; the deficits determine the exact round.
        estimated_rounds = np.unique(np.ceil(total_credit / self.window))
        rounds = np.unique(estimated_rounds[:, None] + (-1, 0, 1))
        before = self.sent(rounds - 1)
        after = self.sent(rounds)
        sent_by_others = after[:, :queue].sum(axis=1) + before[:, queue + 1 :].sum(
            axis=1
        )
        return (
            offsets
            + sent_by_others[np.searchsorted(after[:, queue], offsets, side="right")]
        )


def _mul_div(
    values: np.ndarray, multiplier: np.ndarray, divisor: np.ndarray
) -> np.ndarray:
    """Compute ``values * multiplier // divisor`` exactly, even if the product overflows 64 bits."""
    estimate = (values * (multiplier / divisor)).astype(np.int64)
    # Both products may wrap around, but their difference is small and therefore still exact.
    return estimate + (values * multiplier - estimate * divisor) // divisor


def split_into_band_turns(
    starts: np.ndarray,
    lengths: np.ndarray,
    *,
    size: np.ndarray,
    before: np.ndarray,
    total: np.ndarray,
    rounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split queue ranges by turn, returning each part's range index, band offset and length.

    A band interleaves queues of ``total`` tokens over ``rounds`` rounds, which must not exceed the
    size of its smallest queue. A queue of ``size`` tokens sends ``size / rounds`` per round. Rounding
    is applied to the cumulative sum over the queues, which keeps each deficit within one token. A
    queue thus needs only the token count of the queues ``before`` it, not their individual sizes.
    """
    ends = starts + lengths
    first_turn = _mul_div(starts, rounds, size)
    end_turn = np.minimum(_mul_div(ends, rounds, size) + 1, rounds)
    range_idx, turn = expand_ranges(first_turn, end_turn - first_turn)
    prefix_sizes = np.stack([before, before + size, total])[:, range_idx]
    sent_preceding, sent_inclusive, sent_total = _mul_div(
        prefix_sizes, turn, rounds[range_idx]
    )
    next_preceding, next_inclusive = _mul_div(
        prefix_sizes[:2], turn + 1, rounds[range_idx]
    )
    part_starts = np.maximum(sent_inclusive - sent_preceding, starts[range_idx])
    part_lengths = (
        np.minimum(next_inclusive - next_preceding, ends[range_idx]) - part_starts
    )
    band_offsets = part_starts + next_preceding + sent_total - sent_inclusive
    non_empty = part_lengths > 0
    return range_idx[non_empty], band_offsets[non_empty], part_lengths[non_empty]
