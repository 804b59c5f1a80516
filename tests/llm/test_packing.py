import random
import zlib
from collections import defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tertulia.llm.arrays import expand_ranges
from tertulia.llm.queries import packed_pieces
from tertulia.llm.round_robin import DeficitRoundRobin, split_into_band_turns

END = 2


@pytest.fixture(scope="module")
def vocabulary(tokenizer_folder):
    return f"{tokenizer_folder}/word_bpe_49k.json"


def reference_token_ids(path: str, rows: list[dict]) -> list[list[int]]:
    texts = [row["text"] or "" for row in rows]
    encodings = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def simulate_deficit_round_robin(
    sizes: list[int], weights: list[int], window_size: int, packet_size: int
) -> list[int]:
    """Return the source queue of each output token, tracking deficits as exact fractions."""
    remaining = list(sizes)
    deficits = [Fraction(0)] * len(sizes)
    stream = []
    while any(remaining):
        budget = Fraction(window_size)
        while budget and (
            active := [q for q, count in enumerate(remaining) if count > deficits[q]]
        ):
            total_weight = sum(weights[q] for q in active)
            step = min(
                budget / total_weight,
                *((remaining[q] - deficits[q]) / weights[q] for q in active),
            )
            for queue in active:
                deficits[queue] += step * weights[queue]
            budget -= step * total_weight
        for queue in range(len(sizes)):
            while 0 < (size := min(packet_size, remaining[queue])) <= deficits[queue]:
                stream += [queue] * size
                remaining[queue] -= size
                deficits[queue] -= size
    return stream


def group_and_check_contiguous(
    pieces: list[dict], offset_col: str, *key_cols: str
) -> dict[tuple, list[dict]]:
    """Group pieces by ``key_cols``, asserting each group is contiguous in ``offset_col`` from 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        group = groups[tuple(piece[name] for name in key_cols)]
        assert piece[offset_col] == (
            group[-1][offset_col] + group[-1]["length"] if group else 0
        )
        group.append(piece)
    return groups


def test_schedule_matches_deficit_round_robin_simulation():
    rng = random.Random(0)
    for _ in range(200):
        sizes = [rng.choice([0, 1, 37, 256, 900]) for _ in range(rng.randint(1, 6))]
        weights = [rng.choice([1, 2, 3, 7, 500]) for _ in sizes]
        window_size = rng.choice([7, 64, 100])
        packet_size = rng.choice([1, 4, 16])
        stream = np.array(
            simulate_deficit_round_robin(sizes, weights, window_size, packet_size)
        )
        schedule = DeficitRoundRobin(sizes, weights, window_size, packet_size)
        for queue, size in enumerate(sizes):
            # Start mid-queue to verify that deficits are computed without replaying earlier rounds.
            tokens = np.arange(size // 3, size)
            expected = np.flatnonzero(stream == queue)[tokens]
            assert (
                schedule.stream_positions(queue, tokens).tolist() == expected.tolist()
            )


def test_schedule_stays_contiguous_after_trillions_of_tokens():
    sizes = [30_000_000_000_007, 9_000_000_000_001, 123_456_789_012]
    schedule = DeficitRoundRobin(sizes, sizes, 4096, 16)
    before, after = schedule.sent(np.array([9_000_000_000, 9_000_000_020]))
    positions = np.concatenate(
        [schedule.stream_positions(q, np.arange(before[q], after[q])) for q in range(3)]
    )
    assert np.sort(positions).tolist() == list(range(before.sum(), after.sum()))


def test_band_allocates_each_queue_its_quantum_per_round():
    rng = random.Random(0)
    for _ in range(200):
        sizes = np.array([rng.randint(32, 63) for _ in range(rng.randint(1, 9))])
        rounds, offsets = rng.choice([1, 2, 7, 32]), np.cumsum([0, *sizes])
        sent = np.array(
            [np.diff(offsets * round_no // rounds) for round_no in range(rounds + 1)]
        )
        assert abs(sent - np.arange(rounds + 1)[:, None] * sizes / rounds).max() < 1
        stream = np.tile(np.arange(len(sizes)), rounds).repeat(
            np.diff(sent, axis=0).ravel()
        )
        starts = sizes // 3
        turn_queues, turn_starts, lengths = split_into_band_turns(
            starts,
            sizes - starts,
            size=sizes,
            before=offsets[:-1],
            total=np.full_like(sizes, offsets[-1]),
            rounds=np.full_like(sizes, rounds),
        )
        turn_indices, positions = expand_ranges(turn_starts, lengths)
        for queue, start in enumerate(starts):
            expected = np.flatnonzero(stream == queue)[start:]
            assert (
                positions[turn_queues[turn_indices] == queue].tolist()
                == expected.tolist()
            )


def test_band_stays_contiguous_after_trillions_of_tokens():
    offsets = [0, 9_000_000_000_001, 19_000_000_000_008, 32_000_000_000_011]
    rounds = 7_812_500_001
    starts, ends = (
        np.diff([offset * round_no // rounds for offset in offsets])
        for round_no in (7_000_000_000, 7_000_000_020)
    )
    _, turn_starts, lengths = split_into_band_turns(
        starts,
        ends - starts,
        size=np.diff(offsets),
        before=np.array(offsets[:-1]),
        total=np.full(3, offsets[-1]),
        rounds=np.full(3, rounds),
    )
    _, positions = expand_ranges(turn_starts, lengths)
    assert np.sort(positions).tolist() == list(range(starts.sum(), ends.sum()))
