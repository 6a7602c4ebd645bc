"""Plans for piece lengths that are known to fill a number of sequences without a gap."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from vitrina.llm.packing import plan_sequences


def _planted(random: np.random.Generator, capacity: int, ways: int, pieces: int) -> tuple[np.ndarray, int]:
    counts, total = np.zeros(capacity + 1, np.int64), 0
    for _ in range(ways):
        cuts = np.sort(random.choice(np.arange(1, capacity), random.integers(1, pieces), replace=False))
        times = int(random.integers(1, 400))
        np.add.at(counts, np.diff([0, *cuts, capacity]), times)
        total += times
    return counts, total


def _filled(plan: np.ndarray, counts: np.ndarray) -> int:
    """The number of sequences; the plan's rows must cover every piece without overlaps."""
    capacity, taken = len(counts) - 1, {}
    for i, (size, rank, sequence, offset) in enumerate(plan.tolist()):
        after = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == size else counts[size]
        for s in range(sequence, sequence + int(after) - rank):
            taken.setdefault(s, []).append((offset, size))
    for parts in taken.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= capacity
    assert Counter(size for parts in taken.values() for _, size in parts) == {s: n for s, n in enumerate(counts.tolist()) if n}
    return len(taken)


@pytest.mark.parametrize("capacity, ways, pieces", [(2048, 3, 3), (2048, 40, 4), (2048, 12, 5), (256, 30, 4), (64, 20, 6)])
def test_within_a_hundredth_of_the_known_packing(capacity, ways, pieces):
    random = np.random.default_rng(ways)
    for _ in range(4):
        counts, total = _planted(random, capacity, ways, pieces)
        assert total <= _filled(plan_sequences(counts), counts) <= 1.01 * total + 1


def test_few_and_no_pieces():
    assert len(plan_sequences(np.zeros(9, np.int64))) == 0
    one = np.zeros(9, np.int64)
    one[8] = one[3] = 1
    assert _filled(plan_sequences(one), one) == 2
