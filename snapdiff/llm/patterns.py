"""Sequence planning from a length histogram, by solving and rounding the configuration linear program (LP).

A *pattern* is a multiset of lengths that fit into one sequence. The LP (Gilmore and Gomory, 1961)
chooses how often to use each pattern to cover all pieces with the fewest sequences. It is solved
with multiplicative weights: each length's dual price is scaled by its ratio of demand to coverage,
and each pattern's usage is scaled by its value, the sum of its pieces' prices. Column generation
uses a knapsack table to find the highest-value patterns at the current prices.

Runtime depends on the capacity, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

# Patterns with at most this many pieces are priced separately, since they consume rare lengths more slowly.
SMALL_PATTERN_PIECES = 4
UPDATES_PER_PRICING = 40
# Maximum factor by which a price can change per pricing round. Larger steps overreact to gaps in the current pattern set.
PRICE_STEP = 1.05
# A pattern's initial usage and its pruning threshold, both as fractions of its maximum possible usage.
INITIAL_PATTERN_USAGE = 1e-2
TOLERANCE = 1e-4


class FractionalPlan(NamedTuple):
    """Fractional usage of each pattern, and a lower bound on the number of sequences in any plan."""

    uses: dict[Pattern, float]
    lower_bound: float


def plan_sequences(
    histogram: dict[int, int], capacity: int, pricing_rounds: int = 30
) -> dict[Pattern, int]:
    """Return the number of sequences per pattern such that every piece is assigned exactly once.

    Fractional usages are rounded in descending order and capped by the available pieces, then the LP is
    re-solved for the remainder. Once progress stalls, a greedy fallback fills each sequence with the longest
    remaining piece and the best-fitting subset of the others.
    """
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"lengths must be between 1 and {capacity}")
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    plan: Counter[Pattern] = Counter()

    def apply_pattern(pattern: Pattern, num_sequences: int) -> int:
        num_sequences = min(
            num_sequences,
            *(
                int(remaining[length]) // count
                for length, count in Counter(pattern).items()
            ),
        )
        np.subtract.at(remaining, list(pattern), num_sequences)
        plan[pattern] += num_sequences
        return num_sequences

    apply_pattern((capacity,), int(remaining[capacity]))
    while remaining.any():
        previous_total = remaining.sum()
        usage_by_pattern = solve_lp_relaxation(remaining, pricing_rounds).uses
        for pattern in sorted(usage_by_pattern, key=usage_by_pattern.get, reverse=True):
            apply_pattern(pattern, round(usage_by_pattern[pattern]))
        if remaining.sum() > 0.75 * previous_total:
            break
    while remaining.any():
        apply_pattern(_find_best_fit_pattern(remaining), int(remaining.sum()))
    return dict(sorted((+plan).items(), reverse=True))


def solve_lp_relaxation(demand: np.ndarray, pricing_rounds: int = 30) -> FractionalPlan:
    """Approximately solve the LP relaxation for ``demand[length]`` pieces of each length up to the capacity."""
    capacity = len(demand) - 1
    prices = adjusted_prices = np.where(
        demand > 0, np.arange(capacity + 1) / capacity, 0.0
    )
    usage_by_pattern: dict[Pattern, float] = {}
    lower_bound = 0.0
    for _ in range(pricing_rounds):
        candidates, max_value = _solve_pricing_problem(adjusted_prices)
        lower_bound = max(lower_bound, float(adjusted_prices @ demand) / max_value)
        for pattern in sorted(candidates - usage_by_pattern.keys()):
            usage_by_pattern[pattern] = INITIAL_PATTERN_USAGE * min(
                demand[length] / pattern.count(length) for length in set(pattern)
            )
        patterns, usages = list(usage_by_pattern), np.fromiter(
            usage_by_pattern.values(), float
        )
        lengths = np.fromiter(chain.from_iterable(patterns), np.int64)
        sizes = np.fromiter(map(len, patterns), np.int64)
        pattern_indices = np.repeat(np.arange(len(patterns)), sizes)
        offsets = np.cumsum(sizes) - sizes
        for _ in range(UPDATES_PER_PRICING):
            coverage = np.bincount(lengths, usages[pattern_indices], capacity + 1)
            adjusted_prices = prices * demand / coverage.clip(min=1e-300)
            usages *= np.add.reduceat(adjusted_prices[lengths], offsets)
        prices = adjusted_prices.clip(prices / PRICE_STEP, prices * PRICE_STEP)
        active_mask = usages >= TOLERANCE * np.minimum.reduceat(
            demand[lengths], offsets
        )
        usage_by_pattern = {
            pattern: usage
            for pattern, usage, is_active in zip(patterns, usages.tolist(), active_mask)
            if is_active
        }
    return FractionalPlan(usage_by_pattern, lower_bound)


def _solve_pricing_problem(prices: np.ndarray) -> tuple[set[Pattern], float]:
    """Return the highest-value patterns containing each priced length, and the overall maximum value.

    ``values[k, space]`` is the maximum value of up to k pieces that fit in ``space``. The last row has no piece limit.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(prices)
    rows = np.arange(1, SMALL_PATTERN_PIECES + 1)
    prev_rows = np.append(rows[:-1] - 1, SMALL_PATTERN_PIECES)
    values = np.zeros((SMALL_PATTERN_PIECES + 1, capacity + 1))
    last_piece = np.zeros((SMALL_PATTERN_PIECES + 1, capacity + 1), np.int64)
    for space in range(lengths[0], capacity + 1):
        candidate_values = values[prev_rows, :space] + np.where(
            prices[space:0:-1] > 0, prices[space:0:-1], -np.inf
        )
        best_indices = candidate_values.argmax(axis=1)
        values[1:, space], last_piece[1:, space] = (
            candidate_values[rows - 1, best_indices],
            space - best_indices,
        )

    patterns = set()
    last_piece = last_piece.tolist()
    prev_rows = [0, *prev_rows.tolist()]
    for seed_length in lengths.tolist():
        max_copies = capacity // seed_length
        start_states = [(1, row) for row in rows.tolist()] + [
            (max_copies, SMALL_PATTERN_PIECES),
            (max(1, max_copies - 1), 1),
        ]
        for copies, row in start_states:
            pieces = [seed_length] * copies
            space = capacity - seed_length * copies
            while piece := last_piece[row][space]:
                pieces.append(piece)
                row, space = prev_rows[row], space - piece
            patterns.add(tuple(sorted(pieces, reverse=True)))
    return patterns, float(values[SMALL_PATTERN_PIECES, capacity])


def _find_best_fit_pattern(remaining: np.ndarray) -> Pattern:
    """Return the longest piece plus the subset of others that minimizes unused space, preferring longer pieces."""
    lengths = np.flatnonzero(remaining)[::-1].tolist()
    space = len(remaining) - 1 - lengths[0]
    reachable_sums, history = 1, []
    for length in lengths:
        for _ in range(
            min(int(remaining[length]) - (length == lengths[0]), space // length)
        ):
            history.append((length, reachable_sums))
            reachable_sums = (reachable_sums | reachable_sums << length) & (
                2 << space
            ) - 1
    pattern = [lengths[0]]
    target_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> target_sum & 1:
            pattern.append(length)
            target_sum -= length
    return tuple(sorted(pattern, reverse=True))
