"""Bin packing of a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each configuration to meet the demand for every length with the fewest sequences. Adjacent lengths
are bucketed into one constraint row, so the LP's size does not depend on the number of pieces.

The LP is solved by multiplicative weights (Garg and Koenemann, 1998). Every row has a dual price.
Each step adds a small amount of the highest-value configuration, found by solving a knapsack
problem, and scales down the prices of the rows it covers. Rounding then assigns actual lengths to
the integer copies of each configuration and packs the remaining pieces, longest first.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np

# (length, piece count) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

MAX_ROWS = 96
# Maximum fraction of a row's demand covered per step. Covering the full demand divides the row's
# price by exp(RATE).
STEP = 1 / 128
RATE = 1.0
STEPS_PER_TABLE = 32


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return the sequence count per configuration, assigning every piece exactly once.

    ``demand[n]`` is the number of pieces of length n, for n >= 1. The last index is the capacity.
    """
    if not demand.any():
        return Counter()
    rounded_plan = round_relaxation(demand)
    # Repacking underfilled sequences with the remaining pieces may close gaps left by rounding.
    full_sequences = Counter(
        {
            config: n
            for config, n in rounded_plan.items()
            if total_length(config) == len(demand) - 1
        }
    )
    return min(
        (_complete_plan(plan, demand) for plan in (rounded_plan, full_sequences)),
        key=Counter.total,
    )


def total_length(config: Configuration) -> int:
    return sum(length * n for length, n in config)


def round_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Round the LP solution down to integer counts, limited by the available pieces."""
    lengths = np.flatnonzero(demand)
    plan = Counter()
    remaining = demand.copy()
    buckets = np.array_split(lengths, min(MAX_ROWS, len(lengths)))
    sizes = np.array(
        [round(np.average(bucket, weights=demand[bucket])) for bucket in buckets]
    )
    solution = solve_relaxation(
        sizes, np.array([demand[bucket].sum() for bucket in buckets]), len(demand) - 1
    )
    for counts, fractional_copies in solution.most_common():
        copies_needed = int(fractional_copies)
        slots = [bucket for bucket, n in zip(buckets, counts) for _ in range(n)]
        while copies_needed:
            length_counts = _best_fill_from_slots(slots, remaining)
            copies = min(copies_needed, _max_available_copies(length_counts, remaining))
            if not copies or sum(length_counts.elements()) < sizes @ counts:
                break
            _add_to_plan(plan, remaining, length_counts, copies)
            copies_needed -= copies
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Counter[tuple]:
    """Return fractional copies of configurations (counts per size) that cover the demand."""
    solution = Counter()
    prices = sizes / capacity
    uncovered = np.ones(len(sizes))
    while prices.any():
        # One knapsack table yields many good candidates, so reuse them until the prices drift.
        candidates = _solve_pricing_problem(sizes, prices, demand, capacity)
        for _ in range(STEPS_PER_TABLE):
            counts = candidates[np.argmax(candidates @ prices)] * (prices > 0)
            if not counts.any():
                break
            coverage = counts / demand
            step_size = (
                np.minimum(uncovered, STEP)[counts > 0] / coverage[counts > 0]
            ).min()
            solution[tuple(counts.tolist())] += step_size
            uncovered = uncovered - step_size * coverage
            prices = np.where(
                uncovered > 1e-9, prices * np.exp(-RATE * step_size * coverage), 0
            )
    return solution


def _complete_plan(
    partial_plan: Counter[Configuration], demand: np.ndarray
) -> Counter[Configuration]:
    plan, remaining = Counter(), demand.copy()
    for config, copies in partial_plan.items():
        _add_to_plan(plan, remaining, dict(config), copies)
    while remaining.any():
        length_counts = _best_fill_with_longest(remaining)
        _add_to_plan(
            plan,
            remaining,
            length_counts,
            _max_available_copies(length_counts, remaining),
        )
    return plan


def _max_available_copies(
    length_counts: Mapping[int, int], remaining: np.ndarray
) -> int:
    return min(
        (int(remaining[length]) // n for length, n in length_counts.items()), default=0
    )


def _add_to_plan(
    plan: Counter, remaining: np.ndarray, length_counts: Mapping[int, int], copies: int
) -> None:
    plan[tuple(sorted(length_counts.items(), reverse=True))] += copies
    for length, n in length_counts.items():
        remaining[length] -= copies * n


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size with a nonzero price, return the highest-value configuration containing it."""
    active_rows = np.flatnonzero(prices)
    items = [
        (row, n)
        for row in active_rows
        for n in _binary_split(min(demand[row], capacity // sizes[row]))
    ]
    best_value = np.zeros(capacity + 1)
    decisions = np.zeros((len(items), capacity + 1), bool)
    for is_selected, (row, n) in zip(decisions, items):
        size = sizes[row] * n
        value_with_item = best_value[:-size] + n * prices[row]
        np.greater(value_with_item, best_value[size:], out=is_selected[size:])
        np.maximum(value_with_item, best_value[size:], out=best_value[size:])
    counts = np.eye(len(sizes), dtype=int)[active_rows]
    free_capacity = capacity - sizes[active_rows]
    for is_selected, (row, n) in zip(decisions[::-1], items[::-1]):
        n_added = is_selected[free_capacity] * n
        counts[:, row] += n_added
        free_capacity -= n_added * sizes[row]
    return counts


def _best_fill_from_slots(
    slots: Sequence[np.ndarray], remaining: np.ndarray
) -> Counter[int]:
    """Select at most one available length per slot, maximising the total within capacity."""
    groups = (
        [(length, 1) for length in slot[remaining[slot] > 0].tolist()] for slot in slots
    )
    return _solve_knapsack(groups, len(remaining) - 1)


def _best_fill_with_longest(remaining: np.ndarray) -> Counter[int]:
    """Return the fullest sequence containing the longest piece, preferring longer pieces."""
    longest = int(np.flatnonzero(remaining)[-1])
    free_capacity = len(remaining) - 1 - longest
    groups = (
        [(length, n)]
        for length in np.flatnonzero(remaining[: free_capacity + 1])[::-1].tolist()
        for n in _binary_split(
            min(int(remaining[length]) - (length == longest), free_capacity // length)
        )
    )
    return _solve_knapsack(groups, free_capacity) + Counter([longest])


def _solve_knapsack(
    groups: Iterable[list[tuple[int, int]]], capacity: int
) -> Counter[int]:
    """Maximise the fill with at most one (length, count) per group, preferring earlier groups."""
    # Subset-sum bitset: bit n of ``reachable`` is set if the groups so far can sum to exactly n.
    reachable = 1
    history = []
    capacity_mask = (2 << capacity) - 1
    for options in groups:
        history.append((options, prev_reachable := reachable))
        for length, n in options:
            reachable |= prev_reachable << length * n & capacity_mask
        if reachable >> capacity:
            break
    length_counts, target = Counter(), reachable.bit_length() - 1
    for options, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            length, n = next(
                option
                for option in options
                if prev_reachable << option[0] * option[1] >> target & 1
            )
            length_counts[length] += n
            target -= length * n
    return length_counts


def _binary_split(count: int) -> Iterator[int]:
    """Yield 1, 2, 4, ... and a remainder, whose subset sums cover every value up to ``count``."""
    n = 1
    while count > 0:
        yield min(n, count)
        count, n = count - n, 2 * n
