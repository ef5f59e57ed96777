"""Cutting-stock solver using column generation (Gilmore and Gomory, 1961).

Items have integer sizes from 1 to the bin capacity. A pattern gives the number of items of each
size in one bin. All vectors have one entry per size, so the running time depends only on the
capacity, not on the number of items.
"""

import numpy as np

_TOLERANCE = 1e-9
_PIVOTS_PER_SIZE = 50


def plan_bins(demand: np.ndarray, gap: float = 1e-3) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that pack exactly ``demand[size]`` items of each size.

    The capacity is ``len(demand) - 1``. The LP solution is rounded down, leaving less than one bin
    of items per pattern. The remaining items are packed using first-fit decreasing.
    """
    remaining, plan = demand.astype(np.int64), []

    def apply_pattern(pattern: np.ndarray, max_bins: float) -> None:
        num_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if num_bins > 0:
            plan.append((pattern, num_bins))
            remaining[:] -= num_bins * pattern

    for pattern, num_bins in zip(*solve_relaxation(demand, gap)):
        apply_pattern(pattern, num_bins + 1e-6)
    while remaining.any():
        apply_pattern(_build_greedy_pattern(remaining), np.inf)
    return plan


def solve_relaxation(demand: np.ndarray, gap: float) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns and fractional bin counts within the relative optimality ``gap``.

    Uses the revised simplex method, starting from single-size patterns. Each iteration prices the
    sizes with the dual solution and adds the highest-value pattern to the basis. If its value is v,
    the current bin count divided by v is a lower bound, which provides the stopping criterion.
    """
    capacity = len(demand) - 1
    sizes = np.flatnonzero(demand)
    patterns = np.zeros((len(sizes), len(demand)), np.int64)
    patterns[np.arange(len(sizes)), sizes] = capacity // sizes
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demand slightly to avoid stalling on degenerate pivots.
    perturbed_demand = demand[sizes] + np.random.default_rng(0).uniform(
        0, 1e-4, len(sizes)
    )
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        bin_counts = basis_inverse @ perturbed_demand
        prices = np.zeros(len(demand))
        if bin_counts.sum() <= (1 + gap) * (sizes @ perturbed_demand) / capacity:
            break
        prices[sizes] = basis_inverse.sum(axis=0)
        pattern = solve_unbounded_knapsack(prices)
        if prices @ pattern <= 1 + gap + _TOLERANCE:
            break
        direction = basis_inverse @ pattern[sizes]
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            (bin_counts[candidates].clip(0) / direction[candidates]).argmin()
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, pattern
    return patterns, basis_inverse @ demand[sizes]


def solve_unbounded_knapsack(prices: np.ndarray) -> np.ndarray:
    """Return the pattern that maximizes the sum of ``prices[size]`` over its items."""
    capacity = len(prices) - 1
    values = prices.clip(0)
    best = np.zeros(capacity + 1)
    last_size = [0] * (capacity + 1)
    for remaining in range(1, capacity + 1):
        totals = best[:remaining] + values[remaining:0:-1]
        best_split = totals.argmax()
        best[remaining], last_size[remaining] = (
            totals[best_split],
            remaining - best_split,
        )

    pattern = np.zeros(capacity + 1, np.int64)
    remaining = capacity
    while remaining > 0:
        # A zero-value item represents unused capacity.
        pattern[last_size[remaining]] += values[last_size[remaining]] > 0
        remaining -= last_size[remaining]
    return pattern


def _build_greedy_pattern(available: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(available)
    remaining_capacity = len(available) - 1
    for size in np.flatnonzero(available)[::-1]:
        pattern[size] = min(available[size], remaining_capacity // size)
        remaining_capacity -= pattern[size] * size
    return pattern
