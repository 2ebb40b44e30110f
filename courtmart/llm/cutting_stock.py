"""Cutting-stock solver that chooses packing patterns for a length histogram (Gilmore and Gomory, 1961).

The histogram has at most one entry per possible length, so the problem size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 40


def bucket_lengths(
    histogram: Mapping[int, int], max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `max_buckets` ascending sizes and their demands, rounding up the lengths that add least padding."""
    sizes = np.array(sorted(histogram), np.int64)
    demands = np.array([histogram[size] for size in sizes], np.int64)
    while len(sizes) > max_buckets:
        merge_idx = np.argmin(demands[:-1] * np.diff(sizes))
        demands[merge_idx + 1] += demands[merge_idx]
        sizes, demands = np.delete(sizes, merge_idx), np.delete(demands, merge_idx)
    return sizes, demands


def solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem for ascending `sizes` and return the optimal count of each size."""
    best_value = np.zeros(2 * capacity + 1)
    last_added = np.full(len(best_value), -1)
    for item, (size, price) in enumerate(zip(sizes.tolist(), prices.tolist())):
        if price <= best_value[size] + _EPSILON:
            continue
        # Capacities that differ by a multiple of this size share a column, so one running maximum covers them all.
        num_rows = capacity // size + 1
        table = best_value[: num_rows * size].reshape(num_rows, size)
        added_value = price * np.arange(num_rows)[:, None]
        updated = np.maximum.accumulate(table - added_value) + added_value
        last_added[: table.size][(updated > table + _EPSILON).ravel()] = item
        table[:] = updated
    pattern = np.zeros(len(sizes), np.int64)
    while (item := last_added[capacity]) >= 0:
        pattern[item] += 1
        capacity -= sizes[item]
    return pattern


def solve_lp_relaxation(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (rows) and fractional counts that meet the demands with the fewest sequences, to within `gap`.

    Uses the revised simplex method with column generation, pricing each entering column with `solve_knapsack`. Every
    intermediate basis is feasible, so the pivot limit that guards against cycling may add padding but never drops items.
    """
    patterns = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    counts = basis_inverse @ demands
    lower_bound = sizes @ demands / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        pattern = solve_knapsack(sizes, dual_prices, capacity)
        # Prices scaled by the best pattern's value are dual feasible, which bounds the optimum (Farley, 1990).
        lower_bound = max(lower_bound, counts.sum() / (dual_prices @ pattern))
        if counts.sum() <= lower_bound * (1 + gap + _EPSILON):
            break
        direction = basis_inverse @ pattern
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[np.argmin(counts[candidates] / direction[candidates])]
        step = counts[leaving] / direction[leaving]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        changed = np.flatnonzero(direction)
        basis_inverse[changed] -= np.outer(direction[changed], pivot_row)
        counts = np.maximum(counts - step * direction, 0)
        patterns[leaving], basis_inverse[leaving], counts[leaving] = (
            pattern,
            pivot_row,
            step,
        )
    return patterns, counts


def build_integer_plan(
    sizes: np.ndarray, demands: np.ndarray, capacity: int, gap: float
) -> list[tuple[np.ndarray, int]]:
    """Return patterns with integer counts that meet the demands exactly.

    Rounding the LP solution down leaves less than one sequence per size, which is packed greedily, longest first.
    """
    if not len(sizes):
        return []
    plan, remaining = [], demands.copy()

    def add_pattern(pattern: np.ndarray, max_count: float) -> None:
        count = int(
            min(max_count, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if count:
            plan.append((pattern, count))
            np.subtract(remaining, count * pattern, out=remaining)

    for pattern, fractional_count in zip(
        *solve_lp_relaxation(sizes, demands, capacity, gap)
    ):
        add_pattern(pattern, fractional_count + 1e-6)
    while remaining.any():
        pattern, free_capacity = np.zeros_like(remaining), capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_capacity // sizes[item])
            free_capacity -= pattern[item] * sizes[item]
        add_pattern(pattern, np.inf)
    return plan
