"""Solve the cutting-stock problem by column generation (Gilmore and Gomory, 1961).

The input is a histogram of sizes, so runtime depends on the capacity and not on the item counts. A
*pattern* specifies how many items of each size go in one bin.
"""

import numpy as np

# The linear program stops once it is provably this close to its optimum.
RELATIVE_GAP = 1e-4

_EPSILON = 1e-9
_PIVOTS_PER_PRICING = 16
# Iteration limit to guard against cycling. Every basis is feasible, so stopping early only adds padding.
_PRICINGS_PER_SIZE = 10


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that together meet the demand exactly.

    ``sizes`` must be sorted ascending. The LP solution is rounded down, then fractional counts are
    rounded up while enough items remain. The process repeats on the residual demand.
    """
    plan, residual = [], demand.astype(np.int64)
    while residual.any():
        active = np.flatnonzero(residual)
        columns, counts = solve_relaxation(sizes[active], residual[active], capacity)
        patterns = np.zeros((len(counts), len(sizes)), np.int64)
        patterns[:, active] = columns
        floored = np.floor(counts + _EPSILON).astype(np.int64)
        fractional_indices = [
            i for i in np.argsort(floored - counts) if counts[i] - floored[i] > _EPSILON
        ]
        bin_counts = np.zeros_like(floored)
        for i, requested in [
            *enumerate(floored),
            *((i, 1) for i in fractional_indices),
        ]:
            in_pattern = patterns[i] > 0
            allocated = min(
                requested, (residual[in_pattern] // patterns[i, in_pattern]).min()
            )
            bin_counts[i] += allocated
            residual -= allocated * patterns[i]
        if not bin_counts.any():
            patterns = np.minimum(patterns, residual)
            fullest = (patterns @ sizes).argmax()
            bin_counts[fullest] = 1
            residual -= patterns[fullest]
        plan += [(patterns[i], int(bin_counts[i])) for i in np.flatnonzero(bin_counts)]
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns and fractional counts that meet the demand with the fewest bins.

    Uses the revised simplex method, starting from single-size patterns. The dual values price each
    size, and a pattern enters the basis when its total price exceeds the cost of one bin.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / (capacity // sizes))
    counts = inverse @ demand
    lower_bound = sizes @ demand.astype(float) / capacity
    for _ in range(_PRICINGS_PER_SIZE * len(sizes)):
        duals = inverse.sum(axis=0)
        candidates = best_patterns(sizes, duals, capacity)
        lower_bound = max(lower_bound, counts.sum() / (candidates @ duals).max())
        if counts.sum() <= lower_bound * (1 + RELATIVE_GAP):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            entering = candidates[(candidates @ duals).argmax()]
            gain = entering @ duals - 1
            if gain <= _EPSILON:
                break
            nonzero = np.flatnonzero(entering)
            direction = inverse[:, nonzero] @ entering[nonzero]
            eligible = np.flatnonzero(direction > np.sqrt(_EPSILON))
            leaving = eligible[(counts[eligible] / direction[eligible]).argmin()]
            step = counts[leaving] / direction[leaving]
            pivot_row = inverse[leaving] / direction[leaving]
            counts = np.maximum(counts - step * direction, 0)
            inverse -= np.outer(direction, pivot_row)
            basis[leaving], counts[leaving], inverse[leaving] = (
                entering,
                step,
                pivot_row,
            )
            duals -= gain * pivot_row
    return basis, counts


def best_patterns(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Return the highest-value pattern containing each size, by solving an unbounded knapsack."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)))
    num_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for limit in range(sizes[0], capacity + 1):
        candidate_values = (
            values[limit - sizes[: num_feasible[limit]]] + prices[: num_feasible[limit]]
        )
        best = candidate_values.argmax()
        if candidate_values[best] > 0:
            values[limit], patterns[limit] = (
                candidate_values[best],
                patterns[limit - sizes[best]],
            )
            patterns[limit, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes))
