"""Plan sequence packing from a histogram of piece lengths by solving the cutting-stock problem.

A *pattern* specifies how many pieces of each length go into one sequence. The linear program (LP)
minimises the number of sequences needed to hold all pieces. Its columns, the patterns, come from
column generation: a knapsack subproblem finds patterns with negative reduced cost at the current
dual prices. The LP has one row per length, so its size is independent of the corpus size.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-7
_PIVOTS_PER_ROUND = 40


@dataclass(frozen=True)
class CuttingPlan:
    """A ``patterns`` matrix of piece counts per length, and the number of ``uses`` of each row."""

    patterns: np.ndarray
    uses: np.ndarray


def plan_sequences(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Return an integer plan that meets ``demand`` exactly. ``lengths`` must be ascending.

    The solution of the LP relaxation is rounded down, and the remaining pieces are packed greedily.
    """
    lp_plan = solve_relaxation(lengths, demand, capacity)
    uses = np.floor(lp_plan.uses + _EPSILON).astype(np.int64)
    remaining = demand.astype(np.int64)
    for row, pattern in enumerate(lp_plan.patterns):
        in_pattern = pattern > 0
        uses[row] = min(uses[row], (remaining[in_pattern] // pattern[in_pattern]).min())
        remaining -= uses[row] * pattern
    greedy_plan = _build_greedy_plan(lengths, remaining, capacity)
    patterns = np.vstack([lp_plan.patterns, greedy_plan.patterns])
    uses = np.append(uses, greedy_plan.uses)
    return CuttingPlan(patterns[uses > 0], uses[uses > 0])


def solve_relaxation(
    lengths: np.ndarray,
    demand: np.ndarray,
    capacity: int,
    tolerance: float = 1e-3,
    max_rounds: int = 64,
) -> CuttingPlan:
    """Solve the LP relaxation using the revised simplex method with column generation.

    Stops once the solution is provably within ``tolerance`` of the optimum, or after ``max_rounds``
    of pricing. Every intermediate solution is feasible, so stopping early only adds padding.
    """
    initial_plan = _build_greedy_plan(lengths, demand.astype(np.float64), capacity)
    basis = initial_plan.patterns
    uses = initial_plan.uses
    basis_inv = np.linalg.inv(basis.T.astype(np.float64))
    lower_bound = demand @ lengths / capacity

    for _ in range(max_rounds):
        if uses.sum() <= np.ceil(lower_bound * (1 + tolerance) - _EPSILON):
            break
        duals = basis_inv.sum(axis=0)
        candidates = price_patterns(lengths, duals, capacity)
        pattern_idx, length_idx = np.nonzero(candidates)
        counts = candidates[pattern_idx, length_idx]
        # Scaling by the maximum pattern value makes the duals feasible, which gives a lower bound.
        lower_bound = max(lower_bound, demand @ duals / (candidates @ duals).max())

        for _ in range(_PIVOTS_PER_ROUND):
            pattern_values = np.bincount(pattern_idx, counts * duals[length_idx])
            entering = candidates[pattern_values.argmax()]
            if pattern_values.max() <= 1 + _EPSILON:
                break
            nonzero_idx = np.flatnonzero(entering)
            direction = basis_inv[:, nonzero_idx] @ entering[nonzero_idx]
            eligible = np.flatnonzero(direction > _EPSILON)
            leaving = eligible[
                ((uses[eligible] + _EPSILON**2) / direction[eligible]).argmin()
            ]

            step = uses[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inv[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            uses = np.maximum(uses - step * direction, 0)
            duals -= (pattern_values.max() - 1) * pivot_row
            basis[leaving], uses[leaving], basis_inv[leaving] = (
                entering,
                step,
                pivot_row,
            )
    return CuttingPlan(basis, uses)


def price_patterns(lengths: np.ndarray, duals: np.ndarray, capacity: int) -> np.ndarray:
    """Find the highest-value pattern containing each length, using one unbounded-knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_added = np.full(capacity + 1, -1)
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for size in range(lengths[0], capacity + 1):
        totals = (
            duals[: num_fitting[size]] + best_value[size - lengths[: num_fitting[size]]]
        )
        best_idx = totals.argmax()
        if totals[best_idx] > 0:
            best_value[size], last_added[size] = totals[best_idx], best_idx

    patterns = np.eye(len(lengths), dtype=np.int32)
    rows = np.arange(len(lengths))
    free_space = capacity - lengths
    while len(rows):
        is_active = last_added[free_space] >= 0
        rows = rows[is_active]
        free_space = free_space[is_active]
        patterns[rows, last_added[free_space]] += 1
        free_space = free_space - lengths[last_added[free_space]]
    return patterns


def _build_greedy_plan(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> CuttingPlan:
    """Repeatedly fill a pattern longest-first and use it until one length's demand is met.

    Integer demand gives integer uses. Floating-point demand gives exactly one pattern per length,
    and those patterns form a basis of the LP.
    """
    is_integer = np.issubdtype(demand.dtype, np.integer)
    remaining, is_active = demand.copy(), demand > 0
    patterns, uses = [], []
    while is_active.any():
        pattern = np.zeros(len(lengths), dtype=np.int32)
        free_space = capacity
        while len(
            candidates := np.flatnonzero(
                is_active & (pattern == 0) & (lengths <= free_space)
            )
        ):
            longest = candidates[-1]
            pattern[longest] = min(
                free_space // lengths[longest],
                remaining[longest] if is_integer else free_space,
            )
            free_space -= pattern[longest] * lengths[longest]
        nonzero_idx = np.flatnonzero(pattern)
        max_uses = (
            remaining[nonzero_idx] // pattern[nonzero_idx]
            if is_integer
            else remaining[nonzero_idx] / pattern[nonzero_idx]
        )
        remaining = np.maximum(remaining - max_uses.min() * pattern, 0)
        if is_integer:
            is_active = remaining > 0
        else:
            is_active[nonzero_idx[max_uses.argmin()]] = False
        patterns.append(pattern)
        uses.append(max_uses.min())
    pattern_matrix = np.array(patterns, dtype=np.int32).reshape(
        len(patterns), len(lengths)
    )
    return CuttingPlan(pattern_matrix, np.array(uses, dtype=demand.dtype))
