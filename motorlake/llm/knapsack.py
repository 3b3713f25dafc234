"""Choose how many documents of each length fill a budget, using bounded-knapsack dynamic programming."""

import numpy as np

# The initial and maximum portion of the budget reserved for dynamic programming. The reserve grows until the fit is
# exact; the maximum bounds the size of the DP table.
FIRST_RESERVE, LAST_RESERVE = 2**14, 2**22


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents of each positive length to select so their lengths sum to ``budget``.

    Most of the budget is allocated proportionally, which preserves the length distribution. Dynamic programming fits
    the remainder. For budgets up to ``LAST_RESERVE`` the sum is the nearest possible, with ties going to the lower sum.
    """
    if not len(lengths):
        return counts
    min_error = min(budget % (gcd := np.gcd.reduce(lengths)), -budget % gcd)
    reserve = FIRST_RESERVE
    while True:
        allocation = _allocate_proportionally(
            lengths, counts, max(0, budget - reserve), rng
        )
        allocation += nearest_subset_sum(
            lengths, counts - allocation, int(budget - allocation @ lengths), rng
        )
        if abs(allocation @ lengths - budget) == min_error or reserve >= min(
            budget, LAST_RESERVE
        ):
            return allocation
        reserve *= 4


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the allocation, bounded by ``counts``, whose total length is nearest to ``budget``.

    Binary splitting turns each length into items of 1, 2, 4, ... documents, from which any count can be formed. The DP
    table records the item that first reached each sum. It ends at twice the budget, since from there on no sum is
    nearer than selecting nothing.
    """
    table_size = 2 * budget + 1
    reachable = np.zeros(table_size, bool)
    backpointers = np.zeros(table_size, np.int32)
    reachable[0] = True
    items = []
    for length_idx in rng.permutation(
        np.flatnonzero((counts > 0) & (lengths < table_size))
    ):
        remaining = min(counts[length_idx], (table_size - 1) // lengths[length_idx])
        quantity = 1
        while remaining:
            weight = quantity * lengths[length_idx]
            new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
            reachable[new_sums], backpointers[new_sums] = True, len(items)
            items.append((length_idx, quantity))
            remaining -= quantity
            quantity = min(2 * quantity, remaining)
        if reachable[budget]:
            break
    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    allocation = np.zeros_like(counts)
    while total:
        length_idx, quantity = items[backpointers[total]]
        allocation[length_idx] += quantity
        total -= quantity * lengths[length_idx]
    return allocation


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of each count without exceeding ``budget``.

    Rounding is stochastic: a count is rounded up with probability roughly equal to its fractional part.
    """
    fractions, integer_parts = np.modf(counts * min(1.0, budget / (counts @ lengths)))
    allocation = integer_parts.astype(np.int64)
    draws = 1 - rng.random(len(counts))
    order = np.argsort(
        -fractions / (1 - fractions) * (1 - draws) / draws, kind="stable"
    )[: np.count_nonzero(fractions)]
    allocation[order[np.cumsum(lengths[order]) <= budget - allocation @ lengths]] += 1
    return allocation
