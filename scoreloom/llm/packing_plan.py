"""Compute a bin-packing plan from a length histogram: which configurations to use, and how many times.

A configuration is a multiset of lengths that fits in one sequence. The linear program (LP) minimizes the number of
sequences needed to cover the histogram, allowing fractional amounts of each configuration. Its size depends on the
capacity, not on the corpus size.
"""

import logging
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile

import numpy as np

logger = logging.getLogger(__name__)

Configuration = tuple[tuple[int, int], ...]
Plan = list[tuple[Configuration, int]]

MAX_PRICINGS, REPEAT_PRICINGS = 40, 6
STEPS_PER_PRICING = 60
WEIGHT_RATE = 0.1
TOLERANCE = 2e-4
# Fraction of the sequences left unassigned by rounding down that are rounded up before the LP is solved again.
ROUND_UP_FRACTION = 0.9
# Rounding only these fractions of the LP solution reserves short pieces to fill the gaps in the last sequences.
CONSERVATIVE_FRACTIONS = (0.5, 0.75, 0.9)
# Breaks ties between knapsack solutions in favor of fewer pieces, which saves short pieces for other gaps.
PIECE_PENALTY = 1e-7


def plan_sequences(counts: np.ndarray) -> Plan:
    """Return configurations of (length, copies) pairs, with their sequence counts, that cover ``counts`` exactly.

    ``counts[n]`` is the number of pieces of length ``n``, from 0 (ignored) to the capacity. The LP solution is rounded
    in stages. Pricing uses an unbounded knapsack, so each stage's remaining pieces are packed with either a bounded
    knapsack or best fit. Earlier stages are tried only while the plan exceeds the lower bound by more than one part
    per million. The first stage assigns nothing, so the result is never worse than best fit alone.
    """
    counts = np.append(0, counts[1:]).astype(np.int64)
    lower_bound = -(
        -sum(n * length for length, n in enumerate(counts.tolist()))
        // (len(counts) - 1)
    )
    target_count = min(
        lower_bound * 1.000001, n_sequences_of(place_by_best_fit([], counts))
    )
    best_plan = None
    for plan, remaining in reversed(list(iter_rounding_stages(counts))):
        candidates = plan + _pack_greedily(remaining), place_by_best_fit(
            plan, remaining
        )
        best_plan = min(
            candidates if best_plan is None else (best_plan, *candidates),
            key=n_sequences_of,
        )
        if n_sequences_of(best_plan) <= target_count:
            break
    return best_plan


def n_sequences_of(plan: Plan) -> int:
    return sum(n_sequences for _, n_sequences in plan)


def iter_rounding_stages(counts: np.ndarray) -> Iterator[tuple[Plan, np.ndarray]]:
    """Yield increasingly complete integer plans rounded from the LP, each with the histogram of remaining pieces.

    The LP is solved again on the remaining pieces as long as each round assigns at least half of them.
    """
    plan, remaining = [], counts
    yield plan, remaining
    while remaining.any():
        amounts = solve_configuration_program(
            remaining, REPEAT_PRICINGS if plan else MAX_PRICINGS
        )
        for fraction in () if plan else CONSERVATIVE_FRACTIONS:
            yield _round_solution(
                {config: fraction * amount for config, amount in amounts.items()},
                remaining,
            )
        n_before, (stage_plan, remaining) = remaining.sum(), _round_solution(
            amounts, remaining
        )
        plan = plan + stage_plan
        yield plan, remaining
        if 2 * remaining.sum() > n_before:
            return


def _pack_greedily(counts: np.ndarray) -> Plan:
    """Repeatedly pack the longest remaining piece with the best-fitting subset of the rest, favoring long pieces."""
    plan, capacity = [], len(counts) - 1
    remaining = {
        length: int(counts[length])
        for length in range(capacity, 0, -1)
        if counts[length]
    }
    while remaining:
        pieces = _find_best_fit_subset(remaining, capacity)
        n_sequences = min(
            remaining[length] // copies for length, copies in pieces.items()
        )
        plan.append((tuple(sorted(pieces.items())), n_sequences))
        for length, copies in pieces.items():
            remaining[length] -= copies * n_sequences
            if not remaining[length]:
                del remaining[length]
    return plan


def _find_best_fit_subset(available: dict[int, int], capacity: int) -> Counter:
    """Return the longest piece plus the subset that minimizes free space. Expects lengths in descending order."""
    longest = next(iter(available))
    free = capacity - longest
    pieces = (
        length
        for length, n in available.items()
        for _ in range(min(n - (length == longest), free // length))
    )
    # Subset-sum bitset: bit r is set if some subset of the pieces seen so far leaves exactly r tokens free.
    reachable, history = 1 << free, []
    for length in takewhile(lambda _: not reachable & 1, pieces):
        history.append((length, reachable))
        reachable |= reachable >> length
    chosen = Counter([longest])
    space = (reachable & -reachable).bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> space & 1:
            chosen[length] += 1
            space += length
    return chosen


def _round_solution(
    amounts: dict[Configuration, float], counts: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round all amounts down, then round up those with the largest fractional parts while enough pieces remain."""
    remaining, allocated = counts.copy(), Counter()

    def allocate(config: Configuration, requested: float) -> int:
        n_sequences = int(
            min(requested, *(remaining[length] // copies for length, copies in config))
        )
        for length, copies in config:
            remaining[length] -= copies * n_sequences
        allocated[config] += n_sequences
        return n_sequences

    for config in sorted(amounts, key=amounts.get, reverse=True):
        allocate(config, amounts[config] + 0.05)
    round_up_budget = ROUND_UP_FRACTION * (sum(amounts.values()) - allocated.total())
    for config in sorted(
        amounts, key=lambda config: allocated[config] - amounts[config]
    ):
        if round_up_budget > 0:
            round_up_budget -= allocate(config, 1)
    return list((+allocated).items()), remaining


def solve_configuration_program(
    counts: np.ndarray, max_pricings: int = MAX_PRICINGS
) -> dict[Configuration, float]:
    """Solve the configuration LP with multiplicative weights and return each configuration's fractional amount.

    Each length has a weight (its dual price), which increases while the length is under-covered and decreases while
    it is over-covered. Each amount is multiplied by its configuration's value at these prices. The pricing step solves
    a knapsack to find configurations valued above one sequence, and gives the lower bound used to test convergence.
    """
    capacity = len(counts) - 1
    is_present = counts > 0
    weights = np.where(is_present, np.arange(capacity + 1) / capacity, 0.0)
    amounts: dict[Configuration, float] = {}
    lower_bound, upper_bound = 0.0, np.inf
    for pricing_round in range(max_pricings):
        max_values, choices = _solve_knapsack(weights)
        lower_bound = max(lower_bound, weights @ counts / max_values[capacity])
        if upper_bound <= lower_bound * (1 + TOLERANCE) + 0.5:
            break
        for config in _find_best_configurations(
            counts, weights, max_values, choices, all_multiples=not pricing_round
        ):
            max_amount = min(counts[length] / copies for length, copies in config)
            amounts[config] = amounts.get(config, 0.0) + 0.01 * max_amount / (
                1 + pricing_round
            )

        config_ids = np.repeat(
            np.arange(len(amounts)), [len(config) for config in amounts]
        )
        lengths, copies = np.array(
            [entry for config in amounts for entry in config]
        ).T.copy()
        solution = np.array(list(amounts.values()))
        for _ in range(STEPS_PER_PRICING):
            coverage = np.bincount(lengths, copies * solution[config_ids], capacity + 1)
            demand_ratio = counts / np.maximum(coverage, 1e-12)
            solution *= np.bincount(
                config_ids, copies * (weights * demand_ratio)[lengths]
            )
            weights = np.maximum(
                weights * np.clip(demand_ratio, 0.5, 2) ** WEIGHT_RATE,
                2 * PIECE_PENALTY * is_present,
            )
        uncovered = np.maximum(
            counts - np.bincount(lengths, copies * solution[config_ids], capacity + 1),
            0,
        )
        upper_bound = solution.sum() + uncovered[1:] @ (
            1 / (capacity // np.arange(1, capacity + 1))
        )
        keep_mask = (
            np.bincount(config_ids, copies * solution[config_ids] / counts[lengths])
            > 1e-3
        )
        amounts = {
            config: amount
            for config, amount, keep in zip(amounts, solution.tolist(), keep_mask)
            if keep
        }
    else:
        level = logging.WARNING if max_pricings == MAX_PRICINGS else logging.INFO
        logger.log(
            level,
            "Pricing reached its limit at %.1f sequences, with a bound of %.1f.",
            upper_bound,
            lower_bound,
        )
    return amounts


def _solve_knapsack(prices: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Solve the unbounded knapsack for each capacity, returning the optimal value and one length used (0 if none)."""
    values = np.where(prices > 0, prices - PIECE_PENALTY, -np.inf)
    max_values = np.zeros(len(prices))
    choices = [0] * len(prices)
    for space in range(int(np.argmax(prices > 0)), len(prices)):
        totals = values[space:0:-1] + max_values[:space]
        remainder = int(totals.argmax())
        max_values[space], choices[space] = totals[remainder], space - remainder
    return max_values, choices


def _find_best_configurations(
    counts: np.ndarray,
    prices: np.ndarray,
    max_values: np.ndarray,
    choices: list[int],
    all_multiples: bool,
) -> list[Configuration]:
    """Build configurations from copies of each length plus the knapsack solution for the remaining space.

    Unless ``all_multiples`` is set, only configurations valued above one sequence are returned.
    """
    capacity = len(counts) - 1
    available = counts.tolist()
    configs = {}
    for length in np.flatnonzero(counts).tolist():
        max_copies = min(capacity // length, available[length])
        for copies in sorted(
            {
                *(range(1, max_copies) if all_multiples else [1]),
                max_copies,
                capacity // length,
            }
        ):
            space = capacity - copies * length
            if all_multiples or copies * prices[length] + max_values[space] > 1:
                pieces = Counter({length: copies})
                while choices[space]:
                    pieces[choices[space]] += 1
                    space -= choices[space]
                configs[tuple(sorted(pieces.items()))] = None
    return list(configs)


def place_by_best_fit(plan: Plan, remaining: np.ndarray) -> Plan:
    """Add the ``remaining`` pieces to ``plan`` using best-fit decreasing.

    Identical sequences are processed as a group, so the running time does not grow with the counts.
    """
    capacity = len(remaining) - 1
    groups = sorted(
        (capacity - sum(size * n for size, n in config), config, n_sequences)
        for config, n_sequences in plan
    )
    for length in np.flatnonzero(remaining)[::-1].tolist():
        n_pieces = int(remaining[length])
        while n_pieces:
            best_index = bisect_left(groups, (length,))
            space, config, n_sequences = (
                groups.pop(best_index)
                if best_index < len(groups)
                else (capacity, (), n_pieces)
            )
            copies = min(space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // copies)
            insort(
                groups, (space - copies * length, (*config, (length, copies)), n_filled)
            )
            if config and n_filled < n_sequences:
                insort(groups, (space, config, n_sequences - n_filled))
            n_pieces -= copies * n_filled
    return [(config, n_sequences) for _, config, n_sequences in groups]
