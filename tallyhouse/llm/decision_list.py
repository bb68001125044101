"""Decision lists learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995)."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Rules read the same over the arrays that they are learned from and the columns that they are applied to.
Values = TypeVar("Values", np.ndarray, Column)


@dataclass(frozen=True)
class Threshold:
    """The condition that a feature is above a limit, or that it is not."""

    feature: str
    above: bool
    limit: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        return (
            features[self.feature] > self.limit
            if self.above
            else features[self.feature] <= self.limit
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.limit}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds. Its text is valid SQL over the features."""

    thresholds: tuple[Threshold, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (threshold.holds(features) for threshold in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


@dataclass(frozen=True)
class DecisionList:
    """Rules that pick out one class, in the order in which they are tried."""

    rules: tuple[Rule, ...]

    def first_match(self, features: Mapping[str, Column]) -> Column:
        """One CASE expression for the text of the first rule that holds, which is null if none does."""
        case = when(lit(False), lit(""))
        for rule in self.rules:
            case = case.when(rule.holds(features), str(rule))
        return case


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    wanted: np.ndarray,
    min_precision: float = 0.8,
    min_rows: int = 2,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that cover the `wanted` rows.

    Each rule is grown on two thirds of the rows that no earlier rule covers, and pruned on the other third.
    Learning ends with the first rule that covers under `min_rows` wanted rows or falls short of `min_precision`.
    """
    random = np.random.default_rng(seed)
    rules: list[Rule] = []
    uncovered = np.ones(len(wanted), bool)
    while True:
        growing = uncovered & (random.random(len(wanted)) < 2 / 3)
        thresholds = _grow_rule(features, wanted, growing)
        if not thresholds:
            break
        rule = _prune_rule(thresholds, features, wanted, uncovered & ~growing)
        covered = uncovered & rule.holds(features)
        if np.sum(covered & wanted) < max(min_rows, min_precision * covered.sum()):
            break
        rules.append(rule)
        uncovered &= ~covered
    return DecisionList(tuple(rules))


def _grow_rule(
    features: Mapping[str, np.ndarray], wanted: np.ndarray, rows: np.ndarray
) -> list[Threshold]:
    """Add the most informative threshold until only wanted rows are left, or none helps."""
    thresholds = []
    while wanted[rows].any() and not wanted[rows].all():
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, features[name][rows], wanted[rows])
        ]
        if not splits:
            break
        thresholds.append(max(splits, key=lambda split: split[:2])[2])
        rows = rows & thresholds[-1].holds(features)
    return thresholds


def _find_best_splits(
    feature: str, values: np.ndarray, wanted: np.ndarray
) -> list[tuple[float, float, Threshold]]:
    """For each direction that gains anything: the highest FOIL gain, its relative margin and its threshold."""
    levels, level_of_row = np.unique(values, return_inverse=True)
    rows_below = np.cumsum(np.bincount(level_of_row))[:-1]
    hits_below = np.cumsum(np.bincount(level_of_row, wanted))[:-1]
    sides = {
        False: (hits_below, rows_below),
        True: (wanted.sum() - hits_below, len(values) - rows_below),
    }
    splits = []
    for above, (hits, rows) in sides.items():
        gains = hits * np.log2(np.maximum(hits, 1) / rows / wanted.mean())
        if gains.max(initial=0) > 0:
            low, high = levels[gains.argmax() :][:2].tolist()
            margin = (high - low) / (abs(high) + abs(low))
            splits.append(
                (
                    gains.max(),
                    margin,
                    Threshold(feature, above, _round_number_between(low, high)),
                )
            )
    return splits


def _round_number_between(low: float, high: float) -> float:
    """The number with the fewest digits in the middle half of a gap."""
    middle = (low + high) / 2
    roundings = (float(f"{middle:.{digits}g}") for digits in range(1, 16))
    return next(
        (
            number
            for number in roundings
            if abs(number - middle) < (high - low) / 4 and number < high
        ),
        low,
    )


def _prune_rule(
    thresholds: list[Threshold],
    features: Mapping[str, np.ndarray],
    wanted: np.ndarray,
    rows: np.ndarray,
) -> Rule:
    """The leading thresholds that are most precise on rows that they were not grown on; the fewest on a tie."""

    def smoothed_precision(rule: Rule) -> float:
        covered = rows & rule.holds(features)
        return (np.sum(covered & wanted) + 1) / (covered.sum() + 2)

    return max(
        (_build_rule(thresholds[:kept]) for kept in range(1, len(thresholds) + 1)),
        key=smoothed_precision,
    )


def _build_rule(thresholds: list[Threshold]) -> Rule:
    """Of two limits on one side of a feature, the later is the tighter and makes the earlier needless."""
    return Rule(
        tuple(
            {
                (threshold.feature, threshold.above): threshold
                for threshold in thresholds
            }.values()
        )
    )
