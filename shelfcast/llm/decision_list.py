"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


class Condition(NamedTuple):
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:g}"

    def holds(self, features: Features | Mapping[str, Column]):
        return _COMPARISONS[self.comparison](features[self.feature], self.threshold)


class Rule(NamedTuple):
    """A conjunction of conditions that can be evaluated on NumPy arrays or Spark columns."""

    conditions: tuple[Condition, ...]

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self, features: Features | Mapping[str, Column]):
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def _find_best_condition(
    features: Features, is_positive: np.ndarray, row_mask: np.ndarray
) -> Condition | None:
    """Find the midpoint threshold with the highest FOIL gain on the selected rows, keeping the first on ties."""
    best_condition, best_gain = None, 1e-9
    for name, values in features.items():
        order = np.argsort(values[row_mask], kind="stable")
        sorted_values = values[row_mask][order]
        cum_positives = np.cumsum(is_positive[row_mask][order])
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        split_counts = {
            "<=": (cum_positives[splits], splits + 1),
            ">": (cum_positives[-1] - cum_positives[splits], len(order) - splits - 1),
        }
        for comparison, (n_positives, n_covered) in split_counts.items():
            gains = n_positives * (
                np.log2(np.maximum(n_positives, 1) / n_covered)
                - np.log2(cum_positives[-1] / len(order))
            )
            if gains.size and gains.max() > best_gain:
                split = splits[gains.argmax()]
                best_condition = Condition(
                    name, comparison, float(sorted_values[split : split + 2].mean())
                )
                best_gain = gains.max()
    return best_condition


def _grow_rule(
    features: Features,
    is_positive: np.ndarray,
    row_mask: np.ndarray,
    max_conditions: int,
) -> list[Condition]:
    conditions = []
    while len(conditions) < max_conditions and (
        condition := _find_best_condition(features, is_positive, row_mask)
    ):
        conditions.append(condition)
        row_mask = row_mask & condition.holds(features)
    return conditions


def _score_rule(covered: np.ndarray, is_positive: np.ndarray) -> float:
    """Return true minus false positives as a fraction of covered rows, smoothed towards 0 for low coverage."""
    return (2 * np.sum(covered & is_positive) - np.sum(covered)) / (np.sum(covered) + 2)


def learn_rules(
    features: Features,
    is_positive: np.ndarray,
    max_conditions: int = 4,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive class. Input rows should be in random order.

    Each rule is grown on two thirds of the uncovered rows, then pruned to the prefix that scores best on the
    held-out third. Learning stops at the first rule that has a non-positive holdout score or covers fewer
    than ``min_support`` positives. Returns no rules unless both classes are present.
    """
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    while np.sum(uncovered & is_positive) >= max(min_support, 2):
        holdout_mask = np.zeros_like(uncovered)
        for class_mask in (is_positive, ~is_positive):
            holdout_mask[np.flatnonzero(uncovered & class_mask)[1::3]] = True
        conditions = _grow_rule(
            features, is_positive, uncovered & ~holdout_mask, max_conditions
        )
        if not conditions:
            break
        prefixes = [
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        ]
        scores = [
            _score_rule(prefix.holds(features) & holdout_mask, is_positive)
            for prefix in prefixes
        ]
        rule = prefixes[np.argmax(scores)]
        covered = rule.holds(features) & uncovered
        if max(scores) <= 0 or np.sum(covered & is_positive) < min_support:
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules
