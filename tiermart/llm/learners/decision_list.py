"""Rule learning by sequential covering with reduced-error pruning, as in Cohen's IREP* (1995).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned against the
held-out third. The examples it covers are removed and the next rule is learned from the remainder,
until a rule's precision no longer exceeds 50%.
"""

from collections.abc import Mapping
from math import floor, log10
from typing import NamedTuple

import numpy as np

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A predicate of the form `feature > threshold` or `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


def _rounded_midpoint(low: float, high: float) -> float:
    """Return the midpoint of `low` and `high`, rounded to a precision that suits their gap."""
    return round(float(low + high) / 2, -floor(log10((high - low) / 4)))


def _best_condition(
    features: Features, target: np.ndarray, mask: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain, breaking ties by the widest split gap."""
    best = None
    best_score = (0.0, np.inf)
    target = target[mask]
    for name, column in features.items():
        values, value_indices = np.unique(column[mask], return_inverse=True)
        if len(values) < 2:
            continue
        count_below = np.cumsum(np.bincount(value_indices))[:-1]
        positives_below = np.cumsum(np.bincount(value_indices, target))[:-1]
        gaps = np.diff(values) / (values[-1] - values[0])
        sides = {
            True: (target.sum() - positives_below, len(target) - count_below),
            False: (positives_below, count_below),
        }
        for above, (positives, count) in sides.items():
            gains = positives * np.log(np.maximum(positives, 1) / count / target.mean())
            split = np.lexsort((gaps, gains))[-1]
            if (score := (gains[split], gaps[split])) > best_score:
                best = Condition(
                    name, above, _rounded_midpoint(*values[split : split + 2])
                )
                best_score = score
    return best


def _grow_rule(
    features: Features, target: np.ndarray, mask: np.ndarray, max_conditions: int
) -> Rule:
    rule = []
    while len(rule) < max_conditions and target[mask].any() and not target[mask].all():
        if not (condition := _best_condition(features, target, mask)):
            break
        rule.append(condition)
        mask = mask & condition.holds(features)
    return tuple(rule)


def covered_by(rule: Rule, features: Features) -> np.ndarray:
    """Return a boolean mask of the examples that satisfy all of a rule's conditions."""
    return np.all([condition.holds(features) for condition in rule], axis=0)


def _precision(
    rule: Rule, features: Features, target: np.ndarray, mask: np.ndarray
) -> float:
    covered_labels = target[mask & covered_by(rule, features)]
    return (covered_labels.sum() + 1) / (len(covered_labels) + 2)


def learn_rules(
    features: Features,
    target: np.ndarray,
    max_rules: int,
    max_conditions: int,
    min_support: int,
) -> list[Rule]:
    """Learn rules for the examples whose `target` is true, and return them in evaluation order."""
    rules, remaining = [], np.ones(len(target), bool)
    while len(rules) < max_rules:
        prune_mask = np.zeros(len(target), bool)
        for class_mask in (target, ~target):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        if not (
            full_rule := _grow_rule(
                features, target, remaining & ~prune_mask, max_conditions
            )
        ):
            break
        prefixes = [full_rule[:length] for length in range(1, len(full_rule) + 1)]
        precisions = [
            _precision(rule, features, target, prune_mask) for rule in prefixes
        ]
        rule = prefixes[np.argmax(precisions)]
        covered = remaining & covered_by(rule, features)
        if max(precisions) <= 0.5 or target[covered].sum() < max(
            min_support, covered.sum() / 2
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules
