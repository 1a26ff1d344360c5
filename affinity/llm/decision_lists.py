"""Decision lists over numeric features, learned by sequential covering.

Each rule is grown on two thirds of the examples, one threshold condition at a time, and pruned on the remaining
third. The examples it covers are removed and the next rule is learned from the rest (Cohen, "Fast
effective rule induction", 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from typing import NamedTuple, TypeVar

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", Column, pd.Series)


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        values = features[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: pd.DataFrame,
    labels: pd.Series,
    min_support: int = 3,
    min_precision: float = 0.8,
    seed: int = 0,
) -> list[Rule]:
    """Learn an ordered list of rules that predict the positive class of the boolean ``labels``.

    On the examples not covered by earlier rules, each rule must cover at least ``min_support`` positives with a
    precision of at least ``min_precision``. Learning stops at the first rule that fails either check. No rules are
    returned if all examples belong to one class.
    """
    rng, rules = np.random.default_rng(seed), []
    while labels.sum() >= min_support:
        shuffled = labels.sample(frac=1, random_state=rng)
        is_holdout = (shuffled.groupby(shuffled).cumcount() % 3 == 2).reindex(
            labels.index
        )
        conditions = _grow_rule(features[~is_holdout], labels[~is_holdout])
        if not conditions or not (
            rule := _prune_rule(conditions, features[is_holdout], labels[is_holdout])
        ):
            break
        covered = rule.holds(features)
        if (
            labels[covered].sum() < min_support
            or labels[covered].mean() < min_precision
        ):
            break
        rules.append(rule)
        features = features[~covered]
        labels = labels[~covered]
    return rules


def _grow_rule(features: pd.DataFrame, labels: pd.Series) -> list[Condition]:
    """Greedily add conditions by information gain until only positives remain or no split has positive gain."""
    conditions = []
    while labels.any() and not labels.all():
        splits = [
            _find_best_split(features[name], labels.to_numpy(), above)
            for name in features
            for above in (True, False)
        ]
        gain, _, condition = max(filter(None, splits), default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, labels = features[covered], labels[covered]
    return conditions


def _find_best_split(
    feature: pd.Series, labels: np.ndarray, above: bool
) -> tuple[float, float, Condition] | None:
    """Return the best split's information gain, relative margin and condition, or None if the feature is constant."""
    order = np.argsort(feature.to_numpy())[:: -1 if above else 1]
    values = feature.to_numpy()[order]
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    if not len(split_indices):
        return None
    true_positives = np.cumsum(labels[order])[split_indices]
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / (split_indices + 1) / labels.mean()
    )
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    margin = abs(last_covered - first_uncovered) / (
        abs(last_covered) + abs(first_uncovered)
    )
    return (
        gains.max(),
        margin,
        Condition(feature.name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition], features: pd.DataFrame, labels: pd.Series
) -> Rule | None:
    """Prune a rule to the shortest prefix of ``conditions`` with the best score on the holdout set.

    Return None if no prefix has more true than false positives, as happens when a rule overfits label noise.
    """
    coverage_masks = accumulate(
        (condition.holds(features) for condition in conditions), operator.and_
    )
    scores = [2 * labels[covered].sum() - covered.sum() for covered in coverage_masks]
    return Rule(tuple(conditions[: np.argmax(scores) + 1])) if max(scores) > 0 else None
