"""Decision lists over numeric features, learned by sequential covering with pruning (Cohen 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import TypeVar

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Values = TypeVar("Values", np.ndarray, Column)

PRUNING_SAMPLE_INTERVAL = 3


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Values]) -> Values:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    keep: bool

    def covers(self, features: Mapping[str, Values]) -> Values:
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. The first matching rule classifies a row; unmatched rows get `keep_by_default`."""

    rules: tuple[Rule, ...] = ()
    keep_by_default: bool = True

    def decide(self, features: Mapping[str, Column]) -> Column:
        """Build one conditional expression that returns `kept` and the matching `rule` as text (null if none match)."""
        decision = _decision_struct(self.keep_by_default, None)
        for rule in reversed(self.rules):
            decision = F.when(
                rule.covers(features), _decision_struct(rule.keep, str(rule))
            ).otherwise(decision)
        return decision


def _decision_struct(keep: bool, rule: str | None) -> Column:
    return F.struct(F.lit(keep).alias("kept"), F.lit(rule).cast("string").alias("rule"))


def learn_decision_list(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    min_support: int = 3,
    min_precision: float = 0.65,
) -> DecisionList:
    """Learn rules for the minority class one at a time, removing the covered examples after each.

    `labels` is true for the examples to keep. Each rule is grown on two thirds of the examples and pruned on the
    rest. Learning stops at the first rule that correctly classifies fewer than `min_support` examples, or whose
    smoothed precision on the pruning set is below `min_precision`. The default is the majority class of the
    remaining examples, with ties resolved in favour of keeping.
    """
    rules = []
    while True:
        minority_label = bool(2 * labels.sum() < len(labels))
        is_positive = labels == minority_label
        in_pruning_set = (
            np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
            % PRUNING_SAMPLE_INTERVAL
            == 0
        )
        conditions = _grow_rule(
            _filter_examples(features, ~in_pruning_set), is_positive[~in_pruning_set]
        )
        if not conditions:
            break
        precision, rule = _prune_rule(
            conditions,
            minority_label,
            _filter_examples(features, in_pruning_set),
            is_positive[in_pruning_set],
        )
        covered = rule.covers(features)
        if precision < min_precision or (covered & is_positive).sum() < min_support:
            break
        rules.append(rule)
        features = _filter_examples(features, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules), not minority_label)


def _grow_rule(
    features: Mapping[str, np.ndarray], is_positive: np.ndarray
) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until only positives are covered or there is no gain."""
    conditions = []
    while is_positive.any() and not is_positive.all():
        splits = [
            _find_best_split(name, values, is_positive, above)
            for name, values in features.items()
            for above in (True, False)
        ]
        gain, condition = max(splits, key=lambda split: split[0])
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(features)
        features, is_positive = (
            _filter_examples(features, covered),
            is_positive[covered],
        )
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, is_positive: np.ndarray, above: bool
) -> tuple[float, Condition]:
    sort_order = np.argsort(-values if above else values, kind="stable")
    values = values[sort_order]
    true_positives = np.cumsum(is_positive[sort_order])[:-1]
    precision = true_positives / np.arange(1, len(values))
    gains = true_positives * np.log2(np.maximum(precision / is_positive.mean(), 1))
    midpoints = (values[:-1] + values[1:]) / 2
    gains[(midpoints == values[:-1]) | (midpoints == values[1:])] = 0
    best_index = gains.argmax()
    return float(gains[best_index]), Condition(
        feature, above, float(midpoints[best_index])
    )


def _prune_rule(
    conditions: Sequence[Condition],
    label: bool,
    features: Mapping[str, np.ndarray],
    is_positive: np.ndarray,
) -> tuple[float, Rule]:
    """Return the best Laplace-smoothed precision of any prefix of the conditions, and the shortest rule reaching it."""
    rules = [
        Rule(tuple(conditions[:length]), label)
        for length in range(1, len(conditions) + 1)
    ]
    outcomes = [is_positive[rule.covers(features)] for rule in rules]
    precisions = [(outcome.sum() + 1) / (len(outcome) + 2) for outcome in outcomes]
    return max(precisions), rules[int(np.argmax(precisions))]


def _filter_examples(
    features: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}
