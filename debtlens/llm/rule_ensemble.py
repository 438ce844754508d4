"""A sparse ensemble of conjunctive rules (Friedman and Popescu, 2008) as a Spark expression."""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from debtlens.llm.logistic import fit_logistic, sigmoid

Statistics = Mapping[str, np.ndarray]

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_RIDGE = 0.01


class Condition(NamedTuple):
    """The predicate `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray:
        return (statistics[self.statistic] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def sql(self) -> str:
        """Return the probability of label 1 as Spark SQL, with one rule per line.

        Save this string to persist the model.
        """
        terms = [f"{self.intercept!r}D"] + [
            f"IF({' AND '.join(condition.sql() for condition in rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        return "1 / (1 + exp(-(\n    {})))".format("\n  + ".join(terms))

    def column(self) -> Column:
        """Return the probability of label 1, computed from columns named after the statistics."""
        return F.expr(self.sql())


def fit_rule_ensemble(
    statistics: Statistics,
    labels: np.ndarray,
    trees: int = 30,
    depth: int = 3,
    lasso: float = 0.02,
) -> RuleEnsemble:
    """Extract candidate rules from boosted tree paths, then select and weight them with the lasso.

    The L1 penalty is `lasso` times the square root of the row count, so it scales with the noise
    in the loss. Unless both classes are present, the model has no rules and predicts the smoothed
    positive rate.
    """
    intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(
        _generate_boosted_rules(statistics, labels, intercept, trees, depth), key=len
    ):
        mask = _evaluate_rule(rule, statistics)
        # Deduplicate rules that select the same rows or their complement, keeping the shortest.
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    if not rules:
        return RuleEnsemble(intercept, {})
    design = np.column_stack(
        [np.ones(len(labels)), *(_evaluate_rule(rule, statistics) for rule in rules)]
    )
    prior = np.r_[intercept, np.zeros(len(rules))]
    coefs = fit_logistic(
        design, labels, prior, _RIDGE, lasso * math.sqrt(len(labels))
    ).tolist()
    return RuleEnsemble(coefs[0], {rule: w for rule, w in zip(rules, coefs[1:]) if w})


def _evaluate_rule(rule: Rule, statistics: Statistics) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(statistics) for condition in rule])


def _generate_boosted_rules(
    statistics: Statistics,
    labels: np.ndarray,
    intercept: float,
    num_trees: int,
    max_depth: int,
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each node as a rule.

    Each tree uses a random half of the statistics.
    """
    if len(np.unique(labels)) < 2:
        return
    rng = np.random.default_rng(0)
    logits = np.full(len(labels), intercept)
    for _ in range(num_trees):
        probs = sigmoid(logits)
        residuals = labels - probs
        variances = probs * (1 - probs)
        names = rng.permutation(list(statistics))[: (len(statistics) + 1) // 2].tolist()
        sampled = {name: statistics[name] for name in names}
        for path, rows in _grow_tree(
            sampled, residuals, np.arange(len(labels)), (), max_depth
        ):
            logits[rows] += (
                _LEARNING_RATE * residuals[rows].sum() / (variances[rows].sum() + 1)
            )
            yield from (path[:length] for length in range(1, len(path) + 1))


def _grow_tree(
    statistics: Statistics,
    residuals: np.ndarray,
    rows: np.ndarray,
    path: Rule,
    max_depth: int,
) -> Iterator[tuple[Rule, np.ndarray]]:
    split = (
        _find_best_split(statistics, residuals, rows) if len(path) < max_depth else None
    )
    if split is None:
        yield path, rows
        return
    for condition in (split, split._replace(above=False)):
        child_rows = rows[condition.holds(statistics)[rows]]
        yield from _grow_tree(
            statistics, residuals, child_rows, (*path, condition), max_depth
        )


def _find_best_split(
    statistics: Statistics, residuals: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Find the split, midway between two adjacent values, that most reduces the squared error."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return None
    centred = residuals[rows] - residuals[rows].mean()
    num_left = np.arange(1, len(rows))
    num_right = len(rows) - num_left
    best_split, best_gain = None, 1e-9
    for name, column in statistics.items():
        order = np.argsort(column[rows], kind="stable")
        values = column[rows[order]]
        is_valid = (values[1:] > values[:-1]) & (
            np.minimum(num_left, num_right) >= _MIN_LEAF_ROWS
        )
        gains = (
            is_valid
            * np.cumsum(centred[order])[:-1] ** 2
            * (1 / num_left + 1 / num_right)
        )
        i = gains.argmax()
        if gains[i] > best_gain:
            best_split = Condition(name, True, float(values[i : i + 2].mean()))
            best_gain = gains[i]
    return best_split
