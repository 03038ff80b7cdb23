"""A sparse ensemble of conjunctive rules, trained as in RuleFit (Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules, one for the path to each node. Lasso logistic
regression then selects a few. The model is interpretable and compiles to one column expression.
"""

import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from stakeline.llm.training import Design, fit_logistic, sigmoid

_CUT_POINTS = 64
_LEARNING_RATE = 0.2
_ROW_SHARE = 0.7
_FEATURE_SHARE = 0.5
_MIN_SPLIT_GAIN = 2.0
_RIDGE_PENALTY = 0.01


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, features: Mapping):
    """Return a mask of rows that meet all conditions. Features may be arrays or Spark columns."""
    predicates = (
        features[name] > threshold if is_above else features[name] <= threshold
        for name, is_above, threshold in rule
    )
    return reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        """Return the predicted probability of label 1 as a column expression."""
        margin = lit(self.intercept)
        for rule, weight in self.weights.items():
            margin += when(holds(rule, features), weight).otherwise(0.0)
        return 1 / (1 + exp(-margin))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        ]
        return "\n".join([f"{self.intercept:+.2f} always", *lines])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 30,
    max_depth: int = 3,
    lasso: float = 1.0,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels. A larger ``lasso`` penalty selects fewer rules."""
    candidate_rules = (
        _generate_tree_paths(features, labels, num_trees, max_depth, seed)
        if len(labels)
        else []
    )
    rules = _deduplicate_rules(candidate_rules, features)
    matches = np.array([holds(rule, features) for rule in rules], bool)
    patterns, pattern_ids, counts = np.unique(
        matches.reshape(len(rules), len(labels)).T,
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    rows, columns = np.nonzero(patterns)
    design = Design(rows, columns, np.ones(len(rows)), patterns.shape)
    positive_rates = np.bincount(pattern_ids.ravel(), labels, len(counts)) / counts
    intercept, weights = fit_logistic(
        design, positive_rates, counts, lasso, _RIDGE_PENALTY
    )
    nonzero_weights = {
        rule: weight
        for rule, weight in zip(rules, weights.tolist(), strict=True)
        if weight
    }
    return RuleEnsemble(intercept, nonzero_weights)


def _deduplicate_rules(
    rules: list[Rule], features: Mapping[str, np.ndarray]
) -> list[Rule]:
    """Deduplicate rules that match the same examples, keeping the shortest."""
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(rules, key=len):
        rules_by_mask.setdefault(np.packbits(holds(rule, features)).tobytes(), rule)
    return list(rules_by_mask.values())


def _generate_tree_paths(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Rule]:
    """Fit gradient-boosted trees with row and feature subsampling, and return all node paths."""
    rng = np.random.default_rng(seed)
    bins = {name: _quantile_bins(values) for name, values in features.items()}
    margins = np.full(
        len(labels), np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    )

    def grow_tree(path: Rule, rows: np.ndarray, remaining_depth: int) -> Iterator[Rule]:
        sampled_features = rng.permutation(list(features))[
            : int(np.ceil(_FEATURE_SHARE * len(features)))
        ]
        splits = [
            (
                *_find_best_split(bins[name][rows], residuals[rows], hessians[rows]),
                str(name),
            )
            for name in (sampled_features if remaining_depth else [])
        ]
        gain, split_bin, name = max(splits, default=(0, 0, ""))
        if gain < _MIN_SPLIT_GAIN:
            margins[rows] += (
                _LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
            )
            return
        is_above = bins[name][rows] > split_bin
        children = {False: rows[~is_above], True: rows[is_above]}
        threshold = (
            features[name][children[False]].max() + features[name][children[True]].min()
        ) / 2
        for is_right, child_rows in children.items():
            inherited_conditions = [
                condition for condition in path if condition[:2] != (name, is_right)
            ]
            rule = tuple(
                sorted(
                    [*inherited_conditions, Condition(name, is_right, float(threshold))]
                )
            )
            yield rule
            yield from grow_tree(rule, child_rows, remaining_depth - 1)

    rules = []
    for _ in range(num_trees):
        is_sampled = rng.random(len(labels)) < _ROW_SHARE
        probabilities = sigmoid(margins)
        residuals, hessians = is_sampled * (
            labels - probabilities
        ), is_sampled * probabilities * (1 - probabilities)
        rules.extend(grow_tree((), np.arange(len(labels)), max_depth))
    return rules


def _quantile_bins(values: np.ndarray) -> np.ndarray:
    """Bin values by quantile, adding equal-width edges so gaps between clusters get an edge too."""
    fractions = np.linspace(0, 1, _CUT_POINTS)
    bin_edges = np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
    return np.searchsorted(bin_edges, values)


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, int]:
    """Return the highest second-order split gain and the last bin of that split's left child."""
    cum_residuals = np.bincount(bins, residuals).cumsum()
    cum_hessians = np.bincount(bins, hessians).cumsum()
    left_scores = cum_residuals**2 / (cum_hessians + 1)
    right_scores = (cum_residuals[-1] - cum_residuals) ** 2 / (
        cum_hessians[-1] - cum_hessians + 1
    )
    gains = left_scores + right_scores - left_scores[-1]
    return float(gains.max()), int(gains.argmax())
