"""A sparse ensemble of conjunctive rules, after Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Shallow boosted trees generate candidate rules, lasso logistic regression selects and weights a few, and the result is a
single native Spark column expression. The model is fitted on a bounded sample.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

# Feature name, comparison (True for >, False for <=) and threshold.
Condition = tuple[str, bool, float]
Rule = tuple[Condition, ...]

_NUM_BINS = 64
_MIN_SAMPLES_LEAF = 2
_LEARNING_RATE = 0.3
_LASSO_STEPS = 400


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _evaluate_rule(
    rule: Rule, features: Column | dict[str, np.ndarray]
) -> Column | np.ndarray:
    conditions = (
        features[name] > cutoff if above else features[name] <= cutoff
        for name, above, cutoff in rule
    )
    return reduce(operator.and_, conditions)


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds are `intercept` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the predicted probability for a struct column of features. A rule on a null feature does not match."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.rules
        ]
        terms.append(lit(self.intercept))
        while len(terms) > 1:
            terms = [
                reduce(operator.add, terms[i : i + 2]) for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + exp(-terms[0]))

    def describe(self) -> list[str]:
        """Format the rules as readable strings, in descending order of absolute weight."""
        return [
            f"{weight:+.2f} if "
            + " and ".join(
                f"{name} {'>' if above else '<='} {cutoff:.4g}"
                for name, above, cutoff in rule
            )
            for rule, weight in sorted(
                self.rules, key=lambda weighted_rule: -abs(weighted_rule[1])
            )
        ]


class _TreeBuilder:
    """Builds regression trees on binned features and yields their decision paths."""

    def __init__(self, features: dict[str, np.ndarray]) -> None:
        self.statistics, self.bins = features, {}
        for name, values in features.items():
            # Equal-width bins capture gaps between clusters, and quantile bins resolve dense regions.
            fractions = np.linspace(0, 1, _NUM_BINS)
            edges = np.union1d(
                np.quantile(values, fractions),
                values.min() + fractions * np.ptp(values),
            )
            self.bins[name] = np.searchsorted(edges, values)

    def best_split(
        self, rows: np.ndarray, residuals: np.ndarray, names: Sequence[str]
    ) -> tuple[str, float] | None:
        best = None
        best_gain = residuals[rows].sum() ** 2 / len(rows) + 1e-9
        for name in names:
            bins = self.bins[name][rows]
            counts = np.cumsum(np.bincount(bins))
            sums = np.cumsum(np.bincount(bins, residuals[rows]))
            gains = sums**2 / counts.clip(min=1) + (sums[-1] - sums) ** 2 / (
                len(rows) - counts
            ).clip(min=1)
            gains[np.minimum(counts, len(rows) - counts) < _MIN_SAMPLES_LEAF] = 0
            if gains.max() > best_gain:
                values = self.statistics[name][rows]
                is_left = bins <= gains.argmax()
                best = (name, float(values[is_left].max() + values[~is_left].min()) / 2)
                best_gain = gains.max()
        return best

    def nodes(
        self,
        path: Rule,
        rows: np.ndarray,
        residuals: np.ndarray,
        names: Sequence[str],
        max_depth: int,
    ) -> Iterator[tuple[Rule, bool]]:
        """Yield `(path, is_leaf)` for every node in this subtree, skipping the root's empty path."""
        split = (
            self.best_split(rows, residuals, names) if len(path) < max_depth else None
        )
        if path:
            yield path, split is None
        for above in (False, True) if split else ():
            child_rows = rows[(self.statistics[split[0]][rows] > split[1]) == above]
            yield from self.nodes(
                (*path, (split[0], above, split[1])),
                child_rows,
                residuals,
                names,
                max_depth,
            )


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, num_trees: int, max_depth: int
) -> list[Rule]:
    """Return the decision paths of boosted trees, each fitted on a random subsample of rows and features."""
    builder = _TreeBuilder(features)
    rng = np.random.default_rng(0)
    predictions = np.full(len(labels), labels.mean())
    rules = set()
    for tree_index in range(num_trees):
        rows = rng.permutation(len(labels))[: len(labels) * 3 // 4 + 1]
        names = rng.permutation(list(features))[: len(features) * 2 // 3 + 1].tolist()
        residuals = labels - predictions
        for path, is_leaf in builder.nodes(
            (), rows, residuals, names, 1 + tree_index % max_depth
        ):
            rules.add(tuple(sorted(path)))
            if is_leaf:
                in_leaf = _evaluate_rule(path, features)
                predictions[in_leaf] += _LEARNING_RATE * residuals[in_leaf].mean()
    return sorted(rules, key=lambda rule: (len(rule), rule))


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit lasso logistic regression by accelerated proximal gradient descent. Return the intercept and weights."""
    means = design.mean(axis=0, dtype=np.float32)
    design = np.column_stack([design - means, np.ones(len(design), np.float32)])
    step_size = 4 * len(design) / np.linalg.eigvalsh(design.T @ design)[-1]
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(_LASSO_STEPS):
        errors = (_sigmoid(design @ lookahead.astype(np.float32)) - labels).astype(
            np.float32
        )
        updated = lookahead - step_size * (errors @ design) / len(design)
        thresholded = np.sign(updated) * (
            np.abs(updated) - step_size * np.append(penalties, 0)
        ).clip(min=0)
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return float(weights[-1] - means @ weights[:-1]), weights[:-1]


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 48,
    max_depth: int = 4,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble to 0/1 labels.

    The L1 `penalty` grows with rule length. Unless both classes are present, only the smoothed base rate is fitted.
    """
    baseline = RuleEnsemble(
        float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    )
    if len(np.unique(labels)) < 2:
        return baseline
    distinct_rules: dict[bytes, Rule] = {}
    for rule in _generate_candidate_rules(features, labels, num_trees, max_depth):
        matches = _evaluate_rule(rule, features)
        distinct_rules.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    if not (rules := list(distinct_rules.values())):
        return baseline
    design = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, weights = _fit_lasso_logistic(
        design, labels, penalty * np.sqrt([len(rule) for rule in rules])
    )
    return RuleEnsemble(
        intercept,
        tuple((rule, float(weight)) for rule, weight in zip(rules, weights) if weight),
    )
