"""Fit a sparse rule ensemble (RuleFit) to a small table of numeric features.

Follows Friedman and Popescu, "Predictive learning via rule ensembles" (2008): grow shallow boosted
trees, convert every root-to-node path into a rule, and select rules with a lasso.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS = 64
_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 2
_LASSO_STEPS = 1_500


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a struct column or a mapping of NumPy arrays."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
FeatureTable = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds for label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    rules: Sequence[tuple[Rule, float]]

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        ]
        return "\n".join([f"{self.intercept:+.3f} always", *lines])


def fit_rule_ensemble(
    features: FeatureTable, labels: np.ndarray, trees: int, depth: int, penalty: float
) -> RuleEnsemble:
    """Fit a rule ensemble, falling back to the smoothed prior alone if either class is missing."""
    prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    if len(set(labels)) < 2:
        return RuleEnsemble(prior, [])

    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    candidates = _generate_candidate_rules(features, labels, prior, trees, depth)
    for rule in sorted(candidates, key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(rules_by_mask.values())
    design = np.column_stack(
        [np.ones(len(labels), bool), *(_evaluate_rule(r, features) for r in rules)]
    )
    intercept, *weights = _fit_lasso_logistic(design, labels, penalty).tolist()
    selected_rules = [(rule, weight) for rule, weight in zip(rules, weights) if weight]
    return RuleEnsemble(
        intercept, sorted(selected_rules, key=lambda pair: -abs(pair[1]))
    )


def _evaluate_rule(rule: Rule, features: FeatureTable) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _generate_candidate_rules(
    features: FeatureTable, labels: np.ndarray, prior: float, trees: int, depth: int
) -> set[Rule]:
    """Return all node paths of gradient-boosted trees, each fit on half the rows and features."""
    rng = np.random.default_rng(0)
    thresholds = {
        name: _compute_split_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    margin, paths = np.full(len(labels), prior), set()
    for _ in range(trees):
        probability = _sigmoid(margin)
        gradient, hessian = labels - probability, probability * (1 - probability)
        sample_mask = rng.random(len(labels)) < 0.5
        sampled_features = rng.permutation(list(features))[
            : (len(features) + 1) // 2
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(labels), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            splits = (
                (
                    *_find_best_split(bins[name][rows], gradient[rows], hessian[rows]),
                    name,
                )
                for name in sampled_features
            )
            gain, split_idx, name = max(splits) if len(path) < depth else (0, 0, "")
            if gain <= 0:
                leaf_value = gradient[rows].sum() / (hessian[rows].sum() + 1)
                margin[node_mask] += _LEARNING_RATE * leaf_value
                continue
            for above in (False, True):
                condition = Condition(name, above, float(thresholds[name][split_idx]))
                nodes.append(
                    ((*path, condition), node_mask & condition.holds(features))
                )
                paths.add(tuple(sorted((*path, condition))))
    return paths


def _compute_split_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) <= _BINS:
        return midpoints
    quantile_idx = np.linspace(0, len(midpoints) - 1, _BINS).astype(int)
    widest_gap_idx = np.argsort(np.diff(distinct), kind="stable")[-_BINS // 4 :]
    return midpoints[np.union1d(quantile_idx, widest_gap_idx)]


def _find_best_split(
    bins: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[float, int]:
    """Return the best second-order gain and its split index, taking the middle index on ties."""
    cum_rows, cum_grad, cum_hess = (
        np.bincount(bins, w, 1).cumsum() for w in (None, gradient, hessian)
    )
    gains = cum_grad**2 / (cum_hess + 1) + (cum_grad[-1] - cum_grad) ** 2 / (
        cum_hess[-1] - cum_hess + 1
    )
    gains = np.where(
        np.minimum(cum_rows, cum_rows[-1] - cum_rows) >= _MIN_LEAF_ROWS,
        gains - gains[-1],
        0,
    )
    best_splits = np.flatnonzero(gains == gains.max())
    return float(gains.max()), int(best_splits[len(best_splits) // 2])


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit L1-penalised logistic regression by accelerated proximal gradient descent.

    The first column of the design matrix is the unpenalised intercept.
    """
    # Collapse rows matching the same rules into one weighted row. Centring allows a larger step.
    packed = np.packbits(design, axis=1)
    _, unique_idx, group_ids = np.unique(
        packed, axis=0, return_index=True, return_inverse=True
    )
    row_shares = np.bincount(group_ids) / len(labels)
    positive_shares = np.bincount(group_ids, labels) / len(labels)
    means = np.append(0, design[:, 1:].mean(axis=0))
    centred = design[unique_idx] - means
    step_size = 4 / np.linalg.eigvalsh(centred.T @ (centred * row_shares[:, None]))[-1]
    shrinkage = np.append(0, np.full(len(means) - 1, step_size * penalty))

    weights = lookahead = np.zeros(len(means))
    for iteration in range(_LASSO_STEPS):
        raw_weights = lookahead - step_size * (
            centred.T @ (row_shares * _sigmoid(centred @ lookahead) - positive_shares)
        )
        updated = np.sign(raw_weights) * np.maximum(np.abs(raw_weights) - shrinkage, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    weights[0] -= means @ weights
    return weights
