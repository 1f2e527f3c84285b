"""Gradient-boosted trees, trained on a bounded sample and scored on executors with NumPy.

The trees are oblivious: all nodes at a given depth share the same split. A row's leaf index is the
bits of a few comparisons, so a model is three small arrays and inference is branch-free.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as a split feature and threshold per level and a value per leaf."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, feature_matrix: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example in a matrix of shape ``(n_features, n_examples)``."""
        scores = np.zeros(feature_matrix.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(feature_matrix.shape[1], np.uint8)
            for feature, threshold in zip(features, thresholds):
                leaf_ids += leaf_ids + (feature_matrix[feature] > threshold)
            scores += leaf_values.take(leaf_ids)
        return scores


def fit_boosted_trees(
    feature_matrix: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 160,
    depth: int = 8,
    learning_rate: float = 0.3,
    feature_fraction: float = 0.25,
    l2_penalty: float = 2.0,
) -> BoostedTrees:
    """Minimise logistic loss with Newton boosting, subsampling the features at each split."""
    if not 1 <= depth <= 8:
        raise ValueError("depth must be from 1 to 8")
    bin_edges = [_cut_points(feature_values) for feature_values in feature_matrix]
    binned = [
        np.searchsorted(*pair).astype(np.uint8)
        for pair in zip(bin_edges, feature_matrix)
    ]
    num_candidates = max(round(feature_fraction * len(feature_matrix)), 1)
    rng = np.random.default_rng(0)
    scores = np.zeros(len(labels))
    trees = []
    for _ in range(num_trees):
        probabilities = 0.5 + 0.5 * np.tanh(scores / 2)
        residuals, hessians = labels - probabilities, probabilities * (
            1 - probabilities
        )

        # Choose splits on a gradient-based sample: all hard examples, plus reweighted easy ones.
        sample_probs = np.clip(np.abs(residuals) * 10, 0.02, 1)
        sample_indices = np.flatnonzero(rng.random(len(labels)) < sample_probs)
        sample_residuals, sample_hessians = (residuals / sample_probs)[
            sample_indices
        ], (hessians / sample_probs)[sample_indices]

        leaf_ids, splits = np.zeros(len(labels), np.intp), []
        for level in range(depth):
            histogram_offsets = leaf_ids[sample_indices] * _BINS
            _, split_bin, feature = max(
                (
                    *_find_best_split(
                        histogram_offsets + binned[candidate][sample_indices],
                        sample_residuals,
                        sample_hessians,
                        1 << level,
                        l2_penalty,
                    ),
                    candidate,
                )
                for candidate in rng.choice(
                    len(feature_matrix), num_candidates, replace=False
                )
            )
            splits.append((feature, bin_edges[feature][split_bin]))
            leaf_ids += leaf_ids + (binned[feature] > split_bin)
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 1 << depth)
            for values in (residuals, hessians)
        )
        leaf_values = learning_rate * residual_sums / (hessian_sums + l2_penalty)
        scores += leaf_values[leaf_ids]
        trees.append((*zip(*splits), leaf_values))
    return BoostedTrees(*(np.array(component) for component in zip(*trees)))


def _cut_points(feature_values: np.ndarray) -> np.ndarray:
    """Return ascending bin edges midway between a feature's quantiles, padded with infinity."""
    probabilities = np.linspace(0, 1, _BINS // 2)
    quantiles = [
        np.quantile(values, probabilities, method="lower")
        for values in (feature_values, np.unique(feature_values))
    ]
    unique_quantiles = np.unique(np.concatenate(quantiles))
    midpoints = (unique_quantiles[:-1] + unique_quantiles[1:]) / 2
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_split(
    histogram_indices: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    num_leaves: int,
    l2_penalty: float,
) -> tuple[float, int]:
    """Return the gain, summed over all leaves, and the bin index of one feature's best split."""
    cum_residuals, cum_hessians = (
        np.bincount(histogram_indices, values, num_leaves * _BINS)
        .reshape(num_leaves, _BINS)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    right_gains = (cum_residuals[:, -1:] - cum_residuals) ** 2 / (
        cum_hessians[:, -1:] - cum_hessians + l2_penalty
    )
    gains = (cum_residuals**2 / (cum_hessians + l2_penalty) + right_gains).sum(axis=0)
    return float(gains.max()), int(gains.argmax())
