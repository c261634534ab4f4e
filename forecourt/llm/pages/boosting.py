"""Gradient-boosted trees that run inference in the same task as the parser, avoiding a shuffle of DOM nodes.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree takes a few
vectorised comparisons and one table lookup.
"""

from dataclasses import dataclass

import numpy as np

_BINS = 32
_L2_PENALTY = 1.0
_FEATURE_FRACTION_PER_LEVEL = 0.25


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Stores each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample. `columns` has shape (n_features, n_samples)."""
        total = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            leaf = np.zeros(len(total), np.uint16)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf = 2 * leaf + (columns[feature] > threshold)
            total += leaves[leaf]
        return total


def _find_best_split(
    bin_ids: np.ndarray, n_leaves: int, grad: np.ndarray, hess: np.ndarray
) -> tuple[float, int]:
    """Return the gain and bin index of one feature's best split, with all leaves split after the same bin."""
    histograms = (
        np.bincount(bin_ids, weights, n_leaves * _BINS) for weights in (grad, hess)
    )
    # Cumulative gradient (g) and Hessian (h) sums to the left of each candidate split.
    g, h = (histogram.reshape(-1, _BINS).cumsum(axis=1) for histogram in histograms)
    gains = (
        g**2 / (h + _L2_PENALTY) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + _L2_PENALTY)
    ).sum(axis=0)
    return gains[:-1].max(), gains[:-1].argmax()


def fit_trees(
    columns: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 120,
    depth: int = 6,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by minimising logistic loss with Newton steps. Each level considers a random subset of features."""
    rng = np.random.default_rng(0)
    edges = np.array(
        [np.quantile(np.unique(col), np.arange(1, _BINS) / _BINS) for col in columns],
        np.float32,
    )
    bins = np.array(
        [
            np.searchsorted(col_edges, col)
            for col_edges, col in zip(edges, columns, strict=True)
        ],
        np.uint8,
    )
    log_odds, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        prob = 1 / (1 + np.exp(-log_odds))
        # Well-classified rows carry little signal, so downsample them and reweight to compensate.
        sample_rate = np.clip(10 * np.abs(labels - prob), 0.1, 1)
        sampled = np.flatnonzero(rng.random(len(labels)) < sample_rate)
        grad, hess = ((labels - prob) / sample_rate)[sampled], (
            prob * (1 - prob) / sample_rate
        )[sampled]
        sampled_bins, leaf, splits = (
            bins.take(sampled, axis=1),
            np.zeros(len(labels), np.intp),
            [],
        )
        for level in range(depth):
            leaf_offsets = leaf[sampled] * _BINS
            candidates = rng.choice(
                len(bins),
                max(int(_FEATURE_FRACTION_PER_LEVEL * len(bins)), 1),
                replace=False,
            )
            _, split_bin, feature = max(
                (
                    *_find_best_split(
                        leaf_offsets + sampled_bins[f], 1 << level, grad, hess
                    ),
                    f,
                )
                for f in candidates
            )
            leaf = 2 * leaf + (bins[feature] > split_bin)
            splits.append((feature, edges[feature, split_bin]))
        grad_sum, hess_sum = (
            np.bincount(leaf[sampled], weights, 1 << depth) for weights in (grad, hess)
        )
        leaf_values = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        log_odds += leaf_values[leaf]
        trees.append((*zip(*splits, strict=True), leaf_values))
    return BoostedTrees(*map(np.array, zip(*trees, strict=True)))
