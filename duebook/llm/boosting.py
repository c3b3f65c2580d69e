"""Gradient-boosted trees on small integer features, with probability calibration.

The trees are oblivious: all nodes at a level share the same split. This lets a task score a whole
batch with a few array operations, in the same step that generates the candidates.
"""

from dataclasses import dataclass

import numpy as np

# Feature values are integers in the range [0, LEVELS).
LEVELS = 64


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Split ``features`` and thresholds (``cuts``) per tree and level, and ``leaves`` per tree."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the uncalibrated log-odds of each sample."""
        scores = np.zeros(len(samples))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            scores += leaves[
                (samples[:, features] > cuts) @ (1 << np.arange(len(cuts)))
            ]
        return scores


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    shrinkage: float = 0.4,
) -> BoostedTrees:
    """Fit boosted trees to boolean ``labels`` using logistic loss and one Newton step per tree."""
    n_samples, n_features = samples.shape
    bins = samples + LEVELS * np.arange(n_features)
    model = BoostedTrees(
        *np.zeros((2, trees, depth), np.int64), np.zeros((trees, 1 << depth))
    )
    margins = np.zeros(n_samples)
    for tree in range(trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        histogram_weights = np.repeat(residuals, n_features), np.repeat(
            hessians, n_features
        )
        leaf_ids = np.zeros(n_samples, np.int64)
        for level in range(depth):
            shape = 1 << level, n_features, LEVELS
            bin_indices = (bins + leaf_ids[:, None] * n_features * LEVELS).ravel()
            resid_sum, hess_sum = (
                np.bincount(bin_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in histogram_weights
            )
            right_gain = (resid_sum[..., -1:] - resid_sum) ** 2 / (
                hess_sum[..., -1:] - hess_sum + 1
            )
            gains = (resid_sum**2 / (hess_sum + 1) + right_gain).sum(axis=0)
            feature, threshold = divmod(gains.argmax(), LEVELS)
            model.features[tree, level], model.cuts[tree, level] = feature, threshold
            leaf_ids += (samples[:, feature] > threshold) << level
        resid_sum, hess_sum = (
            np.bincount(leaf_ids, w, 1 << depth) for w in (residuals, hessians)
        )
        model.leaves[tree] = shrinkage * resid_sum / (hess_sum + 1)
        margins += model.leaves[tree, leaf_ids]
    return model


def fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return margins and their observed probabilities, both increasing, for ``numpy.interp``.

    Uses isotonic regression: adjacent margins are pooled until their positive rates are monotonic.
    """
    values, group_ids, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[np.ndarray] = []
    for pool in np.column_stack(
        [counts, np.bincount(group_ids, labels), values * counts]
    ):
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, positives, margin_sums = np.array(pools).T
    return margin_sums / counts, positives / counts
