"""Small NumPy tree ensembles, vectorised over a batch of windows within a single task.

There are millions of windows with at most 29 rows each, far too few for distributed training.
Arrays are indexed by window first, then by tree, node, row or candidate split.
"""

from typing import NamedTuple

import numpy as np

# Targets are quantised towards their mean, with this many steps on each side. Integer sums are
# exact, so equal splits tie exactly and a window's trees do not depend on the rest of its batch.
_QUANTISATION_STEPS = 2**14

# Approximate number of splits scored per block, chosen so that the arrays fit in the CPU cache.
_SCORES_PER_BLOCK = 2**15


class Settings(NamedTuple):
    """Ensemble hyperparameters. Uses boosting if `learning_rate` is set, and bagging otherwise."""

    n_trees: int
    depth: int
    learning_rate: float | None = None
    leaf_penalty: float = 1e-6
    one_split_per_level: bool = False


class TreeEnsemble(NamedTuple):
    """Complete binary trees whose leaf values sum to a prediction. Node i has children 2i+1, 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        x_by_feature = x.astype(np.float32).transpose(0, 2, 1)
        n_internal_nodes = self.feature.shape[2]
        node = np.zeros((*self.feature.shape[:2], x.shape[1]), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            value = np.take_along_axis(
                x_by_feature, np.take_along_axis(self.feature, node, 2), 1
            )
            node = 2 * node + 1 + (value > np.take_along_axis(self.threshold, node, 2))
        return np.take_along_axis(self.leaf, node - n_internal_nodes, 2).sum(axis=1)


class EnsembleTrainer:
    """Fits ensembles to the rows selected by `train_mask`, using an exhaustive split search."""

    def __init__(self, x: np.ndarray, y: np.ndarray, train_mask: np.ndarray, seed: int):
        self._fit, self._seed = train_mask, seed
        self._centre = y.mean(axis=1, where=train_mask, keepdims=True)
        deviation = np.where(train_mask, y - self._centre, 0)
        self._step = (
            np.maximum(np.abs(deviation).max(axis=1, keepdims=True), 1e-6)
            / _QUANTISATION_STEPS
        )
        self._target = np.trunc(deviation / self._step).astype(np.float32)

        x = x.astype(np.float32)
        self._feature, self._threshold = _candidate_splits(x, train_mask)
        values = np.take_along_axis(x, self._feature[:, None, :], 2)
        self._goes_left = (values <= self._threshold[:, None, :]).astype(np.float32)
        is_valid_split = self._threshold != np.inf
        self._n_candidates = 1 + (
            is_valid_split * np.arange(is_valid_split.shape[1])
        ).max(axis=1)

    def fit(self, params: Settings) -> TreeEnsemble:
        splits, leaves = (
            self._boost(params) if params.learning_rate else self._bag(params)
        )
        window = np.arange(len(splits))[:, None, None]
        leaves = (
            leaves * self._step[:, :, None] + self._centre[:, :, None] / params.n_trees
        )
        return TreeEnsemble(
            self._feature[window, splits], self._threshold[window, splits], leaves
        )

    def _bag(self, params: Settings) -> tuple[np.ndarray, np.ndarray]:
        """Fit all trees at once. Bootstrap samples depend only on the number of training rows."""
        weight = np.zeros((*self._fit.shape, params.n_trees), np.float32)
        train_sizes = self._fit.sum(axis=1)
        for size in np.unique(train_sizes):
            rng = np.random.RandomState(self._seed)
            size_mask = train_sizes == size
            bootstrap_counts = rng.multinomial(size, [1 / size] * size, params.n_trees)
            weight[self._fit & size_mask[:, None]] = np.tile(
                bootstrap_counts.T, (size_mask.sum(), 1)
            )
        splits, leaves, _ = self._grow(weight.transpose(0, 2, 1), self._target, params)
        return splits, leaves.astype(float) / params.n_trees

    def _boost(self, params: Settings) -> tuple[np.ndarray, np.ndarray]:
        """Fit trees sequentially, each on the residuals of the preceding trees."""
        weight = self._fit[:, None, :].astype(np.float32)
        residual = self._target
        all_splits, all_leaves = [], []
        for _ in range(params.n_trees):
            splits, leaves, node = self._grow(weight, np.rint(residual), params)
            all_splits.append(splits)
            all_leaves.append(leaves * params.learning_rate)
            residual = residual - np.take_along_axis(all_leaves[-1], node, 2)[:, 0]
        return np.concatenate(all_splits, axis=1), np.concatenate(all_leaves, axis=1)

    def _grow(self, weight: np.ndarray, target: np.ndarray, params: Settings) -> tuple:
        """Grow a tree per set of row weights; return splits, leaf values and each row's leaf index."""
        window = np.arange(len(weight))[:, None, None]
        row = np.arange(weight.shape[2])
        node, splits = np.zeros(weight.shape, np.intp), []
        for level in range(params.depth + 1):
            counts = (node[:, :, None] == np.arange(2**level)[:, None]) * weight[
                :, :, None
            ]
            sums = counts * target[:, None, None]
            if level < params.depth:
                splits.append(self._best_splits(counts, sums, params))
                goes_left = self._goes_left[
                    window, row, np.take_along_axis(splits[-1], node, 2)
                ]
                node = 2 * node + (goes_left == 0)
        leaves = sums.sum(axis=3) / (counts.sum(axis=3) + params.leaf_penalty)
        return np.concatenate(splits, axis=2), leaves, node

    def _best_splits(
        self, counts: np.ndarray, sums: np.ndarray, params: Settings
    ) -> np.ndarray:
        """Return the candidate split with the largest squared error reduction for each node."""
        best = np.empty(counts.shape[:3], np.intp)
        block_size = max(
            1, _SCORES_PER_BLOCK // (best[0].size * self._goes_left.shape[2])
        )
        for start in range(0, len(best), block_size):
            block = slice(start, start + block_size)
            goes_left = self._goes_left[block, :, : self._n_candidates[block].max()]
            score = _score_splits(
                counts[block], sums[block], goes_left, params.leaf_penalty
            )
            if params.one_split_per_level:
                score = score.sum(axis=2, keepdims=True)
            best[block] = score.argmax(axis=3)
        return best


def _score_splits(
    counts: np.ndarray, sums: np.ndarray, goes_left: np.ndarray, penalty: float
):
    """Score each node's candidate splits as `sum**2 / (count + penalty)`, added over both sides."""
    flat_shape = (len(counts), -1, counts.shape[3])
    n_left = counts.reshape(flat_shape) @ goes_left
    left = sums.reshape(flat_shape) @ goes_left
    n_right = n_left[:, :, :1] - n_left
    right = left[:, :, :1] - left
    for n_rows, total in ((n_left, left), (n_right, right)):
        n_rows += penalty
        total *= total
        total /= n_rows
    left += right
    return left.reshape(*counts.shape[:3], -1)


def _candidate_splits(
    x: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's split features and thresholds. Candidate 0 and padding send all rows left.

    Many splits partition the training rows identically; these are deduplicated, keeping the first.
    """
    values = np.where(train_mask[:, :, None], x, np.nan).transpose(0, 2, 1)
    order = values.argsort()
    sorted_values = np.take_along_axis(values, order, 2).astype(float)
    window, feature, rank = np.nonzero(
        sorted_values[:, :, :-1] < sorted_values[:, :, 1:]
    )

    n_rows = train_mask.shape[1]
    left_bitmask = np.cumsum(1 << order, axis=2)[window, feature, rank]
    right_bitmask = (train_mask @ (1 << np.arange(n_rows)))[window] - left_bitmask
    _, unique_indices = np.unique(
        (window << n_rows) + np.minimum(left_bitmask, right_bitmask), return_index=True
    )
    window, feature, rank = (
        indices[np.sort(unique_indices)] for indices in (window, feature, rank)
    )

    split_idx = 1 + np.arange(len(window)) - np.searchsorted(window, window)
    features = np.zeros((len(x), split_idx.max(initial=0) + 1), np.intp)
    thresholds = np.full(features.shape, np.inf)
    lower = sorted_values[window, feature, rank]
    upper = sorted_values[window, feature, rank + 1]
    features[window, split_idx], thresholds[window, split_idx] = (
        feature,
        (lower + upper) / 2,
    )
    return features, thresholds
