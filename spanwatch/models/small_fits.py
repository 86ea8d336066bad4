"""Train gradient-boosted trees in a single task, for jobs that fit many models on small datasets.

MLlib launches a Spark job for every level of every tree, 500 per model. That overhead is acceptable
for one large table but not for hundreds of small ones. This module implements MLlib's algorithm in
NumPy: 32 bins per feature, splits by weighted variance reduction, the first tree fitted to the
labels and the rest to log-loss gradients.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql.types import ArrayType

from spanwatch.schemas import DOUBLE, LONG

# Default limit on training rows per fit: 67 MB of features, or five years of data for one bridge.
# Larger datasets are randomly sampled for training. Validation and scoring always use all rows.
MAX_FIT_ROWS = 200_000
BINS = 32
FOREST_COLUMNS = {
    "inputs": ArrayType(ArrayType(LONG)),
    **dict.fromkeys(["thresholds", "gains", "leaves"], ArrayType(ArrayType(DOUBLE))),
}
_MIN_GAIN = 1e-12
_CHUNK_ROWS = 512


class Forest(NamedTuple):
    """Tree ensemble with one row per tree and nodes in heap order. Unsplit nodes route left."""

    inputs: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of_row(cls, table: pa.Table, row_idx: int) -> "Forest":
        """Deserialize a forest from one row of an Arrow table with `FOREST_COLUMNS`."""
        arrays = [table[name][row_idx].values for name in cls._fields]
        return cls(
            *[np.array(list(array.to_numpy(zero_copy_only=False))) for array in arrays]
        )

    def as_columns(self) -> dict[str, pa.Array]:
        """Serialize the forest to single-row Arrow arrays matching `FOREST_COLUMNS`."""
        return {
            name: pa.array(
                [list(array)], pa.list_(pa.list_(pa.from_numpy_dtype(array.dtype)))
            )
            for name, array in self._asdict().items()
        }

    def gain_shares(self, num_features: int) -> list[float]:
        """Return normalized gain-based feature importances, or zeros if there are no splits."""
        gains = np.bincount(
            self.inputs.ravel().astype(int), self.gains.ravel(), num_features
        )
        return (gains / (gains.sum() or 1)).tolist()

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of the feature matrix."""
        margins = np.zeros(len(rows))
        row_idx = np.arange(len(rows))
        for features, thresholds, _, leaves in zip(*self, strict=True):
            nodes = np.zeros(len(rows), dtype=np.intp)
            for _ in range(len(features).bit_length()):
                nodes = (
                    2 * nodes + 1 + (rows[row_idx, features[nodes]] > thresholds[nodes])
                )
            margins += leaves[nodes - len(features)]
        return (1 + np.tanh(margins)) / 2


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    learning_rate: float,
    max_depth: int,
    positive_weight: float,
    rounds: int,
) -> Forest:
    """Fit `rounds` boosted trees to 0/1 labels. An empty forest predicts a probability of 0.5."""
    if not len(rows) or not rounds:
        return Forest(np.zeros((0, 0), np.int64), *np.zeros((3, 0, 0)))
    signed_labels = 2.0 * labels - 1
    weights = np.where(labels == 1, float(positive_weight), 1.0)
    bin_edges = np.array([_compute_bin_edges(values, weights) for values in rows.T])
    bin_ids = np.empty(rows.shape, dtype=np.int16)
    for feature, values in enumerate(rows.T):
        bin_ids[:, feature] = feature * BINS + np.searchsorted(
            bin_edges[feature], values
        )

    trees, margins = [], np.zeros(len(rows))
    for round_idx in range(rounds):
        targets = 2 * (signed_labels - np.tanh(margins)) if round_idx else signed_labels
        splits, gains, leaf_ids = _grow_tree(
            bin_ids, (targets + 1j) * weights, max_depth
        )
        normalized_weights = weights / np.bincount(leaf_ids, weights)[leaf_ids]
        leaf_means = np.bincount(leaf_ids, targets * normalized_weights, 2**max_depth)
        leaves = leaf_means * learning_rate if round_idx else leaf_means
        margins += leaves[leaf_ids]
        trees.append((splits // BINS, bin_edges.ravel()[splits], gains, leaves))
    return Forest(*map(np.array, zip(*trees, strict=True)))


def _compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return upper edges of weighted quantile bins, midway between values and padded with inf."""
    distinct, inverse = np.unique(values, return_inverse=True)
    edges = (distinct[:-1] + distinct[1:]) / 2
    if len(edges) >= BINS:
        cum_weights = np.bincount(inverse, weights).cumsum()
        cutoffs = cum_weights[-1] * np.arange(1, BINS) / BINS
        nearest = np.searchsorted(
            (cum_weights[:-1] + cum_weights[1:]) / 2, cutoffs, side="right"
        )
        edges = edges[np.unique(nearest.clip(max=len(edges) - 1))]
    return np.pad(edges, (0, BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    bin_ids: np.ndarray, stats: np.ndarray, max_depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree and return each node's split and gain, and each row's leaf index.

    A split is the highest bin id (`feature * BINS + bin`) routed to the left child. `stats` packs
    each row's weighted target into the real part and its weight into the imaginary part, so that
    both are summed in one pass.
    """
    splits = np.full(2**max_depth - 1, BINS - 1)
    gains = np.zeros(2**max_depth - 1)
    row_idx = np.arange(len(bin_ids))
    # Process only non-empty nodes: `nodes` lists them and `groups` holds each row's index into it.
    nodes = np.zeros(1, dtype=np.intp)
    groups = np.zeros(len(bin_ids), dtype=np.intp)
    hists = _cumulative_histograms(bin_ids, stats, groups, 1)
    for depth in range(max_depth):
        best, gains[2**depth - 1 + nodes] = _find_best_splits(hists)
        splits[2**depth - 1 + nodes] = best
        children = 2 * groups + (bin_ids[row_idx, best[groups] // BINS] > best[groups])
        sizes = np.bincount(children, minlength=2 * len(nodes))
        non_empty = sizes > 0
        if depth + 1 < max_depth:
            # Histogram subtraction: scan the smaller child and derive its sibling from the parent.
            smaller = 2 * np.arange(len(nodes)) + (sizes[1::2] < sizes[::2])
            idx = np.flatnonzero(children == smaller[groups])
            smaller_hists = _cumulative_histograms(
                bin_ids.take(idx, axis=0), stats[idx], groups[idx], len(nodes)
            )
            child_hists = np.empty((len(sizes), *hists.shape[1:]), dtype=complex)
            child_hists[smaller], child_hists[smaller ^ 1] = (
                smaller_hists,
                hists - smaller_hists,
            )
            hists = child_hists[non_empty]
        nodes = (2 * nodes[:, None] + (0, 1)).ravel()[non_empty]
        groups = (non_empty.cumsum() - 1)[children]
    return splits, gains, nodes[groups]


def _cumulative_histograms(
    bin_ids: np.ndarray, stats: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Return cumulative sums of `stats` over the bins, with shape (group, feature, bin)."""
    num_features = bin_ids.shape[1]
    hists = np.zeros(num_groups * num_features * BINS, dtype=complex)
    for start in range(0, len(bin_ids), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        flat_idx = bin_ids[chunk] + groups[chunk, None] * (num_features * BINS)
        np.add.at(hists, flat_idx.ravel(), stats[chunk].repeat(num_features))
    return hists.reshape(num_groups, num_features, BINS).cumsum(axis=2)


def _find_best_splits(hists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's bin id with the largest variance reduction, and the gain.

    Groups without a gain above `_MIN_GAIN` get a no-op split that routes every row left.
    """
    flat_hists = hists.reshape(len(hists), -1)
    left_sum = flat_hists.real
    left_weight = flat_hists.imag
    total_sum = left_sum[:, -1:]
    total_weight = left_weight[:, -1:]
    weight_product = left_weight * (total_weight - left_weight)
    centered_sum = left_sum - left_weight * (total_sum / total_weight)
    gains = centered_sum**2 / np.where(weight_product > 0, weight_product, np.inf)
    should_split = (max_gain := gains.max(axis=1)) > _MIN_GAIN
    best = np.where(should_split, gains.argmax(axis=1), BINS - 1)
    return best, max_gain * total_weight[:, 0] * should_split
