"""Train MLlib-equivalent boosted trees on large tables, using cheaper passes shared across fits.

Rows stay on the executors, in blocks that use two bytes per feature pair. For each tree level, one
job aggregates histograms by fit, node, feature and bin, and the driver selects splits from them.
Only the lower-weight child of a split is aggregated; its sibling is derived by subtracting that
histogram from the parent's.
"""

import gc
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from spanwatch.models.binning import compute_bin_borders, pack_binned_rows
from spanwatch.schemas import MODEL_INPUTS
from spanwatch.session import map_concurrently

# A row's node index must fit in one byte.
MAX_DEPTH = 8
_BLOCK_ROWS = 100_000
_FEWEST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 2_000_000
# Reapplying a few trees on every pass is cheaper than re-caching the blocks after each round.
# In large tasks the per-row cost outweighs the extra job, so their blocks are re-cached more often.
_ROUNDS_PER_CACHE = 10
_ROUNDS_PER_FILLED_CACHE = 4
_MERGE_FAN_IN = 100
_MIN_GAIN = 1e-12
_ALL_LEFT = 255


class Tree(NamedTuple):
    """A regression tree with its nodes stored in heap order.

    A row goes left if its bin for the node's split feature is at most `last_bins`. `loads` holds
    each node's weighted target sum as the real part and its total weight as the imaginary part.
    """

    inputs: np.ndarray
    last_bins: np.ndarray
    gains: np.ndarray
    loads: np.ndarray
    step: float

    @property
    def means(self) -> np.ndarray:
        """The weighted mean target of each node, or 0 for empty nodes."""
        return self.loads.real / np.where(self.loads.imag > 0, self.loads.imag, np.inf)


class BoostedEnsemble(NamedTuple):
    """A model's trees and the bin borders of each feature."""

    trees: list[Tree]
    borders: list[np.ndarray]


class _LevelLookup(NamedTuple):
    """The splits leading to one tree level, and a value for each node on that level."""

    inputs: np.ndarray
    last_bins: np.ndarray
    values: np.ndarray

    def nodes(self, block: "_Block") -> np.ndarray:
        """Return each row's node index. Vectorized comparison is faster than per-row traversal."""
        width = len(self.values)
        return (
            self._below(block, 0, width) if width > 1 else np.zeros_like(block.labels)
        )

    def _below(self, block: "_Block", node: int, width: int) -> np.ndarray:
        goes_right = block.exceeds(
            self.inputs.item(node), self.last_bins.item(node)
        ).view(np.uint8)
        if width == 2:
            return goes_right
        left, right = (
            self._below(block, 2 * node + offset, width // 2) for offset in (1, 2)
        )
        right += width // 2
        right *= goes_right
        return np.maximum(left, right, out=left)


class _Block(NamedTuple):
    """A columnar block of training rows for one fit.

    Each array in `cells` packs the bins of two features, with the second in the low `bits`. The
    pair shares a joint histogram, which halves the gather and aggregation work.
    """

    fit_no: int
    bits: int
    cells: np.ndarray
    labels: np.ndarray
    margins: np.ndarray

    def exceeds(self, feature_index: int, last_bin: int) -> np.ndarray:
        """Return a mask of the rows whose bin for the given feature exceeds `last_bin`."""
        packed = self.cells[feature_index // 2]
        low_mask = 2**self.bits - 1
        return (
            (packed & low_mask) > last_bin
            if feature_index % 2
            else packed > (last_bin << self.bits | low_mask)
        )

    def only(self, row_indices: np.ndarray) -> "_Block":
        columns = self.cells, self.labels, self.margins
        return _Block(
            self.fit_no,
            self.bits,
            *[c.take(row_indices, -1, mode="wrap") for c in columns],
        )

    def after(self, rounds: Sequence[list[_LevelLookup]]) -> "_Block":
        """Return a copy with the predictions of the given boosting rounds added to its margins."""
        fit_trees = [trees[self.fit_no] for trees in rounds]
        updates = (tree.values.take(tree.nodes(self)) for tree in fit_trees)
        return self._replace(margins=sum(updates, self.margins))


def fit_boosted_ensembles(
    examples_df: DataFrame,
    conditions: Sequence[Column],
    learning_rate: float,
    max_depth: int,
    positive_weight: float,
    rounds: int,
) -> list[BoostedEnsemble | None]:
    """Fit one ensemble per condition on all matching rows, returning None where no rows match.

    `examples_df` must contain the `_inputs` array, the label and `_weight`.
    """
    spark = examples_df.sparkSession
    weights = [when(condition, col("_weight")) for condition in conditions]
    totals = examples_df.agg(
        *[struct(count(weight), F.sum(weight)) for weight in weights]
    ).first()
    nonempty_indices = [i for i, (row_count, _) in enumerate(totals) if row_count]
    if not nonempty_indices:
        return [None] * len(conditions)
    borders = map_concurrently(
        spark,
        lambda i: compute_bin_borders(examples_df.filter(conditions[i]), *totals[i]),
        nonempty_indices,
    )
    row_counts = [totals[i][0] for i in nonempty_indices]
    num_tasks = _task_count(sum(row_counts), spark.sparkContext.defaultParallelism)
    packed_df = pack_binned_rows(
        examples_df,
        [conditions[i] for i in nonempty_indices],
        row_counts,
        borders,
        num_tasks,
    )
    bin_count = 1 + max(
        len(feature_borders)
        for fit_borders in borders
        for feature_borders in fit_borders
    )

    blocks = packed_df.rdd.mapPartitions(partial(_build_blocks, bin_count))
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    has_large_tasks = 2 * sum(row_counts) >= num_tasks * _MOST_TASK_ROWS
    rounds_per_cache = (
        _ROUNDS_PER_FILLED_CACHE if has_large_tasks else _ROUNDS_PER_CACHE
    )
    trees_by_round, recent = [], []
    try:
        for round_no in range(rounds):
            if len(recent) == rounds_per_cache:
                blocks, recent = _advance_and_cache(blocks, recent), []
            histogram_fn = partial(
                _compute_level_histograms,
                recent,
                round_no == 0,
                positive_weight,
                bin_count,
            )
            trees = [
                _init_tree(max_depth, learning_rate if round_no else 1.0)
                for _ in nonempty_indices
            ]
            _grow_trees(trees, blocks, histogram_fn, max_depth)
            trees_by_round.append(trees)
            recent.append([_build_leaf_lookup(tree) for tree in trees])
    finally:
        blocks.unpersist()
    ensembles = {
        i: BoostedEnsemble(list(trees), fit_borders)
        for i, trees, fit_borders in zip(
            nonempty_indices, zip(*trees_by_round), borders
        )
    }
    return [ensembles.get(i) for i in range(len(conditions))]


def _task_count(row_count: int, num_cores: int) -> int:
    """Choose a task count in full waves, so cores do not sit idle at the end of a pass."""
    waves = math.ceil(row_count / (num_cores * _MOST_TASK_ROWS))
    return min(num_cores * waves, math.ceil(row_count / _FEWEST_TASK_ROWS))


def _bits_per_bin(bin_count: int) -> int:
    return (bin_count - 1).bit_length()


def _build_blocks(bin_count: int, runs: Iterable[Row]) -> Iterator[_Block]:
    bits = _bits_per_bin(bin_count)
    for fit_no, fit_runs in groupby(sorted(runs), lambda run: run.fit_no):
        rows = np.frombuffer(b"".join(run.packed for run in fit_runs), np.uint8)
        rows = rows.reshape(-1, len(MODEL_INPUTS) + 1)
        for chunk in np.array_split(rows, math.ceil(len(rows) / _BLOCK_ROWS)):
            packed_bins = chunk[:, :-1:2].astype(np.uint16) << bits | chunk[:, 1::2]
            yield _Block(
                fit_no,
                bits,
                packed_bins.T.copy(),
                chunk[:, -1].copy(),
                np.zeros(len(chunk)),
            )


def _advance_and_cache(blocks: RDD, rounds: Sequence[list[_LevelLookup]]) -> RDD:
    updated_blocks = blocks.map(lambda block: block.after(rounds)).persist(
        blocks.getStorageLevel()
    )
    updated_blocks.count()
    blocks.unpersist()
    return updated_blocks


def _init_tree(max_depth: int, step_size: float) -> Tree:
    num_internal = 2**max_depth - 1
    splits = np.zeros(num_internal, np.uint8), np.full(
        num_internal, _ALL_LEFT, np.uint8
    )
    return Tree(
        *splits,
        np.zeros(num_internal),
        np.zeros(2 * num_internal + 1, complex),
        step_size,
    )


def _build_leaf_lookup(tree: Tree) -> _LevelLookup:
    return _LevelLookup(
        tree.inputs, tree.last_bins, tree.step * tree.means[len(tree.inputs) :]
    )


def _grow_trees(
    trees: list[Tree], blocks: RDD, histogram_fn: partial, max_depth: int
) -> None:
    """Grow one tree per fit in place, level by level."""
    reduce_depth = 1 if blocks.getNumPartitions() <= _MERGE_FAN_IN else 2

    def aggregate_histograms(node_masks: list[np.ndarray]) -> dict[int, np.ndarray]:
        levels = [
            _LevelLookup(tree.inputs, tree.last_bins, mask)
            for tree, mask in zip(trees, node_masks)
        ]
        partition_hists = blocks.mapPartitions(
            lambda some: [histogram_fn(levels, some)]
        )
        return partition_hists.treeReduce(_merge_histograms, reduce_depth)

    hists = aggregate_histograms([np.ones(1, bool)] * len(trees))
    for i, tree in enumerate(trees):
        tree.loads[0] = hists[i][0, 0].sum()
    for depth in range(max_depth):
        child_masks = [_split_level(tree, hists[i]) for i, tree in enumerate(trees)]
        if depth + 1 < max_depth:
            child_hists = aggregate_histograms(child_masks)
            hists = {
                i: _derive_child_histograms(hists[i], child_hists[i], child_masks[i])
                for i in hists
            }


def _merge_histograms(
    some: dict[int, np.ndarray], more: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return some | {
        fit_no: some[fit_no] + hists if fit_no in some else hists
        for fit_no, hists in more.items()
    }


@cache
def _freeze_gc_once() -> None:
    """Exclude already loaded objects from garbage collection, once per Python worker.

    PySpark collects garbage after every task. A fit runs hundreds of short passes, so scanning
    the imported modules each time would cost as much as aggregating the rows.
    """
    gc.collect()
    gc.freeze()


def _compute_level_histograms(
    recent: Sequence[list[_LevelLookup]],
    is_first: bool,
    positive_weight: float,
    bin_count: int,
    levels: list[_LevelLookup],
    blocks: Iterable[_Block],
) -> dict[int, np.ndarray]:
    """Build each fit's gradient histograms for selected nodes, shaped (parent, feature, bin)."""
    _freeze_gc_once()
    hists = {}
    num_features = len(MODEL_INPUTS)
    pair_count = bin_count << _bits_per_bin(bin_count)
    for fit_no, fit_blocks in groupby(blocks, lambda block: block.fit_no):
        level = levels[fit_no]
        num_parents = math.ceil(len(level.values) / 2)
        pair_hists = np.zeros(
            (math.ceil(num_features / 2), num_parents * pair_count), complex
        )
        index_dtype = np.min_scalar_type(pair_hists.shape[1])
        for block in fit_blocks:
            nodes = level.nodes(block)
            if len(level.values) > 1:
                row_indices = np.flatnonzero(level.values.take(nodes))
                block, nodes = block.only(row_indices), nodes.take(row_indices)
            stats = _compute_gradient_stats(
                block.after(recent), is_first, positive_weight
            )
            offsets = (nodes // 2).astype(index_dtype) * pair_count
            for hist, packed_bins in zip(pair_hists, block.cells):
                np.add.at(
                    hist,
                    (packed_bins + offsets if num_parents > 1 else packed_bins).astype(
                        np.intp
                    ),
                    stats,
                )
        pair_hists = pair_hists.reshape(len(pair_hists), num_parents, bin_count, -1)[
            ..., :bin_count
        ]
        feature_hists = np.stack(
            [pair_hists.sum(axis=3), pair_hists.sum(axis=2)], axis=1
        )
        hists[fit_no] = feature_hists.reshape(-1, num_parents, bin_count)[
            :num_features
        ].swapaxes(0, 1)
    return hists


def _compute_gradient_stats(
    block: _Block, is_first: bool, positive_weight: float
) -> np.ndarray:
    signs = 2.0 * block.labels - 1
    stats = np.array([1j, 1j * positive_weight]).take(block.labels)
    targets = signs if is_first else 2 * (signs - np.tanh(block.margins))
    np.multiply(targets, stats.imag, out=stats.real)
    return stats


def _split_level(tree: Tree, hists: np.ndarray) -> np.ndarray:
    """Split a level's nodes by best variance reduction; return a mask of lower-weight children."""
    nodes = np.arange(len(hists))
    bin_count = hists.shape[2]
    heap_indices = len(hists) - 1 + nodes
    left = hists.cumsum(axis=2).reshape(len(hists), -1)
    total = tree.loads[heap_indices, None]
    weight_product = left.imag * (total.imag - left.imag)
    left_residual = left.real - left.imag * tree.means[heap_indices, None]
    gains = left_residual**2 / np.where(weight_product > 0, weight_product, np.inf)
    best = gains.argmax(axis=1)
    should_split = gains[nodes, best] > _MIN_GAIN
    tree.inputs[heap_indices] = best // bin_count
    tree.last_bins[heap_indices] = np.where(should_split, best % bin_count, _ALL_LEFT)
    tree.gains[heap_indices] = gains[nodes, best] * should_split
    best_left = np.where(should_split, left[nodes, best], total[:, 0])
    tree.loads[2 * heap_indices + 1], tree.loads[2 * heap_indices + 2] = (
        best_left,
        total[:, 0] - best_left,
    )
    left_is_smaller = 2 * best_left.imag < total[:, 0].imag
    return np.column_stack([left_is_smaller, ~left_is_smaller]).ravel()


def _derive_child_histograms(
    parent_hists: np.ndarray, child_hists: np.ndarray, is_aggregated: np.ndarray
) -> np.ndarray:
    hists = np.empty((len(is_aggregated), *parent_hists.shape[1:]), complex)
    sibling_hists = parent_hists - child_hists
    # Zero out empty bins so that rounding error cannot break ties between equally good splits.
    hists[is_aggregated], hists[~is_aggregated] = child_hists, sibling_hists * (
        sibling_hists.imag > 0
    )
    return hists
