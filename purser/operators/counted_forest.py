"""Random forest training on aggregated counts, so cost scales with cells rather than examples.

Bootstrapping gives each example a Poisson(1) weight per tree. The n examples in a cell always follow
the same path, and their weights sum to a Poisson(n) variable, so sampling per cell is equivalent.
Weights are sampled once and stored with their block of cells. All trees are then grown together,
with one shuffle per level: each block builds label histograms per active node, candidate vector
entry and bin, and each tree's histograms are summed to find its best splits.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from purser.operators.cells import Cells
from purser.operators.standard_forest import Node, to_mllib_forest
from purser.workspace import checkpoint, release_checkpoints, with_shuffle_cleanup

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VectorEntries = Sequence[tuple[str, str | None]]

_BLOCK_SCHEMA = (
    "codes array<binary>, labels binary, draws array<binary>, large_draws array<binary>"
)
_COUNT_SCHEMA = "tree long, gaps array<long>, drawn array<long>"
_SPLIT_SCHEMA = "tree long, entries array<int>, cuts array<long>, gains array<double>, drawn array<double>"
_BOOTSTRAP, _SUBSETS = 0, 1

# Weights are stored in one byte. This sentinel means: read the next value from ``large_draws``.
_LARGE_DRAW_THRESHOLD = 255

# Features share a joint histogram as long as their codes have at most this many combinations.
_MAX_COMBINATIONS = 256


class _LevelSplits(NamedTuple):
    """The best split for each active node at one level of a tree.

    A cell goes to the right child if its bin for the vector entry is above the cut. ``drawn`` holds
    the sample counts per node, side and label.
    """

    entries: np.ndarray
    cuts: np.ndarray
    gains: np.ndarray
    drawn: np.ndarray

    def children(self) -> np.ndarray:
        """Return each child's index among the next level's active nodes (or -1), by node and side."""
        is_active = (self.gains > 0)[:, None] & (self.drawn > 0).all(axis=2)
        return np.where(is_active, is_active.cumsum().reshape(-1, 2) - 1, -1)


class _LevelPlan(NamedTuple):
    """The state that tasks need to grow one level.

    For each vector entry, ``columns`` holds its feature index and ``codes`` its category index, or
    -1 if it is numeric. For each growing tree, ``routes`` holds the ``_get_parent_branches`` result
    of each earlier level, and ``tried`` the candidate entries for each active node.
    """

    columns: np.ndarray
    codes: np.ndarray
    bins: int
    routes: dict[int, list[tuple[np.ndarray, ...]]]
    tried: dict[int, np.ndarray]


def chance_of(estimator: RandomForestClassifier) -> tuple:
    """Return the binning and sampling parameters that must match for forests to share trees."""
    is_single_tree = estimator.getNumTrees() == 1
    return (
        estimator.getMaxBins(),
        estimator.getSeed() % 2**64,
        estimator.getBootstrap(),
        is_single_tree,
    )


def train_forests(
    cells: Cells, entries: VectorEntries, estimators: Sequence[RandomForestClassifier]
) -> list[RandomForestClassificationModel]:
    """Train one forest per estimator on ``entries``, using its tree count, depth, bins and seed.

    As in MLlib's defaults, each node considers sqrt(n) of the n entries (all for a single tree) and
    picks the split with the highest Gini gain, and sibling leaves with the same label are merged.

    All estimators must have the same ``chance_of`` key. A smaller forest is then a larger one's
    first trees truncated in depth, so each tree is grown once, to the maximum depth required.
    """
    features = list(dict.fromkeys(feature for feature, _ in entries))
    category_codes = {
        (feature, category): code
        for feature, categories in cells.categories.items()
        for code, category in enumerate(categories)
    }
    columns = np.array([features.index(feature) for feature, _ in entries])
    codes = np.array([category_codes.get(entry, -1) for entry in entries], np.int32)
    ((num_bins, seed, bootstrap, is_single_tree),) = set(map(chance_of, estimators))
    make_plan = partial(_LevelPlan, columns, codes, num_bins)
    forest_sizes = [
        (estimator.getNumTrees(), estimator.getMaxDepth()) for estimator in estimators
    ]
    trees = [[] for _ in range(max(num_trees for num_trees, _ in forest_sizes))]
    max_depths = [
        max(depth for num_trees, depth in forest_sizes if tree < num_trees)
        for tree in range(len(trees))
    ]
    subset_size = len(entries) if is_single_tree else math.ceil(math.sqrt(len(entries)))
    blocks_df = checkpoint(
        _build_bootstrap_blocks(cells.table, features, len(trees), seed, bootstrap)
    )
    routes = {tree: [] for tree in range(len(trees))}
    active_node_counts = dict.fromkeys(routes, 1)
    # A forest of depth 0 still needs one pass to count the labels at its roots.
    for depth in range(max(*max_depths, 1)):
        candidates = {}
        for tree, num_nodes in active_node_counts.items():
            rng = np.random.default_rng([_SUBSETS, tree, depth, seed])
            candidates[tree] = _sample_feature_subsets(
                rng, num_nodes, len(entries), subset_size
            )
        counts_df = blocks_df.mapInArrow(
            partial(_count_labels, make_plan(routes, candidates)), _COUNT_SCHEMA
        )
        splits_df = counts_df.groupBy("tree").applyInArrow(
            _make_split_finder(candidates, num_bins), _SPLIT_SCHEMA
        )
        active_node_counts = {}
        for tree, *split_fields, sample_counts in with_shuffle_cleanup(
            splits_df
        ).collect():
            level = _LevelSplits(
                *map(np.array, split_fields), np.reshape(sample_counts, (-1, 2, 2))
            )
            trees[tree].append(level)
            routes[tree].append(_get_parent_branches(level, num_bins))
            if depth + 1 < max_depths[tree] and (
                num_nodes := level.children().max() + 1
            ):
                active_node_counts[tree] = num_nodes
        if not active_node_counts:
            break
    release_checkpoints(blocks_df)
    thresholds = [cells.thresholds.get(feature) for feature, _ in entries]
    forests = []
    for estimator, (num_trees, depth) in zip(estimators, forest_sizes):
        roots = [_root(levels, depth, thresholds) for levels in trees[:num_trees]]
        forests.append(
            to_mllib_forest(blocks_df.sparkSession, roots, len(entries), estimator)
        )
    return forests


def _sample_feature_subsets(
    rng: np.random.Generator, num_nodes: int, num_entries: int, subset_size: int
) -> np.ndarray:
    if subset_size == num_entries:
        return np.tile(np.arange(num_entries, dtype=np.int32), (num_nodes, 1))
    return np.array(
        [rng.choice(num_entries, subset_size, replace=False) for _ in range(num_nodes)],
        np.int32,
    )


def _build_bootstrap_blocks(
    cells_df: DataFrame,
    features: Sequence[str],
    num_trees: int,
    seed: int,
    bootstrap: bool,
) -> DataFrame:
    """Pack each block into one row containing its cells and their bootstrap weights per tree."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        block_id = block["block"][0].as_py()
        example_counts = block["examples"].to_numpy()
        packed_weights, overflow_weights = [], []
        for tree in range(num_trees):
            rng = np.random.default_rng([_BOOTSTRAP, tree, block_id, seed])
            weights = rng.poisson(example_counts) if bootstrap else example_counts
            packed_weights.append(
                weights.clip(max=_LARGE_DRAW_THRESHOLD).astype(np.uint8).tobytes()
            )
            overflow_weights.append(weights[weights >= _LARGE_DRAW_THRESHOLD].tobytes())
        labels, *codes = (
            block[name].to_numpy().tobytes() for name in ("survived", *features)
        )
        return pa.table(
            {
                "codes": [codes],
                "labels": [labels],
                "draws": [packed_weights],
                "large_draws": [overflow_weights],
            }
        )

    row_id = monotonically_increasing_id().alias("place")
    return (
        cells_df.select(*features, "survived", "examples", "block", row_id)
        .repartitionById(cells_df.rdd.getNumPartitions(), col("block"))
        .groupBy("block")
        .applyInArrow(sample_block, _BLOCK_SCHEMA)
    )


class _BootstrapBlock:
    """A row of ``_build_bootstrap_blocks``, decoded for one level. Sets of cells are bitmaps."""

    def __init__(self, plan: _LevelPlan, row: dict):
        self.plan = plan
        self.draws = row["draws"]
        self.large_draws = row["large_draws"]
        self.codes = [np.frombuffer(buffer, np.int32) for buffer in row["codes"]]
        labels = np.frombuffer(row["labels"], np.int32)
        self.size = len(labels)
        used_branches = [
            branches for tree in plan.tried for _, branches in plan.routes[tree]
        ]
        self.branches = np.unique(np.concatenate([[0], *used_branches]))
        self.followers = np.stack([self._following(branch) for branch in self.branches])
        # Index only the codes in this block to keep high-cardinality features' histograms small.
        self.present, local_codes = zip(
            *(np.unique(codes, return_inverse=True) for codes in self.codes)
        )
        max_nodes = max(map(len, plan.tried.values()))
        cardinalities = list(map(len, self.present))
        self.bundles = []
        for bundle in _bundle_by_width(
            cardinalities, min(_MAX_COMBINATIONS, self.size // (2 * max_nodes))
        ):
            shape = (*(cardinalities[column] for column in bundle), 2, max_nodes)
            multi_index = (*(local_codes[column] for column in bundle), labels, 0)
            self.bundles.append(
                (bundle, shape, np.ravel_multi_index(multi_index, shape))
            )

    def _following(self, branch: int) -> np.ndarray:
        """Return a bitmap of the cells that follow the given branch of a split."""
        entry, cut = divmod(branch // 2, self.plan.bins)
        codes = self.codes[self.plan.columns[entry]]
        category = self.plan.codes[entry]
        goes_right = codes > cut if category < 0 else codes == category
        return np.packbits(goes_right if branch % 2 else ~goes_right)

    def draw(self, tree: int) -> np.ndarray:
        """Decode each cell's bootstrap weight for the given tree."""
        packed_weights = np.frombuffer(self.draws[tree], np.uint8)
        weights = packed_weights.astype(float)
        weights[packed_weights == _LARGE_DRAW_THRESHOLD] = np.frombuffer(
            self.large_draws[tree], np.int64
        )
        return weights

    def route(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each cell's active node index, and a mask: 1 if at an active node, 0 if at a leaf."""
        bitmaps = np.full_like(self.followers[:1], 255)
        for parents, branches in self.plan.routes[tree]:
            bitmaps = bitmaps[parents]
            bitmaps &= self.followers[self.branches.searchsorted(branches)]
        # Recover node indexes, highest bit first, by ORing the upper bitmaps into the lower ones.
        node_indexes = np.zeros(self.size, np.min_scalar_type(len(bitmaps)))
        for bit in reversed(range((len(bitmaps) - 1).bit_length())):
            bitmaps, upper = bitmaps[: 1 << bit], bitmaps[1 << bit :]
            bitmaps[: len(upper)] |= upper
            node_indexes += node_indexes + np.unpackbits(
                np.bitwise_or.reduce(upper), count=self.size
            )
        return node_indexes.astype(np.intp), np.unpackbits(bitmaps[0], count=self.size)

    def tally(self, tree: int, columns: set[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each requested feature's weighted histogram by active node, local code and label."""
        node_indexes, is_active = self.route(tree)
        weights = self.draw(tree) * is_active
        for bundle, shape, offsets in self.bundles:
            if columns.isdisjoint(bundle):
                continue
            joint_counts = np.bincount(
                offsets + node_indexes, weights, math.prod(shape)
            )
            for column, cardinality in zip(bundle, shape):
                joint_counts = joint_counts.reshape(cardinality, -1, *shape[-2:])
                if column in columns:
                    yield column, joint_counts.sum(axis=1).transpose(2, 0, 1)
                joint_counts = joint_counts.sum(axis=0)

    def count(self, tree: int) -> np.ndarray:
        """Count the sampled examples per active node, candidate entry, bin and label.

        Bin 0 can be derived from the others and is left empty, except in the first entry, where it
        stores the node's total.
        """
        candidates = self.plan.tried[tree]
        columns = self.plan.columns[candidates]
        categories = self.plan.codes[candidates]
        counts = np.zeros((*candidates.shape, self.plan.bins, 2), np.int64)
        for column, histogram in self.tally(tree, set(np.unique(columns).tolist())):
            node, slot = np.nonzero(columns == column)
            present_codes = self.present[column]
            target_codes = categories[node, slot]
            if target_codes[0] < 0:
                counts[node[:, None], slot[:, None], present_codes] = histogram[node]
            else:
                index = present_codes.searchsorted(target_codes) % len(present_codes)
                counts[node, slot, 1] = (
                    histogram[node, index]
                    * (present_codes[index] == target_codes)[:, None]
                )
        counts[:, :, 0] = 0
        counts[:, 0, 0] = histogram[: len(candidates)].sum(axis=1)
        return counts


def _bundle_by_width(
    cardinalities: Sequence[int], max_combinations: int
) -> list[list[int]]:
    """Group feature indexes so each bundle's cardinalities multiply to at most ``max_combinations``.

    A feature that exceeds the limit by itself gets its own bundle.
    """
    bundles = []
    for column in sorted(
        range(len(cardinalities)), key=lambda column: -cardinalities[column]
    ):
        for bundle in bundles:
            if (
                math.prod(cardinalities[index] for index in (column, *bundle))
                <= max_combinations
            ):
                bundle.append(column)
                break
        else:
            bundles.append([column])
    return bundles


def _get_parent_branches(
    level: _LevelSplits, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent and encoded branch (entry, cut, side) of each next-level active node."""
    parents, sides = np.nonzero(level.children() >= 0)
    return (
        parents,
        2 * (level.entries[parents] * num_bins + level.cuts[parents]) + sides,
    )


def _count_labels(
    plan: _LevelPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero label counts for each block and tree."""
    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        block = _BootstrapBlock(plan, row)
        for tree in plan.tried:
            counts = block.count(tree).ravel()
            indexes = np.flatnonzero(counts > 0)
            # Delta-encode the indexes so they compress much better.
            deltas = np.diff(indexes, prepend=0)
            yield pa.record_batch(
                {
                    "tree": [tree],
                    "gaps": _to_arrow_list(deltas),
                    "drawn": _to_arrow_list(counts[indexes]),
                }
            )


def _to_arrow_list(values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, values.size], values.ravel())


def _make_split_finder(candidates: dict[int, np.ndarray], num_bins: int):
    def find_tree_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sum one tree's histograms incrementally and yield the splits for its next level."""
        counts = None
        for batch in batches:
            tree = batch["tree"][0].as_py()
            counts = (
                np.zeros(candidates[tree].size * num_bins * 2)
                if counts is None
                else counts
            )
            for deltas, block_counts in zip(batch["gaps"], batch["drawn"]):
                counts[
                    deltas.values.to_numpy().cumsum()
                ] += block_counts.values.to_numpy()
        level = _find_best_splits(
            counts.reshape(*candidates[tree].shape, num_bins, 2), candidates[tree]
        )
        yield pa.record_batch(
            {"tree": [tree], **dict(zip(level._fields, map(_to_arrow_list, level)))}
        )

    return find_tree_splits


def _find_best_splits(counts: np.ndarray, candidates: np.ndarray) -> _LevelSplits:
    """Pick each node's best split from summed ``_BootstrapBlock.count`` output; the first wins ties."""
    nodes = np.arange(len(candidates))
    num_cuts = counts.shape[2] - 1
    right_counts = (
        counts[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1].reshape(len(nodes), -1, 2)
    )
    left_counts = counts[:, :1, 0] - right_counts
    gains = _compute_gini_gains(left_counts, right_counts)
    best = gains.argmax(axis=1)
    sample_counts = np.stack(
        [left_counts[nodes, best], right_counts[nodes, best]], axis=1
    )
    return _LevelSplits(
        candidates[nodes, best // num_cuts],
        best % num_cuts,
        gains[nodes, best],
        sample_counts,
    )


def _compute_gini_gains(
    left_counts: np.ndarray, right_counts: np.ndarray
) -> np.ndarray:
    """Compute the Gini impurity decrease from each side's label counts, or -1 if a side is empty."""

    def compute_impurity(label_counts: np.ndarray) -> np.ndarray:
        p_died, p_survived = label_counts.T / label_counts.sum(axis=1)
        return 1 - p_died * p_died - p_survived * p_survived

    is_valid = (left_counts[..., 0] + left_counts[..., 1] > 0) & (
        right_counts[..., 0] + right_counts[..., 1] > 0
    )
    sides = left_counts[is_valid], right_counts[is_valid]
    gains = np.full(is_valid.shape, -1.0)
    parent_counts = sum(sides)
    left, right = (
        side.sum(axis=1) / parent_counts.sum(axis=1) * compute_impurity(side)
        for side in sides
    )
    gains[is_valid] = compute_impurity(parent_counts) - left - right
    return gains


def _root(
    levels: list[_LevelSplits], max_depth: int, thresholds: list[list[float] | None]
) -> Node:
    """Build a tree bottom-up and return its root, merging sibling leaves with the same label."""
    child_nodes = []
    for level in reversed(levels[:max_depth]):
        nodes = []
        split_fields = [array.tolist() for array in (*level, level.children())]
        for entry, cut, gain, sample_counts, children in zip(*split_fields):
            left, right = (
                (
                    child_nodes[child]
                    if child_nodes and child >= 0
                    else Node(*label_counts)
                )
                for child, label_counts in zip(children, sample_counts)
            )
            node = Node(left.died + right.died, left.survived + right.survived)
            if gain > 0 and (left.sides or right.sides or left.label != right.label):
                threshold = (
                    None if thresholds[entry] is None else thresholds[entry][cut]
                )
                node = Node(
                    node.died, node.survived, (left, right), entry, threshold, gain
                )
            nodes.append(node)
        child_nodes = nodes
    return (
        child_nodes[0]
        if child_nodes
        else Node(*levels[0].drawn[0].sum(axis=0).tolist())
    )
