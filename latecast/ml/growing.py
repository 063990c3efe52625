"""Histogram-based tree training on binned rows, with one Spark aggregation per level.

Tasks aggregate their rows by node and candidate split. The histograms are merged per tree, and only the best
splits are collected. Bootstrap counts are regenerated from the seed in each pass, so no per-row, per-tree state is
stored. Very wide levels take several passes, and each pass releases its shuffle files when it finishes.

A node's `sums` are its per-class row counts or, for regression, its row count, total weight (if any) and target sum.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np

from latecast.ml.binned_rows import BinnedRows, Splits, indices_within_runs
from latecast.ml.routes import TreeRouter, make_split_mask_fn
from latecast.ml.tally import HistogramBuilder
from latecast.session import ship_to_executors

ship_to_executors(__name__)

# Levels with at most this many candidate splits are merged without a shuffle.
FEW_CANDIDATES = 8192
# Approximate number of candidate splits per pass, which bounds each block's shuffle output.
CANDIDATES_PER_PASS = 4_000_000
# Relative tolerance for tied gains, so that floating-point summation order does not decide the split.
TIE_TOLERANCE = 1e-9


class Rules(NamedTuple):
    """Tree hyperparameters. Omit `class_weights` for regression, and `slots_per_node` to consider all feature slots.

    With `own_targets`, each tree is trained independently on its own row of the blocks' `target` array.
    """

    depth: int
    class_weights: tuple[float, ...] = ()
    impurity: str = "variance"
    slots_per_node: int | None = None
    bootstrap: bool = False
    min_rows: int = 1
    min_weight: float = 0.0
    min_gain: float = 0.0
    seed: int = 0
    own_targets: bool = False


class Tree(NamedTuple):
    """A tree stored as per-node arrays in level order. A leaf's `split` is -1, and a right child is at `left` + 1."""

    split: np.ndarray
    left: np.ndarray
    gain: np.ndarray | None = None
    sums: np.ndarray | None = None

    def routes(self, splits: Splits) -> TreeRouter:
        children = self.left[:, None] + (self.left[:, None] >= 0) * np.arange(2)
        inputs, codes = (
            np.append(values, 0)[self.split] for values in (splits.input, splits.code)
        )
        return TreeRouter(inputs, codes, children, splits.numbers)

    def cut(self, depth: int) -> "Tree":
        """Return the tree truncated to `depth`, as if training had stopped there."""
        level_start, num_nodes = 0, 1
        for _ in range(depth):
            level_start, num_nodes = num_nodes, 1 + 2 * np.count_nonzero(
                self.split[:num_nodes] >= 0
            )
        truncated = [
            np.pad(
                values[:level_start], (0, num_nodes - level_start), constant_values=-1
            )
            for values in self[:3]
        ]
        return Tree(*truncated, self.sums[:num_nodes])

    def estimates(self, splits: Splits, codes: np.ndarray) -> np.ndarray:
        """Return a regression tree's prediction for each row of a block."""
        return (self.sums[:, -1] / self.sums[:, -2]).take(
            self.routes(splits).leaves(codes)
        )


class LevelPass(NamedTuple):
    """One pass over the data. `growing` maps each unfinished tree's index to the tree and its splittable nodes."""

    splits: Splits
    rules: Rules
    depth: int
    lanes: int
    growing: dict[int, tuple[Tree, np.ndarray]]

    def candidates(self, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's feature slots, the concatenated candidate split lists, and the lists' end offsets.

        Each node's list starts with -1, a placeholder for the node total.
        """
        splits_per_slot = self.splits.per_slot
        subset_size = self.rules.slots_per_node
        num_nodes = len(self.growing[number][1])
        if subset_size and subset_size < len(splits_per_slot):
            seed = [
                self.rules.seed,
                0 if self.rules.own_targets else number,
                self.depth,
                1,
            ]
            random_keys = np.random.default_rng(seed).random(
                (num_nodes, len(splits_per_slot))
            )
            slots = np.sort(random_keys.argpartition(subset_size)[:, :subset_size])
        else:
            slots = np.tile(np.arange(len(splits_per_slot)), (num_nodes, 1))
        lengths = np.insert(splits_per_slot[slots], 0, 1, axis=1)
        starts = np.insert(
            (splits_per_slot.cumsum() - splits_per_slot)[slots], 0, -1, axis=1
        )
        split_ids = np.repeat(starts, lengths.ravel()) + indices_within_runs(
            lengths.ravel()
        )
        return slots, split_ids, lengths.sum(axis=1).cumsum()

    def add_up(self, block: dict) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each tree's histogram for the block: the non-cumulative sums for each candidate split's bin."""
        splits = self.splits
        codes = block["codes"]
        num_classes = len(self.rules.class_weights)
        targets = np.atleast_2d(block.get("target", block["label"]))
        weight = block.get("weight")
        stats_by_target = [
            (
                []
                if num_classes
                else [target] if weight is None else [weight, weight * target]
            )
            for target in targets
        ]
        target, count_width = targets[0], num_classes or 1
        builder = HistogramBuilder(
            codes, [count + 1 for count in splits.per_input], target, num_classes
        )
        node_histogram = np.zeros(
            (len(splits.slot) + 1, count_width + len(stats_by_target[0]))
        )
        input_views = np.split(node_histogram, np.cumsum(splits.per_input))
        split_mask_fn = make_split_mask_fn(codes, splits.numbers)
        bootstrap_counts = None
        sampled_rows = np.arange(len(target))

        for tree_id, (tree, nodes) in list(self.growing.items())[
            block["lane"] :: self.lanes
        ]:
            row_stats = stats_by_target[tree_id if self.rules.own_targets else 0]
            if self.rules.bootstrap:
                bootstrap_counts = _poisson_counts(
                    [self.rules.seed, tree_id, block["number"], 2], len(target)
                )
                sampled_rows = np.flatnonzero(bootstrap_counts > 0)
            rows_by_large_leaf, remaining_rows, leaf_ids = tree.routes(splits).descend(
                codes, sampled_rows, split_mask_fn
            )
            (slots, split_ids, ends), node_positions = self.candidates(
                tree_id
            ), np.full(len(tree.split), -1)
            node_positions[nodes], starts = np.arange(len(nodes)), np.r_[0, ends[:-1]]
            sums = np.zeros((len(split_ids), node_histogram.shape[1]))
            for node, rows in rows_by_large_leaf.items():
                if (position := node_positions.item(node)) >= 0:
                    summands = _summands(bootstrap_counts, row_stats, rows)
                    for column, bin_sums in builder.sums(
                        set(splits.input_of_slot[slots[position]].tolist()),
                        rows,
                        summands,
                    ):
                        bin_sums = (
                            bin_sums[0].reshape(-1, count_width)
                            if num_classes
                            else np.array(bin_sums).T
                        )
                        input_views[column][:] = bin_sums[1:]
                    node_histogram[-1], node_slice = bin_sums.sum(axis=0), slice(
                        starts[position], ends[position]
                    )
                    sums[node_slice] = node_histogram.take(
                        split_ids[node_slice], axis=0
                    )
            if len(
                rows := remaining_rows.compress(
                    is_splittable := node_positions.take(leaf_ids) >= 0
                )
            ):
                total_offsets = (
                    starts.take(
                        positions := node_positions.take(
                            leaf_ids.compress(is_splittable)
                        )
                    )
                    * sums.shape[1]
                )
                total_offsets += target.take(rows).astype(np.intp) if num_classes else 0
                self._add_together(
                    sums,
                    codes,
                    slots,
                    rows,
                    positions,
                    total_offsets,
                    _summands(bootstrap_counts, row_stats, rows),
                )
            yield tree_id, (
                sums.astype(np.min_scalar_type(int(sums.max())))
                if num_classes
                else sums
            )

    def _add_together(
        self,
        sums: np.ndarray,
        codes: np.ndarray,
        slots: np.ndarray,
        rows: np.ndarray,
        at: np.ndarray,
        total_offsets: np.ndarray,
        summands: list[np.ndarray | None],
    ) -> None:
        """Accumulate the rows of many small nodes into `sums` in one batch.

        For each row, `at` is its node's index in `slots` and `total_offsets` is the flat index of its node total.
        """

        def scatter_add(selected: np.ndarray, bin_offset: np.ndarray | int) -> None:
            flat_indices = total_offsets.take(selected) + bin_offset * sums.shape[1]
            for offset, summand in enumerate(summands):
                np.add.at(
                    sums.ravel()[offset:],
                    flat_indices,
                    1.0 if summand is None else summand.take(selected),
                )

        scatter_add(np.arange(len(rows)), 0)
        splits = self.splits
        slot_offsets = np.ones(len(slots), np.intp)
        for slot in slots.T:
            bins = codes.take(
                (splits.input_of_slot[slot] * codes.shape[1]).take(at) + rows
            )
            # Bin codes are unsigned, so any code below the slot's range wraps around and fails the bounds check.
            bins -= splits.code_of_slot[slot].astype(codes.dtype).take(at)
            selected = np.flatnonzero(
                bins < splits.per_slot[slot].astype(codes.dtype).take(at)
            )
            scatter_add(
                selected, slot_offsets.take(at.take(selected)) + bins.take(selected)
            )
            slot_offsets += splits.per_slot[slot]

    def choose(self, tree_histogram: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        """Return each node's best split with its gain and left and right sums. Ties go to the first candidate."""
        (tree_id, sums), params = tree_histogram, self.rules
        _, split_ids, ends = self.candidates(tree_id)
        starts = np.r_[0, ends[:-1]]
        candidate_nodes = np.repeat(np.arange(len(ends)), ends - starts)
        remaining_in_slot = np.r_[
            indices_within_runs(self.splits.per_slot[::-1])[::-1], 0
        ][split_ids]
        cumulative = sums.cumsum(axis=0, dtype=np.longdouble)
        right = (
            cumulative[np.arange(len(sums)) + remaining_in_slot] - cumulative + sums
        ).astype(float)
        left = sums[starts][candidate_nodes] - right
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = _impurity_gains(params, np.array([left, right]))
        tied = np.flatnonzero(
            gain
            >= np.maximum.reduceat(gain, starts)[candidate_nodes] * (1 - TIE_TOLERANCE)
        )
        best = tied[tied.searchsorted(starts)]
        return tree_id, (
            split_ids[best],
            gain[best],
            np.stack([left[best], right[best]], axis=1),
        )


def grow_trees(rows: BinnedRows, params: Rules, count: int = 1) -> list[Tree]:
    """Train `count` trees together on the blocks' `target` (or `label` if absent), using `weight` if present."""
    trees = [
        Tree(np.full(1, -1, np.int32), np.full(1, -1, np.int32), np.zeros(1))
        for _ in range(count)
    ]
    frontier = dict.fromkeys(range(count), np.zeros(1, np.int32))
    num_slots = len(rows.splits.per_slot)
    candidates_per_node = (
        1
        + len(rows.splits.slot)
        * min(params.slots_per_node or num_slots, num_slots)
        / num_slots
    )
    for depth in range(params.depth):
        if not (
            active_tree_ids := [
                tree_id for tree_id, nodes in frontier.items() if len(nodes)
            ]
        ):
            break
        num_passes = math.ceil(
            sum(map(len, frontier.values())) * candidates_per_node / CANDIDATES_PER_PASS
        )
        for batch_ids in np.array_split(
            active_tree_ids, min(num_passes, len(active_tree_ids))
        ):
            batch = {
                tree_id: (Tree(*trees[tree_id][:2]), frontier[tree_id])
                for tree_id in batch_ids.tolist()
            }
            for tree_id, best_splits in _find_best_splits(
                rows, LevelPass(rows.splits, params, depth, rows.lanes, batch)
            ):
                trees[tree_id], frontier[tree_id] = _split_nodes(
                    trees[tree_id], frontier[tree_id], params, *best_splits
                )
    return trees


def impurity(weights: np.ndarray, kind: str) -> np.ndarray:
    """Compute 'gini' or 'entropy' impurity from the weighted class counts along the last axis."""
    proportions = weights / weights.sum(axis=-1, keepdims=True)
    if kind == "gini":
        return 1 - (proportions * proportions).sum(axis=-1)
    return -(proportions * np.log2(np.where(proportions > 0, proportions, 1))).sum(
        axis=-1
    )


def _find_best_splits(
    rows: BinnedRows, level: LevelPass
) -> Iterable[tuple[int, tuple]]:
    histograms_rdd = rows.blocks.flatMap(level.add_up)
    merge = partial(np.add, dtype=float)
    if (
        sum(len(nodes) for _, nodes in level.growing.values()) * len(rows.splits.slot)
        <= FEW_CANDIDATES
    ):
        return map(level.choose, histograms_rdd.reduceByKeyLocally(merge).items())
    best_splits_rdd = histograms_rdd.reduceByKey(
        merge, min(len(level.growing), rows.blocks.getNumPartitions()), int
    ).map(level.choose)
    best_splits = best_splits_rdd.collect()
    best_splits_rdd.cleanShuffleDependencies(blocking=True)
    return best_splits


def _summands(
    bootstrap_counts: np.ndarray | None, row_stats: list[np.ndarray], rows: np.ndarray
) -> list[np.ndarray | None]:
    """Return the rows' contributions to each sum. The first is their sample counts, or None if each counts once."""
    counts = (
        None if bootstrap_counts is None else bootstrap_counts.take(rows).astype(float)
    )
    return [
        counts,
        *[stat.take(rows) * (1 if counts is None else counts) for stat in row_stats],
    ]


def _impurity_gains(params: Rules, child_sums: np.ndarray) -> np.ndarray:
    """Compute each split's impurity decrease from its left and right sums, or 0 if it violates `params`."""
    if params.class_weights:
        weighted_counts = child_sums * params.class_weights
        counts = child_sums.sum(axis=2)
        weights = weighted_counts.sum(axis=2)
        child_impurity = (weights * impurity(weighted_counts, params.impurity)).sum(
            axis=0
        ) / weights.sum(axis=0)
        gain = impurity(weighted_counts.sum(axis=0), params.impurity) - child_impurity
        children_differ = gain > 1e-15
    else:
        counts = child_sums[..., 0]
        weights = child_sums[..., -2]
        left_mean, right_mean = child_sums[..., -1] / weights
        gain = (
            weights.prod(axis=0) * ((left_mean - right_mean) / weights.sum(axis=0)) ** 2
        )
        children_differ = ~np.isclose(left_mean, right_mean, rtol=1e-12, atol=0)
    is_valid = (
        (counts >= params.min_rows) & (weights > 0) & (weights >= params.min_weight)
    ).all(axis=0)
    return np.where(is_valid & children_differ & (gain >= params.min_gain), gain, 0)


def _split_nodes(
    tree: Tree,
    nodes: np.ndarray,
    params: Rules,
    split: np.ndarray,
    gain: np.ndarray,
    child_sums: np.ndarray,
) -> tuple[Tree, np.ndarray]:
    """Split the nodes with positive gain and return the updated tree and the new nodes that can be split further."""
    has_gain = gain > 0
    first_child_id = len(tree.split)
    new_sums = child_sums[has_gain].reshape(-1, child_sums.shape[2])
    sums = np.vstack(
        [child_sums.sum(axis=1) if tree.sums is None else tree.sums, new_sums]
    )
    tree = Tree(
        *[
            np.pad(values, (0, len(new_sums)), constant_values=-1)
            for values in tree[:3]
        ],
        sums,
    )
    parents = nodes[has_gain]
    children = np.arange(first_child_id, len(sums), dtype=np.int32)
    tree.split[parents], tree.left[parents], tree.gain[parents] = (
        split[has_gain],
        children[::2],
        gain[has_gain],
    )
    if params.class_weights:
        return (
            tree,
            children[
                (new_sums.sum(axis=1) >= 2 * params.min_rows)
                & ((new_sums > 0).sum(axis=1) > 1)
            ],
        )
    return tree, children[new_sums[:, 0] >= 2 * params.min_rows]


def _poisson_counts(seed: list[int], size: int) -> np.ndarray:
    """Sample a Poisson(1) bootstrap count per row. Thresholding random bits is much faster than NumPy's sampler."""
    pmf = np.exp(-1) / np.r_[1, np.arange(1, 12)].cumprod()
    thresholds = np.rint(pmf.cumsum() * 2**16)
    counts = np.zeros(size, np.uint8)
    random_values = (
        np.random.PCG64(seed).random_raw(-(-size // 4)).view(np.uint16)[:size]
    )
    for threshold in thresholds[thresholds < 2**16].astype(np.uint16):
        counts += (random_values >= threshold).view(np.uint8)
    return counts
