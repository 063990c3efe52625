"""Vectorized traversal of one tree for a batch of binned rows.

In the upper levels, each node's rows are stored as a bitmask, and each split mask is computed once for all trees.
The lower levels of a deep tree have thousands of nodes, so they are processed together, making the cost scale with
the number of rows rather than the number of nodes.
"""

from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from latecast.session import ship_to_executors

ship_to_executors(__name__)

# Minimum row count at which a node is worth processing individually.
CROWD = 700
# Bitmask traversal covers at most UPPER_LEVELS levels, and only those with ROWS_PER_UPPER_NODE rows per possible node.
UPPER_LEVELS = 10
ROWS_PER_UPPER_NODE = 200
MAX_CACHED_SPLITS = 1024

SplitMaskFn = Callable[[int, int], np.ndarray]


def make_split_mask_fn(codes: np.ndarray, num_numeric: int) -> SplitMaskFn:
    """Return a cached function that maps a split's input and bin code to a packed bitmask of the rows that go right."""

    @lru_cache(MAX_CACHED_SPLITS)
    def get_right_mask(column: int, code: int) -> np.ndarray:
        return np.packbits(
            codes[column] >= code if column < num_numeric else codes[column] == code
        )

    return get_right_mask


class TreeRouter(NamedTuple):
    """Per-node arrays for routing rows to leaves. A row goes to the right child if its `input` equals the node's `code`.

    The first `numbers` inputs are numeric and also go right on any higher code. A leaf's `children` are negative.
    """

    input: np.ndarray
    code: np.ndarray
    children: np.ndarray
    numbers: int

    def descend(
        self, codes: np.ndarray, rows: np.ndarray, split_mask_fn: SplitMaskFn
    ) -> tuple[dict[int, np.ndarray], np.ndarray, np.ndarray]:
        """Return the rows of each large leaf (at least CROWD rows), the remaining rows, and those rows' leaf ids."""
        if len(self.children) == 1 and len(rows) >= CROWD:
            return {0: rows}, rows[:0], rows[:0]
        path_ids, leaf_by_path = self._ways(codes, rows, split_mask_fn)
        counts = np.bincount(path_ids, minlength=len(leaf_by_path))
        large_leaf_paths = np.flatnonzero(counts >= CROWD)
        group_by_path = np.full(
            len(leaf_by_path),
            len(large_leaf_paths),
            np.min_scalar_type(len(large_leaf_paths)),
        )
        group_by_path[large_leaf_paths] = np.arange(len(large_leaf_paths))
        *large_groups, remaining = np.split(
            group_by_path.take(path_ids).argsort(kind="stable"),
            counts[large_leaf_paths].cumsum(),
        )
        return (
            dict(
                zip(
                    leaf_by_path[large_leaf_paths].tolist(),
                    map(rows.take, large_groups),
                )
            ),
            rows.take(remaining),
            leaf_by_path.take(path_ids.take(remaining)),
        )

    def leaves(
        self, codes: np.ndarray, split_mask_fn: SplitMaskFn | None = None
    ) -> np.ndarray:
        """Return the leaf id for each row."""
        path_ids, leaf_by_path = self._ways(
            codes, None, split_mask_fn or make_split_mask_fn(codes, self.numbers)
        )
        return leaf_by_path.take(path_ids)

    def _ways(
        self, codes: np.ndarray, rows: np.ndarray | None, split_mask_fn: SplitMaskFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a decision path id for each of `rows` (all rows if None), and a lookup from path id to leaf id."""
        upper_path_ids, node_by_path = self._upper_turns(codes.shape[1], split_mask_fn)
        path_ids = (
            upper_path_ids if rows is None else upper_path_ids.take(rows)
        ).astype(np.intp)
        if (self.children[node_by_path, 0] < 0).all():
            return path_ids, node_by_path
        rows = np.arange(len(path_ids)) if rows is None else rows
        return self._descend_together(
            codes, rows, node_by_path.take(path_ids)
        ), np.arange(len(self.children))

    def _upper_turns(
        self, num_rows: int, split_mask_fn: SplitMaskFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's bit-encoded path through the upper levels, and a lookup from path id to node id."""
        max_depth = min(UPPER_LEVELS, (num_rows // ROWS_PER_UPPER_NODE).bit_length())
        level_masks = []
        frontier = []
        stack = [(0, 0, np.full(-(-num_rows // 8), 255, np.uint8))]
        while stack:
            node, depth, row_mask = stack.pop()
            if depth == max_depth or (left := self.children.item(node, 0)) < 0:
                frontier.append((node, depth))
                continue
            if depth == len(level_masks):
                level_masks.append(np.zeros_like(row_mask))
            right_mask = row_mask & split_mask_fn(
                self.input.item(node), self.code.item(node)
            )
            level_masks[depth] |= right_mask
            row_mask ^= right_mask
            stack += (self.children.item(node, 1), depth + 1, right_mask), (
                left,
                depth + 1,
                row_mask,
            )
        path_ids = np.zeros(num_rows, np.min_scalar_type(2 ** len(level_masks) - 1))
        for right_mask in level_masks:
            path_ids += path_ids
            path_ids += np.unpackbits(right_mask, count=num_rows)
        nodes, depths = np.array(frontier).T
        return path_ids, nodes.repeat(2 ** (len(level_masks) - depths))

    def _descend_together(
        self, codes: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        is_internal = self.children[:, 0] >= 0
        # Leaves point to themselves, so finished rows do not have to be filtered out at every step.
        children = np.where(
            is_internal[:, None], self.children, np.arange(len(is_internal))[:, None]
        )
        input_offsets = self.input.astype(np.intp) * codes.shape[1]
        min_codes = self.code.astype(codes.dtype)
        # Bin codes are unsigned, so any code below the minimum wraps around and fails the range check.
        code_ranges = ~min_codes * (self.input < self.numbers)
        active_indices = np.arange(len(rows))
        current_nodes = nodes
        while num_active := np.count_nonzero(
            is_active := is_internal.take(current_nodes)
        ):
            if 2 * num_active < len(current_nodes):
                nodes[active_indices], remaining = current_nodes, np.flatnonzero(
                    is_active
                )
                active_indices = active_indices.take(remaining)
                current_nodes = current_nodes.take(remaining)
                rows = rows.take(remaining)
            goes_right = codes.take(
                input_offsets.take(current_nodes) + rows
            ) - min_codes.take(current_nodes) <= code_ranges.take(current_nodes)
            current_nodes = children.take(2 * current_nodes + goes_right)
        nodes[active_indices] = current_nodes
        return nodes
