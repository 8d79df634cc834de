"""A regression tree grown level-wise from histograms aggregated across tasks.

A histogram has one cell per node, feature and bin. Cells are complex numbers, so one addition
accumulates both a row's weight (real part) and its weighted target (imaginary part). Targets are
rounded so that all sums are exact, which makes the tree independent of row order and partitioning.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import numpy as np

_LEAF_BIN = 255
_NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("bin", "u1"), ("left", "i4"), ("mean", "f8"), ("gain", "f8")],
    align=True,
)
_SPLIT_DTYPE = np.dtype(
    [("feature", "i4"), ("bin", "u1"), ("gain", "f8"), ("means", "f8", 3)]
)
# The top levels have so few nodes that whole-column comparisons are faster than per-row lookups.
_TOP_LEVELS = 5
# Up to this many nodes, accumulating features in pairs saves more than the joint histogram costs.
_PAIRED_NODES = 16
# Nodes per batch in the split search, sized so that their histograms fit in the CPU cache.
_COMPARED_NODES = 40


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int | None = None
) -> np.ndarray:
    """Call ``take`` in its fastest mode. The caller must ensure ``indices`` are in bounds."""
    return values.take(indices, axis, mode="wrap")


def _make_leaves(start_id: int, means: Sequence[float]) -> np.ndarray:
    nodes = np.zeros(len(means), _NODE_DTYPE)
    nodes["bin"], nodes["left"], nodes["mean"] = (
        _LEAF_BIN,
        start_id + np.arange(len(means)),
        means,
    )
    return nodes


@dataclass(frozen=True)
class Tree:
    """A tree stored as ``nodes`` in level order, with each level's offset in ``levels``.

    A row goes to a node's ``left`` child, or to the right child at ``left + 1`` if its binned
    ``feature`` exceeds the node's ``bin``. A leaf points to itself.
    """

    nodes: np.ndarray = field(default_factory=lambda: _make_leaves(0, [0.0]))
    levels: tuple[int, ...] = (0, 1)

    @property
    def depth(self) -> int:
        return len(self.levels) - 2

    @property
    def open_nodes(self) -> range:
        """The nodes that can still be split. Empty once a level produces no splits."""
        return range(*self.levels[-2:])

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        feature, left = (
            self.nodes[name].astype(np.intp) for name in ("feature", "left")
        )
        split_bin = self.nodes["bin"].copy()
        num_rows = bins.shape[1]
        top_depth = min(self.depth, _TOP_LEVELS)
        node = np.zeros(num_rows, np.uint8)
        for parent, child in enumerate(left[: self.levels[top_depth]].tolist()):
            step = (bins[feature[parent]] > split_bin[parent]).view(np.uint8) + (
                child - parent
            )
            node += (node == parent).view(np.uint8) * step
        node = node.astype(np.intp)
        if top_depth < self.depth:
            offsets = feature * num_rows
            row_idx = np.arange(num_rows)
            for _ in range(top_depth, self.depth):
                goes_right = take_unchecked(
                    bins, take_unchecked(offsets, node) + row_idx
                ) > take_unchecked(split_bin, node)
                node = take_unchecked(left, node) + goes_right
        return node

    def histogram(
        self,
        nodes: range,
        edges: Sequence[np.ndarray],
        blocks: Iterable[tuple],
        buffer: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build the histogram for ``nodes`` from blocks of binned features and per-row statistics.

        If given, ``buffer`` must be an ``empty_histogram`` with more than ``len(nodes)`` nodes.
        It is filled in place, and the result is a view of its leading cells.
        """
        # Rows belonging to other nodes go to an extra slot at the end, which is discarded.
        cells = (
            empty_histogram(len(nodes) + 1, edges)
            if buffer is None
            else buffer[: len(nodes) + 1]
        )
        slots = np.full(len(self.nodes), len(nodes))
        slots[nodes.start : nodes.stop] = np.arange(len(nodes))
        accumulate = (
            _accumulate_histogram_pairwise
            if len(nodes) <= _PAIRED_NODES
            else _accumulate_histogram
        )
        accumulate(
            cells,
            (
                (take_unchecked(slots, self.leaves_of(bins)), bins, stats)
                for bins, stats in blocks
            ),
        )
        cells[-1] = 0
        return cells[:-1]

    def grown(self, splits: np.ndarray) -> "Tree":
        """Return a tree one level deeper, given ``find_best_splits`` output for the open nodes."""
        nodes = self.nodes.copy()
        has_gain = splits["gain"] > 0
        level = nodes[self.open_nodes.start :]
        level["mean"] = splits["means"][:, 0]
        for name in ("feature", "bin", "gain"):
            level[name][has_gain] = splits[name][has_gain]
        level["left"][has_gain] = len(nodes) + 2 * np.arange(has_gain.sum())
        nodes = np.append(
            nodes, _make_leaves(len(nodes), splits["means"][has_gain, 1:].ravel())
        )
        return Tree(nodes, (*self.levels, len(nodes)))

    def flat(self, edges: Sequence[np.ndarray]) -> dict:
        """Convert to a ``flat_trees`` row, using each feature's total gain as its importance."""
        feature, split_bin, left, value, gain = (
            self.nodes[name].copy() for name in _NODE_DTYPE.names
        )
        is_split = split_bin != _LEAF_BIN
        offsets = np.cumsum([0, *map(len, edges)])
        value[is_split] = np.concatenate(edges)[
            (offsets[feature] + split_bin)[is_split]
        ]
        return {
            "depth": self.depth,
            "importances": np.bincount(feature, gain, len(edges)),
            "feature": feature,
            "value": value,
            "left": left,
            "right": left + is_split,
        }


def empty_histogram(num_nodes: int, edges: Sequence[np.ndarray]) -> np.ndarray:
    return np.zeros((num_nodes, len(edges), max(map(len, edges)) + 1), complex)


def summable(values: np.ndarray, bound: float) -> np.ndarray:
    """Quantize ``values`` so that floating-point sums up to ``bound`` are exact."""
    unit = math.ldexp(1, max(math.frexp(bound)[1] - 52, -1074))
    return np.rint(values / unit) * unit


def find_best_splits(cells: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Return each node's split with the highest ``gain`` (reduction in squared error).

    Ties go to the first split. ``means`` holds the parent, left and right means. The gain is 0
    if there is no valid split.
    """
    if len(cells) > _COMPARED_NODES:
        batches = np.split(cells, range(_COMPARED_NODES, len(cells), _COMPARED_NODES))
        return np.concatenate(
            [find_best_splits(batch, leaf_rows) for batch in batches],
            dtype=_SPLIT_DTYPE,
        )
    left = cells.cumsum(axis=2).reshape(len(cells), -1)
    total = left[:, -1:]
    left_counts = left.real.copy()
    left_sums = left.imag.copy()
    right_counts = total.real - left_counts
    right_sums = total.imag - left_sums
    gain = (
        left_sums / np.maximum(left_counts, 1)
        - right_sums / np.maximum(right_counts, 1)
    ) ** 2
    gain *= left_counts * right_counts
    gain[np.minimum(left_counts, right_counts) < leaf_rows] = 0
    best_idx = np.arange(len(cells)), gain.argmax(axis=1)
    stats = np.column_stack([total, left[best_idx], total[:, 0] - left[best_idx]])

    splits = np.zeros(len(cells), _SPLIT_DTYPE)
    splits["feature"], splits["bin"] = np.divmod(best_idx[1], cells.shape[2])
    splits["gain"], splits["means"] = gain[best_idx] / np.maximum(
        stats[:, 0].real, 1
    ), _mean(stats)
    return splits


def _accumulate_histogram(cells: np.ndarray, blocks: Iterable[tuple]) -> None:
    for node, bins, stats in blocks:
        offsets = node * cells[0].size
        for feature_idx, column in enumerate(bins):
            np.add.at(
                cells.ravel()[feature_idx * cells.shape[2] :], offsets + column, stats
            )


def _accumulate_histogram_pairwise(cells: np.ndarray, blocks: Iterable[tuple]) -> None:
    """Accumulate two features at a time, pairing the first half with the second half.

    With an odd number of features, the middle one is in both halves.
    """
    half = math.ceil(cells.shape[1] / 2)
    num_bins = cells.shape[2]
    joint_hist = np.zeros((len(cells), half, num_bins, num_bins), complex)
    paired_blocks = (
        (node, bins[:half] * np.uint16(num_bins) + bins[-half:], stats)
        for node, bins, stats in blocks
    )
    _accumulate_histogram(joint_hist.reshape(len(cells), half, -1), paired_blocks)
    cells[:, :half], cells[:, -half:] = joint_hist.sum(axis=3), joint_hist.sum(axis=2)


def _mean(cells: np.ndarray) -> np.ndarray:
    return cells.imag / np.maximum(cells.real, 1)
