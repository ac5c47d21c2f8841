"""Grow one level of many trees in one Spark job: build block histograms, aggregate per node, and find the best splits.

Histograms are sparse: they store only non-empty cells and omit each feature's default bin, which is derived
from the node total by subtraction. Their size is thus bounded by the row count as well as by features, bins and classes.
Nodes use heap numbering: the root is 1 and the children of node n are 2n and 2n + 1.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from vulnlake.functions.batches import group_by_size
from vulnlake.ml.binning import BinnedBlock, only_inputs, read_blocks
from vulnlake.ml.row_blocks import PACKED_SCHEMA, narrowed, packed, unpack_values

# Limits on a task's working memory and on how much of a level one task processes. They do not affect results.
NODES_PER_SCAN = 1024
ENTRIES_PER_STEP = 1 << 16
CELLS_PER_MERGE = 1 << 20
INPUTS_PER_PIECE = 1 << 14
BLOCK_BYTES_PER_HISTOGRAM = 64 << 20
BYTES_PER_ROW_AND_FIT = 48
SUMS_PER_TABLE = 1 << 21
# If a fit has less than this fraction of the rows that reach a node in any fit, filtering is faster than adding zeros.
ROW_SELECTION_THRESHOLD = 0.5
# Gain differences below this tolerance are floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-14
_HISTOGRAM_KEY = ("fit", "tree", "piece")

# Maps each internal node to its split feature and the last bin that goes left.
Splits = Mapping[int, tuple[int, int]]
# Sorted cell indices, and one row of per-cell sums for each statistic.
SparseHistogram = tuple[np.ndarray, np.ndarray]
# A block's per-row statistics, and batches of (row indices, cell indices) to accumulate.
_HistogramUpdates = tuple[np.ndarray, Iterable[tuple[np.ndarray, np.ndarray]]]


class NodeStats(NamedTuple):
    """A node's row count, total weight, weighted `sums` of the `outputs` present, and weighted sum of squares.

    Classes are one-hot encoded as outputs, so the variance equals the Gini impurity. Regression has a single output.
    """

    rows: int
    weight: float
    outputs: np.ndarray
    sums: np.ndarray
    squares: float

    @property
    def impurity(self) -> float:
        return float(
            self.squares / self.weight - np.square(self.sums / self.weight).sum()
        )


class Split(NamedTuple):
    input: int
    bin: int
    gain: float
    left: NodeStats
    right: NodeStats


# (tree, node, node statistics, best split or None).
SplitDecision = tuple[int, int, NodeStats, Split | None]


def get_split_inputs(trees: Iterable[Splits]) -> set[int]:
    """Return the indices of the features that any of the trees splits on."""
    return {feature for splits in trees for feature, _ in splits.values()}


def predict_leaf_values(
    splits: Splits, block: BinnedBlock, get_leaf_value: Callable[[int], float]
) -> np.ndarray:
    """Return the value of the leaf that each row of the block reaches."""
    leaf_ids = np.zeros(len(block.targets), np.min_scalar_type(len(splits)))
    stack = [(1, np.ones(len(leaf_ids), bool))]
    values = []
    while stack:
        node, in_node = stack.pop()
        if node not in splits:
            leaf_ids += in_node * leaf_ids.dtype.type(len(values))
            values.append(get_leaf_value(node))
        elif in_node.any():
            goes_left = block.is_at_most(*splits[node]) & in_node
            stack += [(2 * node, goes_left), (2 * node + 1, in_node ^ goes_left)]
    return np.array(values).take(leaf_ids)


def _argsort_cells(cells: np.ndarray) -> np.ndarray:
    """Return the indices that sort `cells`. Sorting with the index packed into the low bits is several times faster."""
    index_bits = len(cells).bit_length()
    if int(cells.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(cells)
    return np.sort(cells.astype(np.int64) << index_bits | np.arange(len(cells))) & (
        (1 << index_bits) - 1
    )


def _sum_by_cell(cells: np.ndarray, statistics: np.ndarray) -> SparseHistogram:
    """Sum statistics by cell, using scatter-add if dense and sorting otherwise. The first statistic must be positive."""
    min_cell, max_cell = (cells.min(), cells.max()) if len(cells) else (0, 0)
    if max_cell - min_cell <= 8 * len(cells):
        sums = np.zeros((len(statistics), max_cell - min_cell + 1))
        offsets = cells - min_cell
        for stat_sums, values in zip(sums, statistics):
            np.add.at(stat_sums, offsets, values.astype(float, copy=False))
        nonempty = np.flatnonzero(sums[0] > 0)
        return nonempty + min_cell, sums.take(nonempty, axis=1)
    order = _argsort_cells(cells)
    cells = cells.take(order)
    is_first = np.diff(cells, prepend=-1) > 0
    group_ids = np.cumsum(is_first) - 1
    return cells.compress(is_first), np.array(
        [np.bincount(group_ids, stat.take(order)) for stat in statistics], float
    )


def _accumulate_dense_histogram(
    updates: Iterable[_HistogramUpdates], size: int, statistic_count: int
) -> SparseHistogram:
    """Accumulate into a dense table of `size` cells. Packing statistic pairs as complex numbers halves the lookups."""
    dtype = complex if statistic_count > 1 else float
    table = np.zeros((-(-statistic_count // 2), size), dtype)
    for statistics, batches in updates:
        packed_stats = (
            statistics[::2] + 1j * statistics[1::2] if dtype is complex else statistics
        )
        for rows, cells in batches:
            for sums, values in zip(table, packed_stats):
                np.add.at(sums, cells, values.take(rows))
    nonempty = np.flatnonzero(table[0].real > 0)
    unpacked_sums = [
        part for sums in table.take(nonempty, axis=1) for part in (sums.real, sums.imag)
    ]
    return nonempty, np.array(unpacked_sums[:statistic_count])


def _merged(histograms: Iterable[SparseHistogram]) -> SparseHistogram:
    """Sum histograms incrementally, buffering only a few at a time."""
    buffer, capacity = [], CELLS_PER_MERGE
    for histogram in histograms:
        if capacity < 0:
            buffer = [_sum_by_cell(*map(np.hstack, zip(*buffer)))]
            capacity = CELLS_PER_MERGE + len(buffer[0][0])
        buffer.append(histogram)
        capacity -= len(histogram[0])
    return _sum_by_cell(*map(np.hstack, zip(*buffer)))


def _runs(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    bounds = (
        [0, *(np.flatnonzero(np.diff(values)) + 1), len(values)] if len(values) else []
    )
    return (slice(*span) for span in pairwise(bounds))


@dataclass(frozen=True)
class SplitRules:
    """Split parameters shared by all trees of one fit. Without `class_weights`, they are regression trees."""

    seed: int
    held_out: int
    own_bins: Broadcast[np.ndarray]
    usual_bins: np.ndarray
    bins: int
    inputs_per_node: int
    min_rows: int
    min_weight: float
    min_gain: float
    class_weights: np.ndarray | None

    @property
    def width(self) -> int:
        return len(self.usual_bins)

    @property
    def shape(self) -> tuple[int, int, int]:
        """Node histogram shape as (features, outputs, bins). An extra feature slot stores the node total."""
        return (
            self.width + 1,
            1 if self.class_weights is None else len(self.class_weights),
            self.bins,
        )

    def drawn_inputs(self, tree: int, node: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, tree, node])
        return rng.choice(
            self.width, self.inputs_per_node, replace=False, shuffle=False
        )

    def _moments(
        self, statistics: np.ndarray, outputs: np.ndarray
    ) -> Sequence[np.ndarray]:
        """Return counts, weights, sums and squares, with outputs on the last axis. For classes, all derive from counts."""
        if self.class_weights is None:
            return statistics
        weights = statistics[0] * self.class_weights[outputs]
        return statistics[0], weights, weights, weights

    def _summary(self, statistics: np.ndarray, outputs: np.ndarray) -> NodeStats:
        rows, weights, sums, squares = self._moments(statistics, outputs)
        return NodeStats(
            int(rows.sum()),
            float(weights.sum()),
            outputs[rows > 0],
            sums[rows > 0],
            float(squares.sum()),
        )

    def _purity(self, statistics: np.ndarray, outputs: np.ndarray) -> np.ndarray:
        """Return the sum of squares explained by the mean, or -inf for a child below the minimum size or weight."""
        rows, weights, sums, _ = self._moments(statistics, outputs)
        weight = np.einsum("...c->...", weights)
        is_valid = (
            (np.einsum("...c->...", rows) >= self.min_rows)
            & (weight >= self.min_weight)
            & (weight > 0)
        )
        squared_sums = np.einsum("...c,...c->...", sums, sums)
        return np.divide(
            squared_sums, weight, out=np.full(weight.shape, -np.inf), where=is_valid
        )

    def best_split(
        self, cells: np.ndarray, statistics: np.ndarray
    ) -> tuple[NodeStats, Split | None]:
        """Return a node's statistics and highest-gain split, given its histogram. Ties go to the first candidate."""
        features, outputs, bins = np.unravel_index(cells, self.shape)
        features, feature_indices = np.unique(features, return_inverse=True)
        outputs, output_indices = np.unique(outputs, return_inverse=True)
        table = np.zeros((len(statistics), len(features), self.bins, len(outputs)))
        table[:, feature_indices, bins, output_indices] = statistics
        total = table[:, -1, 0]
        table = table[:, :-1]
        features = features[:-1]
        table[:, np.arange(len(features)), self.usual_bins[features]] += total[
            :, None
        ] - table.sum(axis=2)
        node_stats = self._summary(total, outputs)
        left = table.cumsum(axis=2)
        right = total[:, None, None] - left
        purity = self._purity(left, outputs) + self._purity(right, outputs)
        gains = (
            purity / node_stats.weight
            - np.square(node_stats.sums / node_stats.weight).sum()
        )
        best_gain = float(gains.max(initial=0))
        if best_gain <= _ROUNDING_TOLERANCE or best_gain < self.min_gain:
            return node_stats, None
        feature_idx, split_bin = np.unravel_index(
            (gains >= best_gain - _ROUNDING_TOLERANCE).argmax(), gains.shape
        )
        child_stats = (
            self._summary(side[:, feature_idx, split_bin], outputs)
            for side in (left, right)
        )
        return node_stats, Split(
            int(features[feature_idx]), int(split_bin), best_gain, *child_stats
        )


class _FeatureSubsets:
    """Index of (node, sampled feature) pairs. Each has `cells_per_pair` cells, as does a trailing dummy pair.

    Nodes are identified by their index in `subsets`; the index `len(subsets)` is a sentinel for all other nodes.
    """

    def __init__(self, subsets: Sequence[np.ndarray], width: int, cells_per_pair: int):
        is_sampled = np.zeros((width, len(subsets) + 1), bool)
        self._node_bits = narrowed(
            np.array(
                [*(1 << node_idx % 64 for node_idx in range(len(subsets))), 0],
                np.uint64,
            )
        )
        self._input_bits = np.zeros(width, self._node_bits.dtype)
        for node_idx, features in enumerate(subsets):
            is_sampled[features, node_idx] = True
            self._input_bits[features] |= self._node_bits[node_idx]
        pairs = np.flatnonzero(is_sampled)
        self.inputs, self.places = np.divmod(pairs, len(subsets) + 1)
        self.cells_per_pair = cells_per_pair
        self.size = len(pairs) * cells_per_pair
        self._first_cells = np.full(
            is_sampled.shape, self.size, np.int32 if self.size < 1 << 31 else np.int64
        )
        self._first_cells.put(pairs, np.arange(len(pairs)) * cells_per_pair)

    def hits(
        self, block: BinnedBlock, node_indices: np.ndarray, offsets: np.ndarray | None
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (rows, cells) for stored entries whose feature the row's node sampled, shifting cells by row `offsets`.

        A bitmask with one bit per node prefilters the entries. False positives from bit collisions go to the dummy pair.
        """
        features = np.flatnonzero(self._input_bits)
        row_bits = self._node_bits.take(node_indices)
        lengths = np.diff(block.starts)[features]
        for batch in _runs(np.cumsum(lengths) // ENTRIES_PER_STEP):
            rows, bins = block.listed(features[batch])
            rows = rows.astype(np.intp)
            shared_bits = row_bits.take(rows) & np.repeat(
                self._input_bits[features[batch]], lengths[batch]
            )
            matched = np.flatnonzero(shared_bits != 0)
            rows = rows.take(matched)
            counts = np.diff(
                matched.searchsorted(np.append(0, np.cumsum(lengths[batch])))
            )
            pairs = np.repeat(features[batch] * len(self._node_bits), counts)
            pairs += node_indices.take(rows)
            cells = np.add(
                self._first_cells.take(pairs), bins.take(matched), dtype=np.intp
            )
            yield rows, cells if offsets is None else cells + offsets.take(rows)


@dataclass(frozen=True)
class TreeLevel:
    """The current level of one fit: each growing tree's existing `splits` and its `open_nodes`.

    Given a tree and a block, `statistics` returns each row's sample count and, for regression, also its
    weight, weighted value and weighted squared value. It may read only the features in `consulted`.
    """

    rules: SplitRules
    statistics: Callable[[int, BinnedBlock], np.ndarray]
    splits: Mapping[int, Splits]
    open_nodes: Mapping[int, list[int]]
    consulted: Collection[int] = ()

    def needed_inputs(self) -> np.ndarray:
        """Return a mask of the features this level may read. With many nodes nearly all are sampled, so all are set."""
        nodes = [
            (tree, node)
            for tree, tree_nodes in self.open_nodes.items()
            for node in tree_nodes
        ]
        if len(nodes) * self.rules.inputs_per_node >= 2 * self.rules.width:
            return np.ones(self.rules.width, bool)
        is_needed = np.zeros(self.rules.width, bool)
        is_needed[[*self.consulted, *get_split_inputs(self.splits.values())]] = True
        for tree, node in nodes:
            is_needed[self.rules.drawn_inputs(tree, node)] = True
        return is_needed

    @property
    def _nodes_per_piece(self) -> int:
        return max(1, INPUTS_PER_PIECE // self.rules.inputs_per_node)

    def placed(
        self, tree: int, nodes: list[int], block: BinnedBlock
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a block's per-row statistics and each row's index in `nodes`, or `len(nodes)` for excluded rows."""
        block = block._replace(own_bins=self.rules.own_bins.value)
        statistics = self.statistics(tree, block)
        index_by_node = {node: idx for idx, node in enumerate(nodes)}
        node_indices = predict_leaf_values(
            self.splits[tree], block, lambda node: index_by_node.get(node, len(nodes))
        )
        return statistics, np.where(
            (statistics[0] > 0) & (block.folds != self.rules.held_out),
            node_indices,
            len(nodes),
        )

    def _cells(
        self, tree: int, nodes: list[int], blocks: list[BinnedBlock]
    ) -> Iterator[SparseHistogram]:
        """Yield partial histograms for the given nodes of a tree, over each node's sampled features."""
        rules = self.rules
        (n_slots, n_outputs, n_bins), sentinel, bin_map = (
            rules.shape,
            len(nodes),
            rules.own_bins.value,
        )
        n_shared_bins = bin_map.shape[1]
        statistic_count = 4 if rules.class_weights is None else 1
        subsets = _FeatureSubsets(
            [rules.drawn_inputs(tree, node) for node in nodes],
            rules.width,
            n_outputs * n_shared_bins,
        )
        totals = []

        def scan_block(block: BinnedBlock) -> _HistogramUpdates:
            statistics, node_indices = self.placed(tree, nodes, block)
            row_outputs = block.targets.astype(np.intp) * (n_outputs > 1)
            active = np.flatnonzero(node_indices != sentinel)
            totals.append(
                _sum_by_cell(
                    (node_indices * n_outputs + row_outputs).take(active),
                    statistics.take(active, axis=1),
                )
            )
            return statistics, subsets.hits(
                block,
                node_indices,
                row_outputs * n_shared_bins if n_outputs > 1 else None,
            )

        if subsets.size * statistic_count <= SUMS_PER_TABLE:
            parts = [
                _accumulate_dense_histogram(
                    map(scan_block, blocks),
                    subsets.size + subsets.cells_per_pair,
                    statistic_count,
                )
            ]
        else:
            updates = (
                (statistics, *batch)
                for statistics, batches in map(scan_block, blocks)
                for batch in batches
            )
            parts = (
                _sum_by_cell(cells, statistics.take(rows, axis=1))
                for statistics, rows, cells in updates
            )
        pair_offsets = (subsets.places * n_slots + subsets.inputs) * n_outputs * n_bins
        for cells, sums in parts:
            sampled = slice(cells.searchsorted(subsets.size))
            table_row = cells[sampled] // n_shared_bins
            pair = cells[sampled] // subsets.cells_per_pair
            fit_bins = bin_map.take(
                (subsets.inputs.take(pair) - table_row) * n_shared_bins + cells[sampled]
            )
            yield pair_offsets.take(pair) + (
                table_row - pair * n_outputs
            ) * n_bins + fit_bins, sums[:, sampled]
        cells, sums = _merged(totals)
        node_idx, output = np.divmod(cells, n_outputs)
        yield ((node_idx * n_slots + rules.width) * n_outputs + output) * n_bins, sums

    def in_pieces(
        self, tree: int, first: int, histogram: SparseHistogram
    ) -> Iterator[tuple[int, int, tuple]]:
        """Split the histogram of a tree's open nodes, starting at index `first`, into pieces with delta-encoded cells."""
        cells_per_node, (cells, sums) = np.prod(self.rules.shape), histogram
        cells = cells + first * cells_per_node
        sums = sums if self.rules.class_weights is None else narrowed(sums)
        piece_ids = cells // (cells_per_node * self._nodes_per_piece)
        for run in _runs(piece_ids):
            yield tree, int(piece_ids[run.start]), (
                int(cells[run.start]),
                narrowed(np.diff(cells[run])),
                sums[:, run],
            )

    def histograms(self, blocks: list[BinnedBlock]) -> Iterator[tuple[int, int, tuple]]:
        """Yield (tree, piece, histogram) over the blocks, where a piece is a chunk of the tree's open nodes."""
        for tree, nodes in self.open_nodes.items():
            for start in range(0, len(nodes), NODES_PER_SCAN):
                parts = self._cells(tree, nodes[start : start + NODES_PER_SCAN], blocks)
                yield from self.in_pieces(tree, start, _merged(parts))

    def decisions(self, tree: int, parts: Iterable[tuple]) -> Iterator[tuple]:
        """Merge all partial `histograms` of a piece and yield each node's `SplitDecision` as plain tuples."""
        cells, sums = _merged(
            (np.append(first, deltas.astype(np.int64)).cumsum(), sums)
            for first, deltas, sums in parts
        )
        node_indices, cells = np.divmod(cells, np.prod(self.rules.shape))
        for run in _runs(node_indices):
            node_stats, split = self.rules.best_split(cells[run], sums[:, run])
            split = split and (
                split.input,
                split.bin,
                split.gain,
                tuple(split.left),
                tuple(split.right),
            )
            yield tree, self.open_nodes[tree][node_indices[run.start]], tuple(
                node_stats
            ), split

    @property
    def pieces(self) -> int:
        return sum(
            -(-len(nodes) // self._nodes_per_piece)
            for nodes in self.open_nodes.values()
        )


# A block's statistics packed as two complex numbers per row, and a mask of the rows that reach a node.
_NodeRows = tuple[np.ndarray, np.ndarray]


def _accumulate_entries(
    tables: np.ndarray,
    block: BinnedBlock,
    inputs: np.ndarray,
    fits: Sequence[_NodeRows],
) -> None:
    """Add a node's rows to each fit's table of features by shared bins. Entries are looked up once for all fits."""
    is_active = np.logical_or.reduce([in_node for _, in_node in fits])
    lengths = np.diff(block.starts)[inputs]
    n_active = np.count_nonzero(is_active)
    if not n_active:
        return
    feature_offsets = np.arange(len(inputs)) * (tables.shape[-1] // len(inputs))
    masked_stats = [packed_stats * in_node for packed_stats, in_node in fits]
    row_masks = [
        (
            in_node
            if np.count_nonzero(in_node) < ROW_SELECTION_THRESHOLD * n_active
            else None
        )
        for _, in_node in fits
    ]
    for batch in _runs(np.cumsum(lengths) // ENTRIES_PER_STEP):
        (rows, bins), counts = block.listed(inputs[batch]), lengths[batch]
        rows = rows.astype(np.intp)
        if n_active < len(is_active):
            active_entries = np.flatnonzero(is_active.take(rows))
            rows = rows.take(active_entries)
            bins = bins.take(active_entries)
            counts = np.diff(active_entries.searchsorted(counts.cumsum()), prepend=0)
        cells = np.repeat(feature_offsets[batch], counts) + bins
        for table, packed_stats, row_mask in zip(tables, masked_stats, row_masks):
            selection = (
                slice(None) if row_mask is None else np.flatnonzero(row_mask.take(rows))
            )
            fit_rows = rows[selection]
            fit_cells = cells[selection]
            for sums, values in zip(table, packed_stats):
                np.add.at(sums, fit_cells, values.take(fit_rows))


def _rebin_histogram(
    rules: SplitRules, inputs: np.ndarray, table: np.ndarray, total: np.ndarray
) -> SparseHistogram:
    """Convert a table from `_accumulate_entries` and the node total into a node histogram in one fit's bins."""
    rebinned = np.zeros((len(table), len(inputs) * rules.bins + 1), complex)
    target_cells = (
        np.arange(len(inputs))[:, None] * rules.bins + rules.own_bins.value[inputs]
    ).ravel()
    for sums, values in zip(rebinned, table):
        np.add.at(sums, target_cells, values)
    rebinned[:, -1] = total
    nonempty = np.flatnonzero(rebinned[0].real > 0)
    cells = (
        np.append(inputs, rules.width).take(nonempty // rules.bins) * rules.bins
        + nonempty % rules.bins
    )
    return cells, np.array(
        [
            part
            for sums in rebinned.take(nonempty, axis=1)
            for part in (sums.real, sums.imag)
        ]
    )


def _build_joint_histograms(
    levels: Mapping[int, TreeLevel], tree: int, blocks: list[BinnedBlock]
) -> Iterator[tuple]:
    """Yield each fit with its `TreeLevel.histograms` for one regression tree. All fits must sample the same features."""
    nodes_by_fit = {
        fit: level.open_nodes[tree]
        for fit, level in levels.items()
        if tree in level.open_nodes
    }
    assignments = {
        fit: [levels[fit].placed(tree, nodes, block) for block in blocks]
        for fit, nodes in nodes_by_fit.items()
    }
    for fit, per_block in assignments.items():
        assignments[fit] = [
            (statistics[::2] + 1j * statistics[1::2], indices)
            for statistics, indices in per_block
        ]
    for node in sorted(set().union(*nodes_by_fit.values())):
        index_by_fit = {
            fit: nodes.index(node)
            for fit, nodes in nodes_by_fit.items()
            if node in nodes
        }
        node_rows = [
            [(stats, indices == idx) for stats, indices in assignments[fit]]
            for fit, idx in index_by_fit.items()
        ]
        rules = levels[min(index_by_fit)].rules
        features = np.sort(rules.drawn_inputs(tree, node))
        tables = np.zeros(
            (len(node_rows), 2, len(features) * rules.own_bins.value.shape[1]), complex
        )
        for block, fits in zip(blocks, zip(*node_rows)):
            _accumulate_entries(tables, block, features, fits)
        for (fit, idx), table, per_block in zip(
            index_by_fit.items(), tables, node_rows
        ):
            total = sum(
                stats.compress(in_node, axis=1).sum(axis=1)
                for stats, in_node in per_block
            )
            histogram = _rebin_histogram(levels[fit].rules, features, table, total)
            yield from (
                (fit, *piece) for piece in levels[fit].in_pieces(tree, idx, histogram)
            )


def _can_build_jointly(levels: Mapping[int, TreeLevel]) -> bool:
    """Check for multiple regression fits with identical feature sampling whose tables for one node fit in one task."""
    first, *others = all_rules = [level.rules for level in levels.values()]
    n_sums = 4 * len(levels) * first.inputs_per_node * first.own_bins.value.shape[1]
    sampling_configs = {(rules.seed, rules.inputs_per_node) for rules in all_rules}
    is_regression = all(rules.class_weights is None for rules in all_rules)
    return (
        bool(others)
        and is_regression
        and len(sampling_configs) == 1
        and n_sums <= SUMS_PER_TABLE
    )


def _build_histograms(
    levels: Mapping[int, TreeLevel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def estimate_bytes(block: BinnedBlock) -> int:
        return (
            block.rows.nbytes
            + block.bins.nbytes
            + BYTES_PER_ROW_AND_FIT * len(block.targets) * len(levels)
        )

    trees = sorted({tree for level in levels.values() for tree in level.open_nodes})
    for blocks in group_by_size(
        read_blocks(batches), BLOCK_BYTES_PER_HISTOGRAM, estimate_bytes
    ):
        if _can_build_jointly(levels):
            parts = chain.from_iterable(
                _build_joint_histograms(levels, tree, blocks) for tree in trees
            )
        else:
            parts = (
                (fit, *piece)
                for fit, level in levels.items()
                for piece in level.histograms(blocks)
            )
        yield from (
            packed(part, fit=fit, tree=tree, piece=piece)
            for fit, tree, piece, part in parts
        )


def _choose_splits(
    levels: Mapping[int, TreeLevel], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one list of split decisions per piece, each tagged with its fit, from sorted `_build_histograms` output."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[key].to_pylist() for key in _HISTOGRAM_KEY), unpack_values(batch)
        )
    )
    for (fit, tree, _), group in groupby(rows, lambda row: row[:-1]):
        yield packed(
            [
                (fit, *decision)
                for decision in levels[fit].decisions(tree, (row[-1] for row in group))
            ]
        )


def decide(
    blocks: DataFrame, levels: Mapping[int, TreeLevel]
) -> dict[int, list[SplitDecision]]:
    """Return each fit's split decisions for the open nodes that at least one row reaches."""
    n_partitions = min(
        sum(level.pieces for level in levels.values()),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    decisions_rdd = (
        only_inputs(
            blocks,
            np.logical_or.reduce([level.needed_inputs() for level in levels.values()]),
        )
        .mapInArrow(
            partial(_build_histograms, levels),
            f"fit bigint, tree bigint, piece bigint, {PACKED_SCHEMA}",
        )
        .repartition(n_partitions, *_HISTOGRAM_KEY)
        .sortWithinPartitions(*_HISTOGRAM_KEY)
        .mapInArrow(partial(_choose_splits, levels), PACKED_SCHEMA)
    ).rdd
    pieces = [pickle.loads(row.packed) for row in decisions_rdd.collect()]
    # Otherwise Spark keeps every level's histogram shuffle files on disk until the next garbage collection.
    decisions_rdd.cleanShuffleDependencies(blocking=True)
    decisions = {fit: [] for fit in levels}
    for fit, tree, node, node_stats, split in chain.from_iterable(pieces):
        split = split and Split(*split[:3], *map(NodeStats._make, split[3:]))
        decisions[fit].append((tree, node, NodeStats(*node_stats), split))
    return decisions
