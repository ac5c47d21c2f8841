"""Tests that the histograms of a tree level match naive row-by-row counting."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from vulnlake.ml import tree_levels
from vulnlake.ml.binning import BinnedBlock


@pytest.mark.parametrize("table_size", [0, 1 << 21])
def test_node_histograms_count_only_their_own_rows_and_sampled_features(
    monkeypatch, table_size
):
    monkeypatch.setattr(tree_levels, "SUMS_PER_TABLE", table_size)
    bins = np.random.default_rng(0).integers(0, 2, (2000, 20))
    targets = np.arange(2000) % 3
    (features, rows), default_bins = np.nonzero(bins.T), np.zeros(20, int)
    block = BinnedBlock(
        targets,
        targets,
        targets,
        default_bins,
        features.searchsorted(range(21)),
        rows,
        bins[rows, features],
    )
    bins_broadcast = SimpleNamespace(value=np.tile([0, 1], (20, 1)))
    rules = tree_levels.SplitRules(
        0, -1, bins_broadcast, default_bins, 2, 3, 1, 0.0, 0.0, np.ones(3)
    )
    splits = {node: (node.bit_length() - 1, 0) for node in range(1, 128)}
    nodes = list(range(128, 256))
    level = tree_levels.TreeLevel(
        rules, lambda *_: np.ones((1, 2000)), {0: splits}, {0: nodes}
    )
    expected = Counter()
    for row_bins, target, node_idx in zip(
        bins, targets, bins[:, :7] @ (64 >> np.arange(7))
    ):
        expected[node_idx, 20, target, 0] += 1
        expected.update(
            (node_idx, feature, target, 1)
            for feature in rules.drawn_inputs(0, nodes[node_idx])
            if row_bins[feature]
        )
    cells, (counts,) = tree_levels._merged(level._cells(0, nodes, [block, block]))
    assert (
        dict(zip(zip(*np.unravel_index(cells, (128, *rules.shape))), counts / 2))
        == expected
    )
