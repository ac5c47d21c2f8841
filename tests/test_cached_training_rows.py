"""Test the executor memory footprint of large cached training sets."""

import threading
import time

import numpy as np
import pyarrow as pa

from tests.test_large_training_sets import make_large_training_set, make_feature_df
from vulnlake.functions.batches import as_lists
from vulnlake.ml import comparison, sparse_network, sparse_trees, training_sets
from vulnlake.ml.classifiers import Learner


def test_network_blocks_store_common_term_weights_once_in_small_rows():
    ids = np.tile(np.arange(200, dtype=np.int32), (1000, 1))
    terms = pa.StructArray.from_arrays(
        [as_lists(ids), as_lists(ids + 1.0)], ["ids", "weights"]
    )
    columns = {
        "fold": [0] * 1000,
        "target": [1] * 1000,
        "numeric": as_lists(np.ones((1000, 1))),
        "terms": terms,
    }
    sizes = [
        row.nbytes for row in sparse_network._build_blocks([pa.record_batch(columns)])
    ]
    assert sum(sizes) < 5 * ids.size and max(sizes) < 200_000


def test_large_training_set_is_not_cached_for_trees_and_network_concurrently(
    spark, monkeypatch
):
    active_formats = []
    snapshots = []
    tree_barrier = threading.Barrier(2, timeout=60)

    def fake_fit(cache_format):
        active_formats.append(cache_format)
        if cache_format == "bins":
            tree_barrier.wait()
        time.sleep(1)
        snapshots.append(set(active_formats))
        active_formats.remove(cache_format)
        return [[]]

    monkeypatch.setattr(sparse_trees, "fit", lambda *_: fake_fit("bins"))
    monkeypatch.setattr(sparse_network, "fit", lambda *_: fake_fit("values"))
    monkeypatch.setattr(training_sets, "HEAVY_ENTRIES_PER_CORE", 1)
    learners = {
        "tree": Learner("tree"),
        "network": Learner("network", {"layers": [2]}),
        "forest": Learner("forest"),
    }
    comparison.fit_all(
        make_large_training_set(make_feature_df(spark), monkeypatch), learners
    )
    assert list(map(len, snapshots)) == [1, 1, 1]
