"""Tests for the peak memory usage of computations inside tasks, using the largest batches a task receives."""

import tracemalloc
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unwrap_udt

from vulnlake.functions.batches import as_lists
from vulnlake.ml.binning import Bins
from vulnlake.ml.tfidf import CHAR_NGRAMS_IN_WORDS, Vocabulary
from vulnlake.ml.training_sets import ModelInputs


def measure_peak_memory(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_term_weighting_peak_memory_is_close_to_output_size(spark, monkeypatch):
    terms = list(map("".join, product(ascii_lowercase, repeat=2)))
    udf_funcs = []
    arrow_udf = F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda return_type: lambda func: udf_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    Vocabulary(CHAR_NGRAMS_IN_WORDS, terms, [2] * len(terms), 10).term_rows(
        spark.range(1).toDF("key"), "key", lit("")
    )
    char_codes = np.random.default_rng(0).integers(
        ord("a"), ord("z") + 1, (10_000, 300), np.uint8
    )
    entries, peak_bytes = measure_peak_memory(
        *udf_funcs, pa.array([text.tobytes().decode() for text in char_codes])
    )
    assert entries.flatten().field("tf").sum().as_py() == 10_000 * 299
    assert peak_bytes < 1.5 * entries.nbytes


def test_rows_with_term_weights_use_small_arrow_batches(spark):
    terms_expr = "named_struct('ids', sequence(0, 499), 'weights', array_repeat(double(id + 1), 500)) AS terms"
    df = (
        spark.newSession()
        .range(4000, numPartitions=1)
        .selectExpr("array(1D) AS numeric", terms_expr)
    )

    def get_batch_sizes(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})
            for batch in batches
        )

    vectors_df = ModelInputs(1, 5000).assemble(df).select(unwrap_udt("features"))
    batch_sizes = vectors_df.mapInArrow(
        get_batch_sizes, "rows bigint, bytes bigint"
    ).collect()
    assert (
        sum(batch.rows for batch in batch_sizes) == 4000
        and max(batch.bytes for batch in batch_sizes) < 5e6
    )


def test_bin_threshold_peak_memory_is_close_to_sample_size():
    rng = np.random.default_rng(0)
    ids = (np.arange(0, 5000, 10) + rng.integers(0, 10, (10_000, 500))).astype(np.int32)
    terms = pa.StructArray.from_arrays(
        [as_lists(ids), as_lists(rng.random(ids.shape))], ["ids", "weights"]
    )
    flags = np.arange(10_000) % 2
    sample = pa.record_batch(
        {
            "target": flags,
            "numeric": as_lists(flags[:, None].astype(float)),
            "terms": terms,
        }
    )
    bins, peak_bytes = measure_peak_memory(
        Bins.of_sample, [sample], [1.0, 1.0], 1, 5001, 16
    )
    assert (
        bins.thresholds[0, :2].tolist() == [0.5, np.inf]
        and np.isfinite(bins.thresholds[1:, :15]).all()
    )
    assert peak_bytes < 1.3 * sample.nbytes
