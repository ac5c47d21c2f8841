"""Prepare featurised rows for MLlib by indexing labels and assembling feature vectors.

Featurised rows have `numeric`, an array of scaled features, and optionally `terms`, a sparse TF-IDF vector
with its `width` in the column metadata. Training rows also have `label` and, for cross-validation, `fold`.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    arrow_udf,
    col,
    element_at,
    lit,
)
from pyspark.sql.types import StructType

from vulnlake.errors import InputError
from vulnlake.functions.batches import CooMatrix, to_matrix, to_mllib_vectors
from vulnlake.functions.columns import any_of, complex_literal
from vulnlake.ml.row_blocks import RowBlocks
from vulnlake.session import checkpoint_to_shared_dir, use_small_arrow_batches

MAX_CLASSES_TIMES_FOLDS = 250_000
# MLlib's trees and networks store features densely, so partitions are capped by value count as well as row count.
MAX_ROWS_PER_TASK = 200_000
MAX_VALUES_PER_TASK = 12_000_000
TASKS_CONFIG_KEY = "spark.vulnlake.training.tasks"
# When there are term features and rows * features exceeds this, trees and networks train on sparse blocks instead.
MAX_DENSE_VALUES = 50_000_000
# Below this row count, task startup takes longer than the pass over the blocks.
MIN_ROWS_PER_TASK = 25_000
# An entry is a numeric feature or a non-zero term weight. A set with more entries per core is flagged `is_heavy`.
HEAVY_ENTRIES_PER_CORE = 8_000_000
# Partitions are cached and fetched by other executors whole, and with long texts a row limit does not bound their size.
MAX_ENTRIES_PER_TASK = 16_000_000
# Sentinel fold ID that matches no rows, so nothing is held out.
NO_FOLD = -1


def checkpoint_deterministically(
    rows: DataFrame, keys: Sequence[str], count: int, width: int = 1
) -> DataFrame:
    """Checkpoint `count` rows of `width` features, with partitioning and row order determined only by the keys.

    MLlib draws random numbers per partition, so this makes fits reproducible. It also runs a job per
    iteration, so small datasets get few partitions, unless `TASKS_CONFIG_KEY` is set in the session config.
    """
    num_partitions = max(
        2,
        math.isqrt(count) // 50,
        count // MAX_ROWS_PER_TASK,
        count * width // MAX_VALUES_PER_TASK,
    )
    num_partitions = int(
        rows.sparkSession.conf.get(TASKS_CONFIG_KEY, str(num_partitions))
    )
    return checkpoint_to_shared_dir(
        rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )


def _with_size_metadata(vector: Column, name: str, size: int) -> Column:
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})


def to_sized_vector(values: Column, name: str, size: int) -> Column:
    """Convert an array to a vector column with size metadata, so MLlib does not run a job to infer the size."""
    return _with_size_metadata(array_to_vector(values), name, size)


def nominal(index: Column, name: str, values: int) -> Column:
    """Convert a zero-based index to a categorical column with its cardinality in the metadata."""
    return index.cast("double").alias(
        name, metadata={"ml_attr": {"type": "nominal", "num_vals": values}}
    )


@dataclass(frozen=True)
class Classes:
    """A model's sorted class labels. Probability arrays use the same order."""

    labels: list[Any]
    data_type: str

    def as_array(self) -> Column:
        return complex_literal(self.labels, f"array<{self.data_type}>")

    def index_of(self, label: Column) -> Column:
        return (array_position(self.as_array(), label) - 1).cast("int")

    def probability_of(self, label: Any, probabilities: Column) -> Column:
        """Return the probability of `label`, or 0 if it was not seen in training."""
        return (
            probabilities[self.labels.index(label)]
            if label in self.labels
            else lit(0.0)
        )

    def most_probable(self, probabilities: Column) -> Column:
        """Return the label with the highest probability, taking the first on a tie."""
        return element_at(
            self.as_array(),
            array_position(probabilities, array_max(probabilities)).cast("int"),
        )

    def labelled(self, probabilities: Column) -> Column:
        """Return the probabilities as an array of (label, p) structs."""
        return arrays_zip(self.as_array().alias("label"), probabilities.alias("p"))


@dataclass(frozen=True)
class ModelInputs:
    """Layout of the feature vector: all `numeric` features, followed by the weights of all vocabulary `terms`."""

    numeric: int
    terms: int

    @property
    def size(self) -> int:
        return self.numeric + self.terms

    def assemble(self, rows: DataFrame) -> DataFrame:
        """Replace the feature columns with a single `features` vector."""
        width = self.terms
        if not width:
            return rows.select(
                "*", to_sized_vector(col("numeric"), "features", self.size)
            ).drop("numeric", "terms")

        @arrow_udf(VectorUDT())
        def as_vector(terms: pa.Array) -> pa.Array:
            return to_mllib_vectors(terms, width)

        return self._with_features(rows, as_vector("terms")).drop("numeric", "terms")

    def assemble_beside(
        self, rows: DataFrame, selected_terms: np.ndarray | None
    ) -> DataFrame:
        """Add `features` with only the `selected_terms`, and keep the feature columns for another model."""
        width = self.terms

        # Pass the term weights through the UDF so that Spark still computes them in the same Python round trip.
        @arrow_udf(
            StructType()
            .add("vector", VectorUDT())
            .add("terms", rows.schema["terms"].dataType)
        )
        def with_vector(terms: pa.Array) -> pa.Array:
            vector = to_mllib_vectors(
                CooMatrix.from_arrow(terms).only(selected_terms).to_arrow(), width
            )
            return pa.StructArray.from_arrays([vector, terms], ["vector", "terms"])

        vectorised_df = rows.withColumn("terms", with_vector("terms"))
        return self._with_features(vectorised_df, col("terms.vector")).withColumn(
            "terms", col("terms.terms")
        )

    def _with_features(self, rows: DataFrame, terms: Column) -> DataFrame:
        use_small_arrow_batches(rows.sparkSession)
        numeric = to_sized_vector(col("numeric"), "_numeric", self.numeric)
        input_df = rows.select(
            "*", numeric, _with_size_metadata(terms, "_terms", self.terms)
        )
        assembled_df = VectorAssembler(
            inputCols=["_numeric", "_terms"], outputCol="_joined"
        ).transform(input_df)
        return assembled_df.select(
            *rows.columns, _with_size_metadata(col("_joined"), "features", self.size)
        )

    def stored_features(self, selected_terms: np.ndarray | None = None) -> Column:
        """Build the `features` column from precomputed term weights, including only the `selected_terms`."""
        size = self.size

        @arrow_udf(VectorUDT())
        def assemble_vector(numeric: pa.Array, terms: pa.Array) -> pa.Array:
            return to_mllib_vectors(
                CooMatrix.from_arrow(terms)
                .only(selected_terms)
                .after(to_matrix(numeric))
                .to_arrow(),
                size,
            )

        return _with_size_metadata(
            assemble_vector("numeric", "terms"), "features", size
        )

    def assemble_stored(
        self, rows: DataFrame, selected_terms: np.ndarray | None = None
    ) -> DataFrame:
        """Like `assemble`, but for precomputed features, and much cheaper than `VectorAssembler`.

        Rows that are featurised in the same stage would need a second Python round trip for this.
        """
        if not self.terms:
            return self.assemble(rows)
        use_small_arrow_batches(rows.sparkSession)
        return rows.select("*", self.stored_features(selected_terms)).drop(
            "numeric", "terms"
        )


@dataclass(frozen=True)
class TrainingSet:
    """Rows with `features` and the class index `target`, shared by all estimators that are fitted on them.

    A set that is too large to store densely also has `blocks`, shared across folds.
    Its `held_out` rows keep their feature columns, since the models evaluated on them may need only a few terms.
    `is_heavy` means that executors should not cache several representations of it at once.
    Smaller sets have `all_folds` instead, the checkpoint that backs both `rows` and `held_out`.
    """

    rows: DataFrame
    held_out: DataFrame
    inputs: ModelInputs
    classes: Classes
    class_rows: list[int]
    held_out_fold: int
    blocks: RowBlocks | None = None
    is_heavy: bool = False
    all_folds: DataFrame | None = None

    @property
    def can_be_learned(self) -> bool:
        return self.inputs.size > 0 and sum(count > 0 for count in self.class_rows) > 1

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> TrainingSet:
        """Build a training set from all rows, with nothing held out."""
        return build_training_sets(rows.withColumn("fold", lit(0)), keys, [NO_FOLD])[0]


def _choose_task_count(rows: int, entries: int, cores: int) -> int:
    """Choose the task count for a large set: a multiple of the core count, or fewer if tasks would be too short."""
    min_tasks = max(rows / MAX_ROWS_PER_TASK, entries / MAX_ENTRIES_PER_TASK)
    max_useful_tasks = max(
        min_tasks, rows / MIN_ROWS_PER_TASK, entries / HEAVY_ENTRIES_PER_CORE
    )
    return min(cores * math.ceil(min_tasks / cores), math.ceil(max_useful_tasks))


def build_training_sets(
    rows: DataFrame, keys: Sequence[str], held_out: Sequence[int]
) -> list[TrainingSet]:
    """Build one training set per held-out fold.

    Small sets share one checkpoint of assembled vectors. Large ones read the input directly, without a shuffle or a copy.
    """
    row_entries = (
        F.size("numeric") + F.size("terms.ids") if "terms" in rows.columns else lit(0)
    )
    class_stats_df = rows.groupBy("fold", "label").agg(
        F.count("*").alias("rows"), F.sum(row_entries).alias("entries")
    )
    class_stats = class_stats_df.take(MAX_CLASSES_TIMES_FOLDS + 1)
    if not class_stats:
        raise InputError("There are no labelled rows to train on.")
    if len(class_stats) > MAX_CLASSES_TIMES_FOLDS:
        raise InputError(
            f"The labels are too many to be classes: over {MAX_CLASSES_TIMES_FOLDS} in all folds."
        )
    classes = Classes(
        sorted({stat.label for stat in class_stats}),
        rows.schema["label"].dataType.simpleString(),
    )
    num_terms = rows.schema["terms"].metadata["width"] if "terms" in rows.columns else 0
    inputs = ModelInputs(rows.select(F.size("numeric")).first()[0], num_terms)
    indexed_df = rows.withColumn("target", classes.index_of(col("label")))
    num_rows = sum(stat.rows for stat in class_stats)
    is_large = inputs.terms > 0 and num_rows * inputs.size > MAX_DENSE_VALUES
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_entries = sum(stat.entries for stat in class_stats)
    is_heavy = is_large and num_entries > cores * HEAVY_ENTRIES_PER_CORE
    if is_large:
        num_partitions = _choose_task_count(num_rows, num_entries, cores)
        indexed_df = indexed_df.coalesce(
            int(rows.sparkSession.conf.get(TASKS_CONFIG_KEY, str(num_partitions)))
        )
    columns = list(dict.fromkeys([*keys, "fold", "label", "target", "features"]))
    shared_df = (
        indexed_df
        if is_large
        else checkpoint_deterministically(
            inputs.assemble(indexed_df).select(columns), keys, num_rows, inputs.size
        )
    )
    is_training_row = any_of(col("fold") != fold for fold in held_out)
    blocks = (
        RowBlocks(shared_df.filter(is_training_row), keys, inputs.numeric, inputs.terms)
        if is_large
        else None
    )

    def hold_out_fold(fold: int) -> TrainingSet:
        label_counts = Counter()
        is_held_out = col("fold") == fold
        for stat in class_stats:
            label_counts[stat.label] += stat.rows if stat.fold != fold else 0
        class_rows = [label_counts[label] for label in classes.labels]
        train_df = shared_df.filter(~is_held_out)
        if is_large:
            train_df = inputs.assemble_stored(train_df).select(columns)
        splits = train_df, shared_df.filter(is_held_out)
        return TrainingSet(
            *splits,
            inputs,
            classes,
            class_rows,
            fold,
            blocks,
            is_heavy,
            None if is_large else shared_df,
        )

    return list(map(hold_out_fold, held_out))
