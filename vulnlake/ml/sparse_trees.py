"""MLlib-compatible decision trees, random forests and gradient-boosted trees, trained without densifying the input.

MLlib caches four bytes per row and feature, or 20 kB for a short text with a 5,000-term vocabulary, and needs more
passes as the number of classes grows. Here one pass over the blocks from `binning` grows a level of all trees and folds.
Thresholds, impurities, stopping criteria, pruning and the boosting loss match MLlib, and the results are MLlib
models, except for forests with many classes. Random sampling is deterministic given the seed and the row keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Generator, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.ml import Model
from pyspark.ml import classification as mllib
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    concat,
    flatten,
    lit,
    struct,
    zip_with,
)

from vulnlake.functions.columns import create_literal_df
from vulnlake.ml.binning import BinnedBlock, Bins, binned
from vulnlake.ml.model_files import build_mllib_model, metadata
from vulnlake.ml.row_blocks import RowBlocks, TrainingSubset, run_fits_in_lockstep
from vulnlake.ml.sparse_forest import (
    MAX_DENSE_CLASSES,
    PROBABILITY_RESOLUTION,
    SparseForest,
)
from vulnlake.ml.tree_levels import (
    SplitDecision,
    TreeLevel,
    SplitRules,
    Splits,
    NodeStats,
    decide,
    predict_leaf_values,
    get_split_inputs,
)
from vulnlake.session import run_concurrently

# Supported MLlib parameters, followed by those that are accepted but do not affect the result.
SETTINGS = {
    "bootstrap",
    "featureSubsetStrategy",
    "maxBins",
    "maxDepth",
    "maxIter",
    "minInfoGain",
    "minInstancesPerNode",
    "minWeightFractionPerNode",
    "numTrees",
    "seed",
    "stepSize",
    "subsamplingRate",
    "cacheNodeIds",
    "checkpointInterval",
    "maxMemoryInMB",
}
# Multiples of this step sum exactly in floating point, so splits do not depend on the aggregation order.
_QUANTIZATION_STEP = 2.0**-26
_MAX_SAMPLE_COUNT = 20
_NODE_SCHEMA = pa.schema(
    {
        "treeID": pa.int32(),
        "id": pa.int32(),
        "prediction": pa.float64(),
        "impurity": pa.float64(),
        "gaps": pa.list_(pa.int32()),
        "sums": pa.list_(pa.float64()),
        "rawCount": pa.int64(),
        "gain": pa.float64(),
        "leftChild": pa.int32(),
        "rightChild": pa.int32(),
        "featureIndex": pa.int32(),
        "leftCategoriesOrThreshold": pa.list_(pa.float64()),
    }
)


@dataclass
class _Tree:
    is_regression: bool
    summaries: dict[int, NodeStats] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def prediction(self, node: int) -> float:
        stats = self.summaries[node]
        return float(
            stats.sums[0] / stats.weight
            if self.is_regression
            else stats.outputs[stats.sums.argmax()]
        )

    def prune(self) -> None:
        """Merge sibling leaves that have the same prediction."""
        for node in sorted(self.splits, reverse=True):
            left, right = 2 * node, 2 * node + 1
            if (
                left not in self.splits
                and right not in self.splits
                and self.prediction(left) == self.prediction(right)
            ):
                del (
                    self.splits[node],
                    self.gains[node],
                    self.summaries[left],
                    self.summaries[right],
                )

    def records(self, tree_id: int, bins: Bins) -> Iterator[dict[str, Any]]:
        """Yield the nodes as `_NODE_SCHEMA` rows, parents first. `gaps` counts the zeros before each value in `sums`."""
        ids = {node: index for index, node in enumerate(sorted(self.summaries))}
        for node, index in ids.items():
            stats = self.summaries[node]
            split = self.splits.get(node)
            yield {
                "treeID": tree_id,
                "id": index,
                "prediction": self.prediction(node),
                "impurity": stats.impurity,
                "gaps": (
                    [0, 0, 0]
                    if self.is_regression
                    else (np.diff(stats.outputs, prepend=-1) - 1).tolist()
                ),
                "sums": (
                    [stats.weight, *stats.sums, stats.squares]
                    if self.is_regression
                    else stats.sums
                ),
                "rawCount": stats.rows,
                "gain": self.gains.get(node, -1.0),
                "leftChild": ids.get(2 * node, -1),
                "rightChild": ids.get(2 * node + 1, -1),
                "featureIndex": split[0] if split else -1,
                "leftCategoriesOrThreshold": [bins.thresholds[split]] if split else [],
            }


def _inputs_per_node(strategy: str, width: int, trees: int) -> int:
    subset_sizes = {
        "all": width,
        "sqrt": math.sqrt(width),
        "log2": max(1, math.log2(width)),
        "onethird": width / 3,
    }
    subset_sizes["auto"] = subset_sizes["sqrt" if trees > 1 else "all"]
    if strategy.lower() in subset_sizes:
        return math.ceil(subset_sizes[strategy.lower()])
    return (
        min(int(strategy), width)
        if strategy.isdigit()
        else math.ceil(float(strategy) * width)
    )


def _draw_sample_counts(
    tree: int, block: BinnedBlock, seed: int, rate: float, bootstrap: bool
) -> np.ndarray:
    """Return how many times each row is sampled for a tree: Poisson with `bootstrap`, otherwise Bernoulli."""
    if rate == 1 and not bootstrap:
        return np.ones((1, len(block.targets)))
    uniform_draws = (
        hash_array(
            block.key_hashes ^ np.random.default_rng([seed, tree]).integers(1 << 63)
        )
        / 2.0**64
    )
    if not bootstrap:
        return (uniform_draws < rate).astype(float)[None]
    poisson_cdf = np.cumsum(
        [
            math.exp(-rate) * rate**k / math.factorial(k)
            for k in range(_MAX_SAMPLE_COUNT)
        ]
    )
    return np.searchsorted(poisson_cdf, uniform_draws).astype(float)[None]


@dataclass(frozen=True)
class _Residuals:
    """Regression targets for a boosting round: -1/+1 labels at first, then the negative gradient of the logistic loss.

    `problems` maps each tree of the round to its positive class and the splits and weighted outputs of the previous trees.
    """

    times_drawn: Callable[[int, BinnedBlock], np.ndarray]
    class_weights: np.ndarray
    problems: Mapping[int, tuple[int, list[tuple[Splits, dict[int, float]]]]]

    def __call__(self, tree: int, block: BinnedBlock) -> np.ndarray:
        (positive, previous_trees), (counts,) = self.problems[tree], self.times_drawn(
            tree, block
        )
        labels = np.where(block.targets == positive, 1.0, -1.0)
        margins = np.zeros(len(counts))
        for splits, outputs in previous_trees:
            margins += predict_leaf_values(splits, block, outputs.get)
        values = (
            2 * labels * (1 - np.tanh(labels * margins)) if previous_trees else labels
        )
        weights = counts * self.class_weights[block.targets]
        return (
            np.rint(
                np.array([counts, weights, weights * values, weights * values * values])
                / _QUANTIZATION_STEP
            )
            * _QUANTIZATION_STEP
        )


def _grow_trees(
    rules: SplitRules,
    depth: int,
    numbers: Sequence[int],
    statistics: Callable[..., np.ndarray],
    consulted: Collection[int] = (),
) -> Generator[TreeLevel, list[SplitDecision], list[_Tree]]:
    """Grow one tree per ID in `numbers` breadth-first, yielding each level and receiving its split decisions."""
    trees = {
        tree_id: _Tree(is_regression=rules.class_weights is None) for tree_id in numbers
    }
    open_nodes = {tree_id: [1] for tree_id in numbers}
    while open_nodes:
        level = TreeLevel(
            rules,
            statistics,
            {tree_id: trees[tree_id].splits for tree_id in open_nodes},
            open_nodes,
            consulted,
        )
        open_nodes = {}
        for tree_id, node, stats, split in (yield level):
            tree = trees[tree_id]
            tree.summaries[node] = stats
            if split and depth:
                tree.splits[node], tree.gains[node] = (
                    split.input,
                    split.bin,
                ), split.gain
                for child, child_stats in (
                    (2 * node, split.left),
                    (2 * node + 1, split.right),
                ):
                    tree.summaries[child] = child_stats
                    if (
                        child.bit_length() <= depth
                        and abs(child_stats.impurity) > np.finfo(float).eps
                    ):
                        open_nodes.setdefault(tree_id, []).append(child)
    for tree in trees.values():
        tree.prune()
    return list(trees.values())


def _boost_trees(
    grow: Callable[..., Generator],
    residuals: Callable[..., _Residuals],
    positives: Sequence[int],
    step_sizes: list[float],
) -> Generator[TreeLevel, list[SplitDecision], list[Sequence[_Tree]]]:
    """Grow one tree per positive class and boosting round. All classes share the same passes over the data."""
    rounds = []
    previous_trees = {positive: [] for positive in positives}
    for step_size in step_sizes:
        problems = dict(
            enumerate(previous_trees.items(), start=len(rounds) * len(positives))
        )
        split_features = get_split_inputs(
            splits
            for class_trees in previous_trees.values()
            for splits, _ in class_trees
        )
        rounds.append(
            (yield from grow(list(problems), residuals(problems), split_features))
        )
        for positive, tree in zip(positives, rounds[-1]):
            previous_trees[positive].append(
                (
                    tree.splits,
                    {
                        node: step_size * tree.prediction(node)
                        for node in tree.summaries
                    },
                )
            )
    return list(zip(*rounds))


def _build_node_table(
    spark: SparkSession, trees: Sequence[_Tree], bins: Bins, sums: int
) -> DataFrame:
    """Return (treeID, nodeData) rows in MLlib's saved model format, with `impurityStats` zero-padded to length `sums`."""
    records = [
        record
        for tree_id, tree in enumerate(trees)
        for record in tree.records(tree_id, bins)
    ]
    zero = lit(0.0)
    dense_sums = flatten(
        zip_with(
            "gaps",
            "sums",
            lambda gap, value: array_append(array_repeat(zero, gap), value),
        )
    )
    impurity_stats = F.slice(
        concat(dense_sums, array_repeat(zero, sums)), 1, sums
    ).alias("impurityStats")
    split = struct(
        "featureIndex", "leftCategoriesOrThreshold", lit(-1).alias("numCategories")
    ).alias("split")
    node = struct(
        "id",
        "prediction",
        "impurity",
        impurity_stats,
        "rawCount",
        "gain",
        "leftChild",
        "rightChild",
        split,
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, _NODE_SCHEMA)).select(
        "treeID", node.alias("nodeData")
    )


def _build_ensemble_model(
    nodes: DataFrame,
    model: type[Model],
    member: type[Model],
    weights: list[float],
    settings: Mapping,
    **sizes: int,
) -> Model:
    spark = nodes.sparkSession
    members = [
        {"_1": tree_id, "_2": metadata(spark, member, {}), "_3": weight}
        for tree_id, weight in enumerate(weights)
    ]
    trees_metadata_df = create_literal_df(
        spark, members, "_1 int, _2 string, _3 double"
    )
    model_metadata = metadata(spark, model, settings, numTrees=len(weights), **sizes)
    return build_mllib_model(
        spark, model, model_metadata, data=nodes, treesMetadata=trees_metadata_df
    )


def _build_sparse_forest(trees: Sequence[_Tree], bins: Bins) -> SparseForest:
    roots, nodes = [], []
    for tree in trees:
        roots.append(len(nodes))
        ids = {
            node: index
            for index, node in enumerate(sorted(tree.summaries), start=len(nodes))
        }
        for node, index in ids.items():
            stats = tree.summaries[node]
            split = tree.splits.get(node)
            if split:
                nodes.append(
                    (
                        split[0],
                        bins.thresholds[split],
                        ids[2 * node],
                        stats.outputs[:0],
                        [],
                    )
                )
            else:
                nodes.append(
                    (0, np.inf, index, stats.outputs, stats.sums / stats.weight)
                )
    *split_fields, classes, probs = zip(*nodes)
    offsets = np.cumsum([0, *map(len, classes)])
    probs = (
        np.rint(np.concatenate(probs) / PROBABILITY_RESOLUTION) * PROBABILITY_RESOLUTION
    )
    return SparseForest(
        np.array(roots),
        *map(np.array, split_fields),
        offsets,
        np.concatenate(classes),
        probs,
    )


def _steps(settings: Mapping[str, Any]) -> list[float]:
    return [1.0] + [settings["stepSize"]] * (settings["maxIter"] - 1)


def _build_models(
    kind: str,
    settings: Mapping[str, Any],
    source: RowBlocks,
    classes: int,
    grown: list,
    bins: Bins,
) -> list[Model | SparseForest]:
    """Build models from the trees returned by `_grow_trees` or `_boost_trees`."""
    spark = source.rows.sparkSession
    is_boosted = kind == "boosting"
    if kind == "forest" and classes > MAX_DENSE_CLASSES:
        return [_build_sparse_forest(grown, bins)]
    ensembles = grown if is_boosted else [grown]
    node_dfs = [
        _build_node_table(spark, trees, bins, 3 if is_boosted else classes)
        for trees in ensembles
    ]
    settings = {**settings, "impurity": "variance" if is_boosted else "gini"}
    if is_boosted:
        model_types = (mllib.GBTClassificationModel, DecisionTreeRegressionModel)
        step_sizes = _steps(settings)
        builders = [
            partial(
                _build_ensemble_model,
                df,
                *model_types,
                step_sizes,
                settings,
                numFeatures=source.width,
            )
            for df in node_dfs
        ]
        return run_concurrently(spark, *builders)
    tree_type = mllib.DecisionTreeClassificationModel
    sizes = {"numFeatures": source.width, "numClasses": classes}
    if kind == "tree":
        return [
            build_mllib_model(
                spark,
                tree_type,
                metadata(spark, tree_type, settings, **sizes),
                data=node_dfs[0].select("nodeData.*"),
            )
        ]
    return [
        _build_ensemble_model(
            node_dfs[0],
            mllib.RandomForestClassificationModel,
            tree_type,
            [1.0] * len(grown),
            settings,
            **sizes,
        )
    ]


def fit(
    kind: str,
    settings: Mapping[str, Any],
    source: RowBlocks,
    subsets: Sequence[TrainingSubset],
) -> list[list[Model | SparseForest]]:
    """Fit a 'tree', 'forest' or 'boosting' model per subset. Multiclass boosting gives one model per class (one-vs-rest)."""
    spark = source.rows.sparkSession
    num_classes = len(subsets[0].class_rows)
    seed = settings["seed"] % (1 << 64)
    num_trees = settings.get("numTrees", 1)
    is_boosted = kind == "boosting"
    rate = settings.get("subsamplingRate", 1.0)
    bootstrap = settings.get("bootstrap", False)
    sampler = partial(_draw_sample_counts, seed=seed, rate=rate, bootstrap=bootstrap)

    def create_fit(
        subset: TrainingSubset, bin_map: np.ndarray, default_bins: np.ndarray
    ) -> Generator[TreeLevel, list[SplitDecision], list]:
        weights = np.array(subset.class_weights)
        rules = SplitRules(
            seed=seed,
            held_out=subset.held_out,
            own_bins=spark.sparkContext.broadcast(bin_map),
            usual_bins=bin_map[np.arange(source.width), default_bins],
            bins=settings["maxBins"],
            inputs_per_node=_inputs_per_node(
                settings.get("featureSubsetStrategy", "all"), source.width, num_trees
            ),
            min_rows=settings["minInstancesPerNode"],
            min_weight=settings["minWeightFractionPerNode"]
            * (weights @ subset.class_rows),
            min_gain=settings["minInfoGain"],
            class_weights=None if is_boosted else weights,
        )
        grow = partial(_grow_trees, rules, settings["maxDepth"])
        if not is_boosted:
            return grow(range(num_trees), sampler)
        positives = range(num_classes) if num_classes > 2 else [1]
        return _boost_trees(
            grow, partial(_Residuals, sampler, weights), positives, _steps(settings)
        )

    build_blocks = partial(binned, source, settings["maxBins"], subsets)
    with source.cached((settings["maxBins"], *subsets), build_blocks) as (
        blocks,
        (shared_bins, subset_bins),
    ):
        fits = [
            create_fit(subset, bins.around(shared_bins), shared_bins.usual)
            for subset, bins in zip(subsets, subset_bins)
        ]
        grown = run_fits_in_lockstep(fits, partial(decide, blocks))
    return run_concurrently(
        spark,
        *(
            partial(_build_models, kind, settings, source, num_classes, *args)
            for args in zip(grown, subset_bins)
        ),
    )
