"""Main-text extraction from web pages: boosted trees score each DOM node, then the best-scoring subtree is selected."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vulnlake.errors import InputError
from vulnlake.functions.batches import as_lists, to_matrix
from vulnlake.llm.batches import (
    to_python_objects,
    make_block_udf,
    blocks,
    sanitise_text,
)
from vulnlake.llm.dom import KIND_IDS, DomForest
from vulnlake.llm.dom_features import node_features
from vulnlake.llm.learning import BoostedTrees, bounded_sample
from vulnlake.session import checkpoint_to_shared_dir

MAX_NODES, TREES, DEPTH = 80_000, 90, 5
# Smooth labels away from 0 and 1 so that easy nodes keep their weight and a few ambiguous ones cannot dominate.
LABEL_SMOOTHING = 0.03
PAGE_BLOCK_BYTES = 1 << 20


def select_optimal_nodes(parents: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises the sum of margins, where selecting a node requires selecting its parent."""
    gains = margins.tolist()
    parents = parents.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] >= 0:
            gains[parents[node]] += gains[node]
    selected: list[bool] = []
    for gain, parent in zip(gains, parents):
        selected.append(gain > 0 and (parent < 0 or selected[parent]))
    return np.array(selected, bool)


def _is_scored_node(forest: DomForest) -> np.ndarray:
    """Return a mask of nodes to score. Single-child nodes are skipped, as they would double-count the child's score."""
    return np.bincount(forest.parents + 1, minlength=len(forest.parents) + 1)[1:] != 1


def _extract_labelled_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in (
        block for batch in batches for block in blocks(batch["html"], PAGE_BLOCK_BYTES)
    ):
        forest = DomForest.of(to_python_objects(block))
        has_main_text = forest.below(forest.marks * forest.chars) > 0
        is_scored = _is_scored_node(forest)
        yield pa.record_batch(
            {
                "features": as_lists(node_features(forest)[is_scored]),
                "label": has_main_text[is_scored],
            }
        )


@dataclass(frozen=True)
class MainTextModel:
    """Boosted trees that predict the log odds that a node's subtree contains main text."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls, pages: DataFrame, html_column: str = "html", max_nodes: int = MAX_NODES
    ) -> MainTextModel:
        """Train on up to `max_nodes` hash-sampled nodes from pages whose main text is marked `data-main="1"`."""
        html_df = checkpoint_to_shared_dir(
            pages.select(sanitise_text(html_column).alias("html"))
        )
        nodes_df = checkpoint_to_shared_dir(
            html_df.mapInArrow(
                _extract_labelled_nodes, "features array<float>, label boolean"
            )
        )
        sample = bounded_sample(nodes_df, max_nodes, "features", "label").toArrow()
        if not len(sample):
            raise InputError("There are no annotated pages to learn from.")
        targets = np.where(
            sample["label"].to_numpy(), 1 - LABEL_SMOOTHING, LABEL_SMOOTHING
        )
        return cls(
            BoostedTrees.fit(to_matrix(sample["features"]), targets, TREES, DEPTH)
        )

    def _main_texts(self, pages: pa.Array) -> pa.Array:
        forest = DomForest.of(to_python_objects(pages))
        is_scored = _is_scored_node(forest)
        margins = np.zeros(len(is_scored))
        margins[is_scored] = self.trees.margins(node_features(forest)[is_scored])
        is_selected = select_optimal_nodes(forest.parents, margins)
        text_nodes = np.flatnonzero(is_selected & (forest.kinds == KIND_IDS["text"]))
        texts = [forest.texts[node] for node in text_nodes.tolist()]
        offsets = [*np.searchsorted(text_nodes, forest.roots), len(text_nodes)]
        return pa.array(
            [b"\n".join(texts[start:end]) for start, end in pairwise(offsets)],
            pa.string(),
        )

    def extract(self, html: Column | str) -> Column:
        """Extract a page's headline and article, one block per line, without boilerplate (menus, ads, comments, etc.).

        Character references are decoded, and whitespace within a block is collapsed to a single space. Pages of any
        length and depth are parsed in full, including malformed markup. Returns an empty string for a null page or
        one without an article. Each page is processed independently, with no shuffle.
        """
        return make_block_udf(lambda: self._main_texts, "string", PAGE_BLOCK_BYTES)(
            sanitise_text(html)
        )
