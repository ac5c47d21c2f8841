"""Classifier features for DOM nodes: text and link density, attribute cues, depth, siblings and page position."""

from __future__ import annotations

import numpy as np

from vulnlake.llm.dom import CUE_BITS, KIND_IDS, DomForest

# Multipliers for a container's text score: a discount per boilerplate ancestor, and a bonus for article content.
BOILERPLATE_DISCOUNT, ARTICLE_BONUS = 0.01, 10.0


def _argmax_per_page(
    scores: np.ndarray, page_ids: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """For each node, return the index of the highest-scoring node on its page. Ties go to the first node."""
    return np.lexsort((-scores, page_ids))[roots][page_ids]


def node_features(forest: DomForest) -> np.ndarray:
    """Build a feature matrix with one row per node.

    Position features are relative to three reference nodes per page: the main block, whose own paragraphs contain
    the most text; the headline; and the content root, which is their lowest common ancestor (LCA).
    """
    node_ids = np.arange(len(forest.parents))
    roots = forest.roots
    kinds = forest.kinds
    ends = forest.ends
    page_ids = np.cumsum(forest.parents < 0) - 1
    parents = np.where(forest.parents < 0, node_ids, forest.parents)
    root = roots[page_ids]
    depth = forest.above(np.ones(len(node_ids)))

    def sum_children(values: np.ndarray | int) -> np.ndarray:
        return np.bincount(parents, values * (forest.parents >= 0), len(node_ids))

    def contains(targets: np.ndarray) -> np.ndarray:
        return (node_ids <= targets) & (targets < ends)

    def is_within(targets: np.ndarray) -> np.ndarray:
        return (targets <= node_ids) & (node_ids < ends[targets])

    chars, link_chars, tags = map(
        forest.below, (forest.chars, forest.link_chars, forest.tags)
    )
    text_runs = forest.below(kinds == KIND_IDS["text"])
    link_density = link_chars / np.maximum(chars, 1)
    is_boilerplate = forest.cues > CUE_BITS["content"]
    is_content = forest.cues == CUE_BITS["content"]
    is_headline = kinds == KIND_IDS["headline"]
    is_container = kinds >= KIND_IDS["box"]
    boilerplate_depth = forest.above(is_boilerplate)
    article_depth = forest.above(kinds == KIND_IDS["article"])

    is_candidate = is_container | (kinds == KIND_IDS["item"]) & (text_runs > 1)
    direct_chars = sum_children(
        (chars - link_chars) * (forest.below(is_candidate) == 0)
    )
    has_headline = (
        sum_children(is_headline | (sum_children(is_headline) > 0) & (text_runs <= 2))
        * (node_ids != root)
        > 0
    )
    bonus_count = np.minimum(forest.above(is_content), 1) + (
        has_headline | has_headline[parents]
    )
    text_score = (
        direct_chars
        * BOILERPLATE_DISCOUNT ** np.minimum(boilerplate_depth, 9)
        * ARTICLE_BONUS**bonus_count
    )
    main_block = _argmax_per_page(text_score * is_candidate, page_ids, roots)
    boilerplate_below_lca = forest.above(is_boilerplate & ~contains(main_block))
    lca_depth = forest.above(contains(main_block))
    headline = _argmax_per_page(
        np.where(is_headline & (node_ids < ends[main_block]), lca_depth, 0),
        page_ids,
        roots,
    )
    headline = np.where(is_headline[headline], headline, main_block)
    content_root = _argmax_per_page(
        depth * (contains(main_block) & contains(headline)), page_ids, roots
    )
    article = _argmax_per_page(
        depth * (contains(main_block) & (kinds == KIND_IDS["article"])), page_ids, roots
    )

    _, group_ids, group_sizes = np.unique(
        parents << 32 | forest.styles, return_inverse=True, return_counts=True
    )
    sibling_count = sum_children(1)[parents]
    same_style_count = group_sizes[group_ids]
    sibling_paragraphs = sum_children(kinds == KIND_IDS["paragraph"])[parents]
    char_offsets = np.cumsum(forest.chars) - forest.chars
    page_chars = np.maximum(chars[root], 1)
    markup_features = [
        forest.above((forest.cues & cue > 0) & ~contains(main_block))
        for cue in CUE_BITS.values()
    ]
    markup_features += [
        is_boilerplate,
        is_content,
        boilerplate_depth,
        boilerplate_below_lca,
        article_depth,
        kinds[parents],
    ]
    markup_features += [kinds == kind for kind in KIND_IDS.values()]
    density_features = [
        chars,
        text_runs,
        chars / (tags + 1),
        chars / np.maximum(text_runs, 1),
        chars / page_chars,
    ]
    density_features += [
        link_density,
        link_density[parents],
        link_density[content_root],
        forest.above(link_density > 0.5),
    ]
    depth_features = [
        depth,
        depth - lca_depth,
        depth[main_block] - lca_depth,
        forest.above(is_container & ~contains(main_block)),
    ]
    sibling_features = [
        sibling_count,
        chars[parents] / np.maximum(sibling_count, 1),
        chars / np.maximum(chars[parents], 1),
    ]
    sibling_features += [
        same_style_count,
        same_style_count[parents],
        sibling_paragraphs,
        sibling_paragraphs[parents],
    ]
    sibling_features += [
        forest.above((same_style_count > 1) & is_container & ~contains(main_block))
    ]
    position_features = [
        (char_offsets - char_offsets[root]) / page_chars,
        node_ids < headline,
        node_ids >= ends[main_block],
        contains(main_block),
        is_within(main_block),
    ]
    position_features += [
        contains(headline),
        is_within(headline),
        is_within(content_root),
        content_root == root,
        is_within(content_root) & (content_root != root),
    ]
    position_features += [
        is_within(article) & (article != root),
        article != root,
        depth[main_block] - depth[content_root],
    ]
    under_headline = forest.above(has_headline & contains(main_block)) > 0
    position_features += [
        is_headline[headline],
        under_headline,
        under_headline & (boilerplate_below_lca == 0),
        is_within(main_block) & (boilerplate_below_lca == 0),
    ]
    return np.array(
        [
            *markup_features,
            *density_features,
            *depth_features,
            *sibling_features,
            *position_features,
        ],
        np.float32,
    ).T
