"""Tests for exact and near-duplicate detection against SQL and brute-force reference implementations."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, kept, random_text
from tests.support import assert_same_rows, get_query_plan
from vulnlake.llm import jobs, shingle_cells
from vulnlake.llm.count_tree import CountTree, build_count_vectors
from vulnlake.llm.exact_duplicates import drop_duplicates, find_duplicate_groups
from vulnlake.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    similar_pairs,
)

LONG_TEXT = random_text(0, 50_000)
DUPLICATE_DOCS = [
    *(
        (9, "a  b"),
        (4, "a\t\r\nb"),
        (4, "a\t\r\nb"),
        (None, "a b"),
        (5, " a b"),
        (6, "a\xa0b"),
        (9, "other"),
    ),
    *(
        (7, None),
        (8, ""),
        (None, "nameless"),
        (None, "nameless"),
        (1, LONG_TEXT + "x"),
        (2, LONG_TEXT + "y"),
        (3, LONG_TEXT + "x"),
    ),
]


@pytest.mark.parametrize("job", [jobs.exact_dedup, jobs.jaccard_join])
def test_job_matches_reference_sql(supplied, job):
    assert_same_rows(supplied.rows(job), supplied.specified_rows(job.__name__))


def test_exact_dedup_keeps_one_row_per_group_and_hashes_only_candidates(spark):
    groups_df = find_duplicate_groups(documents(spark, DUPLICATE_DOCS))
    rows = groups_df.collect()
    assert Counter(tuple(row[:4]) for row in rows) == Counter(
        [
            *(
                (9, 4, 4, False),
                (4, 4, 4, True),
                (4, 4, 4, False),
                (None, 4, 4, False),
                (5, 5, 1, True),
            ),
            *(
                (6, 6, 1, True),
                (9, 9, 1, True),
                (7, 7, 2, True),
                (8, 7, 2, False),
                (None, None, 2, True),
            ),
            *(
                (None, None, 2, False),
                (1, 1, 2, True),
                (2, 2, 1, True),
                (3, 1, 2, False),
            ),
        ]
    )
    digests = {row.doc_id: row.text_sha256 for row in rows}
    assert (
        digests[4] == hashlib.sha256(b"a b").hexdigest()
        and digests[2]
        and digests[5] is digests[6] is None
    )
    assert not re.search("EvalPython|InArrow|InPandas", get_query_plan(groups_df))


def test_drop_duplicates_preserves_all_columns(spark):
    expected = [DUPLICATE_DOCS[i] for i in (1, 4, 5, 6, 7, 9, 11, 12)]
    assert kept(drop_duplicates(documents(spark, DUPLICATE_DOCS))) == sorted(
        expected, key=repr
    )


def shingles(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_components(texts):
    shingle_sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 75 * len(left | right):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, labels.count(label))
        for doc_id, label in enumerate(labels)
    ]


def make_adversarial_corpus():
    """Build a corpus of hard cases for near-duplicate detection.

    Includes a dense cluster near the similarity threshold, a transitive chain, shared boilerplate, exact duplicates,
    and pairs with a Jaccard similarity exactly at and just below 0.75.
    """
    rng = random.Random(1)
    base_words = random_text(1, 100).split()
    chain_words = random_text(2, 400).split()
    cluster = [
        " ".join(
            f"w{rng.randrange(4)}" if rng.random() < 0.035 else word
            for word in base_words
        )
        for _ in range(150)
    ]
    chain = [" ".join(chain_words[start : start + 64]) for start in range(0, 330, 8)]
    boilerplate = [
        f"{random_text(3, 60)} {random_text(100 + i, i % 30)}" for i in range(60)
    ]
    boundary_cases = [
        " ".join(random_text(seed, size).split())
        for seed, size in ((4, 16), (4, 13), (5, 105), (5, 79))
    ]
    texts = [
        *cluster,
        *chain,
        *boilerplate,
        *boundary_cases,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\nB ",
        "a b c",
        "É",
        "é",
        LONG_TEXT,
    ]
    texts += [f"{LONG_TEXT} end", *[random_text(6, 40)] * 150]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("tile_load", "common_from"), [(1_000_000, 512), (8_000, 20)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, tile_load, common_from
):
    monkeypatch.setattr(shingle_cells, "COMMON_FROM", common_from)
    texts = make_adversarial_corpus()
    actual = find_near_duplicate_groups(
        documents(spark, texts), tile_load=tile_load
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_components(texts)


def test_equivalence_classes_and_pairs_match_brute_force(spark):
    texts = make_adversarial_corpus()
    shingle_sets = list(map(shingles, texts))
    degrees = Counter()
    expected = set()
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 4 * overlap >= 3 * (union := len(left) + len(right) - overlap):
            degrees.update((i, j))
            expected.add((*sorted((class_ids[i], class_ids[j])), overlap / union))
    result_dfs = similar_pairs(documents(spark, texts), tile_load=8_000)
    members, pairs = (sorted(map(tuple, df.collect())) for df in result_dfs)
    assert members == [
        (doc_id, class_id, class_ids.count(class_id), degrees[doc_id])
        for doc_id, class_id in enumerate(class_ids)
    ]
    assert pairs == sorted(pair for pair in expected if pair[0] != pair[1])
    assert min(similarity for *_, similarity in pairs) == 0.75


def test_similar_pairs_orders_null_ids_last(spark):
    shorter = random_text(4, 13)
    longer = random_text(4, 16)
    members, pairs = similar_pairs(
        documents(spark, [(None, shorter), (3, longer), (3, longer), (4, None)])
    )
    assert Counter(map(tuple, members.collect())) == {
        (None, None, 1, 2): 1,
        (3, 3, 2, 2): 2,
        (4, 4, 1, 0): 1,
    }
    assert pairs.collect() == [(3, None, 0.75)]


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_blank_texts(spark):
    text_a = random_text(7, 80)
    text_b = random_text(8, 80)
    expected = [
        (2, text_a),
        (None, text_b),
        (3, random_text(9, 80)),
        (5, None),
        (6, ""),
        (6, ""),
    ]
    duplicates = [
        (2, text_a),
        (3, f"{text_a} more"),
        (None, text_a.upper()),
        (None, text_b),
    ]
    assert kept(
        drop_near_duplicates(documents(spark, duplicates + expected))
    ) == sorted(expected, key=repr)


def test_count_tree_returns_exactly_the_vectors_whose_upper_bound_meets_threshold():
    rng = np.random.default_rng(0)
    hash_sets = [
        np.unique(rng.integers(0, 60, size) * 7919).astype(np.uint64)
        for size in rng.integers(1, 200, 700)
    ]
    vectors = build_count_vectors(hash_sets).astype(np.int64)
    tree = CountTree(build_count_vectors(hash_sets))
    sizes = vectors.sum(axis=1)
    assert len(tree.levels) == 2
    for query in range(0, 700, 7):
        overlap = np.minimum(vectors, vectors[query]).sum(axis=1)
        expected = np.flatnonzero(4 * overlap >= 3 * (sizes + sizes[query] - overlap))
        assert (
            sorted(tree.search(query, Fraction(3, 4), np.ones(700, bool)))
            == expected.tolist()
        )
