"""Tests for benchmark decontamination, using brute-force edit distances and injected passages."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, documents, kept, random_text
from vulnlake.errors import InputError
from vulnlake.llm import jobs, qgram_filter
from vulnlake.llm.decontamination import drop_contaminated, find_leaks
from vulnlake.llm.qgram_filter import PassageIndex, MatchTolerance

ITEM = random_text(1, 60)
SHORT_ITEM = "wie viele füße hat ein tausendfüßler wirklich"
BENCHMARK_ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (None, f"¿{SHORT_ITEM}?"),
    (3, None),
    (4, "yes"),
]
BENCHMARK_ITEMS += [(item_id, random_text(item_id, 50)) for item_id in range(5, 9)]


def min_edit_distance(window, text):
    costs = np.zeros(len(text) + 1, int)
    offsets = np.arange(len(text) + 1)
    text_chars = np.array(list(text), str)
    for char in window:
        costs = np.minimum(costs + 1, np.append(99, costs[:-1] + (text_chars != char)))
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


@pytest.mark.parametrize("hits_at_once", [30, 500_000])
def test_qgram_filter_finds_all_windows_within_max_edit_distance(
    monkeypatch, hits_at_once
):
    monkeypatch.setattr(qgram_filter, "HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)
    tolerance = MatchTolerance(window=24, error_rate=0.13, q=4, min_chars=12)
    items = ["".join(rng.choices("abcé", k=size)) for size in (12, 17, 24, 30, 45)] + [
        "ab" * 15
    ]

    def apply_random_edits(text):
        return "".join(
            rng.choice(["", "a", f"{char}c"]) if rng.random() < 0.12 else char
            for char in text
        )

    texts = [
        apply_random_edits(
            "".join(rng.choices(items, k=rng.randint(0, 2)))[rng.randrange(6) :]
        )
        for _ in range(100)
    ]
    expected = []
    for row_idx, text in enumerate(texts):
        for item_id, item in enumerate(items):
            width = min(len(item), 24)
            edits = {
                start: min_edit_distance(item[start : start + width], text)
                for start in range(len(item) - width + 1)
            }
            if covered := {
                start + offset
                for start in edits
                if edits[start] <= int(0.13 * width)
                for offset in range(width)
            }:
                expected.append(
                    (row_idx, item_id, min(edits.values()), len(covered) / len(item))
                )
    actual = PassageIndex(pa.array(range(6)), pa.array(items), tolerance)(
        pa.array(texts)
    ).to_pylist()
    assert [
        (row_idx, *list(leak.values())[:3])
        for row_idx, leaks in enumerate(actual)
        for leak in leaks
    ] == expected
    assert {edits for _, _, edits, _ in expected} == {0, 1, 2, 3}


@pytest.mark.parametrize("shard_chars", [900, 100_000])
def test_finds_injected_passages_and_their_offsets(spark, shard_chars):
    prefix = "Ünrelated words: "
    long_text = random_text(20, 200_000)
    edited = f"{ITEM[90:140]}xx{ITEM[143:200]}"
    contaminated = [
        prefix + ITEM,
        ITEM.upper().replace(" ", "!!\n"),
        edited,
        f"{long_text} {SHORT_ITEM}",
    ]
    docs = documents(
        spark, [*contaminated, ITEM[:60], ITEM[60:120], "yes", *EDGE_CASE_TEXTS]
    )
    leaks_df = find_leaks(
        docs,
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"),
        shard_chars=shard_chars,
    )
    leaks_by_doc = {
        doc_id: leaks
        for doc_id, leaks in leaks_df.select("row.doc_id", "leaks").collect()
        if leaks
    }
    item_ids_by_doc = {
        doc_id: [leak.item_id for leak in leaks]
        for doc_id, leaks in leaks_by_doc.items()
    }
    assert item_ids_by_doc == {0: [1], 1: [1], 2: [1], 3: [None]}
    assert (
        tuple(leaks_by_doc[0][0])[:3] == (1, 0, 1.0)
        and contaminated[0][leaks_by_doc[0][0].start : leaks_by_doc[0][0].end] == ITEM
    )
    assert (
        leaks_by_doc[2][0].edits == 3 and leaks_by_doc[3][0].start == len(long_text) + 1
    )


def test_overlapping_chunks_preserve_item_windows():
    def get_windows(text):
        return {text[start : start + 80] for start in range(len(text) - 79)}

    items = [random_text(seed, 14 + seed) for seed in range(100)]
    punctuated = pa.array([item.upper().replace(" ", " -- ") for item in items])
    for item, chunks in zip(
        items,
        qgram_filter.overlapping_parts(punctuated, 170, MatchTolerance()).to_pylist(),
    ):
        assert set().union(
            *(get_windows(chunk.strip()) for chunk in chunks)
        ) == get_windows(item)
        assert all(min(len(item), 80) <= len(chunk.strip()) <= 170 for chunk in chunks)


def test_item_longer_than_shard_is_not_truncated(spark):
    item = random_text(30, 500)
    benchmark = spark.createDataFrame(
        [(1, item), (2, "ab" * 9000), (3, "?" * 9000)], "item_id bigint, text string"
    )
    clean = [(0, item[:60]), (1, random_text(31, 100))]
    excerpts = [
        (2, item[start : start + 90])
        for start in (*range(0, len(item) - 90, 37), len(item) - 90)
    ]
    leaks_df = find_leaks(
        documents(spark, clean + excerpts), benchmark, shard_chars=4000
    )
    actual = [
        (doc_id, {leak.item_id for leak in leaks})
        for doc_id, leaks in leaks_df.select("row.doc_id", "leaks").collect()
    ]
    assert sorted(actual) == [(0, set()), (1, set()), *[(2, {1})] * len(excerpts)]


def test_drop_contaminated_preserves_clean_rows(spark):
    benchmark = spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")
    clean = [(1, "clean"), (1, "clean"), (2, None), (None, "")]
    contaminated = [(1, ITEM), (None, ITEM)]
    assert (
        kept(drop_contaminated(documents(spark, clean + contaminated), benchmark))
        == clean
    )
    assert (
        drop_contaminated(documents(spark, contaminated), benchmark.limit(0)).count()
        == 2
    )


def test_rejects_error_rate_too_high_for_qgram_lemma():
    with pytest.raises(InputError):
        MatchTolerance(error_rate=0.2)


def test_flags_exactly_the_supplied_documents_containing_a_benchmark_item(supplied):
    items = [item["text"] for item in supplied.table("benchmark")]
    expected = {
        doc["doc_id"]: any(item in doc["text"] for item in items)
        for doc in supplied.table("documents")
    }
    assert any(expected.values())
    assert {
        row["doc_id"]: row["contaminated"]
        for row in supplied.rows(jobs.benchmark_leaks)
    } == expected
