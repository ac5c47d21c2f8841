"""Tests that the single-pass term counters match naive per-term counting."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.support import collect_rows
from vulnlake.functions import term_counts
from vulnlake.functions.columns import alias_columns


def random_texts(count):
    """Generate texts from a small alphabet of 1- to 4-byte characters, so repeats and overlaps are common."""
    rng = random.Random(6)
    lengths = [rng.choice([0, 1, 3, 20, 300]) for _ in range(count)]
    return [
        "".join(rng.choices("aab/ \n\0é漢\U0001f600", k=length)) for length in lengths
    ]


def runs(tokens, lengths):
    return [
        tokens[start : start + length]
        for length in lengths
        for start in range(len(tokens) - length + 1)
    ]


@pytest.fixture(params=[50, 1 << 20], ids=["small steps", "one step"])
def any_step_size(request, monkeypatch):
    monkeypatch.setattr(term_counts, "BYTES_PER_STEP", request.param)
    monkeypatch.setattr(term_counts, "SYMBOLS_PER_STEP", request.param)


def test_count_terms_includes_overlaps_and_respects_text_boundaries(any_step_size):
    texts = random_texts(200)
    terms = sorted({ngram for text in texts for ngram in runs(text, range(1, 5))})[::3]
    counts = term_counts.count_terms(
        pa.array([*texts, None]), term_counts.TermTrie(terms)
    ).dense(range(len(terms)))
    expected = [Counter(runs(text, range(1, 5))) for text in [*texts, ""]]
    assert counts.tolist() == [
        [ngram_counts[term] for term in terms] for ngram_counts in expected
    ]


def test_empty_vocabulary_returns_no_counts():
    counts = term_counts.count_terms(pa.array(["abc"]), term_counts.TermTrie([]))
    assert counts.to_arrow().to_pylist() == [{"ids": [], "weights": []}]


@pytest.mark.parametrize(
    ("split", "joiner", "boundary"),
    [(list, "", None), (list, "", "\n"), (str.split, " ", None)],
)
def test_partial_ngram_counts_sum_to_totals(any_step_size, split, joiner, boundary):
    documents = [split(text) for text in random_texts(200)]
    lengths = range(2, 4)
    doc_freq, occurrences = Counter(), Counter()
    for batch in term_counts.count_ngrams(documents, lengths, joiner, boundary):
        for row in batch.to_pylist():
            doc_freq[row["term"]] += row["df"]
            occurrences[row["term"]] += row["occurrences"]
    expected = [
        [
            joiner.join(ngram)
            for ngram in runs(document, lengths)
            if boundary not in ngram
        ]
        for document in documents
    ]
    assert occurrences == Counter(term for terms in expected for term in terms)
    assert doc_freq == Counter(term for terms in expected for term in set(terms))


@pytest.mark.parametrize("distinct", [False, True])
def test_count_term_groups_counts_non_overlapping_matches(spark, distinct):
    groups = {
        "runs": ["aa", "aba", "//"],
        "mixed": ["a", "aa", "é漢"],
        "absent": ["zz"],
    }
    texts = random_texts(300)
    counts = term_counts.count_term_groups(col("text"), groups, distinct)
    actual = collect_rows(
        spark.createDataFrame([(text,) for text in texts], "text string").select(
            *alias_columns(counts)
        )
    )
    count_fn = str.__contains__ if distinct else str.count
    assert actual == [
        {name: sum(count_fn(text, t) for t in terms) for name, terms in groups.items()}
        for text in texts
    ]
