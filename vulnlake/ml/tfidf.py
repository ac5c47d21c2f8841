"""TF-IDF over word or character n-grams.

Fitting counts terms in one pre-aggregated shuffle and keeps a vocabulary of bounded size. Transforming
ships that vocabulary to the executors and needs no shuffle. MLlib's `CountVectorizer` and
`IDF` are not used because they break ties arbitrarily and use a different formula.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    desc,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from vulnlake.functions.batches import SPARSE_VECTOR_SCHEMA, CooMatrix, slice_batch
from vulnlake.functions.columns import complex_literal
from vulnlake.functions.term_counts import TermTrie, count_ngrams, count_terms
from vulnlake.functions.text import has_content, coalesce_text
from vulnlake.sources.folders import Folder

MAX_TERMS = 5000
MIN_DOCUMENT_FREQUENCY = 2
MAX_DOCUMENT_FRACTION = 0.95
# Vectorise texts in small batches, since the intermediate arrays are several times larger than the output weights.
TEXTS_PER_BATCH = 256
# English words too common to tell advisories apart.
STOP_WORDS = (
    "an",
    "and",
    "are",
    "as",
    "at",
    "be",
    "by",
    "for",
    "from",
    "has",
    "in",
    "is",
    "it",
    "of",
    "on",
    "or",
    "that",
    "the",
    "this",
    "to",
    "was",
    "which",
    "with",
)


@dataclass(frozen=True)
class Analyzer:
    """Tokenisation settings: a term is an n-gram of `shortest` to `longest` units of the lower-cased text.

    With 'word', a unit is a token of two or more letters, digits or underscores, excluding stop words. With
    'character', runs of two or more whitespace characters collapse to one space. With 'character_in_word',
    n-grams do not cross word boundaries, and each word is padded with a space on both sides.
    """

    unit: Literal["word", "character", "character_in_word"]
    shortest: int
    longest: int

    def normalised(self, text: Column) -> Column:
        """Normalise the text so that each of its terms appears as a substring, in the form returned by `spelling`."""
        lowered = lower(coalesce_text(text))
        if self.unit == "character":
            return regexp_replace(lowered, r"\s\s+", " ")
        if self.unit == "character_in_word":
            return when(
                has_content(text), regexp_replace(lowered, r"\s*+(\S++)\s*+", " $1 \n")
            ).otherwise("")
        tokens = regexp_extract_all(lowered, lit(r"[\p{L}\p{N}_]{2,}"), 0)
        words = F.filter(tokens, lambda token: ~token.isin(*STOP_WORDS))
        return concat(lit(" "), array_join(words, " "), lit(" "))

    def spelling(self, term: str) -> str:
        return f" {term} " if self.unit == "word" else term

    def partial_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield pre-aggregated (term, df, occurrences) counts for each batch of normalised texts."""
        lengths = range(self.shortest, self.longest + 1)
        for batch in batches:
            texts = batch[0].to_pylist()
            if self.unit == "word":
                yield from count_ngrams(
                    [text.split() for text in texts], lengths, joiner=" "
                )
            else:
                yield from count_ngrams(
                    texts,
                    lengths,
                    joiner="",
                    boundary=None if self.unit == "character" else "\n",
                )


WORD_NGRAMS = Analyzer("word", 1, 3)
CHAR_NGRAMS = Analyzer("character", 2, 5)
CHAR_NGRAMS_IN_WORDS = Analyzer("character_in_word", 1, 3)


@dataclass(frozen=True)
class Vocabulary:
    """Lexicographically sorted terms and their document frequencies. A term's index is its ID."""

    analyzer: Analyzer
    terms: list[str]
    frequencies: list[int]
    documents: int

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text: Column,
        analyzer: Analyzer,
        max_terms: int = MAX_TERMS,
    ) -> Vocabulary:
        """Build a vocabulary of the most frequent terms, excluding those found in only one document or in nearly all."""
        num_docs = docs_df.count()
        top_terms_df = (
            docs_df.select(analyzer.normalised(text).alias("text"))
            .mapInArrow(
                analyzer.partial_counts, "term string, df bigint, occurrences bigint"
            )
            .groupBy("term")
            .agg(F.sum("df").alias("df"), F.sum("occurrences").alias("occurrences"))
            .filter(
                col("df").between(
                    MIN_DOCUMENT_FREQUENCY, MAX_DOCUMENT_FRACTION * num_docs
                )
            )
            .orderBy(desc("occurrences"), "term")
            .limit(max_terms)
        )
        entries = sorted(top_terms_df.select("term", "df").collect())
        return cls(
            analyzer,
            [entry.term for entry in entries],
            [entry.df for entry in entries],
            num_docs,
        )

    def _counts(
        self, texts: pa.Array, trie_cache: list[TermTrie]
    ) -> Iterator[CooMatrix]:
        """Count terms per text. Each task gets its own empty `trie_cache`, so the trie is built once per task."""
        if not trie_cache:
            trie_cache.append(
                TermTrie([self.analyzer.spelling(term) for term in self.terms])
            )
        return (
            count_terms(chunk, trie_cache[0])
            for chunk in slice_batch(texts, TEXTS_PER_BATCH)
        )

    def _weights(self, counts: CooMatrix) -> np.ndarray:
        """Compute tf * (ln((1 + N) / (1 + df)) + 1), L2-normalised per document."""
        idf = np.log((1 + self.documents) / (1 + np.array(self.frequencies))) + 1
        unscaled = counts.values * idf[counts.columns]
        return (
            unscaled
            / np.sqrt(np.bincount(counts.rows, unscaled * unscaled))[counts.rows]
        )

    def vector(self, text: Column, selected_terms: np.ndarray | None = None) -> Column:
        """Return TF-IDF weights as a `SPARSE_VECTOR_SCHEMA` column, normalised before filtering to `selected_terms`."""
        trie_cache: list[TermTrie] = []

        @arrow_udf(SPARSE_VECTOR_SCHEMA)
        def tfidf_vector(texts: pa.Array) -> pa.Array:
            chunks = (
                replace(counts, values=self._weights(counts))
                for counts in self._counts(texts, trie_cache)
            )
            return pa.concat_arrays(
                [weights.only(selected_terms).to_arrow() for weights in chunks]
            )

        return tfidf_vector(self.analyzer.normalised(text))

    def _entries(self, counts: CooMatrix) -> pa.Array:
        fields = [
            counts.columns.astype(np.int32),
            counts.values.astype(np.int32),
            self._weights(counts),
        ]
        return counts.per_row(
            pa.StructArray.from_arrays(fields, ["id", "tf", "weight"])
        )

    def term_rows(self, docs_df: DataFrame, key: str, text: Column) -> DataFrame:
        """Explode each document into one row per vocabulary `term` it contains, with its `tf`, `df` and `weight`."""
        trie_cache: list[TermTrie] = []

        @arrow_udf("array<struct<id: int, tf: int, weight: double>>")
        def tfidf_entries(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._entries(counts) for counts in self._counts(texts, trie_cache)]
            )

        entries_df = docs_df.select(
            key, inline(tfidf_entries(self.analyzer.normalised(text)))
        )
        term = get(complex_literal(self.terms, "array<string>"), col("id"))
        doc_frequency = get(
            complex_literal(self.frequencies, "array<bigint>"), col("id")
        )
        return entries_df.select(
            key, term.alias("term"), "tf", doc_frequency.alias("df"), "weight"
        )

    def save(self, folder: Folder) -> None:
        folder.write_document("vocabulary.json", asdict(self))

    @classmethod
    def load(cls, folder: Folder) -> Vocabulary:
        saved = folder.read_document("vocabulary.json")
        return cls(Analyzer(**saved.pop("analyzer")), **saved)
