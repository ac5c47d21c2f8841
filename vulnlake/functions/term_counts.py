"""Vectorised, single-pass term and n-gram counting.

Spark's string functions search for one term at a time, so a hundred keywords need a hundred passes,
and each n-gram would be materialised as a string and a row. The two Arrow helpers here count a whole
batch of texts at once with NumPy. Spark handles partitioning and aggregation across batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence, Sized
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from vulnlake.functions.batches import CooMatrix, as_lists

# Texts are processed in chunks of roughly this size to keep intermediate arrays small.
BYTES_PER_STEP = 1 << 17
SYMBOLS_PER_STEP = 1 << 20

# This byte never occurs in valid UTF-8, so no term can match across it.
_END_OF_TEXT = b"\xff"
_NONE = -1


def _steps(texts: Sequence[Sized], chunk_size: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) index ranges of consecutive texts whose total length is roughly `chunk_size`."""
    chunk_ids = np.cumsum([len(text) + 1 for text in texts]) // chunk_size
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)])


class TermTrie:
    """A trie of the terms' UTF-8 bytes, stored as a transition table and traversed from all text offsets at once."""

    def __init__(self, terms: Sequence[str]):
        encoded_terms = [term.encode() for term in terms]
        self.size = len(terms)
        alphabet = sorted(set(b"".join(encoded_terms)))
        self.width = len(alphabet) + 1
        self.letters = np.zeros(256, np.uint8)
        self.letters[alphabet] = np.arange(1, self.width)
        edges, terminal_nodes = {}, []
        for term in encoded_terms:
            node = 0
            for symbol in term.translate(self.letters):
                node = edges.setdefault(node * self.width + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        self.children = np.zeros((len(edges) + 1) * self.width, np.int32)
        self.children[list(edges)] = list(edges.values())
        self.term_ids = np.full(len(edges) + 1, _NONE)
        self.term_ids[terminal_nodes] = np.arange(len(terms))

    def matches(self, data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and term IDs of the matches for each term length."""
        symbols = np.frombuffer((data + _END_OF_TEXT).translate(self.letters), np.uint8)
        positions = np.arange(len(symbols))
        nodes = self.children[symbols]
        while len(positions):
            active_indices = np.flatnonzero(nodes > 0)
            positions = positions[active_indices]
            nodes = nodes[active_indices].astype(np.intp)
            term_ids = self.term_ids[nodes]
            match_indices = np.flatnonzero(term_ids != _NONE)
            yield positions[match_indices], term_ids[match_indices]
            positions += 1
            nodes = self.children[nodes * self.width + symbols[positions]]


def count_terms(texts: pa.Array, trie: TermTrie) -> CooMatrix:
    """Return a sparse count matrix of texts (rows) by distinct terms (columns), including overlapping matches."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    id_bits = trie.size.bit_length()
    cell_keys = []
    counts = []
    for start, stop in _steps(encoded_texts, BYTES_PER_STEP):
        chunk = encoded_texts[start:stop]
        row_keys = np.repeat(
            np.arange(start, stop) << id_bits, [len(text) + 1 for text in chunk]
        )
        match_keys = [
            row_keys[positions] + term_ids
            for positions, term_ids in trie.matches(_END_OF_TEXT.join(chunk))
        ]
        chunk_keys, chunk_counts = np.unique(
            np.concatenate(match_keys), return_counts=True
        )
        cell_keys.append(chunk_keys)
        counts.append(chunk_counts)
    cell_keys = np.concatenate(cell_keys)
    return CooMatrix(
        len(texts),
        cell_keys >> id_bits,
        cell_keys & ((1 << id_bits) - 1),
        np.concatenate(counts),
    )


def _encode_symbols(documents: Sequence[Sequence[str]]) -> pa.DictionaryArray:
    """Dictionary-encode all symbols in order.

    Characters are read from a buffer so that only the distinct ones become Python objects.
    """
    if not all(isinstance(document, str) for document in documents):
        return pa.array(
            list(chain.from_iterable(documents)), pa.string()
        ).dictionary_encode()
    code_points = pa.array(
        np.frombuffer("".join(documents).encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    alphabet = pa.array(map(chr, code_points.dictionary.to_pylist()), pa.string())
    return pa.DictionaryArray.from_arrays(code_points.indices, alphabet)


def count_ngrams(
    documents: Sequence[Sequence[str]],
    ngram_range: range,
    joiner: str,
    boundary: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of all n-grams with a length in `ngram_range`, as (term, df, occurrences).

    A document is a list of words or a string of characters. N-grams never include `boundary`. A term
    may appear in several batches, so the caller must sum its counts.
    """
    for start, stop in _steps(documents, SYMBOLS_PER_STEP):
        doc_lengths = np.array(
            [len(document) for document in documents[start:stop]], np.intp
        )
        encoded = _encode_symbols(documents[start:stop])
        alphabet = encoded.dictionary
        symbols = np.insert(encoded.indices.to_numpy(), np.cumsum(doc_lengths), _NONE)
        symbols[symbols == alphabet.index(boundary).as_py()] = _NONE
        doc_keys = np.repeat(np.arange(len(doc_lengths)) << 32, doc_lengths + 1)
        # Each iteration extends every n-gram by one symbol and assigns IDs to the distinct results.
        end_positions = np.arange(len(symbols))
        ngram_ids = np.zeros(len(symbols), np.intp)
        ngrams = None
        for length in range(1, ngram_range.stop):
            can_extend = symbols[end_positions] != _NONE
            end_positions = end_positions[can_extend]
            ngram_ids, unique_keys = pd.factorize(
                ngram_ids[can_extend] * len(alphabet) + symbols[end_positions]
            )
            prefix_ids, last_symbol_ids = np.divmod(unique_keys, max(len(alphabet), 1))
            last_symbols = alphabet.take(last_symbol_ids)
            ngrams = (
                last_symbols
                if length == 1
                else pc.binary_join_element_wise(
                    ngrams.take(prefix_ids), last_symbols, joiner
                )
            )
            if length in ngram_range:
                doc_ngram_keys, _ = np.unique(
                    doc_keys[end_positions] + ngram_ids, return_counts=True
                )
                doc_freq = np.bincount(doc_ngram_keys & 0xFFFFFFFF)
                yield pa.record_batch(
                    {
                        "term": ngrams,
                        "df": doc_freq,
                        "occurrences": np.bincount(ngram_ids),
                    }
                )
            end_positions = end_positions + 1


def _can_overlap_itself(term: str) -> bool:
    return any(term.endswith(term[:length]) for length in range(1, len(term)))


def count_term_groups(
    text: Column, groups: Mapping[str, Sequence[str]], distinct: bool = False
) -> dict[str, Column]:
    """Sum the non-overlapping occurrences of each term in the text, per term group.

    If `distinct` is true, each term counts at most once.
    """
    terms = sorted(set(chain.from_iterable(groups.values())))
    membership = np.array(
        [[term in group for group in groups.values()] for term in terms], float
    )
    trie = TermTrie(terms)

    @arrow_udf("array<int>")
    def term_group_counts(texts: pa.Array) -> pa.Array:
        counts = count_terms(texts, trie).dense(range(len(terms)))
        for term_index, term in enumerate(terms):
            multi_match_rows = np.flatnonzero(counts[:, term_index] > 1)
            if distinct:
                counts[multi_match_rows, term_index] = 1
            elif _can_overlap_itself(term):
                counts[multi_match_rows, term_index] = pc.count_substring(
                    texts.take(multi_match_rows), term
                )
        return as_lists((counts @ membership).astype(np.int32))

    group_counts = term_group_counts(text)
    return {name: group_counts[index] for index, name in enumerate(groups)}
