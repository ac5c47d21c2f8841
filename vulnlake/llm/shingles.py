"""Sets of word shingles, stored as sorted 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vulnlake.llm.batches import to_python_objects, sizes_to_offsets, concat_ranges

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a block of texts. `keys` holds a 64-bit fingerprint per set; equal sets have the same key."""

    values: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Shingle texts after ASCII lowercasing and whitespace splitting. Fewer than `shingle_size` words form one shingle."""
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
        token_lists = pc.ascii_split_whitespace(trimmed)
        tokens = token_lists.flatten().dictionary_encode()
        token_counts = token_lists.value_lengths().to_numpy()
        vocabulary = to_python_objects(tokens.dictionary.cast(pa.large_binary()))
        token_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )[tokens.indices.to_numpy()]

        token_offsets = sizes_to_offsets(token_counts)
        num_tokens = len(token_hashes)
        remaining_tokens = np.repeat(token_offsets[1:], token_counts) - np.arange(
            num_tokens
        )
        padded = np.concatenate([token_hashes, np.zeros(shingle_size, np.uint64)])
        shingle_hashes = np.zeros(num_tokens, np.uint64)
        for shift in range(shingle_size):
            np.add(
                shingle_hashes,
                padded[shift : shift + num_tokens],
                out=shingle_hashes,
                where=remaining_tokens > shift,
            )
            shingle_hashes ^= shingle_hashes >> np.uint64(29)
            shingle_hashes *= _HASH_MULTIPLIER
        is_start = remaining_tokens >= shingle_size
        is_start[token_offsets[:-1]] = pc.binary_length(trimmed).to_numpy() > 0
        return cls._from_lists(
            shingle_hashes[is_start], sizes_to_offsets(is_start)[token_offsets]
        )

    @classmethod
    def _from_lists(cls, values: np.ndarray, offsets: np.ndarray) -> ShingleSets:
        for start, end in pairwise(offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[offsets] = True
        values, offsets = values[is_first[:-1]], sizes_to_offsets(is_first)[offsets]
        keys = (
            xxhash.xxh3_64_intdigest(values[start:end].tobytes())
            for start, end in pairwise(offsets.tolist())
        )
        return cls(values, offsets, np.fromiter(keys, np.uint64).view(np.int64))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def distinct(self) -> ShingleSets:
        """Deduplicate the sets by key and drop empty ones."""
        indices = np.unique(self.keys, return_index=True)[1]
        indices = indices[self.sizes[indices] > 0]
        sizes = self.sizes[indices]
        return ShingleSets(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
            self.keys[indices],
        )

    def holders(self) -> np.ndarray:
        """Return the set key for each element of `values`."""
        return np.repeat(self.keys, self.sizes)
