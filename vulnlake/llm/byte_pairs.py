"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap priority queue."""

from __future__ import annotations

import base64
import hashlib
import struct
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession

from vulnlake.errors import InputError
from vulnlake.llm import pieces
from vulnlake.llm.batches import (
    to_binary_array,
    to_byte_buffer,
    to_python_objects,
    make_block_udf,
    sizes_to_offsets,
    sanitise_text,
)

# Pre-tokens are merged independently: contractions, words, numbers, punctuation and whitespace.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REMEMBERED_PRE_TOKENS = 340_000
REMEMBERED_LENGTH = 32

_TOKEN_ID_DTYPE = np.dtype("<i4")
_DIGEST_SCHEMA = "n_tokens: bigint, ids_sha256: string, decoded_sha256: string"


class BytePairMerger:
    """Applies BPE merges to a pre-token in near-linear time, always merging the leftmost lowest-rank pair first.

    Tokens form a doubly linked list over byte positions. Each rank has a bucket: a min-heap of its pair's positions.
    The 256-bit `leaves` have one bit per non-empty bucket and the root has one bit per non-empty leaf, so two
    find-first-set operations give the next rank. Deletion is lazy: stale entries are skipped when popped.
    Each call to `merge` drains the queue, so it is allocated only once.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.rank_of = ranks.get
        self.buckets: dict[int, list[int]] = {}
        self.leaves = [0] * (max(ranks.values()) // 256 + 1)
        self.bits = [1 << bit_index for bit_index in range(max(256, len(self.leaves)))]

    def merge(self, data: bytes) -> list[int]:
        """Return the token IDs for one pre-token."""
        get_rank = self.rank_of
        buckets = self.buckets
        leaves = self.leaves
        bit_masks = self.bits
        if (token_id := get_rank(data)) is not None:
            return [token_id]
        size, root = len(data), 0
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        pair_rank = [None] * size
        dirty_positions = range(size - 1)
        while True:
            for pos in dirty_positions:
                end = next_pos[next_pos[pos]]
                rank = pair_rank[pos] = get_rank(data[pos:end]) if end <= size else None
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], pos)
                else:
                    buckets[rank] = [pos]
                    leaves[rank >> 8] |= bit_masks[rank & 255]
                    root |= bit_masks[rank >> 8]
            if not root:
                break
            leaf_index = (root & -root).bit_length() - 1
            leaf = leaves[leaf_index]
            lowest_bit = leaf & -leaf
            rank = (leaf_index << 8) + lowest_bit.bit_length() - 1
            bucket = buckets[rank]
            pos = heappop(bucket)
            if not bucket:
                del buckets[rank]
                leaves[leaf_index] = leaf ^ lowest_bit
                if leaf == lowest_bit:
                    root ^= bit_masks[leaf_index]
            if pair_rank[pos] == rank:
                right_pos = next_pos[pos]
                end = next_pos[pos] = next_pos[right_pos]
                prev_pos[end], pair_rank[right_pos] = pos, None
                dirty_positions = (prev_pos[pos], pos) if pos else (pos,)
            else:
                dirty_positions = ()
        ids, pos = [], 0
        while pos < size:
            ids.append(get_rank(data[pos : next_pos[pos]]))
            pos = next_pos[pos]
        return ids


class _Encoder:
    """Encodes blocks of texts, caching the packed token IDs of a bounded number of pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], cache: dict[str, bytes]):
        self.merge = BytePairMerger(ranks).merge
        self.known = cache
        self.split = regex.compile(PRE_TOKEN_PATTERN).findall

    def _learn(self, pre_token: str) -> bytes:
        ids = self.merge(pre_token.encode())
        packed_ids = struct.pack(f"<{len(ids)}i", *ids)
        if (
            len(self.known) < REMEMBERED_PRE_TOKENS
            and len(pre_token) <= REMEMBERED_LENGTH
        ):
            self.known[pre_token] = packed_ids
        return packed_ids

    def _packed(self, distinct_segments: pa.Array) -> pa.Array:
        get_cached = self.known.get
        encode_and_cache = self._learn
        pre_tokenise = self.split
        packed_ids = [
            get_cached(segment)
            or b"".join(
                [
                    get_cached(pre_token) or encode_and_cache(pre_token)
                    for pre_token in pre_tokenise(segment)
                ]
            )
            for segment in to_python_objects(distinct_segments)
        ]
        return pa.array(packed_ids, pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, text_offsets = pieces.cut(texts)
        packed_ids, byte_offsets = to_byte_buffer(
            pieces.map_distinct(segments, self._packed)
        )
        return pa.ListArray.from_arrays(
            (byte_offsets[text_offsets] // _TOKEN_ID_DTYPE.itemsize).astype(np.int32),
            packed_ids.view(_TOKEN_ID_DTYPE),
        )


class _Decoder:
    """Decodes blocks of token ID lists."""

    def __init__(self, ranks: dict[bytes, int]):
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.binary()
        )

    def __call__(self, ids: pa.Array) -> pa.Array:
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary.")
        data, offsets = to_byte_buffer(tokens)
        return to_binary_array(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )

    def audit(self, ids: pa.Array, keep_ids: bool) -> pa.Array:
        token_counts = ids.value_lengths().to_numpy().astype(np.int64)
        fields = {
            "n_tokens": token_counts,
            "ids_sha256": _sha256(
                ids.flatten().to_numpy().astype(_TOKEN_ID_DTYPE, copy=False),
                sizes_to_offsets(token_counts),
            ),
            "decoded_sha256": _sha256(*to_byte_buffer(self(ids))),
            **({"token_ids": ids} if keep_ids else {}),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets.tolist())
        ]
    )


class BytePairCodec:
    """BPE column functions backed by a rank file with one Base64-encoded token and its rank per line.

    The ranks are loaded on the driver and broadcast, so no shuffle is needed. Special tokens are not supported.
    """

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        lines = (
            line.split() for line in Path(rank_file).read_bytes().splitlines() if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InputError(f"{rank_file} lacks a rank for some single bytes.")
        self._ranks = spark.sparkContext.broadcast(ranks)
        # Each Python worker keeps its own copy of a broadcast variable, so this cache is reused across its tasks.
        self._known = spark.sparkContext.broadcast({})

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token IDs, without truncation. Null or empty text gives an empty array."""
        ranks, cache = self._ranks, self._known
        encode_udf = make_block_udf(
            lambda: _Encoder(ranks.value, cache.value), "array<int>"
        )
        return encode_udf(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. A null or empty array gives empty bytes, and an unknown ID raises an error."""
        ranks = self._ranks
        return make_block_udf(lambda: _Decoder(ranks.value), "binary")(ids)

    def audit(self, ids: Column | str, keep_ids: bool = False) -> Column:
        """Decode token IDs and return (n_tokens, ids_sha256, decoded_sha256), plus token_ids if `keep_ids` is set.

        IDs are hashed as little-endian 32-bit integers. When chained with `encode`, both UDFs run in a single
        round trip to the Python worker.
        """
        ranks = self._ranks

        def make_audit_transform():
            decoder = _Decoder(ranks.value)
            return lambda block: decoder.audit(block, keep_ids)

        return make_block_udf(
            make_audit_transform,
            f"struct<{_DIGEST_SCHEMA}{', token_ids: array<int>' * keep_ids}>",
        )(ids)
