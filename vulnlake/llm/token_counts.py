"""Token counting with batch encoding in Arrow UDFs that return only the counts."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import islice, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, SparkSession

from vulnlake.errors import InputError
from vulnlake.llm import pieces
from vulnlake.llm.batches import (
    to_python_objects,
    make_block_udf,
    blocks,
    sizes_to_offsets,
    sanitise_text,
)

# A tokenizer needs about 100x its input size in memory, so limit the bytes per batch.
ENCODER_BATCH_BYTES = 64 << 10
REMEMBERED_PIECES, REMEMBERED_LENGTH = 400_000, 32

_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that never depend on context across a piece boundary, and pre-tokenizers that always split at one.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
_SPLITTING_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)


@dataclass
class _TokenCounter:
    """Counts tokens with one tokenizer, caching the counts of short pieces.

    If the tokenizer treats the start of a text specially, mid-text pieces are encoded with `lead` as a prefix.
    """

    encode: Callable[[list[str]], list]
    may_cut: bool
    lead: str = ""
    known: dict[str, int] = field(default_factory=dict)

    def _lengths(self, texts: pa.Array, prefix: str = "") -> np.ndarray:
        lengths = []
        for batch in blocks(texts, ENCODER_BATCH_BYTES):
            lengths.extend(
                map(
                    len,
                    self.encode([prefix + text for text in to_python_objects(batch)]),
                )
            )
        return np.array(lengths, np.int64) - len(self.encode([prefix])[0])

    def _inner_lengths(self, distinct_pieces: pa.Array) -> pa.Array:
        lengths = np.fromiter(
            map(self.known.get, to_python_objects(distinct_pieces), repeat(-1)),
            np.int64,
            len(distinct_pieces),
        )
        is_uncached = lengths < 0
        uncached = distinct_pieces.filter(is_uncached)
        lengths[is_uncached] = self._lengths(uncached, self.lead)
        cacheable = (
            pair
            for pair in zip(to_python_objects(uncached), lengths[is_uncached].tolist())
            if len(pair[0]) <= REMEMBERED_LENGTH
        )
        self.known.update(islice(cacheable, REMEMBERED_PIECES - len(self.known)))
        return pa.array(lengths)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not self.may_cut:
            return pa.array(self._lengths(texts))
        text_pieces, offsets = pieces.cut(texts)
        lengths = (
            pieces.map_distinct(text_pieces, self._inner_lengths).to_numpy().copy()
        )
        first_piece_indices = offsets[:-1][np.diff(offsets) > 0]
        if self.lead:
            lengths[first_piece_indices] = self._lengths(
                text_pieces.take(first_piece_indices)
            )
        return pa.array(np.diff(sizes_to_offsets(lengths)[offsets]))


def _steps(stage: dict | None) -> list[dict]:
    if stage and stage["type"] == "Sequence":
        return [
            step
            for child in stage.get("normalizers", stage.get("pretokenizers"))
            for step in _steps(child)
        ]
    return [stage] if stage else []


def _matches_any_config(step: dict, configs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in config.items())
        for config in configs
    )


def _load_json_counter(content: bytes) -> _TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    stages = (
        stage
        for stage in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        if stage is not None
    )
    steps = [
        step for stage in stages for step in _steps(json.loads(stage.__getstate__()))
    ]
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_split = (
        any(_matches_any_config(step, _SPLITTING_PRE_TOKENIZERS) for step in steps)
        and all(
            _matches_any_config(step, _LOCAL_NORMALIZERS + _SPLITTING_PRE_TOKENIZERS)
            for step in steps
        )
        and not any(
            token.rstrip or re.search(r"\s", token.content) for token in added_tokens
        )
    )
    return _TokenCounter(
        lambda texts: tokenizer.encode_batch_fast(texts, add_special_tokens=False),
        can_split,
    )


def _load_sentencepiece_counter(content: bytes) -> _TokenCounter:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    vocabulary = " ".join(model.id_to_piece(list(range(len(model)))))
    preserves_whitespace = model.normalize("a  \t\n").endswith("a▁▁\t\n")
    can_split = preserves_whitespace and not re.search("[^▁ ][▁\n]", vocabulary)
    return _TokenCounter(
        lambda texts: model.encode(texts, num_threads=1), can_split, lead="a"
    )


def token_count(
    spark: SparkSession, text: Column | str, tokenizer_file: str | Path
) -> Column:
    """Return the token count of each text, using a `tokenizers` (.json) or SentencePiece (.model) file.

    No BOS/EOS tokens are added, nothing is truncated or padded, and null and empty texts have 0 tokens. Texts are
    split at whitespace that the tokenizer config guarantees to be a token boundary, and the distinct pieces are
    encoded in batches of equal byte size, so encoder memory does not grow with text length. If the config gives no
    such guarantee, texts are encoded whole. The file is read on the driver and broadcast; no shuffle is needed.
    """
    path = Path(tokenizer_file)
    load_counter = {
        ".json": _load_json_counter,
        ".model": _load_sentencepiece_counter,
    }.get(path.suffix)
    if load_counter is None:
        raise InputError(f"{path.name} is neither a .json nor a .model tokenizer.")
    content = spark.sparkContext.broadcast(path.read_bytes())
    return make_block_udf(
        lambda: load_counter(content.value), "bigint", pieces.PIECE_BLOCK_BYTES
    )(sanitise_text(text))
