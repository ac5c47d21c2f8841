"""Pre-tokenization: split texts at boundaries that no token spans, so each distinct piece is tokenized only once."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa

from vulnlake.errors import InputError
from vulnlake.llm.batches import Transform, to_binary_array, to_byte_buffer, blocks

PIECE_BLOCK_BYTES = 8 << 20


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, falling back to `TOKENIZER_DIR`."""
    path = Path(directory or os.environ.get("TOKENIZER_DIR", "."), name)
    if not path.is_file():
        raise InputError(
            f"The vocabulary {path} is missing. Name its folder, or set TOKENIZER_DIR."
        )
    return path


def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into pieces. Return the flattened pieces in order and each text's offsets into them.

    A piece starts at a space or line feed that follows a visible character. All non-ASCII whitespace and the
    SentencePiece space marker either have UTF-8 lead byte C2, E1 or E2 or are U+3000, so no split is made after those.
    """
    data, offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    is_boundary[2:-1] &= data[:-2] != 0xC2
    lead_bytes = data[:-3]
    is_boundary[3:-1] &= (
        (lead_bytes != 0xE1)
        & (lead_bytes != 0xE2)
        & ((lead_bytes != 0xE3) | (data[2:-1] != 0x80))
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def map_distinct(pieces: pa.Array, transform: Transform) -> pa.Array:
    """Apply `transform` to the distinct pieces of each block and map the results back to every piece."""
    encoded_blocks = (
        block.dictionary_encode() for block in blocks(pieces, PIECE_BLOCK_BYTES)
    )
    results = [
        transform(block.dictionary).take(block.indices) for block in encoded_blocks
    ] or [transform(pieces)]
    return results[0] if len(results) == 1 else pa.concat_arrays(results)
