"""Approximate passage search using the q-gram lemma on diagonal bands (Rasmussen, Stoye and Myers, 2006).

A window of w characters and a text within k edits of it share at least w + 1 - q(k + 1) q-grams, all on k + 1
adjacent diagonals. Bands overlap by k diagonals, so one band contains them all and the filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vulnlake.errors import InputError
from vulnlake.llm.batches import (
    to_byte_buffer,
    to_struct_lists,
    slice_by_size,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
)

HITS_AT_ONCE, ALIGNMENTS_AT_ONCE = 500_000, 4096

_SPACE = ord(" ")
_NO_CHARACTER = 0xFFFFFFFF
_CASED_PLANES = 0x20000
_POSITION_BITS = 26


@dataclass(frozen=True)
class MatchTolerance:
    """Fuzzy match thresholds. An item matches if `window` of its characters (all, if shorter) occur within `error_rate`.

    Items shorter than `min_chars` are skipped because they would match by chance.
    """

    window: int = 80
    error_rate: float = 0.075
    q: int = 10
    min_chars: int = 32

    def __post_init__(self):
        widths = np.arange(self.min_chars, self.window + 1)
        if (
            not len(widths)
            or self.q < 1
            or self.error_rate < 0
            or self.shared_grams(widths).min() < 1
        ):
            raise InputError(
                "With these settings a match might share no q-gram with its item; lower q."
            )

    def edits(self, widths: np.ndarray | int) -> np.ndarray:
        return np.floor(widths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, widths: np.ndarray) -> np.ndarray:
        return widths + 1 - self.q * (self.edits(widths) + 1)


def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps other characters to a space."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[:_CASED_PLANES] = [
        ord(c.lower()[0]) if c.isalnum() else _SPACE
        for c in map(chr, range(_CASED_PLANES))
    ]
    return table


@dataclass(frozen=True)
class _NormalizedTexts:
    """Texts as normalized code points with spaces collapsed. `origins` maps each code point to its original position."""

    codes: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray
    original_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, normalization_table: np.ndarray) -> _NormalizedTexts:
        codes = normalization_table.take(
            np.frombuffer(
                to_byte_buffer(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
            )
        )
        offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        follows_word = np.append(False, codes != _SPACE)
        follows_word[offsets] = False
        origins = np.flatnonzero((codes != _SPACE) | follows_word[:-1])
        return cls(codes[origins], np.searchsorted(origins, offsets), origins, offsets)

    def grams(self, q: int) -> np.ndarray:
        """Return the hash of the q-gram starting at each position."""
        hashes = np.zeros(max(len(self.codes) - q + 1, 0), np.uint32)
        for shift in range(q):
            hashes += self.codes[shift : shift + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes


def overlapping_parts(
    texts: pa.Array, part_chars: int, tolerance: MatchTolerance
) -> pa.Array:
    """Normalize each text and split it into overlapping parts, so every window fits in one part even after trimming."""
    normalized = _NormalizedTexts.of(texts, _build_normalization_table())
    overlap = tolerance.window + 2
    parts = []
    for start, end in pairwise(normalized.offsets):
        text = normalized.codes[start:end].astype("<u4").tobytes().decode("utf-32-le")
        parts.append(
            [
                text[pos : pos + part_chars]
                for pos in range(0, max(len(text) - overlap, 1), part_chars - overlap)
            ]
        )
    return pa.array(parts, pa.list_(pa.string()))


class PassageIndex:
    """An inverted q-gram index of benchmark items. Call it on a block of texts to get the items that match each text."""

    def __init__(
        self, item_ids: pa.Array, item_texts: pa.Array, tolerance: MatchTolerance
    ):
        self.item_ids = item_ids
        self.tolerance = tolerance
        self.folding = _build_normalization_table()
        items = _NormalizedTexts.of(item_texts, self.folding)
        if len(items.codes) + tolerance.window >= 1 << _POSITION_BITS:
            raise InputError(
                f"An index holds fewer than {1 << _POSITION_BITS} characters."
            )
        self.codes = items.codes
        self.starts = items.offsets[:-1]
        lengths = np.diff(items.offsets)
        self.lengths = lengths - (
            np.append(0, items.codes)[items.offsets[1:]] == _SPACE
        )
        self.widths = np.minimum(self.lengths, tolerance.window)
        self.most_edits = int(tolerance.edits(tolerance.window))
        self.band_step = self.most_edits + 2

        is_indexed = self.lengths >= tolerance.min_chars
        positions = concat_ranges(
            self.starts[is_indexed], self.lengths[is_indexed] - tolerance.q + 1
        )
        grams = items.grams(tolerance.q)[positions]
        order = np.argsort(grams)
        self.places = positions[order]
        self.gram_offsets = run_offsets(grams[order])
        self.grams = grams[order[self.gram_offsets[:-1]]]
        self.slot_shift = np.uint32(32 - min(len(self.grams).bit_length() + 5, 26))
        self.is_taken = np.zeros(1 << (32 - int(self.slot_shift)), bool)
        self.is_taken[self.grams >> self.slot_shift] = True

    def _items_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def _hits(self, texts: _NormalizedTexts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of matching q-grams, in bounded batches that overlap by a full match length."""
        grams = texts.grams(self.tolerance.q)
        positions = np.flatnonzero(self.is_taken.take(grams >> self.slot_shift))
        entries = np.searchsorted(self.grams, grams[positions]).clip(
            max=len(self.grams) - 1
        )
        is_hit = self.grams[entries] == grams[positions]
        positions = positions[is_hit]
        posting_starts = self.gram_offsets[entries[is_hit]]
        counts = self.gram_offsets[entries[is_hit] + 1] - posting_starts
        for base_slice in slice_by_size(sizes_to_offsets(counts), HITS_AT_ONCE):
            overlap_end = (
                positions[base_slice.stop - 1] + self.tolerance.window + self.most_edits
            )
            batch = slice(base_slice.start, np.searchsorted(positions, overlap_end))
            yield np.repeat(positions[batch], counts[batch]), self.places[
                concat_ranges(posting_starts[batch], counts[batch])
            ]

    def _regions(
        self,
        texts: _NormalizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Return (text, window start, lowest diagonal) rows for the windows and bands that meet the q-gram lemma bound."""
        tolerance = self.tolerance
        step = self.band_step
        position_mask = (1 << _POSITION_BITS) - 1
        # Offset each text's diagonals so that no band spans two texts.
        gap = len(self.codes) + 2 * step
        diagonals = (
            text_positions
            - item_positions
            + np.searchsorted(texts.offsets, text_positions, "right") * gap
        )
        hits = (diagonals // step) << _POSITION_BITS | item_positions
        hits = np.sort(
            np.append(
                hits, hits[diagonals % step < self.most_edits] - (1 << _POSITION_BITS)
            )
        )
        hits = hits[run_offsets(hits)[:-1]]

        items = self._items_at(hits & position_mask)
        widths = self.widths[items]
        threshold_indices = np.arange(len(hits)) + tolerance.shared_grams(widths) - 1
        threshold_hits = np.append(hits, 1 << 62).take(threshold_indices, mode="clip")
        item_starts = (hits & ~position_mask) + self.starts[items]
        min_starts = np.maximum(threshold_hits + tolerance.q - widths, item_starts)
        max_starts = np.minimum(hits, item_starts + self.lengths[items] - widths)
        min_starts, max_starts = (
            min_starts[min_starts <= max_starts],
            max_starts[min_starts <= max_starts],
        )
        min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
        windows = concat_ranges(min_starts, max_starts - min_starts + 1)

        min_diagonals = (windows >> _POSITION_BITS) * step
        shifts = np.searchsorted(
            texts.offsets + np.arange(len(texts.offsets)) * gap, min_diagonals, "right"
        )
        return np.column_stack(
            [shifts - 1, windows & position_mask, min_diagonals - shifts * gap]
        )

    def _aligned(
        self, texts: _NormalizedTexts, regions: np.ndarray, width: int
    ) -> np.ndarray:
        """Run banded alignment on equal-width windows. Return a (text, window start, edits, end) row per match."""
        rows, starts, min_diagonals = regions.T
        diagonals = np.arange(self.band_step + self.most_edits, dtype=np.int16)[:, None]
        positions = starts + min_diagonals + np.arange(width + len(diagonals))[:, None]
        in_bounds = (positions >= texts.offsets[rows]) & (
            positions < texts.offsets[rows + 1]
        )
        text = np.where(
            in_bounds,
            texts.codes.take(positions, mode="clip"),
            np.uint32(_NO_CHARACTER),
        )
        costs = np.zeros((len(diagonals), len(rows)), np.int16)
        for offset in range(width):
            next_costs = costs + (
                text[offset : offset + len(diagonals)] != self.codes[starts + offset]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for gap in (1 << power for power in range(self.most_edits.bit_length())):
                np.minimum(
                    next_costs[gap:], next_costs[:-gap] + gap, out=next_costs[gap:]
                )
            costs = next_costs
        edits = costs.min(axis=0)
        ends = starts + min_diagonals + width + costs.argmin(axis=0)
        return np.column_stack([rows, starts, edits, ends])[
            edits <= self.tolerance.edits(width)
        ]

    def _matches(self, texts: _NormalizedTexts) -> Iterator[np.ndarray]:
        for regions in (self._regions(texts, *hits) for hits in self._hits(texts)):
            widths = self.widths[self._items_at(regions[:, 1])]
            for width in np.unique(widths).tolist():
                same_width_regions = regions[widths == width]
                for start in range(0, len(same_width_regions), ALIGNMENTS_AT_ONCE):
                    yield self._aligned(
                        texts,
                        same_width_regions[start : start + ALIGNMENTS_AT_ONCE],
                        width,
                    )

    def __call__(self, block: pa.Array) -> pa.Array:
        texts = _NormalizedTexts.of(block, self.folding)
        matches = np.concatenate([np.empty((0, 4), np.int64), *self._matches(texts)])
        rows, starts, edits, ends = matches[
            np.lexsort((matches[:, 1], matches[:, 0]))
        ].T
        items = self._items_at(starts)
        group_starts = run_offsets(rows, items)[:-1]
        widths = self.widths[items]
        newly_covered = np.minimum(np.diff(starts, prepend=0), widths)
        newly_covered[group_starts] = widths[group_starts]
        rows = rows[group_starts]
        items = items[group_starts]
        first_positions = np.maximum(
            np.minimum.reduceat(ends - widths, group_starts), texts.offsets[rows]
        )
        last_positions = (
            np.minimum(np.maximum.reduceat(ends, group_starts), texts.offsets[rows + 1])
            - 1
        )
        return to_struct_lists(
            np.searchsorted(rows, np.arange(len(block) + 1)),
            item_id=self.item_ids.take(items),
            edits=np.minimum.reduceat(edits, group_starts),
            coverage=np.add.reduceat(newly_covered, group_starts) / self.lengths[items],
            start=texts.origins[first_positions] - texts.original_offsets[rows],
            end=texts.origins[last_positions] + 1 - texts.original_offsets[rows],
        )
