"""Language identification using a recurrent network that classifies each byte and mean-pools the probabilities."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    substring,
)

from vulnlake.errors import InputError
from vulnlake.functions.columns import map_value
from vulnlake.llm.batches import (
    to_byte_buffer,
    to_struct_lists,
    make_block_udf,
    concat_ranges,
    run_offsets,
    sanitise_text,
)
from vulnlake.llm.learning import deterministic_uniform
from vulnlake.llm.recurrent import PADDING, BidirectionalGru

UNDETERMINED = "und"
MAX_TEXTS = 8_000
EXCERPT_BYTES = 2_048
MAX_LANGUAGES = 500
WINDOW = 64
WINDOWS_PER_STEP = 96
WINDOWS_AT_ONCE = 512
STEPS_PER_LANGUAGE = 40
MIN_STEPS = 200
MIN_WIDTH = 16

_LETTER_PATTERN = r"\p{L}"


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(PADDING)
    )


def _sample_excerpts(
    labelled_df: DataFrame, counts: dict[str, int], max_texts: int
) -> pa.Table:
    """Sample up to `max_texts` distinct excerpts at pseudo-random offsets, roughly balanced across languages."""
    sample_key = deterministic_uniform("text") * map_value(col("lang"), counts)
    sampled_df = labelled_df.filter(sample_key < 1.25 * max_texts / len(counts)).filter(
        col("text").rlike(_LETTER_PATTERN)
    )
    start = (
        pmod(F.hash("text"), greatest(octet_length("text") - EXCERPT_BYTES, lit(0)) + 1)
        + 1
    )
    excerpt = substring(col("text").cast("binary"), start, lit(EXCERPT_BYTES))
    excerpts_df = sampled_df.select(
        sample_key.alias("turn"), "lang", excerpt.alias("excerpt")
    ).distinct()
    return excerpts_df.orderBy("turn", "lang").limit(max_texts).toArrow()


@dataclass(frozen=True)
class LanguageModel:
    """A network and its language labels. Text is processed in consecutive windows of `WINDOW` bytes."""

    languages: tuple[str, ...]
    network: BidirectionalGru

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text_column: str = "text",
        label_column: str = "lang",
        max_texts: int = MAX_TEXTS,
    ) -> LanguageModel:
        """Train on up to `max_texts` hash-sampled texts, using one excerpt of up to `EXCERPT_BYTES` from each.

        Rows with a null label or no letters are skipped, and duplicates count once. Languages are weighted equally.
        Network width and training steps scale with the number of languages. With no training data, the model always
        predicts 'und'.
        """
        labelled_df = docs_df.select(
            col(label_column).cast("string"), text_column
        ).toDF("lang", "text")
        labelled_df = labelled_df.filter(isnotnull("lang"))
        counts = dict(
            labelled_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(counts) > MAX_LANGUAGES:
            raise InputError(
                f"The column {label_column} has more than {MAX_LANGUAGES} languages."
            )
        if not counts or not len(
            sample := _sample_excerpts(labelled_df, counts, max_texts)
        ):
            return cls(
                (UNDETERMINED,),
                BidirectionalGru.untrained(1, 1, np.random.default_rng(0)),
            )

        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        data, offsets = to_byte_buffer(sample["excerpt"].combine_chunks())
        lengths = np.diff(offsets)
        sampling_probs = lengths / np.bincount(labels, lengths)[labels] / len(languages)

        def next_batch(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
            """Sample a training batch, truncating about a quarter of the windows to simulate short texts."""
            indices = rng.choice(len(lengths), WINDOWS_PER_STEP, p=sampling_probs)
            starts = offsets[indices] + rng.integers(
                np.maximum(lengths[indices] - WINDOW // 2, 1)
            )
            ends = np.minimum(
                offsets[indices + 1], starts + rng.integers(8, 4 * WINDOW, len(indices))
            )
            return _extract_windows(data, starts, ends), labels[indices]

        width = max(MIN_WIDTH, 8 * round(len(languages) ** 0.5))
        steps = max(MIN_STEPS, STEPS_PER_LANGUAGE * len(languages))
        return cls(
            tuple(languages),
            BidirectionalGru.trained(next_batch, len(languages), width, steps),
        )

    def _labelled_windows(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (row indices, non-padding mask, class probabilities) for batches of windows covering all bytes."""
        data, offsets = to_byte_buffer(texts)
        window_counts = -(-np.diff(offsets) // WINDOW)
        rows = np.repeat(np.arange(len(texts)), window_counts)
        starts = (
            offsets[rows]
            + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW
        )
        for batch_start in range(0, len(rows), WINDOWS_AT_ONCE):
            batch = slice(batch_start, batch_start + WINDOWS_AT_ONCE)
            windows = _extract_windows(data, starts[batch], offsets[rows[batch] + 1])
            yield rows[batch], windows != PADDING, self.network.probabilities(windows)

    def _pooled(self, texts: pa.Array) -> pa.Array:
        totals = np.zeros((len(texts), len(self.languages)))
        for rows, mask, probs in self._labelled_windows(texts):
            np.add.at(totals, rows, (probs * mask[:, None]).sum(axis=0).T)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        lang = pc.if_else(
            has_letter,
            pa.array(self.languages).take(totals.argmax(axis=1)),
            UNDETERMINED,
        )
        score = pc.if_else(
            pc.equal(lang, UNDETERMINED),
            0.0,
            totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1e-9),
        )
        return pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    def _runs(self, texts: pa.Array) -> pa.Array:
        offsets = to_byte_buffer(texts)[1]
        batch_labels = (
            probs.argmax(axis=1).T[mask.T]
            for _, mask, probs in self._labelled_windows(texts)
        )
        labels = np.concatenate([np.empty(0, np.intp), *batch_labels])
        bounds = np.union1d(run_offsets(labels), offsets)
        text_starts = offsets[np.searchsorted(offsets, bounds[:-1], "right") - 1]
        langs = pa.array(self.languages).take(labels[bounds[:-1]])
        list_offsets = np.searchsorted(bounds, offsets)
        return to_struct_lists(
            list_offsets,
            lang=langs,
            start=bounds[:-1] - text_starts,
            end=bounds[1:] - text_starts,
        )

    def identify(self, text: Column | str) -> Column:
        """Return (lang, score) for the language with the highest mean probability over the full, untruncated text.

        Ties are broken alphabetically. Null text or text with no letters returns 'und' with score 0.
        """
        return make_block_udf(
            lambda: self._pooled, "struct<lang: string, score: double>"
        )(sanitise_text(text))

    def segments(self, text: Column | str) -> Column:
        """Split text into single-language (lang, start, end) byte ranges. Null or empty text has no segments."""
        segments_udf = make_block_udf(
            lambda: self._runs,
            "array<struct<lang: string, start: bigint, end: bigint>>",
        )
        return segments_udf(sanitise_text(text))
