"""Toxicity scoring with a string-kernel SVM that is robust to obfuscation by gaps and inserted characters.

A sentence or document label says that some word is offensive, but not which one. Each labelled text is therefore
treated as a bag of words: words specific to toxic texts are positive examples, and words from clean texts negative.
A text takes the score of its most toxic word, so one insult is not diluted by a long text. Some insults, like "trash",
also have a harmless sense. If the labels show that such a word is usually harmless on its own, the text is flagged
only when it contains a second offensive token.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    desc,
    explode,
    split,
    substring_index,
    xxhash64,
)

from vulnlake.llm.batches import (
    to_python_objects,
    make_block_udf,
    sizes_to_offsets,
    concat_ranges,
    run_offsets,
    sanitise_text,
)
from vulnlake.llm.learning import PlattCalibrator, bounded_sample
from vulnlake.llm.string_kernel import KernelMachine, Landmarks
from vulnlake.session import checkpoint_to_shared_dir

TOXICITY_THRESHOLD = 0.3
MAX_TEXTS_PER_CLASS = 12_000
MAX_WORDS = 150_000
MAX_INSULTS = 3_000
LANDMARKS = 1_024
MINING_PASSES = 4
NEGATIVES_PER_PASS = 600
# The assumed fraction of texts containing an insult that are toxic, and the SVM penalty for a margin violation.
INSULT_PURITY, COST = 0.9, 10.0
WORD_CHARS = 32
STEM_CHARS = (5, 6, 7)
SPELLED_FROM = 3
TEXT_BLOCK_BYTES = 8 << 20

_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"
_WORST_WORD_SCHEMA = "struct<stem: string, margin: double, backing: double>"
_EMPTY_KERNEL_MACHINE = KernelMachine(
    np.empty(0, np.uint32), np.empty(0, np.float32), -1.0
)


def _flatten_with_parent_indices(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return lists.flatten(), pc.list_parent_indices(lists).to_numpy()


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return whitespace-delimited tokens plus joined runs of single characters ("s c u m"), with their row indices."""
    tokens, rows = _flatten_with_parent_indices(pc.ascii_split_whitespace(texts))
    single_char_indices = np.flatnonzero(pc.utf8_length(tokens).to_numpy() == 1)
    run_bounds = run_offsets(
        single_char_indices - np.arange(len(single_char_indices)),
        rows[single_char_indices],
    )
    is_spelled_out = np.diff(run_bounds) >= SPELLED_FROM
    char_runs = pa.ListArray.from_arrays(
        run_bounds.astype(np.int32), tokens.take(single_char_indices)
    ).filter(is_spelled_out)
    joined_runs = pc.binary_join(char_runs, pa.scalar("", tokens.type))
    return pa.concat_arrays([tokens, joined_runs]), np.append(
        rows, rows[single_char_indices[run_bounds[:-1][is_spelled_out]]]
    )


def _expand_token_variants(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the candidate words for each token, with the index of the token they came from.

    Inner punctuation may separate words or obfuscate one, so both the split and the joined forms are included.
    Long words are split into overlapping windows.
    """
    normalized = pc.utf8_lower(pc.ascii_trim(tokens, string.punctuation))
    is_alnum = pc.utf8_is_alnum(normalized).to_numpy(zero_copy_only=False)
    alnum = np.flatnonzero(is_alnum)
    punctuated = np.flatnonzero(~is_alnum)
    parts, parents = _flatten_with_parent_indices(
        pc.split_pattern_regex(normalized.take(punctuated), _SEPARATOR_PATTERN)
    )
    words = pa.concat_arrays(
        [
            normalized.take(alnum),
            pc.replace_substring_regex(
                normalized.take(punctuated), _SEPARATOR_PATTERN, ""
            ),
            parts,
        ]
    )
    parents = np.concatenate([alnum, punctuated, punctuated[parents]])
    lengths = pc.utf8_length(words).to_numpy()
    is_valid = (lengths > 0) & (lengths <= WORD_CHARS)
    is_too_long = lengths > WORD_CHARS
    stride = WORD_CHARS // 3
    long_words = to_python_objects(words.filter(is_too_long))
    word_windows = [
        [
            word[start : start + 2 * stride]
            for start in range(0, len(word) - stride, stride)
        ]
        for word in long_words
    ]
    windows, window_parents = _flatten_with_parent_indices(
        pa.array(word_windows, pa.list_(words.type))
    )
    return pa.concat_arrays([words.filter(is_valid), windows]), np.append(
        parents[is_valid], parents[is_too_long][window_parents]
    )


def _build_word_bags(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words as a space-separated string, longest first."""
    tokens, rows = _tokenize(texts)
    tokens = tokens.dictionary_encode()
    words, parents = _expand_token_variants(tokens.dictionary)
    words = words.take(np.argsort(parents)).dictionary_encode()
    sort_keys = pa.table(
        {"size": pc.utf8_length(words.dictionary), "word": words.dictionary}
    )
    order = pc.sort_indices(
        sort_keys, [("size", "descending"), ("word", "ascending")]
    ).to_numpy()
    counts = np.bincount(parents, minlength=len(tokens.dictionary))
    token_ids = tokens.indices.to_numpy()
    word_ranks = np.argsort(order)[words.indices.to_numpy()][
        concat_ranges(sizes_to_offsets(counts)[token_ids], counts[token_ids])
    ]
    row_rank_pairs = np.sort(np.repeat(rows, counts[token_ids]) << 32 | word_ranks)
    row_rank_pairs = row_rank_pairs[run_offsets(row_rank_pairs)[:-1]]
    offsets = np.searchsorted(row_rank_pairs >> 32, np.arange(len(texts) + 1)).astype(
        np.int32
    )
    bags = pa.ListArray.from_arrays(
        offsets, words.dictionary.take(order[row_rank_pairs & 0xFFFFFFFF])
    )
    return pc.binary_join(bags, pa.scalar(" ", texts.type))


def _max_margin_per_group(
    groups: np.ndarray, margins: np.ndarray, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's maximum margin and its index, or -1 for both if no margin exceeds -1 (confidently clean)."""
    max_margins = np.full(num_groups, -1.0)
    max_indices = np.full(num_groups, -1)
    candidates = np.flatnonzero(margins > -1)
    np.maximum.at(max_margins, groups[candidates], margins[candidates])
    argmax_candidates = candidates[
        margins[candidates] == max_margins[groups[candidates]]
    ]
    np.maximum.at(max_indices, groups[argmax_candidates], argmax_candidates)
    return max_margins, max_indices


def _find_worst_words(machine: KernelMachine, texts: pa.Array) -> pa.StructArray:
    """Return the `stem` and `margin` of each text's most toxic word, and the runner-up token's margin as `backing`."""
    tokens, rows = _tokenize(texts)
    tokens = tokens.dictionary_encode()
    words, parents = _expand_token_variants(tokens.dictionary)
    encoded_words = words.dictionary_encode()
    token_ids = tokens.indices.to_numpy()
    word_margins = machine.margins(to_python_objects(encoded_words.dictionary))[
        encoded_words.indices.to_numpy()
    ]
    token_margins, worst_variants = _max_margin_per_group(
        parents, word_margins, len(tokens.dictionary)
    )
    position_margins = token_margins[token_ids]
    margins, positions = _max_margin_per_group(rows, position_margins, len(texts))
    found = positions >= 0
    worst_indices = np.zeros(len(texts), np.int64)
    worst_indices[found], position_margins[positions[found]] = (
        worst_variants[token_ids[positions[found]]],
        -1,
    )
    stems = pc.utf8_slice_codeunits(
        words.take(pa.array(worst_indices, mask=~found)), 0, min(STEM_CHARS)
    )
    runner_up_margins, _ = _max_margin_per_group(rows, position_margins, len(texts))
    return pa.StructArray.from_arrays(
        [stems, margins, runner_up_margins], ["stem", "margin", "backing"]
    )


def _find_ambiguous_stems(
    worst_words: pa.StructArray, signed_weights: np.ndarray
) -> tuple[str, ...]:
    """Return the stems that are the only flagged token more often in clean texts (negative weights) than toxic ones."""
    stems, margins, runner_up_margins = worst_words.flatten()
    is_only_match = (margins.to_numpy() > 0) & (runner_up_margins.to_numpy() <= 0)
    distinct_stems, stem_ids = np.unique(
        to_python_objects(stems.filter(is_only_match)), return_inverse=True
    )
    return tuple(
        distinct_stems[
            np.bincount(stem_ids, signed_weights[is_only_match]) < 0
        ].tolist()
    )


def _compute_text_margins(
    worst_words: pa.StructArray, ambiguous_stems: tuple[str, ...]
) -> np.ndarray:
    stems, margins, runner_up_margins = worst_words.flatten()
    return pc.if_else(
        pc.is_in(stems, pa.array(ambiguous_stems, stems.type)),
        runner_up_margins,
        margins,
    ).to_numpy()


def _infer_word_labels(
    words: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of insults (most confident first) and of harmless words, omitting inconclusive words.

    Each word is scored by the log-likelihood ratio (LLR) of its counts under the insult rate versus the base rate.
    A rare variant of an insult can qualify through the pooled LLR of all words that share its stem.
    """
    base_rate = (toxic_counts.sum() + 1) / (toxic_counts.sum() + clean_counts.sum() + 2)
    purity = max(INSULT_PURITY, (1 + base_rate) / 2)
    llr = toxic_counts * np.log(purity / base_rate) + clean_counts * np.log(
        (1 - purity) / (1 - base_rate)
    )
    pooled_llr, word_array = llr, pa.array(words)
    for stem_length in STEM_CHARS:
        stem_ids = (
            pc.utf8_slice_codeunits(word_array, 0, stem_length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        pooled_llr = np.maximum(pooled_llr, np.bincount(stem_ids, llr)[stem_ids])
    insults = np.flatnonzero(
        (llr > 0) & (pooled_llr >= min(np.log(len(words)), llr.max() / 2))
    )
    return insults[np.argsort(-llr[insults], kind="stable")][
        :MAX_INSULTS
    ], np.flatnonzero(llr < 0)


def _fit_kernel_machine(
    words: list[str], toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> KernelMachine:
    """Fit the SVM with hard negative mining, starting from the most frequent harmless words."""
    insults, harmless = (
        [words[index] for index in indices]
        for indices in _infer_word_labels(words, toxic_counts, clean_counts)
    )
    if not insults:
        return _EMPTY_KERNEL_MACHINE
    obfuscated = [
        f"{word[: len(word) // 2]}*{word[len(word) // 2 :]}" for word in insults
    ]
    machine, negatives, landmarks = None, [], insults[: LANDMARKS // 2]
    for _ in range(MINING_PASSES):
        if machine:
            harmless = [
                harmless[index]
                for index in np.argsort(-machine.margins(harmless), kind="stable")
            ]
        negatives += harmless[:NEGATIVES_PER_PASS]
        landmarks += harmless[: LANDMARKS // 2 // MINING_PASSES]
        harmless = harmless[NEGATIVES_PER_PASS:]
        sizes = [len(insults), len(obfuscated), len(negatives)]
        signs = np.repeat([1.0, 1.0, -1.0], sizes)
        costs = np.repeat([COST, COST / 4, COST], sizes)
        machine = KernelMachine.fit(
            insults + obfuscated + negatives, signs, costs, Landmarks(landmarks)
        )
    return machine


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level kernel SVM, the ambiguous stems that are not toxic on their own, and a text margin calibrator."""

    machine: KernelMachine
    ambiguous: tuple[str, ...]
    calibration: PlattCalibrator

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        labels: DataFrame,
        max_texts_per_class: int = MAX_TEXTS_PER_CLASS,
        max_words: int = MAX_WORDS,
    ) -> ToxicityModel:
        """Train on sentences or documents (doc_id, text) and their 0/1 labels (doc_id, toxic).

        Training uses at most `max_texts_per_class` labelled ids per class, sampled by hash, and the `max_words` most
        frequent words in their texts. Other labels and null ids are ignored, an id with both labels counts as toxic,
        and texts are deduplicated. If either class has no texts, every text scores about 0.
        """
        labels_df = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
            "doc_id"
        )
        labels_df = checkpoint_to_shared_dir(
            labels_df.agg(F.max("toxic").cast("int").alias("toxic"))
        )
        clean_df, toxic_df = (
            bounded_sample(
                labels_df.filter(f"toxic = {label}"), max_texts_per_class, "doc_id"
            )
            for label in (0, 1)
        )
        sample_df = texts.select("doc_id", "text").join(
            broadcast(clean_df.union(toxic_df)), "doc_id"
        )
        bags_df = sample_df.select(
            "toxic",
            make_block_udf(lambda: _build_word_bags, "string")(
                sanitise_text("text")
            ).alias("words"),
        )
        # Near-duplicates would make all their rare words look like insults.
        # They usually share their two longest words, so deduplicate on those.
        duplicate_groups = bags_df.groupBy(
            "toxic", substring_index("words", " ", 2).alias("family")
        )
        bags_df = checkpoint_to_shared_dir(
            duplicate_groups.agg(F.max("words").alias("words"))
        )

        words_df = bags_df.select(
            "toxic", explode(split("words", " ")).alias("word")
        ).filter("word != ''")
        counts_df = words_df.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), count("*").alias("texts")
        )
        vocabulary = (
            counts_df.orderBy(desc("texts"), xxhash64("word"))
            .limit(max_words)
            .toArrow()
        )
        toxic_counts = vocabulary["toxic"].to_numpy()
        clean_counts = vocabulary["texts"].to_numpy() - toxic_counts
        if not (toxic_counts.any() and clean_counts.any()):
            return cls(_EMPTY_KERNEL_MACHINE, (), PlattCalibrator(0.0, -10.0))
        machine = _fit_kernel_machine(
            vocabulary["word"].to_pylist(), toxic_counts, clean_counts
        )

        worst_word_col = make_block_udf(
            lambda: partial(_find_worst_words, machine), _WORST_WORD_SCHEMA
        )("words").alias("offence")
        scored = bounded_sample(
            bags_df.select("toxic", "family", worst_word_col),
            2 * max_texts_per_class,
            "family",
        ).toArrow()
        is_toxic = scored["toxic"].to_numpy()
        worst_words = scored["offence"].combine_chunks()
        class_counts = dict(labels_df.groupBy("toxic").count().collect())
        weights = np.array(
            [max(class_counts[label] / max_texts_per_class, 1) for label in (0, 1)]
        )[is_toxic]
        ambiguous_stems = _find_ambiguous_stems(
            worst_words, np.where(is_toxic, weights, -weights)
        )
        return cls(
            machine,
            ambiguous_stems,
            PlattCalibrator.fit(
                _compute_text_margins(worst_words, ambiguous_stems), is_toxic, weights
            ),
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text of any length is toxic. Null and empty texts score as clean."""

        def score_block(block: pa.Array) -> pa.Array:
            return pa.array(
                self.calibration(
                    _compute_text_margins(
                        _find_worst_words(self.machine, block), self.ambiguous
                    )
                )
            )

        return make_block_udf(lambda: score_block, "double", TEXT_BLOCK_BYTES)(
            sanitise_text(text)
        )

    def drop_toxic(
        self,
        docs: DataFrame,
        text_column: str = "text",
        threshold: float = TOXICITY_THRESHOLD,
    ) -> DataFrame:
        """Return the rows that score below the threshold, preserving all columns and duplicates. Does not shuffle."""
        return docs.filter(self.score(text_column) < threshold)
