"""PII detection and redaction: generate candidate spans, score them with boosted trees, and filter by threshold."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from vulnlake.errors import InputError
from vulnlake.functions.batches import as_lists, to_matrix
from vulnlake.llm.batches import to_python_objects, make_block_udf, sanitise_text
from vulnlake.llm.learning import BoostedTrees, PlattCalibrator, bounded_sample
from vulnlake.llm.personal_spans import PII_KINDS, SpanFinder, Span
from vulnlake.session import checkpoint_to_shared_dir

MAX_CANDIDATES, TREES, DEPTH = 50_000, 80, 5
# Every fourth candidate is held out for calibration. A false negative costs MISS_COST times a false positive.
CALIBRATION_STRIDE, MISS_COST = 4, 2.0
CANDIDATE_BATCH_SIZE = 10_000

_DETECTIONS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, probability: double, proven: boolean>>"
_DETECTION_FIELDS = dict(
    kind=pa.string(),
    start=pa.int64(),
    end=pa.int64(),
    probability=pa.float64(),
    proven=pa.bool_(),
)


class _Detection(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    proven: bool


def _select_detections(
    detections: list[_Detection], text_length: int
) -> list[_Detection]:
    covered = np.zeros(text_length, bool)
    selected = []
    for span in sorted(
        detections,
        key=lambda span: (not span.proven, -span.probability, span.start - span.end),
    ):
        if span.proven or not covered[span.start : span.end].all():
            covered[span.start : span.end] = True
            selected.append(span)
    return sorted(
        selected, key=lambda span: (PII_KINDS.index(span.kind), span.start, span.end)
    )


def _batch_candidates(
    finder: SpanFinder,
) -> Iterator[tuple[tuple[int, ...], tuple[Span, ...], np.ndarray]]:
    candidates = finder.candidates()
    while batch := list(islice(candidates, CANDIDATE_BATCH_SIZE)):
        rows, spans, features = zip(*batch)
        yield rows, spans, np.array(features, np.float32)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ground_truth = [
            {Span(**span) for span in spans or () if span}
            for spans in batch["spans"].to_pylist()
        ]
        for rows, spans, features in _batch_candidates(SpanFinder(batch["text"])):
            labels = [span in ground_truth[row] for row, span in zip(rows, spans)]
            kinds = [span.kind for span in spans]
            yield pa.record_batch(
                {"kind": kinds, "features": as_lists(features), "label": labels}
            )


def _find_min_cost_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        predictions = probabilities >= threshold
        return MISS_COST * np.sum(labels & ~predictions) + np.sum(
            predictions & ~labels
        ), abs(threshold - 1 / (1 + MISS_COST))

    return min((step / 20 for step in range(4, 20)), key=compute_cost)


def _mask_spans(text: str, found: list[_Detection]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(found, key=lambda span: (span.start, -span.end)):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join(parts) + text[offset:]


@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees over a candidate's format and context, with probability calibration and per-kind thresholds."""

    trees: BoostedTrees
    calibration: PlattCalibrator
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated: DataFrame, max_candidates: int = MAX_CANDIDATES
    ) -> PersonalDataModel:
        """Train on up to `max_candidates` hash-sampled candidates from rows of (text, spans(kind, start, end))."""
        texts_df = checkpoint_to_shared_dir(
            annotated.select(sanitise_text("text").alias("text"), "spans")
        )
        labelled_df = texts_df.mapInArrow(
            _label_candidates, "kind string, features array<float>, label boolean"
        )
        sample = bounded_sample(
            checkpoint_to_shared_dir(labelled_df), max_candidates, "features", "label"
        ).toArrow()
        if len(sample) < CALIBRATION_STRIDE:
            raise InputError(
                "The annotated texts have too few candidates to learn from."
            )
        kinds, features, labels = (
            sample["kind"].to_numpy(),
            to_matrix(sample["features"]),
            sample["label"].to_numpy(),
        )
        is_holdout = np.arange(len(labels)) % CALIBRATION_STRIDE == 0
        trees = BoostedTrees.fit(
            features[~is_holdout], labels[~is_holdout], TREES, DEPTH
        )
        margins, kinds, labels = (
            trees.margins(features[is_holdout]),
            kinds[is_holdout],
            labels[is_holdout],
        )
        calibration = PlattCalibrator.fit(margins, labels)
        probabilities = calibration(margins)
        return cls(
            trees,
            calibration,
            {
                k: _find_min_cost_threshold(
                    probabilities[kinds == k], labels[kinds == k]
                )
                for k in PII_KINDS
            },
        )

    def _found(self, texts: pa.Array) -> list[list[_Detection]]:
        finder = SpanFinder(texts)
        detections = defaultdict(list)
        for row, span in finder.proven():
            detections[row].append(_Detection(*span, 1.0, True))
        for rows, spans, features in _batch_candidates(finder):
            for row, span, probability in zip(
                rows, spans, self.calibration(self.trees.margins(features)).tolist()
            ):
                if probability >= self.thresholds[span.kind]:
                    detections[row].append(_Detection(*span, probability, False))
        return [
            (
                _select_detections(detections[row], len(finder.texts[row]))
                if row in detections
                else []
            )
            for row in range(len(texts))
        ]

    def find(self, text: Column | str) -> Column:
        """Return the PII spans (kind, start, end, probability, proven) in the text, sorted by kind and then start.

        Texts of any length are scanned in full. Offsets are in code points, and `end` is exclusive. A well-formed
        email, IP address, card number or international phone number is marked `proven` and always returned. Other
        candidates that meet their kind's threshold are selected in descending order of probability, unless already
        fully covered by selected spans. A null or empty text has no spans. No shuffle is required.
        """

        def detect_spans(block: pa.Array) -> pa.Array:
            return pa.array(self._found(block), pa.list_(pa.struct(_DETECTION_FIELDS)))

        return make_block_udf(lambda: detect_spans, _DETECTIONS_SCHEMA)(
            sanitise_text(text)
        )

    def redact(self, text: Column | str) -> Column:
        """Replace each span detected by `find` with its kind, e.g. "[EMAIL]". Overlapping spans are merged."""

        def redact_block(block: pa.Array) -> pa.Array:
            return pa.array(
                map(_mask_spans, to_python_objects(block), self._found(block)),
                pa.string(),
            )

        return make_block_udf(lambda: redact_block, "string")(sanitise_text(text))
