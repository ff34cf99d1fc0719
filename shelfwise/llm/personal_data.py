"""Detect and redact personal data (PII).

Strict pattern matches are always accepted. Loose patterns generate many more candidate spans, which may overlap.
Boosted trees score each candidate on format and context features, and calibrated thresholds filter the results.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfwise.llm.boosting import (
    BoostedTrees,
    Calibration,
    fit_calibration,
    fit_trees,
    threshold_for_precision,
)
from shelfwise.llm.span_candidates import (
    KINDS,
    Span,
    find_loose_spans,
    extract_span_features,
    find_strict_spans,
)
from shelfwise.llm.tasks import map_texts

_OUTPUT_SCHEMA = """
    spans array<struct<kind string, start long, end long, probability double, is_strict boolean>>,
    redacted_text string
"""

# Score candidates in batches, since a long numeric table can produce millions of them.
_SCORING_BATCH_SIZE = 2_000

# Every Nth example is held out from training and used for calibration.
_HOLDOUT_INTERVAL = 4


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    probability: float
    is_strict: bool


class Detector(NamedTuple):
    """PII detector made up of boosted trees, their calibration and per-kind probability thresholds for redaction."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def findings(self, text: str) -> list[Finding]:
        """Return all strict matches, plus non-overlapping accepted candidates selected greedily by probability."""
        selected, covered = [], bytearray(len(text))
        strict_findings = (
            Finding(*span, 1.0, True) for span in find_strict_spans(text)
        )
        for finding in (
            *strict_findings,
            *sorted(
                self._accepted(text), key=lambda x: (-x.probability, x.start, -x.end)
            ),
        ):
            if finding.is_strict or not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\x01" * (
                    finding.end - finding.start
                )
                selected.append(finding)
        return sorted(
            selected, key=lambda finding: (finding.start, KINDS.index(finding.kind))
        )

    def _accepted(self, text: str) -> Iterator[Finding]:
        candidates = find_loose_spans(text)
        while spans := list(islice(candidates, _SCORING_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(text, span) for span in spans], float
            )
            for span, probability in zip(
                spans,
                self.calibration.probabilities(self.trees.margins(features)).tolist(),
            ):
                if probability >= self.thresholds[span.kind]:
                    yield Finding(*span, probability, False)


def fit_detector(
    examples: Iterable[tuple[str, Sequence[Span]]],
    precision: float = 0.98,
    max_examples: int = 20_000,
) -> Detector:
    """Train a detector on the first ``max_examples`` annotated sentences, e.g. from ``generate_synthetic_examples``.

    A candidate is labelled positive if it exactly matches an annotated span. Each kind uses the lowest threshold that
    reaches the target ``precision`` on the holdout set; if none does, only strict matches of that kind are accepted.
    """
    rows = [
        (
            extract_span_features(text, span),
            span in annotated_spans,
            index % _HOLDOUT_INTERVAL == 0,
        )
        for index, (text, annotated_spans) in enumerate(islice(examples, max_examples))
        for span in find_loose_spans(text or "")
    ]
    if len({is_holdout for _, _, is_holdout in rows}) < 2:
        raise ValueError("The examples hold too few candidates to learn from.")
    features, labels, is_holdout = map(np.array, zip(*rows))
    trees = fit_trees(features[~is_holdout], labels[~is_holdout])
    features, labels = features[is_holdout], labels[is_holdout]
    calibration = fit_calibration(trees.margins(features), labels)
    probabilities = calibration.probabilities(trees.margins(features))
    thresholds = {
        kind: threshold_for_precision(
            probabilities[kind_mask], labels[kind_mask], precision
        )
        for kind, kind_mask in zip(KINDS, features.T == 1)
    }
    return Detector(trees, calibration, thresholds)


def redact_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Return each document's PII ``spans`` and its ``redacted_text``, with spans replaced by tags like ``[EMAIL]``.

    Spans are sorted by start offset, then by ``KINDS`` order. Offsets are in code points and the end is exclusive. Only
    strict matches of different kinds can overlap, in which case they share the first span's tag.

    Null or empty text yields no spans and an empty ``redacted_text``. Returns one row per input row, even for null ids.
    """

    def redact(text: str) -> list[tuple]:
        findings = detector.findings(text)
        parts = []
        cursor = 0
        for finding in findings:
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
            cursor = max(cursor, finding.end)
        return [(findings, "".join([*parts, text[cursor:]]))]

    return map_texts(docs, lambda: redact, _OUTPUT_SCHEMA)
