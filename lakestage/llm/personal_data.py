"""PII detection and redaction using strict patterns and a boosted-tree candidate classifier."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from lakestage.llm.arrays import sanitize_text
from lakestage.llm.boosting import BoostedTrees
from lakestage.llm.calibration import calibrate_thresholds
from lakestage.llm.personal_candidates import (
    PREFILTER_PATTERN,
    KINDS,
    N_FEATURES,
    find_candidate_spans,
    find_pattern_spans,
    extract_span_features,
)
from lakestage.llm.sampling import collect_training_sample
from lakestage.llm.spans import Span, detect_spans, redact_text
from lakestage.operators.tasks import Record, map_batches
from lakestage.workspace import Snapshot

# Prepended to the kind of model-detected spans to distinguish them from pattern matches.
MODEL_KIND_PREFIX = "likely_"
_UNCALIBRATED_THRESHOLD = 0.5
_SCORING_BATCH_SIZE = 4096


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, N_FEATURES)


@dataclass(frozen=True)
class PersonalDataModel:
    """Classifier that accepts PII candidates scoring above the threshold for their kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    def _accepted(self, text: str) -> Iterator[Span]:
        for batch in batched(find_candidate_spans(text), _SCORING_BATCH_SIZE):
            scores = self.trees.probabilities(
                np.array([extract_span_features(text, s) for s in batch])
            )
            for span, score in zip(batch, scores.tolist()):
                if score > self.thresholds.get(span.kind, _UNCALIBRATED_THRESHOLD):
                    yield span._replace(score=score)

    def spans(self, text: str) -> list[Span]:
        """Return pattern spans followed by model spans, each ordered by kind and start offset.

        Candidates are selected in descending score order, skipping any already fully covered.
        """
        pattern_spans = find_pattern_spans(text)
        model_spans = []
        covered = np.zeros(len(text), bool)
        for span in pattern_spans:
            covered[span.start : span.end] = True
        for span in sorted(self._accepted(text), key=lambda span: -span.score):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                model_spans.append(span)
        model_spans.sort(key=lambda span: (KINDS.index(span.kind), span.start))
        return pattern_spans + [
            span._replace(kind=MODEL_KIND_PREFIX + span.kind) for span in model_spans
        ]


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Record]:
    for example in (row for batch in batches for row in batch.to_pylist()):
        true_spans = {
            (s["kind"], s["start"], s["end"]) for s in example["spans"] or () if s
        }
        for span in find_candidate_spans(example["text"]):
            yield {
                "kind": span.kind,
                "features": extract_span_features(example["text"], span),
                "is_positive": span[:3] in true_spans,
                "draw": example["draw"],
            }


def fit_personal_data_model(
    examples: DataFrame, sample_rows: int = 100_000, false_positive_cost: float = 0.5
) -> PersonalDataModel:
    """Train on `examples`, which has `text` and ground-truth `spans` with kinds from `KINDS`.

    The trees are fitted on at most `sample_rows` candidates from 75% of the texts. Thresholds are
    calibrated on all candidates from the held-out 25%. By default, a false negative (leaked PII)
    costs twice as much as a false positive. A model with no training data rejects all candidates.
    """
    texts = examples.select(
        sanitize_text().alias("text"), "spans", xxhash64("text").alias("draw")
    )
    schema = StructType.fromDDL(
        "kind string, features array<int>, is_positive boolean, draw long"
    )
    is_held_out = pmod("draw", lit(4)) == 0
    with Snapshot.of(map_batches(texts, _label_candidates, schema)) as candidates:
        sample = collect_training_sample(
            candidates.rows.filter(~is_held_out), sample_rows
        )
        features = _to_feature_matrix(sample["features"].combine_chunks())
        trees = BoostedTrees.fit(features, sample["is_positive"].to_numpy())

        @arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(trees.probabilities(_to_feature_matrix(features)))

        scored = candidates.rows.filter(is_held_out).withColumn(
            "score", score("features")
        )
        return PersonalDataModel(
            trees, calibrate_thresholds(scored, false_positive_cost)
        )


def scan_personal_data(docs: DataFrame, model: PersonalDataModel) -> DataFrame:
    """Return `doc_id` and the detected PII `spans` for each row, without a shuffle.

    The kinds `email`, `ip`, `card` and `phone` are strict matches and are always reported. The
    `likely_` kinds come from the model: obfuscated addresses, IPv6 addresses, mistyped card
    numbers, local phone numbers, national IDs, bank accounts and dates of birth.

    Null or empty text yields no spans, and long text is never truncated. Score ties between
    overlapping candidates are broken by kind, then position. Rows are processed independently, so
    duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    return docs.select(
        "doc_id",
        detect_spans(col("text"), model.spans, PREFILTER_PATTERN).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame, model: PersonalDataModel, mask: str = "[PERSONAL]"
) -> DataFrame:
    """Replace all detected PII with `mask`. Null text and other columns are unchanged."""
    return docs.withColumn(
        "text", redact_text(col("text"), model.spans, PREFILTER_PATTERN, mask)
    )
