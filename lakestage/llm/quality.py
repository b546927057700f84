"""Document quality filtering: two hard limits, then an isolation forest over text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, lit

from lakestage.llm.arrays import apply_text_udf
from lakestage.llm.calibration import calibrate_thresholds
from lakestage.llm.isolation_forest import IsolationForest
from lakestage.llm.sampling import collect_training_sample
from lakestage.llm.text_statistics import STATISTICS, count_statistics, text_statistics
from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SAMPLE_ROWS = 20_000
# Fallback for when calibration is impossible, as it needs both good and bad labelled rows.
DEFAULT_THRESHOLD = 0.72
# At one long per row, the broadcast hash table is about 64 MB.
_MAX_BROADCAST_LABELS = 2_000_000


def fails_hard_limits(
    statistics: Column | dict[str, np.ndarray],
) -> Column | np.ndarray:
    """Return whether a text is too short or consists mostly of repeated phrases."""
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _extract_features(statistics: pa.StructArray) -> np.ndarray:
    """Return length-normalized ratio features, roughly in the range 0 to 1."""
    counts = {
        name: statistics.field(name).to_numpy().astype(float) for name in STATISTICS
    }
    n_words, n_chars, n_lines = (
        np.maximum(counts[name], 1) for name in ("n_words", "word_chars", "n_lines")
    )
    per_char = ("n_symbols", "n_other_signs", "n_capitals", "n_digits")
    per_word = (
        "n_symbols",
        "n_stops",
        "n_short_words",
        "n_commonest_word",
        "n_repeat_words",
    )
    return np.column_stack(
        [
            *(counts[name] / n_chars for name in per_char),
            *(counts[name] / n_words for name in per_word),
            counts["n_dup_lines"] / n_lines,
            np.log10(n_chars / n_words),
            np.log1p(counts["n_distinct_words"]) / np.log1p(n_words),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier for `text_statistics` structs. Without a forest, every score is 0."""

    forest: IsolationForest | None
    threshold: float = DEFAULT_THRESHOLD

    def verdicts(self, statistics: pa.Array) -> pa.Array:
        """Return structs of `base_failed`, `anomaly` (about 0.5 for typical text) and `kept`."""
        counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
        failed = fails_hard_limits(counts)
        anomaly_scores = (
            self.forest.scores(_extract_features(statistics))
            if self.forest
            else 0.0 * failed
        )
        columns = map(
            pa.array,
            (failed, anomaly_scores, ~failed & (anomaly_scores < self.threshold)),
        )
        return pa.StructArray.from_arrays(
            list(columns), ["base_failed", "anomaly", "kept"]
        )

    def verdict(self, statistics: Column) -> Column:
        """Apply `verdicts` to a column using an Arrow UDF."""

        def predict(batch: pa.Array) -> pa.Array:
            return self.verdicts(batch)

        return arrow_udf(predict, "base_failed boolean, anomaly double, kept boolean")(
            statistics
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `statistics` for each row."""
    return docs.select("doc_id", text_statistics(col("text")).alias("statistics"))


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    false_rejection_cost: float = 2.0,
) -> QualityModel:
    """Fit a quality model on the materialized output of `compute_document_statistics`.

    `labels` has `doc_id` and `quality` (0 for bad, 1 for good). Only documents within the hard
    limits are used. The forest is fitted on at most `sample_rows` good documents, or on unlabelled
    ones if none is labelled good. The threshold is calibrated on all labelled documents. Label rows
    containing a null are ignored, and conflicting labels resolve to bad.
    """
    resolved_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_bad"))
    )
    within_limits = doc_stats.filter(~fails_hard_limits(col("statistics")))
    labelled_stats = lookup_join(within_limits, resolved_labels, ["doc_id"])
    with Snapshot.of(labelled_stats, n_bad=count_if("is_bad")) as labelled:
        n_bad = labelled.metrics["n_bad"]
        n_good = labelled.metrics["n_rows"] - n_bad
        unlabelled = lookup_join(
            within_limits, resolved_labels, ["doc_id"], "left_anti"
        )
        training_data = labelled.rows.filter("NOT is_bad") if n_good else unlabelled
        sample = collect_training_sample(
            training_data.select("doc_id", "statistics"), sample_rows
        )
        features = _extract_features(sample["statistics"].combine_chunks())
        model = QualityModel(IsolationForest.fit(features) if len(features) else None)
        if not (n_good and n_bad):
            return model
        scored = labelled.rows.select(
            lit("anomaly").alias("kind"),
            model.verdict(col("statistics"))["anomaly"].alias("score"),
            col("is_bad").alias("is_positive"),
        )
        return QualityModel(
            model.forest, calibrate_thresholds(scored, false_rejection_cost)["anomaly"]
        )


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> QualityModel:
    """Run `fit_quality_model`, computing statistics only for labelled documents when possible.

    Falls back to the full corpus if no good label applies or there are too many labelled IDs to
    broadcast. The model is the same either way, and document text is never shuffled.
    """

    def fit(training_docs: DataFrame) -> QualityModel:
        with Snapshot.of(compute_document_statistics(training_docs)) as doc_stats:
            return fit_quality_model(doc_stats.rows, labels, sample_rows)

    labelled_ids = labels.select("doc_id", "quality").dropna().select("doc_id")
    if labelled_ids.count() > _MAX_BROADCAST_LABELS:
        return fit(docs)
    model = fit(docs.join(broadcast(labelled_ids), "doc_id", "left_semi"))
    return model if model.forest else fit(docs)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return each row's `doc_id`, statistics, `base_failed`, `anomaly`, `kept` and `threshold`.

    `base_failed` flags text outside the hard limits, including null or empty text. Long text is
    never truncated. A score equal to the threshold is rejected. Duplicate rows and rows with a null
    ID are scored like any other row. Other columns are ignored.
    """
    doc_stats = Snapshot.of(compute_document_statistics(docs)).rows
    model = fit_quality_model(doc_stats, labels, sample_rows)
    return doc_stats.withColumn("verdict", model.verdict(col("statistics"))).select(
        "doc_id", "statistics.*", "verdict.*", lit(model.threshold).alias("threshold")
    )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Filter out rows rejected by `model` without a shuffle. All columns are preserved."""

    def passes_quality_check(texts: pa.Array) -> pa.Array:
        return model.verdicts(count_statistics(texts)).field("kept")

    return docs.filter(apply_text_udf(passes_quality_check, "boolean", col("text")))
