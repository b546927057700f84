"""Decision threshold calibration from the scores of all labelled rows."""

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, least, lit

_THRESHOLD_STEPS = 1000


def calibrate_thresholds(
    scored_df: DataFrame, false_positive_cost: float
) -> dict[str, float]:
    """Return the `score` threshold that minimizes misclassification cost for each `kind`.

    Scores range from 0 to 1 and `is_positive` is the label. A false negative costs 1 and a false
    positive costs `false_positive_cost`. Ties resolve to the middle threshold to maximize the
    margin. Only a histogram of the scores is collected to the driver.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histograms = defaultdict(lambda: np.zeros((2, _THRESHOLD_STEPS + 1), np.int64))
    for kind, is_positive, bin_idx, count in (
        scored_df.groupBy("kind", "is_positive", score_bin).count().collect()
    ):
        histograms[kind][int(is_positive), bin_idx + 1] = count

    thresholds = {}
    for kind, histogram in histograms.items():
        negatives_below, positives_below = histogram.cumsum(axis=1)
        costs = positives_below + false_positive_cost * (
            negatives_below[-1] - negatives_below
        )
        min_cost_bins = np.flatnonzero(costs == costs.min())
        thresholds[kind] = (
            int(min_cost_bins[len(min_cost_bins) // 2]) / _THRESHOLD_STEPS
        )
    return thresholds
