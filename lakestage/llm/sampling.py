"""Bounded-size training samples for models fitted in a single process."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_SAMPLING_RANGE = 1 << 48
# Oversampling margin, so random variation does not leave very small samples short of rows.
_OVERSAMPLE_ROWS = 100


def collect_training_sample(df: DataFrame, n_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most `n_rows` rows from the materialized `df`.

    The sample and its order are independent of partitioning. Rows are prefiltered by hash, so only
    about `2 * n_rows` are sorted regardless of the number of tasks. Duplicate rows pass or fail the
    prefilter together.
    """
    row_hash = pmod(xxhash64(*df.columns), lit(_SAMPLING_RANGE))
    fraction = (2 * n_rows + _OVERSAMPLE_ROWS) / max(df.count(), 1)
    return (
        df.filter(row_hash < _SAMPLING_RANGE * fraction)
        .orderBy(row_hash, *df.columns)
        .limit(n_rows)
        .toArrow()
    )
