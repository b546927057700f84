"""Remove duplicate rows left by loads that follow SQL unique constraint semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from lakestage.operators.row_sets import any_null
from lakestage.sinks.stored_table import StoredTable
from lakestage.workspace import observe_metrics


def compact(table: StoredTable) -> DataFrame:
    """Deduplicate and rewrite `table`, returning a single row of before and after metrics.

    The existing files stay active until the new ones are fully written. The rewrite also compacts
    the small files accumulated across loads.
    """
    row_counts, observation = observe_metrics(
        table.read().groupBy(*table.schema.names).count(),
        rows_before=coalesce(F.sum("count"), lit(0)),
        repeated_rows=count_if(col("count") > 1),
    )
    table.replace(row_counts)
    metrics_before = {
        name: lit(value).cast("long").alias(name)
        for name, value in observation.get.items()
    }
    return table.read().agg(
        metrics_before["rows_before"],
        count("*").alias("rows_after"),
        metrics_before["repeated_rows"],
        count_if(any_null(table.schema.names)).alias("null_rows_after"),
    )
