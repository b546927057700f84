"""DuckDB reference queries defining the expected output of the staging table jobs."""

from pyspark.sql.types import StructField

from lakestage.feeds import FEEDS, Feed
from lakestage.schemas import STRING


def _build_compaction_sql(feed: Feed) -> str:
    has_null = " OR ".join(f"{name} IS NULL" for name in feed.schema.names)
    return f"""
    SELECT '{feed.table}' AS staging_table, coalesce(sum(copies), 0)::BIGINT AS rows_before,
           count(*) AS rows_after, count(*) FILTER (copies > 1) AS repeated_rows,
           count(*) FILTER ({has_null}) AS null_rows_after
    FROM (SELECT *, count(*) AS copies FROM {feed.table} GROUP BY ALL)
    """


def _build_profile_sql(feed: Feed, field: StructField) -> str:
    name = field.name
    max_length = "NULL"
    n_padded = "NULL"
    if field.dataType == STRING:
        max_length = f"max(length({name}))"
        n_padded = f"count(*) FILTER ({name} LIKE ' %' OR {name} LIKE '% ')"
    return f"""
    SELECT '{feed.table}' AS staging_table, '{name}' AS column_name, count(*) AS n_rows,
           count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct,
           ({max_length})::INT AS max_length, ({n_padded})::BIGINT AS n_padded
    FROM {feed.table}
    """


COMPACT_STAGING_TABLES = "UNION ALL".join(map(_build_compaction_sql, FEEDS))

PROFILE_STAGING_COLUMNS = "UNION ALL".join(
    _build_profile_sql(feed, field) for feed in FEEDS for field in feed.schema
)
