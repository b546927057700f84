"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from lakestage.functions.duckdb_sql import (
    union_new_rows,
    parse_iso_date,
    null_if_missing,
)
from lakestage.plans.temperatures.duckdb_sql import (
    ACCEPTED_RAW_READINGS,
    RAW_SENSOR_READINGS,
)
from lakestage.plans.tweets.duckdb_sql import HASHTAG_USES, POSTS, STRUCTURE_TWEETS

LOADED_TEMPERATURES = union_new_rows(
    "warehouse_temperature",
    f"SELECT id, room_id, noted_date, temp, in_out FROM ({ACCEPTED_RAW_READINGS})",
)

LOADED_TWEETS = union_new_rows(
    "tweet_data",
    f"""
    SELECT {parse_iso_date("date")}, {null_if_missing("username")}, {null_if_missing("tweet")}
    FROM ({STRUCTURE_TWEETS})
    WHERE {null_if_missing("date")} IS NULL OR {parse_iso_date("date")} IS NOT NULL
    """,
)

HOURLY_TEMPERATURE = f"""
SELECT room_id, side, date_trunc('hour', noted_date) AS hour_start, count(*) AS n_readings,
       min(temp) AS min_temp, max(temp) AS max_temp, avg(temp) AS mean_temp
FROM (SELECT DISTINCT id, room_id, side, noted_date, temp FROM ({RAW_SENSOR_READINGS}))
WHERE noted_date IS NOT NULL
GROUP BY ALL
"""

LATEST_ROOM_READING = f"""
SELECT room_id, side, noted_date, temp, source_file, line_no
FROM ({RAW_SENSOR_READINGS})
WHERE noted_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY room_id, side
    ORDER BY noted_date DESC, received_at DESC, source_file DESC, line_no DESC
) = 1
"""

HASHTAG_COUNTS = f"""
SELECT time_bucket(INTERVAL 6 HOUR, posted_at) - to_hours(back) AS window_start, hashtag,
       count(*) AS n_posts, count(DISTINCT author) AS n_authors
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM ({HASHTAG_USES}))
GROUP BY ALL
"""

AUTHOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        posted_at > lag(posted_at) OVER (PARTITION BY author ORDER BY posted_at)
                    + INTERVAL 30 MINUTE, true
    ) AS starts
    FROM ({POSTS})
)
SELECT author, min(posted_at) AS started_at, max(posted_at) AS ended_at, count(*) AS n_posts
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY author ORDER BY posted_at) AS run FROM marked)
GROUP BY author, run
"""
