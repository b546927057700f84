"""DuckDB reference queries that define the expected output of the tweet jobs."""

from lakestage.functions.duckdb_sql import (
    parse_bracketed_timestamp,
    parse_iso_date,
    lower_ascii,
    null_if_missing,
    strip,
)

_AUTHOR = f"nullif({lower_ascii(strip('username'))}, '')"
_TERMS = f"regexp_extract_all({lower_ascii('tweet')}, '[a-z0-9]{{3,}}')"

SPLIT_LINES = "SELECT *, string_split(value, '|') AS fields FROM tweet_lines"

PARSED_LINES = f"""(
    SELECT *, string_split(({strip("fields[1]")})[2:-2], ' ')[1] AS date,
           regexp_replace(fields[2], '[^a-zA-Z0-9_]', ' ', 'g') AS username,
           regexp_replace(array_to_string(fields[3:], '|'), '[^a-zA-Z0-9]', ' ', 'g') AS tweet
    FROM ({SPLIT_LINES})
)"""

POSTS = rf"""
SELECT DISTINCT {parse_bracketed_timestamp("fields[1]")} AS posted_at,
       lower(regexp_extract(fields[2], '\w+')) AS author, {strip("fields[3]")} AS text
FROM ({SPLIT_LINES})
WHERE len(fields) = 3 AND posted_at IS NOT NULL AND author <> ''
"""


def _build_prefixed_names_sql(prefix: str, alias: str) -> str:
    names_sql = rf"regexp_extract_all({lower_ascii('text')}, '\B{prefix}(\w+)', 1)"
    return f"SELECT posted_at, author, unnest(list_distinct({names_sql})) AS {alias} FROM ({POSTS})"


HASHTAG_USES = _build_prefixed_names_sql("#", "hashtag")

STRUCTURE_TWEETS = f"""
SELECT source_file, line_no, replace(source_file, '.txt', '.csv') AS output_file,
       date, username, tweet
FROM {PARSED_LINES}
WHERE len(fields) = 3
"""

LOST_TWEET_LINES = f"""
SELECT source_file, line_no,
       CASE WHEN len(fields) < 3 THEN 'too_few_fields' WHEN len(fields) > 3 THEN 'too_many_fields'
            WHEN {null_if_missing("date")} IS NOT NULL AND {parse_iso_date("date")} IS NULL THEN 'bad_date'
       END AS reason,
       len(fields)::INT AS n_fields, value,
       CASE WHEN len(fields) > 3 THEN tweet END AS recovered_tweet
FROM {PARSED_LINES}
WHERE {strip("value")} <> '' AND reason IS NOT NULL
"""

REJOIN_BROKEN_TWEET_LINES = f"""
WITH RECURSIVE grown AS (
    SELECT source_file, line_no, 1::BIGINT AS n_lines, fields[3] AS text
    FROM ({SPLIT_LINES}) WHERE len(fields) = 3
    UNION ALL
    SELECT g.source_file, g.line_no, n_lines + 1, text || value
    FROM grown g JOIN tweet_lines l
      ON l.source_file = g.source_file AND l.line_no = g.line_no + n_lines
    WHERE NOT contains(value, '|') AND {strip("value")} <> ''
)
SELECT source_file, line_no, max(n_lines) AS n_lines,
       regexp_replace(arg_max(text, n_lines), '[^a-zA-Z0-9]', ' ', 'g') AS tweet
FROM grown
WHERE grown.n_lines > 1
GROUP BY source_file, line_no
"""

TRACE_TWEET_SOURCES = f"""
SELECT date, username, tweet, count(*) AS n_lines, count(DISTINCT source_file) AS n_files,
       first(source_file ORDER BY received_at, source_file, line_no) AS first_file,
       first(line_no ORDER BY received_at, source_file, line_no) AS first_line,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {PARSED_LINES}
WHERE len(fields) = 3
GROUP BY ALL
"""

TRENDING_HASHTAGS = f"""
WITH daily AS (
    SELECT posted_at::DATE AS posted_day, hashtag, count(*) AS n_posts
    FROM ({HASHTAG_USES}) GROUP BY ALL
),
rises AS (
    SELECT today.*, coalesce(before.n_posts, 0) AS previous_posts,
           today.n_posts - previous_posts AS rise
    FROM daily today LEFT JOIN daily before
      ON before.hashtag = today.hashtag AND before.posted_day = today.posted_day - 1
)
SELECT posted_day,
       row_number() OVER (PARTITION BY posted_day ORDER BY rise DESC, hashtag)::INT AS place,
       hashtag, n_posts, previous_posts, rise
FROM rises
WHERE rise > 0
QUALIFY place <= 10
"""

MENTION_EDGES = f"""
WITH edges AS (
    SELECT author, mentioned, count(*) AS n_posts, min(posted_at) AS first_at,
           max(posted_at) AS last_at
    FROM ({_build_prefixed_names_sql("@", "mentioned")})
    WHERE author <> mentioned
    GROUP BY ALL
)
SELECT *, EXISTS (FROM edges b WHERE b.author = a.mentioned AND b.mentioned = a.author) AS is_mutual
FROM edges a
"""

DAILY_TWEET_ACTIVITY = f"""
WITH tweets AS (
    SELECT date, {_AUTHOR} AS author, min(date) OVER (PARTITION BY author) AS first_date
    FROM (SELECT DISTINCT * FROM tweet_data WHERE date IS NOT NULL)
)
SELECT date, count(*) AS n_tweets, count(DISTINCT author) AS n_authors,
       count(DISTINCT author) FILTER (first_date = date) AS new_authors,
       (SELECT count(DISTINCT author) FROM tweets w WHERE w.date BETWEEN t.date - 6 AND t.date)
           AS week_authors,
       (SELECT author FROM tweets d WHERE d.date = t.date AND author IS NOT NULL
        GROUP BY author ORDER BY count(*) DESC, author LIMIT 1) AS top_author
FROM tweets t
GROUP BY date
"""

TOP_DAILY_TERMS = f"""
WITH usage AS (
    SELECT date, unnest(list_distinct({_TERMS})) AS term
    FROM (SELECT DISTINCT * FROM tweet_data WHERE date IS NOT NULL)
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, term)::INT AS place,
       term, count(*) AS n_tweets
FROM usage
GROUP BY date, term
QUALIFY place <= 20
"""

EXACT_DISTINCT_AUTHORS = f"""
SELECT grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS n_rows,
       count(DISTINCT author) AS n_authors
FROM (SELECT date, {_AUTHOR} AS author, unnest(['day', 'week', 'month']) AS grain FROM tweet_data)
WHERE date IS NOT NULL AND author IS NOT NULL
GROUP BY ALL
"""

EXACT_TERM_COUNTS = f"""
SELECT term, count(*) AS n FROM (SELECT unnest({_TERMS}) AS term FROM tweet_data) GROUP BY term
"""
