"""Streaming hashtag counts and author sessionization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sha2,
    unhex,
    when,
)

from lakestage.functions.times import minutes_to_interval, time_bucket
from lakestage.lake import Lake
from lakestage.plans.tweets.posts import (
    HASHTAG,
    extract_prefixed_names,
    parse_posts,
    parse_posts_containing,
)
from lakestage.schemas import LONG, STRING, TIMESTAMP_NTZ, columns
from lakestage.streaming.views import (
    Change,
    MaterializedView,
    recompute_affected_groups,
)
from lakestage.workspace import checkpoint_eagerly

WINDOW_LENGTH, WINDOW_STEP = "24 hours", "6 hours"
SESSION_GAP_MINUTES = 30


def _post_dedup_keys() -> list[Column]:
    """Return the deduplication keys for a post, hashing its text to avoid storing it."""
    return [col("posted_at"), col("author"), unhex(sha2("text", 256)).alias("digest")]


def _refresh_windows(posts: DataFrame, _stored: DataFrame) -> Change:
    hashtags_df = posts.withColumn("hashtag", explode("hashtags"))
    window = F.window("posted_at", WINDOW_LENGTH, WINDOW_STEP)
    return recompute_affected_groups(
        hashtags_df.withColumn("window_start", window["start"]),
        ["window_start", "hashtag"],
        count("*").alias("n_posts"),
        count_distinct("author").alias("n_authors"),
    )


def _refresh_sessions(posts: DataFrame, stored: DataFrame) -> Change:
    """Merge the new posts with their authors' stored sessions.

    An author's posts within a time bucket as wide as the session gap always share a session, so
    they are pre-aggregated to one interval per bucket. This limits skew: even the most active
    author has no more intervals than there are buckets.
    """
    start = col("started_at")
    end = col("ended_at")
    new_intervals_df = (
        posts.filter("is_new")
        .groupBy("author", "is_new", time_bucket(col("posted_at"), SESSION_GAP_MINUTES))
        .agg(
            F.min("posted_at").alias("started_at"),
            F.max("posted_at").alias("ended_at"),
            count("*").alias("n_posts"),
        )
        .select(*stored.columns, "is_new")
    )
    existing_sessions_df = stored.join(
        new_intervals_df, "author", "left_semi"
    ).withColumn("is_new", lit(False))

    author_window = Window.partitionBy("author").orderBy(start, "is_new")
    max_previous_end = F.max(end).over(
        author_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_start = when(
        start - max_previous_end <= minutes_to_interval(SESSION_GAP_MINUTES), None
    ).otherwise(start)
    intervals_df = checkpoint_eagerly(
        new_intervals_df.unionByName(existing_sessions_df)
        .withColumn("opening", session_start)
        .withColumn("session", F.max("opening").over(author_window))
        .withColumn(
            "has_new", bool_or("is_new").over(Window.partitionBy("author", "session"))
        )
        .filter("has_new")
    )
    sessions_df = intervals_df.groupBy(
        "author", col("session").alias("started_at")
    ).agg(F.max(end).alias("ended_at"), F.sum("n_posts").alias("n_posts"))
    return Change(sessions_df, outdated=intervals_df.filter(~col("is_new")))


HASHTAG_COUNTS = MaterializedView(
    name="hashtag_counts",
    schema=columns(
        window_start=TIMESTAMP_NTZ, hashtag=STRING, n_posts=LONG, n_authors=LONG
    ),
    keys=["window_start", "hashtag"],
    summary_time="window_start",
    time_column="posted_at",
    reach_days=1,
    refresh=_refresh_windows,
)
AUTHOR_SESSIONS = MaterializedView(
    name="author_sessions",
    schema=columns(
        author=STRING, started_at=TIMESTAMP_NTZ, ended_at=TIMESTAMP_NTZ, n_posts=LONG
    ),
    # Key on the end time, since a new post can extend a session that started arbitrarily early.
    keys=["author", "ended_at"],
    summary_time="ended_at",
    time_column="posted_at",
    reach_days=0,
    refresh=_refresh_sessions,
)


def track_hashtags(lines_df: DataFrame, lake: Lake) -> DataFrame:
    """Count posts and distinct authors per hashtag in 24-hour windows that slide every six hours."""
    hashtags = extract_prefixed_names(HASHTAG).alias("hashtags")
    posts = parse_posts_containing(HASHTAG, lines_df).select(
        *_post_dedup_keys(), hashtags
    )
    return HASHTAG_COUNTS.follow(posts, lake)


def track_sessions(lines_df: DataFrame, lake: Lake) -> DataFrame:
    """Sessionize posts by author. A late post can extend a session or merge two sessions."""
    return AUTHOR_SESSIONS.follow(
        parse_posts(lines_df).select(*_post_dedup_keys()), lake
    )
