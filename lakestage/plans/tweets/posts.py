"""Extract posts, hashtags and mentions.

These are parsed from raw lines because staging drops the time of day and the `#` and `@` prefixes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    explode_outer,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    when,
)

from lakestage.functions.text import lower_ascii, strip
from lakestage.functions.values import parse_bracketed_timestamp
from lakestage.operators.graphs import page_rank
from lakestage.operators.ranking import top_n_per_group
from lakestage.operators.records import with_columns_no_pushdown
from lakestage.plans.tweets.structure import (
    HANDLE,
    MESSAGE,
    STAMP,
    filter_complete_lines,
)
from lakestage.workspace import checkpoint_eagerly

HASHTAG, MENTION = "#", "@"


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse `posted_at`, `author` and `text` from lines with a valid timestamp and a handle.

    Posts that were exported more than once are not deduplicated.
    """
    posts = with_columns_no_pushdown(
        filter_complete_lines(lines),
        posted_at=parse_bracketed_timestamp(get("fields", STAMP)),
        author=lower_ascii(regexp_extract(get("fields", HANDLE), r"\w+", 0)),
    ).filter(isnotnull("posted_at") & (col("author") != ""))
    return posts.select(
        "posted_at", "author", strip(get("fields", MESSAGE)).alias("text")
    )


def parse_posts_containing(substring: str, lines: DataFrame) -> DataFrame:
    """Apply `parse_posts` only to the lines that contain `substring`."""
    return parse_posts(lines.filter(col("value").contains(substring)))


def extract_prefixed_names(prefix: str) -> Column:
    """Extract distinct lowercase names that follow `prefix` at the start of a word in `text`."""
    names = regexp_extract_all("text", lit(rf"{prefix}(?<!\w{prefix})(\w+)"), 1)
    return array_distinct(transform(names, lambda name: lower_ascii(name)))


def find_trending_hashtags(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` hashtags, ranked by day-over-day increase in post count."""
    day = col("posted_day")
    n_posts = col("n_posts")
    daily_counts = (
        parse_posts_containing(HASHTAG, lines)
        .distinct()
        .withColumn("hashtag", explode(extract_prefixed_names(HASHTAG)))
        .groupBy(col("posted_at").cast("date").alias("posted_day"), "hashtag")
        .agg(count("*").alias("n_posts"))
    )
    hashtag_window = Window.partitionBy("hashtag").orderBy(day)
    is_consecutive_day = datediff(day, lag(day).over(hashtag_window)) == 1
    prev_day_count = when(
        is_consecutive_day, lag(n_posts).over(hashtag_window)
    ).otherwise(0)
    rising_hashtags = (
        daily_counts.withColumn("previous_posts", prev_day_count)
        .withColumn("rise", n_posts - col("previous_posts"))
        .filter(col("rise") > 0)
    )
    top_hashtags = top_n_per_group(
        rising_hashtags, ["posted_day"], [desc("rise"), "hashtag"], top_n
    )
    return top_hashtags.select(
        day, "place", "hashtag", n_posts, "previous_posts", "rise"
    )


def _count_mentions(lines: DataFrame) -> DataFrame:
    """Count posts per `author` and `mentioned` account, excluding self-mentions.

    `mentioned` is null for posts that mention no other account.
    """
    mentioned_accounts = array_remove(extract_prefixed_names(MENTION), col("author"))
    mentions = (
        parse_posts(lines)
        .distinct()
        .withColumn("mentioned", explode_outer(mentioned_accounts))
    )
    return mentions.groupBy("author", "mentioned").agg(
        count("*").alias("n_posts"),
        F.min("posted_at").alias("first_at"),
        F.max("posted_at").alias("last_at"),
    )


def build_mention_edges(lines: DataFrame) -> DataFrame:
    """Build directed mention edges with post counts, first and last timestamps, and `is_mutual`."""
    endpoints = ("author", "mentioned")
    pair_window = Window.partitionBy(least(*endpoints), greatest(*endpoints))
    edges = _count_mentions(lines).filter(isnotnull("mentioned"))
    return edges.withColumn("is_mutual", count("*").over(pair_window) == 2)


def compute_account_pagerank(lines: DataFrame) -> DataFrame:
    """Compute PageRank for every author and mentioned account, weighting edges by post count."""
    mention_counts = checkpoint_eagerly(
        _count_mentions(lines)
        .select("author", "mentioned", "n_posts")
        .toDF("src", "dst", "weight")
    )
    accounts = (
        mention_counts.withColumn("node", explode(array_compact(array("src", "dst"))))
        .groupBy("node")
        .agg(count_if(col("node") == col("dst")).alias("n_mentioners"))
    )
    ranked_accounts = page_rank(accounts, mention_counts.filter(isnotnull("dst")))
    return ranked_accounts.withColumnRenamed("node", "account")
