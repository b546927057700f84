"""Tweet jobs. Jobs that write output use `lake`, defaulting to a scratch lake."""

from pyspark.sql import DataFrame, SparkSession

from lakestage.feeds import TWEETS
from lakestage.lake import Lake
from lakestage.plans.tweets import activity, posts, sentiment, structure, topics
from lakestage.sources.tables import read_lines, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir, "tweet_lines")


def _read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TWEETS.table)


def structure_tweets(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Parse exported lines into date, username and tweet, and write one CSV output per export."""
    lake = lake or Lake.scratch(spark)
    lines = _lines(spark, tables_dir)
    structure.write_tweets(lines, lake.structured(TWEETS))
    return structure.build_structured_tweets(lines)


def lost_tweet_lines(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Quarantine lines dropped before staging, recovering tweets that contain a pipe delimiter."""
    dropped_lines = structure.find_dropped_lines(_lines(spark, tables_dir))
    quarantine = (lake or Lake.scratch(spark)).table(
        "lost_tweet_lines", dropped_lines.schema
    )
    quarantine.insert_absent(dropped_lines)
    return quarantine.read()


def rejoin_broken_tweet_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassemble the full text of tweets that span multiple lines."""
    return structure.reassemble_multiline_tweets(
        read_table(spark, tables_dir, "tweet_lines")
    )


def trace_tweet_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each distinct tweet's first source and occurrence count, which staging discards."""
    return structure.build_tweet_lineage(_lines(spark, tables_dir))


def trending_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each day's ten fastest-rising hashtags."""
    return posts.find_trending_hashtags(_lines(spark, tables_dir))


def mention_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the edge list of the mention graph."""
    return posts.build_mention_edges(_lines(spark, tables_dir))


def mention_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank accounts by their PageRank in the mention graph."""
    return posts.compute_account_pagerank(_lines(spark, tables_dir))


def daily_tweet_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count tweets, active authors and first-time authors per day."""
    return activity.compute_daily_activity(_read_staged(spark, tables_dir))


def top_daily_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each day's top twenty terms by tweet count."""
    return activity.get_daily_top_terms(_read_staged(spark, tables_dir))


def approx_distinct_authors(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Upsert daily HyperLogLog sketches, and estimate distinct authors per day, week and month."""
    lake = lake or Lake.scratch(spark)
    sketch_table = lake.table("daily_author_sketches", activity.DAILY_SKETCHES_SCHEMA)
    sketch_table.merge(
        activity.build_daily_author_sketches(_read_staged(spark, tables_dir)), ["date"]
    )
    return activity.estimate_distinct_authors(sketch_table.read())


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the most frequent terms across all staged tweets in one pass with bounded memory."""
    return activity.estimate_frequent_terms(_read_staged(spark, tables_dir))


def tweet_sentiment(
    spark: SparkSession, tables_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Train a sentiment model on the labels, publish it with its accuracy, and score all lines."""
    tokenized_df = sentiment.tokenize_lines(_lines(spark, tables_dir))
    model, metrics = sentiment.train(
        tokenized_df, read_table(spark, tables_dir, "tweet_labels")
    )
    (lake or Lake.scratch(spark)).model("tweet_sentiment").publish(metrics, model)
    return sentiment.predict(model, tokenized_df).drop("tokens")


def tweet_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a topic model and assign each distinct tweet its dominant topic."""
    return topics.assign_dominant_topics(_read_staged(spark, tables_dir))
