"""Author activity and term frequency metrics for staged tweets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    min_by,
    nullif,
    regexp_extract_all,
    sequence,
    spark_partition_id,
    struct,
    trunc,
    weekday,
    when,
)

from lakestage.functions.text import ALPHANUMERIC, lower_ascii, strip
from lakestage.operators.ranking import top_n_per_group
from lakestage.schemas import BINARY, DATE, LONG, columns

DAILY_SKETCHES_SCHEMA = columns(date=DATE, n_rows=LONG, authors=BINARY)

_WEEK_DAYS = 7
# 2^14 registers: at most 16 KiB per day, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The frequent-items sketch overcounts by at most 3.5 / _MAX_TRACKED_TERMS of all occurrences.
_MAX_TRACKED_TERMS = 10_000
_TERM_SKETCH_GROUPS = 256


def normalize_author() -> Column:
    """Trim and lowercase `username`, returning null if the result is empty."""
    return nullif(lower_ascii(strip("username")), lit(""))


def extract_terms() -> Column:
    """Extract lowercase tokens of three or more ASCII alphanumeric characters from `tweet`."""
    return regexp_extract_all(lower_ascii("tweet"), lit(f"[{ALPHANUMERIC}]{{3,}}"), 0)


def compute_daily_activity(tweets: DataFrame) -> DataFrame:
    """Compute each day's tweet count, top author, and active, new and rolling 7-day author counts.

    Each author-day is exploded into the days before that author's next active day, capped at a
    week. Counting those rows gives the rolling distinct author count without a second distinct.
    """
    date = col("date")
    has_author = isnotnull("author")
    author_days = (
        tweets.filter(date.isNotNull())
        .distinct()
        .groupBy(date, normalize_author().alias("author"))
        .agg(count("*").alias("n_tweets"))
    )
    author_window = Window.partitionBy("author").orderBy(date)
    days_covered = least(
        datediff(lead(date).over(author_window), date), lit(_WEEK_DAYS)
    )
    exploded_df = author_days.withColumns(
        {"is_first": lag(date).over(author_window).isNull(), "reach": days_covered}
    ).withColumn("age", explode(sequence(lit(0), col("reach") - 1)))

    is_active_day = col("age") == 0
    top_author_sort_key = when(
        is_active_day & has_author, struct(-col("n_tweets"), "author")
    )
    daily_metrics = exploded_df.groupBy(date_add(date, "age").alias("date")).agg(
        F.sum(when(is_active_day, col("n_tweets"))).alias("n_tweets"),
        count_if(is_active_day & has_author).alias("n_authors"),
        count_if(is_active_day & has_author & col("is_first")).alias("new_authors"),
        count_if(has_author).alias("week_authors"),
        min_by("author", top_author_sort_key).alias("top_author"),
    )
    return daily_metrics.filter(isnotnull("n_tweets"))


def get_daily_top_terms(tweets: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` terms, ranked by the number of tweets containing them."""
    term_counts = (
        tweets.filter(isnotnull("date") & isnotnull("tweet"))
        .distinct()
        .select("date", explode(array_distinct(extract_terms())).alias("term"))
        .groupBy("date", "term")
        .agg(count("*").alias("n_tweets"))
    )
    top_terms = top_n_per_group(
        term_counts, ["date"], [desc("n_tweets"), "term"], top_n
    )
    return top_terms.select("date", "place", "term", "n_tweets")


def build_daily_author_sketches(tweets: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of authors for each day."""
    tweet_authors = tweets.select("date", normalize_author().alias("author")).dropna()
    return tweet_authors.groupBy("date").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("author", _HLL_LG_CONFIG_K).alias("authors"),
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per day, week and month using only the daily sketches."""
    date = col("date")
    period_starts = {
        "day": date,
        "week": date_sub(date, weekday(date)),
        "month": trunc(date, "MM"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("n_rows", "authors", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("authors")).alias("approx_authors"),
        )
    )


def estimate_frequent_terms(
    tweets: DataFrame, min_support: float = 0.0015
) -> DataFrame:
    """Return the terms whose estimated fraction of all occurrences is at least `min_support`.

    Only fixed-size sketches are shuffled, not the vocabulary. A two-stage aggregation bounds the
    number of sketches that the final task has to merge.
    """
    occurrences = tweets.select(
        (spark_partition_id() % _TERM_SKETCH_GROUPS).alias("group"),
        explode(extract_terms()).alias("term"),
    )
    partial_sketches = occurrences.groupBy("group").agg(
        count("*").alias("n"),
        expr(f"approx_top_k_accumulate(term, {_MAX_TRACKED_TERMS})").alias("sketch"),
    )
    merged_sketch = partial_sketches.groupBy(lit(True)).agg(
        F.sum("n").alias("total_terms"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_TERMS})").alias("sketch"),
    )
    estimates = inline(expr(f"approx_top_k_estimate(sketch, {_MAX_TRACKED_TERMS})"))
    term_counts = merged_sketch.select(
        estimates.alias("term", "approx_count"), "total_terms"
    )
    return term_counts.filter(col("approx_count") >= min_support * col("total_terms"))
