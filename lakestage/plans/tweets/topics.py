"""Tweet topic modelling using latent Dirichlet allocation (LDA) over hashed terms."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    when,
)

from lakestage.functions.aggregates import concat_ordered
from lakestage.operators.joins import lookup_join
from lakestage.operators.ranking import top_n_per_group
from lakestage.operators.sizing import choose_task_count
from lakestage.plans.tweets.activity import extract_terms
from lakestage.workspace import (
    run_concurrently,
    checkpoint_with_metrics,
    checkpoint_eagerly,
)

# Feature hashing bounds the model size regardless of vocabulary size.
_N_FEATURES = 1 << 18
_MIN_TWEETS_PER_TERM = 5
# Terms above this document frequency, such as the brand and fillers, do not distinguish topics.
_MAX_SHARE_PER_TERM = 0.1
# A term that follows the same word at least this often is treated as part of a collocation.
_MAX_PHRASE_SHARE = 0.4
# Poor initialization can merge two subjects into one topic, so keep the best of several restarts.
_N_STARTS = 3


def _select_informative_terms(tweets: DataFrame, n_tweets: int) -> DataFrame:
    """Return each `term` that can distinguish topics, with its hashed `feature` index.

    Only the first word of a collocation is kept. Otherwise its co-occurring words would form a
    spurious topic.
    """
    occurrences = tweets.select("terms", posexplode("terms").alias("place", "term"))
    bigram_counts = occurrences.groupBy(
        "term", get("terms", col("place") - 1).alias("previous")
    ).count()
    term_count = F.sum("count")
    max_bigram_count = F.max(when(isnotnull("previous"), col("count")))
    term_stats = bigram_counts.groupBy("term").agg(
        term_count.alias("n"),
        coalesce(max_bigram_count / term_count, lit(0.0)).alias("phrase_share"),
    )
    in_frequency_range = col("n").between(
        _MIN_TWEETS_PER_TERM, _MAX_SHARE_PER_TERM * n_tweets
    )
    informative_terms = term_stats.filter(
        in_frequency_range & (col("phrase_share") < _MAX_PHRASE_SHARE)
    )
    return informative_terms.selectExpr(
        "term", f"string(pmod(xxhash64(term), {_N_FEATURES})) AS feature"
    )


def _mutual_information(shared: DataFrame) -> float:
    """Compute the mutual information between tweets and topics.

    The score is high when each tweet has a dominant topic and all topics are used. Spark's
    built-in likelihood would require a pass over the whole vocabulary for each tweet.
    """

    def entropy(p: Column) -> Column:
        return -p * log(p)

    exploded = shared.select(posexplode("shares").alias("topic", "share"))
    probability = col("share")
    gains = exploded.groupBy("topic").agg(
        (entropy(avg(probability)) - avg(entropy(probability))).alias("gain")
    )
    return gains.agg(F.sum("gain")).first()[0]


def _with_topic_distribution(
    documents: DataFrame, vocabulary: list[str], n_topics: int, seed: int
) -> DataFrame:
    """Fit LDA on the `hashed` terms and add each document's topic distribution as `shares`.

    Only features in `vocabulary` are modelled, as the prior on unused ones would dominate small
    topics.
    """
    if not vocabulary:
        return documents.withColumn("shares", lit([0.0]))
    vectorized = CountVectorizerModel.from_vocabulary(
        vocabulary, "hashed", "features"
    ).transform(documents)

    def fit_transform(seed_offset: int) -> DataFrame:
        model = LDA(
            k=n_topics,
            seed=seed + seed_offset,
            # Use a sparse prior, since tweets are short and usually cover one topic.
            docConcentration=[0.05],
            optimizeDocConcentration=False,
            # Twenty minibatches are only four epochs, so the initial learning rate must be high.
            maxIter=20,
            subsamplingRate=0.2,
            learningOffset=2.0,
        ).fit(vectorized)
        distribution = vector_to_array("topicDistribution").alias("shares")
        return checkpoint_eagerly(
            model.transform(vectorized).select("tweet_no", "terms", distribution)
        )

    return max(
        run_concurrently(documents.sparkSession, fit_transform, range(_N_STARTS)),
        key=_mutual_information,
    )


def _get_top_terms_per_topic(assignments: DataFrame, n_terms: int) -> DataFrame:
    """Return the top `n_terms` terms for each topic, ranked by tweet count."""
    occurrences = assignments.select("topic_id", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("topic_id", "term").count()
    top_terms = top_n_per_group(
        term_counts, ["topic_id"], [desc("count"), "term"], n_terms
    )
    topic_terms = concat_ordered(col("term"), col("place")).alias("topic_terms")
    return top_terms.groupBy("topic_id").agg(topic_terms)


def assign_dominant_topics(
    staged: DataFrame, n_topics: int = 6, n_terms: int = 10, seed: int = 1
) -> DataFrame:
    """Return each distinct tweet with its dominant `topic_id`, `topic_share` and `topic_terms`.

    All three are null for tweets without informative terms. The number of informative terms is
    not capped, and the terms are never collected to the driver.
    """
    texts = staged.filter(isnotnull("tweet"))
    n_tasks = choose_task_count(staged.sparkSession, texts.count())
    derived_cols = {
        "tweet_no": monotonically_increasing_id(),
        "terms": array_distinct(extract_terms()),
    }
    tweets, tweet_metrics = checkpoint_with_metrics(
        texts.distinct().repartition(n_tasks).withColumns(derived_cols)
    )
    informative_terms, term_metrics = checkpoint_with_metrics(
        _select_informative_terms(tweets, tweet_metrics["n_rows"]),
        in_use=array_join(sort_array(collect_set("feature")), " "),
    )

    occurrences = lookup_join(
        tweets.select("tweet_no", explode("terms").alias("term")),
        informative_terms,
        ["term"],
    )
    documents = checkpoint_eagerly(
        occurrences.repartition(n_tasks, "tweet_no")
        .groupBy("tweet_no")
        .agg(
            collect_list("term").alias("terms"), collect_list("feature").alias("hashed")
        )
        .sortWithinPartitions("tweet_no")
    )
    topic_share = array_max("shares").alias("topic_share")
    topic_id = (array_position("shares", topic_share) - 1).cast("int").alias("topic_id")
    distributions = _with_topic_distribution(
        documents, term_metrics["in_use"].split(), n_topics, seed
    )
    assignments = checkpoint_eagerly(
        distributions.select("tweet_no", "terms", topic_id, topic_share)
    )

    labelled = lookup_join(
        assignments.drop("terms"),
        _get_top_terms_per_topic(assignments, n_terms),
        ["topic_id"],
    )
    return tweets.join(labelled, "tweet_no", "left").drop("tweet_no", "terms")
