"""Brand sentiment classification, trained on hand-labelled lines."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_set,
    count,
    count_if,
    explode,
    find_in_set,
    get,
    greatest,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
)

from lakestage.functions.text import lower_ascii
from lakestage.operators.joins import lookup_join
from lakestage.plans.tweets.structure import MESSAGE, filter_complete_lines
from lakestage.workspace import checkpoint_with_metrics

SENTIMENTS = ("negative", "neutral", "positive")
# Indonesian words for "not", formal and colloquial.
NEGATIONS = ("bukan", "enggak", "ga", "gak", "kurang", "nggak", "tak", "tidak")

_LINE_KEY = ["source_file", "line_no"]
_TOKEN_PATTERN = r"[@#]?[\p{L}\d_]++|\p{So}|\z"
_HOLD_OUT_EVERY = 5
# Feature hashing keeps the model size fixed regardless of vocabulary size.
_N_FEATURES = 1 << 18


def _tokenize(text: Column) -> Column:
    """Return the distinct word and emoji tokens in `text`, prefixing negated words with `not_`.

    The end of the text also yields a token, so the array is never empty.
    """
    negated = regexp_replace(
        lower_ascii(text), rf"\b(?:{'|'.join(NEGATIONS)})\s++", "not_"
    )
    return array_distinct(regexp_extract_all(negated, lit(_TOKEN_PATTERN), 0))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Return the key, `held_out` flag and message `tokens` of each complete line."""
    return filter_complete_lines(lines).select(
        *_LINE_KEY,
        (col("line_no") % _HOLD_OUT_EVERY == 0).alias("held_out"),
        _tokenize(get("fields", MESSAGE)).alias("tokens"),
    )


def predict(model: PipelineModel | None, tokenized: DataFrame) -> DataFrame:
    """Add the `predicted` sentiment column, defaulting to neutral if there is no model."""
    if model is None:
        return tokenized.withColumn("predicted", lit("neutral"))
    return model.transform(tokenized).select(*tokenized.columns, "predicted")


def _fit(examples: DataFrame, classes: list[str]) -> PipelineModel:
    vocab_size = examples.select(explode("tokens")).distinct().count()
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_N_FEATURES
    )
    # Scale Laplace smoothing to one pseudocount per token, regardless of unused hash buckets.
    estimator = NaiveBayes(smoothing=min(vocab_size / _N_FEATURES, 1.0))
    label = find_in_set("sentiment", lit(",".join(classes))) - 1
    classifier = estimator.fit(
        hashing_tf.transform(examples).withColumn("label", label)
    )
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=classes
    )
    return PipelineModel([hashing_tf, classifier, label_converter])


def train(tokenized: DataFrame, labels: DataFrame) -> tuple[PipelineModel | None, dict]:
    """Fit naive Bayes on the training split and evaluate it on the holdout split.

    Duplicate labels for a line count separately. The model is None if there is no training data.
    """
    sentiment = col("sentiment")
    held_out = col("held_out")
    examples, training_stats = checkpoint_with_metrics(
        lookup_join(labels.filter(sentiment.isin(*SENTIMENTS)), tokenized, _LINE_KEY),
        n_training=count_if(~held_out),
        classes=collect_set(when(~held_out, sentiment)),
    )
    model = None
    if training_stats["n_training"]:
        model = _fit(examples.filter(~held_out), sorted(training_stats["classes"]))
    class_proportions = [avg((sentiment == name).cast("double")) for name in SENTIMENTS]
    metrics = predict(model, examples.filter(held_out)).agg(
        count("*").alias("n_held_out"),
        avg((sentiment == col("predicted")).cast("double")).alias("accuracy"),
        greatest(*class_proportions).alias("commonest_share"),
    )
    return model, metrics.first().asDict()
