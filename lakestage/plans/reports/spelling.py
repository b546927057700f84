"""Standardize variants of staged company names, lines of business and locations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    min_by,
    nullif,
    size,
    split,
    struct,
    when,
)

from lakestage.functions.text import lower_ascii, normalize_name, remove_spaces
from lakestage.operators.graphs import connected_components
from lakestage.operators.joins import lookup_join
from lakestage.operators.similarity import pairs_within_one_edit
from lakestage.workspace import checkpoint_with_metrics, checkpoint_eagerly


def get_preferred_spellings(statements: DataFrame) -> DataFrame:
    """Map each line of business to its most frequent variant, preferring variants with spaces."""
    spelling = col("kegiatan_usaha")
    spelling_counts = (
        statements.filter(spelling.isNotNull())
        .groupBy(spelling)
        .agg(count("*").alias("n_rows"))
        .withColumn("letters", lower_ascii(remove_spaces(spelling)))
    )
    sort_key = struct(~spelling.contains(" "), -col("n_rows"), spelling)
    preferred_spellings = spelling_counts.groupBy("letters").agg(
        min_by(spelling, sort_key).alias("preferred"), count("*").alias("n_spellings")
    )
    mapping = lookup_join(spelling_counts, preferred_spellings, ["letters"])
    return mapping.select(spelling, "preferred", "n_rows", "n_spellings")


def find_similar_names(statements: DataFrame) -> DataFrame:
    """Find name pairs within edit distance 1, ignoring spacing, case and punctuation."""
    names = statements.select("nama").distinct().select("nama", normalize_name("nama"))
    pairs = pairs_within_one_edit(names.toDF("item", "key").filter(isnotnull("key")))
    return pairs.toDF("name_a", "name_b", "distance")


def resolve_canonical_names(statements: DataFrame) -> DataFrame:
    """Cluster names transitively by single edits and map each to its cluster's most frequent name."""
    name_counts = checkpoint_eagerly(
        statements.groupBy("nama")
        .agg(count("*").alias("n_rows"), normalize_name("nama").alias("node"))
        .filter(isnotnull("node"))
    )
    keys = (
        name_counts.select("node").distinct().selectExpr("node AS item", "node AS key")
    )
    edges = checkpoint_eagerly(
        pairs_within_one_edit(keys).selectExpr("first AS src", "second AS dst")
    )
    clustered_names = lookup_join(
        name_counts, connected_components(edges), ["node"], "left"
    ).withColumn("component", coalesce("component", "node"))
    canonical_names = clustered_names.groupBy("component").agg(
        min_by("nama", struct(-col("n_rows"), "nama")).alias("canonical"),
        count("*").alias("n_spellings"),
    )
    mapping = lookup_join(clustered_names, canonical_names, ["component"])
    return mapping.select("nama", "canonical", "n_rows", "n_spellings")


def resolve_truncated_locations(statements: DataFrame) -> DataFrame:
    """Resolve locations that are a whole-word prefix of exactly one other location of the company.

    Wrapped tables keep only the first line of a location, while continued tables keep all of it.
    """
    n_words = size(split("lokasi", " "))
    locations, metrics = checkpoint_with_metrics(
        statements.groupBy(normalize_name("nama").alias("company_key"), "lokasi")
        .count()
        .dropna(),
        lengths=collect_set(n_words),
    )
    # Generate prefixes only for observed word counts, to limit the cost of very long locations.
    prefix_lengths = F.filter(
        lit(metrics["lengths"]).cast("array<int>"), lambda n: n <= n_words
    )
    prefix = col("cut_location")
    longer_location = nullif("lokasi", "cut_location")
    prefixes = locations.withColumn("length", explode(prefix_lengths)).withColumn(
        "cut_location", expr("substring_index(lokasi, ' ', length)")
    )
    matches = prefixes.groupBy("company_key", prefix).agg(
        when(count(longer_location) == 1, F.min(longer_location)).alias(
            "full_location"
        ),
        F.sum(when(longer_location.isNull(), col("count"))).alias("n_rows"),
    )
    return matches.dropna()
