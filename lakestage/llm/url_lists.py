"""Classify captures against a URL list as of their fetch time, using only Spark built-ins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
)

from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot

# In ascending order of precedence, to break ties between entries with the same pattern and date.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, then the host, an optional port, and the path.
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
)
_RULE_COLUMNS = ("pattern", "action", "category", "valid_from", "valid_to")


def _extract_host_labels(url: Column) -> Column:
    return array_remove(split(lower(regexp_extract(url, _URL_PATTERN, 1)), r"\."), "")


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _take_last(values: Column, n: Column) -> Column:
    return F.slice(values, greatest(size(values) - n, lit(0)) + 1, n)


def _build_url_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert dated entries to `pattern`, `action`, `category`, `valid_from` and `valid_to`.

    An entry has a `pattern`, an `action`, a `category` and the dates `listed_on` and `expires_on`.
    It is valid from the start of its listing date until it expires or is superseded by the
    pattern's next entry, so a pattern's intervals never overlap. `remove` only closes the previous
    interval. A null `valid_to` means the interval is open-ended.

    For entries with the same pattern and date, precedence is `block`, `allow`, then `remove`, with
    ties broken by latest expiry. Entries without a host, listing date or known action are ignored.
    """
    raw_pattern = col("pattern")
    precedence = struct(
        array_position(lit(list(ACTIONS)), col("action")),
        isnull("expires_on"),
        col("expires_on").cast("date").alias("expires_on"),
        "category",
        "action",
    )
    daily_entries = (
        entries.filter(col("action").isin(*ACTIONS) & isnotnull("listed_on"))
        .filter(size(_extract_host_labels(raw_pattern)) > 0)
        .groupBy(
            _build_url_pattern(
                _extract_host_labels(raw_pattern), _extract_path_segments(raw_pattern)
            ).alias("pattern"),
            col("listed_on").cast("date").alias("valid_from"),
        )
        .agg(F.max(precedence).alias("entry"))
    )
    # Each window partition has at most one row per day, however often the pattern is listed.
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("pattern").orderBy("valid_from")
    )
    valid_to = least(next_valid_from, "entry.expires_on").alias("valid_to")
    return daily_entries.select(
        "pattern", "entry.action", "entry.category", "valid_from", valid_to
    ).filter("action != 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")


def _match_url_rules(visits: DataFrame, rule_histories: DataFrame) -> DataFrame:
    """Return the most specific rule in effect for each matching `visit`, as `verdict`."""
    labels = col("visit.labels")
    segments = col("visit.segments")
    day = col("day")
    n_labels = col("n_labels")
    n_segments = col("n_segments")

    def is_active(interval: Column) -> Column:
        has_ended = coalesce(interval["valid_to"] <= day, lit(False))
        return (interval["valid_from"] <= day) & ~has_ended

    candidate_patterns = (
        visits.select("visit", "visit.day")
        .filter((size(labels) > 0) & day.isNotNull())
        .withColumn("n_labels", explode(sequence(lit(1), size(labels))))
        .withColumn("n_segments", explode(sequence(lit(0), size(segments))))
        .withColumn(
            "pattern",
            _build_url_pattern(
                _take_last(labels, n_labels), F.slice(segments, 1, n_segments)
            ),
        )
    )
    active_rules = (
        candidate_patterns.select("pattern", "day")
        .distinct()
        .join(rule_histories, "pattern")
        .select(
            "pattern", "day", explode(F.filter("intervals", is_active)).alias("verdict")
        )
    )
    return (
        lookup_join(candidate_patterns, active_rules, ["pattern", "day"])
        .groupBy("visit")
        .agg(max_by("verdict", struct(n_labels, n_segments)).alias("verdict"))
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each capture to the rule in effect for its `url` as of `fetched_at`.

    Adds the columns from `build_validity_intervals`, which are null if no rule matches, and `kept`,
    which is false if the action is `block`. Existing columns with the same names are replaced.

    A pattern is a host, which also matches its subdomains, optionally followed by whole path
    segments. The longest host takes precedence, then the longest path, so a more specific `allow`
    can override a `block`. Scheme, user, port, query, fragment and host case are ignored.

    A pattern's history is searched once per distinct fetch date, which avoids join fan-out for
    high-volume hosts. URLs of any length are compared only to the depth of the deepest pattern.
    `valid_from` is inclusive and `valid_to` is exclusive. Captures with a null URL or fetch time
    are kept, duplicate rows are preserved, and an empty list keeps every capture.
    """
    rule_histories = (
        build_validity_intervals(entries)
        .groupBy("pattern")
        .agg(collect_list(struct(*_RULE_COLUMNS)).alias("intervals"))
    )
    snapshot = Snapshot.of(
        rule_histories,
        n_labels=F.max(size(_extract_host_labels(col("pattern")))),
        n_segments=F.max(size(_extract_path_segments(col("pattern")))),
    )
    visit_key = struct(
        _take_last(
            _extract_host_labels(col("url")), lit(snapshot.metrics["n_labels"] or 0)
        ).alias("labels"),
        F.slice(
            _extract_path_segments(col("url")), 1, snapshot.metrics["n_segments"] or 0
        ).alias("segments"),
        col("fetched_at").cast("date").alias("day"),
    ).alias("visit")
    visits = captures.drop(*_RULE_COLUMNS, "kept").select(
        visit_key, struct("*").alias("capture")
    )
    matched_rules = _match_url_rules(visits.select("visit").distinct(), snapshot.rows)
    is_allowed = ~col("verdict.action").eqNullSafe("block")
    classified_df = lookup_join(visits, matched_rules, ["visit"], "left")
    return classified_df.select("capture.*", "verdict.*", is_allowed.alias("kept"))
