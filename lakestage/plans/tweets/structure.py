"""Parse exported `[time] | @handle | text` lines into date, username and tweet columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    get,
    size,
    split,
    struct,
    substring_index,
    when,
)

from lakestage.feeds import TWEETS
from lakestage.functions.aggregates import concat_ordered
from lakestage.functions.csv_text import format_csv_record
from lakestage.functions.text import (
    extract_date,
    sanitize_message,
    sanitize_username,
    strip,
)
from lakestage.functions.values import iso_date, null_if_missing
from lakestage.operators.groups import GroupWindows, apply_per_group, row_position
from lakestage.operators.joins import lookup_join
from lakestage.operators.records import (
    parse_and_validate_types,
    with_columns_no_pushdown,
)
from lakestage.sinks.csv_files import output_name, write_per_source
from lakestage.storage import Folder

FIELDS = TWEETS.schema.names
STAMP, HANDLE, MESSAGE = range(3)


def split_line_fields(limit: int = -1) -> Column:
    """Split `value` on pipes into at most `limit` fields. The export format has no quoting."""
    return split("value", r"\|", limit)


def _is_complete() -> Column:
    return size("fields") == len(FIELDS)


def filter_complete_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with exactly three `fields`, which excludes tweets that contain a pipe."""
    return with_columns_no_pushdown(lines, fields=split_line_fields()).filter(
        _is_complete()
    )


def _tweet_field_exprs() -> dict[str, Column]:
    return {
        "date": extract_date(get("fields", STAMP)),
        "username": sanitize_username(get("fields", HANDLE)),
        "tweet": sanitize_message(get("fields", MESSAGE)),
    }


def parse_tweets(lines: DataFrame) -> DataFrame:
    """Parse complete lines into unvalidated, untrimmed `date`, `username` and `tweet` strings."""
    return filter_complete_lines(lines).withColumns(_tweet_field_exprs())


def build_structured_tweets(lines: DataFrame) -> DataFrame:
    """Return parsed tweets with their source file, line number and structured output file name."""
    output_file = output_name("source_file", TWEETS).alias("output_file")
    return parse_tweets(lines).select("source_file", "line_no", output_file, *FIELDS)


def with_csv_records(lines: DataFrame) -> DataFrame:
    """Add each line's tweet as a CSV `record`, which is null for incomplete lines."""
    parsed = with_columns_no_pushdown(lines, fields=split_line_fields()).withColumns(
        _tweet_field_exprs()
    )
    return parsed.withColumn("record", when(_is_complete(), format_csv_record(*FIELDS)))


def write_tweets(lines: DataFrame, folder: Folder) -> DataFrame:
    """Write one structured CSV per export, even if it has no tweets, and return block metadata."""
    return write_per_source(with_csv_records(lines), folder, TWEETS, "line_no")


def validate_tweets(lines: DataFrame) -> DataFrame:
    """Parse and validate lines for staging as if they had been read from the structured zone."""
    renamed = lines.withColumnsRenamed({"source_file": "path", "line_no": "record_no"})
    return parse_and_validate_types(parse_tweets(renamed), TWEETS.schema)


def find_dropped_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines dropped before staging, with the rejection reason.

    For tweets that contain a pipe, `recovered_tweet` holds the text that would have been staged.
    """
    n_fields = size(split_line_fields())
    date = extract_date(substring_index("value", "|", 1))
    reason = (
        when(n_fields < len(FIELDS), when(strip("value") != "", "too_few_fields"))
        .when(n_fields > len(FIELDS), "too_many_fields")
        .when(iso_date(date).isNull() & null_if_missing(date).isNotNull(), "bad_date")
    )
    recovered_tweet = sanitize_message(get(split_line_fields(len(FIELDS)), MESSAGE))
    return lines.filter(reason.isNotNull()).select(
        "source_file",
        "line_no",
        reason.alias("reason"),
        n_fields.alias("n_fields"),
        "value",
        when(n_fields > len(FIELDS), recovered_tweet).alias("recovered_tweet"),
    )


def reassemble_multiline_tweets(lines: DataFrame) -> DataFrame:
    """Reconstruct the full, sanitized `tweet` for tweets truncated by a line break.

    Non-blank lines without a pipe that directly follow a complete line are continuation lines.
    Each is keyed by the line preceding its run and joined to the complete lines before
    aggregation, so an unrelated file without pipes is never concatenated.
    """

    def assign_parent_line(df: DataFrame, windows: GroupWindows) -> DataFrame:
        numbered = windows.scan(df, ["source_file"], ["line_no"], place=row_position())
        with_run_id = numbered.withColumn("run", expr("line_no - place"))
        with_run_start = windows.totals(
            with_run_id, ["source_file", "run"], first=F.min("line_no")
        )
        return with_run_start.selectExpr(
            "source_file", "first - 1 AS line_no", "place", "value"
        )

    join_keys = ["source_file", "line_no"]
    fragments = lines.filter(~col("value").contains("|") & (strip("value") != ""))
    parent_lines = filter_complete_lines(lines).select(
        *join_keys, get("fields", MESSAGE).alias("message")
    )
    continuations = lookup_join(
        apply_per_group(fragments, ["source_file"], assign_parent_line),
        parent_lines,
        join_keys,
    )
    continuation_text = concat_ordered(col("value"), col("place"), separator="")
    return continuations.groupBy(*join_keys).agg(
        (count("*") + 1).alias("n_lines"),
        sanitize_message(concat(first("message"), continuation_text)).alias("tweet"),
    )


def build_tweet_lineage(lines: DataFrame) -> DataFrame:
    """Return the first source location, arrival times and occurrence counts per distinct tweet."""
    per_file = (
        parse_tweets(lines)
        .groupBy(*FIELDS, "source_file")
        .agg(
            count("*").alias("n_lines"),
            F.min(struct("received_at", "line_no")).alias("first"),
            F.max("received_at").alias("last_received"),
        )
    )
    first_occurrence = F.min(
        struct("first.received_at", "source_file", "first.line_no")
    )
    return per_file.groupBy(*FIELDS).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_files"),
        first_occurrence["source_file"].alias("first_file"),
        first_occurrence["line_no"].alias("first_line"),
        first_occurrence["received_at"].alias("first_received"),
        F.max("last_received").alias("last_received"),
    )
