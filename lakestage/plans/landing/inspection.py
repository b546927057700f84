"""Data quality checks on landed files, to review before relying on a delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    get,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from lakestage.functions.text import strip
from lakestage.functions.values import number, null_if_missing, whole_number
from lakestage.operators.joins import lookup_join
from lakestage.plans.reports.structure import CONTINUED_TABLE
from lakestage.sources.contents import csv_records, is_utf8
from lakestage.workspace import checkpoint_eagerly

# From narrowest to widest: a column has the widest type that any of its values needs.
_INFERRED_TYPES = ("empty", "integer", "float", "text")


def count_tables_per_document(documents: DataFrame) -> DataFrame:
    """Count tables and rows per decoded document, and flag those with enough tables for a report."""
    n_tables = array_size("tables").cast("long")
    n_rows = aggregate(
        "tables", lit(0).cast("long"), lambda acc, table: acc + size(table.rows)
    )
    return documents.select(
        col("path").alias("source_file"),
        isnull("error").alias("readable"),
        n_tables.alias("n_tables"),
        n_rows.alias("n_rows"),
        coalesce(n_tables > CONTINUED_TABLE, lit(False)).alias("has_enough"),
    )


def _infer_narrowest_type(text: Column) -> Column:
    type_rank = _INFERRED_TYPES.index
    return (
        when(text.isNull(), type_rank("empty"))
        .when(number(text).isNull(), type_rank("text"))
        .when(text.contains(".") | whole_number(text).isNull(), type_rank("float"))
        .otherwise(type_rank("integer"))
    )


def profile_csv_columns(files: DataFrame) -> DataFrame:
    """Return each column's name, inferred type, and value and missing counts, per readable CSV file."""
    records = csv_records(
        files.filter(is_utf8()).select("path", "content"), keep_empty=True
    )
    cells = records.select(
        "path", "record_no", "fields", posexplode("header").alias("place", "name")
    ).withColumn("text", null_if_missing(get("fields", "place")))
    column_stats = cells.groupBy("path", "place", "name").agg(
        F.max(_infer_narrowest_type(col("text"))).alias("type"),
        count("text").alias("n_values"),
        count("record_no").alias("n_records"),
    )
    return column_stats.select(
        "path",
        (col("place") + 1).alias("column_pos"),
        strip("name").alias("column_name"),
        get(lit(list(_INFERRED_TYPES)), "type").alias("inferred_type"),
        "n_values",
        (col("n_records") - col("n_values")).alias("n_missing"),
    )


def find_duplicate_files(landed_files: DataFrame) -> DataFrame:
    """Return non-empty files whose content duplicates an earlier file with a different path.

    Contents are hashed once, during the scan, and only their SHA-256 digests are shuffled.
    """
    digests = checkpoint_eagerly(
        landed_files.filter(length("content") > 0).select(
            "path",
            "modified_at",
            length("content").cast("long").alias("n_bytes"),
            unhex(sha2("content", 256)).alias("digest"),
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min(struct("modified_at", "path"))["path"].alias("original_path"),
        count("*").alias("n_copies"),
    )
    return (
        lookup_join(digests, originals.filter(col("n_copies") > 1), ["digest"])
        .filter(col("path") != col("original_path"))
        .select("path", "original_path", "n_bytes", "n_copies")
    )
