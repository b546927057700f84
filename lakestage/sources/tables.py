"""Input tables: one Parquet file or folder per table, named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from lakestage.schemas import TABLES
from lakestage.storage import stored_bytes

# Below this size, processing a table in a single task is faster than shuffling it.
_MIN_REPARTITION_BYTES = 1 << 20
# Parquet is splittable only at row group boundaries, and row groups can be up to this size.
_ROW_GROUP_BYTES = 128 << 20


def table_path(tables_dir: str, table_name: str) -> str:
    """Return the path of a table under `tables_dir`."""
    return f"{tables_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[table_name]).parquet(
        table_path(tables_dir, table_name)
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Read a table's files as a stream, processing any backlog in micro-batches."""
    # Use a glob pattern, because the file stream source accepts a plain path only for a folder.
    path_glob = table_path(tables_dir, f"{{{table_name}}}")
    reader = spark.readStream.schema(TABLES[table_name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(path_glob)


def read_lines(
    spark: SparkSession, tables_dir: str, table_name: str, stream: bool = False
) -> DataFrame:
    """Read a table of raw lines or files for a job whose main cost is parsing.

    Tables too small to guarantee one input split per core are repartitioned across all cores.
    Larger tables are not shuffled.
    """
    table_df = read_table(spark, tables_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    lines_df = stream_table(spark, tables_dir, table_name) if stream else table_df
    if len(table_df.inputFiles()) < n_cores:
        n_bytes = stored_bytes(spark, table_path(tables_dir, table_name))
        if _MIN_REPARTITION_BYTES < n_bytes < n_cores * _ROW_GROUP_BYTES:
            partition_keys = (
                ["path"] if "path" in table_df.columns else ["source_file", "line_no"]
            )
            return lines_df.repartition(n_cores, *partition_keys)
    return lines_df
