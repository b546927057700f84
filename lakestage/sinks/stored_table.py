"""Parquet tables with atomic, manifest-based commits.

A plain Parquet append exposes files one at a time, and an overwrite deletes before it writes. Here
Spark writes each change to a new directory, and a small manifest then lists the paths that make up
the table. A job that fails before writing its manifest leaves the table unchanged.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, floor, lit
from pyspark.sql.types import StructField, StructType

from lakestage.functions.times import build_date_range_filter, to_epoch_day
from lakestage.operators.joins import lookup_join
from lakestage.operators.row_sets import find_rows_to_insert, prefilter_existing_rows
from lakestage.schemas import DATE
from lakestage.storage import Folder, ScratchFolder, write_if_absent
from lakestage.workspace import Snapshot, observe_metrics

_DAY, _WEEK = "_day", "_week"
_WEEK_OF_PATH = re.compile(rf"/{_WEEK}=(-?\d+)(?:/[^/]+)?$")
_MANIFEST_NAME = re.compile(r"\d{10}\.json")


class ConcurrentWriteError(RuntimeError):
    """Another job changed the table after this one opened it. Nothing was committed."""


class StoredTable:
    """A snapshot of a table at the time it was opened, plus this instance's own commits.

    Writes use optimistic concurrency: if two writers start from the same version, only the first
    commit succeeds. Readers are unaffected, since committed files are never modified or deleted.
    `initial` is the path to Parquet data that the table contains before its first commit.

    With a `time_column`, each file is sorted by timestamp and includes a derived date column,
    because Spark supports Parquet predicate pushdown on dates but not on TIMESTAMP_NTZ. Merges also
    partition their output by week, so later merges can prune partitions without listing them.

    `progress` is an offset committed atomically with the data, recording how much of the writer's
    input the table reflects.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Folder,
        schema: StructType,
        time_column: str | None = None,
        initial: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self.schema = schema
        self.time_column = time_column
        self.initial = initial
        self._manifests = location / "manifests"
        names = filter(
            _MANIFEST_NAME.fullmatch, (f.base_name for f in self._manifests.files())
        )
        self._use(self._manifest(int(max(names, default="0").removesuffix(".json"))))

    def read(self) -> DataFrame:
        """Read all rows in the table."""
        return self._read(self.paths)

    def read_days(self, days: Collection[int]) -> DataFrame:
        """Read a superset of the rows on these epoch days or with a null timestamp.

        Other Parquet pages are skipped.
        """
        paths = self._paths_of_days(days)
        if not (self.time_column and paths):
            return self._read(paths)
        read_schema = StructType([*self.schema, StructField(_DAY, DATE)])
        df = self.spark.read.schema(read_schema).parquet(*paths)
        # Initial files have no stored date column, so also filter on the timestamp's date.
        for day in (col(_DAY), self._day()):
            df = df.filter(day.isNull() | build_date_range_filter(day, days))
        return df.drop(_DAY)

    def read_from_day(self, day: int) -> DataFrame:
        """Read a superset of the rows on or after the given epoch day."""
        return self._read(self._paths_of_weeks(lambda week: week >= day // 7))

    def read_added(self, first_version: int) -> DataFrame:
        """Read a superset of the rows added in `first_version` or later.

        Version 0 corresponds to the initial data.
        """
        previous_paths = (
            set(self._manifest(first_version - 1)["paths"]) if first_version else ()
        )
        return self._read([path for path in self.paths if path not in previous_paths])

    def append(self, df: DataFrame, progress: int | None = None) -> int:
        """Append `df` and return the number of rows written."""
        return self._write(df, self.paths, progress)

    def insert_absent(self, df: DataFrame) -> int:
        """Insert the distinct rows not already in the table, so that reruns are idempotent."""
        return self.append(
            find_rows_to_insert(df.select(*self.schema.names), self.read())
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        return self._write(df, [], None)

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        outdated: DataFrame | None = None,
        progress: int | None = None,
    ) -> None:
        """Upsert `df` on `keys`. If `outdated` is given, replace the rows matching its keys instead.

        Only files with matching rows are rewritten. If `keys` includes the time column, only the
        corresponding week partitions are scanned.
        """
        df = df.select(*self.schema.names)
        partition_by_week = bool(self.time_column)
        if not self.paths:
            self._write(df, [], progress, partition_by_week)
            return
        with Snapshot.of(df) as incoming:
            delete_keys = (
                (incoming.rows if outdated is None else outdated)
                .select(*keys)
                .distinct()
            )
            has_time_key = self.time_column in keys
            metric_exprs = (
                {"days": collect_set(to_epoch_day(self._day()))} if has_time_key else {}
            )
            with Snapshot.of(delete_keys, **metric_exprs) as key_snapshot:
                matched_files = self._files_holding(key_snapshot)
                retained_df = lookup_join(
                    self._read(sorted(matched_files)),
                    key_snapshot.rows,
                    keys,
                    "left_anti",
                )
                retained_paths = list(self._paths_without(matched_files))
                self._write(
                    retained_df.unionByName(incoming.rows),
                    retained_paths,
                    progress,
                    partition_by_week,
                )

    def commit(self, paths: Sequence[str], progress: int) -> None:
        """Atomically commit a new table version consisting of `paths`."""
        manifest = {
            "version": self.version + 1,
            "paths": list(paths),
            "progress": progress,
        }
        name = f"{manifest['version']:010d}.json"
        content = json.dumps(manifest, indent=1).encode()
        if not write_if_absent(self.spark, self._manifests.make(), name, content):
            raise ConcurrentWriteError(
                f"{self.location.uri} has changed since it was opened."
            )
        self._use(manifest)

    def _manifest(self, version: int) -> dict:
        if not version:
            return {
                "version": 0,
                "paths": [self.initial] if self.initial else [],
                "progress": 0,
            }
        with self._manifests.open(f"{version:010d}.json") as stream:
            return json.loads(stream.read())

    def _use(self, manifest: dict) -> None:
        self.version: int = manifest["version"]
        self.paths: list[str] = manifest["paths"]
        self.progress: int = manifest["progress"]

    def _day(self) -> Column:
        return col(self.time_column).cast(DATE)

    def _paths_of_weeks(self, predicate: Callable[[int], bool]) -> list[str]:
        """Return the paths whose week satisfies `predicate`, plus all unpartitioned paths."""
        matches = ((path, _WEEK_OF_PATH.search(path)) for path in self.paths)
        return [
            path for path, match in matches if not match or predicate(int(match[1]))
        ]

    def _paths_of_days(self, days: Collection[int]) -> list[str]:
        weeks = {day // 7 for day in days}
        return self._paths_of_weeks(lambda week: week in weeks)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(
        self,
        df: DataFrame,
        retained_paths: Sequence[str],
        progress: int | None,
        partition_by_week: bool = False,
    ) -> int:
        df = df.select(*self.schema.names)
        partition_cols = [_WEEK] if partition_by_week else []
        if partition_by_week:
            week = floor(to_epoch_day(self._day()) / 7)
            df = df.withColumn(_WEEK, week).hint("rebalance", _WEEK)
        df, observation = observe_metrics(df)
        if self.time_column:
            df = df.withColumn(_DAY, self._day())
            df = df.sortWithinPartitions(*partition_cols, self.time_column)
        folder = ScratchFolder(self.location / "data", f"v{self.version + 1}")
        df.write.partitionBy(partition_cols).parquet(folder.uri)
        n_rows = observation.get["n_rows"]

        paths = list(retained_paths)
        if n_rows:
            paths += [
                output_dir.uri
                for output_dir in (
                    folder.subfolders() if partition_by_week else [folder]
                )
            ]
        else:
            folder.discard()
        progress = self.progress if progress is None else progress
        if (paths, progress) != (self.paths, self.progress):
            self.commit(paths, progress)
        return n_rows

    def _files_holding(self, keys: Snapshot) -> set[str]:
        """Return the files with rows matching `keys`. Only their paths are collected to the driver."""
        days = keys.metrics.get("days")
        key_cols = keys.rows.columns
        paths = self.paths if days is None else self._paths_of_days(days)
        if not (paths and keys.metrics["n_rows"]):
            return set()
        existing_df = self._read(paths).select(
            *key_cols, col("_metadata.file_path").alias("_file")
        )
        candidates = prefilter_existing_rows(
            existing_df, keys.rows, keys.metrics["n_rows"]
        )
        files = (
            lookup_join(candidates, keys.rows, key_cols, "left_semi")
            .select("_file")
            .distinct()
        )
        return {_plain_uri(file) for (file,) in files.collect()}

    def _paths_without(self, files: set[str]) -> Iterator[str]:
        """Yield table paths excluding `files`, expanding affected directories to their other files."""
        parent_dirs = {
            file[: slash.start()] for file in files for slash in re.finditer("/", file)
        }
        for path in self.paths:
            expanded_paths = (
                map(_plain_uri, self._read([path]).inputFiles())
                if path in parent_dirs
                else [path]
            )
            yield from sorted(set(expanded_paths) - files)


def _plain_uri(escaped: str) -> str:
    """Normalize a percent-encoded file URI from Spark to the format `Folder` uses."""
    return unquote(escaped).replace(":///", ":/", 1)
