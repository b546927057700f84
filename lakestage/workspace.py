"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from lakestage.storage import Folder, ScratchFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

# Snapshot folders created so far within the innermost `Snapshot.of_work` call.
_work_folders: ContextVar[list[ScratchFolder]] = ContextVar("work_folders")

T = TypeVar("T")
R = TypeVar("R")


def shared_folder(spark: SparkSession) -> Folder:
    """The folder named by `spark.checkpoint.dir`, made ready for `DataFrame.checkpoint`.

    Only a local session may leave it unset. It then gets a temporary folder for its lifetime.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        path = tempfile.mkdtemp(prefix="lakestage-")
        atexit.register(shutil.rmtree, path, ignore_errors=True)
    folder = Folder.at(spark, path)
    if not (checkpoint_dir and f"{checkpoint_dir}/".startswith(f"{folder.uri}/")):
        sc.setCheckpointDir(folder.uri)
    return folder


def scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Return a new scratch folder under the shared folder."""
    return ScratchFolder(shared_folder(spark), prefix)


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes `n_rows` and `metrics` during the next action."""
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return (
        rows.observe(observation, count("*").alias("n_rows"), *aliased_metrics),
        observation,
    )


def checkpoint_eagerly(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to avoid recomputation in a plan that reads them repeatedly."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `checkpoint_eagerly`, but also compute `n_rows` and `metrics` in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint_eagerly(observed_df), observation.get


@dataclass(frozen=True)
class Snapshot:
    """An intermediate result materialized as Parquet and deleted on exiting a `with` block.

    Unlike a checkpoint, Parquet provides columnar compression, column pruning and data skipping.
    The planner also sees the actual size rather than an estimate that compounds with each pass.
    """

    rows: DataFrame
    metrics: dict[str, Any]
    folder: ScratchFolder

    @classmethod
    def of(
        cls, rows: DataFrame, replacing: Snapshot | None = None, **metrics: Column
    ) -> Snapshot:
        """Write `rows`, computing `n_rows` and `metrics` in the same pass; then delete `replacing`."""
        spark = rows.sparkSession
        folder = scratch_folder(spark, "snapshot")
        _work_folders.get([]).append(folder)
        observed_df, observation = observe_metrics(rows, **metrics)
        observed_df.write.parquet(folder.uri)
        if replacing:
            replacing.folder.discard()
        return cls(
            spark.read.schema(rows.schema).parquet(folder.uri), observation.get, folder
        )

    @classmethod
    def of_work(
        cls, build_df: Callable[[], DataFrame], replacing: Snapshot | None = None
    ) -> Snapshot:
        """Write the result of `build_df`, then delete its intermediate snapshots, even on failure.

        An operator cannot delete a snapshot that its lazy result still depends on, so its caller
        uses this method to clean up.
        """
        folders: list[ScratchFolder] = []
        token = _work_folders.set(folders)
        try:
            result = cls.of(build_df(), replacing)
            folders.remove(result.folder)
        finally:
            _work_folders.reset(token)
            for folder in folders:
                folder.discard()
        _work_folders.get([]).append(result.folder)
        return result

    def __enter__(self) -> Snapshot:
        return self

    def __exit__(self, *_: object) -> None:
        self.folder.discard()


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: bool | int) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each query's shuffle files when it finishes instead of waiting for garbage collection.

    Use this for steps that materialize their results, so shuffle files do not accumulate on disk.
    """
    return _override_conf(spark, _SHUFFLE_CLEANUP_SETTING, True)


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 2 MB for jobs that run within the block.

    Use this for rows containing whole files or texts. Spark's defaults allow such batches to reach
    64 MB, and each task holds several copies, all outside the executor's heap.
    """
    return _override_conf(spark, _BATCH_BYTES_SETTING, _BATCH_BYTES)


def enable_small_arrow_batches(spark: SparkSession) -> None:
    """Apply the `small_arrow_batches` limit session-wide, for lazy results evaluated later."""
    spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def run_concurrently(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently so that stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
