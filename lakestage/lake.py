"""Storage layout of the data lake."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakestage import schemas
from lakestage.feeds import Feed
from lakestage.sinks.model_store import ModelStore
from lakestage.sinks.stored_table import StoredTable
from lakestage.sources.tables import table_path
from lakestage.storage import Folder
from lakestage.workspace import scratch_folder

RAW_ZONE = "Raw"


@dataclass(frozen=True)
class Lake:
    """A data lake with raw and structured files under `zones` and stored tables under `tables`.

    `seed` is an optional directory of Parquet tables that provide the initial rows of the staging
    tables. Seed data is neither copied nor modified.
    """

    spark: SparkSession
    zones: Folder
    tables: Folder
    seed: str | None = None

    @classmethod
    def at(
        cls, spark: SparkSession, zones: str, tables: str, seed: str | None = None
    ) -> Self:
        """Open a new or existing lake in the given directories."""
        return cls(spark, Folder.at(spark, zones), Folder.at(spark, tables), seed)

    @classmethod
    def scratch(cls, spark: SparkSession, seed: str | None = None) -> Self:
        """Create a lake in a new subdirectory of the cluster's shared directory."""
        root = scratch_folder(spark, "lake")
        return cls(spark, root / "zones", root / "tables", seed)

    @property
    def raw(self) -> Folder:
        """The raw zone, with one directory per feed."""
        return self.zones / RAW_ZONE

    def structured(self, feed: Feed) -> Folder:
        """Return the feed's directory in the structured zone."""
        return self.zones / f"structured/{feed.zone}"

    def table(
        self, name: str, schema: StructType, time_column: str | None = None
    ) -> StoredTable:
        """Open a stored table at its latest version."""
        return StoredTable(self.spark, self.tables / name, schema, time_column)

    def staging(self, feed: Feed) -> StoredTable:
        """Open the feed's staging table."""
        seed_path = self.seed and table_path(
            Folder.at(self.spark, self.seed).uri, feed.table
        )
        location = self.tables / feed.table
        return StoredTable(
            self.spark, location, feed.schema, feed.time_column, seed_path
        )

    def routed_files(self) -> StoredTable:
        """Open the raw zone manifest, with one row per file."""
        return self.table("routed_files", schemas.ROUTED_FILES)

    def redeliveries(self) -> StoredTable:
        """Open the table with one row per landed file whose name was already in the raw zone."""
        return self.table("redeliveries", schemas.REDELIVERIES)

    def structured_outputs(self, feed: Feed) -> StoredTable:
        """Open the manifest of structured files written for the feed, with one row per block."""
        return self.table(f"{feed.table}_outputs", schemas.STRUCTURED_OUTPUTS)

    def rejected_files(self, feed: Feed) -> StoredTable:
        """Open the feed's table of fully rejected files and their rejection reasons."""
        return self.table(f"{feed.table}_rejected_files", schemas.REJECTED_FILES)

    def refused_records(self, feed: Feed) -> StoredTable:
        """Open the feed's quarantine table of records rejected from staging, with the reasons."""
        return self.table(f"{feed.table}_refused_records", schemas.REJECTED_RECORDS)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location of a streaming query."""
        return (self.tables / f"_streams/{name}").uri

    def model(self, name: str) -> ModelStore:
        """Return the store for a model and its latest evaluation."""
        return ModelStore(self.tables / f"models/{name}")
