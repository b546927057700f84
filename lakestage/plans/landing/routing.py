"""Route landed files into the raw zone by file extension.

Routing decisions use only file names and checksums. File content is written directly from the
scan to the raw zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    sha2,
    struct,
    substring_index,
    unhex,
    when,
)

from lakestage.feeds import FEEDS, Feed
from lakestage.functions.text import sanitize_file_name
from lakestage.lake import RAW_ZONE, Lake
from lakestage.operators.joins import lookup_join
from lakestage.sinks.raw_zone import checksums, store_files
from lakestage.sources.folders import list_files, repartition_by_size, total_read_cost
from lakestage.storage import Folder
from lakestage.workspace import checkpoint_with_metrics, small_arrow_batches

# A storage folder, or a DataFrame of files with `path`, `modified_at` and `content` columns.
LandingSource = Folder | DataFrame

# Maximum number of file paths to broadcast, each as a 16-byte hash.
MAX_BROADCAST_PATHS = 1_000_000


def _has_suffix(feed: Feed) -> Column:
    return col("path").endswith(f".{feed.zone}")


def belongs_to(feed: Feed) -> Column:
    """Return whether `path` is a top-level file with the feed's lowercase extension."""
    return _has_suffix(feed) & ~col("path").contains("/")


def resolve_zone(feeds: Sequence[Feed] = FEEDS, subfolders: bool = False) -> Column:
    """Return the target zone for `path`, or null if it matches no feed."""
    matches_feed = _has_suffix if subfolders else belongs_to
    return coalesce(*(when(matches_feed(feed), feed.zone) for feed in feeds))


def _select_routable_files(
    files_df: DataFrame, feeds: Sequence[Feed], subfolders: bool
) -> DataFrame:
    """Select files with a `zone`, setting `path` to the basename and keeping `landed_path`."""
    routing_columns = {
        "zone": resolve_zone(feeds, subfolders),
        "landed_path": col("path"),
        "path": substring_index("path", "/", -1),
    }
    return files_df.withColumns(routing_columns).filter(isnotnull("zone"))


def _add_file_metrics(files_df: DataFrame) -> DataFrame:
    metric_columns = {
        "n_bytes": length("content").cast("long"),
        "sha256": sha2("content", 256),
    }
    return files_df.withColumns(metric_columns).drop("content")


def _raw_path() -> Column:
    return concat_ws("/", lit(RAW_ZONE), "zone", sanitize_file_name("path")).alias(
        "raw_path"
    )


def _store_from_folder(files_df: DataFrame, landing: Folder, lake: Lake) -> DataFrame:
    unrouted_df = files_df.join(lake.routed_files().read(), "path", "left_anti")
    new_df, metrics = checkpoint_with_metrics(unrouted_df, weight=total_read_cost())
    return store_files(
        repartition_by_size(new_df, weight=metrics["weight"]), lake.raw, landing
    )


def _join_on_landed_path(
    files_df: DataFrame, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join on broadcast `landed_path` hashes to avoid shuffling `files_df`."""
    path_hash = unhex(md5("landed_path"))
    return files_df.join(
        broadcast(lookup_df.select(path_hash.alias("named"))),
        path_hash == col("named"),
        how,
    )


def _store_from_table(files_df: DataFrame, lake: Lake) -> DataFrame:
    new_df, metrics = checkpoint_with_metrics(
        files_df.select("path", "modified_at", "landed_path")
        .join(lake.routed_files().read(), "path", "left_anti")
        .groupBy("path")
        .agg(
            F.min(struct("modified_at", "landed_path")).alias("first"),
            count("*").alias("n"),
        )
        .select("path", "first.landed_path", "n"),
        n_losers=F.sum(col("n") - 1),
    )
    if metrics["n_rows"] <= MAX_BROADCAST_PATHS:
        return store_files(
            _join_on_landed_path(files_df, new_df, "left_semi"), lake.raw
        )
    if metrics["n_losers"] <= MAX_BROADCAST_PATHS:
        candidates_df = files_df.select("path", "landed_path").join(
            new_df, "path", "left_semi"
        )
        duplicates_df = candidates_df.join(new_df, "landed_path", "left_anti")
        # `store_files` never overwrites, so known files can be passed in and filtered out later.
        deduplicated_df = _join_on_landed_path(files_df, duplicates_df, "left_anti")
        return store_files(deduplicated_df, lake.raw).join(
            new_df, "landed_path", "left_semi"
        )
    return store_files(files_df.join(new_df, "landed_path", "left_semi"), lake.raw)


def _classify_redeliveries(incoming_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Label each file `repeat` or `conflict` by the checksum already stored under its name."""
    existing_df = routed_df.selectExpr(
        "path", "landed_path AS kept_path", "sha256 AS kept_sha256"
    )
    outcome = when(col("sha256") == col("kept_sha256"), "repeat").otherwise("conflict")
    return lookup_join(incoming_df, existing_df, ["path"]).withColumn(
        "outcome", outcome
    )


def _record_redeliveries(
    files_df: DataFrame, landing: LandingSource, lake: Lake
) -> None:
    """Record files whose name is already routed. For folders, skip unchanged size and mtime."""
    routed_df = lake.routed_files().read()
    redeliveries = lake.redeliveries()
    known_df = routed_df.unionByName(redeliveries.read(), allowMissingColumns=True)
    if isinstance(landing, Folder):
        changed_df = files_df.join(
            known_df, ["landed_path", "modified_at", "n_bytes"], "left_anti"
        )
        unseen_df = checksums(repartition_by_size(changed_df), landing)
    else:
        unseen_df = _add_file_metrics(files_df).join(
            known_df, ["landed_path", "sha256"], "left_anti"
        )
    redeliveries.append(_classify_redeliveries(unseen_df, routed_df))


def route_files(
    landing: LandingSource,
    lake: Lake,
    feeds: Sequence[Feed] = FEEDS,
    subfolders: bool = False,
) -> DataFrame:
    """Copy files with new names into the raw zone and return their ledger rows.

    Landed files are never moved or deleted; the ledger of routed files makes reruns idempotent.
    All files in a run share a `delivery` number, which is the ledger's new version.

    The first file stored under a name is never replaced. Any other file with that name is recorded
    once in the lake's `redeliveries`, as a `conflict` if its content differs. With `subfolders`,
    nested files in a DataFrame source are included and deduplicated by basename, keeping the
    earliest `modified_at` and breaking ties by the smallest path.
    """
    ledger = lake.routed_files()
    delivery = ledger.version + 1
    is_folder = isinstance(landing, Folder)
    landed_df = list_files(lake.spark, landing.required()) if is_folder else landing
    files_df = _select_routable_files(landed_df, feeds, subfolders)

    names_may_collide = subfolders or ledger.version > 0
    if is_folder:
        stored_df = _store_from_folder(files_df, landing, lake)
    else:
        stored_df = (
            _store_from_table(files_df, lake)
            if names_may_collide
            else store_files(files_df, lake.raw)
        )
    with small_arrow_batches(lake.spark):
        ledger.append(stored_df.withColumn("delivery", lit(delivery).cast("long")))
    if names_may_collide:
        _record_redeliveries(files_df, landing, lake)
    return ledger.read().filter(col("delivery") == delivery)


def find_name_conflicts(lake: Lake) -> DataFrame:
    """Return landed files skipped because their name is already stored with different content."""
    return lake.redeliveries().read().filter(col("outcome") == "conflict")


def build_routing_report(landed_df: DataFrame, routed_df: DataFrame) -> DataFrame:
    """Report each landed file's destination. Routed files show the raw copy's size and checksum."""
    stored_df = routed_df.join(landed_df, "path", "left_semi")
    unrouted_df = _add_file_metrics(landed_df.filter(resolve_zone().isNull())).drop(
        "modified_at"
    )
    return stored_df.select(
        "path", "zone", _raw_path(), "n_bytes", "sha256"
    ).unionByName(unrouted_df, allowMissingColumns=True)


def route_delivery(landed_df: DataFrame, lake: Lake) -> DataFrame:
    """Route files, including subfolders, and label each `stored`, `repeat` or `conflict`."""
    stored_df = route_files(landed_df, lake, subfolders=True).select(
        "landed_path", "delivery"
    )
    incoming_df = _add_file_metrics(
        _select_routable_files(landed_df, FEEDS, subfolders=True)
    )
    classified_df = _classify_redeliveries(incoming_df, lake.routed_files().read())
    return classified_df.join(stored_df, "landed_path", "left").select(
        col("landed_path").alias("path"),
        _raw_path(),
        when(isnotnull("delivery"), "stored")
        .otherwise(col("outcome"))
        .alias("outcome"),
        "kept_path",
        "sha256",
        "kept_sha256",
    )


def aggregate_daily_volumes(routed_df: DataFrame) -> DataFrame:
    """Aggregate file count and total bytes by zone and landing date."""
    return routed_df.groupBy(
        "zone", col("modified_at").cast("date").alias("landed_day")
    ).agg(count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes"))
