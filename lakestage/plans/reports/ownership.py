"""Ownership graph analysis. A subsidiary may also be an issuer, and the graph may contain cycles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, isnotnull, lit, min_by

from lakestage.functions.text import normalize_name
from lakestage.operators.graphs import connected_components, find_max_product_paths
from lakestage.operators.joins import lookup_join
from lakestage.plans.reports.register import REPORT_KEY
from lakestage.plans.reports.structure import COVER_TABLE, in_table
from lakestage.workspace import checkpoint_eagerly

# Label of the issuer name field in a report's cover table.
_ISSUER_LABEL = "Nama Emiten"


def _join_owner_keys(register: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Add `owner_key` and `is_latest` to register rows, dropping reports with no issuer on the cover."""
    holdings = checkpoint_eagerly(
        register.select(*REPORT_KEY, "source_file", "company_key", "persentase")
    )
    owners = (
        report_rows.filter(in_table(COVER_TABLE) & (get("cells", 0) == _ISSUER_LABEL))
        .groupBy("source_file")
        .agg(normalize_name(min_by(get("cells", 1), "row_idx")).alias("owner_key"))
        .filter(isnotnull("owner_key"))
    )
    latest_period = F.max("report_period").over(Window.partitionBy("issuer_code"))
    reports = (
        holdings.select(*REPORT_KEY, "source_file")
        .distinct()
        .select(
            "source_file", (col("report_period") == latest_period).alias("is_latest")
        )
    )
    return lookup_join(holdings, reports.join(owners, "source_file"), ["source_file"])


def compute_indirect_holdings(register: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Compute each issuer's direct and indirect holdings from the latest reports.

    `depth` is the shortest path length; `stake` is the highest effective percentage along any one path.
    """
    stake = col("persentase")
    edges = (
        _join_owner_keys(register, report_rows)
        .filter(
            col("is_latest") & isnotnull("company_key") & (stake > 0) & (stake <= 100)
        )
        .select("owner_key", "company_key", stake / 100)
        .toDF("src", "dst", "share")
    )
    return find_max_product_paths(edges).select(
        col("src").alias("owner_key"),
        col("dst").alias("company_key"),
        "depth",
        (col("share") * 100).alias("stake"),
    )


def find_corporate_groups(register: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Find connected components over holdings from all periods, labeled by minimum company key."""
    edges = checkpoint_eagerly(
        _join_owner_keys(register, report_rows)
        .select("owner_key", coalesce("company_key", "owner_key"))
        .toDF("src", "dst")
        .distinct()
    )
    members = connected_components(edges)
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_key"), count("*").alias("group_size")
    )
    issuers = edges.select(
        col("src").alias("node"), lit(True).alias("reports")
    ).distinct()
    return lookup_join(
        members.join(issuers, "node", "left"), groups, ["component"]
    ).select(
        col("node").alias("company_key"),
        "group_key",
        "group_size",
        isnotnull("reports").alias("is_issuer"),
    )
