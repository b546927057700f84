"""Near-duplicate document clustering by the Jaccard similarity of word shingles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from lakestage.llm.prefix_join import BLOCK_WEIGHT, join_similar_variants
from lakestage.llm.shingles import find_shared_shingles
from lakestage.operators.graphs import connected_components
from lakestage.operators.joins import lookup_join
from lakestage.workspace import Snapshot, eager_shuffle_cleanup

# At two longs per row, the broadcast hash table is about 64 MB.
_MAX_BROADCAST_ROWS = 1_000_000


def _cluster_variants(
    variants_df: DataFrame, links: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each linked variant's per-row `n_links` and its cluster representative, `first`."""
    edges_df = links.filter("variant != leader").selectExpr(
        "variant AS src", "leader AS dst"
    )
    components_df = connected_components(edges_df).toDF("variant", "component")
    # The intersection of two rows of the same variant is exactly that variant's tokens.
    are_copies_linked = expr(
        f"100 * n_shared >= {threshold_pct} * (2 * size - n_shared)"
    )
    intra_variant_links = when(are_copies_linked, col("copies") - 1).alias("n_links")
    combined_df = (
        variants_df.select("variant", "first", intra_variant_links)
        .unionByName(links.drop("leader"), allowMissingColumns=True)
        .unionByName(components_df, allowMissingColumns=True)
    )
    linked_df = (
        combined_df.groupBy("variant")
        .agg(
            F.min("first").alias("first"),
            F.sum("n_links").alias("n_links"),
            coalesce(F.min("component"), "variant").alias("component"),
        )
        .filter("n_links > 0")
    )
    representatives_df = linked_df.groupBy("component").agg(
        F.min("first").alias("first")
    )
    return lookup_join(linked_df.drop("first"), representatives_df, ["component"]).drop(
        "component"
    )


def cluster_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    threshold_pct: int = 75,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Assign each row to a near-duplicate cluster.

    The columns are `doc_id`, `n_shingles`, `component_id`, `n_links`, `text_hash` and `is_first`.

    Each text becomes a set of `width`-word shingles, with A-Z lowercased. A shorter text is a
    single shingle. Two rows are linked if their Jaccard similarity is at least `threshold_pct`
    percent. `component_id` is the smallest id in the connected component, and `is_first` marks the
    row with that id. No links are missed and candidates are not capped; shingles are compared by
    hashes of at least 52 bits. `block_weight` bounds the work per task without changing the result.

    Texts that are null or have no words have no shingles or links. Texts are never truncated. Each
    row is a separate document, so duplicate rows link to each other. Null ids sort last, and ties
    are broken by `text_hash`. Other columns are ignored. Empty input produces empty output.
    """
    if width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "The width must be positive, and the percentage from 1 to 100."
        )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    with (
        eager_shuffle_cleanup(docs_df.sparkSession),
        Snapshot.of(
            find_shared_shingles(docs_df, width, threshold_pct)
        ) as shingle_sets,
    ):
        candidates_df = shingle_sets.rows.filter("variant IS NOT NULL")
        grouped_df = candidates_df.groupBy("variant", "size").agg(
            count("*").alias("copies"),
            F.min(sort_key).alias("first"),
            first("tokens", ignorenulls=True).alias("tokens"),
        )
        n_shared = size("tokens").cast("long")
        with (
            Snapshot.of(grouped_df.withColumn("n_shared", n_shared)) as variants,
            join_similar_variants(variants.rows, threshold_pct, block_weight) as links,
        ):
            clusters_df = _cluster_variants(variants.rows, links.rows, threshold_pct)
            clustered_df = lookup_join(
                candidates_df, clusters_df, ["variant"], "left"
            ).unionByName(
                shingle_sets.rows.filter("variant IS NULL"), allowMissingColumns=True
            )
            representative = coalesce("first", sort_key)
            result_df = clustered_df.select(
                "doc_id",
                col("size").alias("n_shingles"),
                representative["doc_id"].alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
                "text_hash",
                representative.eqNullSafe(sort_key).alias("is_first"),
            )
            return Snapshot.of(result_df).rows


def drop_near_duplicates(
    docs_df: DataFrame, width: int = 5, threshold_pct: int = 75
) -> DataFrame:
    """Keep the first row of each cluster from `cluster_near_duplicates`, with all its columns.

    If that row has exact duplicates, one copy is kept. Rows with no words are not clustered and are
    all kept. The texts are not shuffled unless more than a million rows are dropped.
    """
    duplicates_df = (
        cluster_near_duplicates(docs_df, width, threshold_pct)
        .filter("n_links > 0")
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
        .filter("NOT is_first OR count > 1")
    )
    snapshot = Snapshot.of(duplicates_df, n_repeated=count_if("is_first"))
    can_broadcast = snapshot.metrics["n_rows"] <= _MAX_BROADCAST_ROWS
    lookup_df = broadcast(snapshot.rows) if can_broadcast else snapshot.rows
    join_keys = ["doc_id", "text_hash"]
    keyed_df = docs_df.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    deduped_df = lookup_join(
        keyed_df, lookup_df.select(join_keys), join_keys, "left_anti"
    )
    if snapshot.metrics["n_repeated"]:
        exact_dups_df = lookup_join(
            keyed_df,
            lookup_df.filter("is_first").select(join_keys),
            join_keys,
            "left_semi",
        )
        deduped_df = deduped_df.union(exact_dups_df.dropDuplicates(join_keys))
    return deduped_df.select("row.*")
