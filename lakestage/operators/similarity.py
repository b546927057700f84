"""An exact similarity join at edit distance one, using deletion neighbourhoods.

Two keys differ by a substitution iff deleting the same position from both makes them equal, and
by an insertion iff deleting some position from one gives the other. Both cases are equi-joins in
which every match is a result, so no work is wasted comparing non-matching candidate pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    overlay,
    pmod,
    posexplode,
    sequence,
    sha1,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from lakestage.operators.joins import lookup_join
from lakestage.operators.row_sets import union_all
from lakestage.operators.sizing import choose_task_count
from lakestage.workspace import Snapshot, checkpoint_with_metrics, checkpoint_eagerly

ITEMS_PER_TILE = 256
# Each key is exploded into one row per character.
_MAX_KEYS_PER_TASK = 100_000


def _hash_deletion_variants(keys: DataFrame) -> DataFrame:
    """For each key and `position`, hash the `whole` key and the `variant` with that position deleted.

    A string's hash is the XOR of the hashes of its (position, character) pairs. All variants can
    then be derived from one running XOR, in time linear in the length of the key.
    """
    key_window = Window.partitionBy("id").orderBy("position")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_window = key_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    character = col("character")
    char_hash = xxhash64("position", character)
    shifted_char_hash = xxhash64(col("position") - 1, character)
    shifted_key_hash = bit_xor(shifted_char_hash).over(full_window)
    prefix_correction = bit_xor(char_hash.bitwiseXOR(shifted_char_hash)).over(
        prefix_window
    )
    characters = posexplode(split("key", "")).alias("position", "character")
    return keys.select("id", "group", characters).select(
        "group",
        "position",
        bit_xor(char_hash).over(full_window).alias("whole"),
        shifted_key_hash.bitwiseXOR(prefix_correction)
        .bitwiseXOR(char_hash)
        .alias("variant"),
        # Deleting any character of a run such as `aaa` gives the same variant, so flag only the last.
        (~character.eqNullSafe(lead(character).over(key_window))).alias("ends_run"),
    )


def _find_neighbour_pairs(keys: DataFrame) -> DataFrame:
    """Find key pairs one edit apart, returning their groups `a` and `b` and the edit's `position`."""
    with Snapshot.of(_hash_deletion_variants(keys)) as variants:
        left, right = (variants.rows.withColumnRenamed("group", side) for side in "ab")
        # At most one key per letter of the alphabet shares a variant and a position.
        substitutions = left.join(right, ["variant", "position"]).filter(
            col("a") < col("b")
        )
        key_hashes = right.filter(col("position") == 0).select(
            "b", col("whole").alias("variant")
        )
        edits = (substitutions, left.filter("ends_run").join(key_hashes, "variant"))
        return checkpoint_eagerly(
            union_all(pairs.select("a", "b", "position") for pairs in edits)
        )


def _is_one_edit_apart() -> Column:
    """Verify a match to rule out hash collisions. Spark's `levenshtein` would take quadratic time."""

    def delete_edited_char(key_col: str) -> Column:
        return overlay(key_col, lit(""), col("position") + 1, lit(1))

    return delete_edited_char("a.key").isin(col("b.key"), delete_edited_char("b.key"))


def pairs_within_one_edit(
    items: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return `first`, `second` and `distance` for item pairs whose `key` is at most one edit apart.

    `items` must have one row per `item`. Keys are deduplicated before matching. Items are then
    joined back in salted buckets (tiles), which spreads a hot key's results across many tasks.
    """
    items, metrics = checkpoint_with_metrics(items.withColumn("id", unhex(sha1("key"))))
    group = struct("id", ceil(count("*") / items_per_tile).alias("n_tiles")).alias(
        "group"
    )
    n_tasks = choose_task_count(
        items.sparkSession, metrics["n_rows"], most=_MAX_KEYS_PER_TASK
    )
    keys = checkpoint_eagerly(items.groupBy("key", "id").agg(group))

    hot_keys = keys.select("group.*").filter(col("n_tiles") > 1)
    salt = coalesce(pmod(xxhash64("item"), "n_tiles"), lit(0)).alias("tile")
    member = struct("item", "key").alias("member")
    salted_items = lookup_join(items, hot_keys, ["id"], "left").select(
        "id", salt, member
    )

    def join_items(pairs: DataFrame, side: str) -> DataFrame:
        salts = sequence(lit(0), col(f"{side}.n_tiles") - 1)
        salted_pairs = pairs.select(
            "*", f"{side}.id", explode(salts).alias("tile")
        ).drop(side)
        joined = salted_pairs.repartition(n_tasks, "id", "tile").join(
            salted_items, ["id", "tile"]
        )
        return joined.drop("id", "tile").withColumnRenamed("member", side)

    self_pairs = keys.select(col("group").alias("a"), col("group").alias("b"))
    key_pairs = _find_neighbour_pairs(keys).unionByName(
        self_pairs, allowMissingColumns=True
    )
    has_edit = isnotnull("position")
    is_match = when(has_edit, _is_one_edit_apart()).otherwise(
        col("a.item") < col("b.item")
    )
    return (
        join_items(join_items(key_pairs, "a"), "b")
        .filter(is_match)
        .select(
            least("a.item", "b.item").alias("first"),
            greatest("a.item", "b.item").alias("second"),
            has_edit.cast("int").alias("distance"),
        )
    )
