"""Exact co-occurrence counts for item pairs that meet a minimum support."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sign,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardlight.operators.skew import lookup
from wardlight.workspace import checkpoint_reliably, scratch_tables

ITEMS_PER_CHUNK = 64
_MASK_BITS = 63


def find_frequent_pairs(
    df: DataFrame, owner_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur for at least ``min_support`` owners.

    The counts are ``owners_both``, ``owners_a``, ``owners_b`` and ``owner_count``, the total number of owners.
    Three lossless optimisations avoid a pair explosion when an owner has nearly every item:

    * Items below the minimum support cannot be in a frequent pair, so they are pruned first.
    * The ``min_support - 1`` owners with the most items cannot make a pair frequent on their own. They are
      excluded from candidate generation and counted afterwards from a per-item bitmask.
    * The remaining owners' items are split into tiles of bounded size, and identical tiles are expanded only once.
    """
    with scratch_tables(df.sparkSession) as materialize:
        owner_items = materialize(
            df.select(col(owner_col).alias("owner"), col(item_col).alias("item"))
            .dropna()
            .distinct()
        )
        owner_sizes = materialize(
            owner_items.groupBy("owner").agg(count("*").alias("width"))
        )
        num_top_owners = min(max(min_support - 1, 0), _MASK_BITS)
        top_owners = [
            row.owner
            for row in owner_sizes.orderBy(desc("width"), "owner").take(num_top_owners)
        ]

        owner_bits = (
            when(col("owner") == owner_id, 1 << bit)
            for bit, owner_id in enumerate(top_owners)
        )
        frequent_items = materialize(
            owner_items.groupBy("item")
            .agg(
                count("*").alias("owners"),
                bit_or(coalesce(*owner_bits, lit(0))).alias("widest"),
            )
            .filter(col("owners") >= min_support)
        )
        candidate_owners = owner_sizes.filter(
            (col("width") > 1) & ~col("owner").isin(top_owners)
        )
        pruned_df = lookup(
            owner_items,
            frequent_items.select("item"),
            ["item"],
            row_id="owner",
            how="left_semi",
        )
        pairs = materialize(
            _count_pairs(pruned_df.join(candidate_owners, "owner")).filter(
                col("owners") + num_top_owners >= min_support
            )
        )

        pairs = lookup(
            pairs,
            frequent_items.toDF("item_a", "owners_a", "widest_a"),
            ["item_a"],
            row_id="item_b",
        )
        pairs = lookup(
            pairs,
            frequent_items.toDF("item_b", "owners_b", "widest_b"),
            ["item_b"],
            row_id="item_a",
        )
        pair_support = col("owners") + bit_count(
            col("widest_a").bitwiseAND(col("widest_b"))
        )
        return checkpoint_reliably(
            pairs.filter(pair_support >= min_support).select(
                "item_a",
                "item_b",
                pair_support.alias("owners_both"),
                "owners_a",
                "owners_b",
                lit(owner_sizes.count()).cast("long").alias("owner_count"),
            )
        )


def _count_pairs(owner_items: DataFrame) -> DataFrame:
    """Count owners per item pair by hashing items into chunks. Each pair falls in exactly one two-chunk tile."""
    num_chunks = ceil(col("width") / ITEMS_PER_CHUNK)
    chunked_df = owner_items.select(
        "owner",
        "item",
        pmod(xxhash64("item"), num_chunks).alias("own"),
        explode(sequence(lit(0), num_chunks - 1)).alias("other"),
    )
    members = sort_array(
        collect_list(struct("item", sign(col("own") - col("other")).alias("side")))
    )
    tiles = (
        chunked_df.groupBy("owner", least("own", "other"), greatest("own", "other"))
        .agg(members.alias("members"))
        .groupBy("members")
        .agg(count("*").alias("owners"))
    )
    following_members = F.slice("members", col("index") + 2, size("members"))
    return (
        tiles.select("*", posexplode("members").alias("index", "a"))
        .select("owners", "a", explode(following_members).alias("b"))
        .filter(col("a.side") + col("b.side") == 0)
        .groupBy(col("a.item").alias("item_a"), col("b.item").alias("item_b"))
        .agg(F.sum("owners").alias("owners"))
    )
