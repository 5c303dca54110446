"""Skew detection, and joins that avoid sending all rows of a skewed key to a single task.

Samples, sketches and size estimates in this module affect only how rows are partitioned, never the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wardlight.operators.shape import alias_columns

SALT_COLUMN = "_lane"

_MIN_SALT_BUCKETS = 32
_MAX_SALT_BUCKETS = 4096

# Sample counts up to this threshold are treated as noise rather than skew.
_SAMPLE_NOISE_THRESHOLD = 2

# Maximum number of 64-bit words (one per row) in the ``bloom_prefilter`` filter. The 16 MB of bits stay selective up
# to about 20 million keys, and take about 100 MB as a broadcast hash table.
_FILTER_WORDS = 1 << 21


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return the number of salt buckets for a skewed key: four per shuffle partition, within fixed limits."""
    return min(
        max(4 * get_shuffle_partitions(spark), _MIN_SALT_BUCKETS), _MAX_SALT_BUCKETS
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a materialized table is the size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the optimizer's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def detect_skewed_keys(
    df: DataFrame, keys: Sequence[str], row_id: str, *extra_aggregates: Column
) -> list:
    """Estimate which keys would fill over half a shuffle partition.

    Returns a predicate matching those keys, or ``None`` if there are none, followed by the values of
    ``extra_aggregates`` over the sample. The sampling filter uses only ``row_id``, so Spark pushes it below a
    deduplication on that id and it costs little more than a scan of the key columns. At most 128 tasks sketch
    the sample, so the final merge stays small regardless of the number of scan tasks.
    """
    num_buckets = get_salt_bucket_count(df.sparkSession)
    max_skewed_keys = num_buckets // 2
    is_sampled = xxhash64(row_id) < -(1 << 63) + (1 << 64) // num_buckets
    sample_df = df.filter(is_sampled).repartition(
        num_buckets // _MIN_SALT_BUCKETS, row_id
    )
    top_keys = call_function(
        "approx_top_k", xxhash64(*keys), lit(max_skewed_keys), lit(16 * max_skewed_keys)
    )
    skewed_keys = F.filter(
        top_keys,
        lambda key: key["count"]
        > greatest(count("*") / max_skewed_keys, lit(_SAMPLE_NOISE_THRESHOLD)),
    )
    skewed_hashes, *extra_values = sample_df.agg(
        skewed_keys["item"], *extra_aggregates
    ).first()
    return [
        xxhash64(*keys).isin(skewed_hashes) if skewed_hashes else None,
        *extra_values,
    ]


def salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides, spreading skewed keys in ``df`` and replicating them in ``lookup_df``.

    Other keys get salt 0. The salt is a hash of ``row_id``, so a retried task assigns each row to the same
    bucket as the failed attempt.
    """
    _require_same_key_types(df, lookup_df, keys)
    (is_skewed,) = detect_skewed_keys(df, keys, row_id)
    if is_skewed is None:
        return df.withColumn(SALT_COLUMN, lit(0)), lookup_df.withColumn(
            SALT_COLUMN, lit(0)
        )
    num_buckets = when(is_skewed, get_salt_bucket_count(df.sparkSession)).otherwise(1)
    return (
        df.withColumn(SALT_COLUMN, pmod(F.hash(row_id), num_buckets)),
        lookup_df.withColumn(SALT_COLUMN, explode(sequence(lit(0), num_buckets - 1))),
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has one row per key. ``how`` is left, inner, left_semi or left_anti.

    Skewed keys are salted by ``row_id``, a column that distinguishes rows with the same key.
    """
    salted_df, replicated_df = salt_skewed_keys(df, lookup_df, keys, row_id)
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join using :func:`salted_join`, unless ``lookup_df`` is small enough for Spark to broadcast."""
    if is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    return salted_join(df, lookup_df, keys, row_id=row_id, how=how)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *, row_id: str, **aggregates: Column
) -> DataFrame:
    """Add ``aggregates`` computed over all rows with the same ``keys``. Null keys are treated as equal.

    A non-skewed group uses one window partition. A skewed group's rows are spread across partitions instead, and
    joined to totals from a separate ``groupBy``, which benefits from partial aggregation.
    """
    (is_skewed,) = detect_skewed_keys(df, keys, row_id)
    if is_skewed is None:
        return df.withColumns(
            {
                name: expr.over(Window.partitionBy(*keys))
                for name, expr in aggregates.items()
            }
        )

    group_window = Window.partitionBy(*keys, when(is_skewed, col(row_id)))
    skewed_totals = (
        df.filter(is_skewed)
        .groupBy(struct(*keys).alias("_key"))
        .agg(struct(*alias_columns(aggregates)).alias("_totals"))
    )
    resolved_totals = {
        name: when(is_skewed, col("_totals")[name]).otherwise(col(name))
        for name in aggregates
    }
    # Skew detection returns at most ``_MAX_SALT_BUCKETS / 2`` keys, which bounds the broadcast size.
    return (
        df.withColumns(
            {name: expr.over(group_window) for name, expr in aggregates.items()}
        )
        .join(broadcast(skewed_totals), struct(*keys) == col("_key"), "left")
        .withColumns(resolved_totals)
        .drop("_key", "_totals")
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep every row whose key is in ``keys_df``, plus a few false positives, without shuffling ``df``.

    This discards most of a large table before an exact join or aggregation. The keys are hashed into a blocked
    Bloom filter of at most ``_FILTER_WORDS`` rows regardless of the key count, which bounds the broadcast size.
    """
    return _apply_bloom_filter(df, keys_df, keys, "left_semi")


def bloom_anti_join(
    df: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is in ``excluded_df`` with an exact, null-safe anti join. Both sides are read twice.

    Rows that the Bloom filter rules out bypass the join, so only possible matches are shuffled.
    """
    excluded_keys = excluded_df.select(struct(*keys).alias("_key"))
    false_positives = bloom_prefilter(df, excluded_df, keys).join(
        excluded_keys, struct(*keys) == col("_key"), "left_anti"
    )
    return _apply_bloom_filter(df, excluded_df, keys, "left_anti").union(
        false_positives
    )


def get_bloom_rejected_rows(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the rows that :func:`bloom_prefilter` drops, without shuffling them."""
    return _apply_bloom_filter(df, keys_df, keys, "left_anti")


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    _require_same_key_types(df, keys_df, keys)
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    first_bit, second_bit, third_bit = (
        _bit_mask(shiftrightunsigned(key_hash, shift) % 64) for shift in (32, 40, 48)
    )
    key_mask = first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def bloom_prefilter_if_large(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter` unless ``df`` is too small to benefit. Intended for keys shared by many rows."""
    return df if is_broadcastable(df) else bloom_prefilter(df, keys_df, keys)


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if key types differ. Equal values of different types hash differently and would silently fail to match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for key in keys:
        if left_types[key] != right_types[key]:
            raise TypeError(
                f"The key {key} is {left_types[key]} on one side and {right_types[key]} on the other."
            )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
