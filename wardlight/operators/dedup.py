"""Deduplicate rows by key using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, xxhash64

from wardlight.operators.skew import (
    is_broadcastable,
    bloom_prefilter,
    get_bloom_rejected_rows,
)
from wardlight.workspace import materialize_as_table


def keep_first(rows: DataFrame, keys: Sequence[str], *order: Column | str) -> DataFrame:
    """Keep the first row per key according to ``order``. Null keys are treated as equal.

    Spark plans this as a partial ``WindowGroupLimit``: each map task shuffles one row per key, so a heavily
    duplicated key cannot overload a single task. Ids share long prefixes, which defeats the sorter's prefix
    comparison; partitioning by their hash first restores it.
    """
    key_window = Window.partitionBy(F.hash(*keys), *keys).orderBy(*order)
    return (
        rows.withColumn("_copy", row_number().over(key_window))
        .filter(col("_copy") == 1)
        .drop("_copy")
    )


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Deduplicate like :func:`keep_first`, for wide rows that are cheap to rescan, such as a materialized table.

    Duplicate keys are found eagerly by hash. Only their rows and a few Bloom filter false positives are shuffled.
    """
    if is_broadcastable(rows):
        return keep_first(rows, keys, *order)
    hashed_df = rows.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize_as_table(
        hashed_df.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    deduplicated_df = keep_first(
        bloom_prefilter(hashed_df, duplicate_hashes, ["_hash"]).drop("_hash"),
        keys,
        *order
    )
    return (
        get_bloom_rejected_rows(hashed_df, duplicate_hashes, ["_hash"])
        .drop("_hash")
        .union(deduplicated_df)
    )
