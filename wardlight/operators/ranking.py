"""Ranks, exact percentiles and exact-size samples, without sorting a large group in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    count,
    floor,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wardlight.functions.measures import sum_or_zero
from wardlight.operators.shape import alias_columns
from wardlight.operators.skew import (
    get_salt_bucket_count,
    bloom_prefilter,
    get_shuffle_partitions,
)
from wardlight.workspace import checkpoint_reliably


def add_report_row_numbers(
    report_df: DataFrame, *order_by: Column | str, name: str = "sort_rank"
) -> DataFrame:
    """Sort and number the rows of a small report that is already aggregated by month, payer or department.

    Use :func:`rank_with_running_total` for anything that grows with the data.
    """
    return report_df.withColumn(
        name, row_number().over(Window.orderBy(*order_by))
    ).orderBy(name)


def rank_with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a 1-based ``rank``, the ``running_total`` and ``grand_total`` of ``value_col``, and ``row_count``.

    ``order_by`` must have no ties. Rows are range-partitioned, and each partition is ranked independently and
    offset by the totals of the preceding partitions. Range boundaries are sampled, so the partitioned data is
    checkpointed to keep them identical for both reads. The broadcast has one row per shuffle partition.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned_df = checkpoint_reliably(
        df.repartitionByRange(num_partitions, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )

    preceding_window = Window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    global_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_rows").over(global_window).alias("row_count"),
            F.sum("_sum").over(global_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.withColumns(
            {
                "rank": row_number().over(running_window),
                "running_total": F.sum(value_col).over(running_window),
            }
        )
        .join(broadcast(offsets), "_range")
        .withColumn("rank", col("_rows_before") + col("rank"))
        .withColumn("running_total", col("_sum_before") + zeroifnull("running_total"))
        .drop("_range", "_rows_before", "_sum_before")
    )


def _compute_bucket_offsets(df: DataFrame, weight: Column) -> DataFrame:
    """Compute each bucket's weighted count (``_within``), offset in its group (``_before``) and ``_group_size``."""
    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("_within").over(group_window.orderBy("_bucket"))
    return (
        df.groupBy("_group", "_bucket")
        .agg(sum_or_zero(weight).alias("_within"))
        .withColumns(
            {
                "_before": cumulative_count - col("_within"),
                "_group_size": F.sum("_within").over(group_window),
            }
        )
    )


def _null_safe_group_key(group_cols: Sequence[str]) -> Column:
    """Combine the grouping columns into a single null-safe join key."""
    return struct(*group_cols) if group_cols else lit(0)


def compute_exact_percentiles(
    frequencies: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, float],
    bucket_width: int = 100,
) -> DataFrame:
    """Compute linearly interpolated percentiles and ``value_count`` per group from counts of non-null values.

    Spark's ``percentile`` merges all distinct values of a group in one task. This uses a coarse histogram to
    find the buckets containing the target ranks, and sorts only the values in those buckets.
    """
    bucketed_df = frequencies.select(
        _null_safe_group_key(group_cols).alias("_group"),
        floor(col(value_col) / bucket_width).alias("_bucket"),
        value_col,
        weight_col,
    )
    positions = {
        name: lit(Decimal(str(p))) * (col("_group_size") - 1)
        for name, p in percentiles.items()
    }
    contains_target_rank = (
        (ceil(position) >= col("_before"))
        & (floor(position) < col("_before") + col("_within"))
        for position in positions.values()
    )
    target_buckets = _compute_bucket_offsets(bucketed_df, col(weight_col)).filter(
        reduce(or_, contains_target_rank)
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy(value_col)
    ranked_df = bucketed_df.join(target_buckets, ["_group", "_bucket"]).withColumn(
        "_through", col("_before") + F.sum(weight_col).over(bucket_window)
    )

    def interpolate(position: Column) -> Column:
        lower = F.min(when(col("_through") > floor(position), col(value_col)))
        upper = F.min(when(col("_through") > ceil(position), col(value_col)))
        return (lower + (upper - lower) * F.max(position % 1)).cast("double")

    return ranked_df.groupBy(
        *(col("_group")[name].alias(name) for name in group_cols)
    ).agg(
        zeroifnull(F.max("_group_size")).alias("value_count"),
        *alias_columns(
            {name: interpolate(position) for name, position in positions.items()}
        ),
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], row_id: str, sampling_interval: int, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(n / sampling_interval)`` of each stratum's n rows; add ``stratum_size`` and ``weight``.

    Row ids are hashed with the seed and the lowest hashes are selected, so the sample does not depend on input
    order or partitioning. A histogram of the hashes identifies the buckets containing sampled rows, and only
    those buckets are sorted.
    """
    bucket_bits = (4 * get_salt_bucket_count(df.sparkSession)).bit_length()
    hashed_df = df.withColumn("_ticket", xxhash64(lit(seed), row_id)).withColumns(
        {
            "_group": _null_safe_group_key(strata),
            "_bucket": shiftright("_ticket", 64 - bucket_bits),
        }
    )
    sample_size = call_function(
        "div", col("_group_size") + sampling_interval - 1, lit(sampling_interval)
    )
    target_buckets = _compute_bucket_offsets(hashed_df, lit(1)).filter(
        col("_before") < sample_size
    )
    bucket_window = Window.partitionBy("_group", "_bucket").orderBy("_ticket", row_id)
    return (
        bloom_prefilter(hashed_df, target_buckets, ["_group", "_bucket"])
        .join(target_buckets, ["_group", "_bucket"])
        .withColumn("_rank", col("_before") + row_number().over(bucket_window))
        .filter(col("_rank") <= sample_size)
        .select(
            *df.columns,
            col("_group_size").alias("stratum_size"),
            (col("_group_size") / sample_size).alias("weight"),
        )
    )
