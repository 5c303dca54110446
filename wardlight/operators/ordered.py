"""Running aggregates and as-of joins for keys whose history may be too large for one task."""

from collections.abc import Callable, Sequence
from math import inf
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    last,
    lit,
    percentile_approx,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from wardlight.operators.shape import alias_columns, union_by_name
from wardlight.operators.skew import (
    SALT_COLUMN,
    salt_skewed_keys,
    get_salt_bucket_count,
    detect_skewed_keys,
)


class MergeableAggregate(NamedTuple):
    """An aggregate whose partial results can be re-aggregated or combined pairwise."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def preceding_max(value: Column) -> MergeableAggregate:
    """Return the maximum over preceding rows. Pass a struct led by the sort columns to get the previous row."""
    return MergeableAggregate(value, F.max, greatest)


def preceding_count() -> MergeableAggregate:
    """Return the count of preceding rows."""
    return MergeableAggregate(
        lit(1), F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def aggregate_preceding_rows(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    row_id: str,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly preceding rows with the same non-null key.

    The last column of ``order_by`` must be numeric, such as ``ingest_seq``. The leading columns should have low
    cardinality, such as dates. A non-skewed key uses one window partition. A skewed key is split into slices, one
    per leading value and range of the numeric column, and each slice is combined with the totals of the preceding
    slices. Only a skewed key's slice totals are gathered in one task, even if all its rows share the same date.
    """
    *leading_cols, sequence_col = order_by
    num_buckets = get_salt_bucket_count(df.sparkSession)
    quantiles = percentile_approx(
        col(sequence_col).cast("double"),
        [bucket / num_buckets for bucket in range(num_buckets)],
    )
    is_skewed, split_points = detect_skewed_keys(df, [key], row_id, quantiles)
    agg_exprs = {name: agg.aggregate(agg.value) for name, agg in aggregates.items()}
    if is_skewed is None:
        row_window = _preceding_rows_window([key], order_by)
        return df.withColumns(
            {
                name: agg.combine(agg_exprs[name].over(row_window), lit(None))
                for name, agg in aggregates.items()
            }
        )

    bucketed_df = Bucketizer(
        splits=sorted({-inf, *split_points, inf}),
        inputCol=sequence_col,
        outputCol="_range",
    ).transform(df)
    sliced_df = bucketed_df.withColumn(
        "_slice",
        when(
            is_skewed, struct(*leading_cols, col("_range").cast("int").alias("range"))
        ),
    )
    slice_window = _preceding_rows_window([key], ["_slice"])
    preceding_totals = {
        name: agg.aggregate(col(name)).over(slice_window)
        for name, agg in aggregates.items()
    }
    slice_offsets = (
        sliced_df.filter(is_skewed)
        .groupBy(key, "_slice")
        .agg(*alias_columns(agg_exprs))
        .select(
            key, "_slice", struct(*alias_columns(preceding_totals)).alias("_carried")
        )
    )
    row_window = _preceding_rows_window([key, "_slice"], order_by)
    return (
        sliced_df.withColumns(
            {name: expr.over(row_window) for name, expr in agg_exprs.items()}
        )
        .join(slice_offsets, [key, "_slice"], "left")
        .select(
            *df.columns,
            *(
                agg.combine(col(name), col("_carried")[name]).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    key: str,
    *,
    row_id: str,
    row_day: Column,
    event_day: str,
    forward: bool = False,
    skip_nulls: bool = False,
) -> DataFrame:
    """Left-join each row to the latest event with the same key on or before ``row_day``.

    With ``forward``, match the earliest event on or after that day. With ``skip_nulls``, take each column from
    the nearest event where it is not null. ``events`` must have at most one row per key and day. An event with a
    null date is the key's fallback: it matches any row, dated or not, that has no matching dated event.

    Rows and events are unioned into one timeline rather than joined, which avoids join fan-out. Skewed keys are
    salted: each salt bucket gets a share of the key's rows and all its events, which are limited to one per day.
    """
    direction = -1 if forward else 1
    value_cols = [name for name in events.columns if name != key]
    salted_df, replicated_events = salt_skewed_keys(
        df, events.dropna(subset=key), [key], row_id
    )
    timeline = union_by_name(
        [
            salted_df.withColumn("_day", direction * unix_date(row_day)),
            replicated_events.select(
                key,
                SALT_COLUMN,
                (direction * unix_date(event_day)).alias("_day"),
                struct(*value_cols).alias("_event"),
            ),
        ]
    ).withColumn("_is_row", isnull("_event"))
    window = _preceding_rows_window([key, SALT_COLUMN], ["_day", "_is_row"])
    if skip_nulls:
        nearest_event = struct(
            *(
                last(f"_event.{name}", ignorenulls=True).over(window).alias(name)
                for name in value_cols
            )
        )
    else:
        nearest_event = last("_event", ignorenulls=True).over(window)
    return (
        timeline.withColumn("_nearest", nearest_event)
        .filter("_is_row")
        .select(*df.columns, "_nearest.*")
    )
