"""Data skipping for sorted Parquet files: read only the ranges that may contain a batch's keys."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    log2,
    regexp_extract,
    signum,
    zeroifnull,
)

_MAX_FILTER_RANGES = 48
_BUCKETS_PER_DOUBLING = 512


def extract_id_number(key: Column | str) -> Column:
    """Return an id's numeric suffix, or 0 if it has none. Ids are issued in numeric, not lexicographic, order."""
    return zeroifnull(regexp_extract(key, r"([0-9]{1,18})\z", 1).try_cast("long"))


def build_range_filter(
    column: str, ranges_df: DataFrame, lower_bound: Column, upper_bound: Column
) -> Column:
    """Build a Parquet pushdown predicate covering ``lower_bound`` to ``upper_bound`` for every row of ``ranges_df``.

    Ranges are first merged into logarithmic buckets, which bounds how many are collected to the driver, and then
    across all but the largest gaps. The predicate may match values outside the ranges, and always matches nulls.
    """
    bounds_df = ranges_df.select(
        lower_bound.alias("low"), upper_bound.alias("high")
    ).dropna()
    bucket = signum("low") * floor(_BUCKETS_PER_DOUBLING * log2(1.0 + F.abs("low")))
    ranges = sorted(
        bounds_df.groupBy(bucket).agg(F.min("low"), F.max("high")).collect(),
        key=lambda row: row[1],
    )
    if not ranges:
        return isnull(column)
    gaps, max_end = [], ranges[0][2]
    for _, start, end in ranges[1:]:
        if start > max_end:
            gaps.append((max_end, start))
        max_end = max(max_end, end)
    largest_gaps = sorted(
        sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_FILTER_RANGES - 1]
    )
    boundaries = [
        ranges[0][1],
        *(boundary for gap in largest_gaps for boundary in gap),
        max_end,
    ]
    return reduce(
        or_, map(col(column).between, boundaries[::2], boundaries[1::2]), isnull(column)
    )
