"""Approximate aggregations using fixed-size, mergeable sketches, for queries that run too often to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    substring,
    xxhash64,
)

from wardlight.plans.dashboard import COST_PERCENTILES
from wardlight.plans.star import read_encounters, read_patients, join_patient_columns
from wardlight.schemas import CLAIMS
from wardlight.sources.files import read_extract, write_table
from wardlight.workspace import resolve_output_path

# 2^15 registers: 32 KB per sketch at most, and a standard error of 0.6%.
_SKETCH_BITS = 15

# The rank error of an approximate percentile is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000

_NUM_MERGE_TASKS = 512


def patient_sketches(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return the exact encounter count and a HyperLogLog sketch of patient ids for each payer and month."""
    return (
        join_patient_columns(
            encounters.dropna(subset="month"), patients, "payer_type", how="inner"
        )
        .groupBy("payer_type", "month")
        .agg(
            count("*").alias("encounters"),
            hll_sketch_agg(xxhash64("patient_id"), _SKETCH_BITS).alias("patients"),
        )
    )


def estimate_unique_patients_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per payer by month, year and ``all`` by merging :func:`patient_sketches` output."""
    periods = array("month", substring("month", 1, 4), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("payer_type", "period")
        .agg(
            F.sum("encounters").alias("encounters"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def estimate_cost_percentiles(encounters: DataFrame) -> DataFrame:
    """Estimate cost percentiles per department and month. Each is an observed cost close to the target rank."""
    cost = col("cost_per_encounter").cast("double")
    percentiles = percentile_approx(
        cost, list(COST_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        encounters.dropna(subset=["month", "cost_per_encounter"])
        .groupBy("department", "month")
        .agg(
            count("*").alias("cost_count"),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(COST_PERCENTILES)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: list[str], min_share: float = 0.01
) -> DataFrame:
    """Find frequent values in the string ``columns`` using approximate top-k sketches.

    Returns every value that occurs in at least ``min_share`` of the rows, and none below half that share. The
    sketch error is less than ``min_share / 16``, so a threshold midway between the two satisfies both guarantees.

    The input is scanned once and only sketches are shuffled. They are merged in two stages so that no single task
    receives a sketch from every scan task.
    """
    top_k = round(2 / min_share)
    max_tracked = lit(32 * top_k)
    sketches = (
        call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
        for name in columns
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_tracked)
    return (
        df.groupBy((spark_partition_id() % _NUM_MERGE_TASKS).alias("merger"))
        .agg(count("*").alias("row_count"), *sketches)
        .unpivot("row_count", columns, "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("total_rows"),
            call_function("approx_top_k_estimate", merged_sketch, lit(top_k)).alias(
                "candidates"
            ),
        )
        .select(
            "column_name",
            inline("candidates").alias("value", "approx_rows"),
            "total_rows",
        )
        .filter(
            isnotnull("value")
            & (col("approx_rows") >= 0.75 * min_share * col("total_rows"))
        )
    )


def run_approx_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write patient sketches per payer and month, then merge them to estimate distinct patients per period."""
    sketches = patient_sketches(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )
    stored_sketches = write_table(
        sketches, resolve_output_path(spark, output_dir, "patient_sketches")
    )
    return estimate_unique_patients_by_period(stored_sketches)


def run_approx_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper cost percentiles for each department and month."""
    return estimate_cost_percentiles(read_encounters(spark, data_dir))


def run_approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent patient ids and diagnosis codes in claims, such as shared accounts and default codes."""
    return find_heavy_hitters(
        read_extract(spark, data_dir, CLAIMS.extract), ["patient_id", "diagnosis_code"]
    )
