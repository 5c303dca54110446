"""Department metrics: bed occupancy, outcomes and benchmarks. All window functions run on pre-aggregated data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    bround,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    isnotnull,
    lag,
    lit,
    posexplode,
    unix_date,
    when,
)

from wardlight.functions.clinical import BENCHMARK_READMISSION_PCT, BENCHMARK_STAY_DAYS
from wardlight.functions.dates import month_number, format_month_number
from wardlight.functions.measures import (
    exact_mean,
    exact_percent_true,
    fraction_true,
    round_half_even,
    mean,
    ratio,
    sum_or_zero,
)
from wardlight.operators.shape import fill_calendar_gaps
from wardlight.plans.star import read_encounters, read_patients, join_patient_columns
from wardlight.workspace import checkpoint_reliably


def compute_daily_bed_census(encounters: DataFrame) -> DataFrame:
    """Return one row per department and day from the first admission to the last, including days with no activity.

    Occupancy is a running total of admissions minus discharges, which avoids exploding each stay into daily rows.
    """
    admit_day = unix_date("admit_date").cast("long")
    stay_bounds = array(admit_day, admit_day + col("length_of_stay"))
    daily_counts = checkpoint_reliably(
        encounters.filter(isnotnull("admit_date") & (col("length_of_stay") >= 0))
        .select("department", posexplode(stay_bounds).alias("leaving", "day"))
        .groupBy("department", "day")
        .agg(
            sum_or_zero(1 - col("leaving")).alias("admissions"),
            sum_or_zero("leaving").alias("discharges"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("day")
    return (
        fill_calendar_gaps(
            daily_counts, "department", "day", spanning=col("admissions") > 0
        )
        .groupBy("department", "day")
        .agg(
            bool_or("in_calendar").alias("in_calendar"),
            sum_or_zero("admissions").alias("admissions"),
            sum_or_zero("discharges").alias("discharges"),
        )
        .filter("in_calendar")
        .select(
            "department",
            date_from_unix_date(col("day").cast("int")).alias("census_date"),
            "admissions",
            "discharges",
            F.sum(col("admissions") - col("discharges"))
            .over(department_window)
            .alias("occupied"),
        )
    )


def compute_risk_adjusted_readmission(
    patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute observed-to-expected readmission ratios, using hospital-wide rates by age group and chronic status."""
    strata_cols = ("age_group", "is_chronic")
    stratified_counts = (
        join_patient_columns(
            encounters.dropna(subset="readmitted_30d"),
            patients,
            *strata_cols,
            how="inner"
        )
        .groupBy("department", *strata_cols)
        .agg(
            count("*").alias("encounters"), count_if("readmitted_30d").alias("observed")
        )
    )
    stratum_window = Window.partitionBy(*strata_cols)
    stratum_rate = ratio(
        F.sum("observed").over(stratum_window), F.sum("encounters").over(stratum_window)
    )
    return (
        stratified_counts.withColumn("expected", stratum_rate * col("encounters"))
        .groupBy("department")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("encounters", "observed", "expected")
            )
        )
        .withColumn("ratio", ratio(col("observed"), col("expected")))
    )


def compute_benchmark_trend(encounters: DataFrame) -> DataFrame:
    """Compute benchmark flags, the readmission rate change and the high-readmission streak per department and month.

    Only consecutive calendar months are compared: after a month with no encounters, the change is null and the
    streak resets.
    """
    monthly_stats = (
        encounters.dropna(subset=["department", "admit_date"])
        .groupBy("department", month_number("admit_date").alias("number"))
        .agg(
            round_half_even(exact_mean("length_of_stay")).alias("avg_los"),
            bround(exact_percent_true("readmitted_30d"), 2).alias("rate"),
        )
    )
    department_window = Window.partitionBy("department").orderBy("number")
    previous_rate = when(
        lag("number").over(department_window) == col("number") - 1,
        lag("rate").over(department_window),
    )
    is_high = col("rate") > BENCHMARK_READMISSION_PCT
    was_high = coalesce(col("previous") > BENCHMARK_READMISSION_PCT, lit(False))
    streak_start = F.max(when(~was_high, col("number"))).over(department_window)
    return monthly_stats.withColumn("previous", previous_rate).select(
        "department",
        format_month_number("number").alias("month"),
        "avg_los",
        col("rate").cast("double").alias("readmission_rate_pct"),
        (col("avg_los") > BENCHMARK_STAY_DAYS).alias("los_high"),
        is_high.alias("readmission_high"),
        (col("rate") - col("previous")).cast("double").alias("rate_change"),
        when(is_high, col("number") - streak_start + 1)
        .otherwise(0)
        .alias("high_streak"),
    )


def compute_long_stay_outcomes(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters by discharge disposition. Shares sum to 1 within each department and ``high_los`` group."""
    stay_group_window = Window.partitionBy("department", "high_los")
    return encounters.groupBy("department", "high_los", "discharge_disposition").agg(
        count("*").alias("encounters"),
        ratio(count("*"), F.sum(count("*")).over(stay_group_window)).alias("share"),
        fraction_true("readmitted_30d").alias("readmit_rate"),
        mean("cost_per_encounter").alias("avg_cost"),
    )


def run_daily_bed_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admissions, discharges and occupied beds for each department and day."""
    return compute_daily_bed_census(read_encounters(spark, data_dir))


def run_risk_adjusted_readmission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's observed readmissions with those expected for its case mix."""
    return compute_risk_adjusted_readmission(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_department_benchmark_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each department's monthly length of stay and readmission rate with the benchmarks."""
    return compute_benchmark_trend(read_encounters(spark, data_dir))


def run_long_stay_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discharge dispositions and their readmission rates for long and short stays in each department."""
    return compute_long_stay_outcomes(read_encounters(spark, data_dir))
