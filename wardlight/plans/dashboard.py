"""Metrics and extracts for the dashboard. Rounded metrics use half-up rounding (ties away from zero)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    grouping,
    isnotnull,
    lit,
    zeroifnull,
)

from wardlight.functions.measures import (
    exact_mean,
    exact_percent_true,
    exact_ratio,
    round_half_up,
    ratio,
)
from wardlight.operators.ranking import (
    compute_exact_percentiles,
    add_report_row_numbers,
)
from wardlight.operators.shape import combine_single_rows, union_by_name
from wardlight.plans.star import (
    compute_monthly_totals,
    read_claims,
    read_encounters,
    read_patients,
    join_patient_columns,
)
from wardlight.schemas import MONEY_TOTAL
from wardlight.sources.files import write_table
from wardlight.workspace import resolve_output_path

COST_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_headline_kpis(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Return one row of KPIs. Unlike in the management report, the denial rate denominator includes pending claims."""
    return combine_single_rows(
        encounters.agg(
            round_half_up(exact_percent_true("readmitted_30d")).alias(
                "readmission_rate_pct"
            ),
            round_half_up(exact_mean("length_of_stay")).alias("avg_los"),
            round_half_up(exact_mean("cost_per_encounter")).alias("avg_cost"),
        ),
        claims.agg(
            round_half_up(exact_ratio(100 * F.sum("denial_rate"), count("*"))).alias(
                "denial_rate_pct"
            )
        ),
    )


def top_diagnoses(claims: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` diagnosis codes by claim count. Null codes are ranked as their own group."""
    sort_order = (desc("claim_count"), asc_nulls_last("diagnosis_code"))
    diagnosis_stats = claims.groupBy("diagnosis_code").agg(
        count("*").alias("claim_count"),
        round_half_up(exact_mean("claim_amount")).alias("avg_amount"),
    )
    return add_report_row_numbers(
        diagnosis_stats.orderBy(*sort_order).limit(top_n), *sort_order
    )


def rolling_avg_los(monthly_totals: DataFrame, window_size: int = 3) -> DataFrame:
    """Compute the rounded monthly average length of stay and its unweighted moving average over ``window_size`` rows.

    ``monthly_totals`` comes from ``compute_monthly_totals``, so the unpartitioned window has only one row per month.
    """
    avg_los = F.round(
        zeroifnull(exact_ratio(col("stay_days"), col("stays_with_length"))), 2
    )
    rolling_window = Window.orderBy("month").rowsBetween(
        1 - window_size, Window.currentRow
    )
    return monthly_totals.select(
        "month",
        "total_encounters",
        avg_los.cast("double").alias("avg_los"),
        round_half_up(
            exact_ratio(
                F.sum(avg_los).over(rolling_window), count("*").over(rolling_window)
            )
        ).alias("rolling_avg_los"),
    ).orderBy("month")


def compute_cost_percentiles(encounters: DataFrame) -> DataFrame:
    """Compute cost percentiles: one overall row, plus one row per department with a non-null cost."""
    frequencies = (
        encounters.dropna(subset="cost_per_encounter")
        .groupBy("department", "cost_per_encounter")
        .count()
    )
    percentiles_by_scope = (
        compute_exact_percentiles(
            frequencies, group_cols, "cost_per_encounter", "count", COST_PERCENTILES
        ).withColumn("scope", lit(scope))
        for scope, group_cols in {"all": [], "department": ["department"]}.items()
    )
    return union_by_name(percentiles_by_scope).select(
        "scope", "department", col("value_count").alias("cost_count"), *COST_PERCENTILES
    )


def join_claims_with_payer(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Return exactly one row per claim; ``patient_known`` distinguishes a null payer from an unmatched patient."""
    return join_patient_columns(
        claims, patients, "payer_type", lit(True).alias("matched")
    ).select(
        "claim_id",
        "patient_id",
        isnotnull("matched").alias("patient_known"),
        "payer_type",
        "month",
        "claim_type",
        "claim_amount",
        "approved_amount",
        "approved",
        (col("claim_amount") - col("approved_amount"))
        .cast(MONEY_TOTAL)
        .alias("revenue_gap"),
    )


def join_encounters_with_patient(
    patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return exactly one row per encounter; patient attributes are null when no patient matches."""
    patient_cols = ("is_chronic", "age_group", "payer_type")
    return join_patient_columns(encounters, patients, *patient_cols).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "department",
        "length_of_stay",
        "readmitted_30d",
        "cost_per_encounter",
        *patient_cols,
    )


def encounter_kpi_cube(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Aggregate encounter measures over all eight grouping sets of month, department and payer.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: month = 4, department = 2, payer = 1. Each patient has
    one payer, so distinct patient counts are additive across payers. The patient-level aggregation therefore needs
    only four grouping sets (month and department) instead of eight, and payers are rolled up from the small result.
    """
    additive_measures = {
        "encounters": lit(1),
        "days": col("length_of_stay"),
        "lengths": isnotnull("length_of_stay").cast("int"),
        "cost": col("cost_per_encounter"),
        "readmissions": col("readmitted_30d").cast("int"),
        "flags": isnotnull("readmitted_30d").cast("int"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in additive_measures]
    patient_cols = ["patient_id", "payer_type"]
    grouping_sets = ([], ["month"], ["department"], ["month", "department"])
    per_patient = (
        join_patient_columns(encounters, patients, "payer_type")
        .withColumns(additive_measures)
        .groupingSets(
            [dimensions + patient_cols for dimensions in grouping_sets],
            "month",
            "department",
            *patient_cols,
        )
        .agg(
            (4 * grouping("month") + 2 * grouping("department")).alias("level"),
            *sum_exprs,
        )
    )
    group_cols = ["level", "month", "department"]
    per_payer = per_patient.groupBy(*group_cols, "payer_type").agg(
        count("patient_id").alias("patients"), *sum_exprs
    )
    cube = per_payer.groupingSets(
        [[*group_cols, "payer_type"], group_cols], *group_cols, "payer_type"
    ).agg(
        grouping("payer_type").alias("all_payers"),
        F.sum("patients").alias("unique_patients"),
        *sum_exprs,
    )
    return cube.select(
        (col("level") + col("all_payers")).alias("rolled_up"),
        "month",
        "department",
        "payer_type",
        "encounters",
        "unique_patients",
        ratio(col("days"), col("lengths")).alias("avg_los"),
        col("cost").cast(MONEY_TOTAL).alias("total_cost"),
        ratio(100 * col("readmissions"), col("flags")).alias("readmission_rate_pct"),
    )


def run_dashboard_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four headline KPIs: readmission rate, average length of stay, average cost and denial rate."""
    return compute_headline_kpis(
        read_claims(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten diagnosis codes by claim count, with their average billed amount."""
    return top_diagnoses(read_claims(spark, data_dir))


def run_rolling_avg_los(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounter counts and average length of stay, with a moving average to smooth the trend."""
    return rolling_avg_los(
        compute_monthly_totals(
            read_claims(spark, data_dir), read_encounters(spark, data_dir)
        )
    )


def run_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, 90th and 99th percentiles of encounter cost, overall and per department."""
    return compute_cost_percentiles(read_encounters(spark, data_dir))


def run_claims_with_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each claim with the patient's payer and the difference between the billed and approved amounts."""
    return join_claims_with_payer(
        read_patients(spark, data_dir), read_claims(spark, data_dir)
    )


def run_encounters_with_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each encounter with the patient's chronic flag, age group and payer."""
    return join_encounters_with_patient(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_encounter_kpi_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialize encounter measures for every filter combination, so the dashboard never scans the fact table."""
    cube = encounter_kpi_cube(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )
    return write_table(
        cube, resolve_output_path(spark, output_dir, "encounter_kpi_cube")
    )
