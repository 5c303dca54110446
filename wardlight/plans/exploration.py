"""Exploratory data analysis (EDA): headline KPIs and four unrounded breakdowns for charting.

Each breakdown excludes records with a null grouping key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, desc_nulls_last, lit

from wardlight.functions.clinical import (
    BENCHMARK_READMISSION_PCT,
    cohort_label,
    is_denied,
)
from wardlight.functions.measures import (
    MILLION,
    exact_ratio,
    fraction_true,
    round_half_even,
    mean,
    sum_money,
    ratio,
)
from wardlight.operators.ranking import add_report_row_numbers
from wardlight.plans.report import compute_executive_kpis
from wardlight.plans.star import (
    read_claims,
    read_encounters,
    read_patients,
    read_curated_tables,
)


def compute_analyst_kpis(
    patients: DataFrame, claims: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Return the management report's averages and rates, with billed and approved totals in millions."""
    return compute_executive_kpis(patients, claims, encounters).select(
        "avg_los",
        col("readmission_rate").alias("readmission_rate_pct"),
        col("avg_cost_encounter").alias("avg_cost"),
        col("denial_rate").alias("denial_rate_pct"),
        round_half_even(exact_ratio(col("total_billed"), lit(MILLION))).alias(
            "billed_millions"
        ),
        round_half_even(exact_ratio(col("total_approved"), lit(MILLION))).alias(
            "approved_millions"
        ),
        "chronic_patient_pct",
    )


def monthly_trend(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters by admission month, in chronological order."""
    return (
        encounters.dropna(subset="month")
        .groupBy("month")
        .agg(
            count("*").alias("encounters"),
            mean("length_of_stay").alias("avg_los"),
            fraction_true("readmitted_30d").alias("readmit_rate"),
            (100 * fraction_true("readmitted_30d")).alias("readmit_rate_pct"),
            lit(float(BENCHMARK_READMISSION_PCT)).alias("benchmark_pct"),
        )
        .orderBy("month")
    )


def department_cost(encounters: DataFrame) -> DataFrame:
    """Aggregate encounters by department, sorted by average cost descending."""
    department_stats = (
        encounters.dropna(subset="department")
        .groupBy("department")
        .agg(
            count("*").alias("encounters"),
            mean("length_of_stay").alias("avg_los"),
            ratio(
                100 * F.sum("cost_per_encounter"), 100 * count("cost_per_encounter")
            ).alias("avg_cost"),
            fraction_true("readmitted_30d").alias("readmit_rate"),
        )
    )
    # avg_cost is computed from whole cents, so equal averages give identical doubles and ties are broken by name.
    return add_report_row_numbers(
        department_stats, desc_nulls_last("avg_cost"), "department"
    )


def payer_claims(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Aggregate claims by payer, sorted by total billed descending. Denial rate is a percentage of decided claims."""
    per_patient = claims.groupBy("patient_id").agg(
        count("*").alias("claims"),
        F.sum("claim_amount").alias("billed"),
        F.sum("approved_amount").alias("allowed"),
        count_if(is_denied()).alias("denied"),
        count("approved").alias("decided"),
    )
    payer_stats = (
        per_patient.join(patients.dropna(subset="payer_type"), "patient_id")
        .groupBy("payer_type")
        .agg(
            F.sum("claims").alias("total_claims"),
            sum_money("billed").alias("total_billed"),
            sum_money("allowed").alias("total_approved"),
            ratio(100 * F.sum("denied"), F.sum("decided")).alias("denial_rate"),
            ratio(sum_money("billed"), lit(MILLION)).alias("billed_millions"),
            ratio(sum_money("allowed"), lit(MILLION)).alias("approved_millions"),
        )
    )
    return add_report_row_numbers(payer_stats, desc("total_billed"), "payer_type")


def chronic_cohorts(patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Aggregate encounters by chronic status, non-chronic first. Averages are per encounter, not per patient."""
    per_patient = encounters.groupBy("patient_id").agg(
        count("*").alias("encounters"),
        F.sum("length_of_stay").alias("days"),
        count("length_of_stay").alias("lengths"),
        count_if("readmitted_30d").alias("readmissions"),
        count("readmitted_30d").alias("flags"),
        F.sum("cost_per_encounter").alias("cost"),
        count("cost_per_encounter").alias("costs"),
    )
    return (
        per_patient.join(patients, "patient_id")
        .groupBy("is_chronic")
        .agg(
            F.sum("encounters").alias("encounters"),
            ratio(F.sum("days"), F.sum("lengths")).alias("avg_los"),
            ratio(F.sum("readmissions"), F.sum("flags")).alias("readmit_rate"),
            ratio(F.sum("cost"), F.sum("costs")).alias("avg_cost"),
        )
        .orderBy("is_chronic")
        .withColumn("is_chronic", cohort_label(col("is_chronic")))
    )


def run_eda_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven headline EDA KPIs, with billed and approved totals in millions."""
    return compute_analyst_kpis(*read_curated_tables(spark, data_dir))


def run_eda_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly encounter counts, average length of stay, and the readmission rate with its benchmark."""
    return monthly_trend(read_encounters(spark, data_dir))


def run_eda_department_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by average cost per encounter, with average length of stay and readmission rate."""
    return department_cost(read_encounters(spark, data_dir)).drop("encounters")


def run_eda_payer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare payers by claim count, billed and approved amounts, and denial rate."""
    return payer_claims(read_patients(spark, data_dir), read_claims(spark, data_dir))


def run_eda_chronic_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare encounter metrics for chronic and non-chronic patients."""
    return chronic_cohorts(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )
