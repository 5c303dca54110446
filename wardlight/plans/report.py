"""KPIs and the three tables of the management report. Rounded metrics use half-even (banker's) rounding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, desc, inline, lit, struct
from pyspark.sql.types import DecimalType

from wardlight.functions.clinical import (
    BENCHMARK_COST,
    BENCHMARK_DENIAL_PCT,
    BENCHMARK_READMISSION_PCT,
    BENCHMARK_STAY_DAYS,
    CHRONIC_CONDITIONS,
    is_denied,
)
from wardlight.functions.display import (
    NOT_APPLICABLE,
    as_count,
    as_decimal,
    as_dollars,
    as_percent,
    benchmark_status,
)
from wardlight.functions.measures import (
    exact_mean,
    exact_percent_true,
    round_half_even,
    sum_money,
)
from wardlight.operators.ranking import add_report_row_numbers
from wardlight.operators.shape import conform_to_schema, combine_single_rows
from wardlight.plans.star import read_encounters, read_curated_tables, read_summary
from wardlight.schemas import STAR_SCHEMAS, SUMMARY_TABLE

# Scorecard lines as (KPI column, label, formatter, note).
_SCORECARD_LINES = (
    ("total_patients", "Total Patients", as_count, "Distinct patient ids"),
    ("total_encounters", "Total Encounters", as_count, "Stays and same-day visits"),
    ("total_claims", "Total Claims", as_count, "Resent claims count once"),
    (
        "avg_los",
        "Avg Length of Stay (days)",
        as_decimal,
        "Among encounters with a recorded length",
    ),
    (
        "readmission_rate",
        "30-Day Readmission Rate",
        as_percent,
        "As flagged by the source system",
    ),
    (
        "avg_cost_encounter",
        "Avg Cost per Encounter",
        as_dollars,
        "All departments together",
    ),
    ("total_billed", "Total Billed", as_dollars, "Before the payers' decisions"),
    ("total_approved", "Total Approved", as_dollars, "Allowed by the payers"),
    ("denial_rate", "Claims Denial Rate", as_percent, "Among decided claims"),
    (
        "chronic_patient_pct",
        "Chronic Patient %",
        as_percent,
        ", ".join(CHRONIC_CONDITIONS),
    ),
)

# KPI column -> (display text, target that determines the status). The cost benchmark is informational only.
_BENCHMARKS = {
    "avg_los": (f"{BENCHMARK_STAY_DAYS}", BENCHMARK_STAY_DAYS),
    "readmission_rate": (f"{BENCHMARK_READMISSION_PCT}%", BENCHMARK_READMISSION_PCT),
    "avg_cost_encounter": (f"${BENCHMARK_COST:,}", None),
    "denial_rate": (f"{BENCHMARK_DENIAL_PCT}%", BENCHMARK_DENIAL_PCT),
}


def compute_population_kpis(patients: DataFrame) -> DataFrame:
    """Compute the patient count and chronic percentage, which defaults to 0 for legacy tables without ``is_chronic``."""
    chronic_pct = (
        round_half_even(exact_percent_true("is_chronic"))
        if "is_chronic" in patients.columns
        else lit(0.0)
    )
    return patients.agg(
        count("*").alias("total_patients"), chronic_pct.alias("chronic_patient_pct")
    )


def compute_executive_kpis(
    patients: DataFrame, claims: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Compute one row of KPIs in one pass per table, including records with null dates or unmatched patients."""
    claim_kpis = claims.agg(
        count("*").alias("total_claims"),
        sum_money("claim_amount").alias("total_billed"),
        sum_money("approved_amount").alias("total_approved"),
        round_half_even(exact_percent_true(is_denied())).alias("denial_rate"),
    )
    encounter_kpis = encounters.agg(
        count("*").alias("total_encounters"),
        round_half_even(exact_mean("length_of_stay")).alias("avg_los"),
        round_half_even(exact_percent_true("readmitted_30d")).alias("readmission_rate"),
        round_half_even(exact_mean("cost_per_encounter")).alias("avg_cost_encounter"),
    )
    return combine_single_rows(
        compute_population_kpis(patients), claim_kpis, encounter_kpis
    ).select(*(line[0] for line in _SCORECARD_LINES))


def build_scorecard(kpis: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`compute_executive_kpis` into ten formatted scorecard lines."""
    lines = []
    for line_no, (kpi_col, label, formatter, note) in enumerate(
        _SCORECARD_LINES, start=1
    ):
        benchmark, target = _BENCHMARKS.get(kpi_col, (NOT_APPLICABLE, None))
        status = (
            lit(NOT_APPLICABLE)
            if target is None
            else benchmark_status(col(kpi_col), target)
        )
        lines.append(
            struct(
                lit(line_no).alias("line_no"),
                lit(label).alias("kpi"),
                formatter(col(kpi_col)).alias("value"),
                lit(benchmark).alias("benchmark"),
                status.alias("status"),
                lit(note).alias("notes"),
            )
        )
    return kpis.select(inline(array(*lines))).orderBy("line_no")


def format_monthly_trends(summary: DataFrame) -> DataFrame:
    """Format the monthly summary for the report, converting rates to percentages.

    Legacy summaries may lack columns: missing rate columns default to 0, and all others to null.
    """
    summary = conform_to_schema(
        summary,
        STAR_SCHEMAS[SUMMARY_TABLE],
        {"readmission_rate": 0, "denial_rate_pct": 0},
    )
    return add_report_row_numbers(summary, "month", name="line_no").select(
        "line_no",
        "month",
        col("total_encounters").alias("encounters"),
        col("total_claims").alias("claims"),
        "avg_los",
        col("readmission_count").alias("readmissions"),
        _stored_rate_as_percent("readmission_rate").alias("readmit_rate_pct"),
        "total_billed",
        "total_approved",
        _stored_rate_as_percent("denial_rate_pct").alias("denial_rate_pct"),
    )


def _stored_rate_as_percent(col_name: str) -> Column:
    return (col(col_name).cast(DecimalType(6, 4)) * 100).cast("double")


def summarize_departments(encounters: DataFrame) -> DataFrame:
    """Aggregate volume, length of stay, cost and readmission rate (in whole percent) per non-null department."""
    department_stats = (
        encounters.dropna(subset="department")
        .groupBy("department")
        .agg(
            count("*").alias("total_encounters"),
            round_half_even(exact_mean("length_of_stay")).alias("avg_los"),
            round_half_even(exact_percent_true("readmitted_30d"), 0).alias(
                "readmission_rate"
            ),
            round_half_even(exact_mean("cost_per_encounter")).alias("avg_cost"),
            sum_money("cost_per_encounter").alias("total_cost"),
        )
    )
    return add_report_row_numbers(
        department_stats, desc("total_encounters"), "department"
    )


def run_executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the management report's ten KPIs as a single row."""
    return compute_executive_kpis(*read_curated_tables(spark, data_dir))


def run_report_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive scorecard: ten formatted KPIs with their benchmarks and status."""
    return build_scorecard(
        compute_executive_kpis(*read_curated_tables(spark, data_dir))
    )


def run_report_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's monthly trends table, in chronological order."""
    return format_monthly_trends(read_summary(spark, data_dir))


def run_report_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's department table, sorted by encounter count descending."""
    return summarize_departments(read_encounters(spark, data_dir))
