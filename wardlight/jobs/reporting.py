"""Jobs that consume the published tables: the management report and exploratory analysis of a CSV export."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from wardlight.functions.dates import timestamp_ntz_literal
from wardlight.functions.display import report_caption
from wardlight.jobs import DEFAULT_RUN_TIME
from wardlight.jobs.publish import export_csv, load_published, read_csv_export
from wardlight.jobs.refresh import refresh_star
from wardlight.operators.shape import union_by_name
from wardlight.plans import exploration, quality, report
from wardlight.plans.star import StarSchema
from wardlight.schemas import ENTITIES
from wardlight.sources.database import Database
from wardlight.sources.files import read_csv, write_csv, write_table
from wardlight.workspace import run_concurrently, new_scratch_path, scratch_tables

log = logging.getLogger(__name__)


def save_report(star: StarSchema, reports_dir: str, run_time: datetime) -> DataFrame:
    """Write the three report sheets as CSV to a directory named for ``run_time``, and return the table of contents.

    Sheets have one row per metric, month or department, so each is written as a single sorted file that can be
    opened in a spreadsheet. Reports for other run times are not modified.
    """
    spark = star.dim_patients.sparkSession
    timestamp = f"{run_time:%Y%m%d_%H%M}"
    run_dir = f"{reports_dir}/management_report_{timestamp}"
    kpis = report.compute_executive_kpis(
        star.dim_patients, star.fact_claims, star.fact_encounters
    )
    sheets = [
        (1, "Executive Summary", report.build_scorecard(kpis), "line_no"),
        (
            2,
            "Monthly Trends",
            report.format_monthly_trends(star.kpi_monthly_summary),
            "line_no",
        ),
        (
            3,
            "Department Analysis",
            report.summarize_departments(star.fact_encounters),
            "sort_rank",
        ),
    ]

    def write_sheet(
        sheet_no: int, title: str, df: DataFrame, sort_col: str
    ) -> DataFrame:
        path = f"{run_dir}/{sheet_no}_{title.lower().replace(' ', '_')}"
        write_csv(df.repartition(1).sortWithinPartitions(sort_col), path)
        return read_csv(spark, path, df.schema)

    contents = union_by_name(
        sheet_df.agg(
            lit(sheet_no).alias("sheet_no"),
            lit(title).alias("sheet"),
            count("*").alias("row_count"),
            lit(timestamp).alias("stamp"),
            report_caption(timestamp_ntz_literal(run_time)).alias("caption"),
            lit(run_dir).alias("path"),
        )
        for (sheet_no, title, *_), sheet_df in zip(
            sheets, run_concurrently(spark, lambda sheet: write_sheet(*sheet), sheets)
        )
    )
    contents = write_sheet(0, "Contents", contents, "sheet_no")
    log.info("Saved the report in %s", run_dir)
    return contents


def explore_export(
    spark: SparkSession, csv_dir: str, findings_dir: str
) -> dict[str, DataFrame]:
    """Profile and summarize a CSV export using only its files. Return the written findings tables by name.

    The CSV is parsed once into scratch tables, so each finding reads only the columns it needs.
    """
    with scratch_tables(spark) as materialize:
        findings = _compute_findings(
            StarSchema(
                *run_concurrently(spark, materialize, read_csv_export(spark, csv_dir))
            )
        )
        written = run_concurrently(
            spark,
            lambda name: write_table(findings[name], f"{findings_dir}/{name}"),
            findings,
        )
    return dict(zip(findings, written))


def _compute_findings(star: StarSchema) -> dict[str, DataFrame]:
    patients, claims, encounters, summary = star
    tables = {"patients": patients, "claims": claims, "encounters": encounters}
    keys = {name: entity.key for name, entity in zip(tables, ENTITIES)}
    return {
        "row_counts": quality.row_counts({**tables, "months": summary}),
        "null_counts": quality.by_table(
            {name: quality.null_profile(df) for name, df in tables.items()}
        ),
        "duplicates": quality.by_table(
            {name: quality.duplicate_keys(tables[name], keys[name]) for name in keys}
        ),
        "kpis": exploration.compute_analyst_kpis(patients, claims, encounters),
        "monthly_trend": exploration.monthly_trend(encounters),
        "department_cost": exploration.department_cost(encounters),
        "payer_claims": exploration.payer_claims(patients, claims),
        "chronic_cohorts": exploration.chronic_cohorts(patients, encounters),
    }


def build_findings_index(findings: dict[str, DataFrame]) -> DataFrame:
    """Return each label in the findings from :func:`explore_export` with its record count."""

    def build_section(
        title: str, finding: str, label_col: str, count_col: str
    ) -> DataFrame:
        return (
            findings[finding]
            .select(lit(title), label_col, count_col)
            .toDF("section", "label", "records")
        )

    return union_by_name(
        [
            build_section("rows", "row_counts", "table_name", "row_count"),
            build_section("duplicates", "duplicates", "table_name", "duplicate_rows"),
            build_section("month", "monthly_trend", "month", "encounters"),
            build_section("department", "department_cost", "department", "encounters"),
            build_section("payer", "payer_claims", "payer_type", "total_claims"),
            build_section("cohort", "chronic_cohorts", "is_chronic", "encounters"),
        ]
    )


def run_executive_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    database: Database | None = None,
) -> DataFrame:
    """Export the star schema, then write the management report from the database, falling back to the export."""
    output_dir = output_dir or new_scratch_path(spark, "report")
    export_csv(refresh_star(spark, data_dir, output_dir), f"{output_dir}/csv")
    star, _ = load_published(
        database or Database.configured(spark), f"{output_dir}/csv"
    )
    return save_report(star, f"{output_dir}/reports", run_time)


def run_exploration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the star schema as CSV, then write the export's row counts, quality checks, KPIs and breakdowns."""
    output_dir = output_dir or new_scratch_path(spark, "exploration")
    export_csv(refresh_star(spark, data_dir, output_dir), f"{output_dir}/csv")
    return build_findings_index(
        explore_export(spark, f"{output_dir}/csv", f"{output_dir}/findings")
    )
