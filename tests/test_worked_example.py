"""Check core metrics against hand-calculated values, to catch mistakes shared by the Spark jobs and reference SQL."""

from decimal import Decimal

import pytest

from tests.support import collect_tuples
from wardlight.plans import dashboard, exploration, report, views
from wardlight.plans.star import read_patients, read_summary


def test_deduplication_keeps_first_record_and_age_bands_include_upper_bound(
    spark, example_dir
):
    patients_df = read_patients(spark, example_dir).orderBy("patient_id")
    assert collect_tuples(patients_df, "age", "age_group", "is_chronic") == [
        (30, "18-30", True),
        (31, "31-45", False),
        (75, "61-75", True),
        (76, "75+", False),
        (0, None, True),
        (131, None, False),
    ]


def test_summary_keeps_months_present_in_only_one_fact_table(spark, example_dir):
    assert collect_tuples(read_summary(spark, example_dir).orderBy("month")) == [
        ("2023-01", 2, Decimal("150.25"), 80, 1, 2, 6.5, 1, 1500.0, 0.5, 0.5),
        ("2023-02", 1, 900, 700, 0, 0, 0.0, 0, 0.0, None, 0.0),
        ("2023-03", 0, 0, 0, 0, 3, 2.0, 1, pytest.approx(12500 / 3), 0.3333, None),
        ("2024-01", 1, 20, 0, 0, 1, 4.0, 0, 4000.25, 0.0, 0.0),
    ]


def test_executive_kpis(spark, example_dir):
    expected = (6, 6, 4, 3.83, 33.33, 3250.04, Decimal("1070.25"), 780, 25.0, 50.0)
    assert collect_tuples(report.run_executive_kpis(spark, example_dir)) == [expected]


def test_scorecard_formatting(spark, example_dir):
    assert collect_tuples(
        report.run_report_scorecard(spark, example_dir),
        "kpi",
        "value",
        "benchmark",
        "status",
    ) == [
        ("Total Patients", "6", "—", "—"),
        ("Total Encounters", "6", "—", "—"),
        ("Total Claims", "4", "—", "—"),
        ("Avg Length of Stay (days)", "3.83", "4.5", "✓ Good"),
        ("30-Day Readmission Rate", "33.33%", "15%", "⚠ High"),
        ("Avg Cost per Encounter", "$3,250", "$4,000", "—"),
        ("Total Billed", "$1,070", "—", "—"),
        ("Total Approved", "$780", "—", "—"),
        ("Claims Denial Rate", "25.0%", "5%", "⚠ High"),
        ("Chronic Patient %", "50.0%", "—", "—"),
    ]


def test_view_rounds_half_up_and_keeps_null_department(spark, example_dir):
    view_df = views.run_vw_readmission_by_dept(spark, example_dir)
    assert collect_tuples(
        view_df, "department", "readmission_rate_pct", "avg_cost"
    ) == [
        (None, 100.0, 500.0),
        ("Cardiology", 33.33, 2000.0),
        ("Oncology", 0.0, 6500.13),
    ]


def test_report_rounds_half_even_and_rates_to_whole_percents(spark, example_dir):
    report_df = report.run_report_department(spark, example_dir)
    assert collect_tuples(report_df, "department", "readmission_rate", "avg_cost") == [
        ("Cardiology", 33.0, 2000.0),
        ("Oncology", 0.0, 6500.12),
    ]


def test_engagement_drops_unmatched_patients_but_keeps_null_payer(spark, example_dir):
    view_df = views.run_vw_engagement_by_payer(spark, example_dir)
    assert collect_tuples(
        view_df, "payer_type", "unique_patients", "total_encounters", "total_cost"
    ) == [
        ("Medicare", 2, 3, 12000),
        ("Commercial", 1, 1, 3000),
        (None, 1, 1, 500),
    ]


def test_high_cost_threshold_is_interpolated(spark, example_dir):
    overall_df = dashboard.run_cost_percentiles(spark, example_dir).filter(
        "scope = 'all'"
    )
    assert collect_tuples(overall_df, "p50", "p90") == [(2500.0, 6500.125)]
    assert collect_tuples(
        views.run_vw_high_cost_encounters(spark, example_dir), "encounter_id"
    ) == [("ENC000004",)]


def test_view_can_be_queried_by_name_in_month_order(spark, example_dir):
    views.run_vw_denial_trend(spark, example_dir)
    assert collect_tuples(
        spark.sql("SELECT month, denial_rate_pct, revenue_gap FROM vw_denial_trend")
    ) == [
        ("2023-01", 50.0, Decimal("70.25")),
        ("2023-02", 0.0, 200),
        ("2023-03", None, 0),
        ("2024-01", 0.0, 20),
    ]


def test_rolling_average_window_spans_rows_not_months(spark, example_dir):
    rolling_df = dashboard.run_rolling_avg_los(spark, example_dir)
    assert collect_tuples(rolling_df, "rolling_avg_los") == [
        (6.5,),
        (3.25,),
        (2.83,),
        (2.0,),
    ]


def test_top_diagnoses_break_ties_by_code(spark, example_dir):
    expected = [("I10", 2, 75.13, 1), ("E11.9", 1, 900.0, 2), ("J44.1", 1, 20.0, 3)]
    assert collect_tuples(dashboard.run_top_diagnoses(spark, example_dir)) == expected


def test_breakdowns_exclude_null_grouping_keys(spark, example_dir):
    payers_df = exploration.run_eda_payer_claims(spark, example_dir)
    assert collect_tuples(payers_df, "payer_type", "total_claims", "denial_rate") == [
        ("Medicare", 1, 0),
        ("Commercial", 1, 100),
    ]
    cohorts_df = exploration.run_eda_chronic_cohorts(spark, example_dir)
    assert collect_tuples(cohorts_df, "is_chronic", "encounters", "avg_los") == [
        ("Non-Chronic", 2, 2.0),
        ("Chronic", 3, 5.0),
    ]
