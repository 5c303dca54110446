"""Edge-case tests for departments, coverage, the dashboard and the masked release, with hand-computed results."""

import hashlib
from collections import Counter
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_curated_df,
    extract,
    records,
    collect_tuples,
)
from wardlight.jobs.release import write_masked_encounters
from wardlight.plans import coverage, dashboard, departments
from wardlight.schemas import CLAIMS, ENCOUNTERS, PATIENTS


@pytest.fixture(scope="module")
def patients(spark):
    rows = records(
        "patient_id age payer_type",
        ("A", 40, "Medicare"),
        ("B", 40, "Medicare"),
        ("C", 40, "Self-Pay"),
    )
    return make_curated_df(spark, PATIENTS, rows)


@pytest.fixture(scope="module")
def encounters(spark):
    rows = records(
        "patient_id department admit_date length_of_stay readmitted_30d discharge_disposition",
        ("A", "Ward", date(2024, 1, 30), 7, True, "Home"),
        ("B", "Ward", date(2024, 1, 31), 0, False, "Home"),
        ("A", "Ward", date(2024, 2, 6), 6, True, "SNF"),
        ("B", "Ward", date(2024, 4, 1), 1, True, "Home"),
        ("A", "ICU", date(2024, 4, 1), 1, False, "Home"),
        ("C", "ICU", date(2024, 4, 1), 1, None, "Home"),
    )
    return make_curated_df(spark, ENCOUNTERS, rows)


def test_missing_month_resets_streak(encounters):
    trend = departments.compute_benchmark_trend(encounters).filter(
        "department = 'Ward'"
    )
    actual = sorted(
        collect_tuples(trend, "month", "los_high", "rate_change", "high_streak")
    )
    assert actual == [
        ("2024-01", False, None, 1),
        ("2024-02", True, 50, 2),
        ("2024-04", False, None, 1),
    ]


def test_bed_census_excludes_discharge_day(encounters):
    census = (
        departments.compute_daily_bed_census(encounters)
        .filter("department = 'Ward'")
        .drop("department")
    )
    counts_by_day = {day.isoformat(): counts for day, *counts in collect_tuples(census)}
    assert len(counts_by_day) == 63
    assert [
        counts_by_day[day] for day in ("2024-01-31", "2024-02-06", "2024-02-12")
    ] == [[1, 1, 1], [1, 1, 1], [0, 1, 0]]


def test_expected_readmissions_and_outcome_shares(patients, encounters):
    adjusted = departments.compute_risk_adjusted_readmission(patients, encounters)
    assert_same_rows(
        adjusted.collect(), [("ICU", 1, 0, 0.6, 0.0), ("Ward", 4, 3, 2.4, 1.25)]
    )
    ward_outcomes = departments.compute_long_stay_outcomes(encounters).filter(
        "department = 'Ward'"
    )
    expected_shares = [
        (False, "Home", 2 / 3),
        (False, "SNF", 1 / 3),
        (True, "Home", 1.0),
    ]
    assert (
        sorted(
            collect_tuples(ward_outcomes, "high_los", "discharge_disposition", "share")
        )
        == expected_shares
    )


def test_dashboard_denial_rate_denominator_includes_pending_claims(spark, encounters):
    claims = make_curated_df(
        spark, CLAIMS, records("approved", (False,), (True,), (None,))
    )
    assert collect_tuples(dashboard.compute_headline_kpis(claims, encounters)) == [
        (60.0, 2.67, None, 33.33)
    ]


def test_cube_counts_distinct_patients_per_cell(patients, encounters):
    cube = dashboard.encounter_kpi_cube(patients, encounters).filter(
        "rolled_up IN (5, 7)"
    )
    actual = collect_tuples(cube, "department", "unique_patients")
    assert_same_rows(actual, [(None, 3), ("ICU", 2), ("Ward", 2)])


def test_coverage_uses_latest_change_per_effective_date(spark, patients):
    change_rows = records(
        "change_id patient_id payer_type effective_date",
        (2, "A", "Medicaid", date(2024, 3, 1)),
        (1, "A", "overruled", date(2024, 3, 1)),
        (3, "A", "Medicaid", date(2024, 3, 5)),
        (0, "A", "Medicare", date(2024, 3, 9)),
        (4, "A", "Medicaid", date(2024, 3, 20)),
    )
    changes = extract(spark, "patient_changes", change_rows)
    history = coverage.build_coverage_history(patients, changes).filter(
        "patient_id = 'A'"
    )
    expected_end_dates = [
        (1, date(2024, 3, 1)),
        (2, date(2024, 3, 9)),
        (3, date(2024, 3, 20)),
        (4, None),
    ]
    assert sorted(collect_tuples(history, "version", "valid_to")) == expected_end_dates
    switches = sorted(collect_tuples(coverage.count_payer_switches(patients, changes)))
    assert switches == [
        ("2024-03", "Medicaid", "Medicare", 1),
        ("2024-03", "Medicare", "Medicaid", 2),
    ]

    expected_payers = {
        date(2024, 2, 29): "Medicare",
        date(2024, 3, 1): "Medicaid",
        None: "Medicare",
    }
    claims = make_curated_df(
        spark,
        CLAIMS,
        [{"patient_id": "A", "claim_date": day} for day in expected_payers],
    )
    attributed = coverage.payer_at_service(patients, claims, changes)
    assert (
        dict(collect_tuples(attributed, "claim_date", "payer_at_service"))
        == expected_payers
    )


def test_quasi_identifiers_are_generalized_until_k_anonymous(
    spark, patients, encounters, tmp_path
):
    rare_rows = records(
        "encounter_id patient_id", ("x", "A"), ("y", "A"), ("z", "unknown"), ("n", None)
    )
    all_encounters = encounters.union(make_curated_df(spark, ENCOUNTERS, rare_rows))
    released = write_masked_encounters(
        patients, all_encounters, str(tmp_path), "made up", min_patients=2
    )
    assert Counter(
        collect_tuples(released, "level", "payer_type", "department", "period")
    ) == {
        (0, "Medicare", "Ward", "2024-01"): 2,
        (1, "Medicare", "Ward", "2024"): 2,
        (2, None, None, "2024"): 2,
    }
    assert (hashlib.sha256(b"made up:C").hexdigest(),) in collect_tuples(
        released, "patient_token"
    )
    assert dict(collect_tuples(spark.read.parquet(f"{tmp_path}/levels"))) == {
        0: 2,
        1: 2,
        2: 2,
        None: 4,
    }
