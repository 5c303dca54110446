"""Edge-case tests for revenue analyses with hand-computed results, plus a backtest of the billing estimate."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_curated_df,
    extract,
    records,
    collect_tuples,
)
from wardlight.jobs.audit import diff_records
from wardlight.plans import aging, revenue
from wardlight.plans.star import read_claims
from wardlight.schemas import CLAIMS, ENCOUNTERS, PATIENTS
from wardlight.streaming.claims import ClaimStatusTracker, DenialMonitor
from wardlight.workspace import materialize_as_table

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


@pytest.fixture(scope="module")
def patients(spark):
    return make_curated_df(
        spark,
        PATIENTS,
        [{"patient_id": "A", "payer_type": "Medicare", "enrollment_date": FEBRUARY}],
    )


@pytest.fixture(scope="module")
def claims(spark):
    rows = records(
        "claim_id patient_id claim_type claim_date claim_amount approved_amount approved diagnosis_code",
        ("z", "A", "ER", JANUARY, Decimal(100), Decimal(80), True, None),
        ("a", "A", "ER", JANUARY, Decimal(100), Decimal(0), False, None),
        ("b", "A", "er", MARCH, Decimal(50), Decimal(0), False, "Y"),
        ("c", "A", "Lab", MARCH, Decimal(50), Decimal(7), False, "X"),
        ("d", "unknown", "Lab", MARCH, Decimal(9), None, None, "X"),
    )
    return make_curated_df(spark, CLAIMS, rows)


def test_double_billing_flags_later_ingested_duplicate(claims):
    assert collect_tuples(
        revenue.find_double_billed_claims(claims), "claim_id", "original_claim_id"
    ) == [("a", "z")]


def test_reconciliation_labels_unmatched_months(spark, claims):
    rows = records(
        "patient_id admit_date cost_per_encounter",
        ("A", JANUARY, Decimal(30)),
        ("A", FEBRUARY, Decimal(5)),
    )
    result = revenue.reconcile_billing(
        claims, make_curated_df(spark, ENCOUNTERS, rows)
    ).filter("patient_id = 'A'")
    expected = [
        ("2024-01", 50, "both"),
        ("2024-02", -5, "encounters_only"),
        ("2024-03", 7, "claims_only"),
    ]
    assert sorted(collect_tuples(result, "month", "margin", "status")) == expected


def test_denial_reports_exclude_pending_claims_and_break_ties_by_code(patients, claims):
    matrix = revenue.build_denial_matrix(patients, claims)
    assert collect_tuples(
        matrix, "er_pct", "other_pct", "inpatient_pct", "overall_pct"
    ) == [(50, 100, None, 75)]
    top_diagnoses = revenue.find_top_denied_diagnoses(patients, claims, how_many=1)
    assert collect_tuples(top_diagnoses) == [("Medicare", "2024-03", 1, "X", 1, 50)]


def test_member_months_start_at_enrollment_and_include_months_without_claims(
    patients, claims
):
    actual = sorted(collect_tuples(revenue.compute_member_month_cost(patients, claims)))
    assert actual == [
        ("2024-02", "Medicare", 1, 0, 0, 0),
        ("2024-03", "Medicare", 1, 2, 7, 7),
    ]


def test_denial_recovery_uses_latest_change(spark, patients, claims):
    change_rows = records(
        "change_id claim_id approved approved_amount voided",
        (2, "a", True, Decimal(60), False),
        (1, "a", None, None, True),
        (3, "b", True, Decimal(40), False),
        (4, "b", None, None, True),
    )
    result = revenue.compute_denial_recovery(
        patients, claims, extract(spark, "claim_changes", change_rows)
    )
    expected = [("approved", 100, 60), ("unchallenged", 50, 0), ("voided", 50, 0)]
    assert (
        sorted(collect_tuples(result, "outcome", "denied_amount", "recovered"))
        == expected
    )


def test_partial_month_estimate_uses_same_elapsed_days_of_prior_months(spark):
    rows = records(
        "claim_date received_at claim_amount",
        (JANUARY, datetime(2024, 1, 8), Decimal(10)),
        (JANUARY, datetime(2024, 1, 9), Decimal(70)),
        (JANUARY, datetime(2024, 2, 3), Decimal(20)),
        (FEBRUARY, datetime(2024, 2, 8, 23, 59), Decimal(12)),
        (FEBRUARY, datetime(2024, 2, 9), Decimal(999)),
    )
    claims = make_curated_df(spark, CLAIMS, rows)
    result = revenue.estimate_unreported_billing(claims, as_of=date(2024, 2, 8))
    assert_same_rows(
        result.collect(),
        [("2024-01", 38, 100, 1.0, 100.0), ("2024-02", 7, 12, 10.0, 120.0)],
    )
    triangle = sorted(
        collect_tuples(
            revenue.build_claims_lag_triangle(claims),
            "month",
            "lag_months",
            "completion",
        )
    )
    assert triangle == [("2024-01", 0, 0.8), ("2024-01", 1, 1.0), ("2024-02", 0, 1.0)]


def test_billing_estimates_are_within_tolerance_of_final_totals(spark, data_root):
    claims = materialize_as_table(read_claims(spark, str(data_root / "sf0.1")))
    final_billed = {
        month: float(billed)
        for month, billed in collect_tuples(
            revenue.estimate_unreported_billing(claims), "month", "billed"
        )
    }
    for day, tolerance in ((8, 0.35), (15, 0.2), (30, 0.12)):
        estimates = dict(
            collect_tuples(
                revenue.estimate_unreported_billing(claims, date(2024, 6, day)),
                "month",
                "estimated_final",
            )
        )
        assert estimates["2024-06"] == pytest.approx(
            final_billed["2024-06"], rel=tolerance
        )
        assert estimates["2024-05"] == pytest.approx(final_billed["2024-05"], rel=0.05)


def test_open_claims_aging_is_point_in_time_at_each_month_end(spark, patients):
    base_claim = {"claim_id": "C", "patient_id": "A", "claim_date": JANUARY}
    raw_rows = records(
        "ingest_seq received_at claim_amount",
        (5, datetime(2024, 1, 31, 23, 59), Decimal(10)),
        (2, datetime(2024, 2, 1), Decimal(20)),
        (1, datetime(2024, 5, 1), Decimal(99)),
    )
    change_rows = records(
        "change_id changed_at claim_amount approved voided",
        *[(7, datetime(2024, 3, 5), Decimal(30), False, False)] * 2,
        (6, datetime(2024, 4, 5), Decimal(99), True, False),
        (8, datetime(2024, 5, 5), None, None, True),
    )
    raw_rows, change_rows = (
        [base_claim | row for row in rows] for rows in (raw_rows, change_rows)
    )
    result = aging.compute_open_claims_aging(
        patients,
        extract(spark, "raw_claims", raw_rows),
        extract(spark, "claim_changes", change_rows),
    )
    assert sorted(collect_tuples(result)) == [
        (date(2024, 1, 31), "Medicare", "pending", "0-30", 1, 10),
        (date(2024, 2, 29), "Medicare", "pending", "31-60", 1, 20),
        (date(2024, 3, 31), "Medicare", "denied", "61-90", 1, 30),
        (date(2024, 4, 30), "Medicare", "denied", "91+", 1, 30),
    ]


def test_diff_records_is_null_safe_and_reports_amount_deltas(spark):
    columns = "claim_id claim_amount approved"
    old_rows = records(
        columns,
        ("same", None, None),
        ("gone", Decimal(5), True),
        ("edited", Decimal(7), None),
    )
    new_rows = records(
        columns, ("new", None, None), ("edited", None, False), ("same", None, None)
    )
    changes = diff_records(
        make_curated_df(spark, CLAIMS, old_rows),
        make_curated_df(spark, CLAIMS, new_rows),
        CLAIMS,
    )
    assert sorted(collect_tuples(changes)) == [
        ("edited", "changed", "approved,claim_amount", -7),
        ("gone", "removed", None, -5),
        ("new", "added", None, 0),
    ]


def test_late_arriving_change_between_denial_and_approval_retracts_overturn(
    shuffling_spark, tmp_path
):
    tracker = ClaimStatusTracker(shuffling_spark, str(tmp_path))

    def apply_and_read_status(batch_id, *changes):
        rows = [
            {"claim_id": "C1", "voided": False, **row}
            for row in records("change_id approved", *changes)
        ]
        tracker.apply(batch_id, extract(shuffling_spark, "claim_changes", rows))
        return collect_tuples(
            tracker.statuses.read(), "changes", "last_change_id", "status", "overturns"
        )

    assert apply_and_read_status(0, (3, True), (1, False)) == [(2, 3, "approved", 1)]
    assert apply_and_read_status(1, (2, None), (3, True)) == [(3, 3, "approved", 0)]


def test_submission_counts_in_seven_overlapping_sliding_windows(
    spark, patients, tmp_path
):
    monitor = DenialMonitor(patients, str(tmp_path))
    submissions = [(datetime(2024, 1, 7, 23, 59), False), (datetime(2024, 1, 13), True)]
    for batch_id, (received_at, approved) in enumerate(submissions):
        claim = {"patient_id": "A", "received_at": received_at, "approved": approved}
        monitor.apply(batch_id, extract(spark, "raw_claims", [claim]))
    rates = {
        start.day: rate
        for start, rate in collect_tuples(
            monitor.periods.read(), "period_start", "denial_rate_pct"
        )
    }
    assert rates == {
        **dict.fromkeys(range(1, 7), 100),
        7: 50,
        **dict.fromkeys(range(8, 14), 0),
    }
