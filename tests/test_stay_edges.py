"""Boundary-condition tests for hospital stay analyses, with hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, make_curated_df, collect_tuples
from wardlight.plans import stays
from wardlight.schemas import CLAIMS, ENCOUNTERS

MAX_STAY_DAYS = 2**31 - 1


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_stay(
    encounter_id: str, patient_id: str, admit_day: int, length_of_stay: int, **fields
) -> dict:
    return {
        "encounter_id": encounter_id,
        "patient_id": patient_id,
        "admit_date": day(admit_day),
        "length_of_stay": length_of_stay,
        **fields,
    }


@pytest.fixture
def encounters(spark):
    return lambda *rows: make_curated_df(spark, ENCOUNTERS, list(rows))


def test_readmission_window_is_1_to_30_days_after_discharge(encounters):
    readmit_days = {"same day": 2, "day 30": 32, "day 31": 33}
    rows = [
        make_stay(patient, patient, 0, 2, readmitted_30d=True)
        for patient in readmit_days
    ]
    rows += [
        make_stay(f"{patient} again", patient, admit_day, MAX_STAY_DAYS)
        for patient, admit_day in readmit_days.items()
    ]
    result = stays.derive_readmissions_from_dates(encounters(*rows))
    assert_same_rows(
        collect_tuples(
            result, "encounter_id", "next_admit_date", "returned_30d", "agrees"
        ),
        [
            ("same day", None, False, False),
            ("day 30", day(32), True, True),
            ("day 31", day(33), False, False),
        ]
        + [(f"{patient} again", None, False, None) for patient in readmit_days],
    )


def test_new_episode_starts_after_31_day_gap_from_latest_discharge(encounters):
    rows = [
        make_stay("long", "A", 0, 20),
        make_stay("inside", "A", 1, 1),
        make_stay("day 30", "A", 50, 0),
        make_stay("day 31", "A", 81, 0),
    ]
    rows += [
        make_stay("endless", "B", 0, MAX_STAY_DAYS, cost_per_encounter=Decimal(5)),
        make_stay("years on", "B", 900, 0),
    ]
    assert_same_rows(
        stays.build_care_episodes(encounters(*rows)).collect(),
        [
            ("A", day(0), day(50), 3, 0),
            ("A", day(81), day(81), 1, 0),
            ("B", day(0), None, 2, 5),
        ],
    )


def test_overlaps_exclude_discharge_day_and_break_ties_by_ingest_order(encounters):
    rows = [
        make_stay("z first", "A", 0, 5),
        make_stay("a second", "A", 0, 3),
        make_stay("on discharge", "A", 5, 1),
    ]
    rows += [
        make_stay("far", "B", 0, 25 * 146_097),
        make_stay("endless", "B", 1, MAX_STAY_DAYS),
        make_stay("within", "B", 2, 4),
    ]
    result = stays.find_overlapping_stays(encounters(*rows))
    assert_same_rows(
        result.selectExpr(
            "encounter_id", "string(occupied_until)", "overlap_days"
        ).collect(),
        [
            ("a second", "2024-01-06", 3),
            ("endless", "+12024-01-01", 25 * 146_097 - 1),
            ("within", None, 4),
        ],
    )


def test_claim_links_to_latest_admitted_active_stay_regardless_of_length(
    spark, encounters
):
    rows = [
        make_stay("z first", "A", 10, 7),
        make_stay("a second", "A", 10, 8),
        make_stay("brief", "A", 12, 0),
    ]
    rows += [
        make_stay(f"endless {n}", "B", n, MAX_STAY_DAYS - n) for n in range(10)
    ] + [make_stay("before 1970", "C", -19_726, 64)]
    expected = {
        ("A", day(9)): None,
        ("A", day(10)): "z first",
        ("A", day(12)): "brief",
        ("A", day(17)): "z first",
        ("A", day(18)): "a second",
        ("A", day(19)): None,
        ("A", None): None,
        (None, day(10)): None,
        ("B", day(4)): "endless 4",
        ("B", date.max): "endless 9",
        ("C", day(-19_662)): "before 1970",
    }
    claims = make_curated_df(
        spark,
        CLAIMS,
        [
            {"patient_id": patient, "claim_date": claim_date}
            for patient, claim_date in expected
        ],
    )
    actual = collect_tuples(
        stays.link_claims_to_stays(claims, encounters(*rows)),
        "patient_id",
        "claim_date",
        "encounter_id",
    )
    assert_same_rows(
        actual,
        [(*claim_key, encounter_id) for claim_key, encounter_id in expected.items()],
    )


def test_emergency_visit_window_includes_90th_day_and_excludes_91st(encounters):
    visits = [
        ("A", 0),
        ("A", 0),
        ("A", 40),
        ("A", 89),
        ("B", 0),
        ("B", 1),
        ("B", 40),
        ("B", 90),
    ]
    rows = [
        make_stay(str(n), patient, admit_day, 0, department="Emergency")
        for n, (patient, admit_day) in enumerate(visits)
    ]
    assert collect_tuples(
        stays.frequent_emergency_visitors(encounters(*rows), 4, 90)
    ) == [("A", day(89), 4, day(89), 4)]


def test_same_day_transitions_follow_ingest_order(encounters):
    visits = [
        ("z", 0, "ER"),
        ("a", 0, "ICU"),
        ("b", 4, "ER"),
        ("c", 6, None),
        ("d", 10, "Ward"),
    ]
    result = stays.compute_department_transitions(
        encounters(
            *(
                make_stay(encounter_id, "A", admit_day, 0, department=dept)
                for encounter_id, admit_day, dept in visits
            )
        )
    )
    expected = [
        ("ER", "ICU", 1, 0.5, 0.0),
        ("ICU", "ER", 1, 1.0, 4.0),
        ("ER", "Ward", 1, 0.5, 6.0),
    ]
    assert_same_rows(result.collect(), expected)


def test_follow_up_rate_excludes_shared_accounts_and_unobservable_discharges(
    spark, encounters
):
    visits = [
        ("opens", 0),
        ("day 14", 24),
        ("day 15", 25),
        ("day 0", 10),
        ("walk-in", 11),
        ("mistyped", 90_000),
    ]
    claim_defaults = {"claim_type": "Outpatient", "received_at": datetime(2024, 2, 10)}
    claims = make_curated_df(
        spark,
        CLAIMS,
        [
            {"patient_id": patient, "claim_date": day(offset), **claim_defaults}
            for patient, offset in visits
        ],
    )
    discharges = {
        "day 14": 10,
        "day 15": 10,
        "day 0": 10,
        "walk-in": 10,
        "last": 26,
        "too late": 27,
        "too early": -2,
    }
    rows = [
        make_stay(patient, patient, offset, 0, readmitted_30d=patient == "last")
        for patient, offset in discharges.items()
    ]
    expired_stay = make_stay("died", "day 14", 10, 0, discharge_disposition="Expired")
    result = stays.compute_post_discharge_follow_up(
        claims, encounters(*rows, expired_stay), 14, ["walk-in"]
    )
    assert collect_tuples(result) == [(None, 7, 1, 2, 1, 0.25, 14.0, 0.0, 1 / 3)]
