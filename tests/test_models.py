"""Validate models against holdout data, closed-form solutions and injected anomalies."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import log
from random import Random
from statistics import fmean, pstdev

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import explode, lit

from tests.odd_extracts import generate_edge_case_extracts
from tests.support import (
    assert_same_rows,
    make_curated_df,
    collect_tuples,
    write_extracts,
)
from wardlight.models import baselines, billing_review, forecast, prediction, segments
from wardlight.plans.star import read_encounters
from wardlight.schemas import CLAIMS, ENCOUNTERS, PATIENTS


@pytest.mark.parametrize(
    ("job", "label"),
    [
        (prediction.run_readmission_risk_model, "readmitted_30d"),
        (prediction.run_denial_risk_model, "denied"),
    ],
)
def test_risk_models_meet_holdout_auc_and_calibration_thresholds(
    spark, sample_dir, job, label
):
    scored = job(spark, sample_dir).toPandas()
    assert scored.risk.between(0, 1).all()
    holdout = scored[scored.holdout].dropna(subset=label)
    is_positive = holdout[label].astype(bool)
    auc = (holdout.risk.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert auc >= 0.7
    assert holdout.risk.mean() == pytest.approx(is_positive.mean(), abs=0.02)


def test_cost_model_outperforms_median_baseline(spark, sample_dir):
    scored = (
        prediction.run_encounter_cost_model(spark, sample_dir)
        .toPandas()
        .astype({"cost_per_encounter": float})
    )
    assert (np.isfinite(scored.expected_cost) & (scored.expected_cost > 0)).all()
    labeled = scored[scored.cost_per_encounter > 0]
    holdout = labeled[labeled.holdout]
    train_median = labeled[~labeled.holdout].cost_per_encounter.median()

    def mean_abs_log_error(estimate):
        return np.abs(np.log(estimate / holdout.cost_per_encounter)).mean()

    assert mean_abs_log_error(holdout.expected_cost) <= 0.7 * mean_abs_log_error(
        train_median
    )


def test_predicted_cost_keeps_increasing_for_long_stays(spark, sample_dir):
    inputs_df = prediction.read_model_inputs(spark, sample_dir, prediction.COST_TARGET)
    stay_lengths = explode(lit([31, 150, 2**31 - 1]))
    variants_df = (
        inputs_df.orderBy("encounter_id")
        .limit(1)
        .withColumn("length_of_stay", stay_lengths)
    )
    scored = prediction.score(
        prediction.train_model(inputs_df, prediction.COST_TARGET),
        variants_df,
        prediction.COST_TARGET,
    )
    cost_by_length = dict(collect_tuples(scored, "length_of_stay", "expected_cost"))
    assert (
        2 * cost_by_length[31]
        < cost_by_length[150]
        < cost_by_length[2**31 - 1]
        < np.inf
    )


def test_holdout_labels_do_not_leak_and_saved_model_reproduces_scores(
    spark, odd_dir, tmp_path
):
    def collect_risks(scored):
        return dict(collect_tuples(scored, "claim_id", "risk"))

    original_risks = collect_risks(
        prediction.run_denial_risk_model(spark, odd_dir, str(tmp_path))
    )
    extracts = generate_edge_case_extracts()
    for claim in extracts["raw_claims"]:
        claim["approved_amount"] = None
        if (claim["claim_date"] or date.max) >= prediction.HOLDOUT_START_DATE:
            claim["approved"] = not claim["approved"]
    altered_dir = write_extracts(tmp_path / "altered", extracts)
    assert collect_risks(
        prediction.run_denial_risk_model(spark, altered_dir)
    ) == pytest.approx(original_risks, abs=1e-9)
    assert (
        collect_risks(
            prediction.score_with_saved_model(
                spark, altered_dir, str(tmp_path), prediction.DENIAL_TARGET
            )
        )
        == original_risks
    )


@pytest.mark.parametrize(
    "history", ["false", "readmitted_30d AND cost_per_encounter = 100"]
)
@pytest.mark.parametrize(
    "target",
    [prediction.READMISSION_TARGET, prediction.COST_TARGET],
    ids=lambda target: target.name,
)
def test_scores_are_finite_for_empty_or_constant_label_training_data(
    spark, odd_dir, target, history
):
    inputs_df = prediction.read_model_inputs(spark, odd_dir, target)
    scores = (
        prediction.score(
            prediction.train_model(inputs_df.where(history), target), inputs_df, target
        )
        .toPandas()
        .iloc[:, -1]
    )
    assert (np.isfinite(scores) & (scores > 0)).all()


def test_segments_are_compact_and_ordered_by_utilization(spark, sample_dir):
    patients = segments.run_patient_segments(spark, sample_dir).toPandas()
    log_features = np.log1p(
        patients[list(segments.UTILIZATION_MEASURES)].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(patients.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == patients.segment).mean() >= 0.99
    assert (
        squared_distances[np.arange(len(points)), patients.segment - 1].sum()
        <= 0.15 * (points**2).sum().sum()
    )


def test_identical_patients_share_one_segment(spark):
    patients = spark.range(9).selectExpr(
        "string(id) AS patient_id",
        *(f"3 AS {name}" for name in segments.UTILIZATION_MEASURES),
    )
    assert (
        collect_tuples(segments.assign_patient_segments(patients), "segment")
        == [(1,)] * 9
    )


def test_outlier_trimming_iterates_until_convergence(spark):
    rng = Random(3)
    costs = {
        "heavy tail": [
            round(500 * rng.paretovariate(1) * rng.lognormvariate(0, 0.2), 2)
            for _ in range(400)
        ],
        "peels slowly": [100.0] * 30 + [100.01, 101.0, 150.0, 9000.0, 9999999999.99],
        "on the limit": [10.0] * 9 + [1000.0],
        "flat tariff": [333.33] * 7,
        "": [0.01],
    }
    excluded_records = [(None, 5.0), ("flat tariff", 0.0), ("refunds", -5.0)]
    records = excluded_records + [
        (department, cost) for department in costs for cost in costs[department]
    ]
    rows = [
        {"department": department, "cost_per_encounter": Decimal(str(cost))}
        for department, cost in records
    ]

    def trim_outliers(values):
        log_costs = [log(cost) for cost in values]
        log_mean = fmean(log_costs)
        max_deviation = 3 * pstdev(log_costs) + 1e-12
        inliers = [
            cost for cost in values if abs(log(cost) - log_mean) <= max_deviation
        ]
        return values if inliers == values else trim_outliers(inliers)

    def expected_baseline(department):
        inliers = trim_outliers(costs[department])
        bounds = Decimal(str(min(inliers))), Decimal(str(max(inliers)))
        return (
            department,
            len(inliers),
            len(costs[department]) - len(inliers),
            *bounds,
            fmean(inliers),
        )

    assert_same_rows(
        baselines.trimmed_cost_baseline(
            make_curated_df(spark, ENCOUNTERS, rows)
        ).collect(),
        map(expected_baseline, costs),
    )


def test_cost_index_matches_closed_form_ridge_solution(spark, odd_dir):
    encounters = read_encounters(spark, odd_dir)
    valid_df = (
        encounters.select("patient_id", "department", "cost_per_encounter")
        .where("cost_per_encounter > 0")
        .dropna()
    )
    valid_df = valid_df.toPandas()
    log_cost = np.log(valid_df.cost_per_encounter.astype(float))
    departments = pd.get_dummies(valid_df.department, dtype=float)
    design = np.hstack([departments, pd.get_dummies(valid_df.patient_id, dtype=float)])
    effects = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (log_cost - log_cost.mean()),
    )
    assert {
        name: metrics
        for name, *metrics in collect_tuples(
            baselines.department_cost_index(encounters)
        )
    } == {
        name: [departments[name].sum(), pytest.approx(np.exp(effect), rel=1e-4)]
        for name, effect in zip(departments, effects)
    }


def test_forecast_outperforms_department_mean_baseline(spark, data_root):
    encounters = read_encounters(spark, str(data_root / "sf0.1"))
    backtest = forecast.backtest_admissions(encounters).toPandas()
    daily = forecast.count_daily_admissions(encounters).toPandas()
    start = backtest.forecast_date.min()
    assert (
        len(backtest) == 28 * daily.department.nunique()
        and backtest.forecast_date.max() == daily.day.max()
    )
    assert backtest.actual.sum() == daily[daily.day >= start].admissions.sum()
    means = (
        daily[daily.day < start].groupby("department").admissions.sum()
        / (start - daily.day.min()).days
    )
    baseline_mae = (
        (backtest.actual - backtest.department.map(means).fillna(0)).abs().mean()
    )
    assert (backtest.actual - backtest.forecast).abs().mean() <= 0.6 * baseline_mae


@pytest.mark.parametrize("history_days", [0, 3, 500])
def test_backtest_excludes_forecast_horizon_from_training(spark, history_days):
    last_day = date(2024, 12, 31)
    history = [
        {"department": "A", "admit_date": last_day - timedelta(days=28 + n)}
        for n in range(history_days)
    ]
    horizon = [
        {"department": department, "admit_date": last_day}
        for department in ["A", "new"] * 40
    ]
    forecasts = defaultdict(list)
    for row in forecast.backtest_admissions(
        make_curated_df(spark, ENCOUNTERS, history + horizon)
    ).collect():
        forecasts[row.department].append(row.forecast)
    assert forecasts == {
        "A": pytest.approx([min(history_days, 1)] * 28),
        "new": [0] * 28,
    }


def test_injected_billing_anomalies_are_flagged_with_correct_reason(spark):
    rng, monday = Random(4), date(2024, 1, 1)
    normal_profile = {
        "claims": 16,
        "types": ["Outpatient", "Lab", "Pharmacy"],
        "markup": 1,
        "days": range(8),
    }
    anomalies = {
        "volume": {"claims": 150},
        "mix": {"types": ["Lab"]},
        "amount": {"markup": 5},
        "off_stay": {"days": range(14, 21)},
        "weekend": {"days": [5, 6]},
    }
    profiles = {
        f"P{n}": {**normal_profile, "claims": rng.randrange(10, 22)} for n in range(200)
    }
    profiles |= {
        reason: normal_profile | overrides for reason, overrides in anomalies.items()
    }
    claims = [
        {
            "patient_id": patient_id,
            "claim_type": rng.choice(profile["types"]),
            "claim_amount": Decimal(
                round(profile["markup"] * rng.lognormvariate(5, 0.5))
            ),
            "claim_date": monday + timedelta(days=rng.choice(profile["days"])),
        }
        for patient_id, profile in profiles.items()
        for _ in range(profile["claims"])
    ]
    stays = [
        {"patient_id": patient_id, "admit_date": monday, "length_of_stay": 6}
        for patient_id in profiles
    ]
    scored = billing_review.score_billing_anomalies(
        make_curated_df(
            spark, PATIENTS, [{"patient_id": patient_id} for patient_id in profiles]
        ),
        make_curated_df(spark, CLAIMS, claims),
        make_curated_df(spark, ENCOUNTERS, stays),
    )
    assert dict(
        collect_tuples(scored.where("needs_review"), "patient_id", "main_reason")
    ) == {name: name for name in anomalies}
