"""Check approximate, sampling and clustering jobs against exact brute-force results."""

from collections import Counter, defaultdict
from math import ceil

import pytest

from tests.support import assert_same_rows, query_duckdb, collect_tuples
from wardlight.definitions import build_curated_query
from wardlight.plans import population, revenue, sketches


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def exact(data_dir: str, query: str) -> list[tuple]:
    return query_duckdb(data_dir, build_curated_query(query))[1]


def test_approx_unique_patients_are_within_five_percent(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT payer_type, period, count(*), count(DISTINCT patient_id)
           FROM encounters JOIN patients USING (patient_id), unnest([month, month[:4], 'all']) AS periods(period)
           WHERE month IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(sketches.run_approx_unique_patients(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for payer, period, encounter_count, patient_count in expected:
        assert actual[payer, period] == (
            encounter_count,
            pytest.approx(patient_count, rel=0.05, abs=2),
        )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    expected = exact(
        data_dir,
        """SELECT department, month, list(cost_per_encounter::DOUBLE) FROM encounters
           WHERE month IS NOT NULL AND cost_per_encounter IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(sketches.run_approx_cost_percentiles(spark, data_dir))
    }
    assert len(actual) == len(expected)
    for department, month, costs in expected:
        count, *estimates = actual[department, month]
        assert (
            count == len(costs)
            and estimates == sorted(estimates)
            and set(estimates) <= set(costs)
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(cost < estimate for cost in costs) <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(cost <= estimate for cost in costs)
                >= (quantile - 0.005) * count - 1
            )


def test_heavy_hitters_include_frequent_values_and_exclude_rare_values(spark, data_dir):
    rows = exact(data_dir, "SELECT patient_id, diagnosis_code FROM raw_claims")
    exact_counts = Counter(
        pair
        for row in rows
        for pair in zip(("patient_id", "diagnosis_code"), row)
        if pair[1] is not None
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(sketches.run_approx_heavy_hitters(spark, data_dir))
    }
    assert {
        value for value, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(actual)
    for value, estimate in actual.items():
        assert exact_counts[value] >= 0.005 * len(rows)
        assert estimate == (
            pytest.approx(exact_counts[value], abs=0.005 * len(rows)),
            len(rows),
        )


def test_heavy_hitters_stay_accurate_when_merging_many_saturated_sketches(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'spread' WHEN id < 20300 THEN 'bunched' WHEN id % 201 = 1 THEN 'rare' END"
    df = spark.range(2_000_000, numPartitions=40).selectExpr(
        f"coalesce({value_expr}, string(id)) AS code"
    )
    actual = dict(
        collect_tuples(
            sketches.find_heavy_hitters(df, ["code"]), "value", "approx_rows"
        )
    )
    assert actual == pytest.approx({"spread": 20_000, "bunched": 20_097}, abs=1250)


def test_audit_sample_draws_distinct_claims_proportionally_from_every_stratum(
    shuffling_spark, data_dir
):
    claims = exact(
        data_dir,
        "SELECT claim_id, claim_type, approved, claim_date, claim_amount FROM claims",
    )
    stratum_sizes = Counter(claim[1:3] for claim in claims)
    sample = collect_tuples(revenue.run_claims_audit_sample(shuffling_spark, data_dir))
    assert len({row[:5] for row in sample} & set(claims)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: ceil(size / 50) for stratum, size in stratum_sizes.items()
    }
    assert all(
        row[5:]
        == (
            stratum_sizes[row[1:3]],
            stratum_sizes[row[1:3]] / ceil(stratum_sizes[row[1:3]] / 50),
        )
        for row in sample
    )


def test_identity_clusters_match_connected_components(spark, data_dir):
    components = defaultdict(set)
    edges_query = "SELECT patient_id, linked_patient_id FROM patient_links UNION ALL SELECT patient_id, NULL FROM patients"
    for edge in exact(data_dir, edges_query):
        merged = set().union(
            *(components[node] | {node} for node in edge if node is not None)
        )
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        population.run_patient_identity_clusters(spark, data_dir).collect(),
        [(patient_id, min(ids), len(ids)) for patient_id, ids in components.items()],
    )
