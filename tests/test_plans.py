"""Check physical plans for column pruning, filter pushdown, shuffles and broadcasts."""

import re

from pyspark.sql.functions import xxhash64

from tests.support import get_physical_plan
from wardlight.plans import dashboard, population, revenue
from wardlight.plans.star import read_claims


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", columns))
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
    ]


def test_deduplication_preserves_column_pruning_and_top_k_optimization(
    spark, sample_dir
):
    plan = get_physical_plan(dashboard.run_top_diagnoses(spark, sample_dir))
    assert get_scanned_columns(plan) == [
        {"ingest_seq", "claim_id", "claim_amount", "diagnosis_code"}
    ]
    assert "TakeOrderedAndProject" in plan


def test_id_sampling_filter_is_pushed_below_deduplication_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        read_claims(spark, sample_dir).filter(xxhash64("claim_id") < 0)
    )
    assert "xxhash64" in plan.rpartition("Exchange")[2]


def test_reconciliation_shuffles_once_after_deduplication(spark, sample_dir):
    plan = get_physical_plan(revenue.run_billing_reconciliation(spark, sample_dir))
    assert plan.count("Exchange") == 3 and "Join" not in plan


def test_patient_joins_do_not_force_broadcast(shuffling_spark, sample_dir):
    for job in (dashboard.run_claims_with_payer, population.run_patient_utilization):
        assert "Broadcast" not in get_physical_plan(job(shuffling_spark, sample_dir))
