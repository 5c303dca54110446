"""Merging incremental batches and change logs into stored tables."""

from datetime import date

from tests.support import assert_matches_sql, extract, get_file_mtimes, collect_tuples
from wardlight.definitions import get_job_sql
from wardlight.jobs.incremental import AdjudicatedClaims, IncrementalSummary
from wardlight.plans.star import read_claims
from wardlight.sources.files import read_extract


def test_late_arriving_row_updates_only_affected_months(spark, tmp_path):
    summary = IncrementalSummary(spark, str(tmp_path))

    def apply_batch(batch_id, *claims):
        rows = [
            {"claim_id": key, "ingest_seq": seq, "claim_date": date(2024, month, 1)}
            for key, seq, month in claims
        ]
        summary.apply(
            batch_id,
            extract(spark, "raw_claims", rows),
            extract(spark, "raw_encounters", []),
        )

    apply_batch(1, ("moved", 9, 1), ("steady", 5, 2))
    first_batch_mtimes = get_file_mtimes(tmp_path)
    late_claims = ("moved", 1, 3), ("steady", 6, 4)
    apply_batch(2, *late_claims)
    assert dict(collect_tuples(summary.read(), "month", "total_claims")) == {
        "2024-02": 1,
        "2024-03": 1,
    }
    assert set(collect_tuples(summary.months.changes(2), "month")) == {
        ("2024-01",),
        ("2024-03",),
    }
    assert first_batch_mtimes.items() <= get_file_mtimes(tmp_path).items()

    apply_batch(3, *late_claims)
    assert summary.claims.changes(3).isEmpty() and summary.months.changes(3).isEmpty()


def test_change_log_upsert_is_idempotent_and_order_independent(
    shuffling_spark, odd_dir, tmp_path
):
    changes_df = read_extract(shuffling_spark, odd_dir, "claim_changes")
    claims = AdjudicatedClaims(shuffling_spark, str(tmp_path))
    submitted_df = read_claims(shuffling_spark, odd_dir)
    claims.add(submitted_df.filter("approved"))
    claims.apply(changes_df.filter("change_id > 500"))
    claims.add(submitted_df)
    claims.apply(changes_df.filter("change_id <= 500"))
    claims.apply(changes_df)
    assert claims.table.has_batch(4) and claims.table.changes(4).isEmpty()
    assert_matches_sql(claims.read(), odd_dir, get_job_sql("claims_upsert"))
