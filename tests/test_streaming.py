"""Streaming jobs are up to date after every batch, recover from a mid-batch failure, and handle late-arriving rows."""

import os
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.odd_extracts import generate_edge_case_extracts
from tests.support import make_arrow_extract, extract, collect_tuples, write_extracts
from wardlight.catalog import available_jobs
from wardlight.sources.journal import INSERT_SIGN, RETRACT_SIGN, JournalTable
from wardlight.streaming.feeds import StreamJob
from wardlight.streaming.worklists import ReadmissionAlerts, UnbilledStays

STREAMING_JOBS = {
    name: job for name, job in available_jobs().items() if name.startswith("stream_")
}
STREAM_SOURCES = ("raw_claims", "raw_encounters", "claim_changes")


def deliver(data_dir: Path, name: str, rows: list[dict]) -> Path:
    source_dir = data_dir / f"{name}.parquet"
    source_dir.mkdir(parents=True, exist_ok=True)
    path = source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_extract(name, rows), path)
    return path


def test_single_file_source_is_fully_read_in_multiple_batches(spark, odd_dir, tmp_path):
    batch_sizes, original_conf = [], spark.conf.getAll
    job = StreamJob(spark, odd_dir, str(tmp_path))
    job.start(
        lambda _, batch_df: batch_sizes.append(batch_df.count()), job.feed("raw_claims")
    ).awaitTermination()
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(
        generate_edge_case_extracts()["raw_claims"]
    )
    assert spark.conf.getAll == original_conf


def test_modified_single_file_source_is_rejected(spark, tmp_path):
    claims = generate_edge_case_extracts()["raw_claims"]
    job = StreamJob(
        spark,
        write_extracts(tmp_path, {"raw_claims": claims[:2]}),
        str(tmp_path / "job"),
    )
    assert job.feed("raw_claims").isStreaming and job.feed("raw_claims").isStreaming
    write_extracts(tmp_path, {"raw_claims": claims[:5]})
    with pytest.raises(ValueError, match="has changed"):
        job.feed("raw_claims")


def test_running_stream_reads_all_new_files_even_with_old_timestamps(spark, tmp_path):
    batch_sizes = []
    claims = generate_edge_case_extracts()["raw_claims"]
    deliver(tmp_path, "raw_claims", claims[:2])
    deliver(tmp_path, "raw_claims", claims[5:7])
    job = StreamJob(
        spark, str(tmp_path), str(tmp_path / "job"), every="100 milliseconds"
    )
    query = job.start(
        lambda _, batch_df: batch_sizes.append(batch_df.count()), job.feed("raw_claims")
    )
    try:
        query.processAllAvailable()
        late_file = deliver(tmp_path / "archive", "raw_claims", claims[2:5])
        os.utime(late_file, (1e9, 1e9))
        late_file.rename(tmp_path / "raw_claims.parquet" / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [4, 3]


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(days=offset)


def make_stay(
    encounter_id: str, admit_day: int, length_of_stay: int, ingest_seq: int = 100
) -> dict:
    stay_fields = {"admit_date": day(admit_day), "length_of_stay": length_of_stay}
    return {
        "encounter_id": encounter_id,
        "patient_id": "P1",
        "ingest_seq": ingest_seq,
        **stay_fields,
    }


def test_alerts_are_inserted_updated_and_retracted(shuffling_spark, tmp_path):
    alerts = ReadmissionAlerts(shuffling_spark, str(tmp_path))

    def apply_batch(batch_id, *rows):
        alerts.apply(batch_id, extract(shuffling_spark, "raw_encounters", list(rows)))
        return set(
            collect_tuples(
                alerts.listed.changes(batch_id), "encounter_id", "days_since", "sign"
            )
        )

    assert (
        apply_batch(0, make_stay("return", 40, 0), make_stay("too late", 71, 0))
        == set()
    )
    assert apply_batch(1, make_stay("first", 8, 2, ingest_seq=50)) == {
        ("return", 30, INSERT_SIGN)
    }
    assert apply_batch(2, make_stay("first", 8, 5, ingest_seq=40)) == {
        ("return", 30, RETRACT_SIGN),
        ("return", 27, INSERT_SIGN),
    }
    assert apply_batch(3, make_stay("first", 8, -1, ingest_seq=30)) == {
        ("return", 27, RETRACT_SIGN)
    }
    assert alerts.listed.read().isEmpty()


def test_stay_is_on_worklist_only_while_it_has_no_matching_claim(
    shuffling_spark, tmp_path
):
    worklist = UnbilledStays(shuffling_spark, str(tmp_path))
    for table in (worklist.claims, worklist.encounters, worklist.marks, worklist.stays):
        table.snapshot_every = 1

    def apply_batch(batch_id, claim_day, *stays):
        claim = {
            "claim_id": "C1",
            "patient_id": "P1",
            "claim_date": day(claim_day),
            "ingest_seq": -batch_id,
        }
        batch_dfs = extract(shuffling_spark, "raw_claims", [claim]), extract(
            shuffling_spark, "raw_encounters", list(stays)
        )
        worklist.apply(batch_id, *batch_dfs)
        return sorted(
            encounter_id
            for (encounter_id,) in collect_tuples(
                worklist.listed.read(), "encounter_id"
            )
        )

    assert apply_batch(
        0, 201, make_stay("long", 0, 200), make_stay("short", 300, 32)
    ) == ["long", "short"]
    assert apply_batch(1, 200) == ["short"]
    assert apply_batch(2, 332, make_stay("endless", 333, 2**31 - 1)) == [
        "endless",
        "long",
    ]
    assert apply_batch(3, 900_000) == ["long", "short"]


def test_bulk_batch_emits_only_net_changes_without_history_lookups(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        JournalTable,
        "entries_near",
        lambda *_, **__: pytest.fail("searched around a bulk"),
    )
    worklist = UnbilledStays(shuffling_spark, str(tmp_path))

    def apply_batch(batch_id, claim_days, admit_days):
        claims = [
            {
                "claim_id": f"C{index}",
                "patient_id": "P1",
                "claim_date": day(offset),
                "ingest_seq": -batch_id,
            }
            for index, offset in enumerate(claim_days)
        ]
        sources = {
            "raw_claims": claims,
            "raw_encounters": [
                make_stay(str(offset), offset, 0) for offset in admit_days
            ],
        }
        worklist.apply(
            batch_id, *(extract(shuffling_spark, *source) for source in sources.items())
        )
        changes = collect_tuples(
            worklist.listed.changes(batch_id), "encounter_id", "sign"
        )
        return sorted((int(encounter_id), sign) for encounter_id, sign in changes)

    assert apply_batch(0, range(200), range(300)) == [
        (offset, INSERT_SIGN) for offset in range(200, 300)
    ]
    corrections = [(offset, INSERT_SIGN) for offset in range(50)] + [
        (offset, RETRACT_SIGN) for offset in range(200, 250)
    ]
    assert apply_batch(1, range(50, 250), range(300, 600)) == corrections + [
        (offset, INSERT_SIGN) for offset in range(300, 600)
    ]
