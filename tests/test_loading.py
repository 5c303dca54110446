"""Output of the load jobs: tables, quarantined rows and file layouts."""

from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_tuples
from wardlight.jobs.ingest import (
    stage_file_lines,
    load_claim_lines,
    load_encounter_lines,
    read_file_lines,
)
from wardlight.jobs.validation import run_validated_load
from wardlight.schemas import ENTITIES
from wardlight.sources.files import read_extract
from wardlight.sources.loads import get_latest_load_path


def read_stored_rows(directory, columns: str = "*") -> list[tuple]:
    return duckdb.sql(f"SELECT {columns} FROM '{directory}/*.parquet'").fetchall()


def test_loaded_and_quarantined_rows_reconcile_with_latest_input(
    spark, example_dir, odd_dir, tmp_path
):
    for data_dir in (example_dir, odd_dir):
        run_validated_load(spark, data_dir, str(tmp_path))
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run_validated_load(spark, str(tmp_path / "no extracts"), str(tmp_path))
    load_path = Path(get_latest_load_path(spark, str(tmp_path / "validated")))
    for entity in ENTITIES:
        columns = ", ".join(entity.extract_schema.names)
        loaded_rows = read_stored_rows(load_path / entity.table, columns)
        quarantined_rows = read_stored_rows(
            load_path / "quarantine" / entity.extract, columns
        )
        assert loaded_rows and quarantined_rows
        assert_same_rows(
            loaded_rows + quarantined_rows,
            read_extract(spark, odd_dir, entity.extract).collect(),
        )


def test_malformed_claim_lines_are_quarantined_with_file_name(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "north.csv").write_bytes(
        b'claim_id,rest\r\nC1,P1,ER,10.5,,TRUE,2024-02-29,"I10,E11"\r\n\r\nC2,P1\r\n'
    )
    (input_dir / "south.csv").write_bytes(
        b"claim_id,rest\nC3,P1,ER,1.005,0,False,2024-01-01,I10\n"
    )
    load_claim_lines(read_file_lines(spark, str(input_dir)), str(tmp_path))
    valid_row = (
        "north.csv",
        "C1",
        "P1",
        "ER",
        10.5,
        None,
        True,
        date(2024, 2, 29),
        "I10,E11",
    )
    assert read_stored_rows(tmp_path / "clinic_claims") == [valid_row]
    assert sorted(read_stored_rows(tmp_path / "quarantine" / "clinic_claims")) == [
        ("north.csv", "C2,P1"),
        ("south.csv", "C3,P1,ER,1.005,0,False,2024-01-01,I10"),
    ]


@pytest.mark.parametrize("partitions", [1, 200])
def test_staging_preserves_arbitrary_file_names_and_leading_byte_order_mark(
    spark, tmp_path, partitions
):
    # Synthetic names and lines that exercise file system and text reader edge cases.
    file_names = [
        "выгрузка_счетов_поликлиники_январь.csv",
        "n" * 600,
        "",
        "a b+c/../%41",
        "_hidden",
    ]
    lines = [
        (name, text)
        for name in file_names
        for text in ("\ufeffC2,P1", "\ufeffclaim_id,x", " lead", "", "a\rb")
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    numbered_lines = [(3000 * i, *line) for i, line in enumerate(lines)]
    lines_df = session.createDataFrame(
        numbered_lines, "line_id long, file_name string, line_text string"
    )
    assert_same_rows(stage_file_lines(lines_df, str(tmp_path)).collect(), lines)


def test_encounter_files_are_parsed_with_per_file_headers(spark, tmp_path):
    # Synthetic lines, some deliberately malformed.
    lines = [
        (1, "older", "length_of_stay,ward_note,encounter_id"),
        (2, "older", '-3,"calm, eating",E1'),
        (3, "older", "three,,E2"),
        (4, "newer", "encounter_id,readmitted_30d"),
        (5, "newer", "E3,"),
        (6, "newer", "encounter_id,readmitted_30d"),
    ]
    run_time = datetime(2025, 1, 2, 3, 4)
    lines_df = spark.createDataFrame(
        lines[::-1], "line_id long, file_name string, line_text string"
    )
    valid_df = load_encounter_lines(lines_df, str(tmp_path), run_time)
    assert sorted(
        collect_tuples(
            valid_df, "encounter_id", "length_of_stay", "readmitted_30d", "created_at"
        )
    ) == [
        ("E1", -3, False, run_time),
        ("E3", None, None, run_time),
    ]
    assert read_stored_rows(tmp_path / "quarantine" / "clinic_encounters") == [
        ("older", 3, "three,,E2")
    ]
