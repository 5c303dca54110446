"""End-to-end CLI tests, from the sample extracts to saved results."""

from pathlib import Path

import pandas as pd
import pytest

from wardlight.catalog import available_jobs
from wardlight.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def run(command: str, data_dir: Path | str, output_dir: Path) -> None:
    main([*command.split(), "--data", str(data_dir), "--output", str(output_dir)])


def test_every_job_is_listed_with_its_options_and_documented(capsys):
    main(["list"])
    lines_by_job = {
        line.split()[0]: line for line in capsys.readouterr().out.splitlines()
    }
    assert list(lines_by_job) == list(available_jobs())
    assert lines_by_job["frequent_emergency_visitors"].endswith(
        "[min_visits=4] [within_days=90]"
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in lines_by_job if f"`{name}`" not in readme] == []


def test_run_applies_options_and_writes_result(sample_dir, tmp_path):
    run(
        "run frequent_emergency_visitors --set min_visits=2 --set within_days=30",
        sample_dir,
        tmp_path,
    )
    assert (
        pd.read_parquet(tmp_path / "frequent_emergency_visitors").peak_visits.min() == 2
    )


def test_unknown_option_is_rejected(sample_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("run diagnosis_pairs --set minimum=2", sample_dir, tmp_path)
    assert "it has: min_patients" in capsys.readouterr().err


def test_missing_extract_exits_nonzero_with_one_line_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("run top_diagnoses", tmp_path, tmp_path)
    assert "raw_claims.parquet" in capsys.readouterr().err.splitlines()[-1]


def test_publish_then_report_and_explore_without_a_database(
    example_dir, tmp_path, capsys
):
    run(
        "run etl_publish --database-url jdbc:derby:memory:absent", example_dir, tmp_path
    )
    run(
        "report --run-time 2025-06-01T07:00 --database-url jdbc:derby:memory:absent",
        tmp_path / "csv",
        tmp_path,
    )
    run("explore", tmp_path / "csv", tmp_path / "findings")
    assert "June 01, 2025 07:00" in capsys.readouterr().out
    assert (
        tmp_path
        / "management_report_20250601_0700"
        / "1_executive_summary"
        / "_SUCCESS"
    ).exists()
    assert sorted(pd.read_parquet(tmp_path / "findings" / "row_counts").row_count) == [
        4,
        4,
        6,
        6,
    ]


def test_lookup_and_audit_use_latest_load(empty_dir, example_dir, tmp_path):
    for data_dir in (empty_dir, example_dir):
        run("run etl_full_refresh", data_dir, tmp_path)
    run("lookup --schema command_line --claim-type Pharmacy", tmp_path, tmp_path)
    run("audit", tmp_path, tmp_path)
    assert list(pd.read_parquet(tmp_path / "lookups").record_id) == ["CLM000004"]
    assert (
        list(pd.read_parquet(tmp_path / "load_changes").change_kind) == ["added"] * 16
    )


def test_deliver_prints_summary(spark, example_dir, tmp_path, capsys):
    run("deliver --number 1", example_dir, tmp_path)
    assert "150.25" in capsys.readouterr().out


def test_ingest_claims_loads_csv_files(spark, tmp_path):
    (tmp_path / "clinic.csv").write_text("C1,P1,ER,10,,,2024-01-01,I10\n")
    run("ingest-claims", tmp_path / "clinic.csv", tmp_path / "output")
    assert list(pd.read_parquet(tmp_path / "output" / "clinic_claims").claim_id) == [
        "C1"
    ]


def test_saved_model_scores_other_extracts(sample_dir, example_dir, tmp_path):
    run("run encounter_cost_model --set holdout_from=2023-10-01", sample_dir, tmp_path)
    run(f"score encounter_cost_model --models {tmp_path}", example_dir, tmp_path)
    scores = pd.read_parquet(tmp_path / "encounter_cost_model_scores")
    assert len(scores) == 6 and scores.expected_cost.between(300, 30_000).all()
