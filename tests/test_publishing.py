"""Test that star schema tables round-trip through CSV and a database without data loss or corruption."""

import csv
import logging
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.odd_extracts import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, make_curated_df, collect_tuples
from wardlight.schemas import ENCOUNTERS, PATIENTS
from wardlight.sources.database import embedded_database
from wardlight.sources.files import read_csv, write_csv


@pytest.fixture
def database(spark):
    with embedded_database(spark) as db:
        yield db


def test_csv_round_trips_special_characters_in_spark_and_python_readers(
    spark, tmp_path
):
    # Synthetic values chosen to exercise CSV parser edge cases.
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        "\r",
        "\n",
        '\\"',
        '"',
        "nul\0",
        "\0",
        "\ufeffmark",
        "long " * 50_000,
    ]
    patients = make_curated_df(
        spark, PATIENTS, [{"patient_id": text, "payer_type": text} for text in texts]
    )
    write_csv(patients.select("patient_id", "payer_type").coalesce(1), str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), PATIENTS.table_schema).collect(),
        zip(texts, texts),
    )

    csv.field_size_limit(1_000_000)
    with next(tmp_path.glob("*.csv")).open(encoding="utf-8", newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["patient_id", "payer_type"]
    assert_same_rows(records, zip(texts, texts))


def test_read_csv_matches_columns_by_name_and_fails_on_malformed_values(
    spark, tmp_path
):
    # Both files are synthetic; the second is intentionally malformed.
    (tmp_path / "older.csv").write_text("note,age,patient_id\nx,007,2023-01\n")
    assert collect_tuples(
        read_csv(spark, str(tmp_path / "older.csv"), PATIENTS.table_schema)
    ) == [("2023-01", 7)]
    (tmp_path / "bad.csv").write_text("patient_id,age\nP1,seven\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "bad.csv"), PATIENTS.table_schema).collect()


def test_partitioned_database_read_is_complete_and_balanced_with_outlier_dates(
    spark, database
):
    admit_dates = [
        None,
        date(1, 1, 1),
        date(1024, 3, 1),
        date.max,
        *(date(2024, 1, 1 + n % 28) for n in range(200)),
    ]
    edge_values = {
        "department": "é" * 40_000,
        "discharge_disposition": "",
        "cost_per_encounter": Decimal("-9999999999.99"),
    }
    rows = [
        {"admit_date": day, **(edge_values if day is None else {})}
        for day in admit_dates
    ]
    encounters = make_curated_df(spark, ENCOUNTERS, rows).select(
        *ENCOUNTERS.table_schema.names
    )
    database.replace_tables({ENCOUNTERS.table: encounters})
    result = database.read(ENCOUNTERS.table, ENCOUNTERS.table_schema, "admit_date")
    assert_same_rows(result.collect(), encounters.collect())
    assert (
        max(size for _, size in result.groupBy(spark_partition_id()).count().collect())
        < len(admit_dates) / 3
    )
