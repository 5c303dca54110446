"""Helpers for building test tables and comparing results with their SQL definitions."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlight.plans.star import deduplicate_and_enrich
from wardlight.schemas import EXTRACT_SCHEMAS, Entity

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_arrow_extract(name: str, rows: list[dict]) -> pa.Table:
    """Build a raw extract as an Arrow table. Columns missing from a row are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(EXTRACT_SCHEMAS[name]))


def extract(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a raw extract DataFrame. ``ingest_seq`` defaults to the 1-based row number."""
    sequenced_rows = [
        {"ingest_seq": seq, **row} for seq, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(
        make_arrow_extract(name, sequenced_rows), EXTRACT_SCHEMAS[name]
    )


def make_curated_df(spark: SparkSession, entity: Entity, rows: list[dict]) -> DataFrame:
    """Build a curated DataFrame. The entity key defaults to the 1-based row number."""
    keyed_rows = [
        {entity.key: str(row_number), **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return deduplicate_and_enrich(extract(spark, entity.extract, keyed_rows), entity)


def write_extracts(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write all raw extracts to ``directory`` as Parquet; those not in ``tables`` are empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name in EXTRACT_SCHEMAS:
        pq.write_table(
            make_arrow_extract(name, tables.get(name, [])),
            directory / f"{name}.parquet",
        )
    return str(directory)


def query_duckdb(
    data_dir: str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``query`` in DuckDB over the extracts in ``data_dir`` and return its Spark-style dtypes and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(query)
        types = [str(data_type).lower() for data_type in result.types]
        return (
            list(
                zip(
                    result.columns,
                    (_SPARK_TYPE_NAMES.get(name, name) for name in types),
                )
            ),
            result.fetchall(),
        )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a small tolerance."""

    def sort_key(row):
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            f"{value:.6g}" if isinstance(value, float) else repr(value)
            for value in values
        ]

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-12)
                if isinstance(a, float) and b is not None
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the result of ``query``."""
    expected_dtypes, expected_rows = query_duckdb(data_dir, query)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
    assert_same_rows(df.collect(), expected_rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark will run, or has run, for ``df``."""
    return df._jdf.queryExecution().executedPlan().toString()
