"""Read and write Parquet and CSV tables on any Hadoop file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructField, StructType

from wardlight.schemas import EXTRACT_SCHEMAS, TEXT

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so each file must be small enough for a single task.
_CSV_ROWS_PER_FILE = 1_000_000


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of a raw extract, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw extract with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        get_extract_path(data_dir, name)
    )


def get_overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites the whole table and writes ``_SUCCESS``, regardless of session config.

    Static overwrite mode also removes stale partitions.
    """
    options = {
        "partitionOverwriteMode": "STATIC",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    }
    return rows.write.mode("overwrite").options(**options)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    get_overwrite_writer(rows).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite the CSV table at ``path``. Embedded quotes are doubled; nulls and empty strings become empty fields."""
    get_overwrite_writer(rows).options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_CSV_ROWS_PER_FILE
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV table with the types in ``schema``. Only empty fields are null, and malformed values raise an error.

    Columns are matched by header name, so any that are missing from an older export are omitted from the result.
    """
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(path).columns
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, TEXT)
            for name in header
        ]
    )
    df = spark.read.options(**options).schema(file_schema).csv(path)
    return df.select(*(name for name in schema.names if name in header))
