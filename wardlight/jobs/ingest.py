"""Ingest CSV files delivered by external clinics. Malformed lines are quarantined and never fail the load."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    concat_ws,
    floor,
    isnotnull,
    isnull,
    lit,
    md5,
    nullifzero,
    size,
    split,
    struct,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from wardlight.functions.dates import timestamp_ntz_literal
from wardlight.functions.parsing import csv_fields, strict_cast
from wardlight.jobs import DEFAULT_RUN_TIME
from wardlight.operators.dedup import keep_first
from wardlight.operators.shape import alias_columns, union_by_name
from wardlight.operators.skew import lookup
from wardlight.schemas import CLAIMS, ENCOUNTERS, TEXT, Entity, build_schema
from wardlight.sources.files import read_extract, get_overwrite_writer, write_table
from wardlight.workspace import run_concurrently, new_scratch_path

_LINE_SCHEMA = build_schema(line_text=TEXT)
_LINES_PER_RUN = 2500


def _with_typed_fields(
    lines: DataFrame,
    entity: Entity,
    positions: Mapping[str, Column],
    field_count: Column,
) -> DataFrame:
    """Parse the entity's fields from their 1-based ``positions`` in each line and add an ``accepted`` flag.

    A null position means the field is missing from the file, so its default is used.
    """
    raw_values = {
        name: try_element_at("_fields", position)
        for name, position in positions.items()
    }
    typed_values = {
        name: when(positions[name].isNull(), lit(entity.defaults.get(name))).otherwise(
            strict_cast(raw_values[name], dtype)
        )
        for name, dtype in entity.fields.items()
    }
    cast_checks = (
        isnotnull(name) | raw.isNull() | (raw == "") for name, raw in raw_values.items()
    )
    return (
        lines.withColumn("_fields", csv_fields(col("line_text")))
        .withColumns(typed_values)
        .withColumn(
            "accepted", reduce(and_, cast_checks, size("_fields") == field_count)
        )
        .drop("_fields")
    )


def _write_with_quarantine(
    parsed: DataFrame, columns: list[Column | str], table: str, output_dir: str
) -> list[DataFrame]:
    """Overwrite ``table`` with accepted lines and its quarantine table with rejected lines; return both tables."""
    lineage_cols = [name for name in ("file_name", "line_id") if name in parsed.columns]
    outputs = {
        table: parsed.filter("accepted").select(*columns),
        f"quarantine/{table}": parsed.filter("NOT accepted").select(
            *lineage_cols, col("line_text").alias("rejected_line")
        ),
    }
    return run_concurrently(
        parsed.sparkSession,
        lambda name: write_table(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )


def read_file_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in ``input_dir`` as ``file_name`` and ``line_text``. Large files are split across tasks."""
    lines = spark.read.schema(_LINE_SCHEMA).text(input_dir, recursiveFileLookup=True)
    return lines.select("_metadata.file_name", "line_text")


def stage_file_lines(lines: DataFrame, staging_dir: str) -> DataFrame:
    """Write the lines as text, partitioned by source file, and read them back.

    The partition value is a hash of the file name, so it is always short and path-safe. Each line is prefixed with
    its URL-encoded file name and a space. This keeps raw lines away from the start of a part file, where the reader
    would strip a byte-order mark.
    """
    keyed = lines.withColumn("file", concat(lit("x"), md5("file_name")))
    # Repartition by line range, so small files stay in one or two part files and large ones are spread across tasks.
    repartitioned = keyed.repartition("file", floor(col("line_id") / _LINES_PER_RUN))
    prefixed = repartitioned.select(
        concat_ws(" ", url_encode("file_name"), "line_text"), "file"
    )
    get_overwrite_writer(prefixed).partitionBy("file").text(staging_dir, lineSep="\n")
    staged = lines.sparkSession.read.schema(_LINE_SCHEMA).text(
        staging_dir, lineSep="\n", recursiveFileLookup=True
    )
    parts = split("line_text", " ", 2)
    return staged.select(
        url_decode(parts[0]).alias("file_name"), parts[1].alias("line_text")
    )


def parse_claim_lines(lines: DataFrame) -> DataFrame:
    """Parse claim lines into typed columns, assuming schema column order. Headers and empty lines are dropped."""
    text = col("line_text")
    positions = {
        name: lit(position) for position, name in enumerate(CLAIMS.fields, start=1)
    }
    records = lines.filter((text != "") & ~text.startswith(f"{CLAIMS.key},"))
    return _with_typed_fields(records, CLAIMS, positions, lit(len(positions)))


def load_claim_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the accepted claims and the quarantined lines, and return their union."""
    accepted, rejected = _write_with_quarantine(
        parse_claim_lines(lines),
        ["file_name", *CLAIMS.fields],
        "clinic_claims",
        output_dir,
    )
    return union_by_name([accepted, rejected]).select(
        "file_name",
        isnull("rejected_line").alias("accepted"),
        *CLAIMS.fields,
        "rejected_line",
    )


def parse_encounter_lines(lines: DataFrame) -> DataFrame:
    """Parse encounter lines into typed columns using each file's header (the line with the lowest ``line_id``).

    Unknown columns are ignored. Empty lines and repeated headers are dropped.
    """
    positions = {
        name: nullifzero(array_position("names", name)).cast("int")
        for name in ENCOUNTERS.fields
    }
    headers = (
        keep_first(lines, ["file_name"], "line_id")
        .withColumn("names", csv_fields(col("line_text")))
        .select(
            "file_name",
            col("line_text").alias("header"),
            size("names").alias("width"),
            struct(*alias_columns(positions)).alias("places"),
        )
    )
    records = lookup(
        lines.filter(col("line_text") != ""),
        headers,
        ["file_name"],
        row_id="line_id",
        how="inner",
    )
    return _with_typed_fields(
        records.filter(col("line_text") != col("header")),
        ENCOUNTERS,
        {name: col("places")[name] for name in positions},
        col("width"),
    ).drop("header", "width", "places")


def load_encounter_lines(
    lines: DataFrame, output_dir: str, run_time: datetime
) -> DataFrame:
    """Write the accepted encounters and the quarantined lines, and return the encounters."""
    columns = [
        "line_id",
        *ENCOUNTERS.fields,
        timestamp_ntz_literal(run_time).alias("created_at"),
    ]
    accepted, _ = _write_with_quarantine(
        parse_encounter_lines(lines), columns, "clinic_encounters", output_dir
    )
    return accepted


def run_ingest_claim_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered claim files, cast dates, amounts and flags, and quarantine malformed lines."""
    output_dir = output_dir or new_scratch_path(spark, "ingest")
    lines = stage_file_lines(
        read_extract(spark, data_dir, "claim_file_lines"), f"{output_dir}/claim_files"
    )
    return load_claim_lines(lines, output_dir)


def run_ingest_encounter_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Conform encounter files with differing headers to one schema, and quarantine malformed lines."""
    lines = read_extract(spark, data_dir, "encounter_file_lines")
    return load_encounter_lines(
        lines, output_dir or new_scratch_path(spark, "ingest"), run_time
    )
