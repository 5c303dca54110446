"""Mask encounters for external analysts by tokenizing ids and generalizing quasi-identifiers (k-anonymity)."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from wardlight.operators.shape import alias_columns
from wardlight.operators.skew import lookup
from wardlight.plans.star import read_encounters, read_patients, join_patient_columns
from wardlight.schemas import INTEGER, TEXT
from wardlight.sources.files import write_table
from wardlight.workspace import resolve_output_path, scratch_tables

log = logging.getLogger(__name__)

GENERALIZATION_LEVELS = (0, 1, 2)


def _quasi_identifiers(level: int) -> Column:
    """Return the quasi-identifier struct for a generalization level.

    Level 0 keeps the month, level 1 keeps only the year, and level 2 also suppresses the payer and department.
    """
    detail_cols = {
        name: col(name) if level < 2 else lit(None).cast(TEXT)
        for name in ("payer_type", "department")
    }
    period = substring("month", 1, 4) if level else col("month")
    return struct(
        "age_group", "gender", *alias_columns(detail_cols), period.alias("period")
    )


def _token(secret: str, id_col: str) -> Column:
    return sha2(concat(lit(f"{secret}:"), id_col), 256)


def write_masked_encounters(
    patients: DataFrame,
    encounters: DataFrame,
    output_dir: str,
    secret: str,
    min_patients: int,
) -> DataFrame:
    """Write the masked ``encounters`` and per-level counts (``levels``) to ``output_dir``; return the encounters.

    At each generalization level, unreleased encounters are grouped by their quasi-identifiers, and groups with at
    least ``min_patients`` distinct patients are released. Remaining encounters, and those without a known patient,
    are suppressed and counted under the null level.
    """
    measures = ["length_of_stay", "readmitted_30d", "cost_per_encounter"]
    facts = encounters.select(
        "encounter_id", "patient_id", "department", "month", *measures
    )
    with scratch_tables(encounters.sparkSession) as materialize:
        df = materialize(
            join_patient_columns(
                facts,
                patients,
                "age_group",
                "gender",
                "payer_type",
                lit(True).alias("known"),
            )
        )
        df = df.withColumns(
            {"level": lit(None).cast(INTEGER), "traits": _quasi_identifiers(0)}
        )
        for level in GENERALIZATION_LEVELS:
            is_pending = col("known") & isnull("level")
            df = df.withColumn(
                "traits",
                when(is_pending, _quasi_identifiers(level)).otherwise(col("traits")),
            )
            groups = (
                df.filter(is_pending)
                .groupBy("traits")
                .agg(count_distinct("patient_id").alias("patients"))
            )
            eligible_groups = materialize(
                groups.filter(col("patients") >= min_patients)
            )
            release_level = coalesce(
                "level", when(col("known") & isnotnull("patients"), level)
            )
            df = (
                lookup(df, eligible_groups, ["traits"], row_id="encounter_id")
                .withColumn("level", release_level)
                .drop("patients")
            )

        for level, count in (
            write_table(df.groupBy("level").count(), f"{output_dir}/levels")
            .orderBy("level")
            .collect()
        ):
            log.info(
                "%s: %d encounters",
                "Withheld" if level is None else f"Released at level {level}",
                count,
            )
        tokens = {
            f"{prefix}_token": _token(secret, f"{prefix}_id")
            for prefix in ("encounter", "patient")
        }
        released = df.dropna(subset="level").select(
            *alias_columns(tokens), "level", "traits.*", *measures
        )
        # Sort by token so that row order in the output files does not leak ids or dates.
        shuffled = released.repartition("encounter_token").sortWithinPartitions(
            "encounter_token"
        )
        return write_table(shuffled, f"{output_dir}/encounters")


def run_masked_encounter_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str = "release-1",
    min_patients: int = 11,
) -> DataFrame:
    """Publish encounters with tokenized ids and quasi-identifiers generalized to groups of at least ``min_patients``.

    Anyone who knows ``secret`` can recompute the tokens, so a production release must use its own secret.
    """
    patients = read_patients(spark, data_dir)
    encounters = read_encounters(spark, data_dir)
    return write_masked_encounters(
        patients,
        encounters,
        resolve_output_path(spark, output_dir, "release"),
        secret,
        min_patients,
    )
