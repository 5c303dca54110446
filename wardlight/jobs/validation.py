"""Load data with key constraints and validation rules enforced, quarantining rejected rows with the reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import lookup, with_group_totals
from wardlight.plans.quality import by_table, row_rules
from wardlight.plans.star import add_derived_columns
from wardlight.schemas import CLAIMS, ENCOUNTERS, ENTITIES, PATIENTS, Entity
from wardlight.sources.files import read_extract, write_table
from wardlight.sources.loads import new_load
from wardlight.workspace import run_concurrently, resolve_output_path, scratch_tables

LOADED = "loaded"
_RULE_OUTCOMES = {
    "not_null": "missing_value",
    "range": "out_of_range",
    "length": "too_long",
}


def with_validation_outcome(
    raw: DataFrame, entity: Entity, patients: DataFrame | None = None
) -> DataFrame:
    """Add the first ``outcome`` that applies: duplicate, rule violation, not found in ``patients``, or loaded.

    Every row after the first for a key is a duplicate, even if the first row is rejected.
    """
    df = with_group_totals(
        raw, [entity.key], row_id="ingest_seq", first_seq=F.min("ingest_seq")
    )
    outcome = when(col("ingest_seq") > col("first_seq"), "duplicate")
    for rule in row_rules(entity):
        outcome = outcome.when(rule.broken, _RULE_OUTCOMES[rule.kind])
    if patients is not None:
        known_patients = patients.select("patient_id", lit(True).alias("known"))
        df = lookup(df, known_patients, ["patient_id"], row_id="ingest_seq")
        outcome = outcome.when(
            isnotnull("patient_id") & isnull("known"), "unknown_patient"
        )
    return df.select(*raw.columns, outcome.otherwise(LOADED).alias("outcome"))


def load_valid_rows(
    raw: DataFrame, entity: Entity, output_dir: str, patients: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to the entity's table and all other rows to its quarantine table; return both tables."""
    is_valid = col("outcome") == LOADED
    with scratch_tables(raw.sparkSession) as materialize:
        validated = materialize(with_validation_outcome(raw, entity, patients))
        loaded = write_table(
            add_derived_columns(validated.filter(is_valid).drop("outcome"), entity),
            f"{output_dir}/{entity.table}",
        )
        return loaded, write_table(
            validated.filter(~is_valid), f"{output_dir}/quarantine/{entity.extract}"
        )


def run_validated_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the rows that pass every validation rule, quarantine the rest, and return each row's outcome.

    The three tables and their quarantine tables form one load, which replaces the previous load only once complete.
    """
    with new_load(
        spark, resolve_output_path(spark, output_dir, "validated")
    ) as load_dir:

        def load_entity(
            entity: Entity, patients: DataFrame | None = None
        ) -> tuple[DataFrame, DataFrame]:
            return load_valid_rows(
                read_extract(spark, data_dir, entity.extract),
                entity,
                load_dir,
                patients,
            )

        dimension = load_entity(PATIENTS)
        facts = run_concurrently(
            spark,
            lambda entity: load_entity(entity, patients=dimension[0]),
            [CLAIMS, ENCOUNTERS],
        )
    return by_table(
        {
            entity.extract: union_by_name(
                [loaded.withColumn("outcome", lit(LOADED)), rejected]
            ).select("ingest_seq", col(entity.key).alias("record_id"), "outcome")
            for entity, (loaded, rejected) in zip(ENTITIES, [dimension, *facts])
        }
    )
