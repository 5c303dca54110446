"""Build the star schema from raw extracts: a patient dimension, two fact tables and a monthly summary.

Sources resend records, so patients, claims and encounters are deduplicated by id, keeping the first ingested
row unchanged. Strings are never trimmed or case-folded, and no rows are rejected here. Curated rows retain
``ingest_seq`` and ``received_at`` for analyses that need them. Both columns are written to the stored files
but omitted from the published tables.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when, zeroifnull
from pyspark.sql.types import StructType

from wardlight.functions.clinical import age_group, is_chronic, is_denied, is_long_stay
from wardlight.functions.dates import month_key
from wardlight.functions.measures import (
    exact_ratio,
    round_half_even,
    ratio,
    sum_or_zero,
)
from wardlight.operators.dedup import keep_first, keep_first_in_place
from wardlight.operators.shape import column_or_default, union_by_name
from wardlight.operators.skew import lookup
from wardlight.schemas import (
    BIGINT,
    CLAIMS,
    ENCOUNTERS,
    MONEY_TOTAL,
    PATIENTS,
    STAR_SCHEMAS,
    SUMMARY_FIELDS,
    SUMMARY_TABLE,
    Entity,
)
from wardlight.sources.files import get_extract_path, read_extract
from wardlight.sources.folders import exists
from wardlight.sources.loads import get_latest_load_path, has_loads
from wardlight.workspace import materialize_as_table

# Additive form of the summary measures, so that they can be summed across batches.
MONTHLY_TOTAL_FIELDS = {
    "total_claims": BIGINT,
    "total_billed": MONEY_TOTAL,
    "total_approved": MONEY_TOTAL,
    "denial_count": BIGINT,
    "total_encounters": BIGINT,
    "readmission_count": BIGINT,
    "stay_days": BIGINT,
    "stays_with_length": BIGINT,
    "total_cost": MONEY_TOTAL,
    "stays_with_cost": BIGINT,
}


class StarSchema(NamedTuple):
    """The four published tables. Field names match the table names."""

    dim_patients: DataFrame
    fact_claims: DataFrame
    fact_encounters: DataFrame
    kpi_monthly_summary: DataFrame


def add_derived_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Add the entity's derived columns."""
    if entity is PATIENTS:
        derived = {
            "age_group": age_group(col("age")),
            "is_chronic": is_chronic(col("primary_condition")),
        }
    elif entity is CLAIMS:
        derived = {
            "month": month_key("claim_date"),
            "denial_rate": is_denied().cast("int"),
            "net_amount": col("approved_amount"),
        }
    else:
        derived = {
            "month": month_key("admit_date"),
            "high_los": is_long_stay(col("length_of_stay")),
        }
    return df.withColumns(derived)


def deduplicate_and_enrich(
    raw_df: DataFrame, entity: Entity, *, to_store: bool = False
) -> DataFrame:
    """Keep the first ingested row for each id and add derived columns.

    Set ``to_store`` when all columns are needed, to minimize the number of rows shuffled.
    """
    deduplicate = keep_first_in_place if to_store else keep_first
    return add_derived_columns(deduplicate(raw_df, [entity.key], "ingest_seq"), entity)


def _should_read_stored_table(
    spark: SparkSession, data_dir: str, entity: Entity
) -> bool:
    """Return whether ``data_dir`` holds refresh output and no raw extract, which may be newer and takes precedence."""
    return not exists(spark, get_extract_path(data_dir, entity.extract)) and has_loads(
        spark, data_dir
    )


def _read_stored_table(
    spark: SparkSession, star_dir: str, table: str, schema: StructType
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .parquet(f"{get_latest_load_path(spark, star_dir)}/{table}")
        .select(*schema.names)
    )


def read_star(spark: SparkSession, star_dir: str) -> StarSchema:
    """Read the published tables from the latest complete load in ``star_dir``, or from the load it points to."""
    load_path = get_latest_load_path(spark, star_dir)
    return StarSchema(
        *(
            _read_stored_table(spark, load_path, name, STAR_SCHEMAS[name])
            for name in StarSchema._fields
        )
    )


def read_curated(
    spark: SparkSession, data_dir: str, entity: Entity, *, to_store: bool = False
) -> DataFrame:
    """Read an entity's curated rows from raw extracts or, without a shuffle, from a stored star schema."""
    if _should_read_stored_table(spark, data_dir, entity):
        return _read_stored_table(spark, data_dir, entity.table, entity.stored_schema)
    return deduplicate_and_enrich(
        read_extract(spark, data_dir, entity.extract), entity, to_store=to_store
    )


def read_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read curated patients, one row per patient."""
    return read_curated(spark, data_dir, PATIENTS)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read curated claims, one row per claim."""
    return read_curated(spark, data_dir, CLAIMS)


def read_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read curated encounters, one row per encounter."""
    return read_curated(spark, data_dir, ENCOUNTERS)


def read_materialized_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read encounters for repeated scans, materializing raw input as a table so that it is deduplicated only once."""
    encounters = read_encounters(spark, data_dir)
    return (
        encounters
        if _should_read_stored_table(spark, data_dir, ENCOUNTERS)
        else materialize_as_table(encounters)
    )


def read_curated_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read curated patients, claims and encounters."""
    return (
        read_patients(spark, data_dir),
        read_claims(spark, data_dir),
        read_encounters(spark, data_dir),
    )


def join_patient_columns(
    facts: DataFrame, patients: DataFrame, *columns: Column | str, how: str = "left"
) -> DataFrame:
    """Join patient ``columns`` to claims or encounters, spreading skewed keys (shared accounts) across tasks.

    Analyses that only need totals pre-aggregate by patient instead, which removes the skew before the join.
    """
    id_column = CLAIMS.key if CLAIMS.key in facts.columns else ENCOUNTERS.key
    return lookup(
        facts,
        patients.select("patient_id", *columns),
        ["patient_id"],
        row_id=id_column,
        how=how,
    )


def compute_monthly_totals(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute additive totals for each month in either fact table. Rows with a ``sign`` of -1 are subtracted."""
    claim_totals = _sum_by_month(
        claims,
        total_claims=lit(1),
        total_billed=col("claim_amount"),
        total_approved=col("approved_amount"),
        denial_count=col("denial_rate"),
    )
    encounter_totals = _sum_by_month(
        encounters,
        total_encounters=lit(1),
        readmission_count=col("readmitted_30d").cast("int"),
        stay_days=col("length_of_stay").cast("long"),
        stays_with_length=isnotnull("length_of_stay").cast("int"),
        total_cost=col("cost_per_encounter"),
        stays_with_cost=isnotnull("cost_per_encounter").cast("int"),
    )
    return (
        union_by_name([claim_totals, encounter_totals])
        .groupBy("month")
        .agg(
            *(
                sum_or_zero(name).cast(data_type).alias(name)
                for name, data_type in MONTHLY_TOTAL_FIELDS.items()
            )
        )
    )


def _sum_by_month(facts: DataFrame, **measures: Column) -> DataFrame:
    is_addition = column_or_default(facts, "sign", 1) > 0
    sums = (
        F.sum(when(is_addition, value).otherwise(-value)).alias(name)
        for name, value in measures.items()
    )
    return facts.dropna(subset="month").groupBy("month").agg(*sums)


def with_monthly_rates(totals: DataFrame) -> DataFrame:
    """Add averages and rates to the output of :func:`compute_monthly_totals`.

    Both rates are fractions, including ``denial_rate_pct`` despite its name.
    """
    return totals.withColumns(
        {
            "avg_los": zeroifnull(ratio(col("stay_days"), col("stays_with_length"))),
            "avg_cost_per_encounter": zeroifnull(
                ratio(col("total_cost"), col("stays_with_cost"))
            ),
            "readmission_rate": round_half_even(
                exact_ratio(col("readmission_count"), col("total_encounters")), 4
            ),
            "denial_rate_pct": round_half_even(
                exact_ratio(col("denial_count"), col("total_claims")), 4
            ),
        }
    )


def build_monthly_summary(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute counts, amounts, averages and rates per month.

    Records with a null date are excluded and missing months are not filled in. If a month appears in only one
    fact table, the other table's measures are 0 and its rate is null.
    """
    return with_monthly_rates(compute_monthly_totals(claims, encounters)).select(
        *SUMMARY_FIELDS
    )


def read_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored monthly summary, or compute it from the raw extracts."""
    if _should_read_stored_table(spark, data_dir, CLAIMS):
        return _read_stored_table(
            spark, data_dir, SUMMARY_TABLE, STAR_SCHEMAS[SUMMARY_TABLE]
        )
    return build_monthly_summary(
        read_claims(spark, data_dir), read_encounters(spark, data_dir)
    )
