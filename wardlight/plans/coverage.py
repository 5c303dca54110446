"""Patient coverage history as a type 2 slowly changing dimension (SCD2), built from coverage change records."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc,
    first,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from wardlight.functions.dates import month_key
from wardlight.operators.dedup import keep_first
from wardlight.operators.ordered import as_of_join
from wardlight.operators.shape import union_by_name
from wardlight.plans.star import read_claims, read_patients
from wardlight.sources.files import read_extract, write_table
from wardlight.workspace import resolve_output_path

_TRACKED_COLUMNS = ("payer_type", "primary_condition")


def _validity_window() -> WindowSpec:
    return Window.partitionBy("patient_id").orderBy(asc_nulls_first("valid_from"))


def _build_coverage_timeline(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Union each known patient's base record (null ``valid_from``) with the latest change per effective date.

    Changes are deduplicated first, so each window partition has at most one change per calendar day.
    """
    dated_changes = changes.dropna(subset="effective_date").withColumnRenamed(
        "effective_date", "valid_from"
    )
    latest_changes = keep_first(
        dated_changes, ["patient_id", "valid_from"], desc("change_id")
    )
    timeline = union_by_name(
        [
            patients.select("patient_id", *_TRACKED_COLUMNS),
            latest_changes.select(
                "patient_id", *_TRACKED_COLUMNS, "valid_from", "change_id"
            ),
        ]
    )
    first_record_columns = {
        "first_payer": first("payer_type").over(_validity_window()),
        "known": isnull(first("valid_from").over(_validity_window())),
    }
    return timeline.withColumns(first_record_columns).filter("known").drop("known")


def build_coverage_history(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD2 versions of each patient's payer and condition, with no gaps or overlaps; ``valid_to`` is exclusive.

    No-op changes do not create a version. The result depends only on the set of changes, so it is unaffected by
    out-of-order or duplicate delivery.
    """
    tracked_values = struct(*_TRACKED_COLUMNS)
    valid_to = lead("valid_from").over(_validity_window())
    return (
        _build_coverage_timeline(patients, changes)
        .withColumn(
            "unchanged",
            tracked_values.eqNullSafe(lag(tracked_values).over(_validity_window())),
        )
        .filter(~col("unchanged"))
        .select(
            "patient_id",
            row_number().over(_validity_window()).alias("version"),
            *_TRACKED_COLUMNS,
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def payer_at_service(
    patients: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return one row per claim with the payer as of the claim date, or the initial payer if no change is in effect."""
    timeline = _build_coverage_timeline(patients, changes).select(
        "patient_id",
        "valid_from",
        "first_payer",
        col("payer_type").alias("payer_at_service"),
        "change_id",
    )
    claims_with_coverage = as_of_join(
        claims,
        timeline,
        "patient_id",
        row_id="claim_id",
        row_day=col("claim_date"),
        event_day="valid_from",
    )
    return claims_with_coverage.select(
        "claim_id",
        "patient_id",
        "claim_date",
        "first_payer",
        "payer_at_service",
        "change_id",
    )


def count_payer_switches(patients: DataFrame, changes: DataFrame) -> DataFrame:
    """Count payer switches by month, previous payer and new payer. A change to or from null counts as a switch."""
    return (
        _build_coverage_timeline(patients, changes)
        .withColumn("from_payer", lag("payer_type").over(_validity_window()))
        .filter(
            isnotnull("valid_from") & ~col("from_payer").eqNullSafe(col("payer_type"))
        )
        .groupBy(
            month_key("valid_from").alias("month"),
            "from_payer",
            col("payer_type").alias("to_payer"),
        )
        .agg(count("*").alias("switches"))
    )


def run_patient_coverage_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge coverage changes into the patient dimension and write the resulting SCD2 history table."""
    history = build_coverage_history(
        read_patients(spark, data_dir), read_extract(spark, data_dir, "patient_changes")
    )
    return write_table(
        history, resolve_output_path(spark, output_dir, "patient_coverage_history")
    )


def run_claims_payer_at_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each claim to the payer that covered the patient on the date of service."""
    changes = read_extract(spark, data_dir, "patient_changes")
    return payer_at_service(
        read_patients(spark, data_dir), read_claims(spark, data_dir), changes
    )


def run_payer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of switches between payers, which explain shifts in the payer mix."""
    return count_payer_switches(
        read_patients(spark, data_dir), read_extract(spark, data_dir, "patient_changes")
    )
