"""Point-in-time aging of open claims, reconstructed as month-end snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    date_add,
    desc,
    explode,
    isnotnull,
    last_day,
    lead,
    lit,
    sequence,
    size,
    struct,
    when,
)

from wardlight.functions.clinical import decision_status
from wardlight.functions.dates import month_number, month_start
from wardlight.functions.measures import sum_money
from wardlight.operators.dedup import keep_first
from wardlight.operators.shape import union_by_name
from wardlight.plans.star import read_patients, join_patient_columns
from wardlight.schemas import CLAIMS
from wardlight.sources.files import read_extract

# Each band after the first maps to its inclusive lower bound, as a claim age in days.
FIRST_AGING_BAND = "0-30"
LATER_AGING_BANDS = {"31-60": 31, "61-90": 61, "91+": 91}


def build_month_end_claim_versions(
    raw_claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the claim versions in effect at month end, valid from ``since`` to ``until`` (exclusive, null if current).

    Changes take precedence over raw rows; the latest change and the earliest raw row are preferred. Rows are first
    deduplicated by claim and month, so each window partition has at most one row per month despite any resends.
    """
    versions = union_by_name(
        [
            raw_claims.withColumns(
                {
                    "since": month_number("received_at"),
                    "rank": bitwise_not("ingest_seq"),
                }
            ),
            changes.withColumns(
                {"since": month_number("changed_at"), "rank": col("change_id")}
            ),
        ]
    ).select(
        *("claim_id", "patient_id", "claim_date", "claim_amount", "since"),
        struct(isnotnull("change_id"), "rank").alias("rank"),
        decision_status().alias("status"),
    )
    claim_window = Window.partitionBy("claim_id").orderBy("since")
    return (
        keep_first(versions, ["claim_id", "since"], desc("rank"))
        .withColumn("best", F.max("rank").over(claim_window))
        .filter(col("rank") == col("best"))
        .withColumn("until", lead("since").over(claim_window))
        .drop("rank", "best")
    )


def compute_open_claims_aging(
    patients: DataFrame, raw_claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate pending and denied claim counts and billed amounts by month end, payer, status and aging band.

    Claims are pre-aggregated by the months in which they open, close and change bands before being exploded into
    snapshots, which avoids generating one row per claim for every month it stays open.
    """
    timestamps = raw_claims.select("received_at").union(changes.select("changed_at"))
    last_month = timestamps.agg(month_number(F.max("received_at"))).scalar()
    band_starts = array(
        *(
            month_number(date_add("claim_date", age))
            for age in LATER_AGING_BANDS.values()
        )
    )
    band_index = size(F.filter("band_starts", lambda start: start <= col("snapshot")))
    band = when(
        col("band_starts")[0].isNotNull(),
        lit([FIRST_AGING_BAND, *LATER_AGING_BANDS])[band_index],
    )
    open_versions = build_month_end_claim_versions(raw_claims, changes).filter(
        col("status").isin("denied", "pending")
    )
    return (
        join_patient_columns(open_versions, patients, "payer_type")
        .groupBy(
            "payer_type", "status", "since", "until", band_starts.alias("band_starts")
        )
        .agg(count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
        .withColumn("through", coalesce(col("until") - 1, last_month))
        .withColumn("snapshot", explode(sequence("since", "through")))
        .withColumns(
            {"snapshot_date": last_day(month_start("snapshot")), "age_band": band}
        )
        .groupBy("snapshot_date", "payer_type", "status", "age_band")
        .agg(F.sum("claims").alias("claims"), sum_money("amount").alias("open_amount"))
    )


def run_open_claims_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending and denied claims by payer and aging band, as of each month end."""
    raw_claims, changes = (
        read_extract(spark, data_dir, name)
        for name in (CLAIMS.extract, "claim_changes")
    )
    return compute_open_claims_aging(
        read_patients(spark, data_dir), raw_claims, changes
    )
