"""Billing and denial analyses covering duplicate, denied, late and missing claims."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    greatest,
    lit,
    log1p,
    min_by,
    row_number,
    to_date,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from wardlight.functions.clinical import (
    CLAIM_TYPES,
    OTHER_CLAIM_TYPE,
    decision_status,
    is_denied,
    standard_claim_type,
)
from wardlight.functions.dates import month_number, format_month_number
from wardlight.functions.measures import sum_money, ratio, sum_or_zero
from wardlight.operators.dedup import keep_first
from wardlight.operators.ranking import stratified_sample
from wardlight.operators.shape import fill_calendar_gaps, union_by_name
from wardlight.operators.skew import with_group_totals
from wardlight.plans.star import (
    read_claims,
    read_encounters,
    read_patients,
    join_patient_columns,
)
from wardlight.schemas import MONEY_TOTAL
from wardlight.sources.files import read_extract
from wardlight.workspace import checkpoint_reliably


def find_double_billed_claims(claims: DataFrame) -> DataFrame:
    """Return claims that duplicate an earlier claim's patient, date, amount, type and diagnosis under a new id."""
    required_columns = ["patient_id", "claim_date", "claim_amount"]
    claims_with_totals = with_group_totals(
        claims.dropna(subset=required_columns),
        [*required_columns, "claim_type", "diagnosis_code"],
        row_id="claim_id",
        original_claim_id=min_by("claim_id", "ingest_seq"),
        times_billed=count("*"),
    )
    return claims_with_totals.filter(
        col("claim_id") != col("original_claim_id")
    ).select(
        "claim_id",
        "original_claim_id",
        *required_columns,
        "approved_amount",
        "times_billed",
    )


def reconcile_billing(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compare approved amounts with encounter costs per patient and month.

    The fact tables are unioned rather than joined, so only one shuffle is needed.
    """
    records = union_by_name(
        [
            claims.select(
                "patient_id", "month", "approved_amount", lit(True).alias("is_claim")
            ),
            encounters.select(
                "patient_id",
                "month",
                "cost_per_encounter",
                lit(False).alias("is_claim"),
            ),
        ]
    )
    status = when(col("encounters") == 0, "claims_only").when(
        col("claims") == 0, "encounters_only"
    )
    return (
        records.dropna(subset=["patient_id", "month"])
        .groupBy("patient_id", "month")
        .agg(
            count_if("is_claim").alias("claims"),
            count_if(~col("is_claim")).alias("encounters"),
            sum_money("approved_amount").alias("total_approved"),
            sum_money("cost_per_encounter").alias("total_cost"),
        )
        .withColumn(
            "margin", (col("total_approved") - col("total_cost")).cast(MONEY_TOTAL)
        )
        .withColumn("status", status.otherwise("both"))
    )


def build_denial_matrix(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute the percentage of decided claims that were denied, by payer and claim type.

    Claims with no matching patient are grouped under a null payer. Cells with no decided claims are null.
    """

    def percent_denied(condition: Column) -> Column:
        return ratio(100 * count_if(condition & is_denied()), count_if(condition))

    type_filters = {
        name.lower(): col("claim_type") == name
        for name in (*CLAIM_TYPES, OTHER_CLAIM_TYPE)
    }
    return (
        join_patient_columns(claims.dropna(subset="approved"), patients, "payer_type")
        .withColumn("claim_type", standard_claim_type())
        .groupBy("payer_type")
        .agg(
            count("*").alias("decided_claims"),
            *(
                percent_denied(condition).alias(f"{name}_pct")
                for name, condition in type_filters.items()
            ),
            percent_denied(lit(True)).alias("overall_pct"),
        )
    )


def find_top_denied_diagnoses(
    patients: DataFrame, claims: DataFrame, how_many: int = 5
) -> DataFrame:
    """Return the top ``how_many`` diagnosis codes by denied billed amount for each payer and month."""
    denied_claims = claims.filter(is_denied()).dropna(
        subset=["month", "diagnosis_code"]
    )
    rank_window = Window.partitionBy("payer_type", "month").orderBy(
        desc("denied_amount"), "diagnosis_code"
    )
    return (
        join_patient_columns(
            denied_claims,
            patients.dropna(subset="payer_type"),
            "payer_type",
            how="inner",
        )
        .groupBy("payer_type", "month", "diagnosis_code")
        .agg(
            count("*").alias("denied_claims"),
            sum_money("claim_amount").alias("denied_amount"),
        )
        .withColumn("sort_rank", row_number().over(rank_window))
        .filter(col("sort_rank") <= how_many)
        .select(
            "payer_type",
            "month",
            "sort_rank",
            "diagnosis_code",
            "denied_claims",
            "denied_amount",
        )
    )


def compute_denial_recovery(
    patients: DataFrame, claims: DataFrame, changes: DataFrame
) -> DataFrame:
    """Aggregate initially denied claims by payer and ``outcome``, their latest status in the change log.

    Claims with no change record are ``unchallenged``. ``recovered`` sums the approved amounts of claims whose
    latest status is approved.
    """
    latest_changes = keep_first(changes, ["claim_id"], desc("change_id")).select(
        "claim_id",
        decision_status().alias("status"),
        col("approved_amount").alias("allowed"),
    )
    denied_claims = claims.filter(is_denied()).join(latest_changes, "claim_id", "left")
    return (
        join_patient_columns(denied_claims, patients, "payer_type")
        .groupBy("payer_type", coalesce("status", lit("unchallenged")).alias("outcome"))
        .agg(
            count("*").alias("claims"),
            sum_money("claim_amount").alias("denied_amount"),
            sum_money(when(col("status") == "approved", col("allowed"))).alias(
                "recovered"
            ),
        )
    )


def compute_member_month_cost(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute member counts and approved spend per payer for every month from the first claim to the last.

    A patient is a member from the month of enrollment onward. Member counts are a running total of enrollments,
    which avoids a cross join of patients and months.
    """
    members = patients.select(
        "patient_id", "payer_type", month_number("enrollment_date").alias("joined")
    ).dropna(subset="joined")
    monthly_claims = claims.groupBy(
        "patient_id", month_number("claim_date").alias("number")
    ).agg(count("*").alias("claims"), F.sum("approved_amount").alias("approved"))
    monthly_spend = (
        monthly_claims.join(members, "patient_id", "left")
        .groupBy("payer_type", "number")
        .agg(
            F.sum(when(col("number") >= col("joined"), col("claims"))).alias("claims"),
            F.sum(when(col("number") >= col("joined"), col("approved"))).alias(
                "approved"
            ),
        )
        .dropna(subset="number")
    )
    enrollments = members.groupBy("payer_type", col("joined").alias("number")).agg(
        count("*").alias("enrolled")
    )
    totals = checkpoint_reliably(
        union_by_name([enrollments, monthly_spend.withColumn("has_claims", lit(True))])
    )
    return (
        fill_calendar_gaps(totals, "payer_type", "number", spanning=col("has_claims"))
        .groupBy("payer_type", "number")
        .agg(
            bool_or("in_calendar").alias("in_calendar"),
            sum_or_zero("enrolled").alias("enrolled"),
            sum_or_zero("claims").alias("claims"),
            sum_money("approved").alias("total_approved"),
        )
        .withColumn(
            "members",
            F.sum("enrolled").over(Window.partitionBy("payer_type").orderBy("number")),
        )
        .filter(col("in_calendar") & (col("members") > 0))
        .select(
            format_month_number("number").alias("month"),
            "payer_type",
            "members",
            "claims",
            "total_approved",
            ratio(col("total_approved"), col("members")).alias("cost_per_member"),
        )
    )


def build_claims_lag_triangle(claims: DataFrame) -> DataFrame:
    """Aggregate billed amounts by service month and reporting lag (calendar months until the claim was received)."""
    lag_months = greatest(
        month_number("received_at") - month_number("claim_date"), lit(0)
    )
    month_window = Window.partitionBy("month")
    return (
        claims.dropna(subset="claim_date")
        .groupBy("month", lag_months.alias("lag_months"))
        .agg(count("*").alias("claims"), sum_money("claim_amount").alias("billed"))
        .withColumn(
            "cumulative_billed",
            F.sum("billed").over(month_window.orderBy("lag_months")).cast(MONEY_TOTAL),
        )
        .withColumn(
            "completion",
            ratio(col("cumulative_billed"), F.sum("billed").over(month_window)),
        )
    )


def estimate_unreported_billing(
    claims: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Return each month's billed total to date and a chain-ladder estimate of its final total.

    Only claims received on or before ``as_of`` are included (all claims by default). A claim's lag and a month's
    ``age_days`` are both measured in days from the start of the service month, so a partial month is compared with
    the same part of earlier months. The development factor between consecutive lags is computed from all months old
    enough to have reached both, and a month's growth factor is the product of the factors beyond its age. The
    unpartitioned windows hold at most one row per calendar day.
    """
    received_day = unix_date(to_date("received_at"))
    cutoff_day = unix_date(lit(as_of.isoformat()).cast("date")) if as_of else None
    daily_totals = checkpoint_reliably(
        claims.filter(received_day <= cutoff_day if as_of else lit(True))
        .groupBy(
            "month",
            unix_date(trunc("claim_date", "month")).alias("opened"),
            received_day.alias("received"),
        )
        .agg(sum_money("claim_amount").alias("billed"))
    )
    cutoff_day = (
        cutoff_day
        if as_of
        else lit(daily_totals.agg(F.max("received")).first()[0] or 0)
    )
    lag_triangle = (
        daily_totals.dropna(subset="month")
        .withColumn("lag", greatest(col("received") - col("opened"), lit(0)))
        .withColumn("age_days", greatest(cutoff_day - col("opened"), lit(0)))
    )
    # An amount is in the development factor's denominator for lags after its own, up to its month's age.
    base_deltas = union_by_name(
        [
            lag_triangle.select("lag", col("billed").alias("arrived")),
            lag_triangle.select(
                col("age_days").alias("lag"), col("billed").alias("left")
            ),
        ]
    )
    lag_window = Window.orderBy("lag")
    base_amount = F.sum(col("arrived") - col("left")).over(
        lag_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_log_growth = F.sum("log_growth").over(
        lag_window.rowsBetween(1, Window.unboundedFollowing)
    )
    growth_factors = (
        base_deltas.groupBy("lag")
        .agg(sum_money("arrived").alias("arrived"), sum_money("left").alias("left"))
        .withColumn(
            "log_growth",
            when(base_amount > 0, log1p(ratio(col("arrived"), base_amount))),
        )
        .select(
            col("lag").alias("age_days"),
            exp(zeroifnull(remaining_log_growth)).alias("growth_factor"),
        )
    )
    return (
        lag_triangle.groupBy("month", "age_days")
        .agg(sum_money("billed").alias("billed"))
        .join(growth_factors, "age_days")
        .select("month", "age_days", "billed", "growth_factor")
        .withColumn("estimated_final", col("billed") * col("growth_factor"))
    )


def sample_claims_for_audit(claims: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Return a sample stratified by claim type and decision, with weights that sum to the total claim count."""
    population = claims.select(
        "claim_id", "claim_type", "approved", "claim_date", "claim_amount"
    )
    return stratified_sample(
        population, ["claim_type", "approved"], "claim_id", one_in, seed
    )


def run_double_billed_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were billed more than once under different claim ids."""
    return find_double_billed_claims(read_claims(spark, data_dir))


def run_billing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile encounter costs with claims per patient and month, flagging months present in only one source."""
    return reconcile_billing(
        read_claims(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_denial_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute denial rates with one row per payer and one column per claim type."""
    return build_denial_matrix(
        read_patients(spark, data_dir), read_claims(spark, data_dir)
    )


def run_top_denied_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five diagnoses with the highest denied amount for each payer and month."""
    return find_top_denied_diagnoses(
        read_patients(spark, data_dir), read_claims(spark, data_dir)
    )


def run_denial_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize denial outcomes and recovered amounts per payer, to show where appeals are effective."""
    changes = read_extract(spark, data_dir, "claim_changes")
    return compute_denial_recovery(
        read_patients(spark, data_dir), read_claims(spark, data_dir), changes
    )


def run_member_month_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approved spend per enrolled member for each payer and month."""
    return compute_member_month_cost(
        read_patients(spark, data_dir), read_claims(spark, data_dir)
    )


def run_claims_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's cumulative billed total by reporting lag, to assess the completeness of recent months."""
    return build_claims_lag_triangle(read_claims(spark, data_dir))


def run_unreported_billing(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Estimate each month's final billed total, so that late-arriving claims are not mistaken for a decline.

    ``as_of`` is the inclusive cutoff for the received date, formatted as yyyy-MM-dd.
    """
    return estimate_unreported_billing(
        read_claims(spark, data_dir), as_of and date.fromisoformat(as_of)
    )


def run_claims_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of claims for audit (2% by default), with sampling weights."""
    return sample_claims_for_audit(read_claims(spark, data_dir), one_in, seed)
