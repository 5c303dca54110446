"""Patient population analytics: demographics, utilization and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lit,
    zeroifnull,
)

from wardlight.functions.clinical import is_denied
from wardlight.functions.dates import month_number, format_month_number
from wardlight.functions.measures import sum_money, ratio, sum_or_zero
from wardlight.operators.components import connected_components
from wardlight.operators.cooccurrence import find_frequent_pairs
from wardlight.operators.ranking import rank_with_running_total
from wardlight.operators.shape import union_by_name
from wardlight.plans.star import (
    read_claims,
    read_encounters,
    read_patients,
    read_curated_tables,
)
from wardlight.schemas import MONEY_TOTAL, PATIENTS
from wardlight.sources.files import read_extract


def compute_patient_utilization(
    patients: DataFrame, claims: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Aggregate encounters and claims per patient, filling measures with zero for patients with no activity."""
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("encounters"),
        count_if("readmitted_30d").alias("readmissions"),
        F.sum("length_of_stay").alias("total_days"),
        sum_money("cost_per_encounter").alias("total_cost"),
        F.max("admit_date").alias("last_admission"),
    )
    claim_stats = claims.groupBy("patient_id").agg(
        count("*").alias("claims"),
        count_if(is_denied()).alias("denied_claims"),
        sum_money("claim_amount").alias("total_billed"),
        sum_money("approved_amount").alias("total_approved"),
        F.max("claim_date").alias("last_claim"),
    )
    measure_cols = encounter_stats.columns[1:-1] + claim_stats.columns[1:-1]
    return (
        patients.join(encounter_stats, "patient_id", "left")
        .join(claim_stats, "patient_id", "left")
        .select(
            "patient_id",
            "payer_type",
            *(zeroifnull(name).alias(name) for name in measure_cols),
            greatest("last_admission", "last_claim").alias("last_activity"),
        )
    )


def compute_demographic_utilization(
    patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Aggregate utilization by age group and gender. Cost per patient includes patients with no encounters."""
    encounter_stats = encounters.groupBy("patient_id").agg(
        count("*").alias("visits"), F.sum("cost_per_encounter").alias("cost")
    )
    return (
        patients.join(encounter_stats, "patient_id", "left")
        .groupBy("age_group", "gender")
        .agg(
            count("*").alias("patients"),
            count_if("is_chronic").alias("chronic_patients"),
            count("visits").alias("patients_seen"),
            sum_or_zero("visits").alias("encounters"),
            sum_money("cost").alias("total_cost"),
            ratio(sum_money("cost"), count("*")).alias("cost_per_patient"),
        )
    )


def compute_enrollment_cohort_engagement(
    patients: DataFrame, encounters: DataFrame
) -> DataFrame:
    """Count patients with an encounter, by enrollment month and number of calendar months since enrollment."""
    cohort_members = patients.select(
        "patient_id", month_number("enrollment_date").alias("cohort")
    ).dropna(subset="cohort")
    cohort_sizes = cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    active_counts = (
        encounters.select("patient_id", month_number("admit_date").alias("seen"))
        .distinct()
        .join(cohort_members, "patient_id")
        .filter(col("seen") >= col("cohort"))
        .groupBy("cohort", (col("seen") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_patients"))
    )
    return active_counts.join(cohort_sizes, "cohort").select(
        format_month_number("cohort").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_patients",
        ratio(col("active_patients"), col("cohort_size")).alias("active_share"),
    )


def rank_patients_by_spend(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Rank all patients by approved spend descending, with their percentile and cumulative spend."""
    claim_spend = claims.groupBy("patient_id").agg(
        sum_money("approved_amount").alias("spend")
    )
    patient_spend = patients.join(claim_spend, "patient_id", "left").select(
        "patient_id", zeroifnull("spend").alias("spend")
    )
    return rank_with_running_total(
        patient_spend, [desc("spend"), "patient_id"], "spend"
    ).select(
        "patient_id",
        "spend",
        col("rank").alias("spend_rank"),
        expr("int((100 * rank + row_count - 1) DIV row_count)").alias("top_percent"),
        col("running_total").cast(MONEY_TOTAL).alias("cumulative_spend"),
        ratio(col("running_total"), col("grand_total")).alias("cumulative_share"),
    )


def diagnosis_pairs(claims: DataFrame, min_patients: int) -> DataFrame:
    """Find code pairs that co-occur in at least ``min_patients`` patients. A ``lift`` of 1 indicates independence."""
    support_product = col("owners_a").cast("double") * col("owners_b")
    return find_frequent_pairs(
        claims, "patient_id", "diagnosis_code", min_patients
    ).select(
        col("item_a").alias("code_a"),
        col("item_b").alias("code_b"),
        col("owners_both").alias("patients_both"),
        col("owners_a").alias("patients_a"),
        col("owners_b").alias("patients_b"),
        (
            col("owners_both").cast("double") * col("owner_count") / support_product
        ).alias("lift"),
    )


def resolve_identity_clusters(patients: DataFrame, links: DataFrame) -> DataFrame:
    """Map each ID in ``patients`` or ``links`` to the smallest ID and the size of its connected component."""
    linked_ids = links.select(
        explode(array("patient_id", "linked_patient_id")).alias("patient_id")
    )
    all_ids = (
        union_by_name([patients.select("patient_id"), linked_ids]).dropna().distinct()
    )
    components = connected_components(links, "patient_id", "linked_patient_id")
    return all_ids.join(components, col("patient_id") == col("node"), "left").select(
        "patient_id",
        coalesce("smallest", "patient_id").alias("master_patient_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )


def run_patient_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one utilization profile per patient: encounters, claims, cost and latest activity date."""
    return compute_patient_utilization(*read_curated_tables(spark, data_dir))


def run_demographic_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and chronic patient counts and utilization by age group and gender."""
    return compute_demographic_utilization(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_enrollment_cohort_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each enrollment cohort with an encounter in each month since enrollment."""
    return compute_enrollment_cohort_engagement(
        read_patients(spark, data_dir), read_encounters(spark, data_dir)
    )


def run_patient_spend_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all patients by approved spend to show how much of the total the highest-cost patients account for."""
    return rank_patients_by_spend(
        read_patients(spark, data_dir), read_claims(spark, data_dir)
    )


def run_diagnosis_pairs(
    spark: SparkSession, data_dir: str, min_patients: int = 5
) -> DataFrame:
    """Return pairs of diagnoses that co-occur in the same patients, with their lift."""
    return diagnosis_pairs(read_claims(spark, data_dir), min_patients)


def run_patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transitively linked patient IDs to one master ID to avoid double-counting patients."""
    patients = read_extract(spark, data_dir, PATIENTS.extract)
    return resolve_identity_clusters(
        patients, read_extract(spark, data_dir, "patient_links")
    )
