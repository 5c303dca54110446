"""Longitudinal analyses of patient stays.

The data is skewed: one shared account can hold a third of all rows, so no window here runs over all of a
patient's rows. Rows are either pre-aggregated to one per patient and day, which bounds the partition size, or
passed to ``aggregate_preceding_rows`` or ``as_of_join``, which split hot keys.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    conv,
    count,
    count_if,
    datediff,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    sequence,
    struct,
    to_date,
    unix_date,
    when,
)

from wardlight.functions.clinical import (
    READMISSION_DAYS,
    WALK_IN_PATIENT_ID,
    discharge_day,
)
from wardlight.functions.dates import epoch_day_to_date
from wardlight.functions.measures import fraction_true, mean, sum_money, ratio
from wardlight.operators.dedup import keep_first
from wardlight.operators.ordered import (
    as_of_join,
    preceding_count,
    preceding_max,
    aggregate_preceding_rows,
)
from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import salted_join
from wardlight.plans.star import (
    read_claims,
    read_encounters,
    read_materialized_encounters,
)
from wardlight.workspace import materialize_as_table


def stays(encounters: DataFrame) -> DataFrame:
    """Keep encounters with a patient id, admission date and non-negative length of stay, and add discharge columns.

    ``discharge_day`` is in days since the Unix epoch and is used for comparisons. ``discharge_date`` is the same
    day as a date, or null if it overflows the DATE range (millions of years ahead).
    """
    return (
        encounters.dropna(subset=["patient_id", "admit_date"])
        .filter(col("length_of_stay") >= 0)
        .withColumn(
            "discharge_day", discharge_day(col("admit_date"), col("length_of_stay"))
        )
        .withColumn("discharge_date", epoch_day_to_date("discharge_day"))
    )


def _day_after_discharge() -> Column:
    return epoch_day_to_date(col("discharge_day") + 1)


def find_overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Return stays that start before the latest discharge of all the patient's earlier stays, not just the last one."""
    history = aggregate_preceding_rows(
        stays(encounters),
        "patient_id",
        ["admit_date", "ingest_seq"],
        row_id="encounter_id",
        last_occupied=preceding_max(col("discharge_day")),
    )
    admit_day = unix_date("admit_date")
    return history.filter(admit_day < col("last_occupied")).select(
        "encounter_id",
        "patient_id",
        "admit_date",
        "discharge_date",
        epoch_day_to_date("last_occupied").alias("occupied_until"),
        (least("discharge_day", "last_occupied") - admit_day)
        .cast("int")
        .alias("overlap_days"),
    )


def derive_readmissions_from_dates(encounters: DataFrame) -> DataFrame:
    """Find the first admission strictly after each stay's discharge and check the source's readmission flag."""
    valid_stays = stays(encounters)
    admissions = valid_stays.select(
        "patient_id", col("admit_date").alias("next_admit_date")
    ).distinct()
    is_readmitted = coalesce(
        datediff("next_admit_date", "discharge_date") <= READMISSION_DAYS, lit(False)
    )
    with_next_admission = as_of_join(
        valid_stays,
        admissions,
        "patient_id",
        row_id="encounter_id",
        row_day=_day_after_discharge(),
        event_day="next_admit_date",
        forward=True,
    )
    return with_next_admission.select(
        "encounter_id",
        "patient_id",
        "discharge_date",
        "next_admit_date",
        is_readmitted.alias("returned_30d"),
        "readmitted_30d",
        (is_readmitted == col("readmitted_30d")).alias("agrees"),
    )


def compute_post_discharge_follow_up(
    claims: DataFrame,
    encounters: DataFrame,
    within_days: int,
    shared_accounts: Collection[str] = (),
) -> DataFrame:
    """Compute live discharge counts, outpatient follow-up rates and readmission rates per department.

    A follow-up visit is an outpatient claim, regardless of decision, dated 1 to ``within_days`` days after discharge.
    Two kinds of discharge are counted separately and excluded from all rates: those on ``shared_accounts``, whose
    visits belong to other people, and unobservable ones, whose follow-up period is not fully within the claims'
    date range. That range runs from the first to the last service date. A claim dated after its receipt extends
    the range only to its received date.
    """
    dated_claims = claims.dropna(subset="claim_date")
    claims = materialize_as_table(
        dated_claims.select("patient_id", "claim_type", "claim_date", "received_at")
    )
    capped_claim_day = unix_date(least("claim_date", to_date("received_at")))
    min_day, max_day = claims.agg(
        F.min(unix_date("claim_date")), F.max(capped_claim_day)
    ).first()
    outpatient_claims = claims.filter(col("claim_type") == "Outpatient")
    with_next_visit = as_of_join(
        stays(encounters).filter(~col("discharge_disposition").eqNullSafe("Expired")),
        outpatient_claims.select(
            "patient_id", col("claim_date").alias("visit_date")
        ).distinct(),
        "patient_id",
        row_id="encounter_id",
        row_day=_day_after_discharge(),
        event_day="visit_date",
        forward=True,
    )
    end_day = col("discharge_day")
    is_shared = col("patient_id").isin(list(shared_accounts))
    is_observable = coalesce(
        (end_day + 1 >= lit(min_day)) & (end_day + within_days <= lit(max_day)),
        lit(False),
    )
    days_to_visit = unix_date("visit_date") - end_day
    has_follow_up = when(
        ~is_shared & is_observable, coalesce(days_to_visit <= within_days, lit(False))
    )
    return with_next_visit.groupBy("department").agg(
        count("*").alias("discharges"),
        count_if(is_shared).alias("on_shared_accounts"),
        count_if(~is_shared & ~is_observable).alias("unobservable"),
        count_if(has_follow_up).alias("followed_up"),
        fraction_true(has_follow_up).alias("follow_up_rate"),
        mean(when(has_follow_up, days_to_visit)).alias("avg_days_to_visit"),
        fraction_true(when(has_follow_up, col("readmitted_30d"))).alias(
            "readmit_rate_with_visit"
        ),
        fraction_true(when(~has_follow_up, col("readmitted_30d"))).alias(
            "readmit_rate_without_visit"
        ),
    )


def build_care_episodes(
    encounters: DataFrame, gap_days: int = READMISSION_DAYS
) -> DataFrame:
    """Sessionize each patient's stays into care episodes, returning one row per episode.

    An admission starts a new episode if it is more than ``gap_days`` after every earlier discharge.
    """
    daily_stays = (
        stays(encounters)
        .groupBy("patient_id", "admit_date")
        .agg(
            F.max("discharge_day").alias("discharge_day"),
            count("*").alias("stays"),
            F.sum("cost_per_encounter").alias("cost"),
        )
    )
    patient_window = Window.partitionBy("patient_id").orderBy("admit_date")
    last_discharge = F.max("discharge_day").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        daily_stays.withColumn(
            "after_gap", unix_date("admit_date") - last_discharge > gap_days
        )
        .withColumn("episode", count_if("after_gap").over(patient_window))
        .groupBy("patient_id", "episode")
        .agg(
            F.min("admit_date").alias("start_date"),
            epoch_day_to_date(F.max("discharge_day")).alias("end_date"),
            F.sum("stays").alias("stays"),
            sum_money("cost").alias("total_cost"),
        )
        .drop("episode")
    )


def link_claims_to_stays(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Add to each claim the ``encounter_id``, ``admit_date`` and ``department`` of the stay covering its date.

    If several stays match, the latest admission is used, with ties broken by earliest ingestion. Matches are
    resolved once per patient and claim date with a binned range join, which avoids a cross product of claims and
    stays for hot keys. Each stay is assigned to at most two bins of the smallest width (8, 64, 512, ... days) that
    exceeds its length, and each claim date probes one bin per width used by that patient's stays. ``claims`` is
    scanned more than once.
    """

    def bin_index(day: Column) -> Column:
        return call_function("shiftright", day.cast("long"), col("width_bits"))

    start_day = unix_date("admit_date")
    end_day = col("discharge_day")
    claim_day = unix_date("claim_date")
    width_bits = 3 * length(conv("length_of_stay", 10, 8))
    stay_columns = ["encounter_id", "admit_date", "department"]
    distinct_spans = keep_first(
        stays(encounters), ["patient_id", "admit_date", "discharge_day"], "ingest_seq"
    )
    spans = materialize_as_table(
        distinct_spans.select(
            "patient_id",
            *stay_columns,
            end_day,
            "ingest_seq",
            width_bits.alias("width_bits")
        )
    )
    binned_spans = spans.withColumn(
        "bin", explode(sequence(bin_index(start_day), bin_index(end_day)))
    )
    candidates = (
        claims.select("patient_id", "claim_date")
        .distinct()
        .join(spans.select("patient_id", "width_bits").distinct(), "patient_id")
        .withColumn("bin", bin_index(claim_day))
        .join(binned_spans, ["patient_id", "width_bits", "bin"])
        .filter(claim_day.between(start_day, end_day))
    )
    join_keys = ["patient_id", "claim_date"]
    matches = keep_first(
        candidates, join_keys, desc("admit_date"), "ingest_seq"
    ).select(*join_keys, *stay_columns)
    return salted_join(claims, matches, join_keys, row_id="claim_id")


def frequent_emergency_visitors(
    encounters: DataFrame, min_visits: int, within_days: int
) -> DataFrame:
    """Return patients with at least ``min_visits`` emergency visits in any rolling window of ``within_days`` days.

    The result includes the date the threshold was first reached and the peak visit count.
    """
    daily_visits = (
        encounters.filter(col("department") == "Emergency")
        .dropna(subset=["patient_id", "admit_date"])
        .groupBy("patient_id", "admit_date")
        .agg(count("*").alias("visits"))
    )
    visit_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("admit_date"))
        .rangeBetween(1 - within_days, 0)
    )
    return (
        daily_visits.withColumn("recent", F.sum("visits").over(visit_window))
        .groupBy("patient_id")
        .agg(
            F.min(when(col("recent") >= min_visits, col("admit_date"))).alias(
                "first_reached"
            ),
            F.max("recent").alias("peak_visits"),
            min_by("admit_date", struct(-col("recent"), "admit_date")).alias(
                "peak_date"
            ),
            F.sum("visits").alias("total_visits"),
        )
        .filter(col("peak_visits") >= min_visits)
    )


def compute_department_transitions(encounters: DataFrame) -> DataFrame:
    """Compute the count, share and average gap in days of each department-to-department transition."""
    history = aggregate_preceding_rows(
        encounters.dropna(subset=["patient_id", "admit_date", "department"]),
        "patient_id",
        ["admit_date", "ingest_seq"],
        row_id="encounter_id",
        previous=preceding_max(struct("admit_date", "ingest_seq", "department")),
    )
    transitions = (
        history.filter(isnotnull("previous"))
        .groupBy(
            col("previous.department").alias("from_department"),
            col("department").alias("to_department"),
        )
        .agg(
            count("*").alias("transitions"),
            mean(datediff("admit_date", "previous.admit_date")).alias("avg_gap_days"),
        )
    )
    share = ratio(
        col("transitions"),
        F.sum("transitions").over(Window.partitionBy("from_department")),
    )
    return transitions.select(
        "from_department",
        "to_department",
        "transitions",
        share.alias("share"),
        "avg_gap_days",
    )


def build_patient_timeline(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Number each patient's encounters and claims, starting from 1.

    Records are ordered by date (nulls last), then encounters before claims, then by ingestion order.
    """

    def to_events(
        facts: DataFrame,
        kind: str,
        id_column: str,
        date_column: str,
        amount_column: str,
    ) -> DataFrame:
        return facts.dropna(subset="patient_id").select(
            "patient_id",
            lit(kind).alias("kind"),
            col(id_column).alias("record_id"),
            col(date_column).alias("event_date"),
            col(amount_column).alias("amount"),
            isnull(date_column).alias("undated"),
            lit(kind == "claim").alias("is_claim"),
            "ingest_seq",
        )

    events = union_by_name(
        [
            to_events(
                encounters,
                "encounter",
                "encounter_id",
                "admit_date",
                "cost_per_encounter",
            ),
            to_events(claims, "claim", "claim_id", "claim_date", "claim_amount"),
        ]
    )
    sort_keys = ["undated", "event_date", "is_claim", "ingest_seq"]
    numbered = aggregate_preceding_rows(
        events, "patient_id", sort_keys, row_id="record_id", earlier=preceding_count()
    )
    return numbered.select(
        "patient_id",
        (col("earlier") + 1).alias("event_no"),
        "kind",
        "record_id",
        "event_date",
        "amount",
    )


def run_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays that begin while the same patient is still recorded as admitted."""
    return find_overlapping_stays(read_encounters(spark, data_dir))


def run_readmissions_from_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source's 30-day readmission flag against recorded admission dates."""
    return derive_readmissions_from_dates(read_materialized_encounters(spark, data_dir))


def run_post_discharge_follow_up(
    spark: SparkSession,
    data_dir: str,
    within_days: int = 14,
    shared_accounts: str = WALK_IN_PATIENT_ID,
) -> DataFrame:
    """Measure outpatient follow-up after discharge (14 days by default) and readmission rates with and without it.

    ``shared_accounts`` is a comma-separated list of patient ids that each represent multiple people.
    """
    claims = read_claims(spark, data_dir)
    encounters = read_encounters(spark, data_dir)
    return compute_post_discharge_follow_up(
        claims, encounters, within_days, list(filter(None, shared_accounts.split(",")))
    )


def run_care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays and their 30-day readmissions into care episodes, with the total cost of each."""
    return build_care_episodes(read_encounters(spark, data_dir))


def run_claim_encounter_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each claim to the stay covering its service date, since no foreign key links the two."""
    claims = materialize_as_table(
        read_claims(spark, data_dir).select("claim_id", "patient_id", "claim_date")
    )
    linked_claims = link_claims_to_stays(claims, read_encounters(spark, data_dir))
    return linked_claims.select(
        *claims.columns, "encounter_id", "admit_date", "department"
    )


def run_frequent_emergency_visitors(
    spark: SparkSession, data_dir: str, min_visits: int = 4, within_days: int = 90
) -> DataFrame:
    """Find frequent emergency visitors for care management (by default, four or more visits within 90 days)."""
    return frequent_emergency_visitors(
        read_encounters(spark, data_dir), min_visits, within_days
    )


def run_department_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transitions between departments across each patient's consecutive encounters."""
    return compute_department_transitions(read_encounters(spark, data_dir))
