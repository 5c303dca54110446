"""Billing anomaly detection: flag accounts whose claims deviate from those of similar patients.

A peer group shares an age band, chronic status and payer. Five signals compare a patient with their peers. Each is
scaled to be approximately standard normal under the null hypothesis, however few claims the patient has:

* ``volume``: more claims than the patient's encounters would explain;
* ``mix``: a different distribution of claim types;
* ``amount``: higher amounts than expected for those types;
* ``off_stay``: more services dated outside any recorded stay;
* ``weekend``: more services dated on a Saturday or Sunday.

Peer baselines are averaged over patients rather than claims, so that one very large account cannot dominate them.
A high score warrants a review, but is not a finding of fraud.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    cbrt,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    struct,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from wardlight.functions.clinical import CLAIM_TYPES, standard_claim_type
from wardlight.functions.measures import ratio, sum_or_zero
from wardlight.operators.shape import alias_columns, union_by_name
from wardlight.operators.skew import lookup
from wardlight.plans.star import read_curated_tables
from wardlight.schemas import MONEY_TOTAL
from wardlight.workspace import checkpoint_reliably

REVIEW_SCORE_THRESHOLD = 4.5
SIGNALS = ("volume", "mix", "amount", "off_stay", "weekend")

# Smoothing pseudo-count: each peer group is padded with this many patients at the hospital-wide mean.
_PRIOR_PATIENT_COUNT = 20

# Lower bounds that keep signals finite when a peer group's share or variance is zero.
_MIN_SHARE = 0.005
_MIN_VARIANCE = 0.01


def _aggregate_patient_days(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Aggregate by patient, day and claim type, and flag days that fall within a stay as ``in_stay``.

    The daily grain bounds the number of rows per patient, regardless of how many claims they have.
    """
    claim_type = standard_claim_type().alias("claim_type")
    log_amount = log("claim_amount")
    records = union_by_name(
        [
            claims.select(
                "patient_id", col("claim_date").alias("day"), claim_type, "claim_amount"
            ),
            encounters.select(
                "patient_id", col("admit_date").alias("day"), "length_of_stay"
            ),
        ]
    )
    epoch_day = unix_date("day").cast("long")
    admitted_until = F.max(epoch_day + col("longest_stay")).over(
        Window.partitionBy("patient_id").orderBy("day")
    )
    return (
        records.groupBy("patient_id", "day", "claim_type")
        .agg(
            F.count("claim_type").alias("claims"),
            count_if(isnull("claim_type")).alias("encounters"),
            F.sum("claim_amount").alias("billed"),
            F.count(log_amount).alias("priced"),
            F.sum(log_amount).alias("logs"),
            F.sum(log_amount**2).alias("log_squares"),
            F.max("length_of_stay").alias("longest_stay"),
        )
        .withColumn("in_stay", coalesce(epoch_day <= admitted_until, lit(False)))
    )


def _build_patient_profiles(patient_days: DataFrame) -> DataFrame:
    """Return one row per patient and observed claim type, with the patient-level totals repeated on each row."""
    patient_window = Window.partitionBy("patient_id")
    dated_claims = when(isnotnull("day"), col("claims"))
    patient_measures = {
        "claims": col("claims"),
        "encounters": col("encounters"),
        "total_billed": col("billed"),
        "dated": dated_claims,
        "off_stay": when(~col("in_stay"), dated_claims),
        "weekend": when(weekday("day") >= 5, dated_claims),
    }
    return (
        patient_days.groupBy("patient_id", "claim_type")
        .agg(
            F.sum("claims").alias("of_type"),
            F.sum("priced").alias("priced"),
            ratio(F.sum("logs"), F.sum("priced")).alias("log_mean"),
            ratio(F.sum("log_squares"), F.sum("priced")).alias("log_square"),
            *(
                sum_or_zero(value).alias(name)
                for name, value in patient_measures.items()
            ),
        )
        .withColumns(
            {name: F.sum(name).over(patient_window) for name in patient_measures}
        )
        .withColumn(
            "is_first_type",
            col("claim_type") == F.min("claim_type").over(patient_window),
        )
        .filter(col("of_type") > 0)
        .withColumn("share", ratio(col("of_type"), col("claims")))
    )


def _shrink_to_hospital_mean(
    total: Column, patient_count: Column, hospital_mean: Column
) -> Column:
    return zeroifnull(
        (total + _PRIOR_PATIENT_COUNT * hospital_mean)
        / (patient_count + _PRIOR_PATIENT_COUNT)
    )


def _smoothed_peer_mean(metric: Column | str, *partition_by: str) -> Column:
    """Return an aggregate for the peer group mean of a per-patient ``metric``, shrunk towards the hospital mean."""
    total = sum_or_zero(metric)
    count = F.count(metric)
    window = Window.partitionBy(*partition_by)
    return _shrink_to_hospital_mean(
        total, count, ratio(F.sum(total).over(window), F.sum(count).over(window))
    )


def _smoothed_peer_variance(
    metric: Column | str, square: Column | str, *partition_by: str
) -> Column:
    return greatest(
        _smoothed_peer_mean(square, *partition_by)
        - _smoothed_peer_mean(metric, *partition_by) ** 2,
        lit(_MIN_VARIANCE),
    )


def _log_claims_per_encounter() -> Column:
    return log1p("claims") - log1p("encounters")


def _compute_peer_baselines(profiles: DataFrame) -> DataFrame:
    """Return one row per peer group and claim type. Peers with no claims of a type contribute a share of 0."""
    group_stats = (
        profiles.filter("is_first_type")
        .groupBy("peer_group")
        .agg(
            F.count("*").alias("peers"),
            F.sum(F.count("*")).over(Window.partitionBy()).alias("all_patients"),
            _smoothed_peer_mean(_log_claims_per_encounter()).alias("usual_volume"),
            _smoothed_peer_variance(
                _log_claims_per_encounter(), _log_claims_per_encounter() ** 2
            ).alias("volume_variance"),
            *(
                _smoothed_peer_mean(ratio(col(name), col("dated"))).alias(
                    f"usual_{name}"
                )
                for name in ("off_stay", "weekend")
            ),
        )
    )
    claim_type_stats = profiles.groupBy("peer_group", "claim_type").agg(
        F.sum("share").alias("shares"),
        F.sum(F.sum("share"))
        .over(Window.partitionBy("claim_type"))
        .alias("all_shares"),
        _smoothed_peer_mean("log_mean", "claim_type").alias("usual_log"),
        _smoothed_peer_variance("log_mean", "log_square", "claim_type").alias(
            "log_variance"
        ),
    )
    expected_share = _shrink_to_hospital_mean(
        col("shares"), col("peers"), col("all_shares") / col("all_patients")
    )
    return claim_type_stats.join(group_stats, "peer_group").withColumn(
        "usual_share", expected_share
    )


def _deviance(count: Column, share: Column, expected_share: Column) -> Column:
    """Return one count's contribution to the likelihood-ratio (G-test) statistic for observed versus expected shares."""
    return zeroifnull(
        2 * count * log(share / greatest(expected_share, lit(_MIN_SHARE)))
    )


def _excess_over_expected(count_col: str) -> Column:
    """Return the signed deviance residual of ``count_col``, as a share of dated claims, against the peer baseline."""
    count = col(count_col)
    share = ratio(col(count_col), col("dated"))
    expected = col(f"usual_{count_col}")
    deviance = _deviance(count, share, expected) + _deviance(
        col("dated") - count, 1 - share, 1 - expected
    )
    return zeroifnull(signum(share - expected) * sqrt(greatest(deviance, lit(0.0))))


def _signal_aggregates() -> dict[str, Column]:
    """Return the aggregate for each signal, to be applied to a patient's profile rows joined with the peer baselines."""
    deviance = greatest(
        F.sum(_deviance(col("of_type"), col("share"), col("usual_share"))), lit(0.0)
    )
    excess_log_amount = F.sum(col("priced") * (col("log_mean") - col("usual_log")))
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty, 1931).
    degrees_of_freedom = len(CLAIM_TYPES)
    variance = 2 / (9 * degrees_of_freedom)
    return {
        "volume_signal": F.max(
            (_log_claims_per_encounter() - col("usual_volume"))
            / sqrt("volume_variance")
        ),
        "mix_signal": (cbrt(deviance / degrees_of_freedom) - 1 + variance)
        / variance**0.5,
        "amount_signal": zeroifnull(
            ratio(excess_log_amount, sqrt(F.sum(col("priced") * col("log_variance"))))
        ),
        "off_stay_signal": F.max(_excess_over_expected("off_stay")),
        "weekend_signal": F.max(_excess_over_expected("weekend")),
    }


def _with_score(signals: DataFrame, review_score: float) -> DataFrame:
    """Add ``score``, ``main_reason`` and ``needs_review``.

    The score is the L2 norm of the positive signals only, since billing less than peers needs no review.
    """
    squares = (greatest(f"{name}_signal", lit(0.0)) ** 2 for name in SIGNALS)
    reasons = (
        struct(col(f"{name}_signal").alias("signal"), lit(name).alias("name"))
        for name in SIGNALS
    )
    return (
        signals.withColumn("score", sqrt(sum(squares)))
        .withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["name"]))
        .withColumn("needs_review", col("score") >= review_score)
    )


def score_billing_anomalies(
    patients: DataFrame,
    claims: DataFrame,
    encounters: DataFrame,
    review_score: float = REVIEW_SCORE_THRESHOLD,
) -> DataFrame:
    """Return the signals, ``score``, ``main_reason`` and ``needs_review`` flag for each known patient with claims."""
    peers = patients.select(
        "patient_id",
        struct("age_group", "is_chronic", "payer_type").alias("peer_group"),
    )
    profiles = checkpoint_reliably(
        _build_patient_profiles(_aggregate_patient_days(claims, encounters)).join(
            peers, "patient_id"
        )
    )
    total_billed = col("total_billed").cast(MONEY_TOTAL).alias("total_billed")
    signals = (
        lookup(
            profiles,
            _compute_peer_baselines(profiles),
            ["peer_group", "claim_type"],
            row_id="patient_id",
        )
        .groupBy(
            "patient_id", "peer_group", "peers", "claims", "encounters", total_billed
        )
        .agg(*alias_columns(_signal_aggregates()))
    )
    return _with_score(
        signals.select("patient_id", "peer_group.*", *signals.columns[2:]), review_score
    )


def run_unusual_billing_patterns(
    spark: SparkSession, data_dir: str, review_score: float = REVIEW_SCORE_THRESHOLD
) -> DataFrame:
    """Score patients by how far the mix, timing and amounts of their claims deviate from their peer group."""
    return score_billing_anomalies(*read_curated_tables(spark, data_dir), review_score)
