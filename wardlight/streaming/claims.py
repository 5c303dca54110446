"""Streaming jobs for the claims fact table, the monthly summary, denial monitoring and claim status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    max_by,
    min_by,
    struct,
    to_date,
    window,
)

from wardlight.functions.clinical import (
    BENCHMARK_DENIAL_PCT,
    decision_status,
    is_denied,
)
from wardlight.functions.measures import ratio
from wardlight.jobs.incremental import IncrementalSummary
from wardlight.operators.ordered import preceding_max, aggregate_preceding_rows
from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import bloom_prefilter_if_large
from wardlight.plans.star import add_derived_columns, read_patients
from wardlight.schemas import (
    BIGINT,
    CLAIMS,
    DATE,
    DOUBLE,
    ENCOUNTERS,
    BOOLEAN,
    MONEY,
    TEXT,
    build_schema,
)
from wardlight.sources.journal import JournalTable
from wardlight.streaming.feeds import StreamJob
from wardlight.workspace import resolve_output_path, scratch_tables


def deduplicate_claim_stream(raw_claims_df: DataFrame) -> DataFrame:
    """Deduplicate a claim stream, keeping each claim's lowest-``ingest_seq`` row and a running count of ``copies``.

    Every submission updates its claim's result. The state store holds one row per claim, so the cost of a batch is
    independent of the table size.
    """
    first_row = min_by(struct(*CLAIMS.fields), "ingest_seq").alias("row")
    deduplicated_df = raw_claims_df.groupBy(F.hash(CLAIMS.key), CLAIMS.key).agg(
        first_row, count("*").alias("copies")
    )
    return add_derived_columns(deduplicated_df.select("row.*", "copies"), CLAIMS)


class StreamingClaimsTable:
    """Maintains the claims fact table from the output of :func:`deduplicate_claim_stream`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = JournalTable(
            spark,
            f"{folder}/{CLAIMS.table}",
            CLAIMS.table_schema,
            [CLAIMS.key],
            order={},
        )

    def apply(self, batch_id: int, claims_df: DataFrame) -> None:
        """Upsert one micro-batch of deduplicated claims."""
        if self.table.has_batch(batch_id):
            # A replayed batch is already committed, but Spark only updates its state store if the rows are consumed.
            claims_df.write.format("noop").mode("append").save()
        self.table.replace(batch_id, claims_df, may_exist=col("copies") > 1)


class DenialMonitor:
    """Counts submissions, including duplicates, and denials per payer over sliding windows starting each midnight."""

    SCHEMA = build_schema(
        period_start=DATE,
        payer_type=TEXT,
        submissions=BIGINT,
        decided=BIGINT,
        denied=BIGINT,
        denial_rate_pct=DOUBLE,
        above_target=BOOLEAN,
    )

    def __init__(self, patients: DataFrame, folder: str, period_days: int = 7):
        self.payers = patients.select("patient_id", "payer_type")
        self.period_days = period_days
        keys = ["period_start", "payer_type"]
        self.periods = JournalTable(
            patients.sparkSession,
            f"{folder}/payer_denials",
            self.SCHEMA,
            keys,
            order={},
        )

    def apply(self, batch_id: int, raw_claims_df: DataFrame) -> None:
        """Add one micro-batch to the totals, pre-aggregating by patient before the join and by day before windowing."""
        sum_exprs = [
            F.sum(name).alias(name) for name in ("submissions", "decided", "denied")
        ]
        daily_df = (
            raw_claims_df.groupBy("patient_id", to_date("received_at").alias("day"))
            .agg(
                count("*").alias("submissions"),
                count("approved").alias("decided"),
                count_if(is_denied()).alias("denied"),
            )
            .join(
                bloom_prefilter_if_large(self.payers, raw_claims_df, ["patient_id"]),
                "patient_id",
                "left",
            )
            .groupBy("payer_type", "day")
            .agg(*sum_exprs)
        )
        sliding_window = window(
            col("day").cast("timestamp_ntz"), f"{self.period_days} days", "1 day"
        )
        increments_df = (
            daily_df.withColumn("period", sliding_window)
            .groupBy(to_date("period.start").alias("period_start"), "payer_type")
            .agg(*sum_exprs)
        )
        denial_rate = ratio(100 * col("denied"), col("decided"))
        rate_columns = {
            "denial_rate_pct": denial_rate,
            "above_target": denial_rate > BENCHMARK_DENIAL_PCT,
        }
        self.periods.replace(
            batch_id,
            self.periods.totals_with(batch_id, increments_df).withColumns(rate_columns),
        )


class ClaimStatusTracker:
    """Tracks each claim's current status from change events that may be duplicated or arrive out of order.

    A late event can fall between any two earlier ones and add or remove an overturned denial. The decision history
    is therefore stored in a table rather than in per-claim streaming state, which would grow without bound. Each
    batch recomputes only the claims it contains.
    """

    DECISION = build_schema(
        change_id=BIGINT, claim_id=TEXT, status=TEXT, approved_amount=MONEY
    )
    STATUS = build_schema(
        claim_id=TEXT,
        changes=BIGINT,
        last_change_id=BIGINT,
        status=TEXT,
        approved_amount=MONEY,
        overturns=BIGINT,
    )

    def __init__(self, spark: SparkSession, folder: str):
        self.decisions = JournalTable(
            spark, f"{folder}/claim_decisions", self.DECISION, ["claim_id", "change_id"]
        )
        self.statuses = JournalTable(
            spark, f"{folder}/claim_status", self.STATUS, ["claim_id"], order={}
        )

    def apply(self, batch_id: int, changes_df: DataFrame) -> None:
        """Merge one micro-batch of change events and update the status of the affected claims."""
        self.decisions.merge(
            batch_id,
            changes_df.withColumn("status", decision_status()),
            col("change_id"),
        )
        new_df = self.decisions.changes(batch_id)
        decisions_df = union_by_name(
            [
                new_df,
                bloom_prefilter_if_large(
                    self.decisions.entries_near(batch_id - 1, new_df),
                    new_df,
                    ["claim_id"],
                ),
            ]
        )
        previous_decision = preceding_max(struct("change_id", "status"))
        is_overturned = (col("previous.status") == "denied") & (
            col("status") == "approved"
        )
        statuses_df = (
            aggregate_preceding_rows(
                decisions_df,
                "claim_id",
                ["change_id"],
                row_id="change_id",
                previous=previous_decision,
            )
            .groupBy("claim_id")
            .agg(
                count("*").alias("changes"),
                F.max("change_id").alias("last_change_id"),
                max_by("status", "change_id").alias("status"),
                max_by("approved_amount", "change_id").alias("approved_amount"),
                count_if(is_overturned).alias("overturns"),
                F.min("batch").alias("first_batch"),
                F.max("batch").alias("last_batch"),
            )
            .filter(col("last_batch") == batch_id)
        )
        self.statuses.replace(
            batch_id, statuses_df, may_exist=col("first_batch") < batch_id
        )


def run_stream_fact_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream claims into the fact table, keeping one row per claim across duplicate submissions and restarts."""
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_fact_claims"),
        every,
    )
    claims_sink = StreamingClaimsTable(spark, job.folder)
    deduplicated_df = deduplicate_claim_stream(job.feed(CLAIMS.extract))
    job.start(claims_sink.apply, deduplicated_df).awaitTermination()
    return claims_sink.table.read()


def run_stream_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the monthly summary from the claim and encounter streams."""
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_monthly_summary"),
        every,
    )
    summary = IncrementalSummary(spark, job.folder)
    job.start(
        summary.apply, job.feed(CLAIMS.extract), job.feed(ENCOUNTERS.extract)
    ).awaitTermination()
    return summary.read()


def run_stream_payer_denials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each payer's denial rate against the target over seven-day sliding windows of the claim stream.

    The patient-to-payer mapping is read from the extract at job start and is not refreshed.
    """
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_payer_denials"),
        every,
    )
    with scratch_tables(spark) as materialize:
        monitor = DenialMonitor(
            materialize(
                read_patients(spark, data_dir).select("patient_id", "payer_type")
            ),
            job.folder,
        )
        claims_df = job.feed(CLAIMS.extract).select(
            "patient_id", "approved", "received_at"
        )
        job.start(monitor.apply, claims_df).awaitTermination()
    return monitor.periods.read()


def run_stream_claim_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each claim's current status and number of overturned denials from the change feed."""
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_claim_status"),
        every,
    )
    tracker = ClaimStatusTracker(spark, job.folder)
    changes_df = job.feed("claim_changes").select(
        "change_id", "claim_id", "voided", "approved", "approved_amount"
    )
    job.start(tracker.apply, changes_df).awaitTermination()
    return tracker.statuses.read()
