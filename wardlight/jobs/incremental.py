"""Incremental table updates from deliveries and change logs, writing only the changed rows."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, isnull, lit, struct

from wardlight.functions.dates import timestamp_ntz_literal
from wardlight.operators.shape import conform_to_schema, union_by_name
from wardlight.plans.star import (
    MONTHLY_TOTAL_FIELDS,
    add_derived_columns,
    compute_monthly_totals,
    read_curated,
    with_monthly_rates,
)
from wardlight.schemas import (
    BIGINT,
    CLAIMS,
    ENCOUNTERS,
    BOOLEAN,
    SUMMARY_FIELDS,
    SUMMARY_TABLE,
    Entity,
    build_schema,
)
from wardlight.sources.files import read_extract
from wardlight.sources.journal import JournalTable
from wardlight.workspace import run_concurrently, resolve_output_path

# The ``received_at`` boundaries between consecutive deliveries.
DELIVERY_CUTOFFS = (datetime(2024, 7, 1), datetime(2025, 1, 1))


class IncrementalFactTable(JournalTable):
    """A persisted fact table, deduplicated by ID to the row with the lowest ``ingest_seq`` received so far.

    It has all the columns of the published table, unless ``columns`` selects a subset.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        entity: Entity,
        columns: Sequence[str] | None = None,
    ):
        column_types = {**entity.fields, **entity.derived}
        schema = build_schema(
            **{name: column_types[name] for name in columns or column_types},
            ingest_seq=BIGINT,
        )
        super().__init__(spark, f"{base_dir}/{entity.table}", schema, [entity.key])
        self.entity = entity

    def deliver(self, batch_id: int, raw_df: DataFrame) -> None:
        """Upsert a batch of raw rows, adding derived columns if needed."""
        needs_derived_columns = not set(self.schema.names) <= set(raw_df.columns)
        self.merge(
            batch_id,
            (
                add_derived_columns(raw_df, self.entity)
                if needs_derived_columns
                else raw_df
            ),
            col("ingest_seq"),
        )


def merge_into_fact_tables(
    batch_id: int, deliveries: Mapping[IncrementalFactTable, DataFrame]
) -> None:
    """Upsert raw rows into several fact tables concurrently."""
    spark = next(iter(deliveries)).spark
    run_concurrently(
        spark, lambda table: table.deliver(batch_id, deliveries[table]), deliveries
    )


class IncrementalSummary:
    """The two fact tables and the monthly summary, updated incrementally with each delivery.

    A late-arriving row can replace a stored one and move a record to another month. The summary is updated by
    adding inserted rows and subtracting retracted ones, so no month is recomputed and unaffected months are not
    rewritten. Each table skips batches it has already committed, so an interrupted delivery can be safely retried.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.claims = IncrementalFactTable(spark, base_dir, CLAIMS)
        self.encounters = IncrementalFactTable(spark, base_dir, ENCOUNTERS)
        schema = build_schema(**(SUMMARY_FIELDS | MONTHLY_TOTAL_FIELDS))
        self.months = JournalTable(
            spark, f"{base_dir}/{SUMMARY_TABLE}", schema, ["month"], order={}
        )

    def apply(
        self, batch_id: int, raw_claims_df: DataFrame, raw_encounters_df: DataFrame
    ) -> None:
        """Merge one delivery of claims and encounters, and update the summary."""
        merge_into_fact_tables(
            batch_id, {self.claims: raw_claims_df, self.encounters: raw_encounters_df}
        )
        deltas_df = compute_monthly_totals(
            self.claims.changes(batch_id), self.encounters.changes(batch_id)
        )
        has_records = col("total_claims") + col("total_encounters") > 0
        self.months.replace(
            batch_id,
            with_monthly_rates(self.months.totals_with(batch_id, deltas_df)),
            stands=has_records,
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Return the current summary, or the summary as of delivery ``through``."""
        return self.months.read(through).select(*SUMMARY_FIELDS)


class AdjudicatedClaims:
    """The claims table with the payers' subsequent decisions merged in.

    Voided claims are kept as tombstones and filtered out on read, so that an older, late-arriving change cannot
    restore them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = build_schema(
            **CLAIMS.fields, **CLAIMS.derived, last_change_id=BIGINT, voided=BOOLEAN
        )
        self.table = JournalTable(spark, path, schema, [CLAIMS.key])

    def add(self, claims_df: DataFrame) -> None:
        """Insert the curated claims that are not already in the table."""
        base_claims_df = conform_to_schema(
            claims_df, self.table.schema, {"voided": False}
        )
        if self.table.next_batch() == 0:
            self.table.commit(0, base_claims_df)
        else:
            self._merge(base_claims_df)

    def apply(self, changes_df: DataFrame) -> None:
        """Upsert change log entries in any order. A claim's highest ``change_id`` replaces its entire row."""
        self._merge(
            add_derived_columns(changes_df, CLAIMS).withColumnRenamed(
                "change_id", "last_change_id"
            )
        )

    def read(self) -> DataFrame:
        """Return the non-voided claims. ``last_change_id`` is null for claims that have never changed."""
        return self.table.read().filter(~col("voided")).drop("voided")

    def _merge(self, updates_df: DataFrame) -> None:
        latest_first = struct(isnull("last_change_id"), bitwise_not("last_change_id"))
        self.table.merge(self.table.next_batch(), updates_df, latest_first)


def apply_delivery(
    spark: SparkSession, delivery_dir: str, base_dir: str, delivery_number: int
) -> DataFrame:
    """Merge the claims and encounters in ``delivery_dir`` into the tables in ``base_dir``, and return the summary.

    ``delivery_number`` must increase with each delivery. Repeating a number resumes that delivery if it was
    interrupted, and is otherwise a no-op.
    """
    summary = IncrementalSummary(spark, base_dir)
    summary.apply(
        delivery_number,
        *(
            read_extract(spark, delivery_dir, entity.extract)
            for entity in (CLAIMS, ENCOUNTERS)
        ),
    )
    return summary.read()


def run_incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = DELIVERY_CUTOFFS,
) -> DataFrame:
    """Load the extracts as deliveries split by ``received_at``, and return a snapshot of the summary after each.

    A rerun into the same ``output_dir`` only completes these deliveries. Use :func:`apply_delivery` for later ones.
    """
    summary = IncrementalSummary(
        spark, resolve_output_path(spark, output_dir, "incremental")
    )
    raw_dfs = [
        read_extract(spark, data_dir, entity.extract) for entity in (CLAIMS, ENCOUNTERS)
    ]
    received_at = col("received_at")
    snapshots = []
    for delivery_number, (start, end) in enumerate(
        zip([None, *cutoffs], [*cutoffs, None]), start=1
    ):
        start_filter = (
            received_at >= timestamp_ntz_literal(start) if start else lit(True)
        )
        end_filter = received_at < timestamp_ntz_literal(end) if end else lit(True)
        summary.apply(
            delivery_number,
            *(raw_df.filter(start_filter & end_filter) for raw_df in raw_dfs),
        )
        snapshots.append(
            summary.read(through=delivery_number).withColumn(
                "delivery", lit(delivery_number)
            )
        )
    return union_by_name(snapshots).select(
        "delivery",
        "month",
        "total_claims",
        "total_billed",
        "total_approved",
        "denial_count",
        "total_encounters",
        "readmission_count",
        "avg_los",
    )


def run_claims_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the payers' change log into the claims table, soft-deleting voided claims."""
    claims = AdjudicatedClaims(
        spark, resolve_output_path(spark, output_dir, "adjudicated_claims")
    )
    claims.add(read_curated(spark, data_dir, CLAIMS, to_store=True))
    claims.apply(read_extract(spark, data_dir, "claim_changes"))
    return claims.read()
