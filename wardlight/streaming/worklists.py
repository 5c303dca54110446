"""Streaming worklists for readmissions and unbilled stays.

Both check whether the patient has an event (stored in ``marks``) within a date window around the stay. For
readmission alerts, the events are discharges and the window is the 30 days before admission. For unbilled
stays, the events are claims and the window is the stay itself.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    floor,
    isnull,
    least,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from wardlight.functions.clinical import READMISSION_DAYS, discharge_day
from wardlight.functions.dates import MAX_EPOCH_DAY, epoch_day_to_date
from wardlight.jobs.incremental import IncrementalFactTable, merge_into_fact_tables
from wardlight.operators.ordered import as_of_join
from wardlight.operators.pruning import extract_id_number
from wardlight.operators.shape import union_by_name
from wardlight.operators.skew import bloom_prefilter_if_large
from wardlight.plans.stays import stays
from wardlight.schemas import (
    CLAIMS,
    DATE,
    ENCOUNTERS,
    INTEGER,
    MONEY,
    TEXT,
    build_schema,
)
from wardlight.sources.journal import JournalTable, explode_signed_entries
from wardlight.streaming.feeds import StreamJob
from wardlight.workspace import run_concurrently, resolve_output_path, scratch_tables

_STAY_COLUMNS = {
    "encounter_id": TEXT,
    "patient_id": TEXT,
    "department": TEXT,
    "admit_date": DATE,
}
_PERIOD_DAYS = 32
# Windows longer than one period are rare, so they share a sentinel bucket that no real date maps to.
_LONG_SPAN_BUCKET = -(1 << 40)


def _period(date_col: Column | str) -> Column:
    return floor(unix_date(date_col) / _PERIOD_DAYS)


def _build_event_calendar(events_df: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per patient and ``day`` that has ever had an event.

    ``before`` and ``after`` hold the day if it has an active event before and after applying ``batch_id``,
    respectively, and are null otherwise.
    """
    return events_df.groupBy("patient_id", "day").agg(
        when(F.sum(when(col("batch") < batch_id, col("sign"))) > 0, col("day")).alias(
            "before"
        ),
        when(F.sum("sign") > 0, col("day")).alias("after"),
    )


class StayWorklist(ABC):
    """An incrementally maintained worklist of stays that handles late, duplicate and corrected records.

    Each batch re-evaluates the stays it changed, plus those near a day that gained its first event or lost its
    last. A new row for a shared account that already has events on every day therefore affects no other stays.
    ``listed.changes(batch_id)`` contains only net inserts and retractions, so it can drive notifications.

    The fact tables are sorted by ID, so events and stays are also stored clustered by period and patient, which
    lets a batch read only nearby dates. A bulk batch, such as a backfill, touches nearly all of that data and
    instead evaluates every stay in a single pass.
    """

    def __init__(
        self,
        encounters: IncrementalFactTable,
        event_source: IncrementalFactTable,
        path: str,
        schema: StructType,
    ):
        def create_clustered_journal(
            name: str, table_schema: StructType, key: str, period: Column
        ) -> JournalTable:
            sort_order = {
                "_period": period,
                "_patient": extract_id_number("patient_id"),
            }
            return JournalTable(
                encounters.spark,
                f"{path}_{name}",
                table_schema,
                [key],
                order=sort_order,
            )

        self.encounters = encounters
        self.markers = event_source
        self.listed = JournalTable(
            encounters.spark, path, schema, [ENCOUNTERS.key], order={}
        )
        (window_start, window_end), event_key = self._span(), event_source.entity.key
        start_period = when(
            datediff(window_end, window_start) <= _PERIOD_DAYS, _period(window_start)
        ).otherwise(_LONG_SPAN_BUCKET)
        self.marks = create_clustered_journal(
            "marks",
            build_schema(**{event_key: TEXT}, patient_id=TEXT, day=DATE),
            event_key,
            _period("day"),
        )
        self.stays = create_clustered_journal(
            "stays", encounters.schema, ENCOUNTERS.key, start_period
        )

    @abstractmethod
    def _marks(self, entries_df: DataFrame) -> DataFrame:
        """Return the ``markers`` entries that count as patient events, with the event date in ``day``."""

    @abstractmethod
    def _span(self) -> tuple[Column, Column]:
        """Return the inclusive start and end dates of the window in which events match a stay."""

    @abstractmethod
    def _entry(self, last_event_date: Column) -> Column:
        """Return a stay's worklist row as a struct, or null if the stay does not qualify.

        ``last_event_date`` is the latest event date in the stay's window, or null if there is none.
        """

    def _reconsider(self, batch_id: int) -> None:
        """Compute and commit the worklist delta for ``batch_id``.

        Every stay entry contributes its sign to the new result, and entries from earlier batches also retract
        their previous result. Unchanged rows cancel out, so the stored worklist is never read.
        """
        window_start, window_end = self._span()
        is_new = col("batch") == batch_id
        sign = col("sign")
        old_entry, new_entry = (
            self._entry(when(col(col_name) >= window_start, col(col_name)))
            for col_name in ("before", "after")
        )
        changed_stays_df = stays(self.encounters.changes(batch_id))
        changed_events_df = self._marks(self.markers.changes(batch_id))
        changes_by_table = {self.stays: changed_stays_df, self.marks: changed_events_df}
        run_concurrently(
            self.listed.spark,
            lambda table: table.commit(batch_id, changes_by_table[table]),
            changes_by_table,
        )
        with scratch_tables(self.listed.spark) as materialize:
            if self.stays.is_bulk(batch_id, changed_stays_df) and self.marks.is_bulk(
                batch_id, changed_events_df
            ):
                calendar_df, affected_stays_df = _build_event_calendar(
                    self.marks.entries(batch_id), batch_id
                ), stays(self.stays.entries(batch_id))
            else:
                calendar_df = materialize(
                    _build_event_calendar(
                        self._marks_around(
                            batch_id, changed_stays_df, changed_events_df
                        ),
                        batch_id,
                    )
                )
                changed_days_df = calendar_df.filter(
                    isnull("before") != isnull("after")
                )
                affected_stays_df = union_by_name(
                    [
                        changed_stays_df,
                        self._stays_around(changed_days_df, batch_id - 1),
                    ]
                )
            joined_df = as_of_join(
                affected_stays_df,
                calendar_df,
                "patient_id",
                row_id="encounter_id",
                row_day=window_end,
                event_day="day",
                skip_nulls=True,
            )
            delta_df = (
                joined_df.filter(is_new | ~old_entry.eqNullSafe(new_entry))
                .select(
                    explode_signed_entries(
                        (new_entry, sign), (when(~is_new, old_entry), -sign)
                    )
                )
                .dropna(subset="entry")
                .groupBy("entry")
                .agg(F.sum("sign").alias("sign"))
            )
            self.listed.commit(
                batch_id, delta_df.filter(sign != 0).select("entry.*", "sign")
            )

    def _marks_around(
        self, batch_id: int, changed_stays_df: DataFrame, changed_events_df: DataFrame
    ) -> DataFrame:
        """Return event entries through ``batch_id``, covering at least the windows of all stays it may affect."""
        windows_df = union_by_name(
            [changed_stays_df, self._stays_around(changed_events_df, batch_id - 1)]
        ).select("patient_id", *self._span())
        lookup_ranges_df = windows_df.union(
            changed_events_df.select("patient_id", "day", "day")
        ).toDF("patient_id", "first", "last")
        prior_events_df = self.marks.entries_near(
            batch_id - 1, lookup_ranges_df, _period=(_period("first"), _period("last"))
        )
        affected_patients_df = union_by_name(
            df.select("patient_id") for df in (changed_stays_df, changed_events_df)
        )
        return union_by_name(
            [
                bloom_prefilter_if_large(
                    prior_events_df, affected_patients_df, ["patient_id"]
                ),
                changed_events_df,
            ]
        )

    def _stays_around(self, event_days_df: DataFrame, max_batch_id: int) -> DataFrame:
        """Return stay entries through ``max_batch_id`` that may match the patient dates in ``event_days_df``.

        A window containing a given date is either in the long-span bucket or starts in that date's period or
        the previous one, so these three buckets yield a superset of the matches.
        """
        period = col("_period")
        lookup_keys_df = event_days_df.withColumn(
            "_period",
            explode(array(_period("day"), _period("day") - 1, lit(_LONG_SPAN_BUCKET))),
        )
        entries_df = self.stays.entries_near(
            max_batch_id, lookup_keys_df, _period=(period, period)
        )
        return stays(
            bloom_prefilter_if_large(
                entries_df, lookup_keys_df, ["patient_id", "_period"]
            )
        )


class ReadmissionAlerts(StayWorklist):
    """Stays admitted 1 to 30 days after a discharge of the same patient. Ignores the source's readmission flag."""

    SCHEMA = build_schema(**_STAY_COLUMNS, previous_discharge=DATE, days_since=INTEGER)

    def __init__(self, spark: SparkSession, base_dir: str):
        encounters = IncrementalFactTable(
            spark, base_dir, ENCOUNTERS, [*_STAY_COLUMNS, "length_of_stay"]
        )
        super().__init__(
            encounters, encounters, f"{base_dir}/readmission_alerts", self.SCHEMA
        )

    def apply(self, batch_id: int, raw_encounters_df: DataFrame) -> None:
        """Merge a micro-batch of encounters and update the alerts."""
        self.encounters.deliver(batch_id, raw_encounters_df)
        self._reconsider(batch_id)

    def _marks(self, entries_df: DataFrame) -> DataFrame:
        return (
            stays(entries_df)
            .dropna(subset="discharge_date")
            .withColumnRenamed("discharge_date", "day")
        )

    def _span(self) -> tuple[Column, Column]:
        return date_sub("admit_date", READMISSION_DAYS), date_sub("admit_date", 1)

    def _entry(self, last_event_date: Column) -> Column:
        days_since = datediff("admit_date", last_event_date)
        alert = struct(
            *_STAY_COLUMNS,
            last_event_date.alias("previous_discharge"),
            days_since.alias("days_since"),
        )
        return when(last_event_date.isNotNull(), alert)


class UnbilledStays(StayWorklist):
    """Stays whose patient has no claim of any kind between the admission and discharge dates, inclusive."""

    SCHEMA = build_schema(
        **_STAY_COLUMNS, discharge_date=DATE, cost_per_encounter=MONEY
    )

    def __init__(self, spark: SparkSession, base_dir: str):
        encounters = IncrementalFactTable(
            spark,
            base_dir,
            ENCOUNTERS,
            [*_STAY_COLUMNS, "length_of_stay", "cost_per_encounter"],
        )
        self.claims = IncrementalFactTable(
            spark, base_dir, CLAIMS, ["claim_id", "patient_id", "claim_date"]
        )
        super().__init__(
            encounters, self.claims, f"{base_dir}/unbilled_stays", self.SCHEMA
        )

    def apply(
        self, batch_id: int, raw_claims_df: DataFrame, raw_encounters_df: DataFrame
    ) -> None:
        """Merge a micro-batch of claims and encounters and update the worklist."""
        merge_into_fact_tables(
            batch_id, {self.claims: raw_claims_df, self.encounters: raw_encounters_df}
        )
        self._reconsider(batch_id)

    def _marks(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.dropna(subset=["patient_id", "claim_date"]).withColumnRenamed(
            "claim_date", "day"
        )

    def _span(self) -> tuple[Column, Column]:
        admit_date = col("admit_date")
        return admit_date, epoch_day_to_date(
            least(discharge_day(admit_date, col("length_of_stay")), lit(MAX_EPOCH_DAY))
        )

    def _entry(self, last_event_date: Column) -> Column:
        return when(last_event_date.isNull(), struct(*self.SCHEMA.names))


def run_stream_readmission_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream encounters and generate an alert whenever a patient is admitted within 30 days of a discharge."""
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_readmission_alerts"),
        every,
    )
    alerts = ReadmissionAlerts(spark, job.folder)
    job.start(
        alerts.apply,
        job.feed(ENCOUNTERS.extract).select(*alerts.encounters.schema.names),
    ).awaitTermination()
    return alerts.listed.read()


def run_stream_unbilled_stays(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream encounters and claims to maintain a worklist of stays with no matching claim."""
    job = StreamJob(
        spark,
        data_dir,
        resolve_output_path(spark, output_dir, "stream_unbilled_stays"),
        every,
    )
    worklist = UnbilledStays(spark, job.folder)
    fact_tables = (worklist.claims, worklist.encounters)
    feeds = (
        job.feed(table.entity.extract).select(*table.schema.names)
        for table in fact_tables
    )
    job.start(worklist.apply, *feeds).awaitTermination()
    return worklist.listed.read()
