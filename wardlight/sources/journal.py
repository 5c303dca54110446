"""Keyed, merge-on-read Parquet tables that support batched inserts, updates and deletes.

Parquet files are immutable and late-arriving rows touch nearly every month, so overwriting partitions would
rewrite the whole table on each batch. Instead, each batch appends a directory containing only its changes::

    <table>/batch-7/sign=1/     rows inserted by the batch
    <table>/batch-7/sign=-1/    retractions, which delete matching keys from earlier batches

A directory is committed once Spark writes its ``_SUCCESS`` marker. As a result, an interrupted batch is invisible,
a replayed batch is skipped, and committed files are never rewritten.

Files are sorted, by default on the numeric part of the ID, and each batch pushes its key ranges down into the scan.
The cost of new records is therefore independent of table history, and late records scan only the ranges they fall in.
A batch that is large relative to the table would overlap every range, so it uses one full scan of the keys instead.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wardlight.functions.measures import sum_or_zero
from wardlight.operators.pruning import build_range_filter, extract_id_number
from wardlight.operators.shape import conform_to_schema, union_by_name
from wardlight.operators.skew import (
    estimate_size_bytes,
    is_broadcastable,
    bloom_prefilter,
)
from wardlight.schemas import BIGINT, INTEGER, build_schema
from wardlight.sources.files import get_overwrite_writer
from wardlight.sources.folders import (
    SUCCESS_MARKER,
    exists,
    list_directory,
    size_in_bytes,
)
from wardlight.workspace import scratch_tables

log = logging.getLogger(__name__)

INSERT_SIGN = 1
RETRACT_SIGN = -1

# A batch is a bulk load if it has at least one row per this many stored bytes, or about 10% of the stored rows.
_BULK_BYTES_PER_ROW = 256


def explode_signed_entries(*entries: tuple[Column, Column | int]) -> Column:
    """Explode ``(struct, sign)`` pairs into one row each, with ``entry`` and ``sign`` columns."""
    return inline(
        array(
            *(
                struct(entry.alias("entry"), lit(sign).alias("sign"))
                for entry, sign in entries
            )
        )
    )


class JournalTable:
    """A single-writer table with one row per ``keys``. Batches must be committed with increasing IDs.

    Entries are sorted by the integer expressions in ``order``.

    Every ``snapshot_every`` batches are compacted into one directory. If the accumulated changes are at least half
    the size of the last snapshot, compaction writes a new snapshot of the current rows; otherwise it writes a
    *bundle* of just those batches. This keeps rewrite cost proportional to the incoming data. Directories older
    than the second most recent snapshot can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        snapshot_every: int = 64,
        order: Mapping[str, Column] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = keys
        self.snapshot_every = snapshot_every
        self.order = {"_issued": extract_id_number(keys[0])} if order is None else order

    def read(self, through: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of batch ``through``, with retractions applied."""
        paths = self._parts_through(through)
        key = struct(*self.keys)
        retractions_df = self._scan(paths, RETRACT_SIGN).select(
            key.alias("_key"), col("batch").alias("_until")
        )
        is_retracted = (key == col("_key")) & (col("batch") < col("_until"))
        return (
            self._scan(paths, INSERT_SIGN)
            .join(retractions_df, is_retracted, "left_anti")
            .select(*self.schema.names)
        )

    def entries(self, through: int | None = None) -> DataFrame:
        """Return the journal entries that make up the table as of ``through``, with their ``batch`` and ``sign``."""
        paths = self._parts_through(through)
        return union_by_name(
            self._scan(paths, sign) for sign in (INSERT_SIGN, RETRACT_SIGN)
        )

    def entries_near(
        self, through: int, lookup_df: DataFrame, **bounds: tuple[Column, Column]
    ) -> DataFrame:
        """Return :meth:`entries` pruned to the sort key ranges in ``lookup_df``. The result may include extra rows.

        For any expression in ``order``, ``bounds`` can give the lower and upper bound to match for each lookup row.
        """
        return self._near(self.entries(through), lookup_df, bounds)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the entries of one committed batch."""
        paths = self._parts(f"batch-{batch_id}")
        return union_by_name(
            self._scan(paths, sign) for sign in (INSERT_SIGN, RETRACT_SIGN)
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return self._is_complete(f"batch-{batch_id}")

    def is_bulk(self, batch_id: int, df: DataFrame) -> bool:
        """Return whether ``df`` is so large that a full scan of earlier batches is cheaper than a pruned lookup."""
        stored_bytes = estimate_size_bytes(
            self._scan(self._parts_through(batch_id - 1), INSERT_SIGN)
        )
        return df.count() * _BULK_BYTES_PER_ROW >= stored_bytes

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return next(self._complete("batch"), -1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> None:
        """Write ``df`` as the batch's changes, unless already committed. Rows without a ``sign`` are inserts."""
        if self.has_batch(batch_id):
            log.info("%s already has batch %d", self.path, batch_id)
            return
        folders = self._folders_through(None)
        latest_batch_id = int(folders[-1].partition("-")[2]) if folders else -1
        if batch_id <= latest_batch_id:
            raise ValueError(f"Batch {batch_id} is out of order for {self.path}.")
        if sum(folder.startswith("batch") for folder in folders) >= self.snapshot_every:
            self._gather(folders, latest_batch_id)
        self._write("batch", batch_id, df)

    def replace(
        self,
        batch_id: int,
        df: DataFrame,
        *,
        may_exist: Column | bool = True,
        stands: Column | bool = True,
    ) -> None:
        """Upsert ``df``, which must have one row per key. Keys for which ``stands`` is false are deleted.

        Set ``may_exist`` to false for keys known to be new, so that readers have fewer retractions to apply.
        """
        signs = array(
            when(lit(may_exist), RETRACT_SIGN), when(lit(stands), INSERT_SIGN)
        )
        self.commit(
            batch_id, df.withColumn("sign", explode(signs)).dropna(subset="sign")
        )

    def merge(self, batch_id: int, df: DataFrame, rank: Column) -> None:
        """Upsert each key's lowest-``rank`` row, unless the stored rank is equal or lower. ``rank`` must not be null.

        Retractions carry all values of the superseded row, so aggregates can be updated from the changes alone.
        Merging the same rows again is a no-op. For large tables, conflicts are resolved using only keys and ranks,
        and full rows are read only for the keys being updated.
        """
        incoming_df = conform_to_schema(df, self.schema)
        stored_df = self._scan(self._parts_through(batch_id - 1), INSERT_SIGN)
        if is_broadcastable(stored_df) or self.has_batch(batch_id):
            self.commit(batch_id, self._displacements(stored_df, incoming_df, rank))
            return
        if self.is_bulk(batch_id, incoming_df):
            self.commit(
                batch_id,
                self._displacements(
                    self._contested(stored_df, incoming_df), incoming_df, rank
                ),
            )
            return
        key = struct(*self.keys)
        with scratch_tables(self.spark) as materialize:
            stored_ranks_df = materialize(
                self._of_keys(stored_df, incoming_df)
                .groupBy(key.alias("_key"))
                .agg(F.min(rank).alias("_held"))
            )
            upserts_df = incoming_df.join(stored_ranks_df, key == col("_key"), "left")
            upserts_df = materialize(
                upserts_df.filter(isnull("_held") | (rank < col("_held")))
            )
            superseded_df = self._of_keys(stored_df, upserts_df.dropna(subset="_held"))
            self.commit(batch_id, self._displacements(superseded_df, upserts_df, rank))

    def totals_with(self, batch_id: int, increments_df: DataFrame) -> DataFrame:
        """Return updated totals for the keys in ``increments_df`` by adding the values stored before ``batch_id``."""
        measures = [name for name in increments_df.columns if name not in self.keys]
        return (
            union_by_name(
                [
                    self.read(batch_id - 1).select(*increments_df.columns),
                    increments_df.withColumn("_touched", lit(True)),
                ]
            )
            .groupBy(*self.keys)
            .agg(
                bool_or("_touched").alias("_touched"),
                *(sum_or_zero(name).alias(name) for name in measures),
            )
            .filter("_touched")
            .drop("_touched")
        )

    def _displacements(
        self, stored_df: DataFrame, incoming_df: DataFrame, rank: Column
    ) -> DataFrame:
        row = struct(*self.schema.names)
        is_stored = isnotnull("batch")
        resolved_df = (
            union_by_name([stored_df, incoming_df])
            .groupBy(F.hash(*self.keys), *self.keys)
            .agg(
                min_by(row, rank).alias("winner"),
                min_by(row, when(is_stored, rank)).alias("holder"),
                F.min(rank).eqNullSafe(F.min(when(is_stored, rank))).alias("held"),
            )
        )
        entries = explode_signed_entries(
            (col("winner"), INSERT_SIGN), (col("holder"), RETRACT_SIGN)
        )
        return (
            resolved_df.filter("NOT held")
            .select(entries)
            .dropna(subset="entry")
            .select("entry.*", "sign")
        )

    def _contested(self, stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        """Return stored rows that match an incoming key, plus a few false positives, shuffling only key hashes."""
        stored_df, incoming_df = (
            df.withColumn("_hash", xxhash64(*self.keys))
            for df in (stored_df, incoming_df)
        )
        in_both = bool_or(isnull("batch")) & bool_or(isnotnull("batch"))
        matched_hashes_df = (
            union_by_name([stored_df, incoming_df])
            .groupBy("_hash")
            .agg(in_both.alias("again"))
            .filter("again")
        )
        return bloom_prefilter(stored_df, matched_hashes_df, ["_hash"]).drop("_hash")

    def _near(
        self,
        stored_df: DataFrame,
        lookup_df: DataFrame,
        bounds: Mapping[str, tuple[Column, Column]],
    ) -> DataFrame:
        """Apply range pruning, except on small tables, where computing the ranges costs more than it saves."""
        if not is_broadcastable(stored_df):
            for name, sort_expr in self.order.items():
                stored_df = stored_df.filter(
                    build_range_filter(
                        name, lookup_df, *bounds.get(name, (sort_expr, sort_expr))
                    )
                )
        return stored_df

    def _of_keys(self, stored_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        return bloom_prefilter(
            self._near(stored_df, lookup_df, {}), lookup_df, self.keys
        )

    def _gather(self, folders: Sequence[str], latest_batch_id: int) -> None:
        sizes = {
            folder: size_in_bytes(self.spark, f"{self.path}/{folder}")
            for folder in folders
        }
        snapshot_bytes = sum(
            size for folder, size in sizes.items() if folder.startswith("snapshot")
        )
        if 2 * (sum(sizes.values()) - snapshot_bytes) >= snapshot_bytes:
            self._write("snapshot", latest_batch_id, self.read())
        else:
            paths = [
                path
                for folder in folders
                if folder.startswith("batch")
                for path in self._parts(folder)
            ]
            self._write(
                "bundle",
                latest_batch_id,
                union_by_name(
                    self._scan(paths, sign) for sign in (INSERT_SIGN, RETRACT_SIGN)
                ),
            )

    def _is_complete(self, folder: str) -> bool:
        return exists(self.spark, f"{self.path}/{folder}/{SUCCESS_MARKER}")

    def _complete(
        self, kind: str, after: int = -1, through: int | None = None
    ) -> Iterator[int]:
        """Yield the batch IDs of committed ``kind`` directories in the range ``(after, through]``, newest first."""
        name_parts = (
            name.partition("-") for name in list_directory(self.spark, self.path)
        )
        for batch_id in sorted(
            (int(suffix) for prefix, _, suffix in name_parts if prefix == kind),
            reverse=True,
        ):
            if (
                after < batch_id
                and (through is None or batch_id <= through)
                and self._is_complete(f"{kind}-{batch_id}")
            ):
                yield batch_id

    def _parts(self, folder: str) -> list[str]:
        return [
            f"{self.path}/{folder}/{name}"
            for name in list_directory(self.spark, f"{self.path}/{folder}")
        ]

    def _folders_through(self, through: int | None) -> list[str]:
        """List directories as of batch ``through``: the latest snapshot if any, later bundles, then later batches."""
        last_batch_id = next(self._complete("snapshot", through=through), -1)
        folders = [f"snapshot-{last_batch_id}"] if last_batch_id >= 0 else []
        for kind in ("bundle", "batch"):
            batch_ids = sorted(self._complete(kind, last_batch_id, through))
            folders += [f"{kind}-{batch_id}" for batch_id in batch_ids]
            last_batch_id = max(batch_ids, default=last_batch_id)
        return folders

    def _parts_through(self, through: int | None) -> list[str]:
        return [
            path
            for folder in self._folders_through(through)
            for path in self._parts(folder)
        ]

    def _scan(self, paths: Sequence[str], sign: int) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *build_schema(batch=BIGINT, **dict.fromkeys(self.order, BIGINT)),
            ]
        )
        partition_paths = [path for path in paths if path.endswith(f"/sign={sign}")]
        df = (
            self.spark.read.schema(schema)
            .parquet(*partition_paths)
            .withColumn("sign", lit(sign))
        )
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins against it.
        return df if partition_paths else df.limit(0)

    def _write(self, kind: str, batch_id: int, df: DataFrame) -> None:
        schema = StructType([*self.schema, *build_schema(batch=BIGINT, sign=INTEGER)])
        entries_df = conform_to_schema(
            df if kind == "bundle" else df.drop("batch"),
            schema,
            {"batch": batch_id, "sign": INSERT_SIGN},
        )
        with_sort_keys_df = entries_df.withColumns(
            {name: sort_expr.cast(BIGINT) for name, sort_expr in self.order.items()}
        )
        sorted_df = with_sort_keys_df.sortWithinPartitions("sign", *self.order)
        get_overwrite_writer(sorted_df).partitionBy("sign").parquet(
            f"{self.path}/{kind}-{batch_id}"
        )
