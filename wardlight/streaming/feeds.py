"""File-based streaming sources and micro-batch query execution."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators.shape import union_by_name
from wardlight.schemas import EXTRACT_SCHEMAS
from wardlight.sources.files import get_extract_path, read_extract, write_table
from wardlight.sources.folders import (
    is_directory,
    read_text,
    size_in_bytes,
    get_file_version,
    write_text,
)

log = logging.getLogger(__name__)

# Cap each backfill batch at this fraction of the source size, so an interruption loses only part of the work.
_BATCH_SHARE = 0.4
_SPLIT_PARTS = 6
_COPIED_FROM = "_COPIED_FROM"

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# State grows with the data, so use RocksDB to keep it on executor disks instead of the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query over the extracts in ``data_dir``, checkpointed under ``folder``.

    ``every`` is the trigger interval, such as ``"10 minutes"``. If unset, the query processes all available
    data and stops.
    """

    spark: SparkSession
    data_dir: str
    folder: str
    every: str | None = None

    def feed(self, extract_name: str) -> DataFrame:
        """Read a raw extract as a stream using its declared schema.

        A directory is read in place, so a running or restarted job picks up new files. A single file is split
        first, because it would otherwise be processed as one oversized micro-batch.
        """
        path = get_extract_path(self.data_dir, extract_name)
        if not is_directory(self.spark, path):
            path = self._split(extract_name)
        reader = self.spark.readStream.schema(EXTRACT_SCHEMAS[extract_name]).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if not self.every:
            reader = reader.option(
                "maxBytesPerTrigger",
                1 + int(_BATCH_SHARE * size_in_bytes(self.spark, path)),
            )
        return reader.parquet(path, recursiveFileLookup=True)

    def start(
        self, batch_handler: Callable[..., None], *feeds: DataFrame
    ) -> StreamingQuery:
        """Start the query, calling ``batch_handler(batch_id, *dfs)`` on each micro-batch with one DataFrame per feed.

        The feeds are unioned into one stream, so they share batch IDs and resume from the same checkpoint.
        Spark cannot prune columns across ``batch_handler``, so each feed should select only the columns it needs.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(
                batch_id,
                *(
                    batch_df.filter(col("_feed") == i).select(*feed.columns)
                    for i, feed in enumerate(feeds)
                ),
            )
            log.info("Applied batch %d in %s", batch_id, self.folder)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _state_store_defaults(self.spark):
            return (
                union_by_name(
                    feed.withColumn("_feed", lit(i)) for i, feed in enumerate(feeds)
                )
                .writeStream.outputMode("update")
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .foreachBatch(process_batch)
                .start()
            )

    def _split(self, extract_name: str) -> str:
        """Write a hash-partitioned copy of a single-file extract and return its path.

        The copy is written only once, because a restarted job must see the same files. Raises ``ValueError`` if
        the source has changed since then, as its new rows would never be read.
        """
        source_path = get_extract_path(self.data_dir, extract_name)
        split_path = f"{self.folder}/feeds/{extract_name}"
        source_version = get_file_version(self.spark, source_path)
        copied_version = read_text(self.spark, f"{split_path}/{_COPIED_FROM}")
        if copied_version is None:
            df = read_extract(self.spark, self.data_dir, extract_name)
            write_table(
                df.withColumn("part", pmod(F.hash(df.columns[0]), lit(_SPLIT_PARTS))),
                split_path,
                ["part"],
            )
            write_text(self.spark, f"{split_path}/{_COPIED_FROM}", source_version)
        elif copied_version != source_version:
            raise ValueError(
                f"{source_path} has changed since this stream began. Deliver new rows as files in a folder."
            )
        return split_path


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies the session config when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
