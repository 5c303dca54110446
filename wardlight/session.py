"""Spark session setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from wardlight.sources.folders import exists, size_in_bytes

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Parquet expands about 5x in memory, so each task sorts roughly 1 GB. Above the partition cap, tracking more
# partitions costs more than letting tasks spill.
_BYTES_PER_PARTITION = 256 << 20
_MAX_PARTITIONS = 50_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark records only average block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "wardlight", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, data_dir: str) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None and exists(
        spark, data_dir
    ):
        num_partitions = min(
            size_in_bytes(spark, data_dir) // _BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )
