"""Spark session utilities for the corpus operators: code distribution, intermediate tables and config overrides."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.folders import resolve_hadoop_path
from wardlight.workspace import new_scratch_path, scratch_tables

Store = Callable[[DataFrame], DataFrame]

_PACKAGE_DIR = Path(__file__).parents[1]
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_FILES_PER_TASK = 32
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it even if it is not installed."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    file_system, path = resolve_hadoop_path(
        spark, f"{new_scratch_path(spark, 'code')}.zip"
    )
    stream = file_system.create(path)
    stream.write(zip_buffer.getvalue())
    stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
    _contexts_with_package.add(spark.sparkContext)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes one step of an operator as a scratch table in the shared directory.

    A step's shuffle files are cleaned up as soon as its table is written, so an operator's peak disk usage is that of
    its largest step rather than the sum of all steps. Arrow batches are also kept small within this context, because
    Python workers retain the memory allocated for their largest batch.
    """
    original_confs = {name: spark.conf.get(name) for name in _STEP_SETTINGS}
    try:
        _set_confs(spark, _STEP_SETTINGS)
        with scratch_tables(spark) as materialize:
            yield materialize
    finally:
        _set_confs(spark, original_confs)


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily set the initial number of shuffle partitions."""
    aqe_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    conf_key = (
        aqe_key if spark.conf.get(aqe_key, None) else "spark.sql.shuffle.partitions"
    )
    return _override_conf(spark, conf_key, num_partitions)


def disable_dictionary_encoding(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable Parquet dictionary encoding, since dictionaries for hash columns are built then discarded."""
    return _override_conf(spark, "parquet.enable.dictionary", "false")


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file open cost so that scans pack small files together, even with a small partition size.

    Spark adds a fixed open cost to each file's size, by default 1/32 of the maximum partition size. The cost is capped
    at that ratio.
    """
    sql_conf = spark._jsparkSession.sessionState().conf()
    open_cost = min(
        sql_conf.filesOpenCostInBytes(),
        sql_conf.filesMaxPartitionBytes() // _FILES_PER_TASK,
    )
    return _override_conf(spark, "spark.sql.files.openCostInBytes", open_cost)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    original_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if original_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, original_value)


def _set_confs(spark: SparkSession, confs: Mapping[str, str]) -> None:
    for name, value in confs.items():
        spark.conf.set(name, value)
