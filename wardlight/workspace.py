"""Output and scratch directories on shared storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardlight.sources.files import write_table
from wardlight.sources.folders import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="wardlight-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/wardlight-{purpose}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new scratch directory."""
    return f"{output_dir or new_scratch_path(spark, 'output')}/{name}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a table, so downstream reads benefit from column pruning and predicate pushdown."""
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique path under the shared directory and delete it recursively on exit."""
    scratch_dir = new_scratch_path(spark, "scratch")
    try:
        yield scratch_dir
    finally:
        file_system, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
        file_system.delete(hadoop_path, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as a scratch table, valid until the context exits.

    Loops and micro-batches use these instead of checkpoints because the optimizer gets accurate size statistics
    and the files are deleted on exit.
    """
    with scratch_folder(spark) as scratch_dir:
        yield lambda df: write_table(df, f"{scratch_dir}/{uuid.uuid4().hex}")


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions in a thread pool, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
