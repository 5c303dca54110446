"""Versioned loads that publish a set of tables atomically, which overwriting files in place cannot do.

Each load writes to its own directory and becomes visible once its completion marker is written::

    <folder>/load-000001-9f3c21aa/_COMPLETE
    <folder>/load-000002-07be54d0/           in progress, or left behind by a crashed application

Readers use the latest complete load, so a running load never blocks them and a failed load is never visible.
Older loads are retained for comparisons and in-flight queries until the storage lifecycle policy removes them.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardlight.sources.folders import (
    UnfinishedLoadError,
    exists,
    resolve_hadoop_path,
    list_directory,
    write_text,
)

_COMPLETE_MARKER = "_COMPLETE"


def _list_load_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(
        (
            name
            for name in list_directory(spark, folder)
            if re.fullmatch(r"load-\d+-\w+", name)
        ),
        reverse=True,
    )


@contextmanager
def new_load(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the path for a new load, then publish the load on success or delete it if the block raises."""
    load_number = (
        max(
            (int(name.split("-")[1]) for name in _list_load_names(spark, folder)),
            default=0,
        )
        + 1
    )
    load_path = f"{folder}/load-{load_number:06}-{uuid.uuid4().hex[:8]}"
    try:
        yield load_path
    except Exception:
        file_system, path = resolve_hadoop_path(spark, load_path)
        file_system.delete(path, True)
        raise
    write_text(spark, f"{load_path}/{_COMPLETE_MARKER}", "")


def iter_complete_loads(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the paths of published loads, newest first."""
    return (
        f"{folder}/{name}"
        for name in _list_load_names(spark, folder)
        if exists(spark, f"{folder}/{name}/{_COMPLETE_MARKER}")
    )


def get_latest_load_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest published load, or ``folder`` if it is itself a published load."""
    if exists(spark, f"{folder}/{_COMPLETE_MARKER}"):
        return folder
    for load_path in iter_complete_loads(spark, folder):
        return load_path
    raise UnfinishedLoadError(f"No load into {folder} has finished yet.")


def has_loads(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` is a published load or contains any load, complete or not."""
    return exists(spark, f"{folder}/{_COMPLETE_MARKER}") or bool(
        _list_load_names(spark, folder)
    )
