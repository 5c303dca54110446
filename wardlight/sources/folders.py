"""File and directory helpers for any Hadoop file system: local, HDFS or an object store."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
_UNFINISHED_LOAD_MARKER = "_LOAD_UNFINISHED"


class UnfinishedLoadError(Exception):
    """Raised when a directory has no completed load, so its tables may be missing or inconsistent."""


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isDirectory(path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and directory names in ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under ``folder``."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


def get_file_version(spark: SparkSession, file_path: str) -> str:
    """Return a version string built from the file's size and modification time, to detect when it is replaced."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    status = file_system.getFileStatus(path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    with closing(file_system.create(path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str | None:
    """Return the contents of a small text file, or ``None`` if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, file_path)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


@contextmanager
def loading(spark: SparkSession, folder: str) -> Iterator[None]:
    """Keep an in-progress marker in ``folder`` while the block overwrites several tables, which is not atomic.

    If the block raises or the application crashes, the marker remains until a later load completes.
    """
    file_system, marker = resolve_hadoop_path(
        spark, f"{folder}/{_UNFINISHED_LOAD_MARKER}"
    )
    file_system.create(marker, True).close()
    yield
    file_system.delete(marker, False)


def require_finished_load(spark: SparkSession, folder: str) -> None:
    """Raise ``UnfinishedLoadError`` if ``folder`` contains the in-progress marker written by :func:`loading`."""
    if exists(spark, f"{folder}/{_UNFINISHED_LOAD_MARKER}"):
        raise UnfinishedLoadError(
            f"A load into {folder} is running or was stopped. Let it finish, or run it again."
        )
