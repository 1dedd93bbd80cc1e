"""Helpers for directory listings and small marker files on any file system (local, HDFS or an object store)."""

import re
from collections.abc import Iterator

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def iter_child_names_descending(spark: SparkSession, folder: str) -> Iterator[str]:
    """Lazily yield the names of the direct children of ``folder`` in descending order, or nothing if it is missing."""
    # Glob results are sorted, unlike a directory listing.
    file_system, pattern = _resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder) + "/*"
    )
    children = file_system.globStatus(pattern) or ()
    return (
        children[index].getPath().getName() for index in reversed(range(len(children)))
    )


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(".unfinished")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def remove(spark: SparkSession, scratch_path: str) -> None:
    """Recursively delete a scratch folder that this application created and no longer needs."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, scratch_path: str) -> None:
    """Register a scratch folder that this application created for deletion on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    file_system.deleteOnExit(hadoop_path)


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a path returned by ``qualify_path`` to a PyArrow file system and path for use in Python tasks."""
    if qualified_path.startswith("file:"):
        return LocalFileSystem(), qualified_path.removeprefix("file:")
    return FileSystem.from_uri(qualified_path.replace("s3a://", "s3://", 1))


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` JVM objects, for which PySpark has no wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
