"""Versioned output folders with atomic commits.

Jobs never overwrite earlier output. Each writes to a new numbered folder and adds a completion marker last, so readers
see the previous version until the commit and ignore partial output from interrupted jobs. An output folder supports
only one writer at a time. Cleanup of superseded versions is left to the owner's retention policy.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from formline.sources import files
from formline.workspace import write_and_read

_COMPLETION_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(r"v([0-9]{8})")


class Version(NamedTuple):
    """The path of a complete version and the metadata recorded by its writer."""

    path: str
    notes: dict


@contextmanager
def new_version(spark: SparkSession, folder: str, **notes: object) -> Iterator[str]:
    """Yield the path of the next version, and mark it complete if the block exits without an exception."""
    path = _version_path(
        folder, next(_iter_version_numbers_descending(spark, folder), 0) + 1
    )
    yield path
    files.write_text(spark, f"{path}/{_COMPLETION_MARKER}", json.dumps(notes))


def publish(df: DataFrame, folder: str, name: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new version containing the single table ``name``, and return the stored table."""
    with new_version(df.sparkSession, folder) as path:
        return write_and_read(df, f"{path}/{name}", *partition_by)


def iter_complete_versions(spark: SparkSession, folder: str) -> Iterator[Version]:
    """Yield the complete versions, newest first."""
    for version_number in _iter_version_numbers_descending(spark, folder):
        path = _version_path(folder, version_number)
        if files.exists(spark, f"{path}/{_COMPLETION_MARKER}"):
            yield read_version(spark, path)


def read_version(spark: SparkSession, path: str) -> Version:
    """Load the metadata of the complete version at ``path``."""
    return Version(
        path, json.loads(files.read_text(spark, f"{path}/{_COMPLETION_MARKER}"))
    )


def has_version(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a complete version."""
    return next(iter_complete_versions(spark, folder), None) is not None


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest complete version."""
    for version in iter_complete_versions(spark, folder):
        return version.path
    raise FileNotFoundError(f"no complete output in {folder}")


def _iter_version_numbers_descending(spark: SparkSession, folder: str) -> Iterator[int]:
    matches = map(
        _VERSION_PATTERN.fullmatch, files.iter_child_names_descending(spark, folder)
    )
    return (int(match[1]) for match in matches if match)


def _version_path(folder: str, version_number: int) -> str:
    return f"{folder}/v{version_number:08d}"
