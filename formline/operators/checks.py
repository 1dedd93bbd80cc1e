"""Input validation checks that fail fast with actionable error messages."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InputError(ValueError):
    """Raised when a job's input is missing columns or rows, or violates a key constraint."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``InputError`` listing any required columns missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise InputError(f"missing columns in {dataset_name}: {', '.join(missing)}")


def require_non_empty(df: DataFrame, message: str) -> None:
    """Raise ``InputError`` with ``message`` if ``df`` is empty."""
    if df.isEmpty():
        raise InputError(message)


def require_unique(df: DataFrame, keys: Sequence[str], dataset_name: str) -> None:
    """Raise ``InputError`` with an example key if ``df`` contains duplicate keys."""
    duplicate = (
        df.groupBy(*keys).count().where(F.col("count") > 1).select(*keys).first()
    )
    if duplicate is not None:
        raise InputError(f"repeated key in {dataset_name}: {duplicate.asDict()}")


def get_existing_columns(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """Return the names in ``columns`` that exist in ``df``."""
    existing = set(df.columns)
    return [name for name in columns if name in existing]
