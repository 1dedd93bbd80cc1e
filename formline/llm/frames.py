"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.checks import require_columns


class PassthroughColumns(NamedTuple):
    """Temporary aliases that prevent name collisions between the caller's columns and an operator's own.

    Attributes:
        hidden: expressions that apply the aliases; select these first.
        names: the temporary column names.
        restored: expressions that restore the original names; select these last.
    """

    hidden: list[Column]
    names: list[str]
    restored: list[Column]


def alias_passthrough_columns(
    df: DataFrame, exclude: Collection[str] = ()
) -> PassthroughColumns:
    """Alias all columns except those in ``exclude``, the lowercase names of the columns that the operator replaces."""
    original_names = [name for name in df.columns if name.lower() not in exclude]
    aliases = [f"_carried_{index}" for index in range(len(original_names))]
    pairs = list(zip(original_names, aliases, strict=True))
    return PassthroughColumns(
        [
            F.col(f"`{original.replace('`', '``')}`").alias(alias)
            for original, alias in pairs
        ],
        aliases,
        [F.col(alias).alias(original) for original, alias in pairs],
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_ids_and_texts(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, the full sanitized text and ``extra_columns``."""
    require_columns(documents, ["doc_id", "text"], "documents")
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitized_text(), *extra_columns
    )


def order_deterministically(documents: DataFrame) -> DataFrame:
    """Select ids and texts, sorted within partitions so that blocks are identical across passes and task retries."""
    return select_ids_and_texts(documents).sortWithinPartitions("doc_id", "text")


def total_text_bytes(documents: DataFrame) -> int:
    """Compute the total size of the ``text`` column in bytes, in a single pass."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
