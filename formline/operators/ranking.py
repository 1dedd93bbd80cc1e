"""Top-k and latest-record selection per group. Rows are reduced map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans the row number filter as a window group limit, so each task shuffles at most ``k`` rows per group.
    """
    ranked_df = df.withColumn(
        rank_column, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.where(F.col(rank_column) <= k)


def get_latest_records(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *aggregates: Column
) -> DataFrame:
    """Return the latest record per key according to ``order``, plus any ``aggregates``. Supports streaming input."""
    values = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(values, F.struct(*order)).alias("_latest"), *aggregates
    )
    return latest_df.select(
        *["_latest.*" if name == "_latest" else name for name in latest_df.columns]
    )
