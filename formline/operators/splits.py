"""Assign rows to holdout splits and cross-validation folds, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.running import Span, running_sum, with_running_aggregates
from formline.operators.segments import plan_ordered_groups

DEFAULT_SEED = 42

_HASH_BUCKETS = 1 << 30


def seeded_hash(seed: int, *id_columns: Column | str) -> Column:
    """Hash ``id_columns`` to a pseudorandom bigint that is deterministic across task retries."""
    return F.xxhash64(F.lit(seed), *id_columns)


def assign_holdout_split(
    row_id: str, validation_fraction: float = 0.2, seed: int = DEFAULT_SEED
) -> Column:
    """Label a pseudorandom fraction of the rows ``valid`` and the rest ``fit``."""
    random_value = (
        F.pmod(seeded_hash(seed, row_id), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS
    )
    return F.when(random_value < validation_fraction, "valid").otherwise("fit")


def with_stratified_folds(
    df: DataFrame, strata: Sequence[str], order: Sequence[Column | str], num_folds: int
) -> DataFrame:
    """Add a ``fold`` column that splits each stratum by ``order`` into near-equal contiguous folds, largest first.

    Equivalent to ``ntile``, but does not process a whole stratum in a single task.
    """
    counted_df = with_running_aggregates(
        df,
        plan_ordered_groups(df, strata, order),
        _before=running_sum(F.lit(1)),
        _size=running_sum(F.lit(1), Span.WHOLE),
    )
    fold = F.lit(1)
    for fold_no in range(1, num_folds):
        fold_end = fold_no * F.expr(f"_size div {num_folds}") + F.least(
            F.lit(fold_no), F.col("_size") % num_folds
        )
        fold += (F.col("_before") >= fold_end).cast("int")
    return counted_df.withColumn("fold", fold).drop("_before", "_size")
