"""Many-to-one joins, in which each left row matches at most one right row."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.operators.checks import require_unique
from formline.operators.layout import pushdown_barrier
from formline.operators.running import running_last, with_running_aggregates
from formline.operators.segments import plan_ordered_groups

# Maximum Bloom filter size, in 64-bit words. Each key sets three bits of one word.
_FILTER_WORDS = 1 << 20


def lookup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    check_unique: bool = False
) -> DataFrame:
    """Join to a lookup table with one row per join key. Null keys never match.

    Adaptive query execution (AQE) broadcasts ``right`` if it is small and otherwise splits skewed left partitions.

    Args:
        how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
        check_unique: fail on duplicate keys instead of fanning out left rows. Costs an extra pass over ``right``.
    """
    right = right.dropna(subset=list(keys))
    if check_unique:
        require_unique(right, keys, "lookup table")
    value_columns = [name for name in right.columns if name not in keys]
    joined_df = left.join(prepare_skew_join(right, keys), list(keys), how)
    return joined_df.select(
        *left.columns, *(value_columns if how in ("left", "inner") else ())
    )


def prepare_skew_join(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepare one side of a join for AQE skew handling, returning the same rows with the key columns first.

    AQE can only split skewed partitions when both sides come directly from a shuffle, which is not the case for rows
    just grouped or joined by ``keys``. Recomputing the key columns forces that shuffle.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.select(
        pushdown_barrier(**{name: F.col(name) for name in keys}), *value_columns
    )


def semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows that match ``keys_df``, using all of its columns as the join key."""
    return lookup(rows, keys_df.distinct(), keys_df.columns, "left_semi")


def bloom_semi_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Run ``semi_join``, dropping most unmatched rows with a Bloom filter pre-shuffle. Reads ``keys_df`` twice."""
    return semi_join(_split_by_bloom_filter(rows, keys_df, keys_df.columns)[0], keys_df)


def bloom_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup``, shuffling only rows that pass a Bloom filter. Reads both sides more than once."""
    candidates_df, unmatched_df = _split_by_bloom_filter(left, right, keys)
    return lookup(candidates_df, right, keys).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def with_group_size(
    rows: DataFrame, keys: Sequence[str], name: str, source_df: DataFrame | None = None
) -> DataFrame:
    """Add the row count for each key, computed from ``source_df`` if given and otherwise from ``rows``."""
    sizes_df = (
        (rows if source_df is None else source_df)
        .groupBy(*keys)
        .agg(F.count("*").alias(name))
    )
    return lookup(rows, sizes_df, keys)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    points: tuple[str, str],
    row_ids: tuple[str, str] | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before it. Unmatched rows get nulls.

    The two sides are unioned and the right rows are forward-filled, which avoids a many-to-many join. Null keys
    never match.

    Args:
        points: the left and right columns to compare, such as timestamps.
        row_ids: numeric left and right id columns, required to break ties in ``points``. The highest right id is used.
    """
    left_id, right_id = map(F.col, row_ids) if row_ids else (F.lit(0), F.lit(0))
    tagged_left_df = left.withColumns(
        {"_point": F.col(points[0]), "_is_left": F.lit(True), "_row_id": left_id}
    )
    tagged_right_df = right.dropna(subset=[*keys, points[1]]).select(
        *keys,
        F.col(points[1]).alias("_point"),
        F.lit(False).alias("_is_left"),
        right_id.alias("_row_id"),
        F.struct(*[name for name in right.columns if name not in keys]).alias("_right"),
    )
    union_df = tagged_left_df.unionByName(tagged_right_df, allowMissingColumns=True)
    groups = plan_ordered_groups(union_df, keys, ["_point", "_is_left", "_row_id"])
    matched_df = with_running_aggregates(
        union_df, groups, _match=running_last(F.col("_right"))
    )
    return matched_df.where("_is_left").select(*left.columns, "_match.*")


def _split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``build_df``.

    The broadcast filter has a bounded size, so its false positive rate grows with the number of keys.
    """
    # Cast to the key types of rows, because equal numbers of different types hash differently.
    word, mask = _bloom_word_and_mask(
        [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_df = build_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    word, mask = _bloom_word_and_mask(keys)
    joined_df = rows.join(F.broadcast(bloom_df), word == F.col("_word"), "left")
    may_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.where(may_match).drop(*bloom_df.columns), joined_df.where(
        ~may_match
    ).drop(*bloom_df.columns)


def _bloom_word_and_mask(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    digest = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bits = [
        F.call_function("shiftleft", one, F.shiftright(digest, offset).bitwiseAND(63))
        for offset in (40, 46, 52)
    ]
    return F.pmod(digest, F.lit(_FILTER_WORDS)), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
