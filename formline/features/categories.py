"""Lookup tables, target encoding and ordinal encoding for categorical features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.features.matrix import CATEGORICAL_FEATURES, NUMERIC_FEATURES, split
from formline.functions.literals import json_literal
from formline.operators.joins import lookup
from formline.operators.running import running_sum, with_running_aggregates
from formline.operators.segments import plan_ordered_groups
from formline.workspace import materialize

DICTIONARY_BYTES_SETTING = "spark.formline.broadcastDictionaryBytes"
DEFAULT_DICTIONARY_BYTES = 64 << 20

# Conservative estimate of the hash table overhead per entry, excluding its text.
_ENTRY_BYTES = 128

# Up to this size (about 30 short categories), a map literal lookup is faster than a join.
_MAX_LITERAL_BYTES = 4096

# Number of consecutive entry ids per bitmap in ``ordered_target_encode``: one for each bit of a bigint.
_BITMAP_WIDTH = 64

# A bitmap's training row count and positive count are packed into one integer, with this many low bits for positives.
_COUNT_BITS = 8

# Features that need a pass over each horse's history. Their bitmaps are built separately so the others skip that pass.
_HISTORY_FEATURES = ("interval_category", "has_bad_track_exp", "last_class")


@dataclass(frozen=True)
class Dictionary:
    """A materialized (``feature``, ``category``, ``value``) table with a size-based lookup strategy per feature.

    Attributes:
        constants: map literals for low-cardinality features, inlined in the query plan.
        broadcast_features: other features whose combined measured size fits the broadcast budget.
    """

    table: DataFrame
    constants: Mapping[str, Column]
    broadcast_features: Sequence[str]

    @classmethod
    def measured(cls, table: DataFrame) -> "Dictionary":
        """Build a dictionary by measuring each feature's size and filling the broadcast budget smallest first."""
        budget = int(
            table.sparkSession.conf.get(
                DICTIONARY_BYTES_SETTING, str(DEFAULT_DICTIONARY_BYTES)
            )
        )
        size = F.sum(F.zeroifnull(F.octet_length("category")) + _ENTRY_BYTES).alias(
            "size"
        )
        sizes = sorted(
            table.groupBy("feature").agg(size).collect(), key=lambda row: row.size
        )
        cumulative_sizes = accumulate(row.size for row in sizes)
        within_budget = [
            row
            for row, total in zip(sizes, cumulative_sizes, strict=True)
            if total <= budget
        ]

        inline_maps = {
            row.feature: {} for row in within_budget if row.size <= _MAX_LITERAL_BYTES
        }
        for entry in table.where(F.col("feature").isin(*inline_maps)).collect():
            inline_maps[entry.feature][entry.category] = entry.value
        map_type = f"map<string, {dict(table.dtypes)['value']}>"
        constants = {
            feature: json_literal(entries, map_type)
            for feature, entries in inline_maps.items()
        }
        return cls(
            table,
            constants,
            [row.feature for row in within_budget if row.feature not in inline_maps],
        )

    def attach(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Add ``FEATURE_value`` for each feature; null for categories missing from the dictionary.

        Features that exceed the broadcast budget use a skew-aware shuffle join that splits hot keys.
        """
        for name in features:
            if name not in self.constants:
                lookup_df = (
                    self.table.where(F.col("feature") == name)
                    .select("category", "value")
                    .toDF(name, f"{name}_value")
                )
                df = lookup(
                    df,
                    (
                        F.broadcast(lookup_df)
                        if name in self.broadcast_features
                        else lookup_df
                    ),
                    [name],
                )
        values = {
            name: F.try_element_at(self.constants[name], name)
            for name in features
            if name in self.constants
        }
        return df.withColumns(
            {f"{name}_value": value for name, value in values.items()}
        )


def unpivot_categories(
    df: DataFrame,
    id_cols: Sequence[str],
    features: Sequence[str] = CATEGORICAL_FEATURES,
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``feature``, ``category`` and the ``id_cols`` columns."""
    return df.select(*id_cols, _explode_categories(*features))


def build_category_index(
    matrix: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Index each feature's categories from 0 in lexicographic order, and count their training and test rows."""
    counts = materialize(
        unpivot_categories(matrix, ["split_name"], features)
        .groupBy("feature", "category")
        .agg(
            *[
                F.count_if(F.col("split_name") == name).alias(f"{name}_rows")
                for name in ("train", "test")
            ]
        )
    )
    indexed = with_running_aggregates(
        counts,
        plan_ordered_groups(counts, ["feature"], ["category"]),
        code=running_sum(F.lit(1)),
    )
    code = F.col("code").cast("int").alias("category_code")
    return indexed.select("feature", "category", code, "train_rows", "test_rows")


def missing_value_sentinels(features: Sequence[str]) -> Column:
    """Return an aggregate of null sentinels, each below its feature's minimum so one tree split can isolate it."""
    return F.struct(
        *[
            F.coalesce(F.min(name).cast("double") - 1, F.lit(-1.0)).alias(name)
            for name in features
        ]
    )


def encode_matrix(matrix: DataFrame, index: DataFrame) -> DataFrame:
    """Encode categories using a materialized ``index`` and impute numeric nulls with sentinel values."""
    sentinels = (
        split(matrix, "train")
        .agg(missing_value_sentinels(NUMERIC_FEATURES))
        .first()[0]
        .asDict()
    )
    codes = Dictionary.measured(
        index.select("feature", "category", F.col("category_code").alias("value"))
    )
    return codes.attach(matrix, CATEGORICAL_FEATURES).select(
        "entry_id",
        "split_name",
        "label",
        *[
            F.coalesce(F.col(name).cast("double"), F.lit(sentinel)).alias(name)
            for name, sentinel in sentinels.items()
        ],
        *[F.col(f"{name}_value").alias(name) for name in CATEGORICAL_FEATURES],
    )


def yearly_label_rates(
    matrix: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Compute each category's mean label per calendar year and its lift over that year's overall mean."""
    unpivoted = unpivot_categories(
        matrix.withColumn("race_year", F.year("race_date")),
        ["race_year", "label"],
        features,
    )
    counts = materialize(
        unpivoted.groupBy("feature", "category", "race_year").agg(
            F.count("*").alias("row_count"), F.sum("label").alias("positives")
        )
    )
    yearly_rates = counts.groupBy("race_year").agg(
        (F.sum("positives") / F.sum("row_count")).alias("year_rate")
    )
    rate = F.col("positives") / F.col("row_count")
    return lookup(counts, yearly_rates, ["race_year"]).select(
        "feature",
        "category",
        "race_year",
        "row_count",
        rate.alias("top3_rate"),
        F.try_divide(rate, "year_rate").alias("lift"),
    )


def ordered_target_encode(
    matrix: DataFrame,
    features: Sequence[str] = CATEGORICAL_FEATURES,
    prior: float = 0.5,
) -> DataFrame:
    """Compute ``FEATURE_rate``: the category's mean label in earlier training races, smoothed with ``prior``.

    The prior has a weight of one row. Runners that share a race and category are grouped into bitmaps. Each bitmap
    emits two events within its category: one reads the running totals, and one adds its own labels. All reads for a
    race sort before its updates, which prevents target leakage between runners in the same race.
    """
    is_update = F.col("adds")
    counts = F.col("counts")
    bitmap = F.col("members")
    history_indices = [
        i for i, name in enumerate(features) if name in _HISTORY_FEATURES
    ]
    other_indices = [i for i in range(len(features)) if i not in history_indices]
    parts = [
        _build_entry_bitmaps(matrix, features, indices)
        for indices in (history_indices, other_indices)
        if indices
    ]
    bitmaps = materialize(reduce(DataFrame.unionByName, parts))
    events = bitmaps.withColumn("adds", F.explode(F.lit([False, True]))).where(
        ~is_update | (counts > 0)
    )
    totals = with_running_aggregates(
        events,
        plan_ordered_groups(
            events,
            ["category", "feature_no"],
            ["race_date", "race_id", "adds", "first_id"],
        ),
        rows_before=running_sum(F.when(is_update, F.shiftright(counts, _COUNT_BITS))),
        positives_before=running_sum(F.when(is_update, counts % (1 << _COUNT_BITS))),
    )
    rate = (F.col("positives_before") + prior) / (F.col("rows_before") + 1)
    rates = [
        F.max(F.when(F.col("feature_no") == feature_no, F.col("rate"))).alias(
            f"{name}_rate"
        )
        for feature_no, name in enumerate(features)
    ]
    lowest_bit = (
        F.coalesce(
            F.bit_count(bitmap.bitwiseXOR(F.try_subtract(bitmap, F.lit(1)))),
            F.lit(_BITMAP_WIDTH),
        )
        - 1
    )
    highest_bit = F.octet_length(F.bin(bitmap)) - 1
    return (
        totals.where(~is_update)
        .select("feature_no", "first_id", "members", rate.alias("rate"))
        .repartition("first_id")
        .withColumn("offset", F.explode(F.sequence(lowest_bit, highest_bit)))
        .where(F.getbit("members", "offset") == 1)
        .groupBy("first_id", (F.col("first_id") + F.col("offset")).alias("entry_id"))
        .agg(*rates)
        .drop("first_id")
    )


def _build_entry_bitmaps(
    matrix: DataFrame, features: Sequence[str], feature_indices: Sequence[int]
) -> DataFrame:
    """Build one entry bitmap per id range, race and category for the features at ``feature_indices``.

    Bit n of ``members`` represents entry ``first_id + n``. Partitions are sorted by category to improve compression.
    """
    structs = [
        F.struct(F.lit(i).alias("feature_no"), F.col(features[i]).alias("category"))
        for i in feature_indices
    ]
    counts = F.shiftleft(F.count("train_label"), _COUNT_BITS) + F.zeroifnull(
        F.sum("train_label")
    )
    offset = F.pmod("entry_id", F.lit(_BITMAP_WIDTH)).cast("int")
    entries = matrix.select(
        (F.col("entry_id") - offset).alias("first_id"),
        *dict.fromkeys(
            ["race_date", "race_id", *[features[i] for i in feature_indices]]
        ),
        F.when(F.col("split_name") == "train", F.col("label")).alias("train_label"),
        offset.alias("offset"),
    )
    return (
        entries.repartition("first_id")
        .select("*", F.inline(F.array(*structs)))
        .groupBy("feature_no", "category", "race_date", "race_id", "first_id")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, offset)")).alias("members"),
            counts.alias("counts"),
        )
        .sortWithinPartitions("category", "feature_no", "race_date", "race_id")
    )


@cache
def _explode_categories(*features: str) -> Column:
    category_map = F.map_from_arrays(F.lit(list(features)), F.array(*features)).cast(
        "map<string, string>"
    )
    return F.explode(category_map).alias("feature", "category")
