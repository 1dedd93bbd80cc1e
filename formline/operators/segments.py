"""Range-partition large ordered groups into segments that can be processed in parallel.

A window runs each group in one task, which fails when a hot key, such as a placeholder name or a high-volume
forecaster, holds a third of a table. A small sample identifies the large groups and their segment boundaries. Sampling
only affects partitioning: every row is processed, and any choice of boundaries gives the same results.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formline.operators.ranking import top_k

SEGMENT_ROWS_SETTING = "spark.formline.segmentRows"
DEFAULT_SEGMENT_ROWS = 131_072

# Maximum number of segment boundaries. Beyond it, segments grow instead, which bounds the plan and broadcast sizes.
MAX_CUTS = 32_768

_SAMPLES_PER_SEGMENT = 8

# The sample is capped in independent buckets of this size, so that a large sample can be downsampled in parallel.
_SAMPLES_PER_PART = 512


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys, sort order and the segment boundaries of large groups.

    Attributes:
        keys: the grouping columns.
        order: ascending sort expressions, nulls first.
        long_groups: the key hashes of the groups that are split into segments.
        cuts: the segment boundaries, as ascending JSON-encoded positions; empty when no group is split.
    """

    keys: Sequence[str]
    order: Sequence[Column | str]
    long_groups: Sequence[int] = ()
    cuts: Sequence[str] = ()

    def position(self) -> Column:
        """Return the global sort key: a struct of the key hash (``p0``) followed by the sort expressions."""
        fields = [
            F.xxhash64(*self.keys),
            *[F.col(expr) if isinstance(expr, str) else expr for expr in self.order],
        ]
        return F.struct(
            *[field.alias(f"p{index}") for index, field in enumerate(fields)]
        )

    def is_long(self) -> Column:
        """Return a predicate matching rows whose group is split into segments."""
        keys = ", ".join(f"`{key}`" for key in self.keys)
        hashes = ", ".join(f"{key}L" for key in self.long_groups)
        return F.expr(f"xxhash64({keys}) IN ({hashes})" if hashes else "false")

    def with_segment(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the segment index: the number of boundaries at or before the row, or null if its group is not split.

        Uses a binary search with one projection per level, so that it stays within Spark's codegen.
        """
        if not self.cuts:
            return rows.withColumn(name, F.lit(None).cast("int"))
        is_long, node = self.is_long(), F.col(name)
        rows = rows.withColumns(
            {"_position": F.when(is_long, self.position()), name: F.when(is_long, 0)}
        )
        level_type = ArrayType(rows.schema["_position"].dataType)
        for power in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << power
            level = F.from_json(
                F.lit(f"[{','.join(self.cuts[stride - 1 :: 2 * stride])}]"), level_type
            )
            rows = rows.withColumn(
                name,
                2 * node
                + F.when(F.get(level, node) <= F.col("_position"), 1).otherwise(0),
            )
        return rows.drop("_position")


def plan_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    sample_by: Sequence[str] | None = None,
) -> OrderedGroups:
    """Detect the large groups in ``rows`` and compute their segment boundaries in one pass.

    The plan is also valid for any filter or aggregation of ``rows`` that keeps the key and sort columns. To sort
    descending, negate the value; for nulls last, put ``isNull()`` before the column. ``sample_by`` can name cheap
    columns that identify a row, so that the sort expressions are only evaluated for sampled rows.
    """
    unsplit_groups = OrderedGroups(keys, order)
    segment_rows = int(
        rows.sparkSession.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS))
    )
    num_buckets = math.ceil(MAX_CUTS * _SAMPLES_PER_SEGMENT / _SAMPLES_PER_PART)
    sample_df = (
        rows.select(
            unsplit_groups.position().alias("position"),
            F.xxhash64(*(sample_by or [*keys, *order])).alias("draw"),
        )
        .where(f"draw % {max(1, segment_rows // _SAMPLES_PER_SEGMENT)} = 0")
        .distinct()
        .selectExpr("*", f"pmod(xxhash64(draw), {num_buckets}) AS part")
    )
    capped_df = top_k(
        sample_df,
        ["part"],
        ["draw"],
        MAX_CUTS * _SAMPLES_PER_SEGMENT // num_buckets,
        "nth",
    ).repartition(1)
    boundaries = (
        capped_df.selectExpr(
            "position",
            "row_number() OVER (PARTITION BY position.p0 ORDER BY position) AS sample_no",
        )
        .where(f"sample_no % {_SAMPLES_PER_SEGMENT} = 0")
        .selectExpr(
            "collect_set(position.p0) AS long_groups",
            "transform(sort_array(collect_list(position)), cut -> to_json(cut)) AS cuts",
        )
        .first()
    )
    return replace(unsplit_groups, **boundaries.asDict())
