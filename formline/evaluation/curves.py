"""Metrics across all thresholds: precision-recall and ROC points, best F1 and areas under the curves.

Rows are first counted per distinct score. Cumulative sums are then computed in segments by descending score, so no
model is processed by a single task, whether it has one distinct score or billions.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.metrics import (
    ROW_METRICS,
    f1_score,
    safe_divide,
    row_metrics,
    negative_log_likelihood,
)
from formline.operators.joins import semi_join
from formline.operators.ranking import get_latest_records
from formline.operators.running import Span, running_sum, with_running_aggregates
from formline.operators.segments import OrderedGroups, plan_ordered_groups
from formline.workspace import materialize

_HISTOGRAM_BINS = 4096


@cache
def label_counts() -> list[Column]:
    """Return aggregate expressions that count ``positives`` and ``negatives``."""
    return [
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if(F.col("label") == 0).alias("negatives"),
    ]


def count_labels_by_score(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per distinct score."""
    return scored.groupBy(*by, "score").agg(*label_counts())


def compute_threshold_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute label counts, confusion counts and row metrics using each distinct score as an inclusive threshold."""
    per_row_counts = scored.withColumns(
        {"positives": F.col("label"), "negatives": 1 - F.col("label")}
    )
    return _with_cumulative_metrics(
        count_labels_by_score(scored, by),
        _order_by_score_desc(scored, by),
        per_row_counts,
    )


def compute_curve_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the precision-recall and ROC curves, with one point per distinct score."""
    false_positive_rate = safe_divide(F.col("fp"), F.col("fp") + F.col("tn")).alias(
        "false_positive_rate"
    )
    threshold = F.col("score").alias("threshold")
    return compute_threshold_metrics(scored, by).select(
        *by, threshold, "tp", "fp", "precision", "recall", false_positive_rate
    )


def find_best_threshold(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the threshold that maximizes F1 (the lowest on ties), with ``row_count`` and its row metrics.

    If any group has high-cardinality scores, candidates are pruned with a histogram before sorting.
    """
    groups = _order_by_score_desc(scored, by)
    if groups.cuts:
        return near_best_cut(scored, by, tolerance=0.0)
    return _select_best_f1(
        _with_cumulative_metrics(count_labels_by_score(scored, by), groups), by
    )


def near_best_cut(
    scored: DataFrame, by: Sequence[str], tolerance: float = 0.002
) -> DataFrame:
    """Approximate ``find_best_threshold``, mostly from a histogram. The true F1 is within ``tolerance`` of the best."""
    counts = _pruned_score_counts(scored, by, tolerance)
    return _select_best_f1(
        _with_cumulative_metrics(counts, _order_by_score_desc(counts, by)), by
    )


def compute_threshold_free_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ROC AUC (ties count as half), average precision and log loss. Undefined metrics are null."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    row_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(negatives * (F.col("tp") - positives / 2))
    loss = F.sum(
        positives * negative_log_likelihood(score)
        + negatives * negative_log_likelihood(1 - score)
    )
    return (
        compute_threshold_metrics(scored, by)
        .groupBy(*by)
        .agg(
            row_count.alias("row_count"),
            F.try_divide(
                concordant_pairs, F.sum(positives).cast("double") * F.sum(negatives)
            ).alias("roc_auc"),
            F.try_divide(F.sum(positives * F.col("precision")), F.sum(positives)).alias(
                "average_precision"
            ),
            (loss / row_count).alias("log_loss"),
        )
    )


def _pruned_score_counts(
    scored: DataFrame, by: Sequence[str], tolerance: float
) -> DataFrame:
    """Count labels by score, collapsing each pruned histogram bin into one row at its lowest score.

    F1 within a bin is bounded above by including all its positives and none of its negatives. A bin is expanded only if
    that bound reaches the best bin-boundary F1 plus ``tolerance``. Expanding a bin with a single score or a single
    label cannot improve F1.
    """
    binned = scored.withColumn("bin_no", F.floor(F.col("score") * _HISTOGRAM_BINS))
    histogram = binned.groupBy(*by, "bin_no").agg(
        F.min("score").alias("score"),
        F.max("score").alias("highest_score"),
        *label_counts(),
    )
    group_window = Window.partitionBy(*by)
    cumulative_window = group_window.orderBy(F.desc("bin_no"))
    tp = F.sum("positives").over(cumulative_window)
    fp = F.sum("negatives").over(cumulative_window)
    fn = F.sum("positives").over(group_window) - tp
    bounds = histogram.withColumns(
        {"f1": f1_score(tp, fp, fn), "limit": f1_score(tp, fp - F.col("negatives"), fn)}
    )
    is_mixed = (F.col("score") < F.col("highest_score")) & (
        F.least("positives", "negatives") > 0
    )
    may_contain_best = F.col("limit") >= F.max("f1").over(group_window) + tolerance
    bins = materialize(bounds.withColumn("is_open", is_mixed & may_contain_best))

    pruned_bins = bins.where(~F.col("is_open")).select(
        *by, "score", "positives", "negatives"
    )
    candidate_bins = bins.where("is_open").select(*by, "bin_no")
    if candidate_bins.isEmpty():
        return pruned_bins
    return materialize(
        pruned_bins.unionByName(
            count_labels_by_score(semi_join(binned, candidate_bins), by)
        )
    )


def _order_by_score_desc(df: DataFrame, by: Sequence[str]) -> OrderedGroups:
    return plan_ordered_groups(df, by, [-F.col("score")])


def _with_cumulative_metrics(
    counts: DataFrame, groups: OrderedGroups, detail_df: DataFrame | None = None
) -> DataFrame:
    totals = with_running_aggregates(
        counts,
        groups,
        detail_df,
        tp=running_sum(F.col("positives"), Span.SO_FAR),
        fp=running_sum(F.col("negatives"), Span.SO_FAR),
        all_positives=running_sum(F.col("positives"), Span.WHOLE),
        all_negatives=running_sum(F.col("negatives"), Span.WHOLE),
    )
    return totals.selectExpr(
        "*", "all_positives - tp AS fn", "all_negatives - fp AS tn"
    ).withColumns(row_metrics())


def _select_best_f1(threshold_metrics: DataFrame, by: Sequence[str]) -> DataFrame:
    candidates = threshold_metrics.select(
        *by,
        (F.col("all_positives") + F.col("all_negatives")).alias("row_count"),
        F.col("all_positives").alias("positives"),
        F.col("score").alias("best_threshold"),
        *ROW_METRICS,
    )
    return get_latest_records(candidates, by, ["f1_score", -F.col("best_threshold")])
