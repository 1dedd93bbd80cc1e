"""Top-k ranking metrics per race."""

from collections.abc import Sequence
from functools import cache, reduce
from itertools import accumulate
from math import log2
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.evaluation.curves import find_best_threshold
from formline.functions.metrics import ROW_METRICS, safe_divide
from formline.functions.text import to_category_string
from formline.operators.joins import lookup
from formline.operators.ranking import top_k

DEFAULT_TOP_K = 3

RACE_METRICS = ("precision_at_3", "recall_at_3", "hit_rate_at_3", "ndcg_at_3")
STANDARD_METRICS = ("best_threshold", *ROW_METRICS, *RACE_METRICS)

SEGMENTS = ("surface", "going", "race_class", "distance")


def pick_order(id_col: str) -> list[Column]:
    """Return sort keys for descending score, with horse number and row id as deterministic tie-breakers."""
    return [F.desc("score"), F.asc_nulls_last("horse_no"), F.asc(id_col)]


def with_top_pick(scores: DataFrame, id_col: str) -> DataFrame:
    """Add ``is_top_pick``, true for the top-ranked row of each race."""
    top_picks = top_k(scores, ["race_id"], pick_order(id_col), 1, "place").select(
        id_col, "place"
    )
    return scores.join(top_picks, id_col, "left").select(
        *scores.columns, F.col("place").isNotNull().alias("is_top_pick")
    )


def compute_race_metrics(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    k_values: Sequence[int] = (DEFAULT_TOP_K,),
    race_facts: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``hits``, ``precision``, ``recall``, ``hit`` and ``ndcg`` for each race's top ``k`` rows by ``order_by``.

    Returns one row per race for each ``k`` in ``k_values`` that does not exceed its row count. ``race_facts`` are extra
    per-race aggregates. Totals are pre-aggregated and picks limited before the join, so oversized races stay cheap.
    """
    keys = [*by, "race_id"]
    runners = df.where(F.col("race_id").isNotNull())
    totals = runners.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.sum("label").alias("positives"), *race_facts
    )
    ranks = range(1, max(k_values) + 1)
    labels = F.array(
        *[F.max(F.when(F.col("place") == rank, F.col("label"))) for rank in ranks]
    )
    picks = (
        top_k(runners, keys, order_by, len(ranks), "place")
        .groupBy(*keys)
        .agg(labels.alias("picked_labels"))
    )
    metrics = totals.join(picks, keys).select(
        "*", F.inline(F.array(*map(_metrics_at_k, k_values)))
    )
    return metrics.where(F.col("row_count") >= F.col("k")).drop("picked_labels")


def average_race_metrics(
    race_metrics: DataFrame, by: Sequence[Column | str], at: int | str = DEFAULT_TOP_K
) -> DataFrame:
    """Count races and compute the unweighted mean of each metric, named ``precision_at_3`` and so on."""
    return race_metrics.groupBy(*by).agg(
        F.count("*").alias("races"),
        F.avg("precision").alias(f"precision_at_{at}"),
        F.avg("recall").alias(f"recall_at_{at}"),
        F.avg("hit").alias(f"hit_rate_at_{at}"),
        F.avg("ndcg").alias(f"ndcg_at_{at}"),
    )


def evaluate_ranking(scored: DataFrame, by: Sequence[str], id_col: str) -> DataFrame:
    """Compute top-3 ranking metrics, averaged over races."""
    return average_race_metrics(
        compute_race_metrics(scored, by, pick_order(id_col)), by
    )


def compute_standard_metrics(
    scored: DataFrame, by: Sequence[str], id_col: str
) -> DataFrame:
    """Compute ``row_count``, ``positives``, ``races`` and ``STANDARD_METRICS``. Race metrics are null without races."""
    return (
        find_best_threshold(scored, by)
        .join(evaluate_ranking(scored, by, id_col), list(by), "left")
        .fillna(0, "races")
    )


def mean_by_segment(
    race_metrics: DataFrame, by: Sequence[str], entries: DataFrame
) -> DataFrame:
    """Average per-race metrics by surface, going, class and distance, taken from each race's first entry."""
    race_attributes = entries.groupBy("race_id").agg(
        F.min_by(F.struct(*SEGMENTS), "entry_id").alias("facts")
    )
    segments = [
        F.struct(
            F.lit(name).alias("segment_name"),
            to_category_string(F.col("facts")[name]).alias("segment_value"),
        )
        for name in SEGMENTS
    ]
    segmented = lookup(race_metrics, race_attributes, ["race_id"]).select(
        "*", F.inline(F.array(*segments))
    )
    return average_race_metrics(segmented, [*by, "segment_name", "segment_value"])


def evaluate_market_baseline(entries: DataFrame) -> DataFrame:
    """Compute yearly mean race metrics for the three runners with the lowest odds. Runners without odds rank last."""
    odds_order = [
        F.nullifzero("odds").asc_nulls_last(),
        F.asc_nulls_last("horse_no"),
        F.asc("entry_id"),
    ]
    labelled = entries.withColumn(
        "label", (F.col("finish") <= DEFAULT_TOP_K).cast("int")
    )
    race_metrics = compute_race_metrics(
        labelled,
        [],
        odds_order,
        race_facts=[F.year(F.min("race_date")).alias("race_year")],
    )
    return average_race_metrics(race_metrics, ["race_year"])


@cache
def _metrics_at_k(k: int) -> Column:
    labels = [F.col("picked_labels")[index] for index in range(k)]
    discounts = [1 / log2(rank + 1) for rank in range(1, k + 1)]
    hits = reduce(add, labels)
    dcg = reduce(
        add,
        [label * discount for label, discount in zip(labels, discounts, strict=True)],
    )
    ideal_dcg = F.lit([0.0, *accumulate(discounts)])[
        F.least(F.col("positives"), F.lit(k)).cast("int")
    ]
    return F.struct(
        F.lit(k).alias("k"),
        hits.alias("hits"),
        (hits / k).alias("precision"),
        safe_divide(hits, F.col("positives")).alias("recall"),
        (hits > 0).cast("int").alias("hit"),
        safe_divide(dcg, ideal_dcg).alias("ndcg"),
    )
