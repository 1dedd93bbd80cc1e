"""Pairwise model comparisons on the races both models scored."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formline.evaluation.races import DEFAULT_TOP_K
from formline.operators.joins import lookup, with_group_size
from formline.workspace import materialize

MODELS_PER_PANEL = 256


def compare_models(
    race_metrics: DataFrame, models_per_panel: int = MODELS_PER_PANEL
) -> DataFrame:
    """Compute precision, win counts and the standard error of the difference for each model pair on shared races.

    A self-join would regenerate the model pairs for every race. Instead, each race is aggregated into a sorted list of
    (model, hits), identical lists are counted, and only distinct lists are exploded. Races with many models are first
    split into hash buckets (panels) to bound list size and spread their output across tasks.
    """
    bucket_pairs = _count_panel_matchups(race_metrics, models_per_panel)
    model_pairs = (
        bucket_pairs.select("*", F.explode("home").alias("one"))
        .select("*", F.explode(F.coalesce("away", "home")).alias("other"))
        .where(F.col("away").isNotNull() | (F.col("one") < F.col("other")))
        .select(
            F.least("one", "other").alias("a"),
            F.greatest("one", "other").alias("b"),
            "races",
        )
    )
    weight = F.col("races")
    diff = F.col("a.hits") - F.col("b.hits")
    race_count = F.sum(weight)
    squared_deviation = F.sum(weight * diff * diff) - F.sum(weight * diff) * (
        F.sum(weight * diff) / race_count
    )
    variance = F.try_divide(F.greatest(squared_deviation, F.lit(0.0)), race_count - 1)
    return model_pairs.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(
        race_count.alias("races"),
        (F.sum(weight * F.col("a.hits")) / race_count / DEFAULT_TOP_K).alias(
            "precision_a"
        ),
        (F.sum(weight * F.col("b.hits")) / race_count / DEFAULT_TOP_K).alias(
            "precision_b"
        ),
        F.sum(weight * (diff > 0).cast("int")).alias("a_better"),
        F.sum(weight * (diff < 0).cast("int")).alias("b_better"),
        (F.sqrt(variance / race_count) / DEFAULT_TOP_K).alias("std_error"),
    )


def compare_with_champion(
    race_metrics: DataFrame, champion: str | None = None
) -> DataFrame:
    """Compare each challenger with ``champion`` on shared races. Defaults to the model with the most races.

    Unlike ``compare_models``, cost and output size grow linearly with the number of models.
    """
    results = materialize(race_metrics.select("race_id", "model_name", "hits"))
    default_champion = (
        results.groupBy("model_name")
        .count()
        .agg(F.min_by("model_name", F.struct(-F.col("count"), "model_name")))
    )
    is_champion = F.col("model_name") == (champion or default_champion.first()[0])
    baseline = results.where(is_champion).toDF("race_id", "champion", "champion_hits")
    paired = lookup(results.where(~is_champion), baseline, ["race_id"], "inner")
    diff = F.expr("hits - champion_hits")
    return paired.groupBy("model_name", "champion").agg(
        F.count("*").alias("races"),
        (F.avg("hits") / DEFAULT_TOP_K).alias("model_precision"),
        (F.avg("champion_hits") / DEFAULT_TOP_K).alias("champion_precision"),
        F.count_if(diff > 0).alias("model_better"),
        F.count_if(diff < 0).alias("champion_better"),
        (F.stddev_samp(diff) / F.sqrt(F.count("*")) / DEFAULT_TOP_K).alias("std_error"),
    )


def _count_panel_matchups(race_metrics: DataFrame, models_per_panel: int) -> DataFrame:
    """Count races per distinct (``home``, ``away``) bucket pair. A null ``away`` pairs ``home`` with itself."""
    results = with_group_size(
        materialize(race_metrics.select("race_id", "model_name", "hits")),
        ["race_id"],
        "models",
    )
    buckets = (
        results.withColumn("panels", F.ceil(F.col("models") / models_per_panel))
        .groupBy(
            "race_id",
            "panels",
            F.pmod(F.xxhash64("model_name"), "panels").alias("panel"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "hits"))).alias("board")
        )
    )
    bucket = F.col("panel")
    other_bucket = F.col("opponent")
    return (
        buckets.withColumn(
            "opponent", F.explode(F.sequence(F.lit(0), F.col("panels") - 1))
        )
        .groupBy(
            "race_id", F.least(bucket, other_bucket), F.greatest(bucket, other_bucket)
        )
        .agg(
            F.max(F.when(bucket <= other_bucket, F.col("board"))).alias("home"),
            F.max(F.when(bucket > other_bucket, F.col("board"))).alias("away"),
        )
        .groupBy("home", "away")
        .agg(F.count("*").alias("races"))
        .repartition(
            race_metrics.sparkSession.sparkContext.defaultParallelism,
            F.xxhash64("home", "away"),
        )
    )
