"""Data quality summaries for checking the entries before modelling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features.cleaning import QUARANTINE_REASONS, with_drop_reason
from formline.features.history import is_bad_track


def drop_counts(raw_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count kept and dropped rows by file year and reason."""
    counts = (
        with_drop_reason(raw_df, config)
        .groupBy("file_year", "reason")
        .agg(F.count("*").alias("row_count"))
    )
    year_total = F.sum("row_count").over(Window.partitionBy("file_year"))
    return counts.withColumn("year_share", F.col("row_count") / year_total)


def summarize_quarantine(
    raw_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count quarantined rows by file year, reason and invalid value, so that they can be fixed upstream."""
    reason = F.col("reason")
    invalid_value = F.when(reason == "bad_odds", F.col("odds")).when(
        reason == "bad_date", F.col("race_date")
    )
    return (
        with_drop_reason(raw_df, config)
        .where(reason.isin(*QUARANTINE_REASONS))
        .groupBy("file_year", "reason", invalid_value.alias("cell_value"))
        .agg(F.count("*").alias("row_count"), F.min("entry_id").alias("first_entry_id"))
    )


def summarize_race_fields(entries: DataFrame) -> DataFrame:
    """Count rows, distinct runners and top-three finishers per race to find missing rows, duplicates and dead heats."""
    return entries.groupBy("race_id").agg(
        F.min("race_date").alias("race_date"),
        F.count("*").alias("field_size"),
        F.count_distinct("horse_no").alias("runner_count"),
        F.count_if(F.col("finish") <= 3).alias("top3_count"),
    )


def same_day_starts(entries: DataFrame) -> DataFrame:
    """Find horses with multiple rows on one date. Two bad-track rows make a lookup of such starts by date ambiguous."""
    return (
        entries.where(F.col("horse").isNotNull())
        .groupBy("horse", "race_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("race_id").alias("race_count"),
            F.count_if(is_bad_track()).alias("bad_track_rows"),
        )
        .where(F.col("row_count") >= 2)
        .withColumn("breaks_lookup", F.col("bad_track_rows") >= 2)
    )


def split_sizes(
    entries: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize each calendar year's size and its class balance for both targets."""
    return entries.groupBy(
        F.year("race_date").alias("race_year"), config.split_name().alias("split_name")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("race_id").alias("race_count"),
        F.count_distinct("horse").alias("horse_count"),
        F.avg(FeatureConfig(target="top3").label()).alias("top3_rate"),
        F.avg(FeatureConfig(target="win").label()).alias("win_rate"),
    )
