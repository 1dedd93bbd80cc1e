"""Feature jobs that transform raw entries into clean entries, training and test tables, or the model matrix."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features import history, matrix
from formline.features.cleaning import (
    QUARANTINE_REASONS,
    KEPT,
    REQUIRED_COLUMNS,
    clean_entries,
    classify_raw_rows,
    with_drop_reason,
)
from formline.operators.checks import InputError, require_columns, require_non_empty
from formline.plans.loading import load_files
from formline.plans.reporting import RunReport
from formline.sources.entry_files import RECORD_ID
from formline.sources.versions import iter_complete_versions, new_version
from formline.workspace import materialize, run_parallel_jobs, write_and_read


def materialize_clean_entries(
    raw_df: DataFrame, config: FeatureConfig, report: RunReport
) -> tuple[DataFrame, DataFrame]:
    """Return the clean entries and quarantined rows, materialized in one pass that also counts them for ``report``."""
    classified_df = materialize(
        report.observe(
            classify_raw_rows(_filter_years(raw_df, config), config),
            **_line_count_metrics(),
        )
    )
    return classified_df.where(F.col("reason") == KEPT).select(
        "clean.*"
    ), classified_df.where(_is_damaged()).select("raw.*", "reason")


def write_clean_entries(
    raw_df: DataFrame, output: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the clean ``entries``, partitioned by file year, and write malformed rows to ``quarantine``."""
    report = RunReport(raw_df.sparkSession)
    quarantine_df = report.observe(
        with_drop_reason(_filter_years(raw_df, config), config), **_line_count_metrics()
    ).where(_is_damaged())
    return _write_with_quarantine(
        clean_entries(raw_df, config),
        "entries",
        "file_year",
        quarantine_df,
        output,
        report,
    )


def write_feature_sets(
    raw_df: DataFrame,
    output: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    row_id: Sequence[str] = history.ENTRY_ID,
) -> DataFrame:
    """Write ``feature_sets``, partitioned into training and test splits, and the ``quarantine`` table.

    ``raw_df`` may come from any source. ``row_id`` names the columns that identify its rows in load order.
    """
    report = RunReport(raw_df.sparkSession)
    split_counts = {
        f"{name}_rows": F.count_if(F.col("split_name") == name)
        for name in ("train", "test")
    }
    entries_df, quarantine_df = materialize_clean_entries(raw_df, config, report)
    features_df = report.observe(
        matrix.feature_sets(entries_df, config, row_id), **split_counts
    )
    return _write_with_quarantine(
        features_df, "feature_sets", "split_name", quarantine_df, output, report
    )


def build_feature_sets_from_files(
    files_df: DataFrame, output: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Load raw entry files into ``loaded`` and write the combined feature sets for all feeds to ``features``."""
    raw_df = load_files(files_df, config.years, f"{output}/loaded")
    require_non_empty(
        raw_df,
        f"no entries were loaded: no readable file for {config.start_year} to {config.end_year - 1}",
    )
    return write_feature_sets(raw_df, f"{output}/features", config, RECORD_ID)


def write_model_matrix(
    raw_df: DataFrame,
    output: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    features: Sequence[str] = matrix.MODEL_FEATURES,
) -> DataFrame:
    """Write the typed ``matrix``, partitioned by split. The stored table also includes ``AUXILIARY_COLUMNS``."""
    auxiliary_columns = [
        name for name in matrix.AUXILIARY_COLUMNS if name not in features
    ]
    matrix_df = matrix.model_matrix(
        materialize(clean_entries(raw_df, config)),
        config,
        [*features, *auxiliary_columns],
    )
    with new_version(raw_df.sparkSession, output, config=asdict(config)) as path:
        return write_and_read(matrix_df, f"{path}/matrix", "split_name").drop(
            *auxiliary_columns
        )


def read_model_matrix(
    spark: SparkSession, output: str
) -> tuple[DataFrame, FeatureConfig]:
    """Read the model matrix and the config it was built with from a job's output directory."""
    version = next(iter_complete_versions(spark, output), None)
    if version is None or "config" not in version.notes:
        raise InputError(f"there is no model matrix in {output}")
    return spark.read.parquet(f"{version.path}/matrix"), FeatureConfig(
        **version.notes["config"]
    )


def write_closing_times(entries_df: DataFrame, output: str) -> DataFrame:
    """Write each clean entry's best prior closing time, and report the feature's coverage and range."""
    require_columns(entries_df, ["final_3f"], "clean entries")
    report = RunReport(entries_df.sparkSession)
    best_time = F.col("best_final_3f")
    closing_times_df = report.observe(
        history.with_history(entries_df).select("entry_id", best_time),
        coverage_pct=F.try_divide(100 * F.count(best_time), F.count("*")),
        minimum=F.min(best_time),
        mean=F.avg(best_time),
        maximum=F.max(best_time),
    )
    with new_version(entries_df.sparkSession, output) as path:
        written_df = write_and_read(closing_times_df, f"{path}/closing_times")
        report.write(path)
        return written_df


def _filter_years(raw_df: DataFrame, config: FeatureConfig) -> DataFrame:
    require_columns(raw_df, REQUIRED_COLUMNS, "entries")
    return raw_df.where(F.col("file_year").isin(*config.years))


def _is_damaged() -> Column:
    return F.col("reason").isin(*QUARANTINE_REASONS)


def _line_count_metrics() -> dict[str, Column]:
    clean_count = F.count_if(F.col("reason") == KEPT)
    quarantined_count = F.count_if(_is_damaged())
    return {
        "loaded_rows": F.count("*"),
        "clean_rows": clean_count,
        "quarantined_rows": quarantined_count,
    }


def _write_with_quarantine(
    df: DataFrame,
    table_name: str,
    partition_by: str,
    quarantine_df: DataFrame,
    output: str,
    report: RunReport,
) -> DataFrame:
    with new_version(df.sparkSession, output) as path:
        written_df, _ = run_parallel_jobs(
            df.sparkSession,
            lambda: write_and_read(df, f"{path}/{table_name}", partition_by),
            lambda: quarantine_df.write.parquet(f"{path}/quarantine"),
        )
        report.write(path)
        return written_df
