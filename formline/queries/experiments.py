"""Queries on evaluation and training run history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from formline.evaluation import experiments
from formline.plans import run_records
from formline.queries import inputs
from formline.sources import run_documents, training_logs
from formline.sources.tables import read_table


def record_evaluations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Evaluate each model and save its nine standard metrics as a run document. ``run_time`` defaults to now."""
    predictions = read_table(spark, data_dir, "predictions")
    output = inputs.resolve_output_folder(spark, output)
    return run_records.record_evaluations(
        predictions, output, run_time or datetime.now(UTC)
    )


def load_run_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Add the run documents to a long-format table of metrics and feature importances."""
    documents = inputs.read_file_contents(
        spark, data_dir, "evaluation_runs", from_files
    )
    return run_records.load_history(
        documents, inputs.resolve_output_folder(spark, output)
    )


def load_training_logs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Write the metrics and timing of every logged training iteration to one table."""
    lines = inputs.read_file_contents(spark, data_dir, "training_logs", from_files)
    return run_records.load_logs(lines, inputs.resolve_output_folder(spark, output))


def model_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    from_files: bool = False,
) -> DataFrame:
    """Write a Markdown report of each experiment's features, importances, metrics and history."""
    documents = inputs.read_file_contents(
        spark, data_dir, "evaluation_runs", from_files
    )
    return run_records.write_model_reports(
        documents, inputs.resolve_output_folder(spark, output)
    )


def run_metric_changes(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Return the change in each metric between consecutive runs of each experiment."""
    return experiments.metric_changes(_read_valid_runs(spark, data_dir, from_files))


def importance_ranking(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Rank each run's features by importance."""
    return experiments.ranked_importances(_read_valid_runs(spark, data_dir, from_files))


def run_feature_changes(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Return the features added or removed between runs, with the change in F1."""
    return experiments.feature_changes(_read_valid_runs(spark, data_dir, from_files))


def early_stopping_points(
    spark: SparkSession, data_dir: str, from_files: bool = False
) -> DataFrame:
    """Find where each logged run would have stopped early after 30 iterations without an F1 improvement."""
    lines = training_logs.parse_lines(
        inputs.read_file_contents(spark, data_dir, "training_logs", from_files)
    )
    return experiments.stopping_points(training_logs.iterations(lines))


def _read_valid_runs(spark: SparkSession, data_dir: str, from_files: bool) -> DataFrame:
    documents = inputs.read_file_contents(
        spark, data_dir, "evaluation_runs", from_files
    )
    return run_documents.get_valid_runs(run_documents.parse_runs(documents))
