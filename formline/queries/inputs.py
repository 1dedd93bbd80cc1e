"""Input readers and helpers shared across queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from formline.config import FeatureConfig
from formline.evaluation.predictions import filter_valid_predictions
from formline.features.cleaning import clean_entries
from formline.features.matrix import model_matrix
from formline.sources import entry_files, run_documents, training_logs
from formline.sources.tables import read_table
from formline.workspace import new_scratch_path

log = logging.getLogger(__name__)

_FOLDER_READERS = {
    "entry_files": entry_files.read_folder,
    "evaluation_runs": run_documents.read_folder,
    "training_logs": training_logs.read_folder,
}


def read_file_contents(
    spark: SparkSession, data_dir: str, name: str, from_files: bool
) -> DataFrame:
    """Read a table of file contents or, if ``from_files`` is set, the raw files under ``data_dir``."""
    return (
        _FOLDER_READERS[name](spark, data_dir)
        if from_files
        else read_table(spark, data_dir, name)
    )


def raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw race entries."""
    return read_table(spark, data_dir, "race_entries")


def entries(spark: SparkSession, data_dir: str, config: FeatureConfig) -> DataFrame:
    """Read and clean the race entries."""
    return clean_entries(raw_entries(spark, data_dir), config)


def matrix(spark: SparkSession, data_dir: str, config: FeatureConfig) -> DataFrame:
    """Build the model matrix from the cleaned entries."""
    return model_matrix(entries(spark, data_dir, config), config)


def read_scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged predictions that are valid for evaluation."""
    return filter_valid_predictions(read_table(spark, data_dir, "predictions"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new scratch folder on shared storage."""
    if output is None:
        output = new_scratch_path(spark, "output")
        log.info("writing to %s", output)
    return output
