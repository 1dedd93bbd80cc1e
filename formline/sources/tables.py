"""Input table schemas and readers. Each table is a Parquet file or folder ``NAME.parquet`` in one data directory."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formline.session import has_explicit_shuffle_partitions, tune_shuffle_partitions
from formline.sources import files

SCHEMAS = {
    "race_entries": (
        "entry_id bigint, file_year int, race_id bigint, horse_no int, horse string, race_date string, "
        "finish string, odds string, final_3f string, going string, surface string, jockey string, "
        "race_class string, meeting string, sex string, age int, distance int, carried_weight double"
    ),
    "entry_files": "file_id bigint, feed string, file_year int, file_bytes binary",
    "race_pages": (
        "fetch_id bigint, race_id bigint, circuit int, crawl_year int, url string, fetched_at timestamp, "
        "http_status int, html string"
    ),
    "odds_snapshots": (
        "snapshot_id bigint, race_id bigint, collected_at timestamp, "
        "prices array<struct<horse_no: int, win_odds: double>>"
    ),
    "race_cards": (
        "card_id bigint, race_id bigint, horse_no int, horse string, race_date date, going string, surface string, "
        "jockey string, race_class string, meeting string, sex string, age int, distance int, carried_weight double"
    ),
    "predictions": (
        "prediction_id bigint, model_name string, race_id bigint, horse_no int, scored_at timestamp, score double, "
        "outcome int"
    ),
    "evaluation_runs": "run_id bigint, experiment string, file_name string, json_text string",
    "training_logs": "run_id bigint, file_name string, line_no int, line_text string",
}

# Per-core micro-batch size limit, so an interruption during a backlog loses minutes of work rather than days.
_BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that jobs can report missing columns."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    _tune_shuffle_partitions_for_path(spark, f"{data_dir}/{name}.parquet")
    return df


def read_files(spark: SparkSession, folder: str, glob_pattern: str) -> DataFrame:
    """Recursively read matching files under ``folder``, one row each with ``path``, ``length`` and ``content``.

    Also adds ``relative_path``, ``folder_name`` and ``file_name``, which are stable when ``folder`` is moved.
    """
    files_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    _tune_shuffle_partitions_for_path(spark, folder)
    path_parts = F.split("path", "/")
    return files_df.drop("modificationTime").withColumns(
        {
            "relative_path": F.substr(
                "path", F.lit(len(files.qualify_path(spark, folder).rstrip("/")) + 2)
            ),
            "folder_name": F.element_at(path_parts, -2),
            "file_name": F.element_at(path_parts, -1),
        }
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # Spark's file source reads each file in a batch multiple times if the paths contain glob characters.
    if re.search(r"[\\*?\[\]{}]", str(data_dir)):
        raise ValueError(
            f"cannot stream from a folder with pattern characters in its path: {data_dir}"
        )
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    _tune_shuffle_partitions_for_path(spark, path)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(
        f"{data_dir}/{{{name}.parquet}}" if files.is_file(spark, path) else path
    )


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as settings or fitted coefficients, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def _tune_shuffle_partitions_for_path(spark: SparkSession, path: str) -> None:
    if not has_explicit_shuffle_partitions(spark):
        tune_shuffle_partitions(spark, files.get_total_bytes(spark, path))
