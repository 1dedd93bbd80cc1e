"""Read and write evaluation run JSON: ``{"timestamp": ..., "metrics": {...}, "feature_importance": {...}}``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions.arrays import last_entries, let
from formline.functions.literals import json_literal
from formline.functions.times import run_stamp, run_stamp_time
from formline.operators.checks import InputError
from formline.operators.layout import pushdown_barrier
from formline.operators.ranking import get_latest_records
from formline.sources import files
from formline.sources.tables import SCHEMAS, read_files

SECTIONS = ("metrics", "feature_importance")

_RUN_KEY_COLUMNS = ("experiment", "file_name")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Spark parses 1 and "1" to the same string. To distinguish them, every JSON string, including object keys, is
# prefixed with an underscore before parsing.
_JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"'
_PREFIXED_STRING_REPLACEMENT = '"_$1"'
_ENVELOPE_SCHEMA = (
    "documents array<struct<_timestamp: string, _metrics: string, _feature_importance: string>>, "
    "end boolean, broken string"
)


@dataclass(frozen=True)
class RunName:
    """The experiment name and timestamp that identify an evaluation run."""

    experiment: str
    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[^\W_][\w .+-]*", self.experiment):
            raise InputError(f"{self.experiment!r} cannot name an experiment's folder")

    def columns(self) -> dict[str, Column]:
        """Return the ``run_id``, ``experiment`` and ``run_time`` columns as they appear in the run history."""
        experiment = F.lit(self.experiment)
        timestamp = F.lit(run_stamp(self.run_time))
        run_id = F.xxhash64(experiment, _file_name(self.run_time))
        return {
            "run_id": run_id,
            "experiment": experiment,
            "run_time": run_stamp_time(timestamp),
        }


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the run documents under ``folder`` as an ``evaluation_runs`` table.

    A document is either an ``evaluation_*.json`` file in its experiment's folder or a JSON Lines record from a job that
    writes runs in bulk. Runs are keyed by experiment and file name, so moving or copying a folder creates no
    duplicates. Deduplication keeps the document whose path sorts last, which belongs to the latest output.
    """
    file_documents = read_files(spark, folder, "evaluation_*.json").select(
        F.col("folder_name").alias("experiment"),
        "file_name",
        F.make_valid_utf8(F.col("content").cast("string")).alias("json_text"),
        "path",
    )
    jsonl_documents = spark.read.json(
        folder,
        SCHEMAS["evaluation_runs"],
        recursiveFileLookup=True,
        pathGlobFilter="part-*.json",
    )
    jsonl_documents = jsonl_documents.select(
        "experiment",
        "file_name",
        "json_text",
        F.col("_metadata.file_path").alias("path"),
    )
    documents = get_latest_records(
        file_documents.unionByName(jsonl_documents).dropna(subset=_RUN_KEY_COLUMNS),
        _RUN_KEY_COLUMNS,
        ["path"],
    )
    return documents.select(_run_id(), *_RUN_KEY_COLUMNS, "json_text")


def write_document(
    metrics: DataFrame, importances: Mapping[str, float], run: RunName, folder: str
) -> None:
    """Write the single row of ``metrics`` and the feature importances to a JSON file in the experiment's folder."""
    sections = metrics.select(
        F.lit(run.experiment).alias("experiment"),
        F.struct(*metrics.columns).alias("metrics"),
        json_literal(dict(importances), "map<string, double>").alias(
            "feature_importance"
        ),
    )
    for document in to_documents(sections, run.run_time).take(1):
        files.write_text(
            metrics.sparkSession,
            f"{folder}/{run.experiment}/{document.file_name}",
            document.json_text,
        )


def parse_runs(documents: DataFrame) -> DataFrame:
    """Add ``run_time``, each section as an array of (``item_name``, ``item_value``), and ``problem``.

    Sections are parsed as maps, so new keys require no schema change. Only numeric values are kept. ``problem`` is
    null, ``no_text``, ``not_a_json_object`` or ``bad_timestamp``.
    """
    return documents.select("*", _parse_envelope()).select(
        *documents.columns, *_extract_run_columns()
    )


def get_valid_runs(parsed: DataFrame) -> DataFrame:
    """Return one row per successfully parsed run, with its sections."""
    return parsed.where(F.col("problem").isNull()).select(
        "run_id", "experiment", "run_time", *SECTIONS
    )


def get_invalid_runs(parsed: DataFrame) -> DataFrame:
    """Return the original documents that failed to parse, with the reason in ``problem``."""
    return parsed.where(F.col("problem").isNotNull()).drop("run_time", *SECTIONS)


def explode_run_history(runs: DataFrame) -> DataFrame:
    """Explode valid runs into long format: one row per run, section and item."""
    sections = F.array(
        *[
            F.struct(F.lit(name).alias("section_name"), F.col(name).alias("items"))
            for name in SECTIONS
        ]
    )
    return (
        runs.select("run_id", "experiment", "run_time", F.inline(sections))
        .select("*", F.inline("items"))
        .select(
            "run_id",
            "section_name",
            "item_name",
            "experiment",
            "run_time",
            "item_value",
        )
    )


def to_documents(runs: DataFrame, run_time: datetime) -> DataFrame:
    """Serialize rows with ``experiment`` and both sections (structs or maps) to the ``evaluation_runs`` schema."""
    payload = F.struct(F.lit(run_stamp(run_time)).alias("timestamp"), *SECTIONS)
    with_file_name = runs.withColumn("file_name", _file_name(run_time))
    return with_file_name.select(
        _run_id(),
        *_RUN_KEY_COLUMNS,
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("json_text"),
    )


def _file_name(run_time: datetime) -> Column:
    return F.lit(f"evaluation_{run_stamp(run_time)}.json")


def _run_id() -> Column:
    return F.xxhash64(*_RUN_KEY_COLUMNS).alias("run_id")


@cache
def _parse_envelope() -> Column:
    prefixed_json = F.regexp_replace(
        "json_text", _JSON_STRING_PATTERN, _PREFIXED_STRING_REPLACEMENT
    )
    # Spark stops parsing after the first JSON value. The "end" sentinel is only reached without trailing content.
    envelope_json = F.concat(
        F.lit('{"documents": ['), prefixed_json, F.lit('], "end": true}')
    )
    return pushdown_barrier(
        envelope=F.from_json(envelope_json, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    )


@cache
def _extract_run_columns() -> list[Column]:
    document = F.get("envelope.documents", 0)
    is_single_object = (
        F.col("envelope.broken").isNull()
        & F.col("envelope.end")
        & (F.size("envelope.documents") == 1)
        & document.isNotNull()
    )
    run_time = run_stamp_time(_strip_prefix(document["_timestamp"]))
    error_reason = (
        F.when(F.col("json_text").isNull() | (F.col("json_text") == ""), "no_text")
        .when(~is_single_object.eqNullSafe(True), "not_a_json_object")
        .when(run_time.isNull(), "bad_timestamp")
    )
    sections = [
        _parse_numeric_items(document[f"_{name}"]).alias(name) for name in SECTIONS
    ]
    return [run_time.alias("run_time"), *sections, error_reason.alias("problem")]


def _parse_numeric_items(section: Column) -> Column:
    def parse_item(entry: Column) -> Column:
        name = _strip_prefix(entry["key"])
        value = entry["value"].try_cast("double")
        return F.struct(name.alias("item_name"), value.alias("item_value"))

    entries = let(
        F.from_json(F.when(section.startswith("{"), section), "map<string, string>"),
        last_entries,
    )
    return F.coalesce(
        F.filter(
            F.transform(entries, parse_item),
            lambda item: item["item_value"].isNotNull(),
        ),
        F.array(),
    )


def _strip_prefix(text: Column) -> Column:
    return F.substr(text, F.lit(2))
