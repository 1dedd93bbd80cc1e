"""Read and parse the quality and timing TSV logs written during a training run."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.functions import text
from formline.operators.layout import pushdown_barrier
from formline.sources.tables import read_files

# Log file names and the quality log's header.
QUALITY_LOG = "learn_error.tsv"
TIME_LOG = "time_left.tsv"
QUALITY_LOG_HEADER = ("iter", "F1", "Logloss")


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the logs under ``folder`` as a ``training_logs`` table, treating each directory as one run."""
    log_text = F.regexp_replace(
        F.make_valid_utf8(F.col("content").cast("string")), r"\r?\n\z", ""
    )
    return (
        read_files(spark, folder, f"{{{QUALITY_LOG},{TIME_LOG}}}")
        .withColumn(
            "run_id", F.xxhash64(F.regexp_replace("relative_path", r"[^/]*\z", ""))
        )
        .select(
            "run_id",
            "file_name",
            F.posexplode(F.split(log_text, r"\r?\n")).alias("index", "line_text"),
        )
        .select(
            "run_id", "file_name", (F.col("index") + 1).alias("line_no"), "line_text"
        )
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``iteration``, the line's two metrics and ``is_valid``, which is false for headers and malformed lines."""
    parsed = lines.select("*", _figures())
    has_quality = F.col("f1").isNotNull() & F.col("log_loss").isNotNull()
    has_timings = F.col("passed_ms").isNotNull() & F.col("remaining_ms").isNotNull()
    return parsed.withColumn(
        "is_valid", F.col("iteration").isNotNull() & (has_quality | has_timings)
    )


def get_ignored_lines(parsed: DataFrame) -> DataFrame:
    """Return the distinct lines that are not valid iteration records."""
    return (
        parsed.where(~F.col("is_valid"))
        .select("run_id", "file_name", "line_no", "line_text")
        .distinct()
    )


def iterations(parsed: DataFrame) -> DataFrame:
    """Merge both logs into one row per run and iteration, keeping the latest line if a resumed run repeats one.

    Each timing row is also replicated to the next iteration, where it is subtracted to compute ``step_ms``. The join,
    deduplication and lag then run as a single aggregation distributed by iteration, regardless of run length.
    """
    offsets = F.when(F.col("passed_ms").isNotNull(), F.lit([0, 1])).otherwise(
        F.lit([0])
    )
    exploded = parsed.where("is_valid").withColumn("offset", F.explode(offsets))

    def get_latest_value(metric: str, offset: int = 0) -> Column:
        return F.max_by(
            metric,
            F.when(
                F.col(metric).isNotNull() & (F.col("offset") == offset),
                F.col("line_no"),
            ),
        )

    metrics = ("f1", "log_loss", "passed_ms", "remaining_ms")
    aggregated = exploded.groupBy(
        "run_id", (F.col("iteration") + F.col("offset")).alias("iteration")
    ).agg(
        *[get_latest_value(metric).alias(metric) for metric in metrics],
        get_latest_value("passed_ms", offset=1).alias("passed_before"),
    )
    step_ms = F.col("passed_ms") - F.when(F.col("iteration") == 0, 0).otherwise(
        F.col("passed_before")
    )
    logged_iterations = aggregated.where(
        F.col("f1").isNotNull() | F.col("passed_ms").isNotNull()
    )
    return logged_iterations.select(
        "run_id", "iteration", *metrics, step_ms.alias("step_ms")
    )


@cache
def _figures() -> Column:
    fields = F.split("line_text", "\t")
    first_metric = F.get(fields, 1)
    second_metric = F.get(fields, 2)
    is_quality_log = F.col("file_name") == QUALITY_LOG
    is_time_log = F.col("file_name") == TIME_LOG
    return pushdown_barrier(
        iteration=F.when(F.size(fields) == 3, text.to_int(F.get(fields, 0))),
        f1=F.when(is_quality_log, text.to_float(first_metric)),
        log_loss=F.when(is_quality_log, text.to_float(second_metric)),
        passed_ms=F.when(is_time_log, text.to_long(first_metric)),
        remaining_ms=F.when(is_time_log, text.to_long(second_metric)),
    )
