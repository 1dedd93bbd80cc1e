"""Entry ingestion: load raw files, export and import CSV folders, and upsert yearly deliveries."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.features.cleaning import is_jump
from formline.features.runners import RUNNER_KEY
from formline.operators.ranking import get_latest_records
from formline.plans.reporting import RunReport
from formline.sources import entry_files, yearly_csv
from formline.sources.keyed_table import KeyedTable
from formline.sources.versions import iter_complete_versions, new_version
from formline.workspace import materialize, run_parallel_jobs, write_and_read

log = logging.getLogger(__name__)


def load_files(files: DataFrame, years: Sequence[int], output: str) -> DataFrame:
    """Load the readable entry files for ``years`` into one table and return their flat-race records.

    Writes ``records``, partitioned by record kind and file year, and a per-file ``audit``. Missing years and skipped
    files are reported without failing the job.
    """
    spark = files.sparkSession
    with new_version(spark, output) as path:
        records = write_and_read(
            entry_files.parse_files(files, years),
            f"{path}/records",
            "record_kind",
            "file_year",
        )
        audit = write_and_read(
            entry_files.audit(files, records, years), f"{path}/audit"
        )
        report = RunReport(spark)
        report.add(years=_summarize_audit_by_year(audit, years))
        report.write(path)
        return entry_files.select_flat_entries(records)


def export_years(entries: DataFrame, output: str) -> str:
    """Write raw entries as yearly Shift-JIS CSV folders and return their parent folder."""
    spark = entries.sparkSession
    with yearly_csv.allow_shift_jis(spark), new_version(spark, output) as path:
        yearly_csv.write_with_alternating_id_header(entries, f"{path}/csv")
        return f"{path}/csv"


def import_years(
    spark: SparkSession, csv_folder: str, years: Sequence[int], output: str
) -> DataFrame:
    """Load the exported CSV folders for ``years`` into one table, excluding jump races."""
    with yearly_csv.allow_shift_jis(spark), new_version(spark, output) as path:
        entries = yearly_csv.read_years(spark, csv_folder, years).where(~is_jump())
        return write_and_read(entries, f"{path}/entries", "file_year")


def merge_new_deliveries(
    entries: DataFrame, years: Sequence[int], output: str
) -> list[int]:
    """Upsert clean entries one file year at a time and return the years that needed merging.

    A checksum is recorded for each completed delivery, so a restart resumes from the first incomplete or changed one.
    """
    spark = entries.sparkSession
    checkpoint_path = f"{output}/deliveries"
    checksum = F.concat_ws("/", F.count("*"), F.bit_xor(F.xxhash64(*entries.columns)))
    checksums = dict(
        entries.where(F.col("file_year").isin(*years))
        .groupBy("file_year")
        .agg(checksum)
        .collect()
    )
    merged_checksums = next(
        (version.notes for version in iter_complete_versions(spark, checkpoint_path)),
        {},
    )
    pending_years = [
        year
        for year in years
        if merged_checksums.get(str(year)) != checksums.get(year, "empty")
    ]
    for year in pending_years:
        merged_checksums[str(year)] = checksums.get(year, "empty")
        with new_version(spark, checkpoint_path, **merged_checksums):
            merge_delivery(entries, year, output)
    return pending_years


def merge_delivery(entries: DataFrame, file_year: int, output: str) -> None:
    """Upsert all clean entries for one file year into the ``runners`` table.

    A runner's current record is the one with the highest file year and entry id. Record counts are tracked per file
    year, so merges are idempotent and order-independent. Records without a horse number go to ``unnumbered``.
    """
    spark = entries.sparkSession
    batch = entries.where(F.col("file_year") == file_year)
    runners = KeyedTable(spark, f"{output}/runners", RUNNER_KEY)
    unnumbered = KeyedTable(spark, f"{output}/unnumbered", ["file_year"])
    run_parallel_jobs(
        spark,
        lambda: runners.update(
            _merge_runners(
                batch.where(F.col("horse_no").isNotNull()), runners, file_year
            )
        ),
        lambda: unnumbered.update(batch.where(F.col("horse_no").isNull())),
    )


def read_current_runners(spark: SparkSession, output: str) -> DataFrame:
    """Return each runner's current record and total record count across all merged deliveries."""
    line_count = F.aggregate(
        F.map_values("lines_by_year"),
        F.lit(0).cast("bigint"),
        lambda acc, count: acc + count,
    )
    runners = KeyedTable(spark, f"{output}/runners", RUNNER_KEY).read_whole()
    return runners.withColumn("line_count", line_count).drop("lines_by_year")


def _merge_runners(batch: DataFrame, runners: KeyedTable, file_year: int) -> DataFrame:
    """Return the merged records for the runners in ``batch``. Only stored rows with matching keys are joined."""
    year_counts = F.create_map(F.lit(file_year), F.count("*")).alias("lines_by_year")
    incoming = get_latest_records(batch, RUNNER_KEY, ["entry_id"], year_counts)
    if not runners.exists():
        return incoming
    record = F.struct(
        *[
            name
            for name in incoming.columns
            if name not in (*RUNNER_KEY, "lines_by_year")
        ]
    )
    stored = runners.read_keys(materialize(batch.select(*RUNNER_KEY)))
    existing = stored.select(
        *RUNNER_KEY,
        record.alias("stored"),
        F.col("lines_by_year").alias("stored_lines"),
    )
    stored_is_newer = F.struct("stored.file_year", "stored.entry_id") > F.struct(
        "file_year", "entry_id"
    )
    other_year_counts = F.map_filter("stored_lines", lambda year, _: year != file_year)
    return (
        incoming.join(existing, list(RUNNER_KEY), "left")
        .withColumn(
            "current", F.when(stored_is_newer, F.col("stored")).otherwise(record)
        )
        .withColumn(
            "lines_by_year",
            F.coalesce(
                F.map_concat(other_year_counts, "lines_by_year"), "lines_by_year"
            ),
        )
        .select(*RUNNER_KEY, "current.*", "lines_by_year")
    )


def _summarize_audit_by_year(
    audit: DataFrame, years: Sequence[int]
) -> dict[int, dict[str, int]]:
    """Count files by state, records and removed jump rows per year, and log a warning for each incomplete year."""
    states = ("loaded", "empty", "unreadable", "missing")
    aggregates = {
        f"{state}_files": F.count_if(F.col("file_state") == state) for state in states
    }
    aggregates |= {
        "records": F.sum("record_count"),
        "jump_rows_removed": F.sum("jump_count"),
    }
    counts_by_year = {year: dict.fromkeys(aggregates, 0) for year in years}
    for year, *values in audit.groupBy("file_year").agg(*aggregates.values()).collect():
        counts_by_year[year] = dict(zip(aggregates, values, strict=True))
    for year, counts in counts_by_year.items():
        if (
            counts["missing_files"]
            or counts["unreadable_files"]
            or not counts["loaded_files"]
        ):
            log.warning(
                "%d: %d files loaded, %d skipped as unreadable, %d feeds without a file",
                year,
                counts["loaded_files"],
                counts["unreadable_files"],
                counts["missing_files"],
            )
    return counts_by_year
