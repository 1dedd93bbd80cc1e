"""Queries that load, clean and profile the entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.features import summaries
from formline.operators import profile
from formline.plans import feature_tables, loading
from formline.queries import inputs
from formline.sources import entry_files


def load_entry_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
    from_files: bool = False,
) -> DataFrame:
    """Load the yearly entry files into one table, excluding jump races and skipping missing or corrupt files."""
    files = inputs.read_file_contents(spark, data_dir, "entry_files", from_files)
    return loading.load_files(
        files, config.years, inputs.resolve_output_folder(spark, output)
    )


def entry_files_audit(
    spark: SparkSession,
    data_dir: str,
    config: FeatureConfig = DEFAULT_CONFIG,
    from_files: bool = False,
) -> DataFrame:
    """Return the file state and record count for each feed and year."""
    files = inputs.read_file_contents(spark, data_dir, "entry_files", from_files)
    return entry_files.audit(
        files, entry_files.parse_files(files, config.years), config.years
    ).drop("problem")


def yearly_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Export all entries as yearly Shift-JIS CSV folders and re-import the configured years."""
    output = inputs.resolve_output_folder(spark, output)
    csv_folder = loading.export_years(
        inputs.raw_entries(spark, data_dir), f"{output}/exported"
    )
    return loading.import_years(spark, csv_folder, config.years, f"{output}/imported")


def entries_clean(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write typed rows for flat-race finishers and quarantine records that cannot be parsed."""
    raw = inputs.raw_entries(spark, data_dir)
    return feature_tables.write_clean_entries(
        raw, inputs.resolve_output_folder(spark, output), config
    )


def entries_drop_counts(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count the records kept and dropped during cleaning, by file year and reason."""
    return summaries.drop_counts(inputs.raw_entries(spark, data_dir), config)


def damaged_entries(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the values that cause parse failures, each with its count and the location of an example."""
    return summaries.summarize_quarantine(inputs.raw_entries(spark, data_dir), config)


def entries_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: FeatureConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert the clean entries, one file year at a time, into a table with one current row per runner."""
    output = inputs.resolve_output_folder(spark, output)
    loading.merge_new_deliveries(
        inputs.entries(spark, data_dir, config), config.years, output
    )
    return loading.read_current_runners(spark, output)


def race_field_sizes(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count rows, distinct runners and top-three finishers per race."""
    return summaries.summarize_race_fields(inputs.entries(spark, data_dir, config))


def horse_date_conflicts(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find horses with more than one entry on the same date."""
    return summaries.same_day_starts(inputs.entries(spark, data_dir, config))


def split_summary(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the split, label rates, and row, race and horse counts for each calendar year."""
    return summaries.split_sizes(inputs.entries(spark, data_dir, config), config)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and rank of each value in the raw string columns."""
    columns = (
        "finish",
        "going",
        "surface",
        "race_class",
        "sex",
        "meeting",
        "jockey",
        "horse",
    )
    return profile.value_counts(inputs.raw_entries(spark, data_dir), columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent values in the raw string columns, such as placeholder names, with approximate counts."""
    return profile.approx_frequent_values(
        inputs.raw_entries(spark, data_dir), ("horse", "jockey", "meeting", "finish")
    )


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return approximate distinct counts of horses, jockeys, meetings and races, per year and overall."""
    entries = inputs.entries(spark, data_dir, config).withColumn(
        "year_name", F.year("race_date").cast("string")
    )
    columns_by_alias = {
        "horses": "horse",
        "jockeys": "jockey",
        "meetings": "meeting",
        "races": "race_id",
    }
    return profile.approx_distinct_counts(entries, columns_by_alias, "year_name")
