"""Read and write entries as Shift-JIS CSV partitioned by year, for exchange with external systems."""

import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from formline.functions.text import null_if_spelled
from formline.session import session_setting
from formline.sources import files
from formline.sources.entry_files import (
    HEADERS,
    ALT_RACE_ID_HEADER,
    get_header_positions,
)
from formline.sources.tables import SCHEMAS, create_local_dataframe
from formline.workspace import map_concurrently

log = logging.getLogger(__name__)

# Multiline CSV files are not splittable, so limit each file to about 100 MB.
RECORDS_PER_FILE = 750_000

_CSV_OPTIONS = {
    "encoding": "Shift_JIS",
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def allow_shift_jis(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable Shift-JIS, which Spark rejects by default. Actions on these CSV files must run inside this context."""
    return session_setting(spark, "spark.sql.legacy.javaCharsets", "true")


def write_years(
    entries: DataFrame, folder: str, race_id_header: str = HEADERS["race_id"]
) -> None:
    """Append entries to ``file_year=YEAR`` partitions. Characters that Shift-JIS cannot encode become ``?``."""
    headers = HEADERS | {"race_id": race_id_header}
    renamed = entries.select(
        "entry_id",
        "file_year",
        *[F.col(name).alias(header) for name, header in headers.items()],
    )
    writer = renamed.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.partitionBy("file_year").mode("append").csv(folder)


def write_entry_file_parts(entry_cells: DataFrame, folder: str) -> None:
    """Write entry text fields as CSV files in the format read by the external feed loader."""
    renamed = entry_cells.select(
        *[F.col(name).alias(header) for name, header in HEADERS.items()]
    )
    renamed.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    ).csv(folder)


def write_with_alternating_id_header(entries: DataFrame, folder: str) -> None:
    """Write all years, using the Japanese race id header for odd years as downstream systems expect."""
    is_even_year = F.col("file_year") % 2 == 0
    write_years(entries.where(is_even_year), folder)
    write_years(entries.where(~is_even_year), folder, ALT_RACE_ID_HEADER)


def read_years(spark: SparkSession, folder: str, years: Sequence[int]) -> DataFrame:
    """Read only the partitions for ``years`` and union them in the ``race_entries`` schema, skipping missing years."""
    available_years = [
        year for year in years if files.exists(spark, f"{folder}/file_year={year}")
    ]
    for year in sorted(set(years) - set(available_years)):
        log.warning("no entries for %d in %s", year, folder)
    if not available_years:
        return create_local_dataframe(spark, [], SCHEMAS["race_entries"])
    yearly_dfs = map_concurrently(
        spark, partial(_read_year, spark, folder), available_years
    )
    raw_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), yearly_dfs
    )

    def cast_field(field: StructField) -> Column:
        value = (
            null_if_spelled(F.col(field.name))
            if field.name in raw_df.columns
            else F.lit(None)
        )
        return value.cast(field.dataType).alias(field.name)

    return raw_df.select(*map(cast_field, StructType.fromDDL(SCHEMAS["race_entries"])))


def _read_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    """Read one year as string columns using its own header. Mismatched headers and malformed rows raise an error."""
    path = f"{folder}/file_year={year}"
    options = _CSV_OPTIONS | {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    header = spark.read.options(**options).csv(path).columns
    raw_df = spark.read.options(**options).csv(
        path, StructType([StructField(name, StringType()) for name in header])
    )
    source_columns = {
        name: header[idx]
        for name, idx in get_header_positions(header).items()
        if idx is not None
    }
    return raw_df.select("entry_id", F.lit(str(year)), *source_columns.values()).toDF(
        "entry_id", "file_year", *source_columns
    )
