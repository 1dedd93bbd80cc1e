"""Reader for yearly entry files from external feeds: Shift-JIS CSV with a schema that varies by file.

Spark's CSV reader cannot match headers per file or reject an entire file. Instead, a Python task decodes and validates
each file in chunks and splits it into blocks of records. The blocks are shuffled so that a very large file can be
processed in parallel, and their fields are split, mapped to columns and cast in the JVM.
"""

import io
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched, islice
from typing import BinaryIO, TextIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from formline.features.cleaning import is_jump
from formline.functions import text
from formline.functions.csv import (
    FIELD_PATTERN,
    RECORD_PATTERN,
    split_fields,
    split_records,
)
from formline.operators.checks import get_existing_columns
from formline.operators.joins import lookup
from formline.operators.layout import with_barrier_columns
from formline.operators.running import running_sum, with_running_aggregates
from formline.operators.segments import plan_ordered_groups
from formline.sources.files import iter_child_names_descending, resolve_arrow_path
from formline.sources.tables import read_files
from formline.sources.versions import iter_complete_versions
from formline.workspace import materialize

ENCODING = "shift_jis"

# The source CSV header for each column, followed by the alternative header for the race ID.
HEADERS = {
    "race_id": "race_id",
    "horse_no": "馬番",
    "horse": "馬",
    "race_date": "日付",
    "finish": "着順",
    "odds": "オッズ",
    "final_3f": "上がり",
    "going": "馬場",
    "surface": "芝・ダート",
    "jockey": "騎手",
    "race_class": "クラス",
    "meeting": "開催",
    "sex": "性",
    "age": "齢",
    "distance": "距離",
    "carried_weight": "斤量",
}
ALT_RACE_ID_HEADER = "レースID"

# Feed name for files exported from result pages.
EXPORT_FEED = "pages"

RECORD_ID = ("file_id", "record_no")
RECORDS_PER_BLOCK = 2_000
CHUNK_CHARACTERS = 1 << 20

# Larger files are read directly by the decoding task instead of being loaded into a column (max 2 GiB per value).
INLINE_FILE_BYTES = 32 << 20

# A file is fully validated before any block is emitted. Files with more blocks than this are then read a second time.
_MAX_BUFFERED_BLOCKS = 64

_NUMBER_PARSERS = {
    "race_id": text.to_long,
    "horse_no": text.to_int,
    "age": text.to_int,
    "distance": text.to_int,
    "carried_weight": text.to_decimal,
}
_BLOCK_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        ("feed", pa.string()),
        ("file_year", pa.int32()),
        ("problem", pa.string()),
        ("positions", pa.list_(pa.int32())),
        ("records_before", pa.int32()),
        ("block", pa.string()),
    ]
)


class _UnreadableFileError(Exception):
    """Raised when a file must be skipped. The message is the error code reported in the ``problem`` column."""


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``YEAR.csv`` files under ``folder`` as an ``entry_files`` table, with folder names as feeds.

    ``folder`` may also be the page export output, in which case each year's latest complete version is read. File IDs
    are hashes of the relative paths. Large files have a ``path`` instead of ``file_bytes``.
    """
    files = read_files(spark, folder, "[0-9][0-9][0-9][0-9].csv").withColumn(
        "year", F.substring("file_name", 1, 4)
    )
    for year in filter(
        re.compile("[0-9]{4}").fullmatch, iter_child_names_descending(spark, folder)
    ):
        for version in islice(iter_complete_versions(spark, f"{folder}/{year}"), 1):
            export_columns = {"folder_name": F.lit(EXPORT_FEED), "year": F.lit(year)}
            files = files.unionByName(
                read_files(spark, version.path, "part-*.csv").withColumns(
                    export_columns
                )
            )
    columns = (
        F.xxhash64("relative_path").alias("file_id"),
        F.col("folder_name").alias("feed"),
        F.col("year").cast("int").alias("file_year"),
    )
    is_small = F.col("length") <= INLINE_FILE_BYTES
    small_files = files.where(is_small).select(
        *columns, F.col("content").alias("file_bytes")
    )
    return small_files.unionByName(
        files.where(~is_small).select(*columns, "path"), allowMissingColumns=True
    )


def parse_files(files: DataFrame, years: Sequence[int]) -> DataFrame:
    """Parse the files for ``years`` into a fixed schema, with one row per record and one per file without records.

    ``record_kind`` is ``flat``, ``jump`` or ``none``. ``problem`` is the reason a file was skipped: ``invalid_bytes``,
    ``unclosed_quote``, ``overlong_record`` or ``no_surface_header``.
    """
    columns = (
        "file_id",
        "feed",
        "file_year",
        "file_bytes",
        *get_existing_columns(files, ["path"]),
    )
    selected_files = files.where(F.col("file_year").isin(*years)).select(*columns)
    blocks = selected_files.mapInArrow(
        _split_files_into_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    ).repartition("file_id", "records_before")
    records = blocks.select(
        "*", F.posexplode_outer(split_records(F.col("block"))).alias("index", "record")
    )
    records = with_barrier_columns(records, cells=split_fields(F.col("record")))
    parsed = with_barrier_columns(
        records,
        matched=F.transform("positions", lambda position: F.get("cells", position)),
    ).select(
        "file_id",
        (F.col("records_before") + F.col("index") + 1).alias("record_no"),
        "file_year",
        *_parse_cells(),
        "feed",
        "problem",
    )
    record_kind = (
        F.when(F.col("record_no").isNull(), "none")
        .when(is_jump(), "jump")
        .otherwise("flat")
    )
    return parsed.withColumn("record_kind", record_kind)


def select_flat_entries(parsed: DataFrame) -> DataFrame:
    """Select the raw entries from the parsed records, excluding jump races."""
    return parsed.where(F.col("record_kind") == "flat").select(
        *RECORD_ID, "file_year", *HEADERS
    )


def with_entry_id(entries: DataFrame) -> DataFrame:
    """Add an ``entry_id`` surrogate key to materialized records, preserving ``RECORD_ID`` order."""
    file_sizes = materialize(
        entries.groupBy("file_id").agg(
            F.max("record_no").alias("last"), F.lit(0).alias("all")
        )
    )
    offsets = with_running_aggregates(
        file_sizes,
        plan_ordered_groups(file_sizes, ["all"], ["file_id"]),
        start=running_sum(F.col("last")),
    )
    joined = lookup(
        entries, materialize(offsets.select("file_id", "start")), ["file_id"], "inner"
    )
    return joined.select(
        (F.col("start") + F.col("record_no")).alias("entry_id"), *entries.columns
    )


def parse_cell(name: str, cell: Column) -> Column:
    """Parse a raw CSV cell into the type of column ``name``."""
    return _NUMBER_PARSERS.get(name, text.null_if_spelled)(cell).alias(name)


def audit(files: DataFrame, parsed: DataFrame, years: Sequence[int]) -> DataFrame:
    """Report the file state for every feed and year: ``missing``, ``empty``, ``unreadable`` or ``loaded``."""
    file_stats = parsed.groupBy("feed", "file_year", "file_id", "problem").agg(
        F.count("record_no").alias("record_count"),
        F.count_if(F.col("record_kind") == "jump").alias("jump_count"),
    )
    expected = (
        files.select("feed")
        .distinct()
        .withColumn("file_year", F.explode(F.lit(list(years))))
    )
    missing = expected.join(
        files.select("feed", "file_year").distinct(), ["feed", "file_year"], "left_anti"
    )
    state = (
        F.when(F.col("file_id").isNull(), "missing")
        .when(F.col("problem").isNotNull(), "unreadable")
        .when(F.col("record_count") == 0, "empty")
        .otherwise("loaded")
    )
    return (
        file_stats.unionByName(missing, allowMissingColumns=True)
        .fillna(0, ["record_count", "jump_count"])
        .select(
            "feed",
            "file_year",
            "file_id",
            state.alias("file_state"),
            "record_count",
            "jump_count",
            "problem",
        )
    )


def get_header_positions(header: Sequence[str]) -> dict[str, int | None]:
    """Map each column to its index in ``header``, or ``None`` if absent. Duplicate headers use the first occurrence."""
    header_names = (
        HEADERS
        if HEADERS["race_id"] in header
        else HEADERS | {"race_id": ALT_RACE_ID_HEADER}
    )
    return {
        column: header.index(name) if name in header else None
        for column, name in header_names.items()
    }


@cache
def _parse_cells() -> list[Column]:
    return [
        parse_cell(name, F.get("matched", index)) for index, name in enumerate(HEADERS)
    ]


def _split_files_into_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for metadata, content in zip(
            batch.drop_columns("file_bytes").to_pylist(),
            batch["file_bytes"],
            strict=True,
        ):
            for block in _read_validated_blocks(
                partial(_open, content, metadata.get("path"))
            ):
                yield pa.RecordBatch.from_pylist([metadata | block], _BLOCK_SCHEMA)


def _open(content: pa.Scalar, path: str | None) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, arrow_path = resolve_arrow_path(path)
    return file_system.open_input_file(arrow_path)


def _read_validated_blocks(open_file: Callable[[], BinaryIO]) -> Iterable[dict]:
    """Validate a file and return its blocks, or a single placeholder row if it is empty or unreadable."""
    try:
        blocks = _blocks(open_file())
        buffered_blocks = list(islice(blocks, _MAX_BUFFERED_BLOCKS))
        has_more = deque(blocks, maxlen=1)
    except UnicodeDecodeError:
        return [{"problem": "invalid_bytes"}]
    except _UnreadableFileError as error:
        return [{"problem": str(error)}]
    return _blocks(open_file()) if has_more else buffered_blocks or [{}]


def _blocks(file: BinaryIO) -> Iterator[dict]:
    """Split a file's records into blocks, each with the column positions from the header."""
    with io.TextIOWrapper(file, ENCODING, newline="") as stream:
        records = _iter_records(stream)
        if (header_record := next(records, None)) is None:
            return
        header = [
            re.sub(r'\A"([^"]*)"', r"\1", cell)
            for cell in re.findall(f"({FIELD_PATTERN}),", header_record + ",")
        ]
        positions = get_header_positions(header)
        if positions["surface"] is None:
            raise _UnreadableFileError("no_surface_header")

        valid_block_regex = re.compile(
            rf"(?:{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{0,{len(header) - 1}}}\n)++"
        )
        for block_index, block_records in enumerate(
            batched(records, RECORDS_PER_BLOCK)
        ):
            block = "\n".join(block_records) + "\n"
            if not valid_block_regex.fullmatch(block):
                raise _UnreadableFileError("overlong_record")
            yield {
                "positions": list(positions.values()),
                "records_before": block_index * RECORDS_PER_BLOCK,
                "block": block,
            }


def _iter_records(stream: TextIO) -> Iterator[str]:
    """Yield CSV records from a text stream, buffering only one chunk and any record that spans a chunk boundary."""
    record_regex = re.compile(rf"[\r\n]*+({RECORD_PATTERN})[\r\n]")
    buffer = ""
    chunk = None
    while chunk != "":
        chunk = stream.read(max(CHUNK_CHARACTERS, len(buffer)))
        buffer, offset = buffer + (chunk or "\n"), 0
        while match := record_regex.match(buffer, offset):
            yield match[1]
            offset = match.end()
        buffer = buffer[offset:].lstrip("\r\n")
    if buffer:
        raise _UnreadableFileError("unclosed_quote")
