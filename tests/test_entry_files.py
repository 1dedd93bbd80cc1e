"""Tests for entry file parsing, using Python's CSV reader as the reference. The malformed files are synthetic."""

import csv
import io
import random
import re
import tracemalloc
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from formline.functions.text import NULL_MARKERS
from formline.operators.checks import InputError
from formline.plans import feature_tables, loading
from formline.queries import entries
from formline.sources import entry_files
from formline.sources.entry_files import HEADERS
from formline.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    collect_column,
    raw_entries,
    read_output,
    read_report,
    run_sql,
    read_arrow_table,
    table,
)

YEARS = range(2018, 2023)
NUMBER_FORMATS = {
    "race_id": ("[0-9]{1,18}", int),
    "carried_weight": (r" *[0-9]+(\.[0-9]+)? *", float),
    **dict.fromkeys(("horse_no", "age", "distance"), ("[0-9]{1,9}", int)),
}


def read_with_python(file):
    """Parse a file's flat-race records with ``csv.reader``. Return an empty list if the file must be skipped."""
    try:
        # Append a sentinel line to detect an unclosed quote, which would include it in the quoted field.
        lines = io.StringIO(
            file["file_bytes"].decode("shift_jis") + "\nlast line", newline=""
        )
    except UnicodeDecodeError:
        return []
    *records, last_record = filter(None, csv.reader(lines))
    header = records[0] if records else []
    if (
        last_record != ["last line"]
        or "芝・ダート" not in header
        or max(map(len, records)) > len(header)
    ):
        return []
    header_by_column = HEADERS | {
        "race_id": "race_id" if "race_id" in header else "レースID"
    }
    rows = []
    for record_no, record in enumerate(records[1:], start=1):
        row = {
            "file_id": file["file_id"],
            "record_no": record_no,
            "file_year": file["file_year"],
        }
        for column, header_name in header_by_column.items():
            value = (
                record[header.index(header_name)]
                if header_name in header[: len(record)]
                else ""
            )
            pattern, convert = NUMBER_FORMATS.get(column, ("(?s).*", str))
            row[column] = (
                convert(value)
                if value not in NULL_MARKERS and re.fullmatch(pattern, value)
                else None
            )
        rows.append(row)
    return [row for row in rows if row["surface"] != "障"]


def make_file_records(contents):
    return [
        {
            "file_id": index,
            "feed": f"feed {index}",
            "file_year": 2020,
            "file_bytes": (
                content if isinstance(content, bytes) else content.encode("shift_jis")
            ),
        }
        for index, content in enumerate(contents)
    ]


def test_sample_files_match_python_reader(spark, small_dir):
    files = [
        file
        for file in read_arrow_table(small_dir, "entry_files").to_pylist()
        if file["file_year"] in YEARS
    ]
    expected = [row for file in files for row in read_with_python(file)]

    assert_same_rows(entries.load_entry_files(spark, small_dir), expected)


@pytest.mark.parametrize("chunk_characters", [1, 1000])
def test_random_files_split_into_small_blocks_match_python_reader(
    spark, monkeypatch, chunk_characters
):
    monkeypatch.setattr(entry_files, "CHUNK_CHARACTERS", chunk_characters)
    monkeypatch.setattr(entry_files, "RECORDS_PER_BLOCK", 2)
    rng = random.Random(3)
    header_names = ["race_id", "レースID", "馬", "馬", '"騎手"', "斤量", "備考", ""]
    tokens = [
        ",",
        ",",
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        '"a,\n"',
        "表",
        "障",
        "07",
        " 5.5",
        "NA",
        "\\",
        " ",
    ]
    contents = [
        ",".join(rng.sample([*rng.sample(header_names, 4), "芝・ダート"], 5))
        + "\n"
        + "".join(rng.choices(tokens, k=rng.randrange(40)))
        for _ in range(800)
    ]
    files = make_file_records(contents)
    expected = [row for file in files for row in read_with_python(file)]
    parsed = entry_files.parse_files(table(spark, "entry_files", files), YEARS)

    assert len(expected) > 1000
    assert_same_rows(entry_files.select_flat_entries(parsed), expected)


def test_reports_malformed_and_missing_files(spark, output, caplog):
    expected_states = {
        "馬,芝・ダート\nあ,芝\nい,障\nう": ("loaded", None),
        "\r\n\n": ("empty", None),
        "芝・ダート\n": ("empty", None),
        "馬" * 200_000: ("unreadable", "no_surface_header"),
        '芝・ダート\n"芝': ("unreadable", "unclosed_quote"),
        "芝・ダート\n芝\n芝,": ("unreadable", "overlong_record"),
        b"\xff": ("unreadable", "invalid_bytes"),
    }
    loaded_df = loading.load_files(
        table(spark, "entry_files", make_file_records(expected_states)),
        [2020, 2021],
        output,
    )

    assert collect_column(loaded_df, "record_no", "record_no") == [1, 3]
    audit_df = (
        read_output(spark, output, "audit")
        .orderBy("file_year", "feed")
        .select("file_state", "problem")
    )
    assert audit_df.collect() == [
        *expected_states.values(),
        *[("missing", None)] * len(expected_states),
    ]
    assert read_report(spark, output)["years"]["2020"]["jump_rows_removed"] == 1
    assert "2021: 0 files loaded" in caplog.text


def test_no_readable_files_yields_empty_table_and_fails_feature_job(spark, output):
    files_df = table(spark, "entry_files", make_file_records([b"\xff"]))
    loaded_df = loading.load_files(files_df, YEARS, output)

    assert (loaded_df.count(), loaded_df.columns[3:]) == (0, list(HEADERS))
    with pytest.raises(InputError, match="no entries were loaded"):
        feature_tables.build_feature_sets_from_files(files_df, output)


def test_discovers_files_on_disk_by_year(spark, tmp_path):
    (tmp_path / "north").mkdir()
    for name in ("2017.csv", "2019.csv", "notes.csv"):
        (tmp_path / "north" / name).write_bytes("芝・ダート\n芝\n".encode("shift_jis"))

    audit_df = entries.entry_files_audit(spark, str(tmp_path), from_files=True).where(
        "file_state = 'loaded'"
    )
    assert audit_df.select("feed", "file_year", "record_count").collect() == [
        ("north", 2019, 1)
    ]


def test_large_file_is_read_in_task_and_skipped_entirely_if_corrupt(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(entry_files, "INLINE_FILE_BYTES", 1000)
    content = (
        "race_id,芝・ダート\n"
        + "".join(f'{race_id},"芝\n"\r\n' for race_id in range(1, 200_001))
    ).encode("shift_jis")
    (tmp_path / "2019.csv").write_bytes(content)
    (tmp_path / "2020.csv").write_bytes(content + b"\xff")
    files_df = entry_files.read_folder(spark, str(tmp_path))
    loaded_df = entry_files.select_flat_entries(
        entry_files.parse_files(files_df, YEARS)
    )

    assert collect_column(files_df, "file_bytes", "file_year") == [None, None]
    assert loaded_df.where("race_id = record_no").groupBy(
        "file_year"
    ).count().collect() == [(2019, 200_000)]


def test_splitting_uses_less_memory_than_file_size(monkeypatch):
    monkeypatch.setattr(entry_files, "CHUNK_CHARACTERS", 10_000)
    monkeypatch.setattr(entry_files, "RECORDS_PER_BLOCK", 10)
    content = ("馬,芝・ダート\n" + f"{'あ' * 200},芝\n" * 20_000).encode("shift_jis")
    tracemalloc.start()
    try:
        num_blocks = sum(
            1 for _ in entry_files._read_validated_blocks(lambda: io.BytesIO(content))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert num_blocks == 2000 and peak_bytes < len(content) / 8


def test_features_from_files_match_sql_over_parsed_records(spark, tiny_dir, output):
    def with_entry_id(df):
        return df.select(
            (F.col("file_id") * 1_000_000 + F.col("record_no")).alias("entry_id"),
            *df.columns[2:],
        )

    files_df = read_table(spark, tiny_dir, "entry_files")
    parsed_entries = with_entry_id(
        entry_files.select_flat_entries(entry_files.parse_files(files_df, YEARS))
    ).toArrow()

    features_df = feature_tables.build_feature_sets_from_files(files_df, output)
    assert_same_rows(
        with_entry_id(features_df),
        run_sql("build_feature_sets", race_entries=parsed_entries),
    )


def test_csv_export_import_round_trip_preserves_text(spark, output, caplog):
    rng = random.Random(4)
    tokens = [
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "'",
        "~",
        "表",
        "ｱ",
        "　",
        "\x00",
        "\x1a",
    ]
    overrides = [
        {
            "file_year": 2019 + index % 2,
            "carried_weight": rng.choice([None, 1e-7, float("inf"), -3.3]),
        }
        | {
            name: "".join(rng.choices(tokens, k=rng.randint(1, 5)))
            for name in ("horse", "jockey")
        }
        for index in range(1000)
    ]
    raw_df = raw_entries(
        spark, [*overrides, {"race_id": -5, "age": None, "surface": None}]
    )
    export_dir = loading.export_years(raw_df, f"{output}/exported")

    assert_same_rows(
        loading.import_years(
            spark, export_dir, range(2019, 2022), f"{output}/imported"
        ),
        raw_df,
    )
    assert "no entries for 2021" in caplog.text
    for year, header in ((2019, "レースID"), (2020, "race_id")):
        assert header in next(
            Path(export_dir, f"file_year={year}").glob("*.csv")
        ).read_text("shift_jis")
