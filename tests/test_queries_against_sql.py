"""Compare queries with their reference SQL, using the sample tables plus edge-case rows."""

from importlib.resources import files

import pytest

from formline.cli import discover_commands
from formline.features.categories import DICTIONARY_BYTES_SETTING
from formline.queries import entries, features
from formline.session import session_setting
from formline.sources.tables import SCHEMAS
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    append_to_table,
    assert_same_rows,
    run_sql,
    read_arrow_table,
    table,
)

QUERIES_WITH_SQL = [
    name
    for name in discover_commands()
    if (files("formline.queries") / "sql" / f"{name}.sql").is_file()
]


@pytest.fixture(scope="module")
def odd_dir(spark, tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        append_to_table(data_dir, name, read_arrow_table(tiny_dir, name))
    for name, records in EDGE_CASE_ROWS.items():
        append_to_table(data_dir, name, table(spark, name, records))
    return str(data_dir)


def test_category_encoding_matches_sql_when_dictionaries_exceed_broadcast_limit(
    spark, odd_dir
):
    with session_setting(spark, DICTIONARY_BYTES_SETTING, "8000"):
        assert_same_rows(
            features.numeric_model_input(spark, odd_dir),
            run_sql("numeric_model_input", odd_dir),
        )


def test_csv_round_trip_replaces_only_characters_unsupported_by_shift_jis(
    spark, odd_dir
):
    def round_trip_shift_jis(value):
        return (
            value.encode("shift_jis", "replace").decode("shift_jis")
            if isinstance(value, str)
            else value
        )

    input_rows = read_arrow_table(odd_dir, "race_entries").to_pylist()
    converted_rows = [
        {name: round_trip_shift_jis(value) for name, value in row.items()}
        for row in input_rows
    ]
    expected = run_sql(
        "yearly_csv_round_trip",
        race_entries=table(spark, "race_entries", converted_rows).toArrow(),
    )

    assert_same_rows(entries.yearly_csv_round_trip(spark, odd_dir), expected)
