"""Tests for exporting result pages to entry files. The HTML built here is synthetic."""

from datetime import UTC, datetime
from pathlib import Path

from formline.plans.collection import export_entry_files, failures_table
from formline.queries import collection, entries
from tests.support import assert_same_rows, collect_column, table


def make_page_fetch(race_id, year, header_html, sex_age="牝4"):
    horse_link = '<a href="/horse/1">A, &quot;B&quot;</a>'
    cells = [
        "中止",
        "2",
        "３",
        horse_link,
        sex_age,
        "54.5",
        "<b>NA</b>",
        *"....",
        "",
        "7.1",
    ]
    row = "".join(f"<td> {cell} </td>" for cell in cells)
    html = f'<h1>site name</h1><DIV class="race_head_info">{header_html}</div><p>ダ1m / 外</p><h1>foot note</h1>'
    html += f'<table class="race_table_01"><tr></tr><tr>{row}</tr></table>'
    fetch = {
        "fetch_id": race_id,
        "race_id": race_id,
        "crawl_year": year,
        "http_status": 200,
        "html": html,
    }
    return fetch | {"fetched_at": datetime(2023, 1, 1, tzinfo=UTC)}


def load_exported_entries(spark, output):
    return entries.load_entry_files(spark, output, from_files=True).drop(
        "file_id", "record_no"
    )


def test_export_parses_race_metadata_only_from_header_containing_date(spark, output):
    pages = [
        make_page_fetch(
            1,
            2020,
            "<div><h1>1回東京 3歳 未勝利</h1></div><p>2020年01月05日</p><p>芝1600m / 不良</p>",
        ),
        make_page_fetch(2, 2020, "<p>2020年1月5日</p>", sex_age="セ"),
        make_page_fetch(
            3,
            2020,
            "<h1>no_space</h1><p>2020年1月5日</p><p>芝右1600m / 良</p>",
            sex_age="",
        ),
    ]
    common_fields = (1, 2020, 3, 'A, "B"', "2020年1月5日", "中止", "7.1", None)

    assert sorted(
        export_entry_files(table(spark, "race_pages", pages), [2020], output).collect()
    ) == [
        (
            1,
            *common_fields,
            "不良",
            "芝",
            None,
            "3歳 未勝利",
            "1回東京",
            "牝",
            4,
            1600,
            54.5,
        ),
        (2, *common_fields, None, None, None, None, None, "セ", None, None, 54.5),
        (3, *common_fields, None, None, None, None, None, None, None, None, 54.5),
    ]


def test_rerun_overwrites_only_requested_years(spark, output):
    def export(years, *races):
        pages = [
            make_page_fetch(race_id, year, f"<p>{year}年1月5日</p>")
            for race_id, year in races
        ]
        export_entry_files(
            table(
                spark, "race_pages", [*pages, make_page_fetch(9, years[0], "no date")]
            ),
            years,
            output,
        )

    export([2018, 2019, 2020, 2021], (1, 2018), (2, 2019), (3, 2020))
    export([2019, 2020], (4, 2018), (5, 2019))

    assert collect_column(
        load_exported_entries(spark, output), "race_id", "race_id"
    ) == [1, 5]
    assert not Path(output, "2021").exists()
    assert (
        collect_column(failures_table(spark, output).read(), "page_state", "crawl_year")
        == ["bad_date"] * 2
    )


def test_sample_pages_round_trip_through_export_and_load(spark, small_dir, output):
    exported_df = collection.pages_to_entry_files(spark, small_dir, output)
    key_columns = ["race_id", "row_no", "horse_no"]

    assert_same_rows(
        exported_df.select(*key_columns),
        collection.collect_race_results(spark, small_dir).select(*key_columns),
    )
    assert_same_rows(
        load_exported_entries(spark, output),
        exported_df.where("NOT surface <=> '障'").select(
            *load_exported_entries(spark, output).columns
        ),
    )
    assert exported_df.dropna().count() > 0.8 * exported_df.count()
