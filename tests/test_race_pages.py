"""Test result page parsing against a reference built on Python's HTMLParser. The edge-case pages are synthetic."""

import re
from datetime import UTC, date, datetime
from html.parser import HTMLParser
from pathlib import Path
from xml.etree.ElementTree import Element, SubElement

import pytest

from formline.features.cleaning import clean_entries
from formline.features.runners import reconcile
from formline.plans import collection
from formline.queries import collection as queries
from formline.sources import race_pages
from formline.sources.tables import create_local_dataframe
from tests.support import (
    append_to_table,
    assert_same_rows,
    collect_column,
    raw_entries,
    read_arrow_table,
    table,
)


class HtmlTreeParser(HTMLParser):
    def __init__(self, markup):
        super().__init__()
        self.open = [Element("root")]
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        self.open.append(SubElement(self.open[-1], tag, dict(attrs)))

    def handle_endtag(self, tag):
        while (
            any(element.tag == tag for element in self.open)
            and self.open.pop().tag != tag
        ):
            pass

    def handle_data(self, data):
        SubElement(self.open[-1], "text").text = data

    def first(self, tag, class_name):
        return next(
            (
                element
                for element in self.open[0].iter(tag)
                if class_name in element.get("class", "").split()
            ),
            None,
        )


def get_element_text(element):
    return "".join(element.itertext()).strip()


def parse_runner(cells):
    def parse_number(index, fraction_pattern=""):
        match = re.fullmatch(
            f"[0-9０-９]{{1,9}}{fraction_pattern}",
            get_element_text(cells[index]) if index < len(cells) else "",
        )
        return match and (float if fraction_pattern else int)(match[0])

    link = cells[3].find(".//a")
    required_fields = {
        "frame_no": parse_number(1),
        "horse_no": parse_number(2),
        "odds": parse_number(12, r"(\.[0-9０-９]+)?"),
    }
    if link is None or link.get("href") is None or None in required_fields.values():
        return None
    horse_match = re.search("horse/([0-9]+)", link.get("href"))
    return required_fields | {
        "finish": 99 if parse_number(0) is None else parse_number(0),
        "horse_id": horse_match and horse_match[1],
    }


def parse_fetch_with_python(fetch):
    """Return the page state, first invalid row number and parsed runners for a fetch."""
    if fetch["http_status"] != 200:
        return "http_error", None, []
    tree = HtmlTreeParser(fetch["html"] or "")
    results_table = tree.first("table", "race_table_01")
    if results_table is None:
        return "no_table", None, []
    try:
        race_date = datetime.strptime(
            get_element_text(tree.first("div", "race_head_info").find(".//p")),
            "%Y年%m月%d日",
        ).date()
    except (AttributeError, ValueError):
        return "bad_date", None, []
    rows = {
        row_no: list(row.iter("td"))
        for row_no, row in enumerate(results_table.iter("tr"))
    }
    runners = {
        row_no: parse_runner(cells)
        for row_no, cells in rows.items()
        if row_no and len(cells) >= 12
    }
    if None in runners.values():
        return (
            "bad_row",
            min(row_no for row_no, runner in runners.items() if runner is None),
            [],
        )
    return (
        "ok",
        None,
        [
            fetch | runner | {"row_no": row_no, "race_date": race_date}
            for row_no, runner in runners.items()
        ],
    )


def make_row_html(
    finish="1", number="3", link='<a href="/horse/007/">A</a>', odds="2.5", cells=13
):
    return f"<tr>{''.join(f'<td>{cell}</td>' for cell in [finish, '2', number, link, *[''] * 8, odds][:cells])}</tr>"


def make_page_html(
    *rows, head="<p>2020年1月5日</p>", opening='<table class="race_table_01">'
):
    return f'<div class="race_head_info">{head}</div>{opening}<tr><th>着順</th></tr>{"".join(rows)}</table>'


def make_fetch_records(pages):
    defaults = {
        "circuit": 0,
        "crawl_year": 2020,
        "url": "",
        "fetched_at": datetime(2020, 2, 1, tzinfo=UTC),
    }
    overrides = [page if isinstance(page, dict) else {"html": page} for page in pages]
    return [
        defaults | {"fetch_id": -index, "race_id": index, "http_status": 200} | override
        for index, override in enumerate(overrides, start=1)
    ]


EDGE_CASE_PAGES = {
    make_page_html(): "ok",
    make_page_html(
        make_row_html(cells=5),
        make_row_html(finish="中止"),
        make_row_html(finish="１２", odds="１.５"),
        make_row_html(finish="0"),
    ): "ok",
    make_page_html(
        make_row_html(finish="&nbsp;<b>&#49;</b>&#xFF10;　", odds="1&period;5")
    ): "ok",
    make_page_html(
        make_row_html(link="<A title='href=\"x\"' HREF = /horse&#47;12>"),
        make_row_html(link='<abbr></abbr><a href="">'),
    ): "ok",
    make_page_html(
        make_row_html(),
        opening="<TABLE summary='a > b' data-class='x' CLASS=race_table_01>",
    ): "ok",
    make_page_html(
        make_row_html(),
        head="<div><pre>x</pre></div><P class=day>\n2020年<b>01</b>月05日</P>",
    ): "ok",
    f"<!-- {make_page_html(make_row_html(odds='x'))} --><script>'{make_page_html()}'</script>{make_page_html(make_row_html(), f'<!-- {make_row_html()} -->')}{make_page_html()}": "ok",
    make_page_html(
        make_row_html(),
        opening='<table data-class="race_table_01" class="race_table_01_flash">',
    ): "no_table",
    make_page_html(
        make_row_html(), opening="<table title=\"class='race_table_01'\">"
    ): "no_table",
    make_page_html(make_row_html(), head="") + "<p>2020年1月5日</p>": "bad_date",
    make_page_html(make_row_html(), head="<p>2020年1月5日(日)</p>"): "bad_date",
    make_page_html(make_row_html(odds="---"), head="<p>2020年2月30日</p>"): "bad_date",
    make_page_html(
        make_row_html(), make_row_html(cells=12), make_row_html(odds="---")
    ): "bad_row",
    make_page_html(
        make_row_html(link='<a name="x"></a><a href="/horse/1/"></a>')
    ): "bad_row",
    make_page_html(make_row_html(number="1234567890")): "bad_row",
}


@pytest.fixture(scope="module")
def pages_dir(spark, small_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pages")
    append_to_table(data_dir, "race_pages", read_arrow_table(small_dir, "race_pages"))
    append_to_table(
        data_dir,
        "race_pages",
        table(spark, "race_pages", make_fetch_records([*EDGE_CASE_PAGES, None]) * 2),
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def read_pages(pages_dir):
    fetches_by_id = {
        fetch["fetch_id"]: fetch
        for fetch in read_arrow_table(pages_dir, "race_pages").to_pylist()
    }
    return [
        (fetch, *parse_fetch_with_python(fetch)) for fetch in fetches_by_id.values()
    ]


def test_edge_case_pages_have_expected_states():
    assert [
        parse_fetch_with_python(fetch)[0]
        for fetch in make_fetch_records(EDGE_CASE_PAGES)
    ] == list(EDGE_CASE_PAGES.values())


def test_result_rows_match_python_parser(spark, pages_dir, read_pages):
    expected = [runner for *_, runners in read_pages for runner in runners]

    assert_same_rows(queries.page_result_rows(spark, pages_dir), expected)


def test_page_audit_matches_python_parser(spark, pages_dir, read_pages):
    expected = [
        fetch
        | {"page_state": state, "first_bad_row": bad_row, "result_rows": len(runners)}
        for fetch, state, bad_row, runners in read_pages
    ]

    assert_same_rows(queries.page_audit(spark, pages_dir), expected)


def test_collected_results_match_python_reference_on_latest_pages(
    spark, pages_dir, read_pages, short_segments
):
    sorted_pages = sorted(
        read_pages, key=lambda page: (page[0]["fetched_at"], page[0]["fetch_id"])
    )
    latest_by_race = {
        fetch["race_id"]: runners
        for fetch, state, _, runners in sorted_pages
        if state != "http_error" and 2018 <= fetch["crawl_year"] <= 2022
    }
    last_dates, expected = {}, []
    for runner in sorted(
        sum(latest_by_race.values(), []),
        key=lambda row: (row["race_date"], row["race_id"], row["row_no"]),
    ):
        key = (runner["crawl_year"], runner["horse_id"])
        last_date = last_dates.get(key) if runner["horse_id"] else None
        days = last_date and (runner["race_date"] - last_date).days
        expected.append(
            runner
            | {
                "last_race_date": last_date,
                "days_since_last_race": days,
                "is_debut": int(not last_date),
            }
        )
        last_dates[key] = runner["race_date"]

    assert_same_rows(queries.collect_race_results(spark, pages_dir), expected)


def test_rerun_overwrites_only_requested_year_partitions(spark, output):
    initial_fetches = make_fetch_records(
        [
            {"crawl_year": year, "html": make_page_html(make_row_html())}
            for year in (2019, 2020, 2021)
        ]
    )
    rerun_fetches = make_fetch_records(
        [
            {"crawl_year": 2020, "html": make_page_html(make_row_html(odds="9"))},
            {"crawl_year": 2021, "html": "gone"},
        ]
    )
    collection.collect_results(
        table(spark, "race_pages", initial_fetches), range(2018, 2022), output
    )
    collection.collect_results(
        table(spark, "race_pages", rerun_fetches), range(2020, 2022), output
    )

    results_df = collection.results_table(spark, output).read().orderBy("crawl_year")
    assert results_df.select(
        "crawl_year", "odds", "horse_id", "race_date"
    ).collect() == [
        (2019, 2.5, "007", date(2020, 1, 5)),
        (2020, 9.0, "007", date(2020, 1, 5)),
    ]
    assert collection.failures_table(spark, output).read().select(
        "crawl_year", "page_state"
    ).collect() == [(2021, "no_table")]
    assert not list(Path(output).rglob("crawl_year=2018"))


def test_collect_odds_overwrites_only_incoming_races(spark, output):
    def make_snapshots_df(prices_by_race):
        defaults = {"snapshot_id": 1, "collected_at": datetime(2022, 1, 1, tzinfo=UTC)}
        records = [
            defaults | {"race_id": race_id, "prices": prices}
            for race_id, prices in prices_by_race.items()
        ]
        return table(spark, "odds_snapshots", records)

    collection.collect_odds(
        make_snapshots_df({1: [(1, 2.0), (2, 3.0)], -2: [(1, 4.0)], 3: [(1, 5.0)]}),
        output,
    )
    updated_df = collection.collect_odds(
        make_snapshots_df({1: [(2, 9.0)], 3: []}), output
    )

    assert sorted(updated_df.drop("snapshot_id").collect()) == [
        (-2, 1, 4.0),
        (1, 2, 9.0),
    ]
    assert collection.read_race_odds(spark, output, -2).collect() == [(-2, 1, 4.0, 1)]


def test_crawl_generates_8640_candidate_races(spark):
    crawls_df = create_local_dataframe(
        spark, [(3, 2020), (2_000_000_000, 2020)], "circuit int, crawl_year int"
    )
    race_ids = collect_column(
        race_pages.generate_candidate_races(crawls_df), "race_id", "race_id"
    )

    assert (len(set(race_ids)), race_ids[0], race_ids[-1]) == (
        8640,
        3_2020_01_01_01_01,
        3_2020_10_06_12_12,
    )


def test_reconcile_compares_last_row_per_runner_for_races_in_both_sources(spark):
    first_race_rows = [
        (1, 1, 1, 9, 9.0),
        (1, 1, 2, 1, 2.5),
        (1, 2, 3, 1, 2.5),
        (1, 3, 4, 99, 2.5),
    ]
    schema = "race_id bigint, horse_no int, row_no int, finish int, odds double"
    pages_df = create_local_dataframe(
        spark, [*first_race_rows, (2, 1, 1, 1, 2.5), (4, 1, 1, 1, 2.5)], schema
    )
    entry_overrides = [
        {},
        {"horse_no": 2},
        {"horse_no": 2, "odds": None},
        {"horse_no": 4},
        {"race_id": 3},
    ]
    entries_df = clean_entries(
        raw_entries(spark, [*entry_overrides, {"race_id": 4, "horse_no": None}])
    )

    assert sorted(reconcile(pages_df, entries_df).collect()) == [
        (1, 1, 1, 2.5, 1, 2.5, "same"),
        (1, 2, 1, 2.5, 1, None, "differs"),
        (1, 3, 99, 2.5, None, None, "only_page"),
        (1, 4, None, None, 1, 2.5, "only_entry"),
        (4, 1, 1, 2.5, None, None, "only_page"),
    ]
