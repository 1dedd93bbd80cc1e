"""Parse race results from the crawler's fetch log and build the crawl frontier of pending race ids."""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.functions import html, text
from formline.functions.arrays import let
from formline.operators.joins import lookup
from formline.operators.layout import pushdown_barrier, repartition_small_scan
from formline.operators.ranking import get_latest_records
from formline.operators.running import running_last, with_running_aggregates
from formline.operators.segments import plan_ordered_groups

# Result page layout: CSS classes of the result table and date box, minimum cell count of a runner row,
# zero-based cell positions, and the regex that extracts the horse id from a link.
RESULT_TABLE_CLASS = "race_table_01"
DATE_BOX_CLASS = "race_head_info"
MIN_RUNNER_CELLS = 12
FINISH_CELL = 0
FRAME_CELL = 1
NUMBER_CELL = 2
HORSE_CELL = 3
ODDS_CELL = 12
HORSE_LINK_PATTERN = "horse/([0-9]+)"

# Entry record fields: cell positions in a runner row, and regexes for the heading and course in the date box.
ENTRY_CELL_POSITIONS = {
    "finish": 0,
    "horse": 3,
    "sex_age": 4,
    "carried_weight": 5,
    "jockey": 6,
    "final_3f": 11,
    "odds": 12,
}
HEADING_PATTERN = r"(?s)\A([^ ]*) (.*)\z"
COURSE_PATTERN = r"(?s)\A(.)([0-9]+)m / (.*)\z"

# Sentinel finish position for a runner that did not finish.
NO_FINISH = 99

# The two-digit race id components that follow the year, with their maximum values. Each starts at 1.
RACE_ID_PARTS = {"track_no": 10, "meeting_no": 6, "day_no": 12, "race_no": 12}

HTTP_OK, HTTP_NOT_FOUND = 200, 404

RUNNER_COLUMNS = ("race_date", "finish", "frame_no", "horse_no", "horse_id", "odds")
_COURSE_PARTS = ("surface", "distance", "going")


def parse_pages(pages: DataFrame, *, for_entries: bool = False) -> DataFrame:
    """Parse each fetch's HTML into ``page_state``, ``race_date``, ``first_bad_row`` and a ``runners`` array.

    ``page_state`` is ``http_error``, ``no_table``, ``bad_date``, ``bad_row`` or ``ok``. One malformed runner fails
    the whole page, since a missing runner would distort every per-race metric. Pages are parsed before any
    aggregation, so the raw HTML of a large log is never shuffled. Also supports streaming DataFrames.

    Set ``for_entries`` to also keep the text fields required by ``extract_entry_cells``.
    """
    df = repartition_small_scan(pages)
    for step in _parsing_steps(for_entries):
        df = df.select("*", step)
    return df.select(
        "fetch_id",
        "race_id",
        "crawl_year",
        "fetched_at",
        "page_state",
        "race_date",
        F.when(F.col("page_state") == "bad_row", F.col("first_bad_row")).alias(
            "first_bad_row"
        ),
        F.when(F.col("page_state") == "ok", F.col("found"))
        .otherwise(F.array())
        .alias("runners"),
        *(("heading", "course") if for_entries else ()),
    )


def deduplicate_fetches(parsed: DataFrame) -> DataFrame:
    """Return one row per ``fetch_id``, since the log may contain duplicates."""
    return get_latest_records(parsed, ["fetch_id"], ["fetched_at"])


def get_latest_pages(parsed: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each race's latest successful fetch, or its latest failure if none succeeded, with ``aggregates``."""
    return get_latest_records(parsed, ["race_id"], [page_precedence()], *aggregates)


def page_precedence() -> Column:
    """Return the sort key for a race's parsed pages. The page with the highest key takes precedence."""
    return _precedence(F.col("page_state") != "http_error")


def fetch_precedence() -> Column:
    """Return the equivalent of ``page_precedence`` for an unparsed fetch."""
    return _precedence(F.col("http_status").eqNullSafe(HTTP_OK))


def get_failed_pages(parsed: DataFrame) -> DataFrame:
    """Return the fetches with an HTTP or parse error, along with the failure reason."""
    return parsed.where(F.col("page_state") != "ok").select(
        "race_id", "fetch_id", "crawl_year", "page_state", "first_bad_row"
    )


def result_rows(parsed: DataFrame) -> DataFrame:
    """Explode each page into one row per runner."""
    runners = parsed.select(
        "fetch_id", "race_id", "crawl_year", "race_date", F.inline("runners")
    )
    horse_id = F.nullif(
        F.regexp_extract("horse_link", HORSE_LINK_PATTERN, 1), F.lit("")
    )
    return runners.withColumn("horse_id", horse_id).drop("horse_link")


def extract_entry_cells(parsed: DataFrame) -> DataFrame:
    """Return ``file_year``, ``row_no`` and the entry text fields per runner. Requires pages parsed ``for_entries``."""
    runners = parsed.select(
        "race_id", "crawl_year", "race_date", "heading", "course", F.inline("runners")
    )
    date_parts = [extract("race_date") for extract in (F.year, F.month, F.day)]
    return runners.withColumns(
        {
            **{name: F.col("cells")[name] for name in ENTRY_CELL_POSITIONS},
            "file_year": F.col("crawl_year"),
            "race_date": F.format_string("%04d年%d月%d日", *date_parts),
            "sex": F.substr("sex_age", F.lit(1), F.lit(1)),
            "age": F.substr("sex_age", F.lit(2)),
            **{
                name: F.regexp_extract("heading", HEADING_PATTERN, idx)
                for idx, name in enumerate(("meeting", "race_class"), 1)
            },
            **{
                name: F.regexp_extract("course", COURSE_PATTERN, idx)
                for idx, name in enumerate(_COURSE_PARTS, 1)
            },
        }
    )


def with_previous_race(results: DataFrame) -> DataFrame:
    """Add the horse's previous race date within the crawl year, the days since that race, and a debut flag."""
    df = results.withColumn(
        "_unknown",
        F.when(F.col("horse_id").isNull(), F.concat_ws("/", "race_id", "row_no")),
    )
    season_groups = plan_ordered_groups(
        df, ["crawl_year", "horse_id", "_unknown"], ["race_date", "race_id", "row_no"]
    )
    with_last_race = with_running_aggregates(
        df, season_groups, last_race_date=running_last(F.col("race_date"))
    ).drop("_unknown")
    return with_last_race.withColumns(
        {
            "days_since_last_race": F.datediff("race_date", "last_race_date"),
            "is_debut": F.col("last_race_date").isNull().cast("int"),
        }
    )


def generate_candidate_races(crawls: DataFrame) -> DataFrame:
    """Generate every possible race id, with its components, for each (``circuit``, ``crawl_year``)."""
    candidates = crawls
    race_id = F.col("circuit").cast("decimal(20)") * 10_000 + F.col("crawl_year")
    for part, max_value in RACE_ID_PARTS.items():
        candidates = candidates.withColumn(
            part, F.explode(F.sequence(F.lit(1), F.lit(max_value)))
        )
        race_id = race_id * 100 + F.col(part)
        if part == "track_no":
            # Repartition so the small input is not coalesced into a single task that runs every explode.
            parallelism = crawls.sparkSession.sparkContext.defaultParallelism
            candidates = candidates.repartition(
                parallelism, "circuit", "crawl_year", part
            )
    with_race_id = candidates.select(
        "circuit",
        "crawl_year",
        race_id.try_cast("bigint").alias("race_id"),
        *RACE_ID_PARTS,
    )
    return with_race_id.where(F.col("race_id").isNotNull())


def build_frontier(pages: DataFrame) -> DataFrame:
    """Return the logged crawls' candidate races that have no HTTP 200 or 404 response yet, with attempt counts."""
    fetch_stats = pages.groupBy("race_id").agg(
        F.count_distinct("fetch_id").alias("attempts"),
        F.bool_or(F.col("http_status").isin(HTTP_OK, HTTP_NOT_FOUND)).alias("settled"),
    )
    candidates = lookup(
        generate_candidate_races(pages.select("circuit", "crawl_year").distinct()),
        fetch_stats,
        ["race_id"],
    )
    return (
        candidates.where(~F.col("settled").eqNullSafe(True))
        .drop("settled")
        .fillna(0, "attempts")
    )


def _precedence(succeeded: Column) -> Column:
    return F.struct(succeeded.alias("succeeded"), "fetched_at", "fetch_id")


@cache
def _parsing_steps(for_entries: bool) -> tuple[Column, ...]:
    """Return the projections that derive ``page_state`` from ``html``. Each depends on columns from earlier steps."""
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    markup = F.col("markup")
    results = F.col("results")
    page_state = (
        F.when(~is_http_ok, "http_error")
        .when(results.isNull() | (results == ""), "no_table")
        .when(F.col("race_date").isNull(), "bad_date")
        .when(F.col("first_bad_row").isNotNull(), "bad_row")
        .otherwise("ok")
    )
    return (
        pushdown_barrier(
            markup=html.strip_non_content(F.when(is_http_ok, F.col("html")))
        ),
        pushdown_barrier(
            race_date=text.whole_date(
                html.text(
                    html.first_descendant_html(markup, "p", "div", DATE_BOX_CLASS)
                )
            ),
            results=html.first_with_class(markup, "table", RESULT_TABLE_CLASS),
        ),
        pushdown_barrier(found=_parse_runners(results, for_entries)),
        pushdown_barrier(
            first_bad_row=F.get(
                F.filter("found", lambda runner: ~_is_complete(runner)), 0
            )["row_no"]
        ),
        page_state.alias("page_state"),
        *(_extract_race_texts() if for_entries else ()),
    )


def _extract_race_texts() -> tuple[Column, ...]:
    date_box = F.col("box")
    return (
        pushdown_barrier(box=html.inner_html(F.col("markup"), "div", DATE_BOX_CLASS)),
        pushdown_barrier(
            heading_markup=F.get(html.all_inner_html(date_box, "h1"), 0),
            course_markup=F.get(html.all_inner_html(date_box, "p"), 1),
        ),
        pushdown_barrier(
            heading=html.text(F.col("heading_markup")),
            course=html.text(F.col("course_markup")),
        ),
    )


def _parse_runners(table: Column, for_entries: bool) -> Column:
    """Parse a result table into an array of runners, skipping the header row."""
    cells_by_row = F.transform(
        html.all_inner_html(table, "tr"), lambda row: html.all_inner_html(row, "td")
    )
    return F.array_compact(
        F.transform(
            cells_by_row,
            lambda cells, row_no: _parse_runner(cells, row_no, for_entries),
        )
    )


def _parse_runner(cells: Column, row_no: Column, for_entries: bool) -> Column:
    def parse_number(
        position: int, parser: Callable[[Column], Column] = text.to_int
    ) -> Column:
        return let(
            html.text(F.get(cells, position)),
            lambda cell: parser(text.normalize_digits(cell)),
        )

    def parse_odds(cell: Column) -> Column:
        return text.cast_if_matches(cell, r"[0-9]{1,9}(?:\.[0-9]+)?", "double")

    def extract_entry_fields() -> Column:
        cell_texts = F.transform(
            F.lit(list(ENTRY_CELL_POSITIONS.values())),
            lambda position: html.text(F.get(cells, position)),
        )
        return let(
            cell_texts,
            lambda values: F.struct(
                *[
                    values[idx].alias(name)
                    for idx, name in enumerate(ENTRY_CELL_POSITIONS)
                ]
            ),
        )

    runner = F.struct(
        row_no.alias("row_no"),
        F.coalesce(parse_number(FINISH_CELL), F.lit(NO_FINISH)).alias("finish"),
        parse_number(FRAME_CELL).alias("frame_no"),
        parse_number(NUMBER_CELL).alias("horse_no"),
        html.first_attribute(F.get(cells, HORSE_CELL), "a", "href").alias("horse_link"),
        parse_number(ODDS_CELL, parse_odds).alias("odds"),
        *([extract_entry_fields().alias("cells")] if for_entries else []),
    )
    return F.when((row_no > 0) & (F.size(cells) >= MIN_RUNNER_CELLS), runner)


def _is_complete(runner: Column) -> Column:
    return reduce(
        and_,
        [
            runner[name].isNotNull()
            for name in ("frame_no", "horse_no", "horse_link", "odds")
        ],
    )
