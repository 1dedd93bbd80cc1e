"""Clean raw entries into typed rows of flat-race finishers. Transformations are stateless and support streaming."""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.config import DEFAULT_CONFIG, FeatureConfig
from formline.functions import text
from formline.operators.checks import require_columns
from formline.operators.layout import pushdown_barrier

# Sentinel values: the surface of jump races, and the odds of a runner that was not available for betting.
JUMP_SURFACE = "障"
NO_ODDS = "---"

# Race dates before this year are treated as data entry errors.
MIN_VALID_YEAR = 1900

REQUIRED_COLUMNS = (
    "file_year",
    "race_id",
    "horse",
    "race_date",
    "finish",
    "odds",
    "going",
    "surface",
)

KEPT = "kept"

# Drop reasons that indicate a malformed row. The other reasons mark valid rows that are out of scope.
QUARANTINE_REASONS = ("bad_odds", "bad_date", "no_race")

_PARSED_COLUMNS = {"finish": "_finish", "odds": "_odds", "race_date": "_race_date"}
_LENIENT_PARSERS = {"final_3f": text.to_decimal, "carried_weight": text.finite}


def is_jump() -> Column:
    """Return whether the row belongs to a jump race. A null surface counts as flat."""
    return F.col("surface").eqNullSafe(JUMP_SURFACE)


def clean_entries(
    raw_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows that ``with_drop_reason`` keeps, parsing numbers and dates and converting null markers to null.

    Rows are not deduplicated, and strings are neither trimmed nor case-folded.
    """
    valid_df = _with_parsed_columns(raw_df).where(_is_kept(config))
    return valid_df.select(
        *[_clean_column(name, data_type) for name, data_type in raw_df.dtypes]
    )


def with_drop_reason(
    raw_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``reason`` to the raw rows: the first matching drop rule, or ``kept``."""
    return (
        _with_parsed_columns(raw_df)
        .withColumn("reason", _drop_reason(config))
        .drop(*_PARSED_COLUMNS.values())
    )


def classify_raw_rows(
    raw_df: DataFrame, config: FeatureConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each row's ``reason``, with a ``clean`` struct for kept rows and a ``raw`` struct for quarantined rows."""
    clean_row = F.struct(
        *[_clean_column(name, data_type) for name, data_type in raw_df.dtypes]
    )
    reason = F.col("reason")
    classified_df = _with_parsed_columns(raw_df).withColumn(
        "reason", _drop_reason(config)
    )
    quarantined_row = F.when(
        reason.isin(*QUARANTINE_REASONS), F.struct(*raw_df.columns)
    )
    return classified_df.select(
        reason,
        F.when(reason == KEPT, clean_row).alias("clean"),
        quarantined_row.alias("raw"),
    )


def _with_parsed_columns(raw_df: DataFrame) -> DataFrame:
    require_columns(raw_df, REQUIRED_COLUMNS, "entries")
    return raw_df.select("*", _parse_columns())


@cache
def _parse_columns() -> Column:
    return pushdown_barrier(
        _finish=text.to_int(text.normalize_digits(F.col("finish"))),
        _odds=text.to_decimal(F.col("odds")),
        _race_date=text.first_date(F.col("race_date")),
    )


@cache
def _clean_column(name: str, data_type: str) -> Column:
    if name in _PARSED_COLUMNS:
        return F.col(_PARSED_COLUMNS[name]).alias(name)
    if name in _LENIENT_PARSERS:
        return _LENIENT_PARSERS[name](F.col(name)).alias(name)
    return (
        text.null_if_spelled(F.col(name)).alias(name)
        if data_type == "string"
        else F.col(name)
    )


@cache
def _is_kept(config: FeatureConfig) -> Column:
    """Build the row filter. Unlike a filter on ``reason``, it splits into predicates that Catalyst can push down."""
    return ~reduce(or_, _drop_rules(config).values())


@cache
def _drop_reason(config: FeatureConfig) -> Column:
    return F.coalesce(
        *[
            F.when(condition, reason)
            for reason, condition in _drop_rules(config).items()
        ],
        F.lit(KEPT)
    )


@cache
def _drop_rules(config: FeatureConfig) -> dict[str, Column]:
    """Map each drop reason to its condition, in order of precedence. Conditions never evaluate to null."""
    year = F.col("file_year")
    date = F.col("_race_date")
    return {
        "other_year": year.isNull()
        | (year < config.start_year)
        | (year >= config.end_year),
        "jump": is_jump(),
        "no_odds": F.col("odds").eqNullSafe(NO_ODDS),
        "no_finish": F.col("_finish").isNull(),
        "bad_odds": F.col("_odds").isNull()
        & text.null_if_spelled(F.col("odds")).isNotNull(),
        "bad_date": date.isNull() | (F.year(date) < MIN_VALID_YEAR),
        "no_race": F.col("race_id").isNull(),
    }
