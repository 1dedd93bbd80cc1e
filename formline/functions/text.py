"""Parse string columns into typed values. Every parser returns null for invalid input and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# Category assigned to missing values.
MISSING_CATEGORY = "nan"

_DATE_PATTERN = "([0-9]{4}年[0-9]{1,2}月[0-9]{1,2})日"


def null_if_spelled(text: Column, spellings: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace the text with null if it exactly matches one of the null markers in ``spellings``."""
    return F.when(~text.isin(*spellings), text)


def normalize_digits(text: Column) -> Column:
    """Replace full-width digits with ASCII digits."""
    # ``translate`` is several times slower than the rest of parsing, and nearly all values are already ASCII.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.translate(text, "０１２３４５６７８９", "0123456789")
    )


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast the text to ``data_type`` if it fully matches ``pattern``."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def to_int(text: Column) -> Column:
    """Parse one to nine ASCII digits as an int."""
    return cast_if_matches(text, "[0-9]{1,9}", "int")


def to_long(text: Column) -> Column:
    """Parse one to eighteen ASCII digits as a bigint."""
    return cast_if_matches(text, "[0-9]{1,18}", "bigint")


def to_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fractional part as a double, allowing surrounding spaces."""
    return cast_if_matches(text, r" *[0-9]+(?:\.[0-9]+)? *", "double")


def to_float(text: Column) -> Column:
    """Parse a finite number with an optional sign, fractional part and exponent as a double."""
    return finite(
        cast_if_matches(
            text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", "double"
        )
    )


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def first_date(text: Column) -> Column:
    """Parse the first ``YYYY年M月D日`` in the text, returning null if there is none or the date is invalid."""
    return _extract_date(text, _DATE_PATTERN)


def whole_date(text: Column) -> Column:
    """Parse the text as a date if it fully matches ``YYYY年M月D日``."""
    return _extract_date(text, rf"\A(?!0000){_DATE_PATTERN}\z")


def _extract_date(text: Column, pattern: str) -> Column:
    date_text = F.regexp_extract(text, pattern, 1)
    dash = F.lit("-")
    return F.replace(
        F.replace(date_text, F.lit("年"), dash), F.lit("月"), dash
    ).try_cast("date")


def to_category_string(value: Column) -> Column:
    """Cast a value to a category string, replacing null with ``MISSING_CATEGORY``."""
    return F.coalesce(value.cast("string"), F.lit(MISSING_CATEGORY))
