"""Parse CSV text into records and fields. The regex patterns behave the same in Java and Python."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'

# A quote is special only at the start of a field. Text after the closing quote is part of the field.
FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+(?![^\r\n])"


def split_records(text: Column) -> Column:
    """Split well-formed CSV text into records. Empty lines are skipped, and quoted fields may span lines."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""
    unquoted_fields = F.transform(
        F.regexp_extract_all(
            F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
        ),
        _unquote,
    )
    return F.when(record.contains('"'), unquoted_fields).otherwise(F.split(record, ","))


def _unquote(cell: Column) -> Column:
    content, suffix = (
        F.regexp_extract(cell, f'(?s)"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)
