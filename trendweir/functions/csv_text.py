"""Strict parsing of individual CSV lines.

`from_csv` silently repairs malformed quoting, so it cannot identify which lines to reject.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, length, lit, regexp_extract_all, replace, when

# A quoted field with doubled inner quotes, or an unquoted field that does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'


def has_field_count(line: Column, count: int) -> Column:
    """Check whether a line consists of exactly `count` well-formed fields."""
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{count - 1}}}\z")


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields, preserving their quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(rf"\G({_FIELD_PATTERN}),"), 1)


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty. Whitespace is not trimmed."""
    inner = field.substr(lit(2), length(field) - 2)
    text = when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )
    return when(~field.isin("", '""'), text)
