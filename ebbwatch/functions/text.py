"""Strict parsing of text fields. A value that does not parse becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    when,
)

from ebbwatch.functions.numeric import finite_or_null

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts alone are too lenient: they accept "2024" as a timestamp and "1d" as a number.
_TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"
_NUMBER_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"

# Matches a comma, then captures everything up to the next comma outside double quotes.
_CSV_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"?)*+)'


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, since an empty CSV field is a missing value."""
    return nullif(text, lit(""))


def _parse_column(name: str, pattern: str, data_type: str) -> Column:
    def cast_if_matches(text: Column) -> Column:
        return when(text.rlike(pattern), text.try_cast(data_type))

    # Try the raw value first: most values have no padding, and stripping costs more than parsing.
    return coalesce(cast_if_matches(col(name)), cast_if_matches(strip(name)))


def parse_time(name: str) -> Column:
    """Parse a valid YYYY-MM-DD, optionally with a space or T, HH:MM:SS and up to six decimals."""
    return _parse_column(name, _TIME_PATTERN, "timestamp_ntz")


def parse_number(name: str) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return finite_or_null(_parse_column(name, _NUMBER_PATTERN, "double"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Unlike `from_csv`, this needs no schema."""
    quote_aware = regexp_extract_all(concat(lit(","), line), lit(_CSV_FIELD_PATTERN))
    return when(line.contains('"'), quote_aware).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Remove a CSV field's enclosing quotes and unescape doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
