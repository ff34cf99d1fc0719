"""Whitespace, line ending and integer handling shared by both input formats."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    substring,
    when,
)

# The characters with Unicode's White_Space property, which is also what \s matches in a (?U) pattern.
WHITESPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_start(text: Column | str) -> Column:
    return ltrim(text, lit(WHITESPACE))


def strip_end(text: Column | str) -> Column:
    return rtrim(text, lit(WHITESPACE))


def strip_carriage_return(line: Column) -> Column:
    """Remove the single trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), substring(line, 1, length(line) - 1)).otherwise(
        line
    )


def to_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optionally signed ASCII integer, ignoring surrounding whitespace. Null if invalid or out of range."""
    return regexp_extract(text, r"(?U)^\s*+([+-]?[0-9]++)\s*+\z", 1).try_cast(data_type)


def concat_matching_labels(conditions: dict[str, Column]) -> Column:
    """Return the labels whose condition is true, comma-separated in the given order. Null is treated as false."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )
