"""Strict single-line CSV parsing. Spark's reader silently repairs malformed quoting, which uploads must reject."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    when,
)
from pyspark.sql.types import BooleanType, DataType, IntegralType

from shelfwise.functions.text import to_integer


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into raw fields, stopping before the first one with invalid quoting.

    A valid field is either double-quoted, with inner quotes doubled, or contains neither the separator nor a quote.
    """
    separator_pattern = rf"\x{{{ord(separator):x}}}"
    field_pattern = rf'"(?:[^"]++|"")*+"|[^"{separator_pattern}]*+'
    return regexp_extract_all(
        concat(line, lit(separator)), lit(rf"\G({field_pattern}){separator_pattern}"), 1
    )


def is_fully_parsed(fields: Column, line: Column, separator: str) -> Column:
    """Check whether ``split_raw_fields`` consumed the entire line."""
    return array_join(fields, separator) == line


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the result is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field's text to ``data_type``, returning null for invalid values."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast(data_type))
    return text.try_cast(data_type)
