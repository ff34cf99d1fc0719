"""Uploaded CSV files as typed rows, and the products and product history that they describe."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lag,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from shelfwise.functions import csv_syntax as syntax
from shelfwise.functions.text import strip_carriage_return
from shelfwise.operators.constraints import not_null_rules, row_rules
from shelfwise.operators.ranking import last_per_key
from shelfwise.schemas import DEFAULTS, PRODUCT
from shelfwise.scratch import materialize

UPLOAD_ORDER = ["file_no", "line_no"]


def parse_csv_lines(
    lines: DataFrame,
    schema: StructType,
    defaults: Mapping[str, Any] | None = None,
    rules: Mapping[str, Column] | None = None,
    separator: str = ",",
) -> DataFrame:
    """Type the data lines of CSV files whose first line is a header and whose rows do not span lines.

    The fields are the columns of ``schema``, in order. Trailing columns that have ``defaults`` are optional: a file
    has them up to the one that its header ends in. A line with the wrong fields, a value of the wrong type or a
    broken rule gets a ``reason`` and its ``rejected_text`` instead of values.
    """
    defaults = defaults or {}
    text = col("_text")
    fields = col("_fields")
    width = col("_width")
    cleaned = lines.select(
        *UPLOAD_ORDER, strip_carriage_return(col("line_text")).alias("_text")
    )
    headers = cleaned.filter(col("line_no") == 1)
    # Written down, this table is known to be small, and the lines are not shuffled to meet it.
    widths = materialize(
        headers.select(
            "file_no",
            _header_column_count(text, schema, defaults, separator).alias("_width"),
        )
    )

    texts = {
        f"_text_{index}": syntax.unquote_field(get(fields, index))
        for index in range(len(schema))
    }
    values, well_typed = {}, {}
    for index, (field, field_text) in enumerate(zip(schema, map(col, texts))):
        value = syntax.cast_field(field_text, field.dataType)
        default = lit(defaults.get(field.name)).cast(field.dataType)
        values[field.name] = when(width > index, value).otherwise(default)
        well_typed[f"bad_{field.name}"] = (
            field_text.isNull() | col(field.name).isNotNull()
        )

    reason = when(~syntax.is_fully_parsed(fields, text, separator), "bad_quoting")
    reason = reason.when(size(fields) != width, "field_count")
    for name, rule in (well_typed | not_null_rules(schema) | dict(rules or {})).items():
        reason = reason.when(~rule, name)
    accepted = col("reason").isNull()
    row = struct(
        accepted.alias("accepted"),
        *(when(accepted, col(name)).alias(name) for name in schema.names),
        "reason",
        when(~accepted, text).alias("rejected_text"),
    )
    return (
        cleaned.filter((col("line_no") > 1) & (text != ""))
        .join(widths, "file_no")
        .withColumn("_fields", syntax.split_raw_fields(text, separator))
        .withColumns(texts)
        .withColumns(values)
        .withColumn("reason", reason)
        # A generator keeps later filters from being pushed below it, where each use of a field would parse it again.
        .select(*UPLOAD_ORDER, inline(array(row)))
    )


def parse_uploads(lines: DataFrame, separator: str = ",") -> DataFrame:
    """``parse_csv_lines`` for product uploads."""
    return parse_csv_lines(
        lines, PRODUCT, DEFAULTS["product"], row_rules("product"), separator
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """The typed rows, with their place in upload order."""
    return parsed.filter("accepted").drop("accepted", "reason", "rejected_text")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """The lines to quarantine, with their place, reason and text."""
    return parsed.filter(~col("accepted")).select(
        *UPLOAD_ORDER, "reason", "rejected_text"
    )


def latest_products(rows: DataFrame) -> DataFrame:
    """Each product's last accepted row in upload order."""
    return last_per_key(rows, ["product_id"], UPLOAD_ORDER)


def build_product_history(rows: DataFrame) -> DataFrame:
    """One row per version of a product: a file opens one if it leaves the product different from before.

    A product's rows are first reduced to its last one in each file, so its window holds one row per file at most.
    """
    tracked = [name for name in PRODUCT.names if name != "product_id"]
    by_file = Window.partitionBy("product_id").orderBy("file_no")
    state = struct(*tracked)
    return (
        last_per_key(rows, ["product_id", "file_no"], ["line_no"])
        .withColumn("changed", ~state.eqNullSafe(lag(state).over(by_file)))
        .filter("changed")
        .select(
            *PRODUCT.names,
            row_number().over(by_file).alias("version_no"),
            col("file_no").alias("from_file"),
            lead("file_no").over(by_file).alias("to_file"),
        )
    )


def _header_column_count(
    header: Column, schema: StructType, defaults: Mapping[str, Any], separator: str
) -> Column:
    """How many of the schema's columns a file with this header has."""
    required = len(schema)
    while required and schema.names[required - 1] in defaults:
        required -= 1
    width = lit(required)
    for index in range(required, len(schema)):
        width = when(
            header.endswith(separator + schema.names[index]), index + 1
        ).otherwise(width)
    return width
