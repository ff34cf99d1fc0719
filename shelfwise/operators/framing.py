"""Assign each dump line to its record without collecting a whole record or file in one task.

Parsing a line depends on the preceding lines: the last ``Id:`` line, the first end line after it, and the counts
declared by ``categories`` lines. Files are split into blocks with a fixed number of lines. Window functions compute
this state within a block, and a table with one row per block carries it over for records that span blocks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    greatest,
    lag,
    lit,
    rtrim,
    sort_array,
    struct,
    when,
)

from shelfwise.functions import dump_syntax as syntax
from shelfwise.functions.text import strip_start, to_integer, strip_carriage_return

BLOCK_LINES = 32_768

_BLOCK = ["file_no", "block"]


def frame_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Annotate each line with its record and section, dropping lines that belong to no record.

    Besides ``file_no``, ``line_no`` and ``text``, a row has its record's ``record_no`` and ``product_id``, its own
    ``key``, and ``part``: ``head``, ``end`` (the end line), ``review`` (within the downloaded count) or ``tail``.
    ``opens`` flags a record's first line, and ``is_path`` flags the head lines covered by a ``categories`` count.
    """
    block_rows = lines.withColumn("block", expr(f"line_no div {block_lines:d}"))
    add_markers = _make_line_marker()
    # Also keep each block's first line, so that a block entirely inside one long record still gets a state row.
    marker_candidates = block_rows.filter(
        syntax.is_marker_candidate(col("line_text"))
        | (col("line_no") % block_lines == 0)
    )
    joined = _forward_fill_in_block(add_markers(block_rows.repartition(*_BLOCK))).join(
        _compute_carryover_state(add_markers(marker_candidates)), _BLOCK
    )

    def get_carryover(field: str) -> Column:
        return when(col("opened") == 0, col("open")[field])

    line_no = col("line_no")
    end = coalesce(get_carryover("end"), "end")
    part = (
        when(end.isNull(), "head")
        .when(line_no == end.line_no, "end")
        .when(line_no - end.line_no <= end.downloaded, "review")
        .otherwise("tail")
    )
    in_path_range = line_no <= greatest(
        get_carryover("last_path_line"), "last_path_line", lit(0)
    )
    return joined.select(
        "file_no",
        (coalesce("open.record_no", lit(0)) + col("opened")).alias("record_no"),
        "line_no",
        coalesce(get_carryover("product_id"), "product_id").alias("product_id"),
        part.alias("part"),
        (end.isNull() & in_path_range).alias("is_path"),
        "opens",
        "key",
        "text",
    ).filter(col("record_no") > 0)


def assemble_record_texts(
    lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return one row per record with its full text, excluding trailing empty lines.

    Intended for manual inspection and tooling. The loaders never collect a record into a single row.
    """
    sorted_lines = sort_array(collect_list(struct("line_no", "text")))
    last_nonempty_line = F.max(when(col("text") != "", col("line_no")))
    return (
        frame_lines(lines, block_lines)
        .groupBy("file_no", "record_no")
        .agg(
            (last_nonempty_line - F.min("line_no") + 1).alias("line_count"),
            rtrim(array_join(sorted_lines.text, "\n"), lit("\n")).alias("record_text"),
        )
    )


def _make_line_marker() -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the marker columns needed to parse subsequent lines."""
    text, key = col("text"), col("key")
    is_record_start = text.startswith(syntax.RECORD_LABEL)
    value = syntax.parse_line_value(text)
    end = struct("line_no", syntax.parse_downloaded_count(text).alias("downloaded"))
    cleaned_cols = {
        "text": strip_carriage_return(col("line_text")),
        "content": strip_start("line_text"),
    }
    selected_cols = [
        *_BLOCK,
        "line_no",
        text,
        syntax.parse_line_key(col("content")).alias("key"),
    ]
    marker_cols = {
        "opens": is_record_start,
        "product_id": when(is_record_start, to_integer(value, "long")),
        "end": when(key.isin("reviews", syntax.DISCONTINUED), end),
        "last_path_line": when(key == "categories", col("line_no") + to_integer(value)),
    }
    return (
        lambda df: df.withColumns(cleaned_cols)
        .select(*selected_cols)
        .withColumns(marker_cols)
    )


def _forward_fill_in_block(marked_lines: DataFrame) -> DataFrame:
    """Forward-fill the marker columns within each record and block."""
    block_window = Window.partitionBy(*_BLOCK).orderBy("line_no")
    record_window = Window.partitionBy(*_BLOCK, "opened").orderBy("line_no")
    return marked_lines.withColumn(
        "opened", count_if("opens").over(_cumulative_window(block_window))
    ).withColumns(
        {
            "product_id": first("product_id").over(_cumulative_window(record_window)),
            "end": first("end", ignorenulls=True).over(
                _cumulative_window(record_window)
            ),
            "last_path_line": F.max("last_path_line").over(
                record_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _compute_carryover_state(marked_lines: DataFrame) -> DataFrame:
    """Return one row per block with ``open``, the record state carried over from the preceding blocks."""
    line_no = col("line_no")
    last_record_start = F.max(when(col("opens"), line_no).otherwise(0)).over(
        Window.partitionBy(*_BLOCK)
    )

    def get_last_record_value(column: str) -> Column:
        return when(line_no >= col("last_opening"), col(column))

    block_summaries = (
        marked_lines.withColumn("last_opening", last_record_start)
        .groupBy(*_BLOCK)
        .agg(
            count_if("opens").alias("opened"),
            F.max(get_last_record_value("product_id")).alias("product_id"),
            F.min(get_last_record_value("end")).alias("end"),
            F.max(get_last_record_value("last_path_line")).alias("last_path_line"),
        )
    )
    file_window = Window.partitionBy("file_no").orderBy("block")
    record_window = _cumulative_window(
        Window.partitionBy("file_no", "record_no").orderBy("block")
    )
    block_end_state = struct(
        "record_no",
        F.max("product_id").over(record_window).alias("product_id"),
        F.min("end").over(record_window).alias("end"),
        F.max("last_path_line").over(record_window).alias("last_path_line"),
    )
    return (
        block_summaries.withColumn(
            "record_no", F.sum("opened").over(_cumulative_window(file_window))
        )
        .withColumn("at_block_end", block_end_state)
        .select(*_BLOCK, lag("at_block_end").over(file_window).alias("open"))
    )


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
