"""Remove boilerplate lines shared by many documents, such as menus and footers, using only built-in Spark functions.

Finding duplicates shuffles 128-bit line hashes rather than text, and produces one compressed bitmap per document.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    lag,
    lit,
    md5,
    posexplode_outer,
    rank,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from shelfwise.llm.documents import (
    WHITESPACE,
    ascii_lower,
    document_key,
    to_keyed_rows,
    bind_once,
    text_or_empty,
)
from shelfwise.scratch import materialize, save

# Lines sampled per partition to detect hot keys. A line is hot if it would fill about half a shuffle partition.
_SAMPLES_PER_PARTITION = 200


def build_keep_bitmaps(
    docs: DataFrame, min_documents: int = 10, keep_first: bool = False
) -> DataFrame:
    """Return ``document``, ``n_lines``, ``n_dropped`` and a ``keep`` bitmap for each document with lines to drop.

    Texts are split on line feeds, and lines are compared after trimming whitespace and lowercasing A-Z. If a line
    appears in at least ``min_documents`` documents, all occurrences are dropped; ``keep_first`` retains the first by
    ``doc_id`` and position. ``keep`` is run-length encoded as the 0-based ``first`` and ``last`` line of each kept run.

    Blank lines are always kept, and a null or empty text is one blank line. Rows with the same id and text count as one
    document. Different texts are different documents even if their ids are equal or null. Null ids sort first.
    """
    saved = save(_hash_lines(docs), count=count("*"))
    lines = saved.rows
    hot_keys = broadcast(
        materialize(_aggregate_hot_lines(lines, saved.measures["count"]))
    )
    is_first = (struct("document", "position") == col("first_place")).alias("is_first")
    line_stats = _scan_sorted_lines(
        lines.join(hot_keys, "line_hash", "left_anti")
    ).unionByName(
        lines.join(hot_keys, "line_hash").select(
            *lines.columns, "n_documents", is_first
        )
    )
    dropped = line_stats.filter(
        (col("n_documents") >= min_documents) & ~(col("is_first") & lit(keep_first))
    )
    gaps = dropped.groupBy("document", "n_lines").agg(
        sort_array(collect_set("position")).alias("gaps")
    )
    keep = _ranges_between_gaps(col("gaps"), col("n_lines"))
    bitmaps = materialize(
        gaps.select(
            "document", "n_lines", size("gaps").alias("n_dropped"), keep.alias("keep")
        )
    )
    saved.discard()
    return bitmaps


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input ``row`` as a struct with ``n_lines``, ``n_dropped`` and ``kept_text``. Null text stays null."""
    text = col("row.text").cast("string")
    kept_positions = flatten(
        transform("keep", lambda run: sequence(run["first"], run["last"]))
    )
    kept_lines = bind_once(
        _split_lines(text),
        lambda lines: transform(kept_positions, lambda position: lines[position]),
    )
    # A partition's bitmaps are much smaller than its texts, so a shuffle hash join is safe and avoids sorting the texts.
    return (
        to_keyed_rows(docs)
        .join(bitmaps.hint("shuffle_hash"), "document", "left")
        .select(
            "row",
            coalesce("n_lines", array_size(_split_lines(text)), lit(1))
            .cast("long")
            .alias("n_lines"),
            coalesce("n_dropped", lit(0)).cast("long").alias("n_dropped"),
            when(col("keep").isNull(), text)
            .otherwise(array_join(kept_lines, "\n"))
            .alias("kept_text"),
        )
    )


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    doc_lines = docs.select(
        document_key(), _split_lines(text_or_empty()).alias("lines")
    )
    with_counts = doc_lines.select("document", "lines", size("lines").alias("n_lines"))
    trimmed_line = btrim("line", lit(WHITESPACE))
    return (
        with_counts.select(
            "document", "n_lines", posexplode_outer("lines").alias("position", "line")
        )
        .filter(trimmed_line != "")
        .select(
            unhex(md5(ascii_lower(trimmed_line))).alias("line_hash"),
            "document",
            "position",
            "n_lines",
        )
    )


def _scan_sorted_lines(lines: DataFrame) -> DataFrame:
    """Add ``n_documents`` and ``is_first`` by range-partitioning on line hash and sorting by document and position."""
    hash_window = Window.partitionBy("line_hash")
    ordered_window = hash_window.orderBy("document", "position")
    is_new_document = ~lag("document").over(ordered_window).eqNullSafe(col("document"))
    return (
        lines.repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", "document", "position")
        .withColumns(
            {
                "is_first": rank().over(ordered_window) == 1,
                "opens_document": is_new_document,
            }
        )
        .select(
            *lines.columns,
            count_if("opens_document").over(hash_window).alias("n_documents"),
            "is_first"
        )
    )


def _aggregate_hot_lines(lines: DataFrame, line_count: int) -> DataFrame:
    """Return the exact document count and first occurrence of lines frequent enough to skew a range partition.

    There are at most about two such lines per partition. They use map-side aggregation instead of a sort. Sampling only
    decides which lines take this path and does not affect the final result.
    """
    sample_size = _SAMPLES_PER_PARTITION * int(
        lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_counts = (
        lines.sample(sample_size / max(line_count, sample_size), seed=0)
        .groupBy("line_hash")
        .count()
    )
    hot_keys = sample_counts.filter(col("count") >= _SAMPLES_PER_PARTITION // 2)
    return (
        lines.join(broadcast(hot_keys), "line_hash", "left_semi")
        .groupBy("line_hash")
        .agg(
            count_distinct("document").alias("n_documents"),
            F.min(struct("document", "position")).alias("first_place"),
        )
    )


def _ranges_between_gaps(gaps: Column, length: Column) -> Column:
    runs = zip_with(
        array_prepend(gaps, -1),
        array_append(gaps, length),
        lambda prev_gap, next_gap: struct(
            (prev_gap + 1).alias("first"), (next_gap - 1).alias("last")
        ),
    )
    return F.filter(runs, lambda run: run["first"] <= run["last"])
