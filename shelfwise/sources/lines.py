"""Read and write delivered text files as a table of numbered lines: ``file_no``, ``line_no``, ``line_text``.

A delivery is either a single file, plain or compressed, or a ``file_no=N`` folder containing consecutive parts of one
file. Very large compressed files should be delivered in parts, since Spark would otherwise read them in a single task.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dense_rank,
    expr,
    first,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from shelfwise.scratch import materialize
from shelfwise.sources.catalog import read_table, table_path
from shelfwise.sources.files import SharedPath, files_digest

LINES_PER_CHUNK = 250_000

# The delivery number comes from the name of a multipart folder, or from the only number in the file's stem.
_FOLDER_NUMBER = r"^(.*/file_no=(-?[0-9]{1,19}))/"
_FILE_NUMBER = r"/[^/.0-9]*([0-9]{1,18})[^/.0-9]*(?:\.[^/]*)?$"
_URI_ESCAPE = r"%[0-9A-Fa-f]{2}"


def read_dump_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``dump_line`` table in ``source`` if it exists, otherwise the lines of the dump files there."""
    return _read_table_or_files(spark, source, "dump_line")


def read_upload_lines(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``upload_line`` table in ``source`` if it exists, otherwise the lines of the CSV files there."""
    return _read_table_or_files(spark, source, "upload_line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files at ``path``: a file, a folder or a glob.

    Delivery numbers are parsed from the names (``crawl-0007.txt.gz`` is 7). If no delivery has one, they are numbered
    from 1 in natural sort order of their paths. Duplicate numbers, or a mix of numbered and unnumbered deliveries, make
    the order ambiguous and are rejected. Invalid UTF-8 is replaced with U+FFFD.
    """
    text = scan_text(spark.read, path)
    files = text.inputFiles()
    if any(file.endswith(".parquet") for file in files):
        raise ValueError(f"Expected text files, but {path} holds Parquet tables.")
    sort_key = regexp_replace(
        regexp_replace(_delivery_path(), "[0-9]+", "0" * 20 + "$0"),
        "0*([0-9]{20})",
        "$1",
    )
    path_rank = (
        dense_rank().over(Window.orderBy(sort_key, _delivery_path())).cast("long")
    )
    file_no = extract_delivery_number() if _has_delivery_numbers(files) else path_rank
    return number_lines(materialize(count_lines(text)), file_no)


def write_lines(lines: DataFrame, folder: str, compression: str = "none") -> None:
    """Write numbered lines to a new ``folder`` as multipart deliveries, so each can be processed in parallel."""
    (
        lines.withColumn("piece", expr(f"line_no div {LINES_PER_CHUNK}"))
        .repartition("file_no", "piece")
        .sortWithinPartitions("file_no", "piece", "line_no")
        .select("file_no", "piece", "line_text")
        .write.partitionBy("file_no", "piece")
        .text(folder, compression=compression, lineSep="\n")
    )


def source_digest(spark: SparkSession, source: str, table: str) -> str:
    """Return a digest of the line ``table`` in ``source`` if it exists, otherwise of the text files there."""
    return files_digest(
        spark,
        [table_path(source, table) if _has_table(spark, source, table) else source],
    )


def scan_text(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Scan text files in batch or streaming mode, recording the input split of each line."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("line_text"),
    )


def extract_delivery_number(allow_pieces: bool = True) -> Column:
    """Extract the delivery number from the ``path`` column. A path without one fails the job."""
    folder_number = regexp_extract("path", _FOLDER_NUMBER, 2).try_cast("long")
    file_number = regexp_extract(
        regexp_replace("path", _URI_ESCAPE, "_"), _FILE_NUMBER, 1
    ).try_cast("long")
    number = (
        coalesce(folder_number, file_number)
        if allow_pieces
        else when(folder_number.isNull(), file_number)
    )
    return coalesce(
        number,
        raise_error(concat(lit("Expected a numbered delivery, but found "), "path")),
    )


def count_lines(text: DataFrame) -> DataFrame:
    """Add a split id and an increasing counter to ``scan_text`` output. Tasks read the lines of a split in order."""
    return text.withColumns(
        {
            "split": xxhash64("path", "split_start"),
            "counter": monotonically_increasing_id(),
        }
    )


def number_lines(staged_lines: DataFrame, file_no: Column) -> DataFrame:
    """Assign per-delivery line numbers to the materialized output of ``count_lines``, without sorting the lines.

    The counter gives a line's position in its split, and the line counts of the preceding splits give the split's
    offset in the delivery. The window functions process only one row per split.
    """
    splits = staged_lines.groupBy("split", "path", "split_start").agg(
        count("*").alias("line_count"), F.max("counter").alias("last_counter")
    )
    window = Window.partitionBy("file_no").orderBy(
        length("path"), "path", "split_start"
    )
    offset = when(
        _delivery_path() == first(_delivery_path()).over(window),
        F.sum("line_count").over(window) - col("last_counter"),
    ).otherwise(raise_error(concat(lit("Another delivery has the number of "), "path")))
    offsets = splits.withColumn("file_no", file_no).select(
        "split", "file_no", offset.alias("shift")
    )
    return staged_lines.join(materialize(offsets), "split").select(
        "file_no", (col("counter") + col("shift")).alias("line_no"), "line_text"
    )


def _read_table_or_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    return (
        read_table(spark, source, table)
        if _has_table(spark, source, table)
        else read_lines(spark, source)
    )


def _has_table(spark: SparkSession, source: str, table: str) -> bool:
    return (
        SharedPath(spark, source).is_folder()
        and SharedPath(spark, table_path(source, table)).exists()
    )


def _delivery_path() -> Column:
    return coalesce(nullif(regexp_extract("path", _FOLDER_NUMBER, 1), lit("")), "path")


def _has_delivery_numbers(paths: list[str]) -> bool:
    """Return whether the deliveries in ``paths`` are numbered. Raise if only some are, or if a number is duplicated."""
    deliveries_by_number: dict[int, str] = {}
    unnumbered_path = None
    for path in paths:
        if folder_match := re.search(_FOLDER_NUMBER, path):
            delivery = folder_match[1]
            number = int(folder_match[2])
        elif file_match := re.search(_FILE_NUMBER, re.sub(_URI_ESCAPE, "_", path)):
            delivery, number = path, int(file_match[1])
        else:
            unnumbered_path = path
            continue
        if deliveries_by_number.setdefault(number, delivery) != delivery:
            raise ValueError(
                f"The order is unclear, as {deliveries_by_number[number]} and {delivery} have the same number."
            )
    if deliveries_by_number and unnumbered_path:
        raise ValueError(
            f"The order is unclear, as {unnumbered_path} has no number and other deliveries have one."
        )
    return bool(deliveries_by_number)
