"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfwise.scratch import save

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a composite key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row as a ``document`` key and a ``row`` struct, to avoid column name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but is only safe for pure ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Used directly in a lambda, it is re-evaluated per element."""
    return transform(array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Materialize a narrow DataFrame, with a broadcast hint if within ``max_rows``. Larger ones use a shuffle join."""
    checkpoint = save(df, count=F.count("*"))
    return (
        broadcast(checkpoint.rows)
        if checkpoint.measures["count"] <= max_rows
        else checkpoint.rows
    )


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest ``key`` hashes, regardless of how ``df`` is partitioned.

    Rows are prefiltered by hash so that the sort does not receive ``max_rows`` rows from every task.
    """
    normalized_hash = xxhash64(key) / 2.0**64 + 0.5
    return (
        df.filter(normalized_hash * df.count() <= 2 * max_rows + 100)
        .orderBy(normalized_hash, *df.columns)
        .limit(max_rows)
    )
