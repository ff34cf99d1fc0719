"""Detect benchmark items in documents, verbatim or with different numbers, names and units. Built-in functions only.

Both sides are normalized to templates: "Ann ran 5 km" and "Bob ran 12 miles" become ``<name> ran <number> <unit>``.
Sliding windows over the templates are joined by hash, and aligned windows are checked for consistent slot values.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_union,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    inline,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfwise.llm.documents import (
    broadcast_if_small,
    document_key,
    to_keyed_rows,
    index_range,
    text_or_empty,
)
from shelfwise.operators.skew import splittable
from shelfwise.scratch import keeping_only_result, materialize, save

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words, and common units of length, mass, volume, time, speed and money.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards
    mile miles mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros % percent degree degrees
""".split()

_TOKEN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,6}|[$€£¥%]"
_SPACE_AND_NAME = r" \p{Lu}\p{Ll}[^ ]*"
_SPACE_AND_NUMERAL = " [0-9][^ ]*"

# Windows with fewer non-placeholder words than this are too generic as templates, so they match on tokens instead.
_MIN_PLAIN_WORDS = 3

# Broadcast up to this many benchmark window keys, so that only matching document windows are shuffled.
_MAX_BROADCAST_WINDOWS = 10_000_000


@keeping_only_result
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_copied_tokens: int = 13,
    min_coverage: float = 0.8,
    min_item_tokens: int = 5,
) -> DataFrame:
    """Return one row per ``document`` key and benchmark item (``item_id``, ``text``) leaked in that document.

    Tokens are words, numbers and currency or percent signs; case and punctuation are ignored. Capitalised words are
    treated as names. An item has leaked if windows of ``window`` tokens match at least ``min_copied_tokens`` of its
    tokens verbatim, or if windows with consistent slots cover at least the fraction ``min_coverage`` of it. Slots are
    consistent if names and units map one-to-one. Numbers are unconstrained, since they are often equal by chance.
    ``reparameterised`` indicates whether part of the ``coverage`` comes from substituted slot values.

    An item shorter than a window is matched in full. Null texts never match, nor do items with fewer than
    ``min_item_tokens`` tokens, which would match by chance. Duplicate rows on either side count once; ids may be null.
    """

    def is_leak(n_copied: Column, n_covered: Column) -> Column:
        return (n_copied >= min_copied_tokens) | (
            n_covered / col("n_tokens") >= min_coverage
        )

    item_key = struct(col("item_id"), xxhash64("text").alias("text_hash")).alias("item")
    items_df = benchmark.select(item_key, text_or_empty().alias("text")).distinct()
    normalized_df = _normalize_texts(items_df, "item").withColumn(
        "n_tokens", size("tokens")
    )
    checkpoint = save(
        normalized_df.filter(col("n_tokens") >= min_item_tokens).withColumn(
            "width", least("n_tokens", lit(window))
        ),
        widths=collect_set("width"),
    )
    index_df = materialize(
        _flag_common_phrases(
            materialize(_build_item_windows(checkpoint.rows, window)), is_leak
        )
    )
    keys_df = broadcast_if_small(
        index_df.select("key").distinct(), _MAX_BROADCAST_WINDOWS
    )
    doc_windows_df = materialize(
        _build_document_windows(docs, checkpoint.measures["widths"], window).join(
            keys_df, "key", "left_semi"
        )
    )

    n_copied = col("n_copied")
    n_covered = col("n_covered")
    return (
        _covered_tokens(_find_window_matches(doc_windows_df, index_df))
        .filter(is_leak(n_copied, n_covered))
        .select(
            "document",
            "item.item_id",
            (n_covered / col("n_tokens")).alias("coverage"),
            (n_covered > n_copied).alias("reparameterised"),
        )
    )


def mark_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, sorted ``item_ids`` and maximum ``coverage``."""
    summary_df = leaks_df.groupBy("document").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        docs.select(document_key())
        .join(materialize(summary_df), "document", "left")
        .select(
            "document.doc_id",
            col("coverage").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("coverage", lit(0.0)).alias("coverage"),
            coalesce("reparameterised", lit(False)).alias("reparameterised"),
        )
    )


def drop_contaminated(docs: DataFrame, leaks_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, preserving all columns."""
    return to_keyed_rows(docs).join(leaks_df, "document", "left_anti").select("row.*")


def _normalize_texts(texts_df: DataFrame, key: str) -> DataFrame:
    """Convert each text to case-folded ``tokens`` and a ``template`` with placeholders for names, numbers and units."""

    def casefold_and_split(text: Column) -> Column:
        return array_remove(split(replace(lower(text), lit("ß"), lit("ss")), " "), "")

    def mask_token(token: Column) -> Column:
        return (
            when(~token.isin(NUMBER_WORDS + UNITS), token)
            .when(token.isin(UNITS), UNIT)
            .otherwise(NUMBER)
        )

    spaced_text = concat(
        lit(" "), array_join(regexp_extract_all(text_or_empty(), lit(_TOKEN), 0), " ")
    )
    masked_text = regexp_replace(
        regexp_replace("spaced", _SPACE_AND_NAME, f" {NAME}"),
        _SPACE_AND_NUMERAL,
        f" {NUMBER}",
    )
    return texts_df.select(key, spaced_text.alias("spaced")).select(
        key,
        casefold_and_split(col("spaced")).alias("tokens"),
        transform(casefold_and_split(masked_text), mask_token).alias("template"),
    )


def _explode_window_starts(texts_df: DataFrame) -> DataFrame:
    return texts_df.withColumn(
        "start", explode(index_range(size("tokens") - col("width") + 1))
    )


def _window_elements(array_col: str, window: int) -> list[Column]:
    """Return the window's elements from an array column. Elements past ``width`` are null, which hashing skips."""
    return [
        when(col("width") > offset, col(array_col)[col("start") + offset])
        for offset in range(window)
    ]


def _hash_window(tokens: list[Column], template: list[Column]) -> Column:
    n_plain_words = reduce(
        add, (when(~part.startswith("<"), 1).otherwise(0) for part in template)
    )
    return when(n_plain_words >= _MIN_PLAIN_WORDS, xxhash64(*template)).otherwise(
        xxhash64(*tokens)
    )


def _build_document_windows(
    docs: DataFrame, widths: Sequence[int], window: int
) -> DataFrame:
    texts_df = _normalize_texts(docs.select(document_key(), "text"), "document")
    tokens = _window_elements("tokens", window)
    return _explode_window_starts(
        texts_df.withColumn("width", explode(lit(sorted(widths)).cast("array<int>")))
    ).select(
        "document",
        "start",
        _hash_window(tokens, _window_elements("template", window)).alias("key"),
        array(*tokens).alias("found"),
    )


def _build_item_windows(items_df: DataFrame, window: int) -> DataFrame:
    """Index each item window by the join keys of its original, single-case and title-case variants."""
    tokens = _window_elements("tokens", window)
    template = _window_elements("template", window)
    template_with_names = [
        when(part == NAME, token).otherwise(part)
        for token, part in zip(tokens, template)
    ]
    keys = array_distinct(
        array(
            _hash_window(tokens, template),
            _hash_window(tokens, template_with_names),
            xxhash64(*tokens),
        )
    )
    windows_df = _explode_window_starts(items_df).select(
        "item",
        "n_tokens",
        "width",
        col("start").alias("item_start"),
        array(*tokens).alias("asked"),
        array(*template).alias("slot"),
        keys.alias("keys"),
    )
    return windows_df.withColumn("key", explode_outer("keys")).drop("keys")


def _flag_common_phrases(
    windows_df: DataFrame, is_leak: Callable[[Column, Column], Column]
) -> DataFrame:
    """Flag each item's most frequent windows as ``is_stock``, keeping their total coverage below the leak threshold."""

    def merge_if_below_threshold(acc: Column, window: Column) -> Column:
        merged = array_union(acc, window["places"])
        return when(is_leak(size(merged), size(merged)), acc).otherwise(merged)

    positions = sequence("item_start", col("item_start") + col("width") - 1)
    empty_positions = array().cast("array<int>")
    repeated_keys_df = windows_df.groupBy("key").count().filter(col("count") > 1)
    common_positions_df = (
        windows_df.join(splittable(repeated_keys_df), "key")
        .groupBy("item", "n_tokens")
        .agg(
            sort_array(
                collect_set(struct("count", positions.alias("places"))), asc=False
            ).alias("commonest")
        )
        .select(
            "item",
            aggregate("commonest", empty_positions, merge_if_below_threshold).alias(
                "stock"
            ),
        )
    )
    is_common = size(array_except(positions, coalesce("stock", empty_positions))) == 0
    return (
        windows_df.join(common_positions_df, "item", "left")
        .withColumn("is_stock", is_common)
        .drop("stock")
    )


def _find_window_matches(doc_windows_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return all matching windows for each candidate document-item pair.

    Every leak includes a window that is not a common phrase, so common phrases are joined only for pairs with such a
    match. This avoids a join explosion between all items that share a prefix and every document that contains it.
    """
    distinctive_matches_df = doc_windows_df.join(
        index_df.filter(~col("is_stock")), "key"
    )
    candidates_df = distinctive_matches_df.select("document", "item").distinct()
    return distinctive_matches_df.unionByName(
        candidates_df.join(index_df.filter("is_stock"), "item").join(
            doc_windows_df, ["document", "key"]
        )
    )


def _covered_tokens(hits: DataFrame) -> DataFrame:
    """Count item tokens covered by verbatim windows, and by verbatim or consistent windows, per document and item.

    Windows with the same ``shift`` between document and item form one occurrence, whose slots are checked together.
    The size of every collected set is bounded by the item's length.
    """
    position = col("item_start") + col("step")
    binding = when(
        col("pair.slot").isin(NAME, UNIT), struct("pair.asked", "pair.found")
    )
    occurrences_df = (
        hits.withColumn("is_copy", col("asked") == col("found"))
        .select(
            "*", posexplode(arrays_zip("slot", "asked", "found")).alias("step", "pair")
        )
        .filter(col("pair.slot").isNotNull())
        .groupBy(
            "document",
            "item",
            "n_tokens",
            (col("start") - col("item_start")).alias("shift"),
        )
        .agg(
            collect_set(struct(position.alias("position"), "is_copy")).alias("places"),
            collect_set(binding).alias("bindings"),
        )
    )
    distinct_counts = [
        size(array_distinct(col(f"bindings.{side}"))) for side in ("asked", "found")
    ]
    return (
        occurrences_df.withColumn(
            "is_consistent", least(*distinct_counts) == size("bindings")
        )
        .select("document", "item", "n_tokens", "is_consistent", inline("places"))
        .filter(col("is_consistent") | col("is_copy"))
        .groupBy("document", "item", "n_tokens")
        .agg(
            size(collect_set("position")).alias("n_covered"),
            size(collect_set(when(col("is_copy"), col("position")))).alias("n_copied"),
        )
    )
