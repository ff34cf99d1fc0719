"""Parse individual lines of a product dump, independently of their position in a record.

Id:   17
ASIN: 0000000017
  title: Rivers: A Field Guide
  group: Book
  salesrank: 500
  similar: 2  0000000002  B000000003
  categories: 1
   |Books[10]|Nature[11]
  reviews: total: 3  downloaded: 1  avg rating: 5
    2023-7-28  customer: C1  rating: 5  votes:   2  helpful:   2
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    instr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    when,
    zip_with,
)

from shelfwise.functions.text import strip_end, strip_start
from shelfwise.schemas import MAX_CUSTOMER_ID_LENGTH, MAX_RATING, MIN_RATING

# Format keywords: the record start label, the marker that ends a discontinued record, and the known keys.
RECORD_LABEL = "Id:"
DISCONTINUED = "discontinued product"
KEYS = ("ASIN", "title", "group", "salesrank", "similar", "categories", "reviews")

# Patterns for a similar ASIN (a ten-character word) and a category path segment (a name and a bracketed id).
_SIMILAR_ASIN = r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]{10}(?![\p{L}\p{N}_])"
_SEGMENT = r"\|([^|]+?)\[([0-9]+)\]"

# A review line has a date, then a customer id and three numbers, each preceded by a label that is not validated.
_LABEL = r"\s++\S++\s++"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_NUMBER = r"[+-]?[0-9]++"
_REVIEW = rf"({_DATE}){_LABEL}(\S++){_LABEL}({_NUMBER}){_LABEL}({_NUMBER}){_LABEL}({_NUMBER})(?!\S)"
_AT_LEAST_NINE_TOKENS = r"(?U)^\s*+(?:\S++\s++){8}\S"

_MAX_COUNT = 2**63 - 1


def parse_line_key(content: Column) -> Column:
    """Return the key of an unindented line if recognised, ``DISCONTINUED`` for that marker, or null otherwise."""
    before_colon = substring_index(content, ":", 1)
    is_discontinued = content.startswith(DISCONTINUED) & (
        strip_end(content) == DISCONTINUED
    )
    return when(
        before_colon.isin(*KEYS) & (before_colon != content), before_colon
    ).when(is_discontinued, DISCONTINUED)


def is_marker_candidate(line: Column) -> Column:
    """Cheaply prefilter for lines that start or end a record or introduce category paths. Allows false positives."""
    return (
        line.startswith(RECORD_LABEL)
        | line.contains("categories:")
        | line.contains("reviews:")
        | line.contains(DISCONTINUED)
    )


def parse_line_value(line: Column) -> Column:
    """Return the text after the first colon, with leading whitespace removed."""
    return strip_start(substr(line, instr(line, ":") + 1))


def parse_downloaded_count(line: Column) -> Column:
    """Parse the number of review lines from a ``reviews`` header: 0 if missing, ``_MAX_COUNT`` on overflow."""
    digits = concat(lit("0"), regexp_extract(line, r"(?U)downloaded:\s*([0-9]+)", 1))
    return coalesce(digits.try_cast("long"), lit(_MAX_COUNT))


def parse_declared_total(line: Column) -> Column:
    """Parse the product's total review count from a ``reviews`` header: 0 if missing or on overflow."""
    return coalesce(
        regexp_extract(line, r"(?U)total:\s*([0-9]+)", 1).try_cast("long"), lit(0)
    )


def similar_asins(value: Column) -> Column:
    """Extract ASINs: words of exactly ten letters, digits or underscores."""
    return regexp_extract_all(value, lit(_SIMILAR_ASIN), 0)


def path_segments(line: Column) -> Column:
    """Parse a path's ``|name[id]`` segments, root first. The id is the first bracketed number after non-empty text."""
    segments = zip_with(
        regexp_extract_all(line, lit(_SEGMENT), 2),
        regexp_extract_all(line, lit(_SEGMENT), 1),
        lambda raw_id, name: struct(
            raw_id.try_cast("long").alias("category_id"),
            strip_end(name).alias("category_name"),
        ),
    )
    return F.filter(segments, lambda segment: segment.category_id.isNotNull())


def extract_review_values(line: Column) -> Column:
    """Extract a review line's five values as strings in one pass. All are empty if the line does not match."""
    return split(
        regexp_replace(line, rf"(?Us)^\s*+(?:{_REVIEW})?.*", "$1 $2 $3 $4 $5"), " "
    )


def cast_review_values(values: Column) -> Column:
    """Cast ``extract_review_values`` output to a struct. Invalid dates and invalid 32-bit integers become null."""
    return struct(
        values[0].try_cast("date").alias("review_date"),
        values[1].alias("customer_id"),
        values[2].try_cast("int").alias("rating"),
        values[3].try_cast("int").alias("votes"),
        values[4].try_cast("int").alias("helpful"),
    )


def review_reject_reason(review: Column, line: Column) -> Column:
    """Validate ``cast_review_values`` output: null if valid, ``short_review`` if too few tokens, else ``bad_review``."""
    is_valid = (
        review.review_date.isNotNull()
        & (length(review.customer_id) <= MAX_CUSTOMER_ID_LENGTH)
        & review.rating.between(MIN_RATING, MAX_RATING)
        & review.votes.isNotNull()
        & review.helpful.isNotNull()
    )
    return (
        when(is_valid, None)
        .when(line.rlike(_AT_LEAST_NINE_TOKENS), "bad_review")
        .otherwise("short_review")
    )
