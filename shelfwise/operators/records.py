"""Typed lines and records of a dump, what is wrong with them, and which records a load keeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    length,
    lit,
    max_by,
    sort_array,
    split,
    struct,
    substring,
    when,
)

from shelfwise.functions import dump_syntax as syntax
from shelfwise.functions.text import (
    concat_matching_labels,
    strip_start,
    to_integer,
    strip_carriage_return,
)
from shelfwise.operators.framing import BLOCK_LINES, frame_lines
from shelfwise.operators.skew import splittable
from shelfwise.schemas import MAX_ASIN_LENGTH
from shelfwise.scratch import materialize

# A record's identity, which also sorts in dump order.
RECORD_KEY = ["file_no", "record_no"]


def parse_dump_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Type each line of a dump by its place in its record. Damaged input gives nulls and faults, never a failure.

    A head or end line with a known key has ``key`` and ``value``; ``similar`` lines also have ``similar``, and path
    lines have ``segments``. A review line has either a ``review`` or a ``rejected_review`` with its reason and text.
    """
    text = col("text")
    part = col("part")
    key = col("key")
    initial = col("initial")
    is_review = col("is_review")
    review = col("review")
    fault = col("fault")
    rejection = struct(fault.alias("reason"), text.alias("rejected_text"))
    return (
        frame_lines(lines, block_lines)
        .withColumns(
            {
                "initial": substring(strip_start(text), 1, 1),
                "key": when(part.isin("head", "end"), key),
            }
        )
        .withColumn("is_review", (part == "review") & (initial != ""))
        .withColumn("review", when(is_review, syntax.extract_review_values(text)))
        .withColumn("review", when(is_review, syntax.cast_review_values(review)))
        .withColumn("fault", when(is_review, syntax.review_reject_reason(review, text)))
        .select(
            *RECORD_KEY,
            "line_no",
            "product_id",
            text,
            "opens",
            key,
            when(key.isNotNull(), syntax.parse_line_value(text)).alias("value"),
            when(key == "similar", syntax.similar_asins(text)).alias("similar"),
            when(col("is_path"), syntax.path_segments(text)).alias("segments"),
            when(fault.isNull(), review).alias("review"),
            when(fault.isNotNull(), rejection).alias("rejected_review"),
            ((part == "head") & (initial == "|")).alias("looks_like_path"),
            (part.isin("review", "tail") & (initial != "")).alias("follows_end"),
        )
    )


def materialize_parsed_lines(
    parsed_lines: DataFrame, contents: Sequence[str]
) -> DataFrame:
    """Materialize what ``parse_records`` needs, and the named further columns. The others are never computed."""
    return materialize(
        parsed_lines.select(
            *RECORD_KEY, "line_no", "product_id", "opens", "key", "value", *contents
        )
    )


def parse_records(parsed_lines: DataFrame, **tallies: Column) -> DataFrame:
    """One flat row per record: its place, its product's columns, and any further aggregates over its lines.

    ``faults`` says why the record is not well-formed, and is empty if it is.
    """
    key = col("key")
    value = col("value")
    line_no = col("line_no")
    if not tallies:
        parsed_lines = parsed_lines.filter(col("opens") | key.isNotNull())

    def last_value(name: str) -> Column:
        return max_by(value, when(key == name, line_no))

    product_id = F.max("product_id")
    asin = last_value("ASIN")
    rank = last_value("salesrank")
    ended = count_if(key.isin("reviews", syntax.DISCONTINUED)) > 0
    bad_path_count = count_if((key == "categories") & to_integer(value).isNull()) > 0
    faults = {
        "bad_id": product_id.isNull(),
        "bad_asin": asin.isNull() | (length(asin) > MAX_ASIN_LENGTH),
        "bad_number": (rank.isNotNull() & to_integer(rank).isNull()) | bad_path_count,
        "unended": ~ended,
    }
    return parsed_lines.groupBy(*RECORD_KEY).agg(
        F.min(line_no).alias("first_line"),
        product_id.alias("product_id"),
        asin.alias("asin"),
        last_value("title").alias("title"),
        last_value("group").alias("product_group"),
        to_integer(rank).alias("sales_rank"),
        (count_if(key == syntax.DISCONTINUED) == 0).alias("active"),
        ended.alias("ended"),
        concat_matching_labels(faults).alias("faults"),
        *(tally.alias(name) for name, tally in tallies.items()),
    )


def is_well_formed() -> Column:
    return col("faults") == ""


def valid_review_count() -> Column:
    return count("review.rating")


def content_count_aggregates() -> dict[str, Column]:
    """Tallies of a record's similar ASINs, path lines and review lines, with repeats and invalid ones."""
    return {
        "similar_count": coalesce(F.sum(array_size("similar")), lit(0)),
        "path_count": count("segments"),
        "review_line_count": valid_review_count() + count("rejected_review.reason"),
    }


def nested_content_aggregates() -> dict[str, Column]:
    """Tallies that give a record's ``similar`` ASINs, ``paths`` and valid ``reviews`` as typed arrays in dump order.

    A row then grows with its record. The loaders use the flat tables of ``Dump``, which have no such limit.
    """

    def in_order(name: str) -> Column:
        entry = when(col(name).isNotNull(), struct("line_no", name))
        return sort_array(collect_list(entry))[name]

    return {
        "similar": flatten(in_order("similar")),
        "paths": in_order("segments"),
        "reviews": in_order("review"),
    }


def parse_issues(parsed_lines: DataFrame) -> DataFrame:
    """One row per record and issue. An error breaks a rule of the catalogue; a warning hints at lost lines."""
    key = col("key")
    value = col("value")
    reason = col("rejected_review.reason")
    downloaded = F.max(when(key == "reviews", syntax.parse_downloaded_count(value)))
    announced_paths = coalesce(
        F.sum(when(key == "categories", to_integer(value))), lit(0)
    )
    warnings = {
        "short_review": bool_or(reason == "short_review"),
        "review_count": downloaded != count_if("follows_end"),
        "path_count": announced_paths != count_if("looks_like_path"),
    }
    others = concat_matching_labels(
        {"bad_review": bool_or(reason == "bad_review"), **warnings}
    )
    return (
        parse_records(parsed_lines, others=others)
        .select(
            *RECORD_KEY,
            explode(split(concat_ws(",", "faults", "others"), ",")).alias("issue"),
        )
        .filter(col("issue") != "")
        .withColumn(
            "severity", when(col("issue").isin(*warnings), "warning").otherwise("error")
        )
    )


def add_rejection_reasons(
    records: DataFrame, scope: Sequence[str] = (), taken: DataFrame | None = None
) -> DataFrame:
    """Add the ``reasons`` for which a load sets each record aside; they are empty if it is kept.

    A record must be well-formed, and no earlier well-formed record of the same ``scope`` may have its Id or ASIN,
    even if that one is itself a repeat. ``taken`` holds the ``product_id`` and ``asin`` of records that came before
    all of these. Only keys that occur twice are joined back.
    """
    place = struct(*RECORD_KEY)
    claims = records.filter(is_well_formed()).select(
        *scope, "product_id", "asin", place.alias("place")
    )
    if taken is not None:
        claims = claims.unionByName(taken, allowMissingColumns=True)
    uses = count("*")
    holder = when(count("place") == count("*"), F.min("place"))
    is_repeat = col("uses").isNotNull() & ~place.eqNullSafe(col("holder"))
    judged = records
    repeats = {"repeated_id": "product_id", "repeated_asin": "asin"}
    for reason, key in repeats.items():
        repeated = (
            claims.groupBy(*scope, key)
            .agg(uses.alias("uses"), holder.alias("holder"))
            .filter("uses > 1")
        )
        joined = judged.join(splittable(repeated), [*scope, key], "left")
        judged = joined.select(*judged.columns, is_repeat.alias(reason))
    reasons = when(
        is_well_formed(), concat_matching_labels({name: col(name) for name in repeats})
    ).otherwise(col("faults"))
    return judged.select(*records.columns, reasons.alias("reasons"))


def get_accepted_records(parsed_lines: DataFrame, **tallies: Column) -> DataFrame:
    """The rows of ``parse_records`` that a load keeps, for jobs that need nothing but one row per record."""
    return add_rejection_reasons(
        materialize(parse_records(parsed_lines, **tallies))
    ).filter(col("reasons") == "")


def get_record_lines(
    records: DataFrame, parsed_lines: DataFrame, lines: DataFrame
) -> DataFrame:
    """The delivered ``lines`` of some records, so that they can be repaired and delivered again."""
    placed = parsed_lines.join(
        records.select(*RECORD_KEY, "first_line"), RECORD_KEY
    ).select("file_no", "first_line", "line_no")
    # Written down, the places are known to be few, and the text is not shuffled to meet them.
    chosen = lines.join(materialize(placed), ["file_no", "line_no"])
    return chosen.select(
        *placed.columns, strip_carriage_return(col("line_text")).alias("line_text")
    )
