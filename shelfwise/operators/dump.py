"""A parsed dump and the catalogue tables derived from its records."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    get,
    min_by,
    posexplode,
    struct,
)

from shelfwise.operators.merging import resolve_similar_links
from shelfwise.operators.numbering import assign_ids, assign_list_positions
from shelfwise.operators.records import (
    RECORD_KEY,
    is_well_formed,
    add_rejection_reasons,
    parse_records,
    materialize_parsed_lines,
)
from shelfwise.schemas import PRODUCT, REVIEW
from shelfwise.scratch import materialize
from shelfwise.session import run_concurrently

CONTENTS = ("similar", "segments", "review", "rejected_review")


@dataclass(frozen=True)
class Dump:
    """A dump's typed lines and records, parsed once and materialized because every table is derived from them.

    The tables omit ``excluded`` records. ``scope`` contains ``file_no`` when files are processed independently:
    keys, category names and category parents are then resolved per file, and every table includes that column.
    """

    all_lines: DataFrame
    all_records: DataFrame
    excluded: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        parsed_lines: DataFrame,
        contents: Sequence[str] = CONTENTS,
        per_file: bool = False,
        taken: DataFrame | None = None,
    ) -> "Dump":
        """Build a dump from ``parse_dump_lines`` output, excluding records flagged by ``add_rejection_reasons``.

        Pass only the required ``contents`` to avoid parsing and materializing the rest.
        """
        scope = ("file_no",) if per_file else ()
        lines = materialize_parsed_lines(parsed_lines, contents)
        records = materialize(parse_records(lines))
        validated = add_rejection_reasons(records, scope, taken)
        rejected = validated.filter(col("reasons") != "").select(
            *RECORD_KEY,
            "first_line",
            "product_id",
            "asin",
            is_well_formed().alias("well_formed"),
            "reasons"
        )
        return cls(lines, records, materialize(rejected), scope)

    def excluding(self, records: DataFrame) -> "Dump":
        """Return a copy that excludes ``records`` instead, or whole files if ``records`` has no ``record_no``."""
        return replace(self, excluded=records)

    def well_formed(self) -> "Dump":
        """Return a copy with every well-formed record, including those with duplicate keys."""
        return self.excluding(self.all_records.filter(~is_well_formed()))

    def tables(self, first_review_id: int = 1) -> dict[str, DataFrame]:
        """Build the six catalogue tables. The two that need an eager scan of the lines are built concurrently."""
        builders = [lambda: self.reviews(first_review_id), self.category_parents]
        review, category_parent = run_concurrently(
            self.all_lines.sparkSession, lambda build: build(), builders
        )
        return {
            "product": self.products(),
            "review": review,
            "category": self.categories(),
            "category_parent": category_parent,
            "product_category": self.product_categories(),
            "product_similar": resolve_similar_links(
                self.similar_candidates(), self.products(), self.scope
            ),
        }

    def records(self) -> DataFrame:
        return self._included(self.all_records)

    def products(self) -> DataFrame:
        """One row per record, discontinued products included."""
        return self.records().select(*self.scope, *PRODUCT.names)

    def review_lines(self) -> DataFrame:
        """Return the valid review lines, including duplicates, with their file and line numbers."""
        return self._lines_with("review").select(
            "file_no", "line_no", "product_id", "review.*"
        )

    def reviews(self, first_id: int = 1) -> DataFrame:
        """Return the valid reviews with consecutive ids assigned in dump order."""
        numbered = assign_ids(
            self.review_lines(), ["file_no", "line_no"], "review_id", first_id
        )
        return numbered.select(*self.scope, *REVIEW.names)

    def rejected_reviews(self) -> DataFrame:
        """Return the invalid review lines with their rejection reason and text."""
        return self._lines_with("rejected_review").select(
            "file_no", "line_no", "product_id", "rejected_review.*"
        )

    def segments(self) -> DataFrame:
        """Return one row per path segment, with its position in the dump and its predecessor as ``parent_id``."""
        return _explode_segments(
            self._lines_with("segments"), "file_no", "line_no", "product_id"
        )

    def category_paths(self) -> DataFrame:
        """Return one row per path segment, with ``path_no`` as the zero-based index of its path within the product."""
        product_key = [*self.scope, "product_id"]
        paths = assign_list_positions(
            self._lines_with("segments").select(*product_key, "line_no", "segments"),
            product_key,
            ["line_no"],
        )
        return _explode_segments(
            paths.withColumn("path_no", (col("position") - 1).cast("int")),
            *product_key,
            "path_no"
        )

    def categories(self) -> DataFrame:
        """Deduplicate segments by category id, keeping the first name in dump order."""
        earliest_name = min_by("category_name", _segment_position()).alias(
            "category_name"
        )
        return self.segments().groupBy(*self.scope, "category_id").agg(earliest_name)

    def last_parents(self) -> DataFrame:
        """Return the last parent in dump order for each category that has one, including self-references."""
        return self._last_sightings.select(*self.scope, "category_id", "last.parent_id")

    def faults(self) -> dict[str, DataFrame]:
        """Return the errors that fail a strict load, by type, each with its record key, ``line_no`` and ``detail``."""

        def to_error_rows(
            df: DataFrame, line_no_col: str, detail: Column | str
        ) -> DataFrame:
            return df.select(*RECORD_KEY, line_no_col, detail).toDF(
                *RECORD_KEY, "line_no", "detail"
            )

        well_formed_dump = self.well_formed()
        self_loops = well_formed_dump._last_sightings.select(
            "category_id", "last.*"
        ).filter(is_own_parent())
        return {
            "bad_records": to_error_rows(
                self.excluded.filter(~col("well_formed")), "first_line", "reasons"
            ),
            "repeated_keys": to_error_rows(
                self.excluded.filter("well_formed"), "first_line", "reasons"
            ),
            "bad_reviews": to_error_rows(
                well_formed_dump._bad_review_lines(),
                "line_no",
                "rejected_review.rejected_text",
            ),
            "own_parents": to_error_rows(
                self_loops, "line_no", format_string("category %s", "category_id")
            ),
        }

    def sound_records(self) -> DataFrame:
        """Return the records that have neither an invalid review nor a category listed as its own parent."""
        self_loops = _explode_segments(
            self._lines_with("segments"), *RECORD_KEY
        ).filter(is_own_parent())
        invalid_keys = (
            self_loops.select(*RECORD_KEY)
            .union(self._bad_review_lines().select(*RECORD_KEY))
            .distinct()
        )
        return self.records().join(invalid_keys, RECORD_KEY, "left_anti")

    def category_parents(self) -> DataFrame:
        """Return the child-parent links. A category whose last listed parent is itself gets no parent."""
        return self.last_parents().filter(~is_own_parent())

    def product_categories(self) -> DataFrame:
        """Return distinct product-category pairs for every category on a product's paths."""
        category_id = explode("segments.category_id").alias("category_id")
        return (
            self._lines_with("segments")
            .select(*self.scope, "product_id", category_id)
            .distinct()
        )

    def similar_mentions(self) -> DataFrame:
        """Return one row per listed similar ASIN, including duplicates."""
        similar_asin = explode("similar").alias("similar_asin")
        return self._lines_with("similar").select(
            *self.scope, "product_id", similar_asin
        )

    def similar_candidates(self) -> DataFrame:
        """Return the distinct similar-product links in the dump, whether or not their target exists."""
        return self.similar_mentions().distinct()

    @cached_property
    def _last_sightings(self) -> DataFrame:
        """Each category's ``last`` occurrence with a parent. Materialized because several tables depend on it."""
        segments = _explode_segments(
            self._lines_with("segments"), *RECORD_KEY, "line_no"
        ).filter(col("path_depth") > 0)
        last_occurrence = F.max(
            struct("file_no", "line_no", "path_depth", "record_no", "parent_id")
        )
        return materialize(
            segments.groupBy(*self.scope, "category_id").agg(
                last_occurrence.alias("last")
            )
        )

    def _bad_review_lines(self) -> DataFrame:
        return self._lines_with("rejected_review").filter(
            col("rejected_review.reason") == "bad_review"
        )

    def _lines_with(self, column: str) -> DataFrame:
        return self._included(self.all_lines.filter(col(column).isNotNull()))

    def _included(self, df: DataFrame) -> DataFrame:
        join_keys = [name for name in RECORD_KEY if name in self.excluded.columns]
        return df.join(self.excluded.select(*join_keys), join_keys, "left_anti")


def is_own_parent() -> Column:
    return col("category_id") == col("parent_id")


def _segment_position() -> Column:
    return struct("file_no", "line_no", "path_depth")


def _explode_segments(paths: DataFrame, *keep_cols: str) -> DataFrame:
    return paths.select(
        *keep_cols,
        col("segments.category_id").alias("ids"),
        posexplode("segments").alias("path_depth", "segment")
    ).select(
        *keep_cols,
        "path_depth",
        "segment.*",
        get("ids", col("path_depth") - 1).alias("parent_id")
    )
