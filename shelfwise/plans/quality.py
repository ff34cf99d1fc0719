"""Data quality checks that validate stored and incoming data against the catalogue's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shelfwise.operators import constraints, crawl_audit, numbering, uploads
from shelfwise.operators.tables import union_with_label
from shelfwise.plans.extraction import read_dump
from shelfwise.session import run_concurrently
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import read_catalog, read_table
from shelfwise.sources.lines import read_upload_lines

LINK_TABLES = ("product_category", "product_similar", "category_parent")


@in_small_tasks
def check_unique(
    spark: SparkSession, source: str, upload_source: str | None = None
) -> DataFrame:
    """Find values in a crawl and in CSV uploads that would violate a primary key or unique constraint."""
    upload_rows = uploads.accepted_rows(
        uploads.parse_uploads(read_upload_lines(spark, upload_source or source))
    )
    return crawl_audit.repeated_keys(
        read_dump(spark, source, "segments", "similar").well_formed(), upload_rows
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in the catalogue's seven foreign keys."""
    return constraints.find_orphan_keys(read_catalog(spark, data_dir))


def check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct review feed events that fail validation, each with all the rules it violates."""
    invalid_events = constraints.check_rows(
        read_table(spark, data_dir, "review_feed"), constraints.feed_rules()
    )
    return invalid_events.select(
        "event_id", array_join("violations", ",").alias("violations")
    ).distinct()


@in_small_tasks
def audit_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key, foreign key and row constraint that the stored catalogue violates, with failing row counts."""
    return constraints.audit_catalog(read_catalog(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate ids to the rows of the three link tables, in key order."""
    catalog = read_catalog(spark, data_dir)

    def assign_table_ids(name: str) -> DataFrame:
        first_key, second_key = catalog.table(name).columns
        return numbering.assign_ids(
            catalog.table(name), [first_key, second_key], "row_id"
        ).select(
            "row_id",
            col(first_key).alias("first_key"),
            col(second_key).cast("string").alias("second_key"),
        )

    return union_with_label(
        "table_name",
        dict(zip(LINK_TABLES, run_concurrently(spark, assign_table_ids, LINK_TABLES))),
    )
