"""Jobs that extract individual tables from a crawl or audit its contents.

``source`` points to the dump's text files, plain or compressed, or a data folder with a ``dump_line`` table. For jobs
that compare a crawl with the catalogue in ``data_dir``, ``source`` defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import crawl_audit, merging, records
from shelfwise.operators.dump import CONTENTS, Dump
from shelfwise.operators.framing import assemble_record_texts
from shelfwise.schemas import PRODUCT
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import read_catalog, read_table
from shelfwise.sources.lines import read_dump_lines


def read_dump(spark: SparkSession, source: str, *contents: str) -> Dump:
    """Parse a crawl, optionally limited to ``contents``. The result can be reused to extract multiple tables."""
    return Dump.of(_read_parsed_lines(spark, source), contents or CONTENTS)


@in_small_tasks
def read_records(spark: SparkSession, source: str) -> DataFrame:
    """Return the text of each record, numbered in file order."""
    return assemble_record_texts(read_dump_lines(spark, source))


@in_small_tasks
def parse_records(spark: SparkSession, source: str, nested: bool = False) -> DataFrame:
    """Parse each record, even if malformed, into a typed row. ``nested`` adds similar ASIN, path and review arrays."""
    aggregates = records.content_count_aggregates() | (
        records.nested_content_aggregates() if nested else {}
    )
    parsed = records.parse_records(_read_parsed_lines(spark, source), **aggregates)
    return parsed.select(*records.RECORD_KEY, *PRODUCT.names, "ended", *aggregates)


@in_small_tasks
def parse_issues(spark: SparkSession, source: str) -> DataFrame:
    """Return the parse issues for each malformed record."""
    return records.parse_issues(_read_parsed_lines(spark, source))


@in_small_tasks
def extract_products(spark: SparkSession, source: str) -> DataFrame:
    """Extract the product table from a crawl."""
    return records.get_accepted_records(_read_parsed_lines(spark, source)).select(
        *PRODUCT.names
    )


@in_small_tasks
def extract_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Extract the review table from a crawl, assigning IDs in file order."""
    return read_dump(spark, source, "review").reviews()


@in_small_tasks
def extract_category_paths(spark: SparkSession, source: str) -> DataFrame:
    """Extract every node of each category path, with its depth and parent."""
    return read_dump(spark, source, "segments").category_paths()


@in_small_tasks
def extract_categories(spark: SparkSession, source: str) -> DataFrame:
    """Extract the category table from a crawl, keeping the first name seen for each ID."""
    return read_dump(spark, source, "segments").categories()


@in_small_tasks
def extract_product_categories(spark: SparkSession, source: str) -> DataFrame:
    """Extract the links between each crawled product and every category on its paths."""
    return read_dump(spark, source, "segments").product_categories()


@in_small_tasks
def extract_category_parents(spark: SparkSession, source: str) -> DataFrame:
    """Extract the category hierarchy from a crawl, keeping the last parent seen for each category."""
    return read_dump(spark, source, "segments").category_parents()


@in_small_tasks
def extract_similar_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Extract similar-product links from a crawl without validating their targets."""
    return read_dump(spark, source, "similar").similar_candidates()


@in_small_tasks
def review_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Find products that need recrawling because they have fewer reviews than their declared total."""
    return crawl_audit.review_coverage(_read_parsed_lines(spark, source))


@in_small_tasks
def resolve_similar(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return a crawl's similar-product links whose target exists in the crawl or the stored catalogue."""
    dump = read_dump(spark, source or data_dir, "similar")
    return merging.lookup_similar_targets(
        dump.similar_candidates(),
        dump.products(),
        read_table(spark, data_dir, "product"),
    )


@in_small_tasks
def crawl_changes(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Return the field-level differences between crawled and stored products."""
    crawled = extract_products(spark, source or data_dir)
    return crawl_audit.crawl_changes(crawled, read_table(spark, data_dir, "product"))


@in_small_tasks
def category_conflicts(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Find categories whose name or parent differs within a crawl or from the stored catalogue."""
    segments = read_dump(spark, source or data_dir, "segments").segments()
    return crawl_audit.category_conflicts(segments, read_catalog(spark, data_dir))


def _read_parsed_lines(spark: SparkSession, source: str) -> DataFrame:
    return records.parse_dump_lines(read_dump_lines(spark, source))
