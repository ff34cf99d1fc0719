"""Jobs that publish the catalogue in ``data_dir`` to other tools as a copy, a database, CSV or JSON documents."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from shelfwise.operators.reports import product_review_stats
from shelfwise.operators.summaries import product_documents
from shelfwise.operators.tables import profile_columns, row_counts
from shelfwise.scratch import new_scratch_folder
from shelfwise.sizing import in_small_tasks, run_in_sized_session
from shelfwise.sources import exports
from shelfwise.sources.catalog import read_catalog, read_table, write_catalog
from shelfwise.sources.database import read_database, write_database


def copy_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    file_no: int | None = None,
) -> DataFrame:
    """Copy the six tables to another folder, laid out for lookups by product, and return their row counts.

    ``file_no`` selects a single file's catalogue from the output of ``load_catalog_strict``.
    """
    copied_catalog = write_catalog(
        read_catalog(spark, data_dir, file_no), target or new_scratch_folder(spark)
    )
    return row_counts("table_name", copied_catalog.tables())


@in_small_tasks
def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, null and distinct counts for every column of the six tables."""
    return profile_columns(read_catalog(spark, data_dir).tables())


def store_catalog(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Publish the six tables and the statistics view as a database, and return its column profile.

    The profile matches that of ``profile_catalog`` if the copy is complete. If ``database`` is omitted, this is a
    trial run: the database is named after the application id and, by default, its files are deleted on exit.
    """
    if database is None:
        database = re.sub(r"\W", "_", f"shelfwise_{spark.sparkContext.applicationId}")
        location = location or new_scratch_folder(spark)
    # Sessions cache table locations, so a write that changes them must use the caller's session.
    write_database(read_catalog(spark, data_dir), database, location)
    return run_in_sized_session(
        spark,
        lambda session: profile_columns(read_database(session, database).tables()),
        data_dir,
    )


def query_catalog(
    spark: SparkSession, data_dir: str, sql: str, asin: str | None = None
) -> DataFrame:
    """Run a report of your own over the six tables and ``product_review_stats``. ``:asin`` is bound as a value."""
    catalog = read_catalog(spark, data_dir)
    for name, table in {
        **catalog.tables(),
        "product_review_stats": product_review_stats(catalog),
    }.items():
        table.createOrReplaceTempView(name)
    return spark.sql(sql, args={"asin": asin})


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "product",
) -> DataFrame:
    """Export a full table as standard CSV to ``out_dir/<table>``, and return the rows read back from the files."""
    df = read_table(spark, data_dir, table)
    path = f"{out_dir or new_scratch_folder(spark)}/{table}"
    exports.write_report_csv(df, path)
    return exports.read_report_csv(spark, path, df.schema)


def export_product_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export one nested JSON document per product to ``out_dir/documents``, and return a flattened summary of each."""

    def to_comma_separated(array_col: str) -> Column:
        return array_join(col(array_col).cast("array<string>"), ",")

    documents = product_documents(read_catalog(spark, data_dir))
    path = f"{out_dir or new_scratch_folder(spark)}/documents"
    exports.write_json_lines(documents, path)
    return exports.read_json_lines(spark, path, documents.schema).select(
        "product_id",
        "asin",
        "title",
        to_comma_separated("categories.category_id").alias("category_ids"),
        to_comma_separated("similar_asins").alias("similar_asins"),
        to_comma_separated("top_reviews.review_id").alias("top_review_ids"),
        "review_count",
        "avg_rating",
    )
