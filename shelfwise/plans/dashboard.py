"""Dashboard reports for the catalogue in ``data_dir``, run individually or exported together as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    monotonically_increasing_id,
)

from shelfwise.operators import leaderboards, reports
from shelfwise.operators.numbering import assign_list_positions
from shelfwise.operators.tables import union_with_label, row_counts
from shelfwise.plans.loading import load_catalog
from shelfwise.scratch import materialize, new_scratch_folder
from shelfwise.session import run_concurrently
from shelfwise.sizing import in_small_tasks, get_sized_session
from shelfwise.sources.catalog import read_catalog
from shelfwise.sources.exports import read_report_csv, write_report_csv

# The dashboard's default product.
FEATURED_ASIN = "0000000078"

# The (label column, metric column) pair for each report.
HEADLINES = {
    "q1": ("customer_id", "helpful"),
    "q2": ("similar_asin", "sales_rank"),
    "q3": ("review_date", "avg_rating"),
    "q4": ("asin", "sales_rank"),
    "q5": ("asin", "avg_helpful_ratio"),
    "q6": ("category_name", "avg_helpful_ratio"),
    "q7": ("customer_id", "review_count"),
}


def most_helpful_reviews(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN, k: int = 5
) -> DataFrame:
    """Return a product's most helpful reviews, by higher and by lower rating."""
    return reports.most_helpful_reviews(read_catalog(spark, data_dir), asin, k)


def better_selling_similar(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return similar products that outsell the given product."""
    return reports.better_selling_similar(read_catalog(spark, data_dir), asin)


def daily_rating(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Return a product's daily mean rating."""
    return reports.daily_rating(read_catalog(spark, data_dir), asin)


def top_sellers_by_group(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the best-selling products in each product group."""
    return reports.top_sellers_by_group(read_catalog(spark, data_dir), k)


def top_helpful_products(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top products by review helpfulness."""
    return reports.top_helpful_products(read_catalog(spark, data_dir), k)


def top_helpful_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top category names by the helpfulness of their products' reviews."""
    return reports.top_helpful_categories(read_catalog(spark, data_dir), k)


def top_reviewers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the (customer, product group) pairs with the most reviews.

    The sorted result is lazily evaluated. For large inputs, query a temporary view of it via its own ``sparkSession``.
    """
    return reports.top_reviewers(
        read_catalog(get_sized_session(spark, data_dir), data_dir), k
    )


def product_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and review count for each reviewed product."""
    return reports.product_review_stats(read_catalog(spark, data_dir))


@in_small_tasks
def run_reports(
    spark: SparkSession,
    data_dir: str,
    asin: str = FEATURED_ASIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the seven reports to CSV folders ``q1`` to ``q7`` under ``out_dir``, and return their row counts."""
    return row_counts(
        "report",
        _export_reports(
            spark,
            reports.build_dashboard_reports(read_catalog(spark, data_dir), asin),
            out_dir,
        ),
    )


def run_reports_batch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the three per-product reports for every ASIN in ``lookup_request``, and return row counts per ASIN."""
    catalog = read_catalog(spark, data_dir)
    requested = catalog.table("lookup_request").select("asin").dropna()
    products = materialize(
        catalog.product.drop("title").join(requested.distinct(), "asin", "left_semi")
    )
    exported = _export_reports(
        spark, leaderboards.product_reports(catalog, products), out_dir
    )
    # An empty ASIN is read back from CSV as null.
    asins_by_source = {
        name: df.select("asin").fillna("")
        for name, df in {"known": products, **exported}.items()
    }
    return (
        union_with_label("part", {"requested": requested, **asins_by_source})
        .groupBy("asin")
        .agg(
            bool_or(col("part") == "known").alias("is_known"),
            *(count_if(col("part") == name).alias(f"{name}_rows") for name in exported),
        )
    )


@in_small_tasks
def dump_to_reports(
    spark: SparkSession,
    source: str,
    asin: str = FEATURED_ASIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Load dump files into ``out_dir/catalog``, export reports to ``out_dir``, and return each row's label and metric."""
    out_dir = out_dir or new_scratch_folder(spark)
    load_catalog(spark, source, f"{out_dir}/catalog")
    exported = _export_reports(
        spark,
        reports.build_dashboard_reports(
            read_catalog(spark, f"{out_dir}/catalog"), asin
        ),
        out_dir,
    )
    report_metrics = {
        name: exported[name].select(
            col("_metadata.file_name"),
            monotonically_increasing_id().alias("counter"),
            coalesce(col(label_column).cast("string"), lit("")).alias("label"),
            col(metric_column).cast("double").alias("amount"),
        )
        for name, (label_column, metric_column) in HEADLINES.items()
    }
    numbered = assign_list_positions(
        union_with_label("report", report_metrics), ["report"], ["file_name", "counter"]
    )
    return numbered.select("report", col("position").alias("row_no"), "label", "amount")


def _export_reports(
    spark: SparkSession, results: dict[str, DataFrame], out_dir: str | None
) -> dict[str, DataFrame]:
    """Write each result as CSV to ``out_dir/<name>``, and return DataFrames that read the exported files."""
    out_dir = out_dir or new_scratch_folder(spark)

    def export(name: str) -> DataFrame:
        write_report_csv(results[name], f"{out_dir}/{name}")
        return read_report_csv(spark, f"{out_dir}/{name}", results[name].schema)

    return dict(zip(results, run_concurrently(spark, export, results)))
