"""Category hierarchy jobs for the catalogue in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import hierarchy, leaderboards
from shelfwise.sources.catalog import read_catalog


def category_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each category, with their distance."""
    return hierarchy.category_ancestors(read_catalog(spark, data_dir))


def category_breadcrumbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth and breadcrumb path."""
    return hierarchy.category_breadcrumbs(read_catalog(spark, data_dir))


def category_subtree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up product and review statistics through the hierarchy, and report missing ancestor links."""
    return hierarchy.category_subtree_stats(read_catalog(spark, data_dir))


def top_sellers_by_category(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the best-selling products in each category."""
    return leaderboards.top_sellers_by_category(read_catalog(spark, data_dir), k)
