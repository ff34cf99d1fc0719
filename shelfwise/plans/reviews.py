"""Rankings, time series and summaries of all the reviews in the catalogue in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import affinity, estimates, leaderboards, summaries, timelines
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import read_catalog


def most_helpful_reviews_all(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the most helpful reviews for each product."""
    return leaderboards.most_helpful_reviews_all(read_catalog(spark, data_dir), k)


def best_and_worst_reviews(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each product's highest-rated and lowest-rated reviews, most helpful first."""
    return leaderboards.best_and_worst_reviews(read_catalog(spark, data_dir), k)


def top_helpful_positive_products(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top products in each group by the helpfulness of their positive reviews."""
    return leaderboards.top_helpful_positive_products(read_catalog(spark, data_dir), k)


def category_helpfulness_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute review helpfulness per category, weighting each product equally."""
    return leaderboards.category_helpfulness_by_product(read_catalog(spark, data_dir))


@in_small_tasks
def top_reviewers_by_group(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the customers with the most reviews in each product group."""
    return leaderboards.top_reviewers_by_group(read_catalog(spark, data_dir), k)


def running_rating_all(
    spark: SparkSession, data_dir: str, trailing_days: int = 30
) -> DataFrame:
    """Compute the daily, rolling and cumulative mean rating of each product."""
    return timelines.running_ratings(
        read_catalog(spark, data_dir).review, trailing_days
    )


def review_bursts(
    spark: SparkSession, data_dir: str, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Detect spikes in each product's daily review count and report the change in its rating."""
    return timelines.review_bursts(
        read_catalog(spark, data_dir).review, min_reviews, prior_days
    )


@in_small_tasks
def rating_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews by product group and year, with subtotals and a grand total."""
    return summaries.rating_cube(read_catalog(spark, data_dir))


@in_small_tasks
def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's activity, leniency, helpfulness and favourite group."""
    return summaries.reviewer_profiles(read_catalog(spark, data_dir))


@in_small_tasks
def edition_groups(
    spark: SparkSession, data_dir: str, min_reviews: int = 3
) -> DataFrame:
    """Group products that have identical sets of reviews."""
    return affinity.edition_groups(read_catalog(spark, data_dir).review, min_reviews)


def lockstep_reviewers(
    spark: SparkSession, data_dir: str, min_products: int = 3
) -> DataFrame:
    """Find pairs of customers who repeatedly give the same products the same rating on the same day."""
    return affinity.lockstep_reviewers(
        read_catalog(spark, data_dir).review, min_products
    )


@in_small_tasks
def co_reviewed_products(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For each product, return the products with the highest reviewer overlap."""
    return affinity.co_reviewed_products(read_catalog(spark, data_dir).review, k)


def approx_category_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reviewers per category."""
    return estimates.estimate_category_reviewers(read_catalog(spark, data_dir))


@in_small_tasks
def approx_active_reviewers(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Estimate the number of distinct reviewers per group and month, over a rolling window of ``months``."""
    return estimates.estimate_active_reviewers(read_catalog(spark, data_dir), months)


@in_small_tasks
def approx_group_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of sales rank, votes and helpfulness in each group."""
    return estimates.estimate_group_quantiles(read_catalog(spark, data_dir))


@in_small_tasks
def approx_heavy_reviewers(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the customers who write a significant share of a group's reviews (heavy hitters), with bounded error."""
    return estimates.estimate_frequent_reviewers(read_catalog(spark, data_dir), share)
