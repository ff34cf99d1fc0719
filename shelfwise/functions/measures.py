"""Review metrics shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from shelfwise.schemas import GUEST

RANKING_DECIMALS = 6


def helpful_ratio() -> Column:
    """Return a review's ratio of helpful to total votes, or null if it has no votes. The ratio can exceed 1."""
    return try_divide("helpful", "votes")


def is_identified_customer() -> Column:
    """Check whether a review's customer id identifies an individual, as opposed to the shared guest id."""
    return col("customer_id") != GUEST


def rating_totals() -> list[Column]:
    """Return the review count, rated count and rating sum. Unlike a mean, these aggregates are additive."""
    return [
        count("*").alias("review_count"),
        count("rating").alias("rated_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def mean_of_rating_totals() -> Column:
    """Aggregate ``rating_totals`` rows into a mean rating, or null if there are no ratings."""
    return try_divide(F.sum("rating_sum"), F.sum("rated_count"))


def rounded_mean_desc(mean_col: str) -> Column:
    """Sort descending by a mean, rounded so that floating-point summation order cannot break ties."""
    return F.round(mean_col, RANKING_DECIMALS).desc_nulls_last()
