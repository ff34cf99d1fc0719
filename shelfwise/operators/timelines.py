"""Rating time series. Reviews are pre-aggregated by product and day, limiting window partitions to one row per day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, unix_date

from shelfwise.functions.measures import rating_totals


def running_ratings(reviews: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Compute the daily, trailing and cumulative mean rating for each product and day with reviews."""
    return _daily_totals(reviews).select(
        "product_id",
        "review_date",
        "review_count",
        try_divide("rating_sum", "rated_count").alias("day_avg"),
        _mean_rating_over(_day_range_window(1 - trailing_days, 0)).alias(
            "trailing_avg"
        ),
        _mean_rating_over(_day_range_window(Window.unboundedPreceding, 0)).alias(
            "running_avg"
        ),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 5, prior_days: int = 30
) -> DataFrame:
    """Find days when a product got at least ``min_reviews`` reviews and more than in the prior ``prior_days`` combined."""
    prior_window = _day_range_window(-prior_days, -1)
    return (
        _daily_totals(reviews)
        .select(
            "product_id",
            "review_date",
            col("review_count").alias("day_count"),
            coalesce(F.sum("review_count").over(prior_window), lit(0)).alias(
                "prior_count"
            ),
            try_divide("rating_sum", "rated_count").alias("day_avg"),
            _mean_rating_over(prior_window).alias("prior_avg"),
        )
        .filter(
            (col("day_count") >= min_reviews) & (col("day_count") > col("prior_count"))
        )
    )


def _daily_totals(reviews: DataFrame) -> DataFrame:
    totals = reviews.groupBy("product_id", "review_date").agg(*rating_totals())
    return totals.withColumn("day_no", unix_date("review_date"))


def _day_range_window(start: int, end: int) -> WindowSpec:
    return Window.partitionBy("product_id").orderBy("day_no").rangeBetween(start, end)


def _mean_rating_over(window: WindowSpec) -> Column:
    return try_divide(
        F.sum("rating_sum").over(window), F.sum("rated_count").over(window)
    )
