"""Regression of sales rank on review count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    log,
    log1p,
    regr_intercept,
    regr_slope,
    when,
)

from shelfwise.sources.catalog import Catalog


def fit_sales_rank(catalog: Catalog) -> DataFrame:
    """Fit a least-squares regression of ln(sales rank) on ln(1 + reviews) over each group's ranked products.

    The fit is null if review counts are constant; ``r_squared`` is also null if ranks are constant. Both checks use
    the integer values, because a floating-point variance may not be exactly zero.
    """
    counts = catalog.review.groupBy("product_id").agg(count("*").alias("review_count"))
    x = log1p("review_count")
    y = log("sales_rank")
    counts_vary = F.min("review_count") < F.max("review_count")
    ranks_vary = F.min("sales_rank") < F.max("sales_rank")
    return (
        catalog.product.filter(col("sales_rank") > 0)
        .join(counts, "product_id", "left")
        .fillna(0, ["review_count"])
        .groupBy("product_group")
        .agg(
            count("*").alias("product_count"),
            when(counts_vary, regr_slope(y, x)).alias("slope"),
            when(counts_vary, regr_intercept(y, x)).alias("intercept"),
            when(counts_vary & ranks_vary, regr_slope(y, x) * regr_slope(x, y)).alias(
                "r_squared"
            ),
        )
    )
