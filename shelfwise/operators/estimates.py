"""Approximate distinct counts, percentiles and heavy hitters using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    sequence,
    struct,
    trunc,
    when,
    xxhash64,
)

from shelfwise.functions.measures import helpful_ratio
from shelfwise.operators.reports import reviews_with_group
from shelfwise.operators.skew import splittable
from shelfwise.sources.catalog import Catalog

# 2**13 HyperLogLog registers give a standard error of about 1.2%.
HLL_PRECISION = 13

# A frequent-items sketch that tracks m items overcounts by at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_category_reviewers(
    catalog: Catalog, precision: int = HLL_PRECISION
) -> DataFrame:
    """Return each category's exact review count and approximate distinct customer count.

    One sketch is built per product and merged into each of its categories, which avoids joining reviews to categories.
    """
    per_product = catalog.review.groupBy("product_id").agg(
        count("*").alias("review_count"), _customer_sketch(precision)
    )
    return (
        catalog.product_category.join(splittable(per_product), "product_id")
        .groupBy("category_id")
        .agg(F.sum("review_count").alias("review_count"), _merged_estimate())
    )


def estimate_active_reviewers(
    catalog: Catalog, months: int = 12, precision: int = HLL_PRECISION
) -> DataFrame:
    """For each group and month with reviews, count them and estimate distinct customers in the trailing ``months``."""
    per_month = (
        reviews_with_group(catalog)
        .groupBy("product_group", trunc("review_date", "month").alias("month"))
        .agg(count("*").alias("review_count"), _customer_sketch(precision))
    )
    return (
        per_month.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("product_group", add_months("month", "age").alias("month_start"))
        .agg(
            F.sum(when(col("age") == 0, col("review_count"))).alias("review_count"),
            _merged_estimate(),
        )
        .filter(col("review_count").isNotNull())
    )


def estimate_group_quantiles(
    catalog: Catalog,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate sales rank, votes and helpful ratio percentiles per group, with rank error at most ``1 / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]

    def summarise(df: DataFrame, **measures: Column) -> DataFrame:
        summaries = [
            struct(
                lit(name).alias("measure_name"),
                count(value).alias("value_count"),
                percentile_approx(value.cast("double"), fractions, accuracy).alias(
                    "values"
                ),
            )
            for name, value in measures.items()
        ]
        grouped = df.groupBy("product_group").agg(array(*summaries).alias("summaries"))
        return grouped.select("product_group", inline("summaries"))

    rank_stats = summarise(
        catalog.product.filter(col("sales_rank") > 0), sales_rank=col("sales_rank")
    )
    review_stats = summarise(
        reviews_with_group(catalog), votes=col("votes"), helpful_ratio=helpful_ratio()
    )
    percentile_values = explode(
        map_from_arrays(lit(list(percentiles)), "values")
    ).alias("pct", "approx_value")
    return (
        rank_stats.unionByName(review_stats)
        .select("product_group", "measure_name", "value_count", percentile_values)
        .select("product_group", "measure_name", "pct", "value_count", "approx_value")
    )


def estimate_frequent_reviewers(
    catalog: Catalog, min_share: float = 0.001
) -> DataFrame:
    """Return the customers who wrote more than ``min_share`` of a group's reviews, with approximate review counts.

    The sketch is sized to overcount by at most a quarter of ``min_share`` and never undercounts. There are therefore
    no false negatives, and no false positives below three quarters of ``min_share``.
    """
    max_items_tracked = int(4 * _FREQUENT_ITEMS_ERROR / min_share)
    top_reviewers = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(int(2 / min_share)),
        lit(max_items_tracked),
    )
    return (
        reviews_with_group(catalog)
        .groupBy("product_group")
        .agg(count("*").alias("group_reviews"), top_reviewers.alias("leaders"))
        .select(
            "product_group",
            "group_reviews",
            inline("leaders").alias("customer_id", "approx_count"),
        )
        .filter(col("approx_count") > min_share * col("group_reviews"))
        .select("product_group", "customer_id", "group_reviews", "approx_count")
    )


def _customer_sketch(precision: int) -> Column:
    # Ids are hashed first because the sketch would skip an empty string.
    return hll_sketch_agg(xxhash64("customer_id"), precision).alias("customers")


def _merged_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers")
