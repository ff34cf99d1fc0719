"""The dashboard: three reports on one product, four on the whole catalogue, and the per-product statistics view.

Each report is sorted in its export order, with ties broken so that a rerun gives the same rows. Sales ranks of 0 and
-1 are plain numbers here, and so the best. Repeated reviews each count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_first,
    least,
    lit,
    try_divide,
    when,
)

from shelfwise.functions.measures import helpful_ratio, rounded_mean_desc
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.scratch import materialize
from shelfwise.sizing import hint_hash_join
from shelfwise.sources.catalog import Catalog

HELPFUL_REVIEW_COLUMNS = ["customer_id", "rating", "votes", "helpful", "review_date"]


def build_dashboard_reports(catalog: Catalog, asin: str) -> dict[str, DataFrame]:
    """The seven reports under the names of their exports."""
    return {
        "q1": most_helpful_reviews(catalog, asin),
        "q2": better_selling_similar(catalog, asin),
        "q3": daily_rating(catalog, asin),
        "q4": top_sellers_by_group(catalog),
        "q5": top_helpful_products(catalog),
        "q6": top_helpful_categories(catalog),
        "q7": top_reviewers(catalog),
    }


def most_helpful_reviews(catalog: Catalog, asin: str, k: int = 5) -> DataFrame:
    """A product's reviews that rank within ``k`` by helpful votes and then by higher or by lower rating. Ties stay."""
    ranked = rank_by_helpfulness(
        _filter_by_product(catalog.review, catalog, asin), k, one_product=True
    )
    return ranked.select(*HELPFUL_REVIEW_COLUMNS).orderBy(*helpful_review_order())


def better_selling_similar(catalog: Catalog, asin: str) -> DataFrame:
    """The products that a product lists as similar and that have a strictly smaller sales rank, best first."""
    ranks = (
        when(col("product_id") == product_id, rank)
        for product_id, rank in catalog.ranks_of(asin).items()
    )
    own_rank = coalesce(*ranks, lit(None)).cast("int").alias("own_rank")
    # Written down, the links are known to be few, and the products are not shuffled to meet them.
    links = materialize(
        _filter_by_product(catalog.product_similar, catalog, asin).select(
            "similar_asin", own_rank
        )
    )
    targets = catalog.product.select(
        col("asin").alias("similar_asin"), "title", "sales_rank"
    )
    better = (
        targets.join(links, "similar_asin")
        .filter(col("sales_rank") < col("own_rank"))
        .drop("own_rank")
    )
    # A sort first samples its input, which without a shuffle in between would scan the products once more.
    return better.hint("rebalance").orderBy("sales_rank", "similar_asin")


def daily_rating(catalog: Catalog, asin: str) -> DataFrame:
    """A product's mean rating on each day with reviews."""
    reviews = _filter_by_product(catalog.review, catalog, asin)
    return (
        reviews.groupBy("review_date")
        .agg(avg("rating").alias("avg_rating"))
        .orderBy("review_date")
    )


def top_sellers_by_group(catalog: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` products with the smallest sales rank in each group. Products without a group form one too."""
    ranked = catalog.product.filter(col("sales_rank").isNotNull())
    return (
        top_per_group(ranked, ["product_group"], ["sales_rank", "asin"], k)
        .select("product_group", "asin", "title", "sales_rank")
        .orderBy(asc_nulls_last("product_group"), "sales_rank", "asin")
    )


def top_helpful_products(catalog: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` reviewed products with the highest mean helpful ratio: a mean of ratios, not a ratio of sums."""
    means = catalog.review.groupBy("product_id").agg(
        avg(helpful_ratio()).alias("avg_helpful_ratio")
    )
    order = [rounded_mean_desc("avg_helpful_ratio"), "asin"]
    best = (
        means.join(catalog.product.select("product_id", "asin"), "product_id")
        .orderBy(*order)
        .limit(k)
    )
    # Titles are the bulk of the product table, so they are fetched for the winners and never shuffled.
    titled = catalog.product.select("product_id", "title").join(best, "product_id")
    return titled.select("asin", "title", "avg_helpful_ratio").orderBy(*order).limit(k)


def top_helpful_categories(catalog: Catalog, k: int = 5) -> DataFrame:
    """The ``k`` category names with the highest mean helpful ratio, each review weighing the same.

    Categories that share a name merge, and a product under two of them counts twice. Reviews are summed per product
    first, so they are never multiplied by the number of categories.
    """
    totals = catalog.review.groupBy("product_id").agg(
        F.sum(helpful_ratio()).alias("ratio_sum"),
        count(helpful_ratio()).alias("ratio_count"),
    )
    per_category = (
        splittable(totals.join(catalog.product, "product_id", "left_semi"))
        .join(catalog.product_category, "product_id")
        .groupBy("category_id")
        .agg(
            F.sum("ratio_sum").alias("ratio_sum"),
            F.sum("ratio_count").alias("ratio_count"),
        )
    )
    return (
        per_category.join(catalog.category, "category_id")
        .groupBy("category_name")
        .agg(
            try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias(
                "avg_helpful_ratio"
            )
        )
        .orderBy(rounded_mean_desc("avg_helpful_ratio"), "category_name")
        .limit(k)
    )


def top_reviewers(catalog: Catalog, k: int = 10) -> DataFrame:
    """The ``k`` pairs of customer and product group with the most reviews, over all groups together."""
    order = [desc("review_count"), "customer_id", asc_nulls_last("product_group")]
    return reviews_per_customer_and_group(catalog).orderBy(*order).limit(k)


def product_review_stats(catalog: Catalog) -> DataFrame:
    """Each reviewed product's mean rating and number of reviews, unrated ones included."""
    return catalog.review.groupBy("product_id").agg(
        avg("rating").alias("avg_rating"), count("*").alias("review_count")
    )


def reviews_with_group(catalog: Catalog) -> DataFrame:
    """The reviews of known products, each with its ``product_group``.

    A task holds only products. A merge join would hold and sort its reviews too, which for a hot product are millions.
    """
    return catalog.review.join(
        hint_hash_join(catalog.product.select("product_id", "product_group")),
        "product_id",
    )


def reviews_per_customer_and_group(catalog: Catalog) -> DataFrame:
    return (
        reviews_with_group(catalog)
        .groupBy("customer_id", "product_group")
        .agg(count("*").alias("review_count"))
    )


def rank_by_helpfulness(
    reviews: DataFrame, k: int, one_product: bool = False
) -> DataFrame:
    """The reviews with ``rank_high`` or ``rank_low`` within ``k`` for their product.

    Both ranks go by helpful votes, then by higher or lower rating; null counts as largest and ties share a rank. They
    are computed on a histogram of the two values, so neither a product's reviews nor their ties meet in one task.
    At most ``2 * k`` of a product's levels qualify, so those of ``one_product`` can be broadcast.
    """
    level = ["product_id", "helpful", "rating"]
    by_product = Window.partitionBy("product_id")
    most_helpful = desc_nulls_first("helpful")

    def rank(rating_order: Column) -> Column:
        return (
            F.sum("count").over(by_product.orderBy(most_helpful, rating_order))
            - col("count")
            + 1
        )

    leading = (
        reviews.groupBy(*level)
        .count()
        .withColumn("step", dense_rank().over(by_product.orderBy(most_helpful)))
        .filter(col("step") <= k)
        .select(
            *(col(name).alias(f"_{name}") for name in level),
            rank(desc_nulls_first("rating")).alias("rank_high"),
            rank(asc_nulls_last("rating")).alias("rank_low"),
        )
        .filter(least("rank_high", "rank_low") <= k)
    )
    same_level = [col(name).eqNullSafe(col(f"_{name}")) for name in level]
    leading = broadcast(leading) if one_product else splittable(leading)
    return reviews.join(leading, same_level).select(
        *reviews.columns, "rank_high", "rank_low"
    )


def helpful_review_order() -> list[Column]:
    return [
        desc_nulls_first("helpful"),
        desc_nulls_first("rating"),
        asc("review_date"),
        asc("customer_id"),
        asc_nulls_last("votes"),
    ]


def find_better_selling_links(
    sources: DataFrame, links: DataFrame, product: DataFrame
) -> DataFrame:
    """The links from ``sources`` to products with a strictly smaller sales rank, with both ends' details."""
    targets = product.select(
        col("product_id").alias("similar_id"),
        col("asin").alias("similar_asin"),
        col("title").alias("similar_title"),
        col("sales_rank").alias("similar_rank"),
    )
    return (
        sources.select("product_id", "asin", "sales_rank")
        .join(links, "product_id")
        .join(targets, "similar_asin")
        .filter(col("similar_rank") < col("sales_rank"))
    )


def _filter_by_product(table: DataFrame, catalog: Catalog, asin: str) -> DataFrame:
    """Filter on the product's id as a literal, which reaches the scan and lets it skip row groups as a join cannot."""
    return table.filter(col("product_id").isin(list(catalog.ranks_of(asin))))
