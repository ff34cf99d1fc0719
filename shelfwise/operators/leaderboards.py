"""Dashboard rankings computed in batch for all products, groups or categories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, avg, col, count, desc, desc_nulls_last

from shelfwise.functions.measures import helpful_ratio, rounded_mean_desc
from shelfwise.operators import reports
from shelfwise.operators.numbering import assign_list_positions
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.operators.tables import union_with_label
from shelfwise.schemas import POSITIVE_RATING
from shelfwise.sources.catalog import Catalog


def product_reports(
    catalog: Catalog, products: DataFrame, k: int = 5
) -> dict[str, DataFrame]:
    """Build the three per-product dashboard reports for ``products`` in one pass, with ``asin`` as the first column."""
    asins = products.select("product_id", "asin")
    reviews = splittable(catalog.review.join(asins, "product_id"))
    better_sellers = reports.find_better_selling_links(
        products, catalog.product_similar, catalog.product
    ).select(
        "asin",
        "similar_asin",
        col("similar_title").alias("title"),
        col("similar_rank").alias("sales_rank"),
    )
    helpful_reviews = reports.rank_by_helpfulness(reviews, k).select(
        "asin", *reports.HELPFUL_REVIEW_COLUMNS
    )
    daily_ratings = reviews.groupBy("asin", "review_date").agg(
        avg("rating").alias("avg_rating")
    )
    return {
        "q1": helpful_reviews.orderBy("asin", *reports.helpful_review_order()),
        "q2": better_sellers.orderBy("asin", "sales_rank", "similar_asin"),
        "q3": daily_ratings.orderBy("asin", "review_date"),
    }


def most_helpful_reviews_all(catalog: Catalog, k: int = 5) -> DataFrame:
    """Return each known product's reviews ranked in the top ``k`` by helpful votes, then highest or lowest rating."""
    return (
        reports.rank_by_helpfulness(catalog.review, k)
        .join(catalog.product, "product_id")
        .select("review_id", "asin", "rating", "helpful", "rank_high", "rank_low")
    )


def better_selling_similar_all(catalog: Catalog) -> DataFrame:
    """Return each product's distinct similar products with a strictly smaller sales rank, numbered best first."""
    links = reports.find_better_selling_links(
        catalog.product, catalog.product_similar.distinct(), catalog.product
    )
    numbered = assign_list_positions(
        links, ["product_id"], ["similar_rank", "similar_asin"]
    )
    place = col("position").cast("int").alias("place")
    return numbered.select(
        "asin", "sales_rank", "similar_asin", "similar_title", "similar_rank", place
    )


def best_and_worst_reviews(catalog: Catalog, k: int = 5) -> DataFrame:
    """Return each known product's ``k`` highest- and ``k`` lowest-rated reviews. Ties go to the most helpful."""
    rated_reviews = catalog.review.filter(col("rating").isNotNull())
    reviews_by_side = {
        side: top_per_group(
            rated_reviews,
            ["product_id"],
            [rating_order, desc_nulls_last("helpful"), "review_id"],
            k,
        )
        for side, rating_order in (("best", desc("rating")), ("worst", asc("rating")))
    }
    return (
        union_with_label("side", reviews_by_side)
        .join(catalog.product, "product_id")
        .select("asin", "side", "place", "review_id", "rating", "helpful")
    )


def top_helpful_positive_products(
    catalog: Catalog, k: int = 10, min_rating: int = POSITIVE_RATING
) -> DataFrame:
    """Return the top ``k`` products per group by the mean helpful ratio of their positive reviews."""
    scores = (
        catalog.review.filter(
            (col("rating") >= min_rating) & helpful_ratio().isNotNull()
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("review_count"),
            avg(helpful_ratio()).alias("avg_helpful_ratio"),
        )
    )
    order_by = [rounded_mean_desc("avg_helpful_ratio"), desc("review_count"), "asin"]
    return top_per_group(
        scores.join(catalog.product, "product_id"), ["product_group"], order_by, k
    ).select("product_group", "place", "asin", "review_count", "avg_helpful_ratio")


def category_helpfulness_by_product(catalog: Catalog) -> DataFrame:
    """Average the per-product mean helpful ratios in each category, so that all products are weighted equally."""
    scores = (
        catalog.review.groupBy("product_id")
        .agg(avg(helpful_ratio()).alias("score"))
        .filter(col("score").isNotNull())
        .join(catalog.product, "product_id", "left_semi")
    )
    return (
        catalog.product_category.join(splittable(scores), "product_id")
        .groupBy("category_id")
        .agg(count("*").alias("product_count"), avg("score").alias("avg_helpful_ratio"))
        .join(catalog.category, "category_id")
        .select("category_id", "category_name", "product_count", "avg_helpful_ratio")
    )


def top_reviewers_by_group(catalog: Catalog, k: int = 10) -> DataFrame:
    """Return the ``k`` customers with the most reviews in each product group."""
    return most_active_per_group(reports.reviews_per_customer_and_group(catalog), k)


def most_active_per_group(review_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` customers per ``product_group`` by ``review_count``, breaking ties by ``customer_id``."""
    leaderboard = top_per_group(
        review_counts, ["product_group"], [desc("review_count"), "customer_id"], k
    )
    return leaderboard.select("product_group", "place", "customer_id", "review_count")


def top_sellers_by_category(catalog: Catalog, k: int = 10) -> DataFrame:
    """Return the ``k`` best-selling products linked to each category. Sales ranks 0 and -1 are treated as unranked."""
    ranked_products = catalog.product.filter(col("sales_rank") > 0).join(
        catalog.product_category, "product_id"
    )
    return (
        top_per_group(ranked_products, ["category_id"], ["sales_rank", "asin"], k)
        .join(catalog.category, "category_id")
        .select("category_id", "category_name", "place", "asin", "sales_rank")
    )
