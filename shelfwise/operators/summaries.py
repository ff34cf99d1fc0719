"""Review aggregations by product group and year, by customer, and by product."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.measures import (
    helpful_ratio,
    mean_of_rating_totals,
    rating_totals,
)
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.reports import product_review_stats, reviews_with_group
from shelfwise.operators.skew import splittable
from shelfwise.schemas import POSITIVE_RATING, PRODUCT, REVIEW
from shelfwise.sources.catalog import Catalog

# The grains of a cube over product group and year, indexed by Spark's grouping ID.
_GRAINS = ("group_year", "group", "year", "all")


def rating_cube(catalog: Catalog) -> DataFrame:
    """Compute review, distinct product and distinct customer counts and mean rating by group and year, with subtotals.

    A cube with two exact distinct counts would expand every review to twelve rows before its first shuffle. To avoid
    this, the input is pre-aggregated to one row per product and year, plus additive customer counts.
    """
    year = F.year("review_date").alias("review_year")
    per_product = (
        catalog.review.groupBy("product_id", year)
        .agg(
            *rating_totals(),
            count_if(col("rating") >= POSITIVE_RATING).alias("positive_count"),
        )
        .join(catalog.product.select("product_id", "product_group"), "product_id")
    )
    customer_counts = _count_first_occurrences(
        reviews_with_group(catalog)
        .select("customer_id", "product_group", year)
        .distinct()
    )
    grouping_id = F.grouping_id().cast("int")
    cube = (
        per_product.unionByName(customer_counts, allowMissingColumns=True)
        .cube("product_group", "review_year")
        .agg(
            lit(list(_GRAINS))[grouping_id].alias("grain"),
            F.sum("review_count").alias("review_count"),
            count_distinct("product_id").alias("product_count"),
            array(*(F.sum(f"first_in_{grain}") for grain in _GRAINS))[
                grouping_id
            ].alias("customer_count"),
            F.sum("positive_count").alias("positive_count"),
            mean_of_rating_totals().alias("avg_rating"),
        )
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))


def reviewer_profiles(catalog: Catalog) -> DataFrame:
    """Return each customer's activity, mean rating, peer rating for the same products, helpfulness and top group."""
    products = (
        catalog.review.groupBy("product_id")
        .agg(avg("rating").alias("product_rating"))
        .join(catalog.product.select("product_id", "product_group"), "product_id")
    )
    per_product = catalog.review.groupBy("customer_id", "product_id").agg(
        *rating_totals(),
        F.sum(helpful_ratio()).alias("ratio_sum"),
        count(helpful_ratio()).alias("ratio_count"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )
    date_aggregates = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    sum_columns = [
        "review_count",
        "rated_count",
        "rating_sum",
        "ratio_sum",
        "ratio_count",
    ]
    per_group = (
        per_product.join(splittable(products), "product_id")
        .groupBy("customer_id", "product_group")
        .agg(
            *(F.sum(name).alias(name) for name in sum_columns),
            *date_aggregates,
            count("*").alias("product_count"),
            F.sum(col("product_rating") * col("rated_count")).alias("peer_sum"),
        )
    )
    group_sort_key = when(
        col("product_group").isNotNull(), struct(-col("review_count"), "product_group")
    )
    return per_group.groupBy("customer_id").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("product_count").alias("product_count"),
        *date_aggregates,
        mean_of_rating_totals().alias("avg_rating"),
        try_divide(F.sum("peer_sum"), F.sum("rated_count")).alias("peer_rating"),
        try_divide(F.sum("ratio_sum"), F.sum("ratio_count")).alias("avg_helpful_ratio"),
        F.min(group_sort_key).product_group.alias("top_group"),
    )


def product_documents(catalog: Catalog, top_reviews: int = 5) -> DataFrame:
    """Build one nested row per product with known categories and similar ASINs, review stats and most helpful reviews."""
    categories = (
        catalog.product_category.join(catalog.category, "category_id")
        .groupBy("product_id")
        .agg(
            _collect_sorted_list(struct("category_id", "category_name")).alias(
                "categories"
            )
        )
    )
    known_asins = catalog.product.select(col("asin").alias("similar_asin"))
    similar_asins = (
        catalog.product_similar.join(known_asins, "similar_asin", "left_semi")
        .groupBy("product_id")
        .agg(_collect_sorted_list(col("similar_asin")).alias("similar_asins"))
    )
    review_struct = struct(
        *(name for name in REVIEW.names if name != "product_id")
    ).alias("review")
    helpful_reviews = (
        top_per_group(
            catalog.review,
            ["product_id"],
            [desc_nulls_last("helpful"), "review_id"],
            top_reviews,
        )
        .groupBy("product_id")
        .agg(
            _collect_sorted_list(struct("place", review_struct)).review.alias(
                "top_reviews"
            )
        )
    )
    documents = catalog.product
    for df in (
        categories,
        similar_asins,
        product_review_stats(catalog),
        helpful_reviews,
    ):
        documents = documents.join(df, "product_id", "left")
    return documents.select(
        *PRODUCT.names,
        *(
            coalesce(name, array()).alias(name)
            for name in ("categories", "similar_asins", "top_reviews")
        ),
        coalesce("review_count", lit(0)).alias("review_count"),
        "avg_rating",
    )


def product_overview(catalog: Catalog) -> DataFrame:
    """Return each product with its mean rating and counts of reviews, votes, categories and links to known products."""
    review_stats = catalog.review.groupBy("product_id").agg(
        count("*").alias("review_count"),
        F.sum("votes").alias("vote_count"),
        avg("rating").alias("avg_rating"),
    )
    overview = catalog.product.join(review_stats, "product_id", "left")
    known_asins = catalog.product.select(col("asin").alias("similar_asin"))
    link_tables = {
        "category_count": catalog.product_category,
        "similar_count": catalog.product_similar.join(
            known_asins, "similar_asin", "left_semi"
        ),
    }
    for name, df in link_tables.items():
        counts = df.distinct().groupBy("product_id").agg(count("*").alias(name))
        overview = overview.join(counts, "product_id", "left")
    return overview.fillna(0, ["review_count", "vote_count", *link_tables])


def _count_first_occurrences(activity: DataFrame) -> DataFrame:
    """Compute additive distinct-customer counts per group and year for each grain.

    Only a customer's first row in each cube cell is counted, so summing the counts never double-counts a customer.
    """
    group_window = Window.partitionBy("customer_id").orderBy("product_group")
    year_window = Window.partitionBy("customer_id").orderBy("review_year")
    first_row_flags = {
        "first_in_group_year": lit(True),
        "first_in_group": row_number().over(group_window) == rank().over(group_window),
        "first_in_year": row_number().over(year_window) == rank().over(year_window),
        "first_in_all": row_number().over(year_window) == 1,
    }
    grouped = activity.withColumns(first_row_flags).groupBy(
        "product_group", "review_year"
    )
    return grouped.agg(*(count_if(name).alias(name) for name in first_row_flags))


def _collect_sorted_list(column: Column) -> Column:
    return sort_array(collect_list(column))
