"""Product recommendations based on review history, similarity links and recent popularity."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_diff, desc, lit, sqrt

from shelfwise.functions.measures import RANKING_DECIMALS, is_identified_customer
from shelfwise.operators.network import get_similarity_edges
from shelfwise.operators.numbering import (
    assign_ids,
    join_top_entries,
    assign_list_positions,
)
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.scratch import materialize, save
from shelfwise.sources.catalog import Catalog

HALF_LIFE_DAYS = 180


def recommend_products(catalog: Catalog, as_of: date, k: int = 10) -> DataFrame:
    """Recommend ``k`` unseen active products to each customer who reviewed a known product before ``as_of``.

    Popularity is based on a time-decayed review count. Products linked from a reviewed product rank first, scored by
    popularity and the recency of that review; the most popular products overall fill any remaining slots. Every
    candidate list is sorted by popularity, so reading only its first ``k`` entries, plus one for each product the
    customer has already reviewed, still gives the exact top ``k``.
    """
    age_days = date_diff(lit(as_of), F.max("review_date"))
    history = materialize(
        catalog.review.filter(is_identified_customer() & (col("review_date") < as_of))
        .join(catalog.product, "product_id", "left_semi")
        .transform(splittable)
        .groupBy("customer_id", "product_id")
        .agg(F.pow(0.5, age_days / HALF_LIFE_DAYS).alias("recency"))
    )
    customers = save(
        history.groupBy("customer_id").agg((count("*") + k).alias("depth")),
        deepest=F.max("depth"),
    )
    ranking = _rank_by_popularity(catalog, history)

    links = (
        get_similarity_edges(catalog)
        .toDF("source_id", "product_id")
        .join(ranking, "product_id")
    )
    sources = history.withColumnRenamed("product_id", "source_id").join(
        customers.rows, "customer_id"
    )
    linked = join_top_entries(
        sources, assign_list_positions(links, ["source_id"], ["rank"]), ["source_id"]
    )
    top_linked = materialize(
        _select_top_k_unseen(
            linked.withColumn("score", (1 + col("recency")) * col("appeal")), history, k
        )
    )

    full_list_customers = top_linked.filter(col("place") == k).select("customer_id")
    top_products = ranking.filter(
        col("rank") <= (customers.measures["deepest"] or 0)
    ).withColumnRenamed("rank", "position")
    fallbacks = join_top_entries(
        customers.rows.join(full_list_customers, "customer_id", "left_anti"),
        top_products,
        [],
    )
    candidates = top_linked.unionByName(
        fallbacks.withColumn("score", -col("position")), allowMissingColumns=True
    )
    return _select_top_k_unseen(candidates, history, k).select(
        "customer_id", "place", "product_id"
    )


def _rank_by_popularity(catalog: Catalog, history: DataFrame) -> DataFrame:
    """Return active products with their popularity score (``appeal``) and the resulting ``rank``."""
    decayed_counts = history.groupBy("product_id").agg(
        F.sum("recency").alias("momentum")
    )
    popularity = F.round(
        sqrt(coalesce("momentum", lit(0.0)) + 1), RANKING_DECIMALS
    ).alias("appeal")
    active_products = (
        catalog.product.filter("active")
        .join(decayed_counts, "product_id", "left")
        .select("product_id", popularity)
    )
    return assign_ids(active_products, [desc("appeal"), "product_id"], "rank")


def _select_top_k_unseen(
    candidates: DataFrame, history: DataFrame, k: int
) -> DataFrame:
    """Return each customer's top ``k`` candidates by ``score``, excluding products they have already reviewed."""
    unseen = (
        candidates.select("customer_id", "product_id", "score")
        .unionByName(history, allowMissingColumns=True)
        # Shuffle first: candidate fan-out is high, so map-side aggregation would buffer many rows and merge very few.
        .repartition("customer_id", "product_id")
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"), count("recency").alias("seen"))
        .filter(col("seen") == 0)
    )
    return top_per_group(
        unseen.drop("seen"), ["customer_id"], [desc("score"), "product_id"], k
    )
