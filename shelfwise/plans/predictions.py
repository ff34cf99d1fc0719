"""Jobs that train models on the catalogue in ``data_dir`` and score unseen data.

Review models are trained on reviews dated before ``cutoff``. Product models hold out every product whose id is a
multiple of ``holdout_every``. This allows the predictions to be evaluated against the ground truth.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from shelfwise.models import (
    effects,
    links,
    recommendations,
    sales_rank,
    suspicion,
    titles,
)
from shelfwise.operators.network import get_similarity_edges
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import read_catalog, read_table

TRAINING_CUTOFF = date(2024, 1, 1)


@in_small_tasks
def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted rating of each rated review dated on or after ``cutoff``."""
    review = read_table(spark, data_dir, "review")
    is_train = col("review_date") < cutoff
    model = effects.fit_ratings(review.filter(is_train))
    test_df = review.filter(~is_train).dropna(subset="rating")
    return model.predict(test_df, "predicted_rating").select(
        "review_id", "rating", "predicted_rating"
    )


@in_small_tasks
def predict_helpfulness(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted helpful ratio of each review dated on or after ``cutoff`` that has votes."""
    review = read_table(spark, data_dir, "review")
    is_train = col("review_date") < cutoff
    model = effects.fit_helpfulness(review.filter(is_train))
    test_df = effects.filter_voted_reviews(review.filter(~is_train))
    return model.predict(test_df, "predicted_ratio").select(
        "review_id", "helpful_ratio", "predicted_ratio"
    )


@in_small_tasks
def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, k: int = 10
) -> DataFrame:
    """Recommend active products that each customer had not reviewed by ``cutoff``."""
    return recommendations.recommend_products(read_catalog(spark, data_dir), cutoff, k)


def classify_product_group(
    spark: SparkSession, data_dir: str, holdout_every: int = 5
) -> DataFrame:
    """Predict the product group from the title for held-out products and products with no group."""
    product = read_table(spark, data_dir, "product")
    is_train = col("product_group").isNotNull() & (
        col("product_id") % holdout_every != 0
    )
    predictions = titles.classify_groups(
        product.filter(is_train), product.filter(~is_train)
    )
    return predictions.select("product_id", "product_group", "predicted_group")


@in_small_tasks
def predict_similar_links(
    spark: SparkSession, data_dir: str, holdout_every: int = 10, k: int = 5
) -> DataFrame:
    """Predict similar products for the held-out products, excluding their outgoing links from training."""
    catalog = read_catalog(spark, data_dir)
    held_out = catalog.product.filter(col("product_id") % holdout_every == 0)
    return links.predict_links(
        catalog,
        get_similarity_edges(catalog).filter(col("src") % holdout_every != 0),
        held_out,
        k,
    )


@in_small_tasks
def fill_missing_similar(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Predict similar products for active products that list none, training on all existing links."""
    catalog = read_catalog(spark, data_dir)
    ids_with_links = catalog.product_similar.select("product_id").distinct()
    products_without_links = catalog.product.filter("active").join(
        ids_with_links, "product_id", "left_anti"
    )
    return links.predict_links(
        catalog, get_similarity_edges(catalog), products_without_links, k
    )


def fit_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit sales rank against review count for each product group."""
    return sales_rank.fit_sales_rank(read_catalog(spark, data_dir))


@in_small_tasks
def score_suspicious_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each customer's review activity is and report what makes it unusual."""
    return suspicion.score_reviewers(read_catalog(spark, data_dir))


@in_small_tasks
def predict_manipulators(
    spark: SparkSession, data_dir: str, holdout_every: int = 4
) -> DataFrame:
    """Predict each customer's probability of being labelled a manipulator, training on moderator labels.

    One in ``holdout_every`` customers, chosen by a hash of the id, is flagged ``held_out``.
    Their labels are excluded from training.
    """
    catalog = read_catalog(spark, data_dir)
    is_held_out = crc32(col("customer_id").cast("binary")) % holdout_every == 0
    train_labels = catalog.table("customer_label").filter(~is_held_out)
    return suspicion.predict_manipulation(catalog, train_labels).withColumn(
        "held_out", is_held_out
    )
