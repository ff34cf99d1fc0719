"""Queries over a category hierarchy of arbitrary depth, which may contain multiple parents and cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if

from shelfwise.functions.measures import mean_of_rating_totals, rating_totals
from shelfwise.operators.graph import resolve_pointer_chains, transitive_closure
from shelfwise.operators.skew import splittable
from shelfwise.sources.catalog import Catalog


def category_ancestors(catalog: Catalog) -> DataFrame:
    """Return every category's ancestors with the shortest distance to each. No category is its own ancestor."""
    edges = catalog.category_parent.select(
        col("category_id").alias("src"), col("parent_id").alias("dst")
    )
    return transitive_closure(edges).toDF("category_id", "ancestor_id", "distance")


def category_breadcrumbs(catalog: Catalog, separator: str = " > ") -> DataFrame:
    """Return each category's root, depth and breadcrumb via the smallest existing parent id, or nulls on a cycle."""
    existing_ids = catalog.category.select(col("category_id").alias("parent_id"))
    parents = (
        catalog.category_parent.join(existing_ids, "parent_id", "left_semi")
        .groupBy("category_id")
        .agg(F.min("parent_id").alias("next"))
    )
    pointers = catalog.category.join(parents, "category_id", "left").select(
        col("category_id").alias("node"), "next", col("category_name").alias("name")
    )
    return resolve_pointer_chains(pointers, separator).toDF(
        "category_id", "root_id", "path_depth", "breadcrumb"
    )


def category_subtree_stats(catalog: Catalog) -> DataFrame:
    """Roll up products and reviews over each category's subtree, counting each once even if several paths reach it.

    ``unlinked_count`` is the number of those products that have no direct link to the category itself.
    """
    subtrees = (
        category_ancestors(catalog)
        .drop("distance")
        .unionByName(
            catalog.category.select(
                "category_id", col("category_id").alias("ancestor_id")
            )
        )
    )
    sizes = subtrees.groupBy("ancestor_id").agg(
        count("*").alias("subtree_size"),
        bool_or(col("category_id") == col("ancestor_id")).alias("known"),
    )
    products = catalog.product.select("product_id").join(
        catalog.review.groupBy("product_id").agg(*rating_totals()), "product_id", "left"
    )
    totals = (
        catalog.product_category.join(subtrees, "category_id")
        .groupBy("ancestor_id", "product_id")
        .agg(bool_or(col("category_id") == col("ancestor_id")).alias("linked"))
        .join(splittable(products), "product_id")
        .groupBy("ancestor_id")
        .agg(
            count("*").alias("product_count"),
            count_if(~col("linked")).alias("unlinked_count"),
            F.sum("review_count").alias("review_count"),
            mean_of_rating_totals().alias("avg_rating"),
        )
    )
    return (
        sizes.filter("known")
        .join(totals, "ancestor_id", "left")
        .fillna(0, ["product_count", "unlinked_count", "review_count"])
        .drop("known")
        .withColumnRenamed("ancestor_id", "category_id")
    )
