"""Link prediction for products that have no similar-product list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc_nulls_last,
    floor,
    lit,
    log2,
)

from shelfwise.operators.overlap import common_members, with_set_sizes
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.operators.tables import union_with_label
from shelfwise.scratch import materialize
from shelfwise.sources.catalog import Catalog

# Smoothing added to the trial count, so that a chance hit does not inflate the rate of a rare neighborhood type.
PRIOR_TRIALS = 20

_NEIGHBORHOOD_KEY = ["kind", "circle_id"]


def predict_links(
    catalog: Catalog, links: DataFrame, products: DataFrame, k: int = 5
) -> DataFrame:
    """Predict the top ``k`` outgoing links for each ``product_id`` in ``products``, training on ``links``.

    A product has several neighborhoods: the products that link to it, those co-listed with it, those in each of its
    categories, and the whole catalogue. None depends on its own outgoing links. Hit rates by neighborhood kind and size
    are estimated from products with outgoing links, and a candidate's score is the highest rate among the neighborhoods
    containing it. Highest in-degree wins ties. Members are sorted the same way, so the leading ones give the exact top ``k``.
    """
    links = materialize(links)
    in_degrees = links.groupBy(col("dst").alias("suggested_id")).agg(
        count("*").alias("listings")
    )
    order = [desc_nulls_last("listings"), "suggested_id"]
    neighborhoods = materialize(_build_neighborhoods(catalog, links).distinct())
    members = neighborhoods.drop("product_id").join(
        splittable(in_degrees), "suggested_id", "left"
    )
    size = count("*")
    sizes = materialize(
        neighborhoods.groupBy(*_NEIGHBORHOOD_KEY).agg(
            size.alias("size"), floor(log2(size)).alias("size_class")
        )
    )
    hit_rates = sizes.join(
        materialize(_compute_hit_rates(neighborhoods, sizes, links)),
        ["kind", "size_class"],
        "left",
    )
    top_members = materialize(
        top_per_group(members, _NEIGHBORHOOD_KEY, order, k + 1).join(
            hit_rates, _NEIGHBORHOOD_KEY
        )
    )
    scored = (
        neighborhoods.drop("suggested_id")
        .join(products, "product_id", "left_semi")
        .distinct()
        .join(top_members, _NEIGHBORHOOD_KEY)
        .filter(col("product_id") != col("suggested_id"))
        .groupBy("product_id", "suggested_id", "listings")
        .agg(F.max("rate").alias("score"))
    )
    return top_per_group(
        scored, ["product_id"], [desc_nulls_last("score"), *order], k
    ).select("product_id", "place", "suggested_id")


def _compute_hit_rates(
    neighborhoods: DataFrame, sizes: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute the smoothed fraction of neighbors that products link to, by neighborhood kind and size class.

    Avoids enumerating candidate pairs: trials are derived from the sizes, and hits from the neighborhoods of each link.
    A product belongs to all its own neighborhoods except ``listed_by``, so a link falls in those its endpoints share.
    """
    is_listed_by = col("kind") == "listed_by"
    listed_by = neighborhoods.filter(is_listed_by)
    symmetric = neighborhoods.filter(~is_listed_by).drop("suggested_id")
    product_neighborhoods = symmetric.union(listed_by.drop("suggested_id").distinct())
    sets = symmetric.withColumnRenamed("product_id", "owner")
    # The listed_by neighborhoods contain each link exactly once.
    pairs = listed_by.select(
        col("suggested_id").alias("a"), col("product_id").alias("b")
    )
    shared = common_members(with_set_sizes(pairs, sets), sets)
    reciprocal = listed_by.join(
        pairs.toDF("product_id", "suggested_id"),
        ["product_id", "suggested_id"],
        "left_semi",
    )
    hits = (
        shared.select(*_NEIGHBORHOOD_KEY)
        .union(reciprocal.select(*_NEIGHBORHOOD_KEY))
        .groupBy(*_NEIGHBORHOOD_KEY)
        .agg(count("*").alias("hits"))
    )
    source_neighborhoods = product_neighborhoods.join(
        splittable(links.select(col("src").alias("product_id")).distinct()),
        "product_id",
    )
    neighbor_count = col("size") - (col("kind") != "listed_by").cast("double")
    trials = F.sum(col("count") * neighbor_count)
    return (
        source_neighborhoods.groupBy(*_NEIGHBORHOOD_KEY)
        .count()
        .join(sizes, _NEIGHBORHOOD_KEY)
        .join(hits, _NEIGHBORHOOD_KEY, "left")
        .groupBy("kind", "size_class")
        .agg((coalesce(F.sum("hits"), lit(0)) / (trials + PRIOR_TRIALS)).alias("rate"))
    )


def _build_neighborhoods(catalog: Catalog, links: DataFrame) -> DataFrame:
    """Build rows that assign a neighborhood to ``product_id`` and record ``suggested_id`` as one of its members."""

    def select_memberships(
        df: DataFrame, neighborhood_id: Column, owner_col: str, member_col: str
    ) -> DataFrame:
        return df.select(neighborhood_id, owner_col, member_col).toDF(
            "circle_id", "product_id", "suggested_id"
        )

    product_categories = catalog.product_category.join(
        catalog.product, "product_id", "left_semi"
    )
    neighborhoods_by_kind = {
        "listed_by": select_memberships(links, col("dst"), "dst", "src"),
        "listed_beside": select_memberships(links, col("src"), "dst", "dst"),
        "category": select_memberships(
            product_categories, col("category_id"), "product_id", "product_id"
        ),
        "catalogue": select_memberships(
            catalog.product, lit(0), "product_id", "product_id"
        ),
    }
    return union_with_label("kind", neighborhoods_by_kind)
