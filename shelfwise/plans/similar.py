"""Jobs on the product similarity graph of the catalogue in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import leaderboards, network
from shelfwise.plans.dashboard import FEATURED_ASIN
from shelfwise.sources.catalog import read_catalog


def better_selling_similar_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's better-selling similar products, best first."""
    return leaderboards.better_selling_similar_all(read_catalog(spark, data_dir))


def better_seller_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terminal node reached from each product by repeatedly following its best-selling alternative."""
    return network.better_seller_chains(read_catalog(spark, data_dir))


def similar_link_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features that support each link: reciprocity, shared categories and shared customers."""
    return network.compute_link_features(read_catalog(spark, data_dir))


def similar_graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's degrees, triangle count and local clustering coefficient."""
    return network.graph_stats(read_catalog(spark, data_dir))


def two_hop_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Suggest additional similar products from each product's two-hop neighbours."""
    return network.two_hop_suggestions(read_catalog(spark, data_dir), k)


def similar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the similarity graph."""
    return network.find_product_components(read_catalog(spark, data_dir))


def similar_communities(
    spark: SparkSession, data_dir: str, iterations: int = 10
) -> DataFrame:
    """Detect communities of densely connected products."""
    return network.detect_communities(read_catalog(spark, data_dir), iterations)


def similar_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the similarity graph."""
    return network.pagerank(read_catalog(spark, data_dir), iterations, damping)


def similar_hops(
    spark: SparkSession, data_dir: str, asin: str = FEATURED_ASIN
) -> DataFrame:
    """Compute the shortest path length, in hops, from each product to the product with the given ASIN."""
    return network.hops_to_product(read_catalog(spark, data_dir), asin)
