"""Product similarity graph. An edge is a ``product_similar`` row linking two distinct known products."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from shelfwise.functions.measures import is_identified_customer
from shelfwise.operators import graph
from shelfwise.operators.numbering import join_top_entries, assign_list_positions
from shelfwise.operators.overlap import (
    common_members,
    set_leaders,
    tiled_join,
    with_set_sizes,
)
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.reports import find_better_selling_links
from shelfwise.operators.skew import splittable
from shelfwise.scratch import materialize, save
from shelfwise.sources.catalog import Catalog

# A product with an out-degree above this is a hub. Its adjacency list is not replicated for each incoming edge.
HUB_DEGREE_THRESHOLD = 64


def get_similarity_edges(catalog: Catalog) -> DataFrame:
    """Return similar-product links as edges between product ids."""
    targets = catalog.product.select(
        col("asin").alias("similar_asin"), col("product_id").alias("dst")
    )
    return (
        catalog.product_similar.join(catalog.product, "product_id", "left_semi")
        .join(targets, "similar_asin")
        .select(col("product_id").alias("src"), "dst")
        .filter(col("src") != col("dst"))
    )


def compute_link_features(catalog: Catalog) -> DataFrame:
    """Compute whether each edge is mutual and how many categories and identified reviewers its endpoints share."""
    pairs = materialize(
        _to_undirected(get_similarity_edges(catalog)).toDF(
            "a", "b", "forward", "backward"
        )
    )
    owner = col("product_id").alias("owner")
    categories = materialize(
        catalog.product_category.select(owner, "category_id").distinct()
    )
    reviewers = materialize(
        catalog.review.filter(is_identified_customer())
        .select(owner, "customer_id")
        .distinct()
    )

    def count_shared(sets: DataFrame, output_col: str) -> DataFrame:
        return (
            common_members(with_set_sizes(pairs, sets), sets)
            .groupBy("a", "b")
            .agg(count("*").alias(output_col))
        )

    def build_edge(direction: str, src: str, dst: str) -> Column:
        return when(
            col(direction) > 0,
            struct(col(src).alias("product_id"), col(dst).alias("similar_id")),
        )

    union_size = col("size_a") + col("size_b") - col("shared_categories")
    return (
        with_set_sizes(pairs, categories)
        .join(count_shared(categories, "shared_categories"), ["a", "b"], "left")
        .join(count_shared(reviewers, "shared_customers"), ["a", "b"], "left")
        .fillna(0, ["shared_categories", "shared_customers"])
        .select(
            inline(
                array_compact(
                    array(
                        build_edge("forward", "a", "b"),
                        build_edge("backward", "b", "a"),
                    )
                )
            ),
            (least("forward", "backward") > 0).alias("is_mutual"),
            "shared_categories",
            try_divide("shared_categories", union_size).alias("category_jaccard"),
            "shared_customers",
        )
    )


def graph_stats(catalog: Catalog) -> DataFrame:
    """Compute each product's degrees, neighbour count, triangle count and local clustering coefficient."""
    pairs = materialize(_to_undirected(get_similarity_edges(catalog)))
    endpoints = pairs.select("src", "forward", "backward").union(
        pairs.select("dst", "backward", "forward")
    )
    degrees = endpoints.groupBy(col("src").alias("node")).agg(
        F.sum("forward").alias("out_degree"),
        F.sum("backward").alias("in_degree"),
        count("*").alias("degree"),
    )
    degree = col("degree")
    return (
        _product_nodes(catalog)
        .join(degrees, "node", "left")
        .join(graph.count_triangles(pairs, degrees), "node", "left")
        .fillna(0)
        .select(
            col("node").alias("product_id"),
            "out_degree",
            "in_degree",
            degree.alias("neighbour_count"),
            "triangle_count",
            try_divide("triangle_count", degree * (degree - 1.0) / 2).alias(
                "clustering"
            ),
        )
    )


def two_hop_suggestions(
    catalog: Catalog, k: int = 5, hub_links: int = HUB_DEGREE_THRESHOLD
) -> DataFrame:
    """Return each product's top ``k`` two-hop neighbours by path count, excluding itself and products it links to."""
    edges = materialize(get_similarity_edges(catalog).distinct())
    first_hops = edges.toDF("product_id", "via")
    second_hops = edges.toDF("via", "suggested_id")
    hubs = save(
        second_hops.groupBy("via").count().filter(col("count") > hub_links),
        count=count("*"),
    )
    paths = _count_paths(
        first_hops.join(
            splittable(second_hops.join(hubs.rows, "via", "left_anti")), "via"
        )
    )
    if hubs.measures["count"]:
        paths = _with_hub_paths(paths, first_hops, second_hops, hubs.rows, k)
    candidates = paths.filter(col("product_id") != col("suggested_id")).join(
        edges.toDF("product_id", "suggested_id"),
        ["product_id", "suggested_id"],
        "left_anti",
    )
    return top_per_group(
        candidates, ["product_id"], [desc("path_count"), "suggested_id"], k
    ).select("product_id", "place", "suggested_id", "path_count")


def find_product_components(catalog: Catalog) -> DataFrame:
    """Find each product's weakly connected component, identified by its smallest product id."""
    labels = materialize(
        graph.connected_components(
            _product_nodes(catalog), get_similarity_edges(catalog)
        )
    )
    components = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return (
        labels.join(splittable(components), "label")
        .drop("label")
        .withColumnRenamed("node", "product_id")
    )


def detect_communities(catalog: Catalog, iterations: int = 10) -> DataFrame:
    """Return each product's community id and community size, using label propagation."""
    labels = graph.propagate_labels(
        _product_nodes(catalog), get_similarity_edges(catalog), iterations
    )
    with_sizes = labels.join(splittable(labels.groupBy("label").count()), "label")
    return with_sizes.select("node", "label", "count").toDF(
        "product_id", "community_id", "community_size"
    )


def pagerank(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank. Scores sum to the number of products."""
    edges = materialize(get_similarity_edges(catalog))
    return graph.pagerank(_product_nodes(catalog), edges, iterations, damping).toDF(
        "product_id", "score"
    )


def hops_to_product(catalog: Catalog, asin: str) -> DataFrame:
    """Return the shortest path length and next hop for each product that can reach ``asin``."""
    targets = catalog.product.filter(col("asin") == asin).select(
        col("product_id").alias("node")
    )
    return graph.find_shortest_paths_to(targets, get_similarity_edges(catalog)).toDF(
        "product_id", "hops", "next_id"
    )


def better_seller_chains(catalog: Catalog) -> DataFrame:
    """Follow each product's best-ranked better-selling link repeatedly and return the final product in the chain."""
    better_links = find_better_selling_links(
        catalog.product, catalog.product_similar, catalog.product
    )
    next_hops = top_per_group(
        better_links, ["product_id"], ["similar_rank", "similar_asin"], 1
    ).select(col("product_id").alias("node"), col("similar_id").alias("next"))
    chain_ends = graph.resolve_pointer_chains(
        _product_nodes(catalog).join(next_hops, "node", "left")
    ).toDF("product_id", "final_id", "step_count")
    ranks = catalog.product.select(
        col("product_id").alias("final_id"), col("sales_rank").alias("final_rank")
    )
    return chain_ends.join(ranks, "final_id").select(
        "product_id", "final_id", "final_rank", "step_count"
    )


def _product_nodes(catalog: Catalog) -> DataFrame:
    return catalog.product.select(col("product_id").alias("node"))


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Return one row per linked pair, smaller id first, with the edge count in each direction."""
    is_forward = col("src") < col("dst")
    return (
        edges.select(
            least("src", "dst").alias("src"),
            greatest("src", "dst").alias("dst"),
            is_forward.alias("up"),
        )
        .groupBy("src", "dst")
        .agg(count_if("up").alias("forward"), count_if(~col("up")).alias("backward"))
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("product_id", "suggested_id").agg(
        count("*").alias("path_count")
    )


def _with_hub_paths(
    non_hub_paths: DataFrame,
    first_hops: DataFrame,
    second_hops: DataFrame,
    hubs: DataFrame,
    k: int,
) -> DataFrame:
    """Compute exact path counts for all top-``k`` candidates without expanding hub adjacency lists per product.

    Candidates reached through hubs are ranked once per distinct hub set. Each product reads only the top ``k``
    entries, plus one for each entry it might have to exclude. Hub path counts for candidates reached through non-hubs
    are looked up. The largest hub in a set is not fully expanded either: candidates reached only through it have one
    path each, so its adjacency list is already in rank order.
    """
    edges_to_hubs = materialize(first_hops.join(hubs, "via"))
    depths = first_hops.groupBy("product_id").agg((count("*") + k + 1).alias("depth"))
    leaders = set_leaders(
        edges_to_hubs.select(col("product_id").alias("owner"), "via")
    ).toDF("product_id", "leader")
    largest_hubs = top_per_group(
        edges_to_hubs, ["product_id"], [desc("count"), "via"], 1
    ).select("product_id", "via")
    product_requests = materialize(
        largest_hubs.join(depths, "product_id").join(leaders, "product_id")
    )
    hub_sets = product_requests.groupBy(col("leader").alias("product_id"), "via").agg(
        F.max("depth").alias("depth")
    )

    edges_from_hubs = materialize(second_hops.join(hubs, "via", "left_semi"))
    hub_lookup = edges_from_hubs.withColumn("found", lit(1))
    largest_hub_path_count = coalesce("found", lit(0))
    smaller_hubs = edges_to_hubs.join(hub_sets, "product_id", "left_semi").join(
        hub_sets, ["product_id", "via"], "left_anti"
    )
    smaller_hub_paths = _count_paths(
        tiled_join(edges_from_hubs, smaller_hubs.drop("count"), ["via"])
    )
    hub_candidates = materialize(
        _add_top_candidates(
            smaller_hub_paths,
            hub_sets,
            assign_list_positions(edges_from_hubs, ["via"], ["suggested_id"]),
            "via",
        )
        .join(hub_lookup, ["via", "suggested_id"], "left")
        .select(
            "product_id", "suggested_id", col("path_count") + largest_hub_path_count
        )
        .toDF("leader", "suggested_id", "hub_paths")
    )
    ranking = assign_list_positions(
        hub_candidates, ["leader"], [desc("hub_paths"), "suggested_id"]
    )
    return (
        _add_top_candidates(non_hub_paths, product_requests, ranking, "leader")
        .join(hub_candidates, ["leader", "suggested_id"], "left")
        .join(hub_lookup, ["via", "suggested_id"], "left")
        .withColumn(
            "path_count",
            col("path_count") + coalesce("hub_paths", largest_hub_path_count),
        )
        .select(*non_hub_paths.columns)
    )


def _add_top_candidates(
    paths: DataFrame, requests: DataFrame, lists: DataFrame, list_key: str
) -> DataFrame:
    """Add each product's missing top list entries to ``paths`` with a count of 0, then join the request columns."""
    top_entries = join_top_entries(requests, lists, [list_key]).select(
        "product_id", "suggested_id", lit(0).alias("path_count")
    )
    merged = (
        paths.unionByName(top_entries)
        .groupBy("product_id", "suggested_id")
        .agg(F.sum("path_count").alias("path_count"))
    )
    return merged.join(splittable(requests), "product_id", "left")
