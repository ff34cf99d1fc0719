"""Iterative graph algorithms. Edges have the columns ``src`` and ``dst``, and nodes the column ``node``.

State is checkpointed to shared storage every few iterations, which limits recomputation after an executor is lost.
Messages are combined before the shuffle and a hub's edges are split across tasks, so no task holds all its neighbours.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from shelfwise.operators.skew import splittable
from shelfwise.scratch import MaterializedResult, materialize, save

# Iterations between checkpoints. They are chained into one query and share one shuffle of the edges.
STRIDE = 5

# After DEEP_STRIDES strides, a search may add shortcut edges for two-hop paths. The path count must not exceed
# SHORTCUTS_PER_ARC per edge plus FREE_SHORTCUTS, a fixed allowance that is cheap regardless of graph size.
DEEP_STRIDES = 5
SHORTCUTS_PER_ARC = 16
FREE_SHORTCUTS = 50_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = struct(col("dst").alias("src"), col("src").alias("dst"))
    return edges.select(inline(array(struct("src", "dst"), reversed_edge)))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each node an arbitrary ``label`` that uniquely identifies its connected component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node is relabelled with the smallest hash
    within a few hops, which merges neighbourhoods and shrinks the graph geometrically regardless of its diameter.
    xxHash64 is a bijection on 64-bit integers, so disconnected nodes never get the same label.
    """
    label_mappings = [nodes.select("node", col("node").alias("name"))]
    remaining = save(_with_self_loops(symmetrize_edges(edges)), count=F.count("*"))
    while remaining.measures["count"]:
        arcs = remaining.rows
        mapping = arcs.groupBy(col("dst").alias("node")).agg(
            F.min(xxhash64("src")).alias("name")
        )
        for _ in range(STRIDE - 1):
            mapping = (
                _send_messages(mapping, arcs)
                .groupBy("node")
                .agg(F.min("name").alias("name"))
            )
        label_mappings.append(materialize(mapping))
        for endpoint in ("src", "dst"):
            arcs = (
                arcs.join(label_mappings[-1].toDF(endpoint, "name"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("name", endpoint)
            )
        remaining = _checkpoint_state(
            remaining, _with_self_loops(arcs), count=F.count("*")
        )

    # Components that finish contracting early are rehashed once per remaining round, which keeps all labels distinct.
    labels = label_mappings.pop().toDF("node", "label")
    fallback_label = col("name")
    for mapping in reversed(label_mappings):
        fallback_label = xxhash64(fallback_label)
        relabelled = mapping.join(labels.toDF("name", "label"), "name", "left")
        labels = relabelled.select(
            "node", coalesce("label", fallback_label).alias("label")
        )
    return labels


def propagate_labels(nodes: DataFrame, edges: DataFrame, iterations: int) -> DataFrame:
    """Return each node's ``label`` after synchronous label propagation, starting from its own id.

    Each iteration assigns a node the most frequent label among itself and its neighbours. Ties go to the smallest.
    """
    self_loops = nodes.select(col("node").alias("src"), col("node").alias("dst"))
    arcs = materialize(symmetrize_edges(edges).unionByName(self_loops).distinct())
    # Pack count and label into one number: a minimum over structs would force a sort instead of a hash aggregation.
    sort_key = col("label").cast("decimal(19,0)") - col("count").cast(
        "decimal(16,0)"
    ) * expr(f"{2**64}BD")

    def update_labels(labels: DataFrame) -> DataFrame:
        label_counts = _send_messages(labels, arcs).groupBy("node", "label").count()
        return label_counts.groupBy("node").agg(
            min_by("label", sort_key).alias("label")
        )

    return _iterate(
        nodes.select("node", col("node").alias("label")), update_labels, iterations
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score``, starting from 1 and redistributing dangling nodes' scores evenly.

    Dangling nodes have no out-edges. Their share is computed at each checkpoint and is a literal in the next iteration.
    """
    score, degree = col("score"), col("degree")
    dangling_share = coalesce(avg(when(degree == 0, score).otherwise(0.0)), lit(0.0))
    degree_increments = nodes.select("node", lit(0).alias("out")).union(
        edges.select("src", lit(1))
    )
    state = save(
        degree_increments.groupBy("node").agg(
            F.sum("out").alias("degree"), lit(1.0).alias("score")
        ),
        shared=dangling_share,
    )
    for _ in range(iterations):
        contributions = _send_messages(state.rows, edges).select(
            "node", lit(0).alias("degree"), (score / degree).alias("score")
        )
        updated_scores = (
            contributions.union(
                state.rows.select("node", "degree", lit(state.measures["shared"]))
            )
            .groupBy("node")
            .agg(
                F.max(degree).alias("degree"),
                (1 - damping + damping * F.sum(score)).alias("score"),
            )
        )
        state = _checkpoint_state(state, updated_scores, shared=dangling_share)
    return state.rows.select("node", "score")


def find_shortest_paths_to(targets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that can reach any of ``targets``, with the minimum ``hops`` and the smallest ``next`` hop.

    Runs a breadth-first search over the reversed edges, where each stride expands only the latest frontier.
    A deep search implies a long, narrow part of the graph. From ``DEEP_STRIDES`` on, each stride prunes the edges
    into visited nodes and, if cheap enough, adds shortcuts that double the number of hops an edge can span.
    """
    edge_weight = (col("src") != col("dst")).cast("int").alias("step")
    reversed_edges = _with_self_loops(edges).select(
        col("dst").alias("src"), col("src").alias("dst"), edge_weight
    )
    reversed_graph = save(reversed_edges, count=F.count("*"))
    max_shortcuts = (
        FREE_SHORTCUTS + SHORTCUTS_PER_ARC * reversed_graph.measures["count"]
    )
    visited = newly_visited = targets.select("node", lit(0).alias("hops"))
    arcs = reversed_graph.rows
    depth = 0
    span = 1
    remaining = None
    for stride in count(1):
        frontier = newly_visited.filter(col("hops") == depth)
        for _ in range(STRIDE):
            frontier = (
                _send_messages(frontier, arcs)
                .groupBy("node")
                .agg(F.min(col("hops") + col("step")).alias("hops"))
            )
        discovered = save(
            frontier.join(visited, "node", "left_anti"), farthest=F.max("hops")
        )
        visited = visited.unionByName(discovered.rows)
        newly_visited = discovered.rows
        depth = depth + STRIDE * span
        if discovered.measures["farthest"] != depth:
            break
        if stride % DEEP_STRIDES == 0:
            visited = materialize(visited)
        if stride >= DEEP_STRIDES:
            remaining = _checkpoint_state(
                remaining, arcs.join(visited.toDF("dst", "hops"), "dst", "left_anti")
            )
            if _count_two_hop_paths(remaining.rows) <= max_shortcuts:
                remaining = _checkpoint_state(remaining, _twice_as_far(remaining.rows))
                span = 2 * span
            arcs = remaining.rows

    messages = _send_messages(
        visited.withColumn("next", col("node")), reversed_graph.rows.filter("step = 1")
    )
    candidate_paths = messages.select(
        "node", (col("hops") + 1).alias("hops"), "next"
    ).unionByName(
        targets.select("node", lit(0).alias("hops")), allowMissingColumns=True
    )
    return (
        candidate_paths.groupBy("node")
        .agg(F.min(struct("hops", "next")).alias("way"))
        .select("node", "way.*")
    )


def resolve_pointer_chains(
    pointers: DataFrame, separator: str | None = None
) -> DataFrame:
    """Follow each node's ``next`` pointers and return the terminal node as ``end`` with the number of ``steps``.

    Both are null if the chain reaches a cycle. With a ``separator``, ``trail`` concatenates each node's ``name`` from
    the end back to the start. Uses pointer jumping, so a chain of n steps takes about log2(n) iterations.
    """
    is_terminal = col("next").isNull()
    unresolved_count = count_if(~col("arrived"))
    initial_state = pointers.select(
        "node",
        coalesce("next", "node").alias("end"),
        (~is_terminal).cast("int").alias("steps"),
        (lit(None).cast("string") if separator is None else col("name")).alias("trail"),
        is_terminal.alias("arrived"),
    )
    state = save(initial_state, unfinished=unresolved_count)
    previous_count = None
    while state.measures["unfinished"] not in (0, previous_count):
        previous_count = state.measures["unfinished"]
        successors = state.rows.select(
            col("node").alias("end"), struct("*").alias("onward")
        )
        extended_chains = (
            state.rows.filter(~col("arrived"))
            .join(successors, "end")
            .select(
                "node",
                "onward.end",
                (col("steps") + col("onward.steps")).alias("steps"),
                concat("onward.trail", lit(separator), "trail").alias("trail"),
                "onward.arrived",
            )
        )
        state = _checkpoint_state(
            state,
            state.rows.filter("arrived").unionByName(extended_chains),
            unfinished=unresolved_count,
        )
    output_cols = ["end", "steps"] if separator is None else ["end", "steps", "trail"]
    return state.rows.select(
        "node", *(when(col("arrived"), col(name)).alias(name) for name in output_cols)
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return every pair of distinct nodes where ``src`` reaches ``dst``, with the shortest ``distance``.

    Each iteration extends only the longest known paths by all known paths, doubling the distance. Cycles are allowed.
    """
    max_distance = F.max("distance")
    is_not_loop = col("src") != col("dst")
    closure = save(
        edges.filter(is_not_loop).distinct().withColumn("distance", lit(1)),
        longest=max_distance,
    )
    depth = 1
    while closure.measures["longest"] == depth:
        frontier = closure.rows.filter(col("distance") == depth).select(
            "src", col("dst").alias("via")
        )
        extensions = closure.rows.select(
            col("src").alias("via"), "dst", (col("distance") + depth).alias("distance")
        )
        paths = closure.rows.unionByName(
            frontier.join(extensions, "via").filter(is_not_loop).drop("via")
        )
        closure = _checkpoint_state(
            closure,
            paths.groupBy("src", "dst").agg(F.min("distance").alias("distance")),
            longest=max_distance,
        )
        depth *= 2
    return closure.rows


def count_triangles(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return ``triangle_count`` for each node in a triangle. ``edges`` must contain each undirected edge once.

    Edges are oriented towards the endpoint with the higher ``degree``. With m edges, a node then has at most sqrt(2m)
    successors, and a hub has very few. Each triangle is found once, by intersecting the endpoints' successor lists.
    """
    for endpoint in ("src", "dst"):
        weights = degrees.select(
            col("node").alias(endpoint),
            struct("degree", "node").alias(f"{endpoint}_weight"),
        )
        edges = edges.join(splittable(weights), endpoint)
    weight_cols = ("src_weight", "dst_weight")
    oriented = materialize(
        edges.select(
            least(*weight_cols).node.alias("src"),
            greatest(*weight_cols).node.alias("dst"),
        )
    )
    successors = splittable(oriented.groupBy("src").agg(collect_list("dst")))
    return (
        oriented.join(successors.toDF("dst", "after_dst"), "dst")
        .join(successors.toDF("src", "after_src"), "src")
        .select(
            "src",
            "dst",
            explode(array_intersect("after_src", "after_dst")).alias("third"),
        )
        .select(explode(array("src", "dst", "third")).alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("triangle_count"))
    )


def _send_messages(node_values: DataFrame, edges: DataFrame) -> DataFrame:
    """Send each node's value columns along its outgoing edges. In the result, ``node`` is the receiver."""
    messages = edges.join(
        splittable(node_values).withColumnRenamed("node", "src"), "src"
    )
    return messages.drop("src").withColumnRenamed("dst", "node")


def _with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the distinct non-loop edges, plus a self-loop for each of their source nodes."""
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.select(
        "src", explode(array("src", "dst")).alias("dst")
    ).distinct()


def _count_two_hop_paths(arcs: DataFrame) -> float:
    endpoints = arcs.select("src", lit(True).alias("leaves")).union(
        arcs.select("dst", lit(False))
    )
    path_count = count_if("leaves").cast("double") * count_if(~col("leaves"))
    return (
        endpoints.groupBy("src")
        .agg(path_count.alias("paths"))
        .agg(F.sum("paths"))
        .first()[0]
        or 0
    )


def _twice_as_far(arcs: DataFrame) -> DataFrame:
    """Return shortcut edges for all two-hop paths, including self-loops, with the minimum total ``step``."""
    first_hop = arcs.select(
        col("src").alias("origin"),
        col("dst").alias("src"),
        col("step").alias("first_step"),
    )
    paths = first_hop.join(arcs, "src").groupBy(col("origin").alias("src"), "dst")
    return paths.agg(F.min(col("first_step") + col("step")).alias("step"))


def _iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], iterations: int
) -> DataFrame:
    checkpoint = None
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % STRIDE == 0 or iteration == iterations:
            checkpoint = _checkpoint_state(checkpoint, state)
            state = checkpoint.rows
    return state


def _checkpoint_state(
    previous: MaterializedResult | None, state: DataFrame, **measures: Column
) -> MaterializedResult:
    """Checkpoint the new state, then discard the previous checkpoint."""
    checkpoint = save(state, **measures)
    if previous:
        previous.discard()
    return checkpoint
