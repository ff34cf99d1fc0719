"""Cluster near-duplicate documents using HyperMinHash LSH, a sketch-based prefilter and exact Jaccard verification.

Candidate pairs are never materialized. Documents are compared in tiles of bounded size, and each tile emits only edges
that merge two components. Identical shingle sets are deduplicated first, followed by two passes:

1. Compare each member of an LSH bucket with the bucket's first node. This connects large clusters in linear time.
2. In buckets that still span several components, compare members of the largest component with the rest, and the rest
   with each other. Large groups that only share a passage or template are first pruned using shingle counts.

A pair within a bucket is therefore skipped only if it is already connected or known to be below the threshold.

Each row of ``seats`` assigns a node to a comparison group, identified by ``meeting``. The ``is_host`` flag splits the
group into a left side (true) and a right side (false). ``contenders`` holds each candidate node's registers and text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    inline,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shelfwise.llm.documents import (
    document_key,
    to_keyed_rows,
    index_range,
    text_or_empty,
)
from shelfwise.llm.hyperminhash import (
    BUCKETS,
    REGISTER,
    Sketcher,
    Sketches,
    hash_shingles,
)
from shelfwise.llm.tasks import map_texts, slice_batches
from shelfwise.operators.graph import connected_components
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.scratch import MaterializedResult, keeping_only_result, materialize, save

# Use the longest bands for which a pair exactly at the threshold shares no band with at most this probability.
MAX_FALSE_NEGATIVE_RATE = 1e-5

# Skip exact verification if a pair's estimate is more than this many standard errors below the threshold.
_PREFILTER_STD_ERRORS = 5

# A tile holds two blocks. A document's weight is its shingle count plus a constant, to bound memory and comparisons.
BLOCK_WEIGHT = 500_000
_DOCUMENT_WEIGHT = 3_000

# Counting a text's shingles shuffles about as much data as replicating the text to this many tiles.
_CROWD_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie between 0.1 and 1."
            )

    def band_length(self) -> int:
        lengths = range(1, BUCKETS + 1)
        return max(
            rows
            for rows in lengths
            if (1 - self.threshold**rows) ** (BUCKETS // rows)
            <= MAX_FALSE_NEGATIVE_RATE
        )

    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


@keeping_only_result
def find_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``document`` key, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the document's connected component, and the document with that id is kept.
    Every edge is verified on the full shingle sets; see ``MAX_FALSE_NEGATIVE_RATE`` for the probability of missing one.

    Null or blank texts have no shingles and match nothing. Duplicate rows get identical results. A row with a null id
    is matched like any other, but is kept only if every id in its component is null.
    """
    sketches = materialize(_sketch_documents(docs, likeness))
    nodes = materialize(
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            F.min("doc_id").alias("first_id"),
            *(first(name).alias(name) for name in ("document", "registers")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    labels = _find_components(docs, nodes, likeness)
    labeled_nodes = materialize(
        nodes.select("node", "digest", "first_id").join(labels, "node", "left")
    )
    min_ids = (
        labeled_nodes.dropna(subset="label")
        .groupBy("label")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    id_lookup = labeled_nodes.join(splittable(min_ids), "label", "left").select(
        "digest", "smallest_id", "first_id"
    )
    component_id = coalesce("smallest_id", "first_id", "doc_id")
    return sketches.join(id_lookup, "digest", "left").select(
        "document",
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Drop near-duplicates, preserving all columns. Rows with the same id and text are also deduplicated."""
    duplicate_keys = (
        find_near_duplicates(docs, likeness)
        .filter(~col("kept"))
        .select("document")
        .distinct()
    )
    retained_docs = to_keyed_rows(docs).join(duplicate_keys, "document", "left_anti")
    return top_per_group(retained_docs, ["document"], ["document"], 1).select("row.*")


def _sketch_documents(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    def init_task():
        sketcher = Sketcher()

        def sketch(text: bytes) -> list[tuple]:
            shingles = hash_shingles(text, likeness.shingle_words)
            registers = (
                sketcher.registers(shingles).tobytes() if len(shingles) else None
            )
            return [(len(shingles), xxh3_128_digest(shingles.tobytes()), registers)]

        return sketch

    schema = "n_shingles long, digest binary, registers binary"
    return map_texts(docs, init_task, schema, as_bytes=True, key=document_key()).select(
        "*", "document.doc_id"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component ``label`` of each ``node`` that shares an LSH bucket with another node."""
    members = materialize(_find_shared_buckets(nodes, likeness))
    texts = docs.select(
        document_key(), make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    )
    candidates = materialize(
        nodes.join(members.select("node").distinct(), "node", "left_semi")
        .join(texts, "document")
        .dropDuplicates(["document"])
        .select("node", "registers", "text")
    )

    initial_assignments = members.select(
        col("first_node").alias("meeting"),
        (col("node") == col("first_node")).alias("is_host"),
        "node",
        col("node").alias("label"),
        "n_shingles",
    )
    edges = _links(materialize(initial_assignments.distinct()), candidates, likeness)
    labels = materialize(connected_components(candidates.select("node"), edges.rows))

    assignments = materialize(_assign_comparison_groups(members.join(labels, "node")))
    edges = _links(
        _prune_large_groups(assignments, candidates, likeness), candidates, likeness
    )
    if not edges.measures["count"]:
        return labels
    merged = connected_components(
        labels.select(col("label").alias("node")).distinct(), edges.rows
    )
    return labels.join(merged.toDF("label", "merged"), "label").select(
        "node", col("merged").alias("label")
    )


def _find_shared_buckets(nodes: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the members of every LSH bucket with more than one node, along with the bucket's ``first_node``."""
    band_bytes = likeness.band_length() * REGISTER.itemsize
    ratio = likeness.ratio()
    size = col("n_shingles")
    band = substring("registers", col("band") * band_bytes + 1, band_bytes)
    # Skip sets so small that one extra shingle puts the similarity below the threshold: they only match identical sets.
    banded = (
        nodes.filter(size * ratio.denominator >= (size + 1) * ratio.numerator)
        .withColumn(
            "band", explode(index_range(lit(BUCKETS // likeness.band_length())))
        )
        .select(xxhash64("band", band).alias("bucket"), "node", "n_shingles")
    )
    node_bounds = banded.groupBy("bucket").agg(
        F.min("node").alias("first_node"), F.max("node").alias("last_node")
    )
    shared_buckets = node_bounds.filter(col("first_node") != col("last_node")).drop(
        "last_node"
    )
    return banded.join(materialize(shared_buckets), "bucket")


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Assign nodes to comparison groups for the second pass.

    Buckets with the same largest component share one group, with that component on the left side.
    """
    component_sizes = members.groupBy("bucket", "label").count()
    mixed_buckets = (
        component_sizes.groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            F.max(struct("count", "label"))["label"].alias("largest"),
        )
        .filter(col("n_components") > 1)
    )
    is_left = col("label") == col("largest")
    all_pairs_group = when(~is_left & (col("n_components") > 2), col("bucket"))
    group_id = explode(array_compact(array("largest", all_pairs_group)))
    return (
        members.join(splittable(mixed_buckets), "bucket")
        .select(
            group_id.alias("meeting"),
            is_left.alias("is_host"),
            "node",
            "label",
            "n_shingles",
        )
        .distinct()
    )


def _prune_large_groups(
    seats: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Split groups whose right side spans many blocks, skipping pairs that shingle counts rule out.

    A shingle is exclusive to a node if it appears in none of the nodes it is compared with. Nodes with too many
    exclusive shingles are dropped. In any matching pair, the node with fewer is a *pivot*: it could reach the threshold
    against a node with the same exclusive count. Two non-pivots, such as documents generated from the same template,
    therefore need not be compared.
    """
    is_left = col("is_host")
    has_left = col("has_hosts")
    size = col("n_shingles")
    ratio = likeness.ratio()
    groups = seats.groupBy("meeting").agg(
        F.sum(when(~is_left, size + _DOCUMENT_WEIGHT)).alias("weight"),
        bool_or(is_left).alias("has_hosts"),
    )
    large_groups = save(
        groups.filter(col("weight") > _CROWD_BLOCKS * BLOCK_WEIGHT).drop("weight"),
        count=count("*"),
    )
    if not large_groups.measures["count"]:
        return seats

    def can_reach_threshold(other_n_exclusive: Column | int) -> Column:
        return (size - col("n_private")) * ratio.denominator >= (
            size + other_n_exclusive
        ) * ratio.numerator

    def assign(subgroup: int, on_left: Column, requires_left: Column) -> Column:
        group_id = xxhash64("meeting", lit(subgroup)).alias("meeting")
        return struct(
            group_id,
            on_left.alias("is_host"),
            (on_left | ~requires_left).alias("opens_meeting"),
        )

    # With a left side, compare left pivots with all right nodes, and left non-pivots with right pivots.
    # Otherwise, compare pivots with non-pivots, and then with each other.
    is_pivot = can_reach_threshold(col("n_private"))
    first_group = when(
        is_pivot | ~is_left,
        assign(1, when(has_left, is_left).otherwise(is_pivot), lit(True)),
    )
    second_group = when(is_pivot != is_left, assign(2, is_left, has_left))
    reassigned = materialize(
        _with_exclusive_shingle_counts(
            seats.join(large_groups.rows, "meeting"), contenders, likeness
        )
        .filter(can_reach_threshold(0))
        .select(
            inline(array_compact(array(first_group, second_group))),
            "node",
            "label",
            "n_shingles",
        )
    )
    active_groups = reassigned.filter("opens_meeting").select("meeting").distinct()
    pruned = reassigned.join(splittable(active_groups), "meeting", "left_semi").drop(
        "opens_meeting"
    )
    return materialize(
        seats.join(large_groups.rows, "meeting", "left_anti").unionByName(pruned)
    )


def _with_exclusive_shingle_counts(
    seats: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Add ``n_private``, the number of a node's shingles that occur only on its side of the comparison group.

    For groups with no left side, count the shingles that occur only in the node's component.
    """

    def extract_shingles(text: bytes) -> list[tuple]:
        return [(hash_shingles(text, likeness.shingle_words).view(np.int64),)]

    texts = seats.join(contenders, "node")
    key = struct(*seats.columns).alias("seat")
    sets = materialize(
        map_texts(
            texts,
            lambda: extract_shingles,
            "shingles array<long>",
            as_bytes=True,
            key=key,
        )
    )
    shingles = sets.select("seat.*", explode("shingles").alias("shingle"))
    owner = when(col("has_hosts"), col("is_host").cast("long")).otherwise(col("label"))
    shingle_flags = shingles.groupBy("meeting", "shingle").agg(
        (F.min(owner) == F.max(owner)).alias("is_private")
    )
    exclusive_counts = (
        shingles.join(
            splittable(shingle_flags.filter("is_private")), ["meeting", "shingle"]
        )
        .groupBy("meeting", "node")
        .agg(count("*").alias("n_private"))
    )
    return seats.join(exclusive_counts, ["meeting", "node"], "left").fillna(
        0, "n_private"
    )


def _links(
    seats: DataFrame, contenders: DataFrame, likeness: SimilarityConfig
) -> MaterializedResult:
    """Return verified edges between component labels.

    Each left node is compared with every right node in its group. Groups with no left side compare all pairs.
    """

    def count_blocks(side: Column) -> Column:
        weight = F.sum(when(side, col("n_shingles") + _DOCUMENT_WEIGHT).otherwise(0))
        return least(ceil(weight / BLOCK_WEIGHT), count_if(side)).cast("int")

    is_left = col("is_host")
    n_left = col("host_blocks")
    n_right = col("guest_blocks")
    block = pmod(F.hash("node"), when(is_left, n_left).otherwise(n_right))
    other = col("other_block")
    is_first_block = when(n_left == 0, block < other).otherwise(is_left)
    tile_id = xxhash64(
        "meeting",
        when(is_first_block, array(block, other)).otherwise(array(other, block)),
    )
    sizes = seats.groupBy("meeting").agg(
        count_blocks(is_left).alias("host_blocks"),
        count_blocks(~is_left).alias("guest_blocks"),
    )
    tiles = (
        seats.join(splittable(sizes), "meeting")
        .withColumn(
            "other_block",
            explode(
                index_range(when(is_left | (n_left == 0), n_right).otherwise(n_left))
            ),
        )
        .join(contenders, "node")
        .select(tile_id.alias("tile"), "label", "n_shingles", "registers", "text")
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        edges = [
            edge
            for _, tile in groupby(rows, itemgetter(0))
            for edge in _find_spanning_edges(list(tile), likeness)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
        )

    # Range partitioning balances row counts; hash partitioning would sometimes put several full tiles in one task.
    edge_df = (
        tiles.repartitionByRange("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(find_edges, "src long, dst long")
    )
    return save(edge_df, count=count("*"))


def _find_spanning_edges(
    tile: list[tuple], likeness: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of verified edges for one tile. There are always fewer edges than rows."""
    _, labels, sizes, registers, texts = zip(*tile)
    labels, sizes, ratio, threshold = (
        np.array(labels),
        np.array(sizes),
        likeness.ratio(),
        likeness.threshold,
    )
    sketches = Sketches(
        np.frombuffer(b"".join(registers), REGISTER).reshape(-1, BUCKETS), sizes
    )
    get_shingles = cache(
        lambda index: hash_shingles(texts[index], likeness.shingle_words)
    )

    def meets_threshold(overlap, i, j):
        return (
            overlap * ratio.denominator
            >= (sizes[i] + sizes[j] - overlap) * ratio.numerator
        )

    max_overlap, n_rejected = sizes, 0
    for i in range(1, len(tile)):
        candidates = np.flatnonzero(labels[:i] != labels[i])
        candidates = candidates[
            meets_threshold(
                np.minimum(max_overlap[i], max_overlap[candidates]), i, candidates
            )
        ]
        estimates, n_buckets = sketches.jaccard(i, candidates)
        may_match = (
            estimates + 1 / n_buckets
            >= threshold
            - _PREFILTER_STD_ERRORS * np.sqrt(threshold * (1 - threshold) / n_buckets)
        )
        for j in candidates[may_match][np.argsort(-estimates[may_match])].tolist():
            if labels[j] == labels[i]:
                continue
            if meets_threshold(
                len(
                    np.intersect1d(get_shingles(i), get_shingles(j), assume_unique=True)
                ),
                i,
                j,
            ):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
                yield low, high
            else:
                n_rejected += 1
        # Templated documents cause many false positives. Excluding unique shingles from the overlap bound prunes most.
        if n_rejected > len(tile) and max_overlap is sizes:
            max_overlap = _count_shared_elements(
                [get_shingles(index) for index in range(len(tile))]
            )


def _count_shared_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Count the elements of each set that also appear in another set."""
    _, inverse, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.add.reduceat((counts[inverse] > 1).astype(np.int64), starts)
