from itertools import combinations, groupby, product
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from shelfwise.llm import near_duplicates, queries
from shelfwise.llm.definitions import NEAR_DUPLICATES_SQL
from shelfwise.llm.hyperminhash import BUCKETS, Sketcher, Sketches, hash_shingles
from shelfwise.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
    sample_rows,
    sql_on_documents,
    write_table,
)
from tests.support import assert_same_rows, create_df, rows

SKETCHER = Sketcher()


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**9)}"
    return " ".join(words)


def sketch_overlapping_sets(
    rng: np.random.Generator, num_shared: int, num_unique: int
) -> tuple[np.ndarray, Sketches]:
    hashes = rng.integers(2**64, size=num_shared + 2 * num_unique, dtype=np.uint64)
    registers = np.stack(
        [
            SKETCHER.registers(np.sort(part))
            for part in (hashes[: num_shared + num_unique], hashes[num_unique:])
        ]
    )
    return registers, Sketches(registers, np.array([num_shared + num_unique] * 2))


def build_tile(texts: list[str]) -> list[tuple]:
    shingle_sets = [hash_shingles(text.encode(), 5) for text in texts]
    return [
        (
            0,
            n,
            len(shingle_sets[n]),
            SKETCHER.registers(shingle_sets[n]).tobytes(),
            text.encode(),
        )
        for n, text in enumerate(texts)
    ]


def fill_template(template: str, variant_id: object, num_words: int) -> str:
    return template + "".join(f" {variant_id}.{n}" for n in range(num_words))


def get_candidate_pairs(memberships) -> set[frozenset]:
    pairs = set()
    for _, group in groupby(
        sorted(rows(memberships.select("meeting", "is_host", "node"))), itemgetter(0)
    ):
        sides = {
            is_host: [node for *_, node in side]
            for is_host, side in groupby(group, itemgetter(1))
        }
        host_nodes = sides.get(True)
        probe_nodes = sides.get(False, [])
        pairs.update(
            map(
                frozenset,
                (
                    product(host_nodes, probe_nodes)
                    if host_nodes
                    else combinations(probe_nodes, 2)
                ),
            )
        )
    return pairs


def test_components_match_reference_sql_near_threshold_with_small_tiles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 6 * near_duplicates._DOCUMENT_WEIGHT
    )
    rng = Random(5)
    words = [f"u{n}" for n in range(40)]
    chain = [generate_text("chain", 120)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    cluster_texts = [
        apply_random_edits(generate_text(cluster_id, 100), rng.randint(1, 3), rng)
        for cluster_id in range(3)
        for _ in range(40)
    ]
    prefixes = [" ".join(words[:n]) for n in (1, 2, 3, 4, 5, 7, 8, 19, 23, 29)]
    texts = [
        *chain,
        *cluster_texts,
        *prefixes,
        "U0  u1\n",
        "é",
        "É",
        "",
        "",
        None,
        "a a a a a",
        "a a a a",
        "a a a",
    ]
    rng.shuffle(texts)
    input_rows = [*sample_rows("documents", "doc_id", "text"), *enumerate(texts, 5_000)]
    folder = write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, input_rows)
    assert_same_rows(
        rows(queries.near_duplicate_report(spark, folder)),
        sql_on_documents(folder, NEAR_DUPLICATES_SQL),
    )


def test_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    duplicates = [
        (1, apply_random_edits(generate_text("long", 60_000), 500, Random(6))),
        (2, generate_text("other", 60)),
        (None, generate_text("one", 60)),
    ]
    docs = create_documents_df(spark, edge_case_rows() + duplicates)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(rows(deduplicated.select("doc_id", "text")), set(edge_case_rows()))


def test_scales_linearly_for_large_clusters_and_shared_passages(spark, monkeypatch):
    probe_counts = []
    original_links = near_duplicates._links

    def links_spy(memberships, *args):
        probe_counts.append(
            [
                count
                for _, count in rows(
                    memberships.filter("NOT is_host").groupBy("meeting").count()
                )
            ]
        )
        return original_links(memberships, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 50 * near_duplicates._DOCUMENT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", 1)
    duplicates = [f"{generate_text('crowd', 200)} {n % 1_500}" for n in range(2_000)]
    shared_passage_texts = [
        generate_text("passage", 100) + "".join(f" {n}.{word}" for word in range(30))
        for n in range(1_000)
    ]
    components = find_near_duplicates(
        create_documents_df(spark, enumerate(duplicates + shared_passage_texts))
    )
    assert rows(components.select("doc_id", "component_id")) == [
        (n, n * (n >= 2_000)) for n in range(3_000)
    ]
    assert sum(probe_counts[0]) < 6 * 3_000 and max(probe_counts[1], default=0) < 50


def test_scales_linearly_for_templated_texts_and_two_clusters_just_below_threshold(
    spark, monkeypatch
):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(memberships, *args):
        pair_counts.append(len(get_candidate_pairs(memberships)))
        return original_links(memberships, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    monkeypatch.setattr(
        near_duplicates, "BLOCK_WEIGHT", 50 * near_duplicates._DOCUMENT_WEIGHT
    )
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", 1)
    cluster_texts = [
        f"{fill_template(generate_text('story', 200), n % 2, 28)} {n}"
        for n in range(600)
    ]
    templated_texts = [
        fill_template(generate_text("form", 100), n, 16) for n in range(400)
    ]
    components = find_near_duplicates(
        create_documents_df(spark, enumerate(cluster_texts + templated_texts))
    )
    assert rows(components.select("doc_id", "component_id")) == [
        (n, n % 2 if n < 600 else n) for n in range(1_000)
    ]
    # Groups whose non-host nodes fit in one block are not pruned, so all their pairs are still compared.
    assert pair_counts[0] < 6 * 1_000 and pair_counts[1] < 50**2


@pytest.mark.parametrize("hosts", [0, 30])
@pytest.mark.parametrize("fewest_words", [0, 11])
def test_pruning_large_groups_preserves_all_similar_pairs(
    spark, monkeypatch, hosts, fewest_words
):
    monkeypatch.setattr(near_duplicates, "_CROWD_BLOCKS", 0)
    rng = Random(8)
    texts = [
        fill_template(
            generate_text("form", 100),
            rng.randrange(150),
            rng.randint(fewest_words, 30),
        )
        for _ in range(80)
    ]
    shingle_sets = [set(hash_shingles(text.encode(), 5).tolist()) for text in texts]
    membership_rows = [
        (7, n < hosts, n, 0 if n < hosts else n, len(shingles))
        for n, shingles in enumerate(shingle_sets)
    ]
    memberships = create_df(
        spark,
        "meeting long, is_host boolean, node long, label long, n_shingles long",
        membership_rows,
    )
    candidate_docs = create_df(
        spark,
        "node long, text binary",
        [(n, text.encode()) for n, text in enumerate(texts)],
    )
    unpruned_pairs = get_candidate_pairs(memberships)
    similar_pairs = {
        frozenset((a, b))
        for a, b in unpruned_pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert (
        set()
        < similar_pairs
        <= get_candidate_pairs(
            near_duplicates._prune_large_groups(
                memberships, candidate_docs, SimilarityConfig()
            )
        )
        < unpruned_pairs
    )


def test_tile_returns_spanning_forest_without_verifying_all_templated_pairs(
    monkeypatch,
):
    rng = Random(7)
    intersect_calls = []
    original_intersect = np.intersect1d
    monkeypatch.setattr(
        np,
        "intersect1d",
        lambda *args, **kwargs: intersect_calls.append(1)
        or original_intersect(*args, **kwargs),
    )
    duplicates = [
        apply_random_edits(generate_text("copy", 300), 1, rng) for _ in range(200)
    ]
    templated_texts = [
        f"{generate_text('form', 200)} {generate_text(n, 35)}" for n in range(200)
    ]
    assert (
        len(
            list(
                near_duplicates._find_spanning_edges(
                    build_tile(duplicates + templated_texts), SimilarityConfig()
                )
            )
        )
        == 199
    )
    assert len(intersect_calls) < 800


@pytest.mark.parametrize("shared", [8, 80, 800, 8_000])
def test_pairs_at_threshold_share_lsh_band_and_have_unbiased_jaccard_estimates(shared):
    rng = np.random.default_rng(shared)
    band_length = SimilarityConfig().band_length()
    estimates = []
    for _ in range(400):
        registers, sketches = sketch_overlapping_sets(rng, shared, shared // 8)
        assert (
            (registers[0] == registers[1])[: BUCKETS // band_length * band_length]
            .reshape(-1, band_length)
            .all(axis=1)
            .any()
        )
        estimates.append(sketches.jaccard(0, np.array([1]))[0])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.005)


def test_jaccard_estimate_corrects_for_random_collisions():
    rng = np.random.default_rng(1)
    pairs = [sketch_overlapping_sets(rng, 0, 3_000) for _ in range(3_000)]
    uncorrected = np.mean([registers[0] == registers[1] for registers, _ in pairs])
    corrected = np.mean(
        [sketches.jaccard(0, np.array([1]))[0] for _, sketches in pairs]
    )
    assert abs(corrected) < uncorrected / 3


def test_empty_input_returns_no_rows(spark):
    assert rows(find_near_duplicates(create_documents_df(spark, []))) == []
