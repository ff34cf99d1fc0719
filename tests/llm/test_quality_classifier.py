from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from shelfwise.llm import queries
from shelfwise.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
)
from shelfwise.llm.documents import sample_by_hash
from shelfwise.llm.quality_classifier import fit_classifier, score_quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
    sample_rows,
    write_table,
)
from tests.support import assert_same_rows, create_df, rows, sample_folder

LABELS = "doc_id long, label int"


@pytest.fixture(scope="module")
def report(spark):
    return rows(queries.quality_score_report(spark, sample_folder("sf0.01")))


def random_network() -> ByteNetwork:
    rng = np.random.default_rng(0)
    return ByteNetwork(
        *(rng.normal(0, 0.2, weights.shape) for weights in ByteNetwork.untrained(rng))
    )


def test_predicts_held_out_labels(report):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    for doc_id, held_out, score, predicted in report:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            mean(
                row[3] == label
                for row in report
                if row[1] and labels.get(row[0]) == label
            )
            >= min_recall
        )


def test_held_out_labels_do_not_leak_into_training(spark, report, tmp_path):
    held_out_ids = {row[0] for row in report if row[1]}
    flipped_labels = [
        (n, quality ^ (n in held_out_ids))
        for n, quality in sample_rows("labels", "doc_id", "quality")
    ]
    write_table(tmp_path, "labels", "doc_id long, quality int", flipped_labels)
    folder = write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        sample_rows("documents", "doc_id", "text")[::-1],
    )
    assert rows(queries.quality_score_report(spark, folder)) == report


def test_training_and_scoring_handle_edge_case_rows_and_labels(spark):
    input_rows = [
        (
            n,
            (
                generate_text(n, 80)
                if n % 2
                else generate_text(n, 80).replace(" ", "### ")
            ),
        )
        for n in range(20)
    ] + edge_case_rows()
    labels = [(n, n % 2) for n in range(12)] * 2 + [
        (None, 1),
        (12, None),
        (13, 7),
        (999, 0),
        (-1, 0),
        (-5, 1),
        (-8, 1),
    ]
    docs = create_documents_df(spark, input_rows)
    network = fit_classifier(docs, create_df(spark, LABELS, labels), steps=80)
    scores = rows(score_quality(docs, network))
    expected = [
        (doc_id, network.probability((text or "").encode()))
        for doc_id, text in input_rows
    ]
    assert_same_rows(
        *(
            [(doc_id, round(score, 3)) for doc_id, score in score_rows]
            for score_rows in (scores, expected)
        )
    )
    assert [dict(scores)[n] > 0.5 for n in range(12, 20)] == [False, True] * 4


def test_scores_default_to_half_without_labels(spark):
    network = fit_classifier(
        create_documents_df(spark, []), create_df(spark, LABELS, [])
    )
    assert network.probability(b"anything") == network.probability(b"") == 0.5
    assert rows(score_quality(create_documents_df(spark, []), network)) == []


@pytest.mark.parametrize("length", [5, CHUNK_BYTES, CHUNK_BYTES + 1, 1_000, 20_000])
def test_chunks_cover_every_window_and_trailing_bytes_affect_score(length):
    def get_windows(data: bytes) -> set[bytes]:
        return {
            data[start : start + FILTER_BYTES]
            for start in range(len(data) - FILTER_BYTES + 1)
        }

    text = np.random.default_rng(length).bytes(length)
    assert get_windows(text) <= set().union(
        *(get_windows(chunk.tobytes()) for chunk in split_into_chunks(text))
    )
    assert random_network().probability(b"a" * length) != random_network().probability(
        b"a" * (length - 3) + b"xyz"
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = random_network()
    batch = rng.integers(256, size=(4, 2, CHUNK_BYTES), dtype=np.uint8), np.array(
        [0.0, 1, 1, 0]
    )
    _, gradients = network.loss_and_gradient(*batch)
    for name, weights, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + delta}).loss_and_gradient(*batch)[0]
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        ), name


def test_training_sample_is_bounded_and_partition_independent(spark):
    samples = [
        rows(sample_by_hash(spark.range(5_000, numPartitions=num_partitions), "id", 40))
        for num_partitions in (1, 6)
    ]
    assert (
        samples[0] == samples[1] and len(samples[0]) == 40 and samples[0][-1][0] > 2_500
    )
