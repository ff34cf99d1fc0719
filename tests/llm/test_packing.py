from collections import Counter, defaultdict
from itertools import product
from math import ceil
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from shelfwise.llm import queries
from shelfwise.llm.encoding import TOKEN_ID, load_encoder
from shelfwise.llm.packing import (
    assemble_sequences,
    solve_bounded_subset_sum,
    tokenize_into_pieces,
    pack_minimum_slack_bins,
    pack_pieces,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, sample_rows
from tests.support import create_df, rows, sample_folder


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.get_tokenizer_path(queries.PACKING_TOKENIZER)


def reference_token_ids(
    tokenizer_file: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    rng = Random(10)
    path = queries.get_tokenizer_path(name)
    parts = [
        *"   \n\n\t\r\x0b\x1c\x1f\x85\xa0\u180e\u2028\u3000\x00'.1²aZé\u0301漢\U0001f600"
    ]
    parts += ["'s", "'ll", "the", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(8_000)]
    texts += ["ab" * 20_000, " " * 9_000 + "x"]
    texts += Tokenizer.from_file(path).decode_batch(
        [[token] for token in range(0, 49_000, 7)]
    )
    encode = load_encoder(path)()
    assert [
        np.frombuffer(encode(text), TOKEN_ID).tolist() for text in texts
    ] == reference_token_ids(path, texts)


def test_report_packs_every_token_once_with_little_padding(spark, tokenizer_file):
    doc_ids, texts = zip(*sample_rows("documents", "doc_id", "text", scale="sf0.001"))
    ids = {
        doc_id: [*tokens, 1]
        for doc_id, tokens in zip(doc_ids, reference_token_ids(tokenizer_file, texts))
    }
    report = rows(queries.packing_report(spark, sample_folder("sf0.001")))
    packed_counts = Counter()
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, _, _ in report:
        assert (start, doc_tokens) == (packed_counts[doc_id], len(ids[doc_id]))
        assert checksum == crc32(
            np.array(ids[doc_id][start : start + length], "<u4").tobytes()
        )
        packed_counts[doc_id] += length
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[2]) for row in report
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= ceil(packed_counts.total() / 2048) + 1
    )


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_file):
    input_rows = edge_case_rows(5_000)
    packed = pack_pieces(
        tokenize_into_pieces(
            create_documents_df(spark, input_rows), tokenizer_file, 1, 100
        ),
        100,
        pool_size=64,
    )
    actual, expected = Counter(), Counter()
    for _, n_tokens, ids, offsets, doc_ids in rows(
        assemble_sequences(packed, 70_000, 100)
    ):
        ids = np.frombuffer(ids, TOKEN_ID).tolist()
        assert ids[n_tokens:] == [70_000] * (100 - n_tokens) * (
            n_tokens.bit_count() > 1
        )
        actual.update(
            (doc_id, *ids[a:b])
            for doc_id, a, b in zip(doc_ids, offsets, [*offsets[1:], n_tokens])
        )
    for (doc_id, _), ids in zip(
        input_rows,
        reference_token_ids(tokenizer_file, [text for _, text in input_rows]),
    ):
        expected.update(
            (doc_id, *[*ids, 1][start : start + 100])
            for start in range(0, len(ids) + 1, 100)
        )
    assert actual == expected


def test_packing_is_partition_independent_and_preserves_extra_columns(spark):
    rng = Random(11)
    input_rows = [(n, 0, rng.randint(1, 50), n, -1) for n in range(300)]
    pieces = create_df(
        spark,
        "doc_id long, start long, length long, piece_no long, offset long",
        input_rows,
    )
    packed = [
        rows(pack_pieces(pieces.repartition(num_partitions), 50, pool_size=100))
        for num_partitions in (1, 7)
    ]
    assert packed[0] == packed[1] and [row[:4] for row in packed[0]] == [
        row[:4] for row in input_rows
    ]


def test_bounded_subset_sum_matches_brute_force():
    rng = Random(12)
    for _ in range(400):
        length_counts, capacity = {
            length: rng.randrange(6) for length in rng.sample(range(1, 30), 4)
        }, rng.randrange(70)
        sums = (
            np.dot(counts, list(length_counts))
            for counts in product(*(range(n + 1) for n in length_counts.values()))
        )
        selected = solve_bounded_subset_sum(length_counts.items(), capacity)
        assert sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        ) and selected <= Counter(length_counts)


def test_minimum_slack_uses_fewer_bins_than_first_fit():
    sizes = [5, 4, 4, 3, 2, 2]
    bins = defaultdict(list)
    for bin_id, item_indices in enumerate(pack_minimum_slack_bins(sizes, 10)):
        bins[bin_id] = [sizes[index] for index in item_indices]
    assert list(bins.values()) == [[5, 3, 2], [4, 4, 2]]
    with pytest.raises(ValueError, match="does not fit"):
        list(pack_minimum_slack_bins([11], 10))


def test_empty_input_returns_no_rows(spark, tokenizer_file):
    assert (
        rows(
            assemble_sequences(
                pack_pieces(
                    tokenize_into_pieces(
                        create_documents_df(spark, []), tokenizer_file, 1
                    )
                ),
                0,
            )
        )
        == []
    )
