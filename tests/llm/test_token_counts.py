import struct
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shelfwise.llm import queries
from shelfwise.llm.token_counts import (
    SPACE,
    UnigramCounter,
    count_tokens,
    get_piece_scores,
)
from tests.llm.corpus import create_documents_df, edge_case_rows, sample_rows
from tests.support import assert_same_rows, rows, sample_folder


@pytest.fixture(scope="module")
def model_file():
    return queries.get_tokenizer_path(queries.COUNTING_MODEL)


def reference_unigram(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256 * byte_fallback)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


def test_counts_match_reference_unigram_tokenizer(spark, model_file):
    model = SentencePieceProcessor(model_file=model_file)
    reference = reference_unigram(get_piece_scores(model), byte_fallback=True)

    def compute_expected(input_rows: list[tuple]) -> list[tuple]:
        texts = [(doc_id, text or "") for doc_id, text in input_rows]
        return [
            (doc_id, len(text.encode()), len(reference.tokenize(model.normalize(text))))
            for doc_id, text in texts
        ]

    edge_cases = [
        *edge_case_rows(),
        (1, f"  two   spaces{SPACE} \U00010348\U00010348 " + " " * 40),
    ]
    assert_same_rows(
        rows(count_tokens(create_documents_df(spark, edge_cases), model_file)),
        compute_expected(edge_cases),
    )
    report_df = queries.token_count_report(spark, sample_folder("sf0.001"))
    assert_same_rows(
        rows(report_df),
        compute_expected(sample_rows("documents", "doc_id", "text", scale="sf0.001")),
    )


def test_counts_match_sentencepiece_for_unigram_model(spark, tmp_path):
    def serialize_piece(piece: str, score: float, piece_type: int = 1) -> bytes:
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(piece.encode()),
            piece.encode(),
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Build a synthetic model file with few distinct scores to produce many ties.
    rng = Random(13)
    pieces = sorted(
        {
            rng.choice(["", SPACE]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
            for _ in range(60)
        }
    )
    entries = [
        serialize_piece(piece, -rng.choice([1.5, 3, 4.5])) for piece in [SPACE, *pieces]
    ]
    (tmp_path / "unigram.model").write_bytes(
        serialize_piece("<unk>", 0, piece_type=2) + b"".join(entries)
    )
    texts = ["".join(rng.choices("aaabbbcc  é漢", k=length)) for length in range(400)]
    counts = rows(
        count_tokens(
            create_documents_df(spark, enumerate(texts)),
            str(tmp_path / "unigram.model"),
        )
    )
    model = SentencePieceProcessor(model_file=str(tmp_path / "unigram.model"))
    assert [row[2] for row in counts] == list(map(len, model.encode(texts)))


def test_counts_approximate_sentencepiece_for_bpe_model(model_file):
    model = SentencePieceProcessor(model_file=model_file)
    counter = UnigramCounter(get_piece_scores(model), byte_fallback=True)
    texts = [text for (text,) in sample_rows("documents", "text", scale="sf0.001")]
    total_tokens = sum(counter.count(model.normalize(text)) for text in texts)
    assert total_tokens == pytest.approx(sum(map(len, model.encode(texts))), rel=0.05)


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_ties_and_unknown_characters_match_reference_tokenizer(byte_fallback):
    rng = Random(9)
    for _ in range(600):
        alphabet = rng.choice(["ab", "abé", "ab" + SPACE])
        pieces = [
            rng.choice(["", SPACE])
            + "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
            for _ in range(16)
        ]
        scores = {piece: -rng.choice([1.0, 1.0, 2.0, 3.0]) for piece in pieces if piece}
        counter = UnigramCounter(scores, byte_fallback)
        reference = reference_unigram(scores, byte_fallback)
        for _ in range(20):
            text = "".join(rng.choices(f"aaabbbé漢{SPACE}{SPACE}", k=rng.randrange(20)))
            assert counter.count(text) == len(reference.tokenize(text)), (scores, text)


def test_empty_input_returns_no_rows(spark, model_file):
    assert rows(count_tokens(create_documents_df(spark, []), model_file)) == []
