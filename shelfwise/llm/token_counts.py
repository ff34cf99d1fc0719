"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a text. The Viterbi search over those matches stores only the
best score and its piece count at each position, so no lattice or backtracking is needed.
"""

import math
from collections.abc import Mapping
from pathlib import Path

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfwise.llm.tasks import map_texts

# The unigram tokenizer's space marker, and the penalty subtracted from the minimum piece score for unknown characters.
SPACE = "▁"
UNKNOWN_PENALTY = 10.0

# Lone surrogates never occur in valid text. This one marks word starts; the next four replace out-of-vocabulary chars.
_PLACEHOLDER_BASE = "\ud800"

# Each task caches token counts for short words and clears the cache once it exceeds this size (a soft limit).
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 40


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Return each document's UTF-8 size (``n_bytes``) and token count (``n_tokens``), excluding BOS and EOS tokens.

    ``model_file`` is a SentencePiece model, read on the driver. It provides the normalization, the pieces and their
    scores. Tokens are counted for the segmentation with the highest total score, as in unigram tokenization. BPE models
    are segmented the same way, so their counts only approximate merge-based tokenization.

    Null or empty text has zero tokens. Returns one row per input row, even for duplicate or null ids.
    """
    serialized_model = Path(model_file).read_bytes()

    def create_mapper():
        model = SentencePieceProcessor(model_proto=serialized_model)
        counter = UnigramCounter(
            get_piece_scores(model),
            byte_fallback=any(map(model.is_byte, range(len(model)))),
        )
        return lambda text: [(len(text.encode()), counter.count(model.normalize(text)))]

    return map_texts(docs, create_mapper, "n_bytes long, n_tokens long")


def get_piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Return the log-probabilities of pieces that can match text, excluding unknown, control, byte and unused pieces.

    BPE models store integer merge ranks instead, which are converted to probabilities using Zipf's law.
    """
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not (
            model.is_unknown(piece_id)
            or model.is_control(piece_id)
            or model.is_byte(piece_id)
            or model.is_unused(piece_id)
        )
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    ranked_pieces = sorted(scores, key=scores.get, reverse=True)
    return dict(
        zip(ranked_pieces, np.log(weights / weights.sum()).astype(np.float32).tolist())
    )


class UnigramCounter:
    """Counts the tokens in the best unigram segmentation of normalized text.

    Scores are summed in double precision. Ties go to the path whose last piece starts earliest. A character that is not
    itself a piece can be treated as unknown. With ``byte_fallback`` it counts as one token per UTF-8 byte; otherwise
    each run of consecutive unknown characters counts as a single token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._alphabet = frozenset("".join(scores))
        byte_widths = {
            char: len(char.encode()) for char in self._alphabet - scores.keys()
        }
        byte_widths |= {_make_placeholder(width): width for width in range(1, 5)}
        unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, 1))
        for char, width in byte_widths.items():
            self._automaton.add_word(
                char, (1, unknown_score, width if byte_fallback else 0)
            )
        self._automaton.make_automaton()
        self._by_word = SPACE in scores and not any(
            SPACE in piece.lstrip(SPACE) for piece in scores
        )
        self._word_counts: dict[str, int] = {}

    def count(self, text: str) -> int:
        """Count tokens. If no piece spans two words, every path splits at word starts, so words are counted separately."""
        if not self._by_word:
            return self._viterbi(text)
        words = (
            text.replace(SPACE, _PLACEHOLDER_BASE + SPACE)
            .replace(SPACE + _PLACEHOLDER_BASE, SPACE)
            .split(_PLACEHOLDER_BASE)
        )
        if len(self._word_counts) > _MAX_CACHED_WORDS:
            self._word_counts.clear()
        total, cache = 0, self._word_counts
        for word in words:
            count = cache.get(word)
            if count is None:
                count = self._viterbi(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH:
                    cache[word] = count
            total += count
        return total

    def _viterbi(self, text: str) -> int:
        if not self._alphabet.issuperset(text):
            text = "".join(
                (
                    char
                    if char in self._alphabet
                    else _make_placeholder(len(char.encode()))
                )
                for char in text
            )
        # Entry i is the state for the prefix ending at character i. The extra entry at index -1 is the empty prefix.
        scores = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        # The automaton yields matches ordered by end index, then longest first.
        for end_index, (length, score, n_tokens) in self._automaton.iter(text):
            score += scores[end_index - length]
            if score > scores[end_index]:
                if not n_tokens:
                    n_tokens = last_unknown != end_index - 1
                    last_unknown = end_index
                scores[end_index] = score
                counts[end_index] = counts[end_index - length] + n_tokens
        return counts[len(text) - 1]


def _make_placeholder(utf8_bytes: int) -> str:
    return chr(ord(_PLACEHOLDER_BASE) + utf8_bytes)
