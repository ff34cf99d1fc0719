"""Detect license notices using a positional index of their rarest words.

The first pass computes the document frequency of each template word. Each template is then indexed by its words with
the highest inverse document frequency (IDF), so the second pass can skip most documents after one set lookup.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from shelfwise.llm.license_templates import TEMPLATES, Template
from shelfwise.llm.tasks import map_texts

_OUTPUT_SCHEMA = """
    n_words long,
    matches array<struct<first_word long, last_word long, template string, label string, score double>>
"""

# Lowercases A-Z, preserves digits, a-z and non-ASCII bytes, and replaces everything else with spaces.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

# Allow one position of drift per this many template words, to tolerate insertions and deletions.
_WORDS_PER_DRIFT = 8


class Match(NamedTuple):
    first_word: int
    last_word: int
    template: str
    label: str
    score: float


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Return each document's ``n_words`` and template ``matches``, ordered by position in the text.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0, with A-Z lowercased.
    A match's ``score`` is the fraction of the template's IDF weight found near the expected positions. A match must
    score at least ``min_score`` and contain all key phrases. Overlapping matches are all returned.

    Null and empty texts have no words or matches. Every row gets a result, including duplicates and rows with null ids.
    """
    index = TemplateIndex(templates, compute_idf(docs, templates), min_score)

    def scan(text: bytes) -> list[tuple]:
        words = split_words(text)
        return [(len(words), index.matches(words))]

    return map_texts(docs, lambda: scan, _OUTPUT_SCHEMA, as_bytes=True)


def compute_idf(docs: DataFrame, templates: Sequence[Template]) -> dict[bytes, float]:
    """Compute the smoothed IDF of each template word over ``docs``, collecting one count per word to the driver."""
    vocabulary = {
        word for template in templates for word in split_words(template.text.encode())
    }

    def extract_template_words(text: bytes) -> list[tuple]:
        return [(list(vocabulary.intersection(split_words(text))),)]

    doc_words = map_texts(
        docs, lambda: extract_template_words, "words array<binary>", as_bytes=True
    )
    doc_freq_df = (
        doc_words.select(explode("words").alias("word")).groupBy("word").count()
    )
    doc_freqs = {bytes(word): count for word, count in doc_freq_df.collect()}
    n_docs = docs.count()
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class TemplateIndex:
    """Inverted index from each template's rarest words to their positions in that template."""

    def __init__(
        self,
        templates: Sequence[Template],
        idf: Mapping[bytes, float],
        min_score: float,
    ):
        if not 0 < min_score <= 1:
            raise ValueError("min_score must be above 0 and at most 1.")
        self._min_score = min_score
        self._vocabulary = frozenset(idf)
        self._postings: dict[bytes, list[tuple[_WeightedTemplate, int]]] = defaultdict(
            list
        )
        for template in templates:
            weighted = _WeightedTemplate(template, idf)
            for position in weighted.anchors(min_score):
                self._postings[weighted.words[position]].append((weighted, position))
        self._anchors = frozenset(self._postings)

    def matches(self, words: list[bytes]) -> list[Match]:
        anchors = self._anchors.intersection(words)
        if not anchors:
            return []
        positions = defaultdict(list)
        for doc_pos, word in enumerate(words):
            if word in self._vocabulary:
                positions[word].append(doc_pos)
        alignments = {
            (template, doc_pos - template_pos)
            for anchor in anchors
            for template, template_pos in self._postings[anchor]
            for doc_pos in positions[anchor]
        }

        # Deduplicate alignments: those with the same key phrase positions refer to the same notice.
        notices = defaultdict(list)
        for template, start in alignments:
            match = template.align(start, positions)
            if match.score >= self._min_score and (
                phrase_starts := template.find_phrases(start, positions, words)
            ):
                notices[template, phrase_starts].append(match)
        return sorted(
            max(candidates, key=lambda match: (match.score, match))
            for candidates in notices.values()
        )


class _WeightedTemplate:
    def __init__(self, template: Template, idf: Mapping[bytes, float]):
        self.name = template.name
        self.label = template.label
        self.words = split_words(template.text.encode())
        self.weights = [idf[word] for word in self.words]
        self.total = math.fsum(self.weights)
        self.drift = len(self.words) // _WORDS_PER_DRIFT
        self.phrases = [
            self._located(phrase) for phrase in template.key_phrases or [template.text]
        ]

    def anchors(self, min_score: float) -> list[int]:
        """Return the positions of enough of the rarest words that every match must contain at least one."""
        anchor_positions = []
        remaining_weight = self.total
        for position in sorted(
            range(len(self.words)), key=lambda position: -self.weights[position]
        ):
            anchor_positions.append(position)
            remaining_weight -= self.weights[position]
            if remaining_weight < min_score * self.total:
                break
        return anchor_positions

    def align(self, start: int, positions: Mapping[bytes, list[int]]) -> Match:
        """Score the template against the document's word positions, assuming it begins at word ``start``."""
        matched_positions, weights = [], []
        for expected, (word, weight) in enumerate(zip(self.words, self.weights), start):
            if nearby := self._near(expected, positions[word]):
                matched_positions.append(nearby[0])
                weights.append(weight)
        return Match(
            min(matched_positions),
            max(matched_positions),
            self.name,
            self.label,
            math.fsum(weights) / self.total,
        )

    def find_phrases(
        self, start: int, positions: Mapping[bytes, list[int]], words: list[bytes]
    ) -> tuple[int, ...]:
        """Return the start position of each key phrase, or an empty tuple if any is missing."""
        phrase_starts = []
        for template_pos, phrase in self.phrases:
            nearby = self._near(start + template_pos, positions[phrase[0]])
            exact_matches = [
                doc_pos
                for doc_pos in nearby
                if words[doc_pos : doc_pos + len(phrase)] == phrase
            ]
            if not exact_matches:
                return ()
            phrase_starts.append(exact_matches[0])
        return tuple(phrase_starts)

    def _near(self, target: int, positions: list[int]) -> list[int]:
        nearby = positions[
            bisect_left(positions, target - self.drift) : bisect_right(
                positions, target + self.drift
            )
        ]
        return sorted(nearby, key=lambda position: abs(position - target))

    def _located(self, key_phrase: str) -> tuple[int, list[bytes]]:
        phrase = split_words(key_phrase.encode())
        for position in range(len(self.words)):
            if phrase and self.words[position : position + len(phrase)] == phrase:
                return position, phrase
        raise ValueError(
            f"The template {self.name} does not hold its key phrase {key_phrase!r}."
        )
