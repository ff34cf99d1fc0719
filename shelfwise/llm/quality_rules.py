"""Evaluate document quality by heuristics and similarity to trusted documents, using only built-in Spark functions.

The model consists of two multinomials over hashed n-grams (Xie et al., 2023), one fitted on the trusted documents and
one on the full corpus. A document's ``log_ratio`` is the mean of log(trusted / raw) over its n-grams. Each word yields
three: its unigram, its bigram with the previous word, and its two-character suffix, which captures stray symbols and
all-caps text even for rare words.
"""

import json
import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from shelfwise.llm.documents import (
    WORD,
    broadcast_if_small,
    bind_once,
    index_range,
    text_or_empty,
)

SYMBOL = "[#*$%&|<>]"

# Weights are fixed-point integers (nats times this scale), so their sums and the resulting filter decisions are exact.
_WEIGHT_SCALE = 10_000

_MAX_BROADCAST_IDS = 2_000_000
_NGRAMS_PER_WORD = 3
_POSITION_BITS = 31


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int = 2**15, smoothing: float = 5.0
) -> list[int]:
    """Fit one weight per n-gram hash bucket, comparing documents whose ``doc_id`` is in ``trusted`` with all ``docs``.

    Raw counts are rescaled to the trusted total, and ``smoothing`` is added to both. Buckets with little evidence from
    trusted documents therefore get small weights, and all weights are 0 if there are no trusted documents.
    """
    trusted_ids = (
        trusted.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    counts = (
        docs.select("doc_id", "text")
        .join(broadcast_if_small(trusted_ids, _MAX_BROADCAST_IDS), "doc_id", "left")
        .select("is_trusted", _split_words().alias("words"))
        .withColumn("index", explode(index_range(size("words"))))
        .select(
            "is_trusted",
            explode(array(*_ngram_buckets(col("index"), buckets))).alias("bucket"),
        )
        .groupBy("bucket")
        .agg(F.count("is_trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    scale = sum(row.trusted for row in counts) / max(1, sum(row.raw for row in counts))
    weights = [0] * buckets
    for row in counts:
        weights[row.bucket] = round(
            _WEIGHT_SCALE
            * math.log((row.trusted + smoothing) / (row.raw * scale + smoothing))
        )
    return weights


def evaluate_quality(
    docs: DataFrame,
    weights: Sequence[int],
    min_log_ratio: float = -0.4,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each input ``row`` as a struct, with quality metrics, ``log_ratio`` and a ``kept`` flag. Does not shuffle.

    ``n_words`` counts words separated by ASCII whitespace, ``word_chars`` their code points, ``n_symbols`` characters
    matching ``SYMBOL``, ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words
    covered by repeated trigrams. ``base_failed`` is true if the text has fewer than ``min_words`` words or more than
    ``max_repeat_percent`` of them are repeated. Other documents are kept if ``log_ratio >= min_log_ratio``.

    The result depends only on the text, so identical texts get the same result. Null or empty text has all-zero metrics
    and fails.
    """
    text, words = col("text"), col("words")
    tokenized_docs = docs.select(
        struct("*").alias("row"),
        text_or_empty().alias("text"),
        _split_words().alias("words"),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": _count_repeated_lines(text),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    metric_cols = [count.cast("long").alias(name) for name, count in counts.items()]
    # Use a generator to compute the metrics once; predicate pushdown would copy a projection into every filter on them.
    metrics = tokenized_docs.withColumn("windows", _sorted_windows()).select(
        "row",
        inline(array(struct(*metric_cols, _log_ratio(weights).alias("log_ratio")))),
    )
    failed = (col("n_words") < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    )
    return metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def _split_words() -> Column:
    return array_remove(split(text_or_empty(), r"\s"), "")


def _word_at(index: Column) -> Column:
    return get("words", index)


def _ngram_buckets(index: Column, buckets: int) -> list[Column]:
    ngrams = [
        [_word_at(index)],
        [_word_at(index - 1), _word_at(index)],
        [substring(_word_at(index), -2, 2)],
    ]
    return [pmod(F.hash(*ngram), buckets) for ngram in ngrams]


def _log_ratio(weights: Sequence[int]) -> Column:
    # Pass the weights as JSON so they reach Spark in one call and are constant-folded into a single array literal.
    weights_literal = from_json(
        lit(json.dumps(list(weights), separators=(",", ":"))), "array<int>"
    )
    n_words = size("words")

    def sum_weights(weight_array: Column) -> Column:
        def add_word_weights(acc: Column, index: Column) -> Column:
            return acc + reduce(
                add,
                (
                    weight_array[bucket]
                    for bucket in _ngram_buckets(index, len(weights))
                ),
            )

        return aggregate(index_range(n_words), lit(0).cast("long"), add_word_weights)

    return (
        bind_once(weights_literal, sum_weights)
        / greatest(n_words, lit(1))
        / (_NGRAMS_PER_WORD * _WEIGHT_SCALE)
    )


def _count_repeated_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _sorted_windows() -> Column:
    """Pack each word trigram into a long (truncated hash in the high bits, start index in the low) and sort by hash."""

    def pack(word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(word, _word_at(start + 1), _word_at(start + 2)), _POSITION_BITS
        ).bitwiseOR(start)

    return sort_array(
        F.slice(transform("words", pack), 1, greatest(size("words") - 2, lit(0)))
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count words in repeated trigrams, re-sorting the few duplicate-hash windows by text to rule out collisions."""

    def unpack(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        content = concat_ws(
            " ", _word_at(start), _word_at(start + 1), _word_at(start + 2)
        )
        return struct(content.alias("content"), start.alias("start"))

    candidates = _elements_with_duplicate_keys(
        windows, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = bind_once(
        sort_array(transform(candidates, unpack)),
        lambda trigrams: _elements_with_duplicate_keys(
            trigrams, lambda x: x["content"]
        ),
    )
    word_indices = transform(
        duplicates, lambda x: array(x["start"], x["start"] + 1, x["start"] + 2)
    )
    return size(array_distinct(flatten(word_indices)))


def _elements_with_duplicate_keys(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def has_duplicate_key(element: Column, index: Column) -> Column:
        return key(element).isin(
            key(get(sorted_array, index - 1)), key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, has_duplicate_key)
