import math
import re
from collections import Counter
from random import Random

import pytest

from shelfwise.llm import queries
from shelfwise.llm.quality_rules import fit_log_ratios, evaluate_quality
from tests.llm.corpus import create_documents_df, edge_case_rows, sample_rows
from tests.support import assert_same_rows, create_df, rows, sample_folder


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def reference_metrics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_metrics_match_reference_and_only_base_rules_apply_without_trusted_documents(
    spark,
):
    rng, fragments = Random(8), [
        "a",
        "A",
        "b",
        "é#",
        "|",
        "<$>",
        "\U0001f600",
        "a\xa0b",
        "\n",
        "\n",
        " \r\n",
        "\x0b",
    ]
    input_rows = (
        [(n, " ".join(rng.choices(fragments, k=n))) for n in range(150)]
        + edge_case_rows()
        + [(200, "a b c " * 30_000)]
    )
    input_rows += [
        (201 + n, " ".join(map(str, [*range(50 - n), *[0] * 50]))) for n in (0, 1)
    ]
    docs_df = create_documents_df(spark, input_rows)
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(docs_df, create_df(spark, "doc_id long", [(None,)]), buckets=64),
    )
    actual = rows(quality_df.select("row.doc_id", "*").drop("row", "log_ratio"))
    assert_same_rows(
        (row[:-1] for row in actual),
        ((doc_id, *reference_metrics(text or "")) for doc_id, text in input_rows),
    )
    assert all(kept != failed for *_, failed, kept in actual)


def test_log_ratio_matches_exact_ngram_counts(spark):
    def extract_ngrams(text: str) -> list[tuple]:
        words = text.split()
        bigrams = [tuple(words[max(n - 1, 0) : n + 1]) for n in range(len(words))]
        return [*zip(words), *bigrams, *((word[-2:],) for word in words)]

    texts = [
        "the cat sat down",
        "the dog sat down " * 9,
        "BUY!! NOW!! " * 20,
        "the cat NOW!!",
        "",
    ]
    trusted, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    weights = {
        ngram: math.log(
            (trusted[ngram] + 5) / (raw[ngram] * trusted.total() / raw.total() + 5)
        )
        for ngram in raw
    }
    docs_df = create_documents_df(spark, enumerate(texts))
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df, create_df(spark, "doc_id long", [(0,), (1,), (1,), (99,)])
        ),
    )
    expected = [
        sum(map(weights.get, extract_ngrams(text))) / max(1, len(extract_ngrams(text)))
        for text in texts
    ]
    assert [
        row[1] for row in rows(quality_df.select("row.doc_id", "log_ratio"))
    ] == pytest.approx(expected, abs=1e-4)


def test_predictions_match_held_out_labels(spark):
    data_dir = sample_folder("sf0.01")
    docs_df = queries.read_corpus_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(
        docs_df,
        fit_log_ratios(
            docs_df, queries.read_trusted_ids(spark, data_dir).filter("doc_id % 2 = 0")
        ),
    )
    predictions = dict(
        rows(quality_df.filter("NOT base_failed").select("row.doc_id", "kept"))
    )
    held_out = [
        (label, predictions[n])
        for n, label in sample_rows("labels", "doc_id", "quality")
        if n % 2 and n in predictions
    ]
    assert set(held_out) == {(1, True), (0, False)}


def test_filter_avoids_shuffles_and_python_udfs_and_computes_metrics_once(spark):
    filtered_df = queries.quality_rule_report(spark, sample_folder("sf0.001")).filter(
        "kept"
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        not re.search("Exchange|Python|Arrow", plan)
        and plan.count("array_remove(split(") == 1
    )


def test_empty_input_returns_no_rows(spark):
    docs_df = create_documents_df(spark, [])
    assert (
        rows(evaluate_quality(docs_df, fit_log_ratios(docs_df, docs_df, buckets=8)))
        == []
    )
