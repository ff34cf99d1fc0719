import re
from itertools import product

import pytest

from shelfwise.llm import decontamination, queries
from shelfwise.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from shelfwise.session import temporary_settings
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    sample_rows,
)
from tests.support import assert_same_rows, create_df, rows, sample_folder

# Synthetic benchmark questions.
WORD_PROBLEM = "Ann walks 5 km to visit Bob and then rests for 20 minutes. How far does Ann walk in three days at that pace?"
GERMAN_TEXT = "Die Straße nach Ulm ist lang, und wer sie zu Fuß geht, braucht gute Schuhe und viel Zeit."
ESSAY = generate_text("essay", 40)
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM),
    (1, WORD_PROBLEM),
    (2, GERMAN_TEXT),
    (3, ESSAY),
    (4, "Which bird cannot fly backwards?"),
    (5, "What is it?"),
]
BENCHMARK_ITEMS += [
    (6, "12 + 7 * 3 - 4 + 19 * 2 - 8 + 31 * 5 = 7"),
    (7, None),
    (8, ""),
    (None, generate_text("unnamed", 20)),
]
BENCHMARK_SCHEMA = "item_id long, text string"

WORD_PROBLEM_VARIANT = "Zoe walks 12.5 miles to visit Raj and then rests for 2 hours. How far does Zoe walk in 7 weeks at that pace?"
CASES = {
    "copied": (WORD_PROBLEM, [1], False),
    "shouted": (GERMAN_TEXT.upper(), [2], False),
    "lower-cased": (WORD_PROBLEM.lower(), [1], False),
    "capitalised": (WORD_PROBLEM.title(), [1], False),
    "other punctuation": (WORD_PROBLEM.replace(" ", " |\n"), [1], False),
    "two items": (f"{GERMAN_TEXT} {WORD_PROBLEM}", [1, 2], False),
    "other parameters": (WORD_PROBLEM_VARIANT, [1], True),
    "a name that changes midway": (
        WORD_PROBLEM_VARIANT.replace("does Zoe", "does Kim"),
        [],
        False,
    ),
    "two people in one": (WORD_PROBLEM_VARIANT.replace("Raj", "Zoe"), [], False),
    "other parameters and an edit": (
        WORD_PROBLEM_VARIANT.replace("rests", "sleeps"),
        [1],
        True,
    ),
    "plain words for the numbers": (
        re.sub("[0-9][0-9.]*", "many", WORD_PROBLEM_VARIANT),
        [],
        False,
    ),
    "thirteen tokens": (" ".join(ESSAY.split()[5:18]), [3], False),
    "twelve tokens": (" ".join(ESSAY.split()[5:17]), [], False),
    "a short item": ("which bird cannot fly backwards", [4], False),
    "too short an item": ("What is it?", [], False),
    "only numbers": (BENCHMARK_ITEMS[6][1], [6], False),
    "only other numbers": ("1 2 3 4 5 6 7 8 9 10 11 12", [], False),
    "an item without an id": (generate_text("unnamed", 20), [], False),
    "at the end of a long text": (
        f"{generate_text('lead', 40_000)} {WORD_PROBLEM}",
        [1],
        False,
    ),
}
DOCUMENT_ROWS = [
    (n, f"{generate_text(n, 30)} qq {text} qq {generate_text(-n, 30)}")
    for n, (text, _, _) in enumerate(CASES.values())
]
CONTAMINATED_IDS = {
    n
    for n, (name, (_, items, _)) in enumerate(CASES.items())
    if items or name == "an item without an id"
}


@pytest.fixture(scope="module")
def scan(spark):
    docs = create_documents_df(
        spark,
        [
            *DOCUMENT_ROWS,
            *edge_case_rows(),
            (None, WORD_PROBLEM),
            (-8, WORD_PROBLEM),
            DOCUMENT_ROWS[0],
        ],
    )
    leaks = find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS))
    return docs, leaks, rows(mark_contaminated(docs, leaks))


@pytest.mark.parametrize(("doc_id", "case"), list(enumerate(CASES)))
def test_leak_detection_rules(scan, doc_id, case):
    _, contaminated, item_ids, _, reparameterised = next(
        row for row in scan[2] if row[0] == doc_id
    )
    assert (contaminated, item_ids, reparameterised) == (
        doc_id in CONTAMINATED_IDS,
        *CASES[case][1:],
    )


def test_drops_only_contaminated_rows_with_null_or_duplicate_ids(scan):
    docs, leaks, marked = scan
    clean_docs = drop_contaminated(docs, leaks)
    assert clean_docs.columns == docs.columns and len(marked) == docs.count()
    assert_same_rows(
        rows(clean_docs.select("doc_id", "text")),
        [row for row in DOCUMENT_ROWS if row[0] not in CONTAMINATED_IDS]
        + edge_case_rows(),
    )


def test_shuffle_join_finds_same_leaks_as_broadcast_join(spark, scan, monkeypatch):
    monkeypatch.setattr(decontamination, "_MAX_BROADCAST_WINDOWS", 0)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shuffle_join_leaks = find_leaks(
            scan[0], create_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        )
    assert rows(mark_contaminated(scan[0], shuffle_join_leaks)) == scan[2]


def test_common_prefix_counts_towards_coverage_without_generating_candidates(
    spark, monkeypatch
):
    hit_counts = []
    original_covered_tokens = decontamination._covered_tokens

    def covered_tokens_spy(hits):
        hit_counts.append(hits.count())
        return original_covered_tokens(hits)

    monkeypatch.setattr(decontamination, "_covered_tokens", covered_tokens_spy)
    prefix = "which of the following statements best describes the role of"
    topics = ["q" + "".join(letters) for letters in product("abcdefg", repeat=3)]
    items = [
        (n, f"{prefix} {topic} in the {generate_text(n, 12)}")
        for n, topic in enumerate(topics)
    ]
    texts = [items[5][1], f"{prefix} {topics[6]} in the", f"{prefix} {topics[7]} in"]
    texts += [f"{generate_text(-n, 10)} {prefix} qq" for n in range(1, 500)]
    leaks = find_leaks(
        create_documents_df(spark, enumerate(texts)),
        create_df(spark, BENCHMARK_SCHEMA, items),
    )
    assert rows(leaks.select("document.doc_id", "item_id", "coverage")) == [
        (0, 5, 1.0),
        (1, 6, 13 / 25),
    ]
    assert hit_counts[0] < 100


def test_report_matches_naive_substring_search(spark):
    def normalize(text: str) -> str:
        return " " + " ".join(re.findall(r"\w+", text.casefold())) + " "

    items = [
        (item_id, normalize(text))
        for item_id, text in sample_rows("benchmark", "item_id", "text")
    ]
    texts = {
        doc_id: normalize(text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    }
    expected = {
        doc_id: sorted(item_id for item_id, item in items if item in text)
        for doc_id, text in texts.items()
    }
    report = queries.contamination_report(spark, sample_folder("sf0.01"))
    assert (
        any(expected.values())
        and dict(rows(report.select("doc_id", "item_ids"))) == expected
    )


@pytest.mark.parametrize(
    ("table", "items"),
    [([], BENCHMARK_ITEMS), (DOCUMENT_ROWS[:1], [])],
    ids=["no documents", "no items"],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, table, items):
    docs = create_documents_df(spark, table)
    marked = mark_contaminated(
        docs, find_leaks(docs, create_df(spark, BENCHMARK_SCHEMA, items))
    )
    assert rows(marked) == [(doc_id, False, [], 0.0, False) for doc_id, _ in table]
