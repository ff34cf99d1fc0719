from collections import defaultdict
from random import Random

import pytest

from shelfwise.llm import queries
from shelfwise.llm.definitions import REPEATED_LINES_SQL
from shelfwise.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.corpus import create_documents_df, edge_case_rows, sql_on_documents
from tests.support import assert_same_rows, rows, sample_folder


def reference_dedup(
    input_rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    line_index = defaultdict(list)
    for row in sorted(set(input_rows), key=lambda row: (row[0] is not None, row[0])):
        for position, line in enumerate((row[1] or "").split("\n")):
            line_index[line.encode().strip().lower()].append((row, position))
    frequent = [
        occurrences
        for key, occurrences in line_index.items()
        if key and len({row for row, _ in occurrences}) >= min_documents
    ]
    dropped = {
        occurrence
        for occurrences in frequent
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for row in input_rows:
        lines = (row[1] or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if (row, position) not in dropped
        ]
        results.append(
            (
                row[0],
                len(lines),
                len(lines) - len(kept_lines),
                row[1] and "\n".join(kept_lines),
            )
        )
    return results


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup_matches_reference(spark, keep_first):
    rng = Random(4)
    lines = ["Menu", " MENU\r", "\tmenu\x0c", "", " ", "É", "é", "\xa0menu"] * 9 + [
        f"l{n}" for n in range(99)
    ]
    input_rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(12)))) for n in range(90)
    ] + edge_case_rows(1_000)
    input_rows += [
        (100, "\n".join(f"menu\nown {n}" for n in range(20_000))),
        (None, "menu\nl1"),
        (3, "another text\nmenu"),
    ]
    input_rows += [(101, "thrice\nthrice\nthrice"), *[(102, "one row, repeated")] * 3]
    docs = create_documents_df(spark, input_rows).repartition(5)
    result = (
        apply_bitmaps(docs, build_keep_bitmaps(docs, 3, keep_first))
        .select("row.doc_id", "*")
        .drop("row")
    )
    assert_same_rows(rows(result), reference_dedup(input_rows, 3, keep_first))


def test_bitmaps_store_line_ranges_without_text(spark):
    docs = create_documents_df(
        spark, [(1, "x\na\nb\nc\nx\nx\nd"), (2, "x"), (3, "untouched")]
    )
    bitmaps = (
        build_keep_bitmaps(docs, 2).select("document.doc_id", "*").drop("document")
    )
    assert rows(bitmaps) == [
        (1, 7, 3, [{"first": 1, "last": 3}, {"first": 6, "last": 6}]),
        (2, 1, 1, []),
    ]


def test_report_matches_reference_sql(spark):
    report = rows(queries.repeated_line_report(spark, sample_folder("sf0.01")))
    assert any(row[2] for row in report)
    assert_same_rows(
        report, sql_on_documents(sample_folder("sf0.01"), REPEATED_LINES_SQL)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(
            apply_bitmaps(
                create_documents_df(spark, []),
                build_keep_bitmaps(create_documents_df(spark, [])),
            )
        )
        == []
    )
