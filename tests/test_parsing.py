"""Test parsing of the dump and upload formats. All malformed input here is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col
from shelfwise.functions import dump_syntax
from shelfwise.functions.text import to_integer
from shelfwise.operators import records, uploads
from shelfwise.operators.dump import Dump
from shelfwise.operators.framing import frame_lines, assemble_record_texts
from shelfwise.schemas import LINES
from shelfwise.sources.catalog import read_table
from tests.small_dump import RECORDS, SMALL_DUMP
from tests.support import create_df, to_line_rows, ordered_rows, rows


def evaluate(spark, column_fn, texts):
    result_df = create_df(spark, "text string", [(text,) for text in texts]).select(
        column_fn(col("text"))
    )
    return dict(zip(texts, (value for (value,) in ordered_rows(result_df))))


def test_to_integer_accepts_only_in_range_ascii_integers(spark):
    expected = {"+7": 7, " -0\xa0": 0, "0" * 30 + "5": 5, str(2**31 - 1): 2**31 - 1}
    expected |= dict.fromkeys(
        ["", "7.0", "1e3", "1 2", "\x017", "\N{ARABIC-INDIC DIGIT ONE}", str(2**31)]
    )
    assert evaluate(spark, to_integer, list(expected)) == expected


def test_path_segment_name_is_text_before_first_bracketed_id(spark):
    expected = {
        "|Doe [lute][22]": [(22, "Doe [lute]")],
        "|Best of [2019][77]": [(2019, "Best of")],
        "x[1]|[99]|A\t[3] tail|B": [(3, "A")],
        "|[1][2]| [3]": [(2, "[1]"), (3, "")],
        f"|Big[{2**63}][5]|Small[007]": [(7, "Small")],
    }
    actual = evaluate(spark, dump_syntax.path_segments, list(expected))
    assert {
        line: [tuple(segment.values()) for segment in path]
        for line, path in actual.items()
    } == expected


def test_similar_asins_are_whole_words_of_ten_characters(spark):
    expected = {
        "2 0123456789,abcdefghi_": ["0123456789", "abcdefghi_"],
        "0123456789\xe9 012345678": [],
    }
    assert evaluate(spark, dump_syntax.similar_asins, list(expected)) == expected


@pytest.mark.parametrize("block_lines", [1, 2, 7, 50])
def test_framing_does_not_depend_on_block_boundaries(spark, folders, block_lines):
    lines_df = read_table(spark, folders["odd"], "dump_line")
    assert rows(frame_lines(lines_df, block_lines)) == rows(frame_lines(lines_df))


def test_assemble_record_texts_reconstructs_original_records(spark):
    lines_df = create_df(
        spark,
        LINES,
        to_line_rows(
            SMALL_DUMP, RECORDS.replace("\n", "\r\n") + "\r\n", "Id:\n\n \n\n"
        ),
    )
    texts = RECORDS.strip().split("\n\n")
    expected = [
        (file_no, n, text.count("\n") + 1, text)
        for file_no in (1, 2)
        for n, text in enumerate(texts, 1)
    ]
    assert rows(assemble_record_texts(lines_df, block_lines=4)) == [
        *expected,
        (3, 1, 3, "Id:\n\n "),
    ]


def test_record_contents_are_parsed_into_nested_columns(spark):
    lines_df = records.parse_dump_lines(
        create_df(spark, LINES, to_line_rows(SMALL_DUMP))
    )
    nested = {
        row.product_id: row
        for row in records.parse_records(
            lines_df, **records.nested_content_aggregates()
        ).collect()
    }
    assert nested[1].similar == [
        "0000000002",
        "B000000003",
        "0000000000",
        "ZZZZZZZZZZ",
        "0000000002",
    ]
    assert [[segment.category_id for segment in path] for path in nested[3].paths] == [
        [20, 21, 22],
        [20, 22],
    ]
    assert nested[2].reviews == [(date(2003, 5, 5), "C1", 4, 4, 1)]
    assert (nested[0].similar, nested[0].paths, nested[0].reviews) == ([], [], [])


def test_malformed_records_report_expected_issues(spark):
    valid_record = RECORDS.split("\n\n")[3]
    cases = [
        ("Id:   3", "Id:   3x", ["bad_id"]),
        ("B000000003", "B" * 21, ["bad_asin"]),
        ("ASIN", "asin", ["bad_asin"]),
        ("salesrank: -1", "salesrank: n/a", ["bad_number"]),
        ("salesrank: -1", "salesrank: n/a\nsalesrank: 4", []),
        ("categories: 2", "categories: two", ["bad_number", "path_count"]),
        ("categories: 2", "categories: 3", ["path_count"]),
        ("reviews:", "Reviews:", ["unended"]),
        ("2004-2-29", "2003-2-29", ["bad_review"]),
        ("rating: 3  votes", "rating: 6  votes", ["bad_review"]),
        ("helpful:   0", "helpful:", ["short_review"]),
        ("downloaded: 1", "downloaded: 0", ["review_count"]),
        ("downloaded: 1", "downloaded: 5", ["review_count"]),
    ]
    text = "\n".join(valid_record.replace(old, new) for old, new, _ in cases)
    issues_df = records.parse_issues(
        records.parse_dump_lines(create_df(spark, LINES, to_line_rows(text)))
    )
    expected = [
        (record_no, issue)
        for record_no, (_, _, issues) in enumerate(cases, 1)
        for issue in issues
    ]
    assert rows(issues_df.select("record_no", "issue")) == expected


def test_keys_of_rejected_duplicates_still_count_for_deduplication(spark):
    keys = [("x", "A"), ("1", "A"), ("+1", "B"), ("2", "B"), ("01", "A"), ("3", "C")]
    text = "\n".join(
        f"Id: {product_id}\nASIN: {asin}\ndiscontinued product"
        for product_id, asin in keys
    )
    dump = Dump.of(
        records.parse_dump_lines(create_df(spark, LINES, to_line_rows(text)))
    )
    assert rows(dump.products().select("product_id", "asin")) == [(1, "A"), (3, "C")]
    assert rows(dump.excluded.select("record_no", "reasons")) == [
        (1, "bad_id"),
        (3, "repeated_id"),
        (4, "repeated_asin"),
        (5, "repeated_id,repeated_asin"),
    ]


def test_upload_lines_are_parsed_or_rejected_with_a_reason(spark):
    long_title = '"' * 20_000
    expected = {
        '1,007," a ""b"", c\\",,-1,': (1, "007", ' a "b", c\\', None, -1, None, None),
        '" 2 ",A,"",Book,,FALSE': (2, "A", None, "Book", None, False, None),
        f'3,A,"{long_title * 2}",,,true': (3, "A", long_title, None, None, True, None),
    }
    reasons = {
        '4,A,12" pot,,,true': "bad_quoting",
        '4,A,,,,true,"': "bad_quoting",
        "4,A,,,": "field_count",
        "4,A,,,,,": "field_count",
        "4.0,A,,,,": "bad_product_id",
        "4,A,,,,yes": "bad_active",
        ",A,,,,": "product_id_missing",
        '4,"",,,,': "asin_missing",
        f"4,{'A' * 21},,,,": "asin_too_long",
    }
    expected |= {line: (*[None] * 6, reason) for line, reason in reasons.items()}
    files = [
        "\n".join(["id,asin,title,group,rank,active", "", *expected]),
        "id,asin,title,group,rank\r\n5,B,,,\r\n",
    ]
    parsed_df = uploads.parse_uploads(create_df(spark, LINES, to_line_rows(*files)))
    assert [row[3:-1] for row in rows(parsed_df)] == [
        *expected.values(),
        (5, "B", None, None, None, True, None),
    ]
