"""Test jobs on a small synthetic dataset against results computed by hand, independently of any query."""

from datetime import date, datetime

import pytest

from shelfwise.plans import dashboard, extraction, quality, reviews, similar, uploads
from tests.support import assert_same_rows, to_line_rows, rows, write_tables

NOON = datetime(2025, 1, 1, 12)
JAN_1 = date(2020, 1, 1)
JAN_30 = date(2020, 1, 30)
JAN_31 = date(2020, 1, 31)
NEXT_YEAR = date(2021, 6, 1)
PRODUCTS = [
    (1, "A", "Atlas", "Book", 9, True),
    (2, "B", "Atlas", None, 4, False),
    (3, "STOREDONLY", "atlas", "Book", 0, True),
]
REVIEWS = [
    (1, JAN_1, "X", 1),
    (1, JAN_30, "Y", 3),
    *[(1, JAN_31, "GUEST", 5)] * 4,
    (1, JAN_31, "X", None),
    (2, JAN_1, "GUEST", None),
    (2, NEXT_YEAR, "X", 4),
    (9, JAN_1, "X", None),
]
DUMP = """\
Id: 10
ASIN: CRAWLED_10
  similar: 5  STOREDONLY  CRAWLED_11  CRAWLED_11  UNKNOWN_99  CRAWLED_10
  categories: 3
   |Books[1]|Doe [lute][22]
   |[99]|Best of [2019][77]|Again[2019]
   |Tomes[1]
  reviews: total: 0
Id: 11
ASIN: CRAWLED_11
  discontinued product
Id: +011
ASIN: OTHER
  discontinued product
Id: 12
ASIN: OTHER
  discontinued product
Id: 12
"""
HEADER = "product_id,asin,title,product_group,sales_rank\n"
UPLOADS = [
    "1,A,Draft,,\n1,A,Old,,\n2,B,,,\nbroken",
    "1,A,Old,,",
    "1,A,New,,\n3,B,,,",
    "1,A,Old,,",
]
TABLES = {
    "product": PRODUCTS,
    "review": [(n, *review) for n, review in enumerate(REVIEWS)],
    "product_category": [(1, 7), (1, 7), (1, 8), (2, 7), (2, 9)],
    "product_similar": [
        (1, "B"),
        (1, "B"),
        (2, "A"),
        (1, "STOREDONLY"),
        (1, "A"),
        (1, "b"),
        (9, "A"),
    ],
    "dump_line": to_line_rows(DUMP),
    "upload_line": to_line_rows(*(HEADER + upload for upload in UPLOADS)),
    "review_feed": [
        *[(1, NOON, None, None, None, 0)] * 2,
        (2, NOON, None, 1, "x" * 256, 6),
        (3, NOON, NOON, 99, "", None, 1, 5),
        (4, NOON, NOON, 1, "x" * 255, 5),
    ],
    "lookup_request": [
        (1, 2, None, "Atlas"),
        (2, 2, "A", "Atl%"),
        (3, 99, None, None),
        (4, None, None, "atlas"),
    ],
}

EXPECTED = {
    dashboard.product_review_stats: [(1, 4.0, 7), (2, 4.0, 2), (9, None, 1)],
    extraction.extract_category_paths: [
        (10, 0, 0, 1, "Books", None),
        (10, 0, 1, 22, "Doe [lute]", 1),
        (10, 1, 0, 2019, "Best of", None),
        (10, 1, 1, 2019, "Again", 2019),
        (10, 2, 0, 1, "Tomes", None),
    ],
    extraction.resolve_similar: [
        (10, "CRAWLED_10", 10, "dump"),
        (10, "CRAWLED_11", 11, "dump"),
        (10, "STOREDONLY", 3, "catalog"),
    ],
    quality.check_unique: [
        ("dump_asin", "OTHER", 2),
        ("dump_category", "1", 2),
        ("dump_category", "2019", 2),
        ("dump_id", "11", 2),
        ("dump_similar", "10:CRAWLED_11", 2),
        ("upload_asin", "A", 5),
        ("upload_asin", "B", 2),
        ("upload_id", "1", 5),
    ],
    quality.check_rows: [
        (1, "product_missing,date_missing,customer_missing,rating_range"),
        (2, "date_missing,customer_too_long,rating_range"),
    ],
    uploads.lookup_by_id: [PRODUCTS[1]],
    uploads.lookup_by_title: [
        (1, "Atlas", 1, "A", "Book", 9),
        (1, "Atlas", 2, "B", None, 4),
        (2, "Atl%", None, None, None, None),
        (4, "atlas", 3, "STOREDONLY", "Book", 0),
    ],
    uploads.product_history: [
        (1, "A", "Old", None, None, True, 1, 1, 3),
        (1, "A", "New", None, None, True, 2, 3, 4),
        (1, "A", "Old", None, None, True, 3, 4, None),
        (2, "B", None, None, None, True, 1, 1, None),
        (3, "B", None, None, None, True, 1, 3, None),
    ],
    reviews.rating_cube: [
        ("group_year", "Book", 2020, 7, 1, 3, 4, 4.0),
        ("group_year", None, 2020, 1, 1, 1, 0, None),
        ("group_year", None, 2021, 1, 1, 1, 1, 4.0),
        ("group", "Book", None, 7, 1, 3, 4, 4.0),
        ("group", None, None, 2, 1, 2, 1, 4.0),
        ("year", None, 2020, 8, 2, 3, 4, 4.0),
        ("year", None, 2021, 1, 1, 1, 1, 4.0),
        ("all", None, None, 9, 2, 3, 5, 4.0),
    ],
    reviews.running_rating_all: [
        (1, JAN_1, 1, 1.0, 1.0, 1.0),
        (1, JAN_30, 1, 3.0, 2.0, 2.0),
        (1, JAN_31, 5, 5.0, 4.6, 4.0),
        (2, JAN_1, 1, None, None, None),
        (2, NEXT_YEAR, 1, 4.0, 4.0, 4.0),
        (9, JAN_1, 1, None, None, None),
    ],
    reviews.review_bursts: [(1, JAN_31, 5, 2, 5.0, 2.0)],
    similar.similar_link_evidence: [
        (1, 2, True, 1, 1 / 3, 1),
        (2, 1, True, 1, 1 / 3, 1),
        (1, 3, False, 0, 0.0, 0),
    ],
    similar.better_selling_similar_all: [
        ("A", 9, "STOREDONLY", "atlas", 0, 1),
        ("A", 9, "B", "Atlas", 4, 2),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, tmp_path, job):
    assert_same_rows(rows(job(spark, write_tables(tmp_path, **TABLES))), EXPECTED[job])
