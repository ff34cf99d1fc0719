import csv
import gzip
from pathlib import Path

import pytest
from shelfwise.operators.constraints import ConstraintViolationError
from shelfwise.operators.dump import Dump
from shelfwise.plans import dashboard, loading, publishing, quality
from shelfwise.schemas import CATALOG_TABLES
from shelfwise.sources.catalog import read_table
from shelfwise.sources.store import Store
from tests.small_dump import RECORDS, SMALL_DUMP
from tests.support import Stopped, rows, stop_before_commit

LOADED_TABLES = [
    *CATALOG_TABLES,
    "rejected_record",
    "rejected_record_line",
    "rejected_review",
    "rejected_parent",
]


def read_loaded_tables(spark, target):
    store = Store(spark, str(target))
    return {name: rows(store.read(name)) for name in LOADED_TABLES}


def csv_rows(folder: Path) -> list[list[str]]:
    parts = [
        list(csv.reader(part.read_text("utf-8").splitlines()))
        for part in sorted(folder.glob("*.csv"))
    ]
    return [parts[0][0], *(row for part in parts for row in part[1:])]


@pytest.fixture(scope="module")
def small_run(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    (folder / "meta.txt.gz").write_bytes(gzip.compress(SMALL_DUMP.encode()))
    summary_df = dashboard.dump_to_reports(
        spark, str(folder / "meta.txt.gz"), "000000001X", str(folder / "out")
    )
    return folder / "out", rows(summary_df)


@pytest.fixture(scope="module")
def odd_load(spark, folders, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("loaded"))
    return target, dict(rows(loading.load_catalog(spark, folders["odd"], target)))


def test_small_dump_produces_expected_tables(spark, small_run):
    tables = read_loaded_tables(spark, small_run[0] / "catalog")
    assert tables["product"][:2] == [
        (0, "0000000000", None, None, None, False),
        (1, "000000001X", 'Rivers: A "Field" Guide, 2nd ed.', "Book", 500, True),
    ]
    assert [row[:2] for row in tables["review"]] == list(enumerate([1] * 9 + [2, 3], 1))
    assert dict(tables["category"]).keys() == {10, 11, 12, 13, 14, 20, 21, 22}
    assert dict(tables["category"])[22] == "Doe, J. [guitar]"
    assert tables["category_parent"] == [
        (11, 10),
        (12, 11),
        (13, 10),
        (14, 13),
        (21, 20),
        (22, 20),
    ]
    assert [
        len(tables[name]) for name in ("product", "product_category", "product_similar")
    ] == [5, 11, 5]
    assert tables["rejected_review"] == [
        (1, 38, 2, "short_review", "    2003-5-6  customer: C2  rating: 4")
    ]


def test_small_dump_produces_expected_reports(small_run):
    out_dir, summary_rows = small_run
    reports = {}
    for report, row_no, label, amount in summary_rows:
        reports.setdefault(report, []).append((label, amount and round(amount, 6)))
        assert row_no == len(reports[report])
    assert reports["q1"] == [
        ("C1", 9),
        ("C2", 8),
        ("C3", 7),
        ("C4", 6),
        ("C5", 5),
        ("C5", 5),
        ("C7", 5),
    ]
    assert reports["q3"] == [
        ("2001-03-07", 3.5),
        ("2001-03-09", 2.5),
        ("2001-11-20", 3.5),
        ("2002-01-01", 1),
    ]
    assert reports["q4"] == [
        ("0000000002", 20),
        ("0000000004", 20),
        ("000000001X", 500),
        ("B000000003", -1),
    ]
    assert reports["q5"] == [
        ("000000001X", 0.575),
        ("0000000002", 0.25),
        ("B000000003", None),
    ]
    means = [0.575, 0.555882, 0.538889, 0.538889, None]
    assert reports["q6"] == list(
        zip(["Nature", "General", "Books", "Travel", "Artists"], means)
    )
    assert reports["q7"] == [
        ("C1", 2),
        ("C5", 2),
        *((f"C{n}", 1) for n in (1, 2, 3, 4, 6, 7, 8)),
    ]
    assert csv_rows(out_dir / "q2") == [
        ["similar_asin", "title", "sales_rank"],
        ["B000000003", "Six Strings", "-1"],
        ["0000000002", "Caf\xe9 Atlas", "20"],
    ]


def test_unknown_asin_is_treated_as_literal_and_yields_empty_product_reports(
    spark, small_run, tmp_path
):
    catalog_path = str(small_run[0] / "catalog")
    known_counts = dict(
        rows(dashboard.run_reports(spark, catalog_path, "000000001X", str(tmp_path)))
    )
    unknown_counts = dict(
        rows(dashboard.run_reports(spark, catalog_path, "x' OR '1'='1", str(tmp_path)))
    )
    assert known_counts == {
        "q1": 7,
        "q2": 2,
        "q3": 4,
        "q4": 4,
        "q5": 3,
        "q6": 5,
        "q7": 9,
    }
    assert unknown_counts == known_counts | {"q1": 0, "q2": 0, "q3": 0}
    assert csv_rows(tmp_path / "q3") == [["review_date", "avg_rating"]]


def test_reload_is_idempotent_regardless_of_line_endings(spark, small_run, tmp_path):
    (tmp_path / "meta.txt").write_bytes(SMALL_DUMP.replace("\n", "\r\n").encode())
    target = small_run[0] / "catalog"
    before = read_loaded_tables(spark, target)
    loading.load_catalog(spark, str(tmp_path / "meta.txt"), str(target))
    assert read_loaded_tables(spark, target) == before


def test_rejected_records_are_quarantined_with_full_text(spark, folders, odd_load):
    store = Store(spark, odd_load[0])
    rejected_keys = set(
        rows(store.read("rejected_record").select("file_no", "first_line"))
    )
    expected, record_key = [], None
    for file_no, line_no, text in rows(read_table(spark, folders["odd"], "dump_line")):
        if line_no == 1 or text.startswith("Id:"):
            record_key = (file_no, line_no)
        if record_key in rejected_keys:
            expected.append((*record_key, line_no, text.removesuffix("\r")))
    assert rejected_keys and rows(store.read("rejected_record_line")) == expected


def test_tables_that_violate_a_constraint_are_not_published(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(Dump, "category_parents", Dump.last_parents)
    (tmp_path / "meta.txt").write_text(
        RECORDS.replace("|[99]|Music[20]", "|Self[22]"), "utf-8"
    )
    with pytest.raises(ConstraintViolationError, match="category_parent.own_parent"):
        loading.load_catalog(
            spark, str(tmp_path / "meta.txt"), str(tmp_path / "catalog")
        )
    assert "product" not in Store(spark, str(tmp_path / "catalog"))


def test_strict_load_excludes_all_rows_of_rejected_files(spark, tmp_path):
    # Files 2 to 5 are intentionally invalid, each with one type of error.
    texts = [
        RECORDS,
        RECORDS.replace("salesrank: 500", "salesrank: n/a"),
        RECORDS.replace("Id:   4", "Id:   2"),
        RECORDS.replace("2004-2-29", "2004-2-30"),
        RECORDS.replace("|[99]|Music[20]", "|Self[22]"),
        RECORDS.replace("ASIN: 0000000002", "ASIN: ELSEWHERE"),
    ]
    (tmp_path / "in").mkdir()
    for file_no, text in enumerate(texts, 1):
        (tmp_path / "in" / f"{file_no}.txt").write_text(text, "utf-8")
    summary_df = loading.load_catalog_strict(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert rows(summary_df) == [
        (1, 0, 0, 0, 0, True, 5, 11),
        (2, 1, 0, 0, 0, False, 0, 0),
        (3, 0, 1, 0, 0, False, 0, 0),
        (4, 0, 0, 1, 0, False, 0, 0),
        (5, 0, 0, 0, 1, False, 0, 0),
        (6, 0, 0, 0, 0, True, 5, 11),
    ]
    store = Store(spark, str(tmp_path / "out"))
    for name in CATALOG_TABLES:
        [folder] = store.folders(name)
        assert sorted(part.name for part in Path(folder).glob("file_no=*")) == [
            "file_no=1",
            "file_no=6",
        ]
    assert rows(store.read("product_similar").groupBy("file_no").count()) == [
        (1, 5),
        (6, 3),
    ]
    assert ("bad_records", 2, 2, 5, "bad_number") in rows(store.read("refusal"))

    with pytest.raises(ValueError, match="one catalogue per file"):
        dashboard.run_reports(spark, store.root)
    publishing.copy_catalog(spark, store.root, str(tmp_path / "first"), file_no=1)
    assert (
        dashboard.better_selling_similar(
            spark, str(tmp_path / "first"), "000000001X"
        ).count()
        == 2
    )


def test_all_or_nothing_load_rejects_cross_file_duplicates_unless_salvaged(
    spark, tmp_path
):
    source = tmp_path / "in"
    salvaged_path = str(tmp_path / "salvaged")
    target = str(tmp_path / "out")
    source.mkdir()
    (source / "1.txt").write_text(RECORDS, "utf-8")
    (source / "2.txt").write_text(
        RECORDS.replace("|[99]|Music[20]", "|Self[22]"), "utf-8"
    )
    row_counts = (5, 11, 8, 6, 11, 5)
    assert rows(loading.salvage_dump(spark, str(source), salvaged_path)) == [(1, 5)]
    assert rows(loading.load_catalog_all_or_nothing(spark, salvaged_path, target)) == [
        (0, 0, 0, 0, True, *row_counts)
    ]
    published_folders = Store(spark, target).folders("product")

    assert rows(loading.load_catalog_all_or_nothing(spark, str(source), target)) == [
        (0, 5, 0, 1, False, *row_counts)
    ]
    store = Store(spark, target)
    violations = rows(store.read("refusal").select("finding", "file_no", "record_no"))
    assert violations == [
        ("own_parents", 2, 4),
        *(("repeated_keys", 2, n) for n in range(1, 6)),
    ]
    assert store.folders("product") == published_folders
    assert [
        row[1] for row in rows(dashboard.run_reports(spark, target, "000000001X"))
    ] == [7, 2, 4, 4, 3, 5, 9]


def test_resumed_load_includes_late_arriving_files(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    (source / "1.txt").write_text(RECORDS, "utf-8")
    assert (
        loading.resume_catalog_load(spark, str(source), target, batches=1).count() == 5
    )
    (source / "2.txt").write_text("Id: 9\nASIN: NINE\n  discontinued product\n")
    assert (
        loading.resume_catalog_load(spark, str(source), target, batches=1).count() == 6
    )


def test_resumed_load_matches_uninterrupted_load(spark, folders, odd_load, tmp_path):
    source, target = folders["odd"], str(tmp_path)
    assert not loading.load_catalog_in_batches(
        spark, source, target, batches=3, stop_after=1
    )
    assert quality.audit_catalog(spark, target).isEmpty()
    first_batch = Store(spark, target).folders("review")
    with pytest.raises(Stopped), stop_before_commit():
        loading.load_catalog_in_batches(spark, source, target)
    assert Store(spark, target).folders("review") == first_batch

    summary = rows(loading.resume_catalog_load(spark, source, target))
    tables = read_loaded_tables(spark, target)
    assert tables == read_loaded_tables(spark, odd_load[0])
    assert sum(row[2] for row in summary) == len(tables["review"])
    final_store = Store(spark, target)
    assert (
        len(final_store.folders("review")) == 3
        and final_store.folders("review")[:1] == first_batch
    )

    assert loading.load_catalog_in_batches(spark, source, target)
    assert Store(spark, target).version == final_store.version


def test_batched_load_handles_empty_dump(spark, folders, tmp_path):
    assert loading.load_catalog_in_batches(spark, folders["empty"], str(tmp_path))
    assert read_loaded_tables(spark, tmp_path) == dict.fromkeys(LOADED_TABLES, [])
