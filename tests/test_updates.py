from datetime import date

import pytest
from shelfwise.operators import merging
from shelfwise.operators.constraints import check_unique
from shelfwise.plans import maintenance, updates, uploads
from shelfwise.sources.catalog import read_catalog, read_table
from shelfwise.sources.store import Store
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    Stopped,
    create_df,
    to_line_rows,
    rows,
    stop_before_commit,
    write_tables,
)

HEADER = "product_id,asin,title,product_group,sales_rank"


def test_merge_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    folder = write_tables(tmp_path, **generate_edge_case_tables(seed=1))
    existing_reviews = rows(read_table(spark, folder, "review"))
    with pytest.raises(Stopped), stop_before_commit():
        updates.merge_dump_into_catalog(spark, folder, target=folder)
    assert rows(read_table(spark, folder, "review")) == existing_reviews

    first_run = rows(updates.merge_dump_into_catalog(spark, folder, target=folder))
    second_run = rows(updates.merge_dump_into_catalog(spark, folder, target=folder))
    assert all(inserted > 0 for _, _, inserted, _ in first_run)
    assert second_run == [
        (table, rows_after, 0, rows_after) for table, _, _, rows_after in first_run
    ]
    review_df = read_catalog(spark, folder).review
    assert rows(review_df)[: len(existing_reviews)] == existing_reviews
    assert check_unique(review_df, ["review_id"]).isEmpty()
    assert not Store(spark, folder).read("rejected_record").isEmpty()


def test_merge_appends_to_quarantine_without_duplicates_on_rerun(spark, tmp_path):
    folder = write_tables(tmp_path / "shop")
    for name in ("monday", "tuesday", "monday"):
        (tmp_path / f"{name}.txt").write_text(f"Id: x\nASIN: {name}\n")
        updates.merge_dump_into_catalog(
            spark, folder, folder, str(tmp_path / f"{name}.txt")
        )
    rejected_df = Store(spark, folder).read("rejected_record").select("asin", "source")
    assert rows(rejected_df) == [
        (name, str(tmp_path / f"{name}.txt")) for name in ("monday", "tuesday")
    ]


def test_repair_removes_each_invalid_row_once_and_is_idempotent(spark, tmp_path):
    day = date(2020, 1, 1)
    folder = write_tables(
        tmp_path,
        product=[(1, "A"), (2, "A"), (3, "C" * 21), (4, "D")],
        review=[
            (1, 1, day, "C", None),
            (2, 1, day, "C", None),
            (3, 2, day, "C", 5),
            (4, 9, day, "C", 6),
        ],
        category=[(1, "Books"), (2, None), (3, "Maps")],
        category_parent=[(1, 1), (1, 1), (1, 3), (3, 1), (3, 2)],
        product_category=[(1, 1), (1, 1), (3, 1), (3, 1), (3, 1)],
        product_similar=[(1, "A"), (4, "A"), (4, "a"), (2, "D")],
    )
    first_run = rows(maintenance.repair_catalog(spark, folder, folder))
    assert first_run == [
        ("category", 1, 0, 0, 2),
        ("category_parent", 2, 0, 1, 2),
        ("product", 1, 1, 0, 2),
        ("product_category", 0, 3, 1, 1),
        ("product_similar", 0, 0, 2, 2),
        ("review", 1, 0, 1, 2),
    ]
    assert rows(maintenance.repair_catalog(spark, folder, folder)) == [
        (row[0], 0, 0, 0, row[4]) for row in first_run
    ]
    removed_df = (
        Store(spark, folder)
        .read("removed_product")
        .select("product_id", "reason", "detail")
    )
    assert rows(removed_df) == [
        (2, "repeated", "asin"),
        (3, "invalid", "asin_too_long"),
    ]


def test_insert_absent_categories_is_idempotent(spark, folders, tmp_path):
    first_run = rows(
        updates.insert_absent_categories(spark, folders["odd"], str(tmp_path))
    )
    second_run = rows(
        updates.insert_absent_categories(spark, folders["odd"], str(tmp_path))
    )
    assert any(inserted for _, _, inserted in first_run)
    assert second_run == [
        (category_id, name, False) for category_id, name, _ in first_run
    ]


def test_insert_if_absent_skips_existing_keys_and_keeps_first_incoming_row(spark):
    existing_df = create_df(spark, "key int, value string", [(1, "stored")])
    incoming_df = create_df(
        spark,
        "key int, value string, turn int",
        [(1, "a", 1), (2, "a", 3), (2, "b", 2), (2, "b", 2)],
    )
    assert rows(
        merging.insert_if_absent(existing_df, incoming_df, ["key"], ["turn"])
    ) == [(2, "b")]


def test_upsert_is_atomic_and_keeps_asins_unique(spark, tmp_path):
    existing_rows = [
        (1, "A", "Old", None, 5, False),
        (2, "B", None, None, None, True),
        (3, "C", None, None, None, True),
    ]
    lines = [
        "1,Z,New,,5",
        "2,B,,,",
        "3,C,Superseded,,",
        "3,B,,,",
        "4,A,,,",
        "5,N,,,",
        "6,N,,,",
        "x,,,,",
    ]
    folder = write_tables(
        tmp_path,
        product=existing_rows,
        upload_line=to_line_rows("\n".join([HEADER, *lines])),
    )
    with pytest.raises(Stopped), stop_before_commit():
        updates.upsert_products(spark, folder, target=folder)
    assert rows(read_table(spark, folder, "product")) == existing_rows

    merged_rows = rows(updates.upsert_products(spark, folder, target=folder))
    assert merged_rows == [
        (1, "Z", "New", None, 5, True, "updated"),
        (*existing_rows[1], "unchanged"),
        (*existing_rows[2], "unchanged"),
        (5, "N", None, None, None, True, "inserted"),
    ]
    assert rows(read_table(spark, folder, "product")) == [
        row[:-1] for row in merged_rows
    ]
    assert rows(Store(spark, folder).read("refused_product").select("product_id")) == [
        (3,),
        (4,),
        (6,),
    ]
    assert rows(Store(spark, folder).read("rejected_line")) == [
        (1, 9, "bad_product_id", "x,,,,", folder)
    ]


def test_merge_recrawled_reviews_is_idempotent(spark, folders, tmp_path):
    changes = rows(
        updates.merge_recrawled_reviews(spark, folders["odd"], str(tmp_path))
    )
    merged_by_id = {
        row[0]: row[1:] for row in rows(read_table(spark, str(tmp_path), "review"))
    }
    existing_by_id = {
        row[0]: row[1:] for row in rows(read_table(spark, folders["odd"], "review"))
    }
    updated_by_id = {row[1]: row[2:] for row in changes if row[0] == "updated"}
    inserted_rows = [row[2:] for row in changes if row[0] == "inserted"]
    assert updated_by_id and inserted_rows
    assert merged_by_id == existing_by_id | updated_by_id | dict(
        enumerate(inserted_rows, max(existing_by_id) + 1)
    )
    assert updates.merge_recrawled_reviews(
        spark, folders["odd"], str(tmp_path)
    ).isEmpty()


def test_csv_load_is_idempotent_and_supports_lookup(spark, tmp_path):
    source = tmp_path / "uploads"
    target = str(tmp_path / "store")
    source.mkdir()
    (source / "upload-2.csv").write_text(
        f"{HEADER}\n1,A,Atlas,,\n2,B,Atlas,,\n3,C,atlas,,\nbroken\n"
    )
    (source / "upload-10.csv").write_text(f"{HEADER},active\n1,A,Globe,Book,7,false\n")
    load_results = [
        rows(uploads.load_csv(spark, str(source), target)) for _ in range(2)
    ]
    assert load_results[0] == load_results[1]
    validation_results = [(row[0], row[1], row[-1]) for row in load_results[0]]
    assert validation_results == [
        (2, False, "broken"),
        *[(2, True, None)] * 3,
        (10, True, None),
    ]
    assert rows(
        uploads.upload_and_lookup(
            spark, str(source), target, product_id=1, title="Atlas"
        )
    ) == [
        ("id", 1, "A", "Globe", "Book", 7, False),
        ("title", 2, "B", "Atlas", None, None, True),
    ]


def test_csv_load_supports_custom_schema_and_separator(spark, tmp_path):
    (tmp_path / "articles.csv").write_text(
        'id;title;published\n1;"a;b";2020-02-29\n2;a,b;\n3;;2021-02-29\n;;\n'
    )
    schema = "id bigint not null, title string, published date"
    loaded_df = uploads.load_csv(
        spark, str(tmp_path / "articles.csv"), schema=schema, separator=";"
    )
    assert rows(loaded_df.drop("file_no")) == [
        (False, None, None, None, "3;;2021-02-29"),
        (False, None, None, None, ";;"),
        (True, 1, "a;b", date(2020, 2, 29), None),
        (True, 2, "a,b", None, None),
    ]
