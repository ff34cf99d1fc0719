"""Check that jobs shuffle and write only the rows they need, even when no table is small enough to broadcast."""

import pytest

from shelfwise.models.links import predict_links
from shelfwise.operators import merging, repair
from shelfwise.plans import loading
from shelfwise.schemas import CATALOG_TABLES
from shelfwise.sources.catalog import Catalog
from shelfwise.sources.lines import read_lines
from tests.support import create_df, rows, collect_stage_metrics

SIZE = 20_000


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def review(large):
    return large.range(SIZE, numPartitions=2).selectExpr(
        "id AS review_id",
        "id % 100 AS product_id",
        "DATE '2020-01-01' AS review_date",
        "string(id) AS customer_id",
        *(f"1 AS {name}" for name in ("rating", "votes", "helpful")),
    )


def collect_with_shuffle_count(spark, build_df) -> tuple[list[tuple], int]:
    result_rows = []
    stages = collect_stage_metrics(spark, lambda: result_rows.extend(rows(build_df())))
    return result_rows, sum(stage.shuffleWriteRecords() for stage in stages)


def test_recrawl_shuffles_only_affected_reviews(large, review):
    crawled_df = (
        review.filter("review_id = 7")
        .drop("votes")
        .selectExpr("*", "9 AS votes", "1 AS file_no", "1 AS line_no")
    )

    def merge_reviews():
        merged_df = merging.apply_review_changes(
            review, merging.detect_review_changes(review, crawled_df.drop("review_id"))
        )
        return merged_df.groupBy("votes").count()

    actual, shuffle_records = collect_with_shuffle_count(large, merge_reviews)
    assert actual == [(1, SIZE - 1), (9, 1)]
    assert shuffle_records < SIZE / 10


def test_repair_shuffles_only_keys_of_valid_rows(large, review):
    tables = {
        name: create_df(large, schema, []) for name, schema in CATALOG_TABLES.items()
    }
    tables["product"] = create_df(
        large, CATALOG_TABLES["product"], [(n, str(n)) for n in range(99)]
    )
    tables["review"] = review.union(review.filter("review_id = 7"))

    def count_rejected_rows():
        return (
            repair.get_rejected_rows(
                repair.validate_catalog_rows(Catalog.of(**tables))["review"]
            )
            .groupBy("reason")
            .sum("copies")
        )

    actual, shuffle_records = collect_with_shuffle_count(large, count_rejected_rows)
    assert actual == [("dangling", SIZE // 100), ("repeated", 1)]
    assert shuffle_records < 1.5 * SIZE


def test_link_rates_are_fitted_without_copying_group_memberships(large):
    product_df = large.range(100).toDF("product_id")
    product_category_df = large.range(SIZE).selectExpr(
        "id % 100 AS product_id", "id DIV 100 AS category_id"
    )
    catalog = Catalog.of(product=product_df, product_category=product_category_df)
    links_df = create_df(large, "src long, dst long", [(1, 2), (2, 1), (7, 9)])
    predictions = []
    stages = collect_stage_metrics(
        large,
        lambda: predictions.extend(
            rows(predict_links(catalog, links_df, product_df, k=1))
        ),
    )
    assert (9, 1, 7) in predictions
    assert sum(stage.outputRecords() for stage in stages) < 1.5 * SIZE


def test_salvage_shuffles_lines_only_for_parsing_and_writing(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    # Synthetic dump: a long valid record followed by a truncated one.
    valid_lines = [
        "Id: 1",
        "ASIN: A1",
        *[f"  note {n}" for n in range(SIZE)],
        "  discontinued product",
    ]
    source_path = tmp_path / "crawl-1.txt"
    out_dir = str(tmp_path / "salvaged")
    source_path.write_text("\n".join([*valid_lines, "Id: 2", "ASIN: A2"]))
    actual, shuffle_records = collect_with_shuffle_count(
        session, lambda: loading.salvage_dump(session, str(source_path), out_dir)
    )
    assert actual == [(1, 1)]
    assert [text for _, _, text in rows(read_lines(session, out_dir))] == valid_lines
    assert shuffle_records < 2.5 * SIZE
