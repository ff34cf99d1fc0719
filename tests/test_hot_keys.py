"""Check that hot-key optimizations match the reference results exactly and limit the work on skewed data."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    lit,
    spark_partition_id,
    try_element_at,
)

from shelfwise.definitions import load_definition
from shelfwise.operators import network, numbering, reports
from shelfwise.operators.records import parse_dump_lines
from shelfwise.schemas import LINES
from shelfwise.session import temporary_settings
from shelfwise.sources.catalog import read_catalog
from tests.odd_data import generate_edge_case_tables
from tests.support import assert_matches_sql, create_df, rows, write_tables

DAY = date(2020, 1, 1)


@pytest.mark.parametrize("hub_links", [0, 3])
@pytest.mark.parametrize("kind", ["sample", "odd"])
def test_hub_threshold_does_not_change_two_hop_suggestions(
    spark, folders, kind, hub_links
):
    suggestions_df = network.two_hop_suggestions(
        read_catalog(spark, folders[kind]), hub_links=hub_links
    )
    assert_matches_sql(
        suggestions_df, folders[kind], load_definition("two_hop_suggestions")
    )


def test_reports_include_all_products_with_same_asin(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["product"].append((900, "0000000078", None, None, 9, True))
    data_dir = write_tables(tmp_path, **tables)
    for report in (
        reports.most_helpful_reviews,
        reports.better_selling_similar,
        reports.daily_rating,
    ):
        assert_matches_sql(
            report(read_catalog(spark, data_dir), "0000000078"),
            data_dir,
            load_definition(report.__name__),
        )


def test_large_record_is_parsed_across_partitions(spark):
    num_reviews = 200_000
    header_lines = lit(["Id: 7", "ASIN: A", f"reviews: downloaded: {num_reviews - 1}"])
    review_line = format_string(
        "2020-1-1 customer: C%d rating: 5 votes: 1 helpful: 1", "id"
    )
    text = coalesce(try_element_at(header_lines, col("id").cast("int")), review_line)
    lines_df = (
        spark.range(1, num_reviews + 4).select(lit(1), "id", text).toDF(*LINES.names)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parsed_df = parse_dump_lines(lines_df, block_lines=1000).filter(
            "product_id = 7 AND review IS NOT NULL"
        )
        partition_sizes = dict(
            rows(parsed_df.groupBy(spark_partition_id()).count())
        ).values()
    assert (
        sum(partition_sizes) == num_reviews - 1
        and max(partition_sizes) < num_reviews / 4
    )


def test_assigns_consecutive_ids_in_sort_order(spark):
    values = Random(2).sample(range(5000), 2000)
    skewed_df = create_df(
        spark, "hot int, value int", [(min(value % 3, 1), value) for value in values]
    ).repartition(7)
    expected = sorted(
        ((min(value % 3, 1), value) for value in values),
        key=lambda row: (row[0], -row[1]),
    )
    numbered_df = numbering.assign_ids(skewed_df, ["hot", desc("value")], start=2**40)
    assert rows(numbered_df) == [(n, *row) for n, row in enumerate(expected, 2**40)]


def test_joins_top_n_entries_for_each_request(spark):
    entries_df = create_df(
        spark,
        "list int, entry int",
        [(size, -n) for size in (1, 9, 300) for n in range(1, size + 1)],
    )
    ranked_df = numbering.assign_list_positions(entries_df, ["list"], [desc("entry")])
    requests = [(size, depth) for size in (0, 1, 9, 300) for depth in (0, 1, 7, 8, 130)]
    top_entries_df = numbering.join_top_entries(
        create_df(spark, "list int, depth int", requests), ranked_df, ["list"]
    )
    expected = [
        (size, depth, n, -n)
        for size, depth in requests
        for n in range(1, min(size, depth) + 1)
    ]
    assert rows(top_entries_df.select("list", "depth", "position", "entry")) == expected
