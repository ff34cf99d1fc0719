"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql.functions import count

from shelfwise.models.links import predict_links
from shelfwise.operators import reports, summaries
from shelfwise.operators.numbering import join_top_entries
from shelfwise.operators.records import parse_dump_lines
from shelfwise.operators.skew import splittable
from shelfwise.operators.uploads import accepted_rows, parse_uploads
from shelfwise.plans import categories, dashboard, reviews, uploads
from shelfwise.scratch import materialize
from shelfwise.session import temporary_settings
from shelfwise.sources.catalog import Catalog, read_catalog

# Disable auto-broadcast and lower the AQE thresholds so a hot key in a small test table triggers skew join splitting.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def executed_plan(df) -> str:
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.toArrow()
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .partition("== Initial Plan ==")[0]
        )


def operator_memory_bytes(plan) -> int:
    """Return the total memory used by sorts and hash tables in a plan executed with AQE disabled."""
    metrics = plan.metrics()
    children = plan.children()
    node_bytes = sum(
        metrics.apply(name).value()
        for name in ("peakMemory", "buildDataSize")
        if metrics.contains(name)
    )
    return node_bytes + sum(
        operator_memory_bytes(children.apply(n)) for n in range(children.size())
    )


@pytest.fixture(scope="module")
def skewed(spark):
    review_df = spark.range(120_000, numPartitions=8).selectExpr(
        "id AS review_id",
        "if(id % 2 = 0, 0, id % 4999) AS product_id",
        "DATE '2020-01-01' AS review_date",
        "string(hash(id)) AS customer_id",
        *(f"int(1 + id % 2) AS {name}" for name in ("rating", "votes", "helpful")),
    )
    product_df = spark.range(5000).selectExpr(
        "id AS product_id", "string(id % 3) AS product_group"
    )
    return Catalog.of(review=materialize(review_df), product=product_df)


@pytest.mark.parametrize(
    ("job", "arguments", "fragment"),
    [
        (dashboard.daily_rating, (), "EqualTo(product_id,78)"),
        (dashboard.most_helpful_reviews, (), "EqualTo(product_id,78)"),
        (dashboard.better_selling_similar, (), "BroadcastHashJoin [similar_asin"),
        (
            dashboard.product_review_stats,
            (),
            "ReadSchema: struct<product_id:bigint,rating:int>",
        ),
        (
            dashboard.top_reviewers,
            (),
            "ReadSchema: struct<product_id:bigint,customer_id:string>",
        ),
        (dashboard.top_helpful_products, (), "TakeOrderedAndProject(limit=10"),
        (dashboard.top_sellers_by_group, (), "row_number(), 10, Partial"),
        (categories.top_sellers_by_category, (), "row_number(), 10, Partial"),
        (reviews.best_and_worst_reviews, (), "row_number(), 5, Partial"),
        (uploads.find_by_id, ([123],), "EqualTo(product_id,123)"),
        (uploads.find_by_title, ("Atlas",), "EqualTo(title,Atlas)"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(
    spark, folders, job, arguments, fragment
):
    plan = executed_plan(job(spark, folders["sample"], *arguments))
    assert fragment in plan
    assert not any(
        slow_operator in plan for slow_operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_skew_join_with_an_aggregate_requires_splittable(spark, skewed):
    counts_df = skewed.review.groupBy("product_id").agg(count("*"))
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert "skew=true" not in executed_plan(
            skewed.review.join(counts_df, "product_id")
        )
        assert "skew=true" in executed_plan(
            skewed.review.join(splittable(counts_df), "product_id")
        )


@pytest.mark.parametrize(
    "operator",
    [
        reports.top_reviewers,
        summaries.reviewer_profiles,
        lambda catalog: reports.rank_by_helpfulness(catalog.review, 5),
    ],
)
def test_hot_product_key_triggers_skew_join(spark, skewed, operator):
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert "skew=true" in executed_plan(operator(skewed))


def test_product_group_join_memory_does_not_grow_with_review_count(spark, skewed):
    def measure_memory(review_count: int) -> int:
        review_df = spark.range(review_count).selectExpr(
            "id % 5000 AS product_id", "string(id) AS customer_id"
        )
        joined_df = reports.reviews_with_group(
            Catalog.of(review=review_df, product=skewed.product)
        )
        assert len(joined_df.toArrow()) == review_count
        return operator_memory_bytes(joined_df._jdf.queryExecution().executedPlan())

    single_partition_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "1",
    }
    with temporary_settings(spark, LARGE_INPUT_SETTINGS | single_partition_settings):
        assert 0 < measure_memory(200_000) <= measure_memory(10_000)


@pytest.mark.parametrize(
    ("threshold", "join"), [("10m", "BroadcastHashJoin"), ("1k", "ShuffledHashJoin")]
)
def test_product_join_uses_broadcast_if_small_else_shuffled_hash(
    spark, skewed, tmp_path, threshold, join
):
    folder = str(tmp_path / "100% of products")
    skewed.product.write.parquet(folder)
    catalog = Catalog.of(review=skewed.review, product=spark.read.parquet(folder))
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        assert re.search(
            f"{join}.*BuildRight", executed_plan(reports.top_reviewers(catalog))
        )


def test_join_top_entries_uses_skew_join_for_global_ranking(spark, skewed):
    requests_df = skewed.review.selectExpr("customer_id", "2 AS depth")
    ranked_df = spark.range(1, 50).toDF("position")
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert "(skew=true) [_page" in executed_plan(
            join_top_entries(requests_df, ranked_df, [])
        )


def test_predict_links_uses_skew_join_for_global_candidate_group(spark, skewed):
    product_df = skewed.review.selectExpr("review_id AS product_id")
    product_category_df = spark.range(9).selectExpr(
        "id AS product_id", "1L AS category_id"
    )
    catalog = Catalog.of(product=product_df, product_category=product_category_df)
    predicted_df = predict_links(
        catalog,
        spark.range(9).selectExpr("id AS src", "id + 1 AS dst"),
        product_df,
        k=1,
    )
    with temporary_settings(spark, LARGE_INPUT_SETTINGS):
        assert "(skew=true) [kind" in executed_plan(predicted_df)


def test_parser_codegen_stays_under_jit_method_size_limit(spark, folders):
    """Filter pushdown duplicates parser expressions, and the JVM does not JIT-compile methods over 8,000 bytes."""
    catalog = read_catalog(spark, folders["odd"])
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        dfs = [
            accepted_rows(parse_uploads(catalog.table("upload_line"))),
            parse_dump_lines(catalog.table("dump_line")),
        ]
        for df in dfs:
            code = spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "codegen"
            )
            assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
