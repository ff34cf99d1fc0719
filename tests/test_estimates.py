"""Check that approximate aggregations match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from shelfwise.plans import reviews
from tests.support import rows, run_sql

pytestmark = pytest.mark.parametrize("kind", ["large", "odd", "empty"])


def known_reviews(data_dir: str, columns: str) -> list[tuple]:
    return run_sql(
        data_dir,
        f"SELECT product_group, {columns} FROM review JOIN product USING (product_id)",
    )[1]


def assert_close_counts(estimated: dict, exact: dict) -> None:
    """Compare two ``key -> (review count, customer count)`` mappings: reviews exactly, customers within tolerance."""
    assert {key: counts[0] for key, counts in estimated.items()} == {
        key: counts[0] for key, counts in exact.items()
    }
    errors = [
        (abs(estimated[key][1] - customer_count), customer_count)
        for key, (_, customer_count) in exact.items()
    ]
    assert all(
        error <= max(0.05 * customer_count, 2) for error, customer_count in errors
    )


def test_approx_distinct_reviewers_per_category(spark, folders, kind):
    query = """
        SELECT category_id, count(*), count(DISTINCT customer_id)
        FROM review JOIN product_category USING (product_id) GROUP BY category_id
    """
    estimated = rows(reviews.approx_category_reviewers(spark, folders[kind]))
    assert_close_counts(
        *(
            {row[0]: row[1:] for row in result}
            for result in (estimated, run_sql(folders[kind], query)[1])
        )
    )


def test_approx_distinct_reviewers_over_trailing_year(spark, folders, kind):
    monthly_customers = defaultdict(list)
    for group, day, customer_id in known_reviews(
        folders[kind], "review_date, customer_id"
    ):
        monthly_customers[group, 12 * day.year + day.month].append(customer_id)
    exact = {
        (group, month): (
            len(customers),
            len(
                set().union(
                    *(monthly_customers.get((group, month - n), ()) for n in range(12))
                )
            ),
        )
        for (group, month), customers in monthly_customers.items()
    }
    estimated = rows(reviews.approx_active_reviewers(spark, folders[kind]))
    assert_close_counts(
        {
            (group, 12 * day.year + day.month): counts
            for group, day, *counts in estimated
        },
        exact,
    )


def test_approx_percentiles(spark, folders, kind):
    values = defaultdict(list)
    for group, rank in run_sql(
        folders[kind],
        "SELECT product_group, sales_rank FROM product WHERE sales_rank > 0",
    )[1]:
        values[group, "sales_rank"].append(rank)
    for group, *metric_values in known_reviews(
        folders[kind], "votes, helpful / nullif(votes, 0)"
    ):
        for metric, value in zip(("votes", "helpful_ratio"), metric_values):
            if value is not None:
                values[group, metric].append(value)
    values = {key: sorted(observations) for key, observations in values.items()}

    estimated = rows(reviews.approx_group_quantiles(spark, folders[kind]))
    assert Counter(row[:2] for row in estimated) == dict.fromkeys(values, 5)
    for group, metric, percentile, count, value in estimated:
        lower_rank = bisect_left(values[group, metric], value)
        upper_rank = bisect_right(values[group, metric], value)
        assert count == len(values[group, metric]) and lower_rank < upper_rank
        assert (
            100 * lower_rank / count <= percentile + 0.5
            and 100 * upper_rank / count >= percentile - 0.5
        )


def test_approx_heavy_reviewers(spark, folders, kind):
    exact = Counter(known_reviews(folders[kind], "customer_id"))
    group_totals = Counter(group for group, _ in exact.elements())
    heavy_hitters = {
        row[:2]: row[2:]
        for row in rows(reviews.approx_heavy_reviewers(spark, folders[kind]))
    }
    assert {
        key for key, count in exact.items() if count > 0.001 * group_totals[key[0]]
    } <= heavy_hitters.keys()
    for key, (total, estimate) in heavy_hitters.items():
        assert total == group_totals[key[0]]
        assert (
            exact[key] >= 0.00075 * total
            and 0 <= estimate - exact[key] <= 0.00025 * total
        )
