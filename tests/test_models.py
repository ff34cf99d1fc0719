"""Test that models beat their baselines on held-out data, avoid data leakage, and handle edge-case rows."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice
from math import dist
from random import Random
from statistics import fmean, mean

import pytest

from shelfwise.definitions import load_definition
from shelfwise.models.titles import fit_group_classifier
from shelfwise.plans import predictions
from shelfwise.plans.predictions import TRAINING_CUTOFF
from tests.odd_data import generate_edge_case_tables
from tests.support import assert_same_rows, rows, run_sql, write_tables

TRAINING_FILTER = f"review_date < DATE '{TRAINING_CUTOFF}'"
REGRESSIONS = [
    (predictions.predict_ratings, "rating", "rating IS NOT NULL", (1, 5)),
    (
        predictions.predict_helpfulness,
        "helpful / votes",
        "votes > 0 AND helpful BETWEEN 0 AND votes",
        (0, 1),
    ),
]


def select(folder: str, query: str) -> list[tuple]:
    return run_sql(folder, query)[1]


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def get_customer_histories(folder: str) -> dict[str, list[int]]:
    from_sql = f"FROM review SEMI JOIN product USING (product_id) WHERE {TRAINING_FILTER} AND customer_id <> 'GUEST'"
    return group_by_key(
        select(folder, f"SELECT DISTINCT customer_id, product_id {from_sql}")
    )


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Write the edge-case tables with altered helpful votes and extra reviews on or after the training cutoff."""
    tables = generate_edge_case_tables(seed=1)
    tables["review"] = [
        (
            row
            if row[2] < TRAINING_CUTOFF or not row[5] or row[6] is None
            else (*row[:6], row[5] - row[6])
        )
        for row in tables["review"]
    ] + [(10**6 + n, 5, TRAINING_CUTOFF, f"C{n}", 1, 9, 9) for n in range(20)]
    return write_tables(tmp_path_factory.mktemp("future"), **tables)


@pytest.fixture(scope="module")
def other_links(tmp_path_factory):
    """Write the edge-case tables with different outgoing links for the held-out products."""
    tables = generate_edge_case_tables(seed=1)
    tables["product_similar"] = [
        link for link in tables["product_similar"] if link[0] % 10
    ] + [(10, "0000000005")]
    return write_tables(tmp_path_factory.mktemp("links"), **tables)


@pytest.mark.parametrize(("job", "target", "usable", "bounds"), REGRESSIONS)
def test_regressions_beat_mean_baseline(spark, folders, job, target, usable, bounds):
    _, actual, predicted = zip(*rows(job(spark, folders["sample"])))
    [(baseline,)] = select(
        folders["sample"],
        f"SELECT avg({target}) FROM review WHERE {TRAINING_FILTER} AND {usable}",
    )
    assert dist(actual, predicted) < 0.95 * dist(actual, [baseline] * len(actual))
    assert bounds[0] <= min(predicted) and max(predicted) <= bounds[1]


@pytest.mark.parametrize(("job", "target", "usable", "bounds"), REGRESSIONS)
def test_regressions_handle_edge_cases_without_leakage(
    spark, folders, other_future, job, target, usable, bounds
):
    result = rows(job(spark, folders["odd"]))
    expected = select(
        folders["odd"],
        f"SELECT review_id, {target} FROM review WHERE NOT {TRAINING_FILTER} AND {usable}",
    )
    assert_same_rows((row[:2] for row in result), expected)
    assert all(bounds[0] <= row[2] <= bounds[1] for row in result)
    assert_same_rows(
        (row[::2] for row in rows(job(spark, other_future))[: len(result)]),
        (row[::2] for row in result),
    )


def test_group_classifier_beats_majority_class_baseline(spark, folders):
    labeled = [
        row
        for row in rows(predictions.classify_product_group(spark, folders["sample"]))
        if row[1] is not None
    ]
    baseline_accuracy = Counter(row[1] for row in labeled).most_common(1)[0][1] / len(
        labeled
    )
    assert (
        mean(actual == predicted for _, actual, predicted in labeled)
        > baseline_accuracy + 0.15
    )


def test_identical_titles_get_the_same_known_group(spark, folders):
    products = select(
        folders["odd"],
        "SELECT product_id, title, product_group FROM product WHERE title IS NOT NULL",
    )
    held_out = {
        product_id: title
        for product_id, title, group in products
        if group is None or product_id % 5 == 0
    }
    predicted = {
        row[0]: row[2]
        for row in rows(predictions.classify_product_group(spark, folders["odd"]))
    }
    assert predicted.keys() == held_out.keys()
    assert set(predicted.values()) <= {
        group for product_id, _, group in products if product_id not in held_out
    }
    by_title = group_by_key(
        (title, predicted[product_id]) for product_id, title in held_out.items()
    )
    assert all(len(set(groups)) == 1 for groups in by_title.values())


def test_group_classifier_rejects_too_many_classes(spark):
    with pytest.raises(ValueError, match="600 product groups are too many"):
        fit_group_classifier(
            spark.range(600).selectExpr(
                "'Atlas' AS title", "string(id) AS product_group"
            )
        )


def test_recommendations_beat_popularity_baseline(spark, folders):
    folder = folders["sample"]
    seen = get_customer_histories(folder)
    active = {
        row[0] for row in select(folder, "SELECT product_id FROM product WHERE active")
    }
    popularity = Counter(product for products in seen.values() for product in products)
    popular = sorted(active, key=lambda product: (-popularity[product], product))
    baseline = {
        (customer, product)
        for customer, products in seen.items()
        for product in islice(
            (product for product in popular if product not in products), 10
        )
    }
    held_out = set(
        select(
            folder,
            f"SELECT customer_id, product_id FROM review WHERE NOT {TRAINING_FILTER}",
        )
    )
    recommended = {
        row[::2] for row in rows(predictions.recommend_products(spark, folder))
    }
    assert len(recommended) == 10 * len(seen)
    assert len(recommended & held_out) > 1.5 * len(baseline & held_out)


def test_recommendations_are_top_k_of_all_unseen_active_products(
    spark, folders, other_future
):
    active = {
        row[0]
        for row in select(folders["odd"], "SELECT product_id FROM product WHERE active")
    }
    ranking = rows(predictions.recommend_products(spark, folders["odd"], k=100))
    actual = {
        customer: sorted(products)
        for customer, products in group_by_key(row[::2] for row in ranking).items()
    }
    assert actual == {
        customer: sorted(active - set(seen))
        for customer, seen in get_customer_histories(folders["odd"]).items()
    }
    assert rows(predictions.recommend_products(spark, other_future, k=3)) == [
        row for row in ranking if row[1] <= 3
    ]


def test_predicted_links_beat_in_degree_baseline(spark, folders):
    links = select(folders["sample"], load_definition("links"))
    held_out = {link for link in links if link[0] % 10 == 0}
    top_targets = dict(
        Counter(link[1] for link in links if link not in held_out).most_common(5)
    )
    predicted = {
        row[::2]
        for row in rows(predictions.predict_similar_links(spark, folders["sample"]))
    }
    assert len(predicted & held_out) > 5 * sum(
        target in top_targets for _, target in held_out
    )


def test_predicted_links_are_top_k_of_all_other_products(spark, folders, other_links):
    ids = {row[0] for row in select(folders["odd"], "SELECT product_id FROM product")}
    ranking = rows(predictions.predict_similar_links(spark, folders["odd"], k=100))
    actual = {
        product: sorted(targets)
        for product, targets in group_by_key(row[::2] for row in ranking).items()
    }
    assert actual == {
        product: sorted(ids - {product}) for product in ids if product % 10 == 0
    }
    assert rows(predictions.predict_similar_links(spark, other_links)) == [
        row for row in ranking if row[1] <= 5
    ]


def test_fills_links_only_for_active_products_without_links(spark, folders):
    with_links = {
        row[0]
        for row in select(folders["odd"], "SELECT product_id FROM product_similar")
    }
    active = {
        row[0]
        for row in select(folders["odd"], "SELECT product_id FROM product WHERE active")
    }
    filled = rows(predictions.fill_missing_similar(spark, folders["odd"]))
    assert Counter(row[0] for row in filled) == dict.fromkeys(active - with_links, 5)


def test_injected_manipulators_get_the_highest_scores(spark, tmp_path):
    # Synthetic data: legitimate customers, a ring posting coordinated five-star reviews, and a one-day review burst.
    rng = Random(4)
    days = [date(2020, 1, 1) + timedelta(days=n) for n in range(900)]
    reviews = [
        (
            product,
            rng.choice(days),
            f"C{n}",
            None if n % 50 == 0 else 2 + product % 3 + rng.randint(-1, 1),
        )
        for n in range(400)
        for product in rng.sample(range(155), rng.randint(1, 9))
    ]
    reviews += [
        (product, days[9 * product], f"RING{n}", 5)
        for n in range(4)
        for product in range(6)
    ]
    reviews += [
        (product, days[5], name, 1)
        for name in ("SPREE", "GUEST")
        for product in range(20, 40)
    ]
    reviews += reviews[:30] * 3
    products = [(n, str(n)) for n in range(150)]
    folder = write_tables(
        tmp_path,
        product=products,
        review=[(n, *review) for n, review in enumerate(reviews)],
    )
    scores = sorted(
        rows(predictions.score_suspicious_reviewers(spark, folder)),
        key=lambda row: -row[2],
    )
    expected = {f"RING{n}": "moves_in_crowds" for n in range(4)} | {
        "SPREE": "many_in_a_day"
    }
    assert {row[0]: row[3] for row in scores[:5]} == expected
    assert {row[0] for row in scores} == {
        review[2] for review in reviews if review[0] < 150
    } - {"GUEST"}


def test_held_out_manipulators_rank_above_legitimate_customers(spark, folders):
    scores = dict(
        rows(
            predictions.predict_manipulators(spark, folders["large"])
            .filter("held_out")
            .drop("held_out")
        )
    )
    labels = select(
        folders["large"], "SELECT is_manipulator, customer_id FROM customer_label"
    )
    by_label = group_by_key(
        (label, scores[customer]) for label, customer in labels if customer in scores
    )
    assert (
        fmean(
            pos_score > neg_score
            for pos_score in by_label[True]
            for neg_score in by_label[False]
        )
        > 0.7
    )


@pytest.mark.parametrize(
    "job",
    [
        predictions.predict_ratings,
        predictions.predict_helpfulness,
        predictions.recommend_products,
        predictions.classify_product_group,
        predictions.predict_similar_links,
        predictions.score_suspicious_reviewers,
        predictions.predict_manipulators,
    ],
)
def test_models_accept_empty_tables(spark, folders, job):
    assert rows(job(spark, folders["empty"])) == []
