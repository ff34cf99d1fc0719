from datetime import date

import pytest

from shelfwise.operators import constraints
from shelfwise.plans import quality
from shelfwise.schemas import REVIEW
from tests.support import create_df, rows, write_tables

DAY = date(2020, 1, 1)


def test_audit_reports_all_constraint_violations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        product=[(1, "A"), (1, "B"), (2, "B"), (3, "C" * 21), (4, None)],
        review=[
            (1, 1, DAY, "C", None),
            (1, 9, DAY, "C", 6),
            (2, 9, None, "C" * 256, 0),
        ],
        category=[(1, "Books"), (2, None)],
        category_parent=[(1, 1), (2, 7)],
        product_category=[(1, 1), (1, 1), (1, 2)],
        product_similar=[(1, "B"), (1, "b")],
    )
    assert rows(quality.audit_catalog(spark, data_dir)) == [
        ("foreign_key", "category_parent.parent_id", 1),
        ("foreign_key", "product_similar.similar_asin", 1),
        ("foreign_key", "review.product_id", 2),
        ("row_rule", "category.category_name_missing", 1),
        ("row_rule", "category_parent.own_parent", 1),
        ("row_rule", "product.asin_missing", 1),
        ("row_rule", "product.asin_too_long", 1),
        ("row_rule", "review.customer_too_long", 1),
        ("row_rule", "review.rating_range", 2),
        ("row_rule", "review.review_date_missing", 1),
        ("unique_key", "product.asin", 2),
        ("unique_key", "product.product_id", 2),
        ("unique_key", "product_category.product_id+category_id", 2),
        ("unique_key", "review.review_id", 2),
    ]


def test_null_foreign_key_is_not_a_violation(spark):
    child_df = create_df(
        spark,
        "name string, parent int",
        [("found", 1), ("orphan", 2), ("orphan", 2), ("unset", None)],
    )
    parent_df = create_df(spark, "id int", [(1,), (1,), (None,)])
    assert (
        rows(constraints.check_references(child_df, parent_df, {"parent": "id"}))
        == [("orphan", 2)] * 2
    )


def test_defaults_fill_missing_columns_and_preserve_nulls(spark):
    schema = (
        "customer_id string, votes int, review_date date, product_id int, review_id int"
    )
    conformed_df = constraints.apply_defaults(
        create_df(spark, schema, [("C", None, DAY, 7, 1)]), "review"
    )
    assert conformed_df.schema.simpleString() == REVIEW.simpleString()
    assert rows(conformed_df) == [(1, 7, DAY, "C", None, None, 0)]

    products_df = create_df(
        spark, "product_id long, asin string, active boolean", [(1, "A", None)]
    )
    assert rows(constraints.apply_defaults(products_df, "product")) == [
        (1, "A", None, None, None, None)
    ]
    assert rows(constraints.apply_defaults(products_df.drop("active"), "product")) == [
        (1, "A", None, None, None, True)
    ]


def test_missing_required_column_raises(spark):
    with pytest.raises(ValueError, match="asin"):
        constraints.apply_defaults(
            create_df(spark, "product_id long", [(1,)]), "product"
        )
