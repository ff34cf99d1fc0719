"""Merge incoming batches into existing tables, since Parquet has no native MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from shelfwise.functions.measures import is_identified_customer
from shelfwise.operators.numbering import assign_ids
from shelfwise.operators.prefilter import flag_keys
from shelfwise.operators.ranking import last_per_key, top_per_group
from shelfwise.operators.skew import splittable
from shelfwise.schemas import PRODUCT, REVIEW
from shelfwise.scratch import materialize

_REVIEW_KEY = ["product_id", "review_date", "customer_id"]
_REVIEW_VALUES = ["rating", "votes", "helpful"]


def insert_if_absent(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return the rows to append: the first incoming row by ``order_by`` for each key not in ``existing``.

    Existing keys are filtered to the incoming keys first, which avoids shuffling them for a small batch.
    """
    keys = list(keys)
    deduplicated = top_per_group(incoming, keys, order_by or incoming.columns, 1)
    existing_keys = existing.select(*keys).join(deduplicated, keys, "left_semi")
    return deduplicated.join(existing_keys, keys, "left_anti").select(*existing.columns)


def resolve_similar_links(
    candidates: DataFrame, product: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return links whose source and target are both in ``product``. Run this last so forward references resolve."""
    targets = product.select(*scope, col("asin").alias("similar_asin"))
    return (
        candidates.join(product, [*scope, "product_id"], "left_semi")
        .join(targets, [*scope, "similar_asin"], "left_semi")
        .select(*candidates.columns)
    )


def lookup_similar_targets(
    candidates: DataFrame, crawled: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return links whose target exists, with its ``similar_id`` and ``found_in``. Crawled products take precedence."""

    def select_targets(products: DataFrame, source: str) -> DataFrame:
        return products.select("asin", "product_id", lit(source)).toDF(
            "similar_asin", "similar_id", "found_in"
        )

    crawled_targets = select_targets(crawled, "dump")
    unmatched = candidates.join(crawled_targets, "similar_asin", "left_anti")
    return (
        candidates.join(crawled_targets, "similar_asin")
        .unionByName(
            splittable(unmatched).join(
                select_targets(existing, "catalog"), "similar_asin"
            )
        )
        .select("product_id", "similar_asin", "similar_id", "found_in")
    )


def flag_asin_conflicts(product: DataFrame, incoming: DataFrame) -> DataFrame:
    """Flag incoming products as ``refused`` if their ASIN belongs to another product id.

    An ASIN belongs to the existing product that has it or, if there is none, to the smallest incoming id that has it.
    """
    existing = product.join(incoming.select("asin").distinct(), "asin", "left_semi")
    candidate_ids = existing.select(
        "asin", col("product_id").alias("stored_id")
    ).unionByName(
        incoming.select("asin", col("product_id").alias("offered_id")),
        allowMissingColumns=True,
    )
    owner_id = (
        when(count("stored_id") == 0, F.min("offered_id")).when(
            count("stored_id") == 1, F.min("stored_id")
        )
    ).alias("owner_id")
    return incoming.join(
        splittable(candidate_ids.groupBy("asin").agg(owner_id)), "asin"
    ).select(
        *incoming.columns,
        (~col("product_id").eqNullSafe(col("owner_id"))).alias("refused")
    )


def detect_product_changes(product: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return accepted rows that change the product table, with ``outcome`` set to ``inserted`` or ``updated``."""
    values = struct(*PRODUCT.names)
    existing = product.join(accepted, "product_id", "left_semi").select(
        "product_id", values.alias("old")
    )
    return (
        accepted.join(existing, "product_id", "left")
        .filter(~values.eqNullSafe(col("old")))
        .select(
            *PRODUCT.names,
            when(col("old").isNull(), "inserted").otherwise("updated").alias("outcome")
        )
    )


def upsert(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Upsert ``incoming`` into ``existing`` by key. Existing rows are shuffled only if they might be replaced."""
    flagged = flag_keys(existing, incoming.select(key), "_touched")
    unmatched = flagged.filter("_touched").join(incoming.select(key), key, "left_anti")
    unchanged = unmatched.unionByName(flagged.filter(~col("_touched"))).drop("_touched")
    return unchanged.unionByName(incoming.select(*existing.columns))


def detect_review_changes(review: DataFrame, crawled: DataFrame) -> DataFrame:
    """Return updates for existing reviews whose values changed, and inserts for unmatched crawled reviews.

    The join key is product, date and customer. Crawled lines are deduplicated on it, keeping the last in dump order.
    """
    incoming = materialize(
        last_per_key(crawled, _REVIEW_KEY, ["file_no", "line_no"]).drop(
            "file_no", "line_no"
        )
    )
    values = struct(*_REVIEW_VALUES)
    recrawled = flag_keys(review, incoming.select("product_id"), "_recrawled").filter(
        "_recrawled"
    )
    existing = recrawled.select(
        *_REVIEW_KEY, col("review_id").alias("stored_review_id"), values.alias("old")
    )
    matches = materialize(existing.join(incoming, _REVIEW_KEY))
    updated = matches.filter(col("old") != values)
    inserted = incoming.join(
        matches.select(*_REVIEW_KEY).distinct(), _REVIEW_KEY, "left_anti"
    )
    outcome = when(col("stored_review_id").isNull(), "inserted").otherwise("updated")
    return updated.unionByName(inserted, allowMissingColumns=True).select(
        outcome.alias("outcome"), "stored_review_id", *_REVIEW_KEY, *_REVIEW_VALUES
    )


def apply_review_changes(review: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply ``detect_review_changes`` output to the review table. New reviews get ids above the current maximum."""
    updated = changes.filter(col("outcome") == "updated").withColumnRenamed(
        "stored_review_id", "review_id"
    )
    new_reviews = changes.filter(col("outcome") == "inserted")
    inserted = assign_ids(new_reviews, _REVIEW_KEY, "review_id", next_review_id(review))
    return upsert(review, updated, "review_id").unionByName(
        inserted.select(*REVIEW.names)
    )


def next_review_id(review: DataFrame) -> int:
    return (review.agg(F.max("review_id")).first()[0] or 0) + 1


def get_latest_reviews(review: DataFrame) -> DataFrame:
    """Return the latest review per customer and product with its ``replaced_count``, keeping all anonymous reviews."""
    latest = last_per_key(
        review.filter(is_identified_customer()),
        ["product_id", "customer_id"],
        ["review_date", "review_id"],
        replaced_count=count("*") - 1,
    )
    return latest.unionByName(
        review.filter(~is_identified_customer()).withColumn(
            "replaced_count", lit(0).cast("long")
        )
    )
