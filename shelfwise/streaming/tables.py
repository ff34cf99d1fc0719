"""Read and compact the merge-on-read tables written by streams.

Each micro-batch appends only its changes. Tables written this way have a merge function that reduces any consecutive
appended folders to their net result. Readers merge all folders, and the stream periodically compacts adjacent ones to
limit the folder count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.measures import mean_of_rating_totals
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.records import RECORD_KEY
from shelfwise.operators.sessions import current_sessions
from shelfwise.operators.uploads import latest_products
from shelfwise.sources.store import Store
from shelfwise.streaming.keyed import KEY_HASH, cluster_by_key_hash


def _merge_review_stats(totals: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("review_count", "new_count", "rated_count", "rating_sum")
    )
    return totals.groupBy("product_id").agg(
        mean_of_rating_totals().alias("avg_rating"), *sums
    )


def _merge_reviewer_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("product_group", "customer_id").agg(
        F.sum("review_count").alias("review_count")
    )


def _merge_daily_ratings(days: DataFrame) -> DataFrame:
    return last_per_key(days, ["product_id", "review_date"], ["batch_id"])


def _merge_crawled_products(sightings: DataFrame) -> DataFrame:
    return last_per_key(sightings, ["asin"], RECORD_KEY, seen_count=F.sum("seen_count"))


MERGE_FUNCTIONS = {
    "review_stats": _merge_review_stats,
    "reviewer_counts": _merge_reviewer_counts,
    "daily_rating": _merge_daily_ratings,
    "session": current_sessions,
    "crawled_product": _merge_crawled_products,
    "uploaded_product": latest_products,
}

# Clustering key for each table in which micro-batches look up existing rows.
_LOOKUP_KEYS = {"reviewer_counts": "customer_id", "uploaded_product": "product_id"}


def read_stream_table(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Return the current snapshot of a stream's output table in ``target``. The stream may still be running."""
    return _merge_rows(table, Store(spark, target).read(table))


def compact_latest_folders(store: Store, table: str, count: int) -> None:
    """Compact the table's latest ``count`` folders into one, preserving its clustering."""

    def compact(df: DataFrame) -> DataFrame:
        return (
            cluster_by_key_hash(_merge_rows(table, df), _LOOKUP_KEYS[table])
            if table in _LOOKUP_KEYS
            else _merge_rows(table, df)
        )

    store.rewrite_last(table, count, compact)


def _merge_rows(table: str, df: DataFrame) -> DataFrame:
    return MERGE_FUNCTIONS[table](df.drop(KEY_HASH)) if table in MERGE_FUNCTIONS else df
