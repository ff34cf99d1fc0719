"""Streaming jobs for the review feed: the Parquet files that arrive in the ``review_feed`` table of ``data_dir``.

Each job counts an event exactly once, however late it or its duplicates arrive, maintains its tables in ``target`` and
returns the current result. Rerunning a job with the same ``target`` resumes where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    make_dt_interval,
    to_date,
    when,
    window,
)

from shelfwise.functions.measures import is_identified_customer, rating_totals
from shelfwise.operators.constraints import (
    feed_rules,
    satisfies_rules,
    violated_rule_names,
)
from shelfwise.operators.leaderboards import most_active_per_group
from shelfwise.operators.merging import next_review_id
from shelfwise.operators.numbering import assign_ids
from shelfwise.operators.ranking import last_per_key, top_per_group
from shelfwise.operators.reports import reviews_per_customer_and_group
from shelfwise.operators.sessions import get_events_to_reprocess, sessionize_reviews
from shelfwise.schemas import REVIEW, REVIEW_FEED
from shelfwise.scratch import materialize
from shelfwise.sources.catalog import (
    Catalog,
    apply_write_layout,
    open_target,
    read_table,
    table_path,
)
from shelfwise.sources.store import Store
from shelfwise.streaming.keyed import (
    cluster_by_key_hash,
    lookup_event_products,
    filter_by_batch_keys,
)
from shelfwise.streaming.runner import Pace, run_stream
from shelfwise.streaming.tables import MERGE_FUNCTIONS, read_stream_table

_REVIEW_VALUE_COLUMNS = [name for name in REVIEW.names if name != "review_id"]


def stream_review_ingest(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append valid events for known products to ``review``, quarantine the rest, and return each event's outcome.

    New reviews are assigned unused ids. ``loaded_event`` maps events to reviews and preserves the event's values even
    if the review is later updated or deleted. If ``target`` is a catalogue, events are checked against its products.
    """

    def write_batch(store: Store, events: DataFrame, batch_id: int) -> None:
        known_products = lookup_event_products(events, store, data_dir).select(
            "product_id", lit(True).alias("known")
        )
        rules = feed_rules()
        outcome = (
            when(~satisfies_rules(rules), "invalid")
            .when(col("known"), "loaded")
            .otherwise("unknown_product")
        )
        classified = materialize(
            events.join(known_products, "product_id", "left")
            .withColumns(
                {
                    "review_date": to_date("posted_at"),
                    "outcome": outcome,
                    "violations": violated_rule_names(rules),
                }
            )
            .drop("known")
        )
        first_id = _next_review_id(store)
        loaded = assign_ids(
            classified.filter(col("outcome") == "loaded"),
            ["event_id"],
            "review_id",
            first_id,
        )
        tables = apply_write_layout({"review": loaded.select(*REVIEW.names)}) | {
            "loaded_event": loaded.select("event_id", *REVIEW.names),
            "rejected_event": classified.filter(col("outcome") != "loaded"),
        }
        store.write(append=tables)
        store.progress["unused_review_id"] = [
            store.version + 1,
            first_id + loaded.count(),
        ]

    store = Store(
        spark,
        run_stream(
            _deduplicate_events(_read_review_feed(spark, data_dir, pace)),
            target,
            "review_ingest",
            write_batch,
            pace,
        ),
    )
    loaded = store.read("loaded_event").withColumn("outcome", lit("loaded"))
    columns = ["event_id", "outcome", *_REVIEW_VALUE_COLUMNS]
    return loaded.select(*columns).unionByName(
        store.read("rejected_event").select(*columns)
    )


def stream_review_stats(
    spark: SparkSession, data_dir: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each product's average rating and review count, starting from the stored reviews.

    ``review_stats`` is seeded once from the stored table, then each batch appends its partial aggregates, so cost
    scales with batch size. Reviews that ``stream_review_ingest`` loaded from this feed are counted once, as events.
    """

    def aggregate_stats(reviews: DataFrame, is_new: bool) -> dict[str, DataFrame]:
        totals = reviews.groupBy("product_id").agg(
            *rating_totals(), count_if(lit(is_new)).alias("new_count")
        )
        return {"review_stats": MERGE_FUNCTIONS["review_stats"](totals)}

    def write_batch(store: Store, events: DataFrame, batch_id: int) -> None:
        store.write(append=aggregate_stats(events, is_new=True))

    store = open_target(spark, target)
    if "review_stats" not in store:
        store.write(
            replace=aggregate_stats(
                _read_non_feed_reviews(spark, data_dir), is_new=False
            )
        )
        store.commit()
    events = _read_valid_events(spark, data_dir, pace).select("product_id", "rating")
    root = run_stream(events, store.root, "review_stats", write_batch, pace)
    return read_stream_table(spark, root, "review_stats").drop(
        "rated_count", "rating_sum"
    )


def stream_daily_rating(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    late_hours: int = 24,
) -> DataFrame:
    """Maintain each product's daily average rating. Events more than ``late_hours`` late are counted separately."""
    is_late = col("arrived_at") > col("posted_at") + make_dt_interval(
        hours=lit(late_hours)
    )
    daily_ratings = (
        _read_valid_events(spark, data_dir, pace)
        .groupBy("product_id", to_date("posted_at").alias("review_date"))
        .agg(
            count_if(~is_late).alias("review_count"),
            count_if(is_late).alias("late_count"),
            avg(when(~is_late, col("rating"))).alias("avg_rating"),
        )
    )

    def write_batch(store: Store, updates: DataFrame, batch_id: int) -> None:
        store.write(
            append={
                "daily_rating": updates.withColumn(
                    "batch_id", lit(batch_id).cast("long")
                )
            }
        )

    root = run_stream(
        daily_ratings, target, "daily_rating", write_batch, pace, "update"
    )
    return read_stream_table(spark, root, "daily_rating").drop("batch_id")


def stream_top_reviewers(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    k: int = 10,
) -> DataFrame:
    """Maintain a leaderboard of the ``k`` customers with the most new reviews in each product group.

    Events are joined to products per micro-batch, where a skewed join key can be split across tasks, unlike in a
    streaming join. ``reviewer_counts`` stores per-batch counts, which are summed for the current batch's customers.
    """

    def write_batch(store: Store, events: DataFrame, batch_id: int) -> None:
        batch_catalog = Catalog.of(
            review=events, product=lookup_event_products(events, store, data_dir)
        )
        store.write(
            append={
                "reviewer_counts": cluster_by_key_hash(
                    reviews_per_customer_and_group(batch_catalog), "customer_id"
                )
            }
        )
        updates = MERGE_FUNCTIONS["reviewer_counts"](
            filter_by_batch_keys(store.read("reviewer_counts"), events, "customer_id")
        )
        candidates = _get_leaderboard_candidates(
            store, "top_reviewers", updates, ["product_group", "customer_id"]
        )
        store.write(replace={"top_reviewers": most_active_per_group(candidates, k)})

    events = _read_valid_events(spark, data_dir, pace).select(
        "product_id", "customer_id"
    )
    return read_stream_table(
        spark,
        run_stream(events, target, "top_reviewers", write_batch, pace),
        "top_reviewers",
    )


def stream_trending_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    k: int = 10,
    days: int = 7,
) -> DataFrame:
    """Maintain the ``k`` most reviewed products per sliding window of ``days`` days. A window starts every midnight."""
    counts = (
        _read_valid_events(spark, data_dir, pace)
        .groupBy(window("posted_at", f"{days} days", "1 day"), "product_id")
        .agg(count("*").alias("review_count"), avg("rating").alias("avg_rating"))
        .select(
            to_date("window.start").alias("window_start"),
            "product_id",
            "review_count",
            "avg_rating",
        )
    )

    def write_batch(store: Store, updates: DataFrame, batch_id: int) -> None:
        candidates = _get_leaderboard_candidates(
            store, "trending_products", updates, ["window_start", "product_id"]
        )
        leaderboard = top_per_group(
            candidates, ["window_start"], [desc("review_count"), "product_id"], k
        )
        store.write(
            replace={
                "trending_products": leaderboard.select(
                    "window_start", "place", *updates.columns[1:]
                )
            }
        )

    root = run_stream(counts, target, "trending_products", write_batch, pace, "update")
    return read_stream_table(spark, root, "trending_products")


def stream_reviewer_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    pace: Pace = Pace(),
    gap_minutes: int = 30,
) -> DataFrame:
    """Maintain a table of customer sessions: consecutive reviews with no gap longer than ``gap_minutes``.

    A late event can merge two sessions, so each batch recomputes the sessions its events may affect.
    """

    def write_batch(store: Store, events: DataFrame, batch_id: int) -> None:
        affected_events = events
        if "session" in store:
            prior_events = get_events_to_reprocess(
                events, store.read("session_event"), store.read("session"), gap_minutes
            )
            affected_events = events.unionByName(prior_events)
        store.write(
            append={
                "session_event": events,
                "session": sessionize_reviews(affected_events, gap_minutes),
            }
        )

    events = (
        _read_valid_events(spark, data_dir, pace)
        .filter(is_identified_customer())
        .select("customer_id", "product_id", "posted_at")
    )
    return read_stream_table(
        spark,
        run_stream(events, target, "reviewer_sessions", write_batch, pace),
        "session",
    )


def _read_review_feed(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    # The braces turn the path into a glob, so the feed can be either a single file or a folder.
    return (
        pace.reader(spark)
        .schema(REVIEW_FEED)
        .parquet(table_path(data_dir, "{review_feed}"))
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.dropDuplicates(["event_id"])


def _read_non_feed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    review = read_table(spark, data_dir, "review")
    store = Store(spark, data_dir)
    if "loaded_event" not in store:
        return review
    # review_id alone is not a safe join key, because a deleted review's id can be reused.
    join_keys = ["review_id", "product_id", "review_date", "customer_id"]
    return review.join(store.read("loaded_event"), join_keys, "left_anti")


def _read_valid_events(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    return _deduplicate_events(
        _read_review_feed(spark, data_dir, pace).filter(satisfies_rules(feed_rules()))
    )


def _next_review_id(store: Store) -> int:
    """Return the next review id, scanning for the maximum only if another job has committed since it was cached."""
    cached_version, cached_id = store.progress.get("unused_review_id", (None, None))
    if cached_version == store.version:
        return cached_id
    return next_review_id(store.read("review")) if "review" in store else 1


def _get_leaderboard_candidates(
    store: Store, table_name: str, updates: DataFrame, keys: list[str]
) -> DataFrame:
    """Merge the current leaderboard entries with ``updates``. Counts only increase, so no other rows can qualify."""
    if table_name not in store:
        return updates
    return last_per_key(
        updates.unionByName(store.read(table_name).select(*updates.columns)),
        keys,
        ["review_count"],
    )
