"""Sessionize each customer's review events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    make_dt_interval,
    window,
)

from shelfwise.operators.skew import splittable
from shelfwise.scratch import save


def sessionize_reviews(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Return one row per customer session. A gap longer than ``gap_minutes`` starts a new session.

    Events are pre-aggregated into time buckets of ``gap_minutes``, which cannot contain a session boundary. The window
    that detects boundaries runs over these buckets, so its size is bounded by the time range, not the event count.
    """
    bucket = window("posted_at", f"{gap_minutes} minutes").start.alias("slot")
    bucketed = events.select("customer_id", "product_id", "posted_at", bucket)
    buckets = bucketed.groupBy("customer_id", "slot").agg(
        F.min("posted_at").alias("first"), F.max("posted_at").alias("last")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_new_session = col("first") > lag("last").over(
        customer_window
    ) + _minutes_interval(gap_minutes)
    sessions = buckets.withColumn("opens", is_new_session).select(
        "customer_id",
        "slot",
        count_if("opens").over(customer_window).alias("session_no"),
    )
    return (
        bucketed.join(splittable(sessions), ["customer_id", "slot"])
        .groupBy("customer_id", "session_no")
        .agg(
            F.min("posted_at").alias("first_posted"),
            F.max("posted_at").alias("last_posted"),
            count("*").alias("review_count"),
            count_distinct("product_id").alias("product_count"),
        )
        .drop("session_no")
    )


def get_events_to_reprocess(
    new_events: DataFrame, events: DataFrame, sessions: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return existing ``events`` from ``sessions`` that ``new_events`` may extend or merge, and from later sessions."""
    affected_sessions = _filter_since_earliest_start(
        sessions,
        "last_posted",
        new_events,
        col("posted_at") - _minutes_interval(gap_minutes),
    )
    return _filter_since_earliest_start(
        events, "posted_at", affected_sessions, col("first_posted")
    )


def current_sessions(sessions: DataFrame) -> DataFrame:
    """Drop superseded session versions. Sessions only grow, so each old version is contained in a current one."""
    customer_window = Window.partitionBy("customer_id").orderBy(
        "first_posted", desc("review_count")
    )
    max_previous_end = F.max("last_posted").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_current = coalesce(col("last_posted") > max_previous_end, lit(True))
    return sessions.withColumn("stands", is_current).filter("stands").drop("stands")


def _filter_since_earliest_start(
    df: DataFrame, time_col: str, starts: DataFrame, start: Column
) -> DataFrame:
    """Keep rows at or after each customer's earliest ``start``. The global minimum lets the scan skip older files."""
    bounds = save(
        starts.groupBy("customer_id").agg(F.min(start).alias("since")),
        first=F.min("since").cast("string"),
    )
    recent = df.filter(
        col(time_col) >= lit(bounds.measures["first"]).cast("timestamp_ntz")
    )
    return splittable(
        recent.join(bounds.rows, "customer_id")
        .filter(col(time_col) >= col("since"))
        .drop("since")
    )


def _minutes_interval(minutes: int) -> Column:
    return make_dt_interval(mins=lit(minutes))
