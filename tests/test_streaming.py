"""Streaming results are independent of arrival order, batch size and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.definitions import resolve_dependencies, load_definition
from shelfwise.operators.constraints import check_unique
from shelfwise.plans import updates
from shelfwise.schemas import REVIEW_FEED
from shelfwise.sources.catalog import read_table
from shelfwise.sources.store import Store
from shelfwise.streaming import deliveries, reviews
from shelfwise.streaming.runner import Pace
from tests.odd_data import generate_edge_case_tables
from tests.small_dump import RECORDS
from tests.support import (
    arrow_table,
    assert_matches_sql,
    rows,
    count_rows_read,
    run_sql,
    stop_before_commit,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1, merge_after=2)
FEED_JOBS = [
    reviews.stream_review_ingest,
    reviews.stream_review_stats,
    reviews.stream_daily_rating,
    reviews.stream_top_reviewers,
    reviews.stream_trending_products,
    reviews.stream_reviewer_sessions,
]


class Feed:
    """A test data folder whose review feed is delivered as three Parquet files."""

    def __init__(self, folder: Path):
        tables = generate_edge_case_tables(seed=1)
        self.events = tables.pop("review_feed")
        self.inbox = folder / "review_feed.parquet"
        self.inbox.mkdir(parents=True)
        self.folder = write_tables(folder, **tables)

    def deliver(self, *parts: int) -> None:
        for part in parts:
            pq.write_table(
                arrow_table(REVIEW_FEED, self.events[part::3]), self.inbox / "_arriving"
            )
            (self.inbox / "_arriving").rename(self.inbox / f"{part}.parquet")


def remove_last_checkpoint_commit(target: Path) -> None:
    """Simulate a crash after the table commit but before Spark records the batch in the checkpoint."""
    last_commit = max(target.glob("_streams/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", FEED_JOBS, ids=lambda job: job.__name__)
def test_feed_jobs_recover_from_failures_before_and_after_commit(
    spark, folders, tmp_path, job
):
    feed = Feed(tmp_path / "data")
    target = tmp_path / "target"
    feed.deliver(2, 0)
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_before_commit(
        after_commits=1
    ):
        job(spark, feed.folder, str(target), ONE_FILE_PER_BATCH)
    job(spark, feed.folder, str(target), ONE_FILE_PER_BATCH)
    remove_last_checkpoint_commit(target)
    feed.deliver(1)
    assert_matches_sql(
        job(spark, feed.folder, str(target), ONE_FILE_PER_BATCH),
        folders["odd"],
        load_definition(job.__name__),
    )


def test_reviews_can_be_streamed_into_source_catalog(spark, folders, tmp_path):
    feed = Feed(tmp_path)
    existing_rows = rows(read_table(spark, feed.folder, "review"))
    assert reviews.stream_review_ingest(
        spark, feed.folder, feed.folder, ONE_FILE_PER_BATCH
    ).isEmpty()
    feed.deliver(0, 1, 2)
    reviews.stream_review_ingest(spark, feed.folder, feed.folder, ONE_FILE_PER_BATCH)

    review_df = read_table(spark, feed.folder, "review")
    ingested_sql = resolve_dependencies(
        "-- uses: valid_events\nSELECT * FROM valid_events SEMI JOIN product USING (product_id)"
    )
    assert rows(review_df)[: len(existing_rows)] == existing_rows
    assert review_df.count() == len(existing_rows) + len(
        run_sql(folders["odd"], ingested_sql)[1]
    )
    assert check_unique(review_df, ["review_id"]).isEmpty()

    stats_df = reviews.stream_review_stats(spark, feed.folder, feed.folder)
    assert_matches_sql(stats_df, folders["odd"], load_definition("stream_review_stats"))
    assert (
        updates.dedupe_reviews(spark, feed.folder, feed.folder).count()
        < review_df.count()
    )
    outcomes_df = reviews.stream_review_ingest(spark, feed.folder, feed.folder)
    assert_matches_sql(
        outcomes_df, folders["odd"], load_definition("stream_review_ingest")
    )


@pytest.mark.parametrize(
    "job",
    [
        reviews.stream_review_ingest,
        reviews.stream_top_reviewers,
        deliveries.stream_top_sellers,
    ],
)
def test_small_batch_avoids_full_scan_of_product_table(spark, tmp_path, job):
    num_products = 100_000
    noon = datetime(2025, 1, 1, 12)
    feed_dir = tmp_path / "data" / "review_feed.parquet"
    inbox = tmp_path / "inbox"
    feed_dir.mkdir(parents=True)
    inbox.mkdir()
    folder = write_tables(
        tmp_path / "data",
        product=[(n, f"A{n}", None, "Book", n) for n in range(num_products)],
    )
    sources = [folder, str(inbox)] if job is deliveries.stream_top_sellers else [folder]
    for batch, ids in enumerate([range(1_000, 50_000), (0, 7, 60_000)]):
        pq.write_table(
            arrow_table(REVIEW_FEED, [(n, noon, noon, n, f"C{n}") for n in ids]),
            feed_dir / f"{batch}.parquet",
        )
        (inbox / f"{batch}.csv").write_text(
            "\n".join(["header", *(f"{n},A{n},,Book,{n + num_products}" for n in ids)])
        )
        rows_read = count_rows_read(
            spark, lambda: job(spark, *sources, str(tmp_path / "target"))
        )
    assert 0 < rows_read < num_products / 5


def test_late_event_merges_two_sessions(spark, tmp_path):
    feed = Feed(tmp_path / "data")
    target = str(tmp_path / "target")
    noon = datetime(2025, 1, 1, 12)

    def ingest_and_get_sessions(*minute_offsets: int) -> list[tuple]:
        events = [
            (n, noon, noon + timedelta(minutes=n), n // 60, "C1")
            for n in minute_offsets
        ]
        pq.write_table(
            arrow_table(REVIEW_FEED, events),
            feed.inbox / f"{minute_offsets[0]}.parquet",
        )
        sessions = rows(reviews.stream_reviewer_sessions(spark, feed.folder, target))
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", *counts)
            for _, start, end, *counts in sessions
        ]

    single_event_sessions = [
        (event_time, event_time, 1, 1)
        for event_time in ("11:29", "12:00", "13:00", "13:31")
    ]
    assert ingest_and_get_sessions(-31, 0, 60, 91) == single_event_sessions
    assert ingest_and_get_sessions(30, 60) == [
        single_event_sessions[0],
        ("12:00", "13:00", 3, 2),
        single_event_sessions[3],
    ]


def test_stream_with_trigger_interval_runs_until_stopped(spark, folders, tmp_path):
    feed = Feed(tmp_path / "data")
    target = str(tmp_path / "target")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            reviews.stream_daily_rating,
            spark,
            feed.folder,
            target,
            Pace(every="1 second"),
        )
        try:
            for part in range(3):
                feed.deliver(part)
                deadline = time.monotonic() + 120
                while Store(spark, target).progress.get("daily_rating") != part:
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.2)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_matches_sql(
            future.result(), folders["odd"], load_definition("stream_daily_rating")
        )


def test_highest_numbered_dump_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path
):
    inbox = tmp_path / "inbox"
    target = tmp_path / "target"
    inbox.mkdir()
    newer_dump = (
        RECORDS.replace("Six Strings", "Seven Strings")
        .replace("Id:   3", "Id:   33")
        .replace("Id:   4", "Id: x")
    )
    (inbox / "crawl-10.txt").write_text(newer_dump, "utf-8")
    deliveries.stream_dump_ingest(spark, str(inbox), str(target), ONE_FILE_PER_BATCH)
    remove_last_checkpoint_commit(target)
    (inbox / "crawl-9.txt").write_text(RECORDS * 2, "utf-8")
    products_df = deliveries.stream_dump_ingest(
        spark, str(inbox), str(target), ONE_FILE_PER_BATCH
    )
    assert rows(products_df.select("product_id", "review_count", "seen_count")) == [
        (0, 0, 3),
        (1, 9, 3),
        (2, 1, 3),
        (4, 0, 2),
        (33, 1, 3),
    ]
    assert rows(products_df.filter("product_id = 33").select("title")) == [
        ("Seven Strings",)
    ]
    store = Store(spark, str(target))
    assert rows(store.read("malformed_record").select("file_no", "asin", "faults")) == [
        (10, "0000000004", "bad_id")
    ]
    assert [
        row[-1] for row in rows(store.read("malformed_record_line"))
    ] == newer_dump.splitlines()[-8:]
    assert len(store.folders("crawled_product")) == 1


@pytest.mark.parametrize("reserve", [0, 2, deliveries.RESERVE])
def test_leaderboard_refills_when_product_drops_out(
    spark, tmp_path, monkeypatch, reserve
):
    monkeypatch.setattr(deliveries, "RESERVE", reserve)
    folder = write_tables(
        tmp_path / "data", product=[(n, f"A{n}", None, "Book", n) for n in range(1, 6)]
    )
    inbox = tmp_path / "inbox"
    header = "product_id,asin,title,product_group,sales_rank"
    inbox.mkdir()

    def refresh_leaderboard() -> list[tuple]:
        top_df = deliveries.stream_top_sellers(
            spark, folder, str(inbox), str(tmp_path / "target"), ONE_FILE_PER_BATCH, k=2
        )
        return rows(top_df.select("product_group", "place", "product_id"))

    assert refresh_leaderboard() == [("Book", 1, 1), ("Book", 2, 2)]
    (inbox / "upload-2.csv").write_text(f"{header}\n1,A1,,Book,\n2,A2,,,2\n")
    assert refresh_leaderboard() == [("Book", 1, 3), ("Book", 2, 4), (None, 1, 2)]
    (inbox / "upload-1.csv").write_text(f"{header}\n1,A1,,Book,-1\n9,A9,,Book,0\n")
    assert refresh_leaderboard() == [("Book", 1, 9), ("Book", 2, 3), (None, 1, 2)]


@pytest.mark.parametrize(
    ("names", "complaint"),
    [
        (["crawl.txt"], "Expected a numbered delivery"),
        (["a-7.txt", "b-7.txt"], "Another delivery has the number"),
    ],
)
def test_stream_fails_on_missing_or_duplicate_file_number(
    spark, tmp_path, names, complaint
):
    for name in names:
        (tmp_path / name).write_text(RECORDS, "utf-8")
    with pytest.raises(StreamingQueryException, match=complaint):
        deliveries.stream_dump_ingest(spark, str(tmp_path))
