"""Streaming jobs that process text files as they arrive in an ``inbox`` folder.

A delivery must appear atomically, e.g. via a move, and have its number in its name (``crawl-0007.txt.gz``). Deliveries
are ordered by that number, not by arrival time. Multipart folders are accepted only when there is no limit on files
per micro-batch, since a delivery could otherwise be split across two batches.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from shelfwise.operators import uploads
from shelfwise.operators.merging import upsert
from shelfwise.operators.ranking import top_per_group
from shelfwise.operators.records import (
    RECORD_KEY,
    is_well_formed,
    get_record_lines,
    parse_dump_lines,
    parse_records,
    valid_review_count,
    materialize_parsed_lines,
)
from shelfwise.schemas import PRODUCT
from shelfwise.scratch import materialize
from shelfwise.sources.catalog import read_table
from shelfwise.sources.lines import (
    count_lines,
    extract_delivery_number,
    number_lines,
    scan_text,
)
from shelfwise.sources.store import Store
from shelfwise.streaming.keyed import (
    cluster_by_key_hash,
    table_digest,
    filter_by_batch_keys,
)
from shelfwise.streaming.runner import Pace, WriteBatch, run_stream
from shelfwise.streaming.tables import MERGE_FUNCTIONS, read_stream_table

# Number of extra products retained per group beyond the top k, to replace any that drop off the leaderboard.
RESERVE = 200

_RANK_ORDER = ["sales_rank", "asin", "product_id"]
_SELLER_COLUMNS = ["product_group", *_RANK_ORDER]


def stream_dump_ingest(
    spark: SparkSession, inbox: str, target: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the latest well-formed record per ASIN in ``crawled_product``, and quarantine malformed records."""

    def write_batch(store: Store, lines: DataFrame, batch_id: int) -> None:
        parsed = materialize_parsed_lines(parse_dump_lines(lines), ["review"])
        records = materialize(parse_records(parsed, review_count=valid_review_count()))
        valid_records = records.filter(is_well_formed()).select(
            *RECORD_KEY, *PRODUCT.names, "review_count"
        )
        latest = MERGE_FUNCTIONS["crawled_product"](
            valid_records.withColumn("seen_count", lit(1))
        )
        malformed = records.filter(~is_well_formed())
        quarantined = {
            "malformed_record": malformed,
            "malformed_record_line": get_record_lines(malformed, parsed, lines),
        }
        store.write(append={"crawled_product": latest, **quarantined})

    root = _run_line_stream(spark, inbox, target, "dump_ingest", write_batch, pace)
    return read_stream_table(spark, root, "crawled_product").drop(*RECORD_KEY)


def stream_top_sellers(
    spark: SparkSession,
    data_dir: str,
    inbox: str,
    target: str | None = None,
    pace: Pace = Pace(),
    k: int = 10,
) -> DataFrame:
    """Maintain a leaderboard of each group's top ``k`` sellers as CSV uploads override the products in ``data_dir``.

    Products can drop off the leaderboard, so ``leading_sellers`` retains ``RESERVE`` extra candidates per group, and
    each batch merges only its changed products into that list. A full re-rank is needed only when a group exhausts its
    reserve or the stored product table changes.
    """

    def write_batch(store: Store, lines: DataFrame, batch_id: int) -> None:
        parsed = uploads.parse_uploads(lines)
        latest = materialize(uploads.latest_products(uploads.accepted_rows(parsed)))
        rejected = uploads.rejected_lines(parsed)
        store.write(
            append={
                "uploaded_product": cluster_by_key_hash(latest, "product_id"),
                "rejected_upload": rejected,
            }
        )
        product = read_table(spark, data_dir, "product")
        uploaded = store.read("uploaded_product").drop("title", "active")

        candidates, digest = None, table_digest(product)
        if store.progress.get("leading_sellers") == digest:
            updates = uploads.latest_products(
                filter_by_batch_keys(uploaded, latest, "product_id")
            )
            candidates = _update_top_sellers(store.read("leading_sellers"), updates, k)
        if candidates is None:
            current = upsert(
                product.select(*_SELLER_COLUMNS),
                uploads.latest_products(uploaded),
                "product_id",
            )
            candidates = current.dropna(subset="sales_rank").withColumn(
                "has_more", lit(False)
            )
        leading_sellers = top_per_group(
            candidates, ["product_group"], _RANK_ORDER, k + RESERVE
        )
        is_truncated = col("has_more") | (col("place") == k + RESERVE)
        has_more = bool_or(is_truncated).over(Window.partitionBy("product_group"))
        store.write(
            replace={
                "leading_sellers": leading_sellers.withColumn("has_more", has_more)
            }
        )
        store.progress["leading_sellers"] = digest
        leaderboard = store.read("leading_sellers").filter(col("place") <= k)
        store.write(
            replace={
                "top_sellers": leaderboard.select(
                    "product_group", "place", "product_id", "asin", "sales_rank"
                )
            }
        )

    root = _run_line_stream(spark, inbox, target, "top_sellers", write_batch, pace)
    return read_stream_table(spark, root, "top_sellers")


def _update_top_sellers(
    leading_sellers: DataFrame, updates: DataFrame, k: int
) -> DataFrame | None:
    """Upsert ``updates`` and return the leaderboard candidates, or None if a truncated group has fewer than ``k`` left.

    In a truncated (``has_more``) group, ranks beyond the last stored entry are unknown, so those rows are dropped.
    """
    group = struct("product_group").alias("group")
    sort_key = struct(*_RANK_ORDER)
    cutoffs = (
        leading_sellers.filter("has_more")
        .groupBy(group)
        .agg(F.max(sort_key).alias("last_entry"))
    )
    candidates = materialize(
        upsert(leading_sellers.select(*_SELLER_COLUMNS), updates, "product_id")
        .dropna(subset="sales_rank")
        .select("*", group)
        .join(cutoffs, "group", "left")
        .withColumn("has_more", col("last_entry").isNotNull())
        .filter(~col("has_more") | (sort_key <= col("last_entry")))
    )
    full_groups = candidates.groupBy("group").count().filter(col("count") >= k)
    return (
        candidates.select(*_SELLER_COLUMNS, "has_more")
        if cutoffs.join(full_groups, "group", "left_anti").isEmpty()
        else None
    )


def _run_line_stream(
    spark: SparkSession,
    inbox: str,
    target: str | None,
    name: str,
    write_lines: WriteBatch,
    pace: Pace,
) -> str:
    file_no = extract_delivery_number(allow_pieces=pace.files_per_batch is None)

    def write_batch(store: Store, staged_lines: DataFrame, batch_id: int) -> None:
        write_lines(store, number_lines(staged_lines, file_no), batch_id)

    return run_stream(
        scan_text(pace.reader(spark), inbox),
        target,
        name,
        write_batch,
        pace,
        on_read=count_lines,
    )
