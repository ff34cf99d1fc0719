"""Jobs that update the catalogue in ``data_dir`` and commit the changed tables to ``target``.

Tables are read from ``target`` if they exist there, and from ``data_dir`` otherwise, so the two may be the same folder.
Each update is a single commit: an interrupted job leaves the previous tables in place and is safe to rerun.
``source`` is the path of the input files; it defaults to the ``dump_line`` or ``upload_line`` table of ``data_dir``.
Rejected records are appended to the quarantine tables with their ``source``, and existing rejects are retained.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.operators import merging, uploads
from shelfwise.operators.dump import Dump
from shelfwise.operators.records import RECORD_KEY, parse_dump_lines
from shelfwise.operators.tables import row_counts, union_all
from shelfwise.plans.extraction import read_dump
from shelfwise.plans.loading import build_quarantine_tables
from shelfwise.schemas import CATALOG_TABLES
from shelfwise.scratch import materialize, short_lived
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import (
    copy_missing_tables,
    apply_write_layout,
    open_target,
    get_new_rejects,
    read_working_catalog,
)
from shelfwise.sources.lines import read_dump_lines, read_upload_lines, source_digest
from shelfwise.sources.store import Store


@in_small_tasks
@short_lived()
def merge_dump_into_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Insert a crawl's new products and their related rows, and return each table's row counts before and after.

    A product is new if neither its id nor its ASIN exists in the catalogue. Existing rows are never modified.
    """
    store = open_target(spark, target)
    source = source or data_dir
    applied = _with_applied_input(
        store, "merge_dump_into_catalog", source_digest(spark, source, "dump_line")
    )
    copy_missing_tables(store, data_dir, CATALOG_TABLES)
    existing = read_working_catalog(store, data_dir).tables()
    lines = read_dump_lines(spark, source)
    dump = Dump.of(parse_dump_lines(lines))
    filtered_dump = _exclude_existing_products(dump, existing["product"])

    incoming = filtered_dump.tables(merging.next_review_id(existing["review"]))
    all_products = existing["product"].unionByName(incoming["product"])
    incoming["product_similar"] = merging.resolve_similar_links(
        filtered_dump.similar_candidates(), all_products
    )
    incoming["category"] = merging.insert_if_absent(
        existing["category"], incoming["category"], ["category_id"]
    )
    for name in ("category_parent", "product_category", "product_similar"):
        incoming[name] = merging.insert_if_absent(
            existing[name], incoming[name], existing[name].columns
        )
    store.write(
        append=apply_write_layout(incoming)
        | get_new_rejects(store, source, build_quarantine_tables(dump, lines))
    )
    store.commit(applied=applied)

    before = row_counts("table_name", existing).toDF("table_name", "rows_before")
    after = row_counts(
        "table_name", {name: store.read(name) for name in existing}
    ).toDF("table_name", "rows_after")
    rows_inserted = (col("rows_after") - col("rows_before")).alias("rows_inserted")
    return before.join(after, "table_name").select(
        "table_name", "rows_before", rows_inserted, "rows_after"
    )


@in_small_tasks
@short_lived()
def insert_absent_categories(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Append a crawl's categories with new ids, and return the full table with an ``inserted`` flag."""
    store = open_target(spark, target)
    copy_missing_tables(store, data_dir, ["category"])
    existing = store.read("category")
    incoming = read_dump(spark, source or data_dir, "segments").categories()
    store.write(
        append={
            "category": merging.insert_if_absent(existing, incoming, ["category_id"])
        }
    )
    store.commit()
    existing_ids = existing.select("category_id", lit(False).alias("inserted"))
    return (
        store.read("category")
        .join(existing_ids, "category_id", "left")
        .fillna({"inserted": True})
    )


@in_small_tasks
@short_lived()
def upsert_products(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert each product's latest uploaded row, and return the product table with each row's ``outcome``.

    Invalid lines go to ``rejected_line``, and rows whose ASIN conflicts with another product to ``refused_product``.
    """
    store = open_target(spark, target)
    source = source or data_dir
    applied = _with_applied_input(
        store, "upsert_products", source_digest(spark, source, "upload_line")
    )
    product = read_working_catalog(store, data_dir).product
    parsed = materialize(uploads.parse_uploads(read_upload_lines(spark, source)))
    incoming = materialize(
        merging.flag_asin_conflicts(
            product, uploads.latest_products(uploads.accepted_rows(parsed))
        )
    )
    rejects = {
        "refused_product": incoming.filter("refused")
        .drop("refused")
        .withColumn("reason", lit("asin_taken")),
        "rejected_line": uploads.rejected_lines(parsed),
    }
    detected_changes = merging.detect_product_changes(
        product, incoming.filter(~col("refused"))
    )
    store.write(
        replace={"product_change": detected_changes},
        append=get_new_rejects(store, source, rejects),
    )
    changes = store.read("product_change")
    store.write(
        replace=apply_write_layout(
            {"product": merging.upsert(product, changes, "product_id")}
        )
    )
    store.commit(applied=applied)
    outcomes = changes.select("product_id", "outcome")
    return (
        store.read("product")
        .join(outcomes, "product_id", "left")
        .fillna({"outcome": "unchanged"})
    )


@in_small_tasks
@short_lived()
def merge_recrawled_reviews(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Upsert a crawl's reviews for existing products, matched by ASIN, and return the changes."""
    store = open_target(spark, target)
    source = source or data_dir
    applied = _with_applied_input(
        store, "merge_recrawled_reviews", source_digest(spark, source, "dump_line")
    )
    catalog = read_working_catalog(store, data_dir)
    dump = read_dump(spark, source, "review")
    stored_ids = catalog.product.select("asin", col("product_id").alias("stored_id"))
    crawled_reviews = (
        dump.review_lines()
        .join(
            dump.products().join(stored_ids, "asin").select("product_id", "stored_id"),
            "product_id",
        )
        .drop("product_id")
        .withColumnRenamed("stored_id", "product_id")
    )
    store.write(
        replace={
            "review_change": merging.detect_review_changes(
                catalog.review, crawled_reviews
            )
        }
    )
    changes = store.read("review_change")
    store.write(
        replace=apply_write_layout(
            {"review": merging.apply_review_changes(catalog.review, changes)}
        )
    )
    store.commit(applied=applied)
    return changes


def dedupe_reviews(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep each customer's latest review per product, and return those reviews with the count of duplicates removed."""
    store = open_target(spark, target)
    store.write(
        replace=apply_write_layout(
            {
                "review": merging.get_latest_reviews(
                    read_working_catalog(store, data_dir).review
                )
            }
        )
    )
    store.commit()
    return store.read("review")


def applied_inputs(store: Store, job: str) -> list[str]:
    """Return the digests of the inputs that ``job`` has applied to the catalogue since it was loaded."""
    return store.progress.get("applied", {}).get(job, [])


def _with_applied_input(store: Store, job: str, digest: str) -> dict[str, list[str]]:
    return store.progress.get("applied", {}) | {
        job: sorted({*applied_inputs(store, job), digest})
    }


def _exclude_existing_products(dump: Dump, product: DataFrame) -> Dump:
    matches = [
        dump.all_records.join(product, key, "left_semi")
        for key in ("product_id", "asin")
    ]
    return dump.excluding(
        materialize(
            union_all(
                records.select(*RECORD_KEY) for records in [dump.excluded, *matches]
            )
        )
    )
