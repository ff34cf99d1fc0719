"""Maintenance jobs that refresh or repair the entire catalogue in ``data_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shelfwise.operators import repair
from shelfwise.operators.constraints import require_valid
from shelfwise.operators.summaries import product_overview
from shelfwise.operators.tables import union_with_label
from shelfwise.plans import updates
from shelfwise.plans.dashboard import FEATURED_ASIN, run_reports
from shelfwise.scratch import new_scratch_folder, short_lived
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import (
    Catalog,
    apply_write_layout,
    open_target,
    read_catalog,
    get_new_rejects,
)
from shelfwise.sources.lines import source_digest
from shelfwise.sources.store import Store
from shelfwise.streaming.reviews import stream_review_ingest


@in_small_tasks
def refresh_catalog(
    spark: SparkSession,
    data_dir: str,
    crawl: str | None = None,
    uploads: str | None = None,
    feed_dir: str | None = None,
    asin: str = FEATURED_ASIN,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply a crawl, uploads and new reviews to the catalogue, export its reports, and return per-product metrics.

    The catalogue is stored in ``out_dir/catalog``, initially a copy of ``data_dir``, and the seven reports are written
    to ``out_dir``. The crawl first updates the reviews of existing products and then inserts new products. Uploads are
    upserted next. The ``review_feed`` in ``feed_dir`` is ingested last, so it can reference newly added products. Any
    omitted input defaults to the corresponding table in ``data_dir``.

    Each step is committed with a digest of its input files, so a rerun skips completed steps.
    """
    out_dir = out_dir or new_scratch_folder(spark)
    target = f"{out_dir}/catalog"
    steps = [
        (updates.merge_recrawled_reviews, crawl or data_dir, "dump_line"),
        (updates.merge_dump_into_catalog, crawl or data_dir, "dump_line"),
        (updates.upsert_products, uploads or data_dir, "upload_line"),
    ]
    for update, source, table in steps:
        if source_digest(spark, source, table) not in updates.applied_inputs(
            Store(spark, target), update.__name__
        ):
            update(spark, data_dir, target, source)
    stream_review_ingest(spark, feed_dir or data_dir, target)
    run_reports(spark, target, asin, out_dir)
    return product_overview(read_catalog(spark, target))


@in_small_tasks
@short_lived()
def repair_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the catalogue without rows that violate a constraint, and return removed and retained counts per table.

    Invalid rows are removed first. Next, products are deduplicated by ASIN, keeping the smallest ID, and identical rows
    are deduplicated. Finally, orphaned rows that reference a missing or removed row are dropped. Each removed row is
    stored in full in ``removed_<table>``, with its reason and number of copies. The result is validated before it is
    committed. ``target`` may be ``data_dir``.
    """
    validated_tables = repair.validate_catalog_rows(read_catalog(spark, data_dir))
    store = open_target(spark, target)
    clean_tables = {
        name: repair.get_valid_rows(df) for name, df in validated_tables.items()
    }
    quarantine_tables = {
        f"removed_{name}": repair.get_rejected_rows(df)
        for name, df in validated_tables.items()
    }
    store.write(
        replace=apply_write_layout(clean_tables),
        append=get_new_rejects(store, data_dir, quarantine_tables),
    )
    require_valid(Catalog(store.read))

    def count_outcomes(name: str) -> DataFrame:
        retained_rows = store.read(name).select(lit("kept"), lit(1))
        outcomes = (
            quarantine_tables[f"removed_{name}"]
            .select("reason", "copies")
            .union(retained_rows)
        )
        return outcomes.agg(*map(_copies_with, (*repair.REJECTION_REASONS, "kept")))

    store.write(
        replace={
            "last_repair": union_with_label(
                "table_name", {name: count_outcomes(name) for name in validated_tables}
            )
        }
    )
    store.commit()
    return store.read("last_repair")


def _copies_with(reason: str) -> Column:
    row_count = F.sum(when(col("reason") == reason, col("copies")))
    return coalesce(row_count, lit(0)).alias(f"{reason}_rows")
