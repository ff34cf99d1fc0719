"""Tables clustered by key hash, so a small micro-batch reads only the Parquet pages that contain its keys.

Rows are globally sorted by a hash of the key. A batch's keys are reduced to a few hash ranges, and predicate pushdown
skips the files and pages outside them. A batch with thousands of keys reads most pages regardless of layout.
"""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright

from shelfwise.sources.catalog import read_working_catalog
from shelfwise.sources.files import files_digest
from shelfwise.sources.store import Store

KEY_HASH = "key_hash"

# A batch's hashes are bucketed by this many leading bits, with one min/max range per bucket.
_RANGE_BITS = 6


def cluster_by_key_hash(df: DataFrame, key: str) -> DataFrame:
    """Add the ``KEY_HASH`` column and sort by it for writing."""
    return df.withColumn(KEY_HASH, F.hash(key)).orderBy(KEY_HASH)


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a table written with ``cluster_by_key_hash`` to the rows whose key occurs in ``batch``."""
    key_hash = F.hash(key)
    ranges = (
        batch.groupBy(shiftright(key_hash, 32 - _RANGE_BITS))
        .agg(F.min(key_hash), F.max(key_hash))
        .collect()
    )
    predicate = " OR ".join(
        f"({KEY_HASH} >= {low} AND {KEY_HASH} <= {high})" for _, low, high in ranges
    )
    return (
        table.filter(predicate or "false")
        .drop(KEY_HASH)
        .join(batch.select(key).distinct(), key, "left_semi")
    )


def table_digest(table: DataFrame) -> str:
    """Return a digest that changes whenever the table's underlying files change."""
    files = table.inputFiles()
    return files_digest(table.sparkSession, list(map(unquote, files))) if files else ""


def lookup_event_products(events: DataFrame, store: Store, data_dir: str) -> DataFrame:
    """Return the id and group of each known product in ``events``.

    Uses a hash-clustered lookup table that is rebuilt whenever the product table changes.
    """
    product = read_working_catalog(store, data_dir).product
    digest = table_digest(product)
    if store.progress.get("product_by_id") != digest:
        store.write(
            replace={
                "product_by_id": cluster_by_key_hash(
                    product.select("product_id", "product_group"), "product_id"
                )
            }
        )
        store.progress["product_by_id"] = digest
    return filter_by_batch_keys(store.read("product_by_id"), events, "product_id")
