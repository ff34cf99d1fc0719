"""Jobs that load CSV uploads and look up products.

``source`` is the path of the CSV files, or of a data folder with an ``upload_line`` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.operators import lookups, uploads
from shelfwise.operators.tables import union_with_label
from shelfwise.schemas import PRODUCT
from shelfwise.scratch import materialize, short_lived
from shelfwise.sources.catalog import apply_write_layout, open_target, read_table
from shelfwise.sources.files import SharedPath
from shelfwise.sources.lines import read_upload_lines
from shelfwise.sources.store import Store


@short_lived()
def load_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    schema: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Load CSV files into ``accepted_row`` and ``rejected_line``, and return the outcome of each data line.

    Uses the product schema unless ``schema`` gives a DDL string such as ``"id bigint not null, title string"``.
    """
    lines = read_upload_lines(spark, source)
    if schema:
        row_schema = StructType.fromDDL(schema)
        parsed = uploads.parse_csv_lines(lines, row_schema, separator=separator)
    else:
        row_schema = PRODUCT
        parsed = uploads.parse_uploads(lines, separator)
    store = open_target(spark, target)
    # Partition by "accepted" and register each partition as a table, so the lines are parsed only once.
    store.write(replace={"csv_line": parsed}, partition_by=["accepted"])
    [folder] = store.folders("csv_line")
    partitions = {
        "true": ("accepted_row", uploads.accepted_rows),
        "false": ("rejected_line", uploads.rejected_lines),
    }
    for accepted, (name, select_rows) in partitions.items():
        if SharedPath(
            spark, partition_path := f"{folder}/accepted={accepted}"
        ).exists():
            store.adopt(
                name,
                partition_path.removeprefix(f"{store.root}/"),
                select_rows(parsed).schema,
            )
        else:
            store.write(replace={name: select_rows(parsed).limit(0)})
    store.commit()
    return store.read("csv_line").select(
        "file_no", "accepted", *row_schema.names, "rejected_text"
    )


@short_lived()
def upload_products(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Overwrite the ``product`` table of ``target`` with each product's latest uploaded row, and return the table.

    The files are range-partitioned by id and have Bloom filters on the title, so a lookup reads few row groups.
    """
    parsed = materialize(uploads.parse_uploads(read_upload_lines(spark, source)))
    latest = uploads.latest_products(uploads.accepted_rows(parsed)).select(
        *PRODUCT.names
    )
    store = Store(spark, target)
    tables = apply_write_layout({"product": latest.repartitionByRange("product_id")})
    store.write(replace=tables | {"rejected_line": uploads.rejected_lines(parsed)})
    store.commit()
    return store.read("product")


def find_by_id(spark: SparkSession, data_dir: str, ids: Sequence[int]) -> DataFrame:
    """Return the stored products with the given ids."""
    return lookups.lookup_by_id(read_table(spark, data_dir, "product"), ids)


def find_by_title(spark: SparkSession, data_dir: str, title: str) -> DataFrame:
    """Return the stored products that match the given title exactly."""
    return lookups.lookup_by_title(read_table(spark, data_dir, "product"), title)


def upload_and_lookup(
    spark: SparkSession, source: str, target: str, product_id: int, title: str
) -> DataFrame:
    """Upload products, then look up one id and one title in the resulting table."""
    upload_products(spark, source, target)
    results = {
        "id": find_by_id(spark, target, [product_id]),
        "title": find_by_title(spark, target, title),
    }
    return union_with_label("lookup_kind", results)


def lookup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products whose ids appear in the ``lookup_request`` table."""
    return lookups.lookup_by_id(
        read_table(spark, data_dir, "product"),
        read_table(spark, data_dir, "lookup_request"),
    )


def lookup_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each title in ``lookup_request``, with null product columns for unmatched titles."""
    requests = read_table(spark, data_dir, "lookup_request").select(
        "request_id", "title"
    )
    results = lookups.join_title_requests(
        read_table(spark, data_dir, "product"), requests
    )
    return results.select(
        "request_id", "title", "product_id", "asin", "product_group", "sales_rank"
    )


@short_lived()
def product_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write and return ``product_history``: each product version, with the range of files for which it was valid."""
    upload_rows = uploads.accepted_rows(
        uploads.parse_uploads(read_upload_lines(spark, source))
    )
    store = open_target(spark, target)
    store.write(replace={"product_history": uploads.build_product_history(upload_rows)})
    store.commit()
    return store.read("product_history")
