"""Expose the catalogue as a named database in the Spark metastore for SQL users and tools."""

from pyspark.sql import SparkSession

from shelfwise.schemas import CATALOG_TABLES
from shelfwise.sources.catalog import Catalog, write_catalog
from shelfwise.sources.store import Store

REVIEW_STATS_VIEW = """
CREATE OR REPLACE VIEW {database}.product_review_stats AS
SELECT product_id, avg(rating) AS avg_rating, count(*) AS review_count FROM {database}.review GROUP BY product_id
"""


def write_database(
    catalog: Catalog, database: str, location: str | None = None
) -> None:
    """Create the database if it is absent, and replace its six tables and the ``product_review_stats`` view.

    The data is committed to ``location`` as to any catalogue folder, and the tables are then pointed at it. So it does
    not matter what an earlier run left there, or whether the metastore remembers it. Without a ``location``, that is
    the database's own folder, which for a new one lies in the session's warehouse.
    """
    spark = catalog.product.sparkSession
    quoted_db = _quote_identifier(database)
    if location:
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_db} LOCATION :location",
            args={"location": location},
        )
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted_db}")
    location = location or spark.catalog.getDatabase(quoted_db).locationUri
    write_catalog(catalog, location)
    store = Store(spark, location)
    for table, schema in CATALOG_TABLES.items():
        sql_args = {"folder": store.folders(table)[0]}
        columns = schema.toNullable().toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {quoted_db}.{table} ({columns}) USING parquet LOCATION :folder",
            args=sql_args,
        )
        spark.sql(
            f"ALTER TABLE {quoted_db}.{table} SET LOCATION :folder", args=sql_args
        )
    spark.sql(REVIEW_STATS_VIEW.format(database=quoted_db))


def read_database(spark: SparkSession, database: str) -> Catalog:
    """Read a database's six tables, conformed to the catalogue schemas."""
    return Catalog(
        lambda table: spark.table(f"{_quote_identifier(database)}.{table}").to(
            CATALOG_TABLES[table].toNullable()
        )
    )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
