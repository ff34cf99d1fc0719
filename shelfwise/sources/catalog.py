"""A container for the six catalogue tables, with helpers to read and write catalogue folders."""

from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfwise.schemas import CATALOG_TABLES, TABLES
from shelfwise.scratch import new_scratch_folder
from shelfwise.sources.files import SharedPath
from shelfwise.sources.store import Store

# ASINs should be unique. Lookups tolerate up to this many products sharing an ASIN before failing.
MAX_PRODUCTS_PER_ASIN = 1_000


class Catalog:
    """The six catalogue tables. Each is loaded lazily, so a job requires only the tables it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = cache(load_table)
        self.ranks_of = cache(self._ranks_of)

    @classmethod
    def of(cls, **tables: DataFrame) -> "Catalog":
        """Create a catalogue from existing DataFrames."""
        return cls(tables.__getitem__)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in CATALOG_TABLES}

    @property
    def product(self) -> DataFrame:
        return self.table("product")

    @property
    def review(self) -> DataFrame:
        return self.table("review")

    @property
    def category(self) -> DataFrame:
        return self.table("category")

    @property
    def category_parent(self) -> DataFrame:
        return self.table("category_parent")

    @property
    def product_category(self) -> DataFrame:
        return self.table("product_category")

    @property
    def product_similar(self) -> DataFrame:
        return self.table("product_similar")

    def _ranks_of(self, asin: str) -> dict[int, int | None]:
        """Map product id to sales rank for the products with this ASIN, using a single parallel scan."""
        matching_products = self.product.filter(col("asin") == asin).select(
            "product_id", "sales_rank"
        )
        rows = (
            matching_products.orderBy("product_id")
            .limit(MAX_PRODUCTS_PER_ASIN + 1)
            .collect()
        )
        if len(rows) > MAX_PRODUCTS_PER_ASIN:
            raise ValueError(
                f"Over {MAX_PRODUCTS_PER_ASIN} products have the ASIN {asin}; repair the catalogue first."
            )
        return dict(rows)


def table_path(folder: str, name: str) -> str:
    """Return the expected path of an externally supplied table: a Parquet file or folder named after it."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one catalogue or input table with its declared schema."""
    return read_catalog(spark, folder).table(name)


def read_catalog(
    spark: SparkSession, folder: str, file_no: int | None = None
) -> Catalog:
    """Open a catalogue folder. Committed tables take precedence over externally supplied tables of the same name.

    A per-file load produces one catalogue per file, and their keys may collide. ``file_no`` must then select one.
    """

    def read_external_table(name: str) -> DataFrame:
        return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))

    return _read_catalog_with_fallback(
        Store(spark, folder), read_external_table, file_no
    )


def write_catalog(catalog: Catalog, folder: str) -> Catalog:
    """Write the six tables to ``folder`` in one commit, replacing existing data, and return the written catalogue."""
    store = Store(catalog.product.sparkSession, folder)
    store.write(replace=apply_write_layout(catalog.tables()))
    store.commit()
    return Catalog(store.read)


def open_target(spark: SparkSession, target: str | None) -> Store:
    """Open a job's output store, registering any externally supplied catalogue tables there as its initial data.

    Without a ``target``, the job is a dry run whose output is discarded when the application exits.
    """
    if target is None:
        return Store(spark, new_scratch_folder(spark))
    store = Store(spark, target)
    for name, schema in CATALOG_TABLES.items():
        if name not in store and SharedPath(spark, table_path(target, name)).exists():
            store.adopt(name, f"{name}.parquet", schema)
    return store


def read_working_catalog(store: Store, data_dir: str) -> Catalog:
    """Read the catalogue from ``store``, falling back to ``data_dir`` for tables that have not been written yet."""
    return _read_catalog_with_fallback(store, read_catalog(store.spark, data_dir).table)


def copy_missing_tables(store: Store, data_dir: str, names: Iterable[str]) -> None:
    """Copy the named tables from ``data_dir`` if they are missing from ``store``, so rows can be appended to them."""
    source_catalog = read_catalog(store.spark, data_dir)
    missing = {name: source_catalog.table(name) for name in names if name not in store}
    if missing:
        store.write(replace=missing)
        store.commit()


def get_new_rejects(
    store: Store, source: str, rejects: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the rows not yet in each quarantine table, tagged with their ``source``, so reruns are idempotent."""
    new_rejects = {}
    for name, df in rejects.items():
        tagged = df.withColumn("source", lit(source))
        has_source_column = name in store and "source" in store.read(name).columns
        new_rejects[name] = (
            tagged.subtract(store.read(name).filter(col("source") == source))
            if has_source_column
            else tagged
        )
    return new_rejects


def apply_write_layout(
    tables: dict[str, DataFrame], partition_by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Sort each partition by product, so a filter on one product skips nearly all Parquet pages.

    ``review``, by far the largest table, is also range-partitioned, so such a filter skips nearly all of its files.
    """

    def cluster_by_product(name: str, table: DataFrame) -> DataFrame:
        if name == "review":
            table = table.repartitionByRange(*partition_by, "product_id", "review_id")
        return (
            table.sortWithinPartitions(*partition_by, "product_id")
            if "product_id" in table.columns
            else table
        )

    return {name: cluster_by_product(name, table) for name, table in tables.items()}


def _read_catalog_with_fallback(
    store: Store, fallback: Callable[[str], DataFrame], file_no: int | None = None
) -> Catalog:
    def load_table(name: str) -> DataFrame:
        if name not in store:
            return fallback(name)
        df = store.read(name)
        if name in CATALOG_TABLES and "file_no" in df.columns:
            if file_no is None:
                raise ValueError(
                    f"{store.root} holds one catalogue per file; choose one by its file_no."
                )
            df = df.filter(col("file_no") == file_no)
        return df.select(*TABLES[name].names)

    return Catalog(load_table)
