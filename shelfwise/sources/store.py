"""An output folder with atomic multi-table commits.

Every write goes to a new plain Parquet folder, ``<root>/<table>/<version>-<random>``. A small JSON manifest,
``<root>/_commits/<version>.json``, then lists the folders that make up each table, together with the job's progress.
Readers use the latest manifest, so an interrupted job leaves the previous snapshot readable and exposes no partial
writes. Nothing is overwritten or deleted. A store supports a single writer; a concurrent writer fails on commit.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.session import run_concurrently
from shelfwise.sources.files import SharedPath

# A row group cannot be split across tasks, and at Parquet's default size it holds millions of reviews.
ROW_GROUP_BYTES = 8 * 2**20

# Bloom filters let lookups by ASIN or title skip row groups, which min/max statistics can rarely prune.
WRITE_OPTIONS = {
    "product": {
        "parquet.bloom.filter.enabled#asin": "true",
        "parquet.bloom.filter.enabled#title": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    },
    # Keep pages small: streaming jobs run point lookups on these tables, and a page is the smallest readable unit.
    **dict.fromkeys(
        ("product_by_id", "reviewer_counts", "uploaded_product"),
        {"parquet.page.row.count.limit": "1000"},
    ),
}


class Store:
    """The latest committed snapshot of the tables under ``root``, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        manifest = SharedPath(spark, f"{self.root}/_commits/*.json").last_match()
        state = (
            json.loads(manifest.read_text())
            if manifest
            else {"version": 0, "tables": {}, "progress": {}}
        )
        self.version: int = state["version"]
        self.progress: dict[str, Any] = state["progress"]
        self.appended: set[str] = set()
        self._tables: dict[str, dict[str, Any]] = state["tables"]

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's current Parquet folders. Any other folders under its directory can be cleaned up."""
        return [f"{self.root}/{folder}" for folder in self._tables[name]["folders"]]

    def read(self, name: str) -> DataFrame:
        return self._read_folders(name, self.folders(name))

    def write(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Replace or append to the given tables. The changes become visible to other readers after ``commit``."""
        append = append or {}
        self.appended.update(append)
        tables = {**(replace or {}), **append}

        def write_folder(name: str) -> str:
            folder = f"{name}/{self.version + 1:06d}-{uuid4().hex[:12]}"
            options = {
                "parquet.block.size": ROW_GROUP_BYTES,
                **WRITE_OPTIONS.get(name, {}),
            }
            writer = tables[name].write.options(**options)
            writer.parquet(
                f"{self.root}/{folder}", partitionBy=list(partition_by) or None
            )
            return folder

        for name, folder in zip(
            tables, run_concurrently(self.spark, write_folder, tables)
        ):
            existing_folders = (
                self._tables[name]["folders"] if name in append and name in self else []
            )
            self._tables[name] = {
                "schema": tables[name].schema.jsonValue(),
                "folders": [*existing_folders, folder],
            }

    def adopt(self, name: str, folder: str, schema: StructType) -> None:
        """Register existing Parquet data at ``<root>/<folder>`` as a table, without copying it."""
        self._tables[name] = {"schema": schema.jsonValue(), "folders": [folder]}

    def rewrite_last(
        self, name: str, count: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's latest ``count`` folders into one, applying ``transform``, to limit small files."""
        df = self._read_folders(name, self.folders(name)[-count:])
        del self._tables[name]["folders"][-count:]
        self.write(append={name: transform(df)})

    def commit(self, **progress: Any) -> None:
        """Atomically commit all pending writes together with the given progress values."""
        self.progress |= progress
        self.version += 1
        state = {
            "version": self.version,
            "tables": self._tables,
            "progress": self.progress,
        }
        SharedPath(
            self.spark, f"{self.root}/_commits/{self.version:012d}.json"
        ).create_text(json.dumps(state))

    def _read_folders(self, name: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*folders)
