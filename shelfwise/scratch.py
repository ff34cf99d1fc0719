"""Materialize intermediate results as Parquet tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss and truncates the lineage. The planner also knows its size, and therefore
broadcasts it only when it really is small. Any remaining tables are deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from shelfwise.session import is_local
from shelfwise.sources.files import TempFolder

_application_folders: dict[tuple[str, str], TempFolder] = {}
_scoped_temp_folders: ContextVar[list[TempFolder]] = ContextVar("short_lived_folders")


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized intermediate result and the metrics observed during the write."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: TempFolder

    def discard(self) -> None:
        """Delete the underlying files early. No pending computation may depend on ``rows``."""
        self.folder.remove()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return the path of an unused shared folder that is deleted when the application exits."""
    return _new_temp_folder(spark).name


def save(df: DataFrame, **measures: Column) -> MaterializedResult:
    """Write ``df`` to a temporary Parquet table, computing the given aggregates in the same pass."""
    spark = df.sparkSession
    folder = _new_temp_folder(spark)
    _scoped_temp_folders.get([]).append(folder)
    observation = Observation()
    if measures:
        df = df.observe(
            observation, *(measure.alias(name) for name, measure in measures.items())
        )
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder.name)
    return MaterializedResult(
        spark.read.schema(df.schema).parquet(folder.name),
        observation.get if measures else {},
        folder,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so that several steps can reuse it without recomputation."""
    return save(df).rows


@contextmanager
def short_lived() -> Iterator[None]:
    """Delete the tables this thread materializes in a block or function on exit. For jobs that write their output."""
    folders: list[TempFolder] = []
    token = _scoped_temp_folders.set(folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in folders:
            folder.remove()


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        outer_scope_folders = _scoped_temp_folders.get([])
        with short_lived():
            result = materialize(operator(*args, **kwargs))
            outer_scope_folders.append(_scoped_temp_folders.get().pop())
        return result

    return wrapper


def _new_temp_folder(spark: SparkSession) -> TempFolder:
    checkpoint_root = checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_root)
    if key not in _application_folders:
        folder = TempFolder(spark, checkpoint_root)
        folder.remove_at_exit()
        _application_folders[key] = folder
    return TempFolder(spark, _application_folders[key].name)
