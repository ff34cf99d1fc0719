"""Helpers for building small test datasets and comparing Spark results against reference SQL."""

import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.schemas import TABLES
from shelfwise.sources.store import Store


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_commit(after_commits: int = 0) -> Iterator[None]:
    """Let jobs write their output, but raise ``Stopped`` on any commit after the first ``after_commits``."""
    original_commit = Store.commit
    allowed_commits = iter(range(after_commits))

    def commit_or_raise(store: Store, **progress: object) -> None:
        if next(allowed_commits, None) is None:
            raise Stopped
        original_commit(store, **progress)

    with patch.object(Store, "commit", commit_or_raise):
        yield


def sample_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows],
        to_arrow_schema(schema.toNullable()),
    )


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to ``folder`` as Parquet, creating empty tables for any that are missing."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        if name in tables or not (folder / f"{name}.parquet").exists():
            pq.write_table(
                arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
            )
    return str(folder)


def to_line_rows(*file_contents: str) -> list[tuple[int, int, str]]:
    """Split each file's contents into ``(file_no, line_no, line)`` rows."""
    return [
        (file_no, line_no, line)
        for file_no, text in enumerate(file_contents, 1)
        for line_no, line in enumerate(text.removesuffix("\n").split("\n"), 1)
    ]


def ordered_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def rows(df: DataFrame) -> list[tuple]:
    return sorted(ordered_rows(df), key=_sort_key)


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that Spark tasks read from files while ``action`` runs."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Return the metrics of each Spark stage executed while ``action`` runs."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_marker_stage() -> int:
        job_group_id = uuid4().hex
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
        spark.range(1).collect()
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(*tracker.getJobIdsForGroup(job_group_id)).stageIds[0]

    first_stage_id = run_marker_stage()
    action()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, run_marker_stage()),
    )
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def run_sql(data_dir: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run ``query`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], in_order: bool = False
) -> None:
    actual, expected = (
        list(records) if in_order else sorted(records, key=_sort_key)
        for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, in_order: bool = False
) -> None:
    columns, expected = run_sql(data_dir, query)
    assert df.columns == columns
    assert_same_rows(ordered_rows(df), expected, in_order)


def _same_value(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    )
