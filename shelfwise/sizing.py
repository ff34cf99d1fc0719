"""Partition sizing that keeps per-task memory constant regardless of input size.

Spark sizes tasks by compressed bytes, and its defaults suit wide rows. A review takes 12 bytes in Parquet and ten times
that in a sort or a hash table, so a default-sized task holds millions of rows. With a fixed number of shuffle
partitions, that count grows with the input. Jobs therefore run in a separate session in which the number of tasks
scales with the input size.
"""

import inspect
import re
from collections.abc import Callable
from functools import wraps
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from shelfwise.schemas import TABLES
from shelfwise.scratch import save
from shelfwise.sources.files import SharedPath

MIB = 2**20

# Inputs up to this size fit in a single task and need no tuning.
SMALL_INPUT_BYTES = 16 * MIB

# Rows are about three times as large in a shuffle as in Parquet. Adaptive query execution coalesces small partitions.
INPUT_BYTES_PER_PARTITION = 4 * MIB

TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * MIB,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * MIB,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 16 * MIB,
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_PARAMETERS = (
    "data_dir",
    "source",
    "upload_source",
    "crawl",
    "uploads",
    "feed_dir",
)


def get_sized_session(spark: SparkSession, *inputs: str) -> SparkSession:
    """Return a session with the settings of ``spark`` and partition sizes tuned for the given data folders or files.

    ``spark`` is never modified. It is returned as is if the input is small or its partitions are already small enough.
    """
    size = sum(_input_bytes(spark, path) for path in set(inputs))
    if size <= SMALL_INPUT_BYTES:
        return spark
    overrides = {
        key: str(limit)
        for key, limit in TASK_SIZE_SETTINGS.items()
        if _parse_bytes(spark.conf.get(key)) > limit
    }
    num_partitions = size // INPUT_BYTES_PER_PARTITION
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_INITIAL_PARTITIONS_KEY] = str(num_partitions)
    if not overrides:
        return spark
    session = spark.newSession()
    # A builder can set Spark core configs on a running session, and they must be copied too.
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    for key, value in (
        spark.conf.getAll | overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def run_in_sized_session(
    spark: SparkSession, compute: Callable[[SparkSession], DataFrame], *inputs: str
) -> DataFrame:
    """Run ``compute`` in the session from ``get_sized_session`` and return a DataFrame bound to ``spark``.

    If the sessions differ, the result is written to Parquet and read back with ``spark``.
    """
    session = get_sized_session(spark, *inputs)
    result = compute(session)
    return (
        result
        if session is spark
        else spark.read.schema(result.schema).parquet(save(result).folder.name)
    )


def in_small_tasks(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run through ``run_in_sized_session``, taking the input paths from its arguments.

    Row order may not be preserved, so use this only for jobs with unordered output.
    """
    signature = inspect.signature(job)

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        bound_args = signature.bind(spark, *args, **kwargs).arguments
        inputs = (
            bound_args[name] for name in _INPUT_PARAMETERS if bound_args.get(name)
        )
        return run_in_sized_session(
            spark, lambda session: job(session, *args, **kwargs), *inputs
        )

    return wrapper


def hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with ``df`` as the build side, so that the other side is streamed without a sort.

    The hint would prevent a broadcast join, so it is skipped if the input files fit within the broadcast threshold.
    """
    spark = df.sparkSession
    threshold = _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
    file_sizes = (
        SharedPath(spark, unquote(file)).file_bytes() for file in df.inputFiles()
    )
    return (
        df.hint("shuffle_hash")
        if any(total > threshold for total in accumulate(file_sizes, initial=0))
        else df
    )


def _input_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the known tables at ``path``, or of all its files if it is not a data folder."""
    names = ",".join(f"{name},{name}.parquet" for name in TABLES)
    input_path = SharedPath(spark, path)
    tables_glob = SharedPath(spark, f"{path}/{{{names}}}")
    return (
        tables_glob.match_bytes() if input_path.is_folder() else 0
    ) or input_path.match_bytes()


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(
        r"(-?[0-9]+)([kmgtp]?)b?", size.strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
