"""Write a stream to an output folder with exactly-once semantics.

The Spark checkpoint, stored inside the folder, tracks source offsets. Tables are committed together with the
micro-batch ID, so a batch that is replayed after a restart is not written twice.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader

from shelfwise.scratch import save, short_lived
from shelfwise.session import is_local, temporary_settings
from shelfwise.sources.catalog import open_target
from shelfwise.sources.store import Store
from shelfwise.streaming.tables import compact_latest_folders

WriteBatch = Callable[[Store, DataFrame, int], None]

_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class Pace:
    """Batch size, trigger and compaction options for a stream.

    By default the stream processes all available input and stops. Set ``every`` to a trigger interval, such as
    ``"1 minute"``, to keep it running. Appended folders are compacted once ``merge_after`` of similar size accumulate.
    """

    files_per_batch: int | None = None
    every: str | None = None
    merge_after: int = 16

    def __post_init__(self) -> None:
        if self.merge_after < 2:
            raise ValueError("It takes at least two folders to merge.")

    def reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


def run_stream(
    stream_df: DataFrame,
    target: str | None,
    name: str,
    write_batch: WriteBatch,
    options: Pace,
    output_mode: str = "append",
    on_read: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Call ``write_batch`` on each micro-batch of ``stream_df``, commit its writes, and return the output folder.

    Each batch is first materialized to disk, after the optional ``on_read`` transform. This ensures that it is computed
    only once, that a replayed batch still updates Spark's state store, and that downstream work runs in the caller's
    session with adaptive query execution, which stateful streams disable.
    """
    spark = stream_df.sparkSession
    root = open_target(spark, target).root

    @short_lived()
    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged = save(on_read(batch_df) if on_read else batch_df)
        store = open_target(spark, root)
        if name in store.progress and batch_id <= store.progress[name]:
            return
        write_batch(
            store,
            spark.read.schema(staged.rows.schema).parquet(staged.folder.name),
            batch_id,
        )
        _compact_folders(store, batch_id + 1, options.merge_after)
        store.commit(**{name: batch_id})

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with temporary_settings(spark, _state_settings(spark)):
        query = writer.start(checkpointLocation=f"{root}/_streams/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if name not in Store(spark, root).progress:
        # No input has arrived yet. Commit an empty batch so that the tables exist for readers.
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name)
            for field in stream_df.schema
        )
        commit_batch(spark.range(0).select(*null_columns), -1)
    return root


def _compact_folders(store: Store, batch_count: int, merge_after: int) -> None:
    """Run tiered compaction on appended folders, so that each row is rewritten only log(batch_count) times."""
    while batch_count and batch_count % merge_after == 0:
        for table in sorted(store.appended):
            compact_latest_folders(store, table, merge_after)
        batch_count //= merge_after


def _state_settings(spark: SparkSession) -> dict[str, str]:
    # Events and duplicates can arrive arbitrarily late, so no watermark bounds the state. Keep it on disk in RocksDB.
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKS_DB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local(spark):
        # Every state partition commits in every batch. In local mode, more partitions than cores only add overhead.
        partitions = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return settings
