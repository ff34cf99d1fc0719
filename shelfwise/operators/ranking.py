"""Select the top or last rows per group without shuffling an entire group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle (for k up to ``spark.sql.optimizer.windowGroupLimitThreshold``),
    so each task shuffles at most ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with optional aggregates over all rows for that key."""
    value_cols = [
        name for name in df.columns if name not in (*keys, *order_by, *aggregates)
    ]
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_cols)).alias("_last"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return grouped.select(*keys, "_last.*", *aggregates).select(
        *dict.fromkeys([*df.columns, *aggregates])
    )
