"""Scalable consecutive row numbering, and joins against the top entries of ranked lists."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    from_json,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from shelfwise.operators.skew import splittable
from shelfwise.scratch import materialize

# monotonically_increasing_id stores the row offset within a partition in its low 33 bits.
_PARTITION_ID_STRIDE = 2**33

_FIRST_PAGE_SIZE = 31


def assign_ids(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str = "id", start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ids in the given order, beginning at ``start``.

    Rows are range-partitioned and numbered within each partition; only one count per partition is collected. The
    partitioned rows are materialized first, because range bounds are sampled and would change on recomputation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_offset": monotonically_increasing_id() % _PARTITION_ID_STRIDE,
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    first_ids = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=start,
    )
    # JSON passes a list of any length to Spark in one call, and Spark constant-folds the parsing.
    first_id = from_json(lit(json.dumps(list(first_ids))), "array<bigint>")[
        col("_range")
    ]
    return partitioned.select((first_id + col("_offset")).alias(id_col), *df.columns)


def assign_list_positions(
    entries: DataFrame, list_key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each entry's 1-based ``position`` in its list. Unlike a window, this spreads a long list across tasks."""
    numbered = assign_ids(entries, [*list_key, *order_by], "_id")
    first_ids = numbered.groupBy(*list_key).agg(F.min("_id").alias("_first_id"))
    position = col("_id") - col("_first_id") + 1
    return numbered.join(splittable(first_ids), list(list_key)).select(
        *entries.columns, position.alias("position")
    )


def join_top_entries(
    requests: DataFrame, lists: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    """Join each request to the first ``depth`` entries of its list, as numbered by ``assign_list_positions``.

    Lists are split into pages that double in size, and each request joins only the pages it needs. The join cost
    scales with the requested depth rather than the list length.
    """
    requested_pages = requests.withColumn(
        "_page", explode(sequence(lit(0), _page_index("depth")))
    )
    paged = lists.withColumn("_page", _page_index("position"))
    return (
        requested_pages.join(paged, [*list_key, "_page"])
        .filter(col("position") <= col("depth"))
        .drop("_page")
    )


def _page_index(position_col: str) -> Column:
    return (
        length(F.bin(greatest(position_col, lit(_FIRST_PAGE_SIZE))))
        - _FIRST_PAGE_SIZE.bit_length()
    )
