"""Mitigate join skew when one key accounts for a large share of the rows.

Operators aggregate before joining where possible, reducing a hot key to one row per task. For row-level joins,
adaptive query execution (AQE) splits the skewed partitions.
"""

from pyspark.sql import DataFrame

_PARTITION_COUNT_UPPER_BOUND = 2**24


def splittable(df: DataFrame) -> DataFrame:
    """Allow AQE to split skewed partitions in a join directly before or after ``df``.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing downstream relies on its
    partitioning. Grouping by the join key just before or after the join prevents this. Coalescing to more partitions
    than ``df`` has moves no rows, but hides the existing partitioning from the planner.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)
