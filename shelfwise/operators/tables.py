"""Unions, row counts and column profiling across multiple tables."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Uses a balanced tree because Spark analyses the whole plan at each step."""
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(union_all(dfs[mid:])) if mid else dfs[0]


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def row_counts(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and ``row_count`` of each table, including empty tables."""
    return union_with_label(
        label_column,
        {
            name: table.agg(count("*").alias("row_count"))
            for name, table in tables.items()
        },
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row, null and distinct counts for every column of each table."""
    return union_with_label(
        "table_name", {name: _profile_table(table) for name, table in tables.items()}
    )


def _profile_table(table: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(name)).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for name in table.columns
    ]
    return table.agg(array(*column_stats).alias("figures")).select(inline("figures"))
