"""Finding rows by key or by exact title: filters that reach the scan for a few values, joins for a table of them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shelfwise.operators.skew import splittable


def lookup_by_id(
    df: DataFrame, ids: DataFrame | Iterable[int], key: str = "product_id"
) -> DataFrame:
    """The rows whose ``key`` is among ``ids``: some numbers, or a DataFrame with that column. Each row comes once."""
    if isinstance(ids, DataFrame):
        return df.join(ids.select(key).distinct(), key, "left_semi").select(*df.columns)
    return df.filter(col(key).isin(list(ids)))


def lookup_by_title(df: DataFrame, title: str, column: str = "title") -> DataFrame:
    """The rows with exactly that title. Case, white space and Unicode form matter, and nothing is a wildcard."""
    return df.filter(col(column) == lit(title))


def join_title_requests(
    df: DataFrame, requests: DataFrame, column: str = "title"
) -> DataFrame:
    """Each request with a title joined to all its matches, or to nulls if it has none.

    This is a left join written as an inner join plus the misses. Unlike a left join, that can broadcast a small
    batch of requests, and can split a title that very many rows share.
    """
    asked = requests.filter(col(column).isNotNull())
    found = df.select(column).join(
        splittable(asked.select(column).distinct()), column, "left_semi"
    )
    misses = asked.join(splittable(splittable(found).distinct()), column, "left_anti")
    return asked.join(df, column).unionByName(misses, allowMissingColumns=True)
