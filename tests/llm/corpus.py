"""Helpers for building small test corpora. All text is synthetic."""

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import arrow_table, create_df, sample_folder

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row document words windows lines line position n_lines keep kept score label node key start tokens template item
    spaced length ids offset sequence_id is_trusted n_words place example a.b
""".split()

_SYLLABLES = "ba de ki lo mu na pe ri so tu va we xi yo zu an er in ol ut".split()


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 2, 3])))
        for _ in range(num_words)
    )


def edge_case_rows(long_text_words: int = 60_000) -> list[tuple]:
    """Return rows with null, blank, non-ASCII and very long text, a duplicate row, a duplicate ID and null IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\x0b\x0c\n"),
        (-4, "\x00 İstanbul STRAẞE Éé\xa0nb\x85sp \U0001f600 漢字\u2028x \x1c"),
        (-5, generate_text("long", long_text_words)),
        (-6, "x" * 50_000),
        *[(-7, generate_text("twice", 60))] * 2,
        (-8, generate_text("one", 60)),
        (-8, generate_text("other", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (-(2**63), "one"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with an extra null column for each name in ``CONFLICTING_COLUMNS``."""
    return create_df(spark, DOCUMENTS_SCHEMA, rows).select(
        "*", *(lit(None).cast("int").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_table(folder: Path, name: str, schema: str, rows: Iterable[tuple]) -> str:
    pq.write_table(
        arrow_table(StructType.fromDDL(schema), rows), folder / f"{name}.parquet"
    )
    return str(folder)


def sample_rows(table: str, *columns: str, scale: str = "sf0.01") -> list[tuple]:
    sample = pq.read_table(
        f"{sample_folder(scale)}/{table}.parquet", columns=list(columns)
    )
    return list(zip(*sample.to_pydict().values()))


def sql_on_documents(data_dir: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.execute(query).fetchall()
