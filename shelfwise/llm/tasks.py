"""Apply a Python function to a DataFrame's text column inside Spark tasks, using Arrow batches."""

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwise.llm.documents import text_or_empty

# Pickle this package by value so task code ships with the job and executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

# Maximum number of rows from an Arrow batch to convert to Python objects at once.
_SLICE_ROWS = 512


def map_texts(
    docs: DataFrame,
    create_mapper: Callable[[], Callable[..., Iterable[tuple]]],
    output_ddl: str,
    as_bytes: bool = False,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Flat-map each document's text to rows with the ``output_ddl`` schema, prefixed with the document's ``key``.

    ``create_mapper`` is called once per task and returns the function to apply. Text is passed as a string, or as UTF-8
    bytes if ``as_bytes`` is set. Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD.
    """
    source = docs.select(
        key,
        make_valid_utf8(text_or_empty())
        .cast("binary" if as_bytes else "string")
        .alias("text"),
    )
    schema = StructType(
        [source.schema[0], *StructType.fromDDL(output_ddl)]
    ).toNullable()
    names = schema.names
    types = to_arrow_schema(schema).types[1:]

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = create_mapper()
        for batch in slice_batches(batches):
            rows = [
                (index, *row)
                for index, text in enumerate(batch["text"].to_pylist())
                for row in mapper(text)
            ]
            if rows:
                indices, *values = zip(*rows)
                yield pa.record_batch(
                    [batch[0].take(list(indices)), *map(pa.array, values, types)],
                    names=names,
                )

    return source.mapInArrow(map_partition, schema)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            yield batch.slice(start, _SLICE_ROWS)
