"""Export results as CSV or JSON Lines for other tools, and read those exports back."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources.files import SharedPath

# Standard CSV: embedded quotes are doubled, backslashes are literal, nothing is trimmed, and null is an empty field.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_report_csv(df: DataFrame, path: str) -> None:
    """Export ``df`` as a folder of CSV files, overwriting any previous export.

    Every file has a header, even if there are no rows. If ``df`` is sorted, file name order preserves the sort order.
    """
    _safe_overwrite_writer(df, path, "csv").options(**CSV_DIALECT).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export. Empty fields become null, and malformed records fail the read to avoid silent data loss."""
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """Export one JSON document per row, with explicit nulls, overwriting any previous export."""
    _safe_overwrite_writer(df, path, "json").json(path, ignoreNullFields=False)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines export with the given schema."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def _safe_overwrite_writer(df: DataFrame, path: str, extension: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raise if ``path`` contains anything other than a complete or partial export."""
    spark = df.sparkSession
    folder = SharedPath(spark, path)
    all_entries = SharedPath(spark, f"{path}/*")
    export_entries = SharedPath(
        spark, f"{path}/{{part-*.{extension},_SUCCESS,_temporary}}"
    )
    if folder.exists() and not (
        folder.is_folder() and all_entries.match_count() == export_entries.match_count()
    ):
        raise FileExistsError(f"{path} holds something other than an earlier export.")
    return df.write.mode("overwrite")
