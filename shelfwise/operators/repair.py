"""Identify the rows to remove so that a catalogue satisfies all its constraints."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shelfwise.operators.constraints import (
    FOREIGN_KEYS,
    UNIQUE_KEYS,
    check_unique,
    row_rules,
    satisfies_rules,
    violated_rule_names,
)
from shelfwise.operators.prefilter import flag_keys
from shelfwise.operators.skew import splittable
from shelfwise.schemas import CATALOG_TABLES
from shelfwise.scratch import materialize
from shelfwise.session import run_concurrently
from shelfwise.sources.catalog import Catalog

# Reasons for removing a row, in check order. Each check applies only to rows that passed the earlier ones.
REJECTION_REASONS = ("invalid", "repeated", "dangling")


def validate_catalog_rows(catalog: Catalog) -> dict[str, DataFrame]:
    """Return each table's distinct rows with a ``copies`` count and, for rejected rows, a ``fault``.

    A row is ``invalid`` if it violates a row rule, ``repeated`` if it shares a unique key with a row that sorts before
    it, and ``dangling`` if it references a missing or rejected product or category. Potential violations are found
    from the keys alone, so only suspect rows are shuffled with all their columns.
    """
    parent_tables = sorted({key.parent_table for key in FOREIGN_KEYS})
    validated_tables: dict[str, DataFrame] = {}

    def validate_table(name: str) -> DataFrame:
        flagged = _flag_suspect_rows(catalog.table(name), name, validated_tables)
        suspects = materialize(
            _flag_invalid_rows(flagged.filter("suspect").drop("suspect"), name)
        )
        checked = materialize(
            _flag_orphan_rows(
                _flag_duplicate_keys(suspects, name), name, validated_tables
            )
        )
        valid = (
            flagged.filter(~col("suspect")).drop("suspect").withColumn("copies", lit(1))
        )
        return checked.unionByName(valid, allowMissingColumns=True)

    for names in (
        parent_tables,
        [name for name in CATALOG_TABLES if name not in parent_tables],
    ):
        validated_tables |= zip(
            names, run_concurrently(catalog.product.sparkSession, validate_table, names)
        )
    return validated_tables


def get_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(col("fault").isNull()).drop("copies", "fault")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with the ``reason``, its ``detail`` and the number of ``copies`` it removes."""
    is_invalid = col("fault.reason").eqNullSafe("invalid")
    copies = col("copies")
    rejected = validated.filter(col("fault").isNotNull()).withColumn(
        "copies", when(is_invalid, copies).otherwise(1)
    )
    duplicates = validated.filter(~is_invalid & (copies > 1))
    duplicates = duplicates.withColumns(
        {"copies": copies - 1, "fault": _fault_struct("repeated", lit("whole row"))}
    )
    return rejected.unionByName(duplicates).select("*", "fault.*").drop("fault")


def _fault_struct(reason: str, detail: Column) -> Column:
    return struct(lit(reason).alias("reason"), detail.alias("detail"))


def _flag_fault(
    df: DataFrame, condition: Column, reason: str, detail: str
) -> DataFrame:
    return df.withColumn(
        "fault", coalesce("fault", when(condition, _fault_struct(reason, lit(detail))))
    )


def _flag_suspect_rows(
    table: DataFrame, name: str, validated_tables: dict[str, DataFrame]
) -> DataFrame:
    """Flag invalid, duplicate-key and orphan rows as ``suspect``. False positives are possible."""
    suspect_keys = [
        check_unique(table, keys).select(*keys)
        for key_table, keys in UNIQUE_KEYS
        if key_table == name
    ]
    for key in [key for key in FOREIGN_KEYS if key.table == name]:
        parent_keys = get_valid_rows(validated_tables[key.parent_table]).select(
            col(key.parent_column).alias(key.column)
        )
        # Spark would push the join below a plain distinct, and then shuffle every row.
        referenced_keys = table.groupBy(key.column).count().filter(col("count") > 0)
        suspect_keys.append(
            referenced_keys.join(parent_keys, key.column, "left_anti").select(
                key.column
            )
        )
    df = table.withColumn("suspect", ~satisfies_rules(row_rules(name)))
    for keys in suspect_keys:
        flagged = flag_keys(df, keys, "flagged")
        df = flagged.withColumn("suspect", col("suspect") | col("flagged")).drop(
            "flagged"
        )
    return df


def _flag_invalid_rows(table: DataFrame, name: str) -> DataFrame:
    rules = row_rules(name)
    distinct = table.groupBy(*table.columns).agg(count("*").alias("copies"))
    return distinct.withColumn(
        "fault",
        when(
            ~satisfies_rules(rules),
            _fault_struct("invalid", violated_rule_names(rules)),
        ),
    )


def _flag_duplicate_keys(df: DataFrame, name: str) -> DataFrame:
    columns = CATALOG_TABLES[name].names
    for keys in [
        list(keys)
        for table, keys in reversed(UNIQUE_KEYS)
        if table == name and len(keys) < len(columns)
    ]:
        grouped = df.filter(col("fault").isNull()).groupBy(*keys)
        duplicate_keys = grouped.agg(
            count("*").alias("uses"), F.min(struct(*columns)).alias("holder")
        ).filter("uses > 1")
        joined = df.join(splittable(duplicate_keys), keys, "left")
        df = _flag_fault(
            joined, struct(*columns) != col("holder"), "repeated", "+".join(keys)
        ).select(*df.columns)
    return df


def _flag_orphan_rows(
    df: DataFrame, name: str, validated_tables: dict[str, DataFrame]
) -> DataFrame:
    for key in [key for key in FOREIGN_KEYS if key.table == name]:
        parent_keys = (
            get_valid_rows(validated_tables[key.parent_table])
            .select(key.parent_column, lit(True))
            .toDF(key.column, "found")
        )
        joined = df.join(parent_keys, key.column, "left")
        df = _flag_fault(joined, col("found").isNull(), "dangling", key.column).select(
            *df.columns
        )
    return df
