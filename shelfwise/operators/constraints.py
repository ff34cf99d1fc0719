"""Enforce the catalogue's unique keys, foreign keys, row rules and defaults, since Parquet does not."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    split,
    when,
)
from pyspark.sql.types import StringType, StructType

from shelfwise.functions.text import concat_matching_labels
from shelfwise.operators.tables import union_with_label, union_all
from shelfwise.schemas import (
    CATALOG_TABLES,
    DEFAULTS,
    MAX_ASIN_LENGTH,
    MAX_CUSTOMER_ID_LENGTH,
    MAX_RATING,
    MIN_RATING,
)
from shelfwise.sources.catalog import Catalog


class ConstraintViolationError(Exception):
    """A job's tables violate the catalogue's constraints and were not published."""


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent_table: str
    parent_column: str


UNIQUE_KEYS = (
    ("product", ("product_id",)),
    ("product", ("asin",)),
    ("review", ("review_id",)),
    ("category", ("category_id",)),
    ("category_parent", ("category_id", "parent_id")),
    ("product_category", ("product_id", "category_id")),
    ("product_similar", ("product_id", "similar_asin")),
)
FOREIGN_KEYS = (
    ForeignKey("review", "product_id", "product", "product_id"),
    ForeignKey("product_similar", "product_id", "product", "product_id"),
    ForeignKey("product_similar", "similar_asin", "product", "asin"),
    ForeignKey("product_category", "product_id", "product", "product_id"),
    ForeignKey("product_category", "category_id", "category", "category_id"),
    ForeignKey("category_parent", "category_id", "category", "category_id"),
    ForeignKey("category_parent", "parent_id", "category", "category_id"),
)

# Audit entry roles for a unique key value and a row rule violation. Non-negative roles index into FOREIGN_KEYS.
_HOLDS, _BREAKS = -1, -2


def not_null_rules(schema: StructType) -> dict[str, Column]:
    return {
        f"{field.name}_missing": col(field.name).isNotNull()
        for field in schema
        if not field.nullable
    }


def row_rules(table: str) -> dict[str, Column]:
    """Return the row-level validation rules for a catalogue table, keyed by violation name."""
    rules = not_null_rules(CATALOG_TABLES[table])
    if table == "product":
        rules["asin_too_long"] = length("asin") <= MAX_ASIN_LENGTH
    elif table == "review":
        rules |= _review_value_rules()
    elif table == "product_similar":
        rules["asin_too_long"] = length("similar_asin") <= MAX_ASIN_LENGTH
    elif table == "category_parent":
        rules["own_parent"] = col("category_id") != col("parent_id")
    return rules


def feed_rules() -> dict[str, Column]:
    """Return the validation rules that a feed event must pass to be ingested as a review."""
    return {
        "product_missing": col("product_id").isNotNull(),
        "date_missing": col("posted_at").isNotNull(),
        "customer_missing": col("customer_id").isNotNull(),
        **_review_value_rules(),
    }


def satisfies_rules(rules: Mapping[str, Column]) -> Column:
    """Return whether a row passes all rules. As with SQL CHECK constraints, a rule that evaluates to null passes."""
    result = lit(True)
    for rule in rules.values():
        result &= coalesce(rule, lit(True))
    return result


def violated_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the rules that a row violates, in rule order."""
    return concat_matching_labels({name: ~rule for name, rule in rules.items()})


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the invalid rows, with a ``violations`` array naming every failed rule."""
    return df.filter(~satisfies_rules(rules)).withColumn(
        "violations", split(violated_rule_names(rules), ",")
    )


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate key values with their ``row_count``."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def check_references(
    child: DataFrame, parent: DataFrame, on: Mapping[str, str]
) -> DataFrame:
    """Return ``child`` rows with no match in ``parent``. ``on`` maps child to parent columns; null keys pass."""
    parent_keys = parent.select(
        *(col(parent_col).alias(child_col) for child_col, parent_col in on.items())
    )
    return (
        child.dropna(subset=list(on))
        .join(parent_keys, list(on), "left_anti")
        .select(*child.columns)
    )


def find_orphan_keys(catalog: Catalog) -> DataFrame:
    """Return one row per foreign key and value missing from its parent table, with the count of referencing rows."""
    orphans = {}
    for key in FOREIGN_KEYS:
        key_counts = (
            catalog.table(key.table)
            .groupBy(key.column)
            .agg(count("*").alias("row_count"))
        )
        missing = check_references(
            key_counts, catalog.table(key.parent_table), {key.column: key.parent_column}
        )
        value = col(key.column).cast("string").alias("missing_value")
        orphans[f"{key.table}.{key.column}"] = missing.select(value, "row_count")
    return union_with_label("rule_name", orphans)


def audit_catalog(catalog: Catalog) -> DataFrame:
    """Return one row per violated constraint with its count of violating rows. Empty if the catalogue is valid.

    Each table is scanned once. Each row's keys and references are exploded into entries and aggregated by key and value:
    a duplicate value violates the unique key, and a referenced but missing value violates the foreign keys that use it.
    """
    fk_count_cols = {
        f"{key.table}.{key.column}": f"uses_{index}"
        for index, key in enumerate(FOREIGN_KEYS)
    }
    role, key_count = col("role"), col("holders")
    entry_counts = (
        union_all(
            table.select(inline(_audit_entries(name)))
            for name, table in catalog.tables().items()
        )
        .dropna(subset="role")
        .groupBy("rule_name", "first_id", "second_id", "text")
        .agg(
            count_if(role == _HOLDS).alias("holders"),
            count_if(role == _BREAKS).alias("breakers"),
            *(
                count_if(role == index).alias(count_col)
                for index, count_col in enumerate(fk_count_cols.values())
            ),
        )
    )
    violation_exprs = [
        "'unique_key', rule_name, holders",
        "'row_rule', rule_name, breakers",
        *(
            f"'foreign_key', '{name}', if(holders = 0, {count_col}, 0)"
            for name, count_col in fk_count_cols.items()
        ),
    ]
    return (
        entry_counts.filter(key_count != 1)
        .selectExpr(f"stack({len(violation_exprs)}, {', '.join(violation_exprs)})")
        .toDF("rule_kind", "rule_name", "row_count")
        .filter(col("row_count") > 0)
        .groupBy("rule_kind", "rule_name")
        .agg(F.sum("row_count").alias("row_count"))
    )


def require_valid(catalog: Catalog) -> None:
    """Raise ``ConstraintViolationError`` if the audit finds any violations."""
    violations = audit_catalog(catalog).collect()
    if violations:
        raise ConstraintViolationError(
            ", ".join(f"{row.rule_name} ({row.row_count} rows)" for row in violations)
        )


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Conform a batch to a catalogue table's column order and types.

    Missing nullable columns are filled with their default, or null if they have none; nulls in existing columns are
    preserved. Columns outside the table's schema come first. ``review_id`` may still be unassigned.
    """
    schema = CATALOG_TABLES[table]
    defaults = DEFAULTS.get(table, {})
    columns = [col(name) for name in df.columns if name not in schema.names]
    for field in schema:
        if field.name in df.columns:
            columns.append(col(field.name).cast(field.dataType))
        elif field.nullable:
            columns.append(
                lit(defaults.get(field.name)).cast(field.dataType).alias(field.name)
            )
        elif field.name != "review_id":
            raise ValueError(f"A batch for {table} needs the column {field.name}.")
    return df.select(*columns)


def _audit_entries(table: str) -> Column:
    """Build a row's array of audit entries. Entries are null for null foreign keys and for rules that pass."""

    def build_entry(rule_name: str, role: int, columns: Sequence[str] = ()) -> Column:
        string_cols = [
            name
            for name in columns
            if CATALOG_TABLES[table][name].dataType == StringType()
        ]
        first, second, *_ = [name for name in columns if name not in string_cols] + [
            "0L",
            "0L",
        ]
        values = f"{first} AS first_id, {second} AS second_id, {string_cols[0] if string_cols else 'string(NULL)'} AS text"
        return expr(f"struct('{rule_name}' AS rule_name, {role} AS role, {values})")

    unique_key_entries = [
        build_entry(f"{table}.{'+'.join(keys)}", _HOLDS, keys)
        for key_table, keys in UNIQUE_KEYS
        if key_table == table
    ]
    foreign_key_entries = [
        when(
            col(key.column).isNotNull(),
            build_entry(f"{key.parent_table}.{key.parent_column}", index, [key.column]),
        )
        for index, key in enumerate(FOREIGN_KEYS)
        if key.table == table
    ]
    violation_entries = [
        when(~rule, build_entry(f"{table}.{label}", _BREAKS))
        for label, rule in row_rules(table).items()
    ]
    return array(*unique_key_entries, *foreign_key_entries, *violation_entries)


def _review_value_rules() -> dict[str, Column]:
    return {
        "customer_too_long": length("customer_id") <= MAX_CUSTOMER_ID_LENGTH,
        "rating_range": col("rating").between(MIN_RATING, MAX_RATING),
    }
