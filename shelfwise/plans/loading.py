"""Jobs that load a crawl into a catalogue in lenient, all-or-nothing, per-file or resumable batch mode.

``source`` points to the dump's text files, plain or compressed, or a data folder with a ``dump_line`` table. ``target``
is the catalogue folder; it is created if missing, and a load overwrites its tables.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from shelfwise.functions.dump_syntax import RECORD_LABEL
from shelfwise.operators.constraints import require_valid
from shelfwise.operators.dump import Dump, is_own_parent
from shelfwise.operators.merging import (
    insert_if_absent,
    next_review_id,
    resolve_similar_links,
)
from shelfwise.operators.numbering import assign_ids
from shelfwise.operators.ranking import last_per_key
from shelfwise.operators.records import RECORD_KEY, get_record_lines, parse_dump_lines
from shelfwise.operators.tables import union_with_label, row_counts, union_all
from shelfwise.schemas import CATALOG_TABLES
from shelfwise.scratch import materialize, short_lived
from shelfwise.session import run_concurrently
from shelfwise.sizing import in_small_tasks
from shelfwise.sources.catalog import Catalog, apply_write_layout, open_target
from shelfwise.sources.lines import read_dump_lines, source_digest, write_lines
from shelfwise.sources.store import Store


@in_small_tasks
@short_lived()
def load_catalog(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load a crawl into the six catalogue tables, quarantining invalid input, and return the output row counts.

    Records, review lines and parent pairs that would violate a key constraint or row rule go to ``rejected_record``,
    ``rejected_review`` and ``rejected_parent`` with their reasons, and links to unknown products are dropped, all
    before anything is written. ``rejected_record_line`` stores the text of the rejected records. The written tables
    are validated again and then committed together.
    """
    lines = read_dump_lines(spark, source)
    dump = Dump.of(parse_dump_lines(lines))
    store = open_target(spark, target)
    tables, quarantined = run_concurrently(
        spark,
        lambda build: build(),
        [dump.tables, lambda: build_quarantine_tables(dump, lines)],
    )
    store.write(
        replace=apply_write_layout(tables)
        | quarantined
        | {"rejected_parent": _rejected_parents(dump.last_parents())}
    )
    require_valid(Catalog(store.read))
    store.commit(batched_load=None, applied={})
    return row_counts(
        "table_name",
        {name: store.read(name) for name in [*CATALOG_TABLES, "rejected_record"]},
    )


@in_small_tasks
@short_lived()
def load_catalog_all_or_nothing(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load all files into one catalogue or reject them all, and return one row with the status and table row counts.

    The load is rejected on a malformed record, a duplicate key in any file, an invalid review or a category whose last
    parent is itself. The existing tables are then left unchanged, and ``refusal`` lists every violation with its file
    and record. Use ``salvage_dump`` to produce input that passes validation.
    """
    dump = Dump.of(parse_dump_lines(read_dump_lines(spark, source)))
    violations = dump.faults()
    store = open_target(spark, target)
    store.write(replace={"refusal": union_with_label("finding", violations)})
    is_accepted = store.read("refusal").isEmpty()
    if is_accepted:
        store.write(
            replace=apply_write_layout(dump.tables())
            | {"rejected_review": dump.rejected_reviews()}
        )
        require_valid(Catalog(store.read))
        store.progress |= {"batched_load": None, "applied": {}}
    store.commit()

    count_columns = {name: f"{name}_rows" for name in CATALOG_TABLES}
    table_labels = (
        store.read(name).select(lit(column).alias("finding"))
        for name, column in count_columns.items()
        if name in store
    )
    labelled_rows = union_all([store.read("refusal").select("finding"), *table_labels])
    return labelled_rows.agg(
        *map(_count_finding, violations),
        lit(is_accepted).alias("accepted"),
        *map(_count_finding, count_columns.values()),
    )


@in_small_tasks
def salvage_dump(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Write the records that pass strict validation to the new folder ``out_dir``, and return their count per file.

    Excludes records that are malformed or have a duplicate key, an invalid review or a self-referencing category.
    """
    dump = Dump.of(
        parse_dump_lines(read_dump_lines(spark, source)),
        ["segments", "rejected_review", "text"],
    )
    valid_keys = materialize(dump.sound_records().select(*RECORD_KEY))
    # Materialize so Spark knows the invalid keys are few enough to broadcast, which avoids shuffling the text.
    invalid_keys = materialize(
        dump.all_records.select(*RECORD_KEY).join(valid_keys, RECORD_KEY, "left_anti")
    )
    valid_lines = dump.all_lines.join(invalid_keys, RECORD_KEY, "left_anti")
    write_lines(
        valid_lines.select("file_no", "line_no", col("text").alias("line_text")),
        out_dir,
    )
    return valid_keys.groupBy("file_no").agg(count("*").alias("record_count"))


@in_small_tasks
@short_lived()
def load_catalog_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load or reject each file as a whole, and return one status row per file.

    Each file is validated independently and rejected on a malformed record, a duplicate key, an invalid review or a
    self-referencing category. The six tables are partitioned by ``file_no``, and ``refusal`` lists every violation.
    Keys are not checked across files, so readers must filter on one ``file_no``; ``copy_catalog`` turns that partition
    into a standalone catalogue.
    """
    lines = read_dump_lines(spark, source)
    dump = Dump.of(parse_dump_lines(lines), per_file=True)
    violations = dump.faults()
    store = open_target(spark, target)
    store.write(replace={"refusal": union_with_label("finding", violations)})
    accepted_dump = dump.excluding(store.read("refusal").select("file_no").distinct())
    store.write(
        replace=apply_write_layout(accepted_dump.tables(), dump.scope),
        partition_by=dump.scope,
    )

    tables_to_count = {
        "line_count": lines,
        "product_count": store.read("product"),
        "review_count": store.read("review"),
    }
    labelled_rows = union_with_label(
        "finding", {name: df.select("file_no") for name, df in tables_to_count.items()}
    )
    file_statuses = (
        labelled_rows.unionByName(store.read("refusal").select(*labelled_rows.columns))
        .groupBy("file_no")
        .agg(
            *map(_count_finding, violations),
            (count_if(col("finding").isin(*violations)) == 0).alias("accepted"),
            *map(_count_finding, ("product_count", "review_count")),
        )
    )
    store.write(replace={"file_verdict": file_statuses})
    store.commit(batched_load=None, applied={})
    return store.read("file_verdict")


@short_lived()
def load_catalog_in_batches(
    spark: SparkSession,
    source: str,
    target: str,
    batches: int = 8,
    stop_after: int | None = None,
) -> bool:
    """Load a crawl like ``load_catalog``, committing a checkpoint with each batch. Return whether the load is complete.

    A rerun on the same files resumes after the last committed batch; ``stop_after`` limits the batches per call. If a
    file has since been added, removed or rewritten, the load restarts from the beginning.
    Similar links and category parents depend on the whole input, so their tables stay empty until the final commit.
    """
    store = Store(spark, target)
    progress = store.progress.get("batched_load")
    digest = source_digest(spark, source, "dump_line")
    if not progress or progress["source"] != digest:
        store.write(replace={"landed_line": read_dump_lines(spark, source)})
        boundaries = _compute_batch_boundaries(store.read("landed_line"), batches)
        progress = {
            "source": digest,
            "cuts": boundaries,
            "loaded": 0,
            "complete": False,
        }
        store.commit(batched_load=progress, applied={})

    batch_count = len(progress["cuts"]) + 1
    for batch_no in range(progress["loaded"], batch_count)[:stop_after]:
        _load_batch(
            store,
            _get_batch_lines(store.read("landed_line"), progress["cuts"], batch_no),
            batch_no,
        )
        progress["loaded"] = batch_no + 1
        store.commit(batched_load=progress)

    if progress["loaded"] == batch_count and not progress["complete"]:
        _resolve_links(store)
        require_valid(Catalog(store.read))
        progress["complete"] = True
        store.commit(batched_load=progress)
    return progress["complete"]


@in_small_tasks
def resume_catalog_load(
    spark: SparkSession, source: str, target: str, batches: int = 8
) -> DataFrame:
    """Run or resume a batched load to completion, and return review, category and similar-link counts per product."""
    load_catalog_in_batches(spark, source, target, batches)
    store = Store(spark, target)
    products = store.read("product").select("product_id", "asin")
    count_columns = {
        "review": "review_count",
        "product_category": "category_count",
        "product_similar": "similar_count",
    }
    for table, name in count_columns.items():
        counts = store.read(table).groupBy("product_id").agg(count("*").alias(name))
        products = products.join(counts, "product_id", "left")
    return products.fillna(0, list(count_columns.values()))


def build_quarantine_tables(dump: Dump, lines: DataFrame) -> dict[str, DataFrame]:
    """Return rejected records and review lines, keyed by table name. ``dump`` must be freshly parsed from ``lines``."""
    return {
        "rejected_record": dump.excluded.drop("record_no"),
        "rejected_record_line": get_record_lines(dump.excluded, dump.all_lines, lines),
        "rejected_review": dump.rejected_reviews(),
    }


def _rejected_parents(last_parents: DataFrame) -> DataFrame:
    return last_parents.filter(is_own_parent()).withColumn("reason", lit("own_parent"))


def _count_finding(finding: str) -> Column:
    return count_if(col("finding") == finding).alias(finding)


def _compute_batch_boundaries(lines: DataFrame, batches: int) -> list[list[int]]:
    """Return the starting ``[file_no, line_no]`` of each batch after the first, splitting the records evenly."""
    record_starts = lines.filter(col("line_text").startswith(RECORD_LABEL)).select(
        "file_no", "line_no"
    )
    numbered = assign_ids(record_starts, record_starts.columns, "index", start=0)
    record_count = numbered.count()
    boundary_indices = {
        record_count * batch_no // batches for batch_no in range(1, batches)
    } - {0}
    return sorted(
        [row.file_no, row.line_no]
        for row in numbered.filter(col("index").isin(boundary_indices)).collect()
    )


def _get_batch_lines(
    lines: DataFrame, cuts: list[list[int]], batch_no: int
) -> DataFrame:
    def is_at_or_after(file_no: int, line_no: int) -> Column:
        return (col("file_no") > file_no) | (
            (col("file_no") == file_no) & (col("line_no") >= line_no)
        )

    if batch_no > 0:
        lines = lines.filter(is_at_or_after(*cuts[batch_no - 1]))
    if batch_no < len(cuts):
        lines = lines.filter(~is_at_or_after(*cuts[batch_no]))
    return lines


@short_lived()
def _load_batch(store: Store, lines: DataFrame, batch_no: int) -> None:
    existing_keys, first_review_id = None, 1
    if batch_no:
        previous_records = [
            store.read("product"),
            store.read("rejected_record").filter("well_formed"),
        ]
        existing_keys = union_all(
            df.select("product_id", "asin") for df in previous_records
        )
        first_review_id = next_review_id(store.read("review"))
    dump = Dump.of(parse_dump_lines(lines), taken=existing_keys)
    tables = {
        "product": dump.products(),
        "review": dump.reviews(first_review_id),
        "category": dump.categories(),
        "product_category": dump.product_categories(),
        "similar_candidate": dump.similar_candidates(),
        "parent_candidate": dump.last_parents().withColumn("batch_no", lit(batch_no)),
    }
    if batch_no:
        tables["category"] = insert_if_absent(
            store.read("category"), tables["category"], ["category_id"]
        )
        store.write(
            append=apply_write_layout(tables) | build_quarantine_tables(dump, lines)
        )
    else:
        tables["category_parent"] = dump.category_parents().limit(0)
        tables["product_similar"] = dump.similar_candidates().limit(0)
        store.write(
            replace=apply_write_layout(tables) | build_quarantine_tables(dump, lines)
        )


def _resolve_links(store: Store) -> None:
    parents = last_per_key(
        store.read("parent_candidate"), ["category_id"], ["batch_no"]
    ).drop("batch_no")
    resolved_tables = {
        "category_parent": parents.filter(~is_own_parent()),
        "rejected_parent": _rejected_parents(parents),
        "product_similar": resolve_similar_links(
            store.read("similar_candidate"), store.read("product")
        ),
    }
    store.write(replace=apply_write_layout(resolved_tables))
