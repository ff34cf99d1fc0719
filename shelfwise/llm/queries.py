"""Reports that each run one corpus operator over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and
``pages`` (page_id, url, html) as ``<name>.parquet``. Reports return counts, decisions and checksums instead of text.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfwise.llm.decontamination import find_leaks, mark_contaminated
from shelfwise.llm.license_templates import FAMILY_NAMES
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from shelfwise.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from shelfwise.llm.packing import tokenize_into_pieces, pack_pieces
from shelfwise.llm.personal_data import fit_detector, redact_personal_data
from shelfwise.llm.quality_classifier import fit_classifier, score_quality
from shelfwise.llm.quality_rules import fit_log_ratios, evaluate_quality
from shelfwise.llm.span_candidates import STRICT_KINDS
from shelfwise.llm.span_examples import generate_synthetic_examples
from shelfwise.llm.token_counts import count_tokens
from shelfwise.llm.url_filter import ALLOW, BLOCK, filter_urls
from shelfwise.sources.catalog import table_path

# Default URL rules as (action, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)

# Default tokenizer files, and the end-of-document token id used for packing.
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_MODEL = "piece_bpe_32k.model"
END_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .filter(col("quality") == 1)
        .select("doc_id")
    )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels and best match score. Base columns cover only bare family-name matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    family_matches = F.filter(
        "matches",
        lambda match: match["template"].isin(
            [template.name for template in FAMILY_NAMES]
        ),
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(family_matches).cast("long").alias("n_base"),
        array_min(family_matches["first_word"]).alias("first_word"),
        array_max(family_matches["first_word"]).alias("last_word"),
        format_labels(family_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum of the strict matches."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    def count_strict_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    strict_spans = F.filter("spans", lambda span: span["is_strict"])
    redacted_docs = redact_personal_data(
        read_corpus_table(spark, data_dir, "documents"),
        fit_detector(generate_synthetic_examples()),
    )
    return redacted_docs.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("redacted_text", 256).alias("redacted_sha256"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated and which benchmark items it leaks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mark_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def url_report(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Report whether each page is allowed or blocked, either directly by a rule or through an alias."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    rules_table = spark.range(1).select(
        inline(
            rules_array.cast("array<struct<action string, host string, path string>>")
        )
    )
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), rules_table)


def repeated_line_report(
    spark: SparkSession, data_dir: str, min_documents: int = 10
) -> DataFrame:
    """Count each document's lines dropped for occurring in at least ``min_documents`` documents; checksum the rest."""
    docs = read_corpus_table(spark, data_dir, "documents")
    checksum = sha2(coalesce("kept_text", lit("")), 256).alias("kept_sha256")
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents)).select(
        "row.doc_id", "n_lines", "n_dropped", checksum
    )


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Report each document's connected component of near-duplicates and whether it is kept after deduplication."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words, threshold)).drop(
        "document"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, its similarity to the trusted documents, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_docs = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )
    return scored_docs.select("row.doc_id", "*").drop("row")


def token_count_report(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's byte and token counts."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        model_file or get_tokenizer_path(COUNTING_MODEL),
    )


def packing_report(
    spark: SparkSession,
    data_dir: str,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Report the position of each document piece in the packed sequences, with a checksum of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_into_pieces(
        docs, tokenizer_file or get_tokenizer_path(PACKING_TOKENIZER), END_ID, capacity
    )
    checksummed_pieces = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksummed_pieces, capacity)


def quality_score_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Report each document's predicted quality score. A deterministic 25% of ids is held out as a test set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    return score_quality(docs, fit_classifier(docs, labels.filter(~is_holdout))).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
