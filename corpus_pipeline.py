"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last preserves
its input columns, regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, crc32, inline, length, when

from shelfwise import build_session
from shelfwise.llm.decontamination import drop_contaminated, find_leaks
from shelfwise.llm.documents import WORD
from shelfwise.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from shelfwise.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from shelfwise.llm.packing import tokenize_into_pieces, pack_pieces
from shelfwise.llm.quality_rules import fit_log_ratios, evaluate_quality
from shelfwise.llm.queries import (
    END_ID,
    PACKING_TOKENIZER,
    read_corpus_table,
    get_tokenizer_path,
    read_trusted_ids,
)
from shelfwise.scratch import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, short, repetitive or dissimilar to those labelled as good."""
    return (
        evaluate_quality(docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir)))
        .filter("kept")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    One copy of a heavily duplicated text is therefore retained. A document that loses lines has ``n_chars`` recomputed,
    and is dropped if no words remain. All other rows are unchanged, including null and empty texts.
    """
    deduped_df = apply_bitmaps(
        docs, build_keep_bitmaps(docs, min_documents=10, keep_first=True)
    )
    is_unchanged = col("n_dropped") == 0
    text = col("kept_text")
    row = col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
        )
    filtered_df = deduped_df.filter(is_unchanged | text.rlike(WORD))
    return filtered_df.select(
        inline(array(when(is_unchanged, col("row")).otherwise(row)))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a verbatim or re-parameterised benchmark item. Null and empty texts are retained."""
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize rows into pieces and position them in 2,048-token sequences. A null text yields only the end id."""
    packed_df = pack_pieces(
        tokenize_into_pieces(docs, get_tokenizer_path(PACKING_TOKENIZER), END_ID)
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("out_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
