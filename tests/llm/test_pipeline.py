import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import queries
from shelfwise.llm.encoding import TOKEN_ID
from shelfwise.scratch import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    edge_case_rows,
    generate_text,
    write_table,
)
from tests.support import assert_same_rows, rows

FOOTER = generate_text("footer", 8)
QUESTION = generate_text("question", 20)
WITH_FOOTER = [(n, f"{generate_text(n, 90)}\n{FOOTER}") for n in range(12)]
LOW_QUALITY_ROWS = [
    (20, generate_text(20, 900).upper().replace(" ", "!! ")),
    (21, "ba de ki " * 40),
    (22, generate_text(22, 49)),
]
EXACT_DUPLICATES = [(n, generate_text("popular", 70)) for n in range(30, 42)]
NEAR_DUPLICATES = [
    (50, generate_text("near", 200)),
    (51, generate_text("near", 200) + " ba"),
]
CONTAMINATED_ROWS = [
    (60, f"{generate_text(60, 40)} {QUESTION} {generate_text(61, 40)}")
]
EDGE_CASE_ROWS = edge_case_rows(3_000)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    folder = tmp_path_factory.mktemp("corpus")
    write_table(
        folder,
        "labels",
        "doc_id long, quality int",
        [(n, 1) for n in range(-5, 12)] + [(20, 0), (21, None)],
    )
    write_table(folder, "benchmark", "item_id long, text string", [(1, QUESTION)])
    input_rows = (
        WITH_FOOTER
        + LOW_QUALITY_ROWS
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_ROWS
        + EDGE_CASE_ROWS
    )
    results = {
        "input": (
            docs := create_documents_df(spark, input_rows).withColumn(
                "n_chars", length("text").cast("long")
            )
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, str(folder)))
    return results


def collect_texts(docs) -> list[tuple]:
    return rows(docs.select("doc_id", "text"))


def test_each_stage_removes_only_expected_content(stages):
    prose_rows = [row for row in EDGE_CASE_ROWS if len((row[1] or "").split()) >= 50]
    assert_same_rows(
        collect_texts(stages["quality_rules"]),
        WITH_FOOTER
        + EXACT_DUPLICATES
        + NEAR_DUPLICATES
        + CONTAMINATED_ROWS
        + prose_rows,
    )
    unique_rows = [
        WITH_FOOTER[0],
        *((n, generate_text(n, 90)) for n in range(1, 12)),
        EXACT_DUPLICATES[0],
    ]
    assert_same_rows(
        collect_texts(stages["line_dedup"]),
        unique_rows + NEAR_DUPLICATES + CONTAMINATED_ROWS + prose_rows,
    )
    assert_same_rows(
        collect_texts(stages["near_dedup"]),
        [*unique_rows, NEAR_DUPLICATES[0], *CONTAMINATED_ROWS, *set(prose_rows)],
    )
    assert_same_rows(
        collect_texts(stages["decontamination"]),
        [*unique_rows, NEAR_DUPLICATES[0], *set(prose_rows)],
    )


def test_stages_preserve_schema_and_keep_n_chars_accurate(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert stages[name].dtypes == stages["input"].dtypes
        assert all(
            len(text) == n_chars
            for text, n_chars in rows(stages[name].select("text", "n_chars"))
        )


def test_packed_token_ids_decode_to_filtered_texts(stages):
    tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    pieces = rows(stages["packing"].select("doc_id", "doc_tokens", "start", "ids"))
    decoded = tokenizer.decode(
        np.frombuffer(b"".join(piece[-1] for piece in pieces), TOKEN_ID).tolist()
    )
    eos_token = tokenizer.decode([queries.END_ID])
    assert sorted(decoded.split(eos_token)[:-1]) == sorted(
        text for _, text in collect_texts(stages["decontamination"])
    )


def test_line_dedup_preserves_null_and_empty_texts(spark):
    assert_same_rows(
        collect_texts(
            corpus_pipeline.remove_repeated_lines(
                spark, create_documents_df(spark, EDGE_CASE_ROWS), "unused"
            )
        ),
        EDGE_CASE_ROWS,
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path, "labels", "doc_id long, quality int", [])
    write_table(tmp_path, "benchmark", "item_id long, text string", [])
    packed = corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
    )
    assert "sequence_id" in packed.columns and rows(packed) == []
