"""Score document quality with a byte-level convolutional network trained on labelled documents."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from shelfwise.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    split_into_chunks,
    train_network,
)
from shelfwise.llm.documents import sample_by_hash
from shelfwise.llm.tasks import map_texts


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_chunks: int = 16,
    steps: int = 800,
) -> ByteNetwork:
    """Train the classifier on documents with a ``label`` of 0 or 1, joined on ``doc_id``.

    The training set is capped at ``max_examples`` labelled ids, sampled by hash, and ``max_chunks`` evenly spaced
    chunks per document. With the defaults, this is at most 16 MB regardless of corpus size.

    Null ids, null labels and labels with no matching document are ignored. Duplicate ids are deduplicated, keeping the
    minimum label. If there are no training examples, the network predicts 0.5 for every text.
    """
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.min("label").alias("label")),
        "doc_id",
        max_examples,
    )

    def sample_chunks(text: bytes) -> list[tuple]:
        chunks = split_into_chunks(text)
        return [
            (
                chunks[
                    np.linspace(
                        0, len(chunks) - 1, min(len(chunks), max_chunks), dtype=int
                    )
                ].tobytes(),
            )
        ]

    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    example_key = struct("doc_id", "label").alias("example")
    chunked_docs = map_texts(
        labelled_docs,
        lambda: sample_chunks,
        "chunks binary",
        as_bytes=True,
        key=example_key,
    )
    examples = sorted(
        chunked_docs.groupBy("example").agg(F.min("chunks").alias("chunks")).collect()
    )
    texts = [
        np.frombuffer(row.chunks, np.uint8).reshape(-1, CHUNK_BYTES) for row in examples
    ]
    return train_network(texts, [row.example.label for row in examples], steps)


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Return each document's ``score``: the probability of label 1, predicted solely from the bytes of its full text.

    Null or empty text is scored as one padding chunk. Returns one row per input row; identical texts score the same.
    """
    return map_texts(
        docs,
        lambda: lambda text: [(network.probability(text),)],
        "score double",
        as_bytes=True,
    )
