"""Pack tokenized documents into fixed-capacity training sequences with very little padding.

``tokenize_into_pieces`` tokenizes and splits documents, ``pack_pieces`` assigns pieces to sequences by length, and
``assemble_sequences`` concatenates their ids. Bin packing uses the minimum bin slack heuristic (Gupta and Ho, 1999),
which fills each sequence with the lengths that leave the least unused space.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from shelfwise.llm.encoding import TOKEN_ID, load_encoder
from shelfwise.llm.tasks import map_texts
from shelfwise.operators.numbering import assign_ids
from shelfwise.scratch import materialize


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, eos_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of ``capacity`` tokens plus a remainder.

    Each piece has ``doc_id``, ``start``, ``length``, ``ids`` and its document's ``doc_tokens``. ``tokenizer_file`` is
    in the ``tokenizers`` JSON format and is read on the driver. Special token strings in the input are encoded as
    ordinary text. A null or empty text yields only ``eos_id``. Rows are not deduplicated.
    """
    encoder_factory = load_encoder(tokenizer_file)
    eos_bytes = np.array([eos_id], TOKEN_ID).tobytes()

    def init_task():
        encode = encoder_factory()

        def tokenize_and_split(text: str) -> Iterator[tuple]:
            ids = np.frombuffer(encode(text) + eos_bytes, TOKEN_ID)
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                yield start, len(piece), piece.tobytes(), len(ids)

        return tokenize_and_split

    return map_texts(
        docs, init_task, "start long, length long, ids binary, doc_tokens long"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pool_size: int = 20_000
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` in that sequence. Offsets are contiguous; sequence ids are not.

    Pieces are ordered by a hash of ``doc_id`` and ``start`` and split into pools of ``pool_size``, each packed in one
    task. This mixes sources and makes the result independent of input partitioning. Pieces are never split or dropped,
    including duplicates and those with null ids. A length outside 1 to ``capacity`` fails the job.
    """
    keyed = materialize(
        pieces.select(
            monotonically_increasing_id().alias("piece_no"), struct("*").alias("piece")
        )
    )
    lengths = keyed.select("piece.doc_id", "piece.start", "piece.length", "piece_no")
    ranked = assign_ids(
        lengths, [xxhash64("doc_id", "start"), *lengths.columns], "turn", start=0
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("turn")
        sizes = pool["length"].to_pylist()
        sequence_ids, offsets = np.zeros((2, len(sizes)), np.int64)
        for sequence_id, indices in enumerate(
            pack_minimum_slack_bins(sizes, capacity), pool["turn"][0].as_py()
        ):
            offset = 0
            for index in indices:
                sequence_ids[index], offsets[index] = sequence_id, offset
                offset += sizes[index]
        return pa.table(
            {
                "piece_no": pool["piece_no"],
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    pools = ranked.select(
        expr(f"turn DIV {pool_size}").alias("pool"), "turn", "length", "piece_no"
    ).groupBy("pool")
    assignments = pools.applyInArrow(
        pack_pool, "piece_no long, sequence_id long, offset long"
    )
    packed_piece = (
        col("piece")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        keyed.join(assignments, "piece_no")
        .select(packed_piece.alias("placed"))
        .select("placed.*")
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ``ids``, and the ``offsets`` and ``doc_ids`` of its pieces.

    Sequences are padded to ``capacity`` unless their length is a power of two, which fits a batch of shorter sequences.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, capacity - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = unhex(
        repeat(lit(np.array([pad_id], TOKEN_ID).tobytes().hex()), pad_length)
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
    )


def pack_minimum_slack_bins(sizes: list[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``sizes``.

    Each bin holds the longest remaining item plus the subset of other items that minimizes slack.
    """
    pending: dict[int, list[int]] = {}
    lengths: list[int] = []
    for index, size in enumerate(sizes):
        if size is None or not 0 < size <= capacity:
            raise ValueError(
                f"A piece of length {size} does not fit a sequence of {capacity}."
            )
        if size not in pending:
            insort(lengths, size)
        pending.setdefault(size, []).append(index)

    while lengths:
        longest = lengths[-1]
        candidates = reversed(lengths[: bisect_right(lengths, capacity - longest)])
        counts = solve_bounded_subset_sum(
            ((size, len(pending[size]) - (size == longest)) for size in candidates),
            capacity - longest,
        )
        counts[longest] += 1
        for _ in range(
            min(len(pending[size]) // count for size, count in counts.items())
        ):
            yield [
                pending[size].pop() for size in sorted(counts.elements(), reverse=True)
            ]
        for size in counts:
            if not pending[size]:
                lengths.remove(size)


def solve_bounded_subset_sum(
    items: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each (length, available count) item to select to maximize the sum within ``capacity``.

    Bit s of ``reachable`` is set if the sum s is reachable. Counts use binary splitting into batches of 1, 2, 4, etc.
    Backtracking selects a batch only if the sum is unreachable without it, which favors earlier lengths.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, available in items:
        available = min(available, capacity // length)
        batch_size = 1
        while available:
            batch_size = min(batch_size, available)
            history.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            available = available - batch_size
            batch_size = 2 * batch_size
        if reachable >> capacity:
            break

    counts = Counter()
    target = reachable.bit_length() - 1
    for length, batch_size, prev_reachable in reversed(history):
        if not prev_reachable >> target & 1:
            counts[length] += batch_size
            target -= length * batch_size
    return counts
