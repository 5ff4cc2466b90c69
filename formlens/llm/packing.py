"""Pack tokenised documents into training sequences with little padding and few document splits.

Uses minimum bin slack (Gupta and Ho, 1999): each context window gets the remaining pieces that best fill it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from formlens.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
    release_memory,
    rebatch_by_bytes,
    chunk_bounds,
)
from formlens.llm.tokenizing import TOKEN_ID_DTYPE, Encoder, read_model

# --- Bin packing by minimum bin slack ---


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document with index ``document``."""

    document: int
    start: int
    length: int


def solve_bounded_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Return how many of each length to select from (length, count) pairs to maximise the sum within ``capacity``.

    Uses a bitset in which bit s marks the sum s as reachable. Each count is split into chunks of 1, 2, 4 and so on,
    and backtracking through the chunks recovers the selection. Lengths listed earlier are preferred.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    chunks = []
    for length, count in length_counts:
        count, size = min(count, capacity // length), 1
        while size := min(size, count):
            chunks.append((length, size, reachable))
            reachable |= (reachable << length * size) & mask
            count, size = count - size, 2 * size
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, size, reachable_before in reversed(chunks):
        if not reachable_before >> total & 1:
            selected[length] += size
            total -= length * size
    return selected


class _PendingPieces:
    """Pieces not yet assigned to a window, indexed by length. Bit n of ``lengths`` is set if any has length n."""

    def __init__(self):
        self.pieces: dict[int, list[Piece]] = {}
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.pieces.setdefault(piece.length, []).append(piece)
        self.lengths |= 1 << piece.length

    def take(self, length: int) -> Piece:
        if len(self.pieces[length]) == 1:
            self.lengths ^= 1 << length
        return self.pieces[length].pop()

    def take_longest(self) -> Piece:
        return self.take(self.lengths.bit_length() - 1)

    def fitting(self, max_length: int) -> Iterator[tuple[int, int]]:
        """Yield (length, count) up to ``max_length``, longest first to save short pieces for the final gaps."""
        while (
            max_length := (self.lengths & (2 << max_length) - 1).bit_length() - 2
        ) >= 0:
            yield max_length + 1, len(self.pieces[max_length + 1])


def fill_windows(
    lengths: Iterable[int], capacity: int, max_slack: int
) -> Iterator[list[Piece]]:
    """Pack documents of the given ``lengths`` into windows of at most ``capacity``, using each token exactly once.

    Long documents are first split into full windows. Each later window starts with the longest remaining piece and is
    filled by ``solve_bounded_subset_sum``. A piece is split to fill the gap only if the gap exceeds ``max_slack``.
    """
    pending = _PendingPieces()
    for doc_idx, length in enumerate(lengths):
        remainder = length % capacity
        yield from (
            [Piece(doc_idx, start, capacity)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            pending.add(Piece(doc_idx, length - remainder, remainder))
    while pending.lengths:
        window = [pending.take_longest()]
        free_capacity = capacity - window[0].length
        window += map(
            pending.take,
            solve_bounded_subset_sum(
                pending.fitting(free_capacity), free_capacity
            ).elements(),
        )
        slack = capacity - sum(piece.length for piece in window)
        if slack > max_slack and pending.lengths:
            doc_idx, start, length = pending.take_longest()
            window.append(Piece(doc_idx, start, slack))
            pending.add(Piece(doc_idx, start + slack, length - slack))
        yield window


# --- Sequence packing pipeline ---

CONTEXT_LENGTH = 1_024
TOKENIZER = "byte_bpe_50k.json"

# Each task packs one pool of documents at a time to bound its memory use.
POOL_TOKENS = 2 * 2**20
TOKENIZE_BATCH_BYTES = 2 * 2**20
TOKENS_PER_BATCH = 2**18

# A sequence ID holds the partition ID in its high bits and a per-partition counter in this many low bits.
SEQUENCE_BITS = 32

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[pa.Table]:
    """Tokenise the batches and yield tables (doc_id, partition, ids) of about ``POOL_TOKENS`` tokens."""
    pool, n_tokens = [], 0
    for batch in rebatch_by_bytes(batches, TOKENIZE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        terminated_ids = binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        pool.append(batch.drop_columns("text").append_column("ids", terminated_ids))
        if (n_tokens := n_tokens + len(ids) + len(batch)) >= POOL_TOKENS:
            yield pa.Table.from_batches(pool)
            pool, n_tokens = [], 0
    if pool:
        yield pa.Table.from_batches(pool)


def _pieces(
    pool: pa.Table, first_sequence_id: int, window: int, max_slack: int
) -> Iterator[pa.RecordBatch]:
    data, byte_offsets = to_byte_buffer(pool["ids"])
    ids = data.view(TOKEN_ID_DTYPE)
    doc_offsets = byte_offsets // TOKEN_ID_DTYPE.itemsize
    doc_ids = pool["doc_id"].combine_chunks()
    doc_tokens = np.diff(doc_offsets)
    windows = list(fill_windows(doc_tokens.tolist(), window, max_slack))
    doc_idx, start, length = np.array(
        [piece for pieces in windows for piece in pieces]
    ).T
    n_pieces = np.array([len(pieces) for pieces in windows])
    sequence_idx = parent_indices(n_pieces)
    piece_offsets = lengths_to_offsets(length)
    offset = (
        piece_offsets[:-1] - piece_offsets[lengths_to_offsets(n_pieces)[sequence_idx]]
    )
    for bounds in chunk_bounds(length, TOKENS_PER_BATCH):
        chunk = slice(*bounds)
        tokens = ids[
            concat_ranges(doc_offsets[doc_idx[chunk]] + start[chunk], length[chunk])
        ]
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_idx[chunk]),
                "start": start[chunk],
                "length": length[chunk],
                "doc_tokens": doc_tokens[doc_idx[chunk]],
                "sequence_id": first_sequence_id + sequence_idx[chunk],
                "offset": offset[chunk],
                "ids": binary_array(tokens, lengths_to_offsets(length[chunk])),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer: str = TOKENIZER,
    window: int = CONTEXT_LENGTH,
    end_id: int = 0,
    max_slack: int | None = None,
) -> DataFrame:
    """Tokenise the documents (``doc_id``, ``text``), append ``end_id`` to each, and pack them into sequences.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset (within the sequence, with no
    gaps) and ids (little-endian 32-bit). Every token belongs to exactly one piece. Each sequence except the last in a
    pool is at most ``max_slack`` tokens shorter than ``window``; the default is ``window // 256``. With
    ``max_slack=window``, only documents longer than a window are split.

    Partitions are packed independently, without a shuffle. The result depends on partitioning but not on row order
    within a partition, so task retries are deterministic. Repartition first to mix sources or merge small files.

    A null or empty text produces one token. Duplicate rows and rows with a null ID are packed like any other, long
    texts span as many sequences as needed, and empty input produces empty output.
    """
    max_slack = window // 256 if max_slack is None else max_slack
    if window < 1 or max_slack < 0:
        raise ValueError("window must be positive and max_slack not negative")
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        next_sequence_id = first_batch["partition"][0].as_py() << SEQUENCE_BITS
        for pool in _iter_token_pools(
            chain([first_batch], batches), Encoder(model.value), end_id
        ):
            for pieces in _pieces(pool, next_sequence_id, window, max_slack):
                next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces
        release_memory()

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn("partition", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens, the start offsets of its pieces, and its token IDs.

    Sequences are padded to ``window``, unless their length is a power of two and they can be batched without padding.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded = rpad(
        ids,
        window * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("offsets"),
        ids.alias("ids"),
    )


# --- Job entry point ---


def packed_pieces(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token IDs."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    pieces = pack_documents(docs).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    if output is None:
        return pieces
    pieces.write.parquet(output)
    return spark.read.parquet(output)
