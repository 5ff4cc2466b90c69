"""Deduplicate long substrings using longest previous factors in a partitioned suffix array.

A window's anchor is its minimizer: the substring of one third its length with the smallest hash. The anchor depends
only on the window's bytes and stays the same over a run of consecutive windows. Suffixes that share their first
``min_length`` bytes have the same anchor, so the suffix array can be split into independent partitions by anchor.

The first pass shuffles only the anchor hashes, since text with a unique anchor cannot be a duplicate. The second pass
shuffles the excerpts around the remaining anchors, and each task sorts their suffixes. An excerpt has a doc_id, a
start (byte offset) and content (UTF-8 bytes). Text order is by doc_id, then by offset.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    inline_outer,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from formlens.llm.arrays import (
    GOLDEN,
    binary_array,
    column,
    gather_ranges,
    list_array,
    mix_hash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
    run_bounds,
    rebatch_by_bytes,
    chunk_bounds,
)
from formlens.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    serialize_occurrences,
    find_slots_with_duplicate_keys,
)
from formlens.llm.tables import bucket_count, deduplicate_by_key, total_text_bytes
from formlens.runtime import spread

# --- Anchors: partition keys that co-locate identical text windows ---

# Hash windows in blocks that fit in the CPU cache.
BLOCK_WINDOWS = 2**14


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from one item to ``width`` items by repeated doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2


def _window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    hashes = data * np.uint64(GOLDEN)
    for shift in _doubling_shifts(width):
        hashes = hashes[:-shift] * np.uint64(pow(GOLDEN, shift, 2**64)) + hashes[shift:]
    return hashes


def _find_anchor_runs(
    data: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offset, anchor position and anchor hash for each run of windows that share an anchor."""
    anchor_length = max(1, window // 3)
    position_mask = np.uint64(2 ** (BLOCK_WINDOWS + window).bit_length() - 1)
    block_runs = [
        (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    ]
    for block_start in range(0, len(data) - window + 1, BLOCK_WINDOWS):
        hashes = _window_hashes(
            data[block_start : block_start + BLOCK_WINDOWS + window - 1], anchor_length
        )
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        for shift in _doubling_shifts(window - anchor_length + 1):
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        starts = run_bounds(minimizers)[:-1]
        local_positions = (minimizers[starts] & position_mask).astype(np.int64)
        block_runs.append(
            (
                block_start + starts,
                block_start + local_positions,
                hashes[local_positions],
            )
        )
    starts, positions, hashes = map(np.concatenate, zip(*block_runs))
    unique_indices = run_bounds(positions)[:-1]
    return starts[unique_indices], positions[unique_indices], hashes[unique_indices]


@dataclass(frozen=True)
class AnchorRuns:
    """All windows in a batch of documents, grouped into runs that share a key. Windows within a run are distinct."""

    data: np.ndarray
    offsets: np.ndarray
    doc_ids: np.ndarray
    row: np.ndarray
    position: np.ndarray
    length: np.ndarray
    key: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, window: int, hot_keys: np.ndarray) -> AnchorRuns:
        """Build a batch's runs. A window whose anchor is in ``hot_keys`` gets its own run, keyed by its full hash."""
        data, offsets = to_byte_buffer(batch["text"])
        starts, anchors, hashes = _find_anchor_runs(data, window)
        row = np.searchsorted(offsets, anchors, side="right") - 1
        stops = np.minimum(
            np.append(starts, len(data))[1:] + window - 1, offsets[row + 1]
        )
        starts = np.maximum(starts, offsets[row])
        key, length = mix_hash(hashes), stops - starts

        is_hot = np.searchsorted(hot_keys, key, side="right") > np.searchsorted(
            hot_keys, key
        )
        n_parts = np.where(length < window, 0, np.where(is_hot, length - window + 1, 1))
        position = concat_ranges(starts, n_parts)
        part_keys = np.repeat(key, n_parts)
        part_offsets = lengths_to_offsets(n_parts)
        hot_runs = np.flatnonzero(is_hot & (n_parts > 0))
        for start, stop in chunk_bounds(length[hot_runs], BLOCK_WINDOWS):
            runs = hot_runs[start:stop]
            window_hashes = _window_hashes(
                data[concat_ranges(starts[runs], length[runs])], window
            )
            valid_indices = concat_ranges(
                lengths_to_offsets(length[runs])[:-1], n_parts[runs]
            )
            part_keys[concat_ranges(part_offsets[runs], n_parts[runs])] = mix_hash(
                window_hashes[valid_indices]
            )
        part_lengths = np.repeat(np.where(is_hot, window, length), n_parts)
        return cls(
            data,
            offsets,
            column(batch, "doc_id"),
            np.repeat(row, n_parts),
            position,
            part_lengths,
            part_keys,
        )

    def first_of_each_document(self) -> np.ndarray:
        return np.searchsorted(self.row, np.arange(len(self.doc_ids)))

    def excerpts(self, run_indices: np.ndarray) -> pa.Table:
        """Return the bytes covered by each selected run as (doc_id, start, stop, key, content)."""
        row = self.row[run_indices]
        position = self.position[run_indices]
        length = self.length[run_indices]
        start = position - self.offsets[row]
        return pa.table(
            {
                "doc_id": self.doc_ids[row],
                "start": start.astype(np.int32),
                "stop": (start + length).astype(np.int32),
                "key": self.key[run_indices].view(np.int64),
                "content": binary_array(
                    gather_ranges(self.data, position, length),
                    lengths_to_offsets(length),
                ),
            }
        )


# --- Suffix arrays and longest previous factors over excerpts ---

# This byte never occurs in UTF-8, so it is safe to use as the suffix terminator.
TERMINATOR = 0xFF
COMPARISON_BATCH_SIZE = 4_096
TEXT_ORDER = [("doc_id", "ascending"), ("start", "ascending")]


def _match_with_previous_smaller(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the nearest preceding suffix that starts earlier in the text.

    Uses vectorized pointer jumping backwards through the suffix array, tracking the minimum LCP. A suffix's search
    stops and returns 0 once that minimum falls below ``min_length``.
    """
    link = np.arange(-1, len(lcp))
    min_lcp = np.concatenate([[0], lcp])
    active = np.arange(len(suffix_array))
    while len(
        active := active[
            (min_lcp[active] >= min_length)
            & (suffix_array[link[active]] > suffix_array[active])
        ]
    ):
        prev = link[active]
        min_lcp[active], link[active] = (
            np.minimum(min_lcp[active], min_lcp[prev]),
            link[prev],
        )
    return np.where(min_lcp >= min_length, min_lcp, 0)


def longest_previous_factors(
    suffixes: np.ndarray, lengths: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return the length of the longest prefix each suffix shares with an earlier one, or 0 if below ``min_length``.

    ``suffixes`` has one row per suffix in text order, padded with at least one terminator. The longest earlier
    match is at the previous or next smaller position in the suffix array (Crochemore and Ilie, 2008).
    """
    suffix_array = np.argsort(
        suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable"
    )
    lcp = lengths[suffix_array[1:]]
    for start in range(0, len(lcp), COMPARISON_BATCH_SIZE):
        batch_lcp = lcp[start : start + COMPARISON_BATCH_SIZE]
        sorted_suffixes = suffixes[suffix_array[start : start + len(batch_lcp) + 1]]
        is_mismatch = sorted_suffixes[1:] != sorted_suffixes[:-1]
        is_mismatch[:, -1] = True
        np.minimum(batch_lcp, is_mismatch.argmax(axis=1), out=batch_lcp)
    factors = np.empty(len(suffixes), np.int64)
    factors[suffix_array] = np.maximum(
        _match_with_previous_smaller(suffix_array, lcp, min_length),
        _match_with_previous_smaller(suffix_array[::-1], lcp[::-1], min_length)[::-1],
    )
    return factors


def _to_padded_matrix(excerpts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the excerpt contents as a terminator-padded byte matrix, along with their original lengths."""
    data, offsets = to_byte_buffer(excerpts["content"])
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max() + 1), TERMINATOR, np.uint8)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = data
    return matrix, lengths


def merge_spans(doc_ids: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Table:
    """Merge overlapping or adjacent byte ranges into (doc_id, start, stop) rows. Input must be in text order."""
    doc_offset = parent_indices(np.diff(run_bounds(doc_ids))) << 32
    max_stop = np.maximum.accumulate(stops + doc_offset)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts + doc_offset)[1:] > max_stop[:-1]
    first, last = is_boundary[:-1], is_boundary[1:]
    return pa.table(
        {
            "doc_id": doc_ids[first],
            "start": starts[first].astype("i4"),
            "stop": (max_stop - doc_offset)[last].astype("i4"),
        }
    )


def split_duplicate_excerpts(
    excerpts: pa.Table, min_length: int
) -> tuple[pa.Table, pa.Table]:
    """Return the spans of excerpts fully covered by a single previous factor, and the remaining excerpts.

    Only the first suffix of each excerpt is sorted. Anything that matches a duplicate also matches its source, so
    duplicates can be excluded from later suffix arrays.
    """
    excerpts = excerpts.sort_by(TEXT_ORDER)
    matrix, lengths = _to_padded_matrix(excerpts)
    is_duplicate = longest_previous_factors(matrix, lengths, min_length) == lengths
    doc_ids = column(excerpts, "doc_id")[is_duplicate]
    starts = column(excerpts, "start")[is_duplicate]
    return merge_spans(
        doc_ids, starts, starts + lengths[is_duplicate]
    ), excerpts.filter(~is_duplicate)


def previous_factor_spans(excerpts: pa.Table, min_length: int) -> pa.Table:
    """Return spans covered by previous factors of at least ``min_length`` bytes, searching all suffixes that long."""
    excerpts = excerpts.sort_by(TEXT_ORDER)
    matrix, lengths = _to_padded_matrix(excerpts)
    n_suffixes = lengths - min_length + 1
    row = parent_indices(n_suffixes)
    offset = concat_ranges(0, n_suffixes)
    padded = np.pad(matrix, ((0, 0), (0, n_suffixes.max())), constant_values=TERMINATOR)
    suffixes = sliding_window_view(padded, matrix.shape[1], axis=1)[row, offset]
    factors = longest_previous_factors(suffixes, lengths[row] - offset, min_length)
    matches = np.flatnonzero(factors)
    starts = column(excerpts, "start")[row[matches]] + offset[matches]
    return merge_spans(
        column(excerpts, "doc_id")[row[matches]], starts, starts + factors[matches]
    )


# --- Substring deduplication pipeline ---

MIN_LENGTH = 100

SPAN_SCHEMA = "doc_id long, start int, stop int"
EXCERPT_SCHEMA = f"{SPAN_SCHEMA}, key long, content binary"
DEDUPLICATED_TEXT_SCHEMA = (
    "spans array<struct<start: int, stop: int>>, kept binary, text string"
)

ANCHORS_PER_BUCKET = 500_000
EXCERPT_BATCH_BYTES = 16 * 2**20
SUFFIX_BATCH_SIZE = 8_192

# An anchor with at least HOT_ANCHOR_THRESHOLD distinct excerpts in the sample is hot, and its suffixes are partitioned
# individually. Sampling only reduces skew: any choice of hot anchors gives the same result.
SAMPLE_SHARE = 1 / 64
HOT_ANCHOR_THRESHOLD = 8
MAX_HOT_ANCHORS = 1_000_000


def _iter_excerpt_tables(runs: AnchorRuns, indices: np.ndarray) -> Iterator[pa.Table]:
    return (
        runs.excerpts(indices[start:stop])
        for start, stop in chunk_bounds(runs.length[indices], EXCERPT_BATCH_BYTES)
    )


def _find_hot_anchors(texts: DataFrame, min_length: int) -> np.ndarray:
    """Return the sorted keys of anchors that would cause partition skew, such as those in boilerplate text."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            runs = AnchorRuns.of(batch, min_length, np.zeros(0, np.uint64))
            for excerpts in _iter_excerpt_tables(runs, np.arange(len(runs.key))):
                yield from excerpts.to_batches()

    sample = texts.sample(SAMPLE_SHARE, seed=0).mapInArrow(
        extract_excerpts, EXCERPT_SCHEMA
    )
    counts = sample.groupBy("key").agg(
        count_distinct(xxhash64("content")).alias("size")
    )
    hot_keys = (
        counts.filter(col("size") >= HOT_ANCHOR_THRESHOLD)
        .orderBy(desc("size"), "key")
        .limit(MAX_HOT_ANCHORS)
    )
    return np.sort(column(hot_keys.toArrow(), "key").view(np.uint64))


def _find_candidate_excerpts(texts: DataFrame, min_length: int) -> DataFrame:
    """Return excerpts whose key occurs more than once. Duplicates within a batch become spans with null content."""
    spark = texts.sparkSession
    hot_keys = spark.sparkContext.broadcast(_find_hot_anchors(texts, min_length))
    n_buckets = bucket_count(
        spark, 3 * total_text_bytes(texts) / min_length, ANCHORS_PER_BUCKET
    )

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            runs = AnchorRuns.of(batch, min_length, hot_keys.value)
            slots = np.arange(len(runs.row)) - runs.first_of_each_document()[runs.row]
            yield serialize_occurrences(
                runs.key, runs.doc_ids[runs.row], slots, n_buckets
            )

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            runs = AnchorRuns.of(batch, min_length, hot_keys.value)
            slots = batch["slots"]
            run_indices = np.repeat(
                runs.first_of_each_document(), slots.value_lengths()
            ) + np.asarray(slots.flatten())
            for table in _iter_excerpt_tables(runs, np.sort(run_indices)):
                duplicates, remaining = split_duplicate_excerpts(table, min_length)
                synthetic_keys = mix_hash(
                    column(duplicates, "doc_id") + column(duplicates, "start")
                ).view(np.int64)
                duplicates = duplicates.append_column("key", [synthetic_keys])
                yield from duplicates.append_column(
                    "content", pa.nulls(len(duplicates), pa.binary())
                ).to_batches()
                yield from remaining.to_batches()

    candidate_slots = find_slots_with_duplicate_keys(
        texts.mapInArrow(emit_occurrences, SHUFFLE_BLOCK_SCHEMA)
    )
    return texts.join(candidate_slots, "doc_id").mapInArrow(
        extract_candidates, EXCERPT_SCHEMA
    )


def _find_spans_by_key(excerpts: pa.Table, min_length: int) -> Iterator[pa.RecordBatch]:
    """Find duplicate spans in batches of keys. Keys with one excerpt have no duplicate windows and are skipped."""
    excerpts = excerpts.sort_by("key")
    group_sizes = np.diff(run_bounds(column(excerpts, "key")))
    excerpts = excerpts.filter(np.repeat(group_sizes > 1, group_sizes))
    bounds = run_bounds(column(excerpts, "key"))
    n_suffixes = column(excerpts, "stop") - column(excerpts, "start") - min_length + 1
    for start, stop in chunk_bounds(
        np.add.reduceat(n_suffixes, bounds[:-1]), SUFFIX_BATCH_SIZE
    ):
        yield from previous_factor_spans(
            excerpts[bounds[start] : bounds[stop]], min_length
        ).to_batches()


def _find_repeated_spans(texts: DataFrame, min_length: int) -> DataFrame:
    """Return possibly overlapping (doc_id, start, stop) byte ranges covering all duplicates of earlier passages."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            yield batch.filter(batch["content"].is_null()).select(
                ["doc_id", "start", "stop"]
            )
            if len(incoming := pa.table(batch.drop_null())):
                duplicates, remaining = split_duplicate_excerpts(
                    pa.concat_tables([*pending, incoming]), min_length
                )
                is_last_key = column(remaining, "key") == incoming["key"][-1].as_py()
                pending = [remaining.filter(is_last_key)]
                yield from duplicates.to_batches()
                yield from _find_spans_by_key(
                    remaining.filter(~is_last_key), min_length
                )
        for excerpts in pending:
            yield from _find_spans_by_key(excerpts, min_length)

    partitioned = (
        _find_candidate_excerpts(texts, min_length)
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return partitioned.mapInArrow(find_spans, SPAN_SCHEMA)


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    """Merge each text's sorted spans and remove them from the text."""
    starts, stops = map(np.asarray, found.flatten().flatten())
    merged = merge_spans(
        parent_indices(np.asarray(found.value_lengths().fill_null(0))), starts, stops
    )
    rows, starts, stops = (column(merged, name) for name in merged.column_names)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    retained_bytes, decoded_texts = [], []
    for text, first, last in zip(texts.to_pylist(), offsets, offsets[1:]):
        segments = [
            text[start:stop]
            for start, stop in zip(
                [0, *stops[first:last]], [*starts[first:last], len(text)]
            )
        ]
        retained_bytes.append(b"".join(segments))
        decoded_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    spans = list_array(
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), offsets
    )
    fields = [
        spans,
        pa.array(retained_bytes, pa.binary()),
        pa.array(decoded_texts, pa.string()),
    ]
    return pa.StructArray.from_arrays(fields, ["spans", "kept", "text"])


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same ``text``. Matches may
    overlap, never cross document boundaries, and are evaluated against the original input, before any removal.

    Returns one row per document: doc_id, n_bytes, n_removed, ``spans`` (the maximal removed byte ranges), ``kept``
    (the remaining bytes) and ``text`` (those bytes decoded, dropping partial characters at span boundaries).

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Rows with a null ID are
    dropped, and duplicate IDs keep the lexicographically greatest text. Empty input returns an empty result. Texts
    are searched in full regardless of length.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )
    spans_by_doc = _find_repeated_spans(texts, min_length).groupBy("doc_id")
    spans_by_doc = spans_by_doc.agg(
        sort_array(collect_list(struct("start", "stop"))).alias("found")
    )
    result_struct = arrow_udf(_remove_spans, DEDUPLICATED_TEXT_SCHEMA)(
        col("text").cast("binary"), "found"
    )
    # The generator blocks predicate pushdown on its output, which would rerun the UDF on every text in a second worker.
    deduplicated = texts.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        inline_outer(array(result_struct)),
    )
    n_removed = (col("n_bytes") - F.length("kept")).alias("n_removed")
    return deduplicated.select("doc_id", "n_bytes", n_removed, "spans", "kept", "text")


# --- Job entry point ---


def repeated_passages(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Summarize each document's duplicate passages of at least 100 bytes, with a digest of the remaining bytes."""
    docs = spread(spark.read.parquet(f"{data}/documents.parquet"))
    summary = remove_repeats(docs).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    if output is None:
        return summary
    summary.write.parquet(output)
    return spark.read.parquet(output)
