"""Shuffle small records as one binary block (``parcel``) per batch and bucket, instead of one Spark row per record."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, flatten

from formlens.llm.arrays import extend_hash, list_array, run_bounds

SHUFFLE_BLOCK_SCHEMA = "bucket int, parcel binary"

# Above this bucket count, records are shuffled in two stages through intermediate buckets.
MAX_DIRECT_BUCKETS = 1_024

# One occurrence of a key at a slot index in a document. ``repeated`` flags keys duplicated within the source batch.
OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u8"), ("doc_id", "<i8"), ("slot", "<i4"), ("repeated", "?")]
)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition 64-bit hashes into equal-width buckets, preserving key order."""
    return ((keys >> 32) * np.uint64(n_buckets) >> 32).astype(np.int32)


def make_records(layout: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``, the first of which must be an array. Omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), layout)
    for name, values in fields.items():
        records[name] = values
    return records


def serialize_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one shuffle block per bucket, byte-transposed for better compression."""
    order = np.argsort(buckets, kind="stable")
    byte_matrix = records.view(np.uint8).reshape(len(records), records.itemsize)[order]
    bounds = run_bounds(buckets[order])
    blocks = [
        byte_matrix[start:stop].T.tobytes() for start, stop in pairwise(bounds.tolist())
    ]
    return pa.record_batch(
        {
            "bucket": pa.array(buckets[order[bounds[:-1]]], pa.int32()),
            "parcel": pa.array(blocks, pa.binary()),
        }
    )


def unpack(parcels: pa.Table, layout: np.dtype) -> np.ndarray:
    """Deserialize shuffle blocks into a single structured array."""
    blocks = parcels["parcel"].to_pylist() or [b""]
    byte_matrices = [
        np.frombuffer(block, np.uint8).reshape(layout.itemsize, -1) for block in blocks
    ]
    return (
        np.ascontiguousarray(np.concatenate(byte_matrices, axis=1).T)
        .reshape(-1)
        .view(layout)
    )


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records of dtype ``layout`` to the buckets assigned by ``destination``.

    With many buckets, one block per sender and bucket would hold as little as a single record. In that case, each range
    of ``n_lanes = isqrt(n_buckets)`` buckets is routed through one intermediate bucket per lane. An intermediate bucket
    receives about as much data as a final one, optionally applies ``combine``, and reserializes its records.
    """

    layout: np.dtype
    n_buckets: int
    destination: Callable[[np.ndarray], np.ndarray]
    combine: Callable[[np.ndarray], np.ndarray] = np.asarray

    @property
    def n_lanes(self) -> int:
        return 1 if self.n_buckets <= MAX_DIRECT_BUCKETS else math.isqrt(self.n_buckets)

    def send(self, records: np.ndarray, sender_id: int) -> pa.RecordBatch:
        return serialize_by_bucket(
            records,
            self.destination(records) // self.n_lanes * self.n_lanes
            + sender_id % self.n_lanes,
        )

    def deliver(self, parcels: DataFrame) -> DataFrame:
        """Return the output of ``send`` as blocks keyed by final bucket, running the intermediate shuffle if needed."""

        def rebucket(blocks: pa.Table) -> pa.Table:
            records = self.combine(unpack(blocks, self.layout))
            return pa.table(serialize_by_bucket(records, self.destination(records)))

        return (
            parcels
            if self.n_lanes == 1
            else parcels.groupBy("bucket").applyInArrow(rebucket, SHUFFLE_BLOCK_SCHEMA)
        )


def _mark_duplicate_keys(occurrences: np.ndarray) -> np.ndarray:
    """Flag occurrences of duplicate keys in place and return the indices of all but one occurrence per key."""
    order = np.argsort(occurrences["key"])
    keys = occurrences["key"][order]
    duplicate_idx = np.flatnonzero(keys[1:] == keys[:-1])
    occurrences["repeated"][order[duplicate_idx]] = occurrences["repeated"][
        order[duplicate_idx + 1]
    ] = True
    return order[duplicate_idx + 1]


def serialize_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, slots: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize key occurrences into shuffle blocks for ``find_slots_with_duplicate_keys``.

    Each batch sends one occurrence per key to that key's bucket. The rest are already flagged as duplicates and are
    spread across buckets to avoid skew from hot keys.
    """
    occurrences = make_records(OCCURRENCE_DTYPE, key=keys, doc_id=doc_ids, slot=slots)
    duplicate_idx = _mark_duplicate_keys(occurrences)
    buckets = assign_buckets(keys, n_buckets)
    buckets[duplicate_idx] = assign_buckets(
        extend_hash(
            doc_ids[duplicate_idx].astype("u8"), slots[duplicate_idx].astype("u8") >> 6
        ),
        n_buckets,
    )
    return serialize_by_bucket(occurrences, buckets)


def find_slots_with_duplicate_keys(parcels: DataFrame) -> DataFrame:
    """Return (doc_id, slots) for slots whose key occurs more than once, omitting documents that have none."""

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        occurrences = unpack(bucket, OCCURRENCE_DTYPE)
        _mark_duplicate_keys(occurrences)
        duplicates = occurrences[occurrences["repeated"]]
        duplicates = duplicates[np.argsort(duplicates["doc_id"])]
        bounds = run_bounds(duplicates["doc_id"])
        return pa.table(
            {
                "doc_id": duplicates["doc_id"][bounds[:-1]],
                "slots": list_array(duplicates["slot"].copy(), bounds),
            }
        )

    duplicate_slots = parcels.groupBy("bucket").applyInArrow(
        find_duplicates, "doc_id long, slots array<int>"
    )
    return duplicate_slots.groupBy("doc_id").agg(
        flatten(collect_list("slots")).alias("slots")
    )
