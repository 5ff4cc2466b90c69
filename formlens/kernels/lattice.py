"""Enumerate integer vectors around a query in shells of increasing distance, and prune them with a Bloom filter.

A vector's two 64-bit keys are weighted sums of its coordinates, so a step in one dimension changes them by a known
delta.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from formlens.kernels.distances import dense

# Queries with a larger absolute value are skipped. Larger candidate values are clipped well outside any search radius.
MAX_VALUE = 2**24

# All bits for a key fall in one Bloom filter segment, so segments can be built independently.
SEGMENT_SHIFT = 20
SEGMENT_BYTES = 2**SEGMENT_SHIFT // 8
N_HASHES = 12

PROBE_BATCH_SIZE = 2**18


def _random_odd_integers(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)


_HASH_MULTIPLIERS = _random_odd_integers(1, N_HASHES)


def _segment_indices(keys: np.ndarray, n_segments: int) -> np.ndarray:
    return (((keys >> 32) * np.uint64(n_segments)) >> 32).view(np.int64)


def _bit_positions(keys: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    return ((keys * multiplier) >> (64 - SEGMENT_SHIFT)).view(np.int64)


def filter_segment(points: pa.Table) -> pa.Table:
    """Build the Bloom filter ``bits`` for keys that all belong to the same ``segment``."""
    keys = points["key"].to_numpy().view(np.uint64)
    is_set = np.zeros(8 * SEGMENT_BYTES, bool)
    for multiplier in _HASH_MULTIPLIERS:
        is_set[_bit_positions(keys, multiplier)] = True
    return pa.table(
        {
            "segment": points["segment"][:1],
            "bits": [np.packbits(is_set, bitorder="little").tobytes()],
        }
    )


def _probe_bloom_filter(keys: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that pass the Bloom filter. Most are rejected at the first bit."""
    indices = np.arange(len(keys))
    starts = _segment_indices(keys, len(bloom)) * SEGMENT_BYTES
    for multiplier in _HASH_MULTIPLIERS:
        bits = _bit_positions(keys, multiplier)
        passed = np.flatnonzero(
            (
                (bloom.take(starts + (bits >> 3)) >> (bits.astype(np.uint8) & 7)) & 1
            ).view(bool)
        )
        indices = indices[passed]
        starts = starts[passed]
        keys = keys[passed]
    return indices


class Lattice:
    """Integer offsets grouped into shells by squared distance, from 0 up to ``reach``.

    Enumeration stops before the first shell with more than ``max_offsets`` offsets. ``lows`` and ``highs`` must bound
    all vectors, including queries. In a binary dimension, a step flips the value.
    """

    def __init__(
        self,
        lows: Sequence[float],
        highs: Sequence[float],
        reach: int,
        max_offsets: int,
    ) -> None:
        self._highs = np.array(highs)
        self._factors = _random_odd_integers(0, 2, len(highs))
        self._is_binary = np.array([high - low == 1 for low, high in zip(lows, highs)])
        moves = [(0, 0)]
        for dim, (low, high) in enumerate(zip(lows, highs)):
            steps = [
                step for step in range(1, math.isqrt(reach) + 1) if step <= high - low
            ]
            moves += [
                (dim, sign * step)
                for step in steps
                for sign in ((1,) if self._is_binary[dim] else (1, -1))
            ]
        self._places, self._steps = np.array(moves).T

        # Each offset is a row of move ids in ascending dimension order, left-padded with move 0 (a no-op).
        self._shells = [np.zeros((1, 1), int)]
        for sq_dist in range(1, reach + 1):
            offsets = [np.zeros((0, sq_dist + 1), int)]
            for move_id, (dim, step) in enumerate(moves):
                if 0 < step * step <= sq_dist and sum(map(len, offsets)) <= max_offsets:
                    inner = self._shells[sq_dist - step * step]
                    inner = inner[
                        (inner[:, -1] == 0) | (self._places[inner[:, -1]] < dim)
                    ]
                    offsets.append(
                        np.pad(
                            inner,
                            ((0, 0), (step * step - 1, 1)),
                            constant_values=(0, move_id),
                        )
                    )
            if sum(map(len, offsets)) > max_offsets:
                break
            self._shells.append(
                np.vstack(offsets).astype(np.min_scalar_type(len(moves)))
            )

    def _keys(self, vectors: np.ndarray) -> np.ndarray:
        int_vectors = np.clip(vectors, -2 * MAX_VALUE, 2 * MAX_VALUE).astype(np.int64)
        return self._factors @ int_vectors.view(np.uint64).T

    def keyed(
        self, batches: Iterable[pa.RecordBatch], n_segments: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield each vector's ``members``, its ``key`` and ``check`` hashes, and its Bloom filter ``segment``."""
        for batch in filter(len, batches):
            key, check = self._keys(dense(batch["vector"]))
            keys = {
                "key": key.view(np.int64),
                "check": check.view(np.int64),
                "segment": _segment_indices(key, n_segments),
            }
            yield pa.record_batch({"members": batch["members"], **keys})

    def probes(
        self, batches: Iterable[pa.RecordBatch], bloom: np.ndarray, k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield neighbour keys that pass the Bloom filter, scanning whole shells until a query has at least ``k``."""
        for batch in filter(len, batches):
            vectors = dense(batch["vector"])
            keys = self._keys(vectors)
            steps = (
                np.where(self._is_binary & (vectors == self._highs), -1, 1)[
                    :, self._places
                ]
                * self._steps
            )
            deltas = self._factors[:, None, self._places] * steps.astype(np.uint64)
            n_found = np.where(np.abs(vectors).max(axis=1) <= MAX_VALUE, 0, k)
            for sq_dist, shell in enumerate(self._shells):
                pending = np.flatnonzero(n_found < k)
                moves = shell.T[1:].astype(np.intp, order="C")
                hits = []
                for chunk in np.array_split(
                    pending, 1 + len(pending) * len(shell) // PROBE_BATCH_SIZE
                ):
                    probe_keys = np.repeat(keys[0, chunk, None], len(shell), axis=1)
                    chunk_deltas = deltas[0, chunk]
                    for move_ids in moves:
                        probe_keys += chunk_deltas.take(move_ids, axis=1)
                    query_idx, offset_idx = np.divmod(
                        _probe_bloom_filter(probe_keys.ravel(), bloom),
                        max(1, len(shell)),
                    )
                    hits.append((chunk[query_idx], offset_idx))
                query_idx, offset_idx = map(np.concatenate, zip(*hits))
                key, check = (
                    keys[:, query_idx]
                    + deltas[:, query_idx, moves[:, offset_idx]].sum(axis=1)
                ).astype(np.int64)
                n_found += np.bincount(query_idx, minlength=len(batch))
                query_cols = {
                    name: batch[name].take(query_idx) for name in ("point", "metric")
                }
                yield pa.record_batch(
                    {
                        **query_cols,
                        "key": key,
                        "check": check,
                        "squared": np.full(len(query_idx), sq_dist),
                    }
                )
