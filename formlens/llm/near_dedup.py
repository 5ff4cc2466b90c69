"""Near-duplicate document detection with b-bit MinHash (Li and Konig, 2010).

Documents that share an LSH band and have similar packed signatures form candidate clusters. Only their texts are
shuffled, per cluster rather than per pair, and matches are verified on the full shingle sets. In both stages, tasks
process tiles of bounded size, compare only members that are not yet connected, and return a spanning forest.

Pages generated from one template have similar signatures even when few of them match. These clusters are subdivided
by prefix filtering on their rarest shingles (Xiao et al., 2008), which prunes almost all pairs and loses no matches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from formlens.llm.arrays import (
    binary_array,
    column,
    extend_hash,
    list_array,
    mix_hash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
    run_bounds,
    rebatch_by_bytes,
    chunk_bounds,
    word_hashes,
)
from formlens.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    serialize_occurrences,
    find_slots_with_duplicate_keys,
)
from formlens.llm.tables import bucket_count, join_by_id, deduplicate_by_key
from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.runtime import (
    checkpoint,
    get_shuffle_partitions,
    create_small_dataframe,
    spread,
)

# --- Shingling and MinHash signatures ---

SHINGLE_BATCH_BYTES = 2**20
SHINGLE_BATCH_SIZE = 512


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit word n-gram hashes. Texts shorter than ``n_words`` get one shingle."""
    chunks = (
        texts[slice(*bounds)]
        for bounds in chunk_bounds(
            np.asarray(pc.binary_length(texts)), SHINGLE_BATCH_BYTES
        )
    )
    return [shingles for chunk in chunks for shingles in _shingle_batch(chunk, n_words)]


def _shingle_batch(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    words, lengths = word_hashes(texts)
    ngram_hashes = [words]
    for shift in range(1, n_words):
        ngram_hashes.append(extend_hash(ngram_hashes[-1][:-1], words[shift:]))
    shingle_sets = []
    for start, length in zip(lengths_to_offsets(lengths).tolist(), lengths.tolist()):
        width = max(1, min(length, n_words))
        shingles = np.sort(ngram_hashes[width - 1][start : start + length - width + 1])
        shingle_sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return shingle_sets


@dataclass(frozen=True)
class MinHash:
    """A b-bit MinHash scheme that computes ``n_hashes`` min-hashes per set and keeps ``bits`` bits of each.

    A pair with similarity ``threshold`` is missed if it shares no band or its estimated similarity is too low. Each
    happens with probability at most ``miss_rate``, and both probabilities drop sharply as similarity increases.
    """

    threshold: float
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.bits not in (1, 2, 4, 8) or self.n_hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the signature must fill whole 64-bit words"
            )

    @property
    def n_bytes(self) -> int:
        return self.n_hashes * self.bits // 8

    @property
    def overlap_share(self) -> tuple[int, int]:
        """The minimum ``|A & B| / (|A| + |B|)`` that meets the threshold, as (numerator, denominator)."""
        threshold = Fraction(self.threshold).limit_denominator(10**9)
        return (threshold / (1 + threshold)).as_integer_ratio()

    @property
    def band_size(self) -> int:
        """The largest number of min-hashes per band that stays within ``miss_rate``."""
        sizes = range(1, self.n_hashes + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - self.threshold**n) ** (self.n_hashes // n) <= self.miss_rate
            ),
            default=1,
        )

    @property
    def n_bands(self) -> int:
        return self.n_hashes // self.band_size

    @property
    def min_estimate(self) -> float:
        """The estimate cutoff that rejects a pair at the threshold with probability at most ``miss_rate``."""
        p_match = self.threshold + (1 - self.threshold) / 2**self.bits
        n = self.n_hashes
        cdf = 0.0
        for n_equal in range(n + 1):
            cdf += (
                math.comb(n, n_equal)
                * p_match**n_equal
                * (1 - p_match) ** (n - n_equal)
            )
            if cdf > self.miss_rate:
                break
        return self._corrected(n_equal)

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of min-hashes per set, rehashed so that their low bits are uniformly distributed."""
        multipliers = mix_hash(np.arange(1, self.n_hashes + 1)).astype(np.uint32) | 1
        min_hashes = np.full((len(shingle_sets), self.n_hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
                permuted = (
                    shingles[start : start + SHINGLE_BATCH_SIZE, None].astype(np.uint32)
                    * multipliers
                )
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix_hash(min_hashes)

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Compute one key per band from the untruncated min-hashes, so dissimilar sets almost never collide."""
        bands = min_hashes[:, : self.n_bands * self.band_size].reshape(
            len(min_hashes), self.n_bands, self.band_size
        )
        keys = np.arange(self.n_bands, dtype=np.uint64)
        for i in range(self.band_size):
            keys = extend_hash(keys, bands[..., i])
        return keys

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the min-hashes into 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (min_hashes % 2**self.bits).reshape(
            len(min_hashes), self.n_hashes // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs by counting their mismatched b-bit fields."""
        mismatches = left ^ right
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> 2**step
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.n_hashes - np.bitwise_count(mismatches & low_bit_mask).sum(axis=1)
        )

    def _corrected(self, n_equal: np.ndarray | int) -> np.ndarray | float:
        """Convert a count of equal fields to a similarity estimate, correcting for random b-bit collisions."""
        p_collision = 1 / 2**self.bits
        return (n_equal / self.n_hashes - p_collision) / (1 - p_collision)


# --- Distributed connected components ---

EDGE_SCHEMA = "node long, other long"

# Graphs are contracted to at most this many edges, which a single task can process in tens of megabytes.
MAX_EDGES_IN_A_TASK = 500_000


class UnionFind:
    """Union-find over an array of node IDs. Methods take indices into that array."""

    def __init__(self, nodes: np.ndarray):
        self._names, self._number = np.unique(nodes, return_inverse=True)
        self._root = np.arange(len(self._names))

    def roots(self, places: np.ndarray) -> np.ndarray:
        return self._root[self._number[places]]

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while ((a := self.roots(left)) != (b := self.roots(right))).any():
            np.minimum.at(self._root, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._root[self._root]) != self._root).any():
                self._root = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the smallest node in its component."""
        is_child = self._root != np.arange(len(self._root))
        return pa.record_batch(
            {"node": self._names[is_child], "other": self._names[self._root[is_child]]}
        )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        forest = UnionFind(
            np.concatenate([column(edges, "node"), column(edges, "other")])
        )
        forest.join(np.arange(len(edges)), np.arange(len(edges), 2 * len(edges)))
        yield forest.stars()


def remap_column_values(
    df: DataFrame, col_name: str, mapping: DataFrame, row_key: str
) -> DataFrame:
    """Replace values in ``col_name`` using the materialised ``mapping`` (old, new), keeping unmapped values."""
    joined = join_lookup(
        df,
        mapping.toDF(col_name, "_new"),
        col_name,
        mapping.count() * NARROW_ROW_BYTES,
        [row_key],
    )
    return joined.withColumn(col_name, coalesce("_new", col_name)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for ``edges`` (node, other). Each component's smallest node is its ID and is omitted.

    Large graphs are contracted by mapping each node to the lowest-hash node among itself and its neighbours. Each
    round removes a constant fraction of the nodes, regardless of graph topology (Bogeholz et al., 2020).
    """
    return _find_components_recursive(edges, 0)


def _find_components_recursive(edges: DataFrame, depth: int) -> DataFrame:
    edges = checkpoint(
        edges.filter(col("node") != col("other")).select("node", "other").distinct()
    )
    if edges.count() <= MAX_EDGES_IN_A_TASK:
        return checkpoint(
            edges.coalesce(1)
            .mapInArrow(_find_local_components, EDGE_SCHEMA)
            .toDF("node", "component")
        )

    def priority(col_name: str):
        return struct(
            xxhash64(lit(depth), col_name).alias("hash"), col(col_name).alias("name")
        )

    adjacency = edges.union(edges.select("other", "node")).groupBy("node")
    mapping = checkpoint(
        adjacency.agg(
            F.min(least(priority("node"), priority("other")))["name"].alias("component")
        )
    )
    contracted = remap_column_values(
        remap_column_values(edges, "node", mapping, "other"), "other", mapping, "node"
    )
    contracted = contracted.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    labels = checkpoint(
        remap_column_values(
            mapping,
            "component",
            _find_components_recursive(contracted, depth + 1),
            "node",
        )
    )
    min_nodes = checkpoint(labels.groupBy("component").agg(F.min("node")))
    return checkpoint(
        remap_column_values(labels, "component", min_nodes, "node").filter(
            col("node") != col("component")
        )
    )


# --- Linking group members without materialising all pairs ---

# Sizes are in units of ``weight``. A typical member has a weight of about 1.
PART_WEIGHT = 64
BLOCK_WEIGHT = 512
MAX_BATCH_WEIGHT = 2_048

TILE_COLUMNS = ("group", "first_block", "second_block")

# Takes a table of members and returns a vectorised match predicate over pairs of row indices (left, right).
TestMaker = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# Takes the members of large groups that still have multiple components, and a ``TestMaker``. Returns additional edges.
GroupResolver = Callable[[DataFrame, TestMaker], DataFrame]


def _tile_bounds(members: pa.Table) -> np.ndarray:
    return run_bounds(*(column(members, name) for name in TILE_COLUMNS))


def _spanning_forest(members: pa.Table, make_test: TestMaker) -> pa.RecordBatch:
    """Compare each member with later ones in its tile until the rest are connected. Vectorised across tiles."""
    are_linked = make_test(members)
    forest = UnionFind(column(members, "component"))
    remaining = np.arange(len(members))
    sizes = np.diff(_tile_bounds(members))
    while len(remaining):
        tile_starts = np.cumsum(sizes) - sizes
        pivot = np.repeat(remaining[tile_starts], sizes)
        is_disconnected = forest.roots(pivot) != forest.roots(remaining)
        a = pivot[is_disconnected]
        b = remaining[is_disconnected]
        is_match = are_linked(a, b)
        forest.join(a[is_match], b[is_match])
        is_active = np.logical_or.reduceat(is_disconnected, tile_starts) & (sizes > 2)
        remaining = remaining[np.repeat(is_active, sizes) & (remaining != pivot)]
        sizes = sizes[is_active] - 1
    return forest.stars()


def _build_spanning_forests(tiled: DataFrame, make_test: TestMaker) -> DataFrame:
    def iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pending = []
        for batch in batches:
            members = pa.concat_tables([*pending, pa.table(batch)])
            bounds = _tile_bounds(members)[:-1]
            for start, stop in chunk_bounds(
                np.add.reduceat(column(members, "weight"), bounds)[:-1],
                MAX_BATCH_WEIGHT,
            ):
                yield members[bounds[start] : bounds[stop]]
            pending = [members[bounds[-1] :]]
        yield from pending

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _spanning_forest(members, make_test)
            for members in iter_complete_tiles(batches)
        )

    partitioned = tiled.repartition(
        get_shuffle_partitions(tiled.sparkSession), *TILE_COLUMNS
    )
    return partitioned.sortWithinPartitions(*TILE_COLUMNS, "block", "node").mapInArrow(
        build_forests, EDGE_SCHEMA
    )


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _all_block_ids(n_blocks: Column) -> Column:
    return sequence(lit(0), n_blocks - 1)


def _parts(members: DataFrame) -> DataFrame:
    """Assign each small group to one tile. Hash-partition large groups, replicating the ``leader`` to every part."""
    n_parts = coalesce("n_parts", lit(1))
    parts = when(col("node") == col("leader"), _all_block_ids(n_parts)).otherwise(
        array(_assign_block(n_parts))
    )
    assigned = members.withColumn("block", explode(parts)).drop("n_parts", "leader")
    return assigned.withColumns(
        {"first_block": col("block"), "second_block": col("block")}
    )


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return split groups that have multiple components, with the largest (``main``) and main/other block counts."""
    weights = (
        members.groupBy("group", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
    )
    other_weight = when(
        F.sum("weight") > PART_WEIGHT, F.sum("weight") - F.max("weight")
    )
    return weights.agg(
        max_by("component", struct("weight", "component")).alias("main"),
        ceil(F.max("weight") / BLOCK_WEIGHT).alias("n_main"),
        ceil(other_weight / BLOCK_WEIGHT).alias("n_other"),
    ).filter(col("n_other") > 0)


def _build_block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in a group, except pairs within its main component."""
    is_main = col("component") == col("main")
    n_other = col("n_other")
    block = when(is_main, n_other + _assign_block("n_main")).otherwise(
        _assign_block(n_other)
    )
    partner = explode(
        _all_block_ids(when(is_main, n_other).otherwise(n_other + col("n_main")))
    )
    paired = (
        members.withColumn("block", block)
        .withColumn("partner", partner)
        .filter(col("partner") != col("block"))
    )
    tile_cols = {
        "first_block": least("block", "partner"),
        "second_block": greatest("block", "partner"),
    }
    return paired.withColumns(tile_cols).drop("main", "n_main", "n_other", "partner")


def _explode_groups(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("group", explode("groups")).drop("groups")


def _compare_in_tiles(members: DataFrame, make_test: TestMaker) -> DataFrame:
    """Compare each member outside the main component with all other members of its group."""
    return _build_spanning_forests(_build_block_pairs(members), make_test)


def _link_without_comparison(members: DataFrame, _: TestMaker) -> DataFrame:
    """Merge all components of each group. Intended for candidate edges that are verified later."""
    return members.select(col("component").alias("node"), col("main").alias("other"))


def link_within_groups(
    nodes: DataFrame, make_test: TestMaker, resolver: GroupResolver
) -> DataFrame:
    """Connect all matching pairs within each group and return (node, component) as in ``connected_components``.

    ``nodes`` has one row per node: its ``groups``, an integer ``weight``, the predicate's input columns, and optionally
    a known ``component``, which then represents the node. A linear first pass resolves small groups and large groups
    of similar members. The rest go to ``resolver``, so splitting a group loses no matches.
    """
    nodes = checkpoint(
        nodes
        if "component" in nodes.columns
        else nodes.withColumn("component", col("node"))
    )
    members = _explode_groups(nodes)
    n_parts = ceil(F.sum("weight") / PART_WEIGHT).alias("n_parts")
    group_id_node = F.max(when(col("node") == col("group"), col("node")))
    groups = members.groupBy("group").agg(
        n_parts, coalesce(group_id_node, F.min("node")).alias("leader")
    )
    large_groups = checkpoint(groups.filter(col("n_parts") > 1))
    n_large = large_groups.count()
    with_part_counts = join_lookup(
        members, large_groups, "group", n_large * NARROW_ROW_BYTES, ["node"]
    )
    components = connected_components(
        _build_spanning_forests(_parts(with_part_counts), make_test)
    )
    if not n_large:
        return components

    members = _explode_groups(
        remap_column_values(nodes, "component", components, "node")
    )
    unresolved = checkpoint(_find_unresolved_groups(members))
    if not (n_unresolved := unresolved.count()):
        return components
    remaining = join_lookup(
        members, unresolved, "group", 2 * n_unresolved * NARROW_ROW_BYTES, ["node"]
    )
    remaining = remaining.filter(col("n_other") > 0)
    return connected_components(
        components.toDF("node", "other").union(resolver(remaining, make_test))
    )


# --- Near-duplicate detection pipeline ---

SHINGLE_WORDS = 5
THRESHOLD = 0.8

SKETCH_BATCH_BYTES = 2 * 2**20
BAND_KEYS_PER_BUCKET = 500_000
COMPARISON_BATCH_SHINGLES = 2**18

# A text's weight in a tile is 1 + its size in bytes // BYTES_PER_WEIGHT.
BYTES_PER_WEIGHT = 4_096


def sketch(texts: DataFrame, n_words: int, scheme: MinHash) -> DataFrame:
    """Return each text's doc_id, n_shingles, packed signature and band keys. Texts without words have no bands."""

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SKETCH_BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], n_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            min_hashes = scheme.minima(shingle_sets)
            signatures = scheme.signatures(min_hashes)
            keys = scheme.band_keys(min_hashes[sizes > 0])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "signature": binary_array(
                        signatures.ravel(),
                        np.arange(len(shingle_sets) + 1) * signatures.shape[1],
                    ),
                    "bands": list_array(
                        keys.ravel().view(np.int64),
                        lengths_to_offsets((sizes > 0) * keys.shape[1]),
                    ),
                }
            )

    return texts.mapInArrow(
        compute_sketches,
        "doc_id long, n_shingles long, signature binary, bands array<long>",
    )


def _find_band_collisions(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return documents that share a band with another document, with the colliding band keys as ``groups``."""
    n_buckets = bucket_count(
        sketches.sparkSession, sketches.count() * scheme.n_bands, BAND_KEYS_PER_BUCKET
    )

    def serialize_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.asarray(batch["bands"].flatten())
            n_keys = np.asarray(batch["bands"].value_lengths())
            doc_ids = np.repeat(column(batch, "doc_id"), n_keys)
            yield serialize_occurrences(
                keys.view(np.uint64), doc_ids, concat_ranges(0, n_keys), n_buckets
            )

    collisions = find_slots_with_duplicate_keys(
        sketches.select("doc_id", "bands").mapInArrow(
            serialize_bands, SHUFFLE_BLOCK_SCHEMA
        )
    )
    groups = transform("slots", lambda slot: col("bands")[slot])
    return sketches.join(collisions, "doc_id").select(
        col("doc_id").alias("node"),
        groups.alias("groups"),
        lit(1).alias("weight"),
        "signature",
    )


def _make_signature_test(scheme: MinHash) -> TestMaker:
    min_estimate = scheme.min_estimate

    def make_predicate(members: pa.Table):
        signatures = (
            to_byte_buffer(members["signature"])[0]
            .view("<u8")
            .reshape(len(members), -1)
        )
        return (
            lambda left, right: scheme.estimate(signatures[left], signatures[right])
            >= min_estimate
        )

    return make_predicate


def _find_candidate_clusters(sketches: DataFrame, scheme: MinHash) -> DataFrame:
    """Return (doc_id, cluster, signature) for documents whose sketch is similar to another document's.

    Documents are deduplicated by signature before banding, so exact duplicates do not cause bucket skew.
    """
    non_empty = sketches.filter(col("n_shingles") > 0)
    first_ids = non_empty.groupBy("signature").agg(
        when(count("*") > 1, F.min("doc_id")).alias("first_id")
    )
    first_ids = checkpoint(first_ids.dropna())
    doc_nodes = join_lookup(
        non_empty,
        first_ids,
        "signature",
        first_ids.count() * (NARROW_ROW_BYTES + scheme.n_bytes),
        ["doc_id"],
    )
    doc_nodes = doc_nodes.withColumn("node", coalesce("first_id", "doc_id"))

    collisions = _find_band_collisions(
        doc_nodes.filter(col("node") == col("doc_id")), scheme
    )
    clusters = link_within_groups(
        collisions, _make_signature_test(scheme), _link_without_comparison
    )
    with_roots = clusters.union(clusters.select("component", "component").distinct())
    clustered = join_lookup(
        doc_nodes,
        with_roots,
        "node",
        2 * clusters.count() * NARROW_ROW_BYTES,
        ["doc_id"],
    )
    return clustered.select(
        "doc_id", coalesce("component", "first_id").alias("cluster"), "signature"
    ).dropna()


class _SharedShingleSets:
    """Shingle sets indexed for intersection counts. Shingles unique to one set cannot overlap and are dropped."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self.sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        self._held = (parent_indices(self.sizes) << 32 | shingle_ids)[
            counts[shingle_ids] > 1
        ]
        self.n_shareable = np.bincount(self._held >> 32, minlength=len(shingle_sets))
        self._offsets = lengths_to_offsets(self.n_shareable)

    def n_shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size of each pair."""
        overlaps = np.zeros(len(left), np.int64)
        for start, stop in chunk_bounds(
            self.n_shareable[right], COMPARISON_BATCH_SHINGLES
        ):
            a, b = left[start:stop], right[start:stop]
            pair_idx = parent_indices(self.n_shareable[b])
            probe_keys = (
                self._held[concat_ranges(self._offsets[b], self.n_shareable[b])]
                + ((a - b) << 32)[pair_idx]
            )
            is_shared = (
                self._held.take(self._held.searchsorted(probe_keys), mode="clip")
                == probe_keys
            )
            overlaps[start:stop] = np.bincount(pair_idx[is_shared], minlength=len(a))
        return overlaps


def _exact_test(scheme: MinHash, n_words: int) -> TestMaker:
    """Return a ``TestMaker`` that checks exact Jaccard similarity for pairs that pass the signature test."""
    make_estimate_test, (numerator, denominator) = (
        _make_signature_test(scheme),
        scheme.overlap_share,
    )

    def make_predicate(members: pa.Table):
        are_similar = make_estimate_test(members)
        sets = _SharedShingleSets(
            build_shingle_sets(members["text"].combine_chunks(), n_words)
        )

        def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            min_overlap = -(
                -numerator * (sets.sizes[left] + sets.sizes[right]) // denominator
            )
            is_match = are_similar(left, right) & (
                np.minimum(sets.n_shareable[left], sets.n_shareable[right])
                >= min_overlap
            )
            is_match[is_match] = (
                sets.n_shared(left[is_match], right[is_match]) >= min_overlap[is_match]
            )
            return is_match

        return are_linked

    return make_predicate


def _join_shingle_stats(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Join ``stats``, which may be of any size, on ``shingle`` and drop unmatched rows."""
    stats = checkpoint(stats)
    return join_lookup(
        df, stats, "shingle", stats.count() * NARROW_ROW_BYTES, ["node"]
    ).dropna()


def _build_prefix_index(members: DataFrame, scheme: MinHash, n_words: int) -> DataFrame:
    """Return each member's prefix: the shingles that could be the rarest one shared with a match in its group.

    The overlap is then limited to that shingle and more frequent ones, so the match's set size is at most ``reach``.
    """
    numerator, denominator = scheme.overlap_share

    def compute_group_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, SHINGLE_BATCH_BYTES):
            shingle_sets = build_shingle_sets(batch["text"], n_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            salted = extend_hash(
                np.repeat(column(batch, "group"), sizes).view(np.uint64),
                np.concatenate(shingle_sets),
            )
            shingles = list_array(salted.view(np.int64), lengths_to_offsets(sizes))
            yield batch.select(["node", "component"]).append_column(
                "shingles", shingles
            )

    texts = members.select("node", "component", "group", "text")
    shingled = texts.mapInArrow(
        compute_group_shingles, "node long, component long, shingles array<long>"
    )
    postings = (
        shingled.withColumn("size", size("shingles"))
        .withColumn("shingle", explode("shingles"))
        .drop("shingles")
    )
    shared = _join_shingle_stats(
        postings, postings.groupBy("shingle").count().filter(col("count") > 1)
    )
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("node").orderBy(desc("count"), "shingle"))
        .cast("long")
    )
    max_match_size = call_function(
        "div", denominator * col("n_left"), lit(numerator)
    ) - col("size")
    ranked = shared.withColumn("n_left", frequency_rank).withColumn(
        "reach", max_match_size
    )
    return ranked.filter(col("reach") >= col("n_left")).select(
        "node", "component", "size", "shingle", "reach"
    )


def _compare_with_prefix_filter(
    members: DataFrame, make_test: TestMaker, scheme: MinHash, n_words: int
) -> DataFrame:
    """Compare only members that share a prefix shingle and satisfy each other's size bounds.

    Each posting list is keyed by the member with the fewest shingles, which is the most likely to match the others.
    Lists with the same key are merged to avoid shuffling a text once per shingle.
    """
    members = checkpoint(members)
    prefixes = checkpoint(_build_prefix_index(members, scheme, n_words))
    size_bounds = prefixes.groupBy("shingle").agg(
        F.min("size").alias("smallest"), F.max("reach").alias("farthest")
    )
    candidates = _join_shingle_stats(
        prefixes, size_bounds.filter(col("smallest") <= col("farthest"))
    )
    candidates = candidates.filter(
        (col("reach") >= col("smallest")) & (col("size") <= col("farthest"))
    )
    spans_components = F.min("component") != F.max("component")
    group_keys = candidates.groupBy("shingle").agg(
        when(spans_components, min_by("node", struct("size", "node"))).alias("name")
    )
    groups = checkpoint(
        _join_shingle_stats(candidates, group_keys.dropna())
        .groupBy("node")
        .agg(collect_set("name").alias("groups"))
    )
    if groups.isEmpty():
        return create_small_dataframe(members.sparkSession, [], EDGE_SCHEMA)
    nodes = members.select("node", "component", "weight", "signature", "text").join(
        groups, "node"
    )
    return link_within_groups(nodes, make_test, _compare_in_tiles).toDF("node", "other")


def find_near_duplicates(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    **minhash_options: float,
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Every match is verified exactly. ``minhash_options`` are
    passed to ``MinHash``, which bounds the false negative rate. Buckets and clusters are never truncated.

    Returns one row per document: doc_id, n_shingles, component_id (the smallest ID in its connected component) and
    kept (whether component_id equals doc_id).

    A text with fewer than ``n_words`` words has one shingle. Null texts and texts without words have none and never
    match. Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text. Empty input
    produces empty output. Texts are compared in full, regardless of length.
    """
    if n_words < 1:
        raise ValueError("n_words must be at least 1")
    scheme = MinHash(threshold, **minhash_options)
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )
    sketches = checkpoint(sketch(texts, n_words, scheme))
    members = join_by_id(
        texts, _find_candidate_clusters(sketches, scheme), extra_bytes=scheme.n_bytes
    )
    weight = 1 + floor(octet_length("text") / BYTES_PER_WEIGHT)
    nodes = members.select(
        col("doc_id").alias("node"),
        array("cluster").alias("groups"),
        weight.alias("weight"),
        "signature",
        "text",
    )
    resolver = partial(_compare_with_prefix_filter, scheme=scheme, n_words=n_words)
    components = link_within_groups(nodes, _exact_test(scheme, n_words), resolver).toDF(
        "doc_id", "component_id"
    )

    component_id = coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


# --- Job entry point ---


def near_duplicates(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Assign each document to a near-duplicate component, using a Jaccard threshold of 0.8 on word bigrams."""
    docs = spread(spark.read.parquet(f"{data}/documents.parquet"))
    components = find_near_duplicates(docs, n_words=2)
    if output is None:
        return components
    components.write.parquet(output)
    return spark.read.parquet(output)
