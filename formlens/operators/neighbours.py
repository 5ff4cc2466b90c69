"""Nearest neighbour search for dense vectors, integer vectors (ratings and checkboxes), and texts.

Vectors are deduplicated before the search, so a group of duplicates costs no more than one row.

Two integer vectors at a squared distance of at most r differ in at most r dimensions. If the dimensions are split
into r + 2 blocks, the vectors therefore match exactly in two of them (Manku et al., 2007), and a join on every pair of
blocks finds all candidates within that radius. The radius grows only for queries that still have too few neighbours.

This blocking join produces a fixed fraction of all pairs. For large candidate sets, each query instead enumerates
nearby vectors, nearest first, and is joined only on those that pass a Bloom filter of the candidates. The more
candidates there are, the sooner a query is resolved.

Text queries are first compared with the few candidates that share one of their highest-weighted terms, which gives
each query a similarity threshold. The candidates are then sharded by document, each shard with its own posting lists,
and every query searches every shard using MaxScore.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from formlens.functions.arrays import (
    TreeBuilder,
    constant_array,
    majority_vote,
    l2_normalize,
)
from formlens.kernels.distances import (
    COSINE,
    cells_in_reach,
    dense,
    nearest_dense,
    nearest_in_batches,
    power_of,
)
from formlens.kernels.lattice import SEGMENT_BYTES, Lattice, filter_segment
from formlens.kernels.postings import nearest_sparse
from formlens.operators.features import FeatureSet, numbered
from formlens.operators.joins import join_lookup
from formlens.operators.ranking import top_k_per_group
from formlens.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    get_shuffle_partitions,
)

# --- Cogrouping each bucket's queries and candidates into tiles of bounded size ---

# Expected row count of each side of a tile, regardless of bucket size.
TILE_QUERIES = 8_000
TILE_CANDIDATES = 32_000

PAIRS_PER_TASK = 4_000_000_000


def count_rows_per_bucket(df: DataFrame) -> dict[int, int]:
    """Count the rows per ``bucket``. Buckets are defined by a model, such as its cells or terms."""
    return dict(collect_bounded(df.groupBy("bucket").count(), "the bucket sizes"))


def apply_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    candidate_sizes: Mapping[int, int],
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    tile_shape: tuple[int, int] | None = None,
) -> DataFrame:
    """Run ``kernel(queries, candidates)`` so that each query-candidate pair in a ``bucket`` is processed once.

    Both sides of an oversized bucket are sliced by a hash of ``point``, and each pair of slices forms
    a tile of about ``tile_shape``. Candidates in buckets with no queries are dropped before the shuffle.
    """
    queries_per_tile, candidates_per_tile = tile_shape or (
        TILE_QUERIES,
        TILE_CANDIDATES,
    )
    query_sizes = count_rows_per_bucket(queries)

    def estimate_tile_cost(bucket: int) -> int:
        return min(query_sizes[bucket], queries_per_tile) * min(
            candidate_sizes[bucket], candidates_per_tile
        )

    # Number tiles by descending cost and assign them to tasks round-robin to balance the load.
    grids, n_tiles = {}, 0
    for bucket in sorted(
        query_sizes.keys() & candidate_sizes.keys(),
        key=estimate_tile_cost,
        reverse=True,
    ):
        height = math.ceil(query_sizes[bucket] / queries_per_tile)
        width = math.ceil(candidate_sizes[bucket] / candidates_per_tile)
        grids[bucket] = {"start": n_tiles, "height": height, "width": width}
        n_tiles += height * width
    bucket_grids = map(grids.get, range(max(grids, default=0) + 1))
    grid_lookup = constant_array(
        bucket_grids, "struct<start:int, height:int, width:int>"
    )
    n_pairs = sum(query_sizes[bucket] * candidate_sizes[bucket] for bucket in grids)
    n_tasks = max(
        get_shuffle_partitions(queries.sparkSession), n_pairs // PAIRS_PER_TASK
    )

    start, height, width = col("grid.start"), col("grid.height"), col("grid.width")

    def group_by_tile(
        df: DataFrame, query_slice: Column, candidate_slice: Column
    ) -> GroupedData:
        return (
            df.withColumn("grid", get(grid_lookup, col("bucket")))
            .select("*", query_slice.alias("down"), candidate_slice.alias("across"))
            .select(
                *df.columns, (start + col("down") * width + col("across")).alias("tile")
            )
            .repartitionById(n_tasks, "tile")
            .groupBy("tile")
        )

    query_tiles = group_by_tile(
        queries, pmod(F.hash("point"), height), explode(sequence(lit(0), width - 1))
    )
    candidate_tiles = group_by_tile(
        candidates, explode(sequence(lit(0), height - 1)), pmod(F.hash("point"), width)
    )
    return query_tiles.cogroup(candidate_tiles).applyInArrow(kernel, schema)


# --- Search over deduplicated vectors, and majority voting ---

EUCLIDEAN = "euclidean"

# Conservative size estimate for one neighbour's id, label and distance.
NEIGHBOUR_BYTES = 64

_PAIR_DDL = "point string, metric string, radius double, last_id bigint, distance double, rounded double"


@dataclass(frozen=True)
class BucketedInputs:
    """Queries (``visits``) and candidates, each with the ``bucket`` in which they are to be compared."""

    visits: DataFrame
    candidates: DataFrame
    candidate_sizes: Mapping[int, int]
    tile_shape: tuple[int, int] | None = None


class VectorIndex(Protocol):
    """An index that partitions distinct candidate vectors into buckets."""

    kernel: Callable[[pa.Table, pa.Table, int], pa.Table]

    def likely(self, queries: DataFrame) -> BucketedInputs:
        """Assign each query to a few buckets that are likely to contain nearby candidates."""

    def within_radius(self, queries: DataFrame) -> BucketedInputs:
        """Assign each query to every bucket that could contain a candidate within its ``radius``."""


def _with_vector_hash(df: DataFrame) -> DataFrame:
    """Add ``point``, a 128-bit hash used in place of the vector as the sort and join key."""
    first_hash = xxhash64("vector")
    second_hash = xxhash64(lit(1), "vector")
    return df.withColumn(
        "point", concat(F.hex(first_hash), lit(":"), F.hex(second_hash))
    )


def _deduplicate_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Deduplicate by vector. Ties go to the lower id, so only the ``k`` lowest ids are kept as ``members``."""
    member = struct(
        col("row_id").alias("neighbour_id"), col("label").alias("neighbour_label")
    )
    lowest_id_rows = top_k_per_group(
        _with_vector_hash(candidates.select("row_id", "label", "vector")),
        ["point"],
        ["row_id"],
        k,
    )
    return lowest_id_rows.groupBy("point").agg(
        first("vector").alias("vector"),
        F.min("row_id").alias("lowest_id"),
        collect_list(member).alias("members"),
    )


def search_buckets(inputs: BucketedInputs, kernel: Callable, k: int) -> DataFrame:
    """Return the ``k`` nearest rows in each query's buckets, with their ``rank``.

    Each query carries the ``radius`` and ``last_id`` of its k-th nearest row so far, which bound the search.
    """
    tile_results = apply_to_tiles(
        inputs.visits,
        inputs.candidates,
        inputs.candidate_sizes,
        lambda queries, candidates: kernel(queries, candidates, k),
        _pair_schema(inputs.candidates),
        inputs.tile_shape,
    )
    return _merge_tile_results(tile_results, k)


def _pair_schema(candidates: DataFrame) -> StructType:
    return StructType.fromDDL(_PAIR_DDL).add(candidates.schema["members"])


def _merge_tile_results(tile_results: DataFrame, k: int) -> DataFrame:
    # Deduplicate pairs found in multiple buckets, keeping the minimum distance.
    distinct_pairs = (
        tile_results.repartition("point", "metric")
        .select("*", inline("members"))
        .filter(
            (col("rounded") != col("radius")) | (col("neighbour_id") <= col("last_id"))
        )
        .groupBy("point", "metric", "neighbour_id", "neighbour_label")
        .agg(F.min("distance").alias("distance"), F.min("rounded").alias("rounded"))
    )
    return top_k_per_group(
        distinct_pairs, ["point", "metric"], ["rounded", "neighbour_id"], k
    )


def group_neighbours(nearest: DataFrame) -> DataFrame:
    """Aggregate ranked neighbours into one row per query point and metric."""
    neighbours = sort_array(
        collect_list(struct("rank", "neighbour_id", "neighbour_label", "distance"))
    )
    return nearest.groupBy("point", "metric").agg(neighbours.alias("neighbours"))


def with_unbounded_radius(queries: DataFrame) -> DataFrame:
    return queries.withColumns(
        {"radius": lit(math.inf), "last_id": lit(None).cast("bigint")}
    )


def search_everywhere(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Search dense vectors by brute force in one tiled pass. Use when few are distinct or no index can prune."""
    bucketed_queries, candidates = (
        df.withColumn("bucket", lit(0))
        for df in (with_unbounded_radius(queries), points)
    )
    bucket_sizes = count_rows_per_bucket(candidates)
    if sum(bucket_sizes.values()) > TILE_CANDIDATES and queries.count() <= TILE_QUERIES:
        return _search_by_broadcast(queries, points, k)
    return group_neighbours(
        search_buckets(
            BucketedInputs(bucketed_queries, candidates, bucket_sizes), nearest_dense, k
        )
    )


def _search_by_broadcast(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """Search by brute force, broadcasting at most one tile of queries to avoid shuffling the candidates."""
    broadcast_queries = queries.sparkSession.sparkContext.broadcast(
        with_unbounded_radius(queries).toArrow()
    )
    search = partial(nearest_in_batches, k=k, tile_size=TILE_CANDIDATES)
    schema = _pair_schema(points)
    tile_results = points.mapInArrow(
        lambda batches: search(broadcast_queries.value, batches), schema.toNullable()
    )
    return group_neighbours(_merge_tile_results(tile_results, k))


def search_index(
    queries: DataFrame,
    points: DataFrame,
    k: int,
    build: Callable[[DataFrame], VectorIndex],
) -> DataFrame:
    """Build an index and search it in two passes.

    A narrow first pass gives each query a radius guaranteed to contain its ``k`` nearest neighbours.
    The second pass searches only the buckets that could contain a candidate within that radius.
    """
    index = build(points)
    kth_nearest = search_buckets(
        index.likely(with_unbounded_radius(queries)), index.kernel, k
    ).filter(col("rank") == k)
    radii = kth_nearest.select(
        "point",
        "metric",
        col("rounded").alias("radius"),
        col("neighbour_id").cast("bigint").alias("last_id"),
    )
    bounded_queries = queries.join(radii, ["point", "metric"], "left").fillna(
        math.inf, "radius"
    )
    bounded_queries = bounded_queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "point"
    )
    return group_neighbours(
        search_buckets(index.within_radius(bounded_queries), index.kernel, k)
    )


def with_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metrics: Sequence[str] = (EUCLIDEAN,),
    search: Callable[[DataFrame, DataFrame, int], DataFrame] = search_everywhere,
) -> DataFrame:
    """Return one row per query and ``metric`` with ``neighbours``, nearest first. Queries with none are dropped.

    Both inputs require a ``vector``; candidates also require a numeric ``row_id`` and a ``label``. Each neighbour has
    the fields rank, neighbour_id, neighbour_label and distance.
    """
    if k < 1:
        raise ValueError(f"The number of neighbours must be positive, not {k}")
    keyed_queries = _with_vector_hash(queries)
    distinct_inputs = keyed_queries.select("point", "vector").dropDuplicates(
        ["point"]
    ), _deduplicate_candidates(candidates, k)
    distinct_queries, points = run_concurrently(
        queries.sparkSession, [partial(checkpoint, df) for df in distinct_inputs]
    )
    results = checkpoint(
        search(
            distinct_queries.withColumn(
                "metric", explode(constant_array(metrics, "string"))
            ),
            points,
            k,
        )
    )
    n_bytes = results.count() * (k + 1) * NEIGHBOUR_BYTES
    return (
        join_lookup(keyed_queries, results, "point", n_bytes)
        .filter(col("neighbours").isNotNull())
        .drop("point")
    )


def predict_by_majority_vote(df: DataFrame) -> DataFrame:
    """Add ``prediction``, the most frequent label among the ``neighbours``. Ties go to the lowest label."""
    return df.withColumn("prediction", majority_vote(col("neighbours.neighbour_label")))


def explode_neighbours(df: DataFrame) -> DataFrame:
    """Return one row per query and neighbour, each with the query's ``prediction``."""
    return predict_by_majority_vote(df).select(
        "row_id", inline("neighbours"), "prediction"
    )


# --- Dense vectors, bucketed by k-d tree cell ---

# Every task receives all bounding boxes, so the number of cells is capped. Cells too large for one task are
# split into tiles.
MAX_CELLS = 4_096
SAMPLES_PER_CELL = 24


def _build_kd_tree(sample: np.ndarray) -> TreeBuilder:
    """Repeatedly bisect the sample on its highest-variance dimension. The splits affect performance, not results."""
    tree = TreeBuilder()
    stack = [(0, sample)]
    while stack:
        node, points = stack.pop()
        if len(points) <= 1.5 * SAMPLES_PER_CELL:
            continue
        split_dim = points.var(axis=0).argmax()
        values, counts = np.unique(points[:, split_dim], return_counts=True)
        if len(values) > 1:
            threshold = values[np.abs(2 * counts.cumsum()[:-1] - len(points)).argmin()]
            left_mask = points[:, split_dim] <= threshold
            stack += zip(
                tree.split(node, split_dim, threshold),
                (points[left_mask], points[~left_mask]),
            )
    return tree


class CellIndex:
    """An index of k-d tree cells built from a candidate sample, each with the exact bounding box of its members."""

    kernel = staticmethod(nearest_dense)

    def __init__(self, points: DataFrame, with_cosine: bool) -> None:
        n_points = points.count()
        sample_size = min(MAX_CELLS, math.isqrt(n_points) // 4 + 1) * SAMPLES_PER_CELL
        sample = (
            points.select("vector")
            .sample(sample_size / max(n_points, sample_size), seed=0)
            .toArrow()
        )
        self._cell = (
            _build_kd_tree(dense(sample["vector"])) if len(sample) else TreeBuilder()
        ).leaf("vector")
        self._points = points.withColumn("bucket", self._cell)

        coordinates = (
            concat("vector", l2_normalize("vector")) if with_cosine else col("vector")
        )
        bounds = (
            self._points.select(
                "bucket", posexplode(coordinates).alias("place", "value")
            )
            .groupBy("bucket", "place")
            .agg(
                count("*").alias("size"),
                F.min("value").alias("low"),
                F.max("value").alias("high"),
            )
            .toArrow()
            .sort_by([("place", "ascending"), ("bucket", "ascending")])
        )
        self._sizes = dict(
            zip(bounds["bucket"].to_pylist(), bounds["size"].to_pylist())
        )
        self._boxes = [
            bounds[side].to_numpy().reshape(-1, len(self._sizes) or 1)
            for side in ("low", "high")
        ]

    def likely(self, queries: DataFrame) -> BucketedInputs:
        """Assign each query to the cell that contains it."""
        return BucketedInputs(
            queries.withColumn("bucket", self._cell), self._points, self._sizes
        )

    def within_radius(self, queries: DataFrame) -> BucketedInputs:
        """Assign each query to its own cell and to every cell whose bounding box comes within its radius."""
        if len(self._sizes) <= 1:
            return self.likely(queries)
        cell_bounds = (np.array(list(self._sizes), np.int32), *self._boxes)

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("cells", cells_in_reach(batch, *cell_bounds))

        assigned = queries.mapInArrow(
            assign_cells, f"{queries.schema.toNullable().toDDL()}, cells array<int>"
        )
        assigned = checkpoint(
            assigned.withColumn("cells", array_union("cells", array(self._cell)))
        )
        return BucketedInputs(
            assigned.withColumn("bucket", explode("cells")).drop("cells"),
            self._points,
            self._sizes,
        )


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metrics: Sequence[str] = (EUCLIDEAN,),
) -> DataFrame:
    """Run ``with_neighbours`` on arrays of doubles with few enough dimensions for bounding-box pruning.

    Supported metrics are 'euclidean', 'manhattan', 'chebyshev', 'cosine', and 'minkowski' followed by its power.
    """
    for metric in set(metrics) - {COSINE}:
        power_of(metric)
    build_index = partial(CellIndex, with_cosine=COSINE in metrics)
    return with_neighbours(
        queries, candidates, k, metrics, partial(search_index, build=build_index)
    )


# --- Integer vectors, using equi-joins on nearby lattice points or on blocking keys ---

# Beyond the largest radius, blocking keys are not selective enough, so the few remaining queries use brute force.
SEARCH_RADII = (2, 3, 4, 5)

# Up to this many distinct candidates, few enough pairs share a blocking key for the join to be practical.
MAX_JOINED_POINTS = 20_000

# With at least this many distinct candidates, queries first probe nearby lattice points: up to a squared distance,
# and only in shells smaller than both the candidate count and a fixed limit. A query either gets its exact neighbours
# or stays unresolved.
DENSE_FROM = 20_000
DENSE_SEARCH_RADIUS = 6
MAX_SHELL_SIZE = 200_000

# Once the Bloom filter reaches its size limit, its false positive rate rises. This affects cost, not results.
FILTER_BYTES_PER_POINT = 6
MAX_FILTER_BYTES = 128 * 2**20


def _with_blocking_keys(points: DataFrame, n_dimensions: int, reach: int) -> DataFrame:
    """Explode each vector into one row per blocking ``key``, a hash of two of its blocks."""
    n_blocks = reach + 2
    values = [col("vector")[dim] for dim in range(n_dimensions)]
    blocks = [values[offset::n_blocks] for offset in range(n_blocks)]
    keys = [
        xxhash64(lit(pair_id), *a, *b)
        for pair_id, (a, b) in enumerate(combinations(blocks, 2))
    ]
    return points.withColumn("key", explode(array(*keys)))


def _meetings(
    queries: DataFrame, points: DataFrame, n_dimensions: int, reach: int
) -> DataFrame:
    """Return the pairs that share a blocking key. Vectors are already deduplicated, and AQE splits skewed keys."""
    candidates = _with_blocking_keys(points, n_dimensions, reach).select(
        "key", "members", col("vector").alias("other")
    )
    return _with_blocking_keys(queries, n_dimensions, reach).join(candidates, "key")


def _join_on_blocking_keys(
    queries: DataFrame, points: DataFrame, n_dimensions: int, reach: int, excess: int
) -> DataFrame:
    """Return the pairs that share a blocking key and have a ``squared`` distance of at most ``reach + excess``."""
    diffs = [col("vector")[dim] - col("other")[dim] for dim in range(n_dimensions)]
    pairs = _meetings(queries, points, n_dimensions, reach)
    return pairs.withColumn(
        "squared", reduce(add, [diff * diff for diff in diffs])
    ).filter(col("squared") <= reach + excess)


def _find_candidates_in_radius(
    queries: DataFrame, points: DataFrame, n_points: int, n_dimensions: int, k: int
) -> DataFrame:
    """Join each query to all candidates within a ``squared`` distance that is expected to contain ``k`` of them."""
    vectors = queries.select("vector").union(points.select("vector"))
    vector_col = col("vector")
    bounds = [
        array(*[agg_fn(vector_col[dim]) for dim in range(n_dimensions)])
        for agg_fn in (F.min, F.max)
    ]
    lattice = Lattice(
        *vectors.agg(*bounds).first(),
        DENSE_SEARCH_RADIUS,
        min(MAX_SHELL_SIZE, n_points),
    )

    n_segments = math.ceil(
        min(MAX_FILTER_BYTES, n_points * FILTER_BYTES_PER_POINT) / SEGMENT_BYTES
    )
    schema = f"{points.select('members').schema.toNullable().toDDL()}, key bigint, check bigint, segment bigint"
    keyed_points = points.select("vector", "members").mapInArrow(
        partial(lattice.keyed, n_segments=n_segments), schema
    )
    keyed_points = checkpoint(keyed_points)
    bloom_filter = np.zeros((n_segments, SEGMENT_BYTES), np.uint8)
    by_segment = keyed_points.select("segment", "key").groupBy("segment")
    for segment, bits in by_segment.applyInArrow(
        filter_segment, "segment bigint, bits binary"
    ).collect():
        bloom_filter[segment] = np.frombuffer(bits, np.uint8)
    broadcast_filter = queries.sparkSession.sparkContext.broadcast(bloom_filter)

    probes = queries.repartition(
        get_shuffle_partitions(queries.sparkSession), "point"
    ).mapInArrow(
        lambda batches: lattice.probes(batches, broadcast_filter.value, k),
        "point string, metric string, key bigint, check bigint, squared bigint",
    )
    return probes.join(keyed_points.hint("merge"), ["key", "check"])


def _search_integer_vectors(
    queries: DataFrame, points: DataFrame, k: int, n_dimensions: int, excess: int
) -> DataFrame:
    """Try each search strategy in turn, passing queries with fewer than ``k`` neighbours on to the next."""
    n_points = points.count()
    strategies = []
    results = []
    if n_points >= max(1, DENSE_FROM):
        strategies.append(partial(_find_candidates_in_radius, n_points=n_points, k=k))
    if n_points <= MAX_JOINED_POINTS:
        strategies += [
            partial(_join_on_blocking_keys, reach=radius, excess=excess)
            for radius in SEARCH_RADII
        ]
    for search in strategies:
        pairs = search(queries, points, n_dimensions=n_dimensions)
        pairs = pairs.select(
            "point", "metric", sqrt("squared").alias("distance"), inline("members")
        )
        pairs = pairs.repartition("point", "metric").distinct()
        nearest = top_k_per_group(
            pairs, ["point", "metric"], ["distance", "neighbour_id"], k
        )
        results.append(
            checkpoint(group_neighbours(nearest).filter(size("neighbours") == k))
        )
        queries = checkpoint(queries.join(results[-1], "point", "left_anti"))
        if queries.isEmpty():
            break
    else:
        results.append(search_everywhere(queries, points, k))
    return reduce(DataFrame.unionByName, results)


def find_integer_vector_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_dimensions: int,
    slack: int | None = None,
) -> DataFrame:
    """Run ``with_neighbours`` with Euclidean distance on integer vectors of length ``n_dimensions``.

    Without ``slack`` the result is exact. With it, queries may be resolved sooner: ties may be broken arbitrarily, and
    a neighbour's squared distance may exceed that of the true neighbour at the same rank by up to ``slack``.
    """
    if slack is not None and slack < 0:
        raise ValueError(f"The slack must not be negative, but is {slack}")
    search = partial(
        _search_integer_vectors,
        n_dimensions=n_dimensions,
        excess=0 if slack is None else slack + 1,
    )
    return with_neighbours(queries, candidates, k, [EUCLIDEAN], search)


# --- TF-IDF vectors, bucketed by term ---

# The first pass compares the full vectors of texts that share one of their highest-weighted terms. Using a few percent
# of the pairs, it gets close to the final similarities, on which all later pruning depends.
N_TOP_QUERY_TERMS = 4
N_TOP_CANDIDATE_TERMS = 2

# Shards shrink below the tile size, down to this many candidates, if needed to give every task a shard.
MIN_SHARD_SIZE = 1_000


def _unpack_sparse_vectors(points: DataFrame) -> DataFrame:
    return points.select("*", "vector.*").drop("vector").filter(size("indices") > 0)


def _explode_top_terms(points: DataFrame, n_terms: int) -> DataFrame:
    """Return one row for each of a vector's ``n_terms`` highest-weighted terms, each with the full vector."""
    terms_by_weight = sort_array(arrays_zip("values", "indices"), asc=False)["indices"]
    return _unpack_sparse_vectors(points).withColumn(
        "bucket", explode(F.slice(terms_by_weight, 1, n_terms))
    )


class TermIndex:
    """A sharded index of sparse unit vectors. The distance between two vectors is their negated dot product."""

    def __init__(self, points: DataFrame, counters: Mapping[str, Accumulator]) -> None:
        self._points = points
        self.kernel = partial(nearest_sparse, counters=counters)

    def likely(self, queries: DataFrame) -> BucketedInputs:
        candidates = _explode_top_terms(self._points, N_TOP_CANDIDATE_TERMS)
        return BucketedInputs(
            _explode_top_terms(queries, N_TOP_QUERY_TERMS),
            candidates,
            count_rows_per_bucket(candidates),
        )

    def within_radius(self, queries: DataFrame) -> BucketedInputs:
        """Assign each query to all shards. Sharding by vector rather than by term avoids skew from common terms."""
        bucketed_queries, candidates = (
            _unpack_sparse_vectors(df).withColumn("bucket", lit(0))
            for df in (queries, self._points)
        )
        bucket_sizes = count_rows_per_bucket(candidates)
        shard_size = max(
            MIN_SHARD_SIZE,
            math.ceil(
                sum(bucket_sizes.values())
                / get_shuffle_partitions(queries.sparkSession)
            ),
        )
        return BucketedInputs(
            checkpoint(bucketed_queries),
            candidates,
            bucket_sizes,
            (TILE_QUERIES, min(TILE_CANDIDATES, shard_size)),
        )


def find_text_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    terms: FeatureSet,
    k: int,
    counters: Mapping[str, Accumulator] | None = None,
) -> DataFrame:
    """Run ``with_neighbours`` on term features. A neighbour's ``distance`` is its negated cosine similarity.

    Rows that share no term are not neighbours. ``counters`` maps names from ``postings.WORK`` to their accumulators.
    """
    terms_by_idf = FeatureSet(
        numbered(sorted(terms.features, key=lambda feature: -feature.idf))
    )

    def with_unit_vector(df: DataFrame) -> DataFrame:
        entries = sort_array(
            arrays_zip("indices", l2_normalize("values").alias("values"))
        )
        encoded = terms_by_idf.with_sparse(df).withColumn("entries", entries)
        vector = struct(
            col("entries.indices").alias("indices"),
            col("entries.values").alias("values"),
        )
        return encoded.select(*df.columns, vector.alias("vector"))

    search = partial(search_index, build=partial(TermIndex, counters=counters or {}))
    return with_neighbours(
        with_unit_vector(queries), with_unit_vector(candidates), k, [COSINE], search
    )
