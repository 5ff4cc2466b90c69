"""Exact maximum inner product search (MIPS), using branch and bound over vectors in dimension-major layout."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
)

from formlens.llm.arrays import column, concat_ranges, run_bounds
from formlens.llm.tables import bucket_count, deduplicate_by_key
from formlens.operators.ranking import top_k_per_group
from formlens.runtime import get_shuffle_partitions

# A tile is the unit of work for a task. These are approximate limits on its query and candidate counts.
TILE_QUERIES = 8_192
TILE_CANDIDATES = 32_768
MIN_TILE_CANDIDATES = 4_096

QUERIES_AT_ONCE = 128
CANDIDATES_AT_ONCE = 1_024
N_DIMENSION_BLOCKS = 8

# Switch from a dense score matrix to a sparse list of pairs once less than this fraction remains after pruning.
SPARSE_THRESHOLD = 0.1

# Residual norms are inflated by this factor so that rounding errors cannot prune a true result.
BOUND_SAFETY_FACTOR = 1 + 1e-9


def _to_column_matrix(table: pa.Table, n_dimensions: int) -> np.ndarray:
    """Return a matrix with one embedding per column, truncated or zero-padded to ``n_dimensions``."""
    vectors = pc.list_slice(table["embedding"].combine_chunks(), 0, n_dimensions)
    matrix = np.zeros((len(vectors), n_dimensions))
    matrix[np.arange(n_dimensions) < np.asarray(vectors.value_lengths())[:, None]] = (
        vectors.flatten()
    )
    return matrix.T


def _split_dimension_blocks(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrix reshaped to (block, dimension, vector) and each vector's residual norm after each block."""
    blocks = np.ascontiguousarray(matrix).reshape(
        N_DIMENSION_BLOCKS, -1, matrix.shape[1]
    )
    residual_sq_norms = np.cumsum(np.square(blocks[:0:-1]).sum(axis=1), axis=0)[::-1]
    return blocks, np.vstack(
        [np.sqrt(residual_sq_norms) * BOUND_SAFETY_FACTOR, np.zeros(matrix.shape[1])]
    )


def find_pairs_meeting_threshold(
    queries: np.ndarray,
    query_norms: np.ndarray,
    candidates: np.ndarray,
    candidate_norms: np.ndarray,
    threshold: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query, candidate, score) arrays for the pairs that score at least the query's ``threshold``.

    After each block, the remaining score is bounded by the product of the residual norms (Cauchy-Schwarz).
    Pairs whose upper bound is below the threshold are pruned, and later blocks are read only for the remaining pairs.
    """
    partial_scores = np.zeros((queries.shape[2], candidates.shape[2]))
    for block in range(N_DIMENSION_BLOCKS):
        partial_scores += queries[block].T @ candidates[block]
        active = (
            partial_scores + np.outer(query_norms[block], candidate_norms[block])
            >= threshold[:, None]
        )
        if np.count_nonzero(active) < SPARSE_THRESHOLD * active.size:
            break
    (query, candidate), score = np.nonzero(active), partial_scores[active]
    for block in range(block + 1, N_DIMENSION_BLOCKS):
        score += np.einsum(
            "dp,dp->p", queries[block][:, query], candidates[block][:, candidate]
        )
        active = (
            score + query_norms[block, query] * candidate_norms[block, candidate]
            >= threshold[query]
        )
        query = query[active]
        candidate = candidate[active]
        score = score[active]
    return query, candidate, score


def _search_tile(
    query_rows: pa.Table, candidate_rows: pa.Table, k: int, skip_own_id: bool
) -> pa.Table:
    """Return the top ``k`` candidates for each query within one tile."""
    query_ids = column(query_rows, "vec_id")
    vec_ids = column(candidate_rows, "vec_id")
    empty_result = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
    results = [empty_result]
    if len(query_ids) and len(vec_ids):
        # Dimensions present on only one side do not contribute to any score.
        shared_dimensions = min(
            column(rows, "n_dimensions").max(initial=1)
            for rows in (query_rows, candidate_rows)
        )
        n_dimensions = (
            math.ceil(shared_dimensions / N_DIMENSION_BLOCKS) * N_DIMENSION_BLOCKS
        )
        queries = _to_column_matrix(query_rows, n_dimensions)
        candidates = _to_column_matrix(candidate_rows, n_dimensions)
        dimension_order = np.argsort(
            -np.square(queries).sum(axis=1) * np.square(candidates).sum(axis=1)
        )
        queries, query_norms = _split_dimension_blocks(queries[dimension_order])
        candidates, candidate_norms = _split_dimension_blocks(
            candidates[dimension_order]
        )
        # Keep the first candidate chunk small because there is no pruning threshold yet.
        bounds = [
            0,
            *range(min(4 * k, CANDIDATES_AT_ONCE), len(vec_ids), CANDIDATES_AT_ONCE),
            len(vec_ids),
        ]
        for start in range(0, len(query_ids), QUERIES_AT_ONCE):
            batch = slice(start, start + QUERIES_AT_ONCE)
            top_k, threshold = empty_result, np.full(len(query_ids[batch]), -np.inf)
            for chunk in map(slice, bounds, bounds[1:]):
                query, candidate, score = find_pairs_meeting_threshold(
                    queries[..., batch],
                    query_norms[:, batch],
                    candidates[..., chunk],
                    candidate_norms[:, chunk],
                    threshold,
                )
                matches = query, vec_ids[chunk][candidate], score
                is_eligible = (matches[1] != query_ids[batch][query]) | (
                    not skip_own_id
                )
                query, vec_id, score = (
                    np.concatenate([old, new[is_eligible]])
                    for old, new in zip(top_k, matches)
                )
                order = np.lexsort((vec_id, -score, query))
                rank = concat_ranges(0, np.diff(run_bounds(query[order])))
                top_k = tuple(
                    values[order[rank < k]] for values in (query, vec_id, score)
                )
                threshold[query[order[rank == k - 1]]] = score[order[rank == k - 1]]
            results.append((query_ids[batch][top_k[0]], *top_k[1:]))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _bucket_by_length(table: pa.Table) -> list[pa.Table]:
    """Group vectors into power-of-two length buckets so that one very long vector does not inflate padding."""
    exponents = np.frexp(np.maximum(column(table, "n_dimensions"), N_DIMENSION_BLOCKS))[
        1
    ]
    return [
        table.filter(exponents == exponent) for exponent in np.unique(exponents)
    ] or [table]


def is_finite_vector(vector: Column | str) -> Column:
    """Return a boolean column that is false if the vector is null or contains null, NaN or infinite values."""
    return coalesce(forall(vector, lambda value: F.abs(value) < math.inf), lit(False))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    vectors = deduplicate_by_key(vectors, "vec_id", "embedding").filter(
        is_finite_vector("embedding")
    )
    return vectors.withColumn("n_dimensions", size("embedding"))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, skip_own_id: bool = True
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as query_id, rank (1-based), vec_id and score.

    Both inputs need ``vec_id`` and ``embedding`` columns. Ties go to the smaller vec_id, and a query with fewer than
    ``k`` candidates returns them all. Scores are doubles, exact for integer vectors up to 2**53. Both sides are
    hash-partitioned into blocks by id, so identical vectors do not cause skew. Each pair of blocks forms one tile.

    Rows with a null id, a null vector, or null or non-finite components are dropped. Duplicate ids are resolved by
    keeping the greatest vector. Shorter vectors are treated as zero-padded, but a very long vector does not increase
    their memory use. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = queries.sparkSession
    n_queries = queries.count()
    n_candidates = candidates.count()
    n_query_blocks = max(1, math.ceil(n_queries / TILE_QUERIES))
    n_tiles = bucket_count(spark, n_query_blocks * n_candidates, TILE_CANDIDATES)
    n_candidate_blocks = max(
        1, min(math.ceil(n_tiles / n_query_blocks), n_candidates // MIN_TILE_CANDIDATES)
    )

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ):
        tiled = _filter_valid_vectors(vectors).withColumn(
            block_col, pmod(F.hash("vec_id"), lit(n_blocks))
        )
        tiled = tiled.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        keys = ("query_block", "candidate_block")
        return (
            tiled.repartition(get_shuffle_partitions(spark), *keys)
            .sortWithinPartitions(*keys, "vec_id")
            .groupBy(*keys)
        )

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        bucket_pairs = product(
            _bucket_by_length(query_rows), _bucket_by_length(candidate_rows)
        )
        return pa.concat_tables(
            _search_tile(*pair, k, skip_own_id) for pair in bucket_pairs
        )

    tile_results = (
        group_by_tile(
            queries,
            "query_block",
            n_query_blocks,
            "candidate_block",
            n_candidate_blocks,
        )
        .cogroup(
            group_by_tile(
                candidates,
                "candidate_block",
                n_candidate_blocks,
                "query_block",
                n_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    top_k = top_k_per_group(tile_results, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


# --- Job entry point ---

N_NEIGHBOURS = 20
QUERY_INTERVAL = 20
QUANTISATION_STEPS = 64


def nearest_embeddings(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th id, excluding self-matches.

    Embeddings are first quantised in steps of 1/64.
    """

    def quantise(value: Column) -> Column:
        scaled = QUANTISATION_STEPS * value.cast("double")
        # Doubles of magnitude 2**52 or more are already integers, and ``floor`` would make NaN and infinities finite.
        return when(F.abs(scaled) < 2**52, floor(scaled)).otherwise(scaled)

    embeddings = spark.read.parquet(f"{data}/embeddings.parquet")
    vectors = embeddings.withColumn("embedding", transform("embedding", quantise))
    queries = vectors.filter(col("vec_id") % QUERY_INTERVAL == 0)
    neighbours = top_k_inner_products(queries, vectors, N_NEIGHBOURS).withColumn(
        "score", col("score").try_cast("long")
    )
    if output is None:
        return neighbours
    neighbours.write.parquet(output)
    return spark.read.parquet(output)
