import math

import numpy as np

from formlens.llm import top_k
from formlens.runtime import create_small_dataframe
from tests.llm.support import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(
            spark, rows, "vec_id long, embedding array<double>"
        ).repartition(3)
    )


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        top_matches = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(results)


def search(spark, queries, candidates, k, **options):
    result_df = top_k.top_k_inner_products(
        make_embeddings_df(spark, queries),
        make_embeddings_df(spark, candidates),
        k,
        **options,
    )
    return sorted(map(tuple, result_df.collect()))


def test_tiled_search_matches_brute_force_with_duplicate_vectors(spark, monkeypatch):
    size_overrides = {
        "TILE_QUERIES": 25,
        "MIN_TILE_CANDIDATES": 400,
        "CANDIDATES_AT_ONCE": 64,
        "QUERIES_AT_ONCE": 7,
    }
    for name, value in size_overrides.items():
        monkeypatch.setattr(top_k, name, value)
    matrix = np.random.default_rng(0).integers(-6, 7, (1_200, 21)).astype(float)
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist(), -40))
    assert search(spark, rows[::20], rows, 5) == brute_force_top_k(rows[::20], rows, 5)


def test_skips_invalid_rows_and_zero_pads_short_vectors(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, []), (4, [-1.0, -1.0, 5.0])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [math.nan]),
        (8, [-math.inf]),
        (None, [9.0]),
        (1, [0.0]),
        (2, [3.0]),
    ]
    assert search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10
    ) == brute_force_top_k(valid_rows, valid_rows, 10)


def test_handles_skewed_vector_lengths(spark):
    rng = np.random.default_rng(2)
    rows = list(enumerate(rng.integers(-6, 7, (20_000, 9)).astype(float).tolist()))
    rows[0] = (0, rng.integers(-9, 10, 1_000_000).astype(float).tolist())
    assert search(spark, rows[:3], rows, 4) == brute_force_top_k(rows[:3], rows, 4)


def test_self_matches_can_be_enabled_and_empty_input_returns_no_rows(spark):
    rows = [(1, [2.0]), (2, [1.0])]
    assert search(spark, rows[:1], rows, 1, skip_own_id=False) == [(1, 1, 1, 4.0)]
    assert search(spark, [], rows, 3) == search(spark, rows, [], 3) == []


def test_skips_remaining_blocks_of_pruned_candidates():
    rng = np.random.default_rng(1)
    decay = 0.7 ** np.arange(32)[:, None]
    queries = rng.normal(size=(32, 5)) * decay
    candidates = rng.normal(size=(32, 900)) * decay
    scores = queries.T @ candidates
    thresholds = np.sort(scores)[:, -3] - 1e-9
    blocks, norms = top_k._split_dimension_blocks(candidates)
    # Inflate the last block of each prunable candidate so that reading it would produce a false match.
    is_prunable = (scores < thresholds[:, None] - 0.01).all(axis=0)
    blocks[-1][:, is_prunable] = 1e30
    query_indices, candidate_indices, _ = top_k.find_pairs_meeting_threshold(
        *top_k._split_dimension_blocks(queries), blocks, norms, thresholds
    )
    assert is_prunable.mean() > 0.9
    assert sorted(zip(query_indices, candidate_indices)) == sorted(
        zip(*np.nonzero(scores >= thresholds[:, None]))
    )
