import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from formlens.operators import joins
from formlens.operators import neighbours as searches
from formlens.operators.neighbours import (
    CellIndex,
    find_nearest_neighbours,
    predict_by_majority_vote,
)
from formlens.runtime import create_small_dataframe
from tests import by_hand
from tests.support import read_sample_table

NORM_ORDERS = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf, "minkowski3": 3}


def points(spark, vectors, labels="ABC"):
    rows = [
        (row_id, labels[row_id % len(labels)], [float(x) for x in vector])
        for row_id, vector in enumerate(vectors)
    ]
    return create_small_dataframe(
        spark, rows, "row_id bigint, label string, vector array<double>"
    )


def distances(query: np.ndarray, candidates: np.ndarray, metric: str) -> np.ndarray:
    if metric == "cosine":
        return 1 - candidates @ query / np.maximum(
            np.linalg.norm(candidates, axis=1) * np.linalg.norm(query), 1e-300
        )
    return np.linalg.norm(candidates - query, NORM_ORDERS[metric], axis=1)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Force the large-data code paths on small inputs: tiled buckets and a shuffle join for the lookup."""
    monkeypatch.setattr(searches, "TILE_QUERIES", 40)
    monkeypatch.setattr(searches, "TILE_CANDIDATES", 60)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)


def test_breaks_distance_ties_by_id_and_vote_ties_by_label(spark):
    [result] = predict_by_majority_vote(
        find_nearest_neighbours(
            points(spark, [[0]]), points(spark, [[0], [1], [-1], [1]], "CBAC"), 3
        )
    ).collect()
    assert [neighbour.neighbour_id for neighbour in result.neighbours] == [0, 1, 2]
    assert result.prediction == "A"


@pytest.mark.parametrize("shape", ["lattice", "continuous", "far from the origin"])
def test_search_matches_brute_force_for_every_metric(spark, tiny_tiles, shape):
    rng = np.random.default_rng(0)
    vectors = (
        rng.normal(size=(1600, 5))
        if shape == "continuous"
        else rng.integers(0, 4, (1600, 5)).astype(float)
    )
    vectors[rng.random(len(vectors)) < 1 / 3] = 0
    metrics = list(NORM_ORDERS)
    if shape == "far from the origin":
        vectors += 1e9
    else:
        metrics.append("cosine")
    queries, candidates = vectors[:100], vectors[100:]
    results = find_nearest_neighbours(
        points(spark, queries), points(spark, candidates), 7, metrics
    ).collect()
    assert len(results) == len(queries) * len(metrics)
    for row in results:
        exact_distances = distances(queries[row.row_id], candidates, row.metric)
        expected_ids = np.argsort(exact_distances.round(9), kind="stable")[:7]
        assert [
            neighbour.neighbour_id for neighbour in row.neighbours
        ] == expected_ids.tolist()
        assert [neighbour.distance for neighbour in row.neighbours] == pytest.approx(
            exact_distances[expected_ids], abs=1e-9
        )


def test_fewer_candidates_than_k(spark):
    queries_df = points(spark, [[0, 0]])
    assert (
        len(
            find_nearest_neighbours(queries_df, points(spark, [[1, 1], [1, 1]]), 3)
            .first()
            .neighbours
        )
        == 2
    )
    assert find_nearest_neighbours(queries_df, points(spark, []), 3).collect() == []


def test_unknown_metric_raises(spark):
    with pytest.raises(ValueError, match="hamming"):
        find_nearest_neighbours(points(spark, []), points(spark, []), 3, ["hamming"])


def test_radius_query_prunes_most_cells(spark):
    vectors = np.random.default_rng(0).random((20_000, 3))
    points_df = (
        points(spark, vectors)
        .repartition(4)
        .withColumn("point", col("row_id").cast("string"))
    )
    queries_df = points_df.limit(100).withColumns(
        {"metric": lit("euclidean"), "radius": lit(0.04)}
    )
    probes = CellIndex(points_df, with_cosine=False).within_radius(queries_df)
    assert probes.visits.count() / 100 < len(probes.candidate_sizes) / 10


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record how many pairs of distinct vectors are compared at each search step."""
    pair_counts = []
    original_candidate_pairs = searches._meetings
    original_apply_to_tiles = searches.apply_to_tiles

    def candidate_pairs_spy(*args):
        pair_counts.append(original_candidate_pairs(*args).count())
        return original_candidate_pairs(*args)

    def apply_to_tiles_spy(queries, candidates, sizes, *args):
        pair_counts.append(
            sum(
                n * sizes.get(bucket, 0)
                for bucket, n in searches.count_rows_per_bucket(queries).items()
            )
        )
        return original_apply_to_tiles(queries, candidates, sizes, *args)

    monkeypatch.setattr(searches, "_meetings", candidate_pairs_spy)
    monkeypatch.setattr(searches, "apply_to_tiles", apply_to_tiles_spy)
    return pair_counts


def squared_distances(
    data: str, table: str, options: list[str]
) -> tuple[dict[int, np.ndarray], list[int]]:
    """Return each query's squared distances to all labelled responses, and the row IDs of those responses."""
    candidates = by_hand.labelled(read_sample_table(data, "responses").to_pylist())
    queries = read_sample_table(data, table).to_pylist()
    candidate_matrix = by_hand.plain_matrix(candidates, options)
    vectors = {
        row["row_id"]: vector
        for row, vector in zip(queries, by_hand.plain_matrix(queries, options))
    }
    distances_by_id = {
        row_id: np.square(candidate_matrix - vector).sum(axis=1)
        for row_id, vector in vectors.items()
    }
    return distances_by_id, [row["row_id"] for row in candidates]


def test_approximate_neighbours_are_independent_of_initial_search_radius(
    spark, monkeypatch
):
    # The three farther candidates differ from the query in one block; the three nearer ones differ in two blocks.
    differing_dims = [(0, 3, 6), (1, 4, 7), (2, 5, 8), (0, 1), (1, 2), (2, 3)]
    candidates_df = points(
        spark, [[dim in dims for dim in range(9)] for dims in differing_dims]
    )
    for dense_threshold in (searches.DENSE_FROM, 0):
        monkeypatch.setattr(searches, "DENSE_FROM", dense_threshold)
        [result] = searches.find_integer_vector_neighbours(
            points(spark, [[0] * 9]), candidates_df, 3, 9, slack=1
        ).collect()
        assert [neighbour.neighbour_id for neighbour in result.neighbours] == [3, 4, 5]


def test_block_search_matches_brute_force_on_dense_lattice(spark, monkeypatch):
    monkeypatch.setattr(searches, "DENSE_FROM", 0)
    vectors = np.random.default_rng(0).integers(0, 3, (900, 6)).astype(float)
    vectors[::3], vectors[1] = 0, 1e9
    queries, candidates = vectors[:60], vectors[60:]
    results = searches.find_integer_vector_neighbours(
        points(spark, queries), points(spark, candidates), 4, 6
    ).collect()
    assert len(results) == len(queries)
    for row in results:
        expected_ids = np.argsort(
            distances(queries[row.row_id], candidates, "euclidean").round(9),
            kind="stable",
        )[:4]
        assert [
            neighbour.neighbour_id for neighbour in row.neighbours
        ] == expected_ids.tolist()
