"""Approximate nearest neighbour search over real-valued vectors using an inverted file (IVF; Jegou et al., 2011).

k-means partitions the space into cells. Each candidate is assigned to the cell of its nearest centroid, and each
query probes only its nearest cells. The number of probes needed depends on the data, so it is calibrated: an exact
search on a sample of the queries determines how many cells must be probed to reach the target recall.

Neighbouring cells are grouped into shards sized for about one task. A query is shuffled once to each shard it probes.
"""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrow_udf,
    broadcast,
    col,
    explode,
    floor,
    inline,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
)

from formlens.kernels.distances import dense, nearest_cells, nearest_in_cells
from formlens.operators.neighbours import (
    EUCLIDEAN,
    TILE_CANDIDATES,
    BucketedInputs,
    group_neighbours,
    count_rows_per_bucket,
    search_buckets,
    search_everywhere,
    with_unbounded_radius,
    with_neighbours,
)
from formlens.runtime import checkpoint, get_shuffle_partitions

log = logging.getLogger(__name__)

TARGET_RECALL = 0.95

# The number of centroids is capped because they are broadcast. k-means trains on SAMPLES_PER_CELL vectors per cell.
MAX_CELLS = 16_384
CELLS_PER_SQRT_N = 4
SAMPLES_PER_CELL = 64
K_MEANS_ITERATIONS = 10

CALIBRATION_QUERIES = 1_000


def _sample(points: DataFrame, n_points: int, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` points by hash, so the result does not depend on partitioning."""
    return points.filter(pmod(xxhash64("point"), lit(max(n_points, 1))) < sample_size)


def _sort_centroids_by_locality(centroids: np.ndarray) -> np.ndarray:
    """Sort centroids in k-d tree leaf order, so consecutive centroids tend to be probed together."""
    if len(centroids) <= 2:
        return centroids
    sorted_centroids = centroids[
        np.argsort(centroids[:, centroids.var(axis=0).argmax()])
    ]
    return np.vstack(
        [
            _sort_centroids_by_locality(half)
            for half in np.array_split(sorted_centroids, 2)
        ]
    )


class InvertedFileIndex:
    """An index that assigns each distinct candidate vector to a ``cell``. Centroids are fitted on a bounded sample."""

    def __init__(self, points: DataFrame, n_points: int) -> None:
        spark = points.sparkSession
        n_cells = max(2, min(MAX_CELLS, CELLS_PER_SQRT_N * math.isqrt(n_points)))
        sample_df = _sample(points, n_points, n_cells * SAMPLES_PER_CELL)
        sample_df = sample_df.select(
            "point", array_to_vector(col("vector")).alias("features")
        )
        sample_df = checkpoint(
            sample_df.repartition(
                get_shuffle_partitions(spark), "point"
            ).sortWithinPartitions("point")
        )
        k_means = KMeans(
            k=n_cells,
            initMode="random",
            maxIter=K_MEANS_ITERATIONS,
            solver="block",
            seed=0,
        )
        centroids = _sort_centroids_by_locality(
            np.array(k_means.fit(sample_df).clusterCenters())
        )
        self.n_cells = len(centroids)
        self._centroids = spark.sparkContext.broadcast(centroids)
        self._cells_per_shard = max(1, self.n_cells * TILE_CANDIDATES // n_points)
        self._points = checkpoint(points.withColumn("cell", self._nearest_cells(1)[0]))

    def _nearest_cells(self, n_cells: int) -> Column:
        centroids = self._centroids

        @arrow_udf("array<int>")
        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            return nearest_cells(dense(vectors), centroids.value, n_cells)

        return find_nearest_cells("vector")

    def _shard(self, cell: Column) -> Column:
        return floor(cell / self._cells_per_shard).cast("int")

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate the number of probes needed to reach ``recall`` on a query sample, ignoring exact matches."""
        sample_df = checkpoint(_sample(queries, queries.count(), CALIBRATION_QUERIES))
        ground_truth_df = search_everywhere(
            sample_df, self._points.drop("cell"), k
        ).select("point", inline("neighbours"))
        members_df = self._points.select(
            "cell", explode("members.neighbour_id").alias("neighbour_id")
        )
        targets_df = members_df.join(
            broadcast(ground_truth_df.filter(col("distance") > 0)), "neighbour_id"
        ).join(sample_df, "point")
        cell_ranks = targets_df.select(
            array_position(self._nearest_cells(self.n_cells), col("cell"))
        ).toArrow()[0]
        return (
            int(np.quantile(cell_ranks, recall, method="higher"))
            if len(cell_ranks)
            else 1
        )

    def search(self, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
        """Find each query's ``k`` nearest neighbours within its ``n_probes`` nearest cells."""
        probes_df = checkpoint(
            with_unbounded_radius(queries).withColumn(
                "cells", self._nearest_cells(n_probes)
            )
        )
        routed_df = probes_df.withColumn(
            "bucket", explode(array_distinct(transform("cells", self._shard)))
        )
        routed_df = routed_df.withColumn(
            "cells", F.filter("cells", lambda cell: self._shard(cell) == col("bucket"))
        )
        candidates_df = self._points.withColumn("bucket", self._shard(col("cell")))
        return group_neighbours(
            search_buckets(
                BucketedInputs(
                    routed_df, candidates_df, count_rows_per_bucket(candidates_df)
                ),
                nearest_in_cells,
                k,
            )
        )


def _search_inverted_file(
    queries: DataFrame, points: DataFrame, k: int, recall: float
) -> DataFrame:
    """Run an IVF search, falling back to exact search for queries whose probed cells hold fewer than ``k`` rows."""
    n_points = points.count()
    if n_points <= k:
        return search_everywhere(queries, points, k)
    index = InvertedFileIndex(points, n_points)
    n_probes = index.probes_for(queries, k, recall)
    log.info(
        "Probing %d of %d cells for a recall of %g", n_probes, index.n_cells, recall
    )
    results_df = checkpoint(
        index.search(queries, k, n_probes).filter(size("neighbours") == k)
    )
    fallback_df = checkpoint(queries.join(results_df, "point", "left_anti"))
    return (
        results_df
        if fallback_df.isEmpty()
        else results_df.unionByName(search_everywhere(fallback_df, points, k))
    )


def find_approximate_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, recall: float = TARGET_RECALL
) -> DataFrame:
    """Apply ``with_neighbours`` with an approximate Euclidean search that targets the given ``recall`` at ``k``.

    Every query gets ``k`` neighbours if there are enough candidates, and all returned distances are exact.
    """
    if not 0 < recall <= 1:
        raise ValueError(f"The recall must lie above 0 and at most at 1, not {recall}")
    return with_neighbours(
        queries,
        candidates,
        k,
        [EUCLIDEAN],
        partial(_search_inverted_file, recall=recall),
    )


def exclude_self_matches(df: DataFrame, k: int) -> DataFrame:
    """Remove the query's own ``row_id`` from its ``k`` + 1 ``neighbours``, then keep and re-rank the first ``k``."""
    others = F.filter(
        "neighbours", lambda neighbour: neighbour["neighbour_id"] != col("row_id")
    )
    ranked = transform(
        F.slice(others, 1, k), lambda neighbour, i: neighbour.withField("rank", i + 1)
    )
    return df.withColumn("neighbours", ranked)
