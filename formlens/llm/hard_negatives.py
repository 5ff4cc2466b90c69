"""Hard negative mining for contrastive training, using the threshold algorithm (Fagin, Lotem and Naor, 2003).

Candidates are sorted once per dimension. Each list is scanned in the direction given by the sign of the anchor's
component, and every candidate encountered is fully scored. The values at the current depth give an upper bound on the
scores of unseen candidates. Once that threshold is strictly below the k-th score in every requested score window, no
unseen candidate can enter a window's top k or tie with it.

One search finds each anchor's positives. A second covers the score windows below all of them at once. Duplicate vectors
with the same label tie in every search, so only the few with the smallest ids are indexed, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    desc,
    floor,
    isnotnull,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from formlens.llm.arrays import column
from formlens.llm.tables import deduplicate_by_key
from formlens.operators.neighbours import apply_to_tiles, count_rows_per_bucket
from formlens.operators.ranking import top_k_per_group
from formlens.runtime import checkpoint, get_shuffle_partitions

N_POSITIVES = 5
N_NEGATIVES = 5
PERCENT_WINDOW = (80, 100)
QUANTISATION_STEPS = 256

# Vectors with a squared norm below this limit have 32-bit components, and their inner products fit in 64 bits.
SCORE_LIMIT = 2**62

# Each side of a tile holds at most about TILE_VALUES components. Tiles shrink to as few as MIN_TILE_CANDIDATES
# candidates if needed to give every task a tile.
TILE_VALUES = 2**21
MIN_TILE_CANDIDATES = 256

# Labels are hashed into this many buckets, and the search for positives runs within each bucket.
LABEL_BUCKETS = 4_096

# Initial depth of sorted access, doubled on each iteration.
INITIAL_DEPTH = 16

_RESULT_COLUMNS = ("anchor_id", "window", "vec_id", "score")


class SortedLists:
    """Index over integer vectors that holds, for each dimension, the row indices sorted by descending value."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        self._lists = np.argsort(-vectors.T, axis=1).astype(np.int32)

    def read(
        self, anchor: np.ndarray, is_eligible: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Scan at increasing depths, yielding newly seen eligible candidates, their scores and the threshold."""
        # A zero anchor scores all candidates equally, so scanning any one list is enough to find them all.
        desc_dims = np.flatnonzero(anchor > 0) if anchor.any() else [0]
        asc_dims = np.flatnonzero(anchor < 0)
        dimensions = np.concatenate([desc_dims, asc_dims])
        weights = anchor[dimensions].tolist()
        is_unseen = is_eligible.copy()
        depths = slice(0, INITIAL_DEPTH)
        while is_unseen.any():
            entries = np.vstack(
                [self._lists[desc_dims, depths], self._lists[:, ::-1][asc_dims, depths]]
            )
            is_read = np.zeros_like(is_unseen)
            is_read[entries.ravel()] = True
            new_idx = np.flatnonzero(is_read & is_unseen)
            is_unseen[new_idx] = False
            threshold = sum(
                map(mul, weights, self._vectors[entries[:, -1], dimensions].tolist())
            )
            yield new_idx, np.einsum(
                "cd,d->c", self._vectors.take(new_idx, axis=0), anchor
            ), threshold
            depths = slice(depths.stop, 2 * depths.stop)

    def best_in_windows(
        self,
        anchor: np.ndarray,
        is_eligible: np.ndarray,
        windows: Sequence[tuple[int, int]],
        k: int,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` candidate indices and scores per (low, high) window, breaking ties by lowest index."""
        top_k = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(windows)
        cutoffs = [low for low, _ in windows]
        for new_idx, scores, threshold in self.read(anchor, is_eligible):
            meets_cutoff = scores >= min(cutoffs)
            new_idx = new_idx[meets_cutoff]
            scores = scores[meets_cutoff]
            for window, (_, high) in enumerate(windows if len(new_idx) else ()):
                in_window = (scores >= cutoffs[window]) & (scores <= high)
                merged_idx, merged_scores = map(
                    np.concatenate,
                    zip(top_k[window], (new_idx[in_window], scores[in_window])),
                )
                top_idx = np.lexsort((merged_idx, -merged_scores))[:k]
                top_k[window] = merged_idx[top_idx], merged_scores[top_idx]
                if len(top_idx) == k:
                    cutoffs[window] = int(merged_scores[top_idx[-1]])
            if threshold < min(cutoffs):
                break
        return top_k


def _to_matrix(rows: pa.Table, n_dimensions: int) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    matrix = np.zeros((len(vectors), n_dimensions), np.int64)
    matrix[np.arange(n_dimensions) < np.asarray(vectors.value_lengths())[:, None]] = (
        vectors.flatten()
    )
    return matrix


def _select_score_dtype(anchors: np.ndarray, candidates: np.ndarray) -> type:
    """Return int32 if no inner product can overflow it, otherwise int64. int32 halves the bytes read by random access."""
    max_l1_norm = int(np.abs(anchors).sum(axis=1).max(initial=1))
    return (
        np.int32
        if max_l1_norm * int(np.abs(candidates).max(initial=1)) < 2**31
        else np.int64
    )


def _search_tile(
    anchors: pa.Table, candidates: pa.Table, n_dimensions: int, k: int, same_label: bool
) -> pa.Table:
    """Return the tile's top ``k`` same-label or different-label candidates per anchor and window, excluding the anchor."""
    results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
    if len(anchors) and len(candidates):
        candidates = candidates.sort_by("point")
        anchor_matrix = _to_matrix(anchors, n_dimensions)
        candidate_matrix = _to_matrix(candidates, n_dimensions)
        score_dtype = _select_score_dtype(anchor_matrix, candidate_matrix)
        index = SortedLists(candidate_matrix.astype(score_dtype, copy=False))
        vec_ids = column(candidates, "point")
        label_set = pc.unique(candidates["label"])
        labels, anchor_labels = (
            np.asarray(pc.index_in(rows["label"], label_set).fill_null(-1))
            for rows in (candidates, anchors)
        )
        queries = (
            column(anchors, "point"),
            anchor_matrix.astype(score_dtype),
            anchor_labels,
            anchors["windows"].to_pylist(),
        )
        for anchor_id, anchor, label, windows in zip(*queries):
            is_eligible = ((labels == label) == same_label) & (vec_ids != anchor_id)
            for window, (top_idx, scores) in enumerate(
                index.best_in_windows(anchor, is_eligible, windows, k)
            ):
                results.append(
                    np.vstack(
                        np.broadcast_arrays(anchor_id, window, vec_ids[top_idx], scores)
                    )
                )
    return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)


def _search(
    anchors: DataFrame, vectors: DataFrame, n_dimensions: int, k: int, same_label: bool
) -> DataFrame:
    """Return the top ``k`` rows per anchor and window, with their ``rank``. Skewed labels are split into tiles by id."""
    bucket = pmod(F.hash("label"), lit(LABEL_BUCKETS if same_label else 1))
    anchors, candidates = (df.withColumn("bucket", bucket) for df in (anchors, vectors))
    bucket_sizes = count_rows_per_bucket(candidates)
    max_rows = max(1, TILE_VALUES // n_dimensions)
    rows_per_task = max(
        MIN_TILE_CANDIDATES,
        -(-sum(bucket_sizes.values()) // get_shuffle_partitions(vectors.sparkSession)),
    )

    def search(anchor_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return _search_tile(anchor_rows, candidate_rows, n_dimensions, k, same_label)

    schema = ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    results = apply_to_tiles(
        anchors,
        candidates,
        bucket_sizes,
        search,
        schema,
        (max_rows, min(max_rows, rows_per_task)),
    )
    return top_k_per_group(
        results, ["anchor_id", "window"], [desc("score"), "vec_id"], k
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, steps: int
) -> DataFrame:
    """Quantise the valid rows, returning ``point`` (the row id), label, is_anchor and an integer ``vector``."""
    vec_id = col("vec_id").cast("long")
    embedding = col("embedding").cast("array<double>")
    rows = embeddings.select(vec_id, embedding, "label", is_anchor.alias("is_anchor"))
    # Vectors with null, NaN or infinite components also fail the limit check below.
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, value: acc + (F.abs(steps * value) + 1) ** 2
    )
    valid_rows = deduplicate_by_key(rows, "vec_id", "embedding").filter(
        isnotnull("label") & (squared_norm < SCORE_LIMIT)
    )
    vector = transform("embedding", lambda value: floor(steps * value).cast("int"))
    return valid_rows.select(
        col("vec_id").alias("point"), "label", "is_anchor", vector.alias("vector")
    )


def _limit_duplicate_vectors(vectors: DataFrame, max_copies: int) -> DataFrame:
    """Keep the ``max_copies`` smallest ids per label and vector. Each task drops its excess rows before the shuffle."""
    # Sort by digest first to avoid comparing whole vectors.
    hashed = vectors.withColumn("digest", xxhash64("vector"))
    return top_k_per_group(
        hashed, ["digest", "label", "vector"], ["point"], max_copies
    ).select("point", "label", "vector")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column | None = None,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    percent_window: tuple[int, int] = PERCENT_WINDOW,
    steps: int = QUANTISATION_STEPS,
) -> DataFrame:
    """Mine triplets from ``embeddings`` (vec_id, embedding, label). ``is_anchor`` selects anchors (default: all rows).

    Components are quantised to floor(``steps`` * x). Rows are ranked by descending exact inner product with the anchor,
    then by ascending id. An anchor's positives are the top ``n_positives`` other rows with the same label. Each positive
    is paired with the top ``n_negatives`` rows of other labels that score within ``percent_window`` (inclusive) of its
    own score. Returns anchor_id, positive_id, rank (1-based), negative_id, positive_score and negative_score.

    Positives with no matching negatives, including any with a negative score, produce no rows, as does empty input.
    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the quantised norm
    reaches 2 ** 31, since scores could overflow. For duplicate ids the greatest vector is used. Identical vectors
    remain separate rows. Shorter vectors are zero-padded. Other columns are ignored.
    """
    if (
        min(n_positives, n_negatives, steps) < 1
        or not 0 <= percent_window[0] < percent_window[1] <= 100
    ):
        raise ValueError(
            "The counts and steps must be positive, and the window a range between 0 and 100 percent"
        )
    vectors = checkpoint(
        _quantise_embeddings(
            embeddings, lit(True) if is_anchor is None else is_anchor, steps
        )
    )
    # Dimensions present only in the longest vector do not contribute to any score.
    largest_sizes = (
        vectors.select(size("vector").alias("size")).orderBy(desc("size")).head(2)
    )
    n_dimensions = max(1, min((row.size for row in largest_sizes), default=0))
    vectors = vectors.withColumn("vector", F.slice("vector", 1, n_dimensions))
    anchors = vectors.filter(col("is_anchor"))
    # Keep one extra duplicate: the anchor may be among those retained and cannot be its own positive.
    candidates = checkpoint(
        _limit_duplicate_vectors(vectors, max(n_positives + 1, n_negatives))
    )

    full_score_range = array(array(lit(-SCORE_LIMIT), lit(SCORE_LIMIT)))
    positive = struct(
        col("vec_id").alias("positive_id"), col("score").alias("positive_score")
    )
    positives = checkpoint(
        _search(
            anchors.withColumn("windows", full_score_range),
            candidates,
            n_dimensions,
            n_positives,
            same_label=True,
        )
        .filter(col("score") >= 0)
        .groupBy("anchor_id")
        .agg(sort_array(collect_list(positive)).alias("positives"))
    ).hint("merge")

    def get_score_window(positive: Column) -> Column:
        low, high = (
            positive["positive_score"].cast("decimal(19)") * percent / 100
            for percent in percent_window
        )
        return array(ceil(low), floor(high)).cast("array<long>")

    queries = anchors.join(positives, col("point") == col("anchor_id"))
    queries = queries.select(
        *anchors.columns, transform("positives", get_score_window).alias("windows")
    )
    return (
        _search(
            checkpoint(queries), candidates, n_dimensions, n_negatives, same_label=False
        )
        .join(positives, "anchor_id")
        .withColumn("positive", col("positives")[col("window").cast("int")])
        .withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .select(
            "anchor_id",
            "positive.positive_id",
            "rank",
            "negative_id",
            "positive.positive_score",
            "negative_score",
        )
    )


# --- Job entry point ---

ANCHOR_INTERVAL = 100


def hard_negative_triplets(spark: SparkSession, data: str) -> DataFrame:
    """Mine triplets for every hundredth embedding: its top five positives, each with its five hardest negatives."""
    return mine_hard_negatives(
        spark.read.parquet(f"{data}/embeddings.parquet"),
        col("vec_id") % ANCHOR_INTERVAL == 0,
    )
