import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from formlens.llm import hard_negatives
from formlens.llm.hard_negatives import SortedLists, mine_hard_negatives
from formlens.runtime import create_small_dataframe
from tests.llm.support import with_conflicting_columns

UNBOUNDED_SCORE_RANGE = (-(2**62), 2**62)


def embeddings(spark, rows, label_type: str = "int"):
    df = create_small_dataframe(
        spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
    ).repartition(3)
    return with_conflicting_columns(df).withColumns(
        dict.fromkeys(["point", "vector", "windows"], lit("extra"))
    )


def brute_force_triplets(
    rows, every: int = 1, n_positives: int = 5, n_negatives: int = 5, window=(80, 100)
) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(256 * value) for value in vector]
        for vec_id, vector, _ in rows
    }
    labels = {vec_id: label for vec_id, _, label in rows}
    triplets = []
    for anchor in (vec_id for vec_id in vectors if vec_id % every == 0):
        scores = {
            other: sum(a * b for a, b in zip(vectors[anchor], vectors[other]))
            for other in vectors
        }
        ranked = sorted(
            scores.keys() - {anchor}, key=lambda other: (-scores[other], other)
        )
        for positive in [other for other in ranked if labels[other] == labels[anchor]][
            :n_positives
        ]:
            low, high = (percent * scores[positive] for percent in window)
            negatives = [
                other
                for other in ranked
                if labels[other] != labels[anchor]
                and low <= 100 * scores[other] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def count_reads(index: SortedLists, monkeypatch) -> list[int]:
    counts, original_read = [], index.read

    def read_spy(*args):
        for new_ids, scores, threshold in original_read(*args):
            counts.append(len(new_ids))
            yield new_ids, scores, threshold

    monkeypatch.setattr(index, "read", read_spy)
    return counts


@pytest.mark.parametrize("spread", [2, 1_000])
def test_window_search_matches_full_scan_with_mixed_signs_and_ties(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (2_000, 3))
    index = SortedLists(vectors)
    for anchor in [np.zeros(3, int), *rng.integers(-2, 3, (60, 3))]:
        scores, is_eligible = vectors @ anchor, rng.random(len(vectors)) < 0.7
        ranked = [i for i in np.argsort(-scores, kind="stable") if is_eligible[i]]
        for windows in (
            [UNBOUNDED_SCORE_RANGE],
            [(scores.max() // 2, scores.max() - 1), (scores.max(), scores.max())],
        ):
            for (low, high), (top_ids, top_scores) in zip(
                windows, index.best_in_windows(anchor, is_eligible, windows, 5)
            ):
                assert (
                    top_ids.tolist()
                    == [i for i in ranked if low <= scores[i] <= high][:5]
                )
                assert top_scores.tolist() == scores[top_ids].tolist()


def test_search_stops_early_when_threshold_is_below_all_windows(monkeypatch):
    vectors = np.random.default_rng(0).integers(-1_000, 1_000, (20_000, 2))
    index = SortedLists(vectors)
    counts = count_reads(index, monkeypatch)
    windows = [UNBOUNDED_SCORE_RANGE, (4_000, 4_800), (6_000, 7_000)]
    index.best_in_windows(np.array([3, -2]), np.ones(len(vectors), bool), windows, 5)
    assert sum(counts) < 0.15 * len(vectors)


def test_tiled_search_matches_brute_force_with_label_skew_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "TILE_VALUES", 6 * 40)
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.02, (300, 6))
    vectors[::3], vectors[4] = vectors[0], 0
    rows = [
        (n - 20, vector.tolist(), "abc"[max(0, rng.integers(-2, 3))])
        for n, vector in enumerate(vectors)
    ]
    result_df = mine_hard_negatives(
        embeddings(spark, rows, "string"), col("vec_id") % 4 == 0, 3, 4, (50, 95)
    )
    assert sorted(result_df.collect()) == brute_force_triplets(rows, 4, 3, 4, (50, 95))


def test_duplicate_vectors_are_capped_as_candidates_but_all_used_as_anchors(
    spark, monkeypatch
):
    candidate_counts = []
    original_search = hard_negatives._search

    def search_spy(anchors, candidates, *args, **kwargs):
        candidate_counts.append(candidates.count())
        return original_search(anchors, candidates, *args, **kwargs)

    monkeypatch.setattr(hard_negatives, "_search", search_spy)
    rows = [(i, [0.5, 0.25 - i % 3 / 100], i % 2) for i in range(240)]
    assert sorted(
        mine_hard_negatives(embeddings(spark, rows)).collect()
    ) == brute_force_triplets(rows)
    assert candidate_counts == [3 * 2 * (hard_negatives.N_POSITIVES + 1)] * 2


@pytest.mark.parametrize(
    ("value", "score_type"), [(2**15 - 1, np.int32), (2**15, np.int64)]
)
def test_scores_use_int32_only_if_they_cannot_overflow(value, score_type):
    vectors = np.array([[value, -value], [-value, value]])
    assert hard_negatives._select_score_dtype(vectors, vectors) is score_type
    vectors = vectors.astype(score_type)
    [(_, scores)] = SortedLists(vectors).best_in_windows(
        vectors[0], np.ones(2, bool), [UNBOUNDED_SCORE_RANGE], 2
    )
    assert scores.tolist() == [2 * value**2, -2 * value**2]


def test_window_is_inclusive_and_empty_when_positive_scores_below_zero(spark):
    scores = {
        1: (100, 0),
        2: (-10, 0),
        3: (101, 1),
        4: (100, 1),
        5: (80, 1),
        6: (79, 1),
        7: (-9, 1),
        8: (100, 2),
    }
    rows = [
        (0, [1 / 256], 0),
        *((vec_id, [score / 256], label) for vec_id, (score, label) in scores.items()),
    ]
    result_df = mine_hard_negatives(embeddings(spark, rows), col("vec_id") == 0)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 4, 100, 100),
        (0, 1, 2, 8, 100, 100),
        (0, 1, 3, 5, 100, 80),
    ]


def test_handles_edge_case_vectors_and_drops_invalid_and_duplicate_rows(spark):
    valid_rows = [(i, [1 - i / 40, i / 50][: 1 + i % 2], i % 3) for i in range(12)]
    valid_rows += [
        (20, [], 0),
        (21, [0.9] * 200_000, 1),
        (22, [4e6 + 0.5, 1.0], 0),
        (23, [4e6, 0.3], 0),
        (24, [4e6], 1),
    ]
    dropped_rows = [
        (30, None, 0),
        (31, [1.0], None),
        (None, [1.0], 0),
        valid_rows[0],
        (1, [-5.0], 2),
    ]
    dropped_rows += [
        (40 + i, [1.0, invalid], 0)
        for i, invalid in enumerate([None, math.nan, -math.inf, 1e300])
    ]
    assert sorted(
        mine_hard_negatives(embeddings(spark, valid_rows + dropped_rows)).collect()
    ) == brute_force_triplets(valid_rows)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0], 0), (1, [1.0], 0)], [(0, [1.0], 0), (1, [1.0], 1)]]
)
def test_returns_empty_when_no_triplets_exist(spark, rows):
    assert mine_hard_negatives(embeddings(spark, rows)).collect() == []


def test_rejects_empty_window(spark):
    with pytest.raises(ValueError, match="window"):
        mine_hard_negatives(embeddings(spark, []), percent_window=(90, 80))
