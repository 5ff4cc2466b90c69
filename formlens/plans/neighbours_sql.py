"""DuckDB reference queries for the exact nearest-neighbour jobs, using brute-force pairwise comparison."""

from formlens.plans.common_sql import (
    complete,
    labelled,
    macro_metrics_sql,
    plain_values,
    rating,
    term_counts,
    tfidf,
    vocabulary,
    with_positional_split,
)

_ABS_DIFFERENCES = (
    "list_transform(list_zip(q.vector, c.vector), lambda pair: abs(pair[1] - pair[2]))"
)
_DISTANCES = {
    "euclidean": "list_distance(q.vector, c.vector)",
    "manhattan": f"list_sum({_ABS_DIFFERENCES})",
    "chebyshev": f"list_max({_ABS_DIFFERENCES})",
    "minkowski3": f"cbrt(list_sum(list_transform({_ABS_DIFFERENCES}, lambda gap: gap * gap * gap)))",
    "cosine": "if(list_dot_product(q.vector, c.vector) = 0, 1, 1 - list_cosine_similarity(q.vector, c.vector))",
}


def _with_vectors(relation: str, feature_filter: str = "true") -> str:
    return f"""(
        FROM {relation} JOIN (
            SELECT row_id, list(value ORDER BY idx) AS vector FROM {plain_values(relation)} WHERE {feature_filter} GROUP BY row_id
        ) USING (row_id))"""


def _baseline_points(train_end: float, validation_end: float) -> str:
    valid_responses = f"(FROM {complete('responses')} WHERE {rating('r_academic')} + {rating('r_subopt')} IS NOT NULL)"
    points = _with_vectors(valid_responses, "idx < 2 OR is_option AND is_core")
    return f"(SELECT row_id, label, vector, split FROM {with_positional_split(points, train_end, validation_end)})"


def _nearest_neighbours(
    queries: str, candidates: str, k: int, metric: str = "euclidean"
) -> str:
    return f"""(
        SELECT q.row_id, c.row_id AS neighbour_id, c.label AS neighbour_label, {_DISTANCES[metric]} AS distance,
            row_number() OVER (PARTITION BY q.row_id ORDER BY round(distance, 9), c.row_id)::INT AS rank
        FROM {queries} q, {candidates} c QUALIFY rank <= {k})"""


def _majority_vote(neighbours: str, group_by: str = "row_id") -> str:
    return f"""(
        SELECT {group_by}, neighbour_label AS prediction FROM {neighbours} GROUP BY {group_by}, neighbour_label
        QUALIFY row_number() OVER (PARTITION BY {group_by} ORDER BY count(*) DESC, neighbour_label) = 1)"""


_TRAINING = "(FROM points WHERE split = 'train')"

BASELINE_ACCURACY = f"""
    WITH points AS MATERIALIZED (FROM {_baseline_points(0.7, 0.7)})
    SELECT split, count(*) AS n_rows, count(*) FILTER (prediction = label) AS n_correct, n_correct / n_rows AS accuracy
    FROM points JOIN {_majority_vote(_nearest_neighbours("points", _TRAINING, 3))} USING (row_id) GROUP BY split"""

NEAREST_ROWS = f"""
    WITH nearest AS MATERIALIZED (
        FROM {_nearest_neighbours(_with_vectors("test_responses"), _with_vectors(labelled("responses")), 3)}
    )
    SELECT row_id, rank, neighbour_id, neighbour_label, distance, prediction
    FROM nearest JOIN {_majority_vote("nearest")} USING (row_id)"""

_VALIDATION = "(FROM points WHERE split = 'validation')"
_NEIGHBOURS_BY_METRIC = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, * FROM {_nearest_neighbours(_VALIDATION, _TRAINING, 20, metric)}"
    for metric in _DISTANCES
)
SWEEP_RESULTS = f"""
    WITH points AS MATERIALIZED (FROM {_baseline_points(0.5, 0.7)}),
    nearest AS (FROM ({_NEIGHBOURS_BY_METRIC}), (SELECT range::INT AS k FROM range(1, 21)) WHERE rank <= k),
    voted AS (FROM points JOIN {_majority_vote("nearest", "row_id, metric, k")} USING (row_id))
    SELECT metric, k, n_rows, n_correct, accuracy, f1 FROM {macro_metrics_sql("voted", "metric, k", every_class=True)}"""

SWEEP_SENSITIVITY = f"""
    WITH results AS MATERIALIZED (
        SELECT *, list_position({list(_DISTANCES)}, metric)::INT AS place FROM ({SWEEP_RESULTS})
    ),
    best AS (SELECT metric AS best_metric, k AS best_k FROM results ORDER BY round(f1, 9) DESC, place, k LIMIT 1)
    SELECT varied, if(varied = 'k', k, place) AS step, metric, k, accuracy, f1,
        metric = best_metric AND k = best_k AS is_best
    FROM results, best, unnest(['k', 'metric']) series(varied)
    WHERE if(varied = 'k', metric = best_metric, k = best_k)"""

MOST_SIMILAR_TEXTS = f"""
    WITH kept AS MATERIALIZED (FROM {vocabulary("responses", 300, 1)}),
    queries AS (
        SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY row_id)) AS unit
        FROM {tfidf(term_counts("test_responses", 1), "kept")}
    ), candidates AS (
        SELECT *, weight / sqrt(sum(weight ** 2) OVER (PARTITION BY row_id)) AS unit
        FROM {tfidf(term_counts("responses", 1), "kept")} JOIN {labelled("responses")} USING (row_id)
    ), nearest AS MATERIALIZED (
        SELECT q.row_id, c.row_id AS neighbour_id, c.label AS neighbour_label, sum(q.unit * c.unit) AS similarity,
            row_number() OVER (PARTITION BY q.row_id ORDER BY round(similarity, 9) DESC, c.row_id)::INT AS rank
        FROM queries q JOIN candidates c USING (question, term) GROUP BY q.row_id, c.row_id, c.label
    )
    SELECT row_id, rank, neighbour_id, similarity, prediction
    FROM nearest JOIN {_majority_vote("(FROM nearest WHERE rank <= 3)")} USING (row_id) WHERE rank <= 3"""

_EMBEDDINGS = """(
    SELECT vec_id AS row_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE label IS NOT NULL AND len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64)"""
NEAREST_EMBEDDINGS = f"""
    WITH points AS MATERIALIZED (FROM {with_positional_split(_EMBEDDINGS, 0.7, 0.7)}),
    nearest AS MATERIALIZED (FROM {_nearest_neighbours("(FROM points WHERE split = 'test')", _TRAINING, 3)})
    SELECT row_id AS vec_id, label, prediction, neighbour_id AS nearest_id, distance AS nearest_distance
    FROM points JOIN nearest USING (row_id) JOIN {_majority_vote("nearest")} USING (row_id) WHERE rank = 1"""
