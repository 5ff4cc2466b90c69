"""Array column expressions for constants, vectors, class scores and decision trees."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_min,
    array_position,
    array_remove,
    array_repeat,
    exp,
    from_json,
    get,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    unwrap_udt,
    when,
    zeroifnull,
    zip_with,
)

# --- Model parameters as query plan literals ---


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array that Catalyst constant-folds into a single literal. Pass structs as dicts.

    ``lit`` would need one JVM call and one plan node per element, and there can be thousands of elements.
    """
    return from_json(
        lit(json.dumps(list(values), ensure_ascii=False)), f"array<{element_type}>"
    )


# --- Dense vectors as arrays of doubles, and MLlib sparse vector fields ---


def l2_norm(vector_col: str) -> Column:
    return sqrt(aggregate(vector_col, lit(0.0), lambda acc, x: acc + x * x))


def l2_normalize(vector_col: str) -> Column:
    """Scale a vector to unit L2 norm, leaving zero vectors unchanged."""
    # Inside the lambda, the norm would be recomputed for every element.
    norms = array_repeat(l2_norm(vector_col), size(vector_col))
    return zip_with(
        vector_col, norms, lambda value, norm: zeroifnull(try_divide(value, norm))
    )


def take_elements(array: Column, indices: Column) -> Column:
    """Return the elements of ``array`` at the zero-based ``indices``."""
    return transform(indices, lambda index: array[index])


def unpack_sparse_vector(vector_col: str) -> tuple[Column, Column]:
    """Return the indices and values of an MLlib sparse vector as arrays."""
    fields = unwrap_udt(vector_col)
    return fields["indices"], fields["values"]


# --- Predictions from class scores and votes ---

# Compare scores at this precision so that floating-point summation order does not affect ranking.
RANKING_DECIMALS = 9

# Saved weights have few decimals, so class scores can tie mathematically yet differ by about this rounding error.
SCORE_EPSILON = 1e-13


def round_for_ranking(score_col: str) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score_col, RANKING_DECIMALS)


def argmax_class(scores_col: str, classes: Column | str, n_classes: int) -> Column:
    """Return the highest-scoring class, choosing the first on ties. Both arrays have at most ``n_classes`` elements."""
    max_score = array_max(scores_col)
    tie_threshold = max_score - SCORE_EPSILON * (1 + F.abs(max_score))
    prediction = when(get(scores_col, 0) >= tie_threshold, get(classes, 0))
    for index in range(1, n_classes):
        prediction = prediction.when(
            get(scores_col, index) >= tie_threshold, get(classes, index)
        )
    return prediction.otherwise(
        get(classes, array_position(scores_col, max_score).cast("int") - 1)
    )


def softmax(scores: Column, n_classes: int) -> Column:
    """Convert scores to class probabilities, subtracting the maximum to avoid overflow."""
    max_score = array_max(scores)
    exp_scores = [exp(scores[index] - max_score) for index in range(n_classes)]
    total = sum(exp_scores[1:], exp_scores[0])
    return F.array(*[exp_score / total for exp_score in exp_scores])


def majority_vote(labels: Column) -> Column:
    """Return the most frequent label in a short array, choosing the smallest on ties, or null if it is empty."""

    def sort_key(label: Column) -> Column:
        return struct(
            size(array_remove(labels, label)).alias("against"), label.alias("label")
        )

    return array_min(transform(array_distinct(labels), sort_key))["label"]


# --- Binary decision tree traversal ---


class TreeBuilder:
    """Build decision trees one split at a time. Nodes have integer ids, with the roots numbered first."""

    def __init__(self, n_roots: int = 1) -> None:
        self._nodes: list[dict] = []
        self._depths: list[int] = []
        for _ in range(n_roots):
            self._add_leaf(0)

    def __len__(self) -> int:
        return len(self._nodes)

    def _add_leaf(self, depth: int) -> int:
        node_id = len(self._nodes)
        self._nodes.append(
            {"place": 0, "threshold": 0.0, "low": node_id, "high": node_id}
        )
        self._depths.append(depth)
        return node_id

    def split(self, node_id: int, place: int, threshold: float) -> tuple[int, int]:
        """Split a leaf on ``features[place] <= threshold`` and return the leaf ids for the true and false branches."""
        low = self._add_leaf(self._depths[node_id] + 1)
        high = self._add_leaf(self._depths[node_id] + 1)
        self._nodes[node_id] = {
            "place": int(place),
            "threshold": float(threshold),
            "low": low,
            "high": high,
        }
        return low, high

    def as_lists(self) -> dict[str, list]:
        """Return parallel lists of each node's feature index (``place``), ``threshold`` and children.

        The children are ``low`` and ``high``. For a leaf, both point to the leaf itself.
        """
        return {
            field: [node[field] for node in self._nodes] for field in self._nodes[0]
        }

    def leaf(self, features_col: str, root: Column | None = None) -> Column:
        """Return the id of the leaf reached by a row's feature array, starting from ``root`` or node 0."""
        nodes = constant_array(
            self._nodes, "struct<place:int, threshold:double, low:int, high:int>"
        )

        def traverse(features: Column) -> Column:
            def step(node_id: Column, _: Column) -> Column:
                node = nodes[node_id]
                return when(
                    features[node["place"]] <= node["threshold"], node["low"]
                ).otherwise(node["high"])

            return aggregate(
                array_repeat(lit(0), max(self._depths)),
                lit(0) if root is None else root,
                step,
            )

        # Bind the array to a lambda variable to build it once. As a column, Catalyst would rebuild it at every step.
        return transform(F.array(features_col), traverse)[0]
