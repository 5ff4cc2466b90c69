"""Naive reference implementations of features, models and metrics, used to verify the distributed versions."""

import math
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import numpy as np

from tests.support import FORM


def labelled(rows: list[dict]) -> list[dict]:
    return sorted(
        (row for row in rows if row["label"] in FORM.classes),
        key=lambda row: row["row_id"],
    )


def encode_labels(rows: list[dict]) -> np.ndarray:
    return np.array([FORM.classes.index(row["label"]) for row in rows])


def cross_validation_splits(rows: list[dict]) -> list[tuple[list[dict], list[dict]]]:
    """Return the training and held-out rows for each of five folds, grouped by student."""
    row_counts = Counter(row["student_id"] for row in rows)
    students = sorted(
        row_counts, key=lambda student: (row_counts[student], student), reverse=True
    )
    fold = {student: rank % 5 for rank, student in enumerate(students)}
    return [
        (
            [row for row in rows if fold[row["student_id"]] != k],
            [row for row in rows if fold[row["student_id"]] == k],
        )
        for k in range(5)
    ]


def plain_matrix(rows: list[dict], options: list[str]) -> np.ndarray:
    def parse_rating(value: str | None) -> float:
        return float(re.match("[0-9]*", value or "")[0] or 3)

    return np.array(
        [
            [parse_rating(row[name]) for name in FORM.ratings]
            + [
                option in (row[name] or "")
                for name in FORM.multi_selects
                for option in options
            ]
            for row in rows
        ]
    )


def base_matrix(
    _training: list[dict], rows: list[dict], options: list[str]
) -> np.ndarray:
    return plain_matrix(rows, options)


def _standardise_features(
    training: list[dict], rows: list[dict], options: list[str]
) -> np.ndarray:
    x_train = plain_matrix(training, options)
    return (plain_matrix(rows, options) - x_train.mean(axis=0)) / np.where(
        x_train.std(axis=0) > 0, x_train.std(axis=0), 1
    )


def poly_matrix(
    training: list[dict],
    rows: list[dict],
    options: list[str],
    degree: int = 2,
    interaction_only: bool = True,
) -> np.ndarray:
    scaled = _standardise_features(training, rows, options)
    combine = combinations if interaction_only else combinations_with_replacement
    return np.column_stack(
        [
            math.prod(factors)
            for n in range(1, degree + 1)
            for factors in combine(scaled.T, n)
        ]
    )


def terms(text: str | None, ngram_max: int = 1, ngram_min: int = 1) -> list[str]:
    words = re.findall(r"\w\w+", (text or "").lower())
    return [
        " ".join(words[i : i + n])
        for n in range(ngram_min, ngram_max + 1)
        for i in range(len(words) - n + 1)
    ]


def text_matrix(
    training: list[dict],
    rows: list[dict],
    options: list[str],
    max_features: int = 300,
    ngram_max: int = 1,
    ngram_min: int = 1,
) -> np.ndarray:
    blocks = [
        _standardise_features(training, rows, options)[:, :4],
        plain_matrix(rows, options)[:, 4:],
    ]
    for name in FORM.texts:
        train_docs = [terms(row[name], ngram_max, ngram_min) for row in training]
        corpus_freq = Counter(term for doc in train_docs for term in doc)
        doc_freq = Counter(term for doc in train_docs for term in set(doc))
        vocabulary = sorted(
            sorted(corpus_freq, key=lambda term: (-corpus_freq[term], term))[
                :max_features
            ]
        )
        idf = np.array(
            [
                math.log((1 + len(train_docs)) / (1 + doc_freq[term])) + 1
                for term in vocabulary
            ]
        )
        term_counts = [Counter(terms(row[name], ngram_max, ngram_min)) for row in rows]
        block = (
            np.array([[counts[term] for term in vocabulary] for counts in term_counts])
            * idf
        )
        blocks.append(
            block / np.maximum(np.linalg.norm(block, axis=1, keepdims=True), 1e-300)
        )
    return np.hstack(blocks)


def log_probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return class log probabilities. ``weights`` has one row per class, with intercepts in the last column."""
    scores = x @ weights[:, :-1].T + weights[:, -1]
    return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def objective(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float, norm: str
) -> float:
    penalty = (
        np.abs(weights[:, :-1]).sum()
        if norm == "l1"
        else (weights[:, :-1] ** 2).sum() / 2
    )
    return penalty - c * log_probabilities(x, weights)[np.arange(len(y)), y].sum()


def minimise(x: np.ndarray, y: np.ndarray, c: float, norm: str) -> np.ndarray:
    """Fit logistic regression weights by running accelerated proximal gradient descent to convergence."""
    design = np.column_stack([x, np.ones(len(x))])
    one_hot = np.eye(3)[y]
    penalty_mask = np.append(np.ones(x.shape[1]), 0)
    step = 2 / (c * np.linalg.norm(design, 2) ** 2)
    weights = lookahead = np.zeros((3, design.shape[1]))
    momentum_steps = 0
    while True:
        updated = (
            lookahead
            - step * c * (np.exp(log_probabilities(x, lookahead)) - one_hot).T @ design
        )
        if norm == "l1":
            updated = np.sign(updated) * np.maximum(
                np.abs(updated) - step * penalty_mask, 0
            )
        else:
            updated /= 1 + step * penalty_mask
        if np.abs(updated - lookahead).max() < 1e-4 * step:
            return updated
        momentum_steps = (
            0
            if ((lookahead - updated) * (updated - weights)).sum() > 0
            else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def minimise_newton(x: np.ndarray, y: np.ndarray, c: float) -> float:
    """Return the minimum L2 objective using damped Newton steps, for features with very different scales."""
    design = np.column_stack([x, np.ones(len(x))])
    one_hot = np.eye(3)[y]
    ridge, weights = np.append(np.ones(x.shape[1]), 1e-9), np.zeros((3, x.shape[1] + 1))
    for _ in range(80):
        p = np.exp(log_probabilities(x, weights))
        gradient = c * (p - one_hot).T @ design + ridge * weights
        blocks = [
            [c * design.T * (p[:, a] * ((a == b) - p[:, b])) @ design for b in range(3)]
            for a in range(3)
        ]
        step = np.linalg.solve(
            np.block(blocks) + np.diag(np.tile(ridge, 3)), gradient.ravel()
        ).reshape(3, -1)
        weights = min(
            (weights - step / 2**n for n in range(30)),
            key=lambda w: objective(x, y, w, c, "l2"),
        )
    return objective(x, y, weights, c, "l2")


def macro_metrics(
    y_true: np.ndarray, y_pred: np.ndarray, every_class: bool = False
) -> np.ndarray:
    """Return accuracy and macro-averaged precision, recall and F1."""
    per_class = []
    for label in range(3) if every_class else {*y_true, *y_pred}:
        tp = ((y_true == label) & (y_pred == label)).sum()
        precision = tp / max((y_pred == label).sum(), 1)
        recall = tp / max((y_true == label).sum(), 1)
        per_class.append(
            [
                precision,
                recall,
                2 * precision * recall / (precision + recall) if tp else 0,
            ]
        )
    return np.array([(y_true == y_pred).mean(), *np.mean(per_class, axis=0)])


def fit_tree(x: np.ndarray, y: np.ndarray, params, path: str = "T") -> dict[str, tuple]:
    """Fit a decision tree by exhaustive split search. Return (idx, threshold, n_rows, prediction) by node path."""

    def impurity(labels: np.ndarray) -> float:
        probs = [count / len(labels) for count in np.bincount(labels).tolist() if count]
        return (
            1 - sum(p * p for p in probs)
            if params.criterion == "gini"
            else -sum(p * math.log2(p) for p in probs)
        )

    gains = {}
    if len(path) <= params.max_depth and len(y) >= params.min_split:
        for idx in range(x.shape[1]):
            for threshold in np.unique(x[:, idx]):
                left = x[:, idx] <= threshold
                if params.min_leaf <= left.sum() <= len(y) - params.min_leaf:
                    gains[idx, threshold] = impurity(y) - sum(
                        mask.mean() * impurity(y[mask]) for mask in (left, ~left)
                    )
    best_gain = max(gains.values(), default=0)
    summary = (len(y), FORM.classes[np.bincount(y).argmax()])
    if best_gain <= 1e-12:
        return {path: (None, None, *summary)}
    idx, threshold = min(
        split for split, gain in gains.items() if gain >= best_gain - 1e-12
    )
    left = x[:, idx] <= threshold
    subtrees = fit_tree(x[left], y[left], params, path + "L") | fit_tree(
        x[~left], y[~left], params, path + "R"
    )
    return {path: (idx, threshold, *summary), **subtrees}


def predict_tree(nodes: dict[str, tuple], x: np.ndarray) -> np.ndarray:
    def predict_row(values: np.ndarray, path: str = "T") -> int:
        idx, threshold, _, label = nodes[path]
        return (
            FORM.classes.index(label)
            if idx is None
            else predict_row(values, path + "LR"[int(values[idx] > threshold)])
        )

    return np.array([predict_row(values) for values in x])
