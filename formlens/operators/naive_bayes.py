"""Naive Bayes with Gaussian likelihoods for numerical features and smoothed counts for categorical features.

MLlib's implementation supports only one feature family per model and smooths the priors, so its results differ.
Here a single aggregation computes the sufficient statistics. They can be merged across folds and do not depend
on the smoothing parameter, so a full cross-validated search needs only one pass over the responses.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    exp,
    inline,
    lit,
    ln,
    log,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from formlens.errors import InputError
from formlens.functions.arrays import argmax_class, constant_array
from formlens.operators.features import (
    CATEGORY,
    NUMBER,
    OPTION,
    Feature,
    numbered,
    with_answer_columns,
)
from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.operators.moments import Moments, moment_aggregates
from formlens.runtime import (
    checkpoint,
    collect_bounded,
    get_shuffle_partitions,
    create_small_dataframe,
)

# Added to every standard deviation, and to every probability before its logarithm is taken.
MIN_STDDEV = 1e-6
PROBABILITY_FLOOR = 1e-10

# Sentinel idx for the per-class row counts used to compute the priors.
PRIOR = -1

UNSELECTED = "0"
SELECTED = "1"

PARAMETER_SCHEMA = "label string, feature_name string, parameter string, value double"


@dataclass(frozen=True)
class NaiveBayesModel:
    """``normals`` maps class and feature idx to (mean, std); ``likelihoods`` maps them to value probabilities."""

    alpha: float
    features: tuple[Feature, ...]
    priors: Mapping[str, float]
    normals: Mapping[str, Mapping[int, tuple[float, float]]]
    likelihoods: Mapping[str, Mapping[int, Mapping[str, float]]]

    @property
    def classes(self) -> list[str]:
        return sorted(self.priors)

    def lacking(self, df: DataFrame) -> list[str]:
        """Report no missing columns: missing ratings are skipped and missing options count as unselected."""
        return []

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of per-class joint log-likelihoods. Null feature values are skipped."""
        features = _features_by_column([self])
        params = {
            key: lit(value)
            for key, value in self.constants(self.classes, features).items()
        }
        return with_answer_columns(df, self.features).withColumn(
            output_col, _log_scores(len(self.classes), features, params)
        )

    def parameter_table(self, spark: SparkSession) -> DataFrame:
        """Return the model parameters as a DataFrame of label, feature_name, parameter and value."""
        names = {feature.idx: feature.feature_name for feature in self.features}
        rows = []
        for label in self.classes:
            rows.append((label, "", "prior", self.priors[label]))
            for idx, (mean, std) in self.normals[label].items():
                rows += [
                    (label, names[idx], "mean", mean),
                    (label, names[idx], "std", std),
                ]
            for idx, probabilities in self.likelihoods[label].items():
                rows += [
                    (label, names[idx], value, likelihood)
                    for value, likelihood in probabilities.items()
                ]
        return create_small_dataframe(spark, rows, PARAMETER_SCHEMA)

    def constants(
        self, classes: Sequence[str], features: Mapping[str, Feature]
    ) -> dict[str, float | None]:
        """Return the parameters for ``_log_scores``. Unknown classes score -inf and unknown features contribute 0."""
        idx_by_column = {feature.column: feature.idx for feature in self.features}
        params = {}
        for c, label in enumerate(classes):
            prior = self.priors.get(label)
            params[f"log_prior_{c}"] = math.log(prior) if prior else -math.inf
            for f, (column, feature) in enumerate(features.items()):
                if feature.is_categorical:
                    probabilities = self.likelihoods.get(label, {}).get(
                        idx_by_column.get(column)
                    )
                    params[f"ticked_{c}_{f}"] = _log_likelihood(probabilities, SELECTED)
                    params[f"unticked_{c}_{f}"] = _log_likelihood(
                        probabilities, UNSELECTED
                    )
                else:
                    mean, std = self.normals.get(label, {}).get(
                        idx_by_column.get(column), (None, None)
                    )
                    params[f"mean_{c}_{f}"], params[f"inverse_std_{c}_{f}"] = mean, (
                        1 / std if std else None
                    )
        return params


def _log_likelihood(probs: Mapping[str, float] | None, value: str) -> float:
    return (
        0.0
        if probs is None
        else math.log(probs.get(value, 1 / (len(probs) + 1)) + PROBABILITY_FLOOR)
    )


def _features_by_column(models: Iterable[NaiveBayesModel]) -> dict[str, Feature]:
    return {feature.column: feature for model in models for feature in model.features}


def _log_scores(
    n_classes: int, features: Mapping[str, Feature], params: Mapping[str, Column]
) -> Column:
    """Build the array of class log scores, given a literal or a column for each of a model's ``constants``."""
    values = {
        name: col(name) == 1 if feature.is_categorical else col(name)
        for name, feature in features.items()
    }
    zero = lit(0.0)

    def score_feature(suffix: str, name: str) -> Column:
        if features[name].is_categorical:
            return when(values[name], params[f"ticked_{suffix}"]).otherwise(
                params[f"unticked_{suffix}"]
            )
        mean = params[f"mean_{suffix}"]
        inverse_std = params[f"inverse_std_{suffix}"]
        gaussian_kernel = exp(F.pow((values[name] - mean) * inverse_std, 2) * -0.5)
        density = gaussian_kernel * inverse_std * (1 / math.sqrt(math.tau))
        return coalesce(ln(density + PROBABILITY_FLOOR), zero)

    def score_class(c: int) -> Column:
        return sum(
            (score_feature(f"{c}_{f}", name) for f, name in enumerate(features)),
            params[f"log_prior_{c}"],
        )

    return array(*map(score_class, range(n_classes)))


def _explode_observations(
    df: DataFrame, features: Sequence[Feature], keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each response into a ``PRIOR`` row and a row per feature with a non-null ``value`` or ``number``."""
    null_value = lit(None).cast("string").alias("value")
    null_number = lit(None).cast("double").alias("number")
    entries = [struct(lit(PRIOR).alias("idx"), lit("").alias("value"), null_number)]
    for feature in features:
        idx = lit(feature.idx).alias("idx")
        answer = col(feature.column)
        if feature.is_categorical:
            entries.append(
                struct(idx, answer.cast("string").alias("value"), null_number)
            )
        else:
            entries.append(
                struct(idx, null_value, answer.cast("double").alias("number"))
            )
    exploded_df = with_answer_columns(df, features).select(
        *keep_cols, inline(array(*entries))
    )
    return exploded_df.filter(col("value").isNotNull() | col("number").isNotNull())


def compute_sufficient_statistics(
    df: DataFrame, features: Sequence[Feature]
) -> DataFrame:
    """Compute categorical ``value`` counts and numerical moments per label and feature ``idx``."""
    return (
        _explode_observations(df, features, ["label"])
        .groupBy("label", "idx", "value")
        .agg(*moment_aggregates("number"))
    )


def estimate(
    stats: Iterable[Row], features: Sequence[Feature], alpha: float
) -> NaiveBayesModel:
    """Estimate a model from collected ``compute_sufficient_statistics`` rows, dropping options never selected."""
    moments = defaultdict(Moments)
    observed_values = defaultdict(set)
    for row in stats:
        moments[row.label, row.idx, row.value] += Moments.of(row)
        observed_values[row.idx].add(row.value)
    class_counts = {
        label: summary.n for (label, idx, _), summary in moments.items() if idx == PRIOR
    }
    if not class_counts:
        raise InputError("There are no rows to fit naive Bayes on")

    active_features = [
        feat
        for feat in features
        if feat.kind != OPTION or SELECTED in observed_values[feat.idx]
    ]
    normals = {label: {} for label in class_counts}
    likelihoods = {label: {} for label in class_counts}
    for label, count in class_counts.items():
        for idx, feature in enumerate(active_features):
            if feature.is_categorical:
                domain = sorted(observed_values[feature.idx])
                likelihoods[label][idx] = {
                    value: (moments[label, feature.idx, value].n + alpha)
                    / (count + alpha * len(domain))
                    for value in domain
                }
            elif (feature_moments := moments[label, feature.idx, None]).n:
                normals[label][idx] = (
                    feature_moments.mean,
                    feature_moments.deviation + MIN_STDDEV,
                )
    priors = {
        label: count / sum(class_counts.values())
        for label, count in class_counts.items()
    }
    return NaiveBayesModel(
        alpha, numbered(active_features), priors, normals, likelihoods
    )


def fit(df: DataFrame, features: Sequence[Feature], alpha: float) -> NaiveBayesModel:
    """Fit a model on rating and option features in a single pass."""
    return estimate(
        collect_bounded(
            compute_sufficient_statistics(df, features), "the naive Bayes statistics"
        ),
        features,
        alpha,
    )


def predict_by_part(
    df: DataFrame, by: str, models: Mapping[int | str, Sequence[NaiveBayesModel]]
) -> DataFrame:
    """Score each split, identified by the ``by`` column, with each of its models.

    Adds ``alpha``, ``prediction`` and ``log_score``. Only one small row of parameters per model is broadcast.
    """
    split_model_pairs = [
        (split, model)
        for split, split_models in models.items()
        for model in split_models
    ]
    classes = sorted(
        {label for _, model in split_model_pairs for label in model.classes}
    )
    features = _features_by_column(model for _, model in split_model_pairs)
    param_sets = [
        {"alpha": float(model.alpha), **model.constants(classes, features)}
        for _, model in split_model_pairs
    ]
    names = list(param_sets[0])
    # Non-nullable fields avoid null checks, which keeps the generated method small enough for the JVM to compile.
    fields = [
        StructField(
            name, DoubleType(), any(params[name] is None for params in param_sets)
        )
        for name in names
    ]
    params_df = create_small_dataframe(
        df.sparkSession,
        [
            (split, *params.values())
            for (split, _), params in zip(split_model_pairs, param_sets)
        ],
        StructType([df.schema[by], *fields]),
    )
    joined_df = with_answer_columns(df, features.values()).join(
        broadcast(params_df), by
    )
    scores = _log_scores(len(classes), features, {name: col(name) for name in names})
    return _select_prediction(
        joined_df.withColumn("scores", scores), classes, [*df.columns, "alpha"]
    )


def _select_prediction(
    scored_df: DataFrame, classes: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    prediction = argmax_class("scores", constant_array(classes, "string"), len(classes))
    return scored_df.select(
        *keep_cols,
        prediction.alias("prediction"),
        array_max("scores").alias("log_score"),
    )


class AnswerCounts:
    """Counts of each distinct combination of ratings and options, per label and split (such as a fold).

    The responses are scanned once. Any number of models can then be fitted on some splits and evaluated on others,
    at a cost bounded by the number of possible answer combinations rather than the number of responses.
    """

    def __init__(self, df: DataFrame, features: Sequence[Feature], by: str) -> None:
        self._features, self._by = features, by
        grouped = with_answer_columns(df, features).groupBy(
            by, "label", *[feature.column for feature in features]
        )
        counts_df = grouped.agg(F.count("*").alias("n_rows"))
        self._counts = checkpoint(
            counts_df.repartition(get_shuffle_partitions(df.sparkSession))
        )

    @cached_property
    def _statistics(self) -> list[Row]:
        """Rows in the ``compute_sufficient_statistics`` format, grouped by ``part``, with one row per rating level."""
        stats_df = (
            _explode_observations(
                self._counts, self._features, [self._by, "label", "n_rows"]
            )
            .groupBy(
                col(self._by).alias("part"),
                "label",
                "idx",
                "value",
                col("number").alias("mean"),
            )
            .agg(F.sum("n_rows").alias("n"), lit(0.0).alias("variance"))
        )
        return sorted(collect_bounded(stats_df, "the naive Bayes statistics"))

    def n_rows(self, split: int | str) -> int:
        return sum(
            row.n for row in self._statistics if row.part == split and row.idx == PRIOR
        )

    def fit(self, splits: Sequence[int | str], alpha: float) -> NaiveBayesModel:
        return estimate(
            (row for row in self._statistics if row.part in splits),
            self._features,
            alpha,
        )

    def confusion(
        self, models: Mapping[int | str, Sequence[NaiveBayesModel]]
    ) -> DataFrame:
        """Return confusion counts for each split and each of its models: (split, alpha, label, prediction, n_rows)."""
        scored_df = predict_by_part(self._counts, self._by, models)
        return scored_df.groupBy(self._by, "alpha", "label", "prediction").agg(
            F.sum("n_rows").alias("n_rows")
        )


def classify_with_large_domains(
    train_df: DataFrame,
    df: DataFrame,
    numerical_cols: Sequence[str],
    categorical_cols: Sequence[str],
    alpha: float,
    row_key: Sequence[str],
) -> DataFrame:
    """Fit on arbitrary columns of ``train_df`` and add ``prediction`` and ``log_score`` to ``df``.

    A categorical column's cardinality can be as high as the row count, so its counts stay in a distributed
    lookup table that is joined to ``df``.
    """
    kinds = {
        **dict.fromkeys(numerical_cols, NUMBER),
        **dict.fromkeys(categorical_cols, CATEGORY),
    }
    features = numbered(
        Feature(0, column, kind, column) for column, kind in kinds.items()
    )
    stats_df = checkpoint(compute_sufficient_statistics(train_df, features))
    class_stats = collect_bounded(
        stats_df.filter(col("idx") < len(numerical_cols)), "the class statistics"
    )
    model = estimate(class_stats, features[: len(numerical_cols)], alpha)
    class_counts = {row.label: row.n for row in class_stats if row.idx == PRIOR}

    scored_df = model.with_scores(df, "scores")
    for feature in features[len(numerical_cols) :]:
        count_exprs = [
            F.sum(when(col("label") == label, col("n")).otherwise(0))
            for label in model.classes
        ]
        lookup_df = (
            stats_df.filter(col("idx") == feature.idx)
            .groupBy(col("value").alias("_value"))
            .agg(array(*count_exprs).alias("_counts"))
        )
        row_bytes = octet_length("_value") + NARROW_ROW_BYTES + 8 * len(class_counts)
        n_values, n_bytes = lookup_df.agg(F.count("*"), F.sum(row_bytes)).first()
        keyed_df = scored_df.withColumn("_value", col(feature.column).cast("string"))
        updated_scores = []
        for class_idx, label in enumerate(model.classes):
            smoothed_likelihood = (col("_counts")[class_idx] + alpha) / (
                class_counts[label] + alpha * n_values
            )
            likelihood = coalesce(smoothed_likelihood, lit(1 / (n_values + 1)))
            updated_scores.append(
                col("scores")[class_idx] + log(likelihood + PROBABILITY_FLOOR)
            )
        joined_df = join_lookup(keyed_df, lookup_df, "_value", n_bytes or 0, row_key)
        scored_df = joined_df.select(
            *df.columns, array(*updated_scores).alias("scores")
        )
    return _select_prediction(scored_df, model.classes, df.columns)
