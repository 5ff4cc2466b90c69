"""Linear classifier scoring and inspection of saved model tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    count,
    count_if,
    explode,
    lit,
    when,
)

from formlens.functions.arrays import constant_array, unpack_sparse_vector
from formlens.operators.features import FeatureSet
from formlens.operators.ranking import top_k_per_group

INTERCEPT = -1


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier: a feature set and per-class weights keyed by feature ``idx`` or ``INTERCEPT``."""

    features: FeatureSet
    weights: Mapping[str, Mapping[int, float]]

    @property
    def classes(self) -> list[str]:
        return sorted(self.weights)

    def lacking(self, df: DataFrame) -> list[str]:
        return self.features.lacking(df)

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an array of class scores (intercept plus weighted feature sum), inlining the weights as literals."""
        parsed_df = self.features.parse(df)
        scaled_cols = {
            f"_x{feature.idx}": feature.scaled for feature in self.features.plain
        }
        encoded_df, vector_features = self.features.with_text_vectors(
            parsed_df.withColumns(scaled_cols)
        )
        encoded_df = encoded_df.withColumns(
            {col: arrays_zip(*unpack_sparse_vector(col)) for col in vector_features}
        )

        def score_class(weights: Mapping[int, float]) -> Column:
            text_scores = [
                _dot(col, [weights[term.idx] for term in terms])
                for col, terms in vector_features.items()
            ]
            return sum(text_scores, self._dense_score(weights))

        return encoded_df.select(
            *parsed_df.columns,
            array(*[score_class(self.weights[c]) for c in self.classes]).alias(
                output_col
            ),
        )

    def _dense_score(self, weights: Mapping[int, float]) -> Column:
        """Score the non-text features as ``b + x0 * (w0 + w01 * x1 + ...) + ...``, skipping zero weights."""
        values = {
            feature.idx: F.col(f"_x{feature.idx}") for feature in self.features.plain
        }
        multipliers = defaultdict(list)
        for feature in self.features.plain + self.features.products:
            if weights[feature.idx]:
                multipliers[feature.idx].append(lit(float(weights[feature.idx])))
        for product in reversed(self.features.products):
            if exprs := multipliers.pop(product.idx, None):
                multipliers[product.left_idx].append(
                    values[product.right_idx] * reduce(add, exprs)
                )
        summands = [
            values[idx] * reduce(add, exprs) for idx, exprs in multipliers.items()
        ]
        return sum(summands, lit(float(weights[INTERCEPT])))


def _dot(entries_col: str, weights: Sequence[float]) -> Column:
    """Compute the dot product of a sparse vector's (indices, values) entries with constant weights."""
    lookup = constant_array(weights, "double")
    return aggregate(
        entries_col,
        lit(0.0),
        lambda acc, entry: acc + lookup[entry["indices"]] * entry["values"],
    )


def check_models(
    features_df: DataFrame, weights_df: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Report whether each saved model's weights cover exactly its features and intercept for every class."""
    is_known_class = F.col("label").isin(*classes)
    is_finite = F.abs("weight") < float("inf")
    entries_df = features_df.select(
        "model_name", "idx", lit(True).alias("is_feature")
    ).unionByName(
        weights_df.select(
            "model_name",
            "idx",
            is_known_class.alias("is_class"),
            (is_known_class & is_finite).alias("is_valid"),
        ),
        allowMissingColumns=True,
    )
    index_counts_df = entries_df.groupBy("model_name", "idx").agg(
        count_if("is_feature").alias("n_features"),
        count("is_class").alias("n_weights"),
        count_if("is_class").alias("n_of_classes"),
        count_if("is_valid").alias("n_valid"),
    )
    is_feature = F.col("n_features") > 0
    is_intercept = F.col("idx") == INTERCEPT
    n_required = len(classes) * (1 + count_if(is_feature & ~is_intercept))
    n_usable = when(is_feature | is_intercept, F.col("n_valid")).otherwise(0)
    n_expected = when(is_feature | is_intercept, F.col("n_of_classes")).otherwise(0)
    return (
        index_counts_df.groupBy("model_name")
        .agg(
            F.sum("n_features").alias("n_features"),
            F.sum("n_weights").alias("n_weights"),
            (n_required - F.sum(n_usable)).alias("n_missing"),
            F.sum(F.col("n_weights") - n_expected).alias("n_unexpected"),
        )
        .withColumn(
            "is_usable",
            (F.col("n_features") > 0)
            & (F.col("n_missing") == 0)
            & (F.col("n_unexpected") == 0),
        )
    )


def get_top_and_bottom_weights(
    features_df: DataFrame, weights_df: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` highest and lowest signed weights per model and class, with their feature names."""
    directions = explode(array(lit("highest"), lit("lowest")))
    sort_key = when(F.col("direction") == "highest", -F.col("weight")).otherwise(
        F.col("weight")
    )
    candidates_df = weights_df.filter(F.col("idx") != INTERCEPT).withColumn(
        "direction", directions
    )
    return (
        top_k_per_group(
            candidates_df, ["model_name", "label", "direction"], [sort_key, "idx"], k
        )
        .join(
            features_df.select("model_name", "idx", "feature_name"),
            ["model_name", "idx"],
            "left",
        )
        .select(
            "model_name", "label", "direction", "rank", "idx", "feature_name", "weight"
        )
    )
