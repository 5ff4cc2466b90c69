"""Score DataFrames with classifiers.

Scoring preserves every row, requires no shuffle, and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, inline, lit, struct

from formlens.functions.answers import DEFAULT_SEED, seeded_hash
from formlens.functions.arrays import argmax_class, constant_array, softmax

_RESULT_SCHEMA = (
    "struct<model_name:string, classes:array<string>, scores:array<double>>"
)


class Classifier(Protocol):
    """Common interface for all models. ``classes`` is sorted alphabetically; the highest-scoring one is predicted."""

    @property
    def classes(self) -> Sequence[str]: ...

    def lacking(self, df: DataFrame) -> list[str]:
        """Return the required columns that are missing from ``df``."""

    def with_scores(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col``, an array with one score per class. May also add columns prefixed with '_'."""


def predict_per_model(df: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Score all models in a single scan, returning one row per input row and model.

    Adds ``model_name``, ``classes``, ``scores`` and ``prediction``.
    """
    scored, result_structs = df, []
    for i, (model_name, model) in enumerate(models.items()):
        scored = model.with_scores(scored, f"_scores_{i}")
        classes = constant_array(model.classes, "string")
        result_structs.append(
            struct(lit(model_name), classes, f"_scores_{i}").cast(_RESULT_SCHEMA)
        )
    # Filters on generated columns are not pushed below the generator, so the scores are never computed twice.
    exploded_results = inline(array(*result_structs).cast(f"array<{_RESULT_SCHEMA}>"))
    n_classes = max((len(model.classes) for model in models.values()), default=1)
    return scored.select(*df.columns, exploded_results).withColumn(
        "prediction", argmax_class("scores", "classes", n_classes)
    )


def predict(df: DataFrame, model: Classifier) -> DataFrame:
    """Add ``classes``, ``scores`` and ``prediction``."""
    return predict_per_model(df, {"": model}).drop("model_name")


def predict_with_confidence(df: DataFrame, model: Classifier) -> DataFrame:
    """Run ``predict`` and add the softmax ``probabilities`` of the scores and their maximum, ``confidence``."""
    scored = predict(df, model).withColumn(
        "probabilities", softmax(col("scores"), len(model.classes))
    )
    return scored.withColumn("confidence", array_max("probabilities"))


def predict_at_random(
    df: DataFrame, classes: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a uniformly sampled ``prediction`` that depends only on ``row_id`` and the seed."""
    class_index = (seeded_hash("row_id", seed) % len(classes)).cast("int")
    return df.withColumn("prediction", constant_array(classes, "string")[class_index])
