"""Cross-validation grouped by student for any ``pyspark.ml`` estimator, reporting four metrics per fold.

MLlib's ``CrossValidator`` reports a single metric averaged across folds and only compares param maps of one estimator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count_if,
    desc,
    get,
    stddev,
)
from pyspark.sql.types import NumericType

from formlens.errors import InputError, ModelError
from formlens.functions.arrays import constant_array
from formlens.operators.cleaning import filter_known_labels
from formlens.operators.metrics import METRICS, confusion_counts, macro_metrics
from formlens.operators.splits import N_FOLDS, assign_round_robin_folds
from formlens.runtime import (
    checkpoint,
    collect_bounded,
    run_concurrently,
    materialise,
    create_small_dataframe,
)

_FIT_KEYS = ("classifier", "setting", "fold", "n_train")
_CONFUSION_SCHEMA = "classifier string, setting int, fold int, n_train bigint, label string, prediction string, n_rows bigint"


def _is_in_fold(fold: int) -> Column:
    """Match rows in ``fold``. Uses an array because codegen would inline a scalar literal and recompile for every fold."""
    return array_contains(constant_array([fold], "int"), col("fold"))


@dataclass(frozen=True)
class CandidateEstimator:
    """An estimator and its hyperparameter grid. The estimator may be a ``Pipeline`` with its own feature stages.

    The fitted model must add ``prediction`` to every row, as a class label or index. ``param_maps`` uses the
    ``ParamGridBuilder`` format. ``trains_on`` filters the training rows only; all held-out rows are still scored.
    """

    estimator: Estimator
    param_maps: Sequence[dict] = field(default_factory=lambda: [{}])
    trains_on: Column | None = None

    def is_training_row(self, held_out_fold: int) -> Column:
        in_other_fold = ~_is_in_fold(held_out_fold)
        return (
            in_other_fold if self.trains_on is None else in_other_fold & self.trains_on
        )


def _collect_confusion_counts(
    name: str,
    model: Transformer,
    held_out_df: DataFrame,
    n_rows: int,
    classes: Sequence[str],
) -> list[tuple]:
    predictions_df = model.transform(held_out_df)
    if "prediction" not in predictions_df.columns:
        raise ModelError(f"The model of {name!r} adds no column 'prediction'")
    if isinstance(predictions_df.schema["prediction"].dataType, NumericType):
        predicted_label = get(
            constant_array(classes, "string"), col("prediction").try_cast("int")
        )
        predictions_df = predictions_df.withColumn("prediction", predicted_label)
    counts = collect_bounded(
        confusion_counts(predictions_df), f"the confusion counts of {name!r}"
    )
    n_classified = sum(row.n_rows for row in counts if row.prediction in classes)
    if not n_rows == n_classified == sum(row.n_rows for row in counts):
        raise ModelError(
            f"The model of {name!r} gives {n_classified} classes for {n_rows} held-out rows"
        )
    return counts


def cross_validate(
    df: DataFrame,
    estimators: Mapping[str, CandidateEstimator | Estimator],
    classes: Sequence[str],
    n_folds: int = N_FOLDS,
) -> DataFrame:
    """Run k-fold cross-validation for each estimator, keeping each student's rows in a single fold.

    All estimators share the same folds, assigned over the rows whose ``label`` is in ``classes``. Each estimator,
    including its feature stages, is fitted on the training folds only. Returns one row per ``classifier``,
    ``setting`` (the param map index) and ``fold``, with n_train, n_scored, accuracy and the macro-averaged metrics.
    """
    candidates = {
        name: est if isinstance(est, CandidateEstimator) else CandidateEstimator(est)
        for name, est in estimators.items()
    }
    folds_df = checkpoint(
        assign_round_robin_folds(filter_known_labels(df, classes).drop("fold"), n_folds)
    )
    folds = range(n_folds)
    conditions = [
        [candidate.is_training_row(fold) for fold in folds]
        for candidate in candidates.values()
    ]
    conditions.append(list(map(_is_in_fold, folds)))
    *train_counts, held_out_counts = folds_df.agg(
        *[array(*map(count_if, per_fold)) for per_fold in conditions]
    ).first()

    def evaluate_next_model(
        name: str, fold: int, n_train: int, models: Iterator[tuple[int, Transformer]]
    ) -> list[tuple]:
        param_index, model = next(models)
        held_out_df = folds_df.filter(_is_in_fold(fold)).drop("fold")
        counts = _collect_confusion_counts(
            name, model, held_out_df, held_out_counts[fold], classes
        )
        return [(name, param_index, fold, n_train, *row) for row in counts]

    actions = []
    for (name, candidate), train_counts_by_fold in zip(
        candidates.items(), train_counts
    ):
        for fold, n_train in enumerate(train_counts_by_fold):
            if not n_train:
                raise InputError(
                    f"Without fold {fold}, there are no rows that {name!r} can train on"
                )
            train_df = folds_df.filter(candidate.is_training_row(fold)).drop("fold")
            models = candidate.estimator.fitMultiple(train_df, candidate.param_maps)
            actions += [
                partial(evaluate_next_model, name, fold, n_train, models)
            ] * len(candidate.param_maps)

    confusion_rows = [
        row for result in run_concurrently(df.sparkSession, actions) for row in result
    ]
    metrics_df = macro_metrics(
        create_small_dataframe(df.sparkSession, confusion_rows, _CONFUSION_SCHEMA),
        classes,
        _FIT_KEYS,
        "n_rows",
    )
    return materialise(
        metrics_df.select(*_FIT_KEYS, col("n_rows").alias("n_scored"), *METRICS)
    )


def mean_metrics(fold_metrics_df: DataFrame) -> DataFrame:
    """Return unweighted metric means and the F1 standard deviation across folds per classifier and setting, best F1 first."""
    means = [avg(metric).alias(metric) for metric in METRICS]
    summary_df = fold_metrics_df.groupBy("classifier", "setting").agg(
        *means, stddev("f1").alias("f1_deviation")
    )
    return summary_df.orderBy(desc("f1"), "classifier", "setting")
