"""Classification metrics for DataFrames with ``label`` and ``prediction`` columns.

Each function runs one aggregation. ``group_cols`` evaluates multiple models or folds at once, and ``weight``
names a column of row counts, so all reports can be derived from one pre-aggregated table.
Division by zero returns 0.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    posexplode,
    sign,
    struct,
    try_divide,
    when,
)

from formlens.functions.answers import class_index
from formlens.functions.arrays import constant_array

CLASS_METRICS = ("precision", "recall", "f1")
METRICS = ("accuracy", *CLASS_METRICS)


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the rows of each observed (label, prediction) pair as ``n_rows``."""
    return df.groupBy(*group_cols, "label", "prediction").agg(
        count("*").alias("n_rows")
    )


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _aggregate_class_metrics(
    df: DataFrame, classes: Sequence[str], group_cols: Sequence[str], weight: str | None
) -> DataFrame:
    """Return one row per group with ``n_rows``, ``n_correct``, ``accuracy`` and per-class stats in ``classes``."""
    indexed_df = df.select(
        *group_cols,
        class_index("label", classes).alias("_label"),
        class_index("prediction", classes).alias("_prediction"),
        (col(weight) if weight else lit(1)).alias("_weight"),
    )
    label = col("_label")
    prediction = col("_prediction")
    row_weight = col("_weight")
    zero = lit(0)
    label_masks = [label == index for index in range(len(classes))]
    prediction_masks = [prediction == index for index in range(len(classes))]

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_weight)), zero)

    def build_class_stats(index: int) -> Column:
        support = count_where(label_masks[index])
        n_predicted = count_where(prediction_masks[index])
        confusion_row = [
            count_where(label_masks[index] & mask) for mask in prediction_masks
        ]
        return struct(
            lit(index).alias("index"),
            support.alias("support"),
            n_predicted.alias("predicted"),
            array(*confusion_row).alias("predicted_as"),
            _safe_divide(confusion_row[index], n_predicted).alias("precision"),
            _safe_divide(confusion_row[index], support).alias("recall"),
            _safe_divide(2 * confusion_row[index], support + n_predicted).alias("f1"),
        )

    n_rows = coalesce(F.sum(row_weight), zero)
    n_correct = count_where(label == prediction)
    return indexed_df.groupBy(*group_cols).agg(
        n_rows.alias("n_rows"),
        n_correct.alias("n_correct"),
        _safe_divide(n_correct, n_rows).alias("accuracy"),
        array(*map(build_class_stats, range(len(classes)))).alias("classes"),
    )


def _weighted_class_mean(
    metric: str, weight_fn: Callable[[Column], Column | int] = lambda stats: 1
) -> Column:
    """Average a metric across classes, weighting each class by ``weight_fn`` applied to its stats."""
    weighted_sum = aggregate(
        "classes", lit(0.0), lambda acc, stats: acc + stats[metric] * weight_fn(stats)
    )
    total_weight = aggregate(
        "classes", lit(0.0), lambda acc, stats: acc + weight_fn(stats)
    )
    return _safe_divide(weighted_sum, total_weight).alias(metric)


def macro_metrics(
    df: DataFrame,
    classes: Sequence[str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    *,
    every_class: bool = False,
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and macro-averaged precision, recall and F1.

    The averages include only classes that appear as a label or prediction, unless ``every_class`` is set.
    """

    def get_class_weight(stats: Column) -> Column | int:
        return 1 if every_class else sign(stats["support"] + stats["predicted"])

    means = [_weighted_class_mean(metric, get_class_weight) for metric in CLASS_METRICS]
    return _aggregate_class_metrics(df, classes, group_cols, weight).select(
        *group_cols, "n_rows", "n_correct", "accuracy", *means
    )


def _build_class_structs(
    classes: Sequence[str], label_field: str, fields: Sequence[str]
) -> list[Column]:
    return [
        struct(
            lit(label).alias(label_field),
            *[col("classes")[index][field].alias(field) for field in fields],
        )
        for index, label in enumerate(classes)
    ]


def class_metrics(
    df: DataFrame, classes: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return one row per class plus a 'macro' row, with metrics, ``support`` and ``predicted_as`` counts."""
    macro_row = struct(
        lit("macro").alias("label"),
        *[_weighted_class_mean(metric) for metric in CLASS_METRICS],
        col("n_rows").alias("support"),
        col("classes.predicted").alias("predicted_as"),
    )
    class_rows = _build_class_structs(
        classes, "label", [*CLASS_METRICS, "support", "predicted_as"]
    )
    return _aggregate_class_metrics(df, classes, (), weight).select(
        inline(array(*class_rows, macro_row)), "accuracy"
    )


def classification_report(
    df: DataFrame, classes: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Build a report with one ``line`` per class, followed by 'accuracy', 'macro avg' and 'weighted avg'."""

    def build_summary(name: str, metrics: Sequence[Column]) -> Column:
        metric_cols = [
            value.alias(metric) for metric, value in zip(CLASS_METRICS, metrics)
        ]
        return struct(
            lit(name).alias("line"), *metric_cols, col("n_rows").alias("support")
        )

    null_metric = lit(None).cast("double")
    report_rows = [
        *_build_class_structs(classes, "line", [*CLASS_METRICS, "support"]),
        build_summary("accuracy", [null_metric, null_metric, col("accuracy")]),
        build_summary(
            "macro avg", [_weighted_class_mean(metric) for metric in CLASS_METRICS]
        ),
        build_summary(
            "weighted avg",
            [
                _weighted_class_mean(metric, lambda stats: stats["support"])
                for metric in CLASS_METRICS
            ],
        ),
    ]
    return _aggregate_class_metrics(df, classes, (), weight).select(
        inline(array(*report_rows))
    )


def confusion_matrix(
    df: DataFrame,
    classes: Sequence[str],
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Return every (label, prediction) pair, including zero counts, with its ``share`` of the true class."""
    class_names = constant_array(classes, "string")
    return (
        _aggregate_class_metrics(df, classes, group_cols, weight)
        .select(*group_cols, inline("classes"))
        .select(
            *group_cols,
            "index",
            "support",
            posexplode("predicted_as").alias("other", "n_rows"),
        )
        .select(
            *group_cols,
            class_names[col("index")].alias("label"),
            class_names[col("other")].alias("prediction"),
            "n_rows",
            _safe_divide("n_rows", "support").alias("share"),
        )
    )


def average_fold_metrics(
    fold_metrics_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Average ``macro_metrics`` across folds, weighting folds equally regardless of size."""
    return fold_metrics_df.groupBy(*group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        *[avg(metric).alias(metric) for metric in METRICS],
    )


def cross_validation_metrics(
    confusion_df: DataFrame,
    classes: Sequence[str],
    param_cols: Sequence[str],
    *,
    every_class: bool = False,
) -> DataFrame:
    """Compute each configuration's mean metrics from held-out confusion counts by ``param_cols`` and ``fold``."""
    fold_metrics_df = macro_metrics(
        confusion_df, classes, [*param_cols, "fold"], "n_rows", every_class=every_class
    )
    return average_fold_metrics(fold_metrics_df, param_cols)
