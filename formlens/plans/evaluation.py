"""Evaluation and error analysis jobs for saved models on labelled responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit, split, stddev_pop

from formlens.functions.answers import class_index
from formlens.functions.arrays import round_for_ranking
from formlens.operators import metrics
from formlens.operators.cleaning import filter_known_labels
from formlens.operators.linear import get_top_and_bottom_weights
from formlens.operators.metrics import CLASS_METRICS, METRICS
from formlens.operators.ranking import global_top_k
from formlens.operators.scoring import (
    predict,
    predict_per_model,
    predict_with_confidence,
)
from formlens.operators.splits import assign_round_robin_folds
from formlens.plans.prediction import (
    BAYES_MODEL,
    LINEAR_MODELS,
    POLY_MODEL,
    TEXT_MODEL,
    TOP_K,
)
from formlens.runtime import checkpoint, run_concurrently, with_placeholders
from formlens.sources.catalog import Catalog, Source
from formlens.sources.folders import Folder
from formlens.sources.model_store import (
    build_features_table,
    load_naive_bayes,
    load_linear,
    load_linear_models,
    load_parseable_naive_bayes_models,
    build_weights_table,
)

__all__ = [
    "analyse_tfidf_errors",
    "classification_report",
    "confusion_matrices",
    "evaluate_logreg_poly",
    "evaluate_logreg_tfidf",
    "evaluate_naive_bayes",
    "misclassified_rows",
    "saved_model_ranking",
]


def _load_test_responses(catalog: Catalog) -> DataFrame:
    return filter_known_labels(
        catalog.to_score("test_responses", spread=True), catalog.form.classes
    )


def evaluate_naive_bayes(
    spark: SparkSession, data: Source, model: str = BAYES_MODEL
) -> DataFrame:
    """Report a saved naive Bayes model's per-class metrics and confusion matrix on complete test responses."""
    catalog = Catalog(spark, data)
    classes = catalog.form.classes
    report = metrics.class_metrics(
        predict(catalog.complete("test_responses"), load_naive_bayes(catalog, model)),
        classes,
    )
    confusion_cols = [
        col("predicted_as")[idx].alias(f"as_{label.lower()}")
        for idx, label in enumerate(classes)
    ]
    return report.select(
        "label", "support", *confusion_cols, *CLASS_METRICS, "accuracy"
    )


def _evaluate_linear(catalog: Catalog, model: str) -> DataFrame:
    scored = predict(_load_test_responses(catalog), load_linear(catalog, model))
    return metrics.macro_metrics(scored, catalog.form.classes).select(
        lit(model).alias("model_name"), "*"
    )


def evaluate_logreg_poly(
    spark: SparkSession, data: Source, model: str = POLY_MODEL
) -> DataFrame:
    """Report the saved interaction model's accuracy and macro-averaged metrics on the test set."""
    return _evaluate_linear(Catalog(spark, data), model)


def evaluate_logreg_tfidf(
    spark: SparkSession, data: Source, model: str = TEXT_MODEL
) -> DataFrame:
    """Report the saved text model's accuracy and macro-averaged metrics on the test set."""
    return _evaluate_linear(Catalog(spark, data), model)


def classification_report(
    spark: SparkSession, data: Source, model: str = TEXT_MODEL
) -> DataFrame:
    """Report a saved linear model's per-class precision, recall and F1, plus accuracy, macro and weighted averages."""
    catalog = Catalog(spark, data)
    return metrics.classification_report(
        predict(_load_test_responses(catalog), load_linear(catalog, model)),
        catalog.form.classes,
    )


def confusion_matrices(
    spark: SparkSession, data: Source, models: Sequence[str] = LINEAR_MODELS
) -> DataFrame:
    """Compute confusion matrices for several saved linear models in a single scan of the test set."""
    catalog = Catalog(spark, data)
    scored = predict_per_model(
        _load_test_responses(catalog), load_linear_models(catalog, models)
    )
    counts = scored.select("model_name", "label", "prediction", lit(1).alias("n_rows"))
    counts = with_placeholders(counts, [(model, None, None, 0) for model in models])
    return metrics.confusion_matrix(
        counts, catalog.form.classes, ["model_name"], "n_rows"
    )


def misclassified_rows(
    spark: SparkSession, data: Source, model: str = TEXT_MODEL
) -> DataFrame:
    """Return the test responses misclassified by a saved linear model, with free-text answers and confidence."""
    catalog = Catalog(spark, data)
    scored = predict_with_confidence(
        _load_test_responses(catalog), load_linear(catalog, model)
    )
    label_probability = col("probabilities")[
        class_index("label", catalog.form.classes)
    ].alias("label_probability")
    return scored.filter(col("prediction") != col("label")).select(
        "row_id",
        "student_id",
        "label",
        "prediction",
        "confidence",
        label_probability,
        *catalog.form.texts,
    )


def analyse_tfidf_errors(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = TEXT_MODEL,
    k: int = TOP_K,
) -> DataFrame:
    """Return a saved linear model's ``k`` highest-confidence misclassifications on the test set.

    Also writes ``confusion_matrix.csv``, ``classification_report.csv`` and ``strongest_weights.csv`` to ``output``.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    classes = catalog.form.classes
    classifier = load_linear(catalog, model)
    scored = predict_with_confidence(_load_test_responses(catalog), classifier)
    scored = checkpoint(
        scored.select("row_id", "student_id", "label", "prediction", "confidence")
    )
    features = build_features_table(spark, classifier.features, model)
    weights = build_weights_table(spark, classifier, model)
    reports = {
        "confusion_matrix": metrics.confusion_matrix(scored, classes),
        "classification_report": metrics.classification_report(scored, classes),
        "strongest_weights": get_top_and_bottom_weights(features, weights, k).orderBy(
            "label", "direction", "rank"
        ),
    }
    run_concurrently(
        spark,
        [
            partial(folder.write_report, name, report)
            for name, report in reports.items()
        ],
    )
    misclassified = scored.filter(col("prediction") != col("label"))
    return global_top_k(
        misclassified, [round_for_ranking("confidence").desc(), "row_id"], k
    )


def saved_model_ranking(
    spark: SparkSession, data: Source, models: Sequence[str] = LINEAR_MODELS
) -> DataFrame:
    """Rank saved linear models and all parseable naive Bayes models by mean macro F1 across folds of the responses."""
    catalog = Catalog(spark, data)
    responses, linear_models, bayes_models = run_concurrently(
        spark,
        [
            lambda: assign_round_robin_folds(catalog.labelled(spread=True)),
            lambda: load_linear_models(catalog, models),
            lambda: load_parseable_naive_bayes_models(catalog),
        ],
    )
    models_by_family = {"linear": linear_models, "naive_bayes": bayes_models}
    all_models = {
        f"{family}:{name}": model
        for family, family_models in models_by_family.items()
        for name, model in family_models.items()
    }
    fold_metrics = metrics.macro_metrics(
        predict_per_model(responses, all_models),
        catalog.form.classes,
        ["model_name", "fold"],
    )
    family_and_name = split("model_name", ":", 2)
    model_metrics = fold_metrics.groupBy(
        family_and_name[0].alias("family"), family_and_name[1].alias("model_name")
    ).agg(
        *[avg(metric).alias(metric) for metric in METRICS],
        stddev_pop("accuracy").alias("accuracy_std"),
    )
    ranked = global_top_k(
        model_metrics,
        [round_for_ranking("f1").desc(), "family", "model_name"],
        len(all_models),
    )
    return ranked.select(*model_metrics.columns, "rank")
