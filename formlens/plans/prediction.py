"""Validation, batch scoring and maintenance jobs for saved models.

A ``model`` is either a name in the saved model tables or the output folder of a training job. The table to be
scored needs only the answer columns that the model requires.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_zip,
    col,
    count,
    count_if,
    create_map,
    inline,
    isnull,
    lit,
    map_concat,
    when,
)

from formlens.errors import InputError
from formlens.functions.answers import DEFAULT_SEED
from formlens.functions.arrays import softmax
from formlens.operators.cleaning import (
    drop_corrupt_students,
    drop_incomplete,
    filter_known_labels,
)
from formlens.operators.linear import check_models, get_top_and_bottom_weights
from formlens.operators.scoring import (
    Classifier,
    predict,
    predict_at_random,
    predict_per_model,
    predict_with_confidence,
)
from formlens.plans.bayes import CHOSEN_ALPHA, fit_bayes
from formlens.plans.preparation import merge_latest_answers
from formlens.runtime import checkpoint, run_concurrently, create_small_dataframe
from formlens.sources.catalog import Catalog, Inputs, Source
from formlens.sources.exports import REST_OF_UNCLOSED_QUOTE
from formlens.sources.folders import Folder
from formlens.sources.model_store import (
    FEATURES_TABLE,
    WEIGHTS_TABLE,
    build_naive_bayes_table,
    flatten_parameters,
    load_naive_bayes,
    load_linear,
    load_linear_models,
    load_parseable_naive_bayes_models,
    load_weights,
    parse_model_documents,
)

__all__ = [
    "linear_class_scores",
    "nb_log_scores",
    "nb_model_import",
    "predict_logreg_base",
    "predict_logreg_tfidf",
    "predict_naive_bayes",
    "predict_random_baseline",
    "retrain_and_rescore",
    "saved_model_check",
    "score_export_files",
    "score_shortened_forms",
    "top_coefficients",
]


# --- Model import, validation and inspection ---

# Saved names of the active models.
BAYES_MODEL = "current"
BASE_MODEL = "base"
POLY_MODEL = "poly"
TEXT_MODEL = "tfidf"
LINEAR_MODELS = (BASE_MODEL, POLY_MODEL, TEXT_MODEL, "bigram")

TOP_K = 10


def nb_model_import(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Parse the saved naive Bayes documents into the ``parameters`` table; write invalid ones to ``quarantine``."""
    folder = Folder.for_job(spark, output)
    parsed = parse_model_documents(Catalog(spark, data).table("nb_models"))
    invalid_documents = parsed.filter(col("reason").isNotNull()).drop(
        "model", "manifest"
    )
    parameters, _ = run_concurrently(
        spark,
        [
            lambda: folder.write_table("parameters", flatten_parameters(parsed)),
            lambda: folder.write_table("quarantine", invalid_documents),
        ],
    )
    return parameters


def saved_model_check(spark: SparkSession, data: Source) -> DataFrame:
    """Validate each saved linear model's weights against its feature list before it is used for scoring."""
    catalog = Catalog(spark, data)
    return check_models(
        catalog.table(FEATURES_TABLE),
        catalog.table(WEIGHTS_TABLE),
        catalog.form.classes,
    )


def top_coefficients(
    spark: SparkSession,
    data: Source,
    models: Sequence[str] = LINEAR_MODELS,
    k: int = TOP_K,
) -> DataFrame:
    """Return the features with the ``k`` highest and lowest weights per class in saved linear models."""
    catalog = Catalog(spark, data)
    features, weights = (
        catalog.table(name).filter(col("model_name").isin(*models))
        for name in (FEATURES_TABLE, WEIGHTS_TABLE)
    )
    return get_top_and_bottom_weights(features, weights, k)


# --- Batch scoring ---


def predict_naive_bayes(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = BAYES_MODEL,
) -> DataFrame:
    """Predict a class for each unlabelled response with a saved naive Bayes model."""
    catalog = Catalog(spark, data)
    scored = predict(
        catalog.to_score("new_responses"), load_naive_bayes(catalog, model)
    )
    return Folder.for_job(spark, output).write_table(
        "predictions", scored.select("row_id", "prediction")
    )


def predict_logreg_base(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = BASE_MODEL,
) -> DataFrame:
    """Predict a class for each unlabelled response using saved weights for the plain features."""
    catalog = Catalog(spark, data)
    scored = predict(
        catalog.to_score("new_responses"),
        load_weights(catalog, model, catalog.plain_features),
    )
    return Folder.for_job(spark, output).write_table(
        "predictions", scored.select("row_id", "prediction")
    )


def predict_random_baseline(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign a random class to each unlabelled response, as a baseline that any model must outperform."""
    catalog = Catalog(spark, data)
    scored = predict_at_random(
        catalog.to_score("new_responses"), catalog.form.classes, seed
    )
    return Folder.for_job(spark, output).write_table(
        "predictions", scored.select("row_id", "prediction")
    )


def predict_logreg_tfidf(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = TEXT_MODEL,
) -> DataFrame:
    """Score each new submission with a saved linear model; return its prediction, confidence and delivery count."""
    catalog = Catalog(spark, data)
    scored = predict_with_confidence(
        catalog.to_score("new_responses", spread=True), load_linear(catalog, model)
    )
    # Score before deduplicating redelivered submissions to avoid shuffling the text columns.
    submissions = scored.groupBy("row_id", "prediction").agg(
        count("*").alias("n_deliveries"), F.max("confidence").alias("confidence")
    )
    predictions = submissions.select(
        "row_id", "n_deliveries", "prediction", "confidence"
    )
    return Folder.for_job(spark, output).write_table("predictions", predictions)


def score_export_files(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = BAYES_MODEL,
) -> DataFrame:
    """Classify each raw export record with naive Bayes; ``file_id`` and ``record_no`` give the original order."""
    catalog = Catalog(spark, data)
    classifier = load_naive_bayes(catalog, model)
    is_record = (col("record_no") > 0) & ~col("defect").eqNullSafe(
        REST_OF_UNCLOSED_QUOTE
    )
    records = catalog.export_lines().filter(is_record)
    scored = predict(records, classifier).select(
        "file_id",
        "record_no",
        when(isnull("defect"), "scored").otherwise("malformed").alias("status"),
        when(isnull("defect"), col("prediction")).alias("prediction"),
    )
    return Folder.for_job(spark, output).write_table("predictions", scored)


def _explode_by_class(scored: DataFrame, **arrays: Column) -> DataFrame:
    """Explode the per-class arrays into one row per model, response and class."""
    entries = inline(arrays_zip("classes", *arrays.values())).alias("label", *arrays)
    return scored.select("model_name", "row_id", "prediction", entries).select(
        "model_name",
        "row_id",
        "label",
        *arrays,
        (col("label") == col("prediction")).alias("is_predicted"),
    )


def nb_log_scores(spark: SparkSession, data: Source) -> DataFrame:
    """Return the joint log score per test row and class for each parseable naive Bayes model."""
    catalog = Catalog(spark, data)
    scored = predict_per_model(
        catalog.to_score("test_responses"), load_parseable_naive_bayes_models(catalog)
    )
    return _explode_by_class(scored, log_score=col("scores"))


def linear_class_scores(
    spark: SparkSession, data: Source, models: Sequence[str] = LINEAR_MODELS
) -> DataFrame:
    """Return the score and probability per test row and class for the given saved linear models."""
    catalog = Catalog(spark, data)
    scored = predict_per_model(
        catalog.to_score("test_responses", spread=True),
        load_linear_models(catalog, models),
    )
    return _explode_by_class(
        scored,
        score=col("scores"),
        probability=softmax(col("scores"), len(catalog.form.classes)),
    )


# --- Retraining and question ablation ---

RETRAINED_MODEL = "retrained"


def retrain_and_rescore(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    answers: str | None = None,
    model: str = BAYES_MODEL,
    alpha: float = CHOSEN_ALPHA,
) -> DataFrame:
    """Retrain naive Bayes on the current answers, then rescore new responses and compare with the old ``model``.

    ``answers`` is the path of the ``current`` table maintained by ``merge_latest_answers``. If omitted, that table is
    first built from the responses under ``output``. The new model is saved as 'retrained' in
    ``model/nb_models.parquet`` and the result is written to ``predictions``. A rerun overwrites both.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    form = catalog.form
    old_model = load_naive_bayes(catalog, model)
    if answers is None:
        merge_latest_answers(spark, data, (folder / "answers").path)
        answers = (folder / "answers" / "current").path
    retrain_catalog = Catalog(
        spark, Inputs((folder / "model").path, {"responses": answers}, form)
    )
    if retrain_catalog.path("nb_models") == catalog.path("nb_models"):
        raise InputError(
            "The new model would replace the table of the old one; use another output folder"
        )
    train_df = drop_incomplete(
        drop_corrupt_students(retrain_catalog.labelled(), form.answers), form.answers
    )
    new_model, n_train = run_concurrently(
        spark, [partial(fit_bayes, catalog, train_df, alpha), train_df.count]
    )
    (folder / "model").write_table(
        "nb_models.parquet", build_naive_bayes_table(spark, new_model, RETRAINED_MODEL)
    )

    new_responses = catalog.to_score("new_responses")
    scored = predict(new_responses, old_model).select(
        *new_responses.columns, col("prediction").alias("old_prediction")
    )
    scored = predict(scored, load_naive_bayes(retrain_catalog, RETRAINED_MODEL))
    # Score before deduplicating redelivered submissions to avoid shuffling the text columns.
    submissions = scored.select(
        "row_id", "prediction", array_max("scores").alias("log_score"), "old_prediction"
    )
    extra_cols = {
        "is_changed": col("prediction") != col("old_prediction"),
        "n_train": lit(n_train).cast("bigint"),
    }
    return folder.write_table(
        "predictions", submissions.distinct().withColumns(extra_cols)
    )


def _filter_compatible_models(
    models: Mapping[str, Classifier], rows: DataFrame
) -> dict[str, Classifier]:
    return {name: model for name, model in models.items() if not model.lacking(rows)}


def _with_predictions(rows: DataFrame, models: Mapping[str, Classifier]) -> DataFrame:
    """Add a ``whole_form`` column that maps each model name to its prediction."""
    rows = rows.withColumn("whole_form", create_map().cast("map<string, string>"))
    for name, model in models.items():
        prediction_map = map_concat("whole_form", create_map(lit(name), "prediction"))
        rows = (
            predict(rows, model)
            .withColumn("whole_form", prediction_map)
            .select(*rows.columns)
        )
    return rows


def _judge(
    rows: DataFrame, models: Mapping[str, Classifier]
) -> dict[str, tuple[int, int]]:
    """Count each compatible model's correct predictions and its predictions that differ from ``whole_form``."""
    compatible_models = _filter_compatible_models(models, rows)
    is_correct = col("prediction") == col("label")
    is_changed = col("prediction") != col("whole_form")[col("model_name")]
    counts = (
        predict_per_model(rows, compatible_models)
        .groupBy("model_name")
        .agg(count_if(is_correct), count_if(is_changed))
    )
    return dict.fromkeys(compatible_models, (0, 0)) | {
        name: tuple(model_counts) for name, *model_counts in counts.collect()
    }


def score_shortened_forms(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    linear_models: Sequence[str] = LINEAR_MODELS,
    bayes_model: str = BAYES_MODEL,
) -> DataFrame:
    """Run an ablation study: measure test accuracy without each question in turn, and without any free text.

    A model is reported as 'refused' when required columns are missing. ``refusals.csv`` lists those columns.
    """
    catalog = Catalog(spark, data)
    form = catalog.form
    models = {
        **load_linear_models(catalog, linear_models),
        bayes_model: load_naive_bayes(catalog, bayes_model),
    }
    test_df = filter_known_labels(
        catalog.to_score("test_responses", spread=True), form.classes
    )
    test_df = test_df.select(
        "label", *[answer for answer in form.answers if answer in test_df.columns]
    )
    test_df = checkpoint(
        _with_predictions(test_df, _filter_compatible_models(models, test_df))
    )
    n_rows = test_df.count()

    ablations = {
        "none": (),
        **{answer: (answer,) for answer in form.answers},
        "texts": form.texts,
    }
    ablated_dfs = {
        ablation: test_df.drop(*columns) for ablation, columns in ablations.items()
    }
    ablation_counts = run_concurrently(
        spark, [partial(_judge, df, models) for df in ablated_dfs.values()]
    )
    result_rows, missing_column_rows = [], []
    for (ablation, df), counts_by_model in zip(ablated_dfs.items(), ablation_counts):
        for name, model in models.items():
            if name in counts_by_model:
                result_rows.append(
                    (
                        name,
                        ablation,
                        "scored",
                        n_rows,
                        *counts_by_model[name],
                        counts_by_model[name][0] / max(n_rows, 1),
                    )
                )
            else:
                result_rows.append(
                    (name, ablation, "refused", n_rows, None, None, None)
                )
                missing_column_rows.append(
                    (name, ablation, " ".join(model.lacking(df)))
                )
    key_schema = "model_name string, absent string"
    Folder.for_job(spark, output).write_report(
        "refusals",
        create_small_dataframe(
            spark, missing_column_rows, f"{key_schema}, missing string"
        ),
    )
    counts_schema = "n_rows bigint, n_correct bigint, n_changed bigint"
    return create_small_dataframe(
        spark,
        result_rows,
        f"{key_schema}, status string, {counts_schema}, accuracy double",
    )
