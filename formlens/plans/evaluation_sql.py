"""DuckDB reference queries for the evaluation jobs."""

from formlens.plans.common_sql import (
    CLASSES,
    MEAN_METRICS,
    bayes_scores,
    class_metrics_sql,
    complete,
    labelled,
    linear_scores,
    macro_metrics_sql,
    predicted,
    classification_report_sql,
    with_folds,
)
from formlens.plans.prediction import LINEAR_MODELS
from formlens.plans.prediction_sql import CURRENT_BAYES, SAVED_BAYES


def _predict_test_set(*models: str) -> str:
    return predicted(
        labelled("test_responses"), linear_scores("test_responses", models)
    )


BAYES_METRICS = f"""
    WITH tested AS MATERIALIZED (
        FROM {predicted(complete("test_responses"), bayes_scores(CURRENT_BAYES, "test_responses"))}
    ),
    confusion AS (
        SELECT label AS each_class, count_if(prediction = 'Avrel') AS a, count_if(prediction = 'Bemlo') AS b,
            count_if(prediction = 'Cindra') AS c
        FROM tested GROUP BY label
    )
    SELECT coalesce(each_class, 'macro') AS label, sum(support)::BIGINT AS support,
        coalesce(sum(a), 0)::BIGINT AS as_avrel, coalesce(sum(b), 0)::BIGINT AS as_bemlo,
        coalesce(sum(c), 0)::BIGINT AS as_cindra, avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1,
        (SELECT avg((label = prediction)::INT) FROM tested) AS accuracy
    FROM {class_metrics_sql("tested")} LEFT JOIN confusion USING (each_class) GROUP BY ROLLUP (each_class)"""

POLY_METRICS = f"FROM {macro_metrics_sql(_predict_test_set('poly'), 'model_name')}"

TEXT_METRICS = f"FROM {macro_metrics_sql(_predict_test_set('tfidf'), 'model_name')}"

TEXT_REPORT = f"FROM {classification_report_sql(_predict_test_set('tfidf'))}"

CONFUSION_MATRICES = f"""
    WITH counts AS (SELECT model_name, label, prediction, count(*) AS n FROM {_predict_test_set(*LINEAR_MODELS)} GROUP BY ALL)
    SELECT model_name, label, prediction, coalesce(n, 0) AS n_rows,
        coalesce(n / sum(n) OVER (PARTITION BY model_name, label), 0) AS share
    FROM (FROM unnest({list(LINEAR_MODELS)}) m(model_name), unnest({CLASSES}) l(label), unnest({CLASSES}) p(prediction))
    LEFT JOIN counts USING (model_name, label, prediction)"""

MISCLASSIFICATIONS = f"""
    WITH text_scores AS MATERIALIZED (FROM {linear_scores("test_responses", ["tfidf"])})
    SELECT row_id, student_id, label, prediction, won.probability AS confidence, own.probability AS label_probability,
        t_use, t_subopt, t_verify
    FROM {predicted("test_responses", "text_scores")} won JOIN text_scores own USING (row_id)
    WHERE own.class = label AND prediction != label"""

MOST_CONFIDENT_MISCLASSIFICATIONS = f"""
    SELECT row_number() OVER (ORDER BY round(confidence, 9) DESC, row_id)::INT AS rank,
        row_id, student_id, label, prediction, confidence
    FROM ({MISCLASSIFICATIONS}) QUALIFY rank <= 10"""

MODEL_RANKING = f"""
    WITH dealt AS MATERIALIZED (FROM {with_folds(labelled("responses"))}),
    tested AS (
        SELECT 'linear' AS family, model_name, fold, label, prediction
        FROM {predicted("dealt", linear_scores("dealt", LINEAR_MODELS))}
        UNION ALL
        SELECT 'naive_bayes', model, fold, label, prediction
        FROM {predicted("dealt", bayes_scores(SAVED_BAYES, "dealt"))}
    )
    SELECT *, row_number() OVER (ORDER BY round(f1, 9) DESC, family, model_name)::INT AS rank
    FROM (
        SELECT family, model_name, {MEAN_METRICS}, stddev_pop(figures.accuracy) AS accuracy_std
        FROM {macro_metrics_sql("tested", "family, model_name, fold")} figures GROUP BY family, model_name)"""
