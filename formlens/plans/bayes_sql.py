"""DuckDB reference queries for the expected output of the naive Bayes training jobs."""

from formlens.plans.common_sql import (
    MEAN_METRICS,
    bayes_fit,
    bayes_scores,
    class_metrics_sql,
    complete,
    macro_metrics_sql,
    predicted,
    with_folds,
    with_positional_split,
)

_ALPHAS = "(SELECT unnest([0.01, 0.1, 0.5, 1, 2, 5, 10])::DOUBLE AS alpha)"
_POSITIONAL_SPLIT_CTE = f"ordered AS MATERIALIZED (FROM {with_positional_split(complete('responses'), 0.7, 0.85)})"
_FOLDS_CTE = f"dealt AS MATERIALIZED (FROM {with_folds(complete('responses'))})"
CHOSEN_ALPHA = "(SELECT 5::DOUBLE AS alpha)"


def fit_and_predict(train_relation: str, alphas: str, eval_relation: str) -> str:
    return predicted(
        eval_relation,
        bayes_scores(
            bayes_fit(f"(SELECT 0 AS model, * FROM {train_relation}, {alphas})"),
            eval_relation,
        ),
    )


def _predict_out_of_fold(alphas: str) -> str:
    models = bayes_fit(
        f"(FROM dealt, range(5) folds(model), {alphas} WHERE fold != model)"
    )
    return (
        f"(FROM {predicted('dealt', bayes_scores(models, 'dealt'))} WHERE fold = model)"
    )


PARAMETERS = f"""
    SELECT label, feature_name, parameter, value
    FROM {bayes_fit(f"(SELECT 0 AS model, * FROM {complete('responses')}, {CHOSEN_ALPHA})")}"""

_PREDICTIONS_BY_SPLIT = fit_and_predict(
    "(FROM ordered WHERE split = 'train')", _ALPHAS, "ordered"
)
HOLDOUT_RESULTS = f"""
    WITH {_POSITIONAL_SPLIT_CTE}, figures AS MATERIALIZED (FROM {macro_metrics_sql(_PREDICTIONS_BY_SPLIT, "alpha, split", every_class=True)})
    SELECT alpha, t.accuracy AS train_accuracy, v.accuracy AS val_accuracy, v."precision" AS val_precision,
        v.recall AS val_recall, v.f1 AS val_f1
    FROM figures t JOIN figures v USING (alpha) WHERE t.split = 'train' AND v.split = 'validation'"""

_TEST_PREDICTIONS = fit_and_predict(
    "(FROM ordered WHERE split != 'test')",
    "best",
    "(FROM ordered WHERE split = 'test')",
)
TEST_METRICS = f"""
    WITH {_POSITIONAL_SPLIT_CTE},
    best AS MATERIALIZED (SELECT alpha FROM ({HOLDOUT_RESULTS}) ORDER BY val_accuracy DESC, alpha LIMIT 1),
    figures AS MATERIALIZED (FROM {class_metrics_sql(_TEST_PREDICTIONS)})
    SELECT coalesce(each_class, 'macro') AS label,
        avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1,
        sum(support)::BIGINT AS support, (FROM best) AS best_alpha,
            (SELECT sum(hits) / sum(support) FROM figures) AS accuracy
    FROM figures GROUP BY ROLLUP (each_class)"""

CROSS_VALIDATION_RESULTS = f"""
    WITH {_FOLDS_CTE}
    SELECT alpha, {MEAN_METRICS} FROM {macro_metrics_sql(_predict_out_of_fold(_ALPHAS), "alpha, fold")} GROUP BY alpha"""

OUT_OF_FOLD_PREDICTIONS = f"""
    WITH {_FOLDS_CTE} SELECT row_id, student_id, fold, label, prediction, log_score FROM {_predict_out_of_fold(CHOSEN_ALPHA)}"""

REFITTED_PREDICTIONS = f"""
    WITH best AS MATERIALIZED (SELECT alpha FROM ({CROSS_VALIDATION_RESULTS}) ORDER BY round(f1, 9) DESC, alpha LIMIT 1)
    SELECT row_id, label, prediction, log_score, alpha AS best_alpha
    FROM {fit_and_predict(complete("responses"), "best", "test_responses")}"""

_ORDERS = """(
    SELECT *, o_orderstatus AS label FROM orders
    WHERE label IS NOT NULL AND o_orderpriority IS NOT NULL AND o_custkey IS NOT NULL AND isfinite(o_totalprice))"""
ORDER_STATUS_PREDICTIONS = f"""
    WITH ordered AS MATERIALIZED (FROM {with_positional_split(_ORDERS, 0.7, 0.7, "o_orderkey")}),
    categories AS (
        SELECT o_orderkey, label, split, unnest([0, 1]) AS feature, unnest([o_orderpriority, o_custkey::TEXT]) AS value
        FROM ordered
    ),
    classes AS (
        SELECT label AS class, count(*) AS n, count(*) / sum(count(*)) OVER () AS prior,
            avg(o_totalprice) AS mean, stddev_pop(o_totalprice) + 1e-6 AS std
        FROM ordered WHERE split = 'train' GROUP BY label
    ),
    counts AS (
        SELECT label AS class, feature, value, count(*) AS hits FROM categories WHERE split = 'train' GROUP BY ALL
    ),
    evidence AS (
        SELECT o_orderkey, class,
            sum(ln(1e-10 + if(is_seen, (coalesce(hits, 0) + 1) / (n + n_values), 1 / (n_values + 1)))) AS total
        FROM (FROM categories, classes WHERE split = 'test')
        JOIN (SELECT feature, count(DISTINCT value) AS n_values FROM counts GROUP BY feature) USING (feature)
        LEFT JOIN (SELECT DISTINCT feature, value, true AS is_seen FROM counts) USING (feature, value)
        LEFT JOIN counts USING (class, feature, value)
        GROUP BY ALL
    )
    SELECT o_orderkey, class AS prediction,
        ln(prior) + total + ln(1e-10 + exp(-((o_totalprice - mean) ** 2) / (2 * std ** 2)) / (std * sqrt(2 * pi())))
            AS log_score
    FROM evidence JOIN classes USING (class) JOIN ordered USING (o_orderkey)
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY log_score DESC, class) = 1"""
