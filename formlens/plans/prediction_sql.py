"""DuckDB SQL reference queries for the jobs that use saved models."""

from collections.abc import Sequence

from formlens.plans.bayes_sql import CHOSEN_ALPHA, fit_and_predict
from formlens.plans.common_sql import (
    ALL_ANSWERS_NOT_NULL,
    ANSWERS,
    CLASSES,
    FORM,
    bayes_scores,
    labelled,
    linear_scores,
    predicted,
)
from formlens.plans.prediction import BAYES_MODEL, LINEAR_MODELS
from formlens.plans.preparation_sql import LATEST_ANSWERS, RECORDS

# --- Inspecting and validating saved models ---

BAYES_PARAMETERS = """
    WITH readable AS MATERIALIZED (FROM nb_models WHERE json_valid(model_json) AND json_valid(manifest_json)),
    entries AS (
        SELECT model_name, prior.key AS label, -1 AS idx, 'prior' AS parameter, prior.value::DOUBLE AS value
        FROM readable, json_each(model_json, '$.class_priors') prior
        UNION ALL
        SELECT model_name, class.key, feature.key::INT, entry.key, entry.value::DOUBLE
        FROM readable, unnest(['numerical_params', 'feature_likelihoods']) sections(section),
            json_each(json_extract(model_json, section)) class,
            json_each(class.value) feature, json_each(feature.value) entry
    )
    SELECT model_name, label, idx, parameter,
        if(idx < 0, '', json_extract_string(manifest_json, '$.feature_names[*]')[idx + 1]) AS feature_name,
        value, json_extract(model_json, 'alpha')::DOUBLE AS alpha
    FROM entries JOIN readable USING (model_name)"""

MODEL_CHECK = f"""
    WITH models AS (SELECT model_name FROM model_features UNION SELECT model_name FROM model_weights),
    needed AS (
        SELECT *, true AS is_needed
        FROM (SELECT model_name, idx FROM model_features UNION SELECT model_name, -1 FROM models),
            unnest({CLASSES}) classes(label)
    ),
    sizes AS (
        SELECT model_name, count(idx) AS n_features FROM models LEFT JOIN model_features USING (model_name) GROUP BY ALL
    )
    SELECT model_name, n_features, count(weight) AS n_weights,
        count(*) FILTER (is_needed AND NOT coalesce(isfinite(weight), false)) AS n_missing,
        count(*) FILTER (is_needed IS NULL) AS n_unexpected,
        n_features > 0 AND n_missing + n_unexpected = 0 AS is_usable
    FROM needed FULL JOIN model_weights USING (model_name, idx, label) JOIN sizes USING (model_name)
    GROUP BY model_name, n_features"""

EXTREME_WEIGHTS = f"""
    SELECT model_name, label, direction,
        row_number() OVER (PARTITION BY model_name, label, direction ORDER BY sign * weight, idx)::INT AS rank,
        idx, feature_name, weight
    FROM model_weights JOIN model_features USING (model_name, idx),
        (VALUES ('highest', -1), ('lowest', 1)) directions(direction, sign)
    WHERE model_name IN {LINEAR_MODELS} QUALIFY rank <= 10"""


# --- Classifying responses ---

SUBMISSIONS = "(SELECT DISTINCT * FROM new_responses)"
SAVED_BAYES = f"(SELECT model_name AS model, * FROM ({BAYES_PARAMETERS}))"
CURRENT_BAYES = f"(FROM {SAVED_BAYES} WHERE model = 'current')"

BAYES_PREDICTIONS = f"""
    SELECT row_id, prediction FROM {predicted("new_responses", bayes_scores(CURRENT_BAYES, SUBMISSIONS))}"""

BASE_PREDICTIONS = f"SELECT row_id, prediction FROM {predicted('new_responses', linear_scores(SUBMISSIONS, ['base']))}"

TEXT_PREDICTIONS = f"""
    SELECT row_id, count(*) AS n_deliveries, prediction, probability AS confidence
    FROM {predicted("new_responses", linear_scores(SUBMISSIONS, ["tfidf"]))} GROUP BY ALL"""

EXPORT_PREDICTIONS = f"""
    WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {RECORDS})
    SELECT file_id, record_no, if(is_malformed, 'malformed', 'scored') AS status,
        if(is_malformed, NULL, prediction) AS prediction
    FROM {predicted("numbered", bayes_scores(CURRENT_BAYES, "numbered"))}"""

BAYES_LOG_SCORES = f"""
    SELECT model AS model_name, row_id, class AS label, log_score, is_predicted
    FROM {bayes_scores(SAVED_BAYES, "test_responses")}"""

LINEAR_CLASS_SCORES = f"""
    SELECT model_name, row_id, class AS label, score, probability, is_predicted
    FROM {linear_scores("test_responses", LINEAR_MODELS)}"""


# --- Retraining and handling schema changes ---

RESCORED_FEED = f"""
    WITH latest AS ({LATEST_ANSWERS}),
    sound AS MATERIALIZED (
        FROM latest ANTI JOIN (FROM latest WHERE '#NAME?' IN ({ANSWERS})) USING (student_id) WHERE {ALL_ANSWERS_NOT_NULL}
    )
    SELECT row_id, newer.prediction, newer.log_score, older.prediction AS old_prediction,
        newer.prediction != older.prediction AS is_changed, (SELECT count(*) FROM sound) AS n_train
    FROM {fit_and_predict("sound", CHOSEN_ALPHA, SUBMISSIONS)} newer
    JOIN {predicted(SUBMISSIONS, bayes_scores(CURRENT_BAYES, SUBMISSIONS))} older USING (row_id)"""


def _select_with_null_columns(case_name: str, null_columns: Sequence[str]) -> str:
    """Simulate missing columns with nulls. Models that accept missing columns score them as null."""
    answers = ", ".join(
        f"NULL::TEXT AS {answer}" if answer in null_columns else answer
        for answer in FORM.answers
    )
    return f"""
        SELECT '{case_name}' AS absent, {list(null_columns)}::TEXT[] AS dropped, row_id AS form_no,
            '{case_name}:' || row_id AS row_id, label, {answers}
        FROM {labelled("test_responses")}"""


_MISSING_COLUMN_CASES = {
    "none": (),
    **{answer: (answer,) for answer in FORM.answers},
    "texts": FORM.texts,
}
SHORTENED_FORM_ACCURACY = f"""
    WITH shortened AS MATERIALIZED ({" UNION ALL ".join(_select_with_null_columns(*entry) for entry in _MISSING_COLUMN_CASES.items())}),
    predictions AS (
        SELECT model_name, row_id, class FROM {linear_scores("shortened", LINEAR_MODELS)} WHERE is_predicted
        UNION ALL
        SELECT '{BAYES_MODEL}', row_id, class FROM {bayes_scores(CURRENT_BAYES, "shortened")} WHERE is_predicted
    ),
    needs AS (
        SELECT model_name, list(DISTINCT question) AS needed
        FROM model_features WHERE kind IN ('rating', 'term') GROUP BY model_name
    ),
    compared AS (
        SELECT *, max(class) FILTER (absent = 'none') OVER (PARTITION BY model_name, form_no) AS whole_form,
            NOT coalesce(list_has_any(needed, dropped), false) AS is_scored
        FROM predictions JOIN shortened USING (row_id) LEFT JOIN needs USING (model_name)
    )
    SELECT model_name, absent, if(is_scored, 'scored', 'refused') AS status, count(*) AS n_rows,
        if(is_scored, count(*) FILTER (class = label), NULL) AS n_correct,
        if(is_scored, count(*) FILTER (class != whole_form), NULL) AS n_changed,
        n_correct / n_rows AS accuracy
    FROM compared GROUP BY model_name, absent, is_scored"""
