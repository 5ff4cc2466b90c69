"""DuckDB SQL for the expected contents of the streaming output tables once all input has been processed."""

from formlens.plans.bayes_sql import PARAMETERS
from formlens.plans.common_sql import (
    ANSWERS,
    FORM,
    bayes_scores,
    cells,
    complete,
    labelled,
    linear_scores,
    macro_metrics_sql,
    predicted,
    rating,
)
from formlens.plans.prediction_sql import CURRENT_BAYES, SUBMISSIONS
from formlens.plans.preparation_sql import ACCEPTED_RECORDS, HEADER_FIELDS, RECORDS


def _with_day(relation: str) -> str:
    return f"(SELECT *, make_timestamp(epoch_us(submitted_at))::DATE AS day FROM {relation} WHERE submitted_at IS NOT NULL)"


FILE_LEDGER = rf"""
    WITH accepted AS (
        SELECT file_id, count(*) AS n, sum({len(FORM.answers)} - list_count([{ANSWERS}])) AS n_null
        FROM ({ACCEPTED_RECORDS}) GROUP BY file_id
    )
    SELECT file_id,
        CASE WHEN regexp_full_match(coalesce(csv_text, ''), '\x{{FEFF}}?(\r?\n)*') THEN 'empty'
             WHEN has_student THEN 'loaded' ELSE 'no_student_id' END AS status,
        coalesce(n, 0) AS n_accepted, if(has_student, coalesce(n_records, 0) - n_accepted, 0) AS n_rejected,
        coalesce(n_null, 0)::BIGINT AS n_missing_answers
    FROM export_files
    LEFT JOIN (SELECT DISTINCT file_id, true AS has_student FROM {HEADER_FIELDS} WHERE question = 'student_id')
        USING (file_id)
    LEFT JOIN (SELECT file_id, count(*) AS n_records FROM {RECORDS} GROUP BY file_id) USING (file_id)
    LEFT JOIN accepted USING (file_id)"""

SUBMISSION_PREDICTIONS = f"""
    SELECT row_id, form_id, student_id, submitted_at, prediction
    FROM {predicted(SUBMISSIONS, bayes_scores(CURRENT_BAYES, SUBMISSIONS))}"""

CURRENT_PREDICTIONS = f"""
    SELECT form_id, row_id, submitted_at, prediction, probability AS confidence
    FROM {predicted(SUBMISSIONS, linear_scores(SUBMISSIONS, ["tfidf"]))}
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY submitted_at DESC NULLS LAST, row_id DESC) = 1"""

LATEST_PARAMETERS = f"""
    FROM ({PARAMETERS})
    JOIN (SELECT label, count(*) AS n_class_rows FROM {complete("responses")} GROUP BY label) USING (label)"""

DAILY_METRICS = f"""
    SELECT day, n_rows, n_correct, accuracy, f1
    FROM {macro_metrics_sql(predicted(_with_day(labelled("responses")), linear_scores("responses", ["base"])), "day")}"""

DAILY_RATINGS = f"""
    SELECT day, question,
        CASE WHEN cell IS NULL THEN 'missing' WHEN value IS NULL THEN 'unreadable'
             WHEN value BETWEEN 1 AND 5 THEN value::INT::TEXT ELSE 'out_of_range' END AS bucket,
        count(*) AS n_rows
    FROM (SELECT *, {rating("cell")} AS value FROM {cells(_with_day(SUBMISSIONS), FORM.ratings)}) GROUP BY ALL"""
