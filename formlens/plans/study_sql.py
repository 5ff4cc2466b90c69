"""DuckDB SQL reference query for the end-to-end pipeline from raw exports to classification report."""

from formlens.plans.bayes_sql import CHOSEN_ALPHA, fit_and_predict
from formlens.plans.common_sql import (
    ANSWERS,
    complete,
    classification_report_sql,
    with_student_split,
)
from formlens.plans.preparation_sql import ACCEPTED_RECORDS

UNSEEN_STUDENT_REPORT = f"""
    WITH accepted AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM ({ACCEPTED_RECORDS})),
    sound AS (FROM accepted ANTI JOIN (FROM accepted WHERE '#NAME?' IN ({ANSWERS})) USING (student_id)),
    sides AS MATERIALIZED (FROM {with_student_split(complete("sound"))}),
    seen_students AS (FROM sides WHERE split = 'train'),
    unseen_students AS (FROM sides WHERE split = 'test')
    FROM {classification_report_sql(fit_and_predict("seen_students", CHOSEN_ALPHA, "unseen_students"))}"""
