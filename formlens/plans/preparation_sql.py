"""DuckDB SQL reference queries for the jobs that ingest, clean, profile and split survey responses."""

from formlens.plans.common_sql import (
    ALL_ANSWERS_NOT_NULL,
    ANSWERS,
    CLASSES,
    FORM,
    cells,
    labelled,
    rating,
    with_folds,
    with_positional_split,
    with_student_split,
)

# --- Loading raw CSV exports ---

_FIELDS = r"""(
    WITH lines AS (
        SELECT file_id, list_filter(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '(?:"[^"]*(?:"|$)|[^"\n])+'),
            lambda line: line != chr(13)) AS lines
        FROM export_files
    ), records AS (
        SELECT file_id, generate_subscripts(lines, 1) - 1 AS record_no,
            regexp_replace(unnest(lines), '\r$', '') AS record
        FROM lines
    ), fields AS (
        SELECT *, len(regexp_extract_all(record, '"')) % 2 = 1 AS is_unclosed,
            regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1) AS fields
        FROM records
    )
    SELECT file_id, record_no, is_unclosed, len(fields) AS n_fields, generate_subscripts(fields, 1) AS place,
        replace(regexp_replace(unnest(fields), '^"(.*)"$', '\1', 's'), '""', '"') AS cell
    FROM fields)"""

HEADER_FIELDS = f"""(
    SELECT file_id, place, n_fields AS width, question
    FROM {_FIELDS} LEFT JOIN questions ON cell = header_text WHERE record_no = 0 AND NOT is_unclosed)"""

_COLUMNS = ", ".join(
    f"max(cell) FILTER (question = '{column}' AND marker IS NULL) AS {column}"
    for column in ("student_id", "label", *FORM.answers)
)

RECORDS = f"""(
    WITH header AS MATERIALIZED (FROM {HEADER_FIELDS})
    SELECT file_id, record_no, is_unclosed OR n_fields > width AS is_malformed, {_COLUMNS}
    FROM {_FIELDS}
    JOIN (SELECT DISTINCT file_id, width FROM header) USING (file_id)
    LEFT JOIN (SELECT file_id, question, min(place) AS place FROM header GROUP BY ALL) USING (file_id, place)
    LEFT JOIN missing_markers ON cell = marker
    WHERE record_no > 0 GROUP BY ALL)"""

ACCEPTED_RECORDS = f"""
    SELECT file_id, record_no, student_id::BIGINT AS student_id, label, {ANSWERS}
    FROM {RECORDS} WHERE NOT is_malformed AND regexp_full_match(student_id, '[0-9]{{1,18}}')"""

HEADER_CHECK = f"""
    WITH header AS MATERIALIZED (FROM {HEADER_FIELDS}),
    absent AS (
        SELECT file_id, string_agg(question, ',' ORDER BY question_no) AS missing,
            bool_or(kind NOT IN ('student', 'label')) AS lacks_answer
        FROM (FROM export_files, questions) ANTI JOIN header USING (file_id, question) GROUP BY file_id
    )
    SELECT file_id, count(place)::INT AS n_columns, (count(place) - count(question))::INT AS n_unknown,
        coalesce(missing, '') AS missing,
        CASE WHEN missing IS NULL THEN 'labelled' WHEN lacks_answer THEN 'incomplete' ELSE 'answers_only' END AS status
    FROM export_files LEFT JOIN header USING (file_id) LEFT JOIN absent USING (file_id) GROUP BY ALL"""


# --- Cleaning and maintaining the training table ---

COMPLETE_ROWS = f"SELECT row_id, student_id, label, {ANSWERS} FROM responses WHERE label IS NOT NULL AND {ALL_ANSWERS_NOT_NULL}"

CORRUPTION_STATUS = f"""
    SELECT row_id, student_id, n_corrupt,
        CASE WHEN n_corrupt > 0 THEN 'corrupt'
             WHEN max(n_corrupt) OVER (PARTITION BY student_id) > 0 THEN 'same_student' ELSE 'kept' END AS status
    FROM (SELECT *, len(list_filter([{ANSWERS}], lambda cell: cell = '#NAME?'))::INT AS n_corrupt FROM responses)"""

IMPUTED_ANSWERS = f"""
    SELECT row_id, student_id, (list_position({CLASSES}, label) - 1)::INT AS label_index,
        {", ".join(f"coalesce({rating(name)}, 3) AS {name}" for name in FORM.ratings)},
        {" + ".join(f"({rating(name)} IS NULL)::INT" for name in FORM.ratings)} AS n_imputed,
        {", ".join(f"coalesce({name}, '') AS {name}" for name in FORM.texts)}
    FROM responses"""

LATEST_ANSWERS = f"""
    SELECT student_id, label, row_id, submitted_at, {ANSWERS} FROM {labelled("responses")}
    QUALIFY row_number() OVER (PARTITION BY student_id, label ORDER BY submitted_at DESC NULLS LAST, row_id DESC) = 1"""


# --- Data profiling ---

_RATINGS = (
    f"(SELECT *, {rating('cell')} AS value FROM {cells('responses', FORM.ratings)})"
)

CLASS_BALANCE = f"""
    SELECT source, label, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
        count(*) / sum(count(*)) OVER (PARTITION BY source) AS share,
        coalesce(label IN {FORM.classes}, false) AS is_class
    FROM (SELECT 'responses' AS source, * FROM responses UNION ALL SELECT 'test_responses', * FROM test_responses)
    GROUP BY source, label"""

RATING_DISTRIBUTIONS = f"""
    SELECT l.question, l.rating, l.caption, count(r.value) AS n_rows
    FROM rating_levels l LEFT JOIN (FROM {_RATINGS} WHERE label IS NOT NULL AND {ALL_ANSWERS_NOT_NULL}) r
        ON r.question = l.question AND r.value = l.rating
    GROUP BY ALL"""

MISSING_PROFILE = f"""
    SELECT question, count(*) AS n_rows, count(*) FILTER (cell IS NULL) AS n_missing,
        count(*) FILTER (cell = '#NAME?') AS n_corrupt, count(*) FILTER (is_unreadable) AS n_unreadable,
        count(DISTINCT student_id) FILTER (cell IS NULL OR cell = '#NAME?' OR is_unreadable) AS n_students
    FROM (
        SELECT *, question IN {FORM.ratings} AND NOT regexp_matches(cell, '^[0-9]') AS is_unreadable
        FROM {cells("responses", FORM.answers)})
    GROUP BY question"""

RATING_SUMMARY = f"""
    SELECT question, scope, count(x) AS n_values, avg(x) AS mean, median(x) AS median, mode(x ORDER BY x) AS mode
    FROM (
        SELECT question, scope, if(scope IN ('all', label), value, NULL) AS x
        FROM {_RATINGS}, unnest(['all'] || {CLASSES}) scopes(scope))
    GROUP BY ALL"""

RATING_CORRELATIONS = f"""
    SELECT class AS label, a.question AS question_a, b.question AS question_b,
        count(a.value + b.value) FILTER (a.label = class) AS n_pairs,
        nullif(corr(a.value, b.value) FILTER (a.label = class), 'NaN') AS correlation
    FROM {_RATINGS} a JOIN {_RATINGS} b USING (row_id), unnest({CLASSES}) classes(class)
    WHERE list_position({list(FORM.ratings)}, a.question) < list_position({list(FORM.ratings)}, b.question)
    GROUP BY ALL"""

IRREGULAR_STUDENTS = f"""
    SELECT student_id, count(*) FILTER (label = 'Avrel') AS n_avrel, count(*) FILTER (label = 'Bemlo') AS n_bemlo,
        count(*) FILTER (label = 'Cindra') AS n_cindra, count(*) - n_avrel - n_bemlo - n_cindra AS n_other,
        count(*) - count(DISTINCT [label, {ANSWERS}]) AS n_copies
    FROM responses GROUP BY student_id HAVING [n_avrel, n_bemlo, n_cindra, n_other] != [1, 1, 1, 0]"""

OPTION_PIECES = f"""
    SELECT question, piece, count(DISTINCT row_id) AS n_rows, count(DISTINCT student_id) AS n_students,
        piece IN (SELECT match_text FROM task_options) AS is_known
    FROM (SELECT *, trim(unnest(string_split(cell, ',')), ' ') AS piece FROM {cells("responses", FORM.multi_selects)})
    WHERE piece != '' GROUP BY question, piece"""


# --- Holdout splits and cross-validation folds ---

STUDENT_SPLIT = f"""
    SELECT row_id, student_id, split, {", ".join(f"nullif({name}, '') AS {name}" for name in ("label", *FORM.answers))}
    FROM {with_student_split("responses")}"""

ORDERED_SPLIT = (
    f"SELECT row_id, row_no, split FROM {with_positional_split('responses', 0.7, 0.85)}"
)

ROUND_ROBIN_FOLDS = f"SELECT row_id, student_id, fold FROM {with_folds('responses')}"

LEAKAGE_SUMMARY = f"""
    WITH placed AS (
        SELECT 'by_student' AS scheme, student_id, split FROM {with_student_split("responses")}
        UNION ALL SELECT 'ordered', student_id, split FROM {with_positional_split("responses", 0.7, 0.85)}
        UNION ALL SELECT 'files', student_id, 'train' FROM responses
        UNION ALL SELECT 'files', student_id, 'test' FROM test_responses
    )
    SELECT scheme, split, count(*) AS n_rows, count(DISTINCT student_id) AS n_students,
        count(DISTINCT student_id) FILTER (n_splits > 1) AS n_leaked_students,
        count(*) FILTER (n_splits > 1) AS n_leaked_rows
    FROM (SELECT *, count(DISTINCT split) OVER (PARTITION BY scheme, student_id) AS n_splits FROM placed)
    GROUP BY ALL"""
