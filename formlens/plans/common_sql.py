"""Shared SQL fragments for the DuckDB reference queries in the ``*_sql`` modules.

Each query is a simple definition of a job's expected output for the default questionnaire, and assumes every
input table is registered as a view of the same name. Tests compare job output against them; jobs never run them.
"""

from __future__ import annotations

from collections.abc import Sequence

from formlens.questionnaire import Questionnaire

FORM = Questionnaire()
ANSWERS = ", ".join(FORM.answers)
CLASSES = str(list(FORM.classes))
ALL_ANSWERS_NOT_NULL = " AND ".join(f"{answer} IS NOT NULL" for answer in FORM.answers)
MEAN_METRICS = 'avg(accuracy) AS accuracy, avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1'


def labelled(relation: str) -> str:
    return f"(SELECT * FROM {relation} WHERE label IN {FORM.classes})"


def complete(relation: str) -> str:
    return f"(SELECT * FROM {labelled(relation)} WHERE {ALL_ANSWERS_NOT_NULL})"


def rating(answer_col: str) -> str:
    return f"try_cast(regexp_extract({answer_col}, '^[0-9]+') AS DOUBLE)"


def option_indicator(answer_col: str, option: str) -> str:
    return f"coalesce(contains({answer_col}, {option}), false)::INT"


def cells(relation: str, questions: Sequence[str]) -> str:
    """Unpivot to one row per response and question, with the column name in ``question`` and the answer in ``cell``."""
    return f"(SELECT *, unnest({list(questions)}) AS question, unnest([{', '.join(questions)}]) AS cell FROM {relation})"


def with_folds(relation: str) -> str:
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT student_id, ((row_number() OVER (ORDER BY count(*) DESC, student_id DESC) - 1) % 5)::INT AS fold
            FROM {relation} GROUP BY student_id
        ) USING (student_id))"""


def with_positional_split(
    relation: str, train_cutoff: float, validation_cutoff: float, key: str = "row_id"
) -> str:
    return f"""(
        SELECT *, row_number() OVER (ORDER BY {key}) AS row_no,
            CASE WHEN row_no <= floor({train_cutoff}::DOUBLE * count(*) OVER ()) THEN 'train'
                 WHEN row_no <= floor({validation_cutoff}::DOUBLE * count(*) OVER ()) THEN 'validation'
                 ELSE 'test' END AS split
        FROM {relation})"""


def with_student_split(relation: str) -> str:
    return f"""(
        SELECT * FROM {relation} JOIN (
            SELECT student_id,
                if(row_number() OVER (ORDER BY md5('42:' || student_id)[:15], student_id)
                   <= ceil(0.15::DOUBLE * count(*) OVER ()), 'test', 'train') AS split
            FROM {relation} GROUP BY student_id
        ) USING (student_id))"""


def plain_values(relation: str) -> str:
    """Extract the rating and multi-select features in long format.

    Output columns: row_id, idx, feature_name, is_option, is_core, raw, value. Only ``value`` is imputed.
    """
    return f"""(
        SELECT row_id, (list_position({list(FORM.ratings)}, question) - 1)::INT AS idx, question AS feature_name,
            false AS is_option, true AS is_core, {rating("cell")} AS raw, coalesce(raw, 3) AS value
        FROM {cells(relation, FORM.ratings)}
        UNION ALL
        SELECT row_id, (4 + option_no + if(question = 'best_tasks', 0, (SELECT count(*) FROM task_options)))::INT,
            replace(question, 'tasks', '') || match_text, true, is_core, {option_indicator("cell", "match_text")} AS raw, raw
        FROM {cells(relation, FORM.multi_selects)}, task_options)"""


def term_counts(
    relation: str, ngram_max: int, text_cols: Sequence[str] = FORM.texts
) -> str:
    """Count the terms in each text answer. Output columns: row_id, question, term, n_words, term_count."""
    return rf"""(
        WITH split AS (
            SELECT row_id, question, regexp_extract_all(lower(cell), '[\pL\pN_]{{2,}}') AS words
            FROM {cells(relation, text_cols)}
        ), occurrences AS (
            SELECT row_id, question, unnest(words) AS term, 1 AS n_words FROM split
            UNION ALL
            SELECT row_id, question, unnest(words) || ' ' || unnest(words[2:]), 2 FROM split
        )
        SELECT *, count(*) AS term_count FROM occurrences
        WHERE term IS NOT NULL AND n_words <= {ngram_max} GROUP BY ALL)"""


def vocabulary(
    relation: str,
    vocab_size: int,
    ngram_max: int,
    text_cols: Sequence[str] = FORM.texts,
) -> str:
    """Select the most frequent terms per question. Output columns: question, term, total, doc_count, idf, rank."""
    return f"""(
        SELECT question, term, sum(term_count)::BIGINT AS total, count(*) AS doc_count,
            ln((1 + (SELECT count(*) FROM {relation})) / (1 + count(*))) + 1 AS idf,
            row_number() OVER (PARTITION BY question ORDER BY sum(term_count) DESC, term)::INT AS rank
        FROM {term_counts(relation, ngram_max, text_cols)} GROUP BY question, term QUALIFY rank <= {vocab_size})"""


def tfidf(counts: str, vocab: str, per: str = "question") -> str:
    """Join term counts to a vocabulary and add the L2-normalised TF-IDF ``weight``."""
    return f"""(
        SELECT *, term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_id, {per})) AS weight
        FROM {counts} JOIN {vocab} USING (question, term))"""


def bayes_fit(train_relation: str) -> str:
    """Fit naive Bayes parameters for each ``model`` and ``alpha`` in ``train_relation``.

    Output columns: model, alpha, label, feature_name, parameter, value.
    """
    return f"""(
        WITH training AS MATERIALIZED (FROM {train_relation}),
        sizes AS (SELECT model, alpha, label, count(*) AS n FROM training GROUP BY ALL),
        answers AS MATERIALIZED (
            SELECT model, alpha, label, feature_name, is_option, raw
            FROM training JOIN {plain_values(f"(SELECT DISTINCT row_id, {ANSWERS} FROM training)")} USING (row_id)
            WHERE is_core AND raw IS NOT NULL
        ),
        counts AS (
            SELECT model, alpha, label, feature_name, raw, count(*) AS hits FROM answers WHERE is_option GROUP BY ALL
        ),
        seen AS (
            SELECT model, alpha, feature_name, raw, count(*) OVER feature AS n_values
            FROM counts GROUP BY model, alpha, feature_name, raw
            WINDOW feature AS (PARTITION BY model, alpha, feature_name) QUALIFY max(raw) OVER feature = 1
        )
        SELECT model, alpha, label, '' AS feature_name, 'prior' AS parameter,
            n / sum(n) OVER (PARTITION BY model, alpha) AS value
        FROM sizes
        UNION ALL
        SELECT model, alpha, label, feature_name, unnest(['mean', 'std']), unnest([avg(raw), stddev_pop(raw) + 1e-6])
        FROM answers WHERE NOT is_option GROUP BY model, alpha, label, feature_name
        UNION ALL
        SELECT model, alpha, label, feature_name, raw::INT::TEXT, (coalesce(hits, 0) + alpha) / (n + alpha * n_values)
        FROM sizes JOIN seen USING (model, alpha) LEFT JOIN counts USING (model, alpha, label, feature_name, raw))"""


def bayes_scores(parameters: str, relation: str) -> str:
    """Score ``relation`` with every naive Bayes model in ``parameters``.

    Output columns: model, alpha, row_id, class, log_score, is_predicted.
    """
    return f"""(
        WITH saved AS MATERIALIZED (
            SELECT model, alpha, label AS class, feature_name, count(*) AS n_values,
                max(value) FILTER (parameter = 'prior') AS prior,
                max(value) FILTER (parameter = 'mean') AS mean, max(value) FILTER (parameter = 'std') AS std,
                max(value) FILTER (parameter = '0') AS p0, max(value) FILTER (parameter = '1') AS p1
            FROM {parameters} GROUP BY ALL
        ), evidence AS (
            SELECT model, alpha, row_id, class, sum(ln(1e-10 + if(
                is_option,
                coalesce(if(raw = 1, p1, p0), 1 / (n_values + 1)),
                exp(-((raw - mean) ** 2) / (2 * std ** 2)) / (std * sqrt(2 * pi()))))) AS total
            FROM {plain_values(relation)} JOIN saved USING (feature_name) GROUP BY ALL
        )
        SELECT model, alpha, row_id, class, ln(prior) + coalesce(total, 0) AS log_score,
            row_number() OVER (PARTITION BY model, alpha, row_id ORDER BY log_score DESC, class) = 1 AS is_predicted
        FROM evidence JOIN (FROM saved WHERE feature_name = '') USING (model, alpha, class))"""


def linear_scores(relation: str, model_names: Sequence[str]) -> str:
    """Score ``relation`` with the saved linear models in ``model_names``.

    Output columns: model_name, row_id, class, score, probability, is_predicted.
    """
    term_weights = tfidf(
        term_counts(relation, 2),
        "(FROM listed WHERE kind = 'term')",
        per="question, model_name",
    )
    return f"""(
        WITH listed AS (FROM model_features WHERE model_name IN {list(model_names)}),
        scaled AS MATERIALIZED (
            SELECT model_name, row_id, idx,
                (if(kind = 'rating', coalesce({rating("cell")}, 3), {option_indicator("cell", "term")}) - center)
                    / spread AS value
            FROM {cells(relation, FORM.ratings + FORM.multi_selects)} JOIN listed USING (question)
        ), features AS (
            FROM scaled
            UNION ALL
            SELECT DISTINCT model_name, row_id, -1, 1 FROM scaled
            UNION ALL
            SELECT model_name, row_id, idx, weight FROM {term_weights}
            UNION ALL
            SELECT p.model_name, a.row_id, p.idx, a.value * b.value
            FROM listed p
            JOIN scaled a ON a.model_name = p.model_name AND a.idx = p.left_idx
            JOIN scaled b ON b.model_name = p.model_name AND b.idx = p.right_idx AND b.row_id = a.row_id
        ), scores AS (
            SELECT model_name, row_id, label AS class, sum(value * weight) AS score
            FROM features JOIN model_weights USING (model_name, idx) GROUP BY ALL
        )
        SELECT *, exp(score) / sum(exp(score)) OVER (PARTITION BY model_name, row_id) AS probability,
            row_number() OVER (PARTITION BY model_name, row_id ORDER BY round(score, 12) DESC, class) = 1
                AS is_predicted
        FROM scores)"""


def predicted(relation: str, scores: str) -> str:
    """Join each row of ``relation`` to its top-scoring row in ``scores`` and add that class as ``prediction``."""
    return f"(SELECT *, class AS prediction FROM {relation} JOIN {scores} USING (row_id) WHERE is_predicted)"


def class_metrics_sql(predictions: str, group_by: str = "'all'") -> str:
    """Compute support, predicted count, hits (true positives), precision, recall and f1 per group and class."""
    return f"""(
        SELECT *, if(predicted > 0, hits / predicted, 0) AS "precision", if(support > 0, hits / support, 0) AS recall,
            if(hits > 0, 2 * "precision" * recall / ("precision" + recall), 0) AS f1
        FROM (
            SELECT {group_by}, each_class, count(*) FILTER (label = each_class) AS support,
                count(*) FILTER (prediction = each_class) AS predicted,
                count(*) FILTER (label = each_class AND prediction = each_class) AS hits
            FROM {predictions}, unnest({CLASSES}) classes(each_class) GROUP BY ALL))"""


def macro_metrics_sql(
    predictions: str, group_by: str, *, every_class: bool = False
) -> str:
    """Compute n_rows, n_correct, accuracy and macro-averaged precision, recall and f1 per group."""
    return f"""(
        SELECT {group_by}, sum(support)::BIGINT AS n_rows, sum(hits)::BIGINT AS n_correct,
            sum(hits) / sum(support) AS accuracy,
            avg("precision") AS "precision", avg(recall) AS recall, avg(f1) AS f1
        FROM {class_metrics_sql(predictions, group_by)} WHERE {every_class} OR support + predicted > 0 GROUP BY ALL)"""


def classification_report_sql(predictions: str) -> str:
    return f"""(
        WITH figures AS MATERIALIZED (FROM {class_metrics_sql(predictions)})
        SELECT each_class AS line, "precision", recall, f1, support FROM figures
        UNION ALL
        SELECT 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT FROM figures
        UNION ALL
        SELECT 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM figures
        UNION ALL
        SELECT 'weighted avg', weighted_avg("precision", support), weighted_avg(recall, support),
            weighted_avg(f1, support), sum(support)::BIGINT
        FROM figures)"""
