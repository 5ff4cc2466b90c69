"""DuckDB reference queries for the encoding jobs."""

from formlens.plans.common_sql import (
    FORM,
    complete,
    labelled,
    plain_values,
    term_counts,
    tfidf,
    vocabulary,
    with_folds,
)

# --- Feature sets ---

_KIND = "if(is_option, 'categorical', 'numerical') AS kind"

_SCALING = f"""(
    SELECT idx, avg(value) AS center, if(min(value) = max(value), 1, stddev_pop(value)) AS spread
    FROM {plain_values("responses")} GROUP BY idx)"""

_STANDARDISED = f"""(
    SELECT *, (value - center) / spread AS z FROM {plain_values("test_responses")} JOIN {_SCALING} USING (idx))"""

_TYPED = f"""(
    SELECT (row_number() OVER (ORDER BY min(idx)) - 1)::INT AS idx, feature_name, {_KIND}
    FROM {plain_values(complete("responses"))} WHERE is_core AND (raw = 1 OR NOT is_option)
    GROUP BY feature_name, is_option)"""

_TERMS = f"""(
    SELECT *, (25 + row_number() OVER (ORDER BY list_position({list(FORM.texts)}, question), term))::INT AS idx
    FROM {vocabulary("responses", 300, 1)})"""

CORE_OPTION_LISTS = """
    SELECT row_id, list_filter(core, lambda option: contains(best_tasks, option)) AS best_list,
        list_filter(core, lambda option: contains(subopt_tasks, option)) AS subopt_list
    FROM responses, (SELECT list(match_text ORDER BY list_no) AS core FROM task_options WHERE is_core)"""

PLAIN_FEATURES = f"SELECT row_id, list(value ORDER BY idx) AS features FROM {plain_values('responses')} GROUP BY row_id"

TYPED_FEATURES = f"""
    SELECT row_id, typed.idx, feature_name, kind, raw AS value
    FROM {_TYPED} typed JOIN {plain_values("test_responses")} USING (feature_name)"""

SCALER_STATISTICS = f"""
    SELECT idx, center, spread, avg(z) AS test_mean, min(z) AS test_min, max(z) AS test_max
    FROM {_SCALING} LEFT JOIN (SELECT idx, z FROM {_STANDARDISED}) USING (idx) GROUP BY ALL"""

INTERACTION_FEATURES = f"""
    WITH scaled AS MATERIALIZED (FROM {_STANDARDISED})
    SELECT row_id, idx, z AS value FROM scaled
    UNION ALL
    SELECT row_id, (25 + row_number() OVER (PARTITION BY row_id ORDER BY a.idx, b.idx))::INT, a.z * b.z
    FROM scaled a JOIN scaled b USING (row_id) WHERE a.idx < b.idx"""

RATING_POLYNOMIALS = f"""
    SELECT row_id, concat(a, b, c, d) AS powers, pow(z[1], a) * pow(z[2], b) * pow(z[3], c) * pow(z[4], d) AS value
    FROM (SELECT row_id, list(z ORDER BY idx) AS z FROM {_STANDARDISED} GROUP BY row_id),
        range(4) ra(a), range(4) rb(b), range(4) rc(c), range(4) rd(d)
    WHERE a + b + c + d BETWEEN 1 AND 3"""

TEXT_FEATURES = f"""
    SELECT row_id, idx, if(is_option, value, z) AS value FROM {_STANDARDISED}
    UNION ALL
    SELECT row_id, idx, weight FROM {tfidf(term_counts("test_responses", 1), _TERMS)}"""

FEATURE_MANIFEST = f"""
    SELECT 'typed' AS feature_set, * FROM {_TYPED}
    UNION ALL SELECT DISTINCT 'tfidf', idx, feature_name, {_KIND} FROM {plain_values("responses")}
    UNION ALL SELECT 'tfidf', idx, question || ':' || term, 'numerical' FROM {_TERMS}"""


# --- Terms, vocabularies and TF-IDF weights ---

_DOCUMENTS = "(SELECT doc_id AS row_id, text FROM documents)"

TERM_COUNTS = f"FROM {term_counts('responses', 2)}"

WORD_VOCABULARY = f"""
    SELECT question, term, (row_number() OVER (PARTITION BY question ORDER BY term) - 1)::INT AS idx,
        total AS term_count, doc_count, idf
    FROM {vocabulary("responses", 300, 1)}"""

TERM_WEIGHTS = f"""
    SELECT row_id, question, term, weight FROM {tfidf(term_counts("responses", 2), vocabulary("responses", 700, 2))}"""

DOCUMENT_TERM_WEIGHTS = f"""
    SELECT row_id AS doc_id, term, term_count, weight
    FROM {tfidf(term_counts(_DOCUMENTS, 1, ["text"]), vocabulary(_DOCUMENTS, 300, 1, ["text"]))}"""

FOLD_VOCABULARIES = f"""
    WITH training AS MATERIALIZED (
        SELECT row_id, held_out::INT AS fold, count(*) OVER (PARTITION BY held_out) AS n
        FROM {with_folds(labelled("responses"))} dealt, range(5) folds(held_out) WHERE dealt.fold != held_out
    )
    SELECT fold, ngram_max, question, term,
        row_number() OVER (PARTITION BY fold, ngram_max, question ORDER BY sum(counts.term_count) DESC, term)::INT
            AS rank,
        sum(counts.term_count)::BIGINT AS term_count, count(*) AS doc_count, ln((1 + n) / (1 + count(*))) + 1 AS idf
    FROM {term_counts("responses", 2)} counts JOIN training USING (row_id), unnest([1, 2]) settings(ngram_max)
    WHERE n_words <= ngram_max GROUP BY fold, n, ngram_max, question, term QUALIFY rank <= 700"""

VOCABULARY_COVERAGE = " UNION ALL ".join(f"""
    SELECT question, {ngram_max} AS ngram_max, max_features, sum(term_count)::BIGINT AS n_occurrences,
        sum(if(rank <= max_features, term_count, 0))::BIGINT AS n_known, n_known / n_occurrences AS coverage,
        (SELECT count(*) FROM test_responses) - count(DISTINCT row_id) FILTER (rank <= max_features) AS n_blank_rows
    FROM {term_counts("test_responses", ngram_max)} LEFT JOIN {vocabulary("responses", 700, ngram_max)}
        USING (question, term), unnest([100, 300, 500, 700]) sizes(max_features)
    GROUP BY question, max_features""" for ngram_max in (1, 2))
