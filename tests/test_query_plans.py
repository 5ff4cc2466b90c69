"""Tests for the physical plan properties that determine whether a job scales to large data."""

import re

import pytest
from pyspark.sql.functions import col

from formlens.operators.scoring import predict_per_model
from formlens.operators.sketches import frequent_terms
from formlens.operators.vocabulary import TextSetting, count_terms, rank_terms
from formlens.plans import encoding, preparation
from formlens.sources.model_store import (
    load_linear_models,
    load_parseable_naive_bayes_models,
)
from tests.support import FORM


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        preparation.impute_answers,
        preparation.approx_student_split,
        encoding.features_base,
        encoding.rating_polynomials,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, data, plan, job):
    plan_text = plan(job(spark, data))
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_scoring_is_one_projection_that_tokenises_each_text_once(catalog, plan):
    models = load_linear_models(
        catalog, ["poly", "tfidf"]
    ) | load_parseable_naive_bayes_models(catalog)
    plan_text = plan(
        predict_per_model(catalog.responses(), models).filter(
            col("prediction") != col("label")
        )
    )
    assert "Exchange" not in plan_text and "Python" not in plan_text
    assert plan_text.count("regexp_extract_all") == len(FORM.texts)


def test_polynomial_features_parse_each_rating_once(spark, data, plan):
    assert plan(encoding.features_poly(spark, data)).count("regexp_extract(") == len(
        FORM.ratings
    )


def test_terms_are_counted_per_cell_without_a_shuffle(catalog, plan):
    plan_text = plan(count_terms(catalog.responses(), FORM.texts, 2, keep=["row_id"]))
    assert "Exchange" not in plan_text and plan_text.count("regexp_extract_all") == 1


def test_vocabulary_limit_is_applied_before_shuffle(catalog, plan):
    assert "row_number(), 300, Partial" in plan(
        rank_terms(catalog.responses(), FORM.texts, 300)
    )


def test_sketch_fallback_fills_remaining_ranks_without_shuffling_all_terms(
    catalog, plan
):
    plan_text = plan(
        frequent_terms(catalog.responses(), FORM.texts, TextSetting(700, 2), error=0.01)
    )
    assert re.search(r"dense_rank\(.*\), 700, Partial", plan_text)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data, catalog, plan):
    pushed_filters = next(
        line
        for line in plan(catalog.complete()).splitlines()
        if line.startswith("PushedFilters")
    )
    assert "In(label" in pushed_filters and "IsNotNull(t_verify)" in pushed_filters
    assert "t_use" not in plan(preparation.rating_summary(spark, data))


def test_small_fold_table_is_broadcast(spark, data, plan):
    plan_text = plan(preparation.group_kfold(spark, data))
    assert "BroadcastHashJoin" in plan_text and "SinglePartition" not in plan_text
