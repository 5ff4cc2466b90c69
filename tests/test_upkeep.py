import json

import pyarrow as pa
import pytest
from formlens.errors import InputError, ModelError
from formlens.plans import prediction, prediction_sql
from tests.support import (
    FORM,
    assert_same_rows,
    read_report,
    make_response,
    run_sql,
    read_sample_table,
    override_tables,
)


def test_retraining_matches_reference_sql(spark, messy):
    rescored_df = prediction.retrain_and_rescore(spark, messy)
    assert_same_rows(
        rescored_df.toArrow(), run_sql(prediction_sql.RESCORED_FEED, messy)
    )


def test_shortened_forms_match_reference_sql_and_report_missing_columns(
    spark, messy, tmp_path
):
    actual_df = prediction.score_shortened_forms(spark, messy, str(tmp_path))
    assert_same_rows(
        actual_df.toArrow(), run_sql(prediction_sql.SHORTENED_FORM_ACCURACY, messy)
    )
    refusals = [tuple(row.values()) for row in read_report(tmp_path / "refusals.csv")]
    assert (
        len(refusals) == 4 * 4 + 2 * 4
        and ("tfidf", "texts", "t_use t_subopt t_verify") in refusals
    )


def test_question_ablation_matches_hand_computed_metrics(
    spark, data, options, tmp_path
):
    feature_defaults = {
        "model_name": "tiny",
        "center": 0.0,
        "spread": 1.0,
        "idf": 1.0,
        "left_idx": -1,
        "right_idx": -1,
    }
    feature_specs = [("rating", "r_academic", ""), ("option", "best_tasks", options[0])]
    features = [
        feature_defaults
        | {
            "idx": idx,
            "feature_name": question,
            "kind": kind,
            "question": question,
            "term": term,
        }
        for idx, (kind, question, term) in enumerate(feature_specs)
    ]
    # Class scores: Avrel equals the rating, Bemlo is 4 if the option is selected, and Cindra is always 2.
    weights = [
        {"model_name": "tiny", "label": label, "idx": idx, "weight": weight}
        for label, coefficients in zip(FORM.classes, [(0, 1, 0), (0, 0, 4), (2, 0, 0)])
        for idx, weight in enumerate(coefficients, -1)
    ]
    # The Naive Bayes class means are 5, 3 and 1. Without a rating it predicts Avrel, which has the highest prior.
    nb_model = {
        "alpha": 1.0,
        "classes": list(FORM.classes),
        "class_priors": dict(zip(FORM.classes, (0.5, 0.3, 0.2))),
        "feature_likelihoods": {label: {} for label in FORM.classes},
        "numerical_params": {
            label: {"0": {"mean": mean, "std": 0.5}}
            for label, mean in zip(FORM.classes, (5, 3, 1))
        },
    }
    manifest = {
        "feature_names": ["r_academic"],
        "feature_types": {"0": "numerical"},
        "best_alpha": 1.0,
    }
    nb_model_rows = [
        {
            "model_name": "current",
            "model_json": json.dumps(nb_model),
            "manifest_json": json.dumps(manifest),
        }
    ]
    rows_by_table = {
        "model_features": features,
        "model_weights": weights,
        "nb_models": nb_model_rows,
    }
    tables = {
        name: pa.Table.from_pylist(rows, read_sample_table(data, name).schema)
        for name, rows in rows_by_table.items()
    }
    labelled_ratings = [
        ("Avrel", "5"),
        ("Bemlo", "3"),
        ("Cindra", "1"),
        ("Bemlo", None),
        ("Other", "5"),
    ]
    held_out = [
        make_response(row_id, label=label, r_academic=rating, best_tasks=options[0])
        for row_id, (label, rating) in enumerate(labelled_ratings)
    ]

    inputs = override_tables(data, tmp_path, test_responses=held_out, **tables)
    actual = {
        row[:2]: row[2:]
        for row in prediction.score_shortened_forms(
            spark, inputs, None, ["tiny"]
        ).collect()
    }
    assert actual.pop(("tiny", "best_tasks")) == ("scored", 4, 2, 3, 0.5)
    assert actual.pop(("tiny", "r_academic")) == ("refused", 4, None, None, None)
    assert actual.pop(("current", "r_academic")) == ("scored", 4, 1, 2, 0.25)
    assert list(actual.values()) == [("scored", 4, 3, 0, 0.75)] * 19


def test_prediction_input_needs_only_columns_required_by_model(spark, data, tmp_path):
    responses = read_sample_table(data, "new_responses")
    shortened_responses = responses.drop_columns([*FORM.texts, "best_tasks"])
    shortened_inputs = override_tables(
        data, tmp_path / "short", new_responses=shortened_responses
    )
    blank_task_responses = responses.drop_columns("best_tasks").append_column(
        "best_tasks", pa.array([""] * len(responses))
    )
    blank_task_inputs = override_tables(
        data, tmp_path / "blank", new_responses=blank_task_responses
    )
    for job in (
        prediction.predict_naive_bayes,
        prediction.predict_logreg_base,
        prediction.predict_random_baseline,
    ):
        assert sorted(job(spark, shortened_inputs).collect()) == sorted(
            job(spark, blank_task_inputs).collect()
        )
    with pytest.raises(InputError, match="t_use, t_subopt, t_verify"):
        prediction.predict_logreg_tfidf(spark, shortened_inputs)


def test_readable_model_with_unknown_feature_raises_model_error(spark, data, tmp_path):
    valid_model = next(
        row
        for row in read_sample_table(data, "nb_models").to_pylist()
        if row["model_name"] == "current"
    )
    invalid_model = valid_model | {
        "manifest_json": valid_model["manifest_json"].replace(
            "r_verify", "r_unheard_of"
        )
    }
    with pytest.raises(ModelError, match="r_unheard_of"):
        prediction.nb_log_scores(
            spark,
            override_tables(
                data, tmp_path, nb_models=pa.Table.from_pylist([invalid_model])
            ),
        )
