"""Tests for the files that jobs write and the results they return when there are no rows to score."""

import json

import pyarrow.parquet as pq
import pytest

from formlens.operators.feature_fitting import fit_text_features
from formlens.plans import encoding, evaluation, prediction, preparation
from formlens.sources.model_store import load_features
from tests.support import FORM, override_tables


def test_valid_and_quarantined_rows_are_written_unchanged(spark, messy, tmp_path):
    status_df = preparation.drop_sentinel_students(spark, messy, str(tmp_path))
    statuses = dict(status_df.select("row_id", "status").collect())
    input_rows = spark.read.parquet(messy.paths["responses"]).collect()
    for status in ("kept", "corrupt", "same_student"):
        output_rows = spark.read.parquet(
            str(tmp_path / "responses" / f"status={status}")
        ).collect()
        assert sorted(output_rows) == sorted(
            row for row in input_rows if statuses[row.row_id] == status
        )


def test_fitted_features_round_trip(spark, data, catalog, tmp_path):
    encoding.features_tfidf(spark, data, str(tmp_path))
    expected = fit_text_features(
        catalog.responses(spread=True), catalog.plain_features, FORM.texts
    )
    assert load_features(catalog, str(tmp_path)) == expected


def test_manifests_list_every_feature(spark, data, tmp_path):
    features = sorted(encoding.feature_manifest(spark, data, str(tmp_path)).collect())
    for name in ("typed", "tfidf"):
        manifest = json.loads((tmp_path / f"{name}.json").read_text())
        assert manifest["feature_names"] == [
            row.feature_name for row in features if row.feature_set == name
        ]
        assert manifest["feature_types"] == {
            str(row.idx): row.kind for row in features if row.feature_set == name
        }


def test_rerun_overwrites_predictions(spark, messy, tmp_path):
    for _ in range(2):
        prediction.predict_naive_bayes(spark, messy, str(tmp_path))
    assert (
        pq.read_table(tmp_path / "predictions").num_rows
        == pq.read_table(messy.paths["new_responses"]).num_rows
    )


@pytest.mark.parametrize(
    ("job", "n_rows", "column", "values"),
    [
        (encoding.scaler_statistics, 26, "test_mean", {None}),
        (encoding.vocabulary_coverage, 24, "coverage", {None}),
        (evaluation.confusion_matrices, 36, "share", {0}),
        (evaluation.evaluate_naive_bayes, 4, "support", {0}),
    ],
)
def test_empty_test_set_preserves_result_shape(
    spark, data, tmp_path, job, n_rows, column, values
):
    rows = job(spark, override_tables(data, tmp_path, test_responses=[])).collect()
    assert len(rows) == n_rows and {row[column] for row in rows} == values
