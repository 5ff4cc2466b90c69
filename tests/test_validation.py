import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import col, lit

from formlens.errors import InputError, ModelError
from formlens.ml import LABEL_INDEX, ResponseEncoder
from formlens.operators.validation import (
    CandidateEstimator,
    cross_validate,
    mean_metrics,
)
from formlens.plans.common_sql import complete, labelled
from tests import by_hand
from tests.support import FORM, read_sample_table


def test_cross_validates_mllib_pipeline_for_each_param_map(catalog, data, options):
    naive_bayes = NaiveBayes(labelCol=LABEL_INDEX)
    smoothing_values = (1.0, 500.0)
    pipeline = Pipeline(
        stages=[ResponseEncoder(featureSet="plain", options=options), naive_bayes]
    )
    candidate = CandidateEstimator(
        pipeline, [{naive_bayes.smoothing: smoothing} for smoothing in smoothing_values]
    )
    fold_metrics_df = cross_validate(
        catalog.responses(), {"multinomial": candidate}, FORM.classes
    )
    splits = by_hand.cross_validation_splits(
        by_hand.labelled(read_sample_table(data, "responses").to_pylist())
    )
    assert fold_metrics_df.count() == 10 and mean_metrics(fold_metrics_df).count() == 2
    for row in fold_metrics_df.collect():
        (training, held_out), smoothing = (
            splits[row.fold],
            smoothing_values[row.setting],
        )
        one_hot_labels = np.eye(3)[by_hand.encode_labels(training)]
        counts = by_hand.plain_matrix(training, options).T @ one_hot_labels + smoothing
        scores = by_hand.plain_matrix(held_out, options) @ np.log(
            counts / counts.sum(axis=0)
        )
        predicted = (scores + np.log(one_hot_labels.sum(axis=0) + smoothing)).argmax(
            axis=1
        )
        assert row[-4:] == pytest.approx(
            by_hand.macro_metrics(by_hand.encode_labels(held_out), predicted)
        )


def make_sql_pipeline(statement: str) -> Pipeline:
    return Pipeline(stages=[SQLTransformer(statement=statement)])


def test_rejects_input_that_cannot_be_split_into_folds_or_trained_on(catalog):
    responses_df = catalog.responses()
    constant_pipeline = make_sql_pipeline(
        "SELECT *, 'Avrel' AS prediction FROM __THIS__"
    )
    with pytest.raises(InputError, match="student_id"):
        cross_validate(
            responses_df.drop("student_id"),
            {"constant": constant_pipeline},
            FORM.classes,
        )
    with pytest.raises(InputError, match="5 folds from 2 students"):
        cross_validate(
            responses_df.withColumn("student_id", col("row_id") % 2),
            {"constant": constant_pipeline},
            FORM.classes,
        )
    with pytest.raises(InputError, match="no rows that 'choosy' can train on"):
        cross_validate(
            responses_df,
            {"choosy": CandidateEstimator(constant_pipeline, trains_on=lit(False))},
            FORM.classes,
        )


@pytest.mark.parametrize(
    "statement",
    [
        "SELECT * FROM __THIS__",
        "SELECT *, 7 AS prediction FROM __THIS__",
        "SELECT *, label AS prediction FROM __THIS__ WHERE row_id % 2 = 0",
    ],
)
def test_model_must_classify_every_held_out_row(catalog, statement):
    with pytest.raises(ModelError, match="'careless'"):
        cross_validate(
            catalog.responses(),
            {"careless": make_sql_pipeline(statement)},
            FORM.classes,
            n_folds=2,
        )
