import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from formlens.ml import LABEL_INDEX, MacroAverageEvaluator, ResponseEncoder
from formlens.operators.splits import assign_round_robin_folds
from formlens.runtime import create_small_dataframe
from tests import by_hand
from tests.support import read_sample_table

MATRIX_BUILDERS = {
    "plain": by_hand.base_matrix,
    "interactions": by_hand.poly_matrix,
    "text": by_hand.text_matrix,
}


@pytest.mark.parametrize("feature_set", MATRIX_BUILDERS)
def test_reloaded_encoder_matches_reference_features(
    catalog, data, options, tmp_path, feature_set
):
    Pipeline(stages=[ResponseEncoder(featureSet=feature_set, options=options)]).save(
        str(tmp_path / "unfitted")
    )
    Pipeline.load(str(tmp_path / "unfitted")).fit(catalog.responses()).save(
        str(tmp_path / "fitted")
    )
    encoded_df = PipelineModel.load(str(tmp_path / "fitted")).transform(
        catalog.responses("new_responses")
    )
    train_rows, new_rows = (
        read_sample_table(data, name).to_pylist()
        for name in ("responses", "new_responses")
    )
    vectors = [row.features.toArray() for row in encoded_df.collect()]
    np.testing.assert_allclose(
        vectors, MATRIX_BUILDERS[feature_set](train_rows, new_rows, options), atol=1e-9
    )


def test_evaluator_weights_classes_equally(spark):
    pairs = zip([0.0, 0.0, 0.0, 1.0, 1.0, 2.0], [0.0, 0.0, 1.0, 1.0, 0.0, 1.0])
    predictions_df = create_small_dataframe(
        spark, pairs, f"{LABEL_INDEX} double, prediction double"
    )
    assert MacroAverageEvaluator().evaluate(predictions_df) == pytest.approx(
        0.355556, abs=1e-6
    )


def test_mllib_classifier_supports_cross_validation_grouped_by_student(
    catalog, options
):
    tree = DecisionTreeClassifier(labelCol=LABEL_INDEX)
    validator = CrossValidator(
        estimator=Pipeline(
            stages=[ResponseEncoder(featureSet="plain", options=options), tree]
        ),
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [0, 3]).build(),
        evaluator=MacroAverageEvaluator(),
        foldCol="fold",
        numFolds=2,
    )
    depth_0_score, depth_3_score = validator.fit(
        assign_round_robin_folds(catalog.labelled(), 2)
    ).avgMetrics
    assert depth_0_score < 0.2 < 0.4 < depth_3_score
