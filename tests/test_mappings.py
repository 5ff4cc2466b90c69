from functools import partial

import numpy as np
import pytest

from formlens.operators.feature_fitting import PolynomialConfig
from formlens.operators.scoring import predict
from tests import by_hand
from tests.support import read_sample_table, override_tables

EXACT_MAPPING_CASES = {
    "linear": (partial(by_hand.poly_matrix, degree=1), 0.1, "l1"),
    "interactions_3": (partial(by_hand.poly_matrix, degree=3), 0.1, "l1"),
    "powers_3": (
        partial(by_hand.poly_matrix, degree=3, interaction_only=False),
        0.1,
        "l1",
    ),
    "pairs": (partial(by_hand.text_matrix, ngram_min=2, ngram_max=2), 5, "l2"),
}


@pytest.fixture(scope="module")
def two_options(data, tmp_path_factory):
    """Return the sample inputs limited to two task options, giving eight plain features."""
    options = read_sample_table(data, "task_options").sort_by("option_no")[:2]
    return override_tables(
        data, tmp_path_factory.mktemp("options"), task_options=options
    )


@pytest.fixture(scope="module")
def rows(data):
    return by_hand.labelled(read_sample_table(data, "responses").to_pylist())


def collect_scores(catalog, model):
    return np.array(
        [
            row.scores
            for row in predict(catalog.labelled(), model).orderBy("row_id").collect()
        ]
    )


def test_polynomial_expansion_feature_counts(catalog):
    configs = [(1, True), (2, True), (2, False), (3, True), (3, False)]
    feature_counts = [
        len(PolynomialConfig(*config).expand(catalog.plain_features.features))
        for config in configs
    ]
    assert feature_counts == [26, 351, 377, 2_951, 3_653]
