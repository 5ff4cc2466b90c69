"""Test jobs on small synthetic datasets against hand-computed results."""

import math

import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from pytest import approx

from formlens import Inputs
from formlens.operators.features import Feature
from formlens.plans import encoding, evaluation, prediction, preparation
from tests.support import (
    OPTIONS,
    read_report,
    make_response,
    read_sample_table,
    override_tables,
)

NUMERIC, PROGRAMS = OPTIONS[:2]

# Unless overridden, ratings default to 3 and both multi-select answers default to NUMERIC.
TRAINING = [
    make_response(1, student_id=1, r_academic="1", r_subopt="2"),
    make_response(
        2,
        student_id=1,
        label="Bemlo",
        r_academic="5",
        best_tasks=f"{PROGRAMS}, my own,my own,",
    ),
    make_response(3, student_id=1, label="Cindra", r_academic="5 - always"),
    make_response(4, student_id=2, r_academic="02", r_subopt="1"),
    make_response(5, student_id=2, r_academic="02", r_subopt="1"),
    make_response(
        6, student_id=3, r_academic="3", r_subopt="4", t_use=None, subopt_tasks=PROGRAMS
    ),
    make_response(7, student_id=3, label=None, r_academic="#NAME?"),
    make_response(8, student_id=2, label="avrel", r_academic="10"),
]
HELD_OUT = [
    make_response(11, student_id=1, r_academic="1"),
    make_response(
        12,
        student_id=9,
        r_academic="4",
        t_use=None,
        best_tasks=PROGRAMS,
        subopt_tasks=None,
        r_verify="x",
    ),
    make_response(13, student_id=9, label="Other", r_academic="5"),
]

# Two saved models with a single rating feature. The class scores for 'split' are 0, (rating - 3) ln 2 and -ln 2.
WEIGHTS = {
    "split": {
        "Avrel": (0, 0),
        "Bemlo": (-3 * math.log(2), math.log(2)),
        "Cindra": (-math.log(2), 0),
    },
    "always": {"Avrel": (0, 0), "Bemlo": (0, 0), "Cindra": (1, 0)},
}


def make_model_tables(
    data: str, features: dict[str, list[Feature]], weights: dict[str, dict[str, tuple]]
) -> dict[str, pa.Table]:
    """Build model tables from features and per-class weights. The first weight in each tuple is the intercept."""
    rows_by_table = {
        "model_features": [
            {"model_name": name, **feature._asdict()}
            for name in features
            for feature in features[name]
        ],
        "model_weights": [
            {"model_name": name, "label": label, "idx": idx, "weight": weight}
            for name in weights
            for label, coefficients in weights[name].items()
            for idx, weight in enumerate(coefficients, -1)
        ],
        "nb_models": [],
    }
    return {
        name: pa.Table.from_pylist(
            rows_by_table[name], read_sample_table(data, name).schema
        )
        for name in rows_by_table
    }


@pytest.fixture(scope="module")
def small(data, tmp_path_factory) -> Inputs:
    model_tables = make_model_tables(
        data,
        dict.fromkeys(WEIGHTS, [Feature(0, "r_academic", "rating", "r_academic")]),
        WEIGHTS,
    )
    return override_tables(
        data,
        tmp_path_factory.mktemp("small"),
        responses=TRAINING,
        test_responses=HELD_OUT,
        **model_tables,
    )


def keyed(df, n_keys: int) -> dict:
    rows = df.collect()
    assert len({row[:n_keys] for row in rows}) == len(rows)
    return {row[:n_keys] if n_keys > 1 else row[0]: row[n_keys:] for row in rows}


def test_class_balance(spark, small):
    assert keyed(preparation.class_balance(spark, small), 2) == {
        ("responses", "Avrel"): (4, 3, 4 / 8, True),
        ("responses", "Bemlo"): (1, 1, 1 / 8, True),
        ("responses", "Cindra"): (1, 1, 1 / 8, True),
        ("responses", "avrel"): (1, 1, 1 / 8, False),
        ("responses", None): (1, 1, 1 / 8, False),
        ("test_responses", "Avrel"): (2, 2, 2 / 3, True),
        ("test_responses", "Other"): (1, 1, 1 / 3, False),
    }


def test_rating_distributions_count_in_range_ratings_from_complete_rows(spark, small):
    actual = keyed(preparation.rating_distributions(spark, small).drop("caption"), 2)
    assert [actual["r_academic", level][0] for level in range(1, 6)] == [1, 2, 0, 0, 2]
    assert [actual["r_verify", level][0] for level in range(1, 6)] == [0, 0, 6, 0, 0]


def test_rating_summary(spark, small):
    actual = keyed(preparation.rating_summary(spark, small), 2)
    assert len(actual) == 16 and actual["r_academic", "all"] == (
        7,
        approx(28 / 7),
        3,
        2,
    )
    assert actual["r_subopt", "Avrel"] == (4, 2, 1.5, 1)


def test_rating_correlations(spark, small):
    actual = keyed(preparation.rating_correlations(spark, small), 3)
    # The deviations from the means are (-1, 0, 0, 1) and (0, -1, -1, 2).
    assert actual.pop(("Avrel", "r_academic", "r_subopt")) == (
        4,
        approx(2 / math.sqrt(2 * 6)),
    )
    assert len(actual) == 17 and set(actual.values()) == {(4, None), (1, None)}


def test_missing_profile(spark, small):
    actual = keyed(preparation.missing_profile(spark, small), 1)
    assert (actual.pop("r_academic"), actual.pop("t_use")) == (
        (8, 0, 1, 1, 1),
        (8, 1, 0, 0, 1),
    )
    assert list(actual.values()) == [(8, 0, 0, 0, 0)] * 7


def test_respondent_audit(spark, small):
    assert keyed(preparation.respondent_audit(spark, small), 1) == {
        2: (2, 0, 0, 1, 1),
        3: (1, 0, 0, 1, 0),
    }


def test_discover_options(spark, small):
    assert keyed(preparation.discover_options(spark, small), 2) == {
        ("best_tasks", NUMERIC): (7, 3, True),
        ("best_tasks", PROGRAMS): (1, 1, True),
        ("best_tasks", "my own"): (1, 1, False),
        ("subopt_tasks", NUMERIC): (7, 3, True),
        ("subopt_tasks", PROGRAMS): (1, 1, True),
    }


def test_split_leakage_summary(spark, small):
    actual = keyed(preparation.split_leakage_summary(spark, small), 2)
    train = actual.pop(("by_student", "train"))
    test = actual.pop(("by_student", "test"))
    assert (train[0] + test[0], train[1:], test[1:]) == (8, (2, 0, 0), (1, 0, 0))
    assert actual == {
        ("ordered", "train"): (5, 2, 1, 2),
        ("ordered", "validation"): (1, 1, 1, 1),
        ("ordered", "test"): (2, 2, 2, 2),
        ("files", "train"): (8, 3, 1, 3),
        ("files", "test"): (3, 2, 1, 1),
    }


def test_drop_incomplete_rows(spark, small, tmp_path):
    assert set(
        keyed(preparation.drop_incomplete_rows(spark, small, str(tmp_path)), 1)
    ) == {1, 2, 3, 4, 5, 8}
    assert read_report(tmp_path / "row_counts.csv") == [
        {"n_before": "8", "n_after": "6"}
    ]


def test_typed_features_learn_options_from_complete_rows_only(spark, small):
    actual = sorted(
        encoding.features_typed(spark, small).filter(col("row_id") == 12).collect()
    )
    assert [row.value for row in actual] == [4, 3, 3, None, 1, 0, 0]
    assert [row.feature_name for row in actual[4:]] == [
        f"best_{PROGRAMS}",
        f"best_{NUMERIC}",
        f"subopt_{NUMERIC}",
    ]


def test_rating_polynomials(spark, small):
    actual = keyed(encoding.rating_polynomials(spark, small), 2)
    # The first two ratings sum to 31 and 20 and their squares to 177 and 58; the others are constant.
    academic_z = (1 - 31 / 8) / math.sqrt(177 / 8 - (31 / 8) ** 2)
    subopt_z = (3 - 20 / 8) / math.sqrt(58 / 8 - 2.5**2)
    values = [actual[11, powers][0] for powers in ("1000", "2100", "0300", "1010")]
    assert len(actual) == 3 * 34 and values == approx(
        [academic_z, academic_z**2 * subopt_z, 0.125, 0]
    )


def test_top_coefficients(spark, data, tmp_path):
    features = {"m": [Feature(idx, name, "term") for idx, name in enumerate("abcd")]}
    inputs = override_tables(
        data,
        tmp_path,
        **make_model_tables(data, features, {"m": {"Avrel": (99, 0, 2, -1, 2)}}),
    )
    assert keyed(
        prediction.top_coefficients(spark, inputs, ["m"], k=2).drop(
            "model_name", "label"
        ),
        2,
    ) == {
        ("highest", 1): (1, "b", 2),
        ("highest", 2): (3, "d", 2),
        ("lowest", 1): (2, "c", -1),
        ("lowest", 2): (0, "a", 0),
    }


def test_misclassified_rows(spark, small):
    [misclassified_row] = evaluation.misclassified_rows(spark, small, "split").collect()
    assert misclassified_row == (
        12,
        9,
        "Avrel",
        "Bemlo",
        approx(2 / 3.5),
        approx(1 / 3.5),
        None,
        "some words",
        "some words",
    )


def test_saved_model_ranking(spark, data, small, tmp_path):
    answers = zip(
        [1, 2, 3, 4, 5, 5],
        ["Avrel", "Avrel", "Bemlo", "Cindra", "Avrel", "Bemlo"],
        "115111",
    )
    rows = [
        make_response(row_id, student_id=student_id, label=label, r_academic=rating)
        for row_id, (student_id, label, rating) in enumerate(answers)
    ]
    inputs = Inputs(
        data, {**small.paths, **override_tables(data, tmp_path, responses=rows).paths}
    )
    actual = keyed(
        evaluation.saved_model_ranking(spark, inputs, list(WEIGHTS)).drop("family"), 1
    )
    # Each fold holds one student. In the last, Avrel has precision 1/2, recall 1 and F1 2/3; all three are 0 for Bemlo.
    assert actual["split"] == approx(
        (3.5 / 5, 3.25 / 5, 3.5 / 5, (3 + 1 / 3) / 5, 0.4, 1)
    )
    assert actual["always"] == approx((0.2, 0.2, 0.2, 0.2, 0.4, 2))
