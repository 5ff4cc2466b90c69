from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from formlens.functions.answers import (
    class_index,
    split_distinct_values,
    contains_option,
    rating,
    rating_bucket,
    seeded_hash,
    terms,
    tokenize,
    utc_day,
    word_count,
)
from formlens.functions.arrays import (
    TreeBuilder,
    argmax_class,
    constant_array,
    majority_vote,
    softmax,
)
from formlens.runtime import create_small_dataframe


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression with the given values as column ``x``."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_small_dataframe(
            spark, [(value,) for value in values], f"x {data_type}"
        )
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_rating_parses_leading_ascii_digits(evaluate):
    valid_cases = {
        "3 — Torn": 3,
        "10 - x": 10,
        "4.7": 4,
        "03": 3,
        "2or3": 2,
        "99999999999999999999": 1e20,
    }
    assert evaluate(rating("x"), valid_cases) == list(valid_cases.values())
    assert set(evaluate(rating("x"), [" 4", "-1", "#NAME?", "", "\n4", "٣", None])) == {
        None
    }


def test_rating_bucket_categorises_invalid_and_missing_values(evaluate):
    cells = ["05 - top", "0", "99999999999999999999", "five", None]
    assert evaluate(rating_bucket("x"), cells) == [
        "5",
        "out_of_range",
        "out_of_range",
        "unreadable",
        "missing",
    ]


def test_options_match_as_literal_substrings(evaluate):
    option = "notes (e.g., memos)"
    cells = [f"Maths,{option}", option.upper(), "notes (exg., memos)", None]
    assert evaluate(contains_option("x", option), cells) == [1, 0, 0, 0]


def test_split_distinct_values_trims_only_spaces(evaluate):
    assert evaluate(split_distinct_values("x"), [" a ,a,, ,\tb,c "]) == [
        ["a", "\tb", "c "]
    ]


def test_class_index_is_null_for_unknown_labels(evaluate):
    assert evaluate(class_index("x", ["A", "B"]), ["B", "A", "a", "B ", None]) == [
        1,
        0,
        None,
        None,
        None,
    ]


def test_utc_day_ignores_session_time_zone(spark, evaluate):
    timestamps = map(
        datetime.fromisoformat,
        ["2025-09-01 23:59:59.999999+00:00", "1969-12-31 12:00+00:00"],
    )
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert evaluate(utc_day("x"), timestamps, "timestamp") == [
            date(2025, 9, 1),
            date(1969, 12, 31),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_tokenize_extracts_unicode_words(evaluate):
    texts = ["Résumé, a B2_b; x² 数学", "cafe\u0301s ΟΔΟΣ", "", None]
    assert evaluate(tokenize("x"), texts) == [
        ["résumé", "b2_b", "x²", "数学"],
        ["cafe", "οδος"],
        [],
        [],
    ]


def test_ngrams_of_short_texts(evaluate):
    ngrams = evaluate(terms("x", 3), [[], ["aa"], ["aa", "bb", "cc"]], "array<string>")
    assert ngrams == [[], ["aa"], ["aa", "bb", "cc", "aa bb", "bb cc", "aa bb cc"]]
    assert evaluate(word_count("x"), ["aa", "aa bb cc"]) == [1, 3]


def test_seeded_hash_matches_md5_prefix(evaluate):
    assert evaluate(seeded_hash("x", 42), [7], "bigint") == [378345120718761312]


def test_argmax_returns_first_maximum_and_ignores_nulls(evaluate):
    prediction = argmax_class("x", lit(["A", "B", "C"]), 3)
    scores = [
        [1.0, 2.0, 2.0],
        [None, -9.0, -3.0],
        [0.0, float("inf"), 1.0],
        [float("-inf"), -1.0],
    ]
    assert evaluate(prediction, scores, "array<double>") == ["B", "C", "B", "B"]


def test_argmax_treats_rounding_error_as_tie(evaluate):
    prediction = argmax_class("x", lit(["A", "B"]), 2)
    assert evaluate(
        prediction, [[0.3, 0.1 + 0.2], [0.3, 0.3 + 1e-10]], "array<double>"
    ) == ["A", "B"]


def test_softmax_is_numerically_stable(evaluate):
    small_score_probs, large_score_probs = evaluate(
        softmax(col("x"), 3), [[1.0, 2.0, 2.0], [1e6, 0.0, -1e6]], "array<double>"
    )
    assert small_score_probs == pytest.approx([0.155362, 0.422319, 0.422319], abs=1e-6)
    assert large_score_probs == [1, 0, 0]


def test_majority_vote_breaks_ties_by_lowest_label(evaluate):
    assert evaluate(
        majority_vote(col("x")), [["C", "B", "A"], ["A", "C", "C"], []], "array<string>"
    ) == ["A", "C", None]


def test_constant_array_round_trips_values(evaluate):
    texts = ["it's", "back\\slash", "${env:HOME}", 'two\n"lines"', "数学 🙂", ""]
    numbers = [0.1, -1e-300, 1e22, float("inf"), None]
    assert evaluate(constant_array(texts, "string"), [""]) == [texts]
    assert evaluate(constant_array(numbers, "double"), [""]) == [numbers]


def test_tree_routes_rows_to_leaves_at_different_depths(evaluate):
    tree = TreeBuilder()
    left, right = tree.split(0, place=0, threshold=1)
    right_left, right_right = tree.split(right, place=1, threshold=0)
    vectors = [[1.0, 9.0], [2.0, 0.0], [2.0, 0.5]]
    assert evaluate(tree.leaf("x"), vectors, "array<double>") == [
        left,
        right_left,
        right_right,
    ]
