import pytest

from formlens.operators import metrics
from formlens.runtime import create_small_dataframe

CLASSES = ["A", "B", "C"]


def scored(spark, labels: str, predictions: str):
    return create_small_dataframe(
        spark, zip(labels, predictions), "label string, prediction string"
    )


def test_report_and_confusion_matrix_match_known_values(spark):
    df = scored(spark, "AAABBC", "AABBAB")
    f1 = {
        row.line: row.f1 for row in metrics.classification_report(df, CLASSES).collect()
    }
    expected = {
        "A": 2 / 3,
        "B": 0.4,
        "C": 0,
        "accuracy": 0.5,
        "macro avg": 0.355556,
        "weighted avg": 0.466667,
    }
    assert f1 == pytest.approx(expected, abs=1e-6)
    cells = sorted(metrics.confusion_matrix(df, CLASSES).collect())
    assert [cell.n_rows for cell in cells] == [2, 1, 0, 1, 1, 0, 0, 1, 0]


def test_metrics_from_aggregated_counts_match_row_level_metrics(spark):
    df = scored(spark, "AAABBC", "AABBAB")
    from_counts_df = metrics.macro_metrics(
        metrics.confusion_counts(df), CLASSES, weight="n_rows"
    )
    assert from_counts_df.collect() == metrics.macro_metrics(df, CLASSES).collect()


def test_macro_metrics_include_absent_class_only_when_requested(spark):
    df = scored(spark, "AB", "AB")
    assert metrics.macro_metrics(df, CLASSES).first().f1 == 1
    assert metrics.macro_metrics(
        df, CLASSES, every_class=True
    ).first().f1 == pytest.approx(2 / 3)


def test_empty_input_returns_zero_metrics(spark):
    report = metrics.classification_report(scored(spark, "", ""), CLASSES).collect()
    assert [(row.f1, row.support) for row in report] == [(0, 0)] * 6
