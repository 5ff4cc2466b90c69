"""Validation, filtering and type conversion for raw responses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from formlens.errors import InputError
from formlens.functions.answers import (
    NEUTRAL_RATING,
    class_index,
    count_corrupt_cells,
    is_class,
    rating,
)
from formlens.operators.joins import NARROW_ROW_BYTES, ROW_KEY, join_lookup
from formlens.questionnaire import Questionnaire
from formlens.runtime import checkpoint

KEPT = "kept"


def require_columns(
    df: DataFrame, columns: Sequence[str], table: str = "the input"
) -> None:
    """Raise ``InputError`` listing any missing columns."""
    existing = set(df.columns)
    missing = [column for column in columns if column not in existing]
    if missing:
        raise InputError(f"Missing from {table}: {', '.join(missing)}")


def filter_known_labels(df: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Return the rows whose label exactly matches one of ``classes``."""
    require_columns(df, ["label"])
    return df.filter(is_class("label", classes))


def is_complete(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null."""
    return reduce(and_, [col(column).isNotNull() for column in columns])


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down to the Parquet scan."""
    require_columns(df, columns)
    return df.filter(is_complete(columns))


def impute(df: DataFrame, form: Questionnaire) -> DataFrame:
    """Index the label, parse the ratings, and fill missing ratings and texts with neutral values."""
    require_columns(df, ["row_id", "student_id", "label", *form.ratings, *form.texts])
    return df.withColumns(
        {question: rating(question) for question in form.ratings}
    ).select(
        "row_id",
        "student_id",
        class_index("label", form.classes).alias("label_index"),
        *[
            coalesce(question, lit(NEUTRAL_RATING)).alias(question)
            for question in form.ratings
        ],
        sum((isnull(question).cast("int") for question in form.ratings), lit(0)).alias(
            "n_imputed"
        ),
        *[coalesce(question, lit("")).alias(question) for question in form.texts],
    )


def flag_corrupt_students(
    df: DataFrame, answer_cols: Sequence[str], row_key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Add ``n_corrupt`` (the row's spreadsheet error count) and ``status`` ('corrupt', 'same_student' or 'kept')."""
    require_columns(df, ["student_id", *answer_cols])
    with_counts = df.withColumn("n_corrupt", count_corrupt_cells(answer_cols))
    corrupt_rows = with_counts.filter(col("n_corrupt") > 0)
    affected_ids = checkpoint(
        corrupt_rows.select("student_id", lit(True).alias("_affected")).distinct()
    )
    status = (
        when(col("n_corrupt") > 0, "corrupt")
        .when(col("_affected"), "same_student")
        .otherwise(KEPT)
    )
    flagged = join_lookup(
        with_counts,
        affected_ids,
        "student_id",
        affected_ids.count() * NARROW_ROW_BYTES,
        row_key,
    )
    return flagged.select(*with_counts.columns, status.alias("status"))


def drop_corrupt_students(
    df: DataFrame, answer_cols: Sequence[str], row_key: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Drop all rows for students with a spreadsheet error in any answer."""
    return (
        flag_corrupt_students(df, answer_cols, row_key)
        .filter(col("status") == KEPT)
        .select(*df.columns)
    )
