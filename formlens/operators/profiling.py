"""Descriptive statistics for a response table. Each scans the table once and shuffles only partial aggregates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sha2,
    sqrt,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from formlens.functions.answers import (
    HIGHEST_RATING,
    LOWEST_RATING,
    split_distinct_values,
    is_class,
    is_corrupt,
    rating,
)
from formlens.functions.arrays import constant_array
from formlens.questionnaire import Questionnaire
from formlens.runtime import with_placeholders

ALL_ROWS = "all"


def _unpivot_ratings(
    df: DataFrame, rating_cols: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    parsed = df.select(
        *keep, *[rating(question).alias(question) for question in rating_cols]
    )
    return parsed.unpivot(list(keep), list(rating_cols), "question", "value").filter(
        col("value").isNotNull()
    )


def label_distribution(df: DataFrame, classes: Sequence[str], by: str) -> DataFrame:
    """Return the row count, distinct student count and share of rows for each label within each ``by`` group."""
    counts = df.groupBy(by, "label").agg(
        F.count("*").alias("n_rows"), count_distinct("student_id").alias("n_students")
    )
    share = col("n_rows") / F.sum("n_rows").over(Window.partitionBy(by))
    return counts.withColumns({"share": share, "is_class": is_class("label", classes)})


def rating_histogram(
    df: DataFrame, rating_cols: Sequence[str], levels: DataFrame
) -> DataFrame:
    """Return each row of ``levels`` (question, rating, caption) with the number of responses at that level."""
    counts = (
        _unpivot_ratings(df, rating_cols)
        .filter(col("value").between(LOWEST_RATING, HIGHEST_RATING))
        .groupBy("question", col("value").cast("int").alias("rating"))
        .count()
    )
    return levels.join(counts, ["question", "rating"], "left").select(
        *levels.columns, coalesce("count", lit(0)).alias("n_rows")
    )


def profile_data_quality(df: DataFrame, form: Questionnaire) -> DataFrame:
    """Count missing, corrupt and unparseable values per question, and the students affected."""
    quality_flags = {}
    for question in form.answers:
        is_unparseable = (
            isnotnull(question) & rating(question).isNull()
            if question in form.ratings
            else lit(False)
        )
        quality_flags |= {
            f"{question}_missing": isnull(question),
            f"{question}_corrupt": is_corrupt(question),
            f"{question}_unreadable": is_unparseable,
        }
    # Valid rows share a null key, so only students with a quality issue are shuffled individually.
    flagged_student_id = when(reduce(or_, map(col, quality_flags)), col("student_id"))
    student_counts = (
        df.withColumns(quality_flags)
        .groupBy(flagged_student_id)
        .agg(
            F.count("*").alias("n_rows"),
            *[count_if(name).alias(name) for name in quality_flags],
        )
    )
    totals = []
    for question in form.answers:
        counts = {
            f"n_{issue}": col(f"{question}_{issue}")
            for issue in ("missing", "corrupt", "unreadable")
        }
        sums = [
            zeroifnull(F.sum(count)).alias(name)
            for name, count in {"n_rows": "n_rows", **counts}.items()
        ]
        n_students = count_if(sum(counts.values()) > 0).alias("n_students")
        totals.append(struct(lit(question).alias("question"), *sums, n_students))
    return student_counts.agg(array(*totals).alias("totals")).select(inline("totals"))


def rating_averages(df: DataFrame, form: Questionnaire) -> DataFrame:
    """Compute the exact mean, median and mode of each rating from its histogram, overall and per class."""
    scopes = array_compact(
        array(lit(ALL_ROWS), when(is_class("label", form.classes), col("label")))
    )
    histogram = (
        _unpivot_ratings(df, form.ratings, keep=["label"])
        .select("question", explode(scopes).alias("scope"), "value")
        .groupBy("question", "scope", "value")
        .agg(F.count("*").alias("n"))
    )
    placeholders = [
        (*group_key, None, 0)
        for group_key in product(form.ratings, (ALL_ROWS, *form.classes))
    ]
    window = Window.partitionBy("question", "scope")
    cumulative_counts = with_placeholders(histogram, placeholders).withColumns(
        {
            "reached": F.sum("n").over(window.orderBy("value")),
            "total": F.sum("n").over(window),
        }
    )
    lower_median = F.min(when(2 * col("reached") >= col("total"), col("value")))
    upper_median = F.min(when(2 * col("reached") > col("total"), col("value")))
    return cumulative_counts.groupBy("question", "scope").agg(
        F.sum("n").alias("n_values"),
        try_divide(F.sum(col("value") * col("n")), F.sum("n")).alias("mean"),
        ((lower_median + upper_median) / 2).alias("median"),
        max_by("value", struct("n", -col("value"))).alias("mode"),
    )


def rating_pair_correlations(df: DataFrame, form: Questionnaire) -> DataFrame:
    """Compute the Pearson correlation of each pair of ratings within each class; null where undefined."""
    index_pairs = list(combinations(range(len(form.ratings)), 2))
    values = col("values")
    observations = (
        df.select("label", array(*map(rating, form.ratings)).alias("values"))
        .select(
            "*",
            inline(
                constant_array(
                    ({"a": a, "b": b} for a, b in index_pairs), "struct<a:int, b:int>"
                )
            ),
        )
        .select(
            "label", "a", "b", values[col("a")].alias("x"), values[col("b")].alias("y")
        )
    )
    placeholders = [
        (label, a, b, None, None) for label in form.classes for a, b in index_pairs
    ]
    correlation = try_divide(
        regr_sxy("y", "x"), sqrt(regr_sxx("y", "x") * regr_syy("y", "x"))
    )
    question_names = constant_array(form.ratings, "string")
    return (
        with_placeholders(observations, placeholders)
        .groupBy("label", "a", "b")
        .agg(regr_count("y", "x").alias("n_pairs"), correlation.alias("correlation"))
        .withColumns(
            {
                "question_a": question_names[col("a")],
                "question_b": question_names[col("b")],
            }
        )
        .select("label", "question_a", "question_b", "n_pairs", "correlation")
    )


def find_irregular_students(df: DataFrame, form: Questionnaire) -> DataFrame:
    """Return students who do not have exactly one form per class, with their per-class and duplicate counts."""
    # Group by a SHA-256 digest of the answers to avoid shuffling their text.
    content_hash = unhex(sha2(to_json(array(*form.answers)), 256))
    distinct_forms = df.groupBy("student_id", "label", content_hash).agg(
        F.count("*").alias("n")
    )

    def count_forms(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    class_counts = {
        f"n_{label.lower()}": count_forms(col("label") == label)
        for label in form.classes
    }
    student_counts = distinct_forms.groupBy("student_id").agg(
        *[count.alias(name) for name, count in class_counts.items()],
        count_forms(~is_class("label", form.classes)).alias("n_other"),
        F.sum(col("n") - 1).alias("n_copies"),
    )
    return student_counts.filter(
        reduce(
            or_, [col(f"`{name}`") != 1 for name in class_counts], col("n_other") > 0
        )
    )


def count_option_fragments(
    df: DataFrame, multi_select_cols: Sequence[str], known_fragments: Sequence[str]
) -> DataFrame:
    """Count the rows and distinct students for each comma-separated fragment of the multi-select answers."""
    return (
        df.unpivot(["student_id"], list(multi_select_cols), "question", "cell")
        .select(
            "student_id",
            "question",
            explode(split_distinct_values("cell")).alias("piece"),
        )
        .groupBy("question", "piece")
        .agg(
            F.count("*").alias("n_rows"),
            count_distinct("student_id").alias("n_students"),
        )
        .withColumn("is_known", col("piece").isin(*known_fragments))
    )
