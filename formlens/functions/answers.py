"""Column expressions for individual fields of a survey response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    contains,
    conv,
    date_from_unix_date,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    md5,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    unix_micros,
    when,
    zip_with,
)

from formlens.functions.arrays import constant_array

# --- Ratings, multi-select options, labels and timestamps ---

# Rating scale bounds, the value imputed for missing ratings, and the spreadsheet error marker.
LOWEST_RATING = 1
HIGHEST_RATING = 5
NEUTRAL_RATING = 3.0
SPREADSHEET_ERROR = "#NAME?"


def rating(question: str) -> Column:
    """Parse an answer's leading ASCII digits without trimming or range checks. Return null if there are none."""
    return regexp_extract(question, "^[0-9]+", 0).try_cast("double")


def rating_bucket(question: str) -> Column:
    """Return a valid rating as a string, otherwise 'missing', 'unreadable' or 'out_of_range'."""
    value = rating(question)
    return (
        when(isnull(question), "missing")
        .when(value.isNull(), "unreadable")
        .when(
            value.between(LOWEST_RATING, HIGHEST_RATING),
            value.try_cast("int").cast("string"),
        )
        .otherwise("out_of_range")
    )


def contains_option(question: str, option: str) -> Column:
    """Return 1 if a multi-select answer contains ``option``, else 0.

    Options can contain commas, so this matches substrings instead of splitting the answer.
    """
    return when(col(question).contains(option), 1).otherwise(0)


def selected_options(question: str, options: Sequence[str]) -> Column:
    """Return the ``options`` found in a multi-select answer, in the given order, or an empty array for null."""
    return F.filter(
        constant_array(options, "string"), lambda option: contains(question, option)
    )


def split_distinct_values(col_name: str) -> Column:
    """Split a comma-separated column into distinct, trimmed, non-empty values."""
    values = transform(split(col_name, ","), lambda value: trim(value))
    return array_remove(array_distinct(values), "")


def is_corrupt(question: str) -> Column:
    """Check whether an answer exactly matches the spreadsheet error marker. Never returns null."""
    return col(question).eqNullSafe(SPREADSHEET_ERROR)


def count_corrupt_cells(questions: Sequence[str]) -> Column:
    """Count the answers in a response that match the spreadsheet error marker."""
    return sum(is_corrupt(question).cast("int") for question in questions)


def is_class(label_col: str, classes: Sequence[str]) -> Column:
    """Check whether a label exactly matches one of ``classes``. Never returns null."""
    return isnotnull(label_col) & col(label_col).isin(*classes)


def class_index(label_col: str, classes: Sequence[str]) -> Column:
    """Return a label's zero-based index in ``classes``, or null for an unknown label."""
    position = array_position(constant_array(classes, "string"), col(label_col))
    return when(position > 0, position - 1).cast("int")


def mllib_label(label_col: str, classes: Sequence[str], output_col: str) -> Column:
    """Return the class index as an MLlib label. Its metadata declares all classes, even those absent from the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(classes)}}
    return (
        class_index(label_col, classes)
        .cast("double")
        .alias(output_col, metadata=metadata)
    )


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros_per_day = 86_400_000_000
    return date_from_unix_date(
        floor(unix_micros(timestamp_col) / micros_per_day).cast("int")
    )


# --- Free-text tokens and word n-grams ---

# A token is a run of two or more letters, numbers or underscores. Java's \w would match ASCII only.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text_col: str) -> Column:
    """Split text into lowercase tokens, preserving order. Return an empty array for null."""
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(TOKEN_PATTERN), 0)


def terms(tokens_col: str, ngram_max: int) -> Column:
    """Return the unigrams followed by all space-joined n-grams of length 2 to ``ngram_max``."""
    ngrams = [col(tokens_col)]
    for length in range(2, ngram_max + 1):
        count = greatest(size(tokens_col) - (length - 1), lit(0))
        prefixes = F.slice(ngrams[-1], 1, count)
        last_tokens = F.slice(tokens_col, length, count)
        ngrams.append(
            zip_with(
                prefixes,
                last_tokens,
                lambda prefix, token: concat(prefix, lit(" "), token),
            )
        )
    return concat(*ngrams)


def word_count(term_col: str) -> Column:
    """Count the words in a term."""
    return F.length(term_col) - F.length(replace(term_col, lit(" "))) + 1


# --- Deterministic pseudo-random numbers, stable across partitioning and task retries ---

DEFAULT_SEED = 42
HASH_DIGITS = 15
HASH_RANGE = 16**HASH_DIGITS


def seeded_hash(key_col: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the leading hex digits of ``md5('seed:key')`` as an integer in ``[0, HASH_RANGE)``.

    MD5 is available in every SQL engine, so a split can be reproduced outside Spark.
    """
    digest = md5(concat(lit(f"{seed}:"), col(key_col).cast("string")))
    return conv(substring(digest, 1, HASH_DIGITS), 16, 10).cast("bigint")
