"""Train/test splits and cross-validation folds, assigned by row position or grouped by student.

Splits depend only on the data, so they are deterministic across reruns, task retries and repartitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, size, when

from formlens.errors import InputError
from formlens.functions.answers import DEFAULT_SEED, HASH_RANGE, seeded_hash
from formlens.operators.cleaning import require_columns
from formlens.operators.joins import NARROW_ROW_BYTES, join_lookup
from formlens.operators.ranking import keys_at_ranks, with_global_row_number
from formlens.runtime import collect_bounded, create_small_dataframe

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Cumulative fraction of rows at which each positional split ends. Remaining rows go to the test split.
TRAIN_TEST = {TRAIN: 0.7}
TRAIN_VALIDATION_TEST = {TRAIN: 0.7, VALIDATION: 0.85}

TEST_SHARE = 0.15
N_FOLDS = 5
FOLDS = tuple(range(N_FOLDS))

# Sentinel for fitting on all rows, with no fold held out.
NO_FOLD = -1


def _assign_splits(
    df: DataFrame, key: str, upper_bounds: Mapping[str, int | None], rest: str = TEST
) -> DataFrame:
    split = lit(rest)
    for name, upper_bound in reversed(upper_bounds.items()):
        if upper_bound is not None:
            split = when(col(key) <= upper_bound, name).otherwise(split)
    return df.withColumn("split", split)


def split_by_position(
    df: DataFrame, cutoffs: Mapping[str, float], key: str = "row_id", rest: str = TEST
) -> DataFrame:
    """Add ``split`` from each row's position when ordered by a unique integer ``key``. Rows are not shuffled."""
    upper_bounds = keys_at_ranks(
        df, [key], lambda n_rows: [int(cutoff * n_rows) for cutoff in cutoffs.values()]
    )
    return _assign_splits(
        df,
        key,
        {name: bound and bound[0] for name, bound in zip(cutoffs, upper_bounds)},
        rest,
    )


def number_and_split(
    df: DataFrame, cutoffs: Mapping[str, float], key: str = "row_id"
) -> DataFrame:
    """Add ``split`` as in ``split_by_position``, plus the global row number as ``row_no``."""
    numbered_df, n_rows = with_global_row_number(df, [col(key)], "row_no")
    return _assign_splits(
        numbered_df,
        "row_no",
        {name: int(cutoff * n_rows) for name, cutoff in cutoffs.items()},
    )


def _validate_test_share(test_share: float) -> None:
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")


def hold_out_students(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split``, assigning exactly ``ceil(test_share * n_students)`` students to the test split.

    The students with the lowest seeded hashes are held out. Only the boundary hash and student ID are
    needed, so rows are assigned with a comparison instead of a join.
    """
    require_columns(df, ["student_id"])
    _validate_test_share(test_share)
    id_hash = seeded_hash("student_id", seed)
    students_df = df.select("student_id").distinct().withColumn("draw", id_hash)
    [boundary] = keys_at_ranks(
        students_df,
        ["draw", "student_id"],
        lambda n_students: [math.ceil(test_share * n_students)],
    )
    boundary_hash, boundary_id = boundary or (None, None)
    is_test = (id_hash < lit(boundary_hash)) | (
        (id_hash == lit(boundary_hash)) & (col("student_id") <= lit(boundary_id))
    )
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def hold_out_by_hash(
    df: DataFrame, test_share: float = TEST_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` by hashing ``student_id``. The test share is approximate, but assignments are stable as data changes."""
    require_columns(df, ["student_id"])
    _validate_test_share(test_share)
    is_test = seeded_hash("student_id", seed) < int(test_share * HASH_RANGE)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def _students_by_size(df: DataFrame, n_folds: int) -> tuple[DataFrame, int]:
    require_columns(df, ["student_id"])
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {n_folds}")
    row_counts_df = df.groupBy("student_id").agg(count("*").alias("n_rows"))
    students_df, n_students = with_global_row_number(
        row_counts_df, [desc("n_rows"), desc("student_id")], "position"
    )
    if n_students < n_folds:
        raise InputError(f"Cannot make {n_folds} folds from {n_students} students")
    return students_df, n_students


def assign_round_robin_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Add ``fold`` by assigning students to folds round-robin, in descending order of row count."""
    students_df, n_students = _students_by_size(df, n_folds)
    folds_df = students_df.select(
        "student_id", ((col("position") - 1) % n_folds).cast("int").alias("fold")
    )
    return join_lookup(df, folds_df, "student_id", n_students * NARROW_ROW_BYTES)


def allocate_to_smallest_folds(
    fold_sizes: Sequence[int], rows_per_student: int, n_students: int
) -> list[int]:
    """Return how many of ``n_students`` each fold receives when each is greedily assigned to the smallest fold."""

    def count_students_needed(target_size: int) -> list[int]:
        return [
            max(0, -((fold_size - target_size) // rows_per_student))
            for fold_size in fold_sizes
        ]

    low = min(fold_sizes)
    high = min(fold_sizes) + rows_per_student * n_students
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high)
            if sum(count_students_needed(mid)) <= n_students
            else (low, mid - 1)
        )
    allocation = count_students_needed(low)
    folds_by_size = sorted(
        range(len(fold_sizes)),
        key=lambda fold: fold_sizes[fold] + rows_per_student * allocation[fold],
    )
    for fold in folds_by_size[: n_students - sum(allocation)]:
        allocation[fold] += 1
    return allocation


def balance_folds(df: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Return one row per student with ``n_rows`` and a ``fold`` that roughly balances row counts across folds.

    Students are greedily assigned to the smallest fold in descending order of row count. Students with equal
    row counts are interchangeable, so the algorithm runs on the histogram of row counts, which has at most
    ``sqrt(2 * total_rows)`` entries.
    """
    students_df, _ = _students_by_size(df, n_folds)
    histogram = collect_bounded(
        students_df.groupBy("n_rows").count(), "the histogram of student sizes"
    )
    fold_sizes, n_assigned, boundaries = [0] * n_folds, 0, []
    for rows_per_student, n_students in sorted(histogram, reverse=True):
        allocation = allocate_to_smallest_folds(
            fold_sizes, rows_per_student, n_students
        )
        fold_sizes = [
            fold_size + rows_per_student * n_added
            for fold_size, n_added in zip(fold_sizes, allocation)
        ]
        boundaries.append(
            (
                rows_per_student,
                [n_assigned + offset for offset in accumulate(allocation)],
            )
        )
        n_assigned += n_students
    boundaries_df = create_small_dataframe(
        df.sparkSession, boundaries, "n_rows bigint, last_positions array<bigint>"
    )
    fold = size(F.filter("last_positions", lambda boundary: boundary < col("position")))
    lookup_bytes = len(boundaries) * (NARROW_ROW_BYTES + 8 * n_folds)
    joined_df = join_lookup(
        students_df, boundaries_df, "n_rows", lookup_bytes, row_key=["student_id"]
    )
    return joined_df.select("student_id", "n_rows", fold.alias("fold"))


def summarise_splits(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows and students per ``split``, with leakage counts for students who appear in multiple splits."""
    student_splits_df = df.groupBy(*by, "student_id", "split").agg(
        count("*").alias("n_rows")
    )
    in_multiple_splits = count("*").over(Window.partitionBy(*by, "student_id")) > 1
    return (
        student_splits_df.withColumn("leaks", in_multiple_splits)
        .groupBy(*by, "split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_students"),
            count_if("leaks").alias("n_leaked_students"),
            F.sum(when(col("leaks"), col("n_rows")).otherwise(0)).alias(
                "n_leaked_rows"
            ),
        )
    )
