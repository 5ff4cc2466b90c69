"""Data preparation jobs that ingest, clean, profile and split survey responses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from formlens.errors import InputError
from formlens.functions.answers import DEFAULT_SEED, count_corrupt_cells, is_class
from formlens.operators import profiling, splits
from formlens.operators.cleaning import (
    KEPT,
    drop_incomplete,
    flag_corrupt_students,
    impute,
    is_complete,
    filter_known_labels,
)
from formlens.operators.splits import (
    N_FOLDS,
    TEST,
    TEST_SHARE,
    TRAIN,
    TRAIN_VALIDATION_TEST,
    split_by_position,
)
from formlens.questionnaire import Questionnaire
from formlens.runtime import run_concurrently
from formlens.sources.catalog import Catalog, Source
from formlens.sources.csv_tables import read_csv, write_csv
from formlens.sources.export_splits import read_records
from formlens.sources.exports import (
    accepted_records,
    check_headers,
    header_records,
    parse_records,
    validate_records,
)
from formlens.sources.folders import Folder
from formlens.sources.keyed_table import COMPACT_EVERY, LATEST, KeyedTable

__all__ = [
    "approx_student_split",
    "balanced_group_folds",
    "class_balance",
    "discover_options",
    "drop_incomplete_rows",
    "drop_sentinel_students",
    "export_header_check",
    "group_kfold",
    "impute_answers",
    "ingest_large_export",
    "ingest_survey_exports",
    "merge_latest_answers",
    "missing_profile",
    "ordered_split",
    "rating_correlations",
    "rating_distributions",
    "rating_summary",
    "respondent_audit",
    "split_by_student",
    "split_leakage_summary",
]


# --- Loading raw CSV exports ---


def validated_exports(catalog: Catalog) -> DataFrame:
    """Return every export record with its validation outcome."""
    return validate_records(catalog.export_lines(), catalog.form.answers)


def ingest_survey_exports(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Load the exports into one typed table, matching columns by header.

    A single write overwrites both ``lines/outcome=accepted``, which is returned, and
    ``lines/outcome=quarantined``, which holds rejected files and records with their raw text and rejection reason.
    """
    catalog = Catalog(spark, data)
    validated_df = validated_exports(catalog)
    return accepted_records(
        Folder.for_job(spark, output).write_table(
            "lines", validated_df, partition_by=["outcome"]
        )
    )


def ingest_large_export(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    export: str | None = None,
) -> DataFrame:
    """Load a single CSV ``export`` of any size into a typed table, preserving file order in ``record_no``.

    The file is read in parallel even though answers contain line breaks. Writes accepted and quarantined records
    to ``lines`` and lists any missing questions in ``header_check.csv``, both under ``output``.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    if not (export and Folder(spark, export).is_file()):
        raise InputError(f"The export must be the path of one CSV file, not {export!r}")
    records_df = read_records(spark, export, lit(0).cast("bigint"))
    validated_df = validate_records(
        parse_records(records_df, catalog.headers, catalog.markers),
        catalog.form.answers,
    )
    lines_df = folder.write_table("lines", validated_df, partition_by=["outcome"])
    header_df = header_records(records_df).withColumnRenamed("record", "csv_text")
    folder.write_report(
        "header_check",
        check_headers(header_df, catalog.headers, catalog.form.answers).drop("file_id"),
    )
    return accepted_records(lines_df).drop("file_id")


def export_header_check(spark: SparkSession, data: Source) -> DataFrame:
    """Report each export's missing questions and whether it is usable for training or only for scoring."""
    catalog = Catalog(spark, data)
    return check_headers(
        catalog.export_beginnings(), catalog.headers, catalog.form.answers
    )


# --- Cleaning and maintaining the training table ---


def drop_incomplete_rows(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Keep the responses that have a label and every answer. ``row_counts.csv`` has their number before and after."""
    catalog = Catalog(spark, data)
    required_columns = ["label", *catalog.form.answers]
    responses_df = catalog.responses()
    complete_df = drop_incomplete(responses_df, required_columns)
    counts_df = responses_df.agg(
        count("*").alias("n_before"),
        count_if(is_complete(required_columns)).alias("n_after"),
    )
    Folder.for_job(spark, output).write_report("row_counts", counts_df)
    return complete_df.select("row_id", "student_id", *required_columns)


def drop_sentinel_students(
    spark: SparkSession, data: Source, output: str | None = None
) -> DataFrame:
    """Remove students with the spreadsheet error ``#NAME?`` in any answer, and return the status of every row.

    Clean rows are written to ``responses/status=kept``. Removed rows are quarantined in the
    ``status=corrupt`` and ``status=same_student`` partitions.
    """
    catalog = Catalog(spark, data)
    flagged_df = flag_corrupt_students(catalog.responses(), catalog.form.answers).drop(
        "n_corrupt"
    )
    stored_df = Folder.for_job(spark, output).write_table(
        "responses", flagged_df, partition_by=["status"]
    )
    clean_df = stored_df.filter(col("status") == KEPT).withColumn("n_corrupt", lit(0))
    quarantined_df = stored_df.filter(col("status") != KEPT).withColumn(
        "n_corrupt", count_corrupt_cells(catalog.form.answers)
    )
    return clean_df.union(quarantined_df).select(
        "row_id", "student_id", "n_corrupt", "status"
    )


def impute_answers(spark: SparkSession, data: Source) -> DataFrame:
    """Encode labels as indices, parse ratings as numbers (imputing 3 if missing) and fill null text answers."""
    catalog = Catalog(spark, data)
    return impute(catalog.responses(), catalog.form)


def upsert_answers(
    batch_df: DataFrame,
    form: Questionnaire,
    folder: Folder,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Upsert a batch into ``current`` and return that table. Rows without a known label go to ``quarantine``.

    Batches may be replayed or arrive out of order: the latest response per student and class is always retained.
    """
    key_columns = ["student_id", "label"]
    valid_df = filter_known_labels(batch_df, form.classes).select(
        *key_columns, "row_id", "submitted_at", *form.answers
    )
    rejected_df = batch_df.filter(~is_class("label", form.classes)).withColumn(
        "reason", when(isnull("label"), "no_label").otherwise("unknown_label")
    )
    current_table = KeyedTable(
        folder / "current", valid_df.schema, key_columns, LATEST, compact_every
    )
    quarantine_table = KeyedTable(
        folder / "quarantine", rejected_df.schema, ["row_id"], LATEST, compact_every
    )
    run_concurrently(
        folder.spark,
        [
            partial(current_table.commit, valid_df),
            partial(quarantine_table.commit, rejected_df),
        ],
    )
    return current_table.read()


def merge_latest_answers(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    n_batches: int = 2,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Upsert batches of responses in arrival order, keeping the latest response per student and class.

    Rerunning with the same ``output`` merges new responses into the existing table. To read that table from
    another job, pass ``output/current`` as the ``responses`` path.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    batch_boundaries = {
        f"batch {batch_no}": batch_no / n_batches for batch_no in range(1, n_batches)
    }
    batched_df = split_by_position(
        catalog.responses(), batch_boundaries, rest="last batch"
    )
    for batch_name in [*batch_boundaries, "last batch"]:
        current_df = upsert_answers(
            batched_df.filter(col("split") == batch_name).drop("split"),
            catalog.form,
            folder,
            compact_every,
        )
    return current_df


# --- Data profiling ---


def class_balance(spark: SparkSession, data: Source) -> DataFrame:
    """Report the distribution of rows and students by label in the training and test sets."""
    catalog = Catalog(spark, data)
    train_df, test_df = (
        catalog.responses(name).select(lit(name).alias("source"), "label", "student_id")
        for name in ("responses", "test_responses")
    )
    return profiling.label_distribution(
        train_df.union(test_df), catalog.form.classes, by="source"
    )


def rating_distributions(spark: SparkSession, data: Source) -> DataFrame:
    """Count complete responses per rating question and level, including captions for plotting."""
    catalog = Catalog(spark, data)
    complete_df = drop_incomplete(catalog.responses(), ["label", *catalog.form.answers])
    return profiling.rating_histogram(
        complete_df, catalog.form.ratings, catalog.table("rating_levels")
    )


def missing_profile(spark: SparkSession, data: Source) -> DataFrame:
    """Count missing, corrupt and unparseable values per question, and the students affected."""
    catalog = Catalog(spark, data)
    return profiling.profile_data_quality(catalog.responses(), catalog.form)


def rating_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Compute the exact mean, median and mode of each rating, overall and per class."""
    catalog = Catalog(spark, data)
    return profiling.rating_averages(catalog.responses(), catalog.form)


def rating_correlations(spark: SparkSession, data: Source) -> DataFrame:
    """Compute pairwise rating correlations per class to check the naive Bayes independence assumption."""
    catalog = Catalog(spark, data)
    return profiling.rating_pair_correlations(catalog.labelled(), catalog.form)


def respondent_audit(spark: SparkSession, data: Source) -> DataFrame:
    """List the students who did not submit exactly one response per class."""
    catalog = Catalog(spark, data)
    return profiling.find_irregular_students(catalog.responses(), catalog.form)


def discover_options(spark: SparkSession, data: Source) -> DataFrame:
    """Count the values in multi-select answers to find write-ins missing from the option list."""
    catalog = Catalog(spark, data)
    return profiling.count_option_fragments(
        catalog.responses(), catalog.form.multi_selects, catalog.options
    )


# --- Holdout splits and cross-validation folds ---


def split_by_student(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out a fraction of students and write ``train.csv`` and ``test.csv`` with no student overlap.

    Returns the rows read back from those files. Row and student counts per split are written to ``sides.csv``.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    assigned_df = splits.hold_out_students(catalog.responses(), test_share, seed)
    headers = catalog.headers

    def write_split(split_name: str) -> DataFrame:
        split_df = assigned_df.filter(col("split") == split_name).select(
            "row_id", *headers
        )
        path = write_csv(folder, f"{split_name}.csv", split_df, headers)
        return read_csv(spark, path, headers).withColumn("split", lit(split_name))

    counts_df = assigned_df.groupBy("split").agg(
        count("*").alias("n_rows"), count_distinct("student_id").alias("n_students")
    )
    train_df, test_df, _ = run_concurrently(
        spark,
        [
            partial(write_split, TRAIN),
            partial(write_split, TEST),
            partial(folder.write_report, "sides", counts_df),
        ],
    )
    return train_df.union(test_df).select(
        "row_id", "student_id", "split", "label", *catalog.form.answers
    )


def approx_student_split(
    spark: SparkSession,
    data: Source,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out roughly ``test_share`` of students by hash, so assignments stay stable as new data arrives."""
    assigned_df = splits.hold_out_by_hash(
        Catalog(spark, data).responses(), test_share, seed
    )
    return assigned_df.select("row_id", "student_id", "split")


def ordered_split(spark: SparkSession, data: Source) -> DataFrame:
    """Number the responses in file order and split them 70/15/15 without grouping by student."""
    return splits.number_and_split(
        Catalog(spark, data).responses().select("row_id"), TRAIN_VALIDATION_TEST
    )


def group_kfold(spark: SparkSession, data: Source, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign deterministic cross-validation folds, keeping each student's responses in the same fold."""
    return splits.assign_round_robin_folds(
        Catalog(spark, data).responses(), n_folds
    ).select("row_id", "student_id", "fold")


def balanced_group_folds(
    spark: SparkSession, data: Source, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign students to folds with nearly equal row counts, even when ``student_id`` is skewed."""
    return splits.balance_folds(Catalog(spark, data).responses(), n_folds)


def split_leakage_summary(spark: SparkSession, data: Source) -> DataFrame:
    """Count the students that leak across splits when splitting by student, by position and by file."""
    catalog = Catalog(spark, data)
    responses_df = catalog.responses()
    student_split_df, ordered_split_df = run_concurrently(
        spark,
        [
            lambda: splits.hold_out_students(responses_df),
            lambda: splits.split_by_position(responses_df, TRAIN_VALIDATION_TEST),
        ],
    )
    scheme_assignments = [
        ("by_student", student_split_df),
        ("ordered", ordered_split_df),
        ("files", responses_df.withColumn("split", lit(TRAIN))),
        ("files", catalog.responses("test_responses").withColumn("split", lit(TEST))),
    ]
    assignment_dfs = [
        df.select(lit(scheme).alias("scheme"), "student_id", "split")
        for scheme, df in scheme_assignments
    ]
    return splits.summarise_splits(
        reduce(DataFrame.union, assignment_dfs), by=["scheme"]
    )
