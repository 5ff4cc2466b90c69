"""Parse and validate raw survey exports: CSV files that vary in column order, quoting, line endings and completeness.

Spark's CSV reader applies one schema to all files and does not number records, so it can neither map columns by
each file's header nor identify a malformed record. This module takes one row per file, ``(file_id, csv_text)``,
and splits it into records and fields with built-in regex functions. Files on storage may be too large for a
single row, so ``export_splits`` splits those into records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
    zeroifnull,
)

from formlens.functions.arrays import constant_array
from formlens.operators.joins import join_lookup
from formlens.runtime import get_shuffle_partitions

# An opening quote is only recognised at the start of a field, and an unclosed one extends to the end of the file.
# All quantifiers are possessive, so matching takes linear time and constant stack space regardless of field length.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_BOM_PATTERN = r"\A\x{FEFF}"
_RECORD_PATTERN = (
    rf"(?:{_BOM_PATTERN})?+(?!\r?\n|\z)({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)"
)
_STUDENT_ID_PATTERN = r"\A[0-9]{1,18}\z"

# Conservative size estimate for a per-file lookup row: the file ID (possibly a path) and its column positions.
FILE_ROW_BYTES = 512

# Validation outcomes for an export record.
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
HEADER = "header"

# Quarantine reasons for a file or record.
EMPTY_FILE = "empty"
NO_STUDENT_COLUMN = "no_student_id"
UNCLOSED_QUOTE = "unclosed_quote"
REST_OF_UNCLOSED_QUOTE = "rest_of_unclosed_quote"
TOO_MANY_FIELDS = "too_many_fields"
BAD_STUDENT_ID = "bad_student_id"


def _extract_raw_fields(record: Column) -> Column:
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1)


def _ends_inside_quotes(raw_fields: Column) -> Column:
    return element_at(raw_fields, -1).rlike(rf'\A"{_QUOTED_TEXT_PATTERN}\z')


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def _unquote(field: Column) -> Column:
    unquoted = regexp_replace(field, rf'\A"({_QUOTED_TEXT_PATTERN})"', "$1")
    return when(
        field.startswith('"'), replace(unquoted, lit('""'), lit('"'))
    ).otherwise(field)


def _parse_header_fields(header: Column) -> Column:
    fields = _extract_raw_fields(header)
    is_parseable = (header != "") & ~_ends_inside_quotes(fields)
    return when(is_parseable, transform(fields, _unquote)).otherwise(array())


def check_headers(
    files_df: DataFrame, headers: Mapping[str, str], answer_columns: Sequence[str]
) -> DataFrame:
    """Validate each file's header against ``headers``, which maps column names to expected header text."""
    fields = col("fields")
    missing_columns = [
        when(~array_contains(fields, header_text), column)
        for column, header_text in headers.items()
    ]
    headers_df = files_df.select(
        "file_id", regexp_extract("csv_text", _RECORD_PATTERN, 1).alias("header")
    )
    comparison_df = headers_df.withColumn(
        "fields", _parse_header_fields(col("header"))
    ).select(
        "file_id",
        size(fields).alias("n_columns"),
        size(F.filter(fields, lambda field: ~field.isin(*headers.values()))).alias(
            "n_unknown"
        ),
        array_compact(array(*missing_columns)).alias("absent"),
    )
    status = (
        when(size("absent") == 0, "labelled")
        .when(
            arrays_overlap("absent", constant_array(answer_columns, "string")),
            "incomplete",
        )
        .otherwise("answers_only")
    )
    return comparison_df.withColumns(
        {"missing": array_join("absent", ","), "status": status}
    ).drop("absent")


def _with_column_positions(
    df: DataFrame, header: Column, headers: Mapping[str, str]
) -> DataFrame:
    """Add ``places``, each known column's index in the header (-1 if missing), and ``width``, its field count."""
    positions = array(
        *[
            array_position("header", header_text).cast("int") - 1
            for header_text in headers.values()
        ]
    )
    return df.withColumn("header", _parse_header_fields(header)).withColumns(
        {"places": positions, "width": size("header")}
    )


def parse_exports(
    files_df: DataFrame, headers: Mapping[str, str], null_markers: Sequence[str]
) -> DataFrame:
    """Parse each file into one row per record, with a string column for each entry in ``headers``.

    ``record_no`` 0 is the header row, which is emitted even for an empty file. ``record`` is the raw text,
    ``defect`` is the CSV parse error, if any, and ``has_student_column`` is a file-level flag.
    Missing columns and values in ``null_markers`` become null.
    """
    split_df = files_df.select(
        "file_id",
        regexp_extract_all("csv_text", lit(_RECORD_PATTERN), 1).alias("lines"),
    )
    records_df = (
        _with_column_positions(split_df, get("lines", 0), headers).select(
            "file_id",
            "places",
            "width",
            posexplode_outer("lines").alias("record_no", "record"),
        )
        # Only record splitting needs the whole file; repartition to parse a large file's records in parallel.
        .repartition(
            get_shuffle_partitions(files_df.sparkSession), "file_id", "record_no"
        )
    )
    return _parse_fields(records_df, lit(False), headers, null_markers)


def header_records(records_df: DataFrame) -> DataFrame:
    """Filter raw records to the single header row of each file."""
    return records_df.filter((col("record_no") == 0) & ~col("continues"))


def parse_records(
    records_df: DataFrame, headers: Mapping[str, str], null_markers: Sequence[str]
) -> DataFrame:
    """Parse records from ``export_splits.read_records`` into the same format as ``parse_exports``."""
    headers_df = header_records(records_df)
    layouts_df = _with_column_positions(headers_df, col("record"), headers).select(
        "file_id", "places", "width"
    )
    joined_df = join_lookup(
        records_df,
        layouts_df,
        "file_id",
        headers_df.count() * FILE_ROW_BYTES,
        ["record_no"],
    )
    return _parse_fields(joined_df, col("continues"), headers, null_markers)


def _parse_fields(
    records_df: DataFrame,
    is_continuation: Column,
    headers: Mapping[str, str],
    null_markers: Sequence[str],
) -> DataFrame:
    fields = col("fields")
    cells = transform("places", lambda position: _unquote(get(fields, position)))
    values = transform(
        cells,
        lambda cell: when((col("record_no") > 0) & ~cell.isin(*null_markers), cell),
    )
    parse_error = (
        when(is_continuation, REST_OF_UNCLOSED_QUOTE)
        .when(_ends_inside_quotes(fields), UNCLOSED_QUOTE)
        .when(size(fields) > col("width"), TOO_MANY_FIELDS)
    )
    return (
        records_df.withColumn("fields", _extract_raw_fields(col("record")))
        .withColumns({"values": values, "defect": parse_error})
        .select(
            "file_id",
            zeroifnull("record_no").cast("bigint").alias("record_no"),
            "record",
            "defect",
            (col("places")[list(headers).index("student_id")] >= 0).alias(
                "has_student_column"
            ),
            *[
                col("values")[position].alias(column)
                for position, column in enumerate(headers)
            ],
        )
    )


def validate_records(parsed_df: DataFrame, answer_columns: Sequence[str]) -> DataFrame:
    """Assign an ``outcome`` to each parsed record. Quarantined records keep their raw text and get a ``reason``."""
    is_header = col("record_no") == 0
    has_valid_student_id = coalesce(
        col("student_id").rlike(_STUDENT_ID_PATTERN), lit(False)
    )
    reason = (
        when(isnull("record"), EMPTY_FILE)
        .when(~col("has_student_column"), NO_STUDENT_COLUMN)
        .when(isnotnull("defect"), col("defect"))
        .when(~is_header & ~has_valid_student_id, BAD_STUDENT_ID)
    )
    outcome = (
        when(isnotnull("reason"), QUARANTINED)
        .when(is_header, HEADER)
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("reason", reason).select(
        "file_id",
        "record_no",
        when(has_valid_student_id, col("student_id").try_cast("bigint")).alias(
            "student_id"
        ),
        "label",
        *answer_columns,
        "reason",
        when(outcome != ACCEPTED, col("record")).alias("record"),
        outcome.alias("outcome"),
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation, without the validation columns."""
    return validated_df.filter(col("outcome") == ACCEPTED).drop(
        "reason", "record", "outcome"
    )


def summarise_files(
    validated_df: DataFrame, answer_columns: Sequence[str]
) -> DataFrame:
    """Return each file's load status and its counts of accepted records, rejected records and missing answers."""
    file_reason = when(col("reason").isin(EMPTY_FILE, NO_STUDENT_COLUMN), col("reason"))
    is_accepted = col("outcome") == ACCEPTED
    n_missing = sum(isnull(column).cast("int") for column in answer_columns)
    return validated_df.groupBy("file_id").agg(
        coalesce(F.max(file_reason), lit("loaded")).alias("status"),
        count_if(is_accepted).alias("n_accepted"),
        count_if(isnotnull("reason") & file_reason.isNull()).alias("n_rejected"),
        F.sum(when(is_accepted, n_missing).otherwise(0)).alias("n_missing_answers"),
    )
