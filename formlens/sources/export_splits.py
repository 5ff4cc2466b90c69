"""Split multiline CSV files of any size into numbered records in parallel.

Spark's CSV reader uses one task per multiline file, because a split cannot tell if it starts inside a quoted field.
This module reads the file as plain text in many splits and summarises each split for both cases. A prefix scan over
the summaries then resolves each split's initial quote state and first record number (Ge et al., 2019).
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    isnull,
    left,
    length,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from formlens.kernels.quotes import join_lines, summarise_splits
from formlens.operators.joins import join_lookup
from formlens.runtime import (
    checkpoint,
    collect_bounded,
    get_shuffle_partitions,
    create_small_dataframe,
)
from formlens.sources.exports import FILE_ROW_BYTES, has_unclosed_quote


def _prefix_scan(
    summaries: list[Row],
) -> tuple[dict[int, tuple[bool, int]], list[tuple]]:
    """Return each split's initial quote state and record offset, and each file's record count and final quote state."""
    start_states, file_stats = {}, []
    for file_id, splits in groupby(sorted(summaries), lambda summary: summary.file_id):
        in_quotes, n_records = False, 0
        for summary in splits:
            start_states[summary.split] = in_quotes, n_records
            in_quotes, n_records = (
                summary.ends_inside[in_quotes],
                n_records + summary.n_started[in_quotes],
            )
        file_stats.append((file_id, n_records, in_quotes))
    return start_states, file_stats


def read_records(spark: SparkSession, path: str, file_id: Column) -> DataFrame:
    """Read the CSV files at ``path`` as raw records: file_id, record_no (0 is the header), record and continues.

    ``file_id`` is an expression over the scan's ``_metadata``. An empty file yields one row with a null record.
    An unclosed quote extends to the end of the file, so its record can be arbitrarily large. That record is returned
    as fragments with the same record number, with ``continues`` set on all but the first.
    """
    line = col("value")
    first_byte = col("_metadata.file_block_start")
    # Checkpoint so that both passes see the same splits, even if the cluster changes in between.
    lines_df = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            file_id.alias("file_id"),
            first_byte.alias("first_byte"),
            xxhash64("_metadata.file_path", first_byte).alias("split"),
            has_unclosed_quote(line).alias("opens"),
            has_unclosed_quote(concat(lit('"'), line)).alias("stays"),
            line.isin("", "\r").alias("is_blank"),
            line.alias("line"),
        )
    )
    file_id_ddl = f"file_id {lines_df.schema['file_id'].dataType.simpleString()}"
    summary_schema = f"{file_id_ddl}, first_byte bigint, split bigint, ends_inside array<boolean>, n_started array<bigint>"
    summaries = collect_bounded(
        lines_df.drop("line").mapInArrow(summarise_splits, summary_schema),
        "the splits of the exports",
    )
    start_states, file_stats = _prefix_scan(summaries)

    broadcast_states = spark.sparkContext.broadcast(start_states)
    fragments_df = lines_df.mapInArrow(
        lambda batches: join_lines(batches, broadcast_states.value),
        f"{file_id_ddl}, first_byte bigint, batch_no bigint, record_no bigint, fragment string, continues boolean",
    )
    unclosed_records = [
        (file, n_records - 1) for file, n_records, in_quotes in file_stats if in_quotes
    ]
    unclosed_df = create_small_dataframe(
        spark, unclosed_records, f"{file_id_ddl}, unclosed_no bigint"
    )
    fragments_df = join_lookup(
        fragments_df,
        unclosed_df,
        "file_id",
        len(unclosed_records) * FILE_ROW_BYTES,
        ["record_no"],
    )

    sort_key = struct("first_byte", "batch_no")
    assembled_record = array_join(
        sort_array(collect_list(struct(sort_key, "fragment")))["fragment"], "\n"
    )
    record = col("record")
    has_cr_terminator = record.endswith("\r") & isnull("apart")
    records_df = (
        fragments_df.withColumn(
            "apart", when(col("record_no") == col("unclosed_no"), sort_key)
        )
        .repartition(get_shuffle_partitions(spark), "file_id", "record_no", "apart")
        .groupBy("file_id", "record_no", "apart")
        .agg(assembled_record.alias("record"), bool_and("continues").alias("continues"))
        .withColumn(
            "record",
            when(has_cr_terminator, left(record, length(record) - 1)).otherwise(record),
        )
        .select("file_id", "record_no", "record", "continues")
    )
    empty_file_rows = [
        (file, 0, None, False) for file, n_records, _ in file_stats if not n_records
    ]
    return checkpoint(
        records_df.union(
            create_small_dataframe(
                spark, empty_file_rows, records_df.schema.toNullable()
            )
        )
    )
