"""Helpers for deduplicating, sizing, joining and filtering document tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, octet_length, struct, to_json

from formlens.operators.joins import BROADCAST_BYTES, NARROW_ROW_BYTES
from formlens.runtime import checkpoint, get_shuffle_partitions

# Buckets are hash-partitioned across tasks, so using several per task reduces skew.
BUCKETS_PER_TASK = 4


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Only the key column is shuffled unless there are duplicates.
    """
    df = df.filter(col(key).isNotNull())
    if df.groupBy(key).count().filter(col("count") > 1).isEmpty():
        return df
    record = struct("*")
    return (
        df.groupBy(key)
        .agg(max_by(record, struct(content, to_json(record))).alias("row"))
        .select("row.*")
    )


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes, plus one byte per non-null text."""
    return texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0


def bucket_count(spark: SparkSession, total: float, per_bucket: float) -> int:
    """Return a bucket count that keeps all tasks busy and averages at most ``per_bucket`` of ``total`` per bucket."""
    return max(
        BUCKETS_PER_TASK * get_shuffle_partitions(spark), math.ceil(total / per_bucket)
    )


def join_by_id(
    docs: DataFrame, attributes: DataFrame, how: str = "inner", extra_bytes: int = 0
) -> DataFrame:
    """Join ``docs`` on ``doc_id`` to a narrow table with a few numeric columns plus ``extra_bytes`` per row.

    The narrow table is broadcast if its estimated size allows, which avoids shuffling the document text.
    """
    attributes = checkpoint(attributes)
    can_broadcast = (
        attributes.count() * (NARROW_ROW_BYTES + extra_bytes) <= BROADCAST_BYTES
    )
    return docs.join(
        broadcast(attributes) if can_broadcast else attributes, "doc_id", how
    )


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and drop the rows rejected by ``verdicts`` (doc_id, kept), preserving all columns."""
    return join_by_id(
        deduplicate_by_key(docs),
        verdicts.filter(~col("kept")).select("doc_id"),
        "left_anti",
    )
