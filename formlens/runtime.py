"""Execution helpers: shared scratch space, reliable checkpoints, bounded collects and parallel actions."""

from __future__ import annotations

import atexit
import functools
import math
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formlens.errors import InputError

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_COLLECTED_ROWS = 1_000_000
MAX_PARALLEL_ACTIONS = 8

# Repartitioning up to this many rows is cheap, even if every action repeats the shuffle.
MAX_SPREAD_ROWS = 100_000

T = TypeVar("T")

_turns = threading.Semaphore(MAX_PARALLEL_ACTIONS)
_thread_local = threading.local()


@functools.cache
def _get_local_scratch_dir() -> str:
    """Return a temporary directory that is removed when the process exits."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="formlens-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory, shared by all executors, for checkpoints and outputs with no explicit path."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        root = _get_local_scratch_dir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/formlens-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. An already cached DataFrame stays cached on exit."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound shuffles, which AQE would otherwise coalesce by data size.

    Uses one partition per core or the session's configured count, whichever is larger.
    """
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return max(
        spark.sparkContext.defaultParallelism,
        *[int(spark.conf.get(key, "1")) for key in config_keys],
    )


def spread(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions. Large scans are returned unchanged.

    For tables of up to 128 MB per core, Spark creates one partition per core, but some are empty if there are few
    row groups. Only per-partition row counts reveal this, and an unnecessary shuffle would be repeated by every action.
    """
    n_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = scan_df.rdd.getNumPartitions()
    if n_partitions > n_cores:
        return scan_df
    if 2 * n_partitions >= n_cores:
        row_counts = [
            n_rows
            for _, n_rows in scan_df.groupBy(spark_partition_id()).count().collect()
        ]
        if sum(row_counts) > MAX_SPREAD_ROWS and max(row_counts) <= 2 * math.ceil(
            sum(row_counts) / n_cores
        ):
            return scan_df
    return scan_df.repartition(n_cores)


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise InputError(f"Expected at most {limit:,} rows in {description}")
    return collected


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and can read it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_placeholders(rows: DataFrame, placeholders: Iterable[Sequence]) -> DataFrame:
    """Append neutral placeholder rows so that a downstream aggregation includes groups with no data."""
    return rows.union(
        create_small_dataframe(
            rows.sparkSession, placeholders, rows.schema.toNullable()
        ).coalesce(1)
    )


def materialise(df: DataFrame, description: str = "a summary") -> DataFrame:
    """Materialise a small DataFrame on the driver to avoid recomputing it on each use."""
    return create_small_dataframe(
        df.sparkSession, collect_bounded(df, description), df.schema
    )


@contextmanager
def _release_action_slot() -> Iterator[None]:
    """Release this thread's concurrency slot, if it holds one, while it waits for nested actions."""
    if not getattr(_thread_local, "has_turn", False):
        yield
        return
    _turns.release()
    try:
        yield
    finally:
        _turns.acquire()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_most: int = MAX_PARALLEL_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    ``MAX_PARALLEL_ACTIONS`` caps total concurrency, including nested calls. Pending actions are skipped after a failure.
    """
    failure_event = threading.Event()

    def run_action(action: Callable[[], T]) -> T | None:
        with _turns:
            _thread_local.has_turn = True
            try:
                return None if failure_event.is_set() else action()
            except BaseException:
                failure_event.set()
                raise

    with _release_action_slot(), ThreadPoolExecutor(at_most) as pool:
        return list(
            pool.map(
                run_action,
                [inheritable_thread_target(spark)(action) for action in actions],
            )
        )
