"""Streaming jobs that ingest exports, classify the feed, update a model and maintain daily metrics.

Each job checkpoints to ``output/checkpoint``, so a run on the same ``output`` resumes where the previous
one stopped. By default a run ends after processing all available files; with a trigger interval in ``every``,
such as '1 minute', it keeps polling for new ones.

Append-only tables are written by Spark's file sink. Keyed tables are merge-on-read: each batch appends one
row per key, and the rows are merged when the table is read.

There are no watermarks. Late rows update the day they belong to, and ``row_id`` deduplication state never
expires, because a duplicate may arrive at any time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit
from pyspark.sql.streaming import DataStreamWriter

from formlens.functions.answers import rating_bucket, utc_day
from formlens.operators import naive_bayes
from formlens.operators.cleaning import drop_incomplete, filter_known_labels
from formlens.operators.metrics import macro_metrics
from formlens.operators.scoring import predict, predict_with_confidence
from formlens.plans.bayes import CHOSEN_ALPHA
from formlens.plans.prediction import BASE_MODEL, BAYES_MODEL, TEXT_MODEL
from formlens.runtime import collect_bounded, create_small_dataframe
from formlens.sources.catalog import Catalog, Source
from formlens.sources.exports import summarise_files, parse_exports, validate_records
from formlens.sources.folders import Folder
from formlens.sources.keyed_table import ANY, COMPACT_EVERY, LATEST, SUM, KeyedTable
from formlens.sources.model_store import load_naive_bayes, load_linear, save_naive_bayes

__all__ = [
    "stream_daily_metrics",
    "stream_daily_ratings",
    "stream_ingest_exports",
    "stream_nb_parameters",
    "stream_predict",
    "stream_upsert_predictions",
]


BatchHandler = Callable[[DataFrame, int], object]

CHECKPOINT_DIR = "checkpoint"
FILES_PER_BATCH = 1_000

# Keep state off-heap in RocksDB, and checkpoint only each batch's changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset ``STATE_STORE_CONF`` settings. A query copies them when it starts."""
    unset_keys = [key for key in STATE_STORE_CONF if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run_queries(
    spark: SparkSession, writers: Iterable[DataStreamWriter], every: str | None
) -> None:
    """Run streaming queries, each of which may read the previous query's output.

    They run to completion sequentially or, with ``every``, concurrently until one of them terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            with _state_store_defaults(spark):
                queries.append(writer.trigger(**trigger).start())
            stack.callback(queries[-1].stop)
            if not every:
                queries[-1].awaitTermination()
        while not any(query.awaitTermination(1) for query in queries):
            continue


def _file_sink_writer(
    stream: DataFrame, table: Folder, checkpoint: Folder
) -> DataStreamWriter:
    """Return a Parquet file sink writer. The sink's log exposes each batch to readers atomically and exactly once."""
    return stream.writeStream.format("parquet").options(
        path=table.path, checkpointLocation=checkpoint.path
    )


def _foreach_batch_writer(
    stream: DataFrame, handler: BatchHandler, checkpoint: Folder, mode: str = "update"
) -> DataStreamWriter:
    return (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint.path)
    )


def run_stream(
    stream: DataFrame,
    handler: BatchHandler,
    folder: Folder,
    every: str | None,
    mode: str = "update",
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch. The last batch may be replayed after a restart."""
    _run_queries(
        stream.sparkSession,
        [_foreach_batch_writer(stream, handler, folder / CHECKPOINT_DIR, mode)],
        every,
    )


# --- Export ingestion ---


def stream_ingest_exports(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append accepted and quarantined records to ``lines``, and return the ``ledger`` of per-file summaries.

    A second query computes the ledger from the stored records, which keeps the two tables consistent.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    answers = catalog.form.answers
    files = catalog.stream("export_files", files_per_batch)
    lines = validate_records(
        parse_exports(files, catalog.headers, catalog.markers), answers
    )
    ledger = KeyedTable(
        folder / "ledger", summarise_files(lines, answers).schema, ["file_id"], ANY
    )

    def update_ledger(batch_df: DataFrame, batch_id: int) -> None:
        ledger.commit(summarise_files(batch_df, answers), batch_id)

    def build_writers() -> Iterator[DataStreamWriter]:
        yield _file_sink_writer(
            lines, folder / "lines", folder / CHECKPOINT_DIR
        ).partitionBy("outcome")
        # Without maxFilesPerTrigger, each micro-batch reads whole sink batches, so an export is never split.
        stored_lines = spark.readStream.schema(lines.schema).parquet(
            (folder / "lines").path
        )
        yield _foreach_batch_writer(
            stored_lines, update_ledger, folder / f"ledger_{CHECKPOINT_DIR}"
        )

    _run_queries(spark, build_writers(), every)
    return ledger.read()


# --- Streaming inference on the unlabelled feed ---


def stream_predict(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = BAYES_MODEL,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Append a naive Bayes prediction to ``predictions`` for each submission, deduplicated by ``row_id``."""
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    classifier = load_naive_bayes(catalog, model)
    scored = predict(catalog.stream("new_responses", files_per_batch), classifier)
    stream = scored.select(
        "row_id", "form_id", "student_id", "submitted_at", "prediction"
    ).dropDuplicates(["row_id"])
    _run_queries(
        spark,
        [_file_sink_writer(stream, folder / "predictions", folder / CHECKPOINT_DIR)],
        every,
    )
    return spark.read.schema(stream.schema).parquet((folder / "predictions").path)


def stream_upsert_predictions(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = TEXT_MODEL,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    compact_every: int = COMPACT_EVERY,
) -> DataFrame:
    """Upsert a linear model's prediction for the latest version of each form into the ``current`` table."""
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    classifier = load_linear(catalog, model)
    scored = predict_with_confidence(
        catalog.stream("new_responses", files_per_batch), classifier
    )
    stream = scored.select(
        "form_id", "row_id", "submitted_at", "prediction", "confidence"
    )
    current_table = KeyedTable(
        folder / "current", stream.schema, ["form_id"], LATEST, compact_every
    )
    run_stream(stream, current_table.commit, folder, every)
    return current_table.read()


# --- Incremental model training ---

CLASS_ROWS_FILE = "class_rows.json"


def stream_nb_parameters(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    alpha: float = CHOSEN_ALPHA,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """After each batch, publish a naive Bayes model fitted on all rows so far. Return the latest model's parameters.

    The streaming state holds the model's sufficient statistics, so no row is read twice. Each model is saved to
    a versioned folder under ``models``, which the scoring jobs can load.
    """
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    form = catalog.form
    features = catalog.core_features
    models = folder / "models"
    training_df = drop_incomplete(
        filter_known_labels(catalog.stream("responses", files_per_batch), form.classes),
        form.answers,
    )

    def publish_model(stats_df: DataFrame, batch_id: int) -> None:
        stats = collect_bounded(stats_df, "the naive Bayes statistics")
        version = f"{batch_id:09d}"
        if stats and not models.has(version):
            class_counts = {
                row.label: row.n for row in stats if row.idx == naive_bayes.PRIOR
            }
            (models / version).write_text(CLASS_ROWS_FILE, json.dumps(class_counts))
            save_naive_bayes(
                naive_bayes.estimate(stats, features, alpha), models / version
            )

    run_stream(
        naive_bayes.compute_sufficient_statistics(training_df, features),
        publish_model,
        folder,
        every,
        mode="complete",
    )

    latest = models.newest_version()
    if latest is None:
        return create_small_dataframe(
            spark, [], f"{naive_bayes.PARAMETER_SCHEMA}, n_class_rows bigint"
        )
    class_counts = from_json(
        lit(latest.read_text(CLASS_ROWS_FILE)), "map<string, bigint>"
    )
    parameters = load_naive_bayes(catalog, latest.location).parameter_table(spark)
    return parameters.withColumn("n_class_rows", class_counts[col("label")])


# --- Daily model and answer metrics ---


def _with_day(stream: DataFrame) -> DataFrame:
    return stream.filter(col("submitted_at").isNotNull()).withColumn(
        "day", utc_day("submitted_at")
    )


def _update_daily_counts(
    stream: DataFrame, keys: Sequence[str], folder: Folder, every: str | None
) -> DataFrame:
    """Add each batch's row counts per key to the ``daily_counts`` table (a few rows per day), and return the table."""
    increments = stream.select(*keys, lit(1).cast("bigint").alias("n_rows"))
    counts = KeyedTable(folder / "daily_counts", increments.schema, keys, SUM)
    run_stream(increments, counts.commit, folder, every)
    return counts.read()


def stream_daily_metrics(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    model: str = BASE_MODEL,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain a saved linear model's daily confusion matrix, and return its accuracy and macro F1 per day."""
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    classes = catalog.form.classes
    classifier = load_linear(catalog, model)
    scored = predict(
        _with_day(
            filter_known_labels(catalog.stream("responses", files_per_batch), classes)
        ),
        classifier,
    )
    confusion = _update_daily_counts(
        scored, ["day", "label", "prediction"], folder, every
    )
    return macro_metrics(confusion, classes, ["day"], "n_rows").drop(
        "precision", "recall"
    )


def stream_daily_ratings(
    spark: SparkSession,
    data: Source,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily counts of the feed's rating levels and invalid ratings, deduplicated by ``row_id``."""
    catalog = Catalog(spark, data)
    folder = Folder.for_job(spark, output)
    rating_cols = list(catalog.form.ratings)
    feed = _with_day(catalog.stream("new_responses", files_per_batch))
    submissions = feed.select(
        "row_id", "day", *[rating_bucket(name).alias(name) for name in rating_cols]
    )
    buckets = submissions.dropDuplicates(["row_id"]).unpivot(
        "day", rating_cols, "question", "bucket"
    )
    return _update_daily_counts(buckets, ["day", "question", "bucket"], folder, every)
