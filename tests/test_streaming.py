"""Streaming output matches the reference SQL regardless of micro-batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formlens import Inputs
from formlens.sources.catalog import Catalog
from formlens.sources.folders import Folder
from formlens.sources.keyed_table import KeyedTable
from formlens.sources.model_store import load_naive_bayes
from formlens.streaming import final_tables_sql, jobs
from formlens.streaming.jobs import run_stream
from tests.support import (
    OPTIONS,
    assert_same_rows,
    make_export_table,
    make_response,
    run_sql,
    write_parquet,
)

JOBS = {
    "stream_ingest_exports": ("export_files", final_tables_sql.FILE_LEDGER),
    "stream_predict": ("new_responses", final_tables_sql.SUBMISSION_PREDICTIONS),
    "stream_upsert_predictions": (
        "new_responses",
        final_tables_sql.CURRENT_PREDICTIONS,
    ),
    "stream_nb_parameters": ("responses", final_tables_sql.LATEST_PARAMETERS),
    "stream_daily_metrics": ("responses", final_tables_sql.DAILY_METRICS),
    "stream_daily_ratings": ("new_responses", final_tables_sql.DAILY_RATINGS),
}
APPENDED_TABLES = {"stream_ingest_exports": "lines", "stream_predict": "predictions"}


def stop_after_storing_batch_one(stream, handle, *arguments, **settings) -> None:
    """Run the stream, failing after batch 1 is written but before it is committed to the checkpoint."""

    def process_batch_then_fail(batch_df, batch_id):
        handle(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped for the test")

    run_stream(stream, process_batch_then_fail, *arguments, **settings)


def delete_last_commits(output_dir: Path) -> None:
    """Delete each checkpoint's latest commit to simulate a failure between the file sink write and the commit."""
    for commits_dir in output_dir.glob("*checkpoint/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("name", JOBS)
def test_restart_processes_records_exactly_once(
    spark, messy, tmp_path, monkeypatch, name
):
    source, reference_sql = JOBS[name]
    job = getattr(jobs, name)
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "out")
    inputs = Inputs(messy.folder, {source: str(landing_dir)})
    source_table = pq.read_table(Catalog(spark, messy).path(source))
    batches = [
        source_table.take(list(range(start, len(source_table), 3)))
        for start in range(3)
    ]

    write_parquet(landing_dir / "0.parquet", batches[0])
    write_parquet(landing_dir / "1.parquet", batches[1])
    if name in APPENDED_TABLES:
        job(spark, inputs, output_dir, files_per_batch=1)
        assert (
            Path(output_dir) / APPENDED_TABLES[name] / "_spark_metadata" / "1"
        ).exists()
        delete_last_commits(Path(output_dir))
    else:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped for the test"
        ):
            patch.setattr(jobs, "run_stream", stop_after_storing_batch_one)
            job(spark, inputs, output_dir, files_per_batch=1)
    write_parquet(landing_dir / "2.parquet", batches[2])
    assert_same_rows(
        job(spark, inputs, output_dir, files_per_batch=1).toArrow(),
        run_sql(reference_sql, messy),
    )


def test_each_labelled_batch_publishes_loadable_updated_model(
    spark, data, catalog, tmp_path
):
    inputs = Inputs(data, {"responses": str(tmp_path / "landing")})
    batches = [
        [make_response(0, label=None)],
        [make_response(1)],
        [make_response(2, label="Cindra", best_tasks=OPTIONS[1])],
    ]
    row_counts = []
    for batch_id, rows in enumerate(batches):
        write_parquet(tmp_path / "landing" / f"{batch_id}.parquet", rows)
        row_counts.append(
            jobs.stream_nb_parameters(spark, inputs, str(tmp_path / "out")).count()
        )
    first_model, second_model = (
        load_naive_bayes(catalog, str(path))
        for path in sorted((tmp_path / "out" / "models").iterdir())
    )
    assert row_counts[0] == 0
    assert (first_model.classes, len(first_model.features)) == (["Avrel"], 6)
    assert (second_model.classes, len(second_model.features)) == (
        ["Avrel", "Cindra"],
        7,
    )


def test_deduplication_state_stores_only_keys_in_rocksdb(spark, messy, tmp_path):
    n_submissions = jobs.stream_predict(spark, messy, str(tmp_path)).count()
    offsets = (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert "RocksDBStateStoreProvider" in offsets
    assert not any(spark.conf.get(key, None) for key in jobs.STATE_STORE_CONF)
    state_rows = (
        spark.read.format("statestore").load(str(tmp_path / "checkpoint")).collect()
    )
    assert len(state_rows) == n_submissions and all(
        len(row.key) == 1 and not any(row.value) for row in state_rows
    )


def test_csv_files_can_be_streamed_from_a_folder(spark, data, tmp_path):
    (tmp_path / "export.csv").write_text("student_id,label\n1,Avrel\nnobody,Bemlo\n")
    [ledger_entry] = jobs.stream_ingest_exports(
        spark, Inputs(data, {"export_files": f"{tmp_path}/*.csv"})
    ).collect()
    assert ledger_entry[1:] == ("loaded", 1, 1, 9)


def test_ledger_is_updated_while_ingestion_is_running(spark, data, tmp_path):
    inputs = Inputs(data, {"export_files": str(tmp_path / "landing")})
    output_dir = Folder(spark, str(tmp_path / "out"))
    write_parquet(
        tmp_path / "landing" / "0.parquet",
        make_export_table(["student_id\n1\nnobody\n2\n"]),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_ingest_exports,
            spark,
            inputs,
            output_dir.path,
            every="200 milliseconds",
        )
        try:
            deadline = time.monotonic() + 120
            while KeyedTable.stored_in(output_dir / "ledger") is None:
                assert not future.done() and time.monotonic() < deadline
                time.sleep(0.1)
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
    assert (
        future.result().collect() == [(0, "loaded", 2, 1, 18)]
        and not spark.streams.active
    )


def test_append_streams_return_empty_tables_without_input(spark, data, tmp_path):
    inputs = Inputs(
        data, dict.fromkeys(["export_files", "new_responses"], str(tmp_path))
    )
    assert [getattr(jobs, name)(spark, inputs).count() for name in APPENDED_TABLES] == [
        0,
        0,
    ]


def test_running_stream_processes_new_files_until_stopped(spark, data, tmp_path):
    inputs = Inputs(data, {"new_responses": str(tmp_path / "landing")})
    output_dir = tmp_path / "out"
    (tmp_path / "landing").mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_predict,
            spark,
            inputs,
            str(output_dir),
            every="200 milliseconds",
        )
        try:
            for batch_id in range(2):
                staged_path = write_parquet(
                    tmp_path / f"{batch_id}.parquet",
                    [make_response(0), make_response(batch_id + 1)],
                )
                (tmp_path / "landing" / f"{batch_id}.parquet").hardlink_to(staged_path)
                deadline = time.monotonic() + 120
                while not (
                    output_dir / "checkpoint" / "commits" / str(batch_id)
                ).exists():
                    assert not future.done() and time.monotonic() < deadline
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert sorted(row.row_id for row in future.result().collect()) == [0, 1, 2]
