import random
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from formlens import runtime
from formlens.errors import InputError
from formlens.plans.preparation import upsert_answers
from formlens.runtime import collect_bounded, run_concurrently, create_small_dataframe
from formlens.sources import keyed_table
from formlens.sources.csv_tables import read_csv, write_csv
from formlens.sources.folders import Folder
from formlens.sources.keyed_table import SUM, KeyedTable
from tests.support import FORM, START, make_response, write_parquet

COUNTS_SCHEMA = "key string, n bigint"


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "out"))


def test_csv_round_trip_preserves_non_empty_strings(spark, folder):
    rng = random.Random(0)
    # Random strings of the characters that CSV readers treat specially.
    alphabet = [*"\",\\\n\r \t#'é🙂\0\x1a\x85 ﻿", "null"]
    texts = [
        None,
        "",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(2000)),
    ]
    rows = [(row_id, text, texts[-row_id]) for row_id, text in enumerate(texts)]
    headers = {"a": 'A "question", e.g. this', "b": "Another."}
    path = write_csv(
        folder,
        "rows.csv",
        create_small_dataframe(spark, rows, "row_id bigint, a string, b string"),
        headers,
    )
    assert sorted(read_csv(spark, path, headers).collect()) == [
        (row_id, a or None, b or None) for row_id, a, b in rows
    ]


def test_stage_reuses_complete_output_and_rebuilds_partial_output(spark, folder):
    (folder / "table").write_text(
        "part-00000.parquet", "left by a run that was stopped"
    )
    assert folder.stage("table", lambda: spark.range(3)).count() == 3
    assert folder.stage("table", lambda: pytest.fail("built again")).count() == 3


def test_write_table_does_not_overwrite_non_table_files(spark, folder):
    (folder / "table").write_text("notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        folder.write_table("table", spark.range(3))
    assert (folder / "table").read_text("notes.txt") == "keep me"


def test_scratch_root_is_session_checkpoint_dir(spark):
    assert Path(Folder.for_job(spark, None).path).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(InputError, match="at most 5 rows in the range"):
        collect_bounded(spark.range(6), "the range", limit=5)


def test_nested_actions_share_concurrency_limit(spark):
    running, concurrency_samples = set(), []

    def run_action(action_id: int) -> int:
        running.add(action_id)
        concurrency_samples.append(len(running))
        time.sleep(0.02)
        running.remove(action_id)
        return action_id

    def run_group(start_id: int) -> list[int]:
        return run_concurrently(
            spark, [partial(run_action, start_id + offset) for offset in range(10)]
        )

    results = run_concurrently(
        spark, [partial(run_group, start_id) for start_id in range(0, 100, 10)]
    )
    assert sum(results, []) == list(range(100))
    assert 1 < max(concurrency_samples) <= runtime.MAX_PARALLEL_ACTIONS


def test_no_action_starts_after_a_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark,
            [lambda: 1 / 0, *[partial(started.append, i) for i in range(5)]],
            at_most=1,
        )
    assert started == []


def make_counts_table(spark, folder: Folder, **kwargs) -> KeyedTable:
    return KeyedTable(
        folder,
        create_small_dataframe(spark, [], COUNTS_SCHEMA).schema,
        ["key"],
        SUM,
        **kwargs,
    )


def list_data_files(folder: Folder) -> set[Path]:
    return set(Path(folder.path).rglob("part-*"))


def test_batch_commits_are_idempotent_across_restarts_and_replays(spark, folder):
    assert make_counts_table(spark, folder).read().collect() == []
    for batch_id in [0, 1, 1, 2, 2, 3, 4]:
        make_counts_table(spark, folder).commit(
            create_small_dataframe(
                spark, [("a", 1), (str(batch_id % 2), 10)], COUNTS_SCHEMA
            ),
            batch_id,
        )
    assert sorted(KeyedTable.stored_in(folder).collect()) == [
        ("0", 30),
        ("1", 20),
        ("a", 5),
    ]


def test_small_batch_on_large_table_writes_only_upserted_rows(
    spark, folder, monkeypatch
):
    def make_unit_counts(keys: range):
        return create_small_dataframe(
            spark, [(str(key), 1) for key in keys] + [(None, 1)], COUNTS_SCHEMA
        )

    make_counts_table(spark, folder).commit(make_unit_counts(range(20_000)))
    initial_files = list_data_files(folder)
    table = make_counts_table(spark, folder)
    batch_df = make_unit_counts(range(19_950, 20_049))
    table.commit(batch_df.union(batch_df))
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(folder) - initial_files
        )
        == 100
    )
    assert initial_files < list_data_files(folder)

    expected = {
        (str(key), (key < 20_000) + 2 * (key >= 19_950)) for key in range(20_049)
    } | {(None, 3)}
    assert "LeftAnti" in table.read()._jdf.queryExecution().executedPlan().toString()
    for broadcast_threshold in (keyed_table.BROADCAST_BYTES, 0):
        monkeypatch.setattr(keyed_table, "BROADCAST_BYTES", broadcast_threshold)
        rows = table.read().collect()
        assert len(rows) == len(expected) and set(rows) == expected


def test_compaction_limits_part_count_and_retains_files_from_previous_runs(
    spark, folder
):
    make_counts_table(spark, folder).commit(
        create_small_dataframe(spark, [("a", 100)], COUNTS_SCHEMA)
    )
    initial_files = list_data_files(folder)
    table = make_counts_table(spark, folder, compact_every=2)
    for i in range(6):
        table.commit(
            create_small_dataframe(
                spark, [("a", 1), (str(i), 1)] * (i != 1), COUNTS_SCHEMA
            )
        )
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
    assert sorted(KeyedTable.stored_in(folder).collect()) == [
        *((key, 1) for key in "02345"),
        ("a", 105),
    ]
    # This run retains the compacted table and the three parts merged in the last compaction.
    assert (
        initial_files <= list_data_files(folder)
        and len({file.parent for file in list_data_files(folder) - initial_files}) == 4
    )


def test_failed_commit_leaves_table_unchanged(spark, folder):
    table = make_counts_table(spark, folder)
    table.commit(create_small_dataframe(spark, [("a", 1)], COUNTS_SCHEMA))
    with pytest.raises(Exception, match="stopped"):
        failing_expr = when(col("id") < 3, col("id")).otherwise(raise_error("stopped"))
        table.commit(
            spark.range(4).select(lit("a").alias("key"), failing_expr.alias("n"))
        )
    assert table.read().collect() == [("a", 1)]
    table.commit(create_small_dataframe(spark, [("a", 2)], COUNTS_SCHEMA))
    assert table.read().collect() == [("a", 3)]


def test_upsert_keeps_latest_response_after_late_and_replayed_batches(
    spark, folder, tmp_path
):
    newer = [
        make_response(
            5, student_id=1, submitted_at=START + timedelta(days=1), t_use=None
        ),
        make_response(6, label="Other"),
    ]
    older = [
        make_response(7, student_id=1),
        make_response(8, student_id=1, submitted_at=None),
        make_response(9),
    ]
    for i, batch in enumerate([newer, older, newer]):
        current_df = upsert_answers(
            spark.read.parquet(write_parquet(tmp_path / f"{i}.parquet", batch)),
            FORM,
            folder,
        )
    assert sorted(current_df.select("row_id", "t_use").collect()) == [
        (5, None),
        (9, "some words"),
    ]
    quarantined_df = KeyedTable.stored_in(folder / "quarantine").select(
        "row_id", "reason"
    )
    assert quarantined_df.collect() == [(6, "unknown_label")]
