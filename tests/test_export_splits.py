"""Tests that reading a CSV file in parallel splits yields the same records as parsing the whole file."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from formlens import Inputs
from formlens.errors import InputError
from formlens.plans.prediction import score_export_files
from formlens.plans.preparation import export_header_check, ingest_large_export
from formlens.runtime import create_small_dataframe
from formlens.sources import export_splits
from formlens.sources.export_splits import read_records
from formlens.sources.exports import (
    REST_OF_UNCLOSED_QUOTE,
    parse_exports,
    parse_records,
)
from tests.support import FORM, read_report
from tests.test_exports import CELLS, to_csv_text

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "700",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.fixture
def splits(spark, monkeypatch):
    """Force small file splits and Arrow batches, and record the start state of each split."""
    start_states = []
    original_scan = export_splits._prefix_scan

    def scan_spy(summaries):
        start_states.extend(original_scan(summaries)[0].values())
        return original_scan(summaries)

    monkeypatch.setattr(export_splits, "_prefix_scan", scan_spy)
    for name, value in SMALL_SPLITS_CONF.items():
        spark.conf.set(name, value)
    yield start_states
    for name in SMALL_SPLITS_CONF:
        spark.conf.unset(name)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_split_read_preserves_record_order(
    spark, data, catalog, splits, tmp_path, line_end
):
    rng = random.Random(0)
    # Synthetic edge cases: a multiline cell whose lines look like records, and a cell that spans several splits.
    cells = [*CELLS, '\n7,Avrel,"x"\n\n8,Bemlo\n', "lone\rreturn"]
    records = [[student_id, *rng.choices(cells, k=10)] for student_id in range(150)]
    records[40][9] = "1,2,3\n" * 500
    header = [catalog.headers[name] for name in ("student_id", "label", *FORM.answers)]
    (tmp_path / "all.csv").write_bytes(
        ("\ufeff" + to_csv_text([header, *records], lineterminator=line_end)).encode()
    )

    actual = ingest_large_export(
        spark, data, str(tmp_path / "out"), str(tmp_path / "all.csv")
    ).collect()
    expected = [
        (n, *[None if cell in catalog.markers else cell for cell in row])
        for n, row in enumerate(records, 1)
    ]
    assert sorted(actual) == expected
    assert len(splits) > 20 and {
        starts_in_quotes for starts_in_quotes, _ in splits
    } == {False, True}
    assert read_report(tmp_path / "out" / "header_check.csv")[0]["status"] == "labelled"


def test_split_read_matches_whole_file_parse_on_random_input(
    spark, catalog, splits, tmp_path
):
    rng = random.Random(1)
    # Synthetic, deliberately malformed CSV.
    alphabet = [*'",,,\n\n1 é\\\r', '""', "\r\n", ',"', '"\n']
    texts = [
        "student_id,label\n" + "".join(rng.choices(alphabet, k=900)) + "\n"
        for _ in range(8)
    ]
    texts += [
        "\ufeff\r\n\n",
        "student_id",
        'student_id,"label\n1,Avrel\n',
        "\n\nlabel\nAvrel",
    ]
    for file_id, text in enumerate(texts):
        (tmp_path / str(file_id)).write_bytes(text.encode())

    def collect_normalised(parsed_df) -> list:
        rows = parsed_df.filter(
            ~col("defect").eqNullSafe(REST_OF_UNCLOSED_QUOTE)
        ).collect()
        return sorted(
            (row[:2], row.defect if row.defect == "unclosed_quote" else row)
            for row in rows
        )

    records_df = read_records(
        spark, str(tmp_path), col("_metadata.file_name").cast("bigint")
    )
    files_df = create_small_dataframe(
        spark, enumerate(texts), "file_id bigint, csv_text string"
    )
    parse_args = catalog.headers, catalog.markers
    assert collect_normalised(
        parse_records(records_df, *parse_args)
    ) == collect_normalised(parse_exports(files_df, *parse_args))


def test_unclosed_quote_is_quarantined_in_fragments(spark, data, splits, tmp_path):
    unclosed_record = '3,"cut off' + "\n4,Avrel" * 600
    (tmp_path / "cut.csv").write_text(
        f"student_id,label\n1,Avrel\nnobody,Bemlo\n2,a,b\n{unclosed_record}"
    )
    ingested_df = ingest_large_export(
        spark, data, str(tmp_path / "out"), str(tmp_path / "cut.csv")
    )
    assert ingested_df.select("record_no", "student_id").collect() == [(1, 1)]

    quarantined = pq.read_table(
        tmp_path / "out" / "lines" / "outcome=quarantined"
    ).to_pylist()
    expected_reasons = {
        (2, "bad_student_id"),
        (3, "too_many_fields"),
        (4, "unclosed_quote"),
        (4, REST_OF_UNCLOSED_QUOTE),
    }
    assert {
        (row["record_no"], row["reason"]) for row in quarantined
    } == expected_reasons
    fragments = sorted(row["record"] for row in quarantined if row["record_no"] == 4)
    assert "\n".join(fragments) == unclosed_record and max(map(len, fragments)) < 100

    inputs = Inputs(data, {"export_files": str(tmp_path / "cut.csv")})
    assert sorted(
        row.record_no for row in score_export_files(spark, inputs).collect()
    ) == [1, 2, 3, 4]
    assert [row.n_columns for row in export_header_check(spark, inputs).collect()] == [
        2
    ]


def test_empty_file_returns_no_records_and_missing_file_raises(spark, data, tmp_path):
    (tmp_path / "empty.csv").touch()
    assert (
        ingest_large_export(spark, data, export=str(tmp_path / "empty.csv")).collect()
        == []
    )
    with pytest.raises(InputError, match="one CSV file"):
        ingest_large_export(spark, data, export=str(tmp_path / "absent.csv"))
