import csv
import io
import random

import pyarrow.parquet as pq
import pytest

from formlens import Inputs
from formlens.errors import InputError
from formlens.plans.prediction import predict_naive_bayes, score_export_files
from formlens.plans.preparation import (
    export_header_check,
    ingest_survey_exports,
    split_by_student,
)
from tests.support import FORM, make_export_table, override_tables

# Synthetic cell values that cover CSV parsing edge cases.
QUOTED_CELLS = ["a,b", '"', 'say ""hi""', '\\"', "two\nlines", "a\r\n\r\nb"]
CELLS = ["plain", " padded ", "back\\", "数学🙂", "N/A", "", "none", *QUOTED_CELLS]


def to_csv_text(rows, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue()


def test_ingest_handles_mixed_dialects_and_column_orders(
    spark, data, catalog, tmp_path
):
    rng, texts, expected = random.Random(0), [], set()
    for file_id in range(40):
        columns = [
            "student_id",
            "unknown",
            *rng.sample(["label", *FORM.answers], rng.randint(0, 10)),
        ]
        rng.shuffle(columns)
        records = [
            {name: rng.choice(CELLS) for name in columns} | {"student_id": n}
            for n in range(file_id % 7)
        ]
        eol = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        lines = [
            [catalog.headers.get(name, name) for name in columns],
            *(record.values() for record in records),
        ]
        text = "".join(
            eol * rng.randint(0, 2)
            + to_csv_text([line], lineterminator=eol, quoting=quoting)
            for line in lines
        )
        texts.append(
            rng.choice(["", "\ufeff"]) + text.removesuffix(rng.choice(["", eol]))
        )
        for record_no, record in enumerate(records, 1):
            cells = [
                record.get(name, "") for name in ("student_id", "label", *FORM.answers)
            ]
            expected.add(
                (
                    file_id,
                    record_no,
                    *(None if cell in catalog.markers else cell for cell in cells),
                )
            )
    ingested_df = ingest_survey_exports(
        spark, override_tables(data, tmp_path, export_files=make_export_table(texts))
    )
    assert sorted(map(tuple, ingested_df.collect())) == sorted(expected)


@pytest.fixture
def broken(data, tmp_path) -> Inputs:
    # Synthetic, deliberately malformed exports.
    texts = [
        None,
        "\ufeff\r\n\n",
        "label\nAvrel\n",
        "student_id,label",
        'student_id,label,label\n1,first,second\n2\n3,a,b,c\n-4,x\n"5\n",x\n'
        '1234567890123456789,x\n007,5" disk\n8,"cut\n9,x\n',
        'student_id,"label\n1,Avrel\n',
    ]
    return override_tables(data, tmp_path, export_files=make_export_table(texts))


def test_invalid_files_and_records_are_quarantined_idempotently(
    spark, broken, tmp_path
):
    output_dir = tmp_path / "out"
    ingest_survey_exports(spark, broken, str(output_dir))
    valid_df = ingest_survey_exports(spark, broken, str(output_dir)).select(
        "record_no", "student_id", "label"
    )
    assert sorted(valid_df.collect()) == [
        (1, 1, "first"),
        (2, 2, None),
        (7, 7, '5" disk'),
    ]
    quarantined = pq.read_table(
        output_dir / "lines" / "outcome=quarantined"
    ).to_pylist()
    assert sorted(
        (row["file_id"], row["record_no"], row["reason"]) for row in quarantined
    ) == [
        (0, 0, "empty"),
        (1, 0, "empty"),
        (2, 0, "no_student_id"),
        (2, 1, "no_student_id"),
        (4, 3, "too_many_fields"),
        (4, 4, "bad_student_id"),
        (4, 5, "bad_student_id"),
        (4, 6, "bad_student_id"),
        (4, 8, "unclosed_quote"),
        (5, 0, "no_student_id"),
    ]
    assert "3,a,b,c" in {row["record"] for row in quarantined}


def test_header_check_counts_duplicate_columns_and_ignores_unreadable_headers(
    spark, broken
):
    report = sorted(export_header_check(spark, broken).collect())
    assert [row.n_columns for row in report] == [0, 0, 1, 2, 3, 0]
    assert report[2].missing == ",".join(["student_id", *FORM.answers])
    assert {row.status for row in report} == {"incomplete"}


def test_scoring_requires_well_formed_records_but_not_student_id(spark, broken):
    scored = {
        (row.file_id, row.record_no): row
        for row in score_export_files(spark, broken).collect()
    }
    assert set(scored) == {(2, 1), *((4, record_no) for record_no in range(1, 9))}
    assert {key for key, row in scored.items() if row.status == "malformed"} == {
        (4, 3),
        (4, 8),
    }
    assert all(
        (row.prediction is None) == (row.status == "malformed")
        for row in scored.values()
    )


def test_large_cell_with_embedded_quotes_is_not_truncated(
    spark, data, catalog, tmp_path
):
    cell = 'word "quoted",\n' * 100_000
    text = to_csv_text([["student_id", catalog.headers["t_use"]], [1, cell]])
    [record] = ingest_survey_exports(
        spark, override_tables(data, tmp_path, export_files=make_export_table([text]))
    ).collect()
    assert record.t_use == cell


def test_csv_files_on_disk_can_be_ingested_and_scored(spark, data, catalog, tmp_path):
    header = ["student_id", catalog.headers["r_academic"]]
    (tmp_path / "a.csv").write_text(to_csv_text([header, [1, "5 - top"], [2, "N/A"]]))
    (tmp_path / "b.csv").write_text(to_csv_text([header[::-1], ["1 - low", 3]]))
    inputs = Inputs(
        data, dict.fromkeys(["export_files", "new_responses"], f"{tmp_path}/*.csv")
    )
    records_df = ingest_survey_exports(spark, inputs).select("student_id", "r_academic")
    assert sorted(records_df.collect()) == [(1, "5 - top"), (2, None), (3, "1 - low")]
    assert sorted(
        row.row_id for row in predict_naive_bayes(spark, inputs).collect()
    ) == [1, 2, 3]


def test_split_by_student_rejects_csv_without_student_id(spark, data, tmp_path):
    (tmp_path / "responses.csv").write_text("label\nAvrel\n")
    with pytest.raises(InputError, match="student_id"):
        split_by_student(
            spark, Inputs(data, {"responses": str(tmp_path / "responses.csv")})
        )
