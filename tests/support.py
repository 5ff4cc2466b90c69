"""Helpers for building small input tables and comparing results."""

import csv
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from formlens import Inputs, Questionnaire

FORM = Questionnaire()
START = datetime(2025, 9, 1, tzinfo=timezone.utc)
RESPONSE_SCHEMA = pa.schema(
    [
        ("row_id", pa.int64()),
        ("form_id", pa.int64()),
        ("student_id", pa.int64()),
        ("submitted_at", pa.timestamp("us", "UTC")),
        *[(name, pa.string()) for name in ("label", *FORM.answers)],
    ]
)

# Synthetic answers that reproduce the data quality issues of real responses.
OPTIONS = [
    "Solving numeric problems",
    "Building or repairing programs",
    "Cleaning or summarising datasets",
    "Making hard topics plain",
    "Changing document layouts (e.g., Slides)",
    "Composing formal notes (e.g., memos, exposés)",
]
EDGE_CASE_RATINGS = [
    None,
    "",
    " 4",
    "-1",
    "03",
    "4.5",
    "0",
    "10 - off the scale",
    "five",
    "٣",
    "17",
]
EDGE_CASE_SELECTIONS = [
    None,
    "",
    ",, ,",
    "solving numeric problems",
    "Making hard",
    "memos,memos",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x",
    'say "hi"\\',
    "two\nlines\r\nthree",
    "数学 题 𠮷田 🙂",
    "ÉTÉ été e\u0301te\u0301",
    "N/A",
]
WORDS = "code proof essay check source slow wrong good notes draft table graph".split()


def make_response(row_id: int, **overrides) -> dict:
    """Build a complete response with optional field overrides."""
    answers = {
        **dict.fromkeys(FORM.ratings, "3 — Now and then"),
        **dict.fromkeys(FORM.multi_selects, OPTIONS[0]),
        **dict.fromkeys(FORM.texts, "some words"),
    }
    ids = {"row_id": row_id, "form_id": row_id, "student_id": row_id}
    return {**ids, "submitted_at": START, "label": "Avrel", **answers, **overrides}


def make_messy_responses(n_rows: int, seed: int) -> list[dict]:
    """Generate shuffled responses with a weak signal, edge cases, duplicates and skew (one student has 1/3 of rows)."""
    rng = random.Random(seed)
    rows = []
    for i in range(n_rows):
        class_idx = i % 3
        row = make_response(
            2**40 * seed + 7 * i,
            form_id=rng.randrange(n_rows),
            student_id=9 if rng.random() < 1 / 3 else 100 + i // 3,
            submitted_at=(
                None
                if rng.random() < 0.1
                else START + timedelta(hours=11 * rng.randrange(9))
            ),
            label=(
                rng.choice([None, "avrel", "Bemlo "])
                if rng.random() < 0.06
                else FORM.classes[class_idx]
            ),
        )
        for name in FORM.ratings:
            row[name] = (
                f"{rng.randint(1, 3) + class_idx} - level"
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_RATINGS)
            )
        for name in FORM.multi_selects:
            selected = [
                option
                for j, option in enumerate(OPTIONS)
                if rng.random() < (0.7 if j == class_idx else 0.3)
            ]
            row[name] = (
                ",".join(selected)
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_SELECTIONS)
            )
        for name in FORM.texts:
            words = rng.choices(
                WORDS[2 * class_idx : 2 * class_idx + 8], k=rng.randint(1, 7)
            )
            row[name] = (
                " ".join(words).capitalize()
                if rng.random() < 0.8
                else rng.choice(EDGE_CASE_TEXTS)
            )
        if rng.random() < 0.02:
            row[rng.choice(FORM.answers)] = "#NAME?"
        if rng.random() < 0.02:
            row |= dict.fromkeys(FORM.answers)
        if rows and rng.random() < 0.1:
            row |= {name: rows[0][name] for name in FORM.answers}
        rows.append(row)
    rng.shuffle(rows)
    return rows


def write_parquet(path: Path, rows: list[dict] | pa.Table) -> str:
    """Write a table or a list of responses to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        (
            rows
            if isinstance(rows, pa.Table)
            else pa.Table.from_pylist(rows, RESPONSE_SCHEMA)
        ),
        path,
    )
    return str(path)


def override_tables(data: str, folder: Path, **tables: list[dict] | pa.Table) -> Inputs:
    """Return the sample inputs with the given tables overridden."""
    return Inputs(
        data,
        {
            name: write_parquet(folder / f"{name}.parquet", rows)
            for name, rows in tables.items()
        },
    )


def read_sample_table(data: str, name: str) -> pa.Table:
    return pq.read_table(f"{data}/{name}.parquet")


def make_export_table(csv_texts: list[str | None]) -> pa.Table:
    """Build an export files table from raw CSV strings, with file IDs starting at 0."""
    return pa.table(
        {
            "file_id": pa.array(range(len(csv_texts)), pa.int64()),
            "file_name": pa.array(["export.csv"] * len(csv_texts), pa.string()),
            "exported_at": pa.array(
                [START] * len(csv_texts), pa.timestamp("us", "UTC")
            ),
            "csv_text": pa.array(csv_texts, pa.string()),
        }
    )


def read_report(path: Path) -> list[dict]:
    with path.open(newline="") as csv_file:
        return list(csv.DictReader(csv_file))


def run_sql(query: str, data: str | Inputs) -> pa.Table:
    """Run a DuckDB query with each input table registered as a view."""
    inputs = data if isinstance(data, Inputs) else Inputs(data)
    paths = {
        **{path.stem: path for path in Path(inputs.folder).glob("*.parquet")},
        **inputs.paths,
    }
    with duckdb.connect() as connection:
        for name, path in paths.items():
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | datetime)
        ]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        for left, right in zip(actual_row, expected_row):
            both_doubles = isinstance(left, float) and isinstance(right, float)
            if not (
                math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
                if both_doubles
                else left == right
            ):
                pytest.fail(f"got {actual_row}, expected {expected_row}")
