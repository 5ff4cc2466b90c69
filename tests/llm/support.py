"""Small synthetic corpora for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from formlens.runtime import create_small_dataframe

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ré ñu".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "rank score count row key group node component weight bucket parcel digest content ids kept start spans rest found "
    "slots signature partition batch host path rule verdict size toxic n_tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r",
    "x",
    "数学 𠮷田 🙂",
    "a\x00b",
    "ÉTÉ été\u00a0x",
    "two\r\nlines \n",
]


def words(n_words: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def random_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns that must not affect an operator."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
            n_partitions
        )
    )


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Assign ids from -2, then append edge-case texts, a null id, a duplicate row, a duplicate id and a large id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS], -2))
    return [
        *rows,
        (None, texts[0]),
        rows[0],
        (rows[1][0], "a second text under one id"),
        (2**62, texts[0]),
    ]


def deduplicate_by_id(rows: list[tuple]) -> dict[int, str]:
    """Return one text per non-null id, sorted by id, matching the document comparison operators' preprocessing."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for a, b in edges:
        if labels[a] != labels[b]:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
