"""End-to-end tests that run the jobs on the sample tables."""

import hashlib
import html
import re
import zlib

import pytest

from formlens.llm import queries_sql
from formlens.llm.__main__ import main
from formlens.llm.exact_dedup import exact_duplicates
from formlens.llm.hard_negatives import hard_negative_triplets
from formlens.llm.language_model import language_model_scores
from formlens.llm.near_dedup import near_duplicates
from formlens.llm.packing import packed_pieces
from formlens.llm.prefix_trie import conversation_prefixes
from formlens.llm.repeats import repeated_passages
from formlens.llm.segmentation import PieceCodec, piece_segmentations
from formlens.llm.top_k import nearest_embeddings
from formlens.llm.toxicity import toxicity_scores
from formlens.llm.url_filter import url_verdicts
from tests.llm.support import collect_by_id
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_same_rows, run_sql, read_sample_table

SQL_PARITY_CASES = [
    (nearest_embeddings, queries_sql.TOP_K_INNER_PRODUCTS_SQL),
    (url_verdicts, queries_sql.LONGEST_URL_RULES_SQL),
    (exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
    (near_duplicates, queries_sql.BIGRAM_COMPONENTS_SQL),
    (language_model_scores, queries_sql.ADD_ONE_SCORES_SQL),
    (conversation_prefixes, queries_sql.TRIE_NODES_SQL),
    (hard_negative_triplets, queries_sql.HARD_NEGATIVE_TRIPLETS_SQL),
]


@pytest.fixture(scope="module")
def texts(data):
    return {
        row["doc_id"]: row["text"]
        for row in read_sample_table(data, "documents").sort_by("doc_id").to_pylist()
    }


@pytest.mark.parametrize(
    "job, statement",
    SQL_PARITY_CASES,
    ids=[job.__name__ for job, _ in SQL_PARITY_CASES],
)
def test_job_matches_reference_sql(spark, data, job, statement):
    expected = run_sql(statement, data)
    assert_same_rows(job(spark, data).select(expected.column_names).toArrow(), expected)


def test_detects_toxicity_in_held_out_documents(spark, data):
    larger_data_dir = data.replace("sf0.001", "sf0.01")
    scores = collect_by_id(toxicity_scores(spark, larger_data_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _, _) in scores.items()
    )
    labels = [
        row
        for row in read_sample_table(larger_data_dir, "labels").to_pylist()
        if scores[row["doc_id"]][0]
    ]
    for toxic, min_recall in ((1, 0.75), (0, 0.97)):
        is_correct = [
            scores[row["doc_id"]][2] == toxic for row in labels if row["toxic"] == toxic
        ]
        assert sum(is_correct) >= min_recall * len(is_correct) > 0


def test_repeated_passages_match_brute_force(spark, data, texts):
    expected = {
        doc_id: (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (n_bytes, n_removed, spans, retained_bytes) in brute_force_repeats(
            texts, 100
        ).items()
    }
    assert collect_by_id(repeated_passages(spark, data)) == expected


def test_segmentations_decode_to_original_documents(spark, data, texts):
    decoded_df = piece_segmentations(spark, data).select(
        "doc_id", PieceCodec(spark).decode("ids"), "round_trip"
    )
    assert collect_by_id(decoded_df.distinct()) == {
        doc_id: (text, True) for doc_id, text in texts.items()
    }


def test_packed_pieces_cover_all_documents_with_under_one_percent_padding(
    spark, data, texts
):
    pieces = packed_pieces(spark, data).toPandas()
    doc_totals = pieces.groupby("doc_id").agg({"length": "sum", "doc_tokens": "max"})
    assert (
        list(doc_totals.index) == list(texts)
        and (doc_totals["length"] == doc_totals["doc_tokens"]).all()
    )
    assert pieces["length"].sum() > 0.99 * 1_024 * pieces["sequence_id"].nunique()


def test_cli_writes_extracted_article_text(spark, data, tmp_path):
    main(["page_texts", "--data", data, "--output", str(tmp_path / "texts")])
    actual = collect_by_id(spark.read.parquet(str(tmp_path / "texts")))
    for page in read_sample_table(data, "pages").to_pylist():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert actual[page["page_id"]] == (page["url"], text, len(text))
