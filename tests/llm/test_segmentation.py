import functools
import heapq
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from formlens.llm import segmentation
from formlens.llm.segmentation import MODEL, SCORE_UNIT, PieceCodec, Vocabulary
from formlens.llm.tokenizing import read_model
from formlens.runtime import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_edge_case_rows,
)

FRAGMENTS = [
    "the",
    "ing",
    "a",
    "x",
    " ",
    " ",
    "   ",
    "\n",
    "é",
    "数",
    "𠮷",
    "12",
    "...",
    "un",
    "able",
]


@pytest.fixture(scope="module")
def codec(spark):
    return PieceCodec(spark)


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_proto=read_model(MODEL))


@pytest.mark.parametrize("n_best, cut_all_words", [(1, False), (7, False), (7, True)])
def test_n_best_scores_match_exhaustive_search(
    spark, codec, monkeypatch, n_best, cut_all_words
):
    if cut_all_words:
        monkeypatch.setattr(segmentation, "LONG_WORD_BYTES", 1)
        monkeypatch.setattr(segmentation, "LATTICE_BYTES", 37)
    vocabulary = Vocabulary.of(read_model(MODEL))
    rng = random.Random(0)
    piece_scores = {
        vocabulary.spellings[n].as_py().decode(): vocabulary.scores[n]
        for n in vocabulary.trie_pieces
        if n >= 0
    }

    @functools.cache
    def get_best_scores(text):
        if not text:
            return [0]
        prefix_scores = {
            text[0]: vocabulary.scores[
                vocabulary.byte_ids[list(text[0].encode())]
            ].sum()
        }
        prefix_scores |= {
            text[:end]: piece_scores[text[:end]]
            for end in range(1, len(text) + 1)
            if text[:end] in piece_scores
        }
        return heapq.nlargest(
            n_best,
            (
                prefix_scores[prefix] + suffix_score
                for prefix in prefix_scores
                for suffix_score in get_best_scores(text[len(prefix) :])
            ),
        )

    texts = ["".join(rng.choices(FRAGMENTS, k=n % 25 + 1)) for n in range(150)] + [
        "so so so so so",
        *EDGE_CASE_TEXTS[2:],
    ]
    actual = sorted(codec.encode(documents(spark, enumerate(texts)), n_best).collect())
    for doc_id, text in enumerate(texts):
        doc_rows = [row for row in actual if row.doc_id == doc_id]
        assert [row.rank for row in doc_rows] == list(
            range(1, len({tuple(row.ids) for row in doc_rows}) + 1)
        )
        assert [
            vocabulary.scores[row.ids].sum() for row in doc_rows
        ] == get_best_scores(f" {text}")
        assert [row.score for row in doc_rows] == pytest.approx(
            [score * SCORE_UNIT for score in get_best_scores(f" {text}")]
        )


def test_every_segmentation_decodes_to_original_text(spark, codec, processor):
    rows = with_edge_case_rows(
        [
            random_text(50, 1),
            "  two  spaces ",
            random_text(40_000, 2),
            "ab" * 20_000,
            "a ▁ mark",
            "<s> <0x41>",
        ]
    )
    actual = (
        codec.encode(documents(spark, rows), verify=True)
        .withColumn("text", codec.decode("ids"))
        .collect()
    )
    expected = Counter((doc_id, text or "") for doc_id, text in rows)
    assert (
        Counter((row.doc_id, row.text) for row in actual if row.rank == 1) == expected
    )
    assert {(row.doc_id, row.text) for row in actual} == set(expected)
    assert all(
        row.round_trip and processor.decode(row.ids) == row.text for row in actual
    )


def test_encodes_ten_megabytes_without_spaces_in_bounded_memory():
    vocabulary = Vocabulary.of(read_model(MODEL))
    text = random_text(1_800_000, 3).replace(" ", "")
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    tracemalloc.start()
    try:
        [result] = segmentation._segment_batch(batch, vocabulary, n_best=2, verify=True)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["round_trip"].to_pylist() == [True, True]
    assert batch.nbytes > 9.5e6 and peak_bytes < 40 * batch.nbytes


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, codec, processor):
    text = "Hello,  wörld 𠮷\n"
    edge_cases = [
        (None, ""),
        ([], ""),
        ([None, -1, 0, 2**40], ""),
        ([258], "\N{REPLACEMENT CHARACTER}"),
    ]
    cases = [(processor.encode(text, add_bos=True), text), *edge_cases]
    cases_df = create_small_dataframe(spark, cases, "ids array<long>, text string")
    assert all(
        row[0] == row.text
        for row in cases_df.select(codec.decode("ids"), "text").collect()
    )


def test_empty_input(spark, codec):
    assert codec.encode(documents(spark, [])).count() == 0
