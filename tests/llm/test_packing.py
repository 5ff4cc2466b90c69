from collections import Counter
from itertools import accumulate, groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from formlens.llm import packing
from formlens.llm.packing import fill_windows, solve_bounded_subset_sum
from formlens.llm.tokenizing import Encoder, read_model
from tests.llm.support import documents, random_text, with_edge_case_rows

FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0\u2003\u3000aZéíàЖ×数7٣.!'_",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "🙂",
]


@pytest.fixture(scope="module", params=[packing.TOKENIZER, "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    model = read_model(request.param)
    return Encoder(model), Tokenizer.from_buffer(model)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_cached_encoding_matches_tokenizer_ids(encoder_and_tokenizer, texts):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 70),
)
def test_bounded_subset_sum_is_optimal(length_counts, capacity):
    selected = solve_bounded_subset_sum(length_counts.items(), capacity)
    subset_sums = (
        np.dot(list(length_counts), counts)
        for counts in product(*(range(count + 1) for count in length_counts.values()))
    )
    assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
        total for total in subset_sums if total <= capacity
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 80), max_size=40), st.integers(0, 32))
def test_windows_contain_each_token_once_and_respect_max_slack(lengths, max_slack):
    windows = list(fill_windows(lengths, 32, max_slack))
    tokens = [
        (doc, start + offset)
        for window in windows
        for doc, start, length in window
        for offset in range(length)
    ]
    assert sorted(tokens) == [
        (doc, offset) for doc, length in enumerate(lengths) for offset in range(length)
    ]
    token_counts = [sum(piece.length for piece in window) for window in windows]
    assert all(n_tokens <= 32 for n_tokens in token_counts) and all(
        n_tokens >= 32 - max_slack for n_tokens in token_counts[:-1]
    )


def test_finds_exact_fit_when_greedy_packing_needs_extra_window():
    windows = fill_windows([5, 4, 4, 3, 2, 2], 10, max_slack=10)
    assert [sorted(piece.length for piece in window) for window in windows] == [
        [2, 3, 5],
        [2, 4, 4],
    ]


def test_pieces_reconstruct_every_document_with_low_padding(spark, monkeypatch):
    monkeypatch.setattr(packing, "TOKENS_PER_BATCH", 5_000)
    tokenizer = Tokenizer.from_buffer(read_model(packing.TOKENIZER))
    rows = with_edge_case_rows(
        [
            random_text(230, 0) if n % 3 == 0 else random_text(3 * n, n)
            for n in range(200)
        ]
        + [random_text(60_000, 1)]
    )
    pieces = packing.pack_documents(documents(spark, rows)).collect()

    def enumerate_tokens(piece):
        return enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)

    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for doc_id, text in rows
    ]
    assert Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate_tokens(piece)
    ) == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in expected
        for token in enumerate(ids)
    )
    token_counts = []
    for _, sequence_pieces in groupby(
        sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id
    ):
        offsets, lengths = zip(
            *((piece.offset, piece.length) for piece in sequence_pieces)
        )
        *starts, n_tokens = accumulate(lengths, initial=0)
        assert list(offsets) == starts and n_tokens <= 1_024
        token_counts.append(n_tokens)
    assert sum(n_tokens < 1_020 for n_tokens in token_counts) <= 3


def test_layout_ignores_row_order_and_sequence_ids_are_unique_across_pools(
    spark, monkeypatch
):
    rows = [(n, random_text(5 + n % 40, n)) for n in range(10_050)]
    monkeypatch.setattr(packing, "POOL_TOKENS", 1)
    forward_df, reversed_df = (
        packing.pack_documents(documents(spark, ordered_rows, 1))
        for ordered_rows in (rows, rows[::-1])
    )
    pieces = sorted(forward_df.collect())
    assert pieces == sorted(reversed_df.collect())
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


@pytest.mark.parametrize(
    "text, ids", [("a b c", [64, 275, 269, 0]), ("a b", [64, 275, 0, 9, 9, 9, 9, 9])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, text, ids):
    pieces_df = packing.pack_documents(documents(spark, [(1, text)]), window=8)
    (sequence,) = packing.assemble_sequences(pieces_df, window=8, pad_id=9).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids


def test_empty_input(spark):
    assert packing.pack_documents(documents(spark, [])).count() == 0
