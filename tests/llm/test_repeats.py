import random
import re
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from formlens.llm import repeats
from formlens.llm.repeats import TERMINATOR, longest_previous_factors
from tests.llm.support import (
    documents,
    deduplicate_by_id,
    get_physical_plan,
    random_text,
    with_edge_case_rows,
)


def brute_force_repeats(texts, min_length):
    seen, results = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results[doc_id] = (
            len(data),
            sum(removed_mask),
            [match.span() for match in re.finditer(b"\1+", removed_mask)],
            retained_bytes,
        )
    return results


def assert_equals_brute_force(spark, rows, min_length):
    actual = repeats.remove_repeats(documents(spark, rows), min_length).collect()
    expected = brute_force_repeats(deduplicate_by_id(rows), min_length)
    assert len(actual) == len(expected)
    for row in actual:
        assert (
            row.n_bytes,
            row.n_removed,
            list(map(tuple, row.spans)),
            row.kept,
        ) == expected[row.doc_id]


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=40).map(str.encode), st.integers(1, 5))
def test_longest_previous_factors_match_brute_force(text, min_length):
    padded = b"".join(
        text[start:].ljust(len(text) + 1, bytes([TERMINATOR]))
        for start in range(len(text))
    )
    suffixes = np.frombuffer(padded, np.uint8).reshape(len(text), -1)
    exact_lengths = [
        max((len(commonprefix([text[i:], text[j:]])) for j in range(i)), default=0)
        for i in range(len(text))
    ]
    actual = longest_previous_factors(suffixes, np.arange(len(text), 0, -1), min_length)
    assert actual.tolist() == [
        length if length >= min_length else 0 for length in exact_lengths
    ]


def make_corpus():
    passage = random_text(60, 1_001)
    phrase = random_text(9, 1_002)
    long_text = random_text(30_000, 1_003)
    texts = [
        (
            random_text(40, 0)
            if n % 3 == 0
            else f"{random_text(n % 50, n)} {phrase} {random_text(20, n + 500)}"
        )
        for n in range(240)
    ]
    texts += [
        f"{random_text(n, n)}|{passage[n:]}|{random_text(n, n + 900)}"
        for n in range(30)
    ]
    periodic_texts = ["a" * 101, "b" * 100, "b" * 99, "xy" * 9_000]
    return [
        *texts,
        *periodic_texts,
        long_text + long_text[5_000:5_400],
        passage[:70],
        passage[70:140],
    ]


@pytest.mark.parametrize("sample_share", [0.0, 1.0])
def test_matches_brute_force_with_and_without_hot_anchors(
    spark, monkeypatch, sample_share
):
    monkeypatch.setattr(repeats, "SAMPLE_SHARE", sample_share)
    assert_equals_brute_force(spark, with_edge_case_rows(make_corpus()), 100)


@pytest.mark.parametrize("length", [1, 14])
def test_short_matches_in_binary_alphabet_across_tiny_batches(
    spark, monkeypatch, tiny_batches, length
):
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", 50)
    rng = random.Random(length)
    assert_equals_brute_force(
        spark, [(n, "".join(rng.choices("ab", k=n * 3))) for n in range(50)], length
    )


def test_boilerplate_phrase_does_not_skew_partitions(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SAMPLE_SHARE", 0.5)
    phrase = "all rights reserved by the owners of this page" * 2
    rows = [
        (n, f"{random_text(20, n)} {n} {phrase}{n} {random_text(20, n + 500)}")
        for n in range(300)
    ]
    batch = pa.record_batch(list(zip(*rows)), ["doc_id", "text"])

    def get_max_partition_size(hot_anchors):
        runs = repeats.AnchorRuns.of(batch, 100, hot_anchors)
        counts_by_key = (
            runs.excerpts(np.arange(len(runs.key)))
            .group_by("key")
            .aggregate([("content", "count_distinct")])
        )
        return max(counts_by_key["content_count_distinct"].to_pylist())

    assert get_max_partition_size(np.zeros(0, np.uint64)) > 250
    assert (
        get_max_partition_size(
            repeats._find_hot_anchors(
                documents(spark, rows).select("doc_id", "text"), 100
            )
        )
        < 40
    )


def test_text_drops_partially_removed_utf8_characters(spark):
    docs_df = documents(spark, [(1, "abcdé"), (2, "xabcdèy")])
    row = repeats.remove_repeats(docs_df, 5).filter(col("doc_id") == 2).first()
    assert (row.kept, row.text) == (b"x\xa8y", "xy")


def test_filtering_result_does_not_evaluate_udf_twice(spark):
    filtered_df = repeats.remove_repeats(documents(spark, [(1, "text")])).filter(
        col("n_removed") < col("n_bytes")
    )
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_empty_input(spark):
    assert repeats.remove_repeats(documents(spark, [])).count() == 0
