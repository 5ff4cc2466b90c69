import math
import random
from collections import Counter

import numpy as np
import pytest

from formlens.llm import language_model, parcels
from formlens.llm.arrays import mix_hash
from formlens.llm.language_model import SMOOTHING_STRENGTH, LanguageModel
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_edge_case_rows,
    words,
)


def tokens(text):
    return [b" ", *(text or "").encode().lower().split(), b" "]


def brute_force_scores(training_texts, rows, order):
    counts = Counter()
    for sequence in map(tokens, training_texts):
        for end in range(2, len(sequence) + 1):
            counts.update(
                tuple(sequence[start:end]) for start in range(max(0, end - order), end)
            )
    normaliser = 1 + sum(
        count + 1 for ngram, count in counts.items() if len(ngram) == 1
    )

    def quantised_count(ngram):
        level = counts[tuple(ngram)].bit_length()
        return level and (2 ** (level - 1) + 2**level - 1) / 2

    for doc_id, text in rows:
        sequence, score = tokens(text), 0.0
        unigram_counts = [counts[(token,)] for token in sequence[1:]]
        for end in range(2, len(sequence) + 1):
            probability = (quantised_count(sequence[end - 1 : end]) + 1) / normaliser
            for start in reversed(range(max(0, end - order), end - 1)):
                context_count = quantised_count(sequence[start : end - 1])
                backoff_weight = SMOOTHING_STRENGTH * math.sqrt(max(context_count, 1))
                probability = (
                    quantised_count(sequence[start:end]) + backoff_weight * probability
                ) / (context_count + backoff_weight)
            score += math.log10(probability)
        yield doc_id, len(unigram_counts), sum(map(bool, unigram_counts)), sum(
            math.log10((count + 1) / normaliser) for count in unigram_counts
        ), score


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = mix_hash(np.arange(40_000))
    counts = np.random.default_rng(0).zipf(1.7, 20_000)
    bloom = language_model.build_bloom_filter(keys[:20_000], counts)
    levels = language_model.probe_levels(
        bloom, np.zeros(40_000, int), np.full(40_000, len(bloom)), keys
    )
    errors = levels - np.array(
        [int(count).bit_length() for count in counts] + [0] * 20_000
    )
    assert errors.min() == 0 and (errors > 0).mean() < 0.02


@pytest.mark.parametrize(
    "order, max_broadcast_bytes, n_direct",
    [(1, 1e9, 99), (3, 1e9, 99), (3, 0, 99), (2, 0, 1)],
)
def test_scores_match_brute_force_without_false_positives(
    spark, monkeypatch, order, max_broadcast_bytes, n_direct
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", n_direct)
    monkeypatch.setattr(language_model, "MAX_FREQUENT", 150)
    monkeypatch.setattr(language_model, "BITS_PER_ENTRY", 2_048)
    rows = with_edge_case_rows(
        ["The same LINE" if n % 3 == 0 else random_text(n, n) for n in range(60)]
        + [random_text(50, 1) * 600]
    )
    training = [row for row in rows if row[0] is None or row[0] % 5]
    model = LanguageModel.fit(documents(spark, training), order)
    assert model.n_tokens == sum(len(tokens(text)) - 1 for _, text in training)
    actual = model.score(
        documents(spark, rows), max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    expected = brute_force_scores([text for _, text in training], rows, order)
    actual, expected = (
        sorted(results, key=lambda row: repr(tuple(row[:3])))
        for results in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert tuple(actual_row) == pytest.approx(expected_row)


def test_frequent_ngrams_skip_shard_lookups_without_changing_scores(spark, monkeypatch):
    docs = documents(spark, [(n, f"the same old line {n}") for n in range(400)])
    model = LanguageModel.fit(docs)
    n_lookups = spark.sparkContext.accumulator(0)
    original_unpack = parcels.unpack

    def unpack_spy(packed, dtype):
        n_lookups.add(len(original_unpack(packed, dtype)) * ("key" in dtype.names))
        return original_unpack(packed, dtype)

    monkeypatch.setattr(language_model, "unpack", unpack_spy)
    assert collect_by_id(model.score(docs, max_broadcast_bytes=0)) == collect_by_id(
        model.score(docs)
    )
    # Each document has one unigram and two bigrams that are unique to it.
    assert n_lookups.value == 3 * 400


def test_combiner_splits_sums_that_overflow_the_count_field():
    records = parcels.make_records(
        language_model.COUNT_DTYPE,
        key=np.array([7, 5, 7, 7, 5]),
        count=[2**31, 1, 2**31, 9, 2],
    )
    assert language_model._combine_count_records(records).tolist() == [
        (5, False, 3),
        (7, False, 2**32 - 1),
        (7, False, 10),
    ]


def test_shuffle_fan_out_per_batch_stays_small_with_many_shards():
    shuffler = parcels.RecordShuffler(
        language_model.COUNT_DTYPE,
        10**6,
        lambda records: parcels.assign_buckets(records["key"], 10**6),
    )
    assert (
        len(
            shuffler.send(
                parcels.make_records(
                    language_model.COUNT_DTYPE, key=mix_hash(np.arange(200_000))
                ),
                3,
            )
        )
        == 1_000
    )


def test_saved_model_scores_unseen_fluent_text_above_shuffled_text(spark, tmp_path):
    vocabulary = sorted(set(words(60, 0)))
    rng = random.Random(0)

    def make_fluent_words():
        indices = np.cumsum(rng.choices([1, 2], k=100)) % len(vocabulary)
        return [vocabulary[i] for i in indices]

    LanguageModel.fit(
        documents(spark, [(n, " ".join(make_fluent_words())) for n in range(200)])
    ).save(str(tmp_path / "model"))
    text = make_fluent_words()
    rows = [(1, " ".join(text)), (2, " ".join(rng.sample(text, len(text))))]
    scores = collect_by_id(
        LanguageModel.load(spark, str(tmp_path / "model")).score(documents(spark, rows))
    )
    assert scores[1][2] == pytest.approx(scores[2][2])
    assert scores[1][3] > scores[1][2] + 50 and scores[2][3] < scores[2][2]


def test_empty_input(spark):
    model = LanguageModel.fit(documents(spark, []))
    assert collect_by_id(model.score(documents(spark, [(1, "a b")]))) == {
        1: (3, 0, 0.0, 0.0)
    }
    for limit in (0, 2**30):
        assert model.score(documents(spark, []), max_broadcast_bytes=limit).count() == 0
