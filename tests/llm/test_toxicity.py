import random

import numpy as np
import pyarrow as pa
import pytest

from formlens.llm import toxicity
from formlens.llm.arrays import GOLDEN, mix_hash
from formlens.llm.toxicity import THRESHOLD, ToxicityModel, sample_training_data
from formlens.runtime import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
    with_edge_case_rows,
    words,
)

# Synthetic insults and their misspellings for testing.
INSULTS = ["snorkwit", "blatherjack", "grumplord"]
MISSPELLINGS = ["snorkwitt", "BLATHERJAK", "grumpl0rd"]


def make_toxic_text(n_words, seed, insults):
    tokens = words(n_words, seed) + random.Random(seed).choices(
        insults, k=2 + n_words // 40
    )
    random.Random(seed).shuffle(tokens)
    return " ".join(tokens)


def labels(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                make_toxic_text(20 + n, n, INSULTS)
                if n % 6 == 0
                else random_text(20 + n, n)
            ),
        )
        for n in range(300)
    ]
    label_rows = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(documents(spark, rows), labels(spark, label_rows))


@pytest.mark.parametrize("insults", [INSULTS, MISSPELLINGS])
def test_classifies_unseen_texts(spark, model, insults):
    rows = [
        (
            n,
            (
                make_toxic_text(n % 90 + 10, n, insults)
                if n % 2
                else random_text(n % 90 + 10, n)
            ),
        )
        for n in range(1_000, 1_200)
    ]
    scores = collect_by_id(model.score(documents(spark, rows)))
    assert (
        sum((score >= THRESHOLD) == bool(n % 2) for n, (score,) in scores.items())
        >= 196
    )


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = random_text(100_000, 1)
    rows = with_edge_case_rows(
        [long_text, random_text(30, 2), long_text + " snorkwit" * 3_000]
    )
    scored_rows = model.score(documents(spark, rows)).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.score >= THRESHOLD] == [0]
    non_toxic_df = model.drop_toxic(documents(spark, rows))
    assert (
        non_toxic_df.columns == documents(spark, []).columns
        and non_toxic_df.count() == len(rows) - 1
    )
    assert model.score(documents(spark, [])).count() == 0


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(n, random_text(10 + n, n)) for n in range(100)]
    labels_df = labels(spark, [(n, n % 2) for n in range(100)])
    assert (
        sample_training_data(documents(spark, rows), labels_df, 10, 10**6)["toxic"]
        .to_pylist()
        .count(True)
        == 5
    )
    sample = sample_training_data(documents(spark, rows), labels_df, 100, 4_000)
    assert (
        3_000 < sum(len(text.encode()) for text in sample["text"].to_pylist()) <= 4_000
    )
    assert sample == sample_training_data(
        documents(spark, rows, 7), labels_df, 100, 4_000
    )


@pytest.mark.parametrize(
    "marks, low, high", [([], 0.5, 0.5), ([(1, 0)], 0, 0.1), ([(1, 1), (2, 1)], 0.9, 1)]
)
def test_fit_with_single_class_or_no_labels(spark, marks, low, high):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    assert all(
        low <= row.score <= high
        for row in ToxicityModel.fit(docs_df, labels(spark, marks))
        .score(docs_df)
        .collect()
    )


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    docs_df = documents(
        spark, [(1, make_toxic_text(30, 1, INSULTS)), (2, random_text(30, 2))]
    )
    model.save(spark, str(tmp_path / "model"))
    assert collect_by_id(
        ToxicityModel.load(spark, str(tmp_path / "model")).score(docs_df)
    ) == collect_by_id(model.score(docs_df))


def dense_ngram_frequencies(texts, subwords):
    """Return a [text, subword] matrix with the fraction of each text's character n-grams in each hash bucket."""

    def hash_to_bucket(ngram):
        hash_value = 0
        for char_hash in mix_hash(np.array(list(map(ord, ngram)))).tolist():
            hash_value = (hash_value * GOLDEN + char_hash) % 2**64
        return hash_value >> 64 - toxicity.BUCKET_BITS

    frequencies = []
    for text in texts:
        padded_words = [f" {word} " for word in text.lower().split()]
        buckets = [
            hash_to_bucket(word[start : start + n])
            for word in padded_words
            for n in range(3, 7)
            for start in range(len(word) - n + 1)
        ]
        frequencies.append(
            [buckets.count(subword) / max(1, len(buckets)) for subword in subwords]
        )
    return np.array(frequencies)


def dense_probabilities(frequencies, embeddings, weights, biases):
    exp_logits = np.exp(frequencies @ embeddings @ weights + biases)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def test_scores_and_gradients_match_dense_network(monkeypatch):
    recorded_steps = []
    original_step = toxicity._Adam.step

    def record_step(optimiser, gradient):
        recorded_steps.append((optimiser._values.copy(), gradient))
        original_step(optimiser, gradient)

    monkeypatch.setattr(toxicity._Adam, "step", record_step)
    monkeypatch.setattr(toxicity, "N_STEPS", 3)
    monkeypatch.setattr(toxicity, "PART_BYTES", 2_000)
    texts = [
        make_toxic_text(8, n, INSULTS) if n % 3 == 0 else random_text(10, n)
        for n in range(150)
    ] + [""]
    is_toxic = np.array([any(insult in text for insult in INSULTS) for text in texts])
    classifier = toxicity.SubwordClassifier.fit(pa.chunked_array([texts]), is_toxic)
    frequencies = dense_ngram_frequencies(texts, classifier.subwords)
    assert len(classifier.subwords) > 20
    expected = dense_probabilities(frequencies, *classifier[1:])[:, 1]
    assert classifier.probabilities(pa.array(texts)) == pytest.approx(
        expected, abs=1e-6
    )

    def compute_loss(*parameters):
        probabilities = dense_probabilities(frequencies, *parameters)
        return (
            -(
                np.log(probabilities[is_toxic, 1]).mean()
                + np.log(probabilities[~is_toxic, 0]).mean()
            )
            / 2
        )

    parameters, gradients = zip(*recorded_steps[-3:])
    for values, gradient in zip(parameters, gradients):
        direction = 1e-6 * np.random.default_rng(0).normal(size=values.shape)
        loss_plus, loss_minus = (
            compute_loss(
                *[
                    param + sign * direction if param is values else param
                    for param in parameters
                ]
            )
            for sign in (1, -1)
        )
        assert (gradient * direction).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-4, abs=0
        )
