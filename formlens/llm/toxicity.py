"""Toxicity scoring with a subword classifier trained on a bounded sample of labelled rows.

The classifier averages character n-gram embeddings (Joulin et al., 2017). Each word is a bag of n-grams, so an
unseen misspelling shares most of its embeddings with the correctly spelled word.
"""

from __future__ import annotations

import io
from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from formlens.llm.arrays import (
    BATCH_BYTES,
    GOLDEN,
    column,
    mix_hash,
    parent_indices,
    split_words,
    text_chunk_slices,
)
from formlens.llm.tables import deduplicate_by_key
from formlens.runtime import cached, create_small_dataframe, spread

# --- Subword classifier ---

NGRAM_LENGTHS = range(3, 7)
BUCKET_BITS = 22

# Additive smoothing: the pseudocount of texts added to each class when computing a subword's log-odds.
PRIOR_TEXTS = 10

# Only subwords whose absolute log-odds exceed this threshold get an embedding; the rest are treated as zero vectors.
# Without this feature selection, the model overfits to rare words in the training texts.
MIN_LOG_ODDS = np.log(3)

# Bytes of text per chunk. This bounds memory use, as subwords take about 30 times the size of their text.
PART_BYTES = 2 * 2**20

N_DIMENSIONS = 8
N_STEPS = 100
LEARNING_RATE = 0.3
BIAS_LEARNING_RATE = 0.06
MOMENT_DECAY = 0.9


@dataclass(frozen=True)
class SubwordBags:
    """Mean pooling over each text's subwords, as two sparse linear maps: subwords to words, then words to texts."""

    n_texts: int
    n_words: int
    # One entry per subword of each distinct word.
    subword: np.ndarray
    subword_of: np.ndarray
    # One entry per distinct word of each text.
    text: np.ndarray
    word: np.ndarray
    share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        vocab, token_ids, lengths = split_words(pc.utf8_lower(texts))
        subword, subword_of = _hash_subwords(vocab)
        pairs, counts = np.unique(
            parent_indices(lengths) << 32 | token_ids, return_counts=True
        )
        text = (pairs >> 32).astype(np.int32)
        word = pairs.astype(np.int32)
        n_subwords = np.bincount(
            text, counts * np.bincount(subword_of, minlength=len(vocab))[word]
        )
        return cls(
            len(texts),
            len(vocab),
            subword,
            subword_of,
            text,
            word,
            (counts / n_subwords[text]).astype("f4"),
        )

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(
            self.subword_of, subword_values[self.subword], self.n_words
        )
        return np.bincount(self.text, word_sums[self.word] * self.share, self.n_texts)

    def distribute(self, text_values: np.ndarray, n_subwords: int) -> np.ndarray:
        """Apply the transpose of ``average`` to backpropagate gradients from texts to subwords."""
        word_sums = np.bincount(
            self.word, text_values[self.text] * self.share, self.n_words
        )
        return np.bincount(self.subword, word_sums[self.subword_of], n_subwords)

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count hash bucket occurrences over the distinct words of each text selected by ``text_mask``."""
        return replace(self, share=np.ones(1)).distribute(
            text_mask.astype(float), 2**BUCKET_BITS
        )

    def restricted(self, subwords: np.ndarray) -> SubwordBags:
        """Return the same map reindexed to ``subwords``, treating all other subwords as zero."""
        index = np.full(2**BUCKET_BITS, -1, np.int32)
        index[subwords] = np.arange(len(subwords))
        index = index[self.subword]
        index, word_ids = index[index >= 0], self.subword_of[index >= 0]
        mask = (np.bincount(word_ids, minlength=self.n_words) > 0)[self.word]
        return SubwordBags(
            self.n_texts,
            self.n_words,
            index,
            word_ids,
            self.text[mask],
            self.word[mask],
            self.share[mask],
        )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and word index of every n-gram, after padding each word with a space on both sides."""
    padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
    char_hashes = mix_hash(np.frombuffer(padded.encode("utf-32-le"), "<u4"))
    char_to_word = parent_indices(np.asarray(pc.utf8_length(words)) + 2).astype(
        np.int32
    )
    hashes, buckets, word_ids = char_hashes, [], []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = hashes[:-1] * np.uint64(GOLDEN) + char_hashes[length - 1 :]
        if length in NGRAM_LENGTHS:
            is_within_word = char_to_word[: len(hashes)] == char_to_word[length - 1 :]
            buckets.append(
                (hashes[is_within_word] >> 64 - BUCKET_BITS).astype(np.int32)
            )
            word_ids.append(char_to_word[: len(hashes)][is_within_word])
    return np.concatenate(buckets), np.concatenate(word_ids)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert margins (positive minus negative class logit) to positive class probabilities."""
    return (1 + np.tanh(margins / 2)) / 2


class _Adam:
    """In-place Adam optimiser for one array. Damps updates where the gradient is far below the array's RMS gradient."""

    def __init__(self, values: np.ndarray, learning_rate: np.ndarray | float):
        self._values = values
        self._step_size = learning_rate
        self._mean = self._square = self._weight = 0.0

    def step(self, gradient: np.ndarray) -> None:
        self._mean = MOMENT_DECAY * self._mean + gradient
        self._square = MOMENT_DECAY * self._square + gradient**2
        self._weight = MOMENT_DECAY * self._weight + 1
        mean_square = self._square.sum() / max(1, gradient.size)
        scale = (np.sqrt(self._square) + np.sqrt(mean_square)) * np.sqrt(self._weight)
        self._values -= self._step_size * self._mean / (scale + 1e-12)


class SubwordClassifier(NamedTuple):
    """Binary classifier with one ``embeddings`` row per subword and one ``weights`` and ``biases`` column per class."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, texts: pa.ChunkedArray, labels: np.ndarray, seed: int = 0
    ) -> SubwordClassifier:
        """Jointly train the embeddings and softmax layer on boolean labels, with balanced class weights.

        If only one class is present, the model always predicts it. With no training texts, it scores every text 0.5.
        """
        chunks = list(text_chunk_slices(texts, PART_BYTES))
        subwords, abs_log_odds = _select_informative_subwords(
            (SubwordBags.of(texts[chunk].combine_chunks()), labels[chunk])
            for chunk in chunks
        )
        bags = [
            SubwordBags.of(texts[chunk].combine_chunks()).restricted(subwords)
            for chunk in chunks
        ]
        sample_weights = 0.5 / np.bincount(labels, minlength=2)[labels.astype(int)]

        weights = np.random.default_rng(seed).normal(size=(N_DIMENSIONS, 2))
        model = cls(
            subwords, np.zeros((len(subwords), N_DIMENSIONS)), weights, np.zeros(2)
        )
        learning_rates = [
            LEARNING_RATE * (abs_log_odds[:, None] - MIN_LOG_ODDS),
            LEARNING_RATE,
            BIAS_LEARNING_RATE,
        ]
        embeddings, weights, biases = map(_Adam, model[1:], learning_rates)
        for _ in range(N_STEPS):
            subword_grad = np.zeros(len(subwords))
            bias_grad = 0.0
            for chunk, bag in zip(chunks, bags):
                errors = (model._probabilities(bag) - labels[chunk]) * sample_weights[
                    chunk
                ]
                subword_grad = subword_grad + bag.distribute(errors, len(subwords))
                bias_grad = bias_grad + errors.sum()
            # With two classes, the gradients of the two logits are equal and opposite.
            logit_grad = np.outer(subword_grad, [-1, 1])
            embedding_grad = logit_grad @ model.weights.T
            weight_grad = model.embeddings.T @ logit_grad
            embeddings.step(embedding_grad)
            weights.step(weight_grad)
            biases.step(np.array([-bias_grad, bias_grad]))
        return model

    def _probabilities(self, bags: SubwordBags) -> np.ndarray:
        # Mean pooling and the linear layer commute, so apply the layer once per subword instead of once per text.
        margins = bags.average(self.embeddings @ np.diff(self.weights).ravel())
        return _sigmoid(margins + np.diff(self.biases))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's positive class probability. Texts without words are scored from the biases alone."""
        bags = (
            SubwordBags.of(texts[chunk]).restricted(self.subwords)
            for chunk in text_chunk_slices(texts, PART_BYTES)
        )
        return np.concatenate([np.zeros(0), *map(self._probabilities, bags)])


def _select_informative_subwords(
    parts: Iterable[tuple[SubwordBags, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets whose absolute log-odds exceed ``MIN_LOG_ODDS``, along with those values."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for bags, labels in parts:
        counts[0] += bags.occurrences(~labels)
        counts[1] += bags.occurrences(labels)
    totals = counts.sum(axis=1, keepdims=True, dtype=float)
    if not totals.all():
        return np.zeros(0, np.int64), np.zeros(0)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    log_counts = np.log(counts[:, seen_buckets] * (totals.sum() / totals) + PRIOR_TEXTS)
    abs_log_odds = np.abs(log_counts[1] - log_counts[0])
    return (
        seen_buckets[abs_log_odds > MIN_LOG_ODDS],
        abs_log_odds[abs_log_odds > MIN_LOG_ODDS],
    )


# --- Sampling, training and corpus scoring ---

# The training sample is capped by both row count and total text size.
MAX_TRAINING_ROWS = 50_000
MAX_TRAINING_BYTES = 64 * 2**20

THRESHOLD = 0.7

SAMPLE_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.bool_()}
)
ROWS_PER_BATCH = 1_000


def sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a stratified sample of (doc_id, text, toxic), giving each class up to half of each limit.

    Texts are selected in id hash order and never truncated. Selection uses only ids and sizes, and is independent of
    partitioning.
    """
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") != 0).alias("toxic"))
        .dropna()
    )
    sizes = texts.select("doc_id", octet_length("text").alias("size")).join(
        doc_labels, "doc_id"
    )
    selected = []
    with cached(sizes):
        for toxic in (False, True):
            remaining_bytes = max_bytes // 2
            candidates = (
                sizes.filter(col("toxic") == toxic)
                .orderBy(xxhash64("doc_id"), "doc_id")
                .limit(max_rows // 2)
            )
            for doc_id, size, _ in candidates.collect():
                if size <= remaining_bytes:
                    selected.append((doc_id, toxic))
                    remaining_bytes -= size
    sample = texts.join(
        broadcast(
            create_small_dataframe(
                docs.sparkSession, selected, "doc_id long, toxic boolean"
            )
        ),
        "doc_id",
    )
    sorted_sample = sample.repartition(
        1 + max_bytes // BATCH_BYTES, "doc_id"
    ).sortWithinPartitions("doc_id")
    rows = sorted_sample.select(
        "doc_id", make_valid_utf8("text").alias("text"), "toxic"
    ).toLocalIterator()
    batches = []
    while batch_rows := [row.asDict() for row in islice(rows, ROWS_PER_BATCH)]:
        batches.append(pa.RecordBatch.from_pylist(batch_rows, SAMPLE_SCHEMA))
    return pa.Table.from_batches(batches, SAMPLE_SCHEMA)


@dataclass(frozen=True)
class ToxicityModel:
    classifier: SubwordClassifier

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_TRAINING_ROWS,
        max_bytes: int = MAX_TRAINING_BYTES,
    ) -> ToxicityModel:
        """Train on a sample of the ``docs`` (doc_id, text) that have a match in ``labels`` (doc_id, toxic).

        Null labels and ids are ignored, and a document with multiple labels is toxic if any is positive. If only one
        class is present, the model always predicts it. With no labels, it scores every text 0.5.
        """
        sample = sample_training_data(docs, labels, max_rows, max_bytes)
        return cls(SubwordClassifier.fit(sample["text"], column(sample, "toxic")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        return cls(
            SubwordClassifier(
                **np.load(io.BytesIO(spark.read.parquet(path).first()["arrays"]))
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        np.savez(buffer := io.BytesIO(), **self.classifier._asdict())
        create_small_dataframe(
            spark, [(buffer.getvalue(),)], "arrays binary"
        ).write.parquet(path)

    def _score(self, spark: SparkSession) -> Column:
        # Safe to broadcast: the number of hash buckets bounds the model size.
        broadcast_model = spark.sparkContext.broadcast(tuple(self.classifier))

        @arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(
                SubwordClassifier(*broadcast_model.value).probabilities(texts)
            )

        return score(make_valid_utf8(coalesce("text", lit(""))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, score) per row without a shuffle. Scores are in [0, 1] and depend only on the full ``text``.

        Null and empty texts score the same as a text with no informative subwords. Duplicate rows and rows with a
        null id are scored normally. Empty input returns an empty DataFrame.
        """
        return docs.select("doc_id", self._score(docs.sparkSession).alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs.sparkSession) < threshold)


# --- Job entry point ---

# The number of folds, and the fold held out for evaluation.
N_FOLDS, HELD_OUT_FOLD = 3, 1


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the held-out fold. Fold assignment is stable as the corpus grows."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(HELD_OUT_FOLD)


def toxicity_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute each document's toxicity score, prediction (score >= 0.7) and held-out flag."""
    docs = spread(spark.read.parquet(f"{data}/documents.parquet"))
    labels = spark.read.parquet(f"{data}/labels.parquet")
    model = ToxicityModel.fit(docs, labels.filter(~is_held_out()))
    predicted = (col("score") >= THRESHOLD).cast("int")
    scores = model.score(docs).select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
    if output is None:
        return scores
    scores.write.parquet(output)
    return spark.read.parquet(output)
