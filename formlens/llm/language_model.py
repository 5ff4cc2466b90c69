"""Text scoring with an n-gram language model backed by log-frequency Bloom filters.

Texts are split on ASCII whitespace, A-Z is lower-cased, and an end-of-text token is appended. All n-grams in the
training texts are counted and hash-partitioned into shards. Each shard stores a Bloom filter, plus exact unigram counts
for the add-one baseline.

In a log-frequency Bloom filter (Talbot and Osborne, 2007), a count is quantised to level 1 + floor(log2 count), and its
key is inserted once for each level up to that. A lookup probes successive levels until the first miss, which returns
the stored level or, rarely, a higher one. All bits of a probe share one 64-bit word, so it costs one memory access.

A model that is too large to broadcast stays sharded. Its hot keys (the most frequent n-grams) are still broadcast,
since every batch would otherwise look them up in the same few shards. Only lookups for rare n-grams are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    floor,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
)

from formlens.llm.arrays import (
    BATCH_BYTES,
    column,
    extend_hash,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rebatch_by_bytes,
    word_hashes,
)
from formlens.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    RecordShuffler,
    assign_buckets,
    make_records,
    unpack,
)
from formlens.llm.tables import bucket_count, total_text_bytes
from formlens.runtime import checkpoint, spread

# --- Log-frequency Bloom filters ---

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
BITS_PER_PROBE = 5


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.where(levels > 0, np.ldexp(0.75, levels) - 0.5, 0.0)


def _probe_masks(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the filter word index and bit mask for each key at the given level."""
    hashes = extend_hash(keys, np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    for shift in range(0, 6 * BITS_PER_PROBE, 6):
        masks |= np.uint64(1) << (hashes >> shift & 63)
    return (hashes >> 32).view(np.int64) * n_words >> 32, masks


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a Bloom filter, as an array of 64-bit words, sized for the given distinct keys and positive counts."""
    levels = quantise_counts(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe_masks(keys, level, len(words)))
    return words


def probe_levels(
    words: np.ndarray, offsets: np.ndarray, n_words: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level. The filter for key i is the ``n_words[i]`` entries of ``words`` at ``offsets[i]``."""
    levels = np.zeros(len(keys), np.int8)
    active_idx = np.arange(len(keys))
    for level in count(1):
        word_idx, masks = _probe_masks(keys[active_idx], level, n_words[active_idx])
        active_idx = active_idx[words[offsets[active_idx] + word_idx] & masks == masks]
        if not len(active_idx):
            return levels
        levels[active_idx] = level


# --- Counting and scoring ---

ORDER = 2

# Witten-Bell smoothing needs the number of distinct words that follow a context. Following Heaps' law, it is estimated
# as this factor times the square root of the context's count.
SMOOTHING_STRENGTH = 30.0

TEXT_BYTES_PER_SHARD = 8 * 2**20
MAX_BROADCAST_BYTES = 192 * 2**20

# Larger models broadcast at most MAX_FREQUENT hot keys. Each shard's candidate limit is an equal share of that total,
# but no less than MIN_HOT_KEY_COUNT.
MAX_FREQUENT = 1_000_000
MIN_HOT_KEY_COUNT = 16

# Counting and scoring use about 30x the input text size in memory, in a process that also holds a model.
COUNT_BATCH_BYTES = 4 * 2**20
SCORE_BATCH_BYTES = 2**20

# Hash of the end-of-text token. Also used as the start-of-text context for the first word.
BOUNDARY = 0

COUNT_DTYPE = np.dtype([("key", "<u8"), ("is_word", "?"), ("count", "<u4")])
LOOKUP_REQUEST_DTYPE = np.dtype(
    [("key", "<u8"), ("is_word", "?"), ("batch", "<i4"), ("place", "<i4")]
)
LOOKUP_RESPONSE_DTYPE = np.dtype(
    [("batch", "<i4"), ("place", "<i4"), ("level", "i1"), ("count", "<i8")]
)
SHARD_SCHEMA = (
    "bucket int, order int, n_tokens long, n_words long, filter binary, words binary, counts binary, "
    "frequent array<struct<key: long, level: byte, count: long>>"
)
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


class Ngrams:
    """The n-grams in a batch of texts, hashed and deduplicated into ``keys``.

    ``ending_at[n - 1][t]`` is the index into ``keys`` of the n-gram ending at position t, or -1 if the text has fewer
    than n tokens up to there. Each text takes one position for its leading boundary token, then one per token.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, n_words = word_hashes(texts)
        self.n_tokens = n_words + 1
        self.position = concat_ranges(0, n_words + 2)
        tokens = np.full(len(self.position), BOUNDARY, np.uint64)
        tokens[concat_ranges(lengths_to_offsets(n_words + 2)[:-1] + 1, n_words)] = words
        hashes, keys, self.ending_at = tokens, [], []
        for context_len in range(order):
            has_full_context = self.position >= context_len
            unique_keys, inverse = np.unique(
                hashes[has_full_context], return_inverse=True
            )
            self.ending_at.append(np.full(len(tokens), -1))
            self.ending_at[-1][has_full_context] = inverse + sum(map(len, keys))
            keys.append(unique_keys)
            hashes = extend_hash(~np.roll(hashes, 1), tokens)
        self.keys = np.concatenate(keys)
        self.is_word = np.arange(len(self.keys)) < len(keys[0])

    def counts(self) -> np.ndarray:
        key_idx = np.concatenate(
            [idx[(self.position > 0) & (idx >= 0)] for idx in self.ending_at]
        )
        return np.bincount(key_idx, minlength=len(self.keys))


def _sum_counts_by_key(
    counted: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, with a unigram flag and total count for each."""
    keys, inverse = np.unique(counted["key"], return_inverse=True)
    return (
        keys,
        np.bincount(inverse, counted["is_word"]) > 0,
        np.bincount(inverse, counted["count"]).astype(np.int64),
    )


def _combine_count_records(counted: np.ndarray) -> np.ndarray:
    """Aggregate to one record per key, splitting totals that would overflow the count field across records."""
    (keys, is_word, counts), max_count = (
        _sum_counts_by_key(counted),
        np.iinfo(COUNT_DTYPE["count"]).max,
    )
    n_records = -(-counts // max_count)
    key_idx = parent_indices(n_records)
    partial_counts = np.minimum(
        counts[key_idx] - max_count * concat_ranges(0, n_records), max_count
    )
    return make_records(
        COUNT_DTYPE, key=keys[key_idx], is_word=is_word[key_idx], count=partial_counts
    )


class _HotKeyCache(NamedTuple):
    """Precomputed shard lookup results for the most frequent n-grams. ``keys`` must be sorted."""

    keys: np.ndarray
    levels: np.ndarray
    counts: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return levels and counts like ``_ShardStore.look_up``. Level 0 indicates a cache miss."""
        levels = np.zeros(len(keys), np.int8)
        counts = np.zeros(len(keys), np.int64)
        cache_idx = self.keys.searchsorted(keys)
        hits = np.flatnonzero(cache_idx < len(self.keys))
        hits = hits[self.keys[cache_idx[hits]] == keys[hits]]
        levels[hits], counts[hits] = (
            self.levels[cache_idx[hits]],
            self.counts[cache_idx[hits]],
        )
        return levels, counts


class _ShardStore(NamedTuple):
    """In-memory store of consecutive shards. Their concatenated vocabulary is sorted and ends with a sentinel."""

    filters: np.ndarray
    filter_offsets: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls, shards: Iterable[Mapping], n_filter_bytes: int, n_words: int, n_tokens: int
    ) -> _ShardStore:
        """Stream ordered shards into preallocated arrays to avoid holding two copies of the model in memory."""
        filters = np.empty(n_filter_bytes // 8, np.uint64)
        offsets = [0]
        n_filled = 0
        words = np.full(n_words + 1, 2**64 - 1, np.uint64)
        counts = np.zeros(n_words + 1, np.min_scalar_type(n_tokens))
        for shard in shards:
            offsets.append(offsets[-1] + len(shard["filter"]) // 8)
            filters[offsets[-2] : offsets[-1]] = np.frombuffer(shard["filter"], "<u8")
            span = slice(n_filled, n_filled := n_filled + shard["n_words"])
            words[span], counts[span] = np.frombuffer(
                shard["words"], "<u8"
            ), np.frombuffer(shard["counts"], "<i8")
        return cls(filters, np.array(offsets), words, counts)

    @classmethod
    def of_one(cls, shard: Mapping) -> _ShardStore:
        return cls.of(
            [shard], len(shard["filter"]), shard["n_words"], shard["n_tokens"]
        )

    def look_up(
        self, keys: np.ndarray, is_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's Bloom filter level and, for unigrams, its exact count."""
        shard_ids = assign_buckets(keys, len(self.filter_offsets) - 1)
        levels = probe_levels(
            self.filters,
            self.filter_offsets[shard_ids],
            np.diff(self.filter_offsets)[shard_ids],
            keys,
        )
        counts = np.zeros(len(keys), np.int64)
        vocab_idx = np.searchsorted(self.words, keys[is_word])
        counts[is_word] = np.where(
            self.words[vocab_idx] == keys[is_word], self.counts[vocab_idx], 0
        )
        return levels, counts


@dataclass(frozen=True)
class _Smoothing:
    """Smoothed n-gram scorer. ``mass`` is the add-one denominator: training tokens + vocabulary size + 1 for OOV."""

    mass: int
    novelty: float

    def scores(
        self, doc_ids: pa.Array, ngrams: Ngrams, levels: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        ngram_levels = levels[ngrams.ending_at[0]]
        probability = np.minimum((expected_count(ngram_levels) + 1) / self.mass, 1)
        for key_idx in ngrams.ending_at[1:]:
            context_levels = np.where(key_idx >= 0, np.roll(ngram_levels, 1), 0)
            # An n-gram can't be more frequent than its prefix or suffix. Capping it corrects most false positives.
            ngram_levels = np.minimum(
                levels[key_idx], np.minimum(context_levels, ngram_levels)
            )
            context_counts = expected_count(context_levels)
            n_successors = self.novelty * np.sqrt(np.maximum(context_counts, 1))
            probability = (
                expected_count(ngram_levels) + n_successors * probability
            ) / (context_counts + n_successors)

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(
                parent_indices(ngrams.n_tokens), values[ngrams.position > 0]
            )

        unigram_counts = counts[ngrams.ending_at[0]]
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "n_tokens": ngrams.n_tokens,
                "n_known": sum_by_doc(unigram_counts > 0).astype(np.int64),
                "base_score": sum_by_doc(np.log10((unigram_counts + 1) / self.mass)),
                "score": sum_by_doc(np.log10(probability)),
            }
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram language model.

    ``shards`` is a materialised DataFrame, ``n_tokens`` the training token count and ``n_words`` the vocabulary size.
    """

    shards: DataFrame
    order: int
    n_shards: int
    n_tokens: int
    n_words: int
    n_filter_bytes: int

    @classmethod
    def fit(cls, docs_df: DataFrame, order: int = ORDER) -> LanguageModel:
        """Fit a model by counting n-grams up to ``order`` in ``docs_df`` (doc_id, text), including duplicate rows.

        To avoid skew from hot keys, counts are pre-aggregated per batch and, when there are many shards, combined again
        in an intermediate shuffle stage. Null texts are treated as empty. Empty input produces a model with no
        vocabulary that assigns probability 1 to every token.
        """
        if order < 1:
            raise ValueError("order must be at least 1")
        spark = docs_df.sparkSession
        texts = docs_df.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        )
        n_shards = bucket_count(
            spark, order * total_text_bytes(texts), TEXT_BYTES_PER_SHARD
        )
        shuffler = RecordShuffler(
            COUNT_DTYPE,
            n_shards,
            lambda counted: assign_buckets(counted["key"], n_shards),
            _combine_count_records,
        )
        hot_keys_per_shard = max(MIN_HOT_KEY_COUNT, MAX_FREQUENT // n_shards)

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for sender_id, batch in enumerate(
                rebatch_by_bytes(batches, COUNT_BATCH_BYTES),
                TaskContext.get().partitionId(),
            ):
                ngrams = Ngrams(batch["text"], order)
                records = make_records(
                    COUNT_DTYPE,
                    key=ngrams.keys,
                    is_word=ngrams.is_word,
                    count=ngrams.counts(),
                )
                yield shuffler.send(records, sender_id)

        def build_shard(blocks: pa.Table) -> pa.Table:
            keys, is_word, counts = _sum_counts_by_key(unpack(blocks, COUNT_DTYPE))
            arrays = {
                "filter": build_bloom_filter(keys, counts),
                "words": keys[is_word],
                "counts": counts[is_word],
            }
            shard = {name: values.tobytes() for name, values in arrays.items()}
            shard |= {
                "n_tokens": int(counts[is_word].sum()),
                "n_words": int(is_word.sum()),
            }
            repeated_idx = np.flatnonzero(counts > 1)
            top_idx = np.sort(
                repeated_idx[
                    np.argsort(-counts[repeated_idx], kind="stable")[
                        :hot_keys_per_shard
                    ]
                ]
            )
            hot_key_arrays = keys[top_idx].view(np.int64), *_ShardStore.of_one(
                shard
            ).look_up(keys[top_idx], is_word[top_idx])
            hot_keys = pa.StructArray.from_arrays(
                hot_key_arrays, ["key", "level", "count"]
            )
            return pa.table(
                {
                    "bucket": blocks["bucket"][:1],
                    "order": pa.array([order], pa.int32()),
                    **{name: [value] for name, value in shard.items()},
                    "frequent": pa.ListArray.from_arrays([0, len(top_idx)], hot_keys),
                }
            )

        empty_blocks_df = spark.range(n_shards, numPartitions=1).select(
            col("id").cast("int"), lit(b"")
        )
        blocks_df = shuffler.deliver(
            texts.select("text").mapInArrow(count_ngrams, SHUFFLE_BLOCK_SCHEMA)
        ).union(empty_blocks_df)
        return cls._of(
            checkpoint(
                blocks_df.groupBy("bucket").applyInArrow(build_shard, SHARD_SCHEMA)
            )
        )

    @classmethod
    def _of(cls, shards_df: DataFrame) -> LanguageModel:
        totals_df = shards_df.agg(
            F.max("order"),
            F.count("*"),
            *map(F.sum, ["n_tokens", "n_words", length("filter")]),
        )
        return cls(shards_df, *totals_df.first())

    @property
    def n_bytes(self) -> int:
        """Model size in bytes: the Bloom filters, plus a hash and a count per vocabulary word."""
        return self.n_filter_bytes + 16 * self.n_words

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        return cls._of(spark.read.parquet(path))

    def save(self, path: str) -> None:
        """Write the model as Parquet to ``path``, which must not already exist."""
        self.shards.write.parquet(path)

    def score(
        self,
        docs_df: DataFrame,
        novelty: float = SMOOTHING_STRENGTH,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> DataFrame:
        """Score each row of ``docs_df`` (doc_id, text), returning doc_id, n_tokens, n_known, base_score and score.

        ``score`` is the text's log10 probability under the interpolated Bloom filter model, and ``base_score`` is the
        same under exact unigram counts with add-one smoothing. Models up to ``max_broadcast_bytes`` are broadcast to
        avoid shuffling the texts. Larger models broadcast only their hot keys and shuffle the remaining lookups to the
        shards. Both strategies give the same results.

        A null or empty text counts as one token. Duplicate rows and rows with null ids are scored normally, and long
        texts are not truncated. Empty input returns an empty DataFrame.
        """
        if not 0 < novelty < math.inf:
            raise ValueError("novelty must be positive")
        smoothing = _Smoothing(self.n_tokens + self.n_words + 1, novelty)
        scorer = (
            self._score_in_place
            if self.n_bytes <= max_broadcast_bytes
            else self._score_by_asking_shards
        )
        texts = docs_df.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        )
        return scorer(texts, smoothing)

    def _score_in_place(self, texts: DataFrame, smoothing: _Smoothing) -> DataFrame:
        # Fetch a few shards at a time to avoid loading the whole model into the JVM heap.
        n_partitions = math.ceil(self.n_bytes / (2 * BATCH_BYTES))
        partition_id = floor(col("bucket") * n_partitions / self.n_shards).cast("int")
        sorted_shards_df = (
            self.shards.drop("frequent")
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("bucket")
        )
        store = _ShardStore.of(
            sorted_shards_df.toLocalIterator(),
            self.n_filter_bytes,
            self.n_words,
            self.n_tokens,
        )
        store_bc = texts.sparkSession.sparkContext.broadcast(tuple(store))
        order = self.order

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, SCORE_BATCH_BYTES):
                ngrams = Ngrams(batch["text"], order)
                levels, counts = _ShardStore(*store_bc.value).look_up(
                    ngrams.keys, ngrams.is_word
                )
                yield smoothing.scores(batch["doc_id"], ngrams, levels, counts)

        return texts.mapInArrow(score_batches, SCORE_SCHEMA)

    def _frequent(self) -> _HotKeyCache:
        """Build the hot key cache from the shards' candidates, taking as many top levels as fit in ``MAX_FREQUENT``."""
        candidates_df = self.shards.select(inline("frequent"))
        sizes = dict(candidates_df.groupBy("level").count().collect())
        levels = [
            level
            for level in sizes
            if sum(sizes[other] for other in sizes if other >= level) <= MAX_FREQUENT
        ]
        hot_keys = candidates_df.filter(col("level").isin(levels)).toArrow()
        keys = column(hot_keys, "key").view(np.uint64)
        levels = column(hot_keys, "level")
        counts = column(hot_keys, "count")
        sort_idx = np.argsort(keys)
        return _HotKeyCache(keys[sort_idx], levels[sort_idx], counts[sort_idx])

    def _score_by_asking_shards(
        self, texts: DataFrame, smoothing: _Smoothing
    ) -> DataFrame:
        order, n_shards = self.order, self.n_shards
        hot_keys_bc = texts.sparkSession.sparkContext.broadcast(tuple(self._frequent()))
        n_batches = bucket_count(
            texts.sparkSession, total_text_bytes(texts), SCORE_BATCH_BYTES
        )
        batched_df = texts.withColumn(
            "batch", pmod(F.hash(monotonically_increasing_id()), lit(n_batches))
        )
        batches = checkpoint(batched_df).groupBy("batch")
        request_shuffler = RecordShuffler(
            LOOKUP_REQUEST_DTYPE,
            n_shards,
            lambda requests: assign_buckets(requests["key"], n_shards),
        )
        response_shuffler = RecordShuffler(
            LOOKUP_RESPONSE_DTYPE, n_batches, itemgetter("batch")
        )

        def build_requests(batch: pa.Table) -> pa.Table:
            ngrams = Ngrams(batch["text"].combine_chunks(), order)
            batch_id = batch["batch"][0].as_py()
            misses = np.flatnonzero(
                _HotKeyCache(*hot_keys_bc.value).look_up(ngrams.keys)[0] == 0
            )
            fields = {
                "key": ngrams.keys[misses],
                "is_word": ngrams.is_word[misses],
                "batch": batch_id,
                "place": misses,
            }
            return pa.table(
                request_shuffler.send(
                    make_records(LOOKUP_REQUEST_DTYPE, **fields), batch_id
                )
            )

        def handle_requests(shard: pa.Table, blocks: pa.Table) -> pa.Table:
            requests, [shard_row] = (
                unpack(blocks, LOOKUP_REQUEST_DTYPE),
                shard.to_pylist(),
            )
            levels, counts = _ShardStore.of_one(shard_row).look_up(
                requests["key"], requests["is_word"]
            )
            responses = make_records(
                LOOKUP_RESPONSE_DTYPE,
                batch=requests["batch"],
                place=requests["place"],
                level=levels,
                count=counts,
            )
            return pa.table(response_shuffler.send(responses, shard_row["bucket"]))

        def score_batch(batch: pa.Table, blocks: pa.Table) -> pa.Table:
            doc_ids = batch["doc_id"].combine_chunks()
            ngrams = Ngrams(batch["text"].combine_chunks(), order)
            (levels, counts), responses = _HotKeyCache(*hot_keys_bc.value).look_up(
                ngrams.keys
            ), unpack(blocks, LOOKUP_RESPONSE_DTYPE)
            levels[responses["place"]], counts[responses["place"]] = (
                responses["level"],
                responses["count"],
            )
            return pa.table(smoothing.scores(doc_ids, ngrams, levels, counts))

        requests_by_shard = request_shuffler.deliver(
            batches.applyInArrow(build_requests, SHUFFLE_BLOCK_SCHEMA)
        ).groupBy("bucket")
        responses_df = (
            self.shards.drop("frequent")
            .groupBy("bucket")
            .cogroup(requests_by_shard)
            .applyInArrow(handle_requests, SHUFFLE_BLOCK_SCHEMA)
        )
        return batches.cogroup(
            response_shuffler.deliver(responses_df).groupBy("bucket")
        ).applyInArrow(score_batch, SCORE_SCHEMA)


# --- Job entry point ---

# Number of folds, and the fold held out from training.
N_FOLDS, HELD_OUT_FOLD = 7, 2


def language_model_scores(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability under a bigram model and an add-one baseline fit on 6 of 7 folds."""
    docs_df = spread(spark.read.parquet(f"{data}/documents.parquet"))
    is_held_out = (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = LanguageModel.fit(docs_df.filter(~is_held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    scores_df = model.score(docs_df).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    if output is None:
        return scores_df
    scores_df.write.parquet(output)
    return spark.read.parquet(output)
