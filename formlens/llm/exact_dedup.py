"""Exact document deduplication: a cuckoo index finds candidate duplicates, which are then verified by content.

The index stores SHA-256 digests, distributed across the cluster as one cuckoo filter (Fan et al., 2014) per shard.
Each filter stores full keys alongside their fingerprints, so lookups are exact and it can be rebuilt at a larger size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    length,
    lit,
    lower,
    min_by,
    pmod,
    replace,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from formlens.llm.arrays import binary_array, mix_hash, to_byte_buffer
from formlens.llm.tables import bucket_count, join_by_id, deduplicate_by_key
from formlens.operators.joins import join_lookup
from formlens.runtime import checkpoint

# --- Per-shard cuckoo filter ---

SLOTS_PER_BUCKET = 4
MAX_KICKS = 200
KEY_WORDS = 4
EMPTY = 0


class CuckooFilter:
    """A set of 256-bit digests, represented as rows of four 64-bit words.

    A key's 16-bit fingerprint is stored in one of two buckets, each derivable from the other and the fingerprint
    alone. The full key is read and compared only in slots with a matching fingerprint.
    """

    def __init__(self, n_buckets: int = 16):
        self._allocate(n_buckets)

    def _allocate(self, n_buckets: int) -> None:
        if n_buckets < 1 or n_buckets & (n_buckets - 1):
            raise ValueError("n_buckets must be a power of two")
        self.fingerprints = np.zeros((n_buckets, SLOTS_PER_BUCKET), "<u2")
        self.keys = np.zeros((n_buckets, SLOTS_PER_BUCKET, KEY_WORDS), "<u8")

    @classmethod
    def from_bytes(cls, fingerprints: bytes, keys: bytes) -> CuckooFilter:
        restored = cls(len(fingerprints) // (2 * SLOTS_PER_BUCKET))
        restored.fingerprints.ravel()[:] = np.frombuffer(fingerprints, "<u2")
        restored.keys.ravel()[:] = np.frombuffer(keys, "<u8")
        return restored

    def live_keys(self) -> np.ndarray:
        return self.keys[self.fingerprints != EMPTY]

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (keys[:, 1] % 0xFFFF + 1).astype(np.uint16)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (keys[:, 0] % len(self.fingerprints)).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix_hash(fingerprints) % len(self.fingerprints)).astype(
            np.int64
        )

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, buckets and slots of the keys that are present."""
        fingerprints = self._fingerprint(keys)
        primary_buckets = self._home(keys)
        buckets = np.stack(
            [primary_buckets, self._other(primary_buckets, fingerprints)], axis=1
        )
        key_idx, bucket_choice, slot = np.nonzero(
            self.fingerprints[buckets] == fingerprints[:, None, None]
        )
        bucket = buckets[key_idx, bucket_choice]
        is_match = (self.keys[bucket, slot] == keys[key_idx]).all(axis=1)
        return key_idx[is_match], bucket[is_match], slot[is_match]

    def contains(self, keys: np.ndarray) -> np.ndarray:
        is_present = np.zeros(len(keys), bool)
        is_present[self._locate(keys)[0]] = True
        return is_present

    def delete(self, keys: np.ndarray) -> np.ndarray:
        """Delete keys and return a mask of those that were present. Deleting a missing key never affects another."""
        was_present = np.zeros(len(keys), bool)
        key_idx, bucket, slot = self._locate(keys)
        (
            was_present[key_idx],
            self.fingerprints[bucket, slot],
            self.keys[bucket, slot],
        ) = (True, EMPTY, 0)
        return was_present

    def insert(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys as if sequentially and return a mask of those that were already present."""
        was_present = np.ones(len(keys), bool)
        pending = np.arange(len(keys))
        while len(pending := pending[~self.contains(keys[pending])]):
            # Duplicates share a primary bucket, so inserting one key per bucket lets its duplicates register as hits.
            _, selected = np.unique(self._home(keys[pending]), return_index=True)
            self._store(keys[pending[selected]])
            was_present[pending[selected]] = False
            pending = np.delete(pending, selected)
        return was_present

    def _store(self, keys: np.ndarray) -> None:
        """Store new keys. On overflow, double the table and rehash all keys."""
        while len(overflow_keys := self._kick_in(keys)):
            keys = np.concatenate([self.live_keys(), overflow_keys])
            self._allocate(2 * len(self.fingerprints))

    def _kick_in(self, keys: np.ndarray) -> np.ndarray:
        """Insert keys, evicting existing ones to their alternate bucket. Return the keys left without a slot."""
        keys, buckets, rng = keys.copy(), self._home(keys), np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(keys):
                break
            bucket, key_idx = np.unique(buckets, return_index=True)
            is_free = self.fingerprints[bucket] == EMPTY
            has_free_slot = is_free.any(axis=1)
            slot = np.where(
                has_free_slot,
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(key_idx)),
            )
            evicted = self.keys[bucket, slot]
            buckets[key_idx] = self._other(bucket, self.fingerprints[bucket, slot])
            self.fingerprints[bucket, slot], self.keys[bucket, slot] = (
                self._fingerprint(keys[key_idx]),
                keys[key_idx],
            )
            keys[key_idx] = evicted
            keys = np.delete(keys, key_idx[has_free_slot], axis=0)
            buckets = np.delete(buckets, key_idx[has_free_slot])
        return keys


# --- Sharded digest index ---

DIGESTS_PER_SHARD = 100_000
SHARD_SCHEMA = (
    "shard int, n_live long, fingerprints binary, keys binary, hits array<binary>"
)

FilterOperation = Callable[[CuckooFilter, np.ndarray], np.ndarray]


def _keys(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return to_byte_buffer(digests)[0].view("<u8").reshape(len(digests), KEY_WORDS)


def _keys_to_digests(keys: np.ndarray) -> pa.Array:
    return binary_array(keys.ravel(), np.arange(len(keys) + 1) * KEY_WORDS)


def _limit_duplicate_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop redundant digests within a partition before the shuffle. Two occurrences are enough to register a hit."""
    seen_once = CuckooFilter()
    seen_twice = CuckooFilter()
    n_read = 0
    for batch in batches:
        keys = _keys(batch["digest"])
        is_redundant = seen_once.insert(keys)
        is_redundant[is_redundant] = seen_twice.insert(keys[is_redundant])
        yield batch.filter(~is_redundant)
        if (n_read := n_read + len(keys)) > DIGESTS_PER_SHARD:
            seen_once = CuckooFilter()
            seen_twice = CuckooFilter()
            n_read = 0


@dataclass(frozen=True)
class DigestIndex:
    """Immutable sharded digest index. Operations take a DataFrame with a binary ``digest`` column and ignore nulls.

    Each operation returns its hits: the distinct digests that were already present.
    """

    shards: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_expected: int) -> DigestIndex:
        """Create an empty index. ``n_expected`` determines the shard count; filters start small and grow on overflow."""
        n_shards = bucket_count(spark, n_expected, DIGESTS_PER_SHARD)
        empty_filter = CuckooFilter(1)
        state = {
            "n_live": lit(0).cast("long"),
            "fingerprints": lit(empty_filter.fingerprints.tobytes()),
        }
        shards = spark.range(n_shards).select(col("id").cast("int").alias("shard"))
        return cls(
            shards.withColumns({**state, "keys": lit(empty_filter.keys.tobytes())}),
            n_shards,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DigestIndex:
        shards = spark.read.parquet(path)
        return cls(shards, shards.count())

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.shards.write.parquet(path)

    def count(self) -> int:
        return self.shards.agg(F.sum("n_live")).first()[0]

    def insert(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Return a new index with these digests added, and the hits. A digest repeated in the input is also a hit."""
        return self._change(digests, CuckooFilter.insert)

    def delete(self, digests: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Return a new index without these digests, and the hits. Their texts are then treated as unseen."""
        return self._change(digests, CuckooFilter.delete)

    def look_up(self, digests: DataFrame) -> DataFrame:
        return self._hits(self._apply(digests, CuckooFilter.contains))

    @staticmethod
    def _hits(shards: DataFrame) -> DataFrame:
        return shards.select(explode("hits").alias("digest"))

    def _change(
        self, digests: DataFrame, operation: FilterOperation
    ) -> tuple[DigestIndex, DataFrame]:
        shards = checkpoint(self._apply(digests, operation))
        return DigestIndex(shards.drop("hits"), self.n_shards), self._hits(shards)

    def _apply(self, digests: DataFrame, operation: FilterOperation) -> DataFrame:
        def apply_to_shard(state: pa.Table, requests: pa.Table) -> pa.Table:
            shard = CuckooFilter.from_bytes(
                state["fingerprints"][0].as_py(), state["keys"][0].as_py()
            )
            keys = _keys(requests["digest"])
            hits = _keys_to_digests(np.unique(keys[operation(shard, keys)], axis=0))
            return pa.table(
                {
                    "shard": state["shard"],
                    "n_live": [np.count_nonzero(shard.fingerprints)],
                    "fingerprints": [shard.fingerprints.tobytes()],
                    "keys": [shard.keys.tobytes()],
                    "hits": pa.ListArray.from_arrays([0, len(hits)], hits),
                }
            )

        requests = (
            digests.select("digest")
            .dropna()
            .mapInArrow(_limit_duplicate_digests, "digest binary")
        )
        requests = requests.withColumn(
            "shard", pmod(F.hash("digest"), lit(self.n_shards))
        )
        return (
            self.shards.groupBy("shard")
            .cogroup(requests.groupBy("shard"))
            .applyInArrow(apply_to_shard, SHARD_SCHEMA)
        )


# --- Duplicate grouping ---

WHITE_SPACE = "\t\n\v\f\r "
DIGEST_ROW_BYTES = 64

# Duplicates of a text are salted into buckets of about this many rows for comparison.
COPIES_PER_BUCKET = 64


def without_white_space(text: Column) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITE_SPACE, text)


def content_digest(content: Column | str) -> Column:
    """Return the ``DigestIndex`` key of a normalised text."""
    return unhex(sha2(content, 256))


def _verify_duplicate_groups(candidates: DataFrame, n_digests: int) -> DataFrame:
    """Group ``candidates`` (doc_id, n_chars, digest, content) by content and return (doc_id, keep_id, group_size).

    Groups are partially aggregated within each task, then joined back to their members on a salted key to avoid skew.
    """
    bucket_counts = candidates.groupBy("digest").agg(
        ceil(F.count("*") / COPIES_PER_BUCKET).alias("n_buckets")
    )
    members = join_lookup(
        candidates, bucket_counts, "digest", n_digests * DIGEST_ROW_BYTES, ["doc_id"]
    )
    groups = members.groupBy("digest", "n_buckets", "content").agg(
        min_by("doc_id", struct(-col("n_chars"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    groups = groups.withColumn(
        "bucket", explode(sequence(lit(0), col("n_buckets") - 1))
    )
    members = members.withColumn("bucket", pmod(xxhash64("doc_id"), "n_buckets"))
    return members.join(groups.hint("merge"), ["digest", "bucket", "content"]).select(
        "doc_id", "keep_id", "group_size"
    )


def find_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = without_white_space
) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose texts are equal after ``normalise``.

    All digests are inserted into a cuckoo index. A document whose digest has no hit is unique and skips text
    comparison. Each group keeps the document with the most code points, breaking ties by smallest id.

    Returns one row per document: doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text, in hex).

    Null texts are treated as empty, and empty texts are duplicates of each other. Rows with a null id are dropped,
    and for duplicate ids the greatest text is used. Empty input returns no rows. Texts are always compared in full.
    """
    texts = deduplicate_by_key(
        docs.select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
    )
    digests = checkpoint(
        texts.select("doc_id", content_digest(normalise(col("text"))).alias("digest"))
    )

    _, hits = DigestIndex.empty(docs.sparkSession, digests.count()).insert(digests)
    n_hits = hits.count()
    flagged = join_lookup(
        digests,
        hits.withColumn("is_hit", lit(True)),
        "digest",
        n_hits * DIGEST_ROW_BYTES,
        ["doc_id"],
    )
    candidates = join_by_id(texts, flagged.filter(col("is_hit")).select("doc_id"))
    candidates = candidates.select(
        "doc_id",
        length("text").alias("n_chars"),
        normalise(col("text")).alias("content"),
    )
    groups = _verify_duplicate_groups(
        checkpoint(candidates.withColumn("digest", content_digest("content"))), n_hits
    )

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(groups, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


# --- Job entry point ---


def exact_duplicates(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and the id of the document to keep."""
    docs = spark.read.parquet(f"{data}/documents.parquet")
    groups = find_exact_duplicates(docs)
    if output is None:
        return groups
    groups.write.parquet(output)
    return spark.read.parquet(output)
