"""Byte-level BPE using speculative encoding and verification.

A token sequence is the BPE encoding of its bytes if and only if each token encodes to itself and each adjacent pair
encodes to that same pair (Berglund and van der Merwe, 2023). A cheap candidate encoding can therefore be verified:
greedy longest match proposes the tokens of each distinct word, all adjacent pairs are checked in bulk, and only the
words that fail fall back to pairwise merging. Every step is vectorised.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sha2,
    size,
)
from tokenizers.pre_tokenizers import ByteLevel

from formlens.llm.arrays import (
    binary_array,
    dictionary_encode_segments,
    list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_byte_buffer,
    run_bounds,
    rebatch_by_bytes,
    chunk_bounds,
    text_chunk_slices,
)
from formlens.llm.tokenizing import BYTE_SYMBOLS, read_model

TOKENIZER = "byte_bpe_50k.json"

TEXT_BATCH_BYTES = 2 * 2**20
WORD_BATCH_BYTES = 2**18

# Longer words are encoded in pieces of this size. Piece boundaries are verified like any other token boundary.
PIECE_BYTES = 64

NO_TOKEN = -1
NO_MERGE_RANK = np.iinfo(np.int32).max


# --- Pre-tokenization ---

UNKNOWN, LETTER, NUMBER, SPACE, OTHER = range(5)
CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", SPACE: "\t", OTHER: "!"}

# Suffixes that byte-level tokenizers split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class ByteLevelPreTokenizer:
    """Splits text into words: contractions, runs of one character class with an optional leading space, and whitespace.

    Character classes depend on the Unicode version, so each new code point is classified by ``tokenizers`` and cached.
    """

    def __init__(self, added: Sequence[bytes]) -> None:
        self._classes = np.full(sys.maxunicode + 1, UNKNOWN, np.uint8)
        self._added = added and re.compile(
            b"|".join(map(re.escape, sorted(added, key=len, reverse=True)))
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(
            code_points[self._classes[code_points] == UNKNOWN]
        ).tolist():
            matches = (
                kind
                for kind, example in CLASS_EXAMPLES.items()
                if len(split(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches)
        return self._classes[code_points]

    def _added_spans(self, text: bytes, offsets: np.ndarray) -> np.ndarray:
        bounds = offsets.tolist() if self._added and self._added.search(text) else []
        spans = (
            match.span()
            for ends in zip(bounds, bounds[1:])
            for match in self._added.finditer(text, *ends)
        )
        return np.fromiter(spans, np.dtype((np.int64, 2)))

    def word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a word in concatenated texts. An added token counts as one word."""
        text = data.tobytes()
        spans = self._added_spans(text, offsets)
        is_first_byte = (data & 0xC0) != 0x80
        is_split = np.zeros(len(data) + 1, bool)
        is_split[offsets], is_split[spans.ravel()] = True, True

        code_points = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        classes = self._classes_of(code_points)
        is_boundary = is_split[:-1][is_first_byte]
        is_start = np.append(is_boundary, True)
        is_start[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        is_start[:-2] |= (
            (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:]
        )
        apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + offset] == ord(letter))
                    & ~is_boundary[matches + offset]
                ]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True

        is_split[:-1][is_first_byte] = is_start[:-1]
        is_split[concat_ranges(spans[:, 0] + 1, spans[:, 1] - spans[:, 0] - 1)] = False
        return is_split[:-1]


# --- BPE model ---


class _PairTable:
    """Vectorised lookup table from pairs of integers below 2 ** 31 to integers."""

    def __init__(self, entries: np.ndarray, missing: int) -> None:
        self._keys = pd.Index(entries[:, 0].astype(np.int64) << 32 | entries[:, 1])
        self._values = np.append(entries[:, 2], missing).astype(np.int32)

    def __call__(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self._values[
            self._keys.get_indexer(first.astype(np.int64) << 32 | second)
        ]


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only byte-level BPE with the usual pattern and no normalisation is supported"
        )


def compile_model(config: dict) -> dict:
    """Convert a parsed ``tokenizers`` JSON file into ``BytePairModel`` arguments, as plain arrays and lists."""
    _validate_byte_level_bpe(config)
    vocab = config["model"]["vocab"]
    symbol_to_byte = dict(zip(BYTE_SYMBOLS, range(256)))
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    ]
    added = {token["content"].encode(): token["id"] for token in config["added_tokens"]}
    id_to_bytes = {token_id: text for text, token_id in added.items()}
    regular = {
        i: token.translate(symbol_to_byte).encode("latin-1")
        for token, i in vocab.items()
        if i not in id_to_bytes
    }
    id_to_bytes |= regular

    nodes = {b"": 0}
    for text in regular.values():
        for length in range(1, len(text) + 1):
            nodes.setdefault(text[:length], len(nodes))
    bytes_to_id = {text: token_id for token_id, text in regular.items()}
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
    return {
        "spellings": [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        "added": added,
        "merges": np.array(merges, np.int32).reshape(-1, 3),
        "edges": np.array(
            [
                (nodes[text[:-1]], text[-1], node)
                for text, node in nodes.items()
                if text
            ],
            np.int32,
        ),
        "node_tokens": np.array(
            [bytes_to_id.get(text, NO_TOKEN) for text in nodes], np.int32
        ),
    }


class BytePairModel:
    """Encodes and decodes batches of texts.

    ``merges`` holds (left, right, result) rows in rank order. ``edges`` (node, byte, next node) and ``node_tokens``
    define the vocabulary trie. The encoding steps write each token id into ``out`` at the offset of its first byte.
    """

    def __init__(
        self,
        spellings: list[bytes],
        added: dict[bytes, int],
        merges: np.ndarray,
        edges: np.ndarray,
        node_tokens: np.ndarray,
    ) -> None:
        self.n_ids = len(spellings)
        self._spellings = pa.array([*spellings, b""], pa.large_binary())
        self._added = pa.array(list(added), pa.binary())
        self._added_ids = np.array(list(added.values()), np.int32)
        self._splitter = ByteLevelPreTokenizer(list(added))
        self._next_node = _PairTable(edges, NO_TOKEN)
        self._node_tokens = node_tokens
        self._byte_tokens = np.append(node_tokens, NO_TOKEN)[
            self._next_node(np.zeros(256, int), np.arange(256))
        ]

        (left, right, self._results), ranks = merges.T, np.arange(len(merges))
        self._born, self._left, self._right = np.full((3, len(spellings)), -1, np.int32)
        (
            self._born[self._results],
            self._left[self._results],
            self._right[self._results],
        ) = (ranks, left, right)
        is_in_order = (self._born[self._results] == ranks) & (
            np.maximum(self._born[left], self._born[right]) < ranks
        )
        if not is_in_order.all() or NO_TOKEN in self._byte_tokens:
            raise ValueError(
                "Each byte must be a token, and each merge must make a new token of earlier ones"
            )
        self._rank = _PairTable(np.column_stack([left, right, ranks]), NO_MERGE_RANK)

        self._is_own_encoding = np.isin(np.arange(len(spellings)), self._byte_tokens)
        is_pending = self.stay_apart(left, right, ranks)
        while (
            is_reachable := is_pending
            & self._is_own_encoding[left]
            & self._is_own_encoding[right]
        ).any():
            self._is_own_encoding[self._results[is_reachable]], is_pending = (
                True,
                is_pending & ~is_reachable,
            )

    def stay_apart(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge ranked below ``rank_limit``.

        Undoing the merges at the boundary in reverse order yields every pair that was adjacent there, and the rank at
        which it stopped being adjacent. Merges of equal rank apply from left to right.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            is_valid[pair_idx] = self._rank(left, right) >= rank_limit
            left_rank = self._born[left]
            right_rank = self._born[right]
            is_left_later = left_rank > right_rank
            is_active = is_valid[pair_idx] & (np.maximum(left_rank, right_rank) >= 0)
            rank_limit = np.where(is_left_later, left_rank, right_rank + 1)[is_active]
            left = np.where(is_left_later, self._right[left], left)[is_active]
            right = np.where(is_left_later, right, self._left[right])[is_active]
            pair_idx = pair_idx[is_active]
        return is_valid

    def propose(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, out: np.ndarray
    ) -> None:
        """Run greedy longest match: traverse the trie for all pieces in lockstep, restarting after each match."""
        while len(starts):
            piece = np.arange(len(starts))
            node = np.zeros_like(starts)
            pos = starts
            ends = starts.copy()
            while len(piece):
                node = self._next_node(node, data[pos])
                piece, node, pos = piece[node >= 0], node[node >= 0], pos[node >= 0] + 1
                token = self._node_tokens[node]
                out[starts[piece[token >= 0]]], ends[piece[token >= 0]] = (
                    token[token >= 0],
                    pos[token >= 0],
                )
                has_more = pos < stops[piece]
                piece = piece[has_more]
                node = node[has_more]
                pos = pos[has_more]
            starts = ends[ends < stops]
            stops = stops[ends < stops]

    def merge(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, out: np.ndarray
    ) -> None:
        """Run exact BPE: each round applies every piece's lowest-ranked merge at all its matches, left to right."""
        pos = concat_ranges(starts, stops - starts)
        piece = parent_indices(stops - starts)
        token, out[pos] = self._byte_tokens[data[pos]], NO_TOKEN
        rank = np.empty(len(token), np.int32)
        changed = np.arange(len(token))
        while len(token):
            next_idx = np.minimum(changed + 1, len(token) - 1)
            is_pair = (piece[next_idx] == piece[changed]) & (next_idx > changed)
            rank[changed] = np.where(
                is_pair, self._rank(token[changed], token[next_idx]), NO_MERGE_RANK
            )
            bounds = run_bounds(piece)
            min_rank = np.repeat(
                np.minimum.reduceat(rank, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_rank != NO_MERGE_RANK
            out[pos[~is_active]] = token[~is_active]

            # Pairs overlap within a run of identical tokens, so only every other pair is merged.
            matches = np.flatnonzero((rank == min_rank) & is_active)
            merged = matches[
                concat_ranges(0, np.diff(run_bounds(matches - np.arange(len(matches)))))
                % 2
                == 0
            ]
            token[merged], is_active[merged + 1] = self._results[rank[merged]], False
            is_changed = np.zeros(len(token), bool)
            is_changed[merged], is_changed[merged - 1] = True, True
            active_idx = np.flatnonzero(is_active)
            token = token[active_idx]
            pos = pos[active_idx]
            piece = piece[active_idx]
            rank = rank[active_idx]
            changed = np.flatnonzero(is_changed[active_idx])

    def _are_wrong(
        self, positions: np.ndarray, is_word_start: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Flag tokens that are invalid on their own or after the previous token. ``positions`` must cover whole words."""
        tokens = out[positions]
        inner_idx = np.flatnonzero(~is_word_start[positions])
        is_invalid = ~self._is_own_encoding[tokens]
        for batch in np.array_split(inner_idx, 1 + len(inner_idx) // WORD_BATCH_BYTES):
            is_invalid[batch] |= ~self.stay_apart(tokens[batch - 1], tokens[batch])
        return is_invalid

    def _merge_in_portions(
        self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray, out: np.ndarray
    ) -> None:
        for first, last in chunk_bounds(stops - starts, WORD_BATCH_BYTES):
            self.merge(data, starts[first:last], stops[first:last], out)

    def _mend_seams(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        out: np.ndarray,
    ) -> None:
        """Re-merge the tokens around invalid boundaries in long words, doubling the radius until all are valid."""
        is_long = np.repeat(np.diff(offsets) > PIECE_BYTES, np.diff(offsets))
        radius = 2
        while True:
            positions = np.flatnonzero(is_long & (out != NO_TOKEN))
            invalid_idx = np.flatnonzero(self._are_wrong(positions, is_word_start, out))
            if not len(invalid_idx):
                return
            word_idx = offsets.searchsorted(positions[invalid_idx], "right")
            starts = np.maximum(
                positions[np.maximum(invalid_idx - radius, 0)], offsets[word_idx - 1]
            )
            stops = np.minimum(
                np.append(positions, len(data)).take(invalid_idx + radius, mode="clip"),
                offsets[word_idx],
            )
            is_disjoint = starts[1:] >= stops[:-1]
            self._merge_in_portions(
                data,
                starts[np.append(True, is_disjoint)],
                stops[np.append(is_disjoint, True)],
                out,
            )
            radius *= 2

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value of packed 32-bit integers."""
        data, offsets = to_byte_buffer(words)
        out = np.full(len(data), NO_TOKEN, np.int32)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        added_idx = np.asarray(pc.index_in(words, self._added).fill_null(-1))
        n_pieces = np.where(added_idx < 0, -(-np.diff(offsets) // PIECE_BYTES), 0)
        word_idx = parent_indices(n_pieces)
        starts = offsets[word_idx] + PIECE_BYTES * concat_ranges(0, n_pieces)
        stops = np.minimum(starts + PIECE_BYTES, offsets[word_idx + 1])

        for first, last in chunk_bounds(stops - starts, WORD_BATCH_BYTES):
            self.propose(data, starts[first:last], stops[first:last], out)
        positions = np.flatnonzero(out != NO_TOKEN)
        failed = np.unique(
            stops.searchsorted(
                positions[self._are_wrong(positions, is_word_start, out)], "right"
            )
        )
        self._merge_in_portions(data, starts[failed], stops[failed], out)
        self._mend_seams(data, offsets, is_word_start, out)

        out[offsets[:-1][added_idx >= 0]] = self._added_ids[added_idx[added_idx >= 0]]
        positions = np.flatnonzero(out != NO_TOKEN)
        return binary_array(out[positions], positions.searchsorted(offsets))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null, valid UTF-8 texts as token ids. Each distinct word is encoded once."""
        data, offsets = to_byte_buffer(texts)
        words, word_idx, word_offsets = dictionary_encode_segments(
            data, offsets, self._splitter.word_starts(data, offsets)
        )
        ids, id_offsets = to_byte_buffer(self.encode_words(words).take(word_idx))
        return list_array(ids.view(np.int32), id_offsets[word_offsets] // 4)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids = np.asarray(id_lists.flatten().fill_null(-1))
        unknown_id = self.n_ids
        data, offsets = to_byte_buffer(
            self._spellings.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        texts = binary_array(
            data,
            offsets[
                lengths_to_offsets(np.asarray(id_lists.value_lengths().fill_null(0)))
            ],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )


# --- Spark API ---


def _valid_text(text: Column | str) -> Column:
    return make_valid_utf8(coalesce(text, lit("")))


class BytePairCodec:
    """Byte-level BPE codec that loads a ``tokenizers`` file and matches that library's output.

    Special tokens are never inserted, but those present in a text are recognised and preserved when decoding. There
    is no truncation, padding or shuffle. Null texts and null id lists are treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Texts and words may have any length.
    """

    def __init__(self, spark: SparkSession, tokenizer: str = TOKENIZER) -> None:
        tables = compile_model(json.loads(read_model(tokenizer)))
        self.n_ids = BytePairModel(**tables).n_ids
        self._tables = spark.sparkContext.broadcast(tables)

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as arrays of token ids."""
        tables = self._tables

        @arrow_udf("array<int>")
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = BytePairModel(**tables.value)
            for texts in batches:
                yield from (
                    model.encode(texts[chunk])
                    for chunk in text_chunk_slices(texts, TEXT_BATCH_BYTES)
                )

        return encode_batches(_valid_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id arrays to text."""
        tables = self._tables

        @arrow_udf("string")
        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(BytePairModel(**tables.value).decode, batches)

        return decode_batches(ids)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode ``docs`` (doc_id, text) in one pass, returning doc_id, ``ids`` and the ``decoded`` text.

        All rows are kept, even with null or duplicate ids. Other columns are ignored. Empty input returns no rows.
        """
        tables = self._tables

        def round_trip_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = BytePairModel(**tables.value)
            for batch in rebatch_by_bytes(batches, TEXT_BATCH_BYTES):
                ids = model.encode(batch["text"])
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "ids": ids,
                        "decoded": model.decode(ids),
                    }
                )

        texts = docs.select(
            col("doc_id").cast("long"), _valid_text("text").alias("text")
        )
        return texts.mapInArrow(
            round_trip_batches, "doc_id long, ids array<int>, decoded string"
        )


# --- Job entry point ---


def byte_pair_digests(
    spark: SparkSession, data: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return its token count and hashes of the ids and text."""
    tokenized = BytePairCodec(spark, tokenizer).round_trip(
        spark.read.parquet(f"{data}/documents.parquet")
    )
    return tokenized.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
