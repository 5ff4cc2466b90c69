"""Encode texts into their n-best SentencePiece segmentations and decode ids back into text.

The piece lattice is searched with a forward Viterbi pass followed by a backward A* search (Nagata, 1994). Pieces never
span word boundaries, so a text's lattice is the concatenation of its word lattices, and each distinct word in a batch
is segmented once. Text without spaces is likewise split at positions that no piece spans. Scores are integers, which
makes sums and ties exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from itertools import chain, count, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, size
from sentencepiece import SentencePieceProcessor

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
from formlens.llm.tokenizing import read_model
from formlens.runtime import spread

# --- Piece lattice ---

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
SCORE_UNIT = 1e-6

# Each fallback byte of an out-of-vocabulary character scores this much below the least likely piece.
FALLBACK_PENALTY = 10.0
NO_ALTERNATIVE = 2**62

# A lattice uses roughly 200 times as much memory as its input words.
LATTICE_BYTES = 2**17

# Words longer than this are scanned for additional split points.
LONG_WORD_BYTES = 64


class Vocabulary(NamedTuple):
    """The decoded bytes and score of each piece, plus a trie of the pieces that can match input text."""

    # Decoded bytes per id, plus a trailing empty entry used for invalid ids.
    spellings: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    # Edge bitmap (bit 256 * node + byte), the child node of each edge, and the piece id of each node (-1 if none).
    trie_branches: np.ndarray
    trie_children: np.ndarray
    trie_pieces: np.ndarray

    @classmethod
    def of(cls, model: bytes) -> Vocabulary:
        """Build a vocabulary from a serialized SentencePiece model.

        Unigram scores are already log probabilities. BPE ranks are converted to log probabilities using Zipf's law.
        """
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(processor.is_byte, byte_ids)):
            raise ValueError("The model needs byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]

        spellings = [b""] * len(ids)
        transitions = {}
        terminal_nodes = []
        for byte, piece_id in enumerate(byte_ids):
            spellings[piece_id] = bytes([byte])
        for piece_id in normal_ids:
            spellings[piece_id], node = (
                processor.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(),
                0,
            )
            if b" " in spellings[piece_id].lstrip(b" "):
                raise ValueError("The model must not have pieces that span words")
            for byte in spellings[piece_id]:
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        trie_pieces = np.full(len(transitions) + 1, -1, np.int32)
        trie_pieces[terminal_nodes] = normal_ids
        edge_keys, children = map(np.array, zip(*sorted(transitions.items())))
        branches = np.zeros(4 * len(trie_pieces), np.uint64)
        np.bitwise_or.at(
            branches, edge_keys >> 6, np.uint64(1) << (edge_keys & 63).astype(np.uint64)
        )

        normal_scores = np.array(
            [processor.get_score(piece_id) for piece_id in normal_ids]
        )
        if (normal_scores == np.floor(normal_scores)).all():
            ranks = 1 + np.argsort(np.argsort(-normal_scores, kind="stable"))
            normal_scores = -np.log(ranks * math.fsum(1 / ranks))
        scores = np.full(len(ids), normal_scores.min() - FALLBACK_PENALTY)
        scores[normal_ids] = normal_scores
        scores = np.rint(scores / SCORE_UNIT).astype(np.int64)
        spellings = pa.array([*spellings, b""], pa.large_binary())
        return cls(
            spellings,
            scores,
            np.array(byte_ids, np.int32),
            branches,
            children,
            trie_pieces,
        )


def _match_pieces(
    vocabulary: Vocabulary, data: np.ndarray, word_end: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (start, length, piece) arrays for all matches, shortest first, then for the bytes of unknown characters."""
    branch_offsets = lengths_to_offsets(np.bitwise_count(vocabulary.trie_branches))
    is_char_start = np.append(data & 0xC0 != 0x80, True)
    has_piece = np.zeros(len(data), bool)
    start = char_starts = np.flatnonzero(is_char_start[:-1]).astype(np.int32)
    node, length = np.zeros(len(start), np.int32), 0
    while len(start):
        byte, length = data[start + length], length + 1
        slot = 4 * node + (byte >> 6)
        prefix_bits = vocabulary.trie_branches[slot] << (63 - (byte & 63))
        child = vocabulary.trie_children[
            branch_offsets[slot] + np.bitwise_count(prefix_bits) - 1
        ]
        node = np.where(prefix_bits >> 63, child, 0)
        piece = vocabulary.trie_pieces[node]
        matched = start[piece >= 0]
        yield matched, np.full(len(matched), length, np.int32), piece[piece >= 0]
        if length <= 4:
            is_single_char = ~np.any(
                [is_char_start[matched + offset] for offset in range(1, length)], axis=0
            )
            has_piece[matched[is_single_char]] = True
        can_extend = (node > 0) & (start + length < word_end[start])
        start, node = start[can_extend], node[can_extend]
    unknown = np.flatnonzero(
        ~np.repeat(has_piece[char_starts], np.diff(char_starts, append=len(data)))
    ).astype(np.int32)
    yield unknown, np.ones(len(unknown), np.int32), vocabulary.byte_ids[data[unknown]]


def _find_forced_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, word_ends: np.ndarray
) -> np.ndarray:
    """Return a mask over concatenated words, marking the bytes that start a piece in every segmentation."""
    is_boundary = data & 0xC0 != 0x80
    max_piece_bytes = pc.max(pc.binary_length(vocabulary.spellings)).as_py()
    for start in range(0, len(data), LATTICE_BYTES):
        stop = min(start + LATTICE_BYTES + max_piece_bytes, len(data))
        while data[start] & 0xC0 == 0x80:
            start -= 1
        positions = np.arange(start, stop)
        word_end = np.minimum(
            word_ends[word_ends.searchsorted(positions, "right")], stop
        )
        match_end = positions.copy()
        for match_start, length, _ in _match_pieces(
            vocabulary, data[start:stop], word_end - start
        ):
            match_end[match_start] = np.maximum(
                match_end[match_start], positions[match_start] + length
            )
        is_boundary[start + 1 : stop] &= (
            np.maximum.accumulate(match_end)[:-1] <= positions[1:]
        )
    return is_boundary


def word_starts(
    vocabulary: Vocabulary, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return a mask over concatenated texts, marking the bytes that start an independent lattice.

    Texts are split before spaces and at forced boundaries inside long words.
    """
    is_space = data == ord(" ")
    is_boundary = np.append(is_space & ~np.roll(is_space, 1), True)
    is_boundary[offsets] = True
    lengths = np.diff(np.flatnonzero(is_boundary))
    is_boundary = is_boundary[:-1]
    in_long_word = np.repeat(lengths > LONG_WORD_BYTES, lengths)
    is_boundary[in_long_word] = _find_forced_boundaries(
        vocabulary, data[in_long_word], lengths[lengths > LONG_WORD_BYTES].cumsum()
    )
    return is_boundary


class Lattice:
    """Segmentation lattices for distinct, valid UTF-8 words, scored by the forward Viterbi pass.

    ``best_ids`` holds the piece ids of each word's best path, delimited by ``best_offsets``. ``best_score`` is that
    path's total score, and ``margin`` is the score gap to the word's second-best segmentation.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_byte_buffer(words)
        word_index = parent_indices(np.diff(offsets)).astype(np.int32)
        start, length, piece = map(
            np.concatenate,
            zip(*_match_pieces(vocabulary, data, offsets[1:][word_index])),
        )
        # A word has a node before each of its bytes, and one after the last.
        first_nodes = offsets + np.arange(len(offsets))
        self._first_node = first_nodes[:-1]
        self._last_node = first_nodes[1:] - 1
        source = start + word_index[start]
        by_target = np.argsort(source + length, kind="stable")
        self._source = source[by_target]
        self._piece = piece[by_target]
        target = (source + length)[by_target]
        self._score = vocabulary.scores[self._piece]
        self._edges_into = lengths_to_offsets(
            np.bincount(target, minlength=first_nodes[-1])
        )

        self._forward = np.full(first_nodes[-1], -NO_ALTERNATIVE)
        self._forward[self._first_node] = 0
        depth = target - np.repeat(
            self._first_node, np.diff(self._edges_into[first_nodes])
        )
        by_depth = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        for run_start, run_stop in pairwise(run_bounds(depth[by_depth]).tolist()):
            edges = by_depth[run_start:run_stop]
            np.maximum.at(
                self._forward,
                target[edges],
                self._forward[self._source[edges]] + self._score[edges],
            )
        self.best_score = self._forward[self._last_node]
        self._trace_best(target, first_nodes)

    def _trace_best(self, target: np.ndarray, first_nodes: np.ndarray) -> None:
        loss = self._forward[target] - self._forward[self._source] - self._score
        backpointers = np.full(len(self._forward), -1)
        optimal_edges = np.flatnonzero(loss == 0)
        np.maximum.at(backpointers, target[optimal_edges], optimal_edges)
        on_path = np.zeros(len(backpointers), bool)
        nodes = self._last_node
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes], nodes = True, self._source[backpointers[nodes]]
        self.best_ids, self.best_offsets = (
            self._piece[backpointers[on_path]],
            lengths_to_offsets(on_path)[first_nodes],
        )
        # The second-best path deviates from the best path through a single sidetrack edge.
        loss[~on_path[target]] = loss[backpointers[on_path]] = NO_ALTERNATIVE
        self.margin = np.minimum.reduceat(loss, self._edges_into[self._first_node])

    def paths(self, words: list[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all segmentations of a word sequence, best first, as (score gap to the best path, ids per word).

        Partial paths are extended backwards from the end. The forward score of the current node is an exact A*
        heuristic, so only paths that are part of the next result are expanded.
        """
        if not words:
            yield 0, []
            return
        first_nodes = self._first_node[words].tolist()
        last_nodes = self._last_node[words].tolist()
        lifo_counter = count(0, -1)
        heap = [(0, next(lifo_counter), len(words) - 1, last_nodes[-1], None)]
        while heap:
            loss, _, word_index, node, tail = heapq.heappop(heap)
            if node == first_nodes[word_index] and word_index:
                word_index, node = word_index - 1, last_nodes[word_index - 1]
            if node == first_nodes[word_index]:
                ids = [[] for _ in words]
                while tail:
                    word_index, piece, tail = tail
                    ids[word_index].append(piece)
                yield loss, ids
                continue
            base_loss = loss + self._forward.item(node)
            for edge in range(
                self._edges_into.item(node), self._edges_into.item(node + 1)
            ):
                source = self._source.item(edge)
                estimate = (
                    base_loss - self._score.item(edge) - self._forward.item(source)
                )
                extended_path = (word_index, self._piece.item(edge), tail)
                heapq.heappush(
                    heap,
                    (estimate, next(lifo_counter), word_index, source, extended_path),
                )


def best_paths(vocabulary: Vocabulary, words: pa.Array) -> tuple[np.ndarray, ...]:
    """Return the concatenated best-path piece ids of all words, plus each word's piece count, score and margin."""
    lattices = (
        Lattice(vocabulary, words[chunk])
        for chunk in [slice(0), *text_chunk_slices(words, LATTICE_BYTES)]
    )
    results = [
        (lat.best_ids, np.diff(lat.best_offsets), lat.best_score, lat.margin)
        for lat in lattices
    ]
    return tuple(map(np.concatenate, zip(*results)))


# --- Document encoding and decoding ---

MODEL = "piece_bpe_32k.model"
N_BEST = 4
IDS_PER_BATCH = 2**20

SEGMENTATION_SCHEMA = "doc_id long, rank int, score double, ids array<int>"


def _iter_n_best_segmentations(
    texts: pa.Array, vocabulary: Vocabulary, n_best: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield the n-best segmentations of each text as a list of (score, ids).

    They can differ from the best segmentation only in the n - 1 words with the smallest margins, so the backward
    search is restricted to those words.
    """
    data, offsets = to_byte_buffer(texts)
    distinct, codes, word_offsets = dictionary_encode_segments(
        data, offsets, word_starts(vocabulary, data, offsets)
    )
    best_ids, n_ids, scores, margins = best_paths(vocabulary, distinct)
    words_by_text = np.split(codes, word_offsets[1:-1])
    id_offsets = lengths_to_offsets(n_ids)

    candidates = (
        np.sort(np.argsort(margins[words], kind="stable")[: n_best - 1])
        for words in words_by_text
    )
    ambiguous_positions = [
        pos[margins[words[pos]] < NO_ALTERNATIVE]
        for words, pos in zip(words_by_text, candidates)
    ]
    ambiguous_words = np.unique(
        np.concatenate(
            [words[pos] for words, pos in zip(words_by_text, ambiguous_positions)]
        )
    )
    lattice = Lattice(vocabulary, distinct.take(ambiguous_words))
    for words, pos in zip(words_by_text, ambiguous_positions):
        best, starts = best_ids[
            concat_ranges(id_offsets[words], n_ids[words])
        ], lengths_to_offsets(n_ids[words])
        fixed_spans = [
            best[start:stop]
            for start, stop in zip([0, *starts[pos + 1]], [*starts[pos], len(best)])
        ]
        paths, score = (
            lattice.paths(np.searchsorted(ambiguous_words, words[pos]).tolist()),
            scores[words].sum(),
        )
        yield [
            (
                score - loss,
                np.concatenate(
                    [*chain(*zip(fixed_spans, path_ids)), fixed_spans[-1]],
                    dtype=np.int32,
                ),
            )
            for loss, path_ids in islice(paths, n_best)
        ]


def _decode_ids(id_lists: pa.Array, spellings: pa.Array) -> pa.Array:
    """Decode lists of ids into bytes and strip the leading space. The last entry of ``spellings`` must be empty."""
    lengths = np.asarray(id_lists.value_lengths().fill_null(0))
    texts = []
    for start, stop in chunk_bounds(lengths, IDS_PER_BATCH):
        piece_ids = np.asarray(id_lists[start:stop].flatten().fill_null(-1)).view(
            np.uint32
        )
        data, offsets = to_byte_buffer(
            spellings.take(np.minimum(piece_ids, len(spellings) - 1))
        )
        decoded = binary_array(data, offsets[lengths_to_offsets(lengths[start:stop])])
        texts.append(
            pc.if_else(
                pc.starts_with(decoded, " "),
                pc.binary_replace_slice(decoded, 0, 1, ""),
                decoded,
            )
        )
    return pa.concat_arrays(texts)


def _segment_batch(
    batch: pa.RecordBatch, vocabulary: Vocabulary, n_best: int, verify: bool
) -> Iterator[pa.RecordBatch]:
    texts = batch["text"].cast(pa.binary())
    prefixed_texts = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    segmentations = enumerate(
        _iter_n_best_segmentations(prefixed_texts, vocabulary, n_best)
    )
    for chunk in text_chunk_slices(texts, 1 + IDS_PER_BATCH // n_best):
        results = islice(segmentations, chunk.stop - chunk.start)
        rows, ranks, scores, ids = zip(
            *(
                (row, rank, *seg)
                for row, segs in results
                for rank, seg in enumerate(segs, 1)
            )
        )
        columns = {
            "doc_id": batch["doc_id"].take(list(rows)),
            "rank": np.array(ranks, np.int32),
            "score": np.array(scores) * SCORE_UNIT,
            "ids": list_array(
                np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))
            ),
        }
        if verify:
            columns["round_trip"] = pc.equal(
                _decode_ids(columns["ids"], vocabulary.spellings),
                texts.take(list(rows)),
            )
        yield pa.record_batch(columns)


class PieceCodec:
    """Encoder and decoder for a SentencePiece model with byte fallback, broadcast once and reused across calls.

    The standard leading space is the only normalisation applied, so texts round-trip exactly.
    """

    def __init__(self, spark: SparkSession, model: str = MODEL):
        self._vocabulary = spark.sparkContext.broadcast(
            tuple(Vocabulary.of(read_model(model)))
        )

    def encode(
        self, docs: DataFrame, n_best: int = N_BEST, verify: bool = False
    ) -> DataFrame:
        """Return up to ``n_best`` of the most likely segmentations for each row of ``docs`` (doc_id, text).

        The output columns are doc_id, rank (1-based), score (natural log probability) and ids. No shuffle is needed.
        Tie-breaking is deterministic and depends only on the text. With ``verify``, each segmentation is decoded and
        a ``round_trip`` column reports whether the result matches the input.

        A null or empty text yields one segmentation with no ids. Duplicate rows and rows with a null id are encoded
        normally, long texts are not truncated, and empty input gives empty output. Only a span of continuously
        overlapping pieces, such as one repeated letter, cannot be split and needs a single lattice 200 times its size.
        """
        if n_best < 1:
            raise ValueError("n_best must be at least 1")
        vocabulary = self._vocabulary

        def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                yield from _segment_batch(
                    batch, Vocabulary(*vocabulary.value), n_best, verify
                )

        texts = docs.select(
            col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
        )
        texts = texts.withColumn("text", make_valid_utf8("text"))
        return texts.mapInArrow(
            segment,
            (
                f"{SEGMENTATION_SCHEMA}, round_trip boolean"
                if verify
                else SEGMENTATION_SCHEMA
            ),
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of id arrays into text.

        Null, control and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 bytes
        are replaced with U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_udf(id_lists: pa.Array) -> pa.Array:
            return _decode_ids(id_lists, Vocabulary(*vocabulary.value).spellings)

        ids = col(ids) if isinstance(ids, str) else ids
        return make_valid_utf8(decode_udf(ids.try_cast("array<int>")).cast("string"))


# --- Job entry point ---


def piece_segmentations(
    spark: SparkSession, data: str, output: str | None = None
) -> DataFrame:
    """Compute the four best segmentations of each document and check that each decodes back to the original text."""
    docs = spread(spark.read.parquet(f"{data}/documents.parquet"))
    segmentations = (
        PieceCodec(spark).encode(docs, verify=True).withColumn("n_pieces", size("ids"))
    )
    if output is None:
        return segmentations
    segmentations.write.parquet(output)
    return spark.read.parquet(output)
