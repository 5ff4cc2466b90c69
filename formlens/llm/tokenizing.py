"""Encode texts into token ids using a ``tokenizers`` file, with a cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
import re
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from formlens.llm.arrays import (
    dictionary_encode_segments,
    concat_ranges,
    to_byte_buffer,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_MODEL_BYTES = 64 * 2**20
MAX_CACHE_BYTES = 16 * 2**20

TOKEN_ID_DTYPE = np.dtype("<u4")
EMPTY_BINARY_ARRAY = pa.array([], pa.binary())

# Character classes decidable from a single UTF-8 byte. The four excluded lead bytes can start non-ASCII whitespace.
BYTE_VALUES = np.arange(256)
IS_SPACE = np.isin(BYTE_VALUES, list(b"\t\n\v\f\r "))
IS_NON_SPACE_START = (BYTE_VALUES > 0x20) & ~np.isin(
    BYTE_VALUES, [0xC2, 0xE1, 0xE2, 0xE3]
)
IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in BYTE_VALUES])
IS_PUNCTUATION = (BYTE_VALUES > 0x20) & (BYTE_VALUES < 0x7F) & ~IS_ALPHANUMERIC

# Latin and Cyrillic letters with an optional leading space.
PLAIN_WORD = re.compile(
    r" ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F\u0400-\u0481]*"
)

# Byte-level models map non-printable bytes to code points starting at U+0100.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_SYMBOLS = [
    256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_model(path: str) -> bytes:
    """Read a tokenizer file, rejecting any too large to broadcast. Bare file names resolve against $TOKENIZER_DIR."""
    file = (
        Path(path)
        if os.path.dirname(path)
        else Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, "")) / path
    )
    if file.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{file} is too large for a tokenizer")
    return file.read_bytes()


def _uses_byte_level_pre_tokenizer(tokenizer: Tokenizer) -> bool:
    """Return whether the only preprocessing is the standard byte-level split, whose boundaries ``Encoder`` assumes."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    expected_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    return (
        expected_config.items()
        <= json.loads(tokenizer.pre_tokenizer.__getstate__()).items()
    )


class Encoder:
    """Caching encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Ids are returned as little-endian 32-bit integers.
    """

    def __init__(self, model: bytes):
        self._tokenizer = Tokenizer.from_buffer(model)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._can_cut = _uses_byte_level_pre_tokenizer(self._tokenizer) and not any(
            map(PLAIN_WORD.fullmatch, self._added)
        )
        self._cells = self._ids = EMPTY_BINARY_ARRAY

    def _encode_cell(self, segment: bytes) -> bytes:
        """Encode one text segment. Plain words skip pre-tokenization where possible, which is three times as fast."""
        text = segment.decode(errors="replace")
        if self._can_cut and PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._model.tokenize(
                    segment.decode("latin-1").translate(BYTE_SYMBOLS)
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _ids_of(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, encoding only the cache misses."""
        if self._cells.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._cells = self._ids = EMPTY_BINARY_ARRAY
        input_indices = np.asarray(pc.index_in(self._cells, segments).fill_null(-1))
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._cells) + np.arange(len(misses))
        encoded = pa.array(
            map(self._encode_cell, misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._cells, self._ids = pa.concat_arrays(
            [self._cells, misses]
        ), pa.concat_arrays([self._ids, encoded])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text.

        Texts are split before the last whitespace character preceding a word, and between a word and the punctuation
        after it, since no token spans those boundaries. The resulting segments repeat often and are cached.
        """
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data), bool)
        if self._can_cut:
            is_boundary[:-1] = IS_SPACE[data[:-1]] & IS_NON_SPACE_START[data[1:]]
            is_boundary[1:] |= IS_ALPHANUMERIC[data[:-1]] & IS_PUNCTUATION[data[1:]]
            for token in self._added:
                contains_token = np.asarray(pc.match_substring(texts, token))
                is_boundary[
                    concat_ranges(
                        offsets[:-1][contains_token], np.diff(offsets)[contains_token]
                    )
                ] = False
        segments, codes, segment_offsets = dictionary_encode_segments(
            data, offsets, is_boundary
        )
        ids, id_offsets = to_byte_buffer(self._ids_of(segments).take(codes))
        return (
            ids.view(TOKEN_ID_DTYPE),
            id_offsets[segment_offsets] // TOKEN_ID_DTYPE.itemsize,
        )
